"""NaN-safe arithmetic expressions with exact rounding."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, split, when

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide and truncate to an integer without converting to floating point."""
    return call_function("div", numerator, lit(denominator))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build a constant array that is a single literal in the query plan, regardless of its length."""
    return split(lit(",".join(map(repr, numbers))), ",").cast(f"array<{element_type}>")


def rounded_rate(events: Column, trials: Column) -> Column:
    """Return the exact ratio rounded to four decimal places, half away from zero; 0 if there are no trials."""
    return when(trials > 0, _scaled_ratio(events, trials, 10_000) / 10_000.0).otherwise(
        0.0
    )


def mean_money_sql(total: str, count: str) -> str:
    """Build SQL for the exact mean rounded once to cents, half away from zero; null if ``count`` is 0."""
    cents = f"(({total} % {count}) * 200 + if({total} < 0, -{count}, {count})) div (2 * {count})"
    return f"cast(if({count} > 0, (({total} div {count}) * 100 + {cents}) * 0.01, null) as {MONEY_TYPE})"


def _scaled_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the ratio times ``scale``, rounded to an integer. Only the remainder is scaled, to avoid overflow."""
    remainder = numerator % denominator
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    fraction = integer_divide(
        remainder * (2 * scale) + rounding_offset, denominator * 2
    )
    return integer_divide(numerator, denominator) * scale + fraction

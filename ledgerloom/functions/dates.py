"""Date and time expressions that do not depend on the session's time zone."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import current_date, current_timestamp, expr, lit, when

SECONDS_PER_DAY = 86_400


def day_or_today(day: date | None) -> Column:
    """Return ``day`` as a column, defaulting to the current date."""
    return current_date() if day is None else lit(day)


def time_or_now(timestamp: datetime | None) -> Column:
    """Return ``timestamp`` as a column, defaulting to the current timestamp."""
    return current_timestamp() if timestamp is None else lit(timestamp)


def start_of_day(day: Column) -> Column:
    """Truncate a date or ``timestamp_ntz`` to midnight."""
    return day.cast("date").cast("timestamp_ntz")


def interval_since_epoch(timestamp: Column) -> Column:
    """Return the interval from 1970-01-01 to a ``timestamp_ntz``."""
    return timestamp - expr("timestamp_ntz '1970-01-01 00:00:00'")


def interval_to_days(interval: Column) -> Column:
    """Convert a day-time interval to fractional days."""
    return interval.cast("decimal(18,6)").cast("double") / SECONDS_PER_DAY


def count_days_before(day: Column, sorted_days: Sequence[date]) -> Column:
    """Count the ``sorted_days`` strictly before ``day``, like ``bisect.bisect_left``.

    The expression is a binary search. Returns 0 if ``day`` is null.
    """

    def search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        middle = (low + high) // 2
        return when(day > sorted_days[middle], search(middle + 1, high)).otherwise(
            search(low, middle)
        )

    return search(0, len(sorted_days))


def month_ends(start: date, end: date) -> tuple[date, ...]:
    """Return the last day of every month from the month of ``start`` through the month of ``end``."""
    months = (
        divmod(n, 12)
        for n in range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    )
    return tuple(
        date(year, month + 1, calendar.monthrange(year, month + 1)[1])
        for year, month in months
    )

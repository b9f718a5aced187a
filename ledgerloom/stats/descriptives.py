"""Exact medians, interquartile ranges, means and standard deviations for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, isnan, sqrt, try_divide, when

from ledgerloom.functions.numeric import integer_divide
from ledgerloom.operators.ranking import with_running_totals


def describe_groups(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute the count, median, mean, interquartile range and population standard deviation of each group."""
    valid_df = df.where(col(value_column).isNotNull() & ~isnan(value_column))
    counts_df = valid_df.groupBy(*keys, col(value_column).alias("value")).agg(
        count("*").alias("rows")
    )
    grouped = add_cumulative_counts(counts_df, keys, ["rows"]).groupBy(
        *keys, "rows_total"
    )
    return grouped.agg(*descriptive_aggregates("rows")).drop("rows_total")


def add_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add running totals of each count column and its count-weighted values, using a single sort by ``value``."""
    weighted_values = {
        f"{name}_mass": when(col(name) > 0, col("value") * col(name))
        for name in count_columns
    }
    return with_running_totals(
        counts_df.withColumns(weighted_values),
        keys,
        ["value"],
        [*count_columns, *weighted_values],
    )


def descriptive_aggregates(count_column: str) -> list[Column]:
    """Return the ``describe_groups`` aggregate expressions for a count column from ``add_cumulative_counts``.

    The grouping keys must include ``<count_column>_total``. Running totals give each value's sorted positions,
    so no task holds a whole group in memory as the built-in exact percentile would. Quartiles use linear
    interpolation. Results are rounded half to even to four decimal places.
    """
    frequency = col(count_column)
    count_before = col(f"{count_column}_before")
    n = col(f"{count_column}_total")
    value = when(frequency > 0, col("value"))

    def value_at(position: Column) -> Column:
        return F.max(when(count_before <= position, value))

    def quartile(k: int) -> Column:
        scaled_index = (n - 1) * k
        lower = value_at(integer_divide(scaled_index, 4))
        upper = value_at(integer_divide(scaled_index + 3, 4))
        return lower + (upper - lower) * (scaled_index % 4).cast("tinyint") / 4

    def round_statistic(statistic: Column) -> Column:
        # Round to ten places first so floating-point error does not affect half-to-even tie-breaking.
        return bround(bround(statistic, 10), 4).cast("double")

    mean = try_divide(col(f"{count_column}_mass_total").cast("double"), n)
    return [
        n.alias("n"),
        round_statistic(quartile(2)).alias("median"),
        round_statistic(F.max(mean)).alias("mean"),
        round_statistic(quartile(3) - quartile(1)).alias("iqr"),
        round_statistic(
            sqrt(try_divide(F.sum(frequency * F.pow(value - mean, 2)), n))
        ).alias("std"),
    ]

"""Minimum row-count checks that keep truncated deliveries out of the landing table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from ledgerloom.domain import MIN_BATCH_ROWS


class ShortBatchError(ValueError):
    """Raised when a batch has fewer rows than the minimum."""


def check_daily_row_counts(
    delivery: DataFrame, min_rows: int = MIN_BATCH_ROWS, strict: bool = False
) -> DataFrame:
    """Return each day's ``row_count`` and whether it ``passed``. Missing days between deliveries count as empty."""
    date_range = delivery.select(
        sequence(F.min("batch_date"), F.max("batch_date")).alias("days")
    )
    date_spine = date_range.select(
        explode("days").alias("batch_date"), lit(0).alias("rows")
    )
    gap_filled = delivery.select("batch_date", lit(1).alias("rows")).unionByName(
        date_spine
    )
    counts = gap_filled.groupBy("batch_date").agg(F.sum("rows").alias("row_count"))
    if strict:
        raise_on_undersized_batches(
            counts.where(col("row_count") < min_rows).collect(), min_rows
        )
    return counts.withColumn("passed", col("row_count") >= min_rows)


def require_min_rows(batch: DataFrame, min_rows: int = MIN_BATCH_ROWS) -> int:
    """Return the row count of a single batch, or raise if it is below ``min_rows``."""
    row_count = batch.count()
    if row_count < min_rows:
        raise ShortBatchError(
            f"The batch has {row_count} rows, below the minimum of {min_rows}"
        )
    return row_count


def raise_on_undersized_batches(
    undersized_batches: Collection[tuple[date, int]], min_rows: int
) -> None:
    """Raise if there are any ``undersized_batches``, listing the date and row count of each."""
    if undersized_batches:
        details = ", ".join(
            f"{batch_date} has {row_count} rows"
            for batch_date, row_count in sorted(undersized_batches)
        )
        raise ShortBatchError(f"Batches below the minimum of {min_rows}: {details}")

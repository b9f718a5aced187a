"""Convert raw readings into deduplicated, ordered time series.

A *point* is the reading that remains for a series and timestamp after deduplication. An *observation* is a
point with a non-null value.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc_nulls_last,
    explode,
    lag,
    lit,
    row_number,
    sequence,
)
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from ledgerloom.functions.numeric import finite_or_null, coalesce_zero, integer_divide
from ledgerloom.operators.dedupe import keep_first
from ledgerloom.operators.joins import broadcast_if_small, null_safe_join
from ledgerloom.operators.ranking import with_running_totals
from ledgerloom.session import materialize
from ledgerloom.sources.reports import count_and_format_sample, write_report
from ledgerloom.sources.schemas import require_columns
from ledgerloom.sources.tables import overwrite_parquet

log = logging.getLogger(__name__)

SERIES_KEYS = ("series_id",)

# Maximum rows of one series in a single group, and the target number of rows per task.
BLOCK_ROWS = 50_000
ROWS_PER_TASK = 500_000

# A task sends its series to Python in one batch, each once per fold, and even a short series needs a full fit.
SERIES_PER_TASK = 500


class ShortSeriesError(ValueError):
    """Raised when some series have insufficient data for the requested operation."""


def standardise_readings(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS, time: str = "ds", value: str = "y"
) -> DataFrame:
    """Select the keys, ``ds``, ``y`` and ``ingested_at`` (null if absent). Non-finite values become null."""
    require_columns(df, [*keys, time, value])
    if not _has_time_values(df.select(col(time).alias("ds"))):
        raise ValueError(f"The time axis {time} must hold dates or times")
    has_ingested_at = "ingested_at" in (column.lower() for column in df.columns)
    return df.select(
        *keys,
        col(time).cast("timestamp_ntz").alias("ds"),
        finite_or_null(col(value).cast("double")).alias("y"),
        (
            col("ingested_at") if has_ingested_at else lit(None).cast("timestamp_ntz")
        ).alias("ingested_at"),
    )


def latest_reading_order() -> list[Column]:
    """Return the deduplication sort order: latest ingestion time first, then smallest value."""
    return [desc_nulls_last("ingested_at"), asc_nulls_last("y")]


def get_latest_points(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Deduplicate ``standardise_readings`` output by series and time. A later null overrides an earlier value."""
    timestamped_df = readings.where(col("ds").isNotNull())
    return keep_first(timestamped_df, [*keys, "ds"], latest_reading_order()).drop(
        "ingested_at"
    )


@dataclass(frozen=True)
class SeriesSet:
    """The points of many series, partitioned so that no series has to fit in one task.

    ``short`` holds series of up to ``block_rows`` rows, partitioned by key once for all later steps. ``long``
    holds any others, which are always processed in ranges and blocks. ``roster`` lists the keys of every
    series, including those with no points.
    """

    keys: tuple[str, ...]
    roster: DataFrame
    short: DataFrame
    long: DataFrame | None
    block_rows: int
    tasks: int

    @classmethod
    def from_readings(
        cls,
        df: DataFrame,
        keys: Sequence[str] = SERIES_KEYS,
        time: str = "ds",
        value: str = "y",
        block_rows: int = BLOCK_ROWS,
    ) -> SeriesSet:
        """Validate the columns, count rows per series with a key-only scan, and deduplicate the readings.

        If ``keys`` is empty, the whole table is one series with ``series_id`` 0. ``df`` is read twice, so
        materialize it first if it is expensive to compute.
        """
        if not keys:
            df = df.withColumn("series_id", lit(0).cast("bigint"))
            keys = SERIES_KEYS
        readings = standardise_readings(df, keys, time, value)
        sizes = _count_rows_per_series(readings, keys)
        short_df, oversized_df, total_rows = _split_by_size(readings, sizes, block_rows)
        long_df = None
        if oversized_df is not None:
            # An oversized series may fit within the limit once its duplicates are removed.
            points = materialize(get_latest_points(oversized_df, keys))
            deduped_short_df, long_df, _ = _split_by_size(
                points, _count_rows_per_series(points, keys), block_rows
            )
            short_df = short_df.unionByName(deduped_short_df, allowMissingColumns=True)

        fit_tasks = min(sizes.count() // SERIES_PER_TASK, total_rows // block_rows)
        num_tasks = max(
            df.sparkSession.sparkContext.defaultParallelism,
            total_rows // ROWS_PER_TASK,
            fit_tasks,
        )
        short_df = get_latest_points(short_df.repartition(num_tasks, *keys), keys)
        return cls(
            tuple(keys), sizes.select(*keys), short_df, long_df, block_rows, num_tasks
        )

    @property
    def rows(self) -> DataFrame:
        """The rows of all series as one DataFrame."""
        return self.gather(lambda df: df)

    def gather(self, func: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``func`` to short and long series separately, preserving partitioning, and union the results."""
        return (
            func(self.short)
            if self.long is None
            else func(self.short).unionByName(func(self.long))
        )

    def map(
        self, func: Callable[[DataFrame], DataFrame], more_keys: Sequence[str] = ()
    ) -> SeriesSet:
        """Apply a row-wise ``func``. If it duplicates rows, ``more_keys`` must uniquely identify each copy."""
        long_df = None if self.long is None else func(self.long)
        return replace(
            self, keys=(*self.keys, *more_keys), short=func(self.short), long=long_df
        )

    def where(self, condition: Column | str) -> SeriesSet:
        """Filter the rows of each series by ``condition``."""
        return self.map(lambda df: df.where(condition))

    def observations(self) -> SeriesSet:
        """Drop points with null values, without filling the resulting gaps."""
        return self.where(col("y").isNotNull())

    def sizes(self, count_col: str) -> DataFrame:
        """Return every series in ``roster`` with its row count, which may be 0, in ``count_col``."""
        counts = self.gather(
            lambda df: df.groupBy(*self.keys).agg(F.count("*").alias(count_col))
        )
        all_counts = counts.unionByName(self.roster.withColumn(count_col, lit(0)))
        return all_counts.groupBy(*self.keys).agg(F.sum(count_col).alias(count_col))

    def numbered(self) -> SeriesSet:
        """Add each row's 1-based ``position`` in time order and the ``length`` of its series."""
        time_window = Window.partitionBy(*self.keys).orderBy("ds")
        full_window = time_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        short_df = self.short.withColumns(
            {
                "position": row_number().over(time_window).cast("bigint"),
                "length": F.count("*").over(full_window),
            }
        )
        if self.long is None:
            return replace(self, short=short_df)
        long_df = (
            with_running_totals(
                self.long.withColumn("_row", lit(1)), self.keys, ["ds"], ["_row"]
            )
            .withColumns(
                {"position": col("_row_before") + 1, "length": col("_row_total")}
            )
            .drop("_row", "_row_before", "_row_total")
        )
        return replace(self, short=short_df, long=long_df)

    def block_of(self, position: Column) -> Column:
        """Return the 0-based index of the block of ``block_rows`` rows that contains ``position``."""
        return integer_divide(position - 1, self.block_rows)

    def with_lags(self, column: str, lags: int) -> SeriesSet:
        """Add lagged values of ``column`` to numbered series, as ``<column>_lag1`` and so on."""

        def add_lags(df: DataFrame, *extra_keys: str) -> DataFrame:
            time_window = Window.partitionBy(*self.keys, *extra_keys).orderBy("ds")
            return df.withColumns(
                {
                    f"{column}_lag{n}": lag(column, n).over(time_window)
                    for n in range(1, lags + 1)
                }
            )

        if self.long is None:
            return replace(self, short=add_lags(self.short))
        # Replicate each block's trailing rows into the next block so that lags work across block boundaries.
        own_block = self.block_of(col("position"))
        last_block = self.block_of(col("position") + lags)
        replicated_df = self.long.withColumn(
            "_block", explode(sequence(own_block, last_block))
        )
        long_df = (
            add_lags(replicated_df, "_block")
            .where(col("_block") == own_block)
            .drop("_block")
        )
        return replace(self, short=add_lags(self.short), long=long_df)

    def store_models(
        self, models: DataFrame, model_type: str, folder: str
    ) -> DataFrame:
        """Write ``models`` and a report of skipped series to ``folder``; return the models read back."""
        stored_models = overwrite_parquet(models, f"{folder}/models")
        self.report_skipped(stored_models, f"the {model_type} model", folder)
        return stored_models

    def report_skipped(
        self,
        results: DataFrame,
        job: str,
        folder: str | None = None,
        strict: bool = False,
    ) -> None:
        """Write the series that were too short to appear in ``results`` to ``skipped_series`` in ``folder``.

        If there are any, log a warning, or raise ``ShortSeriesError`` if ``strict`` is set.
        """
        keys = self.roster.columns
        skipped_df = null_safe_join(
            self.roster, results.select(*keys), keys, "left_anti"
        )
        count, sample = count_and_format_sample(
            *write_report(skipped_df, "skipped_series", folder)
        )
        if count:
            message = (
                f"Insufficient data: {count} series are too short for {job}: {sample}"
            )
            if strict:
                raise ShortSeriesError(message)
            log.warning(message)


def _count_rows_per_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(df.groupBy(*keys).agg(F.count("*").alias("_rows")))


def _split_by_size(
    df: DataFrame, sizes: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the series of up to ``max_rows`` rows, the larger series (or None), and the total row count."""
    keys = sizes.columns[:-1]
    is_large = col("_rows") > max_rows
    total, large_count = sizes.select(
        coalesce_zero(F.sum("_rows")), count_if(is_large)
    ).first()
    if not large_count:
        return df, None, total
    large_keys = broadcast_if_small(sizes.where(is_large).select(*keys), large_count)
    return (
        null_safe_join(df, large_keys, keys, "left_anti"),
        null_safe_join(df, large_keys, keys, "left_semi"),
        total,
    )


def _has_time_values(df: DataFrame) -> bool:
    """Check that ``ds`` is a date or timestamp, or a string whose non-null values all parse as timestamps."""
    data_type = df.schema["ds"].dataType
    if isinstance(data_type, StringType):
        return df.where(
            "ds is not null and try_cast(ds as timestamp_ntz) is null"
        ).isEmpty()
    return isinstance(data_type, (DateType, TimestampType, TimestampNTZType))

"""Series packed into rows of bounded size for model fitting."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    least,
    lit,
    posexplode_outer,
    rint,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerloom.forecasting.series import SeriesSet
from ledgerloom.forecasting.time_axis import with_previous_time, summarise_axes
from ledgerloom.functions.dates import interval_to_days, interval_since_epoch
from ledgerloom.functions.numeric import integer_divide
from ledgerloom.operators.joins import null_safe_join, salted_join
from ledgerloom.session import materialize

MIN_OBSERVATIONS = 10

# Maximum number of trend changepoints, and the leading percentage of a series over which they are evenly spaced.
MAX_CHANGEPOINTS = 25
CHANGEPOINT_PERCENT = 80

VARIANTS_PER_TASK = 256
SERIES_PER_SLICE = 512


@dataclass(frozen=True)
class Histories:
    """One summary row per series with enough observations, preserving the input's ``short`` and ``long`` split.

    A summary holds the time axis, ``y_scale``, ``changepoint_days`` and up to ``block_rows`` of the latest
    observations in the ``days`` and ``values`` arrays. Longer series are also stored in full in ``blocks``,
    which models aggregate through ``with_block_sums``.
    """

    keys: tuple[str, ...]
    short: DataFrame
    long: DataFrame | None
    blocks: DataFrame | None
    block_rows: int
    tasks: int

    @classmethod
    def of(cls, series: SeriesSet) -> Histories:
        """Build histories for the series that have at least ``MIN_OBSERVATIONS`` observations."""
        keys = series.keys
        position = col("position")
        length = col("length")
        observed = (
            with_previous_time(series)
            .where(length >= MIN_OBSERVATIONS)
            .map(
                lambda df: df.withColumn(
                    "day", interval_to_days(interval_since_epoch(col("ds")))
                )
            )
        )
        max_abs_y = F.max(F.abs("y"))
        aggregates = (
            when(max_abs_y > 0, max_abs_y).otherwise(1.0).alias("y_scale"),
            sort_array(collect_list(when(_is_changepoint(), col("day")))).alias(
                "changepoint_days"
            ),
            *_collect_observations(position > length - series.block_rows),
        )
        short = summarise_axes(observed.short, keys, *aggregates)
        if observed.long is None:
            return cls(keys, short, None, None, series.block_rows, series.tasks)

        long_observations = materialize(observed.long)
        blocks = (
            long_observations.where(length > series.block_rows)
            .groupBy(*keys, series.block_of(position).alias("block"))
            .agg(*_collect_observations(lit(True)))
        )
        long = materialize(summarise_axes(long_observations, keys, *aggregates))
        return cls(keys, short, long, blocks, series.block_rows, series.tasks)

    def for_each(self, variants: DataFrame) -> Histories:
        """Return one history per distinct row of ``variants``, adding its model option columns to the keys."""
        keys = (
            *self.keys,
            *[name for name in variants.columns if name not in self.keys],
        )
        # One series may have many option combinations, so salt the join to avoid skew.
        unique_variants = variants.distinct().withColumn("_variant", xxhash64(*keys))
        short, long, blocks = (
            (
                None
                if df is None
                else salted_join(
                    unique_variants,
                    df,
                    self.keys,
                    "_variant",
                    "inner",
                    VARIANTS_PER_TASK,
                )
            )
            for df in (self.short, self.long, self.blocks)
        )
        return replace(
            self,
            keys=keys,
            short=short.repartition(self.tasks, *keys),
            long=long,
            blocks=blocks,
        )

    def with_columns(self, **columns: Column) -> Histories:
        """Add columns to the summaries."""
        long = None if self.long is None else self.long.withColumns(columns)
        return replace(self, short=self.short.withColumns(columns), long=long)

    def with_block_sums(self, name: str, block_expr: Column, needs: str) -> Histories:
        """Add the element-wise sum of the array ``block_expr`` over a series' blocks; null if it has none.

        ``block_expr`` can reference a block's ``days``, ``values`` and ``values_before``, and the summary column ``needs``.
        """
        short = self.short.withColumn(name, lit(None).cast("array<double>"))
        if self.long is None:
            return replace(self, short=short)
        sums = (
            null_safe_join(self.blocks, self.long.select(*self.keys, needs), self.keys)
            .repartition(self.tasks, *self.keys, "block")
            .select(*self.keys, posexplode_outer(block_expr).alias("index", "term"))
            .groupBy(*self.keys, "index")
            .agg(F.sum("term").alias("term"))
            .groupBy(*self.keys)
            .agg(sort_array(collect_list(struct("index", "term")))["term"].alias(name))
        )
        long = null_safe_join(self.long, sums, self.keys, "left").repartition(
            self.tasks, *self.keys
        )
        return replace(self, short=short, long=long)

    def models(self) -> DataFrame:
        """Return all summaries, dropping the observations and temporary columns that prediction does not need."""
        summaries = (
            self.short if self.long is None else self.short.unionByName(self.long)
        )
        temp_columns = [
            name
            for name in summaries.columns
            if name.startswith("_") and name not in self.keys
        ]
        return summaries.drop("days", "values", *temp_columns)


def to_numpy_views(column: pa.Array) -> list[np.ndarray | None]:
    """Return each numeric list in an Arrow column as a NumPy view."""
    return [
        cell.values.to_numpy(zero_copy_only=False) if cell.is_valid else None
        for cell in column
    ]


def fit_in_slices(fit: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply ``fit`` to a batch in slices to limit memory use, as fits are much larger in Python than in Arrow."""
    offsets = range(0, max(len(columns[0]), 1), SERIES_PER_SLICE)
    return pa.concat_arrays(
        [
            fit(*[column.slice(offset, SERIES_PER_SLICE) for column in columns])
            for offset in offsets
        ]
    )


def _collect_observations(condition: Column) -> tuple[Column, Column]:
    sorted_observations = sort_array(
        collect_list(when(condition, struct("position", "day", "y")))
    )
    return sorted_observations["day"].alias("days"), sorted_observations["y"].alias(
        "values"
    )


def _is_changepoint() -> Column:
    """Check whether an observation is the closest to one of the evenly spaced changepoints."""
    max_index = integer_divide(col("length") * CHANGEPOINT_PERCENT, 100) - 1
    spacing = max_index / least(max_index, lit(MAX_CHANGEPOINTS))
    index = col("position") - 1
    return index.between(1, max_index) & (
        rint(rint(index / spacing) * spacing) == index
    )

"""Exact ranks, ntiles and running totals without moving a whole table or group to a single partition.

Rows are range-partitioned on the full sort order, so even a skewed value or a very large group is spread
across many tasks. Ranges are processed independently, then combined using one subtotal per range.
Range boundaries are sampled, so ranges that are read twice are materialized first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from ledgerloom.functions.numeric import array_literal, coalesce_zero, integer_divide
from ledgerloom.operators.selection import SortKey, select_rows_at_ranks
from ledgerloom.session import materialize, get_shuffle_partitions

RANGE_COLUMN = "_range"


def with_range_ids(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` by ``order`` and add the partition ID as ``RANGE_COLUMN``."""
    return df.repartitionByRange(*order).withColumn(RANGE_COLUMN, spark_partition_id())


def repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for windows over ``RANGE_COLUMN``. Hash partitioning would give some tasks several ranges."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), RANGE_COLUMN)


def sum_preceding(value: Column | str, window: WindowSpec) -> Column:
    """Sum ``value`` over the rows preceding the current row in an ordered window."""
    return coalesce_zero(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """For each weight column ``w``, add ``w_before`` and ``w_total``, grouped by ``keys``.

    ``w_before`` is the sum over the group's preceding rows and ``w_total`` is the group total. ``order`` must have
    no ties within a group.
    """
    ranged_df = materialize(with_range_ids(df, [*keys, *order]))
    group_window = Window.partitionBy(*keys).orderBy(RANGE_COLUMN)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # To avoid a join, prepend an offset row to each range of a group, holding the sums of the preceding ranges.
    offsets_df = (
        ranged_df.groupBy(*keys, RANGE_COLUMN)
        .agg(*[F.sum(w).alias(w) for w in weights])
        .select(
            *keys,
            RANGE_COLUMN,
            lit(True).alias("_opening"),
            *[sum_preceding(w, group_window).alias(f"{w}_before") for w in weights],
            *[F.sum(w).over(full_group_window).alias(f"{w}_total") for w in weights],
        )
    )
    range_window = Window.partitionBy(*keys, RANGE_COLUMN).orderBy(
        desc_nulls_last("_opening"), *order
    )
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_sums = {
        f"{w}_before": F.sum(coalesce(f"{w}_before", w)).over(preceding_window)
        for w in weights
    }
    totals = {f"{w}_total": F.max(f"{w}_total").over(preceding_window) for w in weights}
    return (
        repartition_by_range_id(
            ranged_df.unionByName(offsets_df, allowMissingColumns=True)
        )
        .withColumns(preceding_sums | totals)
        .where(isnull("_opening"))
        .drop("_opening", RANGE_COLUMN)
    )


def with_row_positions(
    df: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return ``df`` with ``RANGE_COLUMN`` and a 1-based ``row_position`` added, along with its row count."""
    ranged_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {RANGE_COLUMN: spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )
    range_stats = sorted(
        ranged_df.groupBy(RANGE_COLUMN).agg(F.min("_slot"), count("*")).collect()
    )
    offsets = [0] * (range_stats[-1][RANGE_COLUMN] + 1 if range_stats else 1)
    total_rows = 0
    for range_id, first_row_id, row_count in range_stats:
        offsets[range_id] = total_rows + 1 - first_row_id
        total_rows += row_count
    position = col("_slot") + array_literal(offsets, "bigint")[col(RANGE_COLUMN)]
    return ranged_df.withColumn("row_position", position).drop("_slot"), total_rows


def with_ranks(df: DataFrame, key: SortKey, tie_break: str, tiles: int) -> DataFrame:
    """Add ``row_position``, the tie-averaged ``mid_rank`` and ``tile`` over the whole table."""
    ranked_df, total_rows = with_row_positions(
        df, [key.order(), SortKey(tie_break).order()]
    )
    ranked_df = ranked_df.withColumn(
        "_run", struct(col(key.column).alias("value"), RANGE_COLUMN)
    )
    tie_window = Window.partitionBy("_run.value")
    mid_ranks_df = (
        ranked_df.groupBy("_run")
        .agg(F.min("row_position").alias("first"), F.max("row_position").alias("last"))
        .select(
            "_run",
            (
                (F.min("first").over(tie_window) + F.max("last").over(tie_window)) / 2
            ).alias("mid_rank"),
        )
    )
    tile = _ntile_for_position(col("row_position"), total_rows, tiles)
    return ranked_df.join(mid_ranks_df, "_run").select(
        *df.columns, "row_position", "mid_rank", tile.alias("tile")
    )


def with_ntiles(
    df: DataFrame, orderings: Mapping[str, SortKey], tie_break: str, tiles: int
) -> DataFrame:
    """Add one exact ``ntile`` column per entry in ``orderings``, breaking ties on the unique ``tie_break`` column.

    The last row of each tile is found using histograms. Tiles are assigned by comparing against these boundary rows,
    so ``df`` is not sorted, shuffled or joined. It is scanned several times, so materialize it first if it is expensive.
    """

    def get_boundary_ranks(total_rows: int) -> list[int]:
        tile_size, remainder = divmod(total_rows, tiles)
        return [
            tile * tile_size + min(tile, remainder)
            for tile in range(1, min(tiles, total_rows))
        ]

    tie_key = SortKey(tie_break)
    columns = {name: lit(1) for name in orderings}
    boundaries = select_rows_at_ranks(
        df, [(key, tie_key) for key in orderings.values()], get_boundary_ranks
    )
    for (name, key), boundary_rows in zip(orderings.items(), boundaries):
        for row in boundary_rows:
            is_tied = col(key.column).eqNullSafe(row[key.column])
            columns[name] += (
                key.follows(row[key.column])
                | (is_tied & tie_key.follows(row[tie_break]))
            ).cast("int")
    return df.withColumns(columns)


def _ntile_for_position(position: Column, total_rows: int, tiles: int) -> Column:
    """Return the tile for a row position. Tile sizes differ by at most one, with larger tiles first."""
    tile_size, num_large_tiles = divmod(total_rows, tiles)
    rows_in_large_tiles = num_large_tiles * (tile_size + 1)
    tile = when(
        position <= rows_in_large_tiles, integer_divide(position - 1, tile_size + 1)
    ).otherwise(
        num_large_tiles
        + integer_divide(position - rows_in_large_tiles - 1, max(tile_size, 1))
    )
    return (tile + 1).cast("int")

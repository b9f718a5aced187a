"""Clustering of candidate groups: pairwise comparison in task-sized cells, followed by connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm import arrays
from ledgerloom.llm.corpus import LookupTable, write_compacted
from ledgerloom.session import get_shuffle_partitions

EDGE_SCHEMA = "high long, low long"


def compare_in_cells(
    members: DataFrame,
    capacity: int,
    compare: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Partition each ``family`` so that every ``probe`` shares a cell with every member, and apply ``compare``.

    A family whose total ``weight`` is at most ``capacity`` is a single cell. A larger one is hash-partitioned by ``id``
    into a grid of probe blocks by member blocks. A cell therefore holds at most about twice the capacity, and no pair
    is missed. ``compare`` receives a batch of complete cells and their bounds.
    """
    grid_sizes = LookupTable(
        members.groupBy("family")
        .agg(
            ceil(F.sum("weight") / capacity).alias("columns"),
            ceil(F.sum(when(col("probe"), col("weight"))) / capacity).alias("rows"),
        )
        .where("columns > 1"),
        "large-families",
    )
    num_rows = coalesce("rows", lit(1))
    num_cols = coalesce("columns", lit(1))
    row = pmod(xxhash64("id"), num_rows)
    column = pmod(xxhash64("id"), num_cols)

    def get_cell_id(row: Column, column: Column) -> Column:
        """Return the cell id of a grid position. A square grid is symmetric, so only its upper triangle is used."""
        upper_triangle_id = least(row, column) * num_cols + greatest(row, column)
        return when(num_rows == num_cols, upper_triangle_id).otherwise(
            row * num_cols + column
        )

    column_cells = transform(
        sequence(lit(0), num_rows - 1), lambda i: get_cell_id(i, column)
    )
    row_cells = transform(sequence(lit(0), num_cols - 1), lambda j: get_cell_id(row, j))
    cell_ids = (
        when(num_cols == 1, array(lit(0)))
        .when(col("probe"), array_union(column_cells, row_cells))
        .otherwise(column_cells)
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_cell(batches):
            yield compare(
                batch,
                arrays.run_bounds(batch["family"].to_numpy(), batch["cell"].to_numpy()),
            )

    return (
        grid_sizes.onto(members, ["family"], "id", "left")
        .withColumn("cell", explode(cell_ids))
        .drop("rows", "columns", "probe", "weight")
        .repartition(get_shuffle_partitions(members.sparkSession), "family", "cell")
        .sortWithinPartitions("family", "cell", "id")
        .mapInArrow(compare_batches, schema)
    )


def spanning_links(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce pairs of indices into ``ids`` to ``EDGE_SCHEMA`` edges with equal connectivity, at most one per index."""
    parents = np.arange(len(ids))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        is_disconnected = parents[left] != parents[right]
        left = parents[left[is_disconnected]]
        right = parents[right[is_disconnected]]
    is_non_root = ids != ids[parents]
    endpoints = ids[is_non_root], ids[parents[is_non_root]]
    return pa.record_batch(
        {"high": np.maximum(*endpoints), "low": np.minimum(*endpoints)}
    )


def connected_components(edges: DataFrame) -> LookupTable:
    """Map each non-root ``id`` to its ``root``, the minimum id in its component. ``edges`` follows ``EDGE_SCHEMA``.

    In each iteration, an id takes its smallest neighbour as its parent, shortcuts to its grandparent, and moves its
    other edges to the parents of their endpoints (Liu and Tarjan 2019). Path lengths halve with each iteration.
    """
    while True:
        parents = LookupTable(
            edges.groupBy(col("high").alias("id")).agg(F.min("low").alias("root")),
            "parents",
        )
        with_high_parent = parents.onto(edges, ["high"], "low", id="high", root="own")
        with_parents = parents.onto(
            with_high_parent, ["low"], "high", "left", id="low", root="above"
        )
        is_parent_edge = col("low") == col("own")
        low_parent = coalesce("above", "low")
        if not with_parents.where(~is_parent_edge | col("above").isNotNull()).count():
            return parents
        updated_edges = with_parents.select(
            when(is_parent_edge, col("high"))
            .otherwise(greatest("own", low_parent))
            .alias("high"),
            least("own", low_parent).alias("low"),
        )
        edges = write_compacted(updated_edges.where("high != low").distinct(), "links")


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches on cell boundaries, so that no cell spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch]) if pending else batch
        last_cell_start = arrays.run_bounds(
            combined["family"].to_numpy(), combined["cell"].to_numpy()
        )[-2]
        pending = [combined[last_cell_start:]]
        if last_cell_start:
            yield combined[:last_cell_start]
    yield from pending

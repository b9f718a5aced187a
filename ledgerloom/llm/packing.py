"""Pack chunks into few sequences using bulk-synchronous best-fit bin packing.

Each iteration range-sorts the pending chunks together with the gaps (free space) of the open sequences by descending
size. They are then paired as in bracket matching, with gaps as opening and chunks as closing brackets, so each chunk
gets the smallest gap that fits it and is not taken by a larger chunk. A prefix sum gives every row its nesting depth,
and matching rows are adjacent within a depth, so no sequential pass is needed. Rank breaks ties between equal sizes.
The gaps are then updated for the next iteration. Only the counts by size, a few thousand values, reach the driver.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    isnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerloom.functions.numeric import array_literal, integer_divide
from ledgerloom.llm.corpus import Rows, write_compacted, with_prefix_sum, written
from ledgerloom.operators.ranking import sum_preceding
from ledgerloom.session import get_shuffle_partitions

ROWS_PER_RANGE = 500_000
GAP, WAITING, PLACED = range(3)

# Chunks that fit into a sequence at least this many times pack well in any order.
SMALL_PIECES = 4


def pack_best_fit(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` so that the chunks in each sequence are contiguous from offset 0.

    Sequences are numbered from 0 and hold at most ``capacity`` tokens; a longer chunk raises ``ValueError``. Chunks
    with a null or non-positive ``length`` get nulls. Duplicate rows count as separate chunks, and ties are broken by a
    row hash, so reruns are deterministic. Input columns are preserved unless an output column has the same name.
    """
    rows = Rows(chunks)
    integer_columns = [
        col(name) for name, dtype in rows.frame.dtypes if dtype.endswith("int")
    ]
    key_columns = {
        "item": monotonically_increasing_id(),
        "tie": xxhash64(rows["length"], *integer_columns),
    }
    keyed_df = written(rows.frame.withColumns(key_columns), "pieces")
    size = rows["length"].cast("long").alias("size")
    state = keyed_df.select(lit(WAITING).alias("kind"), "item", "tie", size).where(
        "size > 0"
    )

    num_sequences = 0
    assignments = [
        keyed_df.selectExpr("item", "0L AS sequence", "0L AS offset").limit(0)
    ]
    while (counts := _counts_by_size(state, capacity))[WAITING].any():
        num_new = _min_sequences_needed(*counts)
        new_sequences = chunks.sparkSession.range(
            num_sequences, num_sequences + num_new
        ).selectExpr(
            f"{GAP} AS kind",
            "id AS item",
            "xxhash64(id) AS tie",
            f"{capacity}L AS size",
        )
        num_sequences += num_new
        counts[GAP, capacity] += num_new
        matched_df = _match_pieces_to_gaps(
            state.select(*new_sequences.columns).unionByName(new_sequences), counts
        )
        state = write_compacted(_apply_matches(matched_df, capacity), "packing-step")
        assignments.append(
            state.where(col("kind") == PLACED).select("item", "sequence", "offset")
        )
    assigned_df = keyed_df.join(
        reduce(DataFrame.unionByName, assignments), "item", "left"
    )
    return rows.restore(assigned_df, sequence_id=col("sequence"), offset=col("offset"))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its chunks' concatenated token ``ids``, ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate(
        chunks, lit(b""), lambda acc, chunk: concat(acc, chunk["ids"])
    )
    return (
        packed_df.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(
            token_ids.alias("ids"),
            chunks["doc_id"].alias("doc_ids"),
            chunks["offset"].alias("offsets"),
        )
    )


def _counts_by_size(state: DataFrame, capacity: int) -> np.ndarray:
    """Return size histograms of the gaps and the pending chunks."""
    counts = np.zeros((2, capacity + 1), np.int64)
    size = least("size", lit(capacity + 1))
    for kind, size, count in (
        state.where(col("kind") != PLACED).groupBy("kind", size).count().collect()
    ):
        if size > capacity:
            raise ValueError(
                f"{count} pieces are longer than the capacity of {capacity}"
            )
        counts[kind, size] = count
    return counts


def _min_sequences_needed(gap_counts: np.ndarray, pending_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed for the largest chunks, from their token and chunk counts.

    The largest chunks are those that fit into a sequence as many times as the longest one. Smaller chunks are left
    to fill the remaining gaps.
    """
    capacity = len(gap_counts) - 1
    sizes = np.arange(len(gap_counts))
    pending_sizes = np.flatnonzero(pending_counts)
    lower_bound = 0
    chunks_per_sequence = np.minimum(capacity // pending_sizes, SMALL_PIECES)
    for size in pending_sizes[chunks_per_sequence == chunks_per_sequence[-1]]:
        excess_tokens = (pending_counts - gap_counts)[size:] @ sizes[size:]
        excess_chunks = pending_counts[size:].sum() - gap_counts @ (sizes // size)
        lower_bound = max(
            lower_bound,
            -(-excess_tokens // capacity),
            -(-excess_chunks // (capacity // size)),
        )
    return int(lower_bound)


def _match_pieces_to_gaps(state: DataFrame, counts: np.ndarray) -> DataFrame:
    """Return usable gaps and pending chunks with their ``sequence`` and its free ``room`` (null if unmatched)."""
    min_size, max_size = np.flatnonzero(counts[WAITING])[[0, -1]].tolist()

    # Split gaps that fit the longest chunk several times into equal parts, capped at what the pending chunks need.
    sizes = np.arange(counts.shape[1])
    chunks_per_gap = sizes // max_size
    num_pending = counts[WAITING].sum()
    max_splits = bisect_left(
        sizes,
        num_pending,
        1,
        key=lambda limit: counts[GAP] @ np.minimum(chunks_per_gap, limit),
    )
    splits_by_size = np.clip(chunks_per_gap, 1, max_splits)
    split_gap_counts = np.zeros_like(sizes)
    np.add.at(
        split_gap_counts,
        sizes // splits_by_size,
        counts[GAP] * splits_by_size * (sizes >= min_size),
    )

    # The "rung" column identifies a (size, kind) group. Groups are ordered by descending size, gaps before chunks.
    group_counts = np.column_stack([split_gap_counts, counts[WAITING]])[::-1].ravel()
    depth_deltas = group_counts * np.tile([1, -1], len(split_gap_counts))
    start_depths = array_literal(
        (np.cumsum(depth_deltas) - depth_deltas).tolist(), "bigint"
    )
    rows_per_range = max(
        1,
        min(
            group_counts.sum() // get_shuffle_partitions(state.sparkSession),
            ROWS_PER_RANGE,
        ),
    )
    range_counts = array_literal(
        (group_counts // rows_per_range + 1).tolist(), "bigint"
    )

    is_gap = col("kind") == GAP
    group_id = col("rung")
    rank = col("rank")
    num_splits = when(
        is_gap, array_literal(splits_by_size.tolist(), "int")[col("size")]
    ).otherwise(1)
    candidates = (
        state.where((col("kind") != PLACED) & (col("size") >= min_size))
        .withColumn("offer", explode(sequence(lit(0), num_splits - 1)))
        .withColumn(
            "rung",
            2 * (len(sizes) - 1 - integer_divide(col("size"), num_splits))
            + col("kind"),
        )
        .withColumn("lane", pmod("tie", range_counts[group_id]))
    )
    ranked_df = with_prefix_sum(
        candidates, "rank", lit(1), ["rung"], ["lane"], ["tie", "item"]
    )
    depth_window = Window.partitionBy(
        start_depths[group_id] + when(is_gap, rank).otherwise(-1 - rank)
    ).orderBy("rung")
    current_gap = when(
        is_gap, struct(col("item").alias("sequence"), col("size").alias("room"))
    )
    matched_df = ranked_df.withColumn(
        "gap", coalesce(current_gap, lag(current_gap).over(depth_window))
    )
    return matched_df.where("offer = 0").select("kind", "item", "tie", "size", "gap.*")


def _apply_matches(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Append the matched chunks to their sequences and subtract their sizes from the gaps."""
    is_unmatched = isnull("sequence")
    is_gap = col("kind") == GAP
    sequence_window = Window.partitionBy("sequence", when(is_unmatched, col("item")))
    added_tokens = sum_preceding(
        "size", sequence_window.orderBy(desc("kind"), desc("size"), "tie", "item")
    )
    return matched_df.select(
        when(is_gap | is_unmatched, col("kind")).otherwise(PLACED).alias("kind"),
        "item",
        "tie",
        when(is_gap, col("room") - added_tokens).otherwise(col("size")).alias("size"),
        "sequence",
        (capacity - col("room") + added_tokens).alias("offset"),
    )

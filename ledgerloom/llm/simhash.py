"""SimHash fingerprints (Charikar 2002) and search using permuted block tables (Manku, Jain and Das Sarma 2007)."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, explode, xxhash64

from ledgerloom.functions.numeric import array_literal
from ledgerloom.llm import arrays
from ledgerloom.llm.components import (
    EDGE_SCHEMA,
    compare_in_cells,
    connected_components,
    spanning_links,
)
from ledgerloom.llm.corpus import LookupTable, Rows, written
from ledgerloom.llm.texts import TextBuffer, make_text_udf

FINGERPRINT_BITS = 64
MAX_RADIUS = 6
CELL_FINGERPRINTS = 256
_BYTE_TO_BIT_VOTES = np.where(np.arange(256)[:, None] >> np.arange(8) & 1, 1.0, -1.0)


def simhash(text: Column | str, shingle_words: int = 5) -> Column:
    """Return the 64-bit SimHash of a text as a long, or 0 if the text is null or has no words.

    Each distinct shingle votes for the bits of its hash with weight ``1 + floor(log2(count))``. Ties resolve
    to 0. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def compute_fingerprints(texts: TextBuffer) -> pa.Array:
        shingle_hashes, bounds, counts = arrays.distinct_by_row(
            *texts.shingles(shingle_words)
        )
        weights = np.frexp(counts)[1].astype(np.float64)
        bin_offsets = arrays.row_indices(bounds) * 256
        votes = [
            np.bincount(bin_offsets + byte, weights, len(texts) * 256).reshape(-1, 256)
            @ _BYTE_TO_BIT_VOTES
            for byte in shingle_hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return pa.array(
            np.packbits(np.hstack(votes) > 0, axis=1, bitorder="little")
            .view(np.int64)
            .ravel()
        )

    return make_text_udf(compute_fingerprints, "long")(text)


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def find_near_duplicate_pairs(df: DataFrame, radius: int = 3) -> DataFrame:
    """Return all pairs (``low``, ``high``) of distinct ``fingerprint`` values within Hamming distance ``radius``."""
    rows = Rows(df)
    distinct_df = written(
        rows.frame.select(rows["fingerprint"].alias("fingerprint")).dropna().distinct(),
        "fingerprints",
    )

    def build_pairs(
        ids: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch({"high": ids[right], "low": ids[left]})

    return (
        _search(distinct_df.withColumn("id", col("fingerprint")), radius, build_pairs)
        .select("low", "high")
        .distinct()
    )


def with_cluster_ids(df: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in each row's connected component of near-duplicates.

    Rows are connected if their ``fingerprint`` values differ in at most ``radius`` bits. A row with a null id or
    fingerprint is excluded from clustering and keeps its own id. The input is scanned more than once.
    """
    rows = Rows(df)
    keyed_df = rows.frame.withColumns(
        {"id": rows["doc_id"].cast("long"), "fingerprint": rows["fingerprint"]}
    )
    valid_df = keyed_df.select("id", "fingerprint").dropna()
    distinct_df = written(
        valid_df.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.max("id").alias("last")
        ),
        "distinct",
    )
    duplicate_lookup = LookupTable(
        distinct_df.where("id < last").select("fingerprint", col("id").alias("low")),
        "equal-fingerprints",
    )
    duplicate_edges_df = (
        duplicate_lookup.onto(valid_df, ["fingerprint"], "id")
        .where("low < id")
        .select(col("id").alias("high"), "low")
    )
    root_lookup = connected_components(
        written(_search(distinct_df, radius, spanning_links), "links").unionByName(
            duplicate_edges_df
        )
    )
    return rows.restore(
        root_lookup.onto(keyed_df, ["id"], "fingerprint", "left"),
        class_id=coalesce("root", "id"),
    )


def build_table_masks(radius: int) -> list[int]:
    """Return the key bitmask of each table. Fingerprints within ``radius`` match under at least one mask.

    The bits are split into blocks, at most ``radius`` of which can differ, with one table per combination of
    the remaining blocks. Keying on half of the blocks gives keys of about 32 bits, so random collisions are rare even
    with billions of fingerprints. A radius of 3 needs 20 tables, and each additional bit nearly quadruples that.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be between 0 and {MAX_RADIUS}")
    num_blocks = max(2 * radius, 1)
    block_masks = [
        (1 << FINGERPRINT_BITS * (i + 1) // num_blocks)
        - (1 << FINGERPRINT_BITS * i // num_blocks)
        for i in range(num_blocks)
    ]
    return (
        np.array(
            [
                sum(key_masks)
                for key_masks in combinations(block_masks, num_blocks - radius)
            ],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _search(
    distinct_df: DataFrame, radius: int, build_edges: Callable[..., pa.RecordBatch]
) -> DataFrame:
    def compare_fingerprints(
        batch: pa.RecordBatch, cell_bounds: np.ndarray
    ) -> pa.RecordBatch:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        indices = np.arange(len(fingerprints))
        cell_ends = np.repeat(cell_bounds[1:], np.diff(cell_bounds))
        pairs = []
        for offset in range(1, np.diff(cell_bounds).max() + 1):
            indices = indices[indices + offset < cell_ends[indices]]
            matches = indices[
                np.bitwise_count(fingerprints[indices] ^ fingerprints[indices + offset])
                <= radius
            ]
            pairs.append(np.stack([matches, matches + offset]))
        return build_edges(batch["id"].to_numpy(), *np.hstack(pairs))

    exploded_df = distinct_df.withColumn(
        "mask", explode(array_literal(build_table_masks(radius), "bigint"))
    )
    bucket_key = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    members_df = exploded_df.withColumn("family", bucket_key).selectExpr(
        "family", "id", "fingerprint", "1 weight", "true probe"
    )
    return compare_in_cells(
        members_df, CELL_FINGERPRINTS, compare_fingerprints, EDGE_SCHEMA
    )

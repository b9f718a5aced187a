"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from ledgerloom.session import materialize

# Duplicate keys are tracked in a Bloom filter of 64-bit words. Hitting the size cap only adds false positives.
KEYS_PER_WORD = 8
MAX_FILTER_WORDS = 2_000_000


def keep_first(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts first by ``order``.

    Spark applies the limit on both sides of the shuffle, so each input partition sends at most one row
    per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn("_place", row_number).where("_place = 1").drop("_place")


def split_duplicate_candidates(
    frame: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``frame`` into rows with unique keys and duplicate candidates.

    The candidates include every row with a duplicate key, plus a few Bloom filter false positives.
    Only a five-byte hash of each key is shuffled. ``frame`` is scanned to build the filter and again for each output.
    """
    key_hash = shiftrightunsigned(xxhash64(*keys), 24)
    duplicate_hashes = materialize(
        frame.groupBy(key_hash.alias("_digest"))
        .count()
        .where("count > 1")
        .select("_digest")
    )
    num_words = min(duplicate_hashes.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = shiftright("_digest", 18) % num_words
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_digest, {offset}) & 63))"
            for offset in (0, 6, 12)
        )
    )
    bloom_filter = broadcast(
        materialize(
            duplicate_hashes.groupBy(word_index.alias("_word")).agg(
                bit_or(bitmask).alias("_marks")
            )
        )
    )
    probed = frame.withColumn("_digest", key_hash).join(
        bloom_filter, word_index == col("_word"), "left"
    )
    is_candidate = col("_marks").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.where(~is_candidate).select(*frame.columns), probed.where(
        is_candidate
    ).select(*frame.columns)

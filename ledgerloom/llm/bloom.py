"""Blocked Bloom filters over hashed words, one per word length, built with Spark in parts of bounded size.

Each word sets one bit in each of the eight 64-bit lanes of a block (Putze, Sanders and Singler 2007), so a probe touches
one cache line. The filters for all lengths are stored contiguously. A *part* is a block range small enough to broadcast;
every word maps to exactly one part, and a part has no false negatives for the words mapped to it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from ledgerloom.functions.numeric import integer_divide
from ledgerloom.llm import arrays

LANES = 8
BLOCK_BITS = 64 * LANES

# Each part is at most 16 MB, and each 64 KB page is built by a single task.
PART_BLOCKS = 1 << 18
PAGE_BLOCKS = 1 << 10


@dataclass(frozen=True)
class ShardLayout:
    """Block ranges by word length: the filter for ``lengths[i]`` spans ``bounds[i]`` up to ``bounds[i + 1]``."""

    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def for_words(cls, counts: Mapping[int, int]) -> ShardLayout:
        """Size each filter for ``counts[length]`` words. Longer words have more edits to reject, so get more bits."""
        lengths, word_counts = (
            np.array(sorted(counts.items()), np.int64).reshape(-1, 2).T
        )
        num_bits = word_counts * np.minimum(8 + 2 * lengths, BLOCK_BITS)
        return cls(lengths, arrays.counts_to_bounds(-(-num_bits // BLOCK_BITS)))

    def parts(self) -> Iterator[range]:
        """Iterate over the block range of each part."""
        num_blocks = int(self.bounds[-1])
        return (
            range(start, min(start + PART_BLOCKS, num_blocks))
            for start in range(0, num_blocks, PART_BLOCKS)
        )

    def lengths_in(self, part: range) -> list[int]:
        """Return the minimum and maximum word length in a part."""
        return self.lengths[
            np.searchsorted(self.bounds, [part[0], part[-1]], "right") - 1
        ].tolist()

    def extents(self, lengths: np.ndarray) -> np.ndarray:
        """Return the start block (row 0) and block count (row 1) per length. Lengths with no words have count 0."""
        starts, ends = (
            self.bounds[np.searchsorted(self.lengths, lengths, side)]
            for side in ("left", "right")
        )
        return np.stack([starts, ends - starts]).astype(np.uint64)


@dataclass(frozen=True)
class FilterSlice:
    """A Bloom filter slice starting at block ``first``. ``bits`` has shape (blocks, lanes)."""

    first: int
    bits: np.ndarray

    @classmethod
    def build(
        cls, words_df: DataFrame, layout: ShardLayout, part: range
    ) -> FilterSlice:
        """Build a slice from ``length`` and 64-bit ``hash`` columns. Only finished pages are collected to the driver."""

        def get_block_indices(lengths: pa.Array, hashes: pa.Array) -> pa.Array:
            blocks = _blocks(
                arrays.mix64(hashes.to_numpy()), layout.extents(lengths.to_numpy())
            )
            return pa.array(blocks.view(np.int64) - part.start)

        def build_page(key: tuple, page: pa.Table) -> pa.Table:
            bits = np.zeros((PAGE_BLOCKS, LANES), np.uint64)
            keys = arrays.mix64(page["hash"].to_numpy())
            for lane in range(LANES):
                np.bitwise_or.at(
                    bits[:, lane],
                    page["block"].to_numpy() % PAGE_BLOCKS,
                    1 << _bit_index(keys, lane),
                )
            return pa.table({"page": [key[0].as_py()], "bits": [bits.tobytes()]})

        pages_df = (
            words_df.where(col("length").between(*layout.lengths_in(part)))
            .select(
                "hash",
                arrow_udf(get_block_indices, "long")("length", "hash").alias("block"),
            )
            .where(col("block").between(0, len(part) - 1))
            .withColumn("page", integer_divide(col("block"), PAGE_BLOCKS))
            .groupBy("page")
            .applyInArrow(build_page, "page long, bits binary")
        )
        bits = np.zeros((-(-len(part) // PAGE_BLOCKS), PAGE_BLOCKS * LANES), np.uint64)
        for page, data in pages_df.collect():
            bits[page] = np.frombuffer(data, np.uint64)
        return cls(part.start, bits.reshape(-1, LANES)[: len(part)])

    def positives(self, hashes: np.ndarray, extents: np.ndarray) -> np.ndarray:
        """Return the indices of hashes that may be in this part, given ``ShardLayout.extents`` of their word lengths."""
        keys = arrays.mix64(hashes)
        blocks = _blocks(keys, extents) - np.uint64(self.first)
        candidates = np.flatnonzero((blocks < len(self.bits)) & (extents[1] > 0))
        offsets = blocks.view(np.int64) * LANES
        bits = self.bits.reshape(-1)
        for lane in range(LANES):
            candidates = candidates[
                bits[offsets[candidates] + lane] >> _bit_index(keys[candidates], lane)
                & 1
                == 1
            ]
        return candidates


def _blocks(keys: np.ndarray, extents: np.ndarray) -> np.ndarray:
    return extents[0] + ((keys >> 32) * extents[1] >> 32)


def _bit_index(keys: np.ndarray, lane: int) -> np.ndarray:
    return keys * arrays.GOLDEN_RATIO_64 >> 58 - 6 * lane & 63

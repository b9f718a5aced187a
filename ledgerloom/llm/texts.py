"""Vectorized extraction and hashing of words, lines and shingles, directly on the UTF-8 bytes of a text batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import copy
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ledgerloom.llm import arrays
from ledgerloom.llm.arrays import counts_to_bounds, concat_ranges, mix64, salt_hashes

SLICE_BYTES = 1 << 19
_ROW_BYTES = 128
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class ByteSpans(NamedTuple):
    """Byte ranges grouped by text. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of ``width`` spans within a text, and the per-text bounds."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts_to_bounds(counts)


class TextBuffer:
    """A batch of texts stored in one contiguous byte buffer."""

    def __init__(self, column: pa.Array) -> None:
        self.data, self.bounds = arrays.from_binary_array(column)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def pieces(self, overlap: int | None) -> Iterator[tuple[TextBuffer, np.ndarray]]:
        """Yield bounded-size chunks that overlap by ``overlap`` bytes, or the whole buffer if ``overlap`` is None.

        Each chunk has a row for every text, and is paired with each row's start offset in its original text.
        """
        num_chunks = (
            1 if overlap is None else max(round(len(self.data) / SLICE_BYTES), 1)
        )
        for start, end in pairwise(
            len(self.data) * np.arange(num_chunks + 1) // num_chunks
        ):
            chunk = copy(self)
            chunk.data = self.data[start : end + (overlap or 0)]
            chunk.bounds = np.clip(self.bounds - start, 0, len(chunk.data))
            yield chunk, np.maximum(start - self.bounds[:-1], 0)

    def words(self) -> ByteSpans:
        """Return word spans, splitting on space, tab, line feed, vertical tab, form feed and carriage return."""
        return self._between((self.data == 32) | (self.data - np.uint8(9) <= 4))

    def terms(self) -> ByteSpans:
        """Lowercase A to Z in this buffer, and return the spans of digits, letters and non-ASCII bytes."""
        self.data = self.data + (self.data - np.uint8(ord("A")) < 26) * np.uint8(32)
        is_digit = self.data - np.uint8(ord("0")) < 10
        is_letter = self.data - np.uint8(ord("a")) < 26
        return self._between(~(is_digit | is_letter | (self.data > 127)))

    def lines(self) -> ByteSpans:
        """Return the spans of non-empty lines."""
        return self._between(self.data == 10)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        lengths = ends - starts
        totals = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_spans] - 1) >> 3
        block_indices = concat_ranges(1, extra_blocks)
        offsets = np.repeat(starts[long_spans], extra_blocks) + 8 * block_indices
        values = (
            uint64_view[offsets]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_spans], extra_blocks) - offsets, 8)
            ]
        )
        totals[long_spans] += arrays.row_sums(
            mix64(salt_hashes(values, block_indices)), counts_to_bounds(extra_blocks)
        )
        return mix64(salt_hashes(totals, lengths))

    def stretches(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a row of ``width`` bytes for each start offset, zero-padded beyond either end of the buffer."""
        padded = np.pad(self.data, width)
        windows = np.ndarray(len(self.data) + width + 1, f"V{width}", padded, strides=1)
        return windows[starts + width].view(np.uint8).reshape(-1, width)

    def stretch_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Compute a 64-bit hash of the ``width`` bytes at each start offset."""
        lanes = self.stretches(starts, -(-width // 8) * 8).view("<u8")
        lanes[:, -1] &= _LOW_BYTE_MASKS[(width - 1) % 8 + 1]
        return arrays.row_hashes(lanes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, and their per-text bounds.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        words = self.words()
        text_starts = words.bounds[:-1] + np.arange(len(self)) * width
        padded_hashes = np.zeros(len(words.starts) + len(self) * width, np.uint64)
        padded_hashes[concat_ranges(text_starts, words.counts)] = self.hashes(
            words.starts, words.ends
        )
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        return mix64(
            arrays.rolling_hashes(padded_hashes, width)[
                concat_ranges(text_starts, counts)
            ]
        ), counts_to_bounds(counts)

    def _between(self, is_separator: np.ndarray) -> ByteSpans:
        is_boundary = np.ones(len(is_separator) + 1, bool)
        is_boundary[1:-1] = is_separator[1:] | is_separator[:-1]
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & ~is_separator)
        return ByteSpans(
            starts,
            np.flatnonzero(is_boundary[1:] & ~is_separator) + 1,
            np.searchsorted(starts, self.bounds),
        )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a text column into slices of whole rows, about ``target_bytes`` each, to bound working memory."""
    offsets = counts_to_bounds(
        pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(_ROW_BYTES)
    )
    slice_starts = np.flatnonzero(
        np.diff(offsets[:-1] // target_bytes, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to a ``TextBuffer`` and any extra columns, one slice at a time."""

    def apply_kernel(texts: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        results = [
            kernel(
                TextBuffer(texts[row_slice]), *[col[row_slice] for col in extra_cols]
            )
            for row_slice in iter_text_slices(texts)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_kernel, return_type)

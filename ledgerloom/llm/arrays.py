"""NumPy and Arrow utilities for batches of variable-length rows.

Rows are stored contiguously in a flat array, where row ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def salt_hashes(hashes: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Salt hashes so that equal inputs stay equal only if their salts match."""
    return hashes + salt.astype(np.uint64) * GOLDEN_RATIO_64


def row_hashes(matrix: np.ndarray) -> np.ndarray:
    """Hash each row of a matrix of 64-bit integers."""
    hashes = np.zeros(len(matrix), np.uint64)
    for column in matrix.T:
        hashes ^= column
        for multiplier in HASH_MULTIPLIERS:
            hashes *= multiplier
            hashes ^= hashes >> 32
    return hashes


def rolling_hashes(
    values: np.ndarray, width: int, multiplier: np.uint64 = HASH_MULTIPLIERS[0]
) -> np.ndarray:
    """Hash the window of ``width`` input hashes starting at each position, zero-padding the end."""
    hashes = np.concatenate([values, np.zeros(width - 1, np.uint64)])
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        head = hashes[:-step]
        hashes = (head ^ (head >> 29)) * multiplier + hashes[step:]
        covered += step
    return hashes


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_bounds(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Empty rows sum to 0."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    return np.diff(
        np.concatenate(
            [np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)]
        )[offsets]
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def run_minimum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value of its run."""
    return np.repeat(np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets))


def distinct_by_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each row, their row offsets and their counts within the row."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    runs = run_bounds(values, row_indices(offsets))
    return values[runs[:-1]], np.searchsorted(runs, offsets), np.diff(runs)


def isin_sorted(hashes: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes present in the sorted array ``lookup``."""
    prefilter = np.zeros(1 << 20, bool)
    low_bits = (1 << 20) - 1
    prefilter[lookup.view(np.int64) & low_bits] = True
    found = prefilter[hashes.view(np.int64) & low_bits]
    candidates = hashes[found]
    found[found] = (
        lookup[np.minimum(np.searchsorted(lookup, candidates), len(lookup) - 1)]
        == candidates
    )
    return found


def is_duplicated(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate hashes, including their first occurrence."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    duplicated = np.zeros(len(hashes), bool)
    pairs = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    duplicated[order[pairs]] = duplicated[order[pairs + 1]] = True
    return duplicated


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each row. Return sorted starts, ends and rows."""
    row_prefix = rows.astype(np.int64) << 32
    starts = np.sort(starts + row_prefix)
    ends = np.sort(ends + row_prefix)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts & 0xFFFFFFFF, ends & 0xFFFFFFFF, starts >> 32


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open span."""
    starts, ends, _ = merge_spans(starts, ends, np.zeros(len(starts), np.int64))
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert flat values and row offsets to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_values(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into its elements and their row indices. Null lists are treated as empty."""
    counts = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(), row_indices(counts_to_bounds(counts))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each row."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )

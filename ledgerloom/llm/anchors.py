"""Remove duplicate word sequences using difference-cover anchors.

A difference cover is a set of residues such that every residue is the difference of two members. For any two
identical windows, there is therefore an offset below the period at which both align with a cover position. Only
the short n-grams at those positions, the anchors, are hashed and shuffled: 4 in 13 for 20-word windows.
Each duplicated anchor is then extended to the full windows that contain it, and those are compared by
128-bit digest. The cover follows Burkhardt and Kärkkäinen (2003).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.llm import arrays
from ledgerloom.llm.corpus import Rows
from ledgerloom.llm.repeats import (
    ORIGIN_FIELDS,
    KeyedRecords,
    RepeatSearch,
    DocumentSlice,
    read_spans,
    build_span_column,
)
from ledgerloom.llm.texts import ByteSpans, TextBuffer, make_text_udf

MIN_ANCHOR_WORDS = 8

# Perfect difference sets keyed by period. These are the sparsest possible covers.
_PERFECT_DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
_WINDOW_DTYPE = np.dtype([*ORIGIN_FIELDS, ("content", "<u8", 2)])
_BYTES_PER_WORD = 5
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or the same id and a smaller word position, so duplicate rows all get
    the same result. Windows are matched on the original input, and texts shorter than ``window`` are unchanged.
    Adds ``n_words``, ``n_removed``, the half-open word spans ``removed``, and ``kept_text``, in which each
    remaining word keeps its trailing whitespace. See the package docstring for nulls and other edge cases.
    """
    if window < 1:
        raise ValueError("window must be positive")
    rows = Rows(docs)
    cover = DifferenceCover.for_window(window)
    spacing = cover.period / len(cover.residues)
    search = RepeatSearch(
        _WINDOW_DTYPE,
        1 / spacing / _BYTES_PER_WORD,
        spacing,
        cover.landmarks,
        cover.extend,
        _is_duplicate_window,
    )
    matches = search.run(rows)
    deduped = matches.withColumn(
        "cut",
        make_text_udf(_remove_word_spans, _RESULT_SCHEMA)(rows.text, "starts", "ends"),
    )
    return rows.restore(
        deduped,
        **{name: col("cut")[name] for name in deduped.schema["cut"].dataType.names},
    )


@dataclass(frozen=True)
class DifferenceCover:
    """The word positions, modulo ``period``, at which anchors start."""

    window: int
    period: int
    residues: tuple[int, ...]

    @classmethod
    def for_window(cls, window: int) -> DifferenceCover:
        """Return the sparsest cover whose anchors are still long enough to be rare."""
        period = max(
            p
            for p in _PERFECT_DIFFERENCE_COVERS
            if p <= max(1, window - MIN_ANCHOR_WORDS + 1)
        )
        return cls(window, period, _PERFECT_DIFFERENCE_COVERS[period])

    def landmarks(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        words = texts.words()
        anchors, positions, _ = self._anchors(
            words, texts.hashes(words.starts, words.ends)
        )
        return anchors, np.searchsorted(positions, words.bounds)

    def extend(self, documents: DocumentSlice) -> Iterator[KeyedRecords]:
        """Yield records for all windows that contain an anchor duplicated within or across documents."""
        words = documents.texts.words()
        hashes = documents.texts.hashes(words.starts, words.ends)
        anchors, positions, rows = self._anchors(words, hashes)
        is_candidate = (
            documents.is_shared(anchors, rows) | arrays.is_duplicated(anchors)
        ) & (words.counts >= self.window)[rows]
        rows = rows[is_candidate]
        offsets = positions[is_candidate] - words.bounds[rows]
        last_window_start = words.counts[rows] - self.window
        span_starts, span_ends, rows = arrays.merge_spans(
            np.maximum(offsets - self.period + 1, 0),
            np.minimum(offsets, last_window_start) + 1,
            rows,
        )
        rows = np.repeat(rows, span_ends - span_starts)
        starts = arrays.concat_ranges(span_starts, span_ends - span_starts)
        records = documents.records(_WINDOW_DTYPE, rows, starts, self.window)
        for i, multiplier in enumerate(arrays.HASH_MULTIPLIERS):
            digests = arrays.rolling_hashes(hashes, self.window, multiplier)
            records["content"][:, i] = digests[words.bounds[rows] + starts]
        yield arrays.mix64(records["content"][:, 0]), records

    def _anchors(
        self, words: ByteSpans, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, starting word position and row index of each anchor."""
        length = self.window - self.period + 1
        positions, bounds = words.windows(length)
        rows = arrays.row_indices(bounds)
        residue_mask = np.isin(np.arange(self.period), self.residues)
        is_anchor = np.tile(residue_mask, math.ceil(words.counts.max() / self.period))[
            positions - words.bounds[rows]
        ]
        positions = positions[is_anchor]
        return (
            arrays.mix64(arrays.rolling_hashes(hashes, length)[positions]),
            positions,
            rows[is_anchor],
        )


def _is_duplicate_window(windows: np.ndarray) -> np.ndarray:
    """Flag windows whose digest matches a window with a smaller id, or with the same id and a smaller start."""
    high, low = windows["content"].T
    order = np.argsort(high)
    group_bounds = arrays.run_bounds(high[order], low[order])
    if len(group_bounds) != len(arrays.run_bounds(high[order])):
        order = np.lexsort((low, high))
        group_bounds = arrays.run_bounds(high[order], low[order])
    ids = windows["id"][order]
    starts = windows["start"][order]
    in_later_doc = ids > arrays.run_minimum(ids, group_bounds)
    first_start = arrays.run_minimum(
        np.where(in_later_doc, np.iinfo(np.int32).max, starts), group_bounds
    )
    is_duplicate = np.empty(len(windows), bool)
    is_duplicate[order] = in_later_doc | (starts > first_start)
    return is_duplicate


def _remove_word_spans(
    texts: TextBuffer, starts: pa.ListArray, ends: pa.ListArray
) -> pa.StructArray:
    span_starts, span_ends, rows = read_spans(starts, ends)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    words = texts.words()
    word_starts = np.append(words.starts, len(texts.data))
    byte_starts = word_starts[words.bounds[rows] + span_starts]
    byte_ends = np.minimum(
        word_starts[words.bounds[rows] + span_ends], texts.bounds[rows + 1]
    )
    kept_text = arrays.to_binary_array(
        texts.data[~arrays.span_mask(byte_starts, byte_ends, len(texts.data))],
        texts.bounds - arrays.counts_to_bounds(byte_ends - byte_starts)[bounds],
    )
    columns = [
        words.counts,
        arrays.row_sums(span_ends - span_starts, bounds),
        build_span_column(span_starts, span_ends, bounds),
    ]
    return pa.StructArray.from_arrays(
        [*columns, kept_text.view(pa.string())],
        ["n_words", "n_removed", "removed", "kept_text"],
    )

"""Detect license names and fuzzy-match license notices using n-gram diagonal voting.

Every word k-gram of every text is hashed and joined to its positions in the templates. Each hit votes for a diagonal:
its position in the text minus its position in the template. An exact match puts all its votes on one diagonal, while
each inserted or deleted word shifts the remaining votes to an adjacent one, so nearby diagonals are merged into bands.
A band with enough votes becomes a candidate span, which is verified against the actual words.

An edit removes at most k votes, and k is chosen per template so that some always remain (Jokinen and Ukkonen 1991).
Voting therefore has no false negatives, and verification removes all false positives.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from ledgerloom.llm import arrays
from ledgerloom.llm.corpus import LookupTable, Rows
from ledgerloom.llm.license_templates import TEMPLATES, LicenseTemplate
from ledgerloom.llm.texts import ByteSpans, TextBuffer, iter_text_slices, make_text_udf
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.sources.tables import literal_table

# Allowed values of k. Each one in use costs one hash per word of the corpus.
NGRAM_SIZES = (4, 2, 1)
NGRAMS_PER_ROW = 1 << 16

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "template": pa.int32(),
            "label": pa.string(),
            "score": pa.float64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Add ``n_words``, the license ``matches``, their sorted distinct ``labels`` and the best ``score`` (0 if none).

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lower-cased. Each match has the
    half-open word span from ``start`` to ``end``, the ``template`` index, the template's ``label``, and a ``score`` of
    1 minus the edit distance per template word. A template that allows no edits matches every occurrence, including
    overlapping ones. For other templates, overlaps are resolved by best score, then earliest position. See the package
    documentation for edge cases.
    """
    rows = Rows(docs)
    patterns = [_CompiledTemplate.of(template) for template in templates]
    keyed_df = rows.frame.withColumn("key", xxhash64(rows.id, rows.text))
    spans = LookupTable(
        _find_candidate_spans(
            keyed_df.select("key", rows.text.alias("text")), patterns
        ),
        "license-spans",
    )

    def verify_spans(
        texts: TextBuffer, candidate_spans: pa.ListArray
    ) -> pa.StructArray:
        words = texts.terms()
        matches = [[] for _ in range(len(texts))]
        for row, template_id, start, end in _merge_candidate_spans(
            candidate_spans, words, len(patterns)
        ):
            pattern = patterns[template_id]
            span_words = _extract_words(
                texts, words, words.bounds[row] + start, words.bounds[row] + end
            )
            for match_start, match_end, score in pattern.find(span_words):
                matches[row].append(
                    (
                        start + match_start,
                        start + match_end,
                        template_id,
                        pattern.label,
                        score,
                    )
                )
        return pa.StructArray.from_arrays(
            [words.counts, pa.array(map(sorted, matches), _MATCHES_TYPE)],
            ["words", "found"],
        )

    verify_udf = make_text_udf(
        verify_spans,
        f"words long, found {from_arrow_type(_MATCHES_TYPE).simpleString()}",
    )
    scanned_df = _with_candidate_spans(keyed_df, rows.text, spans, patterns).withColumn(
        "scan", verify_udf(rows.text, "spans")
    )
    return rows.restore(
        scanned_df,
        n_words=col("scan.words"),
        matches=col("scan.found"),
        labels=array_sort(array_distinct("scan.found.label")),
        score=coalesce(array_max("scan.found.score"), lit(0.0)),
    )


class _CompiledTemplate(NamedTuple):
    """A tokenised template with its maximum ``edits``, n-gram size ``k`` and the minimum ``votes`` for a match."""

    label: str
    words: list[bytes]
    edits: int
    k: int
    votes: int
    grams: list[int]

    @classmethod
    def of(cls, template: LicenseTemplate) -> _CompiledTemplate:
        texts = TextBuffer(pa.array([template.text], pa.string()))
        words = texts.terms()
        num_words = len(words.starts)
        if not (num_words and 0 <= template.tolerance < 1):
            raise ValueError(
                f"The template for {template.label} needs words, and a tolerance from 0 to below 1"
            )
        max_edits = math.floor(template.tolerance * num_words)
        k = next(k for k in NGRAM_SIZES if num_words >= k * (max_edits + 1))
        ngrams = _hash_ngrams(texts.hashes(words.starts, words.ends), words, k)[
            0
        ].tolist()
        return cls(
            template.label,
            _extract_words(texts, words, 0, num_words),
            max_edits,
            k,
            len(ngrams) - k * max_edits,
            ngrams,
        )

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """Yield the start, end and score of each match in ``words``."""
        template_length = len(self.words)
        is_matched = np.zeros(len(words), bool)
        end_distances = enumerate(_edit_distances(self.words, words, anchored=False), 1)
        for distance, end in sorted(
            (distance, end) for end, distance in end_distances if distance <= self.edits
        ):
            start = end - template_length
            if distance:
                reversed_words = words[max(start - distance, 0) : end][::-1]
                start = (
                    end
                    - 1
                    - list(
                        _edit_distances(self.words[::-1], reversed_words, anchored=True)
                    ).index(distance)
                )
            if not (self.edits and is_matched[start:end].any()):
                is_matched[start:end] = True
                yield start, end, 1 - distance / template_length


def _find_candidate_spans(
    texts: DataFrame, patterns: Sequence[_CompiledTemplate]
) -> DataFrame:
    """Return the word ``spans`` where a template may match, per ``key``. Keys without candidates are omitted."""
    ngram_sizes = sorted({pattern.k for pattern in patterns})

    def extract_ngram_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            text_buffer = TextBuffer(sub_batch["text"])
            words = text_buffer.terms()
            hashes = text_buffer.hashes(words.starts, words.ends)
            for ngrams, bounds in (_hash_ngrams(hashes, words, k) for k in ngram_sizes):
                chunk_counts = -(-np.diff(bounds) // NGRAMS_PER_ROW)
                rows = arrays.row_indices(arrays.counts_to_bounds(chunk_counts))
                offsets = arrays.concat_ranges(0, chunk_counts) * NGRAMS_PER_ROW
                ngram_lists = arrays.to_list_array(
                    ngrams, np.append(bounds[rows] + offsets, bounds[-1])
                )
                yield pa.record_batch(
                    {
                        "key": sub_batch["key"].take(rows),
                        "first": offsets,
                        "grams": ngram_lists,
                    }
                )

    band_keys = ("key", "template", "size", "edits", "needed")
    diagonal_window = Window.partitionBy(*band_keys).orderBy("diagonal")
    starts_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "edits"
    )
    return (
        texts.mapInArrow(
            extract_ngram_hashes, "key long, first long, grams array<long>"
        )
        .select("key", "first", posexplode("grams").alias("index", "gram"))
        .join(_build_template_ngrams(texts.sparkSession, patterns), "gram")
        .groupBy(*band_keys, expr("first + index - place AS diagonal"))
        .agg(count("*").alias("votes"))
        .where("edits > 0 OR votes >= needed")
        .repartition("key")
        .withColumn("apart", starts_new_band)
        .withColumn("band", count_if("apart").over(diagonal_window))
        .groupBy(*band_keys, "band")
        .agg(
            expr("sum(votes) AS votes"),
            expr("min(diagonal) AS low"),
            expr("max(diagonal) AS high"),
        )
        .where("votes >= needed")
        .groupBy("key")
        .agg(
            expr(
                "collect_list(struct(template, low - edits AS start, high + size + edits AS end)) AS spans"
            )
        )
    )


def _with_candidate_spans(
    keyed_df: DataFrame,
    text: Column,
    spans: LookupTable,
    patterns: Sequence[_CompiledTemplate],
) -> DataFrame:
    """Add each text's ``spans``. If the join needs a shuffle, texts with no n-gram hit skip it and get null spans."""
    if spans.small:
        return spans.onto(keyed_df, ["key"], "key", "left")
    ngram_sizes = {pattern.k for pattern in patterns}
    ngrams_by_size = {
        k: np.unique(
            [ngram for pattern in patterns if pattern.k == k for ngram in pattern.grams]
        )
        for k in ngram_sizes
    }

    def contains_template_ngram(texts: TextBuffer) -> pa.Array:
        words = texts.terms()
        votes = np.zeros(len(texts), np.int64)
        hashes = texts.hashes(words.starts, words.ends)
        for k, template_ngrams in ngrams_by_size.items():
            ngrams, bounds = _hash_ngrams(hashes, words, k)
            votes += arrays.row_sums(
                arrays.isin_sorted(ngrams, template_ngrams), bounds
            )
        return pa.array(votes > 0)

    has_hit = make_text_udf(contains_template_ngram, "boolean")(text)
    candidates_df = spans.onto(keyed_df.where(has_hit), ["key"], "key", "left")
    return candidates_df.unionByName(keyed_df.where(~has_hit), allowMissingColumns=True)


def _build_template_ngrams(
    spark: SparkSession, patterns: Sequence[_CompiledTemplate]
) -> DataFrame:
    rows = [
        (ngram, position, template_id, len(pattern.words), pattern.edits, pattern.votes)
        for template_id, pattern in enumerate(patterns)
        for position, ngram in enumerate(pattern.grams)
    ]
    ngrams_df = literal_table(
        spark,
        rows,
        "gram long, place int, template int, size int, edits int, needed int",
    )
    return broadcast_if_small(ngrams_df, len(rows))


def _hash_ngrams(
    hashes: np.ndarray, words: ByteSpans, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling hash of each ``k``-word n-gram within a text, and the bounds of each text's hashes."""
    starts, bounds = words.windows(k)
    return arrays.rolling_hashes(hashes, k)[starts].view(np.int64), bounds


def _merge_candidate_spans(
    spans: pa.ListArray, words: ByteSpans, num_templates: int
) -> Iterator[tuple[int, int, int, int]]:
    """Clip spans to their text and merge overlaps per row and template, returning ``(row, template, start, end)``."""
    rows = arrays.row_indices(
        arrays.counts_to_bounds(spans.value_lengths().fill_null(0).to_numpy())
    )
    template_ids, starts, ends = (
        field.to_numpy() for field in spans.flatten().flatten()
    )
    group_keys, group_ids = np.unique(
        rows * num_templates + template_ids, return_inverse=True
    )
    starts, ends, group_ids = arrays.merge_spans(
        *(np.clip(offsets, 0, words.counts[rows]) for offsets in (starts, ends)),
        group_ids,
    )
    return zip(
        *(
            column.tolist()
            for column in (
                *np.divmod(group_keys[group_ids], num_templates),
                starts,
                ends,
            )
        ),
        strict=True,
    )


def _extract_words(
    texts: TextBuffer, words: ByteSpans, start_word: int, end_word: int
) -> list[bytes]:
    byte_ranges = zip(
        words.starts[start_word:end_word].tolist(),
        words.ends[start_word:end_word].tolist(),
        strict=True,
    )
    return [texts.data[start:end].tobytes() for start, end in byte_ranges]


def _edit_distances(
    pattern: Sequence[bytes], words: Sequence[bytes], anchored: bool
) -> Iterator[int]:
    """For each word, yield the minimum edit distance between ``pattern`` and any span ending at that word.

    If ``anchored``, the span must start at the first word. Uses the bit-parallel algorithm of Myers (1999), which
    stores each column of the distance matrix as bit vectors of positive and negative deltas.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    distance = len(pattern)
    full_mask = (1 << len(pattern)) - 1
    vert_pos = full_mask
    vert_neg = 0
    last_bit = len(pattern) - 1
    for word in words:
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        horiz_pos = horiz_pos << 1 | anchored
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance

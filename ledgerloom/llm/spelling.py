"""Clustering of a vocabulary's spelling variants under their most frequent forms.

Two words are neighbours if their Levenshtein distance, in code points, is 1. Each word's candidate edits are generated
as rolling hashes, without building the strings, and probed against the Bloom filter for their length. Only the few
positives are shuffled, into an exact join with the vocabulary that removes false positives. Deletions and substitutions
with a smaller code point are sufficient, since the inverse edits are covered by the other word of the pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    regexp_extract_all,
    split,
    struct,
    when,
)

from ledgerloom.llm import arrays
from ledgerloom.llm.bloom import FilterSlice, ShardLayout
from ledgerloom.llm.corpus import LookupTable, Rows, ascii_lower, written
from ledgerloom.llm.texts import iter_text_slices

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_POSITIONS_PER_CHUNK = 1 << 16
_HASH_BASE = arrays.HASH_MULTIPLIERS[0]
_HASH_BASE_INVERSE = np.uint64(pow(int(_HASH_BASE), -1, 1 << 64))
_EDITS_SCHEMA = "word string, n long, place int, letter string"


def extract_word_occurrences(
    docs_df: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and the ASCII-lowercased ``word`` for each match of ``pattern``. Null texts yield no rows."""
    rows = Rows(docs_df)
    matches = explode(regexp_extract_all(rows.text, lit(pattern), 0))
    occurrences_df = rows.frame.select(
        rows["doc_id"].alias("doc_id"), matches.alias("word")
    )
    return occurrences_df.withColumn("word", ascii_lower(col("word")))


def cluster_spelling_variants(
    occurrences_df: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` >= ``min_count``.

    ``n_near`` is the number of neighbours. The most frequent neighbour, with ties broken by code point order, is the
    word's ``form`` if its count ``form_n`` is at least ``ratio`` times the word's; otherwise both are null. Resolving
    forms transitively gives the ``root``, which identifies the cluster. Duplicate rows are all counted, null words and
    other columns are ignored, there is no maximum word length, and empty input yields no rows.
    """
    if not (ratio > 1 and min_length > 0):
        raise ValueError(
            "ratio must be above 1, so that forms cannot go in circles, and min_length positive"
        )
    rows = Rows(occurrences_df)
    vocab_df = written(
        rows.frame.select(rows["word"].cast("string").alias("word"))
        .where(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
        .where(col("n") >= min_count)
        .withColumns(
            {"length": length("word"), "hash": arrow_udf(_hash_words, "long")("word")}
        ),
        "vocabulary",
    )
    symmetric_pairs_sql = "stack(2, word, n, near, near_n, near, near_n, word, n) AS (word, n, near, near_n)"
    placeholders_df = vocab_df.selectExpr(
        "word", "n", "string(null) AS near", "0L AS near_n"
    )
    neighbours_df = placeholders_df.union(
        _find_similar_word_pairs(vocab_df).selectExpr(symmetric_pairs_sql)
    )
    best_form = F.min(
        when(
            col("near_n") >= col("n") * ratio, struct(-col("near_n"), "near", "near_n")
        )
    )
    agg_exprs = (
        count("near").alias("n_near"),
        best_form["near"].alias("form"),
        best_form["near_n"].alias("form_n"),
    )
    forms_df = written(neighbours_df.groupBy("word", "n").agg(*agg_exprs), "forms")
    resolved_df = _resolve_root_forms(forms_df).onto(forms_df, ["form"], "word", "left")
    return resolved_df.select(
        "word",
        "form",
        coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_root_forms(forms_df: DataFrame) -> LookupTable:
    """Resolve the ``root`` of each non-root ``form`` by pointer jumping, which doubles the depth covered per pass."""
    referenced_forms_df = forms_df.selectExpr("form AS word").distinct().hint("merge")
    edges_df = (
        forms_df.where("form IS NOT NULL")
        .join(referenced_forms_df, "word")
        .selectExpr("word AS form", "form AS root")
    )
    while True:
        root_lookup = LookupTable(edges_df, "roots")
        next_hop_df = root_lookup.onto(
            root_lookup.frame, ["root"], "form", "left", form="root", root="further"
        )
        if not next_hop_df.where("further IS NOT NULL").count():
            return root_lookup
        edges_df = next_hop_df.selectExpr("form", "coalesce(further, root) AS root")


def _find_similar_word_pairs(vocab_df: DataFrame) -> DataFrame:
    """Return each pair of neighbours once, using one vocabulary join regardless of the number of filter parts."""
    # Both collects stay small: k distinct lengths require k * k / 2 letters, and Unicode bounds the alphabet.
    shards = ShardLayout.for_words(dict(vocab_df.groupBy("length").count().collect()))
    letters_df = vocab_df.select(explode(array_distinct(split("word", "")))).distinct()
    alphabet = sorted(letter for (letter,) in letters_df.collect())
    candidate_dfs = [
        _find_bloom_matches(vocab_df, shards, part, alphabet) for part in shards.parts()
    ]
    candidates_df = reduce(
        DataFrame.union,
        candidate_dfs,
        vocab_df.selectExpr("word", "n", "word AS near").where("false"),
    )
    return candidates_df.join(
        vocab_df.selectExpr("word AS near", "n AS near_n").hint("merge"), "near"
    )


def _find_bloom_matches(
    vocab_df: DataFrame, shards: ShardLayout, part: range, alphabet: list[str]
) -> DataFrame:
    """Return each word with its candidate edits (``near``) that test positive in one part of the Bloom filters."""
    sc, (min_length, max_length) = (
        vocab_df.sparkSession.sparkContext,
        shards.lengths_in(part),
    )
    # Broadcast the raw array: unlike task closures, broadcast variables do not ship class definitions.
    broadcast_bits = sc.broadcast(FilterSlice.build(vocab_df, shards, part).bits)

    def probe_bloom_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codes = np.array([ord(letter) for letter in alphabet], np.uint64)
        letters = pa.array([*alphabet, ""])
        bloom = FilterSlice(part.start, broadcast_bits.value)
        for words in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["word"])
        ):
            for word_indices, positions, letter_indices in _generate_candidate_edits(
                _EncodedWords(words["word"]), codes, shards, bloom
            ):
                columns = [
                    *words.take(word_indices).columns,
                    positions.astype(np.int32),
                    letters.take(letter_indices),
                ]
                yield pa.record_batch(columns, ["word", "n", "place", "letter"])

    probe_df = vocab_df.where(col("length").between(min_length, max_length + 1)).select(
        "word", "n"
    )
    edits_df = probe_df.mapInArrow(probe_bloom_filter, _EDITS_SCHEMA)
    candidates_df = written(
        edits_df.selectExpr("word", "n", "overlay(word, letter, place + 1, 1) AS near"),
        "likely-edits",
    )
    broadcast_bits.destroy()
    return candidates_df


class _EncodedWords:
    """Code points and polynomial hashes for a batch of non-empty words."""

    def __init__(self, words: pa.Array) -> None:
        self.codes = np.frombuffer(
            arrays.from_binary_array(words)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        self.lengths = pc.utf8_length(words).to_numpy()
        self.bounds = arrays.counts_to_bounds(self.lengths)
        self.powers = np.cumprod(np.full(self.lengths.max(), _HASH_BASE))
        self.sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(
            self.powers[arrays.concat_ranges(0, self.lengths)] * self.codes,
            out=self.sums[1:],
        )
        self.hashes = np.diff(self.sums[self.bounds])


def _hash_words(words: pa.Array) -> pa.Array:
    return pa.array(
        np.concatenate(
            [
                _EncodedWords(words[row_slice]).hashes
                for row_slice in iter_text_slices(words)
            ]
        ).view(np.int64)
    )


def _generate_candidate_edits(
    words: _EncodedWords, alphabet: np.ndarray, shards: ShardLayout, bloom: FilterSlice
) -> Iterator[np.ndarray]:
    """Yield the word indices, positions and letter indices of the edits that pass the Bloom filter.

    A letter index of ``len(alphabet)`` denotes a deletion.
    """
    for chunk_start in range(0, len(words.codes), _POSITIONS_PER_CHUNK):
        # Sort by code point so that the positions where a letter can be substituted form a contiguous suffix.
        offsets = chunk_start + np.argsort(
            words.codes[chunk_start : chunk_start + _POSITIONS_PER_CHUNK], kind="stable"
        )
        word_indices = np.searchsorted(words.bounds, offsets, "right") - 1
        codes, positions, lengths = (
            words.codes[offsets],
            offsets - words.bounds[word_indices],
            words.lengths[word_indices],
        )
        prefix_hashes = words.sums[offsets] - words.sums[words.bounds[word_indices]]
        suffix_hashes = (
            words.sums[words.bounds[word_indices + 1]] - words.sums[offsets + 1]
        )

        partial_hashes, powers, extents = (
            prefix_hashes + suffix_hashes,
            words.powers[positions],
            shards.extents(lengths),
        )
        matches = [
            start
            + bloom.positives(
                partial_hashes[start:] + powers[start:] * letter, extents[:, start:]
            )
            for letter, start in zip(
                alphabet, np.searchsorted(codes, alphabet, "right"), strict=True
            )
        ]
        # Deleting any letter in a run of identical letters gives the same word, so only delete the first.
        deletions = bloom.positives(
            prefix_hashes + suffix_hashes * _HASH_BASE_INVERSE,
            shards.extents(lengths - 1),
        )
        matches.append(
            deletions[
                (positions[deletions] == 0)
                | (words.codes[offsets[deletions] - 1] != codes[deletions])
            ]
        )
        match_indices = np.concatenate(matches)
        letter_indices = arrays.row_indices(
            arrays.counts_to_bounds([len(hits) for hits in matches])
        )
        yield np.stack(
            [word_indices[match_indices], positions[match_indices], letter_indices]
        )

"""Tests for spelling variant clustering against an all-pairs reference. All words are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import bloom
from ledgerloom.llm.bloom import FilterSlice, ShardLayout
from ledgerloom.llm.spelling import cluster_spelling_variants, extract_word_occurrences
from tests.llm.corpora import bag, documents, with_conflicting_columns


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    prefix_length = next(
        (index for index, (x, y) in enumerate(zip(a, b, strict=False)) if x != y),
        len(a),
    )
    return a[prefix_length + (len(a) == len(b)) :] == b[prefix_length + 1 :]


def reference_groups(occurrences, min_length=5, min_count=3):
    counts = {
        w: n
        for w, n in Counter(occurrences).items()
        if w and len(w) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbours[word]
    }
    parents = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return Counter(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def actual_groups(spark, occurrences, **options):
    words_df = with_conflicting_columns(
        documents(spark, [(word,) for word in occurrences], "word string")
    )
    return bag(
        cluster_spelling_variants(words_df.selectExpr("*", "9 AS n"), **options), "*"
    )


def test_preferred_spellings_and_roots_match_hand_computed_values(spark):
    counts = {
        "colour": 24,
        "color": 12,
        "colr": 50,
        "coloor": 6,
        "cooloor": 3,
        "bolor": 7,
        "dolor": 12,
        "colon": 2,
    }
    assert actual_groups(spark, Counter(counts).elements()) == Counter(
        [
            ("colour", None, "colour", 24, 2, None),
            ("color", "colour", "colour", 12, 4, 24),
            ("coloor", "colour", "colour", 6, 3, 24),
            ("cooloor", "coloor", "colour", 3, 1, 6),
            ("bolor", None, "bolor", 7, 2, None),
            ("dolor", None, "dolor", 12, 2, None),
        ]
    )


def test_dense_vocabulary_with_chains_ties_and_long_words_matches_reference(spark):
    rng = random.Random(1)
    occurrences = [
        "".join(rng.choices("abÉ🙂\x00", [8, 4, 2, 1, 1], k=rng.randint(0, 6)))
        for _ in range(6000)
    ]
    occurrences += [
        word for step in range(11) for word in ["chain" + "z" * step] * 2**step
    ]
    occurrences += [
        None,
        *["q" * 150_000] * 2,
        "q" * 150_001,
        "q" * 70_000 + "b" + "q" * 79_999,
    ]
    assert actual_groups(
        spark, occurrences, min_length=1, min_count=1
    ) == reference_groups(occurrences, 1, 1)


def test_saturated_bloom_filter_slices_do_not_change_results(
    spark, monkeypatch, no_broadcasts
):
    built_parts = []

    def build_saturated_slice(words, shards, part):
        built_parts.append(part)
        return FilterSlice(
            part.start, np.full((len(part), bloom.LANES), 2**64 - 1, np.uint64)
        )

    monkeypatch.setattr(bloom, "PART_BLOCKS", 7)
    monkeypatch.setattr(FilterSlice, "build", build_saturated_slice)
    rng = random.Random(2)
    occurrences = [
        "".join(rng.choices("abc", [3, 2, 1], k=rng.randint(5, 6))) for _ in range(4000)
    ]
    assert actual_groups(spark, occurrences) == reference_groups(occurrences)
    assert len(built_parts) > 2


def test_each_word_matches_one_bloom_filter_slice_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "PART_BLOCKS", 1500)
    rng = np.random.default_rng(0)
    lengths, (hashes, absent_hashes) = rng.choice([5, 9, 12], 50_000), rng.integers(
        -(2**63), 2**63, (2, 50_000)
    )
    shards = ShardLayout.for_words(Counter(lengths.tolist()))
    words_df = documents(
        spark,
        zip(lengths.tolist(), hashes.tolist(), strict=True),
        "length int, hash long",
    )
    filter_slices = [
        FilterSlice.build(words_df, shards, part) for part in shards.parts()
    ]

    def find_positives(probes, word_lengths):
        return sorted(
            index
            for part in filter_slices
            for index in part.positives(probes, shards.extents(word_lengths))
        )

    assert [len(part.bits) for part in filter_slices] == [
        1500,
        shards.bounds[-1] - 1500,
    ]
    assert find_positives(hashes, lengths) == list(range(50_000))
    assert len(find_positives(absent_hashes, lengths)) < 50
    assert find_positives(hashes, lengths + 1) == []


def test_tokenization_extracts_latin_letter_runs_and_lowercases_only_ascii(spark):
    rows = [
        (1, "Émile's ÜBER-straße×2 Āb"),
        (None, "a A"),
        (2, None),
        (3, ""),
        (None, "a A"),
    ]
    actual = bag(
        extract_word_occurrences(with_conflicting_columns(documents(spark, rows))), "*"
    )
    assert actual == Counter(
        [(1, word) for word in ("Émile", "s", "Über", "straße×", "b")]
        + [(None, "a")] * 4
    )


def test_empty_input_returns_no_groups_and_ratio_must_exceed_one(spark):
    assert actual_groups(spark, []) == Counter()
    with pytest.raises(ValueError, match="ratio"):
        actual_groups(spark, [], ratio=1)

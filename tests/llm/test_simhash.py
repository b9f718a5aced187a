"""Tests for SimHash fingerprints against a per-bit reference, and for table search against an all-pairs scan."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgerloom.llm import simhash
from ledgerloom.llm.texts import TextBuffer
from tests.llm.corpora import (
    bag,
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    smallest_reachable,
    with_conflicting_columns,
)

FINGERPRINTS_SCHEMA = "doc_id long, fingerprint long"


def reference_simhash(text):
    term_counts = Counter(
        TextBuffer(pa.array([text], pa.string())).shingles(5)[0].tolist()
    )
    votes = [
        sum(
            n.bit_length() * (1 if term >> bit & 1 else -1)
            for term, n in term_counts.items()
        )
        for bit in range(64)
    ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_simhash_matches_weighted_per_bit_reference(spark):
    rows = edge_case_rows()
    result_df = documents(spark, rows).select("doc_id", simhash.simhash("text"))
    assert bag(result_df, "*") == Counter(
        (doc_id, reference_simhash(text)) for doc_id, text in rows
    )


def test_similarity_decreases_with_more_edits(spark):
    text = generate_text(0, 2000)
    candidates = [
        text,
        apply_random_edits(text, 1, 5),
        apply_random_edits(text, 1, 200),
        generate_text(1, 2000),
    ]
    df = documents(spark, enumerate(candidates)).orderBy("doc_id")
    scores = [
        row[0]
        for row in df.select(
            simhash.hamming_similarity(
                simhash.simhash("text"), lit(reference_simhash(text))
            )
        ).collect()
    ]
    assert scores == sorted(scores, reverse=True)
    assert scores[0] == 1 and scores[1] > 0.85 and scores[3] < 0.7


@pytest.mark.parametrize(("radius", "cell"), [(3, 256), (5, 4)])
def test_table_search_finds_exactly_the_pairs_within_hamming_radius(
    spark, monkeypatch, radius, cell
):
    monkeypatch.setattr(simhash, "CELL_FINGERPRINTS", cell)
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(30)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(240)
    ]
    fingerprints = [
        to_signed_int64(rng.choice(centres + centres[:1] * 15) ^ mask)
        for mask in flip_masks
    ]
    rows = list(enumerate(fingerprints))
    df = with_conflicting_columns(
        documents(
            spark,
            [*rows, rows[0], (None, fingerprints[0]), (900, None)],
            FINGERPRINTS_SCHEMA,
        )
    )

    expected_pairs = [
        pair
        for pair in combinations(sorted(set(fingerprints)), 2)
        if distance(*pair) <= radius
    ]
    assert bag(simhash.find_near_duplicate_pairs(df, radius), "*") == Counter(
        expected_pairs
    )
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(rows, 2)
        if distance(left, right) <= radius
    ]
    expected_clusters = [
        *smallest_reachable(range(len(rows)), edges).items(),
        (0, 0),
        (None, None),
        (900, 900),
    ]
    assert bag(simhash.with_cluster_ids(df, radius), "doc_id", "class_id") == Counter(
        expected_clusters
    )


def test_empty_input_returns_no_clusters(spark):
    empty_df = documents(spark, []).withColumn("fingerprint", simhash.simhash("text"))
    assert simhash.with_cluster_ids(empty_df).collect() == []


@given(st.sets(st.integers(0, 63), max_size=simhash.MAX_RADIUS))
def test_at_least_one_table_mask_excludes_all_flipped_bits(bits):
    assert any(
        not mask & sum(1 << bit for bit in bits)
        for mask in simhash.build_table_masks(len(bits))
    )

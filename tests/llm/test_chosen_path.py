"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from ledgerloom.llm import chosen_path, queries
from ledgerloom.llm.chosen_path import ChosenPathJoin
from ledgerloom.llm.components import EDGE_SCHEMA, connected_components
from ledgerloom.llm.crowds import possible_partners
from tests.llm.corpora import (
    bag,
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    smallest_reachable,
    with_conflicting_columns,
    words,
)
from tests.support import executed_plan


def shingle_set(text, width):
    tokens = words((text or "").encode().lower().decode())
    return {
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    }


def brute_force_clusters(rows, width, threshold_pct):
    shingle_sets = [(doc_id, shingle_set(text, width)) for doc_id, text in rows]
    pairs = [
        (left, right)
        for (left, a), (right, b) in combinations(shingle_sets, 2)
        if a
        and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    roots = smallest_reachable([doc_id for doc_id, _ in rows], pairs)
    return Counter(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def test_edge_cases_match_brute_force(spark):
    rows = edge_case_rows()
    assert bag(
        ChosenPathJoin().classes(documents(spark, rows)), "*"
    ) == brute_force_clusters(rows, 5, 80)


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    assert bag(
        queries.near_duplicate_classes(spark, sample_dir), "*"
    ) == brute_force_clusters(sample_rows, 3, 85)


def test_links_pairs_at_threshold_but_not_below(spark):
    rows = []
    for pair in range(400):
        tokens = [f"p{pair}w{n}" for n in range(102)]
        rows += [
            (2 * pair, " ".join(tokens)),
            (2 * pair + 1, " ".join(tokens[: 87 - pair % 2])),
        ]
    duplicates_df = (
        ChosenPathJoin(0.85, 3).classes(documents(spark, rows)).where("NOT kept")
    )
    assert sorted(row.doc_id for row in duplicates_df.collect()) == list(
        range(1, 800, 4)
    )


@pytest.mark.parametrize("max_outsiders", [chosen_path.MAX_OUTSIDERS, 0])
def test_oversized_nodes_match_brute_force(spark, monkeypatch, max_outsiders):
    """Compare a dense cluster in a grid of small cells, with many pairs on either side of the threshold."""
    monkeypatch.setattr(chosen_path, "CELL_DOCUMENTS", 16)
    monkeypatch.setattr(chosen_path, "MAX_OUTSIDERS", max_outsiders)
    base_text = generate_text("crowd", 150)
    rng = random.Random(5)
    texts = [apply_random_edits(base_text, n, rng.randint(1, 6)) for n in range(120)]
    texts += [apply_random_edits(text, -n, 2) for n, text in enumerate(texts[:60], 1)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    expected = brute_force_clusters(rows, 3, 85)
    assert 10 < len({root for _, _, root, _ in expected}) < 150
    assert (
        bag(ChosenPathJoin(0.85, 3, node_size=4).classes(documents(spark, rows)), "*")
        == expected
    )


def test_deduplicate_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (None, text),
        (5, apply_random_edits(text, 0, 1)),
        (3, text),
        (3, text),
        (None, other_text),
        (8, None),
        (9, None),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = ChosenPathJoin().deduplicate(input_df)
    assert deduped_df.columns == input_df.columns
    assert bag(deduped_df, "doc_id", "text") == Counter(
        [(3, text), (None, other_text), (8, None), (9, None)]
    )
    null_ids_df = ChosenPathJoin().classes(input_df).where("doc_id IS NULL")
    assert bag(null_ids_df, "component_id", "kept") == Counter(
        [(3, False), (None, True)]
    )


def test_deduplicate_avoids_shuffling_text_when_ids_are_unique(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    deduped_df = ChosenPathJoin().deduplicate(
        documents(
            spark,
            [
                (5, apply_random_edits(text, 0, 1)),
                (3, text),
                (4, text),
                (7, other_text),
            ],
        )
    )
    assert "hashpartitioning" not in executed_plan(deduped_df)
    assert bag(deduped_df, "doc_id", "text") == Counter([(3, text), (7, other_text)])


def test_empty_input_returns_no_clusters(spark):
    assert ChosenPathJoin().classes(documents(spark, [])).collect() == []


def test_tree_count_increases_with_recall_and_depth():
    assert (
        ChosenPathJoin(recall=0.9).trees(8)
        < ChosenPathJoin().trees(8)
        < ChosenPathJoin().trees(16)
    )
    assert ChosenPathJoin(threshold=1).trees(8) == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPathJoin(recall=1)


def test_connected_components_of_path_and_star_graphs_without_broadcasts(
    spark, no_broadcasts
):
    chain = random.Random(1).sample(range(12), 12)
    edges = [*zip(chain, chain[1:], strict=False), *[(900, n) for n in range(100, 140)]]
    roots = connected_components(
        documents(spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA)
    )
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert dict(roots.frame.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def template_pages(count):
    """Return pages that share 80% of their shingles. Every 50th page is a near-duplicate of the previous one."""
    template = " ".join(f"t{n}" for n in range(162))
    page_tokens = [
        [f"p{page - (page % 50 == 49)}w{n}" for n in range(20)] for page in range(count)
    ]
    return [
        (page, " ".join([template, *tokens[:-1], f"end{page}"]))
        for page, tokens in enumerate(page_tokens)
    ]


def test_templated_pages_are_compared_only_with_near_duplicates(spark, monkeypatch):
    probe_counts = []

    def compare_spy(members, *args, compare=chosen_path.compare_in_cells):
        probe_counts.append(members.where("probe").count())
        return compare(members, *args)

    monkeypatch.setattr(chosen_path, "compare_in_cells", compare_spy)
    monkeypatch.setattr(chosen_path, "MAX_OUTSIDERS", 100)
    duplicates_df = (
        ChosenPathJoin(0.85, 3)
        .classes(documents(spark, template_pages(1500)))
        .where("NOT kept")
    )
    assert bag(duplicates_df, "doc_id", "component_id") == Counter(
        (page, page - 1) for page in range(49, 1500, 50)
    )
    assert max(probe_counts) < 100


def test_every_similar_pair_shares_a_candidate_group(spark):
    rng = random.Random(9)
    shingle_sets = [set(rng.sample(range(24), rng.randint(1, 22))) for _ in range(250)]
    rows = [(n, 0, list(shingles)) for n, shingles in enumerate(shingle_sets)]
    input_df = documents(spark, rows, "id long, variant int, shingles array<long>")
    groups = dict(
        possible_partners(input_df, Fraction(4, 5))
        .groupBy("id")
        .agg({"shingle": "collect_set"})
        .collect()
    )
    similar_pairs = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    ]
    assert len(similar_pairs) > 50 and all(
        set(groups[a]) & set(groups[b]) for a, b in similar_pairs
    )

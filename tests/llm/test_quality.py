"""Tests for both quality models using brute-force references, mathematical properties and held-out labels."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import attention, queries
from ledgerloom.llm.attention import AttentionClassifier, ForwardPass, NetworkParams
from ledgerloom.llm.boosting import fit_forest
from ledgerloom.llm.labels import sample_labelled_docs
from ledgerloom.llm.passages import NUM_FEATURES, extract_passage_features
from ledgerloom.llm.quality_rules import QualityRules
from ledgerloom.llm.texts import TextBuffer
from tests.llm.corpora import (
    bag,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[n : n + 8]) for n in range(len(tokens) - 7)]
    counts = Counter(windows)
    n_repeated = len(
        {
            n + offset
            for n, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def held_out_labels(sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    return {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }


def test_classifier_is_accurate_on_held_out_documents(
    spark, sample_dir, sample_rows, held_out_labels
):
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert len(scored) == len(sample_rows)
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored.items()
    )
    assert (
        np.mean(
            [
                scored[doc_id].predicted == label
                for doc_id, label in held_out_labels.items()
            ]
        )
        > 0.97
    )
    assert len({(text, scored[doc_id].score) for doc_id, text in sample_rows}) == len(
        {text for _, text in sample_rows}
    )
    assert not held_out_labels.keys() & {
        row.doc_id for row in queries.read_training_labels(spark, sample_dir).collect()
    }


def test_attention_is_highest_on_corrupted_passage(spark):
    rng, rows, corrupted = random.Random(0), [], {}
    for doc_id in range(300):
        tokens = words(generate_text(doc_id, 64 * 10))
        if doc_id % 2:
            corrupted[doc_id] = index = rng.randrange(10)
            tokens[64 * index : 64 * index + 64] = [
                word.upper() for word in tokens[64 * index : 64 * index + 64]
            ]
        rows.append((doc_id, " ".join(tokens)))
    docs_df = documents(spark, rows)
    labels_df = documents(spark, [(n, 1 - n % 2) for n in range(200)], LABELS_SCHEMA)
    predictions = (
        AttentionClassifier.fit(docs_df, labels_df)
        .score(docs_df.where("doc_id >= 200"))
        .collect()
    )
    assert all(
        (row.score >= 0.5) == (row.doc_id not in corrupted) for row in predictions
    )
    assert all(
        np.argmax(row.attention) == corrupted[row.doc_id]
        for row in predictions
        if row.doc_id in corrupted
    )
    assert [sum(row.attention) for row in predictions] == pytest.approx([1] * 100)


def test_cross_entropy_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = NetworkParams(
        *[
            rng.normal(0, 0.3, weights.shape)
            for weights in NetworkParams.initial(rng, 0.5)
        ]
    )
    passages = rng.normal(size=(9, NUM_FEATURES))
    bounds = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 0.5])

    def compute_loss():
        scores = ForwardPass(network, passages, bounds).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for weights, gradient in zip(
        network, ForwardPass(network, passages, bounds).gradient(labels), strict=True
    ):
        step = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        weights -= step


def test_passage_features_are_independent_of_batching():
    texts = pa.array([text for _, text in edge_case_rows()])
    batched, bounds = extract_passage_features(TextBuffer(texts))
    unbatched = [
        extract_passage_features(TextBuffer(texts[n : n + 1]))[0]
        for n in range(len(texts))
    ]
    assert np.array_equal(batched, np.vstack(unbatched))
    assert np.diff(bounds).tolist() == [
        -(-len(words(text)) // 64) for text in texts.to_pylist()
    ]


def test_training_samples_respect_size_limits_and_ignore_invalid_labels(spark):
    docs_df = documents(
        spark, [(n, generate_text(n, 128)) for n in [*range(30), 0]] + [(None, "no id")]
    )
    dirty_labels_df = documents(
        spark, [(0, 1), (0, 0), (1, None), (2, 7), (None, 1), (99, 1)], LABELS_SCHEMA
    )
    assert bag(
        sample_labelled_docs(docs_df, dirty_labels_df, "quality", 5), "label"
    ) == Counter([(0.5,), (0.5,)])
    sample_df = sample_labelled_docs(
        docs_df,
        documents(spark, [(n, 1) for n in range(1, 90)], LABELS_SCHEMA),
        "quality",
        10,
    )
    assert sample_df.count() == 10
    assert (
        attention._collect_training_bags(
            sample_df, max_documents=10, max_passages=7
        ).num_rows
        == 3
    )


def test_without_labels_only_texts_without_words_are_rejected(spark):
    rows = [*edge_case_rows(), (None, "no id")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    model = AttentionClassifier.fit(docs_df, documents(spark, [], LABELS_SCHEMA))
    assert bag(model.score(docs_df), "doc_id", "score") == Counter(
        (n, 0.5 * bool(words(text))) for n, text in rows
    )
    assert model.filter(docs_df).columns == docs_df.columns
    assert model.filter(docs_df).count() == len(rows) - 3
    assert model.score(documents(spark, [])).collect() == []


def test_statistics_of_edge_case_rows_match_brute_force(spark):
    multiline_rows = [
        (700, "a b\n\n \n \na b\na b \na b\r\nc <#|> é\nc <#|> é"),
        (None, "x\nx"),
    ]
    rows = [
        *edge_case_rows(),
        *multiline_rows,
        (701, " ".join(map(str, [*range(15), *range(100, 170), *range(15)]))),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    rules = QualityRules.fit(docs_df, documents(spark, [], LABELS_SCHEMA))
    expected = [(doc_id, *base_statistics(text)) for doc_id, text in rows]
    assert bag(rules.judge(docs_df), "doc_id", *BASE_COLUMNS, "kept") == Counter(
        (*row, not row[-1]) for row in expected
    )
    assert rules.judge(documents(spark, [])).collect() == []


def test_trees_reject_low_quality_documents_that_pass_base_rules(
    spark, sample_dir, sample_rows, held_out_labels
):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for doc_id, text in sample_rows:
        assert tuple(
            verdicts[doc_id][name] for name in BASE_COLUMNS
        ) == base_statistics(text)
    remaining_labels = {
        doc_id: label
        for doc_id, label in held_out_labels.items()
        if not verdicts[doc_id].base_failed
    }
    assert 0 in remaining_labels.values()
    assert (
        np.mean(
            [
                verdicts[doc_id].kept == label
                for doc_id, label in remaining_labels.items()
            ]
        )
        > 0.98
    )


def test_trees_enforce_monotonic_constraints_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.uniform(-1, 1, (3000, 3))
    logits = (
        3 * features[:, 0] - 3 * features[:, 1] + 2 * np.sin(8 * features).sum(axis=1)
    )
    labels = (logits + rng.logistic(size=3000) > 0).astype(float)

    def compute_deltas(forest, feature):
        sweeps = np.repeat(features[:40, None], 100, axis=1)
        sweeps[:, :, feature] = np.linspace(-1.2, 1.2, 100)
        return np.diff(forest.probabilities(sweeps.reshape(-1, 3)).reshape(40, 100))

    constrained = fit_forest(features, labels, [1, -1, 0])
    unconstrained = fit_forest(features, labels, [0, 0, 0])
    assert (
        compute_deltas(constrained, 0).min() >= -1e-12
        and compute_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_deltas(unconstrained, 0).min() < -0.05
        and compute_deltas(constrained, 2).min()
        < -0.05
        < 0.05
        < compute_deltas(constrained, 2).max()
    )
    assert np.mean((constrained.probabilities(features) > 0.5) == labels) > 0.78


def test_scores_match_per_passage_forward_pass(spark):
    rng = np.random.default_rng(4)
    network = NetworkParams.initial(rng, 0.3)._replace(
        output=rng.normal(size=attention.ENCODER_DIM)
    )
    model = AttentionClassifier(
        network, rng.random(NUM_FEATURES) / 10, 0.1 + rng.random(NUM_FEATURES) / 10
    )
    for row in model.score(
        documents(spark, [(n, generate_text(n, 7**n)) for n in range(5)])
    ).collect():
        encoded, raw_weights = [], []
        for passage in extract_passage_features(TextBuffer(pa.array([row.text])))[0]:
            encoded.append(
                np.tanh(
                    ((passage - model.centre) / model.scale) @ network.encoder
                    + network.encoder_bias
                )
            )
            gated = np.tanh(encoded[-1] @ network.content) / (
                1 + np.exp(-encoded[-1] @ network.gate)
            )
            raw_weights.append(np.exp(gated @ network.attention))
        weights = np.array(raw_weights) / sum(raw_weights)
        logit = weights @ np.array(encoded) @ network.output + network.output_bias[0]
        assert row.attention == pytest.approx(weights, rel=1e-5)
        assert row.score == pytest.approx(1 / (1 + np.exp(-logit)))


def test_flattened_forest_matches_recursive_tree_traversal():
    rng = np.random.default_rng(5)
    features = rng.integers(0, 9, (400, 3)).astype(float)
    forest = fit_forest(
        features,
        (features @ [1, -1, 0.3] + rng.normal(size=400) > 1) * 1.0,
        [1, -1, 0],
        trees=8,
    )

    def traverse(node, row):
        if np.isinf(forest.threshold[node]):
            return forest.value[node]
        return traverse(
            forest.left[node]
            + (0 if row[forest.feature[node]] <= forest.threshold[node] else 1),
            row,
        )

    logits = np.array(
        [
            forest.prior + sum(traverse(root, row) for root in forest.roots)
            for row in features
        ]
    )
    assert forest.probabilities(features) == pytest.approx(1 / (1 + np.exp(-logits)))
    assert len(set(logits)) > 20

"""Tests for source mixing targets against exact rational arithmetic, and for schedule invariants."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.mixing import SourceMixer, assign_cyclic_weights
from tests.llm.corpora import (
    bag,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import executed_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def exact_targets(sizes):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            name
            for name, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def assert_meets_targets(usage_df, rows):
    sizes = Counter()
    sampled_words = Counter()
    actual = usage_df.collect()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = exact_targets(sizes)
    assert Counter((r.doc_id, r.size, r.source_size) for r in actual) == Counter(
        (doc_id, len(words(text)), sizes[source]) for doc_id, text, source in rows
    )
    for row in actual:
        assert row.target == pytest.approx(float(targets[row.source]))
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_query_meets_target_word_counts(spark, sample_dir):
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    usage_df = queries.source_mix(spark, sample_dir)
    assert_meets_targets(usage_df, [tuple(row.values()) for row in table.to_pylist()])
    assert "Python" not in executed_plan(usage_df) and "Arrow" not in executed_plan(
        usage_df
    )


def test_query_slots_interleave_sources_proportionally(spark, sample_dir):
    usage = queries.source_mix(spark, sample_dir).collect()
    assert all(
        row.first_slot == min(row.slots, default=None)
        and bool(row.slots) == bool(row.taken)
        for row in usage
    )
    schedule = sorted({(slot, row.source) for row in usage for slot in row.slots})
    assert len(dict(schedule)) == len(schedule) > 100
    totals = Counter(source for _, source in schedule)
    running_counts = Counter()
    for position, (_, source) in enumerate(schedule, 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - position * total / len(schedule)) < 4
            for name, total in totals.items()
        )


def test_meets_targets_with_edge_cases_and_cascading_epoch_caps(spark):
    sources = [None, "", "Z", "a", "\uffff", "🙂", "é"]
    rows = [(doc_id, text, sources[doc_id % 7]) for doc_id, text in edge_case_rows()]
    rows += [(None, generate_text(1, 9000), "middling"), (None, None, "wordless")]
    docs = with_conflicting_columns(documents(spark, rows, DOCUMENTS_SCHEMA))
    assert_meets_targets(
        SourceMixer().usage(docs, assign_cyclic_weights(docs, (5, 2, 1))), rows
    )


@pytest.fixture(scope="module")
def three_sources():
    return [(n, generate_text(n, 20 + n % 50), "abcd"[n % 4]) for n in range(240)]


def test_every_schedule_prefix_approximates_target_shares(spark, three_sources):
    shares = {"a": 0.625, "b": 0.25, "c": 0.125}
    mixer = SourceMixer(block_words=16)
    weights = documents(
        spark, [*shares.items(), ("d", -1.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    chunks = sorted(
        mixer.schedule(
            documents(spark, three_sources, DOCUMENTS_SCHEMA), weights
        ).collect()
    )
    assert chunks == sorted(
        mixer.schedule(
            documents(spark, three_sources[::-1], DOCUMENTS_SCHEMA, 5), weights
        ).collect()
    )

    slot_offsets = Counter()
    doc_offsets = Counter()
    source_by_slot = {}
    for chunk in chunks:
        assert (chunk.offset, chunk.start) == (
            slot_offsets[chunk.slot],
            doc_offsets[chunk.doc_id, chunk.epoch],
        )
        assert source_by_slot.setdefault(chunk.slot, chunk.source) == chunk.source
        slot_offsets[chunk.slot] += chunk.words
        doc_offsets[chunk.doc_id, chunk.epoch] += chunk.words
    assert sum(size != 16 for size in slot_offsets.values()) <= len(shares)

    running_counts = Counter()
    for count, source in enumerate(source_by_slot.values(), 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - share * count) < 4
            for name, share in shares.items()
        )

    doc_orders = defaultdict(list)
    for doc_id, epoch in doc_offsets:
        doc_orders[doc_id % 4, epoch].append(doc_id)
    assert (
        sorted(doc_orders[0, 0])
        == sorted(doc_orders[0, 1])
        != doc_orders[0, 0]
        != doc_orders[0, 1]
    )


def test_resampling_repeats_whole_rows(spark, three_sources):
    rows = [*three_sources, *[(900, "same row twice", "tiny")] * 2, (901, None, "tiny")]
    docs = with_conflicting_columns(documents(spark, rows, DOCUMENTS_SCHEMA))
    resampled_df = SourceMixer().resample(
        docs, documents(spark, [("a", 3.0), ("b", 1.0), ("tiny", 1.0)], WEIGHTS_SCHEMA)
    )
    assert resampled_df.columns == docs.columns
    row_counts = bag(resampled_df, "doc_id", "text", "source")
    sizes = Counter()
    assert (
        set(row_counts) <= set(rows)
        and row_counts[rows[-2]] == 6
        and rows[-1] not in row_counts
    )
    for (_, text, source), count in row_counts.items():
        sizes[source] += count * len(words(text))
    remaining_words = sum(len(words(text)) for _, text, _ in rows) - 18
    assert sizes == pytest.approx(
        {"a": 0.75 * remaining_words, "b": 0.25 * remaining_words, "tiny": 18}, abs=200
    )


def test_mixing_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], DOCUMENTS_SCHEMA)
    assert SourceMixer().usage(docs, assign_cyclic_weights(docs, (1,))).collect() == []
    with pytest.raises(ValueError, match="positive"):
        SourceMixer(max_epochs=0)

"""Tests for word- and byte-level substring deduplication against a brute-force index of all windows."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import buckets, queries, repeats
from ledgerloom.llm.anchors import DifferenceCover, remove_repeated_windows
from ledgerloom.llm.parses import PhraseParse
from ledgerloom.llm.prefix_free import Parser, remove_repeated_bytes
from ledgerloom.llm.texts import TextBuffer
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    bag,
    documents,
    edge_case_rows,
    generate_text,
    find_true_spans,
    with_conflicting_columns,
    words,
)


def repeated_flags(sequences, width, within_documents):
    """Remove previously seen windows and yield (id, length, removed count, removed spans, kept items) per sequence."""
    first_seen = {}
    for doc_id, items in sequences:
        for start in range(len(items) - width + 1):
            position = (doc_id, start * within_documents)
            first_seen[items[start : start + width]] = min(
                position, first_seen.get(items[start : start + width], position)
            )
    for doc_id, items in sequences:
        flags = [False] * len(items)
        for start in range(len(items) - width + 1):
            if first_seen[items[start : start + width]] < (
                doc_id,
                start * within_documents,
            ):
                flags[start : start + width] = [True] * width
        yield doc_id, len(items), sum(flags), find_true_spans(flags), [
            x for x, removed in zip(items, flags, strict=True) if not removed
        ]


def reference_word_dedup(rows, window):
    results = repeated_flags(
        [(doc_id, tuple(words(text))) for doc_id, text in rows], window, True
    )
    return Counter(
        (*counts, tuple(spans), " ".join(kept_words))
        for *counts, spans, kept_words in results
    )


def reference_byte_dedup(rows, length):
    results = repeated_flags(
        [(doc_id, (text or "").encode()) for doc_id, text in rows], length, False
    )
    return Counter(
        (*counts, tuple(spans), bytes(kept_bytes))
        for *counts, spans, kept_bytes in results
    )


def actual_word_dedup(df, window):
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(map(tuple, row.removed)),
            " ".join(words(row.kept_text)),
        )
        for row in remove_repeated_windows(df, window).collect()
    )


def actual_byte_dedup(df, length):
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.removed)),
            bytes(row.kept_bytes),
        )
        for row in remove_repeated_bytes(df, length).collect()
    )


@pytest.fixture(params=["rare", "hot"])
def landmarks(request, monkeypatch):
    """Run with default settings, or with low thresholds so a tiny corpus hits the code paths for large, skewed data."""
    if request.param == "hot":
        monkeypatch.setattr(repeats, "HOT_SAMPLE_ONE_IN", 1)
        monkeypatch.setattr(repeats, "HOT_SAMPLE_COUNT", 3)
        monkeypatch.setattr(repeats, "MAX_HOT_LANDMARKS", 40)
        monkeypatch.setattr(buckets, "BUCKET_BYTES", 50_000)
        monkeypatch.setattr(buckets, "MAX_FAN_OUT", 2)


def test_edge_case_rows_match_brute_force(spark, landmarks):
    rows = edge_case_rows()
    assert actual_word_dedup(documents(spark, rows), 20) == reference_word_dedup(
        rows, 20
    )
    assert actual_byte_dedup(documents(spark, rows), 50) == reference_byte_dedup(
        rows, 50
    )


def test_random_repeats_in_small_alphabet_match_brute_force(spark, landmarks):
    rng = random.Random(3)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 120)))) for n in range(150)]
    assert actual_word_dedup(documents(spark, rows), 14) == reference_word_dedup(
        rows, 14
    )
    assert actual_byte_dedup(documents(spark, rows), 29) == reference_byte_dedup(
        rows, 29
    )


def test_match_of_exact_window_length_is_found_at_every_alignment(spark):
    rows = []
    for shift in range(13 * 13):
        shared_words = [f"s{shift}w{n}" for n in range(20)]
        for side, prefix_length in enumerate(divmod(shift, 13)):
            rows.append(
                (
                    2 * shift + side,
                    " ".join([f"p{shift}.{side}"] * prefix_length + shared_words),
                )
            )
    removed_counts = bag(
        remove_repeated_windows(documents(spark, rows)), "doc_id", "n_removed"
    )
    assert removed_counts == Counter((doc_id, 20 * (doc_id % 2)) for doc_id, _ in rows)


def test_queries_match_brute_force(spark, sample_dir, sample_rows):
    assert bag(queries.repeated_word_removal(spark, sample_dir), "*") == Counter(
        (*counts, sha256(kept_text.encode()).hexdigest())
        for *counts, _, kept_text in reference_word_dedup(sample_rows, 20)
    )
    assert bag(queries.repeated_byte_removal(spark, sample_dir), "*") == Counter(
        (*counts, len(spans), sha256(kept_bytes).hexdigest())
        for *counts, spans, kept_bytes in reference_byte_dedup(sample_rows, 50)
    )


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_null_ids_sort_last_and_other_columns_are_preserved(spark, remove):
    text = generate_text(1, 40)
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text), (7, text), (None, None)])
    )
    result_df = remove(docs_df.selectExpr("*", "'stale' AS N_Removed"))
    assert bag(result_df.selectExpr("doc_id", "n_removed > 0"), "*") == Counter(
        [(None, True), (7, False), (None, False)]
    )
    assert list(result_df.first()[2 : 2 + len(CONFLICTING_COLUMNS)]) == [
        {"own": index} for index in range(len(CONFLICTING_COLUMNS))
    ]
    assert remove(documents(spark, [])).collect() == []


def test_deduplicated_text_preserves_whitespace_and_stays_valid_utf8(spark):
    shared_text = " ".join(f"w{n}" for n in range(20))
    result_df = remove_repeated_windows(
        documents(spark, [(1, shared_text), (2, f" a\tb\n{shared_text}\n\nc\n")])
    ).where("doc_id = 2")
    assert result_df.first().kept_text == " a\tb\nc\n"
    multibyte_df = documents(
        spark, [(1, f"é{shared_text}é"), (2, f"<ũ{shared_text}è>")]
    )
    assert (
        remove_repeated_bytes(multibyte_df, whole_characters=True)
        .where("doc_id = 2")
        .first()
        .kept_bytes
        == b"<>"
    )


@pytest.mark.parametrize("window", [1, 10, 14, 20, 28, 50, 64, 200])
def test_difference_cover_generates_every_residue(window):
    cover = DifferenceCover.for_window(window)
    assert {
        (a - b) % cover.period for a in cover.residues for b in cover.residues
    } == set(range(cover.period))


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=90), min_size=1, max_size=6), st.integers(8, 30)
)
def test_dictionary_and_parse_yield_all_suffixes_in_sorted_order(texts, length):
    parser = Parser(length)
    text_array = pa.array(texts)
    ids = np.arange(len(texts))
    tags = pa.array([[]] * len(texts), pa.list_(pa.int32()))
    batch = pa.record_batch(
        {"id": ids, "variant": ids, "text": text_array, "tags": tags}
    )
    triggers = np.sort(parser.landmarks(TextBuffer(text_array))[0])
    (doc_slice,) = repeats.DocumentSlice.pieces(batch, triggers, None)
    records = np.concatenate([records for _, records in parser.excerpts(doc_slice)])
    indexes = np.arange(len(records))
    levels = (
        parser.parse(records).suffix_order(indexes, records["size"], length)
        if len(records)
        else []
    )

    positions, n_distinct = [], 0
    for order, starts, group_bounds in levels:
        level = list(
            zip(
                records["id"][order].tolist(),
                (records["start"][order] + starts).tolist(),
                strict=True,
            )
        )
        substrings = [texts[row][start : start + length] for row, start in level]
        assert substrings == sorted(substrings)
        positions, n_distinct = positions + level, n_distinct + len(group_bounds) - 1
    assert sorted(positions) == [
        (row, n)
        for row, text in enumerate(texts)
        for n in range(len(text) - length + 1)
    ]
    assert n_distinct == len(
        {texts[row][start : start + length] for row, start in positions}
    )
    assert len(triggers) >= len(records)


def test_parse_stores_phrase_ranks_and_suffix_ranks_match_text_order():
    texts = TextBuffer(pa.array(["b#a#a#", "#a#b"]))
    parse = PhraseParse.of(texts, np.flatnonzero(texts.data == ord("#")), width=1)
    phrases = [
        row[:size].tobytes()
        for row, size in zip(parse.dictionary, parse.lengths, strict=True)
    ]
    assert (phrases, parse.ranks.tolist()) == (
        [b"#", b"#a#", b"#b", b"b#"],
        [3, 1, 1, 0, 0, 1, 2],
    )
    suffixes = {1: "#a#a#", 2: "#a#", 3: "#", 5: "#a#b", 6: "#b"}
    assert sorted(suffixes, key=parse.suffix_ranks.__getitem__) == sorted(
        suffixes, key=suffixes.get
    )


def test_repetitive_texts_split_into_many_slices_match_brute_force(
    spark, landmarks, monkeypatch
):
    monkeypatch.setattr("ledgerloom.llm.texts.SLICE_BYTES", 700)
    rng = random.Random(7)
    lines = [generate_text(n, 14) for n in range(12)]
    patterns = ["=", "ab", "week🙂", " ", "\x00", *lines]
    rows = [
        (
            n // 2,
            "".join(
                rng.choice(patterns) * rng.choice([1, 2, 26, 51]) for _ in range(n)
            ),
        )
        for n in range(24)
    ]
    assert actual_byte_dedup(
        documents(spark, rows + rows[5::6]), 50
    ) == reference_byte_dedup(rows + rows[5::6], 50)


def test_long_periodic_texts_do_not_create_oversized_shards(spark, monkeypatch):
    def repeated_with_size_limit(parser, records, original_repeated=Parser.repeated):
        if len(records) > 1000:
            raise MemoryError(f"{len(records)} records met in one shard")
        return original_repeated(parser, records)

    monkeypatch.setattr(
        "ledgerloom.llm.prefix_free.Parser",
        type("Guarded", (Parser,), {"repeated": repeated_with_size_limit}),
    )
    size, patterns = 2_100_000, ["a", "xy", "1234567"]
    rows = [
        (1, "a" * 50),
        (2, "34567" + "1234567" * 8),
        *enumerate((p * (size // len(p)) + "." for p in patterns), 3),
    ]
    assert bag(
        remove_repeated_bytes(documents(spark, rows)), "doc_id", "n_removed"
    ) == Counter([(1, 0), (2, 0), (3, size), (4, 0), (5, size)])

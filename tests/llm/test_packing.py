"""Tests for token chunking against direct tokenizer output, and for sequence packing against best-fit decreasing."""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm import queries, tokens
from ledgerloom.llm.packing import assemble_sequences, pack_best_fit
from ledgerloom.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.corpora import bag, documents, edge_case_rows, with_conflicting_columns

LENGTHS_SCHEMA = "doc_id long, length long"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))


def reference_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for chunk_index, end in enumerate(ends):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def assert_well_packed(packed_rows, capacity, slack):
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    assert len(sequence_lengths) <= (1 + slack) * sequential_best_fit(
        [row.length for row in packed_rows], capacity
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_chunks_match_tokenizer_ids(spark, name):
    rows = [*edge_case_rows(), (None, "a <|endoftext|> b  c \n d \u00a0e ' 's")]
    chunks_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(name),
        2,
        capacity=64,
    )
    expected = reference_chunks(
        Tokenizer.from_file(resolve_tokenizer_path(name)), rows, 64
    )
    assert Counter(
        (*row[:-1], bytes(row.ids)) for row in chunks_df.collect()
    ) == Counter(expected)


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"  \n\x85\xa0\u2003\u3000éa1", "  ", "'s", "<|endoftext|>"]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=2), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_by_distinct_word_matches_direct_encoding(tokenizer, texts):
    ((_, ids, offsets),) = tokens._encode_by_distinct_word(
        tokenizer, pa.array(texts, pa.string())
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_query_packs_all_tokens_efficiently(spark, sample_dir, sample_rows, tokenizer):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = Counter(
        (*chunk[:-1], zlib.crc32(chunk[-1]))
        for chunk in reference_chunks(tokenizer, sample_rows, 1024)
    )
    assert Counter(tuple(row[:5]) for row in packed_rows) == expected
    assert_well_packed(packed_rows, 1024, slack=0.002)


@pytest.mark.parametrize(
    "sizes",
    [[1], [34], range(1, 101), [1] * 50 + list(range(20, 60))],
    ids=["tiny", "thirds", "uniform", "mixed"],
)
def test_packing_is_close_to_sequential_best_fit(spark, sizes):
    lengths = random.Random(0).choices(sizes, k=1500)
    assert_well_packed(
        pack_best_fit(
            documents(spark, enumerate(lengths), LENGTHS_SCHEMA), 100
        ).collect(),
        100,
        slack=0.005,
    )


def test_packing_selects_best_fit_regardless_of_row_order(spark):
    rows = list(enumerate([60, 70, 80, 35, 25, 15]))
    results = [
        sorted(pack_best_fit(documents(spark, order, LENGTHS_SCHEMA), 100).collect())
        for order in (rows, rows[::-1])
    ]
    assert results[0] == results[1]
    assert [row.offset for row in results[0]] == [0, 0, 0, 60, 70, 80]


def test_packing_handles_edge_cases(spark):
    chunks_df = with_conflicting_columns(
        documents(spark, [(None, 4), (None, 4), (1, None), (2, 0)], LENGTHS_SCHEMA)
    )
    packed_df = pack_best_fit(chunks_df.selectExpr("*", "'stale' AS offset"), 8)
    assert packed_df.columns == [*chunks_df.columns, "offset", "sequence_id"]
    expected = Counter([(None, 0, 0), (None, 0, 4), (1, None, None), (2, None, None)])
    assert bag(packed_df, "doc_id", "sequence_id", "offset") == expected
    assert pack_best_fit(documents(spark, [], LENGTHS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="2 pieces are longer"):
        pack_best_fit(chunks_df, 3)


def test_assemble_sequences_concatenates_chunks_in_offset_order(spark):
    rows = [(0, 2, 7, b"cd"), (0, 0, 9, b"ab"), (1, 0, 8, b"e"), (None, None, 6, b"")]
    sequences = assemble_sequences(
        documents(spark, rows, "sequence_id long, offset long, doc_id long, ids binary")
    )
    assert sorted(map(tuple, sequences.collect())) == [
        (0, b"abcd", [9, 7], [0, 2]),
        (1, b"e", [8], [0]),
    ]

"""Document tokenization and splitting into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm import arrays
from ledgerloom.llm.corpus import Rows
from ledgerloom.llm.texts import TextBuffer, iter_text_slices

if TYPE_CHECKING:
    from tokenizers import Tokenizer

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
SHARED_WORDS_BYTES = 32 << 20
_WORDS_PER_CALL = 256

# UTF-8 lead bytes of characters that are never whitespace in any Unicode version.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split it into pieces of at most ``capacity`` tokens.

    The output follows ``PIECES_SCHEMA``. Only longer documents are split, and only their first piece can be short.
    ``start`` is the piece's token offset in the document, and ``ids`` holds little-endian unsigned 32-bit integers.
    A null or empty text yields a single one-token piece. Null ids stay null, duplicate rows yield duplicate pieces,
    and other columns are dropped. The tokenizer is a ``tokenizers`` JSON file, read once and broadcast to executors.
    """
    rows = Rows(docs_df)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encode = (
        _encode_by_distinct_word
        if _splits_at_spaces(json.loads(tokenizer_json))
        else _encode_by_text
    )
    broadcast_json = docs_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(broadcast_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in (
            input_batch[row_slice]
            for input_batch in batches
            for row_slice in iter_text_slices(input_batch["text"], SHARED_WORDS_BYTES)
        ):
            for row_slice, ids, bounds in encode(tokenizer, batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    np.insert(ids, bounds[1:], eos_token_id),
                    np.diff(bounds) + 1,
                    capacity,
                )

    texts_df = rows.frame.select(
        rows["doc_id"].cast("long").alias("doc_id"), rows.text.alias("text")
    )
    return texts_df.mapInArrow(tokenize_batches, PIECES_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    piece_indices = arrays.concat_ranges(0, piece_counts)
    doc_indices = arrays.row_indices(arrays.counts_to_bounds(piece_counts))
    ends = (doc_lengths - (piece_counts - 1) * capacity)[
        doc_indices
    ] + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        ends - lengths,
        lengths,
    ]
    return pa.record_batch(
        [*columns, arrays.to_binary_array(ids, arrays.counts_to_bounds(lengths))],
        ["doc_id", "piece", "start", "length", "ids"],
    )


def _splits_at_spaces(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, where a space before a word always starts a new token."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or config["model"].get("dropout")
        )
        and all(
            token["content"].isascii() and " " not in token["content"]
            for token in added_tokens
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
    ]
    return np.fromiter(chain.from_iterable(encoded), "<u4"), arrays.counts_to_bounds(
        [len(ids) for ids in encoded]
    )


def _encode_by_text(
    tokenizer: Tokenizer, column: pa.Array
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    return (
        (row_slice, *_encode(tokenizer, column[row_slice]))
        for row_slice in iter_text_slices(column, 1 << 17)
    )


def _encode_by_distinct_word(
    tokenizer: Tokenizer, column: pa.Array
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the same ids as ``_encode_by_text`` at a fraction of the cost, by tokenizing each distinct word once."""
    row_slices = list(iter_text_slices(column))
    chunks = []
    text_bounds = []
    for row_slice in row_slices:
        texts = TextBuffer(column[row_slice])
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        space_offsets = np.flatnonzero(texts.data[:-1] == 32)
        is_boundary[
            space_offsets[_IS_WORD_START_BYTE[texts.data[space_offsets + 1]]]
        ] = is_boundary[texts.bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        chunks.append(arrays.to_binary_array(texts.data, word_offsets))
        text_bounds.append(np.searchsorted(word_offsets, texts.bounds))
    words = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    ids, word_bounds = _encode_words(tokenizer, words.dictionary)

    indices = words.indices.to_numpy()
    chunk_bounds = arrays.counts_to_bounds([len(chunk) for chunk in chunks])
    for row_slice, bounds, (chunk_start, chunk_end) in zip(
        row_slices, text_bounds, pairwise(chunk_bounds), strict=True
    ):
        starts = word_bounds[indices[chunk_start:chunk_end]]
        counts = word_bounds[indices[chunk_start:chunk_end] + 1] - starts
        yield row_slice, ids[
            arrays.concat_ranges(starts, counts)
        ], arrays.counts_to_bounds(counts)[bounds]


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of ``words`` and their per-word bounds.

    Words that start a new token are concatenated for encoding, and the ids are then split back by byte length.
    """
    data, offsets = arrays.from_binary_array(words)
    can_concat = (
        (data[offsets[:-1]] == 32)
        & (np.diff(offsets) > 1)
        & _IS_WORD_START_BYTE[np.append(data, np.uint8(0))[offsets[:-1] + 1]]
    )
    can_concat[::_WORDS_PER_CALL] = False
    concatenated = arrays.to_binary_array(
        data, offsets[np.append(~can_concat, True)]
    ).view(pa.string())
    ids = np.concatenate(
        [
            np.empty(0, "<u4"),
            *[ids for _, ids, _ in _encode_by_text(tokenizer, concatenated)],
        ]
    )
    token_lengths = np.bincount(ids)
    token_lengths[token_lengths > 0] = [
        len(tokenizer.id_to_token(token_id))
        for token_id in np.flatnonzero(token_lengths).tolist()
    ]
    return ids, np.searchsorted(arrays.counts_to_bounds(token_lengths[ids]), offsets)

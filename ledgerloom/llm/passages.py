"""Split texts into passages and extract a feature vector for each."""

from __future__ import annotations

import string

import numpy as np

from ledgerloom.llm import arrays
from ledgerloom.llm.texts import TextBuffer

PASSAGE_WORDS = 64
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 32
_REPEAT_WINDOW_WORDS = 4

# Bytes are counted by character class: one per group below, one per punctuation mark, and one for all other bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(b) in chars),
            len(_CHAR_CLASSES),
        )
        for b in range(256)
    ]
)

NUM_FEATURES = _NUM_CHAR_CLASSES + _WORD_LENGTH_BINS + _WORD_BUCKETS + 5


def extract_passage_features(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of ``NUM_FEATURES`` features per passage, and the row bounds of each text.

    Each text is split evenly into passages of up to ``PASSAGE_WORDS`` words. Features are square roots of fractions:
    bytes by character class, words by length and by hash bucket, and words that repeat the previous word, a word in
    the passage or an n-gram in the document. The last two are the passage length relative to ``PASSAGE_WORDS`` and to
    the document length.
    """
    words = texts.words()
    hashes = texts.hashes(words.starts, words.ends)
    word_to_text = arrays.row_indices(words.bounds)
    passage_counts = -(-words.counts // PASSAGE_WORDS)
    bounds = arrays.counts_to_bounds(passage_counts)
    text_ids = arrays.row_indices(bounds)
    index_in_text = arrays.concat_ranges(0, passage_counts)
    word_bounds = np.append(
        words.bounds[text_ids]
        + index_in_text * words.counts[text_ids] // passage_counts[text_ids],
        len(hashes),
    )
    passage_ids = arrays.row_indices(word_bounds)
    sizes = np.diff(word_bounds)[:, None]

    # Byte segments alternate between the whitespace around passages and the passages themselves.
    byte_bounds = np.column_stack(
        [words.starts[word_bounds[:-1]], words.ends[word_bounds[1:] - 1]]
    ).ravel()
    segment_ids = arrays.row_indices(
        np.concatenate([[0], byte_bounds, [len(texts.data)]])
    )
    char_class_counts = _count_matrix(
        segment_ids,
        _BYTE_TO_CHAR_CLASS.take(texts.data),
        len(byte_bounds) + 1,
        _NUM_CHAR_CLASSES,
    )[1::2]

    repeat_masks = [
        np.append(
            False, (hashes[1:] == hashes[:-1]) & (passage_ids[1:] == passage_ids[:-1])
        ),
        arrays.is_duplicated(arrays.salt_hashes(hashes, passage_ids)),
        np.zeros(len(hashes), bool),
    ]
    ngram_starts, _ = words.windows(_REPEAT_WINDOW_WORDS)
    ngram_hashes = arrays.salt_hashes(
        arrays.rolling_hashes(hashes, _REPEAT_WINDOW_WORDS), word_to_text
    )
    repeat_masks[2][ngram_starts] = arrays.is_duplicated(ngram_hashes[ngram_starts])

    fractions = [
        char_class_counts / char_class_counts.sum(axis=1, keepdims=True),
        _count_matrix(
            passage_ids,
            np.minimum(words.ends - words.starts, _WORD_LENGTH_BINS) - 1,
            len(sizes),
            _WORD_LENGTH_BINS,
        )
        / sizes,
        _count_matrix(
            passage_ids,
            hashes.view(np.int64) & (_WORD_BUCKETS - 1),
            len(sizes),
            _WORD_BUCKETS,
        )
        / sizes,
        np.column_stack([arrays.row_sums(mask, word_bounds) for mask in repeat_masks])
        / sizes,
        sizes / PASSAGE_WORDS,
        sizes / words.counts[text_ids, None],
    ]
    return np.sqrt(np.hstack(fractions)), bounds


def _count_matrix(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, num_columns: int
) -> np.ndarray:
    return np.bincount(
        rows * num_columns + columns, minlength=num_rows * num_columns
    ).reshape(num_rows, num_columns)

"""Quality filtering on document statistics: two fixed rules, then boosted trees trained on labels."""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.llm import arrays
from ledgerloom.llm.boosting import Forest, fit_forest
from ledgerloom.llm.corpus import Rows
from ledgerloom.llm.labels import sample_labelled_docs
from ledgerloom.llm.texts import TextBuffer, make_text_udf

REPEAT_WINDOW = 8

# The character class counted by each character-count statistic.
_COUNTED_CHARS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!?",
    "n_stops": ".,;:",
}
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_COUNTED_CHARS.values(), 1)
            if chr(byte) in chars
        )
        for byte in range(256)
    ],
    "u1",
)
STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    *_COUNTED_CHARS,
)

# Model features as (statistic, denominator, monotonic constraint): 1 is increasing, -1 decreasing, 0 unconstrained.
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_stops", "n_words", 0),
    ("n_digits", "word_chars", 0),
    ("n_symbols", "n_words", -1),
    ("n_exclamations", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
)


@dataclass(frozen=True)
class QualityRules:
    """A quality filter that combines fixed rules with a boosted tree model.

    A text always fails if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` of them in repeats.
    """

    forest: Forest
    min_words: int = 20
    max_repeat_percent: int = 30
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_documents: int = 20_000,
    ) -> QualityRules:
        """Train on the 0/1 column ``label`` of ``labels``, using a random sample of up to ``max_documents``.

        If no documents are labelled, the model rejects nothing and only the fixed rules apply.
        """
        sample_df = sample_labelled_docs(docs, labels, label, max_documents)
        stats_col = make_text_udf(
            lambda texts: _to_struct_array(measure(texts)), _build_schema()
        )("text")
        table = (
            sample_df.select("draw", "label", stats_col.alias("found"))
            .orderBy("draw")
            .limit(max_documents)
            .toArrow()
        )
        stats = table["found"].combine_chunks()
        features = _build_feature_matrix(
            {name: stats.field(name).to_numpy() for name in STATISTICS}
        )
        return cls(
            fit_forest(
                features,
                table["label"].to_numpy(),
                [constraint for *_, constraint in FEATURES],
            )
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the ``STATISTICS`` columns, the model ``score``, ``base_failed`` for the fixed rules, and ``kept``.

        A text with no words has zero counts and fails. See the package docstring for other edge-case rows.
        """

        def measure_and_score(texts: TextBuffer) -> pa.StructArray:
            stats = measure(texts)
            return _to_struct_array(
                {
                    **stats,
                    "score": self.forest.probabilities(_build_feature_matrix(stats)),
                }
            )

        rows, stats_col = Rows(docs), col("found")
        scored_df = rows.frame.withColumn(
            "found",
            make_text_udf(measure_and_score, _build_schema("score double"))(rows.text),
        )
        is_repetitive = (
            100 * stats_col["n_repeat_words"]
            > self.max_repeat_percent * stats_col["n_words"]
        )
        base_failed = (stats_col["n_words"] < self.min_words) | is_repetitive
        output_columns = {name: stats_col[name] for name in (*STATISTICS, "score")}
        return rows.restore(
            scored_df,
            **output_columns,
            base_failed=base_failed,
            kept=~base_failed & (stats_col["score"] >= self.threshold),
        )


def measure(texts: TextBuffer) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text.

    ``word_chars`` counts the code points in words. Lines are counted only if they contain a word, and ``n_dup_lines``
    counts duplicates of an earlier line. ``n_repeat_words`` counts the words in any window of ``REPEAT_WINDOW`` words
    that occurs more than once in the text, including its first occurrence.
    """
    words, lines = texts.words(), texts.lines()
    word_hashes = texts.hashes(words.starts, words.ends)
    n_continuation_bytes = arrays.row_sums(texts.data & 0xC0 == 0x80, texts.bounds)

    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    n_lines = arrays.row_sums(has_words, lines.bounds)
    line_hashes = texts.hashes(lines.starts[has_words], lines.ends[has_words])

    window_starts, window_bounds = words.windows(REPEAT_WINDOW)
    window_hashes = arrays.salt_hashes(
        arrays.rolling_hashes(word_hashes, REPEAT_WINDOW)[window_starts],
        arrays.row_indices(window_bounds),
    )
    repeat_starts = window_starts[arrays.is_duplicated(window_hashes)]

    char_classes = _BYTE_TO_CHAR_CLASS.take(texts.data)
    return {
        "n_words": words.counts,
        "word_chars": arrays.row_sums(words.ends - words.starts, words.bounds)
        - n_continuation_bytes,
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.diff(
            arrays.distinct_by_row(line_hashes, arrays.counts_to_bounds(n_lines))[1]
        ),
        "n_repeat_words": arrays.row_sums(
            arrays.span_mask(
                repeat_starts, repeat_starts + REPEAT_WINDOW, len(word_hashes)
            ),
            words.bounds,
        ),
        "n_distinct_words": np.diff(
            arrays.distinct_by_row(word_hashes, words.bounds)[1]
        ),
        **{
            name: arrays.row_sums(char_classes == class_id, texts.bounds)
            for class_id, name in enumerate(_COUNTED_CHARS, 1)
        },
    }


def _build_feature_matrix(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            stats[name] / np.maximum(stats.get(denominator, 1), 1)
            for name, denominator, _ in FEATURES
        ]
    )


def _to_struct_array(columns: Mapping[str, np.ndarray]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _build_schema(*extra_fields: str) -> str:
    return ", ".join([*(f"{name} long" for name in STATISTICS), *extra_fields])

"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from ledgerloom.llm.chat_layouts import turn
from ledgerloom.llm.corpus import Rows

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Escaped in this order and unescaped in reverse. Every "<|" is replaced, so text cannot inject a control token.
_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_ESCAPES, ("\n", "&#10;"))


def with_formatted_text(
    conversations: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Add ``formatted`` (the rendered ``turns``) and ``loss_spans`` (the spans of ``trained_role`` text within it).

    Each turn is rendered as ``TURN_START``, role, line feed, text and ``TURN_END``. Spans have a zero-based ``start``
    and a ``length``, in code points. Null ``turns`` produce nulls, and an empty array produces an empty string.
    Duplicate rows are preserved, as are other columns unless an output column has the same name.
    """
    rows = Rows(conversations)

    def render_turn(turn_struct: Column) -> Column:
        header = concat(
            lit(TURN_START), _escape(turn_struct["role"], _ROLE_ESCAPES), lit("\n")
        )
        body = _escape(turn_struct["text"], _ESCAPES)
        is_trained = turn_struct["role"].eqNullSafe(trained_role)
        return struct(
            header.alias("header"), body.alias("body"), is_trained.alias("trained")
        )

    def get_loss_span(part: Column, end: Column) -> Column:
        length = F.length(part["body"])
        return when(
            part["trained"],
            struct(
                (end - len(TURN_END) - length).alias("start"), length.alias("length")
            ),
        )

    rendered_turns = transform(
        "parts", lambda part: concat(part["header"], part["body"], lit(TURN_END))
    )
    return rows.restore(
        rows.frame.withColumn(
            "parts", transform(rows["turns"], render_turn)
        ).withColumn("whole", rendered_turns),
        formatted=array_join("whole", ""),
        loss_spans=array_compact(
            zip_with("parts", _cumulative_lengths(col("whole")), get_loss_span)
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into canonical turns."""
    pattern = rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"
    roles, texts = (
        regexp_extract_all(formatted, lit(pattern), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: turn(
            _unescape(role, _ROLE_ESCAPES), _unescape(text, _ESCAPES)
        ),
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the original text of each loss span. Slicing fixed-width UTF-32 avoids scanning for code points."""

    def extract_span(utf32: Column, span: Column) -> Column:
        # Also decode the preceding line feed so that a leading U+FEFF is not mistaken for a byte order mark.
        decoded = decode(
            substring(utf32, 4 * span["start"] - 3, 4 * span["length"] + 4), "UTF-32"
        )
        return _unescape(substr(decoded, lit(2)), _ESCAPES)

    encoded_once = array(encode(formatted, "UTF-32"))
    return transform(
        encoded_once,
        lambda utf32: transform(loss_spans, lambda span: extract_span(utf32, span)),
    )[0]


def _cumulative_lengths(texts: Column) -> Column:
    """Return each text's end offset as a prefix sum. The stride doubles each pass, so it takes O(log n) passes."""

    def add_lagged_sums(sums: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )

    exponents = sequence(lit(0), F.length(F.bin(array_size(texts))) - 1)
    return aggregate(
        exponents, transform(texts, F.length).cast("array<int>"), add_lagged_sums
    )


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    text = coalesce(text, lit(""))
    for plain, escaped in escapes:
        text = replace(text, lit(plain), lit(escaped))
    return text


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for plain, escaped in reversed(escapes):
        text = replace(text, lit(escaped), lit(plain))
    return text

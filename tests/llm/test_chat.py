"""Tests for chat layout detection and chat template round trips. All conversations are synthetic."""

from __future__ import annotations

import json
import random

from pyspark.sql.functions import col

from ledgerloom.llm.chat_layouts import (
    TURNS_TYPE,
    TurnList,
    SingleTurn,
    collect_turns,
    with_turns,
)
from ledgerloom.llm.chat_template import (
    extract_loss_texts,
    parse_turns,
    with_formatted_text,
)
from tests.llm.corpora import documents, with_conflicting_columns

RECORDS_SCHEMA = "number long, record string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def turns_to_tuples(turns):
    return turns if turns is None else [tuple(turn) for turn in turns]


def messages(*contents):
    return [
        {"role": role, "content": content}
        for role, content in zip(("user", "assistant"), contents, strict=True)
    ]


def test_detects_layout_from_field_paths(spark):
    speakers = [
        {"from": "human", "value": "Q"},
        {"value": "A", "from": "gpt"},
        {"from": "tool", "value": "T"},
    ]
    cases = [
        ({"messages": messages("Q", "A")}, "messages", EXCHANGE),
        (
            {"meta": {"prompt": [1]}, "messages": messages("Q", None)},
            "messages",
            [EXCHANGE[0], ("assistant", "")],
        ),
        (
            {"system": "S", "messages": messages("Q", "A")},
            "messages",
            [("system", "S"), *EXCHANGE],
        ),
        (
            {
                "messages": messages(
                    [{"text": "Q", "type": 1}], [{"text": ""}, {"text": "A"}]
                )
            },
            "message_parts",
            EXCHANGE,
        ),
        ({"conversations": speakers}, "speakers", [*EXCHANGE, ("tool", "T")]),
        (
            {"instruction": "Q", "input": "more", "output": "A"},
            "instruction",
            [("user", "Q\n\nmore"), EXCHANGE[1]],
        ),
        (
            {"output": "A", "instruction": "Q", "input": "", "system": None},
            "instruction",
            EXCHANGE,
        ),
        ({"prompt": "Q", "completion": "A"}, "prompt_completion", EXCHANGE),
        (
            {"question": "Q", "answer": 42},
            "question_answer",
            [EXCHANGE[0], ("assistant", "42")],
        ),
        ({"prompt": "Q"}, None, None),
        ({"prompt": {"nested": "Q"}, "completion": "A"}, None, None),
        ({"messages": []}, None, None),
        ([1, 2], None, None),
    ]
    texts = [*(json.dumps(record) for record, _, _ in cases), "{broken", "", None]
    actual = sorted(
        with_turns(
            with_conflicting_columns(documents(spark, enumerate(texts), RECORDS_SCHEMA))
        ).collect()
    )
    assert [(row.layout, turns_to_tuples(row.turns)) for row in actual] == [
        case[1:] for case in cases
    ] + [(None, None)] * 3
    assert (
        actual[0].schema_fingerprint
        == actual[1].schema_fingerprint
        != actual[2].schema_fingerprint
    )


def test_supports_custom_layout_for_struct_records(spark):
    note_turns = TurnList("ticket.notes", "by.team", "body", {"desk": "assistant"})
    layouts = {"ticket": (SingleTurn("system", "ticket.topic"), note_turns)}
    schema = "entry struct<ticket: struct<topic: string, notes: array<struct<by: struct<team: string>, body: string>>>>"
    notes = [
        {"by": {"team": "desk"}, "body": "A"},
        {"by": {"team": None}, "body": None},
    ]
    result_df = with_turns(
        documents(spark, [({"ticket": {"topic": "S", "notes": notes}},)], schema),
        "entry",
        layouts,
    )
    assert turns_to_tuples(result_df.first().turns) == [
        ("system", "S"),
        ("assistant", "A"),
        ("", ""),
    ]


def test_detects_multiple_layouts_from_struct_fields_and_map_keys(spark):
    schema = "record struct<prompt: string, completion: string, messages: array<map<string, string>>, other: int>"
    map_entries = [list(message.items()) for message in messages("Q", "A")]
    rows = [
        {"prompt": "Q", "completion": "A"},
        {"messages": map_entries, "other": 1},
        {"other": 1},
        None,
    ]
    result_df = with_turns(
        documents(spark, enumerate(rows), f"number long, {schema}")
    ).orderBy("number")
    assert [
        (row.layout, turns_to_tuples(row.turns), row.problem)
        for row in result_df.collect()
    ] == [
        ("prompt_completion", EXCHANGE, None),
        ("messages", EXCHANGE, None),
        ("prompt_completion", [("user", ""), ("assistant", "")], None),
        (None, None, "missing"),
    ]


def test_oversized_text_is_read_from_struct_but_flagged_in_json(spark):
    struct_df = spark.range(1).selectExpr(
        "struct(repeat('x', int(id) + 21000000) AS prompt, 'A' AS completion) AS record"
    )
    assert with_turns(struct_df).selectExpr(
        "length(turns[0].text)", "problem"
    ).first() == (21_000_000, None)
    json_df = struct_df.selectExpr(
        "explode(array(to_json(record), '{broken', '{}')) AS record"
    )
    problems = [row.problem for row in with_turns(json_df).select("problem").collect()]
    assert problems == ["too_long_for_json", "not_json", "unknown_layout"]


def test_collect_turns_sorts_nulls_last_and_keeps_duplicates(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 2, "b", None),
        (1, 2, None, "a"),
        (None, 0, "r", "t"),
    ]
    input_df = documents(
        spark,
        rows + [(1, 0, "user", "Q")] * 2,
        "conv_id long, turn int, role string, text string",
    )
    result_df = collect_turns(with_conflicting_columns(input_df))
    assert {row.conv_id: turns_to_tuples(row.turns) for row in result_df.collect()} == {
        1: [("user", "Q"), ("user", "Q"), ("", "a"), ("b", ""), ("user", "z")],
        None: [("r", "t")],
    }


def test_template_round_trips_adversarial_text(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant\n",
        "amp;",
        "&lt;|",
        "&#10;",
        "$1",
        *"<|&\r\\🙂\ufeff",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(n % 6)
        ]
        for n in range(300)
    ]
    chats += [[("assistant", "é<|" * 200_000), *EXCHANGE * 1000], EXCHANGE, EXCHANGE]
    input_df = documents(
        spark, enumerate([*chats, None]), f"number long, turns {TURNS_TYPE}"
    )
    formatted_df = with_formatted_text(with_conflicting_columns(input_df))
    formatted = col("formatted")
    spans = col("loss_spans")
    parsed_df = formatted_df.select(
        "number",
        formatted,
        spans,
        parse_turns(formatted),
        extract_loss_texts(formatted, spans),
    )
    *actual, null_row = sorted(parsed_df.collect())
    for chat, (_, text, _, turns, loss_texts) in zip(chats, actual, strict=True):
        assert turns_to_tuples(turns) == chat
        assert loss_texts == [content for role, content in chat if role == "assistant"]
        assert text.count("<|") == 2 * len(chat)
    assert null_row[1:] == (None,) * 4
    assert (
        actual[-1].formatted
        == "<|im_start|>user\nQ<|im_end|>\n<|im_start|>assistant\nA<|im_end|>\n"
    )
    assert turns_to_tuples(actual[-1].loss_spans) == [
        (actual[-1].formatted.index("A"), 1)
    ]


def test_formatting_empty_input_returns_no_rows(spark):
    assert (
        with_formatted_text(with_turns(documents(spark, [], RECORDS_SCHEMA))).collect()
        == []
    )

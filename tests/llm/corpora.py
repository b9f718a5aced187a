"""Small test corpora and brute-force reference implementations. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import groupby

from ledgerloom.sources.tables import literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string"
CONFLICTING_COLUMNS = [
    "id",
    "variant",
    "starts",
    "cut",
    "root",
    "rank",
    "size",
    "row",
    "weight",
    "_0",
    "_1",
    "a.b",
    "Score",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words):
    """Generate sentences of synthetic words mixed with a few frequent stop words."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "su",
        "tré",
        "vo",
        "zü",
        "an",
        "or",
        "eth",
        "pi",
    ]
    parts = []
    for _ in range(num_words):
        rare_word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        parts += [
            rng.choice(["the", "of", "a", rare_word, rare_word, rare_word, rare_word]),
            rng.choice([" "] * 12 + [". ", ".\n"]),
        ]
    return "".join(parts[:-1])


def apply_random_edits(text, seed, num_edits):
    rng, tokens = random.Random(seed), words(text)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"x{rng.getrandbits(40):x}"
    return " ".join(tokens)


def edge_case_rows():
    """Return null, empty, blank, short, periodic and very long texts, shared passages, and duplicate texts, rows and IDs."""
    passage = generate_text("passage", 60)
    original = generate_text("original", 200)
    texts = [
        *[
            None,
            "",
            " \t\n\r\x0b\x0c",
            "one",
            "One",
            "two words",
            "no\u00a0break\u2003here",
            "\x00" * 70,
            "\x00" * 90,
        ],
        *[
            "a" * 300,
            "b" + "a" * 49,
            "b" + "a" * 50,
            "ha " * 80,
            "ha " * 19,
            "ha " * 20,
            "ho hum " * 40,
        ],
        *[
            "日本語のテキスト" * 9 + "語",
            "本" + "日本語のテキスト" * 9 + "誤",
            "🙂" * 30 + "🙃",
            "🙃" + "🙂" * 31,
        ],
        *[
            original,
            original,
            original.upper(),
            original.replace(" ", "\t "),
            apply_random_edits(original, 1, 2),
        ],
        *[
            f"{generate_text(n, 30 + n)} {passage} {generate_text(-n, 20)}"
            for n in range(1, 30)
        ],
        *[
            f"{passage}\n{generate_text('between', 7)}\n{passage}",
            generate_text("long", 120_000) + " " + passage,
            "z" * 700_000,
        ],
    ]
    doc_ids = random.Random(0).sample(range(-20, 500), len(texts))
    duplicate_row = (600, generate_text("twice", 50))
    return [
        *zip(doc_ids, texts, strict=True),
        duplicate_row,
        duplicate_row,
        (601, generate_text("first", 40)),
        (601, original),
    ]


def documents(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    return literal_table(spark, rows, schema).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *[
            f"map('own', {index}) AS `{name}`"
            for index, name in enumerate(CONFLICTING_COLUMNS)
        ],
    )


def bag(df, *columns):
    return Counter(tuple(row) for row in df.select(*columns).collect())


def find_true_spans(flags):
    """Return the maximal half-open spans of consecutive true flags."""
    spans, position = [], 0
    for flag, run in groupby(flags):
        length = len(list(run))
        spans += [(position, position + length)] * flag
        position += length
    return spans


def smallest_reachable(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        min_root, max_root = sorted((find_root(left), find_root(right)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}

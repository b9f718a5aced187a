"""Tests for the prefix trie against a reference built from reconstructed conversations. All data is synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql.functions import col

from ledgerloom.llm import sequence_hashes
from ledgerloom.llm.prefix_trie import NODE_COLUMNS, PrefixTrie, turn_content_hash
from ledgerloom.llm.sequence_hashes import (
    SequenceHasher,
    compute_id_digests,
    serialize_member_blocks,
)
from tests.llm.corpora import bag, documents, with_conflicting_columns, words

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FORKS_SCHEMA = "conv_id long, base_id long, head int"


def reference_trie(rows, forks=()):
    conversations = defaultdict(list)
    members = defaultdict(dict)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is not None, r[1], r[2] or "", r[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    conversations.pop(None, None)
    forked = {
        c: conversations.get(base, [])[:head] + conversations[c][head:]
        for c, base, head in forks
        if c in conversations
    }
    for conv_id, turns in sorted((conversations | forked).items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])][conv_id] = depth == len(turns)

    children = Counter(node[:-1] for node in members if node)
    leaves = Counter()
    words_saved = Counter()
    nodes = Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            words_saved[node] += (len(members[node]) - 1) * len(words(node[-1][1]))
            leaves[node[:-1]] += leaves[node]
            words_saved[node[:-1]] += words_saved[node]
        ends_hash = sha256(
            ",".join(
                str(conv_id) for conv_id, ended in members[node].items() if ended
            ).encode()
        )
        node_key = (
            min(members[node]),
            len(node),
            min(members[node[:-1]]) if node else None,
        )
        nodes[
            (
                *node_key,
                len(members[node]),
                children[node],
                leaves[node],
                words_saved[node],
                ends_hash.hexdigest(),
            )
        ] += 1
    return nodes


def actual_trie(spark, rows, forks=None, **options):
    forks = (
        None
        if forks is None
        else with_conflicting_columns(documents(spark, forks, FORKS_SCHEMA))
    )
    trie = PrefixTrie.build(
        with_conflicting_columns(documents(spark, rows, TURNS_SCHEMA)), forks, **options
    )
    return bag(trie.nodes(), *NODE_COLUMNS, "ends_sha256")


def generate_conversations(seed, num_conversations):
    """Generate short conversations with many shared prefixes, plus forks of existing and missing base IDs."""
    rng = random.Random(seed)
    ids = range(-10, num_conversations - 10)
    messages = [
        ("user", "hi there"),
        ("user", "hi"),
        ("use", "rhi"),
        (None, ""),
        ("", None),
        ("assistant", "a b\tc"),
    ]
    rows = [
        (
            conv_id,
            rng.choice([turn] * 8 + [None, 0]),
            *rng.choice(messages[: 2 + conv_id % 5]),
        )
        for conv_id in ids
        for turn in range(rng.randint(1, 5))
    ]
    return rows, [
        (conv_id, rng.choice([0, 0, 1, 2, 3, 999, None]), rng.randrange(7))
        for conv_id in ids[::2]
    ]


def test_small_trie_matches_hand_computed_nodes(spark):
    rows = [
        (1, 0, "user", "a b"),
        (1, 1, "bot", "c"),
        (2, 0, "user", "a b"),
        (2, 1, "bot", "d"),
    ]
    turns_df = documents(spark, [*rows, (10, 5, "user", "a b")], TURNS_SCHEMA)
    texts_df = turns_df.select(
        turn_content_hash(col("role"), col("text")).alias("turn_ref"), "text"
    ).distinct()
    assert bag(
        PrefixTrie.build(turns_df).nodes().join(texts_df, "turn_ref", "left"),
        *NODE_COLUMNS,
        "n_ends",
        "text",
    ) == {
        (1, 0, None, 3, 1, 2, 4, 0, None): 1,
        (1, 1, 1, 3, 2, 2, 4, 1, "a b"): 1,
        (1, 2, 1, 1, 0, 1, 0, 1, "c"): 1,
        (2, 2, 1, 1, 0, 1, 0, 1, "d"): 1,
    }


def test_forks_with_edge_case_rows_match_reference(
    spark, monkeypatch, no_broadcasts, many_ranges
):
    monkeypatch.setattr(sequence_hashes, "BLOCK_ELEMENTS", 16)
    rows, forks = generate_conversations(0, 300)
    rows += [
        (conv_id, turn, "user", f"step {turn}")
        for conv_id in (500, 501)
        for turn in range(150)
    ]
    rows += [
        (conv_id, 0, "user", "long " * 300_000 + suffix)
        for conv_id, suffix in [(502, "a"), (503, "a"), (504, "b")]
    ]
    rows += [(None, 0, "user", "hi"), (2**63 - 1, 0, "user", "hi"), *rows[:20]]
    forks += [(501, 500, 70), (504, 500, 2**31 - 1), (777, 0, 2)]
    ignored_forks = [forks[0], (501, 0, 3), (500, 1, None), (502, 1, -4), (None, 0, 1)]
    assert actual_trie(spark, rows, forks + ignored_forks) == reference_trie(
        rows, forks
    )


def test_fingerprint_collisions_are_detected_and_resolved(spark, caplog):
    rows, forks = generate_conversations(1, 120)
    assert actual_trie(
        spark, rows, forks, hashes=SequenceHasher(lanes=1, prime=101)
    ) == reference_trie(rows, forks)
    assert "had one fingerprint" in caplog.text


def test_id_digest_of_skewed_key_uses_few_bounded_blocks(
    spark, monkeypatch, many_ranges
):
    monkeypatch.setattr(sequence_hashes, "BLOCK_ELEMENTS", 64)
    rng = random.Random(2)
    ids_by_key = {
        "crowd": [rng.randrange(-(2**63), 2**63) for _ in range(6400)],
        "few": [10, -3, 9],
    }
    members_df = documents(
        spark,
        [(key, id_) for key, ids in ids_by_key.items() for id_ in ids * 3],
        "key string, id long",
    )
    block_sizes = [
        row.ids.count(",") + 1
        for row in serialize_member_blocks(members_df, "key", "id", "ids").collect()
    ]
    assert max(block_sizes) == 64 and len(block_sizes) <= 110
    expected = {
        key: sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
        for key, ids in ids_by_key.items()
    }
    assert (
        dict(compute_id_digests(members_df, "key", "id", "digest").collect())
        == expected
    )


def test_empty_input_returns_no_nodes(spark):
    assert actual_trie(spark, [], [(1, 0, 2)]) == Counter()

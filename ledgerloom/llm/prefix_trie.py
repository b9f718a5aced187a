"""A prefix trie over conversation turns, used to measure the savings from prefix sharing.

A conversation may be a fork: the head of another conversation followed by its own later turns. Reconstructed
conversations are never materialized. Texts are read once and replaced by content hashes. Each head and each
conversation's own suffix is fingerprinted once, and a fork's prefix fingerprints are products of the two. Prefixes with
the same fingerprint form a node. To rule out collisions, its members must have the same last-turn hash and the same
parent, which proves them equal by induction.

Each node is assigned to its member with the smallest id, so a subtree total is a sum along its members' own turns.
The number of steps is therefore independent of the depth of the trie.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sha2,
    struct,
    unhex,
    when,
)

from ledgerloom.functions.numeric import coalesce_zero
from ledgerloom.llm.corpus import WORD_PATTERN, LookupTable, Rows, written
from ledgerloom.llm.sequence_hashes import SequenceHasher, compute_id_digests
from ledgerloom.operators.ranking import with_running_totals

log = logging.getLogger(__name__)

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def turn_content_hash(role: Column, text: Column) -> Column:
    """Return the content hash that links a node's ``turn_ref`` to its text. Nulls are treated as empty strings."""
    role, text = (coalesce(column.cast("string"), lit("")) for column in (role, text))
    return unhex(sha2(concat_ws(":", length(role), role, text), 256))


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as ``prefixes`` (one row per conversation and depth) and ``groups`` (one row per ``node``)."""

    prefixes: DataFrame
    groups: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        forks: DataFrame | None = None,
        hashes: SequenceHasher = SequenceHasher(),
    ) -> PrefixTrie:
        """Build the trie from a DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

        Each row of ``forks`` replaces the first ``head`` turns of ``conv_id`` with the first ``head`` original turns of
        ``base_id``: all of them if the base has fewer, and none if it is missing or null. A null or negative head is
        treated as 0. If a conversation has several fork rows, the largest head is used, with ties broken by the largest
        base. Fork rows for unknown conversations are ignored.

        Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or text is treated as
        empty, texts may be any length, and duplicate rows count as separate turns. Rows with a null ``conv_id`` and
        extra columns are ignored. An input with no conversations produces no nodes, not even a root.
        """
        indexed_df = _index_turn_references(Rows(turns))
        max_turns = indexed_df.agg(coalesce_zero(F.max("index") + 1)).first()[0]
        fork_plans = _build_fork_plans(indexed_df, forks)
        while True:
            prefixes_df = written(
                _build_prefixes(indexed_df, fork_plans, hashes, max_turns), "prefixes"
            )
            groups_df = written(_aggregate_prefix_nodes(prefixes_df), "prefix-groups")
            if groups_df.where("NOT verified").isEmpty():
                return cls(prefixes_df, groups_df)
            hashes = replace(hashes, lanes=2 * hashes.lanes)
            log.warning(
                "Different prefixes had one fingerprint; grouping them anew with %d lanes",
                hashes.lanes,
            )

    def nodes(self) -> DataFrame:
        """Return one row per node, keyed by its smallest member ``conv_id`` and its ``depth``.

        ``n_convs`` counts the members and ``n_leaves`` counts the leaves of the subtree. ``saved_tokens`` sums, over
        the subtree, the word count of each node's last turn times ``n_convs - 1``. ``n_ends`` counts the members that
        end at the node, and ``ends_sha256`` is their digest from ``compute_id_digests``. ``turn_ref`` is the
        ``turn_content_hash`` of the last turn.
        """
        node_metrics_df = self.groups.selectExpr(
            "conv_id",
            "node.length AS depth",
            "int(n_ends = n_convs) AS leaves",
            "(n_convs - 1) * words AS saved",
        )
        paths_df = self.prefixes.selectExpr("conv_id", "node.length AS depth", "node")
        path_metrics_df = written(
            paths_df.join(node_metrics_df.hint("merge"), ["conv_id", "depth"], "left"),
            "booked-prefixes",
        )
        subtree_metrics_df = with_running_totals(
            path_metrics_df, ["conv_id"], ["depth"], ["leaves", "saved"]
        ).selectExpr(
            "node",
            "leaves_total - leaves_before AS n_leaves",
            "saved_total - saved_before AS saved_tokens",
        )
        children_df = self.groups.where("parent IS NOT NULL").selectExpr(
            "parent AS node", "1 AS n_children"
        )
        totals_df = (
            subtree_metrics_df.unionByName(children_df, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *[
                    coalesce_zero(F.sum(name)).alias(name)
                    for name in ("n_children", "n_leaves", "saved_tokens")
                ]
            )
        )
        digests_df = compute_id_digests(
            self.prefixes.where("is_end"), "node", "conv_id", "ends_sha256"
        )

        # A single-member parent has the same conv_id as its child, so only shared parents need a lookup.
        shared_parents_df = self.groups.where("n_convs > 1").selectExpr(
            "node AS parent", "conv_id AS parent_conv_id"
        )
        nodes_df = LookupTable(shared_parents_df, "shared-prefixes").onto(
            self.groups, ["parent"], "node", "left"
        )
        derived_columns = {
            "depth": col("node.length"),
            "parent_conv_id": when(
                isnotnull("parent"), coalesce("parent_conv_id", "conv_id")
            ),
            "ends_sha256": coalesce("ends_sha256", sha2(lit(""), 256)),
        }
        joined_df = nodes_df.join(totals_df.hint("merge"), "node").join(
            digests_df.hint("merge"), "node", "left"
        )
        return joined_df.withColumns(derived_columns).select(
            *NODE_COLUMNS, "ends_sha256", "n_ends", "turn_ref"
        )


def _index_turn_references(rows: Rows) -> DataFrame:
    """Return each turn's ``turn_ref``, ``words`` count, zero-based ``index`` and conversation length (``turns``)."""
    role = coalesce(rows["role"].cast("string"), lit(""))
    turns = rows.frame.select(
        rows["conv_id"].cast("long").alias("conv_id"),
        rows["turn"].alias("turn"),
        struct(role.alias("role"), rows.text.alias("text")).alias("said"),
    ).where("conv_id IS NOT NULL")
    # Keep the text only for tied turns, where it is needed as a tie-breaker.
    tied_turns = LookupTable(
        turns.groupBy("conv_id", "turn").count().where("count > 1"), "tied-turns"
    )
    references_df = tied_turns.onto(turns, ["conv_id", "turn"], "said", "left").select(
        "conv_id",
        "turn",
        when(isnotnull("count"), col("said")).alias("said"),
        monotonically_increasing_id().alias("row"),
        turn_content_hash(col("said.role"), col("said.text")).alias("turn_ref"),
        regexp_count("said.text", lit(WORD_PATTERN)).alias("words"),
        lit(1).alias("one"),
    )
    ranked_df = with_running_totals(
        written(references_df, "turn-references"),
        ["conv_id"],
        ["turn", "said", "row"],
        ["one"],
    )
    indexed_df = ranked_df.selectExpr(
        "conv_id", "one_before AS index", "one_total AS turns", "turn_ref", "words"
    )
    return written(indexed_df, "turns")


def _build_fork_plans(indexed_df: DataFrame, forks: DataFrame | None) -> LookupTable:
    """Build a lookup of each conversation's ``base_id``, ``head`` and longest head requested by a fork (``lent``)."""
    lengths_df = indexed_df.where("index = 0").selectExpr("conv_id", "turns AS length")
    if forks is None:
        return LookupTable(
            lengths_df.selectExpr(
                "*", "conv_id AS base_id", "0L AS head", "0L AS lent"
            ),
            "forks",
        )
    rows = Rows(forks)
    conv_id, base_id, head = (
        rows[name].cast("long") for name in ("conv_id", "base_id", "head")
    )
    fork = struct(greatest(head, lit(0)).alias("head"), base_id.alias("base_id"))
    plans_df = (
        lengths_df.unionByName(
            rows.frame.select(conv_id.alias("conv_id"), fork.alias("fork")),
            allowMissingColumns=True,
        )
        .unionByName(
            rows.frame.select(base_id.alias("conv_id"), head.alias("lent")),
            allowMissingColumns=True,
        )
        .groupBy("conv_id")
        .agg(*[F.max(name).alias(name) for name in ("length", "fork", "lent")])
        .where("length IS NOT NULL")
    )
    return LookupTable(
        plans_df.selectExpr(
            "conv_id", "length", "fork.base_id", "nvl(fork.head, 0) AS head", "lent"
        ),
        "forks",
    )


def _build_prefixes(
    indexed_df: DataFrame,
    fork_plans: LookupTable,
    hashes: SequenceHasher,
    max_turns: int,
) -> DataFrame:
    """Return the fingerprint (``node``), ``parent`` and last turn of each prefix of each reconstructed conversation."""
    segments_expr = "inline(array(struct(true AS lending, index AS place), struct(false AS lending, index - head AS place)))"
    segments_df = (
        fork_plans.onto(indexed_df, ["conv_id"], "index")
        .selectExpr("*", segments_expr)
        .where("if(lending, place < lent, place >= 0)")
        .selectExpr(
            "conv_id",
            "lending",
            "place AS index",
            "index + 1 = turns AS is_end",
            "turn_ref",
            "words",
        )
    )
    hashed_df = written(
        hashes.with_prefixes(
            segments_df, ["conv_id", "lending"], "turn_ref", max_turns
        ),
        "stretches",
    )

    heads = LookupTable(hashed_df.where("lending").drop("lending"), "heads")
    inherited_df = (
        heads.onto(
            fork_plans.frame.where("head > 0"),
            ["base_id"],
            "conv_id",
            conv_id="base_id",
        )
        .where("index < head")
        .withColumn("closes", expr("is_end OR index + 1 = head"))
    )
    fork_points = LookupTable(
        inherited_df.where("closes").selectExpr("conv_id", "through AS joint"), "joints"
    )
    suffixes_df = (
        fork_points.onto(hashed_df.where("NOT lending"), ["conv_id"], "index", "left")
        .withColumn("joint", coalesce("joint", hashes.empty))
        .withColumns(
            {
                name: hashes.product("joint", name, max_turns)
                for name in ("before", "through")
            }
        )
    )

    columns = (
        "conv_id",
        "through AS node",
        "before AS parent",
        "turn_ref",
        "words",
        "is_end",
    )
    roots_df = fork_points.onto(
        fork_plans.frame, ["conv_id"], "conv_id", "left"
    ).select(
        "conv_id",
        hashes.empty.alias("node"),
        expr("joint IS NULL AND length <= head AS is_end"),
    )
    return (
        inherited_df.withColumn("is_end", expr("closes AND length <= head"))
        .selectExpr(*columns)
        .unionByName(suffixes_df.selectExpr(*columns))
        .unionByName(roots_df, allowMissingColumns=True)
    )


def _aggregate_prefix_nodes(prefixes_df: DataFrame) -> DataFrame:
    incoming_edge = struct("parent", "turn_ref")
    return prefixes_df.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        count_if("is_end").alias("n_ends"),
        coalesce_zero(F.max("words")).alias("words"),
        *[F.min(incoming_edge)[name].alias(name) for name in ("parent", "turn_ref")],
        (F.min(incoming_edge) == F.max(incoming_edge)).alias("verified"),
    )

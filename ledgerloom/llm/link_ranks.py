"""Trust and distrust of hosts as two personalised PageRanks, with built-in functions only.

Trust flows from its seeds along the links between hosts (Gyöngyi, Garcia-Molina and Pedersen 2004). Distrust flows
against them, to the hosts that point at its seeds (Krishnan and Raj 2006). The links are salted and stored in buckets
once, so each step of the power iteration shuffles only scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from ledgerloom.functions.numeric import coalesce_zero
from ledgerloom.llm.corpus import LookupTable, RollingCheckpoint, written
from ledgerloom.session import create_scratch_folder, get_shuffle_partitions
from ledgerloom.sources.tables import read_bucketed, write_bucketed

LINKS_PER_SALT = 100_000
ROWS_PER_TASK = 1_000_000

_NODE_KEYS = ("trusting", "host")
_SALTED_NODE_KEYS = (*_NODE_KEYS, "salt")


def propagate_trust(
    seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` for all hosts of the ``seeds``, which have those columns, and the ``links``.

    Each kind of seed is scaled to sum to 1, so that neither wins by numbers. A link of ``origin`` and ``target`` weighs
    by its ``pages``, and a host passes on ``damping`` of its score. The errors of all scores sum to ``tolerance`` at
    most.
    """
    both_ways = (
        "stack(2, true, origin, target, false, target, origin) AS (trusting, host, to)"
    )
    usable = links.where("pages > 0 AND origin IS NOT NULL AND target IS NOT NULL")
    edges = written(usable.selectExpr(both_ways, "pages"), "host-links")
    hosts = written(
        seeds.selectExpr(
            "host",
            "stack(2, true, double(trust), false, double(distrust)) AS (trusting, seed)",
        )
        .unionByName(edges.drop("to"), allowMissingColumns=True)
        .groupBy(*_NODE_KEYS)
        .agg(
            coalesce_zero(F.sum("seed")).alias("seed"),
            F.sum("pages").alias("total"),
            count("pages").alias("degree"),
        )
        .withColumn("salts", ceil(col("degree") / LINKS_PER_SALT)),
        "hosts",
    )
    trust, distrust, rows = hosts.selectExpr(
        "sum(seed) FILTER (WHERE trusting)",
        "sum(seed) FILTER (WHERE NOT trusting)",
        "nvl(sum(degree + 1), 0)",
    ).first()
    # The iteration has many steps, so it starts no more tasks than the size of the graph calls for.
    tasks = min(rows // ROWS_PER_TASK + 1, get_shuffle_partitions(links.sparkSession))
    bucketed = _write_bucketed_edges(edges, hosts, tasks)

    seed = col("seed") / when(col("trusting"), trust or 1.0).otherwise(distrust or 1.0)
    steps = RollingCheckpoint()
    scores = hosts.select(
        *_NODE_KEYS, "total", "salts", seed.alias("seed"), seed.alias("score")
    )
    while True:
        scores = steps.written(
            _step(scores, bucketed, damping).coalesce(tasks), "host-scores"
        )
        # Each step shrinks the distance to the solution by the damping, so the last change bounds what remains.
        change = scores.selectExpr("nvl(sum(abs(score - previous)), 0)").first()[0]
        if not change * damping > tolerance * (1 - damping):
            break
    kinds = expr("sum(if(trusting, score, 0)) AS trust"), expr(
        "sum(if(trusting, 0, score)) AS distrust"
    )
    return scores.groupBy("host").agg(*kinds).coalesce(tasks)


def _write_bucketed_edges(
    edges: DataFrame, hosts: DataFrame, buckets: int
) -> DataFrame:
    hubs = LookupTable(hosts.where("salts > 1").select(*_NODE_KEYS, "salts"), "hubs")
    salt = pmod(xxhash64("to"), coalesce("salts", lit(1))).alias("salt")
    salted = hubs.onto(edges, _NODE_KEYS, "to", "left").select(
        *_NODE_KEYS, salt, "to", "pages"
    )
    path = f"{create_scratch_folder(edges.sparkSession, 'link-buckets')}/links"
    write_bucketed(salted, path, _SALTED_NODE_KEYS, buckets)
    return read_bucketed(edges.sparkSession, path, salted.schema, _SALTED_NODE_KEYS)


def _step(scores: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    senders = scores.where("salts > 0 AND score > 0").selectExpr(
        *_NODE_KEYS, "explode(sequence(0, salts - 1)) AS salt", "score / total AS flow"
    )
    arrived = edges.join(senders.hint("shuffle_hash"), list(_SALTED_NODE_KEYS)).select(
        "trusting",
        col("to").alias("host"),
        (damping * col("flow") * col("pages")).alias("score"),
    )
    restarted = scores.withColumns(
        {"previous": col("score"), "score": (1 - damping) * col("seed")}
    )
    sums = [
        coalesce_zero(F.sum(name)).alias(name)
        for name in restarted.columns
        if name not in _NODE_KEYS
    ]
    return (
        restarted.unionByName(arrived, allowMissingColumns=True)
        .groupBy(*_NODE_KEYS)
        .agg(*sums)
    )

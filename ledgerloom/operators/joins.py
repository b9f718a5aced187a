"""Equi-joins for nullable or skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MAX_BROADCAST_KEYS = 500_000
MAX_BROADCAST_FINGERPRINTS = 5_000_000
MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 20_000
CROWDED_SHARE = 0.001


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided join in which null keys match each other. Key columns come from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def broadcast_if_small(
    keys_df: DataFrame, key_count: int, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint if ``key_count`` is at most ``limit``; otherwise leave ``keys_df`` for a shuffle join."""
    return broadcast(keys_df) if key_count <= limit else keys_df


def hint_hash_join(keys_df: DataFrame, key_count: int) -> DataFrame:
    """Hint a broadcast join if ``keys_df`` is small enough, else a shuffle hash join. Neither sorts the other side."""
    return (
        broadcast(keys_df)
        if key_count <= MAX_BROADCAST_KEYS
        else keys_df.hint("shuffle_hash")
    )


def fingerprints(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash each row's ``keys`` to a fixed eight-byte fingerprint, regardless of key length."""
    return df.select(xxhash64(*keys).alias("fingerprint"))


def prefilter_by_fingerprint(
    df: DataFrame, keys: Sequence[str], fingerprints_df: DataFrame
) -> DataFrame:
    """Keep rows whose key hash is in ``fingerprints_df``. Hash collisions can cause occasional false positives."""
    return df.join(fingerprints_df, xxhash64(*keys) == col("fingerprint"), "left_semi")


def find_skewed_keys(df: DataFrame, key: str) -> DataFrame:
    """Return up to ``1 / CROWDED_SHARE`` keys, including every key with more than ``CROWDED_SHARE`` of the rows.

    Uses a single scan and no shuffle. False positives can vary between runs, so materialize the result.
    """
    return df.freqItems([key], CROWDED_SHARE).select(
        explode(f"{key}_freqItems").alias(key)
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner or left join, salting each skewed key in proportion to its fact row count.

    Fact rows are salted by the hash of ``spread_by``, and only dimension rows with skewed keys are replicated.
    At most ``MAX_SALTED_KEYS`` keys are broadcast. Any other key has less than ``1 / MAX_SALTED_KEYS`` of the
    fact rows and joins unsalted, so the limit never changes the result.
    """
    skewed_keys = broadcast(
        facts.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .where("_salts > 1")
        .orderBy(desc("_salts"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))
    salted_facts = null_safe_join(facts, skewed_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts)
    )
    salted_dimension = null_safe_join(dimension, skewed_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted_facts.drop("_salts"),
        salted_dimension.drop("_salts"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")

"""Approximate statistics from fixed-size sketches, each built in a single aggregation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    posexplode,
    trunc,
    when,
    xxhash64,
)

from ledgerloom.functions.numeric import array_literal

# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def customer_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of customer IDs per month and merchant category."""
    # Hash IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS)
    return transactions.groupBy(
        trunc("txn_date", "month").alias("txn_month"), "merchant_category"
    ).agg(count("*").alias("transactions"), sketch.alias("customers"))


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up ``customer_sketches`` to transaction counts and estimated distinct customers per ``keys`` group."""
    return sketches.groupBy(*keys).agg(
        F.sum("transactions").alias("transactions"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return each group's exact count ``n`` and one column per named quantile, accurate to ``rank_error``."""
    quantiles = percentile_approx(
        col(value_col).cast("double"),
        list(probabilities.values()),
        math.ceil(1 / rank_error),
    )
    return (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def approximate_rank_effects(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    in_first_sample: Column,
    max_error: float = 0.008,
) -> DataFrame:
    """Return each group's two sample sizes and rank-biserial correlation, accurate to ``max_error``.

    Each sample is approximated by evenly spaced quantiles, on which the correlation is computed exactly.
    Discretization and sketching each add at most ``max_error / 8`` of error to a sample's distribution,
    and the correlation error is at most twice the sum over both samples.
    """
    num_quantiles = math.ceil(4 / max_error)
    probabilities = array_literal(
        ((index + 0.5) / num_quantiles for index in range(num_quantiles)), "double"
    )

    def estimate_quantiles(in_sample: Column) -> Column:
        return percentile_approx(
            when(in_sample, col(value_col).cast("double")),
            probabilities,
            2 * num_quantiles,
        )

    summaries = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(
            count_if(in_first_sample).alias("n0"),
            count_if(~in_first_sample).alias("n1"),
            concat(
                estimate_quantiles(in_first_sample),
                estimate_quantiles(~in_first_sample),
            ).alias("points"),
        )
        .where("n0 > 0 and n1 > 0")
    )
    in_second_sample = col("index") >= num_quantiles
    cumulative_count = count_if(in_second_sample).over(
        Window.partitionBy(*keys).orderBy("point")
    )
    tie_count = count_if(in_second_sample).over(Window.partitionBy(*keys, "point"))
    return (
        summaries.select(
            *keys, "n0", "n1", posexplode("points").alias("index", "point")
        )
        .withColumn("wins", when(~in_second_sample, cumulative_count - tie_count / 2))
        .groupBy(*keys, "n0", "n1")
        .agg((1 - 2 * F.sum("wins") / num_quantiles**2).alias("approx_rank_biserial_r"))
    )

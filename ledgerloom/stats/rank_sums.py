"""The two-sided Mann-Whitney U test, with the rank-biserial correlation as the effect size.

U counts the cross-group pairs in which the first group's value is larger, with ties counted as 0.5. It is
computed from value counts and cumulative sums, without generating pairs or ranking rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, sqrt, struct, when

from ledgerloom.functions.tails import two_sided_exact_u_tail, two_sided_normal_tail
from ledgerloom.operators.ranking import (
    RANGE_COLUMN,
    repartition_by_range_id,
    sum_preceding,
    with_range_ids,
)
from ledgerloom.stats.descriptives import descriptive_aggregates, add_cumulative_counts

# Tie-free samples within both limits use the exact distribution of U; all others use the normal approximation.
EXACT_MAX_SMALLER_GROUP = 8
EXACT_MAX_PAIRS = 100_000


def count_values(
    df: DataFrame, keys: Sequence[str], value_col: str, in_first_sample: Column
) -> DataFrame:
    """Count rows in the ``first`` and ``second`` samples per ``keys`` group and distinct non-null value."""
    return (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, col(value_col).alias("value"))
        .agg(
            count_if(in_first_sample).alias("first"),
            count_if(~in_first_sample).alias("second"),
        )
    )


def tie_term(tie_count: Column) -> Column:
    """Return the unscaled tie correction to the variance of U for a value that occurs ``tie_count`` times."""
    return F.pow(tie_count, 3) - tie_count


def rank_sum_tests(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run one test per ``count_values`` group with two non-empty samples. See ``conclude`` for the output columns."""
    return conclude(rank_sums(counts, keys))


def rank_sums(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute sample sizes ``n0`` and ``n1``, U as ``statistic`` and the summed ``tie_term`` as ``ties`` per test.

    Pairs are counted within task-sized value ranges first and then across ranges, so one very large test
    parallelizes as well as millions of small ones.
    """
    first_count = col("first")
    second_count = col("second")
    within_range_window = Window.partitionBy(*keys, RANGE_COLUMN).orderBy("value")
    cross_range_window = Window.partitionBy(*keys).orderBy(RANGE_COLUMN)
    range_totals = (
        repartition_by_range_id(with_range_ids(counts, [*keys, "value"]))
        .withColumn(
            "wins",
            first_count
            * (sum_preceding(second_count, within_range_window) + second_count / 2),
        )
        .groupBy(*keys, RANGE_COLUMN)
        .agg(
            F.sum(first_count).alias("first"),
            F.sum(second_count).alias("second"),
            F.sum("wins").alias("wins"),
            F.sum(tie_term(first_count + second_count)).alias("ties"),
        )
    )
    return (
        range_totals.withColumn(
            "wins",
            col("wins")
            + first_count.cast("double")
            * sum_preceding(second_count, cross_range_window),
        )
        .groupBy(*keys)
        .agg(
            F.sum(first_count).alias("n0"),
            F.sum(second_count).alias("n1"),
            F.sum("wins").alias("statistic"),
            F.sum("ties").alias("ties"),
        )
        .where("n0 > 0 and n1 > 0")
    )


def rank_sums_with_descriptives(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``rank_sums`` and per-sample descriptive statistics (``first``, ``second``) from the same sort."""
    first_count = col("first")
    second_count = col("second")
    samples = ("first", "second")
    return (
        add_cumulative_counts(counts, keys, samples)
        .groupBy(*keys, "first_total", "second_total")
        .agg(
            F.sum(first_count * (col("second_before") + second_count / 2)).alias(
                "statistic"
            ),
            F.sum(tie_term(first_count + second_count)).alias("ties"),
            *[
                struct(*descriptive_aggregates(sample)).alias(sample)
                for sample in samples
            ],
        )
        .withColumnsRenamed({"first_total": "n0", "second_total": "n1"})
        .where("n0 > 0 and n1 > 0")
    )


def conclude(summaries: DataFrame) -> DataFrame:
    """Add an unrounded ``p_value`` and ``effect_size`` to rows of ``n0``, ``n1``, U as ``statistic``, and ``ties``.

    The effect size is positive when values in the second sample tend to be larger.
    """
    n0 = col("n0")
    n1 = col("n1")
    u = col("statistic")
    ties = col("ties")
    num_pairs = n0.cast("double") * n1
    pooled_size = (n0 + n1).cast("double")
    variance = (
        num_pairs / 12 * (pooled_size + 1 - ties / (pooled_size * (pooled_size - 1)))
    )
    z = when(variance > 0, (F.abs(u - num_pairs / 2) - 0.5) / sqrt(variance))
    use_exact = (
        (ties == 0)
        & (least(n0, n1) <= EXACT_MAX_SMALLER_GROUP)
        & (num_pairs <= EXACT_MAX_PAIRS)
    )
    p_value = coalesce(
        two_sided_exact_u_tail(when(use_exact, u), n0, n1), two_sided_normal_tail(z)
    )
    return summaries.withColumns(
        {"p_value": p_value, "effect_size": (num_pairs - 2 * u) / num_pairs}
    ).drop("ties")

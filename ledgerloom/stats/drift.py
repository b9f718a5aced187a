"""Detect distribution drift between incoming batches and historical data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from ledgerloom.functions.numeric import coalesce_zero
from ledgerloom.operators.ranking import with_running_totals
from ledgerloom.session import materialize
from ledgerloom.stats import independence, rank_sums
from ledgerloom.stats.results import ALPHA, add_significance, round_results


def drift_tests(
    history_df: DataFrame,
    batches_df: DataFrame,
    measure: str,
    labels: Sequence[str],
    alpha: float = ALPHA,
) -> DataFrame:
    """Test each ``batch_date`` against the history: Mann-Whitney U for ``measure``, chi-square for each label column.

    The history is aggregated once rather than replicated per batch: both statistics can be expressed as
    historical totals plus a sum over only the values present in the batch.
    """
    counts_df = materialize(_value_counts(history_df, batches_df, measure, labels))
    history_count = col("old")
    count = col("count")
    baseline_df = (
        counts_df.groupBy("column_name", "level")
        .agg(coalesce_zero(F.sum(when(~col("delivered"), count))).alias("old"))
        .withColumns(
            {
                "old_ties": rank_sums.tie_term(history_count),
                "old_levels": (history_count > 0).cast("int"),
            }
        )
    )
    baseline_df = with_running_totals(
        baseline_df, ["column_name"], ["level"], ["old", "old_ties", "old_levels"]
    )
    stats_df = (
        counts_df.where("delivered")
        .join(baseline_df.where("old_total > 0"), ["column_name", "level"])
        .groupBy("batch_date", "column_name")
        .agg(
            F.max("old_total").alias("n0"),
            F.sum(count).alias("n1"),
            F.sum(
                count * (col("old_total") - col("old_before") - history_count / 2)
            ).alias("wins"),
            (
                F.max("old_ties_total")
                + F.sum(rank_sums.tie_term(history_count + count) - col("old_ties"))
            ).alias("ties"),
            (F.max("old_levels_total") + count_if(history_count == 0)).alias("levels"),
            F.sum(history_count.cast("double") * count / (history_count + count)).alias(
                "overlap"
            ),
            F.max(struct(history_count, count.alias("new"))).alias("any_level"),
        )
    )
    stats_df = materialize(stats_df)

    common_columns = ("batch_date", "column_name", "n0", "n1")
    is_measure = col("column_name") == measure
    mann_whitney_df = rank_sums.conclude(
        stats_df.where(is_measure).selectExpr(
            *common_columns, "wins as statistic", "ties"
        )
    )
    chi_square_df = independence.conclude(
        stats_df.where(~is_measure).selectExpr(
            *common_columns,
            "n0 + n1 as n",
            "levels as n_rows",
            "2 as n_columns",
            "greatest((n0 + n1) * (1 - overlap * (n0 + n1) / n0 / n1), 0) as pearson",
            "abs(double(any_level.new) * n0 - double(any_level.old) * n1) / (n0 + n1) as deviation",
        )
    )
    results = round_results(
        add_significance(
            mann_whitney_df.unionByName(chi_square_df.select(*mann_whitney_df.columns)),
            alpha,
        )
    )
    return results.withColumnsRenamed(
        {"n0": "n_history", "n1": "n_batch", "is_significant": "drifted"}
    )


def _value_counts(
    history_df: DataFrame, batches_df: DataFrame, measure: str, labels: Sequence[str]
) -> DataFrame:
    """Count rows per column and non-null value (``level``) in the history and in each incoming batch."""

    def build_entry(name: str, numeric_value: Column, string_value: Column) -> Column:
        level = when(
            col(name).isNotNull(),
            struct(numeric_value.alias("number"), string_value.alias("text")),
        )
        return struct(lit(name).alias("column_name"), level.alias("level"))

    entries = [build_entry(measure, col(measure), lit(None).cast("string"))]
    entries += [
        build_entry(name, lit(None), col(name).cast("string")) for name in labels
    ]
    combined_df = batches_df.select(
        "batch_date", lit(True).alias("delivered"), measure, *labels
    ).unionByName(
        history_df.select(lit(False).alias("delivered"), measure, *labels),
        allowMissingColumns=True,
    )
    return (
        combined_df.select("batch_date", "delivered", inline(array(*entries)))
        .where(col("level").isNotNull())
        .groupBy("batch_date", "delivered", "column_name", "level")
        .count()
    )

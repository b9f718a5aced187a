"""Portfolio reports over the marts: exposure, watch lists, migrations and cohorts."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    create_map,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    months_between,
    row_number,
    sequence,
    trunc,
    try_element_at,
)

from ledgerloom.domain import LTV_SEGMENTS, UNKNOWN_TIER
from ledgerloom.functions.numeric import MONEY_TOTAL_TYPE, coalesce_zero, rounded_rate
from ledgerloom.session import materialize
from ledgerloom.sources.tables import literal_table

ALL = "all"
NEW = "NEW"


def compute_exposure_totals(risk: DataFrame) -> DataFrame:
    """Aggregate customers, spend and recent defaults by credit tier and risk bucket, with all subtotals."""
    dimensions = ("credit_tier", "risk_bucket")
    count_columns = ("customers", "txns_last_90d", "defaults_last_90d")
    sum_exprs = [
        F.sum(name).alias(name)
        for name in (count_columns[0], "total_spend", *count_columns[1:])
    ]
    tier = coalesce("dominant_credit_tier", lit(UNKNOWN_TIER))
    risk_with_tier = risk.withColumns({"credit_tier": tier, "customers": lit(1)})
    # cube() returns no rows for empty input, so add a placeholder to guarantee a grand total row.
    grand_total_placeholder = literal_table(
        risk.sparkSession, [(None, None)], "credit_tier string, risk_bucket string"
    )
    return (
        risk_with_tier.cube(*dimensions)
        .agg(*sum_exprs)
        .unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(*sum_exprs)
        .fillna(ALL, dimensions)
        .fillna(0, count_columns)
        .withColumn(
            "default_rate", rounded_rate(col("defaults_last_90d"), col("txns_last_90d"))
        )
    )


def build_watch_list(risk: DataFrame, churn: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` highest-spending customers in each risk bucket, with their churn label.

    Each task keeps only its local top N rows before the shuffle, so no task has to receive an entire bucket.
    """
    spend_window = Window.partitionBy("risk_bucket").orderBy(
        desc("total_spend"), "customer_id"
    )
    top_customers = (
        risk.where(col("total_spend").isNotNull())
        .withColumn("spend_rank", row_number().over(spend_window))
        .where(col("spend_rank") <= top_n)
    )
    return top_customers.join(
        churn.select("customer_id", "churn_risk_label"), "customer_id"
    ).select(
        "risk_bucket",
        "spend_rank",
        "customer_id",
        "total_spend",
        "rolling_90d_default_rate",
        "churn_risk_label",
    )


def count_bucket_migrations(snapshots: DataFrame) -> DataFrame:
    """Count customer migrations for each pair of risk buckets between consecutive snapshots."""
    previous_bucket = lag("risk_bucket", default=NEW).over(
        Window.partitionBy("customer_id").orderBy("as_of")
    )
    from_bucket_window = Window.partitionBy("as_of", "from_bucket")
    return (
        snapshots.select(
            "as_of",
            previous_bucket.alias("from_bucket"),
            col("risk_bucket").alias("to_bucket"),
        )
        .groupBy("as_of", "from_bucket", "to_bucket")
        .agg(count("*").alias("customers"))
        .withColumn(
            "share", col("customers") / F.sum("customers").over(from_bucket_window)
        )
    )


def compute_segment_transitions(history: DataFrame) -> DataFrame:
    """Aggregate transitions between consecutive history rows and flag those that follow the expected progression."""
    next_segment = lead("ltv_segment").over(
        Window.partitionBy("customer_id").orderBy("effective_date")
    )
    customer_transitions = (
        history.withColumn("to_segment", next_segment)
        .where(~col("is_current"))
        .groupBy("customer_id", col("ltv_segment").alias("from_segment"), "to_segment")
        .agg(
            count("*").alias("made"),
            F.sum(datediff("expiry_date", "effective_date")).alias("days"),
        )
    )
    expected_transitions = create_map(
        *[lit(segment) for pair in pairwise(LTV_SEGMENTS) for segment in pair]
    )
    is_expected = (col("to_segment") == LTV_SEGMENTS[-1]) | col(
        "to_segment"
    ).eqNullSafe(try_element_at(expected_transitions, "from_segment"))
    return (
        customer_transitions.groupBy("from_segment", "to_segment")
        .agg(
            F.sum("made").alias("moves"),
            count("*").alias("customers"),
            F.sum("days").alias("days"),
        )
        .withColumns(
            {
                "share": col("moves")
                / F.sum("moves").over(Window.partitionBy("from_segment")),
                "mean_days": col("days") / col("moves"),
                "on_path": is_expected,
            }
        )
        .drop("days")
    )


def compute_cohort_values(transactions: DataFrame) -> DataFrame:
    """Compute monthly metrics per acquisition cohort up to the latest month in the data, including inactive months."""
    cohort_activity = materialize(
        transactions.groupBy("customer_id", trunc("txn_date", "month").alias("month"))
        .agg(F.sum("amount").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("age"),
        )
        .agg(count("*").alias("active_customers"), F.sum("spend").alias("spend"))
    )
    last_month = cohort_activity.select(
        F.max(add_months("cohort_month", "age"))
    ).scalar()
    ages = sequence(lit(0), months_between("last_month", "cohort_month").cast("int"))
    month_spine = (
        cohort_activity.where("age = 0")
        .withColumn("last_month", last_month)
        .select(
            "cohort_month",
            explode(ages).alias("age"),
            col("active_customers").alias("cohort_size"),
        )
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("age")
    return (
        month_spine.join(cohort_activity, ["cohort_month", "age"], "left")
        .withColumns(
            {
                "active_customers": coalesce_zero("active_customers"),
                "spend": coalesce_zero("spend").cast(MONEY_TOTAL_TYPE),
            }
        )
        .withColumn("cumulative_spend", F.sum("spend").over(cumulative_window))
        .withColumn(
            "value_per_customer",
            col("cumulative_spend").cast("double") / col("cohort_size"),
        )
    )

"""Out-of-time validation: score customers at a cutoff date, then measure their subsequent outcomes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from ledgerloom.domain import OUTCOME_DAYS
from ledgerloom.functions.numeric import coalesce_zero
from ledgerloom.marts.churn import (
    label_customers,
    compute_rfm_measures,
    with_rfm_quintiles,
)
from ledgerloom.marts.risk import build_default_risk_mart


def in_outcome_period(cutoff: date, outcome_days: int = OUTCOME_DAYS) -> Column:
    """Return a predicate for transactions dated within ``outcome_days`` after ``cutoff``."""
    return col("txn_date").between(
        cutoff + timedelta(days=1), cutoff + timedelta(days=outcome_days)
    )


def compute_risk_bucket_outcomes(
    transactions: DataFrame, cutoff: date, outcome_days: int = OUTCOME_DAYS
) -> DataFrame:
    """Compute outcome-period default counts and rates for each risk bucket assigned at ``cutoff``."""
    risk_at_cutoff = build_default_risk_mart(
        transactions.where(col("txn_date") <= cutoff), cutoff
    )
    customer_outcomes = (
        transactions.where(in_outcome_period(cutoff, outcome_days))
        .groupBy("customer_id")
        .agg(
            count("*").alias("made"),
            count_if(col("default_flag") == 1).alias("defaulted"),
        )
    )
    return (
        risk_at_cutoff.join(customer_outcomes, "customer_id", "left")
        .groupBy("risk_bucket")
        .agg(
            count("*").alias("customers"),
            count("made").alias("active_customers"),
            count_if(col("defaulted") > 0).alias("defaulted_customers"),
            coalesce_zero(F.sum("made")).alias("transactions"),
            coalesce_zero(F.sum("defaulted")).alias("defaulted_transactions"),
        )
        .withColumn(
            "default_rate", try_divide("defaulted_transactions", "transactions")
        )
    )


def compute_churn_label_outcomes(
    transactions: DataFrame, cutoff: date, outcome_days: int = OUTCOME_DAYS
) -> DataFrame:
    """Count customers who were inactive or churn-flagged in the outcome period, by RFM scoring method and label."""
    is_observed = col("txn_date") <= cutoff
    is_outcome = in_outcome_period(cutoff, outcome_days)
    customers = (
        transactions.groupBy("customer_id")
        .agg(
            F.max(when(is_observed, col("txn_date"))).alias("last_txn_date"),
            count_if(is_observed).alias("total_transactions"),
            F.sum(when(is_observed, col("amount"))).alias("total_spend"),
            (count_if(is_outcome) == 0).alias("silent"),
            (count_if(is_outcome & (col("churn_flag") == 1)) > 0).alias("flagged"),
        )
        .where("total_transactions > 0")
    )
    quintiles = with_rfm_quintiles(
        compute_rfm_measures(customers, cutoff, "silent", "flagged")
    )
    mart_labels = label_customers(quintiles).withColumn("scoring", lit("mart"))
    best_high_labels = label_customers(quintiles, best_scores_high=True).withColumn(
        "scoring", lit("best_high")
    )
    scoring_window = Window.partitionBy("scoring")
    overall_rate = F.sum("silent_customers").over(scoring_window) / F.sum(
        "customers"
    ).over(scoring_window)
    return (
        mart_labels.unionByName(best_high_labels)
        .groupBy("scoring", "churn_risk_label")
        .agg(
            count("*").alias("customers"),
            count_if("silent").alias("silent_customers"),
            count_if("flagged").alias("flagged_customers"),
        )
        .withColumn("silent_rate", col("silent_customers") / col("customers"))
        .withColumn("lift", try_divide("silent_rate", overall_rate))
    )

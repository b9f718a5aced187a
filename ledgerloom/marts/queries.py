"""Predefined staging, mart and portfolio queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.marts import churn, ltv, outcomes, portfolio, risk
from ledgerloom.marts.customers import summarise_customers
from ledgerloom.marts.publishing import (
    CHURN_MART,
    CUSTOMERS,
    HISTORY_MART,
    RISK_MART,
    TRANSACTIONS,
    build_sorted_history,
)
from ledgerloom.marts.staging import read_staged
from ledgerloom.reporting import AS_OF, BUILT_AT, MONTH_ENDS, VALIDATION_CUTOFF
from ledgerloom.session import materialize, create_scratch_folder
from ledgerloom.sources.warehouse import Warehouse, publish_view


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of the latest cleaned version of each landed transaction."""
    return publish_view(TRANSACTIONS, read_staged(spark, data_dir))


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view with one row per customer: activity span, spend, dominant tier and flags."""
    return publish_view(CUSTOMERS, _build_customer_summary(spark, data_dir))


def default_risk_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of each customer's trailing 90-day default rate and risk bucket."""
    mart = risk.build_default_risk_mart(read_staged(spark, data_dir), AS_OF, BUILT_AT)
    return Warehouse.scratch(spark).publish_table(RISK_MART, mart)


def churn_rfm_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of each customer's RFM quintile scores and churn label."""
    mart = churn.churn_scores(_build_customer_summary(spark, data_dir), AS_OF, BUILT_AT)
    return Warehouse.scratch(spark).publish_table(CHURN_MART, mart)


def ltv_history_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of one to four segment intervals per customer, imputed from tenure."""
    return Warehouse.scratch(spark).publish_table(
        HISTORY_MART,
        build_sorted_history(_build_customer_summary(spark, data_dir), BUILT_AT),
    )


def churn_rfm_best_scores_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn scores where 5 is also the best score for frequency and spend."""
    measures = churn.compute_rfm_measures(
        _build_customer_summary(spark, data_dir), AS_OF
    )
    scored = churn.label_customers(
        churn.with_rfm_quintiles(measures), best_scores_high=True
    )
    return scored.select("customer_id", *churn.SCORE_COLUMNS, *churn.LABEL_COLUMNS)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quantiles, so equal values always get the same score."""
    return churn.with_approximate_scores(
        churn.compute_rfm_measures(_build_customer_summary(spark, data_dir), AS_OF)
    )


def churn_label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per churn label who were inactive or churn-flagged in the 90 days after the cutoff."""
    return outcomes.compute_churn_label_outcomes(
        read_staged(spark, data_dir), VALIDATION_CUTOFF
    )


def rolling_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's trailing 90-day default rate on each of their transaction dates."""
    return risk.compute_rolling_default_rates(read_staged(spark, data_dir))


def risk_month_end_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-end snapshots of the risk mart, partitioned by snapshot date."""
    return risk.backfill_risk(
        read_staged(spark, data_dir),
        MONTH_ENDS,
        create_scratch_folder(spark, "risk-snapshots"),
    )


def risk_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer migrations between risk buckets from each month end to the next."""
    return portfolio.count_bucket_migrations(
        risk.risk_snapshots(read_staged(spark, data_dir), MONTH_ENDS)
    )


def risk_bucket_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk bucket's default rate in the 90 days after the cutoff."""
    return outcomes.compute_risk_bucket_outcomes(
        read_staged(spark, data_dir), VALIDATION_CUTOFF
    )


def exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and recent defaults by credit tier and risk bucket, with subtotals and a grand total."""
    return portfolio.compute_exposure_totals(
        risk.build_default_risk_mart(read_staged(spark, data_dir), AS_OF)
    )


def top_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-spending customers in each risk bucket, with their churn label."""
    customers = materialize(
        summarise_customers(
            read_staged(spark, data_dir), risk.trailing_window_measures(AS_OF)
        )
    )
    return portfolio.build_watch_list(
        risk.rate_customers(customers), churn.churn_scores(customers, AS_OF)
    )


def ltv_history_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's segment history from the segments recorded on their transactions."""
    return ltv.build_observed_history(read_staged(spark, data_dir))


def ltv_segment_at_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the LTV mart row that was valid on its date."""
    transactions = read_staged(spark, data_dir)
    return ltv.join_history_as_of(
        transactions, ltv.build_imputed_history(summarise_customers(transactions))
    )


def ltv_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate segment transitions and flag whether each follows the expected progression."""
    return portfolio.compute_segment_transitions(
        ltv.build_observed_history(read_staged(spark, data_dir))
    )


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active customers, spend and cumulative value for each acquisition cohort."""
    return portfolio.compute_cohort_values(read_staged(spark, data_dir))


def _build_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarise_customers(read_staged(spark, data_dir))

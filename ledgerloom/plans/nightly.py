"""The nightly pipeline: ingest batch files, publish the marts and run data quality checks."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ledgerloom.domain import MIN_BATCH_ROWS
from ledgerloom.marts.publishing import (
    CHURN_MART,
    CUSTOMERS,
    HISTORY_MART,
    RISK_MART,
    publish,
)
from ledgerloom.plans.ingest import ingest
from ledgerloom.quality.suite import QualityReport, run_suite
from ledgerloom.sources.landing import LandingTable
from ledgerloom.sources.warehouse import Audit, Warehouse


class NightlyResult(NamedTuple):
    """The ingest report, the published models by name and the quality report of one run."""

    batches: DataFrame
    models: dict[str, DataFrame]
    quality: QualityReport


def run_nightly(
    source: str,
    landing: LandingTable,
    warehouse: Warehouse,
    min_rows: int = MIN_BATCH_ROWS,
    as_of: date | None = None,
    built_at: datetime | None = None,
    since: date | None = None,
    audit: Audit | None = None,
) -> NightlyResult:
    """Validate and load the batches, refresh staging, rebuild the marts and write the quality report.

    Every step is idempotent, so an interrupted run can be resumed by rerunning it. Failed quality rules are
    reported but do not trigger a rollback. Batches before ``since`` are skipped. If ``audit`` rejects the new marts,
    the run stops: loaded batches are retained, and readers still see the previously published marts.
    """
    ingest_report_df = ingest(source, landing, min_rows, since=since)
    models = publish(
        landing, warehouse, as_of, built_at, staged_copies=True, audit=audit
    )
    return NightlyResult(
        ingest_report_df, models, run_suite(landing.read(), models, warehouse.root)
    )


def build_customer_overview(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per customer with the key metrics from every published model."""
    is_current = col("is_current")
    history_df = (
        models[HISTORY_MART]
        .groupBy("customer_id")
        .agg(
            count("*").cast("int").alias("history_rows"),
            F.max(when(is_current, col("ltv_segment"))).alias("current_ltv_segment"),
            F.max(when(is_current, col("effective_date"))).alias("current_since"),
        )
    )
    return (
        models[CUSTOMERS]
        .select("customer_id", "total_transactions", "total_spend")
        .join(
            models[RISK_MART].select(
                "customer_id", "rolling_90d_default_rate", "risk_bucket"
            ),
            "customer_id",
        )
        .join(
            models[CHURN_MART].select(
                "customer_id", "rfm_composite_score", "churn_risk_label"
            ),
            "customer_id",
        )
        .join(history_df, "customer_id")
    )


def build_portfolio_summary(models: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate customers, transactions and spend by risk bucket and churn label."""
    return (
        build_customer_overview(models)
        .groupBy("risk_bucket", "churn_risk_label")
        .agg(
            count("*").alias("customers"),
            F.sum("total_transactions").alias("transactions"),
            F.sum("total_spend").alias("total_spend"),
            F.sum("history_rows").alias("history_rows"),
        )
    )

"""Build the five models from the landing table and publish them."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timezone
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ledgerloom.marts.churn import churn_scores
from ledgerloom.marts.customers import build_customers_query, materialize_customers
from ledgerloom.marts.ltv import build_imputed_history
from ledgerloom.marts.risk import (
    WINDOW_COLUMNS,
    rate_customers,
    trailing_window_measures,
)
from ledgerloom.marts.staging import stage_in_place, build_staging_query
from ledgerloom.session import side_by_side, spool
from ledgerloom.sources import folders
from ledgerloom.sources.landing import LandingTable
from ledgerloom.sources.warehouse import Audit, Warehouse, publish_view

# The names under which the models are published.
TRANSACTIONS = "stage_transactions"
CUSTOMERS = "customer_dimension"
RISK_MART = "default_risk_mart"
CHURN_MART = "churn_rfm_mart"
HISTORY_MART = "ltv_history_mart"

MARTS = (RISK_MART, CHURN_MART, HISTORY_MART)
LAYERS = ("staging", "marts")


def publish(
    landing: LandingTable,
    warehouse: Warehouse,
    as_of: date | None = None,
    built_at: datetime | None = None,
    layers: Collection[str] = LAYERS,
    staged_copies: bool = False,
    audit: Audit | None = None,
    resumable: bool = False,
) -> dict[str, DataFrame]:
    """Publish staging, the marts or both, and return the models by name. Fails if the landing table is missing.

    Callers that would re-read the views, such as the quality rules, can set ``staged_copies`` to get the build's
    materialized DataFrames instead. The views are still published. If ``audit`` rejects the new marts, readers
    continue to see the previous version.

    If a ``resumable`` build is interrupted after writing all marts, a retry publishes them with their original build
    time without reading any transactions. It rebuilds if the landed files or dates differ, or ``staged_copies`` is set.
    """
    if not layers or not set(layers) <= set(LAYERS):
        raise ValueError(f"Choose layers among {LAYERS}, not {layers}")
    landed = landing.read()
    publish_marts = partial(
        _publish_marts,
        landed,
        warehouse,
        as_of,
        built_at,
        staged_copies,
        audit,
        resumable,
    )
    views, tables = side_by_side(
        landing.spark,
        lambda: publish_staging(landing, warehouse) if "staging" in layers else {},
        lambda: publish_marts() if "marts" in layers else {},
    )
    return views | tables


def publish_staging(
    landing: LandingTable, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Publish the two staging views. They are not materialized, so they reflect the landing table at query time."""
    return {
        TRANSACTIONS: warehouse.publish_query(
            TRANSACTIONS, build_staging_query(landing.query())
        ),
        CUSTOMERS: warehouse.publish_query(
            CUSTOMERS, build_customers_query(warehouse.view_name(TRANSACTIONS))
        ),
    }


def register_session_views(transactions: DataFrame, customers: DataFrame) -> None:
    """Register the two staging models as session-scoped SQL views, for jobs that have no warehouse."""
    publish_view(TRANSACTIONS, transactions)
    publish_view(CUSTOMERS, customers)


def build_sorted_history(customers: DataFrame, built_at: datetime | None) -> DataFrame:
    """Build the LTV mart sorted by customer and date, so lookups can skip most files."""
    history = build_imputed_history(
        customers.repartitionByRange("customer_id"), built_at
    )
    return history.sortWithinPartitions("customer_id", "effective_date")


def mart_freshness(warehouse: Warehouse) -> DataFrame:
    """Reconcile the latest risk mart against the live staging views and report freshness per customer."""
    transactions, customers = (
        warehouse.spark.table(warehouse.view_name(name))
        for name in (TRANSACTIONS, CUSTOMERS)
    )
    activity = transactions.groupBy("customer_id").agg(
        count("*").alias("transactions"), F.max("ingested_at").alias("last_ingested_at")
    )
    mart = warehouse.spark.table(warehouse.table_name(RISK_MART)).selectExpr(
        "customer_id",
        "total_spend as mart_total_spend",
        "lifetime_defaults as mart_lifetime_defaults",
    )
    state_sql = """case
        when mart_lifetime_defaults is null then 'missing'
        when lifetime_defaults is null then 'orphaned'
        when total_spend <=> mart_total_spend and lifetime_defaults = mart_lifetime_defaults then 'matching'
        else 'stale' end"""
    return (
        activity.join(
            customers.select("customer_id", "total_spend", "lifetime_defaults"),
            "customer_id",
        )
        .join(mart, "customer_id", "full")
        .fillna(0, "transactions")
        .withColumn("mart_state", expr(state_sql))
    )


def _publish_marts(
    landed: DataFrame,
    warehouse: Warehouse,
    as_of: date | None,
    built_at: datetime | None,
    staged_copies: bool,
    audit: Audit | None,
    resumable: bool,
) -> dict[str, DataFrame]:
    """Build and publish all marts with one shared build timestamp and one unpublished customer summary."""
    requested_built_at, built_at = built_at, built_at or datetime.now(timezone.utc)
    as_of = as_of or built_at.date()
    input_fingerprint = (
        _fingerprint_build_inputs(landed, as_of, requested_built_at)
        if resumable
        else None
    )
    if (
        input_fingerprint
        and not staged_copies
        and (marts := warehouse.resume(input_fingerprint, audit))
    ):
        return marts
    transactions = (
        spool(stage_in_place(landed), "staged")
        if staged_copies
        else stage_in_place(landed)
    )
    customers = materialize_customers(transactions, trailing_window_measures(as_of))
    staging_models = (
        {TRANSACTIONS: transactions, CUSTOMERS: customers.drop(*WINDOW_COLUMNS)}
        if staged_copies
        else {}
    )
    return staging_models | warehouse.publish_tables(
        {
            RISK_MART: lambda: rate_customers(customers, built_at),
            CHURN_MART: lambda: churn_scores(customers, as_of, built_at),
            HISTORY_MART: lambda: build_sorted_history(customers, built_at),
        },
        audit,
        input_fingerprint,
    )


def _fingerprint_build_inputs(
    landed: DataFrame, as_of: date, built_at: datetime | None
) -> str:
    """Fingerprint all mart inputs. File names are not enough, since adopted history files can be rewritten in place."""
    files = {
        file: folders.get_size_and_mtime(landed.sparkSession, unquote(file))
        for file in sorted(landed.inputFiles())
    }
    return f"{as_of} {built_at} {files}"

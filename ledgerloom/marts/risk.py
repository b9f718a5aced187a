"""The default-risk mart: each customer's current and historical trailing default rate and risk bucket."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lead,
    lit,
    posexplode,
    unix_date,
    when,
)

from ledgerloom.domain import RISK_WINDOW_DAYS
from ledgerloom.functions.dates import count_days_before, day_or_today, time_or_now
from ledgerloom.functions.numeric import rounded_rate
from ledgerloom.marts.customers import summarise_customers, tier_rank_key
from ledgerloom.sources.tables import measured_spool, overwrite_partitions

# Risk bucket thresholds: default rates, lifetime defaults, and the tiers that are rated at least HIGH.
CRITICAL_RATE = 0.15
HIGH_RATE = 0.08
MEDIUM_RATE = 0.03
CRITICAL_LIFETIME_DEFAULTS = 5
HIGH_RISK_TIERS = ("SUBPRIME", "DEEP_SUBPRIME")

WINDOW_COLUMNS = ("txns_last_90d", "defaults_last_90d")
RATE_COLUMN = "rolling_90d_default_rate"

# Target number of rows (deltas plus output snapshot rows) for each task to sort.
SNAPSHOT_ROWS_PER_TASK = 1_000_000


def trailing_window_measures(
    as_of: date | None, transactions: Column | int = 1, defaults: str = "default_flag"
) -> dict[str, Column]:
    """Return expressions for the ``transactions`` and ``defaults`` each row contributes to the trailing window.

    ``as_of`` only overrides the current date: the window has no upper bound, so future-dated transactions count.
    """
    in_window = col("txn_date") >= date_sub(day_or_today(as_of), RISK_WINDOW_DAYS)
    return dict(
        zip(
            WINDOW_COLUMNS,
            (in_window.cast("int") * transactions, when(in_window, col(defaults))),
        )
    )


def build_default_risk_mart(
    transactions: DataFrame, as_of: date | None = None, built_at: datetime | None = None
) -> DataFrame:
    """Build the default-risk mart directly from staged transactions."""
    return rate_customers(
        summarise_customers(transactions, trailing_window_measures(as_of)), built_at
    )


def rate_customers(customers: DataFrame, built_at: datetime | None = None) -> DataFrame:
    """Build the default-risk mart from a customer summary that includes ``trailing_window_measures``."""
    return _with_default_rate(customers).select(
        "customer_id",
        "dominant_credit_tier",
        *WINDOW_COLUMNS,
        RATE_COLUMN,
        "lifetime_defaults",
        _risk_bucket(),
        "customer_tenure_days",
        "total_spend",
        col("last_txn_date").alias("most_recent_txn_date"),
        time_or_now(built_at).alias("mart_updated_at"),
    )


def compute_rolling_default_rates(transactions: DataFrame) -> DataFrame:
    """Compute each customer's trailing default rate on each of their transaction dates.

    Transactions are pre-aggregated by day, so a customer's window partition has at most one row per date.
    """
    daily_totals = transactions.groupBy("customer_id", "txn_date").agg(
        count("*").alias("txns_last_90d"),
        F.sum("default_flag").alias("defaults_last_90d"),
    )
    trailing_window = Window.partitionBy("customer_id").orderBy(unix_date("txn_date"))
    trailing_window = trailing_window.rangeBetween(-RISK_WINDOW_DAYS, 0)
    return _with_default_rate(
        daily_totals.withColumns(
            {name: F.sum(name).over(trailing_window) for name in WINDOW_COLUMNS}
        )
    )


def risk_snapshots(transactions: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute each customer's risk as of each date in ``days``, using transactions dated on or before it.

    Transactions are not replicated per snapshot. Each produces a positive delta when it enters the trailing window
    and a negative delta when it leaves. Running sums of the deltas give the customer's state, and only those results
    are forward-filled across unchanged snapshots. Spark cannot estimate that fan-out from the shuffle size, so the
    aggregates are materialized and counted first, and the partition count is derived from the expected row count.
    """
    days = sorted(set(days))
    aggregates = (
        transactions.where(col("txn_date") <= days[-1])
        .groupBy(
            "customer_id",
            "credit_tier",
            count_days_before(col("txn_date"), days).alias("enters"),
            count_days_before(date_add("txn_date", RISK_WINDOW_DAYS + 1), days).alias(
                "leaves"
            ),
        )
        .agg(count("*").alias("txns"), F.sum("default_flag").alias("defaults"))
    )
    aggregates, metrics = measured_spool(
        aggregates, "risk-cells", customers=approx_count_distinct("customer_id")
    )
    estimated_rows = 2 * metrics["rows"] + metrics["customers"] * len(days)
    num_partitions = max(
        transactions.sparkSession.sparkContext.defaultParallelism,
        estimated_rows // SNAPSHOT_ROWS_PER_TASK + 1,
    )

    # Each customer now has only a few rows per tier and snapshot, so all the steps below can share one shuffle.
    # Tier counts never decrease, so the running minimum of the rank key always gives the current dominant tier.
    running_tier_count = F.sum("txns").over(
        Window.partitionBy("customer_id", "credit_tier").orderBy("enters")
    )
    window_events = posexplode(array("enters", "leaves")).alias("leaving", "snapshot")
    is_entry = col("leaving") == 0
    sign = when(is_entry, 1).otherwise(-1)
    deltas = (
        aggregates.repartition(num_partitions, "customer_id")
        .withColumn("vote", running_tier_count)
        .withColumn("vote", tier_rank_key("vote"))
        .select("customer_id", "txns", "defaults", "vote", window_events)
        .where(col("snapshot") < len(days))
    )

    customer_window = Window.partitionBy("customer_id").orderBy("snapshot")
    cumulative_window = customer_window.rowsBetween(Window.unboundedPreceding, 0)
    states = deltas.select(
        "customer_id",
        "snapshot",
        lead("snapshot", default=len(days)).over(customer_window).alias("next_change"),
        F.min("vote")
        .over(cumulative_window)["credit_tier"]
        .alias("dominant_credit_tier"),
        F.sum(sign * col("txns")).over(cumulative_window).alias("txns_last_90d"),
        F.sum(sign * col("defaults"))
        .over(cumulative_window)
        .alias("defaults_last_90d"),
        F.sum(when(is_entry, col("defaults")))
        .over(cumulative_window)
        .alias("lifetime_defaults"),
    ).where("next_change > snapshot")

    valid_dates = F.slice(
        lit(days), col("snapshot") + 1, col("next_change") - col("snapshot")
    )
    return (
        _with_default_rate(states)
        .select("*", _risk_bucket())
        .select(
            explode(valid_dates).alias("as_of"),
            "customer_id",
            "dominant_credit_tier",
            "txns_last_90d",
            RATE_COLUMN,
            "lifetime_defaults",
            "risk_bucket",
        )
    )


def backfill_risk(
    transactions: DataFrame, days: Sequence[date], path: str
) -> DataFrame:
    """Write the snapshots for ``days`` to a table partitioned by ``as_of``, leaving other partitions unchanged."""
    return overwrite_partitions(risk_snapshots(transactions, days), path, "as_of")


def _with_default_rate(df: DataFrame) -> DataFrame:
    return df.withColumn(
        RATE_COLUMN, rounded_rate(col("defaults_last_90d"), col("txns_last_90d"))
    )


def _risk_bucket() -> Column:
    rate = col(RATE_COLUMN)
    defaults = col("lifetime_defaults")
    tier = col("dominant_credit_tier")
    return (
        when(
            (rate >= CRITICAL_RATE) | (defaults >= CRITICAL_LIFETIME_DEFAULTS),
            "CRITICAL",
        )
        .when((rate >= HIGH_RATE) | tier.isin(*HIGH_RISK_TIERS), "HIGH")
        .when(rate >= MEDIUM_RATE, "MEDIUM")
        .otherwise("LOW")
        .alias("risk_bucket")
    )

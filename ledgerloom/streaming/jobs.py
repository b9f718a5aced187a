"""Streaming versions of the batch jobs. Each returns its output table once the stream terminates.

A correction may arrive any time after the row it replaces, so no watermark could safely drop state. The
latest versions are therefore upserted into a stored table rather than held in executor state, and each
result is refreshed from that table's changes. Merges are idempotent and order-independent, so results
match the batch jobs regardless of how the input is split, replayed or interrupted.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ledgerloom.domain import MIN_BATCH_ROWS, UNKNOWN_TIER
from ledgerloom.forecasting.accuracy import MAPE_THRESHOLD
from ledgerloom.forecasting.ensemble import HORIZON
from ledgerloom.forecasting.estimates import get_latest_estimates, score_estimates
from ledgerloom.forecasting.first_order import (
    FORECAST_COLUMNS,
    fit_first_order,
    predict_first_order,
)
from ledgerloom.forecasting.series import SERIES_KEYS, SeriesSet, standardise_readings
from ledgerloom.operators.joins import hint_hash_join
from ledgerloom.operators.merge import DerivedTable, AggregateTable, UpsertTable
from ledgerloom.plans.incremental import ReadingsTable, RiskTable, StagedTable
from ledgerloom.quality.audits import batch_health
from ledgerloom.session import materialize, spool
from ledgerloom.sources.keyed import KeyedTable
from ledgerloom.sources.landing import LandingTable, rejected_rows
from ledgerloom.sources.tables import overwrite_parquet
from ledgerloom.streaming.feeds import StreamRun


def land_deliveries(deliveries: DataFrame, run: StreamRun) -> DataFrame:
    """Append each micro-batch to the landing table exactly once by batch ID, and quarantine its invalid rows."""
    landing_table = LandingTable(deliveries.sparkSession, run.path("landing"))
    landing_table.create()

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        overwrite_parquet(
            rejected_rows(batch_df),
            f"{landing_table.quarantine_path}/increment={batch_id}",
        )
        landing_table.append(batch_df, load_id=f"increment-{batch_id}")

    run.consume(deliveries, ingest_batch)
    return landing_table.read_with_batches()


def monitor_deliveries(
    deliveries: DataFrame, run: StreamRun, min_rows: int = MIN_BATCH_ROWS
) -> DataFrame:
    """Publish running counts of invalid and late rows. The stream's state is one row per batch date."""
    counts = batch_health(deliveries, min_rows)
    health_table = KeyedTable(
        deliveries.sparkSession,
        run.path("batch_health"),
        ["batch_date"],
        counts.schema,
        buckets=1,
    )
    run.consume_summary(counts, lambda summary_df, _: health_table.write(summary_df))
    return health_table.read()


def maintain_staged_table(landed: DataFrame, run: StreamRun) -> DataFrame:
    """Upsert the latest cleaned version of each transaction into the staged table."""
    staged_table = _staged_table(landed, run)
    run.consume(landed, lambda batch_df, _: staged_table.merge(batch_df))
    return staged_table.read()


def keep_default_risk(landed: DataFrame, run: StreamRun, as_of: date) -> DataFrame:
    """Maintain the default-risk mart, rescoring each customer whose transactions change.

    Each ``as_of`` has its own table, so a run with a new date scores all customers from the stored aggregates.
    """
    staged_table = _staged_table(landed, run)
    return _maintain_derived_table(
        landed, run, staged_table, RiskTable(staged_table, run.root, as_of)
    )


def keep_daily_tier_totals(landed: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain transaction, spend and default totals per day and credit tier, retracting superseded rows."""
    staged_table = _staged_table(landed, run)
    totals_table = AggregateTable(
        staged_table,
        run.path("daily_tier_totals"),
        groups={
            "txn_date": col("txn_date"),
            "credit_tier": coalesce("credit_tier", lit(UNKNOWN_TIER)),
        },
        count="transactions",
        sums={"spend": col("amount"), "defaults": col("default_flag").cast("bigint")},
    )
    return _maintain_derived_table(landed, run, staged_table, totals_table)


def keep_forecasts(
    readings: DataFrame, run: StreamRun, periods: int = HORIZON
) -> DataFrame:
    """Maintain the ARIMA(1,1,0) forecast of each series, refitting those whose observations changed."""

    def compute_forecasts(observations: DataFrame) -> DataFrame:
        models = fit_first_order(SeriesSet.from_readings(observations))
        return predict_first_order(models, periods).select(
            *SERIES_KEYS, *FORECAST_COLUMNS
        )

    return _maintain_series_table(readings, run, "forecasts", compute_forecasts)


def maintain_alerts(
    readings: DataFrame,
    estimates: DataFrame,
    run: StreamRun,
    threshold: float = MAPE_THRESHOLD,
) -> DataFrame:
    """Maintain alerts for submissions in ``estimates`` whose MAPE against the latest readings exceeds ``threshold``."""
    latest_estimates = spool(get_latest_estimates(estimates), "estimates")

    def compute_alerts(observations: DataFrame) -> DataFrame:
        changed_keys = materialize(observations.select(*SERIES_KEYS).distinct())
        affected_estimates = latest_estimates.join(
            hint_hash_join(changed_keys, changed_keys.count()),
            list(SERIES_KEYS),
            "left_semi",
        )
        return (
            score_estimates(affected_estimates, observations)
            .where(col("mape") > threshold)
            .drop("n_estimates")
        )

    return _maintain_series_table(readings, run, "alerts", compute_alerts)


def _staged_table(landed: DataFrame, run: StreamRun) -> StagedTable:
    return StagedTable(landed.sparkSession, run.path("staged"))


def _maintain_series_table(
    readings: DataFrame,
    run: StreamRun,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    readings_table = ReadingsTable(readings.sparkSession, run.path("points"))
    return _maintain_derived_table(
        standardise_readings(readings),
        run,
        readings_table,
        DerivedTable(readings_table, run.path(table_name), SERIES_KEYS, transform),
    )


def _maintain_derived_table(
    stream: DataFrame,
    run: StreamRun,
    source_table: UpsertTable,
    derived_table: DerivedTable,
) -> DataFrame:
    def upsert_and_refresh(batch_df: DataFrame, _: int) -> None:
        source_table.merge(batch_df)
        derived_table.refresh()

    derived_table.refresh()
    run.consume(stream, upsert_and_refresh)
    return derived_table.read()

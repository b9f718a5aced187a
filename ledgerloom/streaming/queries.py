"""Predefined streaming queries. Each replays a table from a data directory and returns the job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.reporting import AS_OF, MIN_ROWS
from ledgerloom.session import create_scratch_folder
from ledgerloom.sources.schemas import TABLE_SCHEMAS
from ledgerloom.sources.tables import read_table, table_path
from ledgerloom.streaming import jobs
from ledgerloom.streaming.feeds import StreamRun, replay_as_stream


def stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming transactions into the landing table, quarantining invalid rows."""
    return jobs.land_deliveries(
        *_replay_table(spark, data_dir, "incoming_transactions")
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last published counts of rule failures and late rows per batch."""
    return jobs.monitor_deliveries(
        *_replay_table(spark, data_dir, "incoming_transactions"), MIN_ROWS
    )


def stream_stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of landed transactions into the staged table."""
    return jobs.maintain_staged_table(
        *_replay_table(spark, data_dir, "landed_transactions")
    )


def stream_default_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's default rate and risk bucket as transactions and corrections arrive."""
    return jobs.keep_default_risk(
        *_replay_table(spark, data_dir, "landed_transactions"), AS_OF
    )


def stream_daily_tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily totals per credit tier, accounting for late and corrected rows."""
    return jobs.keep_daily_tier_totals(
        *_replay_table(spark, data_dir, "landed_transactions")
    )


def stream_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each series' ARIMA(1,1,0) forecast as new, late and restated readings arrive."""
    return jobs.keep_forecasts(*_replay_table(spark, data_dir, "demand_series"))


def stream_forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update alerts for planner submissions that exceed the 8% MAPE threshold as actuals arrive."""
    readings, run = _replay_table(spark, data_dir, "demand_series")
    return jobs.maintain_alerts(
        readings, read_table(spark, data_dir, "planner_estimates"), run
    )


def _replay_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, StreamRun]:
    run = StreamRun(create_scratch_folder(spark, "stream"))
    return (
        replay_as_stream(
            spark,
            table_path(data_dir, table_name),
            TABLE_SCHEMAS[table_name],
            run.path("spool"),
        ),
        run,
    )

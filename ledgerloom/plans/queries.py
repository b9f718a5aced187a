"""Predefined pipeline runs over a data directory. Each writes to a scratch directory and reads back its output."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.marts import ltv
from ledgerloom.marts.changes import mart_changes
from ledgerloom.marts.publishing import (
    MARTS,
    RISK_MART,
    TRANSACTIONS,
    mart_freshness,
    publish,
    publish_staging,
)
from ledgerloom.marts.risk import build_default_risk_mart
from ledgerloom.operators.merge import classify_changes
from ledgerloom.plans.incremental import CustomerTable, SegmentHistoryTable, StagedTable
from ledgerloom.plans.ingest import ingest, load_batches
from ledgerloom.plans.nightly import (
    build_customer_overview,
    build_portfolio_summary,
    run_nightly,
)
from ledgerloom.plans.reconciliation import reconcile
from ledgerloom.quality.builds import MartAudit
from ledgerloom.quality.rules import QualityError
from ledgerloom.reporting import AS_OF, BUILT_AT, MIN_ROWS, NIGHTLY_AS_OF, QUARTER_ENDS
from ledgerloom.session import materialize, create_scratch_folder, spool
from ledgerloom.sources.landing import (
    LandingTable,
    accepted_rows,
    overwrite_folder,
    quarantine,
    read_delivery,
)
from ledgerloom.sources.tables import read_table, overwrite_parquet, table_path
from ledgerloom.sources.warehouse import Warehouse


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch's row count, append it to the landing table and refresh staging. Return one row per batch."""
    return ingest(
        _incoming_path(data_dir), _landing_with_history(spark, data_dir), MIN_ROWS
    )


def landing_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid incoming rows to the landing table and return the table."""
    landing = _landing_with_history(spark, data_dir)
    landing.append(read_delivery(spark, _incoming_path(data_dir)))
    return landing.read()


def landing_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an earlier load with a delivery and return the stored rows with the reported row count."""
    landing_dir = create_scratch_folder(spark, "landing")
    overwrite_folder(read_table(spark, data_dir, "landed_transactions"), landing_dir)
    rows_loaded = overwrite_folder(
        read_delivery(spark, _incoming_path(data_dir)), landing_dir
    )
    return spark.read.parquet(landing_dir).withColumn(
        "rows_loaded", lit(rows_loaded).cast("bigint")
    )


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that violate the landing table's constraints and return them with the failing columns."""
    return quarantine(
        read_delivery(spark, _incoming_path(data_dir)),
        create_scratch_folder(spark, "quarantine"),
    )


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt an ingest, retry it twice and return the landing table.

    The first attempt fails after one batch is committed, leaving the other batches' files uncommitted in the
    table directory. Each retry uses a new table instance, so it relies only on persisted state.
    """

    def interrupt_after_batch(batch_date: date) -> None:
        raise InterruptedError(f"Stopped after batch {batch_date}")

    source_path = _incoming_path(data_dir)
    landing_path = LandingTable.scratch(spark).path
    with suppress(InterruptedError):
        ingest(
            source_path,
            LandingTable(spark, landing_path),
            MIN_ROWS,
            on_landed=interrupt_after_batch,
        )
    for _ in range(2):
        ingest(source_path, LandingTable(spark, landing_path), MIN_ROWS)
    return LandingTable(spark, landing_path).read()


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staging and all three marts, then return each customer's key metrics."""
    return build_customer_overview(
        publish(
            _landing_with_history(spark, data_dir),
            Warehouse.scratch(spark),
            AS_OF,
            BUILT_AT,
        )
    )


def live_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which customers' risk mart rows are stale, as seen from another session after new rows land."""
    landing = _landing_with_history(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    transactions = publish_staging(landing, warehouse)[TRANSACTIONS]
    warehouse.publish_table(
        RISK_MART, build_default_risk_mart(transactions, AS_OF, BUILT_AT)
    )
    landing.append(read_delivery(spark, _incoming_path(data_dir)))
    report_path = f"{warehouse.root}/mart_freshness"
    mart_freshness(replace(warehouse, spark=spark.newSession())).write.parquet(
        report_path
    )
    return spark.read.parquet(report_path)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's held back, rejected, superseded, staged and repeated rows and amounts against storage."""
    landing = _landing_with_history(spark, data_dir)
    output_path = create_scratch_folder(spark, "reconciliation")
    return reconcile(_incoming_path(data_dir), landing, output_path, MIN_ROWS)


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from ingest to validated marts, then summarise customers by risk bucket and churn label."""
    landing = _landing_with_history(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    result = run_nightly(
        _incoming_path(data_dir), landing, warehouse, MIN_ROWS, NIGHTLY_AS_OF
    )
    return build_portfolio_summary(result.models)


def mart_rebuild_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart inserts, updates and deletes that readers see when a rebuild is interrupted and retried.

    The first attempt fails just before its commit, with all three new marts written. The retry finds them in the
    warehouse and publishes them, since no new data has landed in between.
    """
    landing = _landing_with_history(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def rebuild(target: Warehouse) -> None:
        load_batches(_incoming_path(data_dir), landing, MIN_ROWS)
        publish(landing, target, NIGHTLY_AS_OF, layers=["marts"], resumable=True)

    def interrupt_before_commit(step: str) -> None:
        if step == "ready":
            raise InterruptedError("Stopped before the commit")

    def read_published_marts() -> dict[str, DataFrame]:
        return {mart: spark.table(warehouse.table_name(mart)) for mart in MARTS}

    publish(landing, warehouse, AS_OF, BUILT_AT)
    with suppress(InterruptedError):
        rebuild(replace(warehouse, on_step=interrupt_before_commit))
    previous_marts = {
        mart: spool(df, "mart-before") for mart, df in read_published_marts().items()
    }
    rebuild(warehouse)
    return overwrite_parquet(
        mart_changes(previous_marts, read_published_marts()),
        f"{warehouse.root}/mart_changes",
    )


def mart_build_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the next build before publishing and return the missing, lost and relabelled customer counts per mart."""
    landing = _landing_with_history(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    audit = MartAudit(f"{warehouse.root}/audits")
    publish(landing, warehouse, AS_OF, BUILT_AT, layers=["marts"])
    load_batches(_incoming_path(data_dir), landing, MIN_ROWS)
    with suppress(QualityError):
        publish(landing, warehouse, NIGHTLY_AS_OF, layers=["marts"], audit=audit)
    return spark.read.parquet(audit.comparison_path).drop("build")


def staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the staging table and return every transaction with its change type."""
    staged_table = _build_staged_table(spark, data_dir)
    previous_version = staged_table.version()
    staged_table.merge(accepted_rows(read_delivery(spark, _incoming_path(data_dir))))
    changes = classify_changes(
        staged_table.changes(after=previous_version), staged_table.keys
    ).select(*staged_table.keys, "change_type")
    return (
        staged_table.read()
        .join(changes, staged_table.keys, "left")
        .fillna("unchanged", "change_type")
    )


def customer_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension rows inserted, updated or deleted by the deliveries."""
    staged_table = _build_staged_table(spark, data_dir)
    customers = CustomerTable(staged_table, create_scratch_folder(spark, "customers"))
    customers.refresh()
    previous_version = customers.version()
    staged_table.merge(accepted_rows(read_delivery(spark, _incoming_path(data_dir))))
    customers.refresh()
    return classify_changes(customers.changes(after=previous_version), customers.keys)


def ltv_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment history by backfilling the earlier quarter-end snapshots and merging the latest one."""
    landed = read_table(spark, data_dir, "landed_transactions")
    snapshots = materialize(ltv.build_segment_snapshots(landed, QUARTER_ENDS))
    is_latest = col("effective_date") == QUARTER_ENDS[-1]
    history = SegmentHistoryTable(
        spark, create_scratch_folder(spark, "segment-history")
    )
    history.write(ltv.collapse_segment_runs(snapshots.where(~is_latest)))
    history.merge(snapshots.where(is_latest))
    return history.read()


def _incoming_path(data_dir: str) -> str:
    return table_path(data_dir, "incoming_transactions")


def _landing_with_history(spark: SparkSession, data_dir: str) -> LandingTable:
    return LandingTable.scratch(
        spark, history=table_path(data_dir, "landed_transactions")
    )


def _build_staged_table(spark: SparkSession, data_dir: str) -> StagedTable:
    staged_table = StagedTable(spark, create_scratch_folder(spark, "staged"))
    staged_table.merge(read_table(spark, data_dir, "landed_transactions"))
    return staged_table

"""Reconciliation of row counts and amounts from the source batch files through to staging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, rank, row_number, when

from ledgerloom.domain import MIN_BATCH_ROWS
from ledgerloom.functions.numeric import coalesce_zero
from ledgerloom.marts.staging import clean_transactions, latest_version_order
from ledgerloom.plans.ingest import load_batches
from ledgerloom.session import materialize
from ledgerloom.sources.landing import LandingTable, violates_constraints, read_delivery
from ledgerloom.sources.tables import overwrite_parquet

_MEASURES = ("row_count", "amount_total", "unvalued_rows")


class ReconciliationError(RuntimeError):
    """Raised when a batch's stored rows do not match its source rows."""


def reconcile(
    source_path: str,
    landing: LandingTable,
    output_path: str,
    min_rows: int = MIN_BATCH_ROWS,
) -> DataFrame:
    """Ingest the batches at ``source_path`` and write their row counts and amounts by ``fate`` to ``output_path``.

    A row is ``held_back`` if its batch is undersized, or ``rejected`` if it violates a landing constraint. Otherwise it
    is ``superseded`` by another version, is the ``staged`` version, or is a duplicate of that (``repeated``). The last
    four are counted from stored data, and the job raises if they do not match the source totals. ``source_path`` must
    contain every file for its batch dates. Rows from earlier versions of a corrected file are treated as history.
    """
    batches = [
        batch for batch in load_batches(source_path, landing, min_rows) if batch.passed
    ]
    batch_size = F.sum("row_count").over(Window.partitionBy("batch_date"))
    delivery = read_delivery(landing.spark, source_path)
    classified = delivery.withColumn(
        "fate", when(violates_constraints(), "rejected").otherwise("landed")
    )
    size_checked = _summarise_rows(classified).withColumn(
        "fate", when(batch_size < min_rows, "held_back").otherwise(col("fate"))
    )
    source_totals = materialize(_add_up(size_checked))
    expected_totals = source_totals.where("fate != 'held_back'")

    batch_dates = [batch.day for batch in batches]
    files = [file for batch in batches for file in batch.delivered]
    loaded_totals, rejected_totals = (
        _summarise_rows(
            landing.traced(df, delivery, files)
            .where("current")
            .withColumn("fate", lit(outcome))
        )
        for df, outcome in (
            (landing.read_with_origins(batch_dates), "landed"),
            (landing.read_rejects(batch_dates), "rejected"),
        )
    )
    stored_totals = materialize(loaded_totals.unionByName(rejected_totals))
    if mismatches := set(expected_totals.collect()) ^ set(stored_totals.collect()):
        details = ", ".join(
            sorted({f"{row.fate} rows of {row.batch_date}" for row in mismatches})
        )
        raise ReconciliationError(
            f"Rows were lost or doubled: the {details} differ from the delivery"
        )

    # Any row that does not match a staged row is superseded, so only the surviving versions need ranking.
    landed = landing.traced(landing.read_with_origins(), delivery, files)
    landed = landed.withColumn("batch_date", when(col("current"), col("batch_date")))
    surviving_totals = materialize(
        _summarise_surviving_rows(landed).where("batch_date is not null")
    )
    superseded = stored_totals.where("fate = 'landed'").unionByName(
        surviving_totals.withColumns({m: -col(m) for m in _MEASURES})
    )
    outcome_totals = (
        source_totals.where("fate != 'landed'")
        .unionByName(surviving_totals)
        .unionByName(_add_up(superseded.withColumn("fate", lit("superseded"))))
    )
    return overwrite_parquet(outcome_totals.where("row_count > 0"), output_path)


def _summarise_surviving_rows(landed: DataFrame) -> DataFrame:
    """Aggregate rows matching their transaction's staged version: the earliest as staged, the rest as repeated."""
    cleaned = clean_transactions(landed, carry=["batch_date"])
    transaction_window = Window.partitionBy("transaction_id")
    staged_count = (
        row_number().over(transaction_window.orderBy("batch_date")) == 1
    ).cast("bigint")
    outcome_counts = (
        cleaned.groupBy(*cleaned.columns)
        .agg(count("*").alias("equal_rows"))
        .withColumn(
            "place", rank().over(transaction_window.orderBy(*latest_version_order()))
        )
        .where("place = 1")
        .withColumns(
            {"staged": staged_count, "repeated": col("equal_rows") - staged_count}
        )
        .unpivot(["batch_date", "amount"], ["staged", "repeated"], "fate", "copies")
    )
    return _add_up(_with_measures(outcome_counts, col("copies")))


def _summarise_rows(df: DataFrame) -> DataFrame:
    return _add_up(
        _with_measures(clean_transactions(df, carry=["batch_date", "fate"]), lit(1))
    )


def _with_measures(df: DataFrame, row_count: Column) -> DataFrame:
    measures = (
        row_count,
        coalesce_zero(row_count * col("amount")),
        when(isnull("amount"), row_count).otherwise(0),
    )
    return df.withColumns(dict(zip(_MEASURES, measures)))


def _add_up(df: DataFrame) -> DataFrame:
    totals = df.groupBy("batch_date", "fate").agg(
        *[F.sum(name).alias(name) for name in _MEASURES]
    )
    return totals.withColumn("amount_total", col("amount_total").cast("decimal(38,2)"))

"""Daily ingestion: validate each delivered batch, load it into the landing table and refresh staging."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ledgerloom.domain import MIN_BATCH_ROWS
from ledgerloom.functions.numeric import coalesce_zero
from ledgerloom.marts.customers import summarise_customers
from ledgerloom.marts.publishing import register_session_views
from ledgerloom.marts.staging import clean_transactions, stage
from ledgerloom.quality.gate import raise_on_undersized_batches
from ledgerloom.sources.journal import BatchFile
from ledgerloom.sources.landing import LandingTable, list_batch_files, read_delivery
from ledgerloom.sources.tables import literal_table

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = "batch_date date, delivered_rows bigint, passed boolean, loaded_rows bigint, rejected_rows bigint"
_TOTALS_SCHEMA = "landing_rows bigint, staged_rows bigint, staged_defaults bigint, staged_churns bigint"


class Batch(NamedTuple):
    """A daily batch: ``delivered`` lists its current source files and ``new`` lists those loaded by this run."""

    day: date
    passed: bool
    delivered: list[BatchFile]
    new: list[BatchFile]

    @property
    def rows(self) -> int:
        return sum(file.rows for file in self.delivered)

    def outcome(self, landed_files: list[BatchFile]) -> tuple:
        """Return the batch's report row, with loaded and rejected row counts taken from ``landed_files``."""
        rejected_rows = sum(file.faulty_rows for file in landed_files)
        return (
            self.day,
            self.rows,
            self.passed,
            sum(file.rows for file in landed_files) - rejected_rows,
            rejected_rows,
        )


def load_batches(
    source: str,
    target: LandingTable,
    min_rows: int = MIN_BATCH_ROWS,
    strict: bool = False,
    on_landed: Callable[[date], None] | None = None,
    since: date | None = None,
) -> list[Batch]:
    """Load each batch that currently has at least ``min_rows`` rows in the Parquet files at ``source``.

    Undersized batches are skipped without blocking the others. With ``strict``, they raise an error before
    anything is written. Rows rejected by the table are quarantined.

    Files are identified by their row content and loaded exactly once. A corrected file counts as a new delivery, even
    if it reverts an earlier correction, and its previously loaded rows are retained. Files that were only renamed,
    reordered, recompressed, merged or split add no rows. The job is therefore safe to rerun after an interruption at
    any point, and whenever files arrive or change.

    Batches before ``since`` are left unchanged, and Parquet statistics are used to skip reading them. Set it when
    ``source`` retains a long history.
    """
    delivery_df = read_delivery(target.spark, source)
    batches = []
    if since:
        delivery_df = delivery_df.where(col("batch_date") >= since)
    for batch_date, files in groupby(
        list_batch_files(delivery_df), key=lambda file: file.day
    ):
        delivered_files = list(files)
        batches.append(
            Batch(
                batch_date,
                sum(file.rows for file in delivered_files) >= min_rows,
                delivered_files,
                [],
            )
        )
    undersized_batches = [
        (batch.day, batch.rows) for batch in batches if not batch.passed
    ]
    for batch_date, row_count in undersized_batches:
        log.warning(
            "Batch %s is held back: %d rows, below the minimum of %d",
            batch_date,
            row_count,
            min_rows,
        )
    if strict:
        raise_on_undersized_batches(undersized_batches, min_rows)
    accepted_files = [
        file for batch in batches if batch.passed for file in batch.delivered
    ]
    new_files = set(target.append_files(delivery_df, accepted_files, on_landed))
    return [
        batch._replace(new=[file for file in batch.delivered if file in new_files])
        for batch in batches
    ]


def ingest(
    source: str,
    target: LandingTable,
    min_rows: int = MIN_BATCH_ROWS,
    strict: bool = False,
    on_landed: Callable[[date], None] | None = None,
    since: date | None = None,
) -> DataFrame:
    """Run ``load_batches``, refresh staging and return a lazy ``build_ingest_report`` result for all runs so far."""
    batches = load_batches(source, target, min_rows, strict, on_landed, since)
    landing_df = target.read_with_batches()
    _refresh_staging(landing_df)
    outcomes = [batch.outcome(target.landed_files(batch.day)) for batch in batches]
    return build_ingest_report(
        literal_table(target.spark, outcomes, _OUTCOME_SCHEMA), landing_df
    )


def audited_ingest(
    source: str,
    target: LandingTable,
    min_rows: int = MIN_BATCH_ROWS,
    strict: bool = False,
    since: date | None = None,
) -> DataFrame:
    """Like ``ingest``, but report only the rows loaded and rejected by this run, for auditing feed corrections.

    Each batch's row also includes the post-run landing row count, staging row count and staging flag totals.
    """
    batches = load_batches(source, target, min_rows, strict, since=since)
    landing_df = target.read()
    flag_sums = [coalesce_zero(F.sum(flag)) for flag in ("default_flag", "churn_flag")]
    totals = (
        landing_df.count(),
        *_refresh_staging(landing_df).agg(count("*"), *flag_sums).first(),
    )
    outcomes = [(*batch.outcome(batch.new), *totals) for batch in batches]
    return literal_table(target.spark, outcomes, f"{_OUTCOME_SCHEMA}, {_TOTALS_SCHEMA}")


def build_ingest_report(outcomes_df: DataFrame, landing_df: DataFrame) -> DataFrame:
    """Report delivered, loaded and rejected rows per batch, with cumulative landing and staging row counts.

    A transaction counts towards staging only in the first batch that contains it, so one pass over the landed IDs
    gives the staging row count after every batch. Historical rows have no batch date and sort before all batches.
    """
    first_batches_df = (
        clean_transactions(landing_df, carry=["batch_date"])
        .groupBy("transaction_id")
        .agg(
            expr(
                "if(count(batch_date) = count(*), min(batch_date), null) as batch_date"
            )
        )
    )
    # Add a zero count per batch in both layers, so batches that loaded nothing still report cumulative counts.
    zeros_df = outcomes_df.selectExpr(
        "batch_date", "explode(array('landing', 'staged')) as layer", "0 as added"
    )
    cumulative_counts_df = (
        landing_df.selectExpr("batch_date", "'landing' as layer", "1 as added")
        .unionByName(
            first_batches_df.selectExpr("batch_date", "'staged' as layer", "1 as added")
        )
        .unionByName(zeros_df)
        .groupBy("layer", "batch_date")
        .agg(F.sum("added").alias("added"))
        .withColumn(
            "rows",
            F.sum("added").over(Window.partitionBy("layer").orderBy("batch_date")),
        )
        .groupBy("batch_date")
        .pivot("layer", ["landing", "staged"])
        .agg(F.max("rows"))
    )
    count_exprs = "landing as landing_rows", "staged as staged_rows"
    return outcomes_df.join(cumulative_counts_df, "batch_date").selectExpr(
        *outcomes_df.columns, *count_exprs
    )


def _refresh_staging(landing_df: DataFrame) -> DataFrame:
    transactions_df = stage(landing_df)
    register_session_views(transactions_df, summarise_customers(transactions_df))
    return transactions_df

"""SCD Type 2 history of each customer's lifetime-value (LTV) segment.

A history row is valid from its ``effective_date`` up to, but not including, its ``expiry_date``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    md5,
    row_number,
    sequence,
    when,
)

from ledgerloom.domain import LTV_SEGMENTS, OPEN_END_DATE
from ledgerloom.functions.dates import count_days_before, time_or_now
from ledgerloom.functions.numeric import integer_divide
from ledgerloom.marts.customers import segment_recency_key
from ledgerloom.marts.staging import stage
from ledgerloom.operators.dedupe import keep_first
from ledgerloom.operators.joins import salted_join

EPOCH_DAYS = 90
MAX_EPOCHS = 4


def history_rows(versions: DataFrame, expiry: Column, *carry: str) -> DataFrame:
    """Build SCD Type 2 rows from customer, segment and effective date. A null ``expiry`` marks the current row."""
    effective_date_str = col("effective_date").cast("string")
    return versions.withColumn("_expiry", expiry).select(
        md5(concat("customer_id", lit("|"), effective_date_str)).alias("surrogate_key"),
        "customer_id",
        "ltv_segment",
        "effective_date",
        coalesce("_expiry", lit(OPEN_END_DATE)).alias("expiry_date"),
        col("_expiry").isNull().alias("is_current"),
        *carry,
    )


def build_imputed_history(
    customers: DataFrame, built_at: datetime | None = None
) -> DataFrame:
    """Build the LTV mart by splitting tenure into one to four equal epochs, one for each full 90 days.

    Only the last epoch's segment is observed. Earlier ones are imputed from the expected segment progression.
    """
    tenure = col("customer_tenure_days")
    epoch = col("epoch")
    num_epochs = col("epochs")

    def epoch_start_date(elapsed_epochs: Column) -> Column:
        return date_add(
            "first_txn_date",
            integer_divide(elapsed_epochs * tenure, num_epochs).cast("int"),
        )

    is_past_epoch = epoch < num_epochs
    versions = (
        customers.withColumn(
            "epochs",
            least(
                greatest(integer_divide(tenure, EPOCH_DAYS), lit(1)), lit(MAX_EPOCHS)
            ),
        )
        .withColumn("epoch", explode(sequence(lit(1), num_epochs)))
        .withColumns(
            {
                "effective_date": epoch_start_date(epoch - 1),
                "ltv_segment": when(
                    is_past_epoch, lit(list(LTV_SEGMENTS))[epoch - 1]
                ).otherwise(col("current_ltv_segment")),
            }
        )
    )
    history = history_rows(versions, when(is_past_epoch, epoch_start_date(epoch)))
    return history.withColumn("mart_updated_at", time_or_now(built_at))


def build_observed_history(transactions: DataFrame) -> DataFrame:
    """Build segment history from transactions, using the most recently ingested segment per customer and day."""
    daily_segments = keep_first(
        transactions.where(col("ltv_segment").isNotNull()),
        ["customer_id", "txn_date"],
        [desc_nulls_last("ingested_at"), desc("transaction_id")],
    )
    return collapse_segment_runs(
        daily_segments.withColumnRenamed("txn_date", "effective_date")
    )


def build_segment_snapshots(
    landed: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return each customer's segment as known on each snapshot date, with that date as ``effective_date``.

    A snapshot includes rows ingested by its date and rows with a null ``ingested_at``. The landing table is scanned
    once: each version of a transaction applies from the first snapshot that includes it until it is superseded.
    """
    snapshot_dates = sorted(set(snapshot_dates))
    indexed = landed.withColumn(
        "since", count_days_before(col("ingested_at").cast("date"), snapshot_dates)
    )
    next_version_index = lead("since", default=len(snapshot_dates)).over(
        Window.partitionBy("transaction_id").orderBy("since")
    )
    versions = stage(
        indexed.where(col("since") < len(snapshot_dates)), within=["since"]
    )
    valid_dates = F.slice(
        lit(snapshot_dates), col("since") + 1, col("until") - col("since")
    )
    return (
        versions.withColumn("until", next_version_index)
        .groupBy("customer_id", "since", "until")
        .agg(F.max(segment_recency_key()).alias("latest"))
        .withColumn("effective_date", explode(valid_dates))
        .groupBy("customer_id", "effective_date")
        .agg(F.max("latest")["ltv_segment"].alias("ltv_segment"))
    )


def collapse_segment_runs(observations: DataFrame) -> DataFrame:
    """Collapse consecutive observations of the same segment into one history row.

    Expects at most one observation per customer and day. Applied to the output of ``build_segment_snapshots``,
    this is equivalent to merging the snapshots one at a time.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("effective_date")
    segment_changed = (
        ~lag("ltv_segment").over(customer_window).eqNullSafe(col("ltv_segment"))
    )
    run_starts = observations.withColumn(
        "_starts", (row_number().over(customer_window) == 1) | segment_changed
    ).where("_starts")
    return history_rows(run_starts, lead("effective_date").over(customer_window))


def join_history_as_of(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Join each transaction to the history row valid on its date and flag whether their segments match."""
    facts = transactions.select(
        "transaction_id",
        "customer_id",
        "txn_date",
        col("ltv_segment").alias("reported_segment"),
    )
    versions = history.withColumnRenamed("ltv_segment", "history_segment")
    return (
        salted_join(facts, versions, ["customer_id"], spread_by="transaction_id")
        .where("txn_date >= effective_date and (is_current or txn_date < expiry_date)")
        .selectExpr(
            "transaction_id",
            "customer_id",
            "txn_date",
            "surrogate_key",
            "history_segment",
            "reported_segment",
            "history_segment <=> reported_segment as agrees",
        )
    )

"""Stored tables that are updated incrementally, without a full rebuild."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerloom.domain import OPEN_END_DATE
from ledgerloom.forecasting.series import SERIES_KEYS, latest_reading_order
from ledgerloom.marts.customers import (
    compute_daily_subtotals,
    summarise_subtotals,
    sums_to_subtotals,
)
from ledgerloom.marts.ltv import history_rows
from ledgerloom.marts.risk import rate_customers, trailing_window_measures
from ledgerloom.marts.staging import clean_transactions, latest_version_order
from ledgerloom.operators.joins import find_skewed_keys
from ledgerloom.operators.merge import DerivedTable, KeyedAggregateTable, UpsertTable
from ledgerloom.sources import folders
from ledgerloom.sources.keyed import SIGN_COLUMN, KeyedTable
from ledgerloom.sources.schemas import READINGS_SCHEMA, STAGED_SCHEMA


class StagedTable(UpsertTable):
    """Staged transactions from all landed rows merged so far, independent of merge order or batching."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, ["transaction_id"], STAGED_SCHEMA, latest_version_order()
        )

    def merge(self, df: DataFrame) -> None:
        """Clean and upsert landed rows. Replayed rows with an older timestamp are ignored."""
        super().merge(clean_transactions(df))


class CustomerDayTransactions(DerivedTable):
    """``StagedTable`` rows bucketed by ``customer_id`` and ``txn_date``, with the original date in ``booked_on``.

    Skewed customers get one group per day to spread their rows across tasks. Other customers get a single group dated
    ``OPEN_END_DATE``. The set of skewed customers is fixed at the initial build and affects only the storage layout.
    """

    def __init__(self, staged: StagedTable, path: str) -> None:
        self._crowded_file = f"{path}/crowded_customers.json"
        group_keys = ["customer_id", "txn_date"]
        super().__init__(
            staged,
            path,
            [*group_keys, "transaction_id"],
            self._filed,
            bucket_by=group_keys,
        )

    def _rebuild(self, version: int) -> None:
        if not folders.exists(self.spark, self._crowded_file):
            skewed_ids = [
                customer
                for (customer,) in find_skewed_keys(
                    self.source.read(), "customer_id"
                ).collect()
            ]
            folders.write_text(self.spark, self._crowded_file, json.dumps(skewed_ids))
        super()._rebuild(version)

    def _absorb(self, from_version: int, to_version: int) -> None:
        """Apply the source's net changes directly. Rows map one-to-one to source rows, so no lookup is needed."""
        changes_df = self.source.changes(after=from_version)
        net_df = (
            self._filed(changes_df)
            .groupBy(*self.schema.names)
            .agg(F.sum(SIGN_COLUMN).cast("int").alias(SIGN_COLUMN))
        )
        self.apply(net_df.where(col(SIGN_COLUMN) != 0), to_version)

    def _filed(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        ids_path = self._crowded_file
        ids_json = (
            folders.read_text(spark, ids_path)
            if folders.exists(spark, ids_path)
            else "[]"
        )
        skewed_df = spark.range(1).select(
            explode(from_json(lit(ids_json), "array<string>")).alias("_crowded")
        )
        group_date = coalesce(
            when(col("_crowded").isNotNull(), col("txn_date")), lit(OPEN_END_DATE)
        )
        return (
            df.join(broadcast(skewed_df), col("customer_id") == col("_crowded"), "left")
            .withColumn("booked_on", col("txn_date"))
            .withColumn("txn_date", group_date)
            .drop("_crowded", "merchant_category", "channel")
        )


class CustomerTable(DerivedTable):
    """The customer dimension of a ``StagedTable``. Reassigning a transaction updates both the old and new customer.

    A correction can retract the latest segment or earliest timestamp, which sums cannot reverse. Transactions are
    therefore also stored in ``CustomerDayTransactions``: an incremental refresh re-aggregates the affected groups,
    then rolls up each customer's groups.
    """

    def __init__(self, staged: StagedTable, path: str) -> None:
        bucketed = CustomerDayTransactions(staged, f"{path}/filed_transactions")

        def aggregate(df: DataFrame) -> DataFrame:
            transactions_df = df.withColumnRenamed(
                "txn_date", "filed_on"
            ).withColumnRenamed("booked_on", "txn_date")
            return compute_daily_subtotals(
                transactions_df, day="filed_on"
            ).withColumnRenamed("filed_on", "txn_date")

        subtotals = DerivedTable(
            bucketed,
            f"{path}/subtotals",
            bucketed.bucket_by,
            aggregate,
            bucket_by=["customer_id"],
        )
        super().__init__(subtotals, path, ["customer_id"], summarise_subtotals)


class RiskTable(DerivedTable):
    """The default-risk mart of a ``StagedTable``, built from signed sums per customer, day and credit tier.

    Re-rating a customer reads only a few rows per day, regardless of transaction volume. The sums are stored in
    ``folder`` and shared by all ``as_of`` dates, each of which has its own table in that folder.
    """

    def __init__(self, staged: StagedTable, folder: str, as_of: date) -> None:
        amount = col("amount")
        sums = {
            "amounts": amount.isNotNull().cast("int"),
            "spend": amount,
            "defaults": col("default_flag"),
        }
        daily = KeyedAggregateTable(
            staged,
            f"{folder}/daily_sums",
            ["customer_id"],
            ["txn_date", "credit_tier"],
            sums,
        )

        def compute_ratings(totals_df: DataFrame) -> DataFrame:
            measures = trailing_window_measures(as_of, col("rows"), "defaults")
            return rate_customers(
                summarise_subtotals(sums_to_subtotals(totals_df), measures)
            ).drop("mart_updated_at")

        super().__init__(
            daily,
            f"{folder}/default_risk_{as_of:%Y%m%d}",
            ["customer_id"],
            compute_ratings,
        )


class ReadingsTable(UpsertTable):
    """The latest reading for each series and timestamp.

    Each series is salted into a few stripes, so long series are spread across tasks while a lookup reads few buckets.
    """

    stripes = 32

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType([*READINGS_SCHEMA, StructField("stripe", IntegerType())])
        bucket_by = [*SERIES_KEYS, "stripe"]
        super().__init__(
            spark,
            path,
            [*bucket_by, "ds"],
            schema,
            latest_reading_order(),
            bucket_by=bucket_by,
        )

    def merge(self, df: DataFrame) -> None:
        """Upsert the output of ``standardise_readings``."""
        super().merge(df.withColumn("stripe", pmod(F.hash("ds"), lit(self.stripes))))

    def lookup(self, keys_df: DataFrame, scope: Row | None = None) -> DataFrame:
        """Return the current rows for the given keys or entire series."""
        if "stripe" not in keys_df.columns:
            keys_df = keys_df.withColumn(
                "stripe", explode(sequence(lit(0), lit(self.stripes - 1)))
            )
        return super().lookup(keys_df, scope)


class SegmentHistoryTable(KeyedTable):
    """An SCD Type 2 table of customer segments, maintained by merging snapshots in date order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType.fromDDL(
            "surrogate_key string, customer_id string, ltv_segment string,"
            " effective_date date, expiry_date date, is_current boolean"
        )
        super().__init__(spark, path, ["surrogate_key"], schema)

    def merge(self, snapshot_df: DataFrame) -> None:
        """Merge a snapshot with one row per customer, giving their ``ltv_segment`` as of ``effective_date``.

        New customers get a current row. If a customer's segment changed, their current row is expired and a new one
        is inserted. All other customers are unchanged, so the merge is idempotent.
        """
        current_df = (
            self.read()
            .where("is_current")
            .selectExpr(
                "customer_id", "ltv_segment as old_segment", "effective_date as opened"
            )
        )
        changed_df = (
            snapshot_df.selectExpr(
                "customer_id", "ltv_segment as new_segment", "effective_date as day"
            )
            .join(current_df, "customer_id", "left")
            .where(
                "opened is null or (day > opened and not new_segment <=> old_segment)"
            )
        )
        versions_df = changed_df.selectExpr(
            "customer_id",
            f"""stack(3,
                -1, old_segment, opened, null,
                 1, old_segment, opened, day,
                 1, new_segment, day,    null
            ) as ({SIGN_COLUMN}, ltv_segment, effective_date, closed)""",
        ).where(col("effective_date").isNotNull())
        self.apply(history_rows(versions_df, col("closed"), SIGN_COLUMN))

"""Predefined data-quality queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.domain import MIN_BATCH_ROWS, REQUIRED_COLUMNS
from ledgerloom.marts.publishing import publish
from ledgerloom.quality import audits, suite
from ledgerloom.quality.gate import check_daily_row_counts
from ledgerloom.quality.rules import check_configured_rules
from ledgerloom.reporting import AS_OF, BUILT_AT, MIN_ROWS
from ledgerloom.sources.landing import LandingTable
from ledgerloom.sources.tables import read_table, table_path
from ledgerloom.sources.warehouse import Warehouse


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 31 standard rules on the landing table, both staging models and the three marts."""
    landing = LandingTable.scratch(spark, table_path(data_dir, "landed_transactions"))
    warehouse = Warehouse.scratch(spark)
    models = publish(landing, warehouse, AS_OF, BUILT_AT, staged_copies=True)
    return suite.run_suite(landing.read(), models, warehouse.root).rules


def row_count_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's delivery against the minimum row count, including missing days."""
    daily_counts = check_daily_row_counts(
        read_table(spark, data_dir, "incoming_transactions"), MIN_ROWS
    )
    return daily_counts.withColumn("passed_default", col("row_count") >= MIN_BATCH_ROWS)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the four required columns of each incoming batch."""
    return audits.count_failures_by_batch(
        read_table(spark, data_dir, "incoming_transactions"), suite.REQUIRED_RULES
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids in the landing table."""
    return audits.find_duplicate_values(
        read_table(spark, data_dir, "landed_transactions"), "transaction_id"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming flag and segment values outside their accepted sets."""
    delivery = read_table(spark, data_dir, "incoming_transactions")
    return audits.find_invalid_values(delivery, [*suite.FLAG_RULES, suite.SEGMENT_RULE])


def check_amount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed rows whose amount is outside the range 0 to 1,000,000."""
    landed = read_table(spark, data_dir, "landed_transactions")
    return audits.find_out_of_range_rows(
        landed.select(*REQUIRED_COLUMNS), suite.AMOUNT_RULE
    )


def configured_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the manually maintained rule table against the incoming rows."""
    delivery = read_table(spark, data_dir, "incoming_transactions")
    return check_configured_rules(
        delivery, read_table(spark, data_dir, "quality_rules")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing column's null count, exact distinct count and the frequency of its most common value."""
    return audits.profile_columns(read_table(spark, data_dir, "landed_transactions"))


def transaction_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered or revised transactions and flag those whose latest version is ambiguous."""
    return audits.find_revised_transactions(
        read_table(spark, data_dir, "landed_transactions")
    )

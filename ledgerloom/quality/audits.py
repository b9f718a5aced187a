"""Detailed reports on rule violations and on the transaction versions that deduplication removes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from ledgerloom.domain import MIN_BATCH_ROWS
from ledgerloom.functions.dates import interval_since_epoch
from ledgerloom.functions.numeric import coalesce_zero
from ledgerloom.functions.text import to_canonical_string
from ledgerloom.marts.staging import CONTENT_COLUMNS, clean_transactions
from ledgerloom.operators.joins import (
    MAX_BROADCAST_FINGERPRINTS,
    broadcast_if_small,
    fingerprints,
    prefilter_by_fingerprint,
)
from ledgerloom.quality.rules import Rule
from ledgerloom.quality.suite import (
    AMOUNT_RULE,
    FLAG_RULES,
    REQUIRED_RULES,
    SEGMENT_RULE,
)
from ledgerloom.session import materialize
from ledgerloom.sources.tables import literal_table


def count_failures_by_batch(delivery: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the rows that violate each rule, per batch. Each rule must apply to a different column."""
    counts = delivery.groupBy("batch_date").agg(
        count("*").alias("row_count"),
        *[count_if(rule.suspects()).alias(rule.column) for rule in rules],
    )
    return counts.unpivot(
        ["batch_date", "row_count"], None, "column_name", "failures"
    ).selectExpr(
        "batch_date", "column_name", "row_count", "failures", "failures = 0 as passed"
    )


def batch_health(delivery: DataFrame, min_rows: int = MIN_BATCH_ROWS) -> DataFrame:
    """Count late rows and rows with each type of violation, per batch. Supports static and streaming DataFrames."""
    rules_by_metric = {
        "missing_required": REQUIRED_RULES,
        "bad_amount": (AMOUNT_RULE,),
        "bad_flag": FLAG_RULES,
        "bad_segment": (SEGMENT_RULE,),
    }
    return delivery.groupBy("batch_date").agg(
        count("*").alias("row_count"),
        *[
            count_if(greatest(lit(False), *[rule.suspects() for rule in rules])).alias(
                name
            )
            for name, rules in rules_by_metric.items()
        ],
        count_if(col("txn_date").cast("date") < col("batch_date")).alias("late_rows"),
        (count("*") >= min_rows).alias("gate_passed"),
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once in a column, compared exactly as stored."""
    counts = (
        df.where(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("occurrences"))
    )
    return counts.where("occurrences > 1")


def find_invalid_values(delivery: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each value that violates one of ``rules``, with its occurrence count and first batch date."""
    invalid_values = [
        when(r.suspects(), to_canonical_string(delivery.schema[r.column])).alias(
            r.column
        )
        for r in rules
    ]
    return (
        delivery.select("batch_date", *invalid_values)
        .unpivot("batch_date", None, "column_name", "bad_value")
        .where(col("bad_value").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(
            count("*").alias("occurrences"),
            F.min("batch_date").alias("first_batch_date"),
        )
    )


def find_out_of_range_rows(df: DataFrame, rule: Rule) -> DataFrame:
    """Return the rows that violate a ``between`` rule, with the ``violation`` type."""
    return df.withColumn("violation", rule.range_violation()).where(
        col("violation").isNotNull()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count and the frequency of its most common value."""
    value_counts = (
        df.select(
            *[to_canonical_string(field).alias(field.name) for field in df.schema]
        )
        .unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Zero-count placeholders ensure that every column is profiled even when the table is empty.
    placeholders = literal_table(
        df.sparkSession,
        [(name, None, 0) for name in df.columns],
        "column_name string, value string, count bigint",
    )
    is_null = col("value").isNull()
    row_count = col("count")
    return (
        value_counts.unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(is_null, row_count)).alias("null_count"),
            count("value").alias("distinct_count"),
            coalesce_zero(F.max(when(~is_null, row_count))).alias("top_count"),
        )
    )


def find_revised_transactions(landed: DataFrame) -> DataFrame:
    """Return the transactions delivered more than once, with the columns that differ between cleaned versions.

    A transaction is ``ambiguous`` if several versions share its latest ingestion timestamp, forcing staging to
    break the tie by content. This is detected by comparing the maximum and minimum content at that timestamp.
    """
    # Most transactions arrive once, so prefilter to duplicate ids before running the wide aggregations.
    cleaned = clean_transactions(landed)
    duplicate_fingerprints = materialize(
        find_duplicate_values(fingerprints(cleaned, ["transaction_id"]), "fingerprint")
    )
    versions = (
        prefilter_by_fingerprint(
            cleaned,
            ["transaction_id"],
            broadcast_if_small(
                duplicate_fingerprints,
                duplicate_fingerprints.count(),
                MAX_BROADCAST_FINGERPRINTS,
            ),
        )
        .groupBy("transaction_id", *CONTENT_COLUMNS)
        .agg(
            count("*").alias("rows"),
            F.min("ingested_at").alias("first"),
            F.max("ingested_at").alias("last"),
        )
    )
    content = struct(*CONTENT_COLUMNS).alias("content")
    max_latest_content = F.max(struct("last", content))["content"]
    min_latest_content = F.min(
        struct(isnull("last"), -interval_since_epoch(col("last")), content)
    )["content"]
    changed_columns = [
        expr(
            f"if(min({name}) <> max({name}) or count({name}) not in (0, count(*)), '{name}', null)"
        )
        for name in CONTENT_COLUMNS
    ]
    revision_summary = versions.groupBy("transaction_id").agg(
        F.sum("rows").alias("deliveries"),
        count("*").alias("versions"),
        concat_ws(",", *changed_columns).alias("changed_columns"),
        F.min("first").alias("first_ingested_at"),
        F.max("last").alias("last_ingested_at"),
        (max_latest_content != min_latest_content).alias("ambiguous"),
    )
    return revision_summary.where("deliveries > 1")

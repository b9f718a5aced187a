"""Clean landed rows and deduplicate them to the latest version of each transaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from ledgerloom.domain import REQUIRED_COLUMNS
from ledgerloom.functions.numeric import MONEY_TYPE
from ledgerloom.operators.dedupe import keep_first, split_duplicate_candidates
from ledgerloom.session import spool
from ledgerloom.sources.schemas import LANDED_SCHEMA, STAGED_SCHEMA, align_columns
from ledgerloom.sources.tables import read_table

# Payload columns: everything except the transaction key and the ingestion timestamp.
CONTENT_COLUMNS = tuple(
    name
    for name in STAGED_SCHEMA.names
    if name not in ("transaction_id", "ingested_at")
)

# The cleaning rules are SQL expressions so that jobs and persistent views share one definition.
_CLEANING_EXPRS = (
    "lower(trim(transaction_id)) as transaction_id",
    "lower(trim(customer_id)) as customer_id",
    "cast(txn_date as date) as txn_date",
    f"try_cast(amount as {MONEY_TYPE}) as amount",
    "lower(trim(merchant_category)) as merchant_category",
    "lower(trim(channel)) as channel",
    "upper(trim(credit_tier)) as credit_tier",
    "cast(coalesce(default_flag, 0) as int) as default_flag",
    "cast(coalesce(churn_flag, 0) as int) as churn_flag",
    "upper(trim(ltv_segment)) as ltv_segment",
    "cast(ingested_at as timestamp_ntz) as ingested_at",
)


def clean_transactions(landed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Trim and case-normalize text, round amounts to cents and default null flags to 0.

    An amount that is non-finite or overflows becomes null. Columns named in ``carry`` are passed through.
    """
    return align_columns(landed, LANDED_SCHEMA, REQUIRED_COLUMNS).selectExpr(
        *carry, *_CLEANING_EXPRS
    )


def latest_version_order() -> list[Column]:
    """Return the sort order that puts the latest version first. Content columns break ties deterministically."""
    return [
        desc_nulls_last("ingested_at"),
        *[asc_nulls_last(name) for name in CONTENT_COLUMNS],
    ]


def stage(landed: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest cleaned version of each transaction, deduplicating separately per ``within`` group."""
    return keep_first(
        clean_transactions(landed, within),
        [*within, "transaction_id"],
        latest_version_order(),
    )


def stage_in_place(landed: DataFrame) -> DataFrame:
    """Return the same rows as ``stage`` for a stored table, in a form that can be re-read without a shuffle.

    Duplicate candidates are deduplicated and materialized eagerly. Unique rows are read from the landing table.
    """
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        clean_transactions(landed), ["transaction_id"]
    )
    return unique_rows.unionByName(
        spool(
            keep_first(
                duplicate_candidates, ["transaction_id"], latest_version_order()
            ),
            "resent",
        )
    )


def build_staging_query(landing_query: str) -> str:
    """Build the SQL equivalent of ``stage`` over ``landing_query``."""
    order_by = ", ".join(
        f"{key} nulls last" for key in ("ingested_at desc", *CONTENT_COLUMNS)
    )
    return f"""SELECT {", ".join(STAGED_SCHEMA.names)} FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {order_by}) AS place
        FROM (SELECT {", ".join(_CLEANING_EXPRS)} FROM ({landing_query})))
        WHERE place = 1"""


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table in ``data_dir`` and return its staged transactions."""
    return stage(read_table(spark, data_dir, "landed_transactions"))

"""Daily demand series from the staged transactions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from ledgerloom.functions.dates import start_of_day
from ledgerloom.functions.numeric import coalesce_zero

DEMAND_KEYS = ("merchant_category", "channel")


def aggregate_daily_demand(
    transactions: DataFrame, as_of: date, keys: Sequence[str] = DEMAND_KEYS
) -> DataFrame:
    """Aggregate daily transactions, spend and defaults per group, zero-filled from its first day through ``as_of``."""
    measures = {
        "transactions": count("*"),
        "spend": F.sum("amount"),
        "defaults": F.sum("default_flag"),
    }
    next_txn_date = lead("txn_date").over(Window.partitionBy(*keys).orderBy("txn_date"))
    has_transactions = col("day") == col("txn_date")
    return (
        transactions.dropna(subset=list(keys))
        .where(col("txn_date") <= as_of)
        .groupBy(*keys, "txn_date")
        .agg(*[total.alias(name) for name, total in measures.items()])
        .withColumn("quiet_until", coalesce(date_sub(next_txn_date, 1), lit(as_of)))
        .withColumn("day", explode(sequence("txn_date", "quiet_until")))
        .select(
            *keys,
            start_of_day(col("day")).alias("ds"),
            *[
                coalesce_zero(when(has_transactions, col(name))).alias(name)
                for name in measures
            ],
        )
    )

"""Seeded synthetic transactions for trial runs and load tests without customer data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    cos,
    date_add,
    exp,
    floor,
    lit,
    localtimestamp,
    log,
    md5,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from ledgerloom.domain import CREDIT_TIERS, LTV_SEGMENTS, MIN_BATCH_ROWS

# Categories and channels are sampled uniformly; tiers and segments use the probabilities below.
MERCHANT_CATEGORIES = (
    "grocery",
    "fuel",
    "dining",
    "travel",
    "utilities",
    "healthcare",
    "entertainment",
    "retail",
    "insurance",
    "education",
)
CHANNELS = ("mobile", "web", "in-store", "atm", "phone")
TIER_SHARES = (0.45, 0.30, 0.18, 0.07)
SEGMENT_SHARES = (0.20, 0.30, 0.25, 0.15, 0.10)
DEFAULT_RATE, CHURN_RATE = 0.06, 0.18
LOG_AMOUNT_MEAN, LOG_AMOUNT_SD = 3.8, 1.2
FIRST_DAY, DAYS = date(2022, 1, 1), 730
ROWS_PER_CUSTOMER = 8


def generate_transactions(
    spark: SparkSession,
    num_rows: int = MIN_BATCH_ROWS,
    seed: int = 42,
    ingested_at: datetime | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``num_rows`` transactions in the landing schema, with independent columns and log-normal amounts.

    Random values are derived from a hash of the seed and row number, so the output is deterministic
    regardless of partitioning or task retries.
    """

    def sample_uniform(stream: str) -> Column:
        bits = shiftrightunsigned(xxhash64(lit(seed), lit(stream), "id"), 12)
        return (bits + 0.5) / 2.0**52

    def make_uuid(namespace: str, index: Column) -> Column:
        digest = md5(concat_ws(":", lit(seed), lit(namespace), index))
        groups = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
        return concat_ws(
            "-", *[digest.substr(start, length) for start, length in groups]
        )

    customer_index = floor(
        sample_uniform("customer") * max(1, num_rows // ROWS_PER_CUSTOMER)
    )
    standard_normal = sqrt(-2 * log(sample_uniform("radius"))) * cos(
        2 * math.pi * sample_uniform("angle")
    )
    timestamp = (
        localtimestamp()
        if ingested_at is None
        else lit(ingested_at.isoformat()).cast("timestamp_ntz")
    )
    return spark.range(0, num_rows, numPartitions=partitions).select(
        make_uuid("transaction", col("id")).alias("transaction_id"),
        make_uuid("customer", customer_index).alias("customer_id"),
        date_add(lit(FIRST_DAY), (sample_uniform("day") * DAYS).cast("int")).alias(
            "txn_date"
        ),
        F.round(exp(LOG_AMOUNT_MEAN + LOG_AMOUNT_SD * standard_normal), 2).alias(
            "amount"
        ),
        _sample_categorical(sample_uniform("category"), MERCHANT_CATEGORIES).alias(
            "merchant_category"
        ),
        _sample_categorical(sample_uniform("channel"), CHANNELS).alias("channel"),
        _sample_categorical(sample_uniform("tier"), CREDIT_TIERS, TIER_SHARES).alias(
            "credit_tier"
        ),
        (sample_uniform("default") < DEFAULT_RATE).cast("int").alias("default_flag"),
        (sample_uniform("churn") < CHURN_RATE).cast("int").alias("churn_flag"),
        _sample_categorical(
            sample_uniform("segment"), LTV_SEGMENTS, SEGMENT_SHARES
        ).alias("ltv_segment"),
        timestamp.alias("ingested_at"),
    )


def _sample_categorical(
    uniform: Column, labels: Sequence[str], probabilities: Sequence[float] | None = None
) -> Column:
    """Map a uniform value in (0, 1) to a label by inverse CDF sampling. Labels are equally likely by default."""
    if probabilities is None:
        index = (uniform * len(labels)).cast("int")
    else:
        index = sum(
            (uniform >= threshold).cast("int")
            for threshold in accumulate(probabilities[:-1])
        )
    return lit(list(labels))[index]

"""The customer dimension: one row per customer, aggregated from the staged transactions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    expr,
    first,
    lit,
    rank,
    when,
)

from ledgerloom.functions.numeric import MONEY_TOTAL_TYPE, mean_money_sql
from ledgerloom.operators.joins import (
    MAX_BROADCAST_FINGERPRINTS,
    broadcast_if_small,
    find_skewed_keys,
    fingerprints,
    null_safe_join,
    prefilter_by_fingerprint,
)
from ledgerloom.session import materialize

# Target number of transactions sorted per task, which takes about 100 MB.
TRANSACTIONS_PER_TASK = 250_000

# The rules are SQL expressions so that jobs and persistent views share one definition.
_TIER_RANK_SQL = (
    "if(credit_tier is null, null, struct(-{transactions} as rank, credit_tier))"
)
_SEGMENT_RECENCY_SQL = "struct(ingested_at, txn_date, transaction_id, ltv_segment)"

# Partial aggregates per customer and credit tier. Each aggregate function also merges its own subtotals.
_SUBTOTAL_AGGREGATES = {
    "first_day": ("min", "txn_date"),
    "last_day": ("max", "txn_date"),
    "rows": ("sum", "1"),
    "amounts": ("sum", "int(amount is not null)"),
    "spend": ("sum", "amount"),
    "latest": ("max", _SEGMENT_RECENCY_SQL),
    "defaults": ("sum", "default_flag"),
    "churned": ("max", "churn_flag"),
    "first_seen": ("min", "ingested_at"),
}
_TRANSACTION_SUBTOTAL_EXPRS = [
    f"{agg_func}({value}) as {name}"
    for name, (agg_func, value) in _SUBTOTAL_AGGREGATES.items()
]
_TOTAL_SPEND_SQL = f"cast(sum(spend) as {MONEY_TOTAL_TYPE})"
_DIMENSION_EXPRS = (
    "min(first_day) as first_txn_date",
    "max(last_day) as last_txn_date",
    "sum(rows) as total_transactions",
    f"{_TOTAL_SPEND_SQL} as total_spend",
    f"{mean_money_sql(_TOTAL_SPEND_SQL, 'sum(amounts)')} as avg_transaction_amount",
    f"min({_TIER_RANK_SQL.format(transactions='rows')}).credit_tier as dominant_credit_tier",
    "max(latest).ltv_segment as current_ltv_segment",
    "sum(defaults) as lifetime_defaults",
    "max(churned) as ever_churned",
    "datediff(max(last_day), min(first_day)) as customer_tenure_days",
    "min(first_seen) as first_ingested_at",
)


def tier_rank_key(txn_count_col: str) -> Column:
    """Return a sort key whose minimum is the ``credit_tier`` with the most transactions. Ties go to the lowest tier."""
    return expr(_TIER_RANK_SQL.format(transactions=txn_count_col))


def segment_recency_key() -> Column:
    """Return a sort key whose maximum holds the ``ltv_segment`` of the most recently ingested transaction."""
    return expr(_SEGMENT_RECENCY_SQL)


def summarise_customers(
    transactions_df: DataFrame, extra_sums: Mapping[str, Column] | None = None
) -> DataFrame:
    """Aggregate each customer's activity span, spend, dominant credit tier, latest segment and flags.

    Both aggregation steps have fixed-size state and combine map-side before the shuffle, so a skewed key such as a
    pooled account costs no more than any other rows. ``extra_sums`` adds a column for the sum of each given
    expression, which lets a mart compute its own measures in the same pass and avoid a join.
    """
    return _aggregate_customers(
        transactions_df, _TRANSACTION_SUBTOTAL_EXPRS, extra_sums or {}
    )


def compute_daily_subtotals(
    transactions_df: DataFrame, day: str = "txn_date"
) -> DataFrame:
    """Compute all the partial aggregates the dimension needs, per customer, ``day`` and credit tier."""
    return transactions_df.groupBy("customer_id", day, "credit_tier").agg(
        *map(expr, _TRANSACTION_SUBTOTAL_EXPRS)
    )


def sums_to_subtotals(sums_df: DataFrame) -> DataFrame:
    """Convert daily ``rows``, ``amounts``, ``spend`` and ``defaults`` to the ``compute_daily_subtotals`` format.

    Subtotals that cannot be derived from these sums are null.
    """
    return sums_df.withColumns(
        {
            "first_day": col("txn_date"),
            "last_day": col("txn_date"),
            "spend": when(col("amounts") > 0, col("spend")),
            "latest": lit(None).cast("struct<ltv_segment: string>"),
            "churned": lit(None).cast("int"),
            "first_seen": lit(None).cast("timestamp_ntz"),
        }
    )


def summarise_subtotals(
    subtotals: DataFrame, extra_sums: Mapping[str, Column] | None = None
) -> DataFrame:
    """Roll up the output of ``compute_daily_subtotals`` into the same result as ``summarise_customers``."""
    merge_exprs = [
        f"{agg_func}({name}) as {name}"
        for name, (agg_func, _) in _SUBTOTAL_AGGREGATES.items()
    ]
    return _aggregate_customers(subtotals, merge_exprs, extra_sums or {})


def materialize_customers(
    transactions_df: DataFrame, extra_sums: Mapping[str, Column] | None = None
) -> DataFrame:
    """Eagerly compute ``summarise_customers`` with a smaller shuffle. ``transactions_df`` should be cheap to rescan.

    Subtotals are wider than transactions, and save nothing when a task sees a customer only once, so non-skewed
    customers' rows are shuffled unaggregated and without transaction ids. The id is only needed as a tiebreaker when a
    customer's latest transactions conflict on the segment; a second pass aggregates those and the skewed customers.

    Sorting the rows takes several times their shuffle size. The scan for skewed keys therefore also counts rows, so
    that a larger table gets more tasks instead of spilling, regardless of the session's number of shuffle partitions.
    """
    spark = transactions_df.sparkSession
    keys = ["customer_id"]
    extra_sums = extra_sums or {}
    scan_metrics = Observation()
    skewed_keys_df = materialize(
        find_skewed_keys(
            transactions_df.select(*keys).observe(
                scan_metrics, count("*").alias("rows")
            ),
            *keys,
        )
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        scan_metrics.get["rows"] // TRANSACTIONS_PER_TASK + 1,
    )
    recency_window = Window.partitionBy(*keys).orderBy(
        desc_nulls_last("ingested_at"), desc_nulls_last("txn_date")
    )
    matches_latest_segment = col("ltv_segment").eqNullSafe(
        first("ltv_segment").over(recency_window)
    )
    non_skewed_df = (
        null_safe_join(transactions_df, broadcast(skewed_keys_df), keys, "left_anti")
        .repartition(num_partitions, *keys)
        .withColumn(
            "_disputed", (rank().over(recency_window) == 1) & ~matches_latest_segment
        )
        .withColumn("transaction_id", lit(""))
    )
    first_pass_df = materialize(
        summarise_customers(
            non_skewed_df, {**extra_sums, "_disputes": col("_disputed").cast("int")}
        )
    )
    unresolved_keys_df = (
        first_pass_df.where("_disputes > 0").select(*keys).union(skewed_keys_df)
    )
    fingerprints_df = broadcast_if_small(
        fingerprints(unresolved_keys_df, keys),
        unresolved_keys_df.count(),
        MAX_BROADCAST_FINGERPRINTS,
    )
    second_pass_df = summarise_customers(
        prefilter_by_fingerprint(transactions_df, keys, fingerprints_df), extra_sums
    )
    resolved_df = first_pass_df.where("_disputes = 0").drop("_disputes")
    return resolved_df.unionByName(
        materialize(
            null_safe_join(second_pass_df, unresolved_keys_df, keys, "left_semi")
        )
    )


def build_customers_query(transactions_table: str) -> str:
    """Build the SQL equivalent of ``summarise_customers`` over the relation ``transactions_table``."""
    return f"""SELECT customer_id, {", ".join(_DIMENSION_EXPRS)} FROM (
        SELECT customer_id, credit_tier, {", ".join(_TRANSACTION_SUBTOTAL_EXPRS)} FROM {transactions_table} GROUP BY 1, 2)
        GROUP BY customer_id"""


def _aggregate_customers(
    df: DataFrame, subtotals: Iterable[str], extra_sums: Mapping[str, Column]
) -> DataFrame:
    extra_subtotals = [F.sum(value).alias(name) for name, value in extra_sums.items()]
    tier_subtotals_df = df.groupBy("customer_id", "credit_tier").agg(
        *map(expr, subtotals), *extra_subtotals
    )
    extra_totals = [F.sum(name).alias(name) for name in extra_sums]
    return tier_subtotals_df.groupBy("customer_id").agg(
        *map(expr, _DIMENSION_EXPRS), *extra_totals
    )

"""The churn mart: recency, frequency and monetary (RFM) quintiles and a five-level label."""

from __future__ import annotations

import math
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, percentile_approx

from ledgerloom.domain import CHURN_LABELS
from ledgerloom.functions.dates import day_or_today, time_or_now
from ledgerloom.operators.ranking import SortKey, with_ntiles
from ledgerloom.session import materialize

QUINTILES = 5

# Sort key for each score, with the best customers first.
SCORE_SORT_KEYS = {
    "recency_score": SortKey("days_since_last_txn"),
    "frequency_score": SortKey("frequency", descending=True),
    "monetary_score": SortKey("monetary", descending=True),
}
MEASURE_COLUMNS = tuple(key.column for key in SCORE_SORT_KEYS.values())
SCORE_COLUMNS = (*SCORE_SORT_KEYS, "rfm_composite_score")
LABEL_COLUMNS = ("churn_risk_quintile", "churn_risk_label")


def compute_rfm_measures(
    customers_df: DataFrame, as_of: date | None, *carry: str
) -> DataFrame:
    """Compute days since the last transaction, transaction count and spend, passing through the ``carry`` columns.

    The result is materialized, since scoring reads it several times.
    """
    return materialize(
        customers_df.select(
            "customer_id",
            datediff(day_or_today(as_of), "last_txn_date").alias("days_since_last_txn"),
            col("total_transactions").alias("frequency"),
            col("total_spend").alias("monetary"),
            *carry,
        )
    )


def with_rfm_quintiles(measures_df: DataFrame) -> DataFrame:
    """Add the exact quintile of each measure from ``compute_rfm_measures``. Ties are broken by customer id."""
    return with_ntiles(measures_df, SCORE_SORT_KEYS, "customer_id", QUINTILES)


def label_customers(
    quintiles_df: DataFrame, best_scores_high: bool = False
) -> DataFrame:
    """Convert the output of ``with_rfm_quintiles`` to scores, and add the composite score's quintile and label.

    By default the top quintile by frequency or by spend scores 1, as consumers of the mart expect, although
    that gives good customers a higher churn risk. With ``best_scores_high`` they score 5.
    """
    scored_df = _quintiles_to_scores(quintiles_df, best_scores_high)
    risk_sort_keys = {
        "churn_risk_quintile": SortKey("rfm_composite_score", descending=True)
    }
    label = lit(list(CHURN_LABELS))[col("churn_risk_quintile") - 1]
    return with_ntiles(scored_df, risk_sort_keys, "customer_id", QUINTILES).withColumn(
        "churn_risk_label", label
    )


def churn_scores(
    customers_df: DataFrame,
    as_of: date | None = None,
    built_at: datetime | None = None,
    best_scores_high: bool = False,
) -> DataFrame:
    """Build the churn mart from the customer dimension. See ``label_customers`` for the direction of the scores."""
    passthrough_cols = ("ever_churned", "current_ltv_segment")
    return label_customers(
        with_rfm_quintiles(
            compute_rfm_measures(customers_df, as_of, *passthrough_cols)
        ),
        best_scores_high,
    ).select(
        "customer_id",
        *MEASURE_COLUMNS,
        *SCORE_COLUMNS,
        *LABEL_COLUMNS,
        *passthrough_cols,
        time_or_now(built_at).alias("mart_updated_at"),
    )


def with_approximate_scores(
    measures_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Add RFM scores based on approximate percentiles. This avoids a sort, and equal values get equal scores."""
    sort_values = {
        name: coalesce(
            col(key.column).cast("double") * (-1 if key.descending else 1),
            lit(math.inf),
        )
        for name, key in SCORE_SORT_KEYS.items()
    }
    percentiles = [quintile / QUINTILES for quintile in range(1, QUINTILES)]
    accuracy = math.ceil(1 / rank_error)
    thresholds = measures_df.select(
        *[
            percentile_approx(value, percentiles, accuracy).alias(name)
            for name, value in sort_values.items()
        ]
    ).first()
    quintile_exprs = {
        name: sum(
            ((value > threshold).cast("int") for threshold in thresholds[name] or ()),
            lit(1),
        )
        for name, value in sort_values.items()
    }
    return _quintiles_to_scores(
        measures_df.withColumns(quintile_exprs), best_scores_high=False
    )


def _quintiles_to_scores(quintiles_df: DataFrame, best_scores_high: bool) -> DataFrame:
    """Convert the quintiles in the score columns to scores, and add their sum as ``rfm_composite_score``."""
    inverted_cols = SCORE_SORT_KEYS if best_scores_high else ("recency_score",)
    scored_df = quintiles_df.withColumns(
        {name: QUINTILES + 1 - col(name) for name in inverted_cols}
    )
    return scored_df.withColumn(
        "rfm_composite_score", expr(" + ".join(SCORE_SORT_KEYS))
    )

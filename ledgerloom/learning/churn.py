"""Predict the probability that a customer is flagged as churned within the next 90 days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    when,
)

from ledgerloom.domain import OUTCOME_DAYS
from ledgerloom.functions.numeric import coalesce_zero
from ledgerloom.learning.classifier import ProbabilityModel, publish_scores
from ledgerloom.session import materialize

FEATURES = (
    "years_silent",
    "log_frequency",
    "log_recent_frequency",
    "log_mean_amount",
    "has_defaulted",
)
TRAINING_PERIODS = 3
PRIOR_SCALE = 1.0


def build_churn_examples(transactions: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build ``FEATURES`` and a ``label`` at each ``cutoff`` for customers not yet flagged as churned.

    Features use only transactions dated up to the cutoff; ``label`` uses the outcome period after it.
    """
    age_days = datediff("cutoff", "txn_date")
    is_churned = col("churn_flag") == 1
    is_historical = age_days >= 0
    mean_amount = coalesce_zero(avg(when(is_historical, col("amount"))))
    return (
        transactions.withColumn("cutoff", explode(lit(list(cutoffs))))
        .where(age_days >= -OUTCOME_DAYS)
        .groupBy("customer_id", "cutoff")
        .agg(
            (bool_or(is_historical) & ~bool_or(is_historical & is_churned)).alias(
                "at_risk"
            ),
            bool_or(~is_historical & is_churned).alias("label"),
            (F.min(when(is_historical, age_days)) / 365).alias("years_silent"),
            log1p(count_if(is_historical)).alias("log_frequency"),
            log1p(count_if(age_days.between(0, OUTCOME_DAYS))).alias(
                "log_recent_frequency"
            ),
            (log1p(greatest(mean_amount, lit(0))) / 10).alias("log_mean_amount"),
            bool_or(is_historical & (col("default_flag") == 1)).alias("has_defaulted"),
        )
        .where("at_risk")
        .drop("at_risk")
    )


def score_churn(transactions: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Score customers at risk on ``cutoff``, add the actual ``churned`` label, and write the outputs to ``folder``.

    To avoid leakage, the model is trained on earlier cutoffs whose outcome periods had ended by ``cutoff``.
    """
    cutoffs = [
        cutoff - timedelta(days=OUTCOME_DAYS * i) for i in range(TRAINING_PERIODS + 1)
    ]
    examples = materialize(build_churn_examples(transactions, cutoffs))
    train_df = examples.where(col("cutoff") < cutoff).withColumn("weight", lit(1))
    model = ProbabilityModel.fit(
        train_df,
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        PRIOR_SCALE,
    )
    scored = model.score(examples.where(col("cutoff") == cutoff))
    return publish_scores(
        model,
        scored.selectExpr("customer_id", "probability", "label as churned"),
        "churned",
        folder,
    )

"""Predict the probability that a transaction defaults."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, log1p, rint, when

from ledgerloom.domain import CATEGORY_COLUMNS, MAX_AMOUNT
from ledgerloom.functions.numeric import coalesce_zero
from ledgerloom.learning.classifier import ProbabilityModel, publish_scores
from ledgerloom.session import materialize, spool

FEATURES = (*CATEGORY_COLUMNS, "log_amount", "odd_amount")
NUM_HASH_FEATURES = 1 << 13
PRIOR_SCALE = 0.3
BINS_PER_LOG_UNIT = 4


def default_examples(transactions: DataFrame) -> DataFrame:
    """Build each transaction's ``FEATURES`` and ``label``. Amounts are binned, so many rows share feature values."""
    valid_amount = when(
        (col("amount") > 0) & (col("amount") <= MAX_AMOUNT), col("amount")
    )
    return transactions.select(
        "transaction_id",
        "txn_date",
        *CATEGORY_COLUMNS,
        coalesce_zero(
            rint(log1p(valid_amount) * BINS_PER_LOG_UNIT) / BINS_PER_LOG_UNIT
        ).alias("log_amount"),
        valid_amount.isNull().cast("double").alias("odd_amount"),
        (col("default_flag") == 1).alias("label"),
    )


def fit_default_model(examples: DataFrame) -> ProbabilityModel:
    """Fit on one weighted row per distinct example, so the cost per iteration does not grow with the data.

    Feature hashing keeps the model size fixed, and unexpected or unseen categories need no special handling.
    """
    weighted_df = materialize(
        examples.groupBy(*FEATURES, "label").agg(count("*").alias("weight"))
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return ProbabilityModel.fit(weighted_df, hasher, PRIOR_SCALE)


def score_defaults(
    transactions: DataFrame, scoring_start: date, folder: str
) -> DataFrame:
    """Train on transactions before ``scoring_start``, score the rest, and write the outputs to ``folder``."""
    examples = spool(default_examples(transactions), "default-examples")
    model = fit_default_model(examples.where(col("txn_date") < scoring_start))
    scored = model.score(examples.where(col("txn_date") >= scoring_start))
    return publish_scores(
        model,
        scored.selectExpr("transaction_id", "probability", "label as defaulted"),
        "defaulted",
        folder,
    )

"""Predefined ML queries over the staged transactions in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.learning.churn import score_churn
from ledgerloom.learning.clusters import cluster_customers
from ledgerloom.learning.defaults import score_defaults
from ledgerloom.marts.churn import compute_rfm_measures
from ledgerloom.marts.customers import summarise_customers
from ledgerloom.marts.staging import read_staged
from ledgerloom.reporting import AS_OF, SCORING_START, VALIDATION_CUTOFF
from ledgerloom.session import create_scratch_folder


def churn_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted 90-day churn probability and actual outcome for each customer not yet churned."""
    return score_churn(
        read_staged(spark, data_dir),
        VALIDATION_CUTOFF,
        create_scratch_folder(spark, "churn-model"),
    )


def default_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier transactions and return the default probability and actual outcome for each later one."""
    return score_defaults(
        read_staged(spark, data_dir),
        SCORING_START,
        create_scratch_folder(spark, "default-model"),
    )


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five behavioural segments using k-means on recency, frequency and spend."""
    return cluster_customers(
        compute_rfm_measures(summarise_customers(read_staged(spark, data_dir)), AS_OF)
    )

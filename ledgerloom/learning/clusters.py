"""Behavioural customer segmentation using k-means on recency, frequency and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    when,
)

FEATURES = ("recency_z", "frequency_z", "monetary_z")


def standardise_rfm(rfm_df: DataFrame) -> DataFrame:
    """Convert each customer's recency, log frequency and log spend to z-scores. Constant features become 0."""
    features = (
        col("days_since_last_txn").cast("double"),
        log("frequency"),
        log1p(greatest(col("monetary").cast("double"), lit(0.0))),
    )
    stats = rfm_df.select(
        *[struct(avg(x), when(F.min(x) < F.max(x), stddev_pop(x))) for x in features]
    ).first()
    z_scores = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(features, stats)
    ]
    return rfm_df.select(
        "customer_id", *[score.alias(name) for name, score in zip(FEATURES, z_scores)]
    )


def cluster_customers(
    rfm_df: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Assign each customer from ``compute_rfm_measures`` a 1-based ``cluster_id`` and its centroid ``distance``."""
    features_df = standardise_rfm(rfm_df).withColumn(
        "features", array_to_vector(array(*FEATURES))
    )
    if rfm_df.isEmpty():
        assignments = features_df.withColumn("prediction", lit(0))
    else:
        # Unlike the block solver, the row solver handles fewer distinct customers than clusters.
        k_means = KMeans(
            k=num_clusters, seed=seed, initSteps=3, tol=2e-3, maxIter=200, solver="row"
        )
        assignments = k_means.fit(features_df).transform(features_df)

    # Safe to broadcast: one row per cluster.
    centroids = broadcast(
        assignments.groupBy("prediction").agg(
            *[avg(c).alias(f"mean_{c}") for c in FEATURES]
        )
    )
    distance = sqrt(sum(F.pow(col(c) - col(f"mean_{c}"), 2) for c in FEATURES))
    return assignments.join(centroids, "prediction").select(
        "customer_id",
        *FEATURES,
        (col("prediction") + 1).alias("cluster_id"),
        distance.alias("distance"),
    )

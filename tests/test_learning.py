from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from ledgerloom.learning.churn import score_churn
from ledgerloom.learning.classifier import ProbabilityModel
from ledgerloom.learning.clusters import FEATURES, cluster_customers
from ledgerloom.learning.defaults import default_examples, score_defaults
from ledgerloom.learning.queries import default_probability_model, rfm_clusters
from ledgerloom.marts.staging import read_staged, stage
from ledgerloom.reporting import SCORING_START, VALIDATION_CUTOFF
from ledgerloom.sources.landing import overwrite_folder
from ledgerloom.sources.schemas import LANDED_SCHEMA
from ledgerloom.sources.tables import measured_spool, table_path
from tests.support import (
    assert_same_rows,
    frame,
    records,
    run_sql_definition,
    transaction,
)


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_churn_model_passes_out_of_time_validation_without_leakage(
    spark, sample_dir, tmp_path
):
    transactions_df = read_staged(spark, sample_dir)
    scores_df = score_churn(transactions_df, VALIDATION_CUTOFF, str(tmp_path / "a"))
    result = scores_df.toArrow().to_pandas().set_index("customer_id")

    staged = run_sql_definition(sample_dir, "stage_transactions").to_pandas()
    history = staged[staged.txn_date <= VALIDATION_CUTOFF]
    flagged = staged[staged.churn_flag == 1]
    assert set(result.index) == set(history.customer_id) - set(
        history.customer_id[history.churn_flag == 1]
    )
    assert (
        result.churned
        == result.index.isin(
            flagged.customer_id[flagged.txn_date <= date(2023, 12, 29)]
        )
    ).all()

    auc = area_under_roc(result.probability, result.churned)
    last_txn_date = (
        pd.to_datetime(history.txn_date)
        .groupby(history.customer_id)
        .max()[result.index]
    )
    assert auc >= area_under_roc(last_txn_date, result.churned) - 0.01
    assert (
        (result.probability - result.churned) ** 2
    ).mean() <= 1.01 * result.churned.var(ddof=0)
    assert dict(spark.read.parquet(str(tmp_path / "a" / "accuracy")).collect())[
        "area_under_roc"
    ] == pytest.approx(auc)

    truncated_df = transactions_df.where(col("txn_date") <= VALIDATION_CUTOFF)
    truncated_scores_df = score_churn(
        truncated_df, VALIDATION_CUTOFF, str(tmp_path / "b")
    )
    assert_same_rows(
        truncated_scores_df.drop("churned"), scores_df.drop("churned"), tolerance=1e-4
    )


def test_default_model_beats_credit_tier_baseline_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    transactions_df = read_staged(spark, sample_dir)
    scores_df = score_defaults(transactions_df, SCORING_START, str(tmp_path / "a"))

    staged = (
        run_sql_definition(sample_dir, "stage_transactions")
        .to_pandas()
        .fillna({"credit_tier": "none"})
    )
    train = staged[staged.txn_date < SCORING_START]
    result = scores_df.toArrow().to_pandas().merge(staged, on="transaction_id")
    assert len(result) == len(staged) - len(train)
    defaulted = train.default_flag == 1
    baseline = result.credit_tier.map(
        defaulted.groupby(train.credit_tier).mean()
    ).fillna(defaulted.mean())
    assert area_under_roc(result.probability, result.defaulted) > area_under_roc(
        baseline, result.defaulted
    )
    assert ((result.probability - result.defaulted) ** 2).mean() < 1.005 * (
        (baseline - result.defaulted) ** 2
    ).mean()

    is_holdout = col("txn_date") >= SCORING_START
    relabelled_df = transactions_df.withColumn(
        "default_flag", when(is_holdout, 1).otherwise(col("default_flag"))
    )
    score_defaults(relabelled_df, SCORING_START, str(tmp_path / "b"))
    rescored_df = ProbabilityModel.load(str(tmp_path / "b")).score(
        default_examples(transactions_df.where(is_holdout))
    )
    assert_same_rows(
        rescored_df.select("transaction_id", "probability"),
        scores_df.drop("defaulted"),
        tolerance=1e-4,
    )


def test_single_class_training_data_falls_back_to_base_rate(spark, tmp_path):
    rows = [
        transaction("t1", txn_date=date(2023, 1, 1)),
        transaction("t2", amount=np.nan, channel=None),
    ]
    scores_df = score_defaults(
        stage(frame(spark, rows, LANDED_SCHEMA)), SCORING_START, str(tmp_path)
    )
    assert records(scores_df) == [
        {
            "transaction_id": "t2",
            "probability": pytest.approx(1 / 3),
            "defaulted": False,
        }
    ]


def test_rfm_clusters_satisfy_kmeans_convergence(spark, data_dir):
    result = rfm_clusters(spark, data_dir).toArrow().to_pandas()
    points = result[list(FEATURES)]
    assert np.allclose(points.mean(), 0) and np.allclose(points.std(ddof=0), 1)
    centroids = points.groupby(result.cluster_id).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(result.distance, distances[result.index, result.cluster_id - 1])
    assert (distances.argmin(axis=1) + 1 == result.cluster_id).mean() >= 0.995


@pytest.mark.parametrize(
    "days", [[], [3], [3, 3, 3], [0, 0, 5], [0, 0, 0, 0, 1, 30, 900, 50_000]]
)
def test_clustering_handles_few_distinct_points(spark, days):
    rows = [
        {"customer_id": str(n), "days_since_last_txn": d, "frequency": 1}
        for n, d in enumerate(days)
    ]
    rfm_df = frame(
        spark,
        rows,
        "customer_id string, days_since_last_txn int, frequency long, monetary decimal(28,2)",
    )
    result = records(cluster_customers(rfm_df))
    assert len({row["cluster_id"] for row in result}) == len(set(days))
    assert [row["distance"] for row in result] == pytest.approx([0] * len(days))


def make_staged_with_both_outcomes(spark):
    """Return staged transactions written with observed metrics, as happens in every load."""
    rows = [
        transaction(
            f"t{n}",
            f"c{n % 20}",
            txn_date=date(2023, 1 + n % 12, 5),
            churn_flag=flag,
            default_flag=flag,
        )
        for n, flag in enumerate([0, 0, 0, 0, 0, 0, 1] * 9)
    ]
    return measured_spool(stage(frame(spark, rows, LANDED_SCHEMA)), "observed")[0]


def test_scores_churn_after_observed_write_in_same_session(spark, tmp_path):
    scores = records(
        score_churn(
            make_staged_with_both_outcomes(spark), VALIDATION_CUTOFF, str(tmp_path)
        )
    )
    assert len({row["probability"] for row in scores}) > 1
    assert all(0 < row["probability"] < 1 for row in scores)


def test_scores_defaults_after_observed_write_in_same_session(spark, tmp_path):
    transactions_df = make_staged_with_both_outcomes(spark)
    scores_df = score_defaults(transactions_df, SCORING_START, str(tmp_path))
    assert len({row["probability"] for row in records(scores_df)}) == 1
    holdout_df = default_examples(
        transactions_df.where(col("txn_date") >= SCORING_START)
    )
    rescored_df = ProbabilityModel.load(str(tmp_path)).score(holdout_df)
    assert_same_rows(
        rescored_df.select("transaction_id", "probability"), scores_df.drop("defaulted")
    )


def test_default_probability_query_scores_table_loaded_in_same_session(spark, tmp_path):
    history = (
        [("PRIME", 0)] * 9 + [("PRIME", 1)] + [("SUBPRIME", 0), ("SUBPRIME", 1)] * 5
    )
    rows = [
        transaction(
            f"t{n}", txn_date=date(2023, 1, 5), credit_tier=tier, default_flag=flag
        )
        for n, (tier, flag) in enumerate(history)
    ]
    rows += [
        transaction("risky", credit_tier="SUBPRIME", default_flag=1),
        transaction("safe"),
    ]
    overwrite_folder(
        frame(spark, rows, LANDED_SCHEMA),
        table_path(str(tmp_path), "landed_transactions"),
    )
    scores = records(default_probability_model(spark, str(tmp_path)), "probability")
    assert [(row["transaction_id"], row["defaulted"]) for row in scores] == [
        ("safe", False),
        ("risky", True),
    ]
    assert 0 < scores[0]["probability"] < scores[1]["probability"] < 1

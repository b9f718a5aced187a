"""Shared training, persistence, scoring and evaluation for the probability models."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, var_pop, when

from ledgerloom.session import create_scratch_folder, side_by_side
from ledgerloom.sources.tables import overwrite_parquet
from ledgerloom.stats.rank_sums import count_values, rank_sums

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProbabilityModel:
    """A fitted Spark ML pipeline that predicts the probability of the positive class."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls, examples: DataFrame, featurizer: Transformer, prior_scale: float
    ) -> ProbabilityModel:
        """Fit a logistic regression on rows with a boolean ``label`` and a ``weight``. Materialize them first.

        Coefficients have a normal prior of the given scale, so regularisation weakens as the data grows. If
        either class is absent, fall back to predicting the smoothed base rate for every row.
        """
        total, positive = examples.select(
            F.sum("weight"), F.sum(when(col("label"), col("weight")))
        ).first()
        if positive is None or positive == total:
            base_rate = ((positive or 0) + 1) / ((total or 0) + 2)
            constant_model = SQLTransformer(
                statement=f"select *, {base_rate!r}d as probability from __THIS__"
            )
            return cls(PipelineModel([constant_model]))
        estimator = LogisticRegression(
            weightCol="weight",
            probabilityCol="class_probabilities",
            regParam=1 / (prior_scale**2 * total),
            standardization=False,
            tol=1e-7,
        )
        train_df = featurizer.transform(examples).withColumn(
            "label", col("label").cast("double")
        )
        # A newly fitted model references its session through the training summary, and a session that has observed a
        # query cannot be serialized into tasks. Saving and reloading the model drops the summary.
        path = f"{create_scratch_folder(examples.sparkSession, 'regression')}/model"
        estimator.fit(train_df).save(path)
        return cls(PipelineModel([featurizer, LogisticRegressionModel.load(path)]))

    @classmethod
    def load(cls, folder: str) -> ProbabilityModel:
        """Load the model saved in ``folder``."""
        return cls(PipelineModel.load(f"{folder}/model"))

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        self.pipeline.save(f"{folder}/model")

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` column to ``df``."""
        scored = self.pipeline.transform(df)
        if "class_probabilities" in scored.columns:
            scored = scored.withColumn(
                "probability", vector_to_array("class_probabilities")[1]
            )
        return scored.select(*df.columns, "probability")


def accuracy(scored: DataFrame, label_col: str) -> DataFrame:
    """Evaluate ``probability`` against ``label_col``, returning one (``measure``, ``value``) row per metric.

    ROC AUC is computed as the Mann-Whitney U statistic divided by the number of positive-negative pairs.
    """
    label = col(label_col).cast("double")
    metrics_df = scored.select(
        count("*").cast("double").alias("rows"),
        avg(label).alias("base_rate"),
        avg(F.pow(col("probability") - label, 2)).alias("mean_squared_error"),
        var_pop(label).alias("best_constant_error"),
    )
    keyed_df = scored.withColumn("measure", lit("area_under_roc"))
    counts = count_values(keyed_df, ["measure"], "probability", col(label_col))
    auc_df = rank_sums(counts, ["measure"]).selectExpr(
        "measure", "statistic / n0 / n1 as value"
    )
    return metrics_df.unpivot([], None, "measure", "value").unionByName(auc_df)


def publish_scores(
    model: ProbabilityModel, scored: DataFrame, label_col: str, folder: str
) -> DataFrame:
    """Write the model, scores and accuracy report to ``folder``; return the scores read back."""
    scores, _ = side_by_side(
        scored.sparkSession,
        lambda: overwrite_parquet(scored, f"{folder}/scores"),
        lambda: model.save(folder),
    )
    report = overwrite_parquet(accuracy(scores, label_col), f"{folder}/accuracy")
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Accuracy for %s on the later period: %s", label_col, dict(report.collect())
        )
    return scores

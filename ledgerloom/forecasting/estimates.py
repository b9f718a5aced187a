"""Scoring of planner-submitted estimates against actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, when

from ledgerloom.forecasting import accuracy, first_order
from ledgerloom.forecasting.accuracy import MAPE_THRESHOLD, mape
from ledgerloom.forecasting.series import (
    SeriesSet,
    get_latest_points,
    standardise_readings,
)
from ledgerloom.operators.ranking import with_running_totals
from ledgerloom.session import materialize

# A record groups one planner's estimates for one series; a submission is the subset from one forecast origin.
RECORD_KEYS = ("series_id", "planner")
SUBMISSION_KEYS = (*RECORD_KEYS, "origin")


def get_latest_estimates(raw_estimates: DataFrame) -> DataFrame:
    """Return the latest ``yhat`` per submission and ``ds``, using the same deduplication rule as readings."""
    readings = standardise_readings(raw_estimates, SUBMISSION_KEYS, value="yhat")
    return get_latest_points(readings, SUBMISSION_KEYS).withColumnRenamed("y", "yhat")


def score_estimates(estimates: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the MAPE of each submission from ``get_latest_estimates`` over the days that have actuals."""
    actuals = points.select("series_id", "ds", "y", lit(True).alias("paired"))
    return (
        estimates.join(actuals, ["series_id", "ds"], "left")
        .groupBy(*SUBMISSION_KEYS)
        .agg(
            count("*").alias("n_estimates"),
            count("paired").alias("n_paired"),
            mape(col("y"), col("yhat"), col("paired").isNotNull()).alias("mape"),
        )
    )


def gate_planners(
    scores: DataFrame,
    threshold: float = MAPE_THRESHOLD,
    strict: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Gate ``score_estimates`` output per series and planner, treating each submission with actuals as a fold."""
    records = accuracy.fold_mapes(scores.where("n_paired > 0"), RECORD_KEYS, "origin")
    metrics = accuracy.with_gate_metrics(records, threshold).withColumn(
        "passed", size("failing_folds") == 0
    )
    return accuracy.enforce_gate(metrics, RECORD_KEYS, strict, folder)


def compare_with_model(estimates: DataFrame, series: SeriesSet) -> DataFrame:
    """Compare each scored submission with an ARIMA(1,1,0) model fitted at its origin and scored on the same days.

    To avoid duplicating a series per origin, the origins are unioned into its timeline. Running totals then give
    the regression sums and the point count as of each origin.
    """
    timeline = materialize(_build_timeline(estimates, series))
    last_observations = timeline.where("observation = 1").selectExpr(
        "series_id",
        "observation_before + 1 as n_train",
        "y as last_y",
        "change as last_change",
    )
    models = (
        timeline.where("is_origin")
        .select(
            "series_id",
            col("ds").alias("origin"),
            col("point_before").alias("points_seen"),
            col("observation_before").alias("n_train"),
            first_order.estimate_phi(col("cross_before"), col("square_before")).alias(
                "phi"
            ),
        )
        .join(last_observations, ["series_id", "n_train"], "left")
    )
    points = timeline.where("not is_origin").select(
        "series_id", "ds", "y", "point_before"
    )

    step = col("point_before") + 1 - col("points_seen")
    can_forecast = (col("n_train") >= first_order.MIN_OBSERVATIONS) & (step > 0)
    planner_mape = col("planner_mape")
    model_mape = col("model_mape")
    winner = (
        when(
            (planner_mape == model_mape)
            | (F.abs(planner_mape - model_mape) <= accuracy.MAPE_TOLERANCE),
            "tie",
        )
        .when(planner_mape < model_mape, "planner")
        .when(planner_mape > model_mape, "model")
    )
    return (
        estimates.join(points, ["series_id", "ds"])
        .join(models, ["series_id", "origin"])
        .withColumn(
            "forecast", when(can_forecast, first_order.first_order_forecast(step))
        )
        .groupBy(*SUBMISSION_KEYS, "n_train")
        .agg(
            mape(col("y"), col("yhat")).alias("planner_mape"),
            mape(col("y"), col("forecast")).alias("model_mape"),
        )
        .where(planner_mape.isNotNull())
        .withColumn("winner", winner)
    )


def _build_timeline(estimates: DataFrame, series: SeriesSet) -> DataFrame:
    """Union points and origins and add running totals in time order. Origins sort after points on ties."""
    observed = first_order.with_regression_terms(series).rows.selectExpr(
        "series_id",
        "ds",
        "false as is_origin",
        "1 as point",
        "1 as observation",
        "y",
        "change",
        "cross",
        "square",
    )
    missing = series.rows.where("y is null").selectExpr(
        "series_id", "ds", "false as is_origin", "1 as point"
    )
    origins = estimates.selectExpr(
        "series_id", "origin as ds", "true as is_origin"
    ).distinct()
    events = observed.unionByName(missing, allowMissingColumns=True).unionByName(
        origins, allowMissingColumns=True
    )
    return with_running_totals(
        events,
        ["series_id"],
        ["ds", "is_origin"],
        ["point", "observation", "cross", "square"],
    )

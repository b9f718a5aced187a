"""Closed-form ARIMA(1,1,0) fitting and forecasting, without Python UDFs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expm1,
    lead,
    lit,
    log,
    sequence,
    struct,
    when,
)

from ledgerloom.forecasting.series import SeriesSet
from ledgerloom.forecasting.time_axis import (
    with_previous_time,
    summarise_axes,
    with_future_steps,
)
from ledgerloom.functions.numeric import finite_or_null

MIN_OBSERVATIONS = 3
FORECAST_COLUMNS = ("step", "ds", "n_obs", "phi", "arima_forecast")


def with_regression_terms(series: SeriesSet) -> SeriesSet:
    """Add the first difference (``change``), its product with its lag (``cross``) and that lag squared (``square``)."""
    diff = col("y") - col("y_lag1")
    lagged_diff = col("y_lag1") - col("y_lag2")
    terms = {
        "change": diff,
        "cross": diff * lagged_diff,
        "square": lagged_diff * lagged_diff,
    }
    return (
        with_previous_time(series)
        .with_lags("y", 2)
        .map(lambda df: df.withColumns(terms))
    )


def estimate_phi(cross_sum: Column, square_sum: Column) -> Column:
    """Estimate least-squares ``phi`` from ``with_regression_terms`` sums; 0 without changes, null if not finite."""
    return when(square_sum > 0, finite_or_null(cross_sum / square_sum)).otherwise(0.0)


def fit_first_order(series: SeriesSet) -> DataFrame:
    """Fit each series and return a model table with its time axis, ``phi``, ``last_y`` and ``last_change``."""
    is_last = col("position") == col("length")
    aggregates = (
        estimate_phi(F.sum("cross"), F.sum("square")).alias("phi"),
        F.max(when(is_last, col("y"))).alias("last_y"),
        F.max(when(is_last, col("change"))).alias("last_change"),
    )
    models = with_regression_terms(series).gather(
        lambda df: summarise_axes(df, series.keys, *aggregates)
    )
    return models.where(col("n_obs") >= MIN_OBSERVATIONS)


def first_order_forecast(step: Column) -> Column:
    """Return the forecast ``step`` steps ahead for any horizon, or null if it is not finite.

    The last difference is scaled by phi + phi^2 + ... + phi^step, in a form that is numerically stable near phi = 1.
    """
    phi = col("phi")
    power_minus_one = when(phi > 0, expm1(step * log(phi))).otherwise(
        F.pow(phi, step) - 1
    )
    geometric_sum = when(phi == 1, step).otherwise(power_minus_one * (phi / (phi - 1)))
    return finite_or_null(col("last_y") + col("last_change") * geometric_sum)


def predict_first_order(
    models: DataFrame, periods: int, freq: str | timedelta | None = None
) -> DataFrame:
    """Forecast ``periods`` steps per model, adding ``ds`` and ``arima_forecast``."""
    return with_future_steps(models, periods, freq).withColumn(
        "arima_forecast", first_order_forecast(col("step"))
    )


def forecast_growing_folds(series: SeriesSet, horizon: int) -> DataFrame:
    """Return the ``arima_forecast`` per ``fold`` and ``step``. Each point trains ``first_fold`` through ``last_fold``.

    Regression sums are cumulative across folds, so each point is aggregated only once.
    """
    keys = series.keys
    latest = F.max(struct("position", "y", "change")).alias("latest")
    sums = [F.sum(name).alias(name) for name in ("cross", "square")]
    terms = with_regression_terms(series)
    increments = terms.gather(
        lambda df: df.groupBy(*keys, "first_fold", "last_fold").agg(latest, *sums)
    )
    fold_window = Window.partitionBy(*keys).orderBy("first_fold")
    # A fold whose new points are all missing reuses the previous fold's model.
    end_fold = coalesce(lead("first_fold").over(fold_window) - 1, "last_fold")
    models = increments.select(
        *keys,
        sequence("first_fold", end_fold).alias("folds"),
        estimate_phi(
            F.sum("cross").over(fold_window), F.sum("square").over(fold_window)
        ).alias("phi"),
        col("latest.position").alias("n_obs"),
        col("latest.y").alias("last_y"),
        col("latest.change").alias("last_change"),
    )
    return (
        models.where(col("n_obs") >= MIN_OBSERVATIONS)
        .withColumn("fold", explode("folds"))
        .withColumn("step", explode(sequence(lit(1), lit(horizon))))
        .select(
            *keys,
            "fold",
            "step",
            first_order_forecast(col("step")).alias("arima_forecast"),
        )
    )

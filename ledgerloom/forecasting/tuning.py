"""Tune and validate per-series models on held-out data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from ledgerloom.forecasting import additive
from ledgerloom.forecasting.accuracy import MAPE_TOLERANCE, mape
from ledgerloom.forecasting.additive import AdditiveOptions
from ledgerloom.forecasting.backtest import Backtest, Forecaster
from ledgerloom.forecasting.ensemble import ADDITIVE_WEIGHT, HORIZON, blend
from ledgerloom.forecasting.histories import Histories
from ledgerloom.forecasting.series import SeriesSet
from ledgerloom.forecasting.time_axis import with_future_steps
from ledgerloom.operators.joins import null_safe_join

BLEND_WEIGHTS = tuple(i / 20 for i in range(21))
PRIOR_SCALES = (0.01, 0.05, 0.5)


def tune_blend_weight(
    series: SeriesSet,
    weights: Sequence[float] = BLEND_WEIGHTS,
    backtest: Backtest = Backtest(),
) -> DataFrame:
    """Return each series' best ``additive_weight`` (the smallest on ties) with the tuned and baseline MAPEs.

    The ensemble members are fitted once per fold, and their forecasts are reused for every candidate weight.
    """
    baselines = {
        "default_mape": ADDITIVE_WEIGHT,
        "additive_mape": 1.0,
        "arima_mape": 0.0,
    }
    weight = col("weight")
    error = col("mean_mape")
    candidates = backtest.forecasts(series, Forecaster.blend().forecast).withColumn(
        "weight", explode(lit(sorted({*weights, *baselines.values()})))
    )
    best = F.min(when(error <= col("lowest") + MAPE_TOLERANCE, struct(weight, error)))
    return (
        _mean_mape_by_option(
            candidates, series.keys, "weight", blend(weight, 1 - weight)
        )
        .withColumn("lowest", F.min(error).over(Window.partitionBy(*series.keys)))
        .groupBy(*series.keys)
        .agg(
            F.max("n_folds").alias("n_folds"),
            best["weight"].alias("additive_weight"),
            best["mean_mape"].alias("tuned_mape"),
            *[
                F.max(when(weight == value, error)).alias(name)
                for name, value in baselines.items()
            ],
        )
    )


def tune_changepoint_prior(
    series: SeriesSet,
    scales: Sequence[float] = PRIOR_SCALES,
    backtest: Backtest = Backtest(),
) -> DataFrame:
    """Return the additive model's backtest error per series and prior scale, flagging the best as ``chosen``."""
    param_col = "changepoint_prior_scale"

    def forecast(training: SeriesSet, horizon: int) -> DataFrame:
        models = additive.with_additive_fit(
            Histories.of(training), AdditiveOptions(), each_scale=scales
        ).models()
        return additive.with_additive_prediction(
            with_future_steps(models, horizon), "yhat"
        )

    errors = _mean_mape_by_option(
        backtest.forecasts(series, forecast), series.keys, param_col, col("yhat")
    )
    rank_window = Window.partitionBy(*series.keys).orderBy("mean_mape", param_col)
    return errors.withColumn("chosen", row_number().over(rank_window) == 1)


def detect_interval_breaches(
    series: SeriesSet,
    holdout_size: int = HORIZON,
    min_training: int = 60,
    options: AdditiveOptions = AdditiveOptions(),
    interval_width: float = additive.INTERVAL_WIDTH,
) -> DataFrame:
    """Check each series' last observations against the prediction interval fitted on its earlier ones."""
    n_training = col("length") - holdout_size
    observations = series.observations().numbered().where(n_training >= min_training)
    models = additive.fit_additive(
        observations.where(col("position") <= n_training), options
    )
    holdout_df = observations.where(col("position") > n_training).rows
    breach = expr(
        "case when y < yhat_lower then 'below' when y > yhat_upper then 'above' else 'none' end"
    )
    return additive.with_prediction_interval(
        null_safe_join(holdout_df, models, series.keys), interval_width
    ).select(
        *series.keys,
        "ds",
        "y",
        "yhat",
        "yhat_lower",
        "yhat_upper",
        breach.alias("breach"),
    )


def _mean_mape_by_option(
    backtest_df: DataFrame, keys: Sequence[str], param_col: str, forecast: Column
) -> DataFrame:
    """Average MAPE across folds per series and ``param_col`` value, skipping folds where it is undefined."""
    return (
        backtest_df.groupBy(*keys, param_col, "fold")
        .agg(mape(col("y"), forecast).alias("mape"))
        .where(col("mape").isNotNull())
        .groupBy(*keys, param_col)
        .agg(count("*").cast("int").alias("n_folds"), avg("mape").alias("mean_mape"))
    )

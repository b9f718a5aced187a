"""Predefined forecast, backtest and scoring queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, expr

from ledgerloom.forecasting import estimates, tuning
from ledgerloom.forecasting.additive import (
    decompose,
    fit_additive,
    predict_additive,
    predict_multi_frequency,
)
from ledgerloom.forecasting.arima import (
    coefficient_columns,
    fit_arima,
    fit_arima_orders,
    predict_arima,
    summarise_arima,
)
from ledgerloom.forecasting.backtest import Backtest, Forecaster
from ledgerloom.forecasting.demand import DEMAND_KEYS, aggregate_daily_demand
from ledgerloom.forecasting.ensemble import HORIZON, Ensemble
from ledgerloom.forecasting.first_order import (
    FORECAST_COLUMNS,
    fit_first_order,
    predict_first_order,
)
from ledgerloom.forecasting.release import release_forecasts
from ledgerloom.forecasting.requests import serve_requests, validate_requests
from ledgerloom.forecasting.series import (
    SeriesSet,
    get_latest_points,
    standardise_readings,
)
from ledgerloom.forecasting.time_axis import infer_time_axes, with_future_steps
from ledgerloom.marts.staging import read_staged
from ledgerloom.reporting import ARIMA_ORDERS, AS_OF
from ledgerloom.session import materialize, create_scratch_folder
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse


def prepare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one numbered observation per series and timestamp, deduplicating restated readings."""
    observations = _series(spark, data_dir).observations().numbered().rows
    return observations.selectExpr("series_id", "ds", "y", "position as obs_number")


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' inferred frequency and its next 30 timestamps."""
    return with_future_steps(infer_time_axes(_series(spark, data_dir)), HORIZON).select(
        "series_id", "step", "ds", "frequency"
    )


def additive_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and persist an additive model per series, and return its parameters."""
    series = _series(spark, data_dir)
    return _persist_models(series, fit_additive(series), "additive").selectExpr(
        "series_id",
        "n_obs",
        "y_scale",
        "size(changepoint_days) as n_changepoints",
        "yearly",
        "weekly",
        "additive.*",
    )


def additive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 steps per series using the additive model, with 95% prediction intervals."""
    series = _series(spark, data_dir)
    forecasts = predict_additive(
        _persist_models(series, fit_additive(series), "additive"), HORIZON
    )
    return forecasts.select(
        "series_id", "step", "ds", "yhat", "yhat_lower", "yhat_upper"
    )


def series_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose observations into trend, weekly and yearly seasonality and remainder, with seasonally adjusted values."""
    series = _series(spark, data_dir)
    components = decompose(
        series, _persist_models(series, fit_additive(series), "additive")
    )
    return components.select(
        "series_id", "ds", "y", "trend", "weekly", "yearly", "adjusted", "remainder"
    )


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 16 ARIMA candidates per series, marking the one with the lowest AIC as chosen."""
    series = _series(spark, data_dir)
    fits = _persist_models(series, fit_arima(series), "arima").withColumn(
        "fit", explode("candidates")
    )
    is_chosen = expr(
        "fit.p = arima.p and fit.d = arima.d and fit.q = arima.q as chosen"
    )
    fit_columns = ("fit.p", "fit.d", "fit.q", "fit.n_residuals")
    return fits.select(
        "series_id",
        *fit_columns,
        *coefficient_columns("fit"),
        "fit.sigma2",
        "fit.aic",
        is_chosen,
    )


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 steps per series using its best ARIMA model, including the model's order and coefficients."""
    series = _series(spark, data_dir)
    forecasts = predict_arima(
        _persist_models(series, fit_arima(series), "arima"), HORIZON
    )
    return forecasts.select(
        "series_id",
        "step",
        "ds",
        "arima.p",
        "arima.d",
        "arima.q",
        *coefficient_columns("arima"),
        "arima_forecast",
    )


def arima_fixed_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 steps per series using its persisted ARIMA(1,1,0) model."""
    series = _series(spark, data_dir)
    models = _persist_models(series, fit_first_order(series), "first-order")
    return predict_first_order(models, HORIZON).select("series_id", *FORECAST_COLUMNS)


def arima_given_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and persist four fixed ARIMA orders per series, including long lags, and forecast 30 steps with each."""
    series = _series(spark, data_dir)
    return summarise_arima(
        _persist_models(series, fit_arima_orders(series, ARIMA_ORDERS), "arima"),
        series.keys,
        HORIZON,
    )


def ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 steps per series using both models and their 60/40 ensemble."""
    return Ensemble().forecast(_series(spark, data_dir)).drop("n_obs")


def quarter_year_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return additive forecasts at each series' next four quarter and two year boundaries, with 95% intervals."""
    series = _series(spark, data_dir)
    horizons = {"quarter_start": 4, "quarter_end": 4, "year_start": 2, "year_end": 2}
    forecasts = predict_multi_frequency(
        _persist_models(series, fit_additive(series), "additive"), horizons
    )
    return forecasts.select(
        "series_id", "freq", "step", "ds", "yhat", "yhat_lower", "yhat_upper"
    )


def forecast_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ensemble forecasts for series within 8% backtest MAPE, and report why the others were withheld."""
    return release_forecasts(_series(spark, data_dir), Warehouse.scratch(spark))


def validate_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast request's effective horizon, frequency and validation status."""
    validated = validate_requests(
        read_table(spark, data_dir, "forecast_requests"), _series(spark, data_dir)
    )
    return validated.select("request_id", "periods", "freq", "n_obs", "status")


def requested_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each valid request using its own options. Rejected requests are stored with their reason."""
    return serve_requests(
        read_table(spark, data_dir, "forecast_requests"), _series(spark, data_dir)
    )


def daily_category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily transactions, spend and defaults per merchant category and channel."""
    return aggregate_daily_demand(read_staged(spark, data_dir), AS_OF)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-day ensemble forecast of daily transaction counts per merchant category and channel."""
    daily = materialize(
        daily_category_series(spark, data_dir).select(
            *DEMAND_KEYS, "ds", "transactions"
        )
    )
    return Ensemble().forecast(
        SeriesSet.from_readings(daily, DEMAND_KEYS, value="transactions")
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five expanding training windows per series, each followed by 30 test points."""
    return Backtest().folds(_series(spark, data_dir))


def ensemble_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAPE of the ensemble and both component models, refitted on every fold of every series."""
    return Backtest().run(_series(spark, data_dir)).drop("mean_mape")


def arima_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold MAPE and status of ARIMA(1,1,0), with each series' mean MAPE."""
    return Backtest().run(_series(spark, data_dir), Forecaster.first_order())


def backtest_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the ensemble stays within 8% MAPE on all folds of each series, and flag degrading accuracy."""
    verdicts = Backtest().gate(
        _series(spark, data_dir), create_scratch_folder(spark, "backtest")
    )
    fold_columns = (
        "n_folds",
        "fold_mapes",
        "failing_folds",
        "verdict",
        "undefined_folds",
    )
    return verdicts.select(
        "series_id", "n_points", *fold_columns, "mean_mape", "mape_slope", "degrading"
    )


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ensemble weight with the lowest backtest error per series, with the default's error for comparison."""
    return tuning.tune_blend_weight(_series(spark, data_dir))


def changepoint_prior_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtest error of three changepoint prior scales per series, marking the best as chosen."""
    return tuning.tune_changepoint_prior(_series(spark, data_dir))


def forecast_interval_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest 30 readings, flagging those outside their 95% prediction interval."""
    return tuning.detect_interval_breaches(_series(spark, data_dir))


def estimate_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAPE of the planners' estimates per series, planner and origin."""
    points = get_latest_points(
        standardise_readings(read_table(spark, data_dir, "demand_series"))
    )
    return estimates.score_estimates(_read_latest_estimates(spark, data_dir), points)


def estimate_mape_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each planner stayed within 8% MAPE for each series, and flag degrading accuracy."""
    failing_folds = concat_ws(",", col("failing_folds").cast("array<string>")).alias(
        "failing_folds"
    )
    return estimates.gate_planners(estimate_mape(spark, data_dir)).select(
        *estimates.RECORD_KEYS,
        "n_folds",
        "undefined_folds",
        failing_folds,
        "passed",
        "max_mape",
        "mape_slope",
        "degrading",
    )


def planner_versus_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each planner's accuracy with that of a model fitted at the same forecast origin."""
    return estimates.compare_with_model(
        _read_latest_estimates(spark, data_dir), _series(spark, data_dir)
    )


def _series(spark: SparkSession, data_dir: str) -> SeriesSet:
    return SeriesSet.from_readings(read_table(spark, data_dir, "demand_series"))


def _read_latest_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.get_latest_estimates(
        read_table(spark, data_dir, "planner_estimates")
    )


def _persist_models(series: SeriesSet, models: DataFrame, model_type: str) -> DataFrame:
    return series.store_models(
        models, model_type, create_scratch_folder(models.sparkSession, model_type)
    )

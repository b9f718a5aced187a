"""Serving a table of forecast requests, each with its own horizon, weights and model options."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, expr, lit, when

from ledgerloom.forecasting.additive import CHANGEPOINT_PRIOR_SCALE, AdditiveOptions
from ledgerloom.forecasting.ensemble import (
    ADDITIVE_WEIGHT,
    ARIMA_WEIGHT,
    BLEND_COLUMNS,
    HORIZON,
    WEIGHT_TOLERANCE,
    Ensemble,
)
from ledgerloom.forecasting.histories import MIN_OBSERVATIONS, Histories
from ledgerloom.forecasting.series import SeriesSet
from ledgerloom.forecasting.time_axis import FIXED_STEPS
from ledgerloom.operators.joins import salted_join
from ledgerloom.session import materialize
from ledgerloom.sources.reports import write_report

log = logging.getLogger(__name__)

DEFAULTS = {
    "periods": HORIZON,
    "freq": "day",
    "additive_weight": ADDITIVE_WEIGHT,
    "arima_weight": ARIMA_WEIGHT,
    "changepoint_prior_scale": CHANGEPOINT_PRIOR_SCALE,
    "daily_seasonality": False,
}

# Requests with the same values in these columns share one pair of fitted models.
MODEL_KEYS = (
    "series_id",
    "changepoint_prior_scale",
    "daily_seasonality",
    "arima_order",
)


def validate_requests(requests: DataFrame, series: SeriesSet) -> DataFrame:
    """Fill null options with defaults and add the series' ``n_obs`` and a ``status``: ok or the first failed check."""
    with_defaults = requests.withColumns(
        {name: coalesce(name, lit(value)) for name, value in DEFAULTS.items()}
    )
    prior = col("changepoint_prior_scale")
    is_valid_order = expr(
        "arima_order is null or (arima_order.p >= 0 and arima_order.d >= 0 and arima_order.q >= 0)"
    )
    status = (
        when(
            F.abs(col("additive_weight") + col("arima_weight") - 1) > WEIGHT_TOLERANCE,
            "bad_weights",
        )
        .when(col("periods") < 1, "bad_periods")
        .when(~col("freq").isin(*FIXED_STEPS), "bad_freq")
        .when(~is_valid_order.eqNullSafe(True), "bad_order")
        .when((prior <= 0) | (prior >= math.inf), "bad_prior")
        .when(col("n_obs").isNull(), "unknown_series")
        .when(col("n_obs") < MIN_OBSERVATIONS, "too_short")
        .otherwise("ok")
    )
    with_counts = salted_join(
        with_defaults,
        series.observations().sizes("n_obs"),
        ["series_id"],
        "request_id",
        "left",
    )
    return with_counts.withColumn("status", status).fillna(0, "n_obs")


def serve_requests(
    requests: DataFrame, series: SeriesSet, reports_dir: str | None = None
) -> DataFrame:
    """Forecast all valid requests. A component model that cannot be fitted yields null without blocking the rest.

    Invalid requests are written to ``refused_requests`` in ``reports_dir``, with the rejection reason in ``status``.
    """
    validated = materialize(validate_requests(requests, series))
    invalid = validated.where("status <> 'ok'").select("request_id", "status")
    rejected, path = write_report(invalid, "refused_requests", reports_dir)
    for reason, count in sorted(rejected.groupBy("status").count().collect()):
        log.warning(
            "Refused %d forecast requests as %s; all are in %s", count, reason, path
        )

    accepted = validated.where("status = 'ok'").drop("n_obs")
    options = AdditiveOptions(
        daily=col("daily_seasonality"),
        changepoint_prior_scale=col("changepoint_prior_scale"),
    )
    ensemble = Ensemble(
        col("additive_weight"), col("arima_weight"), options, col("arima_order")
    )
    models = ensemble.fit(Histories.of(series).for_each(accepted.select(*MODEL_KEYS)))
    interval_by_freq = create_map(
        *[lit(item) for entry in FIXED_STEPS.items() for item in entry]
    )
    forecasts = ensemble.predict(
        salted_join(accepted, models, MODEL_KEYS, "request_id"),
        col("periods"),
        interval_by_freq[col("freq")],
    )
    return forecasts.select("request_id", "step", "series_id", "ds", *BLEND_COLUMNS)

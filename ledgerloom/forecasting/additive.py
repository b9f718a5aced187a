"""Additive forecasting model: a piecewise-linear trend plus Fourier seasonality, fitted per series.

The model and its priors follow Taylor and Letham (2018), "Forecasting at Scale". Model setup and evaluation
use Spark expressions; only solving for the weights runs in Python.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    size,
    sqrt,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from ledgerloom.forecasting import additive_kernel
from ledgerloom.forecasting.histories import Histories, to_numpy_views, fit_in_slices
from ledgerloom.forecasting.series import SeriesSet
from ledgerloom.forecasting.time_axis import with_future_steps
from ledgerloom.functions.dates import interval_to_days, interval_since_epoch
from ledgerloom.functions.numeric import finite_or_null, array_literal
from ledgerloom.operators.joins import null_safe_join, salted_join

AUTO = "auto"
CHANGEPOINT_PRIOR_SCALE = 0.05
INTERVAL_WIDTH = 0.95

# (period, Fourier order, min span, max gap), with durations in days. The last two decide whether "auto" enables it.
SEASONALITIES = {
    "yearly": (365.25, 10, 730, math.inf),
    "weekly": (7.0, 3, 14, 7),
    "daily": (1.0, 4, 2, 1),
}

_TREND_SQL = """additive.intercept + aggregate(
    zip_with(additive.deltas, changepoint_days, (delta, start) -> delta * greatest(_day - start, 0d)),
    additive.slope * (_day - _first_day),
    (total, term) -> total + term) / _span"""

_FIT_TYPE = pa.struct(
    {
        "slope": pa.float64(),
        "intercept": pa.float64(),
        "deltas": pa.list_(pa.float64()),
        "fourier_weights": pa.list_(pa.float64()),
        "noise_scale": pa.float64(),
        "rmse": pa.float64(),
    }
)


@dataclass(frozen=True)
class AdditiveOptions:
    """Options for the additive model. Any option can be a Column, to vary it per model.

    A seasonality is True, False or "auto", which enables it if the series is long and dense enough to estimate it.
    A larger ``changepoint_prior_scale`` makes the trend more flexible.
    """

    yearly: bool | str | Column = AUTO
    weekly: bool | str | Column = AUTO
    daily: bool | str | Column = False
    changepoint_prior_scale: float | Column = CHANGEPOINT_PRIOR_SCALE
    seasonality_prior_scale: float | Column = 10.0

    def __post_init__(self) -> None:
        for scale in (self.changepoint_prior_scale, self.seasonality_prior_scale):
            if not isinstance(scale, Column) and not 0 < scale < math.inf:
                raise ValueError(
                    f"A prior scale must be a finite positive number, not {scale}"
                )
        for setting in (self.yearly, self.weekly, self.daily):
            if isinstance(setting, str) and setting != AUTO:
                raise ValueError(
                    f"A seasonality must be True, False or {AUTO!r}, not {setting!r}"
                )


def with_additive_fit(
    histories: Histories, options: AdditiveOptions, each_scale: Sequence[float] = ()
) -> Histories:
    """Add the seasonality flags, their ``frequencies`` in cycles per day and the ``additive`` fit (null on failure).

    If ``each_scale`` is given, each series gets one row and fit per changepoint prior scale in it.
    """
    scale = (
        explode(lit(list(each_scale)))
        if each_scale
        else lit(options.changepoint_prior_scale)
    )
    span = interval_to_days(col("last_ds") - col("first_ds"))
    gap = interval_to_days(col("min_gap"))
    seasonality_flags, harmonics = {}, []
    for name, (period, order, min_span, max_gap) in SEASONALITIES.items():
        setting = getattr(options, name)
        seasonality_flags[name] = (
            (span >= min_span) & (gap < max_gap)
            if isinstance(setting, str)
            else lit(setting)
        )
        frequencies = array_literal((k / period for k in range(1, order + 1)), "double")
        harmonics.append(when(col(name), frequencies).otherwise(array()))

    day_bounds = _day("first_ds").alias("first_day"), _day("last_ds").alias("last_day")
    layout = struct(*day_bounds, "y_scale", "changepoint_days", "frequencies")
    block_moments = arrow_udf(_block_moments, "array<double>")(
        "_layout", "days", "values"
    )
    fit = arrow_udf(_fit_batch, from_arrow_type(_FIT_TYPE))(
        "_layout",
        "days",
        "values",
        "_moments",
        array("changepoint_prior_scale", lit(options.seasonality_prior_scale)).cast(
            "array<double>"
        ),
    )
    return (
        histories.with_columns(**seasonality_flags)
        .with_columns(frequencies=concat(*harmonics))
        .with_columns(_layout=layout)
        .with_block_sums("_moments", block_moments, needs="_layout")
        .with_columns(changepoint_prior_scale=scale)
        .with_columns(additive=fit)
    )


def fit_additive(
    series: SeriesSet, options: AdditiveOptions = AdditiveOptions()
) -> DataFrame:
    """Fit the additive model and return one row per series that has enough observations."""
    return with_additive_fit(Histories.of(series), options).models()


def with_additive_prediction(df: DataFrame, output_col: str) -> DataFrame:
    """Add each row's additive model prediction at ``ds``. The trend is extrapolated with its final slope."""
    predicted_df = _with_model_terms(
        df, {output_col: f"{_TREND_SQL} + {_fourier_sum_sql('0', 'size(frequencies)')}"}
    )
    return predicted_df.withColumn(output_col, finite_or_null(col(output_col)))


def decompose(series: SeriesSet, models_df: DataFrame) -> DataFrame:
    """Decompose the observations of each fitted series into ``trend``, seasonal components and ``remainder``.

    Each seasonality has its own column, which is 0 where it is disabled. ``adjusted`` is the seasonally adjusted value.
    """
    keys = series.keys
    observations = series.observations()
    joined_df = null_safe_join(observations.short, models_df, keys)
    if observations.long is not None:
        joined_df = joined_df.unionByName(
            salted_join(observations.long, models_df, keys, spread_by="ds")
        )
    components, offset = {"trend": _TREND_SQL}, "0"
    for name, (_, order, _, _) in SEASONALITIES.items():
        n_harmonics = f"if({name}, {order}, 0)"
        components[name], offset = (
            _fourier_sum_sql(offset, n_harmonics),
            f"{offset} + {n_harmonics}",
        )
    adjusted = expr(" - ".join(["y", *SEASONALITIES]))
    return _with_model_terms(joined_df, components).select(
        *keys,
        "ds",
        "y",
        *components,
        adjusted.alias("adjusted"),
        (adjusted - col("trend")).alias("remainder"),
    )


def with_prediction_interval(
    df: DataFrame, interval_width: float = INTERVAL_WIDTH
) -> DataFrame:
    """Add the forecast ``yhat`` at ``ds`` and its prediction interval, ``yhat_lower`` to ``yhat_upper``.

    Future slope changes are assumed to have the historical rate and mean magnitude. Their variance has a
    closed form, so the bounds are deterministic and need no simulation.
    """
    if not 0 < interval_width < 1:
        raise ValueError(
            f"The interval width must lie between 0 and 1, not {interval_width}"
        )
    days_ahead = greatest(interval_to_days(col("ds") - col("last_ds")), lit(0.0))
    scaled_horizon = days_ahead / interval_to_days(col("last_ds") - col("first_ds"))
    total_change = expr(
        "aggregate(additive.deltas, 0d, (total, delta) -> total + abs(delta))"
    )
    trend_variance = (
        2
        * F.pow(total_change, 2)
        / size("changepoint_days")
        * F.pow(scaled_horizon, 3)
        / 3
    )
    stddev = col("y_scale") * sqrt(F.pow("additive.noise_scale", 2) + trend_variance)
    yhat, margin = col("yhat"), col("_margin")
    return (
        with_additive_prediction(df, "yhat")
        .withColumn("_margin", NormalDist().inv_cdf((1 + interval_width) / 2) * stddev)
        .withColumns({"yhat_lower": yhat - margin, "yhat_upper": yhat + margin})
        .drop("_margin")
    )


def predict_additive(
    models_df: DataFrame,
    periods: int,
    freq: str | timedelta | None = None,
    interval_width: float = INTERVAL_WIDTH,
) -> DataFrame:
    """Forecast ``periods`` steps ahead, returning one row per model and step with ``ds``, ``yhat`` and its bounds."""
    return with_prediction_interval(
        with_future_steps(models_df, periods, freq), interval_width
    )


def predict_multi_frequency(
    models_df: DataFrame,
    horizons: Mapping[str, int],
    interval_width: float = INTERVAL_WIDTH,
) -> DataFrame:
    """Forecast as ``predict_additive`` does for each frequency and step count in ``horizons``, labelled by ``freq``."""
    future_dfs = [
        with_future_steps(models_df, steps, freq).withColumn("freq", lit(freq))
        for freq, steps in horizons.items()
    ]
    return with_prediction_interval(
        reduce(DataFrame.unionByName, future_dfs), interval_width
    )


def _with_model_terms(df: DataFrame, terms: Mapping[str, str]) -> DataFrame:
    """Add a column for each SQL model term, evaluated at ``ds`` and rescaled to the units of the series."""
    time_columns = {
        "_day": _day("ds"),
        "_first_day": _day("first_ds"),
        "_span": _day("last_ds") - _day("first_ds"),
    }
    term_columns = {name: expr(f"y_scale * ({term})") for name, term in terms.items()}
    return df.withColumns(time_columns).withColumns(term_columns).drop(*time_columns)


def _fourier_sum_sql(offset: str, count: str) -> str:
    """Build SQL that sums the Fourier terms of ``count`` frequencies, starting at the zero-based ``offset``."""
    return f"""aggregate(
        transform(slice(frequencies, {offset} + 1, {count}), (frequency, k) ->
            additive.fourier_weights[2 * ({offset} + k)] * sin(2 * pi() * frequency * _day)
            + additive.fourier_weights[2 * ({offset} + k) + 1] * cos(2 * pi() * frequency * _day)),
        0d,
        (total, term) -> total + term)"""


def _day(column: str) -> Column:
    return interval_to_days(interval_since_epoch(col(column)))


def _moments(layout: dict, days: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute the moment matrix, with time scaled to [0, 1] and values to a magnitude of at most 1."""
    start = layout["first_day"]
    span = layout["last_day"] - layout["first_day"]
    changepoints = (np.array(layout["changepoint_days"]) - start) / span
    scaled_values = values / layout["y_scale"]
    return additive_kernel.compute_moments(
        days, (days - start) / span, scaled_values, changepoints, layout["frequencies"]
    )


def _block_moments(layouts: pa.Array, days: pa.Array, values: pa.Array) -> pa.Array:
    blocks = zip(layouts.to_pylist(), to_numpy_views(days), to_numpy_views(values))
    return pa.array(
        [_moments(*block).ravel() for block in blocks], pa.list_(pa.float64())
    )


def _fit_batch(
    layouts: pa.Array,
    days: pa.Array,
    values: pa.Array,
    moments: pa.Array,
    priors: pa.Array,
) -> pa.Array:
    return fit_in_slices(_fit_slice, layouts, days, values, moments, priors)


def _fit_slice(
    layouts: pa.Array,
    days: pa.Array,
    values: pa.Array,
    moments: pa.Array,
    priors: pa.Array,
) -> pa.Array:
    series = zip(
        layouts.to_pylist(),
        to_numpy_views(days),
        to_numpy_views(values),
        to_numpy_views(moments),
        priors.to_pylist(),
    )
    with np.errstate(all="ignore"):
        return pa.array([_fit_series(*arguments) for arguments in series], _FIT_TYPE)


def _fit_series(
    layout: dict,
    days: np.ndarray,
    values: np.ndarray,
    summed_moments: np.ndarray | None,
    priors: list[float],
) -> dict | None:
    moments = (
        _moments(layout, days, values)
        if summed_moments is None
        else summed_moments.reshape(math.isqrt(len(summed_moments)), -1)
    )
    n_changepoints = len(layout["changepoint_days"])
    try:
        weights, noise_scale, scaled_rmse = additive_kernel.fit_posterior_mode(
            moments, n_changepoints, *priors
        )
    except (ArithmeticError, ValueError):
        return None
    return {
        "slope": weights[0],
        "intercept": weights[1],
        "deltas": weights[2 : 2 + n_changepoints],
        "fourier_weights": weights[2 + n_changepoints :],
        "noise_scale": noise_scale,
        "rmse": scaled_rmse * layout["y_scale"],
    }

"""Fit an ARIMA model without a constant to each series, using a fixed order or the best of 16 by AIC.

With z being y differenced d times, z(t) = ar1 z(t-1) + ... + e(t) + ma1 e(t-1) + ... Coefficients minimise
the conditional sum of squares (Box and Jenkins 1970). The MA part is kept invertible; stationarity is not
enforced.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from ledgerloom.forecasting.arima_blocks import fit_in_blocks
from ledgerloom.forecasting.arima_fits import (
    AR_ORDERS,
    CANDIDATES_TYPE,
    MA_ORDERS,
    continue_models,
    fit_whole,
)
from ledgerloom.forecasting.histories import Histories
from ledgerloom.forecasting.series import SeriesSet
from ledgerloom.forecasting.time_axis import (
    with_frequency,
    validate_periods,
    future_time,
)
from ledgerloom.functions.numeric import finite_or_null

# The order reported when every fit fails.
FALLBACK_ORDER = (1, 1, 1)

MIN_VARIANCE = 1e-12

# Longer horizons are split into chunks so that no single row holds the entire forecast.
FORECAST_CHUNK_STEPS = 1000

Order = tuple[int, int, int]


def with_arima_fit(
    histories: Histories, order: Order | Column | None = None
) -> Histories:
    """Add the fitted ``candidates`` with their ``aic``, and the selected model as ``arima``.

    ``order`` may be a column of p, d and q; None or null enables automatic order selection. A failed fit has null
    coefficients. AIC ties are broken by the lowest order.
    """
    histories = histories.with_columns(_order=_order_column(order))
    fitted = histories.with_columns(
        _fits=arrow_udf(fit_whole, from_arrow_type(CANDIDATES_TYPE))("_order", "values")
    )
    if histories.long is not None:
        has_all_values = col("n_obs") == size("values")
        block_fits = fit_in_blocks(
            replace(histories, long=histories.long.where(~has_all_values))
        )
        fitted = replace(
            fitted, long=fitted.long.where(has_all_values).unionByName(block_fits)
        )

    candidates_sql = f"""transform(_fits, c -> struct(
        if(c.sigma2 is null, null,
           c.n_residuals * (ln(2 * pi() * greatest(c.sigma2, {MIN_VARIANCE})) + 1) + 2 * (c.p + c.q + 1)) as aic,
        {", ".join(f"c.{field.name} as {field.name}" for field in CANDIDATES_TYPE.value_type)}))"""
    best_model_sql = f"""coalesce(
        array_min(filter(candidates, c -> c.aic is not null)),
        get(filter(candidates, c -> array(c.p, c.d, c.q) = array{FALLBACK_ORDER}), 0),
        candidates[0])"""
    return fitted.with_columns(candidates=expr(candidates_sql)).with_columns(
        arima=expr(best_model_sql)
    )


def fit_arima(series: SeriesSet, order: Order | None = None) -> DataFrame:
    """Return a model table with one row per series that has enough observations."""
    return with_arima_fit(Histories.of(series), order).models()


def fit_arima_orders(series: SeriesSet, orders: Collection[Order]) -> DataFrame:
    """Return a model table with one row per distinct order for each series that has enough observations.

    Any order that leaves at least one residual is fitted with the same optimiser. The series are packed only once.
    """
    if not orders:
        raise ValueError("At least one ARIMA order is needed")
    order_col = explode(array(*map(_order_column, dict.fromkeys(map(tuple, orders)))))
    return (
        with_arima_fit(
            Histories.of(series).with_columns(_given=order_col), col("_given")
        )
        .models()
        .drop("candidates")
    )


def summarise_arima(
    models: DataFrame, keys: Collection[str], periods: int
) -> DataFrame:
    """Return each model's order, coefficients, variance and ``forecasts`` array. Non-finite forecasts are null."""
    forecast_path = arrow_udf(continue_models, "array<double>")(
        "arima", lit(0), validate_periods(periods)
    )
    model_fields = [
        f"arima.{name}" for name in ("p", "d", "q", "n_residuals", "ar", "ma", "sigma2")
    ]
    forecasts = transform("_path", finite_or_null).alias("forecasts")
    return models.withColumn("_path", forecast_path).select(
        *keys, *model_fields, forecasts
    )


def predict_arima(
    models: DataFrame,
    periods: int | Column,
    freq: str | timedelta | Column | None = None,
    name: str = "arima_forecast",
) -> DataFrame:
    """Expand each model into ``periods`` future rows with ``ds`` and the forecast, which is null if not finite."""
    horizon = validate_periods(periods)
    offset = col("_skipped")
    chunk_offsets = sequence(lit(0), horizon - 1, lit(FORECAST_CHUNK_STEPS))
    chunks = with_frequency(models, freq).withColumn(
        "_skipped", explode_outer(chunk_offsets)
    )
    chunk_length = least(horizon - offset, lit(FORECAST_CHUNK_STEPS))
    forecast_path = arrow_udf(continue_models, "array<double>")(
        "arima", offset, chunk_length
    )
    step = offset + col("step") + 1
    return (
        chunks.select("*", posexplode_outer(forecast_path).alias("step", name))
        .withColumns(
            {"step": step, "ds": future_time(step), name: finite_or_null(col(name))}
        )
        .drop("_skipped")
    )


def coefficient_columns(model: str) -> list[Column]:
    """Return a fit's ``ar1``, ``ar2``, ``ma1`` and ``ma2`` columns: 0 for lags beyond its order, null if it failed."""
    return [
        expr(
            f"if({model}.{part} is null, null, coalesce(get({model}.{part}, {lag - 1}), 0d)) as {part}{lag}"
        )
        for part, orders in (("ar", AR_ORDERS), ("ma", MA_ORDERS))
        for lag in range(1, max(orders) + 1)
    ]


def _order_column(order: Order | Column | None) -> Column:
    if order is not None and not isinstance(order, Column):
        if len(order) != 3 or min(order) < 0:
            raise ValueError(f"An ARIMA order is three numbers from 0, not {order}")
        order = struct(*map(lit, order))
    return lit(order).cast("struct<p: int, d: int, q: int>")

"""Weighted ensemble of the additive and ARIMA forecasts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerloom.forecasting.additive import (
    AdditiveOptions,
    with_additive_fit,
    with_additive_prediction,
)
from ledgerloom.forecasting.arima import Order, predict_arima, with_arima_fit
from ledgerloom.forecasting.histories import Histories
from ledgerloom.forecasting.series import SeriesSet
from ledgerloom.functions.numeric import finite_or_null
from ledgerloom.session import materialize

ADDITIVE_WEIGHT, ARIMA_WEIGHT = 0.6, 0.4
WEIGHT_TOLERANCE = 1e-9
HORIZON = 30

BLEND_COLUMNS = ("additive_yhat", "arima_yhat", "ensemble_yhat")


def blend(additive_weight: float | Column, arima_weight: float | Column) -> Column:
    """Return the weighted sum of both forecasts, or null if either is null or the sum is not finite."""
    return finite_or_null(
        col("additive_yhat") * additive_weight + col("arima_yhat") * arima_weight
    )


@dataclass(frozen=True)
class Ensemble:
    """Ensemble configuration. Weights must sum to 1 and may be negative. Any option may be a column."""

    additive_weight: float | Column = ADDITIVE_WEIGHT
    arima_weight: float | Column = ARIMA_WEIGHT
    additive: AdditiveOptions = AdditiveOptions()
    arima_order: Order | Column | None = None

    def __post_init__(self) -> None:
        total = self.additive_weight + self.arima_weight
        if not isinstance(total, Column) and not abs(total - 1) <= WEIGHT_TOLERANCE:
            raise ValueError(
                f"The blend weights {self.additive_weight} and {self.arima_weight} must sum to 1.0"
            )

    def fit(self, series: SeriesSet | Histories) -> DataFrame:
        """Fit both component models in a single pass over each series and return the model table."""
        histories = series if isinstance(series, Histories) else Histories.of(series)
        return (
            with_arima_fit(
                with_additive_fit(histories, self.additive), self.arima_order
            )
            .models()
            .drop("candidates")
        )

    def predict(
        self,
        models: DataFrame,
        periods: int | Column = HORIZON,
        freq: str | timedelta | Column | None = None,
    ) -> DataFrame:
        """Forecast ``periods`` steps per model, adding the ``BLEND_COLUMNS`` and the ``ds`` they share."""
        predictions = with_additive_prediction(
            predict_arima(models, periods, freq, "arima_yhat"), "additive_yhat"
        )
        return predictions.withColumn(
            "ensemble_yhat", blend(self.additive_weight, self.arima_weight)
        )

    def forecast(
        self,
        series: SeriesSet,
        periods: int = HORIZON,
        freq: str | timedelta | None = None,
        reports: str | None = None,
    ) -> DataFrame:
        """Fit and predict in one call. Series too short to fit are listed in the ``reports`` folder."""
        models = materialize(self.fit(series))
        series.report_skipped(models, "the blend", reports)
        return self.predict(models, periods, freq).select(
            *series.keys, "step", "ds", "n_obs", *BLEND_COLUMNS
        )

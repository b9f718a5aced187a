"""Expanding-window backtesting. All folds of all series are fitted in parallel."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from ledgerloom.forecasting import accuracy
from ledgerloom.forecasting.accuracy import MAPE_THRESHOLD, AccuracyGateError
from ledgerloom.forecasting.ensemble import HORIZON, Ensemble
from ledgerloom.forecasting.first_order import forecast_growing_folds
from ledgerloom.forecasting.series import SeriesSet
from ledgerloom.functions.numeric import integer_divide
from ledgerloom.operators.joins import null_safe_join
from ledgerloom.session import materialize
from ledgerloom.sources.tables import overwrite_parquet


@dataclass(frozen=True)
class Forecaster:
    """A model to backtest. ``forecast`` maps series and a horizon to rows of keys, ``step`` and forecasts.

    ``scores`` maps each error column to the forecast column it evaluates. The accuracy gate checks ``mape``.
    By default, each fold is passed as a separate series. With ``shares_points``, each point is passed once, with the
    ``first_fold`` and ``last_fold`` that train on it, and the output must also include a ``fold`` column.
    """

    forecast: Callable[[SeriesSet, int], DataFrame]
    scores: Mapping[str, str]
    shares_points: bool = False

    @classmethod
    def blend(cls, ensemble: Ensemble = Ensemble()) -> Forecaster:
        """Create a forecaster that scores the ensemble and both of its component models."""
        scores = {
            "mape": "ensemble_yhat",
            "additive_mape": "additive_yhat",
            "arima_mape": "arima_yhat",
        }
        return cls(
            lambda series, horizon: ensemble.predict(ensemble.fit(series), horizon),
            scores,
        )

    @classmethod
    def first_order(cls) -> Forecaster:
        """Create an ARIMA(1,1,0) forecaster that shares cumulative sums across folds."""
        return cls(
            forecast_growing_folds, {"mape": "arima_forecast"}, shares_points=True
        )


@dataclass(frozen=True)
class Backtest:
    """A backtest with up to ``n_splits`` expanding training windows per series, each followed by ``horizon`` test points.

    Points with missing values count towards fold sizes. Series too short for a single fold are logged and written to
    the ``reports`` folder, or raise an error if ``refuse_short`` is set.
    """

    n_splits: int = 5
    horizon: int = HORIZON
    refuse_short: bool = False
    reports: str | None = None

    def __post_init__(self) -> None:
        if self.n_splits < 1 or self.horizon < 1:
            raise ValueError(
                "A backtest needs at least one split and a horizon of at least one step"
            )

    def folds(self, series: SeriesSet) -> DataFrame:
        """Return one row per series and fold, with its train and test sizes and boundary timestamps."""
        step, ds = col("step"), col("ds")
        bounds = (
            lit(self.horizon).alias("test_size"),
            F.min(ds).alias("train_end"),
            F.min(when(step > 0, ds)).alias("test_start"),
            F.max(ds).alias("test_end"),
        )
        endpoints = self._assign(series, from_step=0).where(
            step.isin(0, 1, self.horizon)
        )
        return self._reported(
            series,
            endpoints.gather(
                lambda df: df.groupBy(*endpoints.keys, "train_size").agg(*bounds)
            ),
        )

    def forecasts(
        self,
        series: SeriesSet,
        forecast: Callable[[SeriesSet, int], DataFrame],
        shares_points: bool = False,
    ) -> DataFrame:
        """Join each test value ``y`` to the forecast for its ``step``, fitted on its fold's training points."""
        if shares_points:
            train_series = self._with_fold_range(series, None, 0)
        else:
            train_series = self._assign(series, to_step=0).map(
                lambda df: df.select(*series.keys, "fold", "ds", "y")
            )
        test_df = self._assign(series, from_step=1).rows.select(
            *series.keys, "fold", "train_size", "step", "y"
        )
        return null_safe_join(
            test_df,
            forecast(train_series, self.horizon),
            [*series.keys, "fold", "step"],
            "left",
        )

    def run(
        self,
        series: SeriesSet,
        forecaster: Forecaster = Forecaster.blend(),
        threshold: float = MAPE_THRESHOLD,
    ) -> DataFrame:
        """Return a per-fold summary with sizes, errors, ``status`` and the series' ``mean_mape``."""
        return self._reported(series, self._scores(series, forecaster, threshold))

    def gate(
        self,
        series: SeriesSet,
        folder: str,
        forecaster: Forecaster = Forecaster.blend(),
        threshold: float = MAPE_THRESHOLD,
        strict: bool = False,
    ) -> DataFrame:
        """Backtest and return a ``verdict`` per series, writing verdicts, folds and skipped series to ``folder``.

        A series fails if any fold's MAPE exceeds ``threshold``, which raises if ``strict`` is set. An upward error
        trend only logs a warning. Always raises if there are no folds at all, since accuracy cannot be validated.
        """
        # Compute folds and sizes in one query so that both reuse the same shuffle of the readings.
        sizes = series.sizes("n_points")
        combined = materialize(
            self._scores(series, forecaster, threshold).unionByName(
                sizes, allowMissingColumns=True
            )
        )
        scores = overwrite_parquet(
            combined.where("fold is not null").drop("n_points"), f"{folder}/folds"
        )
        series.report_skipped(
            scores, f"a backtest with horizon {self.horizon}", folder, self.refuse_short
        )
        if scores.isEmpty():
            raise AccuracyGateError(
                "There are no fold results to gate: every series is too short"
            )
        errors = accuracy.fold_mapes(scores, series.keys, "fold")
        summary = null_safe_join(
            combined.where("fold is null").select(*sizes.columns),
            errors,
            series.keys,
            "left",
        )
        metrics = accuracy.with_gate_metrics(
            summary.withColumn("fold_mapes", coalesce("fold_mapes", array())), threshold
        )
        verdict = "case when n_folds = 0 then 'TOO_SHORT' when size(failing_folds) > 0 then 'FAIL' else 'PASS' end"
        return accuracy.enforce_gate(
            metrics.withColumn("verdict", expr(verdict)), series.keys, strict, folder
        )

    def _scores(
        self, series: SeriesSet, forecaster: Forecaster, threshold: float
    ) -> DataFrame:
        errors = [
            accuracy.mape(col("y"), col(column)).alias(name)
            for name, column in forecaster.scores.items()
        ]
        series_window = Window.partitionBy(*series.keys)
        all_defined = bool_and(col("mape").isNotNull()).over(series_window)
        return (
            self.forecasts(series, forecaster.forecast, forecaster.shares_points)
            .groupBy(*series.keys, "fold", "train_size")
            .agg(lit(self.horizon).alias("test_size"), *errors)
            .withColumn("status", accuracy.fold_status(threshold))
            .withColumn("mean_mape", when(all_defined, avg("mape").over(series_window)))
        )

    def _assign(
        self,
        series: SeriesSet,
        from_step: int | None = None,
        to_step: int | None = None,
    ) -> SeriesSet:
        """Explode each point into the folds where its ``step`` (offset from the end of training) is in range."""
        initial_size, stride = self._spacing()

        def explode_folds(points: DataFrame) -> DataFrame:
            return (
                points.withColumn("fold", explode(sequence("first_fold", "last_fold")))
                .withColumn("train_size", initial_size + (col("fold") - 1) * stride)
                .withColumn("step", col("position") - col("train_size"))
            )

        with_fold_range = self._with_fold_range(
            series, from_step, self.horizon if to_step is None else to_step
        )
        return with_fold_range.map(explode_folds, more_keys=["fold"])

    def _with_fold_range(
        self, series: SeriesSet, from_step: int | None, to_step: int
    ) -> SeriesSet:
        """Add the ``first_fold`` and ``last_fold`` where each point's step is in range, dropping points with none."""
        (initial_size, stride), position = self._spacing(), col("position")

        def count_folds_up_to(train_end: Column) -> Column:
            fold_count = integer_divide(
                greatest(train_end - initial_size + stride, lit(0)), stride
            )
            return least(fold_count, lit(self.n_splits)).cast("int")

        max_train_end = col("length") - self.horizon
        bounds = {
            "first_fold": count_folds_up_to(position - to_step - 1) + 1,
            "last_fold": count_folds_up_to(
                max_train_end
                if from_step is None
                else least(max_train_end, position - from_step)
            ),
        }
        return series.numbered().map(
            lambda points: points.withColumns(bounds).where("first_fold <= last_fold")
        )

    def _spacing(self) -> tuple[Column, Column]:
        """Return the initial training window size and the stride between folds."""
        n = col("length")
        initial_size = greatest(
            integer_divide(n, self.n_splits + 1), lit(2 * self.horizon)
        )
        return initial_size, greatest(
            integer_divide(n - initial_size - self.horizon, max(self.n_splits - 1, 1)),
            lit(1),
        )

    def _reported(self, series: SeriesSet, results: DataFrame) -> DataFrame:
        results = materialize(results)
        series.report_skipped(
            results,
            f"a backtest with horizon {self.horizon}",
            self.reports,
            self.refuse_short,
        )
        return results

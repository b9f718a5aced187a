"""Forecast release pipeline. Forecasts are published only for series that pass the accuracy gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)

from ledgerloom.forecasting.accuracy import MAPE_THRESHOLD, failing_mapes
from ledgerloom.forecasting.backtest import Backtest, Forecaster
from ledgerloom.forecasting.ensemble import BLEND_COLUMNS, Ensemble
from ledgerloom.forecasting.histories import MIN_OBSERVATIONS
from ledgerloom.forecasting.series import SeriesSet
from ledgerloom.operators.joins import null_safe_join
from ledgerloom.session import materialize, create_scratch_folder
from ledgerloom.sources.warehouse import Warehouse

# Tables published by each release.
SERIES_TABLE = "release_series"
FORECASTS_TABLE = "release_forecasts"
FOLDS_TABLE = "release_folds"
WITHHELD_TABLE = "release_withheld"


def release_forecasts(
    series: SeriesSet,
    warehouse: Warehouse,
    threshold: float = MAPE_THRESHOLD,
    ensemble: Ensemble = Ensemble(),
    backtest: Backtest = Backtest(),
) -> DataFrame:
    """Backtest every series, replace the previous release and return one row per series from the published tables.

    A series is ``too_short`` if it has no fold or no model, ``failed`` if any fold's MAPE exceeds ``threshold``, and
    ``released`` otherwise. If no series has a fold, or on any other error, the job raises and keeps the previous release.
    """
    keys = series.keys
    backtest_dir = create_scratch_folder(warehouse.spark, "release")
    verdicts = backtest.gate(
        series, backtest_dir, Forecaster.blend(ensemble), threshold
    )
    status = (
        when((col("n_folds") == 0) | (col("n_obs") < MIN_OBSERVATIONS), "too_short")
        .when(col("verdict") == "FAIL", "failed")
        .otherwise("released")
    )
    status_df = materialize(
        null_safe_join(verdicts, series.observations().sizes("n_obs"), keys).withColumn(
            "status", status
        )
    )

    def build_forecasts() -> DataFrame:
        models = null_safe_join(
            ensemble.fit(series),
            status_df.where("status = 'released'").select(*keys),
            keys,
            "left_semi",
        )
        return ensemble.predict(models, backtest.horizon).select(
            *keys, "step", "ds", *BLEND_COLUMNS
        )

    reason_columns = (
        col("status").alias("reason"),
        "failing_folds",
        failing_mapes(),
        "mape_slope",
    )
    tables = warehouse.publish_tables(
        {
            FOLDS_TABLE: lambda: warehouse.spark.read.parquet(f"{backtest_dir}/folds"),
            WITHHELD_TABLE: lambda: status_df.where("status != 'released'").select(
                *keys, *reason_columns
            ),
            FORECASTS_TABLE: build_forecasts,
            SERIES_TABLE: lambda: status_df.select(
                *keys, "n_obs", "n_folds", "status", col("max_mape").alias("worst_mape")
            ),
        }
    )
    yhat_array = sort_array(collect_list(struct("step", "ensemble_yhat")))[
        "ensemble_yhat"
    ].alias("forecasts")
    summary = (
        tables[FORECASTS_TABLE]
        .groupBy(*keys)
        .agg(F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"), yhat_array)
    )
    return null_safe_join(tables[SERIES_TABLE], summary, keys, "left").withColumn(
        "forecasts", coalesce("forecasts", array())
    )

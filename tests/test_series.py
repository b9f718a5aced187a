import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.forecasting.backtest import Backtest, Forecaster
from ledgerloom.forecasting.estimates import compare_with_model, get_latest_estimates
from ledgerloom.forecasting.first_order import (
    FORECAST_COLUMNS,
    fit_first_order,
    predict_first_order,
)
from ledgerloom.forecasting.series import SeriesSet
from ledgerloom.forecasting.time_axis import infer_time_axes, with_future_steps
from ledgerloom.sources.schemas import READINGS_SCHEMA
from ledgerloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    frame,
    readings,
    records,
    make_series_set,
    run_sql_definition,
)


def test_rejects_missing_columns_and_invalid_time_column(spark):
    df = frame(spark, readings([1]), READINGS_SCHEMA)
    with pytest.raises(ValueError, match="missing columns: ds, y"):
        SeriesSet.from_readings(df.drop("ds", "y"))
    with pytest.raises(ValueError, match="dates or times"):
        SeriesSet.from_readings(df.withColumn("ds", lit(1)))
    with pytest.raises(ValueError, match="dates or times"):
        SeriesSet.from_readings(df.withColumn("ds", lit("soon")))


@pytest.mark.parametrize("time_type", ["date", "string"])
def test_input_without_keys_is_single_series(spark, time_type):
    rows = [
        {"day": date(2023, 1, 3 - n), "sales": sales}
        for n, sales in enumerate([5, None, 7])
    ]
    df = frame(spark, rows, "day date, sales int").withColumn(
        "day", col("day").cast(time_type)
    )
    series = SeriesSet.from_readings(df, keys=(), time="day", value="sales")
    observations = records(series.observations().numbered().rows, "position")
    assert [(row["ds"], row["y"]) for row in observations] == [
        (datetime(2023, 1, 1), 7.0),
        (datetime(2023, 1, 3), 5.0),
    ]


@pytest.mark.parametrize(
    ("freq", "alias"),
    [
        ("hour", "h"),
        ("week", "7D"),
        ("month_start", "MS"),
        ("month_end", "ME"),
        ("business_day", "B"),
    ],
)
def test_explicit_frequency_overrides_inferred_frequency(spark, freq, alias):
    sunday = datetime(2022, 1, 2)
    axes_df = infer_time_axes(make_series_set(spark, [1, 2]))
    expected = [
        timestamp
        for timestamp in pd.date_range(sunday, periods=9, freq=alias)
        if timestamp > sunday
    ][:8]
    assert [
        row["ds"] for row in records(with_future_steps(axes_df, 8, freq), "step")
    ] == expected


def test_first_order_forecast_is_numerically_stable_near_unit_root(spark):
    linear_trend = 0.1 * np.arange(50)
    models_df = fit_first_order(make_series_set(spark, linear_trend, [0, 1e-9, 1e9]))
    forecasts = [
        row["arima_forecast"]
        for row in records(predict_first_order(models_df, 30), "series_id", "step")
    ]
    assert forecasts[:30] == pytest.approx(0.1 * np.arange(50, 80), rel=1e-12)
    assert math.isfinite(forecasts[30]) and forecasts[-1] is None


def test_splitting_series_into_blocks_preserves_results(
    spark, many_ranges, awkward_dir
):
    series = SeriesSet.from_readings(
        read_table(spark, awkward_dir, "demand_series"), block_rows=32
    )
    assert series.long is not None
    estimates_df = get_latest_estimates(
        read_table(spark, awkward_dir, "planner_estimates")
    )
    forecasts_df = predict_first_order(fit_first_order(series), 30)
    results = {
        "arima_fixed_order_forecast": forecasts_df.select(
            "series_id", *FORECAST_COLUMNS
        ),
        "expanding_folds": Backtest().folds(series),
        "arima_backtest_summary": Backtest().run(series, Forecaster.first_order()),
        "planner_versus_model": compare_with_model(estimates_df, series),
    }
    for name, result_df in results.items():
        assert_same_rows(result_df, run_sql_definition(awkward_dir, name))

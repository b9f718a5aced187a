from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct

from ledgerloom.forecasting import accuracy, queries, release
from ledgerloom.forecasting.accuracy import AccuracyGateError
from ledgerloom.forecasting.backtest import Backtest, Forecaster
from ledgerloom.forecasting.ensemble import Ensemble
from ledgerloom.forecasting.estimates import gate_planners
from ledgerloom.forecasting.first_order import fit_first_order, predict_first_order
from ledgerloom.forecasting.requests import serve_requests
from ledgerloom.forecasting.series import ShortSeriesError
from ledgerloom.sources.schemas import FORECAST_REQUESTS_SCHEMA
from ledgerloom.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    collect_by_key,
    frame,
    records,
    make_series_set,
    run_sql_definition,
    weekly_pattern,
)


@pytest.mark.parametrize(
    ("length", "n_splits", "horizon", "train_sizes"),
    [
        (200, 3, 14, [50, 118, 186]),
        (365, 5, 14, [60, 132, 204, 276, 348]),
        (200, 1, 14, [100]),
        (92, 5, 30, [60, 61, 62]),
    ],
)
def test_training_windows_expand(spark, length, n_splits, horizon, train_sizes):
    folds = Backtest(n_splits, horizon).folds(make_series_set(spark, range(length)))
    assert [row["train_size"] for row in records(folds, "fold")] == train_sizes


def test_short_series_raise_with_refuse_short_or_when_gate_has_no_folds(
    spark, tmp_path
):
    with pytest.raises(ShortSeriesError, match="1 series.*'series_id': 1"):
        Backtest(refuse_short=True).folds(make_series_set(spark, range(90), range(89)))
    with pytest.raises(AccuracyGateError, match="no fold results"):
        Backtest().gate(make_series_set(spark, range(10)), str(tmp_path))


def test_mape_is_null_when_undefined(spark):
    cases = {
        "zero actual": ([(100, 110), (0, None), (200, 180)], pytest.approx(0.1)),
        "on the gate": ([(100, 108)] * 14, 0.08),
        "all zero": ([(0, 1)], None),
        "missing actual": ([(1, 1), (None, 1)], None),
        "missing forecast": ([(1, 1), (1, None)], None),
    }
    rows = [
        {"case": name, "y": y, "yhat": yhat}
        for name, (pairs, _) in cases.items()
        for y, yhat in pairs
    ]
    df = frame(spark, rows, "case string, y double, yhat double")
    scores = df.groupBy("case").agg(accuracy.mape(col("y"), col("yhat")))
    assert dict(scores.collect()) == {
        name: expected for name, (_, expected) in cases.items()
    }


def test_gate_metrics_are_derived_from_fold_mapes(spark):
    cases = {
        (0.05, 0.08, 0.11): ([3], 0, pytest.approx(0.03), True),
        (0.1, 0.3, 0.1): ([1, 2, 3], 0, 0.0, False),
        (0.01,): ([], 0, 0.0, False),
        (None,): ([], 1, None, False),
        (0.2, None, 0.3): ([1, 3], 1, None, False),
        (): ([], 0, None, False),
    }
    metrics = accuracy.with_gate_metrics(
        frame(
            spark, [{"fold_mapes": case} for case in cases], "fold_mapes array<double>"
        )
    )
    actual = metrics.select(
        "failing_folds", "undefined_folds", "mape_slope", "degrading"
    ).collect()
    assert [tuple(row) for row in actual] == list(cases.values())


def test_gate_passes_clean_series_and_fails_noisy_series(spark, tmp_path):
    noise = np.random.default_rng(0).uniform(1, 1000, 200)
    series = make_series_set(spark, weekly_pattern(200, noise=1.5), noise, range(5))
    with pytest.raises(
        AccuracyGateError, match=r"'series_id': 1, 'failing_folds': \[1, 2, 3\]"
    ) as exc_info:
        Backtest(3, 14).gate(series, str(tmp_path), strict=True)
    verdicts = records(spark.read.parquet(str(tmp_path / "verdicts")), "series_id")
    assert [(row["verdict"], row["n_folds"]) for row in verdicts] == [
        ("PASS", 3),
        ("FAIL", 3),
        ("TOO_SHORT", 0),
    ]
    assert spark.read.parquet(str(tmp_path / "folds")).count() == 6
    for detail in (
        verdicts[1]["fold_mapes"],
        verdicts[1]["mape_slope"],
        tmp_path / "verdicts",
    ):
        assert str(detail) in str(exc_info.value)


def test_reports_include_all_skipped_series_and_rejected_requests(
    spark, tmp_path, caplog
):
    series = make_series_set(spark, *[range(5)] * 50, weekly_pattern(95, noise=1))
    Ensemble().forecast(series, reports=str(tmp_path / "blend"))
    Backtest(reports=str(tmp_path / "folds")).folds(series)
    for job in ("blend", "folds"):
        path = str(tmp_path / job / "skipped_series")
        assert set(collect_by_key(spark.read.parquet(path), "series_id")) == set(
            range(50)
        )
        assert "50 series are too short" in caplog.text and path in caplog.text

    requests = frame(
        spark,
        [{"request_id": n, "series_id": n, "periods": n % 2} for n in range(50)],
        FORECAST_REQUESTS_SCHEMA,
    )
    serve_requests(requests, series, str(tmp_path))
    rejection_reasons = dict(
        spark.read.parquet(str(tmp_path / "refused_requests")).collect()
    )
    assert rejection_reasons == {
        n: "too_short" if n % 2 else "bad_periods" for n in range(50)
    }


def test_release_includes_only_passing_series_and_replaces_previous_release(
    spark, tmp_path
):
    clean = weekly_pattern(120, noise=1)
    noise = np.random.default_rng(0).uniform(1, 1000, 120)
    warehouse = Warehouse(spark, str(tmp_path), "released")
    summary = records(
        release.release_forecasts(
            make_series_set(spark, clean, noise, range(50)), warehouse
        ),
        "series_id",
    )
    assert [(r["status"], r["n_obs"], r["n_folds"]) for r in summary] == [
        ("released", 120, 5),
        ("failed", 120, 5),
        ("too_short", 50, 0),
    ]
    expected = records(Ensemble().forecast(make_series_set(spark, clean)), "step")
    assert [r["forecasts"] for r in summary] == [
        [row["ensemble_yhat"] for row in expected],
        [],
        [],
    ]
    assert [r["last_ds"] for r in summary] == [expected[-1]["ds"], None, None]
    assert (
        max(
            collect_by_key(warehouse.read(release.WITHHELD_TABLE), "series_id")[1][
                "failing_mapes"
            ]
        )
        == summary[1]["worst_mape"]
    )

    release.release_forecasts(make_series_set(spark, noise, clean), warehouse)
    with pytest.raises(AccuracyGateError, match="no fold results"):
        release.release_forecasts(make_series_set(spark, range(50)), warehouse)
    assert {
        row["series_id"] for row in records(spark.table("released.release_forecasts"))
    } == {1}


def test_fold_scores_match_forecasts_fitted_on_training_data_only(spark):
    values = weekly_pattern(200, noise=4)
    folds = records(Backtest(3, 14).run(make_series_set(spark, values)), "fold")
    train_series = make_series_set(
        spark, *[values[: fold["train_size"]] for fold in folds]
    )
    forecast_rows = records(Ensemble().forecast(train_series, 14), "step")
    metric_to_column = {
        "mape": "ensemble_yhat",
        "additive_mape": "additive_yhat",
        "arima_mape": "arima_yhat",
    }
    for fold_index, fold in enumerate(folds):
        actual = values[fold["train_size"] :][:14]
        for metric, column in metric_to_column.items():
            forecast = [
                row[column] for row in forecast_rows if row["series_id"] == fold_index
            ]
            assert fold[metric] == pytest.approx(
                np.mean(np.abs(actual - forecast) / actual), rel=1e-12
            )


def test_strict_planner_gate_reports_failing_folds_and_warns_on_degradation(
    spark, caplog
):
    rows = [
        {
            "series_id": 1,
            "planner": "finance",
            "origin": n,
            "n_paired": 1,
            "mape": n / 20,
        }
        for n in (2, 1)
    ]
    scores = frame(
        spark,
        rows,
        "series_id long, planner string, origin int, n_paired long, mape double",
    )
    with pytest.raises(AccuracyGateError, match=r"'failing_folds': \[2\]"):
        gate_planners(scores, strict=True)
    assert "degrading for 1 records" in caplog.text


def test_gate_and_hyperparameter_searches_match_backtest(spark, data_dir):
    folds = records(queries.ensemble_backtest(spark, data_dir), "series_id", "fold")
    sql_folds = records(
        run_sql_definition(data_dir, "expanding_folds"), "series_id", "fold"
    )
    assert [(f["series_id"], f["train_size"]) for f in folds] == [
        (f["series_id"], f["train_size"]) for f in sql_folds
    ]

    verdicts = collect_by_key(queries.backtest_gate(spark, data_dir), "series_id")
    weights = collect_by_key(queries.blend_weight_search(spark, data_dir), "series_id")
    priors = collect_by_key(
        queries.changepoint_prior_search(spark, data_dir),
        "series_id",
        "changepoint_prior_scale",
    )
    point_counts = (
        spark.read.parquet(f"{data_dir}/demand_series.parquet")
        .groupBy("series_id")
        .agg(count_distinct("ds"))
    )
    assert {key: row["n_points"] for key, row in verdicts.items()} == dict(
        point_counts.collect()
    )
    assert len(priors) == 3 * len(weights)

    for series_id, verdict in verdicts.items():
        series_folds = [fold for fold in folds if fold["series_id"] == series_id]
        assert verdict["fold_mapes"] == pytest.approx(
            [fold["mape"] for fold in series_folds]
        )
        scored_folds = [fold for fold in series_folds if fold["mape"] is not None]
        assert (series_id in weights) == bool(scored_folds)
        if scored_folds:
            mean_mapes = [
                np.mean([fold[name] for fold in scored_folds])
                for name in ("mape", "additive_mape", "arima_mape")
            ]
            tuned = weights[series_id]
            assert [
                tuned["default_mape"],
                tuned["additive_mape"],
                tuned["arima_mape"],
            ] == pytest.approx(mean_mapes)
            assert tuned["tuned_mape"] <= min(mean_mapes) + 1e-9 and tuned[
                "n_folds"
            ] == len(scored_folds)
            assert priors[series_id, 0.05]["mean_mape"] == pytest.approx(mean_mapes[1])
            ranked = sorted(
                (priors[series_id, scale] for scale in (0.01, 0.05, 0.5)),
                key=lambda row: row["mean_mape"],
            )
            assert [row["chosen"] for row in ranked] == [True, False, False]


@pytest.mark.parametrize("block_rows", [1000, 40])
def test_shared_sums_match_per_fold_refit_and_process_each_point_once(
    spark, block_rows
):
    with_gap = [
        None if 50 <= n < 125 else value
        for n, value in enumerate(weekly_pattern(200, noise=3))
    ]
    leading_nulls = [None] * 19 + list(weekly_pattern(13, noise=1))
    series = make_series_set(
        spark, with_gap, leading_nulls, range(29), block_rows=block_rows
    )
    backtest = Backtest(horizon=10)
    forecaster = Forecaster.first_order()
    input_counts = []

    def forecast_spy(points, horizon):
        input_counts.append(points.rows.count())
        return forecaster.forecast(points, horizon)

    refit_forecaster = Forecaster(
        lambda folds, horizon: predict_first_order(fit_first_order(folds), horizon),
        forecaster.scores,
    )
    assert_same_rows(
        backtest.run(series, replace(forecaster, forecast=forecast_spy)),
        backtest.run(series, refit_forecaster),
    )
    max_train_sizes = (
        backtest.folds(series).groupBy("series_id").max("train_size").collect()
    )
    assert input_counts == [sum(size for _, size in max_train_sizes)] == [189 + 22]

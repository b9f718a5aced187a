"""Validate fitted models against brute-force reference results, known coefficients and holdout data."""

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ledgerloom.forecasting import arima_blocks, arima_fits, arima_kernel, queries
from ledgerloom.forecasting.additive import (
    AdditiveOptions,
    decompose,
    fit_additive,
    predict_additive,
)
from ledgerloom.forecasting.arima import fit_arima, predict_arima
from ledgerloom.forecasting.ensemble import Ensemble
from ledgerloom.forecasting.requests import serve_requests
from ledgerloom.forecasting.series import SeriesSet
from ledgerloom.forecasting.tuning import detect_interval_breaches
from ledgerloom.sources.schemas import FORECAST_REQUESTS_SCHEMA, READINGS_SCHEMA
from tests.support import (
    assert_same_rows,
    collect_by_key,
    frame,
    observations,
    readings,
    records,
    make_series_set,
    run_sql_definition,
    weekly_pattern,
)


def arma_sample(length, ar, ma, seed):
    shocks = np.random.default_rng(seed).normal(size=length)
    z = np.zeros(length)
    for t in range(1, length):
        z[t] = ar * z[t - 1] + shocks[t] + ma * shocks[t - 1]
    return z


def reference_arima(y, d, coefficients, steps=0):
    """Return the mean squared residual and forecasts by evaluating the ARIMA recurrence one observation at a time."""
    ar1, ar2, ma1, ma2 = coefficients
    z = list(np.diff(y, prepend=0) if d else y)
    residuals = [0.0] * 3
    for t in range(3, len(y) + steps):
        prediction = (
            ar1 * z[t - 1]
            + ar2 * z[t - 2]
            + ma1 * residuals[t - 1]
            + ma2 * residuals[t - 2]
        )
        if t >= len(y):
            z.append(prediction)
        residuals.append(z[t] - prediction)
    forecasts = np.array(z[len(y) :])
    return np.mean(np.square(residuals[3 : len(y)]), axis=0), (
        y[-1] + np.cumsum(forecasts) if d else forecasts
    )


def get_coefficients(row):
    return np.array([row[name] for name in ("ar1", "ar2", "ma1", "ma2")])


def is_invertible(ma1, ma2):
    return (np.abs(ma2) < 1) & (np.abs(ma1) < 1 + ma2)


def test_arima_candidates_minimise_squared_residuals(spark, data_dir):
    fits = collect_by_key(
        queries.arima_order_search(spark, data_dir), "series_id", "p", "d", "q"
    )
    data = observations(data_dir)
    assert len(fits) == 16 * len(data)
    for (series_id, p, d, q), fit in fits.items():
        y = data[series_id][1]
        coeffs = get_coefficients(fit)
        active = np.array([p > 0, p > 1, q > 0, q > 1])
        assert not coeffs[~active].any() and is_invertible(*coeffs[2:])
        trials = coeffs + np.vstack(
            [
                np.zeros(4),
                *(delta * np.eye(4)[active] for delta in (-0.01, -1e-4, 1e-4, 0.01)),
            ]
        )
        errors = reference_arima(y, d, trials[is_invertible(*trials.T[2:])].T)[0]
        assert fit["sigma2"] == pytest.approx(errors[0], rel=1e-7, abs=1e-15)
        assert errors.min() >= errors[0] * 0.9999 - 1e-15
        if (series_id, p, d, q - 1) in fits:
            assert fit["sigma2"] <= fits[series_id, p, d, q - 1]["sigma2"] * (1 + 1e-9)
        assert fit["n_residuals"] == len(y) - 3
        deviance = (len(y) - 3) * (
            math.log(2 * math.pi * max(fit["sigma2"], 1e-12)) + 1
        )
        assert fit["aic"] == pytest.approx(deviance + 2 * (p + q + 1))

    forecasts = records(queries.arima_forecast(spark, data_dir), "step")
    for series_id, (_, y) in data.items():
        candidates = sorted(
            (fit["aic"], *key, fit["chosen"])
            for key, fit in fits.items()
            if key[0] == series_id
        )
        assert [candidate[-1] for candidate in candidates] == [True] + [False] * 15
        series_rows = [row for row in forecasts if row["series_id"] == series_id]
        assert list(get_coefficients(series_rows[0])) == list(
            get_coefficients(fits[candidates[0][1:5]])
        )
        expected = reference_arima(
            y, series_rows[0]["d"], get_coefficients(series_rows[0]), 30
        )[1]
        assert [row["arima_forecast"] for row in series_rows] == pytest.approx(
            expected, rel=1e-8, abs=1e-8
        )


@pytest.mark.parametrize("block_rows", [50_000, 1_000])
def test_arima_recovers_known_coefficients_across_block_sizes(spark, block_rows):
    z = arma_sample(6_001, ar=0.7, ma=0.4, seed=3)
    models = fit_arima(
        make_series_set(spark, z, 500 + np.cumsum(z), block_rows=block_rows)
    )
    fits = records(models, "series_id")
    forecasts = records(predict_arima(models, 5), "series_id", "step")
    for d, y in enumerate([z, 500 + np.cumsum(z)]):
        (true_order_fit,) = [
            fit
            for fit in fits[d]["candidates"]
            if (fit["p"], fit["d"], fit["q"]) == (1, d, 1)
        ]
        assert true_order_fit["ar"] + true_order_fit["ma"] == pytest.approx(
            [0.7, 0.4], abs=0.03
        )
        best_fit = fits[d]["arima"]
        sigma2, expected = reference_arima(
            y,
            best_fit["d"],
            [*best_fit["ar"], 0, 0][:2] + [*best_fit["ma"], 0, 0][:2],
            5,
        )
        assert best_fit["sigma2"] == pytest.approx(sigma2, rel=1e-8)
        assert [
            row["arima_forecast"] for row in forecasts if row["series_id"] == d
        ] == pytest.approx(expected)


def test_over_differenced_series_fits_match_across_block_sizes(spark, monkeypatch):
    monkeypatch.setattr(arima_blocks, "SUMMARIES_PER_GROUP", 2)
    level_plus_noise = 100 + np.random.default_rng(0).normal(size=50_001)
    single_block, multi_block = (
        fit_arima(make_series_set(spark, level_plus_noise, block_rows=size))
        for size in (60_000, 25_000)
    )
    (expected,), (actual,) = records(single_block), records(multi_block)
    assert len(actual["candidates"]) == 16
    for actual_fit, expected_fit in zip(
        [actual["arima"], *actual["candidates"]],
        [expected["arima"], *expected["candidates"]],
    ):
        assert [actual_fit[name] for name in "pdq"] == [
            expected_fit[name] for name in "pdq"
        ]
        assert actual_fit["aic"] == pytest.approx(expected_fit["aic"], abs=0.01)
        assert actual_fit["ar"] + actual_fit["ma"] == pytest.approx(
            expected_fit["ar"] + expected_fit["ma"], abs=1e-3
        )
    assert (
        min(
            fit["ma"][0]
            for fit in actual["candidates"]
            if (fit["p"], fit["q"]) == (0, 1)
        )
        < -0.995
    )
    forecasts = [
        predict_arima(models, 30).select("step", "arima_forecast")
        for models in (multi_block, single_block)
    ]
    assert_same_rows(*forecasts, tolerance=1e-6)


@pytest.mark.parametrize("q", [0, 1, 3, 12])
def test_merged_segment_summaries_match_full_series_products_and_final_residuals(q):
    rng = np.random.default_rng(q)
    columns = rng.normal(size=(3, 90))
    ma = rng.normal(0, 0.2, q)
    summaries = [
        arima_kernel.summarise_segment(segment, ma)[None]
        for segment in np.split(columns, [40, 41, 43], axis=1)
    ]
    ((products, carry),) = reduce(arima_kernel.join_stretches, summaries)
    filtered = np.zeros((3, q + 90))
    for t in range(90):
        filtered[:, q + t] = columns[:, t] - filtered[:, t : q + t] @ ma[::-1]
    assert products[:3, :3] == pytest.approx(filtered @ filtered.T)
    assert carry[:3, 3:] == pytest.approx(filtered[:, 90:])


def test_edge_case_requests_are_served_without_blocking_others(spark):
    noisy_values = weekly_pattern(700, noise=5)
    cases = [
        (0, (1, 1, 0), 30),
        (0, (2, 0, 0), 3),
        (1, (0, 1, 250), 5),
        (1, (2, 1, 2), 2500),
        (2, (0, 2, 0), 2500),
    ]
    rows = [
        {
            "request_id": request_id,
            "series_id": series_id,
            "arima_order": dict(zip("pdq", order)),
            "periods": periods,
        }
        for request_id, (series_id, order, periods) in enumerate(cases)
    ]
    series = make_series_set(spark, [0] * 19 + [7], noisy_values, range(10))
    results = records(
        serve_requests(frame(spark, rows, FORECAST_REQUESTS_SCHEMA), series), "step"
    )
    forecasts = [
        [row["arima_yhat"] for row in results if row["request_id"] == request_id]
        for request_id in range(len(cases))
    ]
    assert forecasts[:2] == [[7] * 30, [0] * 3]
    assert forecasts[2] == pytest.approx(weekly_pattern(705)[700:], abs=60)
    (model,) = records(
        fit_arima(make_series_set(spark, noisy_values), (2, 1, 2)).select("arima.*")
    )
    assert forecasts[3] == pytest.approx(
        reference_arima(noisy_values, 1, model["ar"] + model["ma"], 2500)[1]
    )
    assert forecasts[4] == list(range(10, 2510))


def test_out_of_memory_failure_is_isolated_to_one_fit(monkeypatch):
    def solve_with_simulated_oom(problems, solve=arima_fits.solve):
        if max(problem.values.max() for problem in problems) > 1e6:
            raise MemoryError
        solve(problems)

    monkeypatch.setattr(arima_fits, "solve", solve_with_simulated_oom)
    values = weekly_pattern(40, noise=1)
    fits = arima_fits.fit_whole(
        pa.array([{"p": 1, "d": 0, "q": 1}] * 3),
        pa.array([values, 1e6 * values, values]),
    )
    assert [fit["sigma2"] is None for (fit,) in fits.to_pylist()] == [
        False,
        True,
        False,
    ]


def test_additive_fits_satisfy_posterior_mode_optimality_conditions(spark, data_dir):
    fits = collect_by_key(queries.additive_fit(spark, data_dir), "series_id")
    data = observations(data_dir)
    forecasts = queries.additive_forecast(spark, data_dir).toArrow().to_pandas()
    assert set(fits) == set(data) and len(forecasts) == 30 * len(data)
    for series_id, (days, y) in data.items():
        fit, span, max_changepoint_idx = (
            fits[series_id],
            days[-1] - days[0],
            len(y) * 4 // 5 - 1,
        )
        assert (fit["yearly"], fit["weekly"]) == (
            span >= 730,
            span >= 14 and np.diff(days).min() < 7,
        )
        assert (fit["n_changepoints"], fit["y_scale"]) == (
            min(25, max_changepoint_idx),
            np.abs(y).max() or 1,
        )
        changepoints = days[
            np.linspace(0, max_changepoint_idx, fit["n_changepoints"] + 1)
            .round()
            .astype(int)[1:]
        ]
        frequencies = [k / 365.25 for k in range(1, 11) if fit["yearly"]] + [
            k / 7 for k in (1, 2, 3) if fit["weekly"]
        ]

        def build_design_matrix(t):
            fourier_terms = [
                trig_fn(2 * np.pi * freq * t)
                for freq in frequencies
                for trig_fn in (np.sin, np.cos)
            ]
            changepoint_terms = np.maximum(t[:, None] - changepoints, 0) / span
            return np.column_stack(
                [
                    (t - days[0]) / span,
                    np.ones_like(t),
                    changepoint_terms,
                    *fourier_terms,
                ]
            )

        deltas = np.array(fit["deltas"])
        sigma = fit["noise_scale"]
        weights = np.array(
            [fit["slope"], fit["intercept"], *deltas, *fit["fourier_weights"]]
        )
        residuals = y / fit["y_scale"] - build_design_matrix(days) @ weights
        if span < 1:
            continue
        assert fit["rmse"] / fit["y_scale"] == pytest.approx(
            np.sqrt(np.mean(residuals**2)), abs=1e-6
        )
        if sigma > 1e-3:
            log_likelihood_grad = build_design_matrix(days).T @ residuals / sigma**2
            trend_grad, changepoint_grad, seasonal_grad = np.split(
                log_likelihood_grad, [2, 2 + len(deltas)]
            )
            assert trend_grad == pytest.approx(weights[:2] / 25, abs=0.01)
            assert seasonal_grad == pytest.approx(
                weights[2 + len(deltas) :] / 100, abs=0.01
            )
            assert changepoint_grad[deltas != 0] == pytest.approx(
                20 * np.sign(deltas[deltas != 0]), abs=0.01
            )
            assert np.abs(changepoint_grad).max() < 20.01
            assert residuals @ residuals == pytest.approx(
                len(y) * sigma**2 + 4 * sigma**4
            )

        future = forecasts[forecasts.series_id == series_id]
        future_days = ((future.ds - pd.Timestamp(0)) / pd.Timedelta(days=1)).to_numpy()
        assert future.yhat.to_numpy() == pytest.approx(
            fit["y_scale"] * build_design_matrix(future_days) @ weights, abs=1e-6
        )
        assert (future.yhat_upper - future.yhat_lower).min() >= 3 * fit["rmse"]


def test_decomposition_components_match_stored_model(spark, data_dir):
    fits = collect_by_key(queries.additive_fit(spark, data_dir), "series_id")
    data = observations(data_dir)
    components = (
        queries.series_decomposition(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("ds")
    )
    assert set(components.series_id) == set(data) and not components.isna().any(
        axis=None
    )
    for series_id, rows in components.groupby("series_id"):
        (days, y), fit = data[series_id], fits[series_id]
        weights, tolerance = iter(fit["fourier_weights"]), 1e-6 * fit["y_scale"]
        for seasonality, period, order in (("yearly", 365.25, 10), ("weekly", 7, 3)):
            angles = [
                2 * np.pi * k * days / period
                for k in range(1, order * fit[seasonality] + 1)
            ]
            effect = sum(
                (
                    next(weights) * trig_fn(angle)
                    for angle in angles
                    for trig_fn in (np.sin, np.cos)
                ),
                0 * days,
            )
            assert rows[seasonality].to_numpy() == pytest.approx(
                fit["y_scale"] * effect, abs=tolerance * fit[seasonality]
            )
        assert list(rows.y) == list(y) and list(rows.remainder) == list(
            rows.adjusted - rows.trend
        )
        assert rows.adjusted.to_numpy() == pytest.approx(
            y - rows.weekly - rows.yearly, abs=tolerance
        )
        assert np.sqrt(np.mean(rows.remainder**2)) == pytest.approx(
            fit["rmse"], abs=tolerance
        )
        assert np.ptp(y) or rows.trend.to_numpy() == pytest.approx(y, abs=tolerance)


def test_decompose_recovers_trend_and_seasonality_in_short_and_long_series(spark):
    series = make_series_set(
        spark, weekly_pattern(40), weekly_pattern(150), range(9), block_rows=64
    )
    rows = records(decompose(series, fit_additive(series)), "series_id", "ds")
    t = np.r_[:40, :150]
    assert [row["trend"] for row in rows] == pytest.approx(300 + 0.4 * t, abs=1e-3)
    assert [row["weekly"] for row in rows] == pytest.approx(
        20 * np.sin(2 * np.pi * t / 7), abs=1e-3
    )


def test_forecast_extrapolates_noise_free_series(spark, caplog):
    weekdays = list(pd.bdate_range("2022-01-03", periods=70).to_pydatetime())
    rows = (
        readings(weekly_pattern(70), 0)
        + readings([-4] * 10, 1)
        + readings([9] * 69, 2, weekdays[:5] + weekdays[6:])
    )
    series = SeriesSet.from_readings(
        frame(spark, rows + readings([1] * 9, 3), READINGS_SCHEMA)
    )
    forecasts = records(Ensemble().forecast(series), "series_id", "step")
    assert [row["additive_yhat"] for row in forecasts[:30]] == pytest.approx(
        weekly_pattern(100)[70:], rel=1e-5
    )
    assert [row["ensemble_yhat"] for row in forecasts[30:]] == pytest.approx(
        [-4] * 30 + [9] * 30
    )
    assert "1 series are too short" in caplog.text


def test_additive_fits_match_across_block_sizes(spark, many_ranges):
    values = weekly_pattern(900, noise=2) + np.maximum(np.arange(900) - 400, 0)
    single_block, multi_block = (
        predict_additive(
            fit_additive(make_series_set(spark, values, values[:50], block_rows=size)),
            30,
        ).select("series_id", "ds", "yhat", "yhat_upper")
        for size in (1000, 64)
    )
    assert_same_rows(multi_block, single_block, tolerance=1e-7)


def test_prediction_intervals_cover_most_but_not_all_holdout_readings(spark):
    samples = [weekly_pattern(250, noise=3, seed=seed) for seed in range(25)]
    shifted = np.concatenate([samples[0][:220], samples[0][220:] + 100])
    rows = records(
        detect_interval_breaches(
            make_series_set(spark, *samples, shifted, samples[0][:89])
        ),
        "series_id",
        "ds",
    )
    assert len(rows) == 26 * 30
    assert 0.02 < np.mean([row["breach"] != "none" for row in rows[:-30]]) < 0.12
    assert [row["yhat_upper"] for row in rows[-30:]] == [
        row["yhat_upper"] for row in rows[:30]
    ]
    assert {row["breach"] for row in rows[-30:]} == {"above"}


def test_series_forecasts_are_independent_even_when_one_fit_fails(spark):
    samples = [weekly_pattern(80 + seed, noise=5, seed=seed) for seed in range(40)]
    overflow_values = 1e300 * weekly_pattern(50, noise=5)
    forecasts = records(
        Ensemble().forecast(make_series_set(spark, *samples, overflow_values)),
        "series_id",
        "step",
    )
    assert forecasts[:30] == records(
        Ensemble().forecast(make_series_set(spark, samples[0])), "step"
    )
    assert [(row["arima_yhat"], row["ensemble_yhat"]) for row in forecasts[-30:]] == [
        (None, None)
    ] * 30
    (failed_fit,) = records(
        fit_arima(make_series_set(spark, overflow_values)).select("arima.*")
    )
    assert (failed_fit["p"], failed_fit["d"], failed_fit["q"], failed_fit["aic"]) == (
        1,
        1,
        1,
        None,
    )


def test_ensemble_forecast_is_weighted_sum_of_base_models(spark):
    series = make_series_set(spark, weekly_pattern(60, noise=1))
    forecasts = records(
        Ensemble(1.2, -0.2, arima_order=(1, 1, 1)).forecast(series, 7, "quarter_end"),
        "step",
    )
    assert [row["ds"] for row in forecasts] == list(
        pd.date_range("2022-03-31", periods=7, freq="QE")
    )
    for row in forecasts:
        assert row["ensemble_yhat"] == pytest.approx(
            1.2 * row["additive_yhat"] - 0.2 * row["arima_yhat"]
        )


def test_rejects_invalid_options(spark):
    series = make_series_set(spark, range(10))
    for message, invalid_call in [
        ("sum to 1.0", lambda: Ensemble(0.7, 0.4)),
        ("sum to 1.0", lambda: Ensemble(math.nan, 0.4)),
        ("finite positive", lambda: AdditiveOptions(changepoint_prior_scale=0)),
        ("three numbers", lambda: fit_arima(series, (1, -1, 0))),
        ("at least 1", lambda: predict_arima(fit_arima(series), 0)),
        ("Unknown frequency", lambda: predict_arima(fit_arima(series), 1, "fortnight")),
    ]:
        with pytest.raises(ValueError, match=message):
            invalid_call()


def test_requested_forecasts_use_per_request_options(spark, data_dir, caplog):
    results = collect_by_key(
        queries.requested_forecasts(spark, data_dir), "request_id", "step"
    )
    requests = collect_by_key(
        spark.read.parquet(f"{data_dir}/forecast_requests.parquet"), "request_id"
    )
    valid_requests = [
        row
        for row in records(run_sql_definition(data_dir, "validate_forecast_requests"))
        if row["status"] == "ok"
    ]
    assert set(results) == {
        (row["request_id"], step + 1)
        for row in valid_requests
        for step in range(row["periods"])
    }
    assert "as bad_weights" in caplog.text

    default_forecasts = collect_by_key(
        queries.ensemble_forecast(spark, data_dir), "series_id", "step"
    )
    fixed_order_forecasts = collect_by_key(
        run_sql_definition(data_dir, "arima_fixed_order_forecast"), "series_id", "step"
    )
    latest_readings = {
        row["series_id"]: row
        for row in records(run_sql_definition(data_dir, "prepare_series"), "ds")
    }
    for (request_id, step), row in results.items():
        request = requests[request_id]
        key = (row["series_id"], step)
        order = request["arima_order"] and tuple(request["arima_order"].values())
        assert row["ds"] == latest_readings[row["series_id"]]["ds"] + pd.Timedelta(
            **{f"{request['freq'] or 'day'}s": step}
        )
        assert row["additive_yhat"] is not None
        if step > 30:
            continue
        expected_by_order = {
            None: default_forecasts[key]["arima_yhat"],
            (1, 1, 0): fixed_order_forecasts[key]["arima_forecast"],
            (0, 1, 0): latest_readings[row["series_id"]]["y"],
            (0, 0, 0): 0,
            (500, 1, 0): None,
        }
        if order in expected_by_order:
            assert row["arima_yhat"] == pytest.approx(expected_by_order[order])
        has_custom_options = (
            request["daily_seasonality"] or request["changepoint_prior_scale"]
        )
        if row["ds"] == default_forecasts[key]["ds"] and not has_custom_options:
            assert row["additive_yhat"] == default_forecasts[key]["additive_yhat"]

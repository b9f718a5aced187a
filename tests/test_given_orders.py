"""Tests for whole-series and blockwise ARIMA fits of arbitrary order against a sequential reference implementation."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from ledgerloom.forecasting import arima_blocks, arima_kernel, queries
from ledgerloom.forecasting.arima import fit_arima_orders, summarise_arima
from ledgerloom.forecasting.arima_fits import fit_whole
from ledgerloom.reporting import ARIMA_ORDERS
from tests.support import collect_by_key, observations, make_series_set, weekly_pattern


def reference_arima(y, d, ar, ma, steps=0):
    """Return the residuals and forecasts for each row of coefficients in ``ar`` and ``ma``."""
    (n_models, p), q, n_obs = ar.shape, ma.shape[1], len(y) - d
    z = np.zeros((n_models, n_obs + steps))
    e = np.zeros((n_models, q + n_obs + steps))
    z[:, :n_obs] = np.diff(y, d)
    for t in range(p, n_obs + steps):
        predicted = (ar[:, ::-1] * z[:, t - p : t]).sum(axis=1) + (
            ma[:, ::-1] * e[:, t : t + q]
        ).sum(axis=1)
        z[:, t] = z[:, t] if t < n_obs else predicted
        e[:, q + t] = z[:, t] - predicted
    forecasts = z[:, n_obs:]
    for order in reversed(range(d)):
        forecasts = np.diff(y, order)[-1] + np.cumsum(forecasts, axis=1)
    return e[:, q + p : q + n_obs], forecasts


def assert_is_local_minimum(y, fit):
    p = fit["p"]
    d = fit["d"]
    q = fit["q"]
    abs_tol = 1e-12 * np.max(np.square(y))
    assert (len(fit["ar"]), len(fit["ma"]), fit["n_residuals"]) == (
        p,
        q,
        len(y) - p - d,
    )
    candidates = np.array(fit["ar"] + fit["ma"]) + 0.01 * np.vstack(
        [np.zeros(p + q), np.eye(p + q), -np.eye(p + q)]
    )
    invertible = np.array(
        [
            np.abs(np.roots([1, *candidate[p:]])).max(initial=0) < 1
            for candidate in candidates
        ]
    )
    mse = np.square(
        reference_arima(y, d, candidates[invertible, :p], candidates[invertible, p:])[0]
    ).mean(axis=1)
    assert invertible[0]
    assert fit["sigma2"] == pytest.approx(mse[0], rel=1e-6, abs=abs_tol)
    assert len(y) < 60 or mse.min() >= mse[0] * 0.999 - abs_tol


def fit_one(y, p, d, q):
    return fit_whole(
        pa.array([{"p": p, "d": d, "q": q}]), pa.array([np.asarray(y, float)])
    ).to_pylist()[0][0]


def test_given_order_fits_are_local_minima_and_match_reference_forecasts(
    spark, data_dir
):
    fits = collect_by_key(
        queries.arima_given_orders(spark, data_dir), "series_id", *"pdq"
    )
    data = observations(data_dir)
    assert set(fits) == {
        (series_id, *order) for series_id in data for order in ARIMA_ORDERS
    }
    for (series_id, _, d, _), fit in fits.items():
        y = data[series_id][1]
        assert_is_local_minimum(y, fit)
        expected = reference_arima(
            y, d, np.array([fit["ar"]]), np.array([fit["ma"]]), 30
        )[1][0]
        assert fit["forecasts"] == pytest.approx(
            expected, rel=1e-6, abs=1e-6 * np.abs(y).max()
        )


@pytest.mark.parametrize("seed", range(4))
def test_recovers_known_ma14_coefficients(seed):
    rng = np.random.default_rng(seed)
    roots = rng.uniform(0.6, 0.9, 7) * np.exp(
        1j * np.pi * (np.arange(7) + rng.uniform(size=7)) / 7
    )
    ma = np.poly([*roots, *roots.conj()]).real
    y = np.convolve(rng.normal(size=4000), ma)[:4000]
    fit = fit_one(y, 0, 0, 14)
    assert_is_local_minimum(y, fit)
    assert fit["ma"] == pytest.approx(ma[1:], abs=0.1)
    assert (
        fit["sigma2"]
        <= np.square(reference_arima(y, 0, np.empty((1, 0)), ma[None, 1:])[0]).mean()
    )


@pytest.mark.parametrize(
    "order", [(0, 2, 2), (7, 1, 7), (0, 0, 14), (3, 0, 30)], ids=str
)
def test_fit_converges_on_noise_free_and_over_differenced_series(order):
    for length in (10, 16, 75):
        t = np.arange(length, dtype=float)
        noise = np.random.default_rng(length).normal(size=length + 2)
        for y in (
            0 * t,
            0 * t + 7,
            t**3,
            np.sin(t / 9),
            weekly_pattern(length),
            1.0 * (t == 5),
            np.diff(noise, 2),
        ):
            assert_is_local_minimum(y, fit_one(y, *order))


def test_fit_skips_only_orders_with_no_residuals_or_exceeding_row_size():
    y = weekly_pattern(10, noise=1)
    assert [
        fit_one(y, *order)["ar"] is None
        for order in [(8, 1, 50), (9, 1, 0), (0, 0, 2**30)]
    ] == [False, True, True]
    baseline_fit = fit_one(y, 1, 1, 1)
    scaled_fit = fit_one(y * 2.0**900, 1, 1, 1)
    assert (scaled_fit["ar"], scaled_fit["ma"], scaled_fit["sigma2"]) == (
        baseline_fit["ar"],
        baseline_fit["ma"],
        None,
    )


@pytest.mark.parametrize("q", [0, 1, 5])
def test_whole_series_and_blockwise_derivatives_match_finite_differences(
    q, monkeypatch
):
    rng = np.random.default_rng(q)
    columns = rng.normal(size=(3, 90))
    weights = rng.normal(size=2)
    ma = rng.normal(0, 0.2, q)

    def apply_inverse_ma(x, delta=0.0):
        return reference_arima(x, 0, np.empty((1, 0)), (ma + delta)[None])[0][0]

    errors = columns[2] - weights @ columns[:2]
    finite_diffs = [
        (apply_inverse_ma(errors, -delta) - apply_inverse_ma(errors, delta)) / 2e-6
        for delta in 1e-6 * np.eye(q)
    ]
    expected = np.array(
        [
            apply_inverse_ma(columns[0]),
            apply_inverse_ma(columns[1]),
            *finite_diffs,
            apply_inverse_ma(errors),
        ]
    )

    whole_series = [
        part[0]
        for part in arima_kernel.derivative_products(
            columns[None], weights[None], ma[None]
        )
    ]
    monkeypatch.setattr(arima_kernel, "WORKING_VALUES", 100)
    block_summaries = [
        arima_kernel.summarise_derivatives(
            columns[:, max(start - q, 0) : end], weights, ma, min(start, q)
        )
        for start, end in [(0, 0), (0, 2), (2, 41), (41, 43), (43, 90)]
    ]
    blockwise = arima_kernel.read_derivatives(
        reduce(arima_kernel.join_stretches, block_summaries), 2, q
    )
    for products, last_residuals in (whole_series, blockwise):
        assert products == pytest.approx(expected @ expected.T, rel=1e-6, abs=1e-6)
        assert last_residuals == pytest.approx(expected[-1, 90 - q :])


def test_blockwise_fit_supports_lags_across_blocks_with_constant_state_size(
    spark, monkeypatch
):
    state_sizes = []

    def spool_spy(df, label, spool=arima_blocks.measured_spool, **measures):
        if label == "arima-search":
            measures["size"] = expr(
                "max(if(problem._order.q = 3, length(state.record), null))"
            )
        spooled_df, metrics = spool(df, label, **measures)
        state_sizes.append(metrics.get("size"))
        return spooled_df, metrics

    monkeypatch.setattr(arima_blocks, "measured_spool", spool_spy)
    y = 50 + np.cumsum(
        np.convolve(np.random.default_rng(2).normal(size=403), [1, 0.4, 0.2])[:403]
    )
    orders = [(45, 1, 0), (1, 1, 3), (0, 1, 25), (0, 0, 0), (500, 1, 0), (1, 1, 3)]
    whole_series_fits, blockwise_fits = (
        collect_by_key(
            summarise_arima(
                fit_arima_orders(
                    make_series_set(spark, y, block_rows=block_rows), orders
                ),
                [],
                5,
            ),
            *"pdq"
        )
        for block_rows in (1000, 20)
    )
    assert set(blockwise_fits) == set(orders)
    assert blockwise_fits.pop((500, 1, 0)) == whole_series_fits[500, 1, 0] | {
        "ar": None
    }
    for order, fit in blockwise_fits.items():
        for name in ("n_residuals", "ar", "ma", "sigma2", "forecasts"):
            assert fit[name] == pytest.approx(
                whole_series_fits[order][name], rel=1e-6, abs=1e-8
            )
    (size,) = set(state_sizes) - {None}
    assert state_sizes.count(size) > 5

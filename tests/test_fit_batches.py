"""Tests that Python memory usage during fitting does not grow with the number of series."""

import pyarrow as pa

from ledgerloom.forecasting import additive, arima_fits, histories
from tests.support import weekly_pattern


def test_fit_results_are_converted_to_arrow_one_slice_at_a_time(monkeypatch):
    values = pa.array([weekly_pattern(40, noise=5, seed=seed) for seed in range(7)])
    layout = {
        "first_day": 0.0,
        "last_day": 39.0,
        "y_scale": 350.0,
        "changepoint_days": [20.0],
        "frequencies": [1 / 7],
    }
    layouts, days, priors = (
        pa.array([item] * 7)
        for item in (layout, list(map(float, range(40))), [0.05, 10.0])
    )

    def fit_models():
        return arima_fits.fit_whole(pa.nulls(7), values), additive._fit_batch(
            layouts, days, values, pa.nulls(7), priors
        )

    expected = fit_models()
    to_arrow = pa.array
    slice_sizes = []
    monkeypatch.setattr(histories, "SERIES_PER_SLICE", 3)
    monkeypatch.setattr(
        pa,
        "array",
        lambda rows, dtype: slice_sizes.append(len(rows)) or to_arrow(rows, dtype),
    )
    assert fit_models() == expected
    assert slice_sizes == [3, 3, 1] * 2

"""Vectorised fitting and forecasting of ARIMA candidates for a batch of series within a single task."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerloom.forecasting import arima_kernel as kernel
from ledgerloom.forecasting import arima_search as search
from ledgerloom.forecasting.arima_search import SearchPhase
from ledgerloom.forecasting.histories import to_numpy_views, fit_in_slices

# Search grid for order selection, excluding p = q = 0.
AR_ORDERS = (0, 1, 2)
DIFFERENCES = (0, 1)
MA_ORDERS = (0, 1, 2)

# Approximate limit on regression column values per batch, to keep the working arrays small.
MAX_BATCH_VALUES = 1 << 21

# Maximum number of lags beyond the series length that a row can store. They affect no residual and get coefficient 0.
MAX_IDLE_LAGS = 1_000_000

# Errors that are specific to one fit and should not fail the others.
FIT_ERRORS = (ArithmeticError, MemoryError, np.linalg.LinAlgError)

CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "p": pa.int32(),
            "d": pa.int32(),
            "q": pa.int32(),
            "n_residuals": pa.int64(),
            "sigma2": pa.float64(),
            "ar": pa.list_(pa.float64()),
            "ma": pa.list_(pa.float64()),
            "last_values": pa.list_(pa.float64()),
            "last_residuals": pa.list_(pa.float64()),
        }
    )
)


class CandidateFamily(NamedTuple):
    """Candidates that share their regression columns. Each MA order is warm-started from the previous fit."""

    p: int
    d: int
    ma_orders: tuple[int, ...]
    start: int
    compared: bool = True


class FitProblem:
    """One candidate family for one series. Its ``fits`` are treated as failed until they are populated.

    ``values`` may hold just the latest observations. Data is scaled by a power of two near ``y_scale`` so that
    squares do not overflow.
    """

    def __init__(
        self,
        family: CandidateFamily,
        n_obs: int,
        y_scale: float,
        values: np.ndarray | None,
    ) -> None:
        self.family, self.values = family, values
        self.unit = math.ldexp(0.5, math.frexp(y_scale)[1])
        self.n_residuals = max(n_obs - family.start, 0)
        self.terms = tuple(min(q, self.n_residuals - 1) for q in family.ma_orders)
        self.is_solvable = (
            self.n_residuals > 0
            and family.ma_orders[-1] - self.terms[-1] <= MAX_IDLE_LAGS
        )
        self.fits = [
            {"p": family.p, "d": family.d, "q": q, "n_residuals": self.n_residuals}
            for q in family.ma_orders
        ]

    def padded_length(self) -> int:
        """Return a power-of-two length that depends only on this series, so results do not vary with the batch."""
        return max(1 << (self.n_residuals - 1).bit_length(), 256)

    def columns(self, y: np.ndarray) -> np.ndarray:
        return kernel.build_regression_columns(
            y / self.unit, self.family.p, self.family.d, self.family.start
        )

    def begin(self, stage: int, angles: np.ndarray) -> np.ndarray:
        return search.begin(self.family.p, self.terms[stage], angles)

    @staticmethod
    def conclude(problems: list[FitProblem], stage: int, searches: np.ndarray) -> None:
        """Populate each problem's ``fits[stage]`` from its finished search."""
        ar = kernel.to_ar_coefficients(
            searches["weights"], searches["unused_level"] == 1
        )
        results = (
            field.tolist()
            for field in (
                searches["error"],
                ar,
                searches["ma"],
                searches["last_residuals"],
            )
        )
        for problem, *fit in zip(problems, *results):
            problem._fill(stage, *fit)

    def _fill(
        self, stage: int, sse: float, ar: list, ma: list, last_residuals: list
    ) -> None:
        fit = self.fits[stage]
        sigma2 = sse / self.n_residuals * self.unit * self.unit
        # Order selection needs a finite variance to compute AIC. A fixed order does not.
        if not math.isfinite(sigma2 if self.family.compared else sse):
            return
        estimates = {
            "sigma2": sigma2 if math.isfinite(sigma2) else None,
            "ar": ar,
            "ma": ma,
            "last_values": self.values[
                len(self.values) - self.family.p - self.family.d :
            ].tolist(),
            "last_residuals": [residual * self.unit for residual in last_residuals],
        }
        # Reuse the lower-order fit if it is better: after an exact fit, extra terms only fit rounding error.
        if (
            stage
            and (previous_fit := self.fits[stage - 1]).get("sigma2") is not None
            and previous_fit["sigma2"] < sigma2
        ):
            estimates = {name: previous_fit[name] for name in estimates}
        fit.update(
            estimates, ma=estimates["ma"] + [0.0] * (fit["q"] - len(estimates["ma"]))
        )


def get_candidate_families(order: dict | None) -> list[CandidateFamily]:
    """Return the families to fit. Searched candidates start at the same observation so their AICs are comparable."""
    if order is not None:
        return [
            CandidateFamily(
                order["p"],
                order["d"],
                (order["q"],),
                order["p"] + order["d"],
                compared=False,
            )
        ]
    start = max(AR_ORDERS) + max(DIFFERENCES)
    return [
        CandidateFamily(p, d, tuple(q for q in MA_ORDERS if p or q), start)
        for p in AR_ORDERS
        for d in DIFFERENCES
    ]


def fit_whole(orders: pa.Array, values: pa.Array) -> pa.Array:
    """Fit all candidates for a batch of series, vectorising over problems of the same shape."""
    return fit_in_slices(_fit_slice, orders, values)


def _fit_slice(orders: pa.Array, values: pa.Array) -> pa.Array:
    rows: list[list[FitProblem]] = []
    problems_by_shape: dict[tuple, list[FitProblem]] = defaultdict(list)
    for order, y in zip(orders.to_pylist(), to_numpy_views(values)):
        y_scale = np.abs(y).max()
        rows.append(
            [
                FitProblem(family, len(y), y_scale, y)
                for family in get_candidate_families(order)
            ]
        )
        for problem in rows[-1]:
            if problem.is_solvable:
                problems_by_shape[problem.family.p, problem.terms].append(problem)
    for problems in problems_by_shape.values():
        for batch in _batch_problems(sorted(problems, key=FitProblem.padded_length)):
            _solve_batch(batch)
    return pa.array(
        [[fit for problem in row for fit in problem.fits] for row in rows],
        CANDIDATES_TYPE,
    )


def solve(problems: list[FitProblem]) -> None:
    """Run the searches for in-memory series. ``problems`` must share a shape and be sorted by padded length."""
    padded_columns = _PaddedColumns(problems)
    angles = np.empty((len(problems), 0))
    for stage in range(len(problems[0].terms)):
        searches = problems[0].begin(stage, angles)
        while (phase := searches["phase"].min()) != SearchPhase.DONE:
            rows = np.flatnonzero(searches["phase"] == phase)
            gram = np.concatenate(
                padded_columns.map(
                    kernel.trial_products, rows, search.trials(searches[rows])
                )
            )
            searches[rows] = search.update_from_trials(searches[rows], gram)
            if (rows := np.flatnonzero(searches["phase"] == SearchPhase.DERIVE)).size:
                results = padded_columns.map(
                    kernel.derivative_products,
                    rows,
                    searches["weights"][rows],
                    searches["ma"][rows],
                )
                searches[rows] = search.update_from_derivatives(
                    searches[rows], *map(np.concatenate, zip(*results))
                )
        FitProblem.conclude(problems, stage, searches)
        angles = searches["angles"]


def continue_models(models: pa.Array, skipped: pa.Array, steps: pa.Array) -> pa.Array:
    """Forecast each model for ``steps`` steps after the first ``skipped``. Failed fits produce NaN."""
    n_ma_terms = models.field("last_residuals").value_lengths().fill_null(0)
    shapes = np.column_stack(
        [*(models.field(name) for name in "pdq"), n_ma_terms, skipped, steps]
    )
    is_fitted = models.field("ar").is_valid().to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(steps)])
    forecasts = np.full(offsets[-1], np.nan)
    for shape in np.unique(shapes[is_fitted], axis=0):
        rows = np.flatnonzero(is_fitted & (shapes == shape).all(axis=1))
        batch = models.take(rows)
        ar, ma, values, residuals = (
            batch.field(name).flatten().to_numpy().reshape(len(rows), -1)
            for name in ("ar", "ma", "last_values", "last_residuals")
        )
        with np.errstate(all="ignore"):
            paths = _forecast_paths(
                ar, ma[:, : shape[3]], values, residuals, *shape[4:]
            )
        forecasts[offsets[rows, None] + np.arange(shape[5])] = paths
    return pa.ListArray.from_arrays(offsets.astype(np.int32), forecasts)


class _PaddedColumns:
    """Regression columns for a batch of problems, left-padded with zeros and stored as one array per padded length."""

    def __init__(self, problems: list[FitProblem]) -> None:
        lengths, counts = np.unique(
            [problem.padded_length() for problem in problems], return_counts=True
        )
        self.firsts = np.concatenate([[0], np.cumsum(counts)])
        self.groups = [
            np.zeros((count, problems[0].family.p + 1, length))
            for length, count in zip(lengths, counts)
        ]
        for padded, problem in zip(
            (padded for group in self.groups for padded in group), problems
        ):
            padded[:, -problem.n_residuals :] = problem.columns(problem.values)

    def map(self, step: Callable, rows: np.ndarray, *arguments: np.ndarray) -> list:
        """Apply ``step`` to the columns and arguments of the selected ``rows``, once per padded length."""
        boundaries = np.searchsorted(rows, self.firsts)
        return [
            step(
                columns[rows[start:end] - offset],
                *[argument[start:end] for argument in arguments],
            )
            for columns, offset, start, end in zip(
                self.groups, self.firsts, boundaries, boundaries[1:]
            )
            if start < end
        ]


def _batch_problems(problems: list[FitProblem]) -> Iterator[list[FitProblem]]:
    n_columns = problems[0].family.p + problems[0].terms[-1] + 1
    batch_ids = (
        np.cumsum(
            [
                n_columns * max(problem.padded_length(), n_columns**2)
                for problem in problems
            ]
        )
        // MAX_BATCH_VALUES
    )
    return (
        [problems[index] for index in np.flatnonzero(batch_ids == batch_id)]
        for batch_id in np.unique(batch_ids)
    )


def _solve_batch(problems: list[FitProblem]) -> None:
    """Solve problems of the same shape. On error, retry them individually so only the failing ones stay unfitted."""
    try:
        with np.errstate(all="ignore"):
            solve(problems)
    except FIT_ERRORS:
        if len(problems) > 1:
            for problem in problems:
                _solve_batch([problem])


def _forecast_paths(
    ar: np.ndarray,
    ma: np.ndarray,
    values: np.ndarray,
    residuals: np.ndarray,
    skipped: int,
    steps: int,
) -> np.ndarray:
    """Recursively forecast models of the same order with future residuals set to 0, and invert the differencing.

    The state vector holds the last value of each difference below d, then the latest z and residuals, newest first.
    """
    p, q = ar.shape[1], ma.shape[1]
    d = values.shape[1] - p
    weights = np.hstack([ar, ma])[:, None]

    def advance(states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        z = (states[..., d:] * weights).sum(axis=-1, keepdims=True)
        levels = np.concatenate([states[..., :d], z], axis=-1)[..., ::-1].cumsum(
            axis=-1
        )[..., ::-1]
        lags = np.concatenate([z, states[..., d:]], axis=-1)[..., :p]
        shocks = np.concatenate([np.zeros_like(z), states[..., d + p :]], axis=-1)[
            ..., :q
        ]
        return np.concatenate([levels[..., :d], lags, shocks], axis=-1), levels[..., 0]

    last_levels = [np.diff(values, order)[:, -1:] for order in range(d)]
    states = np.hstack([*last_levels, np.diff(values, d)[:, ::-1], residuals[:, ::-1]])[
        :, None
    ]
    if skipped:
        transition, _ = advance(np.tile(np.eye(d + p + q), (len(ar), 1, 1)))
        states = states @ np.linalg.matrix_power(transition, skipped)
    paths = np.empty((len(ar), steps))
    for step in range(steps):
        states, paths[:, step : step + 1] = advance(states)
    return paths

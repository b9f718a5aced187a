"""NumPy kernels for ARIMA conditional least squares, run inside tasks on batches of series.

Residuals are the regression errors passed through the inverse moving-average filter. For fixed MA coefficients, the
optimal autoregressive weights follow from the Gram matrix of a few filtered columns. The derivative of the residuals
with respect to the lag-j coefficient is the negated residuals, filtered again and lagged by j. A fit therefore needs
only two kinds of Gram matrix from a series, and this module computes both for whole series and for segments.
"""

from __future__ import annotations

from functools import reduce

import numpy as np

# Maximum number of filtered values held in memory at once.
WORKING_VALUES = 1 << 21
_MIN_CHUNK = 16


def build_regression_columns(y: np.ndarray, p: int, d: int, start: int) -> np.ndarray:
    """Return the ``p`` regressors followed by the target, for each residual from observation ``start`` onwards.

    The change in z is regressed on its lagged level and lagged changes. This is equivalent to regressing z on its
    lags, but stays well conditioned when the level is much larger than the noise. Rounding noise is set to zero.
    """
    z, n_rows = np.diff(y, d), len(y) - start
    if n_rows < 1:
        return np.empty((p + 1, 0))
    if p == 0:
        return z[None, -n_rows:]
    z_diff = np.diff(z)
    lagged = [z[:-1], *(z_diff[:-lag] for lag in range(1, p)), z_diff]
    columns = np.stack([column[-n_rows:] for column in lagged])
    return np.where(np.abs(columns) < 4e-15 * np.abs(y).max(), 0.0, columns)


def to_ar_coefficients(weights: np.ndarray, unused_level: np.ndarray) -> np.ndarray:
    """Convert ``build_regression_columns`` weights to standard AR coefficients. An all-zero first lag gets 0."""
    ar = weights.copy()
    ar[:, :1] += 1
    ar[:, 1:] *= -1
    ar[:, :-1] += weights[:, 1:]
    ar[unused_level, :1] = 0
    return ar


def sweep(gram: np.ndarray, n_regressors: int) -> np.ndarray:
    """Regress the remaining columns on the first ``n_regressors``. Collinear regressors get weight 0.

    The first ``n_regressors`` rows of the result hold the weights, and the rest hold the residual inner products.
    """
    reduced = gram
    for k in range(n_regressors):
        pivot = reduced[..., k, k]
        row = (
            reduced[..., k, :]
            / np.where(pivot > 1e-13 * gram[..., k, k], pivot, np.inf)[..., None]
        )
        reduced = reduced - reduced[..., :, k, None] * row[..., None, :]
        reduced[..., k, :] = row
    return reduced


def trial_products(columns: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return Gram matrices of ``columns`` (series, columns, time) filtered by each of ``trials`` (series, trials, q)."""
    batch_size = max(
        WORKING_VALUES // (columns.size + len(trials) * trials.shape[-1] ** 2), 1
    )
    batches = (
        trials[:, start : start + batch_size]
        for start in range(0, trials.shape[1], batch_size)
    )
    return np.concatenate(
        [_inner_products(_InverseMAFilter(ma)(columns[:, None])) for ma in batches],
        axis=1,
    )


def derivative_products(
    columns: np.ndarray, weights: np.ndarray, ma: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix of filtered regressors, negated derivatives and residuals, plus the last q residuals."""
    length, q = columns.shape[-1], ma.shape[-1]
    inverse_filter = _InverseMAFilter(ma)
    filtered = inverse_filter(_with_residuals(columns, weights))
    regressors = filtered[:, :-1]
    residuals = filtered[:, -1:]
    derivatives = _lag_matrix(inverse_filter(residuals)[:, 0], q)
    return (
        _inner_products(np.concatenate([regressors, derivatives, residuals], axis=1)),
        residuals[:, 0, length - q :],
    )


def summarise_segment(
    columns: np.ndarray, ma: np.ndarray, two_pass_columns: np.ndarray | None = None
) -> np.ndarray:
    """Summarise a segment's contribution to the series' Gram matrix for one ``ma``, independently of earlier segments.

    ``columns`` are filtered once and ``two_pass_columns`` twice. Each filtered column is its zero-state response plus
    the responses to the q initial state values of each pass. The summary is two square matrices over ``columns``,
    ``two_pass_columns`` and those responses: their Gram matrix, and the state transition into the next segment.
    """
    q, length = len(ma), columns.shape[1]
    n_columns, n_states = (
        (len(columns), q)
        if two_pass_columns is None
        else (len(columns) + len(two_pass_columns), 2 * q)
    )
    if length > (
        chunk_size := max(
            WORKING_VALUES // (n_columns + n_states), n_columns + n_states
        )
    ):
        chunks = (
            np.s_[:, start : start + chunk_size]
            for start in range(0, length, chunk_size)
        )
        summaries = (
            summarise_segment(
                columns[chunk],
                ma,
                None if two_pass_columns is None else two_pass_columns[chunk],
            )
            for chunk in chunks
        )
        return reduce(join_stretches, summaries)

    inverse_filter = _InverseMAFilter(ma)
    state_effects = _initial_state_effects(ma, length)
    transition = np.eye(n_columns + n_states)
    rows = np.zeros((n_columns + n_states, length))
    if two_pass_columns is not None:
        rows[len(columns) : n_columns + q] = inverse_filter(
            np.vstack([two_pass_columns, state_effects])
        )
        transition[:, n_columns : n_columns + q] = np.hstack(
            [transition[:, n_columns : n_columns + q], rows]
        )[:, length:]
    last_pass = np.s_[n_columns + n_states - q :]
    rows[: len(columns)], rows[last_pass] = columns, state_effects
    rows = inverse_filter(rows)
    transition[:, last_pass] = np.hstack([transition[:, last_pass], rows])[:, length:]
    return np.stack([_inner_products(rows), transition])


def summarise_derivatives(
    columns: np.ndarray, weights: np.ndarray, ma: np.ndarray, overlap: int
) -> np.ndarray:
    """Summarise a segment for ``derivative_products``. The first ``overlap`` observations are used only as lags."""
    columns = _with_residuals(columns, weights)
    return summarise_segment(
        columns[:, overlap:], ma, _lag_matrix(columns[-1], len(ma))[:, overlap:]
    )


def read_derivatives(
    summary: np.ndarray, p: int, q: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extract the ``derivative_products`` result for one series from its merged ``summarise_derivatives`` output."""
    order = np.r_[:p, p + 1 : p + q + 1, p]
    return summary[0][np.ix_(order, order)], summary[1, p, summary.shape[-1] - q :]


def join_stretches(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Merge the summaries (..., 2, n, n) of two consecutive segments."""
    (gram, transition), (later_gram, later_transition) = np.moveaxis(
        earlier, -3, 0
    ), np.moveaxis(later, -3, 0)
    return np.stack(
        [gram + transition @ later_gram @ transition.mT, transition @ later_transition],
        axis=-3,
    )


class _InverseMAFilter:
    """Solves e(t) + ma1 e(t-1) + ... = x(t) from a zero state, for ``x`` (..., columns, length) and ``ma`` (..., q).

    The time axis is split into chunks that are filtered with one matrix product; a prefix scan then propagates each
    chunk's final state to the next. This avoids a Python loop over the observations.
    """

    def __init__(self, ma: np.ndarray) -> None:
        self.q = q = ma.shape[-1]
        if q:
            ma = ma[..., None, :]
            chunk_size = max(_MIN_CHUNK, 1 << (q - 1).bit_length())
            feedback_weights = -ma[..., ::-1]
            impulse = np.zeros((*ma.shape[:-1], 2 * chunk_size))
            impulse[..., chunk_size] = 1
            for t in range(chunk_size + 1, 2 * chunk_size):
                impulse[..., t] = np.vecdot(impulse[..., t - q : t], feedback_weights)
            self.own = _shifted(impulse, chunk_size, chunk_size, chunk_size)
            self.inherited = _initial_state_effects(ma, q) @ self.own[..., :q, :]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        q, length = self.q, x.shape[-1]
        if not q or not length:
            return x
        chunk_size = self.own.shape[-1]
        if length % chunk_size:
            x = np.concatenate(
                [x, np.zeros((*x.shape[:-1], -length % chunk_size))], axis=-1
            )
        values = x.reshape(*x.shape[:-1], -1, chunk_size) @ self.own
        end_states = values[..., :-1, -q:].copy()
        transition = self.inherited[..., -q:]
        stride = 1
        # Squaring the transition matrix saves steps, but loses precision when three or more roots are close together.
        while q < 3 and stride < end_states.shape[-2]:
            end_states[..., stride:, :] += end_states[..., :-stride, :] @ transition
            transition = transition @ transition
            stride = 2 * stride
        for index in range(stride, end_states.shape[-2]):
            end_states[..., index, :] += (
                end_states[..., index - 1, :] @ transition[..., 0, :, :]
            )
        values[..., 1:, :] += end_states @ self.inherited
        return values.reshape(*values.shape[:-2], -1)[..., :length]


def _initial_state_effects(ma: np.ndarray, length: int) -> np.ndarray:
    """Return the contribution of each of the q preceding filtered values, oldest first, to a segment's inputs."""
    q = ma.shape[-1]
    return _shifted(
        np.concatenate([-ma, np.zeros((*ma.shape[:-1], length))], axis=-1),
        q - 1,
        q,
        length,
    )


def _lag_matrix(x: np.ndarray, q: int) -> np.ndarray:
    """Return ``x`` (..., time) lagged by 1 to ``q`` steps, with shape (..., q, time)."""
    return _shifted(
        np.concatenate([np.zeros((*x.shape[:-1], q)), x], axis=-1),
        q - 1,
        q,
        x.shape[-1],
    )


def _shifted(x: np.ndarray, start: int, count: int, length: int) -> np.ndarray:
    """Return ``count`` sliding windows over the last axis, beginning at ``start`` and moving back one step each."""
    x = np.ascontiguousarray(x)
    shape = (*x.shape[:-1], count, length)
    strides = (*x.strides[:-1], -x.itemsize, x.itemsize)
    return (
        np.ndarray(shape, x.dtype, x, max(start, 0) * x.itemsize, strides).copy()
        if x.size
        else np.empty(shape)
    )


def _with_residuals(columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ``columns`` with the target replaced by the regression residuals."""
    regressors = columns[..., :-1, :]
    return np.concatenate(
        [regressors, columns[..., -1:, :] - weights[..., None, :] @ regressors], axis=-2
    )


def _inner_products(columns: np.ndarray) -> np.ndarray:
    return np.vecdot(columns[..., :, None, :], columns[..., None, :, :])

"""NumPy routines for fitting the additive model on executors.

The posterior mode depends on the observations only through the inner products of the design matrix columns and the
target. These sufficient statistics can be summed across blocks, so a series never has to fit in a single partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

# Scales of the normal prior on slope and intercept, and of the half-normal prior on the noise.
TREND_PRIOR_SCALE = 5.0
NOISE_PRIOR_SCALE = 0.5

# Variance floor that keeps the mode finite for a series that the model fits exactly.
MIN_VARIANCE = 1e-10
MAX_ITERATIONS = 200


def compute_moments(
    days: np.ndarray,
    t: np.ndarray,
    y: np.ndarray,
    changepoints: np.ndarray,
    frequencies: Sequence[float],
) -> np.ndarray:
    """Return the Gram matrix of the slope, intercept, hinge, sine/cosine pair and target columns, in that order."""
    angles = np.outer(days, 2 * np.pi * np.asarray(frequencies))
    fourier_features = np.stack([np.sin(angles), np.cos(angles)], axis=2).reshape(
        len(days), -1
    )
    columns = np.column_stack(
        [
            t,
            np.ones_like(t),
            np.maximum(t[:, None] - changepoints, 0),
            fourier_features,
            y,
        ]
    )
    return columns.T @ columns


def fit_posterior_mode(
    moments: np.ndarray,
    n_changepoints: int,
    changepoint_scale: float,
    seasonality_scale: float,
) -> tuple[np.ndarray, float, float]:
    """Return the maximum a posteriori (MAP) weights, noise scale and RMSE, given the output of ``compute_moments``.

    Weights and noise variance are optimised alternately. The posterior can have both a smooth, high-variance mode and
    a flexible, low-variance one, so the search starts from each extreme and keeps the better result. The low-variance
    mode is rejected if it has at least as many non-zero weights as observations: it then interpolates the data, and
    its variance does not estimate the noise.
    """
    gram = moments[:-1, :-1]
    xty = moments[:-1, -1]
    yty = moments[-1, -1]
    n = moments[1, 1]
    if yty * n == xty[1] ** 2:
        # Fit a constant series with the intercept alone. Otherwise the priors could shift part of its level into
        # the seasonal terms, distorting predictions for days that it never observes.
        return np.eye(len(xty))[1] * xty[1] / n, math.sqrt(MIN_VARIANCE), 0.0
    is_hinge = np.zeros(len(xty), dtype=bool)
    is_hinge[2 : 2 + n_changepoints] = True
    precision = np.where(is_hinge, 0.0, seasonality_scale**-2)
    precision[:2] = TREND_PRIOR_SCALE**-2

    def regularise_gram(variance: float) -> np.ndarray:
        """Add the normal priors to the Gram matrix, with jitter to keep it invertible when columns are collinear."""
        return gram + np.diag(
            max(variance, 1e-11 * n) * precision + 1e-13 * gram.diagonal() * is_hinge
        )

    def squared_error(weights: np.ndarray) -> float:
        return max(yty - weights @ (2 * xty - gram @ weights), 0.0)

    def estimate_variance(sse: float) -> float:
        return max(
            2 * sse / (n + math.sqrt(n * n + 4 * sse / NOISE_PRIOR_SCALE**2)),
            MIN_VARIANCE,
        )

    def find_mode(
        weights: np.ndarray, variance: float, max_variance: float
    ) -> tuple[np.ndarray, float]:
        for _ in range(MAX_ITERATIONS):
            weights = _solve_lasso(
                regularise_gram(variance),
                xty,
                is_hinge,
                min(variance / changepoint_scale, 1e100),
                weights,
            )
            prev_variance = variance
            variance = estimate_variance(squared_error(weights))
            if (
                abs(variance - prev_variance) <= 1e-5 * prev_variance
                or variance >= max_variance
            ):
                break
        return weights, variance

    def neg_log_posterior(mode: tuple[np.ndarray, float]) -> float:
        weights, variance = mode
        likelihood_term = n * math.log(variance) + squared_error(weights) / variance
        normal_prior_term = precision @ weights**2 + variance / NOISE_PRIOR_SCALE**2
        return (likelihood_term + normal_prior_term) / 2 + np.abs(
            weights[is_hinge]
        ).sum() / changepoint_scale

    weights, variance = find_mode(np.zeros(len(xty)), estimate_variance(yty), math.inf)
    least_squares_variance = estimate_variance(
        squared_error(np.linalg.solve(regularise_gram(MIN_VARIANCE), xty))
    )
    low_variance_mode = find_mode(weights, least_squares_variance, 0.98 * variance)
    if np.count_nonzero(low_variance_mode[0]) < n:
        weights, variance = min(
            (weights, variance), low_variance_mode, key=neg_log_posterior
        )
    return weights, math.sqrt(variance), math.sqrt(squared_error(weights) / n)


def _solve_lasso(
    gram: np.ndarray,
    xty: np.ndarray,
    l1_mask: np.ndarray,
    penalty: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimise ``w' gram w / 2 - xty' w + penalty * sum(|w[l1_mask]|)`` with an active-set method."""
    weights = initial_weights
    signs = np.sign(initial_weights) * l1_mask
    for _ in range(MAX_ITERATIONS):
        active_set = ((signs != 0) | ~l1_mask).nonzero()[0]
        candidate = np.zeros(len(xty))
        candidate[active_set] = np.linalg.solve(
            gram[active_set][:, active_set], (xty - penalty * signs)[active_set]
        )
        sign_flips = (candidate * signs < 0).nonzero()[0]
        if sign_flips.size:
            step_sizes = weights[sign_flips] / (
                weights[sign_flips] - candidate[sign_flips]
            )
            leaving_idx = sign_flips[step_sizes.argmin()]
            weights = weights + step_sizes.min() * (candidate - weights)
            weights[leaving_idx] = signs[leaving_idx] = 0
            continue
        weights = candidate
        neg_gradient = xty - gram @ weights
        neg_gradient[active_set] = 0
        entering_idx = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[entering_idx]) <= penalty * (1 + 1e-9) + 1e-14 * gram[1, 1]:
            break
        signs[entering_idx] = np.sign(neg_gradient[entering_idx])
    return weights

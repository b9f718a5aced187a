"""Least-squares optimiser for the moving-average coefficients, used for every order and series length.

It takes trust-region Gauss-Newton steps, with the autoregressive weights projected out (Kaufman 1975). Secant updates
from successive gradients estimate the Hessian term that Gauss-Newton misses for large residuals (Dennis, Gay and Welsch
1981). The parameters are angles whose sines are the reflection coefficients, so every trial is invertible. When the
descent stops, each coefficient is perturbed in both directions, and the search resumes if that reduces the error.

Each search is one numeric state record. Its ``phase`` specifies the next evaluation, and the result advances the state.
The optimiser never reads the series, so evaluations can run in memory or as a pass over a table.
"""

from __future__ import annotations

from enum import IntEnum

import numpy as np

from ledgerloom.forecasting.arima_kernel import sweep

# Limits on the MA polynomial: maximum modulus of an inverse root, and minimum relative magnitude on the unit circle.
MAX_ROOT = 0.9999
INVERTIBILITY_MARGIN = 1e-9

# A descent stops when the predicted relative improvement is below TOLERANCE, or after MAX_DESCENT_STEPS steps.
TOLERANCE = 1e-6
MAX_DESCENT_STEPS = 60
MAX_STEP = 0.6

# The search stops when neither perturbing one coefficient by NUDGE nor shrinking all roots gives a relative
# improvement above MIN_IMPROVEMENT.
NUDGE = 0.01
SHRINKAGE_FACTORS = (0.995, 0.95)
MIN_IMPROVEMENT = 5e-5

# Errors below this fraction of the target's sum of squares are rounding noise.
EXACT_FIT_TOLERANCE = 1e-14


class SearchPhase(IntEnum):
    """The evaluation a search needs next: Gram matrices for its ``trials``, or derivatives at its best point."""

    STEP = 0
    NUDGE = 1
    DERIVE = 2
    DONE = 3


def layout(p: int, q: int) -> np.dtype:
    """Return the search state dtype. ``error`` and ``last_residuals`` refer to the best ``weights`` and ``ma``."""
    shapes = {
        **dict.fromkeys(("error", "lowest", "noise", "radius", "promised"), ()),
        **dict.fromkeys(("ma", "angles", "step", "slope", "last_residuals"), (q,)),
        **dict.fromkeys(("curvature", "correction"), (q, q)),
        "weights": (p,),
    }
    int_fields = [(name, "i8") for name in ("phase", "steps", "unused_level")]
    return np.dtype(
        int_fields + [(name, "f8", shape) for name, shape in shapes.items()]
    )


def begin(p: int, q: int, angles: np.ndarray) -> np.ndarray:
    """Initialise searches, warm-started from the final ``angles`` (series, fewer than q) of a lower order."""
    searches = np.zeros(len(angles), layout(p, q))
    searches["angles"][:, : angles.shape[1]] = angles
    searches["error"], searches["lowest"], searches["radius"] = np.inf, np.inf, MAX_STEP
    return searches


def trials(searches: np.ndarray) -> np.ndarray:
    """Return the MA coefficients (series, trials, q) to evaluate next for searches in the same phase."""
    return _angles_to_ma(_trial_angles(searches))


def update_from_trials(searches: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Advance searches in the same phase, given the Gram matrices of their columns for each of their ``trials``."""
    searches, is_nudge_phase, p = (
        searches.copy(),
        searches["phase"][0] == SearchPhase.NUDGE,
        gram.shape[-1] - 1,
    )
    solutions = sweep(gram, p)[..., -1]
    best = np.arange(len(searches)), np.nan_to_num(
        solutions[..., -1], nan=np.inf, posinf=np.inf
    ).argmin(axis=1)
    sse = solutions[best][:, -1]
    previous_sse = searches["lowest"].copy()
    accepted = (
        sse < previous_sse * (1 - is_nudge_phase * MIN_IMPROVEMENT) - searches["noise"]
    )
    angles = _trial_angles(searches)[best]
    accepted[accepted] = _is_invertible_after_rounding(angles[accepted])

    searches["angles"][accepted], searches["ma"][accepted] = angles[
        accepted
    ], _angles_to_ma(angles[accepted])
    searches["weights"][accepted], searches["lowest"][accepted] = (
        solutions[best][accepted, :-1],
        sse[accepted],
    )
    searches["noise"][accepted] = EXACT_FIT_TOLERANCE * gram[best][accepted, -1, -1]
    searches["phase"][accepted] = SearchPhase.DERIVE
    if is_nudge_phase:
        (
            searches["radius"],
            searches["steps"],
            searches["step"],
            searches["correction"],
        ) = (MAX_STEP / 8, 0, 0, 0)
        searches["phase"][~accepted] = SearchPhase.DONE
        return searches

    step_norm = np.linalg.norm(searches["step"], axis=1)
    radius = searches["radius"]
    sufficient_decrease = previous_sse - sse > searches["promised"] / 4
    searches["radius"] = np.where(
        accepted & sufficient_decrease,
        np.clip(2 * step_norm, radius, MAX_STEP),
        np.minimum(step_norm, radius) / 3,
    )
    searches[~accepted] = _propose_next_step(searches[~accepted])
    return searches


def update_from_derivatives(
    searches: np.ndarray, gram: np.ndarray, last_residuals: np.ndarray
) -> np.ndarray:
    """Advance searches, given the ``derivative_products`` at their best points."""
    searches, p = searches.copy(), searches["weights"].shape[1]
    projected = sweep(gram, p)[:, p:, p:]
    reflection_jacobian = _reflection_derivatives(searches["angles"])
    sines = np.sin(searches["angles"])
    cosines = np.cos(searches["angles"])
    reflection_gradient = -2 * np.matvec(reflection_jacobian, projected[:, :-1, -1])
    angle_jacobian = cosines[:, :, None] * reflection_jacobian
    gradient = cosines * reflection_gradient
    # The cosine vanishes at the invertibility boundary, so only the sine's second derivative limits the step.
    sine_curvature = np.abs(sines * reflection_gradient)[:, :, None] * np.eye(
        sines.shape[1]
    )
    hessian = (
        2 * angle_jacobian @ projected[:, :-1, :-1] @ angle_jacobian.mT + sine_curvature
    )

    searches["correction"] = _secant_update(
        searches["correction"], hessian, searches["step"], gradient - searches["slope"]
    )
    searches["slope"], searches["curvature"] = gradient, hessian
    searches["error"], searches["last_residuals"] = gram[:, -1, -1], last_residuals
    searches["unused_level"] = gram[:, 0, 0] == 0
    return _propose_next_step(searches)


def _propose_next_step(searches: np.ndarray) -> np.ndarray:
    """Minimise the quadratic model along each eigenvector within the trust radius, or end the descent."""
    sse = searches["error"]
    radius = searches["radius"][:, None]
    hessian = (searches["curvature"] + searches["correction"]) / sse[:, None, None]
    can_improve = (
        np.isfinite(hessian).all(axis=(1, 2))
        & np.isfinite(sse)
        & (sse > searches["noise"])
        & bool(hessian.size)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.where(can_improve[:, None, None], hessian, 0.0)
    )
    gradient = np.vecmat(searches["slope"], eigenvectors) / sse[:, None]
    eigen_step = np.clip(-gradient / np.maximum(eigenvalues, 1e-12), -radius, radius)
    predicted_reduction = -(eigen_step * (gradient + eigenvalues * eigen_step / 2)).sum(
        axis=1
    )
    searches["step"], searches["promised"] = (
        np.matvec(eigenvectors, eigen_step),
        predicted_reduction * sse,
    )
    searches["steps"] += 1
    should_continue = (predicted_reduction > TOLERANCE) & (
        searches["steps"] <= MAX_DESCENT_STEPS
    )
    searches["phase"] = np.where(
        can_improve,
        np.where(should_continue, SearchPhase.STEP, SearchPhase.NUDGE),
        SearchPhase.DONE,
    )
    return searches


def _secant_update(
    correction: np.ndarray,
    hessian: np.ndarray,
    step: np.ndarray,
    gradient_diff: np.ndarray,
) -> np.ndarray:
    """Return the nearest Hessian correction that satisfies the secant condition for the last step."""
    target = gradient_diff - np.matvec(hessian, step)
    current = np.matvec(correction, step)
    shrinkage = np.fmin(
        np.abs(np.vecdot(target, step) / np.vecdot(current, step)), 1.0
    )[:, None]
    secant_residual = target - shrinkage * current
    step_curvature = np.vecdot(gradient_diff, step)[:, None]
    scaled_diff = np.where(step_curvature > 0, gradient_diff / step_curvature, 0.0)
    half_update = (
        secant_residual - scaled_diff * np.vecdot(secant_residual, step)[:, None] / 2
    )[:, :, None] * scaled_diff[:, None, :]
    return shrinkage[:, :, None] * correction + half_update + half_update.mT


def _trial_angles(searches: np.ndarray) -> np.ndarray:
    angles = searches["angles"][:, None]
    ma = searches["ma"][:, None]
    if searches["phase"][0] == SearchPhase.STEP:
        return angles + searches["step"][:, None]
    perturbations = NUDGE * np.eye(ma.shape[-1])
    lags = np.arange(1, ma.shape[-1] + 1)
    neighbours = _ma_to_angles(
        np.hstack(
            [
                ma + perturbations,
                ma - perturbations,
                *(ma * factor**lags for factor in SHRINKAGE_FACTORS),
            ]
        )
    )
    return np.where(
        np.isfinite(neighbours).all(axis=-1, keepdims=True), neighbours, angles
    )


def _angles_to_ma(angles: np.ndarray) -> np.ndarray:
    """Convert ``angles``, whose sines are the reflection coefficients, to MA coefficients by Levinson recursion."""
    ma = np.sin(angles)
    for k in range(1, ma.shape[-1]):
        ma[..., :k] += ma[..., k, None] * ma[..., k - 1 :: -1]
    return ma * _root_limits(ma)


def _ma_to_angles(ma: np.ndarray) -> np.ndarray:
    """Invert ``_angles_to_ma``. At least one angle is NaN if ``ma`` is not invertible."""
    sines = ma / _root_limits(ma)
    for k in range(ma.shape[-1] - 1, 0, -1):
        reflection = sines[..., k, None]
        sines[..., :k] = (sines[..., :k] - reflection * sines[..., k - 1 :: -1]) / (
            1 - reflection * reflection
        )
    return np.arcsin(sines)


def _is_invertible_after_rounding(angles: np.ndarray) -> np.ndarray:
    """Check that coefficients stay invertible after rounding, which can fail when roots cluster near the unit circle.

    They do if the polynomial is bounded away from 0 on the unit circle. A lower bound proves this in most cases;
    otherwise the polynomial is evaluated at the point on the circle closest to each root.
    """
    sines, q = np.abs(np.sin(angles)), angles.shape[1]
    is_invertible = (
        np.prod((1 - MAX_ROOT * sines) / (1 + sines), axis=1) > INVERTIBILITY_MARGIN
    )
    if not is_invertible.all():
        ma = _angles_to_ma(angles[~is_invertible])
        companions = np.tile(np.eye(q, k=-1), (len(ma), 1, 1))
        companions[:, 0] = -ma
        roots = np.linalg.eigvals(companions)
        min_magnitude = (
            np.abs(np.exp(1j * np.angle(roots))[:, :, None] - roots[:, None])
            .prod(axis=2)
            .min(axis=1)
        )
        is_invertible[~is_invertible] = (np.abs(roots).max(axis=1) < 1) & (
            min_magnitude > INVERTIBILITY_MARGIN * np.abs(ma).sum(axis=1)
        )
    return is_invertible


def _reflection_derivatives(angles: np.ndarray) -> np.ndarray:
    """Return the Jacobian (series, reflection, lag) of MA coefficients with respect to reflection coefficients."""
    ma = np.sin(angles)
    jacobian = np.tile(np.eye(ma.shape[1]), (len(ma), 1, 1))
    for k in range(1, ma.shape[1]):
        jacobian[:, :k, :k] += ma[:, k, None, None] * jacobian[:, :k, k - 1 :: -1]
        jacobian[:, k, :k] = ma[:, k - 1 :: -1]
        ma[:, :k] += ma[:, k, None] * jacobian[:, k, :k]
    return jacobian * _root_limits(ma)


def _root_limits(ma: np.ndarray) -> np.ndarray:
    return MAX_ROOT ** np.arange(1, ma.shape[-1] + 1)

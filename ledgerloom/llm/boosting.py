"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import sigmoid

NUM_BINS = 128
L2_PENALTY = 1.0


class Forest(NamedTuple):
    """The nodes of all trees. A row moves to ``left``, or to ``left + 1`` if ``feature`` exceeds ``threshold``.

    Each leaf has an infinite threshold and points to itself, so traversal is vectorised across all rows and trees.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (values > self.threshold[nodes])
        return sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit trees by Newton boosting on binned features. With no training rows, every probability is 0.5.

    The probability is non-decreasing in features with constraint 1 and non-increasing in those with -1. A split on
    such a feature must respect that order, and the midpoint of its two child values bounds all descendant leaves.
    """
    bin_edges = [_compute_bin_edges(column) for column in features.T]
    binned = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, features.T, strict=True)
        ]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(labels), prior)
    nodes = []
    roots = []
    for _ in range(trees):
        predictions = sigmoid(logits)
        residual = labels - predictions
        hessian = predictions * (1 - predictions)
        roots.append(len(nodes))
        nodes.append(None)
        stack = [(roots[-1], np.arange(len(labels)), 0, -np.inf, np.inf)]
        while stack:
            node, rows, depth, low, high = stack.pop()
            split = depth < max_depth and _find_best_split(
                binned[rows], residual[rows], hessian[rows], constraints, low, high
            )
            if not split:
                value = learning_rate * np.clip(
                    residual[rows].sum() / (hessian[rows].sum() + L2_PENALTY), low, high
                )
                nodes[node] = (0, np.inf, node, value)
                logits[rows] += value
                continue
            feature, split_bin, midpoint = split
            nodes[node] = (feature, bin_edges[feature][split_bin], len(nodes), 0.0)
            child_bounds = (
                [(low, midpoint), (midpoint, high)][:: constraints[feature]]
                if constraints[feature]
                else [(low, high)] * 2
            )
            for side, bounds in enumerate(child_bounds):
                stack.append(
                    (
                        len(nodes),
                        rows[(binned[rows, feature] > split_bin) == side],
                        depth + 1,
                        *bounds,
                    )
                )
                nodes.append(None)
    return Forest(
        prior, max_depth, np.array(roots), *map(np.array, zip(*nodes, strict=True))
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the midpoints of adjacent quantiles, so that split thresholds are centred in gaps in the data."""
    quantiles = (
        np.unique(np.quantile(values, np.linspace(0, 1, NUM_BINS), method="nearest"))
        if len(values)
        else values
    )
    return (quantiles[1:] + quantiles[:-1]) / 2


def _find_best_split(
    binned: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    constraints: Sequence[int],
    low: float,
    high: float,
) -> tuple[int, int, float] | None:
    """Return the best split's feature, last left bin and mean child value, or None if no valid split has enough gain."""

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        return np.cumsum(
            [np.bincount(column, weights, NUM_BINS) for column in binned.T], axis=1
        )

    def compute_value_and_gain(
        residual_sum: np.ndarray, hessian_sum: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        value = np.clip(residual_sum / (hessian_sum + L2_PENALTY), low, high)
        return value, value * (2 * residual_sum - (hessian_sum + L2_PENALTY) * value)

    residual_sum = build_cumulative_histograms(residual)
    hessian_sum = build_cumulative_histograms(hessian)
    left, left_gain = compute_value_and_gain(residual_sum, hessian_sum)
    right, right_gain = compute_value_and_gain(
        residual_sum[:, -1:] - residual_sum, hessian_sum[:, -1:] - hessian_sum
    )
    is_valid = (
        (hessian_sum > 0)
        & (hessian_sum < hessian_sum[:, -1:])
        & (np.array(constraints)[:, None] * (right - left) >= 0)
    )
    gain = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0)
    best = np.unravel_index(gain.argmax(), gain.shape)
    return (*best, (left[best] + right[best]) / 2) if gain[best] > 1e-3 else None

"""Tail probabilities for the hypothesis tests. These are evaluated once per test, not per transaction."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import greatest, java_method, least, lit, pandas_udf, when

# Spark SQL has no gamma or error function, but every Spark distribution bundles Commons Math.
_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the probability that a chi-square variable with ``dof`` degrees of freedom exceeds ``statistic``."""
    p_value = _call_special_function(
        "Gamma", "regularizedGammaQ", dof / 2.0, statistic / 2.0
    )
    return when((dof > 0) & (statistic > 0), p_value).otherwise(1.0)


def two_sided_normal_tail(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability at ``z``, capped at 1."""
    return when(
        z > 0, _call_special_function("Erf", "erfc", z / math.sqrt(2))
    ).otherwise(1.0)


def two_sided_exact_u_tail(u: Column, n0: Column, n1: Column) -> Column:
    """Return the exact two-sided Mann-Whitney U p-value assuming no ties, capped at 1; null if ``u`` is null."""
    smaller_u = least(u, n0.cast("double") * n1 - u)
    return pandas_udf(_exact_u_tails, "double")(
        smaller_u, least(n0, n1), greatest(n0, n1)
    )


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    return java_method(
        lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), lit(method_name), *args
    ).cast("double")


def _exact_u_tails(u: pd.Series, small: pd.Series, large: pd.Series) -> pd.Series:
    """Compute two-sided p-values, building the U distribution once per distinct pair of group sizes."""
    p_values = np.full(len(u), np.nan)
    valid_indices = np.flatnonzero(u.notna())
    statistics = u.to_numpy()[valid_indices].astype(np.int64)
    sizes = pd.DataFrame(
        {
            "small": small.to_numpy()[valid_indices],
            "large": large.to_numpy()[valid_indices],
        }
    )
    for (m, n), rows in sizes.groupby(["small", "large"]).indices.items():
        cumulative_counts = np.cumsum(_exact_u_counts(int(m), int(n)))
        p_values[valid_indices[rows]] = (
            2
            * cumulative_counts[statistics[rows]]
            / float(math.comb(int(m + n), int(m)))
        )
    return pd.Series(np.minimum(p_values, 1.0))


def _exact_u_counts(m: int, n: int) -> np.ndarray:
    """Count the orderings of ``m`` and ``n`` values that give U = 0, 1, ... up to the midpoint of its range.

    These are the coefficients of the product of (1 - x^(n+i)) / (1 - x^i) for i from 1 to ``m``.
    """
    counts = np.zeros(m * n // 2 + 1)
    counts[0] = 1
    for i in range(1, m + 1):
        counts[n + i :] = counts[n + i :] - counts[: -(n + i)]
        for start in range(i):
            counts[start::i] = np.cumsum(counts[start::i])
    return counts

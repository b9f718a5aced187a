"""Significance flags and rounding for hypothesis test results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col

ALPHA = 0.05


def add_significance(results: DataFrame, alpha: float | Column = ALPHA) -> DataFrame:
    """Add ``is_significant`` from the unrounded p-value, then round the p-value to six decimals, half to even."""
    return results.withColumns(
        {"is_significant": col("p_value") < alpha, "p_value": bround("p_value", 6)}
    )


def round_results(results: DataFrame) -> DataFrame:
    """Round the statistic and the effect size to four decimals, half to even."""
    return results.withColumns(
        {name: bround(name, 4) for name in ("statistic", "effect_size")}
    )

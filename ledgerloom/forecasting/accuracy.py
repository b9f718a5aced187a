"""Forecast scoring by mean absolute percentage error (MAPE), and the accuracy gate based on it."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    avg,
    bool_or,
    col,
    collect_list,
    element_at,
    expr,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ledgerloom.functions.numeric import finite_or_null
from ledgerloom.sources.reports import count_and_format_sample, write_report

log = logging.getLogger(__name__)

MAPE_THRESHOLD = 0.08

# MAPE values within this tolerance count as a tie.
MAPE_TOLERANCE = 1e-9


class AccuracyGateError(RuntimeError):
    """Raised when forecasts do not pass the accuracy gate."""


def mape(actual: Column, forecast: Column, is_matched: Column | None = None) -> Column:
    """Return an aggregate expression for the MAPE, as a fraction, over ``is_matched`` rows with a non-zero actual.

    The result is null if there are no such rows, or if a matched row is missing its actual or a required forecast.
    """
    is_matched = lit(True) if is_matched is None else is_matched
    error = when(is_matched & (actual != 0), F.abs(actual - forecast) / F.abs(actual))
    has_missing_values = bool_or(
        is_matched & (actual.isNull() | ((actual != 0) & forecast.isNull()))
    )
    # Clamp to [min, max]: floating-point rounding could otherwise push the mean of equal errors across the threshold.
    return when(
        ~has_missing_values, greatest(least(avg(error), F.max(error)), F.min(error))
    )


def fold_status(threshold: float = MAPE_THRESHOLD) -> Column:
    """Return PASS if a fold's ``mape`` is at most ``threshold``, and FAIL if it is higher or null."""
    return when(col("mape") <= threshold, "PASS").otherwise("FAIL")


def fold_mapes(scores_df: DataFrame, keys: Sequence[str], fold_col: str) -> DataFrame:
    """Collect the ``mape`` values for each key into the array ``fold_mapes``, ordered by ``fold_col``.

    The array has one element per backtest split or planning date, regardless of the number of readings.
    """
    return scores_df.groupBy(*keys).agg(
        sort_array(collect_list(struct(fold_col, "mape")))["mape"].alias("fold_mapes")
    )


def with_gate_metrics(df: DataFrame, threshold: float = MAPE_THRESHOLD) -> DataFrame:
    """Add metrics derived from ``fold_mapes``: failing and undefined folds, mean, maximum and trend.

    A null MAPE does not fail its fold, but makes the mean and the slope null.
    """
    # The least-squares slope pairs fold i with fold n - 1 - i, so equal errors give exactly 0.
    slope_sql = """if(n_folds = 1, 0d * fold_mapes[0], try_divide(
        aggregate(
            transform(fold_mapes, (m, i) -> (2 * i + 1 - n_folds) * (m - fold_mapes[n_folds - 1 - i])),
            0d,
            (total, term) -> total + term),
        (power(n_folds, 3) - n_folds) / 3))"""
    failing_fold_numbers = transform(
        "fold_mapes", lambda error, index: when(error > threshold, index + 1)
    )
    return (
        df.withColumn("n_folds", size("fold_mapes"))
        .withColumns(
            {
                "failing_folds": array_compact(failing_fold_numbers),
                "undefined_folds": expr("size(filter(fold_mapes, m -> m is null))"),
                "mean_mape": expr(
                    "try_divide(aggregate(fold_mapes, 0d, (total, m) -> total + m), n_folds)"
                ),
                "max_mape": array_max("fold_mapes"),
                "mape_slope": finite_or_null(expr(slope_sql)),
            }
        )
        .withColumn("degrading", expr("coalesce(mape_slope > 0, false)"))
    )


def failing_mapes() -> Column:
    """Return an array with the MAPE of each fold in ``failing_folds``."""
    return transform(
        "failing_folds", lambda fold: element_at("fold_mapes", fold)
    ).alias("failing_mapes")


def enforce_gate(
    metrics_df: DataFrame,
    keys: Sequence[str],
    strict: bool,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the gate metrics to the ``verdicts`` report in ``output_dir`` and return them.

    Logs a warning for records whose error trends upward across folds. With ``strict``, raises ``AccuracyGateError``
    if any fold fails.
    """
    verdicts_df, path = write_report(metrics_df, "verdicts", output_dir)
    count, sample = count_and_format_sample(
        verdicts_df.where("degrading").select(*keys, "mape_slope"), path
    )
    if count:
        log.warning("Accuracy is degrading for %d records: %s", count, sample)
    if strict:
        failed_df = verdicts_df.where("size(failing_folds) > 0").select(
            *keys, "failing_folds", failing_mapes(), "mape_slope"
        )
        count, sample = count_and_format_sample(failed_df, path)
        if count:
            raise AccuracyGateError(
                f"The MAPE gate failed for {count} records: {sample}"
            )
    return verdicts_df

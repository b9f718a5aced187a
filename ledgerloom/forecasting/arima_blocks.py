"""Distributed ARIMA fitting for series too long for one task, using the same optimiser as in-memory fits.

Each search is a table row holding its state and next evaluation request. One pass over the blocks evaluates the
requests of all series and families: blocks are summarised independently and the summaries are merged in order, which
propagates residuals exactly across block boundaries. Each search then advances one step, and the table is rewritten.
"""

from __future__ import annotations

import math
from contextlib import suppress
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from ledgerloom.forecasting import arima_kernel as kernel
from ledgerloom.forecasting import arima_search as search
from ledgerloom.forecasting.arima_fits import (
    CANDIDATES_TYPE,
    FIT_ERRORS,
    MA_ORDERS,
    FitProblem,
    get_candidate_families,
)
from ledgerloom.forecasting.arima_search import SearchPhase
from ledgerloom.forecasting.histories import Histories, to_numpy_views
from ledgerloom.functions.numeric import integer_divide
from ledgerloom.operators.joins import broadcast_if_small, null_safe_join
from ledgerloom.session import materialize
from ledgerloom.sources.tables import measured_spool

# Maximum summaries merged per group. The group size is reduced if it would exceed MAX_VALUES_PER_GROUP values.
SUMMARIES_PER_GROUP = 1024
MAX_VALUES_PER_GROUP = 1 << 22

_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_STATE_TYPE = pa.struct(
    {
        "fits": CANDIDATES_TYPE,
        "stage": pa.int32(),
        "record": pa.binary(),
        "trials": pa.list_(_FLOAT_LIST_TYPE),
        "weights": _FLOAT_LIST_TYPE,
    }
)


def fit_in_blocks(histories: Histories) -> DataFrame:
    """Return ``histories.long`` with the ``_fits`` for each row's ``_order``. Tasks process blocks, not whole series."""
    series_with_id = histories.long.withColumn("_series", monotonically_increasing_id())
    summaries, series_metrics = measured_spool(
        series_with_id, "long-series", longest=F.max("n_obs")
    )
    blocks = materialize(_with_lag_overlap(histories, summaries))
    max_blocks = math.ceil((series_metrics["longest"] or 1) / histories.block_rows)

    family_count = when(isnull("_order"), len(get_candidate_families(None))).otherwise(
        1
    )
    evaluated = (
        summaries.join(
            blocks.where("last_values is not null").select("_series", "last_values"),
            "_series",
        )
        .withColumn("family", explode(sequence(lit(0), family_count - 1)))
        .select(
            struct("_series", "_order", "family", "n_obs", "y_scale").alias("problem"),
            "last_values",
            lit(None).cast(from_arrow_type(_STATE_TYPE)).alias("state"),
            lit(None).cast("array<array<double>>").alias("answers"),
        )
    )
    next_state = arrow_udf(_advance_searches, from_arrow_type(_STATE_TYPE))(
        "problem", "last_values", "state", "answers"
    )
    n_ma_terms = size(get("state.trials", 0))
    while True:
        searches, request_metrics = measured_spool(
            evaluated.select("problem", "last_values", next_state.alias("state")),
            "arima-search",
            numbers=F.sum(
                size("state.trials").cast("bigint") * n_ma_terms
                + size("last_values")
                + 1
            ),
            side=F.max(4 * n_ma_terms + size("last_values") + 1),
        )
        if not request_metrics["numbers"]:
            break
        requests = searches.where("state.trials is not null").select(
            "problem", "state.trials", "state.weights"
        )
        block_requests = blocks.join(
            broadcast_if_small(requests, request_metrics["numbers"]),
            col("_series") == col("problem._series"),
        )
        group_size = max(
            2,
            min(
                SUMMARIES_PER_GROUP,
                MAX_VALUES_PER_GROUP // (2 * request_metrics["side"] ** 2),
            ),
        )
        evaluated = null_safe_join(
            searches,
            _evaluate_trials(block_requests, max_blocks, group_size),
            ["problem"],
            "left",
        )

    sorted_fits = flatten(
        sort_array(collect_list(struct("problem.family", "state.fits")))["fits"]
    )
    return summaries.join(
        searches.groupBy("problem._series").agg(sorted_fits.alias("_fits")), "_series"
    ).drop("_series")


def _with_lag_overlap(histories: Histories, summaries: DataFrame) -> DataFrame:
    """Prepend the lagged values each block needs, possibly from several earlier blocks. ``own`` is its original size."""
    block_rows = histories.block_rows
    default_lags = get_candidate_families(None)[0].start
    lags = coalesce(col("_order.p").cast("bigint") + col("_order.d"), lit(default_lags))
    lag_requirements = summaries.select(
        *histories.keys,
        "_series",
        integer_divide(col("n_obs") - 1, block_rows).alias("last_block"),
        when(lags < col("n_obs"), lags).otherwise(0).alias("lags"),
        when(lags < col("n_obs"), lags + coalesce("_order.q", lit(max(MA_ORDERS))))
        .otherwise(0)
        .alias("reach"),
    )
    slice_length = f"if(user = block, size(values), least({block_rows}, reach - (user - block - 1) * {block_rows}))"
    return (
        null_safe_join(histories.blocks, lag_requirements, histories.keys)
        .withColumn(
            "user",
            expr(
                f"explode(sequence(block, least(last_block, block + ceil(reach / {block_rows}))))"
            ),
        )
        .withColumn(
            "values", expr(f"slice(values, -int({slice_length}), int({slice_length}))")
        )
        .repartition(histories.tasks, "_series", "user")
        .groupBy("_series", col("user").alias("block"), "last_block", "lags")
        .agg(
            flatten(
                sort_array(collect_list(struct("block", "values")))["values"]
            ).alias("values"),
            max_by(size("values"), "block").alias("own"),
        )
        .withColumn(
            "last_values",
            expr(
                "if(block = last_block, slice(values, size(values) - lags + 1, lags), null)"
            ),
        )
    )


def _evaluate_trials(
    block_requests: DataFrame, max_blocks: int, group: int
) -> DataFrame:
    """Summarise each problem's series for every trial by tree-reducing block summaries, up to ``group`` at a time."""
    summary = arrow_udf(_summarise_blocks, "array<double>")(
        "problem", "ma", "weights", "values", "own"
    )
    partial_summaries = block_requests.select(
        "*", posexplode("trials").alias("trial", "ma")
    ).select(
        "problem",
        "trial",
        isnotnull("weights").alias("deriving"),
        "block",
        summary.alias("summary"),
    )
    while max_blocks > 1:
        max_blocks = math.ceil(max_blocks / group)
        needs_full_summary = col("deriving") | lit(max_blocks > 1)
        partial_summaries = (
            partial_summaries.groupBy(
                "problem",
                "trial",
                "deriving",
                integer_divide(col("block"), group).alias("block"),
            )
            .agg(
                sort_array(collect_list(struct("block", "summary")))["summary"].alias(
                    "summary"
                )
            )
            .withColumn(
                "summary",
                arrow_udf(_merge_summaries, "array<double>")(
                    "problem", "summary", needs_full_summary
                ),
            )
        )
    return partial_summaries.groupBy("problem").agg(
        expr("sort_array(collect_list(struct(trial, summary))).summary as answers")
    )


def _build_problem(row: dict, last_values: np.ndarray | None = None) -> FitProblem:
    return FitProblem(
        get_candidate_families(row["_order"])[row["family"]],
        row["n_obs"],
        row["y_scale"],
        last_values,
    )


def _advance_searches(
    problems: pa.Array, last_values: pa.Array, states: pa.Array, answers: pa.Array
) -> pa.Array:
    """Initialise each search or advance it by one step. Finished and failed searches have null ``trials``."""
    next_states = []
    for row, values, state, results in zip(
        problems.to_pylist(), to_numpy_views(last_values), states.to_pylist(), answers
    ):
        problem, request = _build_problem(row, values), {}
        problem.fits = state["fits"] if state else problem.fits
        with np.errstate(all="ignore"), suppress(*FIT_ERRORS):
            if state is None and problem.is_solvable:
                request = _build_trial_request(0, problem.begin(0, np.empty((1, 0))))
            elif results.is_valid:
                request = _step(
                    problem,
                    state["stage"],
                    state["record"],
                    np.array(to_numpy_views(results.values)),
                )
        next_states.append({"fits": problem.fits, **request})
    return pa.array(next_states, _STATE_TYPE)


def _step(
    problem: FitProblem, stage: int, record_bytes: bytes, answers: np.ndarray
) -> dict:
    p, q = problem.family.p, problem.terms[stage]
    record = np.frombuffer(record_bytes, search.layout(p, q))
    if record["phase"][0] == SearchPhase.DERIVE:
        record = search.update_from_derivatives(
            record,
            *[
                x[None]
                for x in kernel.read_derivatives(_reshape_summary(*answers), p, q)
            ],
        )
    else:
        record = search.update_from_trials(record, answers.reshape(1, -1, p + 1, p + 1))
    if record["phase"][0] != SearchPhase.DONE:
        return _build_trial_request(stage, record)
    FitProblem.conclude([problem], stage, record)
    return (
        _build_trial_request(stage + 1, problem.begin(stage + 1, record["angles"]))
        if stage + 1 < len(problem.terms)
        else {}
    )


def _build_trial_request(stage: int, record: np.ndarray) -> dict:
    needs_derivatives = record["phase"][0] == SearchPhase.DERIVE
    trials, weights = (
        (record["ma"], record["weights"][0])
        if needs_derivatives
        else (search.trials(record)[0], None)
    )
    return {
        "stage": stage,
        "record": record.tobytes(),
        "trials": trials.tolist(),
        "weights": weights,
    }


def _summarise_blocks(
    problems: pa.Array,
    trials: pa.Array,
    weights: pa.Array,
    values: pa.Array,
    own: pa.Array,
) -> pa.Array:
    summaries = []
    blocks = zip(
        problems.to_pylist(),
        to_numpy_views(trials),
        to_numpy_views(weights),
        to_numpy_views(values),
        own.to_pylist(),
    )
    with np.errstate(all="ignore"):
        for row, ma, ar_weights, y, block_size in blocks:
            columns = _build_problem(row).columns(y)
            overlap = max(columns.shape[1] - block_size, 0)
            if ar_weights is None:
                summaries.append(
                    kernel.summarise_segment(columns[:, overlap:], ma).ravel()
                )
            else:
                summaries.append(
                    kernel.summarise_derivatives(
                        columns, ar_weights, ma, overlap
                    ).ravel()
                )
    return pa.array(summaries, _FLOAT_LIST_TYPE)


def _merge_summaries(
    problems: pa.Array, groups: pa.Array, in_full: pa.Array
) -> pa.Array:
    """Merge each group's summaries. Where ``in_full`` is false, keep only the regression columns' Gram matrix."""
    merged = []
    with np.errstate(all="ignore"):
        for row, group, needs_full_summary in zip(
            problems.to_pylist(), groups, in_full.to_pylist()
        ):
            summary = reduce(
                kernel.join_stretches,
                map(_reshape_summary, to_numpy_views(group.values)),
            )
            n_columns = _build_problem(row).family.p + 1
            merged.append(
                (
                    summary
                    if needs_full_summary
                    else summary[0, :n_columns, :n_columns]
                ).ravel()
            )
    return pa.array(merged, _FLOAT_LIST_TYPE)


def _reshape_summary(summary: np.ndarray) -> np.ndarray:
    return summary.reshape(2, math.isqrt(len(summary) // 2), -1)

"""Tests for catalog queries on small datasets with manually calculated expected results."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from hashlib import md5

import pytest
from pytest import approx

from ledgerloom import catalog
from ledgerloom.sources.schemas import TABLE_SCHEMAS
from tests.support import START, delivered, readings, transaction, write_parquet_file

QUERIES = catalog.queries()
OPEN_END_DATE = date(9999, 12, 31)
JAN_1, JAN_2 = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and return its rows sorted by their string representation."""

    def run_query(name, landed_rows=(), **tables):
        for table, rows in {"landed_transactions": landed_rows, **tables}.items():
            write_parquet_file(
                tmp_path / name / f"{table}.parquet", rows, TABLE_SCHEMAS[table]
            )
        return sorted(QUERIES[name](spark, str(tmp_path / name)).collect(), key=str)

    return run_query


def on(customer_id, month, day, **overrides):
    return {"customer_id": customer_id, "txn_date": date(2023, month, day), **overrides}


def landed(*rows):
    return [transaction(f"t{i:03}") | row for i, row in enumerate(rows)]


def constant_series(time_axes):
    return [
        row
        for series_id, times in enumerate(time_axes)
        for row in readings([5] * len(times), series_id, times)
    ]


def history_key(customer_id, effective_date):
    return md5(f"{customer_id}|{effective_date}".encode()).hexdigest()


def test_rolling_default_rate_window_covers_91_days(run):
    rows = landed(
        on("a", 1, 1, default_flag=1),
        on("a", 4, 1),
        on("a", 4, 1),
        on("a", 4, 2),
        on("b", 4, 1),
    )
    assert [row[2:] for row in run("rolling_default_rate", rows)] == [
        (1, 1, 1),
        (3, 1, 0.3333),
        (3, 0, 0),
        (1, 0, 0),
    ]


def test_customers_migrate_between_risk_buckets(run):
    rows = landed(
        on("a", 11, 5),
        on("a", 12, 5, default_flag=1),
        on("b", 11, 30),
        on("c", 12, 1, credit_tier="SUBPRIME"),
    )
    assert [
        (row.as_of.month, *row[1:]) for row in run("risk_migration_matrix", rows)
    ] == [
        (11, "NEW", "LOW", 2, 1),
        (12, "LOW", "CRITICAL", 1, 0.5),
        (12, "LOW", "LOW", 1, 0.5),
        (12, "NEW", "HIGH", 1, 1),
    ]


def test_risk_outcomes_cover_90_days_after_cutoff(run):
    before = [on("a", 9, 30), on("b", 1, 1), on("c", 9, 1, default_flag=1)]
    after = [
        on("a", 10, 1, default_flag=1),
        on("a", 12, 29, default_flag=2),
        on("c", 12, 30),
        on("new", 11, 1),
    ]
    assert run("risk_bucket_outcomes", landed(*before, *after)) == [
        ("CRITICAL", 1, 0, 0, 0, 0, None),
        ("LOW", 2, 1, 1, 2, 1, 0.5),
    ]


def test_churn_scoring_methods_assign_opposite_labels_to_inactive_customer(run):
    before = [on(f"c{rank}", 9, rank) for rank in range(1, 6) for _ in range(rank)]
    after = [on(f"c{rank}", 10, 1, churn_flag=int(rank == 3)) for rank in range(2, 6)]
    result = {
        row[:2]: row[2:] for row in run("churn_label_outcomes", landed(*before, *after))
    }
    assert (
        result.pop(("mart", "VERY_LOW"))
        == result.pop(("best_high", "VERY_HIGH"))
        == (1, 1, 0, 1, 5)
    )
    assert (
        result.pop(("mart", "MEDIUM"))
        == result.pop(("best_high", "MEDIUM"))
        == (1, 0, 1, 0, 0)
    )
    assert list(result.values()) == [(1, 0, 0, 0, 0)] * 6


def test_exposure_rollup_includes_subtotals_and_grand_total(run):
    rows = landed(
        on("a", 12, 1, default_flag=1),
        on("a", 12, 2),
        on("a", 12, 3),
        on("b", 1, 1, credit_tier=None),
    )
    active_metrics = (1, 30, 3, 1, 0.3333)
    dormant_metrics = (1, 10, 0, 0, 0)
    assert {row[:2]: row[2:] for row in run("exposure_rollup", rows)} == {
        **dict.fromkeys(
            [("PRIME", "CRITICAL"), ("PRIME", "all"), ("all", "CRITICAL")],
            active_metrics,
        ),
        **dict.fromkeys(
            [("unknown", "LOW"), ("unknown", "all"), ("all", "LOW")], dormant_metrics
        ),
        ("all", "all"): (2, 40, 3, 1, 0.3333),
    }


def test_exposure_rollup_returns_grand_total_for_empty_input(run):
    assert run("exposure_rollup") == [("all", "all", 0, None, 0, 0, 0)]


def test_top_exposures_keeps_100_per_bucket_and_breaks_ties_by_id(run):
    rows = [on(f"c{n:03}", 12, 1, amount=float(n // 2)) for n in range(103)]
    result = run(
        "top_exposures",
        landed(
            *rows,
            on("risky", 12, 1, default_flag=1),
            on("void", 12, 1, amount=math.nan),
        ),
    )
    by_rank = {
        (row.risk_bucket, row.spend_rank): (row.customer_id, row.total_spend)
        for row in result
    }
    assert set(by_rank) == {("CRITICAL", 1), *(("LOW", rank) for rank in range(1, 101))}
    assert [by_rank["LOW", rank] for rank in (1, 2, 3, 100)] == [
        ("c102", 51),
        ("c100", 50),
        ("c101", 50),
        ("c002", 1),
    ]


CUSTOMER_HISTORY_ROWS = landed(
    on("a", 1, 1),
    on("a", 1, 5),
    on("a", 1, 11, ltv_segment="GROWTH", ingested_at=datetime(2023, 12, 3)),
    on("a", 1, 11, ltv_segment="LOYAL"),
    on("a", 1, 12, ltv_segment=None),
    on("a", 1, 15),
    on("b", 2, 1),
    on("b", 2, 21, ltv_segment="GROWTH"),
    on("c", 3, 1),
    on("c", 3, 2, ltv_segment="CHURNED"),
    on("d", 3, 1, ltv_segment=None),
)


def test_observed_history_merges_consecutive_rows_with_same_segment(run):
    result = run("ltv_history_observed", CUSTOMER_HISTORY_ROWS)
    assert Counter(row.customer_id for row in result) == {"a": 3, "b": 2, "c": 2}
    assert all(
        row.surrogate_key == history_key(row.customer_id, row.effective_date)
        for row in result
    )
    assert {row[2:] for row in result if row.customer_id == "a"} == {
        ("STARTER", date(2023, 1, 1), date(2023, 1, 11), False),
        ("GROWTH", date(2023, 1, 11), date(2023, 1, 15), False),
        ("STARTER", date(2023, 1, 15), OPEN_END_DATE, True),
    }


def test_ltv_transitions_aggregates_segment_changes(run):
    assert run("ltv_transitions", CUSTOMER_HISTORY_ROWS) == [
        ("GROWTH", "STARTER", 1, 1, 1, 4, False),
        ("STARTER", "CHURNED", 1, 1, approx(1 / 3), 1, True),
        ("STARTER", "GROWTH", 2, 2, approx(2 / 3), 15, True),
    ]


def test_transaction_on_boundary_joins_to_later_interval(run):
    rows = landed(
        on("a", 1, 1),
        on("a", 3, 31, ltv_segment=None),
        on("a", 4, 1),
        on("a", 6, 30, ltv_segment="LOYAL"),
    )
    earlier_key = history_key("a", "2023-01-01")
    later_key = history_key("a", "2023-04-01")
    assert [row[3:] for row in run("ltv_segment_at_transaction", rows)] == [
        (earlier_key, "STARTER", "STARTER", True),
        (earlier_key, "STARTER", None, False),
        (later_key, "LOYAL", "STARTER", False),
        (later_key, "LOYAL", "LOYAL", True),
    ]


def test_cohort_cumulative_value_carries_through_inactive_months(run):
    rows = landed(
        on("a", 10, 1),
        on("a", 10, 31),
        on("b", 10, 9),
        on("a", 12, 1, amount=-4.0),
        on("c", 12, 31),
    )
    assert [
        (row.cohort_month.month, *row[1:]) for row in run("cohort_lifetime_value", rows)
    ] == [
        (10, 0, 2, 2, 30, 30, 15),
        (10, 1, 2, 0, 0, 30, 15),
        (10, 2, 2, 1, -4, 26, 13),
        (12, 0, 1, 1, 10, 10, 10),
    ]


INVALID_ROWS = [
    delivered(None, amount=None, default_flag=2),
    delivered(
        "", amount=math.nan, ltv_segment="loyal", txn_date=datetime(2023, 12, 31, 23)
    ),
    delivered("t", 2, txn_date=None, default_flag=2, churn_flag=-1, ltv_segment=None),
]


def test_not_null_check_fails_only_on_nulls(run):
    result = run("check_not_null", incoming_transactions=INVALID_ROWS)
    assert len(result) == 8
    assert [row[:4] for row in result if not row.passed] == [
        (JAN_1, "amount", 2, 1),
        (JAN_1, "transaction_id", 2, 1),
        (JAN_2, "txn_date", 1, 1),
    ]


def test_accepted_values_check_reports_violation_count_and_first_batch(run):
    assert run("check_accepted_values", incoming_transactions=INVALID_ROWS) == [
        ("churn_flag", "-1", 1, JAN_2),
        ("default_flag", "2", 2, JAN_1),
        ("ltv_segment", "loyal", 1, JAN_1),
    ]


def test_quality_monitor_counts_violations_by_type_and_preserves_session_config(
    spark, run
):
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert run("stream_quality_monitor", incoming_transactions=INVALID_ROWS * 10) == [
        (JAN_1, 20, 10, 10, 10, 10, 10, True),
        (JAN_2, 10, 10, 0, 10, 0, 0, False),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


def test_unique_check_is_case_and_whitespace_sensitive(run):
    assert run(
        "check_unique",
        [transaction(txn_id) for txn_id in ("a", "a", "a", "A", "b", "b ")],
    ) == [("a", 3)]


def test_amount_range_bounds_are_inclusive(run):
    amounts = [0.0, -0.0, 1e6, -0.001, -math.inf, 1e6 + 0.001, math.inf, math.nan]
    result = run(
        "check_amount_range", landed(*[{"amount": amount} for amount in amounts])
    )
    assert [row.violation for row in result] == [
        "below_min",
        "below_min",
        "above_max",
        "above_max",
        "not_a_number",
    ]


def test_column_profile_compares_strings_exactly_and_numbers_by_value(run):
    values = [
        (0.0, "app"),
        (-0.0, "App"),
        (math.nan, ""),
        (math.nan, None),
        (math.nan, "app"),
    ]
    rows = landed(
        *[
            {"amount": amount, "channel": channel, "ltv_segment": None}
            for amount, channel in values
        ]
    )
    result = {row.column_name: row[1:] for row in run("column_profile", rows)}
    assert len(result) == 11
    assert [result[name] for name in ("amount", "channel", "ltv_segment")] == [
        (5, 0, 2, 3),
        (5, 1, 3, 2),
        (5, 5, 0, 0),
    ]


def test_revisions_distinguish_duplicates_corrections_and_ties(run):
    first_ingested_at = datetime(2023, 12, 2)
    last_ingested_at = datetime(2023, 12, 9)
    rows = [
        transaction("once"),
        transaction("resent"),
        transaction(" RESENT", ingested_at=None),
    ]
    rows += [
        transaction("fixed"),
        transaction("fixed", "c2", channel=None, ingested_at=last_ingested_at),
    ]
    rows += [transaction("tied"), transaction("tied"), transaction("tied", amount=11.0)]
    assert run("transaction_revisions", rows) == [
        (
            "fixed",
            2,
            2,
            "customer_id,channel",
            first_ingested_at,
            last_ingested_at,
            False,
        ),
        ("resent", 2, 1, "", first_ingested_at, first_ingested_at, False),
        ("tied", 3, 2, "amount", first_ingested_at, first_ingested_at, True),
    ]


def test_live_views_detect_missing_stale_and_orphaned_mart_rows(run):
    updated_at = datetime(2024, 1, 1)
    history = [transaction(name, name) for name in ("same", "grows", "leaves")]
    batch = [
        delivered("extra", customer_id="grows"),
        delivered("leaves", customer_id="arrives", ingested_at=updated_at),
    ]
    assert run("live_staging_views", history, incoming_transactions=batch) == [
        ("arrives", 1, updated_at, 10, 0, None, None, "missing"),
        ("grows", 2, datetime(2023, 12, 2), 20, 0, 10, 0, "stale"),
        ("leaves", 0, None, None, None, 10, 0, "orphaned"),
        ("same", 1, datetime(2023, 12, 2), 10, 0, 10, 0, "matching"),
    ]


# Two fully separated groups of four. With Yates' correction each cell contributes 1.5 ** 2 / 2 to the chi-square
# statistic, and only 2 of the 70 possible assignments of amounts to groups are as extreme as this one.
LOW = [{"amount": float(n), "merchant_category": "a"} for n in range(4)]
HIGH = [
    {"amount": 9.0 + n, "merchant_category": "b", "default_flag": 1, "churn_flag": 1}
    for n in range(4)
]
CHI_SQUARE_P = round(math.erfc(1.5), 6)
RANK_P = round(2 / 70, 6)


def test_contingency_table_includes_zero_count_cells(run):
    assert run(
        "contingency_table", landed(*LOW[:3], HIGH[0], {"merchant_category": None})
    ) == [
        ("a", 0, 3, 3, 3, 2.25, 1),
        ("a", 1, 0, 3, 1, 0.75, 1),
        ("b", 0, 0, 1, 3, 0.75, 2),
        ("b", 1, 1, 1, 1, 0.25, 2),
    ]


def test_chi_square_runs_per_category_and_month(run):
    rows = [
        row | {"merchant_category": "a"}
        for row in (*LOW, *HIGH, {"default_flag": 9}, on("c1", 11, 30))
    ]
    assert run("chi_square_by_group", landed(*rows)) == [
        ("a", date(2023, 11, 1), 1, 0, 0, 1, None, False),
        ("a", date(2023, 12, 1), 8, 4.5, 1, CHI_SQUARE_P, 0.75, True),
    ]


def test_batch_drift_flags_columns_that_differ_from_history(run):
    batch = [
        delivered(f"n{i}") | row | {"credit_tier": None} for i, row in enumerate(HIGH)
    ]
    assert [
        row[1:]
        for row in run(
            "batch_drift_tests", landed(*LOW), incoming_transactions=batch * 2
        )
    ] == [
        ("amount", 4, 4, 0, RANK_P, 1, True),
        ("channel", 4, 4, 0, 1, None, False),
        ("merchant_category", 4, 4, 4.5, CHI_SQUARE_P, 0.75, True),
    ]


def test_configured_plan_runs_valid_tests_and_skips_invalid_ones(run):
    rank_test = {
        "test_kind": "mann_whitney_u",
        "value_column": "amount",
        "group_column": "churn_flag",
    }
    tests = [
        {
            "test_kind": "chi_square",
            "value_column": "merchant_category",
            "group_column": "default_flag",
            "alpha": 0.01,
        },
        rank_test,
        rank_test
        | {
            "group_column": "merchant_category",
            "first_group": "b",
            "second_group": "a",
        },
        rank_test | {"second_group": "7"},
        rank_test | {"test_kind": "anova"},
    ]
    plan = [test | {"test_id": test_id} for test_id, test in enumerate(tests)]
    assert [
        row[1:]
        for row in run("configured_test_plan", landed(*LOW, *HIGH), analysis_plan=plan)
    ] == [
        ("ok", 8, 4.5, 1, CHI_SQUARE_P, 0.75, False),
        ("ok", 8, 0, None, RANK_P, 1, True),
        ("ok", 8, 16, None, RANK_P, -1, True),
        *[("skipped", *[None] * 6)] * 2,
    ]


def test_hypothesis_report_includes_table_shapes_and_group_stats(run):
    result = run("hypothesis_test_report", landed(*LOW, *HIGH))
    assert [row.table_shape for row in result] == [[2, 2], [1, 2], [1, 2], None, None]
    expected_stats = [("0", 4, 1.5, 1.5, 1.5, 1.118), ("1", 4, 10.5, 10.5, 1.5, 1.118)]
    assert [row.group_stats for row in result] == [
        None,
        None,
        None,
        expected_stats,
        expected_stats,
    ]


def test_future_calendar_extends_series_at_inferred_frequency(run):
    cases = [
        ("month_start", ["2023-07-01", "2023-08-01", "2023-09-01"], "2023-10-01"),
        ("month_end", ["2023-11-30", "2023-12-31", "2024-01-31"], "2024-02-29"),
        (
            "fixed",
            ["2023-03-11T23:00", "2023-03-12T00:00", "2023-03-12T01:00"],
            "2023-03-12T02:00",
        ),
        (
            "business_day",
            ["2023-12-01", *[f"2023-12-0{day}" for day in range(4, 9)]],
            "2023-12-11",
        ),
        (
            "irregular",
            ["2023-01-01", "2023-01-08", "2023-01-22T06:00"],
            "2023-01-23T06:00",
        ),
        ("irregular", ["2023-01-01", "2023-01-08"], "2023-01-09"),
    ]
    time_axes = [list(map(datetime.fromisoformat, times)) for _, times, _ in cases]
    result = run("future_calendar", demand_series=constant_series(time_axes))
    assert len(result) == 30 * len(cases)
    expected = [
        (frequency, datetime.fromisoformat(next_time))
        for frequency, _, next_time in cases
    ]
    assert [(row.frequency, row.ds) for row in result if row.step == 1] == expected


def test_quarter_and_year_boundaries_follow_series_end_and_preserve_time_of_day(run):
    end_times = [datetime(2023, 12, 31, 6, 30), datetime(2023, 4, 1)]
    time_axes = [[end - timedelta(days=n) for n in range(10)] for end in end_times]
    result = run("quarter_year_outlook", demand_series=constant_series(time_axes))
    assert all(
        row.yhat == approx(5) and row.ds.time() == end_times[row.series_id].time()
        for row in result
    )
    assert " ".join(f"{row.ds:%y%m%d}" for row in result) == (
        "240331 240630 240930 241231 240101 240401 240701 241001 241231 251231 240101 250101 "
        "230630 230930 231231 240331 230701 231001 240101 240401 231231 241231 240101 250101"
    )


def test_daily_series_are_zero_filled_through_reporting_date(run):
    rows = landed(
        on("a", 12, 29, default_flag=2),
        on("b", 12, 29),
        on("a", 12, 30, channel=None),
        {"txn_date": JAN_1},
    )
    assert [(row.ds.day, *row[3:]) for row in run("daily_category_series", rows)] == [
        (29, 2, 20, 2),
        (30, 0, 0, 0),
        (31, 0, 0, 0),
    ]


def test_constant_demand_produces_constant_forecast(run):
    constant_demand = [
        on(customer_id, 12, day) for day in range(20, 32) for customer_id in "ab"
    ]
    rows = landed(*constant_demand, on("a", 12, 23, channel="new"), {"txn_date": JAN_1})
    result = run("category_demand_forecast", rows + rows[:5])
    assert {row[:5] for row in result} == {
        ("transit", "app", day, datetime(2024, 1, day), 12) for day in range(1, 31)
    }
    assert [value for row in result for value in row[5:]] == approx([2] * 90)


def test_forecast_request_status_reports_first_validation_error(run):
    cases = [
        ({}, "ok"),
        ({"additive_weight": -1.0, "arima_weight": 2.0}, "ok"),
        ({"additive_weight": 0.5, "periods": 0}, "bad_weights"),
        ({"periods": 0, "freq": "Day"}, "bad_periods"),
        ({"freq": "Day"}, "bad_freq"),
        ({"arima_order": {"p": 1, "d": None, "q": 0}}, "bad_order"),
        ({"changepoint_prior_scale": math.nan}, "bad_prior"),
        ({"series_id": None}, "unknown_series"),
        ({"series_id": 2}, "too_short"),
    ]
    requests = [
        {"request_id": i, "series_id": 1} | options
        for i, (options, _) in enumerate(cases)
    ]
    series = readings(range(10), 1) + readings([*range(9), None], 2)
    result = run(
        "validate_forecast_requests", forecast_requests=requests, demand_series=series
    )
    assert [row.status for row in result] == [status for _, status in cases]
    assert result[0] == (0, 30, "day", 10, "ok") and [
        row.n_obs for row in result[-2:]
    ] == [0, 9]


def test_planner_versus_model_compares_errors_on_linear_series(run):
    origin = START + timedelta(days=2)
    target_date = START + timedelta(days=4)
    cases = [
        ("close", origin, 39.0),
        ("early", START, 40.0),
        ("even", origin, 30.0),
        ("far", origin, 80.0),
    ]
    estimates = [
        {
            "series_id": 1,
            "planner": name,
            "origin": cutoff,
            "ds": target_date,
            "yhat": y,
        }
        for name, cutoff, y in cases
    ]
    result = run(
        "planner_versus_model",
        planner_estimates=estimates,
        demand_series=readings([10, 20, 30, None, 40]),
    )
    assert [row[3:] for row in result] == [
        (3, 0.025, 0.25, "planner"),
        (1, 0, None, None),
        (3, 0.25, 0.25, "tie"),
        (3, 1, 0.25, "model"),
    ]


def test_arima_coefficient_and_forecast_are_null_on_overflow(run):
    result = run(
        "arima_fixed_order_forecast",
        demand_series=readings([1e200, 3e200, 2e200, 5e200]),
    )
    assert {(row.phi, row.arima_forecast) for row in result} == {(None, None)}

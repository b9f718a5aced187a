"""End-to-end tests that run the jobs on a small synthetic ledger and compare against hand-calculated results.

Customer a has a purchase of 10 in January and a default of 20 in December. Customer b's purchase was corrected from
5 to 40. The first batch contains 19 copies of a purchase by c and one invalid row. The second, which fails the minimum
row count check, corrects a's first purchase to 15. One series runs from 1 to 90; the other has a single observation.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from ledgerloom import catalog
from ledgerloom.sources.schemas import TABLE_SCHEMAS
from tests.support import START, delivered, readings, transaction, write_parquet_file

INPUT_TABLES = {
    "landed_transactions": [
        transaction(
            "t1", "a", txn_date=date(2023, 1, 1), ingested_at=datetime(2023, 1, 2)
        ),
        transaction("t2", "a", amount=20.0, default_flag=1, ltv_segment="LOYAL"),
        transaction(" T3", "b", amount=5.0, ingested_at=datetime(2023, 12, 1)),
        transaction("t3", "b", amount=40.0, credit_tier="SUBPRIME"),
    ],
    "incoming_transactions": [
        *[delivered("t4", customer_id="c")] * 19,
        delivered(None),
        delivered(
            "t1", 2, customer_id="a", amount=15.0, ingested_at=datetime(2024, 1, 2)
        ),
    ],
    "demand_series": readings(range(1, 91), 1) + readings([5, None], 2),
    "planner_estimates": [
        {
            "series_id": 1,
            "planner": "x",
            "origin": START,
            "ds": START + timedelta(9),
            "yhat": 11.0,
        }
    ],
    "quality_rules": [
        {"rule_id": 1, "column_name": "transaction_id", "rule_kind": "not_null"},
        {"rule_id": 2},
    ],
}

EXPECTED_STAGED = ("transaction_id, amount", [("t1", 10), ("t2", 20), ("t3", 40)])
EXPECTED_RISK = (
    "customer_id, rolling_90d_default_rate, risk_bucket",
    [("a", 1, "CRITICAL"), ("b", 0, "HIGH")],
)

# Maps each query name to its select expressions and expected rows.
EXPECTED_RESULTS = {
    "daily_ingest": (
        "loaded_rows, rejected_rows, landing_rows, staged_rows",
        [(19, 1, 23, 4), (0, 0, 23, 4)],
    ),
    "landing_append": ("count(*), sum(amount)", [(24, 280)]),
    "landing_overwrite": ("count(*), max(rows_loaded)", [(21, 21)]),
    "landing_rejects": ("faulty_columns", [("transaction_id",)]),
    "ingest_restart": ("count(*), max(transaction_id)", [(19, "t4")]),
    "publish_marts": (
        "total_spend, risk_bucket, history_rows",
        [(30, "CRITICAL", 3), (40, "HIGH", 1)],
    ),
    "nightly_run": (
        "risk_bucket, customers, total_spend",
        [("CRITICAL", 1, 30), ("HIGH", 1, 40), ("LOW", 1, 10)],
    ),
    "delivery_reconciliation": (
        "fate, row_count, amount_total",
        [
            ("staged", 1, 10),
            ("repeated", 18, 180),
            ("rejected", 1, 10),
            ("held_back", 1, 15),
        ],
    ),
    "staging_upsert": (
        "amount, change_type",
        [(15, "updated"), (20, "unchanged"), (40, "unchanged"), (10, "inserted")],
    ),
    "customer_dimension_refresh": (
        "total_spend, change_type",
        [(35, "updated"), (10, "inserted")],
    ),
    "ltv_snapshot_merge": (
        "customer_id, ltv_segment, month(effective_date), is_current",
        [
            ("a", "STARTER", 3, False),
            ("a", "LOYAL", 12, True),
            ("b", "STARTER", 12, True),
        ],
    ),
    "stage_transactions": EXPECTED_STAGED,
    "customer_dimension": (
        "total_transactions, avg_transaction_amount, current_ltv_segment, customer_tenure_days",
        [(2, 15, "LOYAL", 334), (1, 40, "STARTER", 0)],
    ),
    "default_risk_mart": EXPECTED_RISK,
    "churn_rfm_mart": (
        "customer_id, rfm_composite_score",
        [("a", 5 + 1 + 2), ("b", 4 + 2 + 1)],
    ),
    "churn_rfm_best_scores_high": (
        "customer_id, rfm_composite_score",
        [("a", 5 + 5 + 4), ("b", 4 + 4 + 5)],
    ),
    "ltv_history_mart": (
        "ltv_segment, month(effective_date)",
        [("STARTER", 1), ("GROWTH", 4), ("LOYAL", 8), ("STARTER", 12)],
    ),
    "risk_month_end_backfill": ("count(*), count_if(risk_bucket = 'LOW')", [(13, 11)]),
    "quality_suite": ("count(*), sum(failures)", [(31, 0)]),
    "row_count_gate": ("row_count, passed", [(20, True), (1, False)]),
    "configured_quality_rules": ("rule_id, failures", [(1, 1), (2, None)]),
    "hypothesis_test_battery": (
        "value_column, statistic",
        [
            ("merchant_category", 0),
            ("channel", 0),
            ("ltv_segment", 0.1875),
            ("amount", 1),
        ],
    ),
    "chi_square_test": ("count(*), sum(dof), sum(chi2_stat)", [(8, 2, 0.1875)]),
    "mann_whitney_test": (
        "second_group, n0, n1, u_statistic, p_value",
        [("SUBPRIME", 2, 1, 0, 0.666667)],
    ),
    "customer_spend_shift_tests": ("customer_id, u_statistic, p_value", [("a", 0, 1)]),
    "group_descriptives": (
        "group_value, n, median, iqr",
        [(0, 2, 25, 15), (1, 1, 20, 0), (0, 3, 20, 15)],
    ),
    "transaction_amount_ranks": (
        "transaction_id, mid_rank, tile",
        [("t1", 1, 1), ("t2", 2, 2), ("t3", 3, 3)],
    ),
    "prepare_series": ("count(*), max(obs_number)", [(91, 90)]),
    "forecast_release": (
        "n_obs, status, round(get(forecasts, 29))",
        [(90, "released", 120), (1, "too_short", None)],
    ),
    "expanding_folds": ("series_id, fold, train_size, test_size", [(1, 1, 60, 30)]),
    "arima_backtest_summary": ("mape, status", [(0, "PASS")]),
    "forecast_interval_breaches": (
        "count(*), min(y), round(max(yhat))",
        [(30, 61, 90)],
    ),
    "estimate_mape": ("n_estimates, n_paired, mape", [(1, 1, 0.1)]),
    "estimate_mape_gate": ("failing_folds, passed, mape_slope", [("1", False, 0)]),
    "stream_landing": ("count(*), sum(amount)", [(20, 205)]),
    "stream_stage_transactions": EXPECTED_STAGED,
    "stream_default_risk": EXPECTED_RISK,
    "stream_daily_tier_totals": (
        "transactions, spend, defaults",
        [(1, 10, 0), (1, 20, 1), (1, 40, 0)],
    ),
    "stream_arima_forecast": (
        "count(*), min(arima_forecast), max(arima_forecast)",
        [(30, 91, 120)],
    ),
    "stream_forecast_alerts": ("series_id, mape", [(1, 0.1)]),
    "churn_probability_model": (
        "customer_id, int(churned), probability between 0 and 1",
        [("a", 0, True)],
    ),
    "default_probability_model": (
        "int(defaulted), probability < 0.5",
        [(1, True), (0, True)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future of each query's selected rows. Planning dominates small queries, so they run concurrently."""
    data_dir = tmp_path_factory.mktemp("ledger")
    for table_name, rows in INPUT_TABLES.items():
        write_parquet_file(
            data_dir / f"{table_name}.parquet", rows, TABLE_SCHEMAS[table_name]
        )

    def run_query(name):
        result_df = catalog.queries()[name](spark, str(data_dir))
        return [
            tuple(row[0])
            for row in result_df.selectExpr(
                f"struct({EXPECTED_RESULTS[name][0]})"
            ).collect()
        ]

    with ThreadPoolExecutor(3) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(results, name):
    assert Counter(results[name].result()) == Counter(EXPECTED_RESULTS[name][1])

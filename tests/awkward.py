"""Generate a small edge-case dataset. All of it, including the corrupted text, is synthetic test data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import product
from math import inf, nan
from pathlib import Path

import pandas as pd

from ledgerloom.sources.schemas import INCOMING_SCHEMA, TABLE_SCHEMAS
from tests.support import write_parquet_file

EDGE_CASE_VALUES = {
    "amount": [
        0.0,
        -0.0,
        1.005,
        -1.005,
        2.675,
        20.0,
        20.0,
        1e6,
        1e6 + 0.001,
        0.004,
        1e16,
        nan,
        inf,
        -inf,
    ],
    "merchant_category": [
        "fuel",
        " FUEL",
        "café",
        "CAFÉ ",
        "fuel\t",
        "",
        "all",
        "書店",
        "\U0001f600",
        "ｚ",
        None,
    ],
    "channel": ["app", "App ", "app\xa0", "web", None],
    "credit_tier": [
        "PRIME",
        "prime",
        "NEAR_PRIME",
        " subprime ",
        "DEEP_SUBPRIME",
        "unknown",
        "",
        None,
    ],
    "default_flag": [0] * 25 + [1, 1, -1, 9, None],
    "churn_flag": [0] * 8 + [1, 1, 2, None],
    "ltv_segment": [
        "STARTER",
        "growth",
        "LOYAL",
        "CHAMPION",
        "CHURNED",
        "fidèle",
        "",
        None,
    ],
}
BOUNDARY_DAYS = [
    date(2023, 9, 30),
    date(2023, 10, 1),
    date(2023, 10, 2),
    date(2023, 12, 29),
    date(2023, 12, 30),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2022, 3, 31, 23, 59, 59, 999999),
    datetime(2022, 4, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 12, 3, 15),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 1, 3),
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    readings = _random_readings(rng)
    tables = {
        "landed_transactions": [_random_transaction(rng, ids=700) for _ in range(1200)],
        "incoming_transactions": _random_batch_rows(rng),
        "demand_series": readings,
        "planner_estimates": _random_estimates(rng, readings),
        "forecast_requests": _random_requests(rng),
        "quality_rules": _random_rules(rng),
        "analysis_plan": _plan(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_parquet_file(output_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])


def _random_id_variant(rng: random.Random, identifier: str) -> str:
    return rng.choice([identifier, identifier, identifier.upper(), f" {identifier}  "])


def _random_transaction(rng: random.Random, ids: int) -> dict:
    row = {name: rng.choice(values) for name, values in EDGE_CASE_VALUES.items()}
    if rng.random() < 0.7:
        row["amount"] = rng.randrange(-500, 50_000) / 100
    random_date = date(2021, 11, 1) + timedelta(days=rng.randrange(830))
    customer_id = rng.choice(
        [
            "guest",
            f"c{rng.randrange(25)}",
            rng.choice(["", f"rare{rng.randrange(300)}"]),
        ]
    )
    return row | {
        "transaction_id": _random_id_variant(
            rng, "" if rng.random() < 0.1 else f"t{rng.randrange(ids)}"
        ),
        "customer_id": _random_id_variant(rng, customer_id),
        "txn_date": rng.choice([random_date, random_date, rng.choice(BOUNDARY_DAYS)]),
        "ingested_at": rng.choice(EDGE_CASE_TIMESTAMPS),
    }


def _random_batch_rows(rng: random.Random) -> list[dict]:
    edge_cases = [(name, None) for name in INCOMING_SCHEMA.names[1:]]
    edge_cases += [
        ("transaction_id", "x" * 36),
        ("transaction_id", "x" * 36 + " "),
        ("customer_id", "y" * 37),
    ]
    edge_cases += [
        ("merchant_category", "\U0001f600" * 64),
        ("merchant_category", "m" * 65),
        ("channel", " " * 33),
    ]
    edge_cases += [
        ("credit_tier", "é" * 33),
        ("ltv_segment", "s" * 4000),
        ("default_flag", -(2**63)),
        ("churn_flag", 10),
    ]
    rows = []
    for day, batch_size in {1: 150, 2: 19, 3: 20, 5: 120, 8: 1}.items():
        for _ in range(batch_size):
            row = _random_transaction(rng, ids=900) | {"batch_date": date(2024, 1, day)}
            row["txn_date"] = datetime.fromordinal(
                row["txn_date"].toordinal()
            ) + timedelta(hours=rng.choice([0, 23]))
            rows.append(row | dict(rng.sample(edge_cases, rng.choice([0, 0, 0, 1, 3]))))
    return rows + [{"batch_date": date(2024, 1, 6)}] * 25


def _random_readings(rng: random.Random) -> list[dict]:
    series_specs = [("D", n) for n in (1, 2, 3, 9, 10, 89, 90, 92, 200, 400)]
    series_specs += [
        ("h", 120),
        ("W", 95),
        ("MS", 14),
        ("ME", 14),
        ("B", 100),
        ("B", 4),
        ("1500us", 12),
        ("2MS", 5),
    ]
    rows = [
        {"series_id": 98, "y": 1.0},
        {"series_id": 99, "ds": datetime(2023, 1, 1), "y": nan},
    ]
    for series_id, (freq, length) in enumerate(series_specs):
        for index, timestamp in enumerate(
            pd.date_range("2023-03-10", periods=length, freq=freq).to_pydatetime()
        ):
            row = {
                "series_id": series_id,
                "ds": timestamp,
                "y": 100 + index + rng.gauss(0, 3),
                "ingested_at": EDGE_CASE_TIMESTAMPS[2],
            }
            rows.append(row)
            if length in (200, 400) and rng.random() < 0.05:
                rows.append(
                    row
                    | {
                        "y": rng.choice([0.0, 0.0, -5.0, None, inf]),
                        "ingested_at": rng.choice(EDGE_CASE_TIMESTAMPS),
                    }
                )
            if rng.random() < 0.1:
                rows += [
                    row,
                    row | {"y": 0.0, "ingested_at": None},
                    row | {"ds": None},
                    row | {"y": nan},
                ]
    for series_id, level in ((50, 7.0), (51, 0.0)):
        rows += [
            {"series_id": series_id, "ds": day, "y": level}
            for day in pd.date_range("2023-03-10", periods=95)
        ]
    return rows


def _random_estimates(rng: random.Random, readings: list[dict]) -> list[dict]:
    rows = []
    series_ids = sorted({row["series_id"] for row in readings} | {1000})
    for series_id, planner, origin_offset in product(
        series_ids, ("finance", "Finance"), (-3, 1, 2, 40, 85)
    ):
        origin = datetime(2023, 3, 10) + timedelta(days=origin_offset)
        bias = rng.uniform(0.85, 1.15)
        for days_ahead in [*range(rng.choice([0, 1, 1, 1]), 8), 100]:
            row = {
                "series_id": series_id,
                "planner": planner,
                "origin": origin,
                "ds": origin + timedelta(days=days_ahead),
            }
            rows.append(
                row
                | {
                    "yhat": (100 + origin_offset + days_ahead) * bias,
                    "ingested_at": EDGE_CASE_TIMESTAMPS[2],
                }
            )
            if rng.random() < 0.08:
                correction = {
                    "yhat": rng.choice([90.0, nan, None]),
                    "ingested_at": rng.choice(EDGE_CASE_TIMESTAMPS),
                }
                rows += [row | correction, row | {"ds": None}]
    return rows


def _random_requests(rng: random.Random) -> list[dict]:
    arima_orders = [
        (1, 1, 0),
        (0, 0, 0),
        (0, 1, 0),
        (3, 2, 3),
        (500, 1, 0),
        (1, None, 0),
        (0, 0, -1),
        (None, None, None),
    ]
    options = {
        "periods": [1, 7, 45, 0, -1],
        "freq": ["hour", "day", "week", "Day"],
        "additive_weight": [0.6, 0.6 + 5e-10, nan, inf],
        "arima_weight": [0.4, 0.4, -inf],
        "arima_order": [dict(zip("pdq", order)) for order in arima_orders],
        "changepoint_prior_scale": [0.5, 1e-300, 1e300, 0.0, nan, inf],
        "daily_seasonality": [True, False],
    }
    return [
        {
            "request_id": request_id,
            "series_id": rng.choice([8, 8, 8, 10, 50, 4, 3, 98, 99, 1000, None]),
        }
        | {
            name: rng.choice(values)
            for name, values in options.items()
            if rng.random() < 0.3
        }
        for request_id in range(200)
    ]


def _random_rules(rng: random.Random) -> list[dict]:
    kinds = ["not_null", "unique", "accepted_values", "between", "Unique", None]
    return [
        {
            "rule_id": rule_id,
            "column_name": column,
            "rule_kind": kind,
            "accepted": rng.choice(
                [None, [], ["0", "1", None], ["PRIME", "app", "01", ""]]
            ),
            "min_value": rng.choice([None, nan, 0.0, -inf]),
            "max_value": rng.choice([None, nan, 1.0, inf]),
        }
        for rule_id, (column, kind) in enumerate(
            product([*INCOMING_SCHEMA.names, "amount", "Amount", None], kinds)
        )
    ]


def _plan(rng: random.Random) -> list[dict]:
    tests = [
        ("chi_square", *pair, None, None)
        for pair in product(["channel", "churn_flag", "amount", None], repeat=2)
    ]
    tests += [
        ("mann_whitney_u", "amount", "default_flag", None, None),
        ("mann_whitney_u", "amount", "default_flag", "-1", "9"),
        ("mann_whitney_u", "amount", "default_flag", "1", None),
        ("mann_whitney_u", "amount", "credit_tier", "", "PRIME"),
        ("mann_whitney_u", "amount", "credit_tier", "prime", "PRIME"),
        ("mann_whitney_u", "amount", "customer_id", "guest", "c1"),
        ("mann_whitney_u", "churn_flag", "default_flag", None, None),
        (None, "amount", "default_flag", None, None),
    ]
    columns = TABLE_SCHEMAS["analysis_plan"].names
    return [
        dict(zip(columns, (test_id, *test, rng.choice([None, nan, 0.9]))))
        for test_id, test in enumerate(tests)
    ]

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.marts import ltv, publishing, risk
from ledgerloom.marts.churn import churn_scores
from ledgerloom.marts.customers import summarise_customers
from ledgerloom.marts.staging import clean_transactions, stage
from ledgerloom.sources.landing import LandingError, LandingTable
from ledgerloom.sources.schemas import LANDED_SCHEMA
from ledgerloom.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    collect_by_key,
    executed_plan,
    frame,
    records,
    transaction,
    write_parquet_file,
)

AS_OF = date(2023, 12, 31)


def staged(spark, rows):
    return stage(
        frame(
            spark,
            [row | {"transaction_id": f"t{n}"} for n, row in enumerate(rows)],
            LANDED_SCHEMA,
        )
    )


def test_staging_keeps_entire_latest_record_per_normalised_id(spark):
    rows = [
        transaction("tx1", amount=1.0, ingested_at=None),
        transaction("tx1", amount=2.0, ingested_at=datetime(2023, 1, 1)),
        transaction(
            " TX1 ", amount=3.0, channel=" Web ", credit_tier=None, default_flag=None
        ),
    ]
    landed_df = frame(spark, rows, LANDED_SCHEMA).toDF(
        *[name.upper() for name in LANDED_SCHEMA.names]
    )
    (row,) = records(stage(landed_df))
    assert (row["transaction_id"], row["amount"], row["channel"]) == ("tx1", 3, "web")
    assert (row["credit_tier"], row["default_flag"]) == (None, 0)


@pytest.mark.parametrize("partitions", [1, 40])
def test_staging_is_invariant_to_row_order_duplicates_and_partitioning(
    spark, awkward_dir, partitions
):
    landed_df = spark.read.parquet(f"{awkward_dir}/landed_transactions.parquet")
    assert_same_rows(
        stage(landed_df.union(landed_df).repartition(partitions)), stage(landed_df)
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e13, 1e13) | st.integers(-(10**15), 10**15).map(lambda n: n / 1000),
        min_size=50,
    )
)
def test_amounts_round_half_up_from_shortest_decimal_repr(spark, amounts):
    cleaned = records(
        clean_transactions(
            frame(spark, [transaction(amount=a) for a in amounts], LANDED_SCHEMA)
        )
    )
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert [row["amount"] for row in cleaned] == expected


def test_risk_bucket_boundaries(spark):
    cases = {
        (20, 3, 0, "PRIME"): (3, 0.15, "CRITICAL"),
        (0, 0, 5, "PRIME"): (None, 0.0, "CRITICAL"),
        (25, 2, 0, "PRIME"): (2, 0.08, "HIGH"),
        (10, 0, 0, "SUBPRIME"): (0, 0.0, "HIGH"),
        (100, 3, 0, "PRIME"): (3, 0.03, "MEDIUM"),
        (34, 1, 3, "NEAR_PRIME"): (1, 0.0294, "LOW"),
    }
    rows = []
    window_dates = (date(2023, 10, 2), date(2024, 1, 5))
    for case in cases:
        recent_txns, recent_defaults, old_defaults, tier = case
        base = transaction(customer_id=str(case).lower(), credit_tier=tier)
        rows += [
            base
            | {
                "txn_date": window_dates[n % 2],
                "default_flag": int(n < recent_defaults),
            }
            for n in range(recent_txns)
        ]
        rows += [
            base | {"txn_date": date(2023, 10, 1), "default_flag": 1}
        ] * old_defaults
    mart = collect_by_key(
        risk.build_default_risk_mart(staged(spark, rows), AS_OF), "customer_id"
    )
    for case, expected in cases.items():
        row = mart[str(case).lower()]
        assert (
            row["defaults_last_90d"],
            row["rolling_90d_default_rate"],
            row["risk_bucket"],
        ) == expected


def test_best_scores_high_reverses_rfm_ranking(spark):
    rows = [
        transaction(customer_id=customer_id, txn_date=AS_OF - timedelta(days=10 * rank))
        for rank, customer_id in enumerate("abcde")
        for _ in range(5 - rank)
    ]
    customers_df = summarise_customers(staged(spark, rows))
    mart_scores = records(churn_scores(customers_df, AS_OF), "customer_id")
    best_high_scores = records(
        churn_scores(customers_df, AS_OF, best_scores_high=True), "customer_id"
    )
    assert [row["rfm_composite_score"] for row in mart_scores] == [7, 8, 9, 10, 11]
    assert [row["rfm_composite_score"] for row in best_high_scores] == [15, 12, 9, 6, 3]
    assert (
        mart_scores[0]["churn_risk_label"],
        best_high_scores[0]["churn_risk_label"],
    ) == ("VERY_HIGH", "VERY_LOW")


def test_imputed_history_effective_dates_at_tenure_boundaries(spark):
    first_date = date(2022, 1, 1)
    cases = {
        0: [0],
        179: [0],
        180: [0, 90],
        269: [0, 134],
        270: [0, 90, 180],
        729: [0, 182, 364, 546],
    }
    rows = [
        transaction(customer_id=f"c{t + 1}", txn_date=first_date + timedelta(days=d))
        for t in cases
        for d in (0, t)
    ]
    history = records(
        ltv.build_imputed_history(summarise_customers(staged(spark, rows))),
        "customer_id",
        "effective_date",
    )
    for tenure, offsets in cases.items():
        customer_rows = [
            row for row in history if row["customer_id"] == f"c{tenure + 1}"
        ]
        assert [
            (row["effective_date"] - first_date).days for row in customer_rows
        ] == offsets
    assert history[0]["surrogate_key"] == "a13e1f67ddee2ef4d7f954d1e857c514"


def test_backfill_overwrites_only_requested_months(spark, tmp_path):
    as_of_dates = [date(2023, 11, 30), AS_OF]
    txn = transaction(txn_date=date(2023, 11, 1))
    risk.backfill_risk(staged(spark, [txn]), as_of_dates, str(tmp_path))
    backfilled_df = risk.backfill_risk(
        staged(spark, [txn, txn]), as_of_dates[1:], str(tmp_path)
    )
    assert [row["txns_last_90d"] for row in records(backfilled_df, "as_of")] == [1, 2]


def make_landing_table(spark, rows):
    landing = LandingTable.scratch(spark)
    landing.append(frame(spark, rows, LANDED_SCHEMA))
    return landing


def test_publish_replaces_previous_build_and_sorts_history_mart(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "published")
    publishing.publish(
        make_landing_table(spark, [transaction(customer_id="gone")]),
        warehouse,
        layers=["marts"],
    )
    rows = [
        transaction(f"t{n}", f"c{n % 30}", txn_date=AS_OF - timedelta(days=7 * n))
        for n in range(90)
    ]
    publishing.publish(make_landing_table(spark, rows), warehouse)

    update_timestamps = set()
    for mart in (publishing.RISK_MART, publishing.CHURN_MART, publishing.HISTORY_MART):
        published = records(spark.table(f"published.{mart}"))
        assert {row["customer_id"] for row in published} == {f"c{n}" for n in range(30)}
        update_timestamps |= {row["mart_updated_at"] for row in published}
    assert len(update_timestamps) == 1
    assert (
        spark.sql(
            "select sum(total_transactions) from staging.customer_dimension"
        ).first()[0]
        == 90
    )

    files = sorted(
        Path(tmp_path, "marts", publishing.HISTORY_MART, "build-2").glob("*.parquet")
    )
    sort_keys = [
        (row["customer_id"], row["effective_date"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)
    assert warehouse.superseded(publishing.RISK_MART) == [
        f"{tmp_path}/marts/default_risk_mart/build-1"
    ]


def test_failed_build_or_missing_landing_table_preserves_published_marts(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), "guarded", "guarded_staging")
    publishing.publish(
        make_landing_table(spark, [transaction(customer_id="kept")]), warehouse
    )
    with pytest.raises(LandingError, match="no landing table"):
        publishing.publish(LandingTable(spark, str(tmp_path / "mistyped")), warehouse)
    assert set(
        collect_by_key(spark.table("guarded_staging.customer_dimension"), "customer_id")
    ) == {"kept"}

    monkeypatch.setattr(
        publishing,
        "churn_scores",
        lambda customers, *_: customers.where("raise_error('broken')"),
    )
    with pytest.raises(PySparkException, match="broken"):
        publishing.publish(
            make_landing_table(spark, [transaction(customer_id="new")]),
            warehouse,
            layers=["marts"],
        )
    for mart in publishing.MARTS:
        assert set(collect_by_key(spark.table(f"guarded.{mart}"), "customer_id")) == {
            "kept"
        }
        assert set(collect_by_key(warehouse.read(mart), "customer_id")) == {"kept"}


def test_staging_views_are_not_materialised_and_reflect_new_loads_across_sessions(
    spark, tmp_path
):
    landing = make_landing_table(spark, [transaction("T1 ")])
    root = tmp_path / "warehouse"
    warehouse = Warehouse(spark, str(root), staging="live")
    views = publishing.publish(landing, warehouse, layers=["staging"])
    assert set(views) == {"stage_transactions", "customer_dimension"}
    assert not [path for path in root.rglob("*") if path.is_file()]

    other_session = spark.newSession()
    assert (
        other_session.table("live.customer_dimension").first().total_transactions == 1
    )
    landing.append(
        frame(spark, [transaction("t1"), transaction("t2")], LANDED_SCHEMA), load_id="7"
    )
    write_parquet_file(
        Path(landing.path, "load=unfinished", "part-0.parquet"),
        [transaction("t3")],
        LANDED_SCHEMA,
    )
    assert_same_rows(
        other_session.table("live.stage_transactions"), stage(landing.read())
    )
    assert (
        other_session.table("live.customer_dimension").first().total_transactions == 2
    )
    plan = executed_plan(other_session.table("live.customer_dimension"))
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan
    with pytest.raises(ValueError, match="layers"):
        publishing.publish(landing, warehouse, layers=["mart"])

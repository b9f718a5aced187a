from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerloom.marts import ltv
from ledgerloom.marts.customers import summarise_customers
from ledgerloom.marts.risk import build_default_risk_mart
from ledgerloom.marts.staging import stage
from ledgerloom.operators.merge import classify_changes
from ledgerloom.plans.incremental import (
    CustomerTable,
    ReadingsTable,
    RiskTable,
    SegmentHistoryTable,
    StagedTable,
)
from ledgerloom.reporting import AS_OF, QUARTER_ENDS
from ledgerloom.session import materialize
from ledgerloom.sources.keyed import SIGN_COLUMN
from ledgerloom.sources.schemas import LANDED_SCHEMA, READINGS_SCHEMA, STAGED_SCHEMA
from ledgerloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    executed_plan,
    frame,
    with_read_counter,
    readings,
    records,
    transaction,
    write_parquet_file,
)


@pytest.fixture
def staged(spark, tmp_path):
    return StagedTable(spark, str(tmp_path / "staged"))


def test_merges_match_full_rebuild_after_compaction_and_skipped_refreshes(
    spark, staged, awkward_dir, tmp_path
):
    landed = read_table(spark, awkward_dir, "landed_transactions")
    customers = CustomerTable(staged, str(tmp_path / "customers"))
    staged.compact_after = 2
    for batch_index in range(4):
        staged.merge(landed.where(pmod(F.hash(*landed.columns), lit(4)) == batch_index))
        if batch_index in (0, 3):
            customers.refresh()
    assert len(list(Path(staged.path, "snapshots").iterdir())) == 2
    assert_same_rows(staged.read(), stage(landed))
    assert_same_rows(customers.read(), summarise_customers(stage(landed)))

    version_before_replay = staged.version()
    staged.merge(landed)
    customers.refresh()
    customers.refresh()
    assert staged.changes(after=version_before_replay).isEmpty()
    assert customers.changes(after=version_before_replay).isEmpty()


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_customer_is_deleted_when_its_only_transaction_is_reassigned(
    spark, staged, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "ledgerloom.operators.joins.MAX_BROADCAST_KEYS", broadcast_limit
    )
    customers = CustomerTable(staged, str(tmp_path / "customers"))
    staged.merge(
        frame(
            spark, [transaction("t1", "old"), transaction("t2", "same")], LANDED_SCHEMA
        )
    )
    customers.refresh()
    reassigned = transaction("t1", "new", ingested_at=datetime(2024, 1, 1))
    stale = transaction("t2", "other", ingested_at=datetime(2020, 1, 1))
    staged.merge(frame(spark, [reassigned, stale], LANDED_SCHEMA))
    customers.refresh()
    changes = records(classify_changes(customers.changes(after=1), customers.keys))
    assert {row["customer_id"]: row["change_type"] for row in changes} == {
        "old": "deleted",
        "new": "inserted",
    }
    assert set(collect_by_key(customers.read(), "customer_id")) == {"new", "same"}


def test_small_increment_prunes_buckets_and_skips_hot_key_history(
    spark, staged, tmp_path
):
    days = [AS_OF - timedelta(days=n % 101) for n in range(6000)]
    initial_rows = [
        transaction(f"t{n}", f"c{n % 500}" if n % 3 else "guest", txn_date=day)
        for n, day in enumerate(days)
    ]
    increment = [
        transaction(
            "t0",
            "guest",
            txn_date=AS_OF,
            default_flag=1,
            ingested_at=datetime(2024, 1, 1),
        )
    ]
    increment.append(transaction("new", "c1", txn_date=AS_OF))
    derived_tables = [
        CustomerTable(staged, str(tmp_path / "customers")),
        RiskTable(staged, str(tmp_path), AS_OF),
    ]
    staged.merge(frame(spark, initial_rows, LANDED_SCHEMA))
    for table in derived_tables:
        table.refresh()

    # Temporarily corrupt the files of all unaffected buckets so that any attempt to read them fails.
    backups = {}
    for table in (
        staged,
        *derived_tables,
        *(derived.source for derived in derived_tables),
        derived_tables[0].source.source,
    ):
        files = sorted(
            Path(table.path, "snapshots").glob("*/*.parquet"),
            key=lambda file: file.name.split("_")[1],
        )
        buckets = frame(spark, increment, LANDED_SCHEMA).select(
            pmod(F.hash(*table.bucket_by), lit(len(files)))
        )
        unaffected_files = set(files) - {
            files[bucket] for (bucket,) in buckets.collect()
        }
        assert len(unaffected_files) >= len(files) - 2 > 0
        for file in unaffected_files:
            backups[file] = file.read_bytes()
            file.write_bytes(bytes(len(backups[file])))
    assert "Sort" not in executed_plan(
        staged.lookup(frame(spark, increment, LANDED_SCHEMA).select("transaction_id"))
    )
    staged.merge(frame(spark, increment, LANDED_SCHEMA))
    for table in derived_tables:
        table.refresh()
    for file, content in backups.items():
        file.write_bytes(content)

    rebuilt = stage(frame(spark, initial_rows + increment, LANDED_SCHEMA))
    assert_same_rows(derived_tables[0].read(), summarise_customers(rebuilt))
    assert_same_rows(
        derived_tables[1].read(),
        build_default_risk_mart(rebuilt, AS_OF).drop("mart_updated_at"),
    )
    assert "SortMergeJoin" not in executed_plan(staged.read())


def test_series_lookup_spans_stripes_without_broadcast(spark, tmp_path, monkeypatch):
    for module in ("operators.joins", "sources.keyed"):
        monkeypatch.setattr(f"ledgerloom.{module}.MAX_BROADCAST_KEYS", 0)
    table = ReadingsTable(spark, str(tmp_path))
    table.merge(
        frame(spark, readings(range(100), 1) + readings(range(100), 2), READINGS_SCHEMA)
    )
    table.merge(frame(spark, readings([-1, 7], 1), READINGS_SCHEMA))
    matched_rows = records(
        table.lookup(frame(spark, [{"series_id": 1}], "series_id int")), "ds"
    )
    assert [row["y"] for row in matched_rows] == [-1, *range(1, 100)]


def test_derived_table_rebuilds_after_source_overwrite(spark, staged, tmp_path):
    customers = CustomerTable(staged, str(tmp_path / "customers"))
    staged.merge(frame(spark, [transaction("t1", "old")], LANDED_SCHEMA))
    customers.refresh()
    staged.write(stage(frame(spark, [transaction("t2", "new")], LANDED_SCHEMA)))
    customers.refresh()
    assert set(collect_by_key(customers.read(), "customer_id")) == {"new"}
    assert staged.superseded() == [f"{staged.path}/snapshots/table_version=1"]


def test_interrupted_merge_leaves_previous_version_readable(spark, staged):
    staged.merge(frame(spark, [transaction("t1")], LANDED_SCHEMA))
    uncommitted_file = Path(staged.path, "changes", "table_version=2", "part-0.parquet")
    change_schema = StructType(
        [*STAGED_SCHEMA, StructField(SIGN_COLUMN, IntegerType())]
    )
    write_parquet_file(
        uncommitted_file, [{"transaction_id": "t1", SIGN_COLUMN: -1}], change_schema
    )
    assert set(collect_by_key(staged.read(), "transaction_id")) == {"t1"}
    staged.merge(frame(spark, [transaction("t2")], LANDED_SCHEMA))
    assert set(collect_by_key(staged.read(), "transaction_id")) == {"t1", "t2"}


def test_incremental_snapshot_merges_match_backfill(spark, awkward_dir, tmp_path):
    days = [QUARTER_ENDS[0], QUARTER_ENDS[1], QUARTER_ENDS[-1]]
    snapshots = materialize(
        ltv.build_segment_snapshots(
            read_table(spark, awkward_dir, "landed_transactions"), days
        )
    )
    history = SegmentHistoryTable(spark, str(tmp_path))
    for day in [*days, days[-1], days[1]]:
        history.merge(snapshots.where(col("effective_date") == day))
    assert_same_rows(history.read(), ltv.collapse_segment_runs(snapshots))
    assert history.changes(after=len(days)).isEmpty()


def test_only_hot_keys_store_daily_subtotals(spark, staged, tmp_path, monkeypatch):
    monkeypatch.setattr("ledgerloom.operators.joins.CROWDED_SHARE", 0.5)
    days = [AS_OF - timedelta(days=n) for n in range(10)]
    customer_ids = ["guest"] * 30 + [f"c{n}" for n in range(20)]
    rows = [
        transaction(f"t{n}", customer_ids[n // 10], txn_date=days[n % 10])
        for n in range(500)
    ]
    customers = CustomerTable(staged, str(tmp_path / "customers"))
    staged.merge(frame(spark, rows, LANDED_SCHEMA))
    customers.refresh()
    subtotal_customer_ids = [
        row["customer_id"] for row in records(customers.source.read())
    ]
    assert (
        subtotal_customer_ids.count("guest") == 10 and len(subtotal_customer_ids) < 40
    )

    for month, customer_id in ((1, "c0"), (2, "guest"), (3, "c1")):
        timestamp = datetime(2024, month, 1)
        reassigned = [
            transaction(key, customer_id, txn_date=days[month], ingested_at=timestamp)
            for key in (f"t{month}", "t499")
        ]
        staged.merge(frame(spark, reassigned, LANDED_SCHEMA))
        rows += reassigned
        if month > 1:
            CustomerTable(staged, customers.path).refresh()
            assert_same_rows(
                customers.read(),
                summarise_customers(stage(frame(spark, rows, LANDED_SCHEMA))),
            )


def test_lookup_shuffles_only_pending_changes(spark, staged):
    for key in ("t1", "t2"):
        staged.merge(frame(spark, [transaction(key)], LANDED_SCHEMA))
    matched_df = staged.lookup(
        frame(spark, [transaction("t1"), transaction("t2")], LANDED_SCHEMA).select(
            "transaction_id"
        )
    )
    assert "Exchange" not in executed_plan(matched_df).partition("Union")[0]
    assert set(collect_by_key(matched_df, "transaction_id")) == {"t1", "t2"}


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_increment_updates_only_affected_daily_sums(
    spark, staged, tmp_path, monkeypatch, broadcast_limit
):
    for module in ("operators.joins", "sources.keyed"):
        monkeypatch.setattr(f"ledgerloom.{module}.MAX_BROADCAST_KEYS", broadcast_limit)
    updated_at = datetime(2024, 1, 1)
    rows = [transaction(f"t{n}", txn_date=AS_OF - timedelta(days=n)) for n in range(50)]
    rows += [
        transaction("undated", txn_date=None, credit_tier=None),
        transaction("moved", "c2", credit_tier=None),
    ]
    risk = RiskTable(staged, str(tmp_path), AS_OF)
    staged.merge(frame(spark, rows, LANDED_SCHEMA))
    risk.refresh()

    # Insert a duplicated row into a null-keyed group, then shrink that group and remove a customer's only group.
    inserts = [
        transaction("new", txn_date=None, credit_tier=None, amount=None, default_flag=1)
    ] * 2
    updates = [
        transaction(key, txn_date=AS_OF, ingested_at=updated_at)
        for key in ("undated", "moved")
    ]
    for increment, expected_change_count in ((inserts, 2), (updates, 5), ([], 0)):
        previous_version = risk.source.version()
        staged.merge(frame(spark, increment, LANDED_SCHEMA))
        risk.refresh()
        assert (
            risk.source.changes(after=previous_version).count() == expected_change_count
        )
        rows += increment

    rebuilt = stage(frame(spark, rows, LANDED_SCHEMA))
    for as_of in (AS_OF, AS_OF + timedelta(days=60)):
        table = RiskTable(staged, str(tmp_path), as_of)
        table.refresh()
        assert_same_rows(
            table.read(),
            build_default_risk_mart(rebuilt, as_of).drop("mart_updated_at"),
        )


def test_daily_sums_refresh_without_reading_snapshot_and_stay_correct_after_compaction(
    spark, staged, tmp_path
):
    rows = [
        transaction("t1"),
        transaction("t2", amount=None),
        transaction("t3", "c2", txn_date=None, credit_tier=None),
    ]
    risk = RiskTable(staged, str(tmp_path), AS_OF)
    daily_sums = risk.source
    daily_sums.compact_after = 2
    staged.merge(frame(spark, rows, LANDED_SCHEMA))
    risk.refresh()

    # One group keeps its row count but loses its only non-null amount, another is emptied, and both are then restored.
    corrected_at = datetime(2024, 1, 1)
    restored_at = datetime(2024, 2, 1)
    corrected = [
        transaction("t1", amount=None, ingested_at=corrected_at),
        transaction("t3", "c3", ingested_at=corrected_at),
    ] * 2
    restored = [row | {"ingested_at": restored_at} for row in rows]
    staged.merge(frame(spark, corrected, LANDED_SCHEMA))

    # Temporarily corrupt the daily sums snapshot so that any attempt to read it fails.
    backups = {
        file: file.read_bytes()
        for file in Path(daily_sums.path, "snapshots").glob("*/*.parquet")
    }
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    daily_sums.refresh()
    for file, content in backups.items():
        file.write_bytes(content)
    changes = records(daily_sums.changes(after=1), "customer_id", SIGN_COLUMN)
    expected = [("c1", -1, 2, 10), ("c1", 1, 2, 0), ("c2", -1, 1, 10), ("c3", 1, 1, 10)]
    assert [
        (row["customer_id"], row[SIGN_COLUMN], row["rows"], row["spend"])
        for row in changes
    ] == expected

    def assert_refresh_matches_rebuild(landed):
        risk.refresh()
        assert_same_rows(
            risk.read(),
            build_default_risk_mart(
                stage(frame(spark, landed, LANDED_SCHEMA)), AS_OF
            ).drop("mart_updated_at"),
        )

    assert_refresh_matches_rebuild(rows + corrected)
    staged.merge(frame(spark, [*restored, transaction(None, "c4")], LANDED_SCHEMA))
    assert_refresh_matches_rebuild(restored)
    assert len(list(Path(daily_sums.path, "snapshots").iterdir())) == 2
    assert {row["customer_id"]: row["rows"] for row in records(daily_sums.read())} == {
        "c1": 2,
        "c2": 1,
    }


def test_finding_affected_buckets_adds_no_extra_scan(spark, staged, tmp_path):
    rows = [transaction("t1"), transaction("t2", "c2", txn_date=None)]
    customers = CustomerTable(staged, str(tmp_path / "customers"))
    staged.merge(frame(spark, rows, LANDED_SCHEMA))
    customers.refresh()

    reassigned = [
        transaction(
            " T2", "c3", amount=None, credit_tier=None, ingested_at=datetime(2024, 1, 1)
        )
    ] * 2
    for increment in ([*reassigned, transaction(None, "c4")], []):
        instrumented_df, rows_read = with_read_counter(
            frame(spark, increment, LANDED_SCHEMA)
        )
        staged.merge(instrumented_df)
        assert rows_read.value == 2 * len(increment)
        customers.refresh()
    assert customers.changes(after=2).isEmpty()
    assert_same_rows(
        customers.read(),
        summarise_customers(stage(frame(spark, rows + reassigned, LANDED_SCHEMA))),
    )

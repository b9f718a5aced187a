import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.types import StructType

from ledgerloom.plans.ingest import ingest
from ledgerloom.plans.nightly import build_portfolio_summary, run_nightly
from ledgerloom.plans.reconciliation import ReconciliationError, reconcile
from ledgerloom.quality.gate import ShortBatchError
from ledgerloom.sources.landing import (
    LandingError,
    LandingTable,
    append_to_database,
    overwrite_folder,
    quarantine,
    read_delivery,
)
from ledgerloom.sources.schemas import INCOMING_SCHEMA, LANDED_SCHEMA
from ledgerloom.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    delivered,
    frame,
    records,
    transaction,
    write_parquet_file,
)


@pytest.fixture
def source(tmp_path):
    """Write three four-row batches, each with one invalid row and one duplicate, plus a single-row batch."""
    rows = [
        delivered(prefix and f"{prefix}{day}", day)
        for day in (1, 2, 4)
        for prefix in ("a", "b", "b", None)
    ]
    return write_parquet_file(
        tmp_path / "source.parquet", [*rows, delivered("short", 3)], INCOMING_SCHEMA
    )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingTable(spark, str(tmp_path / "landing"))


def landed_ids(table):
    return sorted(row["transaction_id"] for row in records(table.read()))


def file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


ALL_IDS = ["a1", "a2", "a4", "b1", "b1", "b2", "b2", "b4", "b4"]


def test_new_table_is_empty_with_landed_schema(landing):
    landing.create()
    landing.create()
    assert landing.read().schema == LANDED_SCHEMA
    assert landing.read().count() == 0


def test_append_matches_columns_by_name_and_sets_ingested_at(spark, landing):
    row = {
        "AMOUNT": 5.0,
        "TXN_DATE": date(2024, 1, 1),
        "Customer_Id": "c",
        "transaction_id": "t",
    }
    input_df = frame(
        spark,
        [row],
        "AMOUNT double, TXN_DATE date, Customer_Id string, transaction_id string",
    )
    assert [
        landing.append(input_df),
        landing.append(input_df, "x"),
        landing.append(input_df, "x"),
    ] == [1, 1, 0]
    rows = records(landing.read())
    assert [(r["customer_id"], r["amount"], r["channel"]) for r in rows] == [
        ("c", 5.0, None)
    ] * 2
    assert all(r["ingested_at"] > datetime(2024, 1, 1) for r in rows)


def test_rejects_input_missing_required_column(spark, landing, tmp_path):
    partial_schema = StructType(
        [field for field in INCOMING_SCHEMA if field.name != "amount"]
    )
    with pytest.raises(ValueError, match="amount"):
        landing.append(frame(spark, [delivered()], partial_schema))
    with pytest.raises(ValueError, match="amount"):
        ingest(
            write_parquet_file(
                tmp_path / "partial.parquet", [delivered()], partial_schema
            ),
            landing,
            1,
        )
    assert not Path(landing.path).exists()


def test_rejects_path_traversal_in_load_id(spark, landing):
    with pytest.raises(ValueError, match="load id"):
        landing.append(
            frame(spark, [delivered()], INCOMING_SCHEMA), "x/../../elsewhere"
        )


def test_read_delivery_matches_columns_case_insensitively(spark, source, tmp_path):
    source_df = read_delivery(spark, source)
    path = str(tmp_path / "upper")
    source_df.toDF(*[name.upper() for name in INCOMING_SCHEMA.names]).write.parquet(
        path
    )
    assert_same_rows(read_delivery(spark, path), source_df)


def test_failed_append_raises_and_leaves_table_unchanged(spark, source, landing):
    landing.append(frame(spark, [delivered("kept")], INCOMING_SCHEMA))
    failing_df = read_delivery(spark, source).withColumn(
        "channel", raise_error(lit("disk trouble")).cast("string")
    )
    with pytest.raises(PySparkException, match="disk trouble"):
        landing.append(failing_df)
    assert landed_ids(landing) == ["kept"]


def test_undersized_batch_is_skipped_without_blocking_others(spark, source, landing):
    report = records(ingest(source, landing, min_rows=4), "batch_date")
    assert [
        (r["passed"], r["loaded_rows"], r["rejected_rows"], r["staged_rows"])
        for r in report
    ] == [
        (True, 3, 1, 2),
        (True, 3, 1, 4),
        (False, 0, 0, 4),
        (True, 3, 1, 6),
    ]
    assert spark.read.parquet(landing.quarantine_path).count() == 3
    assert spark.table("stage_transactions").count() == 6


def test_strict_ingest_raises_before_writing(source, landing):
    with pytest.raises(ShortBatchError, match="minimum of 4: 2024-01-03 has 1 rows"):
        ingest(source, landing, min_rows=4, strict=True)
    assert not Path(landing.path).exists()


@pytest.mark.parametrize("last_day", [1, 2])
def test_retry_completes_interrupted_ingest(spark, source, landing, tmp_path, last_day):
    def interrupt_ingest(batch_date):
        if batch_date.day == last_day:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        ingest(source, landing, 4, on_landed=interrupt_ingest)
    # An interrupted write can also leave an orphaned part file behind.
    uncommitted_file = next(Path(landing.path).rglob("load=2024-01-04_*/*.parquet"))
    shutil.copy(uncommitted_file, uncommitted_file.with_name("part-stray.parquet"))
    assert landed_ids(landing) == [
        txn_id for txn_id in ALL_IDS if int(txn_id[1]) <= last_day
    ]

    ingest(source, landing, 4)
    assert landed_ids(landing) == ALL_IDS
    assert spark.read.parquet(landing.quarantine_path).count() == 3

    mtimes_before_rerun = file_mtimes(tmp_path)
    ingest(source, landing, 4)
    assert file_mtimes(tmp_path) == mtimes_before_rerun


def test_late_arriving_file_is_loaded_exactly_once(spark, landing, tmp_path):
    def write_source_file(name, valid_count, invalid_count):
        rows = [delivered(f"{name}{n}") for n in range(valid_count)] + [
            delivered(None)
        ] * invalid_count
        write_parquet_file(tmp_path / "in" / f"{name}.parquet", rows, INCOMING_SCHEMA)

    def run_ingest():
        (report,) = records(ingest(str(tmp_path / "in"), landing, min_rows=20))
        assert (
            report["rejected_rows"]
            == spark.read.parquet(landing.quarantine_path).count()
        )
        return report["delivered_rows"], report["loaded_rows"], report["rejected_rows"]

    write_source_file("early", 25, 1)
    assert run_ingest() == (26, 25, 1)
    write_source_file("late", 3, 2)
    assert [run_ingest(), run_ingest()] == [(31, 28, 3)] * 2
    assert len(set(landed_ids(landing))) == 28


def test_landing_table_validates_paths_and_persists_history_location(
    spark, landing, source, tmp_path
):
    with pytest.raises(LandingError, match="no landing table"):
        landing.read()
    with pytest.raises(LandingError, match="no history"):
        LandingTable(spark, landing.path, str(tmp_path / "mistyped")).create()
    LandingTable(
        spark,
        landing.path,
        write_parquet_file(
            tmp_path / "old.parquet", [transaction("old")], LANDED_SCHEMA
        ),
    ).create()
    assert landed_ids(landing) == ["old"]
    with pytest.raises(LandingError, match="history of"):
        LandingTable(spark, landing.path, source).read()


def test_reconcile_assigns_one_status_per_row_and_detects_duplicate_load(
    spark, tmp_path
):
    old_row = transaction("old", txn_date=date(2024, 1, 1), amount=1.0)
    landing = LandingTable(
        spark,
        str(tmp_path / "landing"),
        write_parquet_file(tmp_path / "old.parquet", [old_row], LANDED_SCHEMA),
    )
    new_row = delivered("new", amount=2.0)
    rows = [
        delivered("OLD", amount=1.0),
        new_row,
        new_row,
        delivered("fixed", amount=4.0),
        delivered(None, amount=8.0),
    ]
    rows += [
        new_row | {"batch_date": date(2024, 1, 2)},
        delivered("short", 3, amount=16.0),
    ]
    rows.append(
        delivered("fixed", 2, amount=float("nan"), ingested_at=datetime(2024, 1, 2))
    )
    source = write_parquet_file(tmp_path / "source.parquet", rows, INCOMING_SCHEMA)
    output_path = str(tmp_path / "out")
    actual = {
        (row.batch_date.day, row.fate): row[2:]
        for row in reconcile(source, landing, output_path, 2).collect()
    }
    assert actual == {
        (1, "repeated"): (2, 3, 0),
        (1, "staged"): (1, 2, 0),
        (1, "superseded"): (1, 4, 0),
        (1, "rejected"): (1, 8, 0),
        (2, "repeated"): (1, 2, 0),
        (2, "staged"): (1, 0, 1),
        (3, "held_back"): (1, 16, 0),
    }
    landed_file = next(Path(landing.path).glob("load=2024-01-02_*/*.parquet"))
    shutil.copy(landed_file, landed_file.with_name("part-copy.parquet"))
    with pytest.raises(
        ReconciliationError, match="the landed rows of 2024-01-02 differ"
    ):
        reconcile(source, landing, output_path, 2)


def test_quarantine_is_idempotent(spark, source, tmp_path):
    counts = [
        quarantine(read_delivery(spark, source), str(tmp_path / "rejects")).count()
        for _ in range(2)
    ]
    assert counts == [3, 3]


def test_overwrite_replaces_data_and_schema(spark, source, tmp_path):
    output_dir = str(tmp_path / "new" / "folder")
    source_df = read_delivery(spark, source)
    assert [
        overwrite_folder(spark.range(5), output_dir),
        overwrite_folder(source_df, output_dir),
    ] == [5, 13]
    assert_same_rows(spark.read.parquet(output_dir), source_df)


def test_jdbc_sink_receives_only_valid_rows(spark, source, monkeypatch):
    calls = []

    def mock_jdbc(writer, *args, **options):
        calls.append((writer._df, options))
        writer.save(format="noop", mode="append")

    monkeypatch.setattr(DataFrameWriter, "jdbc", mock_jdbc)
    # The JDBC URL is a placeholder; no connection is opened.
    assert (
        append_to_database(
            read_delivery(spark, source), "jdbc:example:landing", "transactions"
        )
        == 10
    )
    ((written_df, options),) = calls
    assert (written_df.columns, written_df.count(), options["mode"]) == (
        LANDED_SCHEMA.names,
        10,
        "append",
    )
    assert (
        "merchant_category VARCHAR(64)"
        in options["properties"]["createTableColumnTypes"]
    )


def test_nightly_run_is_idempotent(spark, source, landing, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "nightly")
    expected = build_portfolio_summary(
        run_nightly(source, landing, warehouse, 4, date(2024, 1, 8)).models
    ).toArrow()
    rerun = run_nightly(source, landing, warehouse, 4, date(2024, 1, 8))
    assert_same_rows(build_portfolio_summary(rerun.models), expected)
    assert landed_ids(landing) == ALL_IDS

    report = records(spark.read.parquet(f"{warehouse.root}/quality_report"))
    assert len(report) == 31
    failed_checks = [
        (r["table_name"], r["rule"], r["failures"]) for r in report if not r["passed"]
    ]
    assert failed_checks == [("landed_transactions", "unique", 3)]
    assert not rerun.quality.passed

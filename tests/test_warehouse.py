"""Tests that a build replaces all of its tables atomically, even if interrupted at any step."""

import shutil
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException

from ledgerloom.forecasting import release
from ledgerloom.forecasting.backtest import Backtest
from ledgerloom.marts.changes import last_rebuild_changes
from ledgerloom.marts.publishing import (
    CHURN_MART,
    HISTORY_MART,
    MARTS,
    RISK_MART,
    publish,
)
from ledgerloom.sources.landing import LandingTable
from ledgerloom.sources.schemas import LANDED_SCHEMA
from ledgerloom.sources.warehouse import Warehouse, WarehouseError
from tests.support import (
    executed_plan,
    frame,
    records,
    make_series_set,
    transaction,
    weekly_pattern,
)

AS_OF = date(2023, 12, 31)


def with_failure_after(warehouse, last_step):
    def inject_failure(step):
        if step == last_step:
            raise InterruptedError(step)

    return replace(warehouse, on_step=inject_failure)


def read_published_rows(warehouse, tables, reader):
    """Return each table's rows, asserting that catalog reads match direct file reads."""
    catalog_rows = {
        name: sorted(reader.table(warehouse.table_name(name)).collect(), key=repr)
        for name in tables
    }
    assert catalog_rows == {
        name: sorted(warehouse.read(name).collect(), key=repr) for name in tables
    }
    return catalog_rows


def assert_atomic_publish(warehouse, tables, rebuild, monkeypatch):
    """Assert that a rebuild replaces all tables atomically and return the new rows.

    Failures trigger no cleanup, so reading after each step shows the state a failure there would leave.
    """
    monkeypatch.setattr(
        "ledgerloom.sources.warehouse.side_by_side",
        lambda _, *steps: [step() for step in steps],
    )
    reader, states = warehouse.spark.newSession(), {}
    old_rows = read_published_rows(warehouse, tables, reader)
    rebuild(
        replace(
            warehouse,
            on_step=lambda step: states.update(
                {step: read_published_rows(warehouse, tables, reader)}
            ),
        )
    )
    new_rows = read_published_rows(warehouse, tables, reader)
    assert all(old_rows[name] != new_rows[name] for name in tables)
    assert list(states.values()) == [old_rows] * (2 * len(tables) + 1) + [new_rows] * (
        len(tables) + 1
    )
    return new_rows


def publish_number(warehouse, value, tables="ab"):
    return warehouse.publish_tables(
        dict.fromkeys(tables, lambda: warehouse.spark.range(value, value + 1))
    )


def make_landing_table(spark, rows):
    landing = LandingTable.scratch(spark)
    landing.append(frame(spark, rows, LANDED_SCHEMA))
    return landing


def test_failure_at_any_step_leaves_consistent_build_and_next_run_recovers(spark):
    warehouse = Warehouse.scratch(spark)
    reader = spark.newSession()

    def publish_build(target, value):
        return target.publish_tables(
            dict.fromkeys("ab", lambda: spark.range(value, value + 1))
        )

    warehouse.publish_table("other", spark.range(1))
    publish_build(warehouse, expected := 0)
    steps = [
        "stored a",
        "prepared a",
        "prepared b",
        "ready",
        "committed",
        "prepared a",
        "settled a",
        "ready",
    ]
    for value, step in enumerate(steps, 1):
        with pytest.raises(InterruptedError):
            publish_build(with_failure_after(warehouse, step), value)
        expected = value if step in ("committed", "settled a") else expected
        assert read_published_rows(warehouse, ["a", "b", "other"], reader) == {
            "a": [(expected,)],
            "b": [(expected,)],
            "other": [(0,)],
        }

    published_df = publish_build(warehouse, 99)["a"]
    assert read_published_rows(warehouse, "ab", reader) == {"a": [(99,)], "b": [(99,)]}
    assert executed_plan(published_df).count("FileScan") == 1
    assert (warehouse.builds(), warehouse.builds_of("other")) == ([1, 2, 7, 9, 11], [1])
    assert (len(warehouse.superseded("a")), warehouse.superseded("other")) == (9, [])
    assert warehouse.snapshot(7)["a"].collect() == [(5,)]
    with pytest.raises(WarehouseError, match="Build 3"):
        warehouse.snapshot(3)


def test_failed_initial_build_publishes_nothing(spark):
    warehouse = Warehouse.scratch(spark)
    with pytest.raises(InterruptedError):
        with_failure_after(warehouse, "ready").publish_table("a", spark.range(3))
    with pytest.raises(WarehouseError, match="not been published"):
        warehouse.read("a")
    with pytest.raises(PySparkException, match="Not published"):
        spark.table(warehouse.table_name("a")).count()


def test_table_stays_readable_during_schema_change_in_new_catalog(spark):
    original_warehouse = Warehouse.scratch(spark)
    original_warehouse.publish_table(
        "a", spark.sql("select 1 as widened, 2 as retyped, 3 as dropped")
    )
    warehouse = replace(
        original_warehouse, database=f"{original_warehouse.database}_later"
    )
    evolved_df = spark.sql("select 4L as widened, array(5) as retyped, 6 as added")
    for step, expected in [
        ("ready", (1, "2", 3, None)),
        ("committed", (4, "[5]", None, 6)),
    ]:
        with pytest.raises(InterruptedError):
            with_failure_after(warehouse, step).publish_table("a", evolved_df)
        assert spark.table(warehouse.table_name("a")).collect() == [expected]
    assert (
        records(warehouse.publish_table("a", evolved_df))
        == records(warehouse.read("a"))
        == records(evolved_df)
    )


@pytest.mark.parametrize(
    "step", ["stored a", "prepared a", "ready", "committed", "settled a"]
)
def test_stale_writer_cannot_overwrite_newer_build(spark, monkeypatch, step):
    monkeypatch.setattr(
        "ledgerloom.sources.warehouse.side_by_side",
        lambda _, *steps: [step() for step in steps],
    )
    warehouse = Warehouse.scratch(spark)
    publish_number(warehouse, 1)
    stale_writer = replace(
        warehouse,
        on_step=lambda current_step: current_step == step
        and publish_number(warehouse, 3),
    )
    if committed := step in ("committed", "settled a"):
        assert publish_number(stale_writer, 2)["b"].collect() == [(2,)]
    else:
        with pytest.raises(WarehouseError, match="Build 2 .* overtaken"):
            publish_number(stale_writer, 2)
    assert read_published_rows(warehouse, "ab", spark.newSession()) == {
        "a": [(3,)],
        "b": [(3,)],
    }
    assert warehouse.builds() == ([1, 2, 3] if committed else [1, 3])


def test_restore_is_atomic_and_zero_copy_and_retains_restored_files(spark, monkeypatch):
    warehouse = Warehouse.scratch(spark)
    for value, tables in enumerate(["c", "ab", "ab", "c"], 1):
        publish_number(warehouse, value, tables)
    monkeypatch.setattr(
        "ledgerloom.sources.warehouse.side_by_side",
        lambda _, *steps: [step() for step in steps],
    )
    reader, states = spark.newSession(), []
    replace(
        warehouse,
        on_step=lambda _: states.append(read_published_rows(warehouse, "abc", reader)),
    ).restore(2)
    assert states == [
        {"a": [(n,)], "b": [(n,)], "c": [(4,)]} for n in (3, 3, 3, 2, 2, 2)
    ]
    assert warehouse.history() == {
        1: ["c"],
        2: ["a", "b"],
        3: ["a", "b"],
        4: ["c"],
        5: ["a", "b"],
    }

    assert warehouse.superseded("a", keep=2) == []
    (rolled_back_path,) = warehouse.superseded("a")
    assert rolled_back_path.endswith("a/build-3")
    shutil.rmtree(rolled_back_path)
    with pytest.raises(WarehouseError, match="no longer"):
        warehouse.restore(3)
    assert read_published_rows(warehouse, "abc", reader) == states[-1]


@pytest.mark.parametrize(
    ("step", "expected"), [("ready", [{"old": 1}]), ("committed", [{"new": 2}])]
)
def test_repair_restores_committed_schema_in_existing_and_new_catalogs(
    spark, step, expected
):
    warehouse = Warehouse.scratch(spark)
    warehouse.publish_table("a", spark.sql("select 1 as old"))
    with pytest.raises(InterruptedError):
        with_failure_after(warehouse, step).publish_table(
            "a", spark.sql("select 2 as new")
        )
    for target in (
        warehouse,
        replace(warehouse, database=f"{warehouse.database}_later"),
    ):
        target.repair()
        assert records(spark.newSession().table(target.table_name("a"))) == expected


def test_marts_are_published_atomically(spark, monkeypatch):
    warehouse = Warehouse.scratch(spark)
    landing = make_landing_table(spark, [transaction()])
    publish(landing, warehouse, AS_OF)
    landing.append(frame(spark, [transaction("t2", "c2")], LANDED_SCHEMA))
    new_rows = assert_atomic_publish(
        warehouse, MARTS, lambda target: publish(landing, target, AS_OF), monkeypatch
    )
    assert len({row.mart_updated_at for rows in new_rows.values() for row in rows}) == 1


def test_withholding_series_removes_its_forecasts_atomically(spark, monkeypatch):
    warehouse = Warehouse.scratch(spark)
    series = make_series_set(spark, weekly_pattern(60, noise=1))

    def run_release(target, threshold=0.0):
        release.release_forecasts(series, target, threshold, backtest=Backtest(1, 7))

    run_release(warehouse, threshold=0.5)
    tables = [
        release.FOLDS_TABLE,
        release.WITHHELD_TABLE,
        release.FORECASTS_TABLE,
        release.SERIES_TABLE,
    ]
    new_rows = assert_atomic_publish(warehouse, tables, run_release, monkeypatch)
    assert (
        len(new_rows[release.WITHHELD_TABLE]),
        new_rows[release.FORECASTS_TABLE],
    ) == (1, [])


def test_last_rebuild_changes_lists_changed_rows_and_columns(spark):
    warehouse = Warehouse.scratch(spark)
    unchanged_txn = transaction("t1", "a", amount=50.0)
    publish(
        make_landing_table(
            spark, [unchanged_txn, transaction("t2", "b"), transaction("t3", "gone")]
        ),
        warehouse,
        AS_OF,
    )
    with pytest.raises(WarehouseError, match="not been rebuilt"):
        last_rebuild_changes(warehouse)
    updated_txn = transaction(
        "t2", "b", amount=20.0, credit_tier=None, ltv_segment=None
    )
    publish(
        make_landing_table(
            spark, [unchanged_txn, updated_txn, transaction("t4", "new")]
        ),
        warehouse,
        AS_OF,
    )
    changes = {
        (row.mart, row.customer_id): row[3:]
        for row in last_rebuild_changes(warehouse).collect()
    }
    assert changes == {
        **{(mart, "gone"): ("deleted", []) for mart in MARTS},
        **{(mart, "new"): ("inserted", []) for mart in MARTS},
        (RISK_MART, "b"): ("updated", ["dominant_credit_tier", "total_spend"]),
        (CHURN_MART, "b"): ("updated", ["monetary", "current_ltv_segment"]),
        (HISTORY_MART, "b"): ("updated", ["ltv_segment"]),
    }

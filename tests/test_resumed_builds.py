"""Tests that a retry publishes an interrupted build's completed output only if its inputs and options are unchanged."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from ledgerloom.marts.publishing import MARTS, RISK_MART, publish
from ledgerloom.reporting import AS_OF
from ledgerloom.sources.landing import LandingTable
from ledgerloom.sources.schemas import LANDED_SCHEMA
from ledgerloom.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    frame,
    records,
    transaction,
    write_parquet_file,
)
from tests.test_warehouse import publish_number, read_published_rows, with_failure_after


def publish_resumable(landing, warehouse, as_of=AS_OF, **options):
    return publish(
        landing, warehouse, as_of, layers=["marts"], resumable=True, **options
    )


def refuse(*_):
    raise RuntimeError("Refused")


def interrupt_publish_at(step, warehouse, audit=None):
    with pytest.raises((InterruptedError, RuntimeError)):
        with_failure_after(warehouse, step).publish_tables(
            dict.fromkeys("ab", lambda: warehouse.spark.range(7, 8)), audit, "day"
        )


@pytest.mark.parametrize("copies", [0, 2])
def test_retry_rebuilds_only_if_inputs_changed(spark, tmp_path, monkeypatch, copies):
    rows = [
        transaction("t1"),
        transaction("t2", None),
        transaction(None, "c2", amount=None, credit_tier=None),
    ] * copies
    history_path = tmp_path / "old ledger" / "history.parquet"
    landing = LandingTable.scratch(
        spark, write_parquet_file(history_path, rows, LANDED_SCHEMA)
    )
    warehouse = Warehouse.scratch(spark)
    expected = publish(landing, Warehouse.scratch(spark), AS_OF, layers=["marts"])
    with pytest.raises(InterruptedError):
        publish_resumable(landing, with_failure_after(warehouse, "ready"))

    monkeypatch.setattr("ledgerloom.marts.publishing.stage_in_place", refuse)
    for overrides in (
        {"as_of": date(2024, 1, 8)},
        {"built_at": datetime(2024, 1, 1)},
        {"staged_copies": True},
    ):
        with pytest.raises(RuntimeError, match="Refused"):
            publish_resumable(landing, warehouse, **overrides)
    with pytest.raises(InterruptedError):
        publish_resumable(landing, with_failure_after(warehouse, "ready"))
    marts = publish_resumable(LandingTable(spark, landing.path), replace(warehouse))
    assert warehouse.history() == {3: sorted(MARTS)}
    assert warehouse.superseded(RISK_MART) == []
    for name in MARTS:
        assert_same_rows(
            marts[name].drop("mart_updated_at"), expected[name].drop("mart_updated_at")
        )


@pytest.mark.parametrize("in_place", [False, True])
def test_marts_include_rows_arriving_after_interruption(spark, tmp_path, in_place):
    history_path = tmp_path / "history.parquet"
    warehouse = Warehouse.scratch(spark)
    landing = LandingTable.scratch(
        spark,
        write_parquet_file(history_path, [transaction("t1", "c1")], LANDED_SCHEMA),
    )
    with pytest.raises(InterruptedError):
        publish_resumable(landing, with_failure_after(warehouse, "ready"))
    updated_rows = [transaction("t1", "c2", ingested_at=datetime(2023, 12, 3))]
    if in_place:
        write_parquet_file(history_path, updated_rows, LANDED_SCHEMA)
    else:
        landing.append(frame(spark, updated_rows, LANDED_SCHEMA))
    assert [
        row["customer_id"]
        for row in records(publish_resumable(landing, warehouse)[RISK_MART])
    ] == ["c2"]


def test_resumes_only_complete_audited_uncommitted_builds(spark, tmp_path):
    warehouse = replace(Warehouse.scratch(spark), root=str(tmp_path))
    publish_number(warehouse, 1)
    original_rows = read_published_rows(warehouse, "ab", spark)
    interrupt_publish_at("ready", warehouse)
    Path(warehouse.root, "marts", "a", "build-2").rename(tmp_path / "archived")
    interrupt_publish_at("stored a", warehouse)
    interrupt_publish_at("ready", warehouse, audit=refuse)
    assert warehouse.resume("day") == {}

    interrupt_publish_at("ready", warehouse)
    assert warehouse.resume("another day") == {}
    with pytest.raises(RuntimeError, match="Refused"):
        warehouse.resume("day", refuse)
    assert read_published_rows(warehouse, "ab", spark) == original_rows
    assert records(warehouse.resume("day")["a"]) == [{"id": 7}]
    assert warehouse.resume("day") == {}

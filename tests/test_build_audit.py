"""Tests that builds failing their audit are never published and that audit reports record the cause."""

from datetime import date

import pytest

from ledgerloom.cli import main
from ledgerloom.marts import publishing, staging
from ledgerloom.marts.publishing import (
    CHURN_MART,
    HISTORY_MART,
    MARTS,
    RISK_MART,
    publish,
)
from ledgerloom.quality.builds import (
    MART_LABEL_SPECS,
    Limits,
    MartAudit,
    compare_builds,
)
from ledgerloom.quality.rules import QualityError
from ledgerloom.sources.warehouse import Warehouse, WarehouseError
from tests.support import executed_plan, frame, transaction
from tests.test_warehouse import make_landing_table, publish_number, read_published_rows

AS_OF = date(2023, 12, 31)


def make_marts(spark, *labels):
    """Build the three marts from customer-to-label mappings, adding an expired history row for each customer."""
    marts = {}
    for mart, labels_by_customer in zip(MARTS, labels, strict=True):
        column = MART_LABEL_SPECS[mart][1]
        rows = [
            {"customer_id": customer_id, column: label, "is_current": True}
            for customer_id, label in labels_by_customer.items()
        ]
        rows += [
            row | {column: "earlier", "is_current": False}
            for row in rows
            if mart == HISTORY_MART
        ]
        marts[mart] = frame(
            spark, rows, f"customer_id string, {column} string, is_current boolean"
        )
    return marts


def customers(spark, count):
    return make_landing_table(
        spark, [transaction(f"t{n}", f"c{n}") for n in range(count)]
    )


def test_compare_builds_counts_affected_customers_per_check(spark):
    before = make_marts(spark, *[{"a": "x", "b": "x", "c": None, "d": None}] * 3)
    after = make_marts(
        spark,
        {"a": "x", "b": "y", "c": None, "d": "x"},
        {"a": "x", "b": "x", "c": None, "e": "x"},
        {},
    )
    report = compare_builds(
        before, after, Limits(missing=0.2, lost=0.25, relabelled=0.49)
    )
    assert {
        row[:2]: (row.affected, row.customers, row.share, row.passed)
        for row in report.collect()
    } == {
        (RISK_MART, "missing"): (1, 5, 0.2, True),
        (RISK_MART, "lost"): (0, 4, 0, True),
        (RISK_MART, "relabelled"): (2, 4, 0.5, False),
        (CHURN_MART, "missing"): (1, 5, 0.2, True),
        (CHURN_MART, "lost"): (1, 4, 0.25, True),
        (CHURN_MART, "relabelled"): (0, 3, 0, True),
        (HISTORY_MART, "missing"): (5, 5, 1, False),
        (HISTORY_MART, "lost"): (4, 4, 1, False),
        (HISTORY_MART, "relabelled"): (0, 0, None, True),
    }


def test_compare_builds_passes_first_or_empty_build_and_shuffles_once(spark):
    populated = make_marts(spark, *[{"a": "x"}] * 3)
    empty = make_marts(spark, {}, {}, {})
    for before, after in (({}, populated), ({}, empty), (empty, populated)):
        assert [row.passed for row in compare_builds(before, after).collect()] == [
            True
        ] * 9
    plan = executed_plan(compare_builds(populated, populated))
    assert (
        plan.count("Exchange hashpartitioning"),
        "Join" in plan,
        "SortAggregate" in plan,
    ) == (1, False, False)


def test_audit_receives_both_builds_and_failure_leaves_catalog_unchanged(spark):
    def failing_audit(build, *table_sets):
        audit_args.extend(
            [
                build,
                *(
                    {name: df.first().id for name, df in tables.items()}
                    for tables in table_sets
                ),
            ]
        )
        raise QualityError

    warehouse = Warehouse.scratch(spark)
    audit_args = []
    publish_number(warehouse, 1)
    with pytest.raises(QualityError):
        warehouse.publish_tables(
            dict.fromkeys("bc", lambda: spark.range(7, 8)), failing_audit
        )
    assert audit_args == [2, {"a": 1, "b": 1}, {"a": 1, "b": 7, "c": 7}]
    assert read_published_rows(warehouse, "ab", spark.newSession()) == {
        "a": [(1,)],
        "b": [(1,)],
    }
    assert executed_plan(spark.table(warehouse.table_name("b"))).count("FileScan") == 1
    assert (
        warehouse.builds(),
        spark.catalog.tableExists(warehouse.table_name("c")),
    ) == ([1], False)


def test_build_superseded_during_audit_is_not_published(spark):
    warehouse = Warehouse.scratch(spark)
    with pytest.raises(WarehouseError, match="overtaken"):
        warehouse.publish_tables(
            {"a": lambda: spark.range(1)}, lambda *_: publish_number(warehouse, 5)
        )
    assert read_published_rows(warehouse, "ab", spark.newSession()) == {
        "a": [(5,)],
        "b": [(5,)],
    }


def test_marts_violating_quality_rule_are_not_published(spark, tmp_path, monkeypatch):
    warehouse = Warehouse.scratch(spark)
    audit = MartAudit(str(tmp_path))
    rate_customers = publishing.rate_customers
    monkeypatch.setattr(
        publishing,
        "rate_customers",
        lambda *args: rate_customers(*args).union(rate_customers(*args)),
    )
    with pytest.raises(
        QualityError, match=r"default_risk_mart.customer_id unique \(4\)"
    ):
        publish(customers(spark, 4), warehouse, AS_OF, audit=audit)
    assert warehouse.builds() == []
    assert (
        spark.read.parquet(audit.rules_path).where("NOT passed AND build = 1").count()
        == 1
    )


def test_guarded_publish_keeps_previous_marts_when_customer_loss_exceeds_threshold(
    spark,
):
    warehouse = Warehouse.scratch(spark)
    full_landing = customers(spark, 4)
    half_landing = customers(spark, 2)
    target_args = [
        "--warehouse",
        warehouse.root,
        "--database",
        warehouse.database,
        "--staging",
        warehouse.staging,
    ]

    def publish_with_guard(landing, *options):
        exit_code = main(
            ["publish", "--landing", landing.path, *target_args, "--guard", *options],
            spark,
        )
        return exit_code, {
            len(rows)
            for rows in read_published_rows(
                warehouse, MARTS, spark.newSession()
            ).values()
        }

    assert [publish_with_guard(full_landing), publish_with_guard(half_landing)] == [
        (0, {4}),
        (1, {4}),
    ]
    assert publish_with_guard(
        half_landing, "--max-lost", "0.5", "--max-relabelled", "1"
    ) == (0, {2})
    loss_checks = (
        spark.read.parquet(f"{warehouse.root}/audits/comparison")
        .where("check_name = 'lost'")
        .collect()
    )
    assert {(row.build, row.affected, row.passed) for row in loss_checks} == {
        (1, 0, True),
        (2, 2, False),
        (3, 2, True),
    }


def test_audited_build_sorts_only_candidate_duplicates(spark, tmp_path, monkeypatch):
    keep_first, row_counts = staging.keep_first, []
    monkeypatch.setattr(
        staging,
        "keep_first",
        lambda df, *args: row_counts.append(df.count()) or keep_first(df, *args),
    )
    landing = make_landing_table(
        spark, [transaction(f"t{n % 200}", f"c{n % 200}") for n in range(203)]
    )
    marts = publish(
        landing,
        Warehouse.scratch(spark),
        AS_OF,
        layers=["marts"],
        audit=MartAudit(str(tmp_path)),
    )
    assert len(row_counts) == 1 and 6 <= row_counts[0] < 20
    assert [marts[mart].count() for mart in MARTS] == [200] * 3

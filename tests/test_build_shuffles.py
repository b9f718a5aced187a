"""Tests that mart builds minimise shuffles and return the same rows as the reference implementations."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ledgerloom.marts.customers import materialize_customers, summarise_customers
from ledgerloom.marts.risk import trailing_window_measures
from ledgerloom.marts.staging import stage, stage_in_place
from ledgerloom.reporting import AS_OF
from ledgerloom.session import materialize
from ledgerloom.sources.schemas import LANDED_SCHEMA
from tests.support import (
    assert_same_rows,
    executed_plan,
    frame,
    with_read_counter,
    records,
    transaction,
)


@pytest.mark.parametrize("filter_words", [1, 1000])
def test_stage_in_place_matches_stage_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr("ledgerloom.operators.dedupe.MAX_FILTER_WORDS", filter_words)
    rows = [transaction(f"t{n}") for n in range(300)] + [
        transaction("t0"),
        transaction(None),
        transaction(None, "c2"),
    ]
    rows += [
        transaction(f" T{n}", "moved", ingested_at=datetime(2023 + n % 2, 1, 1))
        for n in range(60)
    ]
    landed = frame(spark, rows, LANDED_SCHEMA)
    staged = stage_in_place(landed)
    assert "Exchange hashpartitioning" not in executed_plan(staged)
    assert_same_rows(staged, stage(landed))


def test_latest_segment_ties_are_broken_by_transaction_id(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.operators.joins.CROWDED_SHARE", 0.5)
    segments = ("STARTER", "LOYAL", None)
    timestamps = (None, datetime(2023, 12, 2))
    variants = [
        {"ltv_segment": segment, "ingested_at": timestamp}
        for segment in segments
        for timestamp in timestamps
    ]
    rows = [transaction(f"g{n}", "guest", **variants[n % 6]) for n in range(200)]
    rows += [
        transaction(f"n{n}", None, **variant) for n, variant in enumerate(variants)
    ]
    for n in range(36):
        rows += [
            transaction(f"a{n}", f"c{n}", **variants[n // 6]),
            transaction(f"b{n}", f"c{n}", **variants[n % 6]),
        ]
    staged = materialize(stage(frame(spark, rows, LANDED_SCHEMA)))
    measures = trailing_window_measures(AS_OF)
    assert_same_rows(
        materialize_customers(staged, measures), summarise_customers(staged, measures)
    )
    assert materialize_customers(
        stage_in_place(frame(spark, [], LANDED_SCHEMA))
    ).isEmpty()


def test_partition_size_stays_bounded_as_transaction_count_grows(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.operators.joins.CROWDED_SHARE", 0.5)
    monkeypatch.setattr(
        "ledgerloom.marts.customers.TRANSACTIONS_PER_TASK", 100, raising=False
    )
    count = 400 * spark.sparkContext.defaultParallelism
    staged = materialize(
        stage(
            frame(
                spark,
                [transaction(f"t{n}", f"c{n // 2}") for n in range(count)],
                LANDED_SCHEMA,
            )
        )
    )
    customers = materialize_customers(staged)
    partition_totals = records(
        customers.groupBy(spark_partition_id()).agg(
            F.sum("total_transactions").alias("rows")
        )
    )
    assert max(partition["rows"] for partition in partition_totals) < 200
    assert_same_rows(customers, summarise_customers(staged))


def test_partition_sizing_adds_no_extra_scan(spark):
    rows = [transaction(f"t{n}", f"c{n % 7}") for n in range(20)] * 2
    rows += [
        transaction("t20", None),
        transaction(None, "c1", txn_date=None, amount=None, ltv_segment=None),
    ]
    staged = materialize(stage(frame(spark, rows, LANDED_SCHEMA)))
    instrumented_df, rows_read = with_read_counter(staged)
    assert_same_rows(
        materialize_customers(instrumented_df), summarise_customers(staged)
    )
    assert rows_read.value == 3 * staged.count()


def test_table_without_files_yields_no_customers(spark, tmp_path):
    assert materialize_customers(
        stage_in_place(spark.read.schema(LANDED_SCHEMA).parquet(str(tmp_path)))
    ).isEmpty()

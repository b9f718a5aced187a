"""Tests that physical plans and partitioning scale to large, skewed tables."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from ledgerloom.forecasting.backtest import Backtest, Forecaster
from ledgerloom.forecasting.histories import Histories
from ledgerloom.forecasting.series import SeriesSet
from ledgerloom.marts import ltv, risk
from ledgerloom.marts.churn import churn_scores
from ledgerloom.marts.customers import summarise_customers
from ledgerloom.marts.staging import read_staged, stage
from ledgerloom.operators.ranking import RANGE_COLUMN, with_range_ids
from ledgerloom.plans.incremental import StagedTable
from ledgerloom.quality.queries import check_unique
from ledgerloom.reporting import AS_OF, MONTH_ENDS
from ledgerloom.session import materialize, create_scratch_folder, get_shared_folder
from ledgerloom.sources.schemas import LANDED_SCHEMA, READINGS_SCHEMA
from ledgerloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    executed_plan,
    frame,
    readings,
    records,
    make_series_set,
    transaction,
)


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", executed_plan(df)))


def test_staging_partially_deduplicates_before_single_shuffle(spark, awkward_dir):
    staged_df = read_staged(spark, awkward_dir)
    assert count_shuffles(staged_df) == 1
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", executed_plan(staged_df)
    )


def test_mart_plans_avoid_joins_python_udfs_and_single_partitions(spark, awkward_dir):
    staged_df = read_staged(spark, awkward_dir)
    customers_df = summarise_customers(staged_df)
    for mart_df in (
        risk.build_default_risk_mart(staged_df, AS_OF),
        risk.risk_snapshots(staged_df, MONTH_ENDS),
        churn_scores(customers_df, AS_OF),
        ltv.build_imputed_history(customers_df),
    ):
        assert not re.search("Join|Python|SinglePartition", executed_plan(mart_df))


def test_quality_check_prunes_unused_columns(spark, awkward_dir):
    assert "ReadSchema: struct<transaction_id:string>" in executed_plan(
        check_unique(spark, awkward_dir)
    )


def test_hot_key_is_spread_across_range_partitions(spark, many_ranges):
    sizes_df = (
        with_range_ids(
            spark.range(8000).withColumn("value", col("id") * 0), ["value", "id"]
        )
        .groupBy(RANGE_COLUMN)
        .count()
    )
    assert max(row["count"] for row in records(sizes_df)) < 2000


def test_lookup_does_not_shuffle_bucketed_table(
    spark, no_automatic_broadcast, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("ledgerloom.operators.joins.MAX_BROADCAST_KEYS", 0)
    landed_df = read_table(spark, awkward_dir, "landed_transactions")
    StagedTable(spark, str(tmp_path)).merge(landed_df)
    matched_df = StagedTable(spark, str(tmp_path)).lookup(
        landed_df.select("transaction_id")
    )
    assert count_shuffles(matched_df) == 1 and "Bucketed: true" in executed_plan(
        matched_df
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_backtest_fits_both_models_once_after_single_shuffle(spark, awkward_dir):
    forecast_dfs = []

    def forecast_spy(training, horizon):
        forecast_dfs.append(Forecaster.blend().forecast(training, horizon))
        return forecast_dfs[0]

    Backtest().forecasts(
        SeriesSet.from_readings(read_table(spark, awkward_dir, "demand_series")),
        forecast_spy,
    )
    assert count_shuffles(forecast_dfs[0]) == 1
    assert executed_plan(forecast_dfs[0]).count("ArrowEvalPython [_fit") == 1


def test_backtest_gate_scans_readings_once(spark, awkward_dir, tmp_path, monkeypatch):
    plans = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        plans.append(executed_plan(df).partition("Initial Plan")[0])
        return materialized_df

    monkeypatch.setattr("ledgerloom.forecasting.backtest.materialize", materialize_spy)
    Backtest().gate(
        SeriesSet.from_readings(read_table(spark, awkward_dir, "demand_series")),
        str(tmp_path),
    )
    assert [plan.count("FileScan") for plan in plans] == [1]


def test_long_series_is_packed_at_most_one_block_per_row(spark):
    histories = Histories.of(
        make_series_set(spark, range(1000), range(20), block_rows=64)
    )
    summaries = records(histories.long) + records(histories.short)
    assert [(row["n_obs"], len(row["values"])) for row in summaries] == [
        (1000, 64),
        (20, 20),
    ]
    blocks = records(histories.blocks, "block")
    assert max(len(block["values"]) for block in blocks) == 64
    assert [value for block in blocks for value in block["values"]] == list(range(1000))


def test_series_is_classified_as_short_after_deduplication(spark):
    series = SeriesSet.from_readings(
        frame(spark, readings(range(20)) * 50, READINGS_SCHEMA), block_rows=64
    )
    assert series.long is None
    assert [row["y"] for row in records(series.rows, "ds")] == list(range(20))


def test_scratch_folders_are_created_under_shared_folder(spark):
    assert Path(create_scratch_folder(spark, "trial")).parent == Path(
        get_shared_folder(spark)
    )


def test_cluster_without_shared_folder_raises():
    # Stub of a SparkSession running on a cluster.
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_partition_count_scales_with_series_count(spark):
    num_series = 2000 * spark.sparkContext.defaultParallelism
    df = spark.range(2 * num_series).selectExpr(
        "id div 2 as series_id", "date_from_unix_date(id % 2) as ds", "1d as y"
    )
    points_df = SeriesSet.from_readings(df, block_rows=64).short.withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        row["series"]
        for row in records(
            points_df.groupBy("task").agg(expr("count(distinct series_id) series"))
        )
    ]
    assert sum(partition_sizes) == num_series and max(partition_sizes) < 700


def test_risk_snapshot_partition_count_scales_with_output_rows(spark, monkeypatch):
    num_customers = 100 * spark.sparkContext.defaultParallelism
    rows = [
        transaction(f"t{n}", f"c{n}", txn_date=MONTH_ENDS[0])
        for n in range(num_customers)
    ]
    staged_df = stage(frame(spark, rows, LANDED_SCHEMA))
    expected_df = risk.risk_snapshots(staged_df, MONTH_ENDS)
    monkeypatch.setattr(risk, "SNAPSHOT_ROWS_PER_TASK", 800)
    snapshots_df = risk.risk_snapshots(staged_df, MONTH_ENDS)
    partition_sizes = [
        row["count"]
        for row in records(snapshots_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == num_customers * len(MONTH_ENDS)
        and max(partition_sizes) < 1600
    )
    assert_same_rows(snapshots_df, expected_df)
    assert risk.risk_snapshots(staged_df.limit(0), MONTH_ENDS).isEmpty()

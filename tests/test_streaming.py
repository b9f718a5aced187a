from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.reporting import AS_OF, MIN_ROWS
from ledgerloom.sources.schemas import (
    ESTIMATES_SCHEMA,
    LANDED_SCHEMA,
    READINGS_SCHEMA,
    TABLE_SCHEMAS,
)
from ledgerloom.sources.tables import table_path
from ledgerloom.streaming import jobs
from ledgerloom.streaming.feeds import StreamRun, replay_as_stream, read_file_stream
from tests.support import (
    START,
    assert_same_rows,
    frame,
    readings,
    records,
    run_sql_definition,
    transaction,
    write_parquet_file,
)

LATER = datetime(2024, 6, 1)


class InterruptedStreamRun(StreamRun):
    """Fails after the second micro-batch is written, but before Spark commits it to the checkpoint."""

    def start(self, stream, batch_handler, output_mode):
        def process_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped on purpose")

        return super().start(stream, process_then_fail, output_mode)


@pytest.mark.parametrize(
    ("name", "table", "job"),
    [
        ("stream_landing", "incoming_transactions", jobs.land_deliveries),
        (
            "stream_quality_monitor",
            "incoming_transactions",
            partial(jobs.monitor_deliveries, min_rows=MIN_ROWS),
        ),
        (
            "stream_daily_tier_totals",
            "landed_transactions",
            jobs.keep_daily_tier_totals,
        ),
        (
            "stream_default_risk",
            "landed_transactions",
            partial(jobs.keep_default_risk, as_of=AS_OF),
        ),
        ("stream_arima_forecast", "demand_series", jobs.keep_forecasts),
    ],
)
def test_stream_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, name, table, job
):
    def make_stream():
        return replay_as_stream(
            spark,
            table_path(awkward_dir, table),
            TABLE_SCHEMAS[table],
            str(tmp_path / "spool"),
        )

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job(make_stream(), InterruptedStreamRun(str(tmp_path)))
    assert_same_rows(
        job(make_stream(), StreamRun(str(tmp_path))),
        run_sql_definition(awkward_dir, name),
    )
    if name == "stream_landing":
        quarantined_df = spark.read.parquet(str(tmp_path / "landing_quarantine")).drop(
            "increment"
        )
        assert_same_rows(
            quarantined_df, run_sql_definition(awkward_dir, "landing_rejects")
        )


def test_multi_file_table_is_replayed_in_place(spark, tmp_path):
    for i in range(6):
        write_parquet_file(
            tmp_path / "table" / f"{i}.parquet", [transaction(f"t{i}")], LANDED_SCHEMA
        )
    batch_sizes = []
    stream = replay_as_stream(
        spark, str(tmp_path / "table"), LANDED_SCHEMA, str(tmp_path / "spool")
    )
    StreamRun(str(tmp_path)).consume(
        stream, lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    assert batch_sizes == [2, 2, 2]
    assert not (tmp_path / "spool").exists()


def test_tier_total_is_deleted_when_correction_empties_group(spark, tmp_path):
    for i, row in enumerate(
        [transaction(), transaction(credit_tier=None, amount=4.0, ingested_at=LATER)]
    ):
        write_parquet_file(tmp_path / "in" / f"{i}.parquet", [row], LANDED_SCHEMA)
        totals_df = jobs.keep_daily_tier_totals(
            read_file_stream(spark, str(tmp_path / "in"), LANDED_SCHEMA),
            StreamRun(str(tmp_path)),
        )
    assert [
        (row["credit_tier"], row["transactions"], row["spend"])
        for row in records(totals_df)
    ] == [("unknown", 1, 4)]


def test_forecast_is_deleted_when_reading_is_updated_to_null(spark, tmp_path):
    row_counts = []
    for i, rows in enumerate(
        [readings([1, 2, 3]), [readings([None])[0] | {"ingested_at": LATER}]]
    ):
        write_parquet_file(tmp_path / "in" / f"{i}.parquet", rows, READINGS_SCHEMA)
        forecasts_df = jobs.keep_forecasts(
            read_file_stream(spark, str(tmp_path / "in"), READINGS_SCHEMA),
            StreamRun(str(tmp_path)),
        )
        row_counts.append(forecasts_df.count())
    assert row_counts == [30, 0]


def test_alert_is_cleared_when_reading_is_corrected(spark, tmp_path):
    estimate = {
        "series_id": 1,
        "planner": "finance",
        "origin": START,
        "ds": START,
        "yhat": 108.0,
    }
    estimates_df = frame(spark, [estimate], ESTIMATES_SCHEMA)
    alert_mapes = []
    for i, row in enumerate(
        [*readings([54]), readings([100])[0] | {"ingested_at": LATER}]
    ):
        write_parquet_file(tmp_path / "in" / f"{i}.parquet", [row], READINGS_SCHEMA)
        alerts_df = jobs.maintain_alerts(
            read_file_stream(spark, str(tmp_path / "in"), READINGS_SCHEMA),
            estimates_df,
            StreamRun(str(tmp_path)),
        )
        alert_mapes.append([alert["mape"] for alert in records(alerts_df)])
    assert alert_mapes == [[1.0], []]

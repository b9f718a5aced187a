"""Helpers for streaming Parquet files and processing streams in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.session import PARTITIONS_SETTING, with_isolated_session
from ledgerloom.sources import folders
from ledgerloom.sources.tables import read_parquet

BatchHandler = Callable[[DataFrame, int], None]

DEFAULT_MICRO_BATCHES = 3
ROWS_PER_SPOOL_FILE = 500_000
SUMMARY_STATE_PARTITIONS = 2

_SPOOLED = "_SPOOLED"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    spool_dir: str,
    min_batches: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Replay a stored table in at least ``min_batches`` micro-batches to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise it is repartitioned into ``spool_dir``, only
    once, so that a resumed job sees the same files.
    """
    df = read_parquet(spark, path, schema)
    if len(df.inputFiles()) < min_batches:
        if not folders.exists(spark, f"{spool_dir}/{_SPOOLED}"):
            files_per_batch = df.count() // (min_batches * ROWS_PER_SPOOL_FILE) + 1
            df.repartition(min_batches * files_per_batch).write.mode(
                "overwrite"
            ).parquet(spool_dir)
            folders.touch(spark, f"{spool_dir}/{_SPOOLED}")
        df = spark.read.schema(schema).parquet(spool_dir)
        path = spool_dir
    return read_file_stream(
        spark, path, schema, max(len(df.inputFiles()) // min_batches, 1)
    )


@dataclass(frozen=True)
class StreamRun:
    """The output location, checkpoint location and trigger of a streaming job.

    Without ``every``, the job processes the available files and returns. With an interval such as
    "5 minutes" it keeps polling until it is stopped. Either way, a job restarted with the same ``root``
    resumes from its checkpoint.
    """

    root: str
    every: str | None = None

    def path(self, name: str) -> str:
        """Return the directory of one of the job's tables."""
        return f"{self.root}/{name}"

    def consume(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Pass each micro-batch and its batch ID to ``handler``.

        Spark replays an interrupted micro-batch on restart, so ``handler`` must be idempotent.
        """
        _await_termination(self.start(stream, handler, "append"))

    def consume_summary(self, summary: DataFrame, handler: BatchHandler) -> None:
        """Like ``consume``, but pass the complete result of a small aggregation after each micro-batch.

        A stream keeps one state store for each shuffle partition that it was started with. Rows are partially
        aggregated before they reach the state, so a few stores are enough regardless of micro-batch size.
        """
        _await_termination(
            self.start(
                with_isolated_session(
                    summary, {PARTITIONS_SETTING: SUMMARY_STATE_PARTITIONS}
                ),
                handler,
                "complete",
            )
        )

    def start(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str
    ) -> StreamingQuery:
        """Start the streaming query without blocking."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.path("progress")
        )
        return writer.foreachBatch(handler).trigger(**trigger).start()


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Reports of skipped, rejected or failed records, written in full and sampled in job messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.session import create_scratch_folder
from ledgerloom.sources.tables import overwrite_parquet

MAX_SAMPLE_ROWS = 10


def write_report(df: DataFrame, name: str, folder: str | None) -> tuple[DataFrame, str]:
    """Write the report ``name`` to ``folder`` (default: a scratch folder). Returns the stored report and its path."""
    path = f"{folder or create_scratch_folder(df.sparkSession, 'reports')}/{name}"
    return overwrite_parquet(df, path), path


def count_and_format_sample(report_df: DataFrame, path: str) -> tuple[int, str]:
    """Return the row count of ``report_df`` and a message with its first rows and the full report's ``path``."""
    sample_rows = [
        row.asDict(recursive=True)
        for row in report_df.orderBy(*report_df.columns).take(MAX_SAMPLE_ROWS + 1)
    ]
    if len(sample_rows) <= MAX_SAMPLE_ROWS:
        return len(sample_rows), f"{sample_rows}; see {path}"
    return (
        report_df.count(),
        f"{sample_rows[:MAX_SAMPLE_ROWS]} and more; all are in {path}",
    )

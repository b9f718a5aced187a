"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom import definitions
from ledgerloom.forecasting.series import SeriesSet
from ledgerloom.sources.schemas import READINGS_SCHEMA, TABLE_SCHEMAS

START = datetime(2022, 1, 1)


def transaction(
    transaction_id: str = "t1", customer_id: str = "c1", **overrides
) -> dict:
    """Build a synthetic raw transaction row with valid defaults."""
    return {
        "transaction_id": transaction_id,
        "customer_id": customer_id,
        "txn_date": date(2023, 12, 1),
        "amount": 10.0,
        "merchant_category": "transit",
        "channel": "app",
        "credit_tier": "PRIME",
        "default_flag": 0,
        "churn_flag": 0,
        "ltv_segment": "STARTER",
        "ingested_at": datetime(2023, 12, 2),
        **overrides,
    }


def delivered(transaction_id: str | None = "t1", day: int = 1, **overrides) -> dict:
    """Build a transaction row with valid defaults for the batch on the given day of January 2024."""
    return (
        transaction(
            transaction_id,
            batch_date=date(2024, 1, day),
            txn_date=datetime(2024, 1, day),
        )
        | overrides
    )


def readings(
    values: Iterable[float | None],
    series_id: int = 1,
    times: Sequence[datetime] | None = None,
) -> list[dict]:
    """Build one reading per value, at daily intervals from ``START`` unless ``times`` is given."""
    return [
        {
            "series_id": series_id,
            "ds": START + timedelta(days=index) if times is None else times[index],
            "y": None if value is None else float(value),
            "ingested_at": START,
        }
        for index, value in enumerate(values)
    ]


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_series_set(
    spark: SparkSession, *series_values: Iterable[float | None], **options
) -> SeriesSet:
    """Build a SeriesSet of daily series from the given values, with series IDs starting at 0."""
    rows = [
        row
        for series_id, values in enumerate(series_values)
        for row in readings(values, series_id)
    ]
    return SeriesSet.from_readings(frame(spark, rows, READINGS_SCHEMA), **options)


def weekly_pattern(length: int, noise: float = 0.0, seed: int = 0) -> np.ndarray:
    """Generate a series with an upward linear trend, weekly seasonality and Gaussian noise."""
    t = np.arange(length)
    return (
        300
        + 0.4 * t
        + 20 * np.sin(2 * np.pi * t / 7)
        + np.random.default_rng(seed).normal(0, noise, length)
    )


def write_parquet_file(path: Path, rows: Iterable[dict], schema: StructType) -> str:
    """Write rows to one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def records(result: DataFrame | pa.Table, *sort_columns: str) -> list[dict]:
    """Collect the result rows as dicts, sorted by the given columns."""
    rows = (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()
    return sorted(rows, key=lambda row: [_sort_key(row[name]) for name in sort_columns])


def collect_by_key(result: DataFrame | pa.Table, *keys: str) -> dict:
    """Collect the result rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = records(result)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key


def run_sql_definition(data_dir: str, query_name: str) -> pa.Table:
    """Run a query's SQL definition in DuckDB against a data directory."""
    return run_sql(data_dir, definitions.build_statement(query_name))


def run_sql(
    data_dir: str, statement: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> pa.Table:
    """Load the given tables from a data directory into DuckDB and return the statement's result."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(statement))


def observations(data_dir):
    """Return (days since the Unix epoch, values) for each series with enough rows to fit a model."""
    series_pdf = (
        run_sql_definition(data_dir, "prepare_series").to_pandas().sort_values("ds")
    )
    epoch_days = (series_pdf.ds - pd.Timestamp(0)) / pd.Timedelta(days=1)
    groups = series_pdf.groupby("series_id")
    return {
        key: (epoch_days[rows.index].to_numpy(), rows.y.to_numpy())
        for key, rows in groups
        if len(rows) >= 10
    }


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_columns = [
        field.name
        for field in sorted(
            actual.schema, key=lambda field: "double" in str(field.type)
        )
    ]
    for actual_row, expected_row in zip(
        records(actual, *sort_columns), records(expected, *sort_columns)
    ):
        mismatches = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert not mismatches, f"{mismatches} differ:\n{actual_row}\n{expected_row}"


def executed_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that is incremented on every row read."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def count_read() -> bool:
        read_count.add(1)
        return True

    return df.where(udf(count_read, "boolean").asNondeterministic()()), read_count


def _sort_key(value: object) -> tuple:
    if value is None or value != value:
        return (1, value is None)
    return (
        0,
        [_sort_key(item) for item in value] if isinstance(value, list) else value,
    )


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b

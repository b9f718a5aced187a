"""Reading and writing plain Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ledgerloom.session import (
    COMPRESSION,
    create_scratch_folder,
    get_shuffle_partitions,
)
from ledgerloom.sources import folders
from ledgerloom.sources.schemas import TABLE_SCHEMAS, require_columns

_BUCKET_COUNT_MARKER_PREFIX = "_BUCKETS_"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of input table ``name`` in ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read external Parquet files with a declared schema, matching column names case-insensitively.

    Raises ``ValueError`` if any ``required`` column (default: all columns) is missing, because Spark
    would otherwise silently read it as null.
    """
    source_df = spark.read.parquet(path)
    require_columns(source_df, schema.names if required is None else required)
    if source_df.schema == schema:
        return source_df
    source_names = {name.lower(): name for name in source_df.columns}
    read_schema = StructType(
        [StructField(source_names.get(f.name, f.name), f.dataType) for f in schema]
    )
    df = spark.read.schema(read_schema).parquet(path)
    return df.select(
        *[
            col(source_name).alias(name)
            for source_name, name in zip(read_schema.names, schema.names)
        ]
    )


def overwrite_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory with ``frame`` and return a DataFrame over the written files."""
    frame.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def overwrite_partitions(
    frame: DataFrame, path: str, partition_column: str
) -> DataFrame:
    """Overwrite only the partitions present in ``frame`` and return the full table."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_column).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def write_with_metrics(
    frame: DataFrame, write_fn: Callable[[DataFrame], object], **measures: Column
) -> dict[str, Any]:
    """Call ``write_fn`` on ``frame`` and return the ``rows`` count and ``measures`` observed in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in measures.items()]
    write_fn(frame.observe(observation, count("*").alias("rows"), *metric_exprs))
    return observation.get


def measured_spool(
    frame: DataFrame, label: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` in shared scratch storage; return the written data and ``write_with_metrics`` metrics."""
    path = create_scratch_folder(frame.sparkSession, label)
    metrics = write_with_metrics(
        frame, lambda df: df.write.parquet(path, mode="append"), **measures
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path), metrics


def write_bucketed(
    frame: DataFrame, path: str, keys: Sequence[str], num_buckets: int | None = None
) -> None:
    """Overwrite ``path`` with ``frame``, bucketed and sorted by ``keys`` (default: a bucket per shuffle partition)."""
    spark = frame.sparkSession
    num_buckets = num_buckets or get_shuffle_partitions(spark)
    writer = (
        frame.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer = writer.option("compression", COMPRESSION)
    with _temp_table_name(spark) as name:
        writer.saveAsTable(
            name,
            format="parquet",
            mode="overwrite",
            path=folders.qualify_path(spark, path),
        )
    folders.touch(spark, f"{path}/{_BUCKET_COUNT_MARKER_PREFIX}{num_buckets}")


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Read a table written by ``write_bucketed`` so that joins on ``keys`` do not shuffle it."""
    bucket_clause = (
        f"CLUSTERED BY ({', '.join(keys)}) INTO {bucket_count(spark, path)} BUCKETS"
    )
    with _temp_table_name(spark) as name:
        ddl = schema.toNullable().toDDL()
        spark.sql(
            f"CREATE TABLE {name} ({ddl}) USING parquet {bucket_clause} LOCATION {quote_sql_path(spark, path)}"
        )
        return spark.table(name)


def bucket_count(spark: SparkSession, path: str) -> int:
    """Return the number of buckets in a table written by ``write_bucketed``."""
    (marker,) = folders.matching(spark, f"{path}/{_BUCKET_COUNT_MARKER_PREFIX}*")
    return int(marker.rpartition(_BUCKET_COUNT_MARKER_PREFIX)[2])


def bucket_filter(bucket_ids: Iterable[int]) -> Column:
    """Return a predicate that prunes a ``read_bucketed`` scan to the files of the given buckets."""
    return (
        regexp_extract("_metadata.file_name", r"_(\d+)\.", 1)
        .cast("int")
        .isin(list(bucket_ids))
    )


def quote_sql_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path as a SQL literal. The catalog would resolve a relative path against its own root."""
    return (
        "'"
        + folders.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )


def quote_identifier(name: str) -> str:
    """Quote a name or path as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of configuration rows that can be read without a Python worker."""
    parsed_schema = StructType.fromDDL(schema)
    records = [dict(zip(parsed_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(parsed_schema)), parsed_schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place.

    This is needed because Spark only supports bucketing through the catalog.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

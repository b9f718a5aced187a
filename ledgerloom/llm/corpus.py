"""Shared helpers for reading, checkpointing and joining corpus tables."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    shiftrightunsigned,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ledgerloom.functions.numeric import coalesce_zero
from ledgerloom.operators.joins import null_safe_join, salted_join
from ledgerloom.operators.ranking import sum_preceding
from ledgerloom.session import create_scratch_folder
from ledgerloom.sources import folders
from ledgerloom.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FIRST_SURROGATE_ID = 1 << 62
MAX_BROADCAST_BYTES = 16 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Rows:
    """Wraps an input DataFrame, renaming its columns so that they cannot collide with intermediate columns."""

    def __init__(self, df: DataFrame) -> None:
        self.names = df.columns
        self.frame = df.toDF(*[f"_{index}" for index in range(len(self.names))])

    def __getitem__(self, name: str) -> Column:
        column_names = (
            self.names
            if name in self.names
            else [column.lower() for column in self.names]
        )
        if name not in column_names:
            raise ValueError(f"The table has no column {name}")
        return col(f"_{column_names.index(name)}")

    @property
    def text(self) -> Column:
        return coalesce(self["text"].cast("string"), lit(""))

    @property
    def id(self) -> Column:
        """``doc_id``, falling back to a surrogate id hashed from the text when it is null."""
        surrogate_id = shiftrightunsigned(xxhash64(self.text), 2) + FIRST_SURROGATE_ID
        return coalesce(self["doc_id"].cast("long"), surrogate_id)

    @property
    def variant(self) -> Column:
        """A hash that distinguishes different texts with the same id."""
        return F.hash(self.text)

    def restore(self, derived_df: DataFrame, **result_cols: Column) -> DataFrame:
        """Restore the input columns of a DataFrame derived from ``self.frame``, adding or replacing ``result_cols``."""
        pending, columns = dict(result_cols), []
        for index, name in enumerate(self.names):
            if name.lower() in pending:
                columns.append(pending.pop(name.lower()).alias(name.lower()))
            elif name.lower() not in result_cols:
                columns.append(col(f"_{index}").alias(name))
        return derived_df.select(
            *columns, *[value.alias(name) for name, value in pending.items()]
        )


def ascii_lower(text: Column) -> Column:
    """Lower-case the ASCII letters in ``text``, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``df`` to the shared scratch folder, so that it is computed once and survives executor loss.

    Its shuffle files are cleaned up immediately rather than at the next garbage collection.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, label))


class RollingCheckpoint:
    """Keeps only the latest checkpoint, deleting the previous folder once the next one has been written."""

    def __init__(self) -> None:
        self._folder = None

    def written(self, df: DataFrame, label: str) -> DataFrame:
        """Checkpoint ``df``, which may still read from the previous checkpoint."""
        folder = create_scratch_folder(df.sparkSession, label)
        checkpointed_df = _write_and_reload(df, folder)
        if self._folder:
            folders.remove_temp_folder(df.sparkSession, self._folder)
        self._folder = folder
        return checkpointed_df


def write_compacted(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint a narrow, repeatedly read table with one file per core rather than one per shuffle partition.

    Floating-point, array and map columns are excluded from the partition hash, since a retried task may round its
    sums or order its collections differently.
    """
    num_files = df.sparkSession.sparkContext.defaultParallelism
    hash_cols = [
        name
        for name, dtype in df.dtypes
        if not re.search("double|float|array|map", dtype)
    ]
    return written(
        df.repartitionById(num_files, pmod(F.hash(*hash_cols), lit(num_files))), label
    )


class LookupTable:
    """A checkpointed table for joins where the other side may be heavily skewed on the join keys.

    Its size is estimated up front. A small table is broadcast; a larger one is joined with its hot keys salted.
    """

    def __init__(self, df: DataFrame, label: str) -> None:
        self.frame = write_compacted(df, label)
        column_sizes = [
            _estimate_size_bytes(col(field.name), field.dataType) for field in df.schema
        ]
        self.count, total_bytes = self.frame.agg(
            count("*"), F.sum(sum(column_sizes))
        ).first()
        self.small = (total_bytes or 0) <= MAX_BROADCAST_BYTES

    def onto(
        self,
        fact_df: DataFrame,
        keys: Sequence[str],
        spread_by: str,
        how: str = "inner",
        **renames: str,
    ) -> DataFrame:
        """Null-safe join ``fact_df`` with this table, after applying ``renames`` to this table's columns."""
        lookup_df = self.frame.toDF(
            *[renames.get(column, column) for column in self.frame.columns]
        )
        if self.small:
            return null_safe_join(fact_df, broadcast(lookup_df), keys, how)
        return salted_join(fact_df, lookup_df, keys, spread_by, how)


def with_prefix_sum(
    df: DataFrame,
    name: str,
    weight: Column,
    groups: Sequence[str],
    range_cols: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add column ``name``, the exclusive prefix sum of ``weight`` per group, ordered by ``range_cols``, then ``order``.

    The caller must ensure that ``range_cols`` splits each group into ranges of bounded size. Each range is sorted
    independently, so the group-wide window only processes one subtotal per range.
    """
    keys = [*groups, *range_cols]
    range_offsets = (
        df.groupBy(*keys)
        .agg(F.sum(weight).alias("_subtotal"))
        .select(
            *keys,
            sum_preceding(
                "_subtotal", Window.partitionBy(*groups).orderBy(*range_cols)
            ).alias("_opening"),
        )
    )
    local_sums = df.withColumn(
        name, sum_preceding(weight, Window.partitionBy(*keys).orderBy(*order))
    )
    return (
        local_sums.join(range_offsets, keys)
        .withColumn(name, col(name) + col("_opening"))
        .drop("_opening")
    )


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(folder, mode="append", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only a write that enabled the setting resets it, so concurrent writes cannot leave it on.
    """
    if was_disabled := spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() != "true":
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, False)


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in a broadcast table."""
    overhead = lit(16).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return overhead + coalesce_zero(octet_length(value))
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            overhead,
        )
    if isinstance(kind, ArrayType):
        return coalesce_zero(
            aggregate(
                value,
                overhead,
                lambda acc, item: acc + _estimate_size_bytes(item, kind.elementType),
            )
        )
    return overhead

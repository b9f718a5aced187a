"""A merge-on-read Parquet table that supports updates by key without a full rewrite or shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, lit, pmod, rank, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerloom.operators.joins import MAX_BROADCAST_KEYS, hint_hash_join
from ledgerloom.session import COMPRESSION
from ledgerloom.sources import folders
from ledgerloom.sources.tables import (
    bucket_count,
    empty_table,
    bucket_filter,
    read_bucketed,
    write_bucketed,
)

# In a change set, +1 marks an inserted row and -1 a deleted row.
SIGN_COLUMN = "change_sign"

_VERSION_COLUMN = "table_version"
_COMMIT_MARKER = "_COMMITTED"
_PREDECESSOR_MARKER_PREFIX = "_FOLLOWS_"


class KeyedTable:
    """A bucketed snapshot plus versioned change sets. Requires non-null ``keys`` and a single writer at a time.

    Each write goes to a new folder that is visible only once it has a commit marker, so an interrupted write leaves
    the previous version readable. A change set contains all old and new rows for the affected keys, so it also serves
    as a change feed for downstream tables. After ``compact_after`` change sets, the table is compacted into a new
    snapshot to keep reads cheap. Nothing is ever deleted; ``superseded`` lists what a retention job may remove.
    Rows are bucketed by the hash of ``bucket_by``, which defaults to all key columns.
    """

    compact_after = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType,
        buckets: int | None = None,
        bucket_by: Sequence[str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.buckets = buckets
        self.bucket_by = list(bucket_by or keys)
        self._snapshot = lru_cache(maxsize=1)(self._open_snapshot)

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max(self._versions("snapshots") + self._versions("changes"), default=0)

    def read(self) -> DataFrame:
        """Return the current rows."""
        snapshot_df, changes_df = self._current()
        if changes_df is not None:
            changed_keys_df = changes_df.select(*self.keys).hint("shuffle_hash")
            snapshot_df = snapshot_df.join(
                changed_keys_df, self.keys, "left_anti"
            ).unionByName(self._surviving(changes_df))
        return snapshot_df.select(*self.schema.names)

    def lookup(self, keys_df: DataFrame, key_stats: Row | None = None) -> DataFrame:
        """Return the current rows that match ``keys_df``, whose columns are some or all of the keys.

        The table is never sorted. If ``keys_df`` has the bucketing columns, only the matching buckets are read. Finding
        them requires a scan of ``keys_df``, unless the caller passes the collected ``reach`` aggregate as ``key_stats``.
        """
        snapshot_df, changes_df = self._current()
        keys_df = keys_df.to(
            StructType([self.schema[name] for name in keys_df.columns]).toNullable()
        )
        snapshot_df, key_count = self._narrowed(snapshot_df, keys_df, key_stats)
        keys_df = hint_hash_join(keys_df, key_count)
        matched_df = snapshot_df.join(keys_df, keys_df.columns, "left_semi")
        if changes_df is not None:
            if (
                num_buckets := self._stored_buckets()
            ) and keys_df.columns == self.bucket_by:
                # Co-partition the changes with the snapshot to avoid shuffling the snapshot rows.
                changes_df = changes_df.repartition(num_buckets, *self.bucket_by)
            matched_df = self._surviving(
                matched_df.unionByName(
                    changes_df.join(keys_df, keys_df.columns, "left_semi")
                )
            )
        return matched_df.select(*self.schema.names)

    def reach(self, columns: Sequence[str]) -> Column | None:
        """Return an aggregate of the lookup key count and bucket IDs, or None if ``columns`` cannot prune buckets."""
        num_buckets = self._stored_buckets()
        if not num_buckets or not set(self.bucket_by) <= set(columns):
            return None
        bucket_columns = [
            col(name).cast(self.schema[name].dataType) for name in self.bucket_by
        ]
        return struct(
            count("*"), collect_set(pmod(F.hash(*bucket_columns), lit(num_buckets)))
        )

    def changes(self, after: int) -> DataFrame:
        """Return the signed rows of all change sets newer than version ``after``."""
        return self._stored_changes(after)

    def touched(self, keys: Sequence[str], after: int) -> DataFrame:
        """Return the distinct values of the given key columns in change sets newer than version ``after``."""
        return self._stored_changes(after).select(*keys).distinct()

    def has_all_changes(self, after: int) -> bool:
        """Return whether ``changes`` is complete since version ``after``. A rewrite or retention can leave gaps."""
        for version in [v for v in self._versions("changes") if v > after]:
            if not folders.exists(
                self.spark,
                f"{self._folder('changes', version)}/{_PREDECESSOR_MARKER_PREFIX}{after}",
            ):
                return False
            after = version
        return after == self.version()

    def superseded(self) -> list[str]:
        """List the folders that the current version no longer needs."""
        pending_versions = self._pending()
        old_snapshots = [
            self._folder("snapshots", version)
            for version in self._versions("snapshots")[:-1]
        ]
        return old_snapshots + [
            self._folder("changes", v)
            for v in self._versions("changes")
            if v not in pending_versions
        ]

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as a full snapshot at ``version``, which defaults to the next version."""
        folder = self._folder("snapshots", version or self.version() + 1)
        write_bucketed(self._typed(df), folder, self.bucket_by, self.buckets)
        folders.touch(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def apply(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Write signed rows as a change set at ``version``, which defaults to the next version."""
        previous_version = self.version()
        version = version or previous_version + 1
        folder = self._folder("changes", version)
        self._typed(changes_df, SIGN_COLUMN).write.mode("overwrite").parquet(
            folder, compression=COMPRESSION
        )
        folders.touch(
            self.spark, f"{folder}/{_PREDECESSOR_MARKER_PREFIX}{previous_version}"
        )
        folders.touch(self.spark, f"{folder}/{_COMMIT_MARKER}")
        if len(self._pending()) >= self.compact_after:
            self.write(self.read(), version)

    def _current(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the latest snapshot in change set format, and the newer change sets (None if there are none)."""
        version = max(self._versions("snapshots"), default=0)
        pending_versions = self._pending()
        return self._snapshot(version), (
            self._change_sets(pending_versions) if pending_versions else None
        )

    def _narrowed(
        self, snapshot_df: DataFrame, keys_df: DataFrame, key_stats: Row | None
    ) -> tuple[DataFrame, int]:
        """Return the snapshot, bucket-pruned for ``keys_df`` where possible, and the row count of ``keys_df``."""
        if (stats_expr := self.reach(keys_df.columns)) is None:
            return snapshot_df, keys_df.count()
        key_count, bucket_ids = key_stats or keys_df.agg(stats_expr).first()[0]
        snapshot_df = snapshot_df.where(bucket_filter(bucket_ids))
        if key_count > MAX_BROADCAST_KEYS and len(keys_df.columns) > len(
            self.bucket_by
        ):
            # Joining on more than the bucketing columns causes a shuffle, so pre-filter the snapshot with a semi join.
            snapshot_df = snapshot_df.join(
                hint_hash_join(keys_df.select(*self.bucket_by), key_count),
                self.bucket_by,
                "left_semi",
            )
        return snapshot_df, key_count

    def _stored_buckets(self) -> int:
        """Return the bucket count of the latest snapshot, or 0 if there is none."""
        version = max(self._versions("snapshots"), default=0)
        return (
            bucket_count(self.spark, self._folder("snapshots", version))
            if version
            else 0
        )

    def _open_snapshot(self, version: int) -> DataFrame:
        if version:
            df = read_bucketed(
                self.spark,
                self._folder("snapshots", version),
                self.schema,
                self.bucket_by,
            )
            # Drop the table qualifier from the columns, or a union cannot detect that its inputs are co-partitioned.
            df = df.toDF(*self.schema.names)
        else:
            df = empty_table(self.spark, self.schema)
        return df.withColumns({SIGN_COLUMN: lit(1), _VERSION_COLUMN: lit(version)})

    def _surviving(self, df: DataFrame) -> DataFrame:
        """For each key, return the rows inserted by the latest version that changed it."""
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc(_VERSION_COLUMN))
        )
        return (
            df.withColumn("_age", version_rank)
            .where(f"_age = 1 and {SIGN_COLUMN} > 0")
            .drop("_age")
        )

    def _stored_changes(self, after: int) -> DataFrame:
        return self._change_sets(
            [v for v in self._versions("changes") if v > after]
        ).drop(_VERSION_COLUMN)

    def _change_sets(self, versions: Sequence[int]) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                StructField(SIGN_COLUMN, IntegerType()),
                StructField(_VERSION_COLUMN, IntegerType()),
            ]
        )
        if not versions:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/changes"
        )
        return reader.parquet(
            *[self._folder("changes", version) for version in versions]
        )

    def _pending(self) -> list[int]:
        snapshot_version = max(self._versions("snapshots"), default=0)
        return [
            version
            for version in self._versions("changes")
            if version > snapshot_version
        ]

    def _versions(self, kind: str) -> list[int]:
        folder_names = folders.list_subfolders_with_marker(
            self.spark, f"{self.path}/{kind}", _COMMIT_MARKER
        )
        return sorted(
            int(name.removeprefix(f"{_VERSION_COLUMN}=")) for name in folder_names
        )

    def _typed(self, df: DataFrame, *carry: str) -> DataFrame:
        return df.select(
            *[col(field.name).cast(field.dataType) for field in self.schema], *carry
        )

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/{_VERSION_COLUMN}={version}"

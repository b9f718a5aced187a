"""Incrementally maintained keyed tables, updated by upserts or refreshed from a source table.

Only buckets containing affected keys are read, and only the rows for those keys are shuffled, recomputed and written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, row_number, when
from pyspark.sql.types import StructType

from ledgerloom.functions.numeric import coalesce_zero
from ledgerloom.operators.dedupe import keep_first
from ledgerloom.session import materialize, spool
from ledgerloom.sources.keyed import SIGN_COLUMN, KeyedTable
from ledgerloom.sources.tables import empty_table

# Aggregates are much smaller than the data that the session's shuffle partition count is tuned for.
TOTALS_BUCKETS = 8

_DETAILS_HASH_COLUMN = "details_hash"


class UpsertTable(KeyedTable):
    """A table that keeps the first row per key, sorted by ``order``, across all merges."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType,
        order: Sequence[Column],
        bucket_by: Sequence[str] | None = None,
    ) -> None:
        super().__init__(spark, path, keys, schema, bucket_by=bucket_by)
        self.order = order

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``. Exact ties keep the existing row, so the merge is idempotent.

        Rows with a null key are dropped.
        """
        valid_df = df.where(" and ".join(f"{key} is not null" for key in self.keys))
        deduped_df = keep_first(valid_df, self.keys, self.order)
        if self.version() == 0:
            self.write(deduped_df)
            return
        (existing_df,) = _lookup_rows(valid_df.select(*self.keys), self)
        candidates_df = _to_signed_changes(existing_df, deduped_df)
        first_sign = first(SIGN_COLUMN).over(
            Window.partitionBy(*self.keys).orderBy(*self.order, SIGN_COLUMN)
        )
        self.apply(candidates_df.withColumn("_winner", first_sign).where("_winner > 0"))


class DerivedTable(KeyedTable):
    """A materialized view of ``derive`` applied to ``source``, which must contain the ``keys`` columns.

    ``derive`` must process each key independently and return no duplicate rows. This table uses the source's
    version numbers, so refreshes are idempotent and catch up on any missed versions.
    """

    def __init__(
        self,
        source: KeyedTable,
        path: str,
        keys: Sequence[str],
        derive: Callable[[DataFrame], DataFrame],
        bucket_by: Sequence[str] | None = None,
    ) -> None:
        schema = derive(empty_table(source.spark, source.schema)).schema.toNullable()
        super().__init__(source.spark, path, keys, schema, bucket_by=bucket_by)
        self.source = source
        self.derive = derive

    def refresh(self) -> None:
        """Refresh incrementally if the source's change sets are still available; otherwise rebuild in full."""
        if isinstance(self.source, DerivedTable):
            self.source.refresh()
        current_version = self.version()
        source_version = self.source.version()
        if current_version == source_version:
            return
        if current_version and self.source.has_all_changes(after=current_version):
            self._absorb(current_version, source_version)
        else:
            self._rebuild(source_version)

    def _rebuild(self, version: int) -> None:
        self.write(self.derive(self.source.read()), version)

    def _absorb(self, from_version: int, to_version: int) -> None:
        """Recompute keys with added or removed source rows, and write those whose results changed."""
        existing_df, source_df = _lookup_rows(
            self.source.touched(self.keys, after=from_version), self, self.source
        )
        self.apply(
            self._differing(_to_signed_changes(existing_df, self.derive(source_df))),
            to_version,
        )

    def _differing(self, changes_df: DataFrame) -> DataFrame:
        """Return all old and new rows for the keys whose rows changed."""
        is_unmatched = (
            F.sum(SIGN_COLUMN).over(Window.partitionBy(*self.schema.names)) != 0
        )
        return (
            changes_df.repartition(*self.keys)
            .withColumn("_unmatched", is_unmatched)
            .withColumn(
                "_differs", F.max("_unmatched").over(Window.partitionBy(*self.keys))
            )
            .where("_differs")
        )


class AggregateTable(DerivedTable):
    """A table of per-group row counts and sums over ``source``.

    Totals are updated from each change set's signed rows, so the source is only scanned for the initial build.
    """

    def __init__(
        self,
        source: KeyedTable,
        path: str,
        groups: Mapping[str, Column],
        count: str,
        sums: Mapping[str, Column],
    ) -> None:
        self.groups = groups
        self.count = count
        self.sums = {count: lit(1), **sums}
        super().__init__(
            source,
            path,
            list(groups),
            lambda df: self._add_up(self._shares(df, lit(1))),
        )
        self.buckets = TOTALS_BUCKETS

    def _absorb(self, from_version: int, to_version: int) -> None:
        changes_df = self.source.changes(after=from_version)
        self.write(
            self._add_up(
                self.read().unionByName(self._shares(changes_df, col(SIGN_COLUMN)))
            ),
            to_version,
        )

    def _shares(self, df: DataFrame, sign: Column) -> DataFrame:
        return df.select(
            *[group.alias(name) for name, group in self.groups.items()],
            *[
                coalesce_zero(when(sign > 0, value).otherwise(-value)).alias(name)
                for name, value in self.sums.items()
            ],
        )

    def _add_up(self, contributions_df: DataFrame) -> DataFrame:
        return self._net(contributions_df).where(col(self.count) > 0)

    def _net(self, contributions_df: DataFrame) -> DataFrame:
        return contributions_df.groupBy(*self.groups).agg(
            *[F.sum(name).alias(name) for name in self.sums]
        )


class KeyedAggregateTable(AggregateTable):
    """A high-cardinality aggregate table that updates only the affected groups instead of rewriting them all.

    Rows are grouped by ``keys``, which may differ from the source's keys, and the nullable ``details`` columns. Stored
    keys cannot be null, so they use a hash of the details. Groups with colliding hashes are simply looked up together.

    An incremental refresh writes per-group deltas without reading the totals. Deltas are added to the snapshot on read.
    """

    def __init__(
        self,
        source: KeyedTable,
        path: str,
        keys: Sequence[str],
        details: Sequence[str],
        sums: Mapping[str, Column],
    ) -> None:
        groups = {name: col(name) for name in (*keys, *details)} | {
            _DETAILS_HASH_COLUMN: F.hash(*details)
        }
        super().__init__(source, path, groups, "rows", sums)
        self.keys = [*keys, _DETAILS_HASH_COLUMN]
        self.bucket_by = list(keys)
        self.buckets = None

    def read(self) -> DataFrame:
        """Return the current totals."""
        snapshot_df, deltas_df = self._current()
        return (
            self._typed(snapshot_df)
            if deltas_df is None
            else self._surviving(snapshot_df.unionByName(deltas_df))
        )

    def changes(self, after: int) -> DataFrame:
        """Return the old and new totals, as signed rows, for groups that changed since version ``after``."""
        reversals_df = self._stored_changes(after).withColumn(
            SIGN_COLUMN, -col(SIGN_COLUMN)
        )
        # A checkpoint would retain constraints on columns renamed by the lookup, which makes Spark fail in a union.
        current_df = spool(
            self.lookup(reversals_df.select(*self.keys)), "ledger-rows"
        ).withColumn(SIGN_COLUMN, lit(1))
        return _to_signed_changes(
            self._surviving(current_df.unionByName(reversals_df)), current_df
        )

    def _absorb(self, from_version: int, to_version: int) -> None:
        deltas_df = self._net(
            self._shares(self.source.changes(after=from_version), col(SIGN_COLUMN))
        )
        self.apply(deltas_df.withColumn(SIGN_COLUMN, lit(1)), to_version)

    def _surviving(self, df: DataFrame) -> DataFrame:
        """Sum each group's signed rows. With about one row per version, a sort uses less memory than an aggregation."""
        ordered_window = Window.partitionBy(*self.groups).orderBy(SIGN_COLUMN)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {
            name: F.sum(col(name) * col(SIGN_COLUMN)).over(full_window)
            for name in self.sums
        }
        totals_df = df.withColumns(
            {**totals, "_place": row_number().over(ordered_window)}
        )
        return self._typed(
            totals_df.where((col("_place") == 1) & (col(self.count) > 0))
        )


def classify_changes(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse a single change set from a table with unique keys to one row per key with its ``change_type``.

    Inserts and updates carry the new values; deletes carry the old values.
    """
    net_sign = F.sum(SIGN_COLUMN).over(Window.partitionBy(*keys))
    change_type = (
        when(net_sign > 0, "inserted")
        .when(net_sign < 0, "deleted")
        .otherwise("updated")
    )
    classified_df = changes_df.withColumn("change_type", change_type)
    return classified_df.where(f"{SIGN_COLUMN} > 0 or change_type = 'deleted'").drop(
        SIGN_COLUMN
    )


def _lookup_rows(keys: DataFrame, *tables: KeyedTable) -> list[DataFrame]:
    """Look up ``keys`` in each table. A single pass materializes the keys and identifies the buckets to read."""
    scopes = [table.reach(keys.columns) for table in tables]
    observation = Observation()
    keys_df = materialize(
        keys.observe(
            observation, *[lit(s).alias(f"reach_{n}") for n, s in enumerate(scopes)]
        )
    )
    return [
        table.lookup(keys_df, observation.get[f"reach_{n}"])
        for n, table in enumerate(tables)
    ]


def _to_signed_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.withColumn(SIGN_COLUMN, lit(-1)).unionByName(
        new_df.withColumn(SIGN_COLUMN, lit(1))
    )

"""The typed, append-only landing table and the constraints used to validate incoming rows."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    create_map,
    expr,
    length,
    lit,
    localtimestamp,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloom.domain import FLAG_COLUMNS, REQUIRED_COLUMNS
from ledgerloom.functions.dates import start_of_day
from ledgerloom.session import create_scratch_folder, side_by_side
from ledgerloom.sources import folders
from ledgerloom.sources.digests import Digest, combine_digests, content_digest
from ledgerloom.sources.journal import BatchFile, Journal
from ledgerloom.sources.schemas import INCOMING_SCHEMA, LANDED_SCHEMA, align_columns
from ledgerloom.sources.tables import (
    empty_table,
    write_with_metrics,
    read_parquet,
    quote_identifier,
    overwrite_partitions,
)

log = logging.getLogger(__name__)

# Maximum lengths of the landing table's string columns, in characters. Flags are limited to one digit.
MAX_LENGTHS = {
    "transaction_id": 36,
    "customer_id": 36,
    "merchant_category": 64,
    "channel": 32,
    "credit_tier": 32,
    "ltv_segment": 32,
}
MAX_FLAG = 9

ROWS_PER_INSERT = 10_000

# Lineage columns: the path of a row's source file at load time, and the load that wrote the row.
ORIGIN_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("delivered_file", "load")]
)

_STORED_SCHEMA = StructType([INCOMING_SCHEMA["batch_date"], *LANDED_SCHEMA])
_REJECTED_SCHEMA = StructType(
    [*INCOMING_SCHEMA, StructField("faulty_columns", StringType())]
)
_EMPTY_LOAD_ID = "empty"
_DAILY_LOAD_PATTERN = re.compile(r"(\d{4}-\d\d-\d\d)_")


class LandingError(ValueError):
    """The landing table is absent or is not the one described, or a delivery changed while it was loaded."""


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered batch files with their declared schema. Only optional columns may be missing."""
    return read_parquet(
        spark, path, INCOMING_SCHEMA, required=("batch_date", *REQUIRED_COLUMNS)
    )


def list_batch_files(delivery: DataFrame) -> list[BatchFile]:
    """Return the current digest and invalid row count for each day and file in a ``read_delivery`` DataFrame."""
    grouped = delivery.groupBy("batch_date", "_metadata.file_path")
    file_stats = grouped.agg(
        content_digest(INCOMING_SCHEMA.names), count_if(violates_constraints())
    ).collect()
    return sorted(
        BatchFile(day, path, tuple(digest), faulty_rows)
        for day, path, digest, faulty_rows in file_stats
    )


def violates_constraints() -> Column:
    """Return a predicate that is true when a row violates any landing table constraint. Never null."""
    return reduce(or_, _constraint_violations().values()).eqNullSafe(True)


def resolve_ingested_at() -> Column:
    """Return the ``ingested_at`` value to store for a delivered row.

    Nulls default to the last second of the batch day, so that a retry writes identical rows. If there is no batch
    date either, the current time is used.
    """
    batch_end = start_of_day(col("batch_date")) + expr(
        "interval '23:59:59' hour to second"
    )
    return coalesce(
        col("ingested_at").cast("timestamp_ntz"), batch_end, localtimestamp()
    )


def accepted_rows(delivery: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the valid rows cast to the landing schema, with ``batch_date`` and the pass-through ``carry`` columns."""
    delivery = align_columns(delivery, INCOMING_SCHEMA, REQUIRED_COLUMNS)
    typed_columns = [col(field.name).cast(field.dataType) for field in _STORED_SCHEMA]
    return (
        delivery.where(~violates_constraints())
        .withColumn("ingested_at", resolve_ingested_at())
        .select(*typed_columns, *carry)
    )


def rejected_rows(delivery: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, with the columns that failed validation listed in ``faulty_columns``."""
    delivery = align_columns(delivery, INCOMING_SCHEMA, REQUIRED_COLUMNS)
    faulty_columns = concat_ws(
        ",",
        *[
            when(violation, name)
            for name, violation in _constraint_violations().items()
        ],
    )
    return delivery.where(violates_constraints()).withColumn(
        "faulty_columns", faulty_columns
    )


def quarantine(delivery: DataFrame, path: str) -> DataFrame:
    """Write rejected rows by batch and return the full quarantine table. A rerun overwrites its own partitions."""
    return overwrite_partitions(rejected_rows(delivery), path, "batch_date")


def overwrite_folder(delivery: DataFrame, path: str) -> int:
    """Overwrite a Parquet folder with the unmodified delivery and return the number of rows written."""
    row_count = write_with_metrics(
        delivery, lambda df: df.write.parquet(path, mode="overwrite")
    )["rows"]
    log.info("Replaced %s with %d rows", path, row_count)
    return row_count


def append_to_database(
    delivery: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
) -> int:
    """Append the valid rows to a JDBC table, creating it if needed, and return the number of rows written.

    Each task commits independently, so a retried task can insert duplicates. Staging deduplicates them.
    """
    column_types = ", ".join(
        f"{name} VARCHAR({max_length})" for name, max_length in MAX_LENGTHS.items()
    )
    options = {
        "batchsize": str(ROWS_PER_INSERT),
        "createTableColumnTypes": column_types,
        **(properties or {}),
    }
    valid_df = accepted_rows(delivery).drop("batch_date")
    return write_with_metrics(
        valid_df,
        lambda df: df.write.jdbc(url, table, mode="append", properties=options),
    )["rows"]


@dataclass(frozen=True)
class LandingTable:
    """An append-only Parquet table at ``path``, with one folder per load.

    A load is committed only once it has a receipt, which lists its days and, for delivered files, holds their
    ``Journal``. Readers therefore never see partial loads or the output of interrupted attempts. ``history`` is the
    path of data that predates this table. The table persists that path; the data is read in place and never modified.

    Writers may run concurrently, for example when a retry overlaps an attempt that is still running. Each writes a
    hidden draft and then tries to claim the load. The first claim wins, and either the winner or any losing writer
    moves that draft into place and writes the receipt. Writers never block each other or overwrite committed data.
    """

    spark: SparkSession
    path: str
    history: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, history: str | None = None) -> LandingTable:
        """Create a temporary table for a dry run. Its files are deleted when the application exits."""
        return cls(
            spark, f"{create_scratch_folder(spark, 'ingest')}/landing", history
        ).create()

    @property
    def quarantine_path(self) -> str:
        """The path of the sibling folder that stores rejected rows."""
        return f"{self.path.rstrip('/')}_quarantine"

    def create(self) -> LandingTable:
        """Create the table if it does not exist, with an empty load that exposes the schema to any Parquet reader."""
        if self._history() and not folders.exists(self.spark, self._history_note):
            with suppress(FileExistsError):
                folders.write_text(self.spark, self._history_note, self._history())
        if not self.has_load(_EMPTY_LOAD_ID):
            with folders.drafts(self.spark, [self.path]) as draft_folder:
                empty_table(self.spark, _STORED_SCHEMA).write.parquet(
                    f"{self.path}/{draft_folder}/load={_EMPTY_LOAD_ID}"
                )
                self._commit(_EMPTY_LOAD_ID, draft_folder)
        return self

    def has_load(self, load_id: str) -> bool:
        """Return whether the given load is committed."""
        return folders.exists(self.spark, self._receipt(_validate_load_id(load_id)))

    def journal(self, day: date) -> Journal:
        """Return the latest journal of the files delivered for ``day``."""
        load_ids = self._loads(f"{day}_*")
        return (
            self._journal(
                day, max(load_ids, key=lambda load_id: int(load_id.split("_")[1]))
            )
            if load_ids
            else Journal(day)
        )

    def landed_files(self, day: date) -> list[BatchFile]:
        """List the files loaded for ``day``. A file appears once for each time it was loaded."""
        return [
            file
            for load_id in self._loads(f"{day}_*")
            for file in self._journal(day, load_id).new
        ]

    def superseded(self) -> list[str]:
        """List orphaned drafts in the table and its quarantine, for a retention job to remove.

        A draft is listed only once its load is committed, so drafts that may still be needed are excluded.
        """
        patterns = [
            f"{root}/{folders.DRAFTS_FOLDER}/*/load=*"
            for root in self._roots(daily=True)
        ]
        draft_paths = [
            path
            for pattern in patterns
            for path in folders.matching(self.spark, pattern)
        ]
        return [path for path in draft_paths if self.has_load(path.rpartition("=")[2])]

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self.read_with_batches().drop("batch_date")

    def read_with_batches(self, days: Collection[date] | None = None) -> DataFrame:
        """Return all committed rows with their ``batch_date``, which is null for rows from ``history``.

        If ``days`` is given, only those batches are returned, and other loads are pruned before file listing.
        """
        return self.read_with_origins(days).drop(*ORIGIN_SCHEMA.names)

    def read_with_origins(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the rows of ``read_with_batches`` with the ``ORIGIN_SCHEMA`` lineage columns."""
        landed_df = self._read_loads(self.path, _STORED_SCHEMA, days)
        if days is None and (history := self._history()):
            history_df = read_parquet(
                self.spark, history, LANDED_SCHEMA, REQUIRED_COLUMNS
            )
            return landed_df.unionByName(history_df, allowMissingColumns=True)
        return landed_df

    def read_rejects(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the rows quarantined by ``append_files`` with their lineage columns, optionally only for ``days``."""
        return self._read_loads(
            self.quarantine_path, _REJECTED_SCHEMA, days, daily_only=True
        )

    def traced(
        self, stored_df: DataFrame, delivery: DataFrame, files: Collection[BatchFile]
    ) -> DataFrame:
        """Replace the ``ORIGIN_SCHEMA`` columns of landed or quarantined rows with a ``current`` flag.

        A row is current if it belongs to one of ``files`` (from ``list_batch_files``) rather than to an earlier version
        or another file. The lineage columns determine this, unless only some files of a repack remain. Only the rows
        of such a repack are compared against the file contents.
        """
        selections = [
            self.journal(day).sources(day_files)
            for day, day_files in _group_files_by_day(files).items()
        ]
        origin_key = concat_ws(" ", *ORIGIN_SCHEMA.names)
        flagged_df = stored_df.withColumn(
            "current",
            origin_key.isin(
                [origin for selection in selections for origin in selection.whole]
            ),
        )
        if not (
            repacked_files := [
                file for selection in selections for file in selection.sharing
            ]
        ):
            return flagged_df.drop(*ORIGIN_SCHEMA.names)
        is_shared = origin_key.isin(
            [origin for selection in selections for origin in selection.shared]
        )
        shared_df = stored_df.where(is_shared).drop(*ORIGIN_SCHEMA.names)
        transform = (
            rejected_rows if "faulty_columns" in shared_df.columns else accepted_rows
        )
        repacked_df = transform(_filter_to_files(delivery, repacked_files)).select(
            *shared_df.columns
        )
        return (
            flagged_df.where(~is_shared)
            .drop(*ORIGIN_SCHEMA.names)
            .unionByName(
                shared_df.intersectAll(repacked_df).withColumn("current", lit(True))
            )
            .unionByName(
                shared_df.exceptAll(repacked_df).withColumn("current", lit(False))
            )
        )

    def query(self) -> str:
        """Return the SQL equivalent of ``read``. It runs in any session and sees the loads committed at query time."""
        self._require()
        table_path, receipts_glob = (
            folders.qualify_path(self.spark, path)
            for path in (self.path, self._receipt("*"))
        )
        committed_loads_sql = f"SELECT get_json_object(value, '$.load') FROM text.{quote_identifier(receipts_glob)}"
        queries = [
            f"SELECT {', '.join(LANDED_SCHEMA.names)} FROM parquet.{quote_identifier(table_path)} WHERE string(load) IN ({committed_loads_sql})"
        ]
        if history := self._history():
            history_columns = {
                name.lower() for name in self.spark.read.parquet(history).columns
            }
            cast_exprs = [
                f"cast({f.name if f.name in history_columns else 'null'} AS {f.dataType.simpleString()})"
                for f in LANDED_SCHEMA
            ]
            queries.append(
                f"SELECT {', '.join(cast_exprs)} FROM parquet.{quote_identifier(history)}"
            )
        return " UNION ALL ".join(queries)

    def append(self, delivery: DataFrame, load_id: str | None = None) -> int:
        """Append the valid rows, matching columns by name, and return the number of rows loaded.

        Pass a ``load_id`` to make the call idempotent: a load that is already committed is skipped.
        A failed write raises and leaves the table unchanged.
        """
        valid_df = accepted_rows(delivery)
        load_id = load_id or f"append-{uuid.uuid4().hex}"
        if _DAILY_LOAD_PATTERN.match(load_id):
            raise ValueError(
                f"A load id like {load_id!r} is kept for the delivered files of that day"
            )
        self.create()
        if self.has_load(load_id):
            return 0
        with folders.drafts(self.spark, [self.path]) as draft_folder:
            metrics = write_with_metrics(
                valid_df,
                lambda df: df.write.parquet(
                    f"{self.path}/{draft_folder}/load={load_id}"
                ),
                days=collect_set(col("batch_date").cast("string")),
            )
            row_count = (
                metrics["rows"]
                if self._commit(load_id, draft_folder, metrics["days"])
                else 0
            )
        log.info("Appended %d rows to %s as load %s", row_count, self.path, load_id)
        return row_count

    def append_files(
        self,
        delivery: DataFrame,
        files: Sequence[BatchFile],
        on_landed: Callable[[date], None] | None = None,
    ) -> list[BatchFile]:
        """Incrementally load new or changed files and return the ones that were loaded.

        ``files`` must hold the full ``list_batch_files`` result for each day it covers. New files form one additional
        load per day, and their invalid rows are quarantined. Both writes report a digest. If the combined digest does
        not match ``files``, a file changed during the load, so this raises and commits nothing further.
        ``on_landed`` is called with each day once its new rows are visible.

        If another writer commits a day first, that day is retried against the new revision, loading only what is missing.
        """
        self.create()
        pending_by_day, loaded_files = _group_files_by_day(files), []
        while revisions := [
            revision
            for day, day_files in pending_by_day.items()
            if (revision := self.journal(day).revised(day_files))
        ]:
            conflicting_days = self._land(delivery, revisions, on_landed)
            loaded_files += [
                file
                for journal in revisions
                if journal.day not in conflicting_days
                for file in journal.new
            ]
            pending_by_day = {day: pending_by_day[day] for day in conflicting_days}
        return loaded_files

    def _land(
        self,
        delivery: DataFrame,
        revisions: Sequence[Journal],
        on_landed: Callable[[date], None] | None,
    ) -> list[date]:
        """Try once to write and commit ``revisions``. Returns the days that another writer claimed first."""
        conflicting_days = []
        with folders.drafts(self.spark, self._roots(daily=True)) as draft_folder:
            if new_files := [file for journal in revisions for file in journal.new]:
                self._store_files(
                    delivery,
                    new_files,
                    {journal.day: journal.load_id for journal in revisions},
                    draft_folder,
                )
            for journal in revisions:
                if not self._commit(
                    journal.load_id, draft_folder, [str(journal.day)], journal
                ):
                    conflicting_days.append(journal.day)
                    continue
                log.info(
                    "Revision %d of batch %s landed %d files",
                    journal.revision,
                    journal.day,
                    len(journal.new),
                )
                if on_landed and journal.new:
                    on_landed(journal.day)
        return conflicting_days

    def _store_files(
        self,
        delivery: DataFrame,
        files: Sequence[BatchFile],
        load_ids_by_day: Mapping[date, str],
        draft_folder: str,
    ) -> None:
        load_id_expr = create_map(
            *[lit(value) for pair in load_ids_by_day.items() for value in pair]
        )[col("batch_date")]
        source_df = _filter_to_files(delivery, files).withColumns(
            {"delivered_file": col("_metadata.file_path"), "load": load_id_expr}
        )
        accepted_path, rejected_path = (
            f"{root}/{draft_folder}" for root in self._roots(daily=True)
        )
        accepted_digest, rejected_digest = side_by_side(
            self.spark,
            lambda: _write_loads(
                source_df.where(~violates_constraints()),
                partial(accepted_rows, carry=ORIGIN_SCHEMA.names),
                accepted_path,
            ),
            lambda: _write_loads(
                source_df.where(violates_constraints()), rejected_rows, rejected_path
            ),
        )
        if combine_digests([accepted_digest, rejected_digest]) != combine_digests(
            file.digest for file in files
        ):
            raise LandingError(
                "A delivered file changed while it was being loaded; its rows were not landed"
            )
        log.info(
            "Stored %d rows in %s and %d in its quarantine",
            accepted_digest[0],
            self.path,
            rejected_digest[0],
        )

    @property
    def _history_note(self) -> str:
        return f"{self.path}/_HISTORY"

    def _history(self) -> str | None:
        configured_path = self.history and folders.qualify_path(
            self.spark, self.history
        )
        if not folders.exists(self.spark, self._history_note):
            if configured_path and not folders.matching(self.spark, configured_path):
                raise LandingError(f"There is no history at {configured_path}")
            return configured_path
        stored_path = folders.read_text(self.spark, self._history_note)
        if configured_path not in (None, stored_path):
            raise LandingError(
                f"The history of {self.path} is {stored_path}, not {configured_path}"
            )
        return stored_path

    def _require(self) -> None:
        if not self.has_load(_EMPTY_LOAD_ID):
            raise LandingError(f"There is no landing table at {self.path}")

    def _roots(self, daily: bool) -> list[str]:
        """Return the root paths that a load writes to. Only daily file loads write to the quarantine."""
        return [self.path, self.quarantine_path] if daily else [self.path]

    def _receipt(self, load_id: str) -> str:
        return f"{self.path}/_receipts/{load_id}.json"

    def _read_receipt(self, load_id: str) -> dict:
        return json.loads(folders.read_text(self.spark, self._receipt(load_id)))

    def _journal(self, day: date, load_id: str) -> Journal:
        return Journal.from_json(day, self._read_receipt(load_id)["journal"])

    def _loads(self, pattern: str = "*") -> list[str]:
        receipt_paths = folders.matching(self.spark, self._receipt(pattern))
        return [path.rpartition("/")[2].removesuffix(".json") for path in receipt_paths]

    def _days(self, load_id: str) -> set[date]:
        daily_match = _DAILY_LOAD_PATTERN.match(load_id)
        return set(
            map(
                date.fromisoformat,
                (
                    daily_match.groups()
                    if daily_match
                    else self._read_receipt(load_id)["days"]
                ),
            )
        )

    def _read_loads(
        self,
        root: str,
        data_schema: StructType,
        days: Collection[date] | None,
        daily_only: bool = False,
    ) -> DataFrame:
        self._require()
        schema = StructType([*data_schema, *ORIGIN_SCHEMA])
        load_ids = [
            load_id
            for load_id in self._loads()
            if _DAILY_LOAD_PATTERN.match(load_id) or not daily_only
        ]
        paths = [
            f"{root}/load={load_id}"
            for load_id in load_ids
            if days is None or self._days(load_id) & set(days)
        ]
        if not paths:
            return empty_table(self.spark, schema)
        df = self.spark.read.schema(schema).option("basePath", root).parquet(*paths)
        return df if days is None else df.where(col("batch_date").isin(list(days)))

    def _commit(
        self,
        load_id: str,
        draft_folder: str,
        days: Collection[str] = (),
        journal: Journal | None = None,
    ) -> bool:
        """Commit a load and return whether this draft won the claim. Otherwise the earlier claim's draft is committed."""
        # Ensure the load folder exists under every root, including any that received no rows.
        for root in self._roots(daily=bool(journal)):
            folders.touch(self.spark, f"{root}/{draft_folder}/load={load_id}/_SUCCESS")
        claim = {
            "load": load_id,
            "draft": draft_folder,
            "days": sorted(days),
            "journal": journal and journal._asdict(),
        }
        claim_path = f"{self.path}/_claims/{load_id}.json"
        with suppress(FileExistsError):
            folders.write_text(self.spark, claim_path, json.dumps(claim, default=str))
        winning_claim = json.loads(folders.read_text(self.spark, claim_path))
        self._finish(winning_claim)
        if winning_claim["draft"] != draft_folder:
            log.warning(
                "Another attempt claimed load %s of %s first", load_id, self.path
            )
        return winning_claim["draft"] == draft_folder

    def _finish(self, claim: dict) -> None:
        for root in self._roots(daily=bool(claim["journal"])):
            folders.move(
                self.spark,
                f"{root}/{claim['draft']}/load={claim['load']}",
                f"{root}/load={claim['load']}",
            )
        with suppress(FileExistsError):
            folders.write_text(
                self.spark, self._receipt(claim["load"]), json.dumps(claim)
            )


def _group_files_by_day(files: Collection[BatchFile]) -> dict[date, list[BatchFile]]:
    return {
        day: list(day_files)
        for day, day_files in groupby(sorted(files), key=lambda file: file.day)
    }


def _filter_to_files(delivery: DataFrame, files: Collection[BatchFile]) -> DataFrame:
    """Filter to ``files``: first by path so that Spark skips other files, then by day and path to drop other days."""
    file_path = col("_metadata.file_path")
    pruned_df = delivery.where(file_path.isin(sorted({file.path for file in files})))
    return pruned_df.where(
        concat_ws(" ", "batch_date", file_path).isin(
            [f"{file.day} {file.path}" for file in files]
        )
    )


def _write_loads(
    source_df: DataFrame, transform: Callable[[DataFrame], DataFrame], root: str
) -> Digest:
    """Transform the rows and write them partitioned by load. Returns the digest of the untransformed rows."""

    def write(df: DataFrame) -> None:
        transform(df).write.parquet(root, mode="append", partitionBy="load")

    return tuple(
        write_with_metrics(
            source_df, write, digest=content_digest(INCOMING_SCHEMA.names)
        )["digest"]
    )


def _validate_load_id(load_id: str) -> str:
    if not re.fullmatch(r"[^\W_][\w-]*", load_id):
        raise ValueError(
            f"A load id may hold only letters, digits, and then dashes and underscores, not {load_id!r}"
        )
    return load_id


def _constraint_violations() -> dict[str, Column]:
    """Map each constrained column, in schema order, to a predicate that is true when it violates a constraint."""
    violations: dict[str, list[Column]] = {name: [] for name in LANDED_SCHEMA.names}
    for name in REQUIRED_COLUMNS:
        violations[name].append(col(name).isNull())
    for name, max_length in MAX_LENGTHS.items():
        violations[name].append(length(name) > max_length)
    for name in FLAG_COLUMNS:
        violations[name].append(~col(name).between(-MAX_FLAG, MAX_FLAG))
    return {
        name: reduce(or_, predicates)
        for name, predicates in violations.items()
        if predicates
    }

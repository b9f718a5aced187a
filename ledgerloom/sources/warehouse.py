"""Publish staging models as persistent views and marts as atomically committed builds.

A build writes its tables to new directories and takes effect when its single commit record is created. The record
identifies the current directory of every table. A catalog cannot swap several tables atomically, so each table is
exposed through a view. Before the commit, the view is *prepared*: it reads the new version if the record exists and
the old version otherwise. After the commit, it is *finalized* (the ``settled`` step) to read only the new version.
Neither step changes the rows the view returns, so a job can safely fail at any point.

A scheduler may start a retry while the first attempt is still running. Each build therefore starts by fencing all
unfinished builds with empty commit records. They can then never commit over the latest committed build.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from ledgerloom.session import COMPRESSION, create_scratch_folder, side_by_side
from ledgerloom.sources import folders
from ledgerloom.sources.tables import quote_sql_path, quote_identifier

_STARTED = "_STARTED"
_COMMIT_FILE = "commit.json"
# The leading underscore hides write markers from prepared views, which would mistake them for the commit record.
_WRITE_MARKER_PREFIX = "_WRITTEN_"

# Called with the build number and the current and proposed snapshots of all tables. Raises to reject the build.
Audit = Callable[[int, Mapping[str, DataFrame], Mapping[str, DataFrame]], object]


class WarehouseError(LookupError):
    """A table or a build has not been published, or cannot be any more."""


class _TableVersion(NamedTuple):
    """A table version, with the ``build`` that wrote it and the build that ``published`` it (later, if restored)."""

    name: str
    build: int
    published: int
    schema: StructType


@dataclass(frozen=True)
class Warehouse:
    """Versioned tables stored under ``root``/marts and registered in ``database``, with staging views in ``staging``.

    When publishes overlap, the last one started wins and the others raise. The ``on_step`` callback is invoked
    after each completed publish step.
    """

    spark: SparkSession
    root: str
    database: str = "marts"
    staging: str = "staging"
    on_step: Callable[[str], None] | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse for a trial run, with isolated databases and files deleted on application exit."""
        suffix = uuid.uuid4().hex
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"scratch_marts_{suffix}",
            f"scratch_staging_{suffix}",
        )

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a full refresh of a table and return the published table."""
        return self.publish_tables({name: lambda: df})[name]

    def publish_tables(
        self,
        builders: Mapping[str, Callable[[], DataFrame]],
        audit: Audit | None = None,
        fingerprint: str | None = None,
    ) -> dict[str, DataFrame]:
        """Build tables concurrently, publish them atomically and return the published tables by name.

        After a failure at any point, readers see either all old or all new versions. Nothing is deleted; see
        ``superseded``. ``audit`` runs on the exact files to be published, before any view is updated.
        Pass a ``fingerprint`` that identifies all inputs to let a retry ``resume`` this build.
        """

        def write_table(name: str, build: int) -> _TableVersion:
            df = builders[name]()
            df.write.parquet(self._folder(name, build), compression=COMPRESSION)
            self._report(f"stored {name}")
            return _TableVersion(name, build, build, df.schema.toNullable())

        return self._publish(builders, write_table, audit, fingerprint)

    def resume(
        self, fingerprint: str, audit: Audit | None = None
    ) -> dict[str, DataFrame]:
        """Publish the tables of an interrupted build with the same input ``fingerprint`` as a new build.

        The interrupted build must have written all its tables and passed its audit, with no build committed since.
        Returns an empty dict if there is no such build.
        """
        for build in range(
            max(self._started(), default=0), max(self.builds(), default=0), -1
        ):
            if folders.exists(
                self.spark, marker_path := self._receipt(build, fingerprint)
            ):
                versions = self._read_versions(marker_path)
                if all(
                    folders.exists(self.spark, self._folder(name, build))
                    for name in versions
                ):
                    return self._publish_again(versions, audit)
        return {}

    def restore(self, build: int) -> dict[str, DataFrame]:
        """Atomically republish the tables published by an earlier build, without copying data.

        The restore is a new build and can itself be rolled back. Other tables are unaffected.
        """
        versions = {
            name: version
            for name, version in self._versions(build).items()
            if version.published == build
        }
        for name, version in versions.items():
            if not folders.exists(self.spark, self._folder(name, version.build)):
                raise WarehouseError(
                    f"The files of {name} in build {build} are no longer in {self.root}"
                )
        return self._publish_again(versions)

    def repair(self) -> dict[str, DataFrame]:
        """Point every table's view at its committed version, after an interruption or in a new catalog.

        No rows are read or written. Like any new build, this fences a publish that is still in progress.
        """
        build = self._begin()
        return {
            name: self._settle(version, build)
            for name, version in self._versions().items()
        }

    def publish_query(self, name: str, query: str) -> DataFrame:
        """Create or replace a staging view visible to all sessions that share the catalog."""
        self._create_database(self.staging, "staging")
        self._point(self.view_name(name), query)
        return self.spark.table(self.view_name(name))

    def table_name(self, name: str) -> str:
        """Return the fully qualified name of a table."""
        return f"{quote_identifier(self.database)}.{quote_identifier(name)}"

    def view_name(self, name: str) -> str:
        """Return the fully qualified name of a staging view."""
        return f"{quote_identifier(self.staging)}.{quote_identifier(name)}"

    def builds(self) -> list[int]:
        """Return the committed build numbers, oldest first. Numbers of interrupted builds are never reused."""
        record_sizes = folders.sizes(self.spark, self._record("*"))
        return sorted(
            int(path.split("/")[-2]) for path, size in record_sizes.items() if size
        )

    def history(self) -> dict[int, list[str]]:
        """Map each committed build to the names of the tables it published."""
        return {
            build: sorted(
                name
                for name, version in self._read_record(build).items()
                if version.published == build
            )
            for build in self.builds()
        }

    def builds_of(self, name: str) -> list[int]:
        """Return the committed builds that published the given table."""
        return [build for build, names in self.history().items() if name in names]

    def snapshot(self, build: int | None = None) -> dict[str, DataFrame]:
        """Return an immutable snapshot of all tables as of ``build`` (default: latest), bypassing the catalog."""
        return self._all_files(self._versions(build))

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest ``snapshot``."""
        if version := self._versions().get(name):
            return self._files(version)
        raise WarehouseError(f"{name} has not been published in {self.root}")

    def superseded(self, name: str, keep: int = 1) -> list[str]:
        """List a table's directories from earlier builds, including interrupted ones, for a retention job to delete.

        Directories used by the last ``keep`` published versions are excluded so those can still be restored.
        """
        if keep < 1:
            raise ValueError("The current build must be kept")
        recent_builds = self.builds_of(name)[-keep:]
        retained = {self._read_record(build)[name].build for build in recent_builds}
        expired = [
            build
            for build in self._started()
            if build < max(recent_builds, default=0) and build not in retained
        ]
        return [
            folder
            for build in expired
            if folders.exists(self.spark, folder := self._folder(name, build))
        ]

    def _publish(
        self,
        names: Collection[str],
        create_version: Callable[[str, int], _TableVersion],
        audit: Audit | None = None,
        fingerprint: str | None = None,
    ) -> dict[str, DataFrame]:
        build = self._begin()
        current_versions = self._versions()

        def prepare_view(version: _TableVersion) -> None:
            query = self._either(current_versions.get(version.name), version)
            if self._overtaken(build):
                raise self._lost(build)
            self._point(self.table_name(version.name), query)
            self._report(f"prepared {version.name}")

        new_versions = dict(
            zip(
                names,
                side_by_side(
                    self.spark,
                    *[partial(create_version, name, build) for name in names],
                ),
            )
        )
        if audit:
            audit(
                build,
                self._all_files(current_versions),
                self._all_files(current_versions | new_versions),
            )
        if fingerprint:
            self._write_versions(self._receipt(build, fingerprint), new_versions)
        side_by_side(
            self.spark,
            *[partial(prepare_view, version) for version in new_versions.values()],
        )
        self._report("ready")
        try:
            self._write_versions(self._record(build), current_versions | new_versions)
        except FileExistsError:
            raise self._lost(build) from None
        self._report("committed")
        finalize_tasks = [
            partial(self._settle, version, build) for version in new_versions.values()
        ]
        return dict(zip(new_versions, side_by_side(self.spark, *finalize_tasks)))

    def _publish_again(
        self, versions: Mapping[str, _TableVersion], audit: Audit | None = None
    ) -> dict[str, DataFrame]:
        return self._publish(
            versions,
            lambda name, build: versions[name]._replace(published=build),
            audit,
        )

    def _begin(self) -> int:
        """Allocate the next build number and fence earlier unfinished builds so they cannot commit."""
        build = max(self._started(), default=0) + 1
        while not folders.create_if_absent(
            self.spark, f"{self._record_folder(build)}/{_STARTED}"
        ):
            build += 1
        for uncommitted_build in range(max(self.builds(), default=0) + 1, build):
            folders.create_if_absent(self.spark, self._record(uncommitted_build))
        self._create_database(self.database, "marts")
        return build

    def _settle(self, version: _TableVersion, build: int) -> DataFrame:
        """Point the table's view at ``version`` and return its data. Skip the update if a later build has started."""
        table = self._registered(version)
        if self._overtaken(build):
            return self._files(version)
        self._point(self.table_name(version.name), f"SELECT * FROM {table}")
        self._report(f"settled {version.name}")
        return self.spark.table(self.table_name(version.name))

    def _overtaken(self, build: int) -> bool:
        return folders.exists(
            self.spark, f"{self._record_folder(build + 1)}/{_STARTED}"
        )

    def _lost(self, build: int) -> WarehouseError:
        return WarehouseError(
            f"Build {build} in {self.root} was overtaken by a later one, and published nothing"
        )

    def _versions(self, build: int | None = None) -> dict[str, _TableVersion]:
        committed = self.builds()
        if build not in (None, *committed):
            raise WarehouseError(f"Build {build} has not been published in {self.root}")
        return self._read_record(build or committed[-1]) if committed else {}

    def _read_record(self, build: int) -> dict[str, _TableVersion]:
        return self._read_versions(self._record(build))

    def _read_versions(self, path: str) -> dict[str, _TableVersion]:
        record = json.loads(folders.read_text(self.spark, path))
        return {
            name: _TableVersion(name, *builds, StructType.fromJson(schema))
            for name, *builds, schema in record
        }

    def _write_versions(self, path: str, versions: Mapping[str, _TableVersion]) -> None:
        record = [
            version._replace(schema=version.schema.jsonValue())
            for version in versions.values()
        ]
        folders.write_text(self.spark, path, json.dumps(record))

    def _either(self, old: _TableVersion | None, new: _TableVersion) -> str:
        """Return SQL that selects from ``new`` once its build is committed and from ``old`` until then."""
        commit_dir = quote_identifier(
            folders.qualify_path(self.spark, self._record_folder(new.published))
        )
        is_committed = f"(SELECT count(*) > 0 FROM text.{commit_dir})"
        if old is None:
            return f"SELECT * FROM {self._registered(new)} WHERE assert_true({is_committed}, 'Not published yet') IS NULL"
        return " UNION ALL ".join(
            f"SELECT {_aligned_select_list(version.schema, old.schema, new.schema)} FROM {self._registered(version)} WHERE {predicate}"
            for version, predicate in (
                (old, f"NOT {is_committed}"),
                (new, is_committed),
            )
        )

    def _registered(self, version: _TableVersion) -> str:
        table = self._catalog_name(version)
        ddl = version.schema.toDDL()
        location = quote_sql_path(self.spark, self._folder(version.name, version.build))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION {location}"
        )
        return table

    def _catalog_name(self, version: _TableVersion) -> str:
        """Return a table name that always maps to the same directory, so session caches cannot go stale."""
        root_hash = zlib.crc32(folders.qualify_path(self.spark, self.root).encode())
        return self.table_name(f"{version.name}_build_{version.build}_{root_hash:08x}")

    def _point(self, view: str, query: str) -> None:
        # CREATE OR REPLACE would drop the view first, leaving it briefly unavailable.
        self.spark.sql(
            f"{'ALTER' if self.spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
        )

    def _create_database(self, database: str, folder: str) -> None:
        location = quote_sql_path(self.spark, f"{self.root}/{folder}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {location}"
        )

    def _report(self, step: str) -> None:
        if self.on_step:
            self.on_step(step)

    def _files(self, version: _TableVersion) -> DataFrame:
        return self.spark.read.schema(version.schema).parquet(
            self._folder(version.name, version.build)
        )

    def _all_files(self, versions: Mapping[str, _TableVersion]) -> dict[str, DataFrame]:
        return {name: self._files(version) for name, version in versions.items()}

    def _started(self) -> list[int]:
        return sorted(
            map(
                int,
                folders.list_subfolders_with_marker(
                    self.spark, f"{self.root}/builds", _STARTED
                ),
            )
        )

    def _record_folder(self, build: int | str) -> str:
        return f"{self.root}/builds/{build}"

    def _record(self, build: int | str) -> str:
        return f"{self._record_folder(build)}/{_COMMIT_FILE}"

    def _receipt(self, build: int, fingerprint: str) -> str:
        return f"{self._record_folder(build)}/{_WRITE_MARKER_PREFIX}{hashlib.sha256(fingerprint.encode()).hexdigest()}"

    def _folder(self, name: str, build: int) -> str:
        return f"{self.root}/marts/{name}/build-{build}"


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def _aligned_select_list(source_schema: StructType, *schemas: StructType) -> str:
    """Build a select list covering all columns in ``schemas``, with nulls for those missing from ``source_schema``.

    Columns with conflicting types are cast to string unless all their types are numeric.
    """
    columns = []
    for name in dict.fromkeys(name for schema in schemas for name in schema.names):
        types = {schema[name].dataType for schema in schemas if name in schema.names}
        expr = quote_identifier(name) if name in source_schema.names else "null"
        if len(types) > 1 and not all(
            isinstance(data_type, NumericType) for data_type in types
        ):
            expr = f"string({expr})"
        columns.append(f"{expr} AS {quote_identifier(name)}")
    return ", ".join(columns)

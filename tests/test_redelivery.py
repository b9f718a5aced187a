"""Tests for content-based file deduplication, concurrent loads, date pruning and row counts collected on write."""

from datetime import date, datetime
from pathlib import Path
from threading import Barrier, Lock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.plans.ingest import audited_ingest, ingest, load_batches
from ledgerloom.plans.reconciliation import reconcile
from ledgerloom.session import side_by_side
from ledgerloom.sources import folders
from ledgerloom.sources.digests import combine_digests, content_digest
from ledgerloom.sources.landing import (
    LandingError,
    LandingTable,
    append_to_database,
    list_batch_files,
    overwrite_folder,
    read_delivery,
)
from ledgerloom.sources.schemas import INCOMING_SCHEMA, LANDED_SCHEMA
from tests.support import delivered, frame, records, transaction, write_parquet_file

CORRECTED = {"amount": 99.5, "default_flag": 1, "ingested_at": datetime(2024, 1, 9)}


@pytest.fixture
def landing(spark, tmp_path):
    return LandingTable(spark, str(tmp_path / "landing"))


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def batch(sound=25, faulty=1, day=1, **overrides):
    return [delivered(f"t{day}-{n}", day, **overrides) for n in range(sound)] + [
        delivered(None, day, **overrides)
    ] * faulty


def write_batch_file(path, rows, compression="none"):
    """Write a Parquet file and return its size, which depends only on the row count when uncompressed."""
    table = pa.Table.from_pylist(rows, to_arrow_schema(INCOMING_SCHEMA))
    pq.write_table(table, path, compression=compression, use_dictionary=False)
    return path.stat().st_size


def run(inbox, landing):
    """Run an audited ingest and return (delivered, passed, loaded, rejected, landed, staged, staged defaults)."""
    (report,) = audited_ingest(str(inbox), landing, min_rows=20).collect()
    return report[1:8]


def read_ignoring_markers(landing):
    """Return the row counts of the table and its quarantine when read as plain Parquet, ignoring commit markers."""
    return [
        landing.spark.read.parquet(root).count()
        for root in (landing.path, landing.quarantine_path)
    ]


def inject_concurrent_write(monkeypatch, method_name, concurrent_write):
    """Run ``concurrent_write`` to completion just before the next call to the given ``LandingTable`` method."""
    original = getattr(LandingTable, method_name)

    def wrapper(*args):
        monkeypatch.setattr(LandingTable, method_name, original)
        concurrent_write()
        return original(*args)

    monkeypatch.setattr(LandingTable, method_name, wrapper)


def test_digest_depends_on_content_but_not_row_order(spark):
    def digest(*rows):
        df = frame(
            spark, [dict(zip("abc", row)) for row in rows], "a long, b long, c string"
        )
        return tuple(df.repartition(3).agg(content_digest("abc")).first()[0])

    row_a, row_b = (1, None, "x"), (2, 3, "")
    assert (
        digest(row_a, row_b)
        == digest(row_b, row_a)
        == combine_digests([digest(row_a), digest(), digest(row_b)])
    )
    datasets = [
        [row_a],
        [(None, 1, "x")],
        [row_a, row_a],
        [row_b, row_b],
        [row_b],
        [(3, 2, "")],
        [(2, 3, None)],
    ]
    assert len({digest(*rows) for rows in datasets}) == len(datasets)


def test_correction_with_same_file_size_loads_exactly_once(inbox, landing):
    file_size = write_batch_file(inbox / "a.parquet", batch())
    assert run(inbox, landing) == (26, True, 25, 1, 25, 25, 0)
    assert write_batch_file(inbox / "a.parquet", batch(**CORRECTED)) == file_size
    assert run(inbox, landing) == (26, True, 25, 1, 50, 25, 25)
    assert run(inbox, landing) == (26, True, 0, 0, 50, 25, 25)
    assert {
        float(row.amount) for row in landing.spark.table("stage_transactions").collect()
    } == {99.5}
    assert landing.read_rejects().count() == 2
    (cumulative_report,) = ingest(str(inbox), landing, 20).collect()
    assert cumulative_report[1:] == (26, True, 50, 2, 50, 25)


def test_renamed_or_reordered_file_is_skipped_but_second_copy_is_loaded(inbox, landing):
    write_batch_file(inbox / "a.parquet", batch())
    run(inbox, landing)
    (inbox / "a.parquet").rename(inbox / "z.parquet")
    write_batch_file(inbox / "z.parquet", batch()[::-1], compression="zstd")
    assert run(inbox, landing) == (26, True, 0, 0, 25, 25, 0)
    write_batch_file(inbox / "b.parquet", batch())
    assert [run(inbox, landing)[:5] for _ in range(2)] == [
        (52, True, 25, 1, 50),
        (52, True, 0, 0, 50),
    ]


def test_reverted_correction_reloads_exactly_once(inbox, landing):
    for version, rows in enumerate(
        [batch(), batch(**CORRECTED), batch(), batch(**CORRECTED)], 1
    ):
        write_batch_file(inbox / "a.parquet", rows)
        assert [
            len(load_batches(str(inbox), landing, 20)[0].new) for _ in range(2)
        ] == [1, 0]
        assert (landing.read().count(), landing.read_rejects().count()) == (
            25 * version,
            version,
        )


def test_repartitioned_files_are_skipped_and_still_reconcile_after_correction(
    inbox, landing, tmp_path
):
    def get_totals_by_outcome():
        return {
            row.fate: row[2:4]
            for row in reconcile(
                str(inbox), landing, str(tmp_path / "out"), 20
            ).collect()
        }

    rows = batch(faulty=2)
    write_batch_file(inbox / "a.parquet", rows)
    run(inbox, landing)
    write_batch_file(inbox / "a.parquet", rows[:5] + rows[-1:])
    write_batch_file(inbox / "b.parquet", rows[5:-1])
    assert run(inbox, landing) == (27, True, 0, 0, 25, 25, 0)
    assert get_totals_by_outcome() == {"staged": (25, 250), "rejected": (2, 20)}
    assert landing.spark.sql(landing.query()).count() == 25

    write_batch_file(
        inbox / "a.parquet", batch(sound=2, faulty=0, **CORRECTED) + rows[2:5]
    )
    assert get_totals_by_outcome() == {
        "staged": (22, 399),
        "repeated": (3, 30),
        "rejected": (1, 10),
    }
    assert (landing.read().count(), landing.read_rejects().count()) == (30, 2)


def test_batches_before_since_date_are_not_read(inbox, landing):
    write_batch_file(inbox / "old.parquet", batch())
    write_batch_file(inbox / "new.parquet", batch(day=2))
    # Corrupt the old file's data pages so that only its footer is readable.
    content = (inbox / "old.parquet").read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    (inbox / "old.parquet").write_bytes(
        content[:4]
        + b"\xff" * (len(content) - footer_size - 4)
        + content[-footer_size:]
    )
    (report,) = ingest(str(inbox), landing, 20, since=date(2024, 1, 2)).collect()
    assert tuple(report) == (date(2024, 1, 2), 26, True, 25, 1, 25, 25)


def test_row_count_check_uses_corrected_file_contents(inbox, landing):
    write_batch_file(inbox / "a.parquet", batch())
    run(inbox, landing)
    write_batch_file(inbox / "a.parquet", batch(sound=5, **CORRECTED))
    assert run(inbox, landing) == (6, False, 0, 0, 25, 25, 0)


def test_only_corrected_day_of_file_is_reloaded(inbox, landing):
    write_batch_file(inbox / "a.parquet", batch() + batch(day=2))
    load_batches(str(inbox), landing, 20)
    write_batch_file(inbox / "a.parquet", batch() + batch(day=2, **CORRECTED))
    assert [
        row["loaded_rows"]
        for row in records(audited_ingest(str(inbox), landing, 20), "batch_date")
    ] == [0, 25]


def test_uncommitted_rows_stay_invisible_after_file_is_corrected(inbox, landing):
    def interrupt(day):
        raise InterruptedError

    write_batch_file(
        inbox / "a.parquet", batch(faulty=0) + batch(day=2, faulty=0) + batch(day=3)
    )
    with pytest.raises(InterruptedError):
        load_batches(str(inbox), landing, 20, on_landed=interrupt)
    write_batch_file(
        inbox / "a.parquet",
        batch(faulty=0) + batch(day=2, sound=0, faulty=20) + batch(day=3, faulty=0),
    )
    load_batches(str(inbox), landing, 20)
    assert (
        sorted(row.batch_date.day for row in landing.read_with_batches().collect())
        == [1] * 25 + [3] * 25
    )
    assert [row.batch_date.day for row in landing.read_rejects().collect()] == [2] * 20


def test_file_modified_between_validation_and_write_is_not_loaded(
    spark, inbox, landing
):
    write_batch_file(inbox / "a.parquet", batch())
    delivery_df = read_delivery(spark, str(inbox))
    validated_files = list_batch_files(delivery_df)
    write_batch_file(inbox / "a.parquet", batch(**CORRECTED))
    with pytest.raises(LandingError, match="changed while"):
        landing.append_files(delivery_df, validated_files)
    assert (landing.read().count(), landing.read_rejects().count()) == (0, 0)
    assert run(inbox, landing) == (26, True, 25, 1, 25, 25, 25)


@pytest.mark.parametrize("step", ["_store_files", "_commit"])
def test_attempt_superseded_by_retry_loads_nothing_and_does_not_affect_readers(
    inbox, landing, monkeypatch, step
):
    def retry():
        load_batches(str(inbox), landing, 20)
        snapshots.append(landing.read())

    write_batch_file(inbox / "a.parquet", batch())
    snapshots = [landing.create().read()]
    inject_concurrent_write(monkeypatch, step, retry)
    assert run(inbox, landing) == (26, True, 0, 0, 25, 25, 0)
    assert [df.count() for df in snapshots] == [0, 25]
    assert (
        landing.spark.sql(landing.query()).count(),
        landing.read_rejects().count(),
    ) == (25, 1)
    assert read_ignoring_markers(landing) == [25, 1]
    assert list(Path(landing.path, folders.DRAFTS_FOLDER).iterdir()) == []


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_load_interrupted_mid_commit_is_completed_by_next_writer(
    inbox, landing, monkeypatch, moves
):
    def interrupt(table, claim):
        for root in (table.path, table.quarantine_path)[:moves]:
            folders.move(
                table.spark,
                f"{root}/{claim['draft']}/load={claim['load']}",
                f"{root}/load={claim['load']}",
            )
        raise InterruptedError

    write_batch_file(inbox / "a.parquet", batch())
    landing.create()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LandingTable, "_finish", interrupt)
        load_batches(str(inbox), landing, 20)
    assert (
        landing.read().count(),
        landing.spark.sql(landing.query()).count(),
        landing.superseded(),
    ) == (0, 0, [])
    (cumulative_report,) = ingest(str(inbox), landing, 20).collect()
    assert (cumulative_report[1:], read_ignoring_markers(landing)) == (
        (26, True, 25, 1, 25, 25),
        [25, 1],
    )


def test_move_resumes_after_interruption_and_fails_on_missing_source(spark, tmp_path):
    for path in ("old/a", "new/b"):
        folders.touch(spark, str(tmp_path / path))
    for _ in range(2):
        folders.move(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    assert sorted(str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/?")) == [
        "new/a",
        "new/b",
    ]
    with pytest.raises(OSError, match="Cannot move"):
        folders.move(spark, str(tmp_path / "absent"), str(tmp_path / "other"))


def test_uncommitted_loads_are_superseded_once_retry_commits(inbox, landing):
    def interrupt(day):
        raise InterruptedError

    write_batch_file(inbox / "a.parquet", batch() + batch(day=2))
    with pytest.raises(InterruptedError):
        load_batches(str(inbox), landing, 20, on_landed=interrupt)
    assert (landing.superseded(), read_ignoring_markers(landing)) == ([], [25, 1])
    load_batches(str(inbox), landing, 20)
    assert [Path(path).name for path in landing.superseded()] == [
        "load=2024-01-02_1"
    ] * 2
    assert read_ignoring_markers(landing) == [50, 2]


def test_writer_loads_only_remaining_files_after_commit_conflict(
    inbox, landing, tmp_path, monkeypatch
):
    write_batch_file(inbox / "a.parquet", batch())
    write_batch_file(inbox / "b.parquet", [delivered("late")] + batch(day=2))
    landing.create()
    inject_concurrent_write(
        monkeypatch,
        "_commit",
        lambda: load_batches(str(inbox / "a.parquet"), landing, 20),
    )
    assert [
        [file.rows for file in day.new] for day in load_batches(str(inbox), landing, 20)
    ] == [[1], [26]]
    outcomes = reconcile(str(inbox), landing, str(tmp_path / "out"), 20).collect()
    assert sorted(row[1:3] for row in outcomes) == [
        ("rejected", 1),
        ("rejected", 1),
        ("staged", 25),
        ("staged", 26),
    ]
    assert landing.read().count() == 51


def test_stale_attempt_cannot_commit_over_correction(inbox, landing, monkeypatch):
    def load_correction():
        write_batch_file(inbox / "a.parquet", batch(**CORRECTED))
        load_batches(str(inbox), landing, 20)

    write_batch_file(inbox / "a.parquet", batch())
    landing.create()
    inject_concurrent_write(monkeypatch, "_commit", load_correction)
    with pytest.raises(LandingError, match="changed while"):
        load_batches(str(inbox), landing, 20)
    assert run(inbox, landing) == (26, True, 0, 0, 25, 25, 25)


def test_concurrent_writers_to_new_table_load_each_file_once(
    spark, inbox, landing, monkeypatch
):
    store = LandingTable._store_files
    commit = LandingTable._commit
    barrier = Barrier(3)
    commit_lock = Lock()

    def store_concurrently(*args):
        barrier.wait(120)
        store(*args)

    def commit_atomically(*args):
        # The lock simulates a file system where rename fails if the destination exists.
        with commit_lock:
            return commit(*args)

    write_batch_file(inbox / "a.parquet", batch() + batch(day=2))
    monkeypatch.setattr(LandingTable, "_store_files", store_concurrently)
    monkeypatch.setattr(LandingTable, "_commit", commit_atomically)
    runs = side_by_side(spark, *[lambda: load_batches(str(inbox), landing, 20)] * 3)
    assert sorted(
        file.day.day
        for daily_batches in runs
        for day in daily_batches
        for file in day.new
    ) == [1, 2]
    assert (landing.read().count(), landing.read_rejects().count()) == (50, 2)


def test_first_commit_wins_for_concurrent_appends_with_same_load_id(
    spark, landing, monkeypatch
):
    landing.create()
    inject_concurrent_write(
        monkeypatch,
        "_commit",
        lambda: landing.append(frame(spark, batch(3), INCOMING_SCHEMA), "night_1"),
    )
    assert landing.append(frame(spark, batch(5), INCOMING_SCHEMA), "night_1") == 0
    assert (
        landing.read().count(),
        spark.read.parquet(landing.path).count(),
        landing.superseded(),
    ) == (3, 3, [])


def test_reconciliation_counts_only_corrected_version_of_file(inbox, landing, tmp_path):
    def get_totals_by_outcome():
        return {
            row.fate: row[2:4]
            for row in reconcile(
                str(inbox), landing, str(tmp_path / "out"), 20
            ).collect()
        }

    write_batch_file(inbox / "a.parquet", batch())
    assert get_totals_by_outcome() == {"staged": (25, 250), "rejected": (1, 10)}
    write_batch_file(
        inbox / "a.parquet", batch(sound=2, faulty=0, **CORRECTED) + batch()[2:]
    )
    corrected_totals = get_totals_by_outcome()
    assert corrected_totals == {
        "staged": (2, 199),
        "repeated": (23, 230),
        "rejected": (1, 10),
    }
    (inbox / "a.parquet").rename(inbox / "b.parquet")
    assert get_totals_by_outcome() == corrected_totals


def test_reading_by_batch_date_prunes_other_loads(spark, inbox, tmp_path):
    history_path = write_parquet_file(
        tmp_path / "old.parquet", [transaction("old")], LANDED_SCHEMA
    )
    landing = LandingTable(spark, str(tmp_path / "landing"), history_path)
    write_batch_file(inbox / "a.parquet", batch() + batch(day=2))
    load_batches(str(inbox), landing, 20)
    landing.append(
        frame(spark, [delivered("extra", 2), delivered("other", 3)], INCOMING_SCHEMA),
        "mixed",
    )
    landing.append(frame(spark, [delivered("other", 1)], INCOMING_SCHEMA), "apart")
    # Corrupt the files that should be pruned, so reading any of them would raise.
    for pattern in (
        "*/load=2024-01-01_*/*.parquet",
        "*/load=apart/*.parquet",
        "old.parquet",
        "*/_receipts/*01-01_*",
    ):
        first_path, *other_paths = tmp_path.glob(pattern)
        for path in (first_path, *other_paths):
            path.write_bytes(b"not readable")

    batch_dates = [date(2024, 1, 2)]
    assert [
        row.batch_date for row in landing.read_with_batches(batch_dates).collect()
    ] == batch_dates * 26
    assert [
        row.batch_date for row in landing.read_rejects(batch_dates).collect()
    ] == batch_dates
    assert landing.read_with_batches([date(2024, 1, 5)]).collect() == []
    with pytest.raises(ValueError, match="kept for the delivered files"):
        landing.append(frame(spark, batch(), INCOMING_SCHEMA), "2024-01-02_mine")


@pytest.mark.parametrize("sound", [0, 25])
def test_sinks_count_and_write_rows_in_single_pass(
    spark, landing, tmp_path, monkeypatch, sound
):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_processed.add(len(record_batch))
            yield record_batch

    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, *_, **__: writer.save(format="noop", mode="append"),
    )
    delivery_df = frame(spark, batch(sound), INCOMING_SCHEMA).mapInArrow(
        count_rows, INCOMING_SCHEMA
    )
    assert landing.append(delivery_df) == sound
    assert overwrite_folder(delivery_df, str(tmp_path / "folder")) == sound + 1
    # Dummy JDBC URL; no connection is opened.
    assert (
        append_to_database(delivery_df, "jdbc:example:landing", "transactions") == sound
    )
    assert rows_processed.value == 3 * (sound + 1)
    assert (
        landing.append(delivery_df.limit(0)),
        overwrite_folder(delivery_df.limit(0), str(tmp_path / "folder")),
    ) == (0, 0)

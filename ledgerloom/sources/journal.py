"""Track which of a day's delivered files a landing table has ingested and which still need to be loaded.

Files are identified by content digest. Paths only distinguish corrections from additional files, and one copy from
another. Each change to a day's files creates a new journal revision, which is stored in that load's receipt.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from datetime import date
from typing import NamedTuple

from ledgerloom.sources.digests import Digest, combine_digests


class BatchFile(NamedTuple):
    """Metadata for one day's rows in one delivered file."""

    day: date
    path: str
    digest: Digest
    faulty_rows: int

    @property
    def rows(self) -> int:
        return self.digest[0]


class JournalEntry(NamedTuple):
    """An ingested file, recorded under its last known path.

    ``lot`` is the index into ``Journal.lots`` that locates its rows. Files that were repacked together (the same rows
    merged or split into different files) share a lot; every other file has its own.
    ``overwritten`` is set once different content replaces the file at that path.
    """

    file: BatchFile
    lot: int
    overwritten: bool = False


class Journal(NamedTuple):
    """One day's ingestion state as of ``revision``. ``new`` lists the files that this revision loaded.

    Each item in ``lots`` lists origins of stored rows, formatted as ``"<file path at load time> <load id>"``.
    """

    day: date
    revision: int = 0
    new: Sequence[BatchFile] = ()
    entries: Sequence[JournalEntry] = ()
    lots: Sequence[Sequence[str]] = ()

    @classmethod
    def from_json(cls, day: date, data: dict) -> Journal:
        def parse_file(
            _: str, path: str, digest: list[int], faulty_rows: int
        ) -> BatchFile:
            return BatchFile(day, path, tuple(digest), faulty_rows)

        entries = [
            JournalEntry(parse_file(*fields), lot, overwritten)
            for fields, lot, overwritten in data["entries"]
        ]
        return cls(
            day,
            data["revision"],
            [parse_file(*fields) for fields in data["new"]],
            entries,
            data["lots"],
        )

    @property
    def load_id(self) -> str:
        """A deterministic ID shared by all writers of the same revision, so that only one of them can commit."""
        return f"{self.day}_{self.revision}"

    def revised(self, delivered_files: Sequence[BatchFile]) -> Journal | None:
        """Return the next revision covering all of the day's current files, or None if this one already does.

        Ingested rows are not reloaded when their file was moved, or when the missing files were repacked into
        others. They are reloaded when they arrive as an additional copy or are redelivered to revert a correction.
        """
        active_entries = [entry for entry in self.entries if not entry.overwritten]
        unchanged, missing, unmatched_files = _match_files_to_entries(
            active_entries, delivered_files, lambda file: file
        )
        if not unmatched_files:
            return None
        moved, missing, unmatched_files = _match_files_to_entries(
            missing, unmatched_files, lambda file: file.digest
        )
        overwritten = [entry for entry in self.entries if entry.overwritten]
        next_journal = self._replace(revision=self.revision + 1, new=())

        if unmatched_files and combine_digests(
            file.digest for file in unmatched_files
        ) == combine_digests(entry.file.digest for entry in missing):
            origins = sorted(
                {
                    origin
                    for lot in {entry.lot for entry in missing}
                    for origin in self.lots[lot]
                }
            )
            repacked = [JournalEntry(file, len(self.lots)) for file in unmatched_files]
            return next_journal._replace(
                entries=unchanged + moved + overwritten + repacked,
                lots=[*self.lots, origins],
            )

        active_paths = {entry.file.path for entry in active_entries}
        delivered_paths = {file.path for file in delivered_files}
        added_files = [
            file for file in unmatched_files if file.path not in active_paths
        ]
        archived, overwritten, added_files = _match_files_to_entries(
            overwritten, added_files, lambda file: file.digest
        )
        next_journal = next_journal._replace(
            new=added_files
            + [file for file in unmatched_files if file.path in active_paths]
        )
        missing = [
            entry._replace(overwritten=entry.file.path in delivered_paths)
            for entry in missing
        ]
        loaded = [
            JournalEntry(file, lot)
            for lot, file in enumerate(next_journal.new, len(self.lots))
        ]
        lots = [
            *self.lots,
            *([f"{file.path} {next_journal.load_id}"] for file in next_journal.new),
        ]
        return next_journal._replace(
            entries=unchanged + moved + overwritten + archived + missing + loaded,
            lots=lots,
        )

    def sources(self, files: Sequence[BatchFile]) -> OriginSelection:
        """Return the origins under which the rows of ``files``, a subset of the day's files, are stored."""
        selected_entries, other_entries, _ = _match_files_to_entries(
            sorted(self.entries, key=lambda entry: -entry.overwritten),
            files,
            lambda file: file,
        )
        other_origins = {
            origin
            for lot in {entry.lot for entry in other_entries}
            for origin in self.lots[lot]
        }
        selected_lots = {entry.lot for entry in selected_entries}
        shared_lots = {
            lot for lot in selected_lots if other_origins.intersection(self.lots[lot])
        }
        shared_origins = {origin for lot in shared_lots for origin in self.lots[lot]}
        while overlapping_lots := {
            lot
            for lot in selected_lots - shared_lots
            if shared_origins.intersection(self.lots[lot])
        }:
            shared_lots |= overlapping_lots
            shared_origins.update(*(self.lots[lot] for lot in overlapping_lots))
        exclusive_origins = {
            origin for lot in selected_lots - shared_lots for origin in self.lots[lot]
        }
        return OriginSelection(
            sorted(exclusive_origins),
            sorted(shared_origins),
            [entry.file for entry in selected_entries if entry.lot in shared_lots],
        )


class OriginSelection(NamedTuple):
    """The origins of the stored rows for a selection of files.

    All rows from the ``whole`` origins belong to the selection. Rows from the ``shared`` origins belong to it only
    if they appear in the ``sharing`` files.
    """

    whole: list[str]
    shared: list[str]
    sharing: list[BatchFile]


def _match_files_to_entries(
    entries: Sequence[JournalEntry],
    files: Sequence[BatchFile],
    key: Callable[[BatchFile], Hashable],
) -> tuple[list[JournalEntry], list[JournalEntry], list[BatchFile]]:
    """Match files to entries one-to-one by ``key``. Returns updated matches, unmatched entries and unmatched files."""
    entries_by_key = defaultdict(list)
    matched_entries = []
    unmatched_files = []
    for entry in entries:
        entries_by_key[key(entry.file)].append(entry)
    for file in files:
        if candidates := entries_by_key.get(key(file)):
            matched_entries.append(JournalEntry(file, candidates.pop().lot))
        else:
            unmatched_files.append(file)
    return (
        matched_entries,
        [entry for candidates in entries_by_key.values() for entry in candidates],
        unmatched_files,
    )

"""Test which files a daily journal loads as its source folder changes. Files are strings with one character per row."""

import json
from collections import Counter
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.sources.journal import BatchFile, Journal

DAY, ROWS = date(2024, 1, 1), "xyz"


def make_batch_files(snapshot):
    return [
        BatchFile(DAY, path, (len(rows), *map(rows.count, ROWS)), 0)
        for path, rows in sorted(snapshot.items())
    ]


def count_rows(files):
    return sum((Counter(dict(zip(ROWS, file.digest[1:]))) for file in files), Counter())


def history(*snapshots):
    """Yield the journal (after a JSON round trip) and the newly loaded files for each folder snapshot."""
    journal = Journal(DAY)
    for snapshot in snapshots:
        if revised := journal.revised(make_batch_files(snapshot)):
            journal = Journal.from_json(
                DAY, json.loads(json.dumps(revised._asdict(), default=str))
            )
        yield journal, revised.new if revised else []


def landed_paths(*snapshots):
    return [
        "".join(sorted(file.path for file in new_files))
        for _, new_files in history(*snapshots)
    ]


def test_correction_and_revert_are_loaded_after_rename():
    assert landed_paths({"a": "x"}, {"b": "x"}, {"b": "y"}, {"b": "x"}, {"b": "x"}) == [
        "a",
        "",
        "b",
        "b",
        "",
    ]


def test_superseded_version_under_new_name_is_not_reloaded():
    assert landed_paths({"a": "x"}, {"a": "y"}, {"a": "y", "b": "x"}) == ["a", "a", ""]


def test_swapped_or_restored_files_are_not_reloaded():
    snapshots = (
        {"a": "x", "b": "y"},
        {"a": "y", "b": "x"},
        {"c": "z"},
        {"a": "y", "c": "z", "d": "x"},
    )
    assert landed_paths(*snapshots) == ["ab", "", "c", ""]


def test_only_modified_copy_of_duplicate_file_is_reloaded():
    assert landed_paths(
        {"a": "x", "b": "x"}, {"a": "y", "b": "x"}, {"a": "x", "b": "x"}
    ) == ["ab", "a", "a"]


def test_merged_or_split_files_are_reloaded_only_if_rows_change():
    snapshots = (
        {"a": "xx", "b": "yz"},
        {"c": "xyzx"},
        {"a": "x", "b": "xyz"},
        {"a": "x", "b": "xyz", "d": "z"},
    )
    assert landed_paths(*snapshots, {"c": "xxyyz"}) == ["ab", "", "", "d", "c"]


folder = st.dictionaries(
    st.sampled_from("abc"), st.text(ROWS[:2], min_size=1, max_size=2), min_size=1
)


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(st.lists(folder, max_size=10))
def test_every_source_row_is_stored_and_traced_exactly_once(snapshots):
    stored_files = {}
    for snapshot, (journal, new_files) in zip(snapshots, history(*snapshots)):
        for file in new_files:
            assert (
                stored_files.setdefault(f"{file.path} {journal.load_id}", file) is file
            )
        current_files = make_batch_files(snapshot)
        assert journal.revised(current_files) is None
        whole_file_keys, shared_file_keys, repacked_files = journal.sources(
            current_files
        )
        assert not set(whole_file_keys) & set(shared_file_keys)
        assert count_rows(repacked_files) <= count_rows(
            map(stored_files.get, shared_file_keys)
        )
        assert count_rows(map(stored_files.get, whole_file_keys)) + count_rows(
            repacked_files
        ) == count_rows(current_files)

"""Tests for materialized intermediate tables: size estimation, cleanup and temporary config overrides."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from ledgerloom.llm import corpus
from ledgerloom.llm.corpus import LookupTable, RollingCheckpoint
from ledgerloom.sources import folders


def test_cleanup_deletes_previous_checkpoint_but_not_unrelated_folders(spark, tmp_path):
    checkpoint = RollingCheckpoint()
    first_df = checkpoint.written(spark.range(3), "first")
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    assert first_file.exists()
    assert checkpoint.written(first_df.where("id > 0"), "second").count() == 2
    folders.remove_temp_folder(spark, str(tmp_path))
    assert (first_file.exists(), tmp_path.exists()) == (False, True)


def test_overlapping_writes_restore_session_config(spark):
    def get_cleanup_conf():
        return spark.conf.get(corpus._SHUFFLE_CLEANUP_CONF)

    first = corpus._shuffle_cleanup_enabled(spark)
    second = corpus._shuffle_cleanup_enabled(spark)
    original_value = get_cleanup_conf()
    first.__enter__()
    with second:
        assert get_cleanup_conf() == "true"
        first.__exit__(None, None, None)
    assert get_cleanup_conf() == original_value


def test_broadcast_size_includes_nested_values(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 1000)
    nested_dfs = [
        spark.sql(
            f"SELECT 1 AS id, array_repeat(struct(binary('text')), {count}) AS list"
        )
        for count in (5, 50)
    ]
    assert [LookupTable(df, "nested").small for df in nested_dfs] == [True, False]

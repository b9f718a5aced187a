from __future__ import annotations

import pickle

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from ledgerloom.llm import corpus


@pytest.fixture(autouse=True)
def self_contained_broadcasts(monkeypatch):
    """Assert that no broadcast value references the package, which executors may not have outside of tests."""
    original_broadcast = SparkContext.broadcast

    def validate_and_broadcast(sc, value):
        assert b"ledgerloom" not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", validate_and_broadcast)


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Treat every lookup table as too large for a broadcast join."""
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", -1)

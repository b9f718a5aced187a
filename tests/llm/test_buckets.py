"""Tests for coalescing record chunks into size-bounded batches."""

from __future__ import annotations

import weakref

import numpy as np

from ledgerloom.llm import buckets


def parts(*sizes):
    return [
        (chunk, chunk)
        for chunk in np.split(
            np.arange(sum(sizes), dtype=np.uint64), np.cumsum(sizes)[:-1]
        )
    ]


def test_coalesce_preserves_all_records_in_order(monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 32)
    batches = [
        records.tolist()
        for _, records in buckets.coalesce_chunks(parts(0, 3, 2, 0, 4, 1, 0))
    ]
    assert batches == [[0, 1, 2, 3, 4], [5, 6, 7, 8], [9]]


def test_empty_chunks_yield_no_batches():
    assert list(buckets.coalesce_chunks(parts(0, 0))) == []


def test_batch_is_freed_when_consumer_releases_it(monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 32)
    batches = buckets.coalesce_chunks(parts(4, 4))
    first_batch_ref = weakref.ref(next(batches)[1])
    assert first_batch_ref() is None
    assert len(list(batches)) == 1

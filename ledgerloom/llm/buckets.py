"""Group large numbers of small records by key, packing many records into each shuffled row."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.arrays import counts_to_bounds, run_bounds
from ledgerloom.session import get_shuffle_partitions

BUCKET_BYTES = 16 << 20
MAX_FAN_OUT = 8192
SHUFFLE_BLOCK_SCHEMA = "bucket int, size long, data binary"

# 64-bit hash keys and their corresponding records.
KeyedRecords = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BucketShuffle:
    """Shuffle records of dtype ``layout`` into ``count`` buckets. A task sends one compressed block per bucket.

    With more than ``MAX_FAN_OUT`` buckets, blocks would hold only a record or two. The shuffle then runs in two
    stages: records go to an intermediate bucket near their target and are repacked there.
    """

    layout: np.dtype
    count: int

    @classmethod
    def for_about(
        cls, spark: SparkSession, records: float, layout: np.dtype
    ) -> BucketShuffle:
        """Size buckets to hold up to ``BUCKET_BYTES``, with the same number of buckets per shuffle partition."""
        num_partitions = get_shuffle_partitions(spark)
        return cls(
            layout,
            num_partitions
            * max(
                1, math.ceil(records * layout.itemsize / BUCKET_BYTES / num_partitions)
            ),
        )

    def pack(self, keys: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        """Pack records into ``SHUFFLE_BLOCK_SCHEMA`` rows. The high 32 bits of a key determine its bucket."""
        bucket_ids = (keys >> 32) * np.uint64(self.count) >> 32
        if self.count <= MAX_FAN_OUT:
            return _pack_shuffle_blocks(bucket_ids, records)
        tagged_records = np.empty(len(records), self._addressed)
        tagged_records["bucket"], tagged_records["record"] = bucket_ids, records
        return _pack_shuffle_blocks(
            bucket_ids, tagged_records, together=math.isqrt(self.count)
        )

    def apply(
        self,
        blocks_df: DataFrame,
        step: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Call ``step`` with all records of each bucket, in no particular order."""
        if self.count > MAX_FAN_OUT:
            blocks_df = _apply_by_bucket(
                blocks_df,
                self._addressed,
                lambda tagged: _pack_shuffle_blocks(tagged["bucket"], tagged["record"]),
                SHUFFLE_BLOCK_SCHEMA,
            )
        return _apply_by_bucket(blocks_df, self.layout, step, schema)

    @property
    def _addressed(self) -> np.dtype:
        return np.dtype([("bucket", "<u4"), ("record", self.layout)])


def coalesce_chunks(parts: Iterable[KeyedRecords]) -> Iterator[KeyedRecords]:
    """Coalesce keys and records into chunks of about ``BUCKET_BYTES``, retaining no references to emitted chunks."""
    parts_iter = iter(parts)

    def read_next_chunk() -> KeyedRecords | None:
        buffered, num_bytes = [], 0
        for keys, records in parts_iter:
            buffered.append((keys, records))
            num_bytes += records.nbytes
            if num_bytes >= BUCKET_BYTES:
                break
        return tuple(map(joined, zip(*buffered, strict=True))) if num_bytes else None

    return iter(read_next_chunk, None)


def joined(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate records as bytes, which is much faster than field by field."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def _pack_shuffle_blocks(
    numbers: np.ndarray, records: np.ndarray, together: int = 1
) -> pa.RecordBatch:
    """Pack one block per group of ``together`` consecutive buckets. Its destination is independent of record order."""
    groups = (numbers // together).astype(
        np.min_scalar_type(numbers.max(initial=0) // together)
    )
    order = np.argsort(groups, kind="stable")
    groups, records, codec = groups[order], records.take(order), pa.Codec("zstd")
    runs = run_bounds(groups)
    dest_buckets = (
        groups[runs[:-1]] * np.uint64(together)
        + np.add.reduceat(numbers[order], runs[:-1]) % together
    )
    data = [
        codec.compress(records[start:end].view(np.uint8), asbytes=True)
        for start, end in pairwise(runs)
    ]
    columns = [
        dest_buckets.astype(np.int32),
        np.diff(runs) * records.itemsize,
        pa.array(data, pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "size", "data"])


def _apply_by_bucket(
    blocks_df: DataFrame,
    layout: np.dtype,
    step: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def process_bucket(bucket: pa.Table) -> pa.Table:
        offsets = counts_to_bounds(bucket["size"].to_numpy()).tolist()
        codec = pa.Codec("zstd")
        data = np.empty(offsets[-1], np.uint8)
        for block, (start, end) in zip(bucket["data"], pairwise(offsets), strict=True):
            data[start:end] = np.frombuffer(
                codec.decompress(block.as_buffer(), end - start, asbytes=True), np.uint8
            )
        return pa.Table.from_batches([step(data.view(layout))])

    partitioned_df = blocks_df.repartitionById(
        get_shuffle_partitions(blocks_df.sparkSession), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(process_bucket, schema)

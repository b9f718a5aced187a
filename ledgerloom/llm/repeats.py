"""Duplicate span search shared by both substring deduplicators, each of which supplies its own landmarks and records.

A landmark is the hash of a short substring, selected so that every long duplicate contains a shared one. The first pass
finds landmarks that occur in multiple documents. The second compares records of the text around them and joins the
duplicate spans back to their documents. Text with no shared landmark costs nothing after the first pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    least,
    lit,
    octet_length,
    size,
    xxhash64,
)

from ledgerloom.llm import arrays
from ledgerloom.llm.buckets import (
    SHUFFLE_BLOCK_SCHEMA,
    BucketShuffle,
    KeyedRecords,
    coalesce_chunks,
    joined,
)
from ledgerloom.llm.corpus import Rows, written
from ledgerloom.llm.texts import TextBuffer, iter_text_slices

# Hot landmark detection samples 1 in N short texts. For longer texts the probability grows with size, up to 1.
HOT_SAMPLE_ONE_IN = 64
HOT_SAMPLE_SURE_BYTES = 1 << 17
HOT_SAMPLE_COUNT = 8
MAX_HOT_LANDMARKS = 500_000

# The document span that a record represents. A ``settled`` record needs no further comparison: it is either a known
# duplicate or a back-reference that inherits the result of the span ``back`` positions earlier in the same text.
ORIGIN_FIELDS = [
    ("id", "<i8"),
    ("variant", "<i4"),
    ("start", "<i4"),
    ("size", "<i4"),
    ("settled", "?"),
    ("back", "<i4"),
]
_SPAN_DTYPE = np.dtype(ORIGIN_FIELDS)
_OCCURRENCE_DTYPE = np.dtype([("tag", "<u4"), ("id", "<i8")])


@dataclass(frozen=True)
class DocumentSlice:
    """A batch of documents, or slices starting at ``offsets``, with the landmarks they share with other documents."""

    texts: TextBuffer
    offsets: np.ndarray
    batch: pa.RecordBatch
    shared: np.ndarray
    hot: np.ndarray

    @classmethod
    def pieces(
        cls, batch: pa.RecordBatch, hot_landmarks: np.ndarray, overlap: int | None
    ) -> Iterator[DocumentSlice]:
        """Slice a batch with ``TextBuffer.pieces``. ``tags`` has the low 32 bits of each document's shared landmarks."""
        tags, rows = arrays.list_values(batch["tags"])
        shared_keys = np.sort(arrays.salt_hashes(tags.view(np.uint32), rows))
        return (
            cls(*piece, batch, shared_keys, hot_landmarks)
            for piece in TextBuffer(batch["text"]).pieces(overlap)
        )

    def is_shared(self, landmarks: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Flag all landmarks that also occur in another document. May include a few false positives."""
        has_shared_tag = arrays.isin_sorted(
            arrays.salt_hashes(landmarks.astype(np.uint32), rows), self.shared
        )
        return has_shared_tag | arrays.isin_sorted(landmarks, self.hot)

    def records(
        self,
        layout: np.dtype,
        rows: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray | int,
    ) -> np.ndarray:
        """Build records for the given spans of these texts, leaving the content empty."""
        ids, variants = (
            self.batch[name].to_numpy()[rows] for name in ("id", "variant")
        )
        return _build_records(layout, ids, variants, self.offsets[rows] + starts, sizes)


@dataclass(frozen=True)
class RepeatSearch:
    """A duplicate span search, configured with the callbacks of one deduplication method.

    ``landmarks`` returns the landmarks of a batch of texts and their row bounds. ``describe`` yields a key and a record
    of dtype ``layout``, which extends ``ORIGIN_FIELDS``, for each span near a shared landmark; records that must be
    compared have the same key. ``outdated`` flags exact duplicate records so they can be deduplicated on the map side.
    It is also used on the reduce side, unless ``overlaps`` is given to find duplicate spans between unequal records as
    well. In that case only the records of hot landmarks are deduplicated on the map side, and ``split`` assigns them
    finer-grained keys. If ``overlap`` is set, long texts are processed in slices that overlap by that many bytes.
    """

    layout: np.dtype
    landmarks_per_byte: float
    records_per_landmark: float
    landmarks: Callable[[TextBuffer], tuple[np.ndarray, np.ndarray]]
    describe: Callable[[DocumentSlice], Iterable[KeyedRecords]]
    outdated: Callable[[np.ndarray], np.ndarray]
    overlaps: Callable[[np.ndarray], np.ndarray] | None = None
    split: Callable[[np.ndarray], Iterable[KeyedRecords]] | None = None
    overlap: int | None = None

    def run(self, rows: Rows) -> DataFrame:
        """Return ``rows.frame`` with the ``starts``, ``ends`` and ``backs`` of each row's ``settled`` spans, if any."""
        texts_df = rows.frame.select(rows.id.alias("id"), rows.text.alias("text"))
        hot_landmarks, n_hot_occurrences = self._hot_landmarks(texts_df)
        shared_df = written(
            self._shared_landmarks(texts_df, hot_landmarks), "shared-landmarks"
        )
        n_occurrences = n_hot_occurrences + (
            shared_df.agg(F.sum(size("tags"))).first()[0] or 0
        )

        # Sorting makes map-side deduplication deterministic, so a retried task writes the same output.
        tagged_df = (
            rows.frame.join(shared_df.hint("merge"), rows.id == col("id"), "left")
            .select(
                rows.id.alias("id"),
                rows.variant.alias("variant"),
                rows.text.alias("text"),
                "tags",
            )
            .sortWithinPartitions("id", "variant")
        )
        key_shuffle = BucketShuffle.for_about(
            texts_df.sparkSession,
            self.records_per_landmark * n_occurrences,
            self.layout,
        )
        spans_df = self._repeated_spans(tagged_df, hot_landmarks, key_shuffle)
        # Keep the id as the only join key, as above, so both joins can reuse one shuffle of the texts.
        is_same_text = rows.variant.bitwiseXOR(col("variant")) == 0
        return rows.frame.join(
            spans_df.hint("merge"), (rows.id == col("id")) & is_same_text, "left"
        )

    def _hot_landmarks(self, texts_df: DataFrame) -> tuple[Broadcast, int]:
        """Broadcast the most frequent landmarks in a sample and estimate their total number of occurrences.

        They are treated as shared without being shuffled. This only affects where work is done, never the result.
        """

        def estimate_landmark_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for landmarks, sample_rates, counts in self._counted_landmarks(
                batches, "chance"
            ):
                yield pa.record_batch(
                    {
                        "landmark": landmarks.view(np.int64),
                        "count": counts / sample_rates,
                    }
                )

        sample_rate = greatest(
            octet_length("text") / HOT_SAMPLE_SURE_BYTES, lit(1 / HOT_SAMPLE_ONE_IN)
        )
        top_landmarks = (
            texts_df.withColumn("chance", least(sample_rate, lit(1.0)))
            .where(xxhash64("id") / 2.0**64 + 0.5 <= col("chance"))
            .mapInArrow(estimate_landmark_counts, "landmark long, count double")
            .groupBy("landmark")
            .agg(F.sum("count").alias("count"))
            .where(col("count") >= HOT_SAMPLE_COUNT * HOT_SAMPLE_ONE_IN)
            .orderBy(desc("count"), "landmark")
            .limit(MAX_HOT_LANDMARKS)
            .toArrow()
        )
        hot_landmarks = np.sort(top_landmarks["landmark"].to_numpy().view(np.uint64))
        return texts_df.sparkSession.sparkContext.broadcast(hot_landmarks), int(
            top_landmarks["count"].to_numpy().sum()
        )

    def _counted_landmarks(
        self, batches: Iterator[pa.RecordBatch], column: str
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each text slice's distinct landmarks, the text's ``column`` value, and their counts in that slice."""
        for batch in _slice_batches(batches):
            for text_slice, _ in TextBuffer(batch["text"]).pieces(self.overlap):
                landmarks, bounds, counts = arrays.distinct_by_row(
                    *self.landmarks(text_slice)
                )
                yield landmarks, np.repeat(
                    batch[column].to_numpy(), np.diff(bounds)
                ), counts

    def _shared_landmarks(
        self, texts_df: DataFrame, hot_landmarks: Broadcast
    ) -> DataFrame:
        def emit_occurrences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[KeyedRecords]:
            for landmarks, ids, _ in self._counted_landmarks(batches, "id"):
                is_rare = ~arrays.isin_sorted(landmarks, hot_landmarks.value)
                records = np.empty(is_rare.sum(), _OCCURRENCE_DTYPE)
                records["tag"], records["id"] = landmarks[is_rare], ids[is_rare]
                yield landmarks[is_rare], records

        total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        key_shuffle = BucketShuffle.for_about(
            texts_df.sparkSession,
            self.landmarks_per_byte * total_bytes,
            _OCCURRENCE_DTYPE,
        )
        return _map_reduce_by_key(
            texts_df,
            emit_occurrences,
            key_shuffle,
            _filter_repeated_tags,
            _OCCURRENCE_DTYPE,
            _to_tag_batch,
            "id long, tags array<int>",
        )

    def _repeated_spans(
        self, tagged_df: DataFrame, hot_landmarks: Broadcast, key_shuffle: BucketShuffle
    ) -> DataFrame:
        def split_hot_keys(
            keys: np.ndarray, records: np.ndarray
        ) -> Iterator[KeyedRecords]:
            is_hot = arrays.isin_sorted(keys, hot_landmarks.value)
            yield keys[~is_hot], records.compress(~is_hot)
            (_, distinct_records), duplicate_spans = self._settle(
                keys[is_hot], records.compress(is_hot)
            )
            yield duplicate_spans
            yield from chain.from_iterable(
                starmap(self._settle, self.split(distinct_records))
            )

        def emit_records(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyedRecords]:
            doc_slices = (
                doc_slice
                for batch in _slice_batches(batches)
                for doc_slice in DocumentSlice.pieces(
                    batch, hot_landmarks.value, self.overlap
                )
            )
            chunks = coalesce_chunks(
                chain.from_iterable(map(self.describe, doc_slices))
            )
            # Unlike a loop variable, starmap releases each chunk before the next one is built.
            return chain.from_iterable(
                starmap(split_hot_keys if self.split else self._settle, chunks)
            )

        schema = (
            "id long, variant int, starts array<int>, ends array<int>, backs array<int>"
        )
        return _map_reduce_by_key(
            tagged_df,
            emit_records,
            key_shuffle,
            self._repeated,
            _SPAN_DTYPE,
            _to_span_batch,
            schema,
        )

    def _settle(self, keys: np.ndarray, records: np.ndarray) -> list[KeyedRecords]:
        """Deduplicate on the map side, converting duplicates to spans with rehashed keys to avoid key skew."""
        is_duplicate = self.outdated(records)
        duplicate_spans = _merge_span_records(
            records.compress(is_duplicate), self.layout
        )
        salted_keys = arrays.mix64(
            arrays.salt_hashes(
                arrays.mix64(duplicate_spans["id"]), duplicate_spans["start"] >> 16
            )
        )
        return [
            (keys[~is_duplicate], records.compress(~is_duplicate)),
            (salted_keys, duplicate_spans),
        ]

    def _repeated(self, records: np.ndarray) -> np.ndarray:
        unresolved = records.compress(~records["settled"])
        duplicates = (
            self.overlaps(unresolved)
            if self.overlaps
            else unresolved.compress(self.outdated(unresolved))
        )
        return _merge_span_records(
            joined([records.compress(records["settled"]), duplicates]), _SPAN_DTYPE
        )


def read_spans(
    starts: pa.ListArray, ends: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the span columns from ``RepeatSearch.run`` into maximal spans, returned as starts, ends and row indices."""
    (flat_starts, rows), (flat_ends, _) = arrays.list_values(
        starts
    ), arrays.list_values(ends)
    return arrays.merge_spans(flat_starts, flat_ends, rows)


def build_span_column(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Convert spans to a column of type ``array<struct<start: long, end: long>>``."""
    return arrays.to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), bounds
    )


def _map_reduce_by_key(
    texts_df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[KeyedRecords]],
    key_shuffle: BucketShuffle,
    reduce_fn: Callable[[np.ndarray], np.ndarray],
    reduced_dtype: np.dtype,
    finalize_fn: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn``, shuffle by key for ``reduce_fn``, then shuffle the results by document for ``finalize_fn``."""
    doc_shuffle = BucketShuffle(reduced_dtype, key_shuffle.count)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return starmap(key_shuffle.pack, coalesce_chunks(map_fn(batches)))

    def reduce_bucket(records: np.ndarray) -> pa.RecordBatch:
        reduced = reduce_fn(records)
        return doc_shuffle.pack(arrays.mix64(reduced["id"]), reduced)

    return doc_shuffle.apply(
        key_shuffle.apply(
            texts_df.mapInArrow(map_partition, SHUFFLE_BLOCK_SCHEMA),
            reduce_bucket,
            SHUFFLE_BLOCK_SCHEMA,
        ),
        finalize_fn,
        schema,
    )


def _build_records(layout: np.dtype, *origin: np.ndarray | int | bool) -> np.ndarray:
    records = np.zeros(len(origin[0]), layout)
    for (name, _), values in zip(ORIGIN_FIELDS, origin, strict=False):
        records[name] = values
    return records


def _merge_span_records(records: np.ndarray, layout: np.dtype) -> np.ndarray:
    """Merge records into one ``settled`` record per maximal span, grouped by document and ``back`` offset."""
    order = np.lexsort((records["back"], records["variant"], records["id"]))
    ids, variants, back_offsets, starts, sizes = (
        records[name][order] for name in ("id", "variant", "back", "start", "size")
    )
    group_bounds = arrays.run_bounds(ids, variants, back_offsets)
    starts, ends, groups = arrays.merge_spans(
        starts, starts + sizes, arrays.row_indices(group_bounds)
    )
    return _build_records(
        layout,
        ids[group_bounds[groups]],
        variants[group_bounds[groups]],
        starts,
        ends - starts,
        True,
        back_offsets[group_bounds[groups]],
    )


def _to_span_batch(spans: np.ndarray) -> pa.RecordBatch:
    spans = _merge_span_records(spans, _SPAN_DTYPE)
    doc_bounds = arrays.run_bounds(spans["id"], spans["variant"])
    keys = [spans[name][doc_bounds[:-1]] for name in ("id", "variant")]
    fields = spans["start"], spans["start"] + spans["size"], spans["back"]
    span_columns = [
        arrays.to_list_array(values.copy(), doc_bounds) for values in fields
    ]
    return pa.record_batch(
        [*keys, *span_columns], ["id", "variant", "starts", "ends", "backs"]
    )


def _filter_repeated_tags(sightings: np.ndarray) -> np.ndarray:
    return sightings.compress(arrays.is_duplicated(sightings["tag"].astype(np.uint64)))


def _to_tag_batch(sightings: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(sightings["id"].copy())
    ids = sightings["id"][order]
    doc_bounds = arrays.run_bounds(ids)
    tags = arrays.to_list_array(sightings["tag"][order].view(np.int32), doc_bounds)
    return pa.record_batch({"id": ids[doc_bounds[:-1]], "tags": tags})


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )

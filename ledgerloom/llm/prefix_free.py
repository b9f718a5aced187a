"""Byte-level substring deduplication using a suffix order built by prefix-free parsing (Boucher et al. 2019).

A rolling hash selects trigger windows, which split the text into phrases. ``parses`` ranks the distinct phrases,
encodes the text as those ranks, and combines the suffix orders of the dictionary and the parse. A substring is a
duplicate if its run of equal suffixes in that order contains a smaller id.

Four design choices allow the suffix sort to be distributed:

* A window is a trigger if its minimum rolling hash is at either end. This depends only on the window, as the parsing
  requires, and unlike a test modulo a prime it guarantees a trigger in every substring of the target length.
* Equal substrings therefore have the same first trigger, so the sort is sharded by trigger, using the excerpts around
  each shard's triggers. A trigger found in only one document cannot match another document's suffix and is skipped.
* Suffixes are compared only up to the target length. The order of ties does not affect the result.
* A task shuffles each excerpt of a hot trigger only once. Further copies in the same text become back-references (one
  is enough for a periodic run) and inherit the result of their source once it is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.llm import arrays
from ledgerloom.llm.corpus import Rows
from ledgerloom.llm.parses import PhraseParse
from ledgerloom.llm.repeats import (
    ORIGIN_FIELDS,
    KeyedRecords,
    RepeatSearch,
    DocumentSlice,
    build_span_column,
)
from ledgerloom.llm.texts import TextBuffer, make_text_udf

_NGRAM_SIZE = 4
_RECORDS_PER_CHUNK = 100_000
# A parse uses more memory than its excerpts, so scale the record count by this factor when sizing shards.
_PARSE_WEIGHT = 3
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept_bytes binary"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, whole_characters: bool = False
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Substrings are matched against the original input and never cross documents. Duplicates within a text, or between
    rows with the same id, are kept. Adds ``n_bytes``, ``n_removed``, ``removed`` (maximal half-open byte spans) and
    ``kept_bytes``. With ``whole_characters``, a partially removed character is dropped entirely so that the output is
    valid UTF-8. See the package docstring for how edge-case rows are handled.
    """
    if not 2 * _NGRAM_SIZE <= length <= 10_000:
        raise ValueError(f"length must be between {2 * _NGRAM_SIZE} and 10000")
    rows, parser = Rows(docs), Parser(length)
    trigger_density = 2 / (parser.max_lead + 2)
    steps = (
        parser.landmarks,
        parser.excerpts,
        _mark_duplicates,
        parser.repeated,
        parser.split,
    )
    matches_df = RepeatSearch(
        parser.layout, trigger_density, _PARSE_WEIGHT, *steps, overlap=length - 1
    ).run(rows)

    def remove_duplicate_spans(
        texts: TextBuffer, *span_columns: pa.ListArray
    ) -> pa.StructArray:
        starts, ends, row_indices = _resolve_back_references(texts, *span_columns)
        spans = arrays.merge_spans(starts, ends + length - 1, row_indices)
        return _remove_spans(
            texts, *(_expand_spans(texts, *spans) if whole_characters else spans)
        )

    deduped_df = matches_df.withColumn(
        "cut",
        make_text_udf(remove_duplicate_spans, _RESULT_SCHEMA)(
            rows.text, "starts", "ends", "backs"
        ),
    )
    return rows.restore(
        deduped_df,
        **{name: col("cut")[name] for name in deduped_df.schema["cut"].dataType.names},
    )


@dataclass(frozen=True)
class Parser:
    """Parses texts and sorts their suffixes by the first ``length`` bytes.

    A record represents ``size`` suffixes with the same first trigger; the earliest starts ``lead`` bytes before it.
    Its content is the excerpt covering their first ``length`` bytes, aligned so the trigger starts at ``max_lead``.
    """

    length: int

    @property
    def width(self) -> int:
        """The largest trigger width that guarantees a trigger in every substring of ``length`` bytes."""
        return (self.length + _NGRAM_SIZE + 1) // 2

    @property
    def max_lead(self) -> int:
        """The maximum number of bytes before the first trigger of a substring."""
        return self.width - _NGRAM_SIZE - 1

    @property
    def layout(self) -> np.dtype:
        content_field = ("content", "u1", -(-(self.max_lead + self.length) // 8) * 8)
        return np.dtype([*ORIGIN_FIELDS, ("lead", "<i2"), content_field])

    def triggers(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and row index of each trigger."""
        n_windows = len(texts.data) - self.width + 1
        last_offset = self.width - _NGRAM_SIZE
        if n_windows < 1:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        ngram_hashes = np.ndarray(
            n_windows + last_offset, "<u4", texts.data, strides=1
        ) * np.uint32(arrays.GOLDEN_RATIO_64 >> 32)
        inner_min, covered = ngram_hashes[1:-1], 1
        while covered < last_offset - 1:
            step = min(covered, last_offset - 1 - covered)
            inner_min = np.minimum(inner_min[:-step], inner_min[step:])
            covered = covered + step
        first_hashes = ngram_hashes[:n_windows]
        last_hashes = ngram_hashes[last_offset:]
        positions = np.flatnonzero(
            (first_hashes <= inner_min) | (last_hashes < inner_min)
        )
        rows = arrays.row_indices(np.searchsorted(positions, texts.bounds))
        in_bounds = positions + self.width <= texts.bounds[rows + 1]
        return positions[in_bounds], rows[in_bounds]

    def landmarks(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        positions, _ = self.triggers(texts)
        return texts.stretch_hashes(positions, self.width), np.searchsorted(
            positions, texts.bounds
        )

    def excerpts(self, documents: DocumentSlice) -> Iterator[KeyedRecords]:
        """Yield excerpt records for the shared triggers, keyed by trigger hash."""
        texts = documents.texts
        positions, rows = self.triggers(texts)
        trigger_hashes = texts.stretch_hashes(positions, self.width)
        max_leads = positions - np.maximum(
            np.append(0, positions + 1)[:-1], texts.bounds[rows]
        )
        min_leads = np.maximum(positions + self.length - texts.bounds[rows + 1], 0)
        candidates = np.flatnonzero(
            documents.is_shared(trigger_hashes, rows) & (min_leads <= max_leads)
        )
        for chunk in np.array_split(
            candidates, len(candidates) // _RECORDS_PER_CHUNK + 1
        ):
            starts = positions[chunk] - max_leads[chunk] - texts.bounds[rows[chunk]]
            records = documents.records(
                self.layout,
                rows[chunk],
                starts,
                max_leads[chunk] - min_leads[chunk] + 1,
            )
            records["lead"] = max_leads[chunk]
            records["content"] = texts.stretches(
                positions[chunk] - self.max_lead, self.layout["content"].itemsize
            )
            yield trigger_hashes[chunk], self._trimmed(records)

    def split(self, records: np.ndarray) -> Iterator[KeyedRecords]:
        """Split a hot trigger's shard by emitting one record per suffix, keyed by its content hash."""
        for chunk in np.array_split(
            records, records["size"].sum() // _RECORDS_PER_CHUNK + 1
        ):
            suffixes = np.repeat(chunk, chunk["size"])
            offsets = arrays.concat_ranges(0, chunk["size"])
            suffixes["start"] += offsets
            suffixes["lead"] -= offsets
            suffixes["size"] = 1
            yield arrays.row_hashes(
                _content_as_uint64(self._trimmed(suffixes))
            ), suffixes

    def parse(self, records: np.ndarray) -> PhraseParse:
        """Build the phrase dictionary and parse of the records' excerpts."""
        sizes = records["size"] + self.length - 1
        texts = TextBuffer(
            arrays.to_binary_array(
                records["content"][self._in_excerpt(records)],
                arrays.counts_to_bounds(sizes),
            )
        )
        return PhraseParse.of(texts, self.triggers(texts)[0], self.width)

    def repeated(self, records: np.ndarray) -> np.ndarray:
        """Return records with suffixes that also occur under a smaller id, trimmed to their first and last match."""
        if not len(records):
            return records
        parse = self.parse(records)
        # Excerpts with the same parse suffix have identical sort positions, so one representative is enough.
        _, representatives, groups = np.unique(
            parse.suffix_ranks[parse.bounds[:-1]],
            return_index=True,
            return_inverse=True,
        )
        min_ids = records["id"][representatives]
        first_match = np.full(len(representatives), self.length)
        last_match = np.full(len(representatives), -1)
        np.minimum.at(min_ids, groups, records["id"].copy())
        for order, starts, run_bounds in parse.suffix_order(
            representatives, records["size"][representatives], self.length
        ):
            is_duplicate = min_ids[order] > arrays.run_minimum(
                min_ids[order], run_bounds
            )
            first_match[order[is_duplicate]] = starts[is_duplicate]
            last_match[order[is_duplicate]] = np.maximum(
                last_match[order[is_duplicate]], starts[is_duplicate]
            )

        spans = records.copy()
        has_min_id = records["id"] == min_ids[groups]
        spans["start"][has_min_id] += first_match[groups[has_min_id]]
        spans["size"][has_min_id] = (last_match - first_match + 1)[groups[has_min_id]]
        return spans.compress(spans["size"] > 0)

    def _in_excerpt(self, records: np.ndarray) -> np.ndarray:
        columns = np.arange(self.layout["content"].itemsize, dtype=np.int16)
        offsets = columns + (records["lead"] - self.max_lead)[:, None]
        return (
            offsets.view(np.uint16)
            < (records["size"] + self.length - 1).astype(np.uint16)[:, None]
        )

    def _trimmed(self, records: np.ndarray) -> np.ndarray:
        """Zero the content outside each record's excerpt, in place."""
        records["content"] *= self._in_excerpt(records)
        return records


def _content_as_uint64(records: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(records["content"]).view(np.uint64)


def _mark_duplicates(records: np.ndarray) -> np.ndarray:
    """Flag duplicates of a record with a smaller id or, failing that, of an earlier record in the same text.

    For the latter, ``back`` is set in place to the distance from the previous copy.
    """
    lanes = _content_as_uint64(records)
    order = np.lexsort(
        (
            *(records[name] for name in ("start", "variant", "id")),
            arrays.row_hashes(lanes),
        )
    )
    ids, variants, starts, *excerpt_shape = (
        records[name][order] for name in ("id", "variant", "start", "lead", "size")
    )
    run_bounds = arrays.run_bounds(*lanes.take(order, axis=0).T, *excerpt_shape)
    in_earlier_doc = ids > arrays.run_minimum(ids, run_bounds)
    back_offsets = np.diff(starts, prepend=0)
    back_offsets[in_earlier_doc] = back_offsets[run_bounds[:-1]] = back_offsets[
        arrays.run_bounds(ids, variants)[:-1]
    ] = 0
    is_duplicate = np.empty(len(records), bool)
    is_duplicate[order], records["back"][order] = (
        in_earlier_doc | (back_offsets > 0),
        back_offsets,
    )
    return is_duplicate


def _resolve_back_references(
    texts: TextBuffer, *span_columns: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Resolve back-references and return the spans in which duplicate substrings start, with their row indices."""
    (starts, rows), (ends, _), (back_offsets, _) = map(arrays.list_values, span_columns)
    is_direct = back_offsets == 0
    back_refs = np.flatnonzero(~is_direct & np.isin(rows, rows[is_direct]))
    if not len(back_refs):
        return starts[is_direct], ends[is_direct], rows[is_direct]
    starts = texts.bounds[rows] + starts
    ends = texts.bounds[rows] + ends
    is_duplicate = arrays.span_mask(starts[is_direct], ends[is_direct], len(texts.data))
    for ref in back_refs[np.argsort(starts[back_refs])]:
        start = starts[ref]
        size = ends[ref] - starts[ref]
        offset = back_offsets[ref]
        is_duplicate[start : start + size] |= np.tile(
            is_duplicate[start - offset : start][:size], -(-size // offset)
        )[:size]
    starts, ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    rows = np.searchsorted(texts.bounds, starts, "right") - 1
    return starts - texts.bounds[rows], ends - texts.bounds[rows], rows


def _expand_spans(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
    is_continuation[texts.bounds] = False
    for _ in range(3):
        starts = starts - is_continuation[texts.bounds[rows] + starts]
        ends = ends + is_continuation[texts.bounds[rows] + ends]
    return arrays.merge_spans(starts, ends, rows)


def _remove_spans(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> pa.StructArray:
    span_bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    n_removed = arrays.row_sums(ends - starts, span_bounds)
    is_removed = arrays.span_mask(
        texts.bounds[rows] + starts, texts.bounds[rows] + ends, len(texts.data)
    )
    kept_bytes = arrays.to_binary_array(
        texts.data[~is_removed], texts.bounds - arrays.counts_to_bounds(n_removed)
    )
    return pa.StructArray.from_arrays(
        [
            np.diff(texts.bounds),
            n_removed,
            build_span_column(starts, ends, span_bounds),
            kept_bytes,
        ],
        ["n_bytes", "n_removed", "removed", "kept_bytes"],
    )

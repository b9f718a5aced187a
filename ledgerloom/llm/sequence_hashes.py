"""Hashing of arbitrarily long sequences stored as one element per row."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    shiftright,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.functions.numeric import integer_divide
from ledgerloom.operators.ranking import sum_preceding

# Maximum number of elements of one sequence that are sorted or collected together.
BLOCK_ELEMENTS = 1 << 16
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SequenceHasher:
    """Builds sequence fingerprints: a ``length`` and a polynomial hash modulo a prime in each of several ``lanes``.

    Fingerprints form a monoid: the fingerprint of a concatenation is the product of the fingerprints of its parts,
    so sequences can be combined without rereading their elements.
    """

    lanes: int = 3
    prime: int = 2**31 - 1

    @property
    def empty(self) -> Column:
        """The fingerprint of the empty sequence, which is the identity for ``product``."""
        return self._struct("0L", ["0L"] * self.lanes)

    def product(self, left: str, right: str, longest: int) -> Column:
        """Return the fingerprint of ``left`` (at most ``longest`` elements) concatenated with ``right``."""
        hashes = [
            f"{left}.h{lane} + {self._shifted(f'{right}.h{lane}', lane, f'{left}.length', longest)}"
            for lane in range(self.lanes)
        ]
        return self._struct(f"{left}.length + {right}.length", hashes)

    def with_prefixes(
        self,
        elements_df: DataFrame,
        keys: Sequence[str],
        element_col: str,
        longest: int,
    ) -> DataFrame:
        """Add exclusive (``before``) and inclusive (``through``) prefix fingerprints. Requires a 0-based ``index``."""
        element_hashes = [
            f"pmod(xxhash64({lane}, {element_col}), {self.prime})"
            for lane in range(self.lanes)
        ]
        terms = {
            f"_term{lane}": expr(self._shifted(value, lane, "index", longest))
            for lane, value in enumerate(element_hashes)
        }
        block_keys = [*keys, "_block"]
        sequence_window = Window.partitionBy(*keys).orderBy("_block")
        block_window = Window.partitionBy(*block_keys).orderBy("index")
        terms_df = elements_df.withColumns(
            {**terms, "_block": integer_divide(col("index"), BLOCK_ELEMENTS)}
        )
        block_offsets_df = (
            terms_df.groupBy(*block_keys)
            .agg(*[F.sum(term).alias(term) for term in terms])
            .select(
                *block_keys,
                *[
                    sum_preceding(term, sequence_window).alias(f"{term}_opening")
                    for term in terms
                ],
            )
        )
        prefix_sums_df = terms_df.withColumns(
            {f"{term}_within": sum_preceding(term, block_window) for term in terms}
        )
        return prefix_sums_df.join(block_offsets_df.hint("merge"), block_keys).select(
            *elements_df.columns,
            self._struct(
                "index", [f"{term}_opening + {term}_within" for term in terms]
            ).alias("before"),
            self._struct(
                "index + 1",
                [f"{term}_opening + {term}_within + {term}" for term in terms],
            ).alias("through"),
        )

    def _shifted(self, value: str, lane: int, exponent: str, most: int) -> str:
        """Build SQL for ``value * base ** exponent`` modulo the prime, using exponentiation by squaring."""
        base = 2 + int.from_bytes(sha256(bytes([lane])).digest(), "big") % (
            self.prime - 2
        )
        for bit in range(most.bit_length()):
            value = f"({value} * if(getbit({exponent}, {bit}) = 1, {pow(base, 1 << bit, self.prime)}, 1) % {self.prime})"
        return value

    def _struct(self, length: str, hashes: Sequence[str]) -> Column:
        lane_fields = ", ".join(
            f"({value}) % {self.prime} AS h{lane}" for lane, value in enumerate(hashes)
        )
        return expr(f"struct({length} AS length, {lane_fields})")


def serialize_member_blocks(
    members_df: DataFrame, key: str, member_col: str, name: str
) -> DataFrame:
    """Serialize each ``key``'s distinct integer members into ascending, comma-separated blocks in column ``name``.

    ``_first`` is the sort key of the blocks. Blocks have a bounded size and are split by rank rather than by value,
    so hashed ids fill them as densely as sequential ids.
    """
    sorted_df = (
        members_df.select(key, member_col)
        .repartitionByRange(key, member_col)
        .distinct()
        .sortWithinPartitions(key, member_col)
    )
    block_id = shiftright(
        monotonically_increasing_id(), BLOCK_ELEMENTS.bit_length() - 1
    )
    serialized = array_join(
        sort_array(collect_list(member_col)).cast("array<string>"), ","
    )
    grouped = sorted_df.withColumn("_block", block_id).groupBy(key, "_block")
    return grouped.agg(F.min(member_col).alias("_first"), serialized.alias(name)).drop(
        "_block"
    )


def compute_id_digests(
    members_df: DataFrame, key: str, member_col: str, name: str
) -> DataFrame:
    """Compute the SHA-256 of each ``key``'s distinct integer members (ascending, decimal, comma-separated) as ``name``.

    Sorting and serialization are distributed across the cluster in blocks. SHA-256 cannot be parallelized, so each
    key's blocks are then streamed through a single hasher, which holds only the current block.
    """
    blocks_df = serialize_member_blocks(members_df, key, member_col, name)
    sorted_df = (
        blocks_df.repartition(key).sortWithinPartitions(key, "_first").select(key, name)
    )
    schema = to_arrow_schema(sorted_df.schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for key_value, key_rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(key)
        ):
            hasher = sha256(next(key_rows)[name].encode())
            for row in key_rows:
                hasher.update(f",{row[name]}".encode())
            yield {key: key_value, name: hasher.hexdigest()}

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return sorted_df.mapInArrow(iter_digest_batches, sorted_df.schema)

"""Table content digests that are independent of row order and file layout."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    lit,
    shiftleft,
    shiftright,
    xxhash64,
)

from ledgerloom.functions.numeric import coalesce_zero

# The row count, followed by the sums of the four 32-bit parts of the row hashes.
Digest = tuple[int, ...]


def content_digest(columns: Sequence[str]) -> Column:
    """Aggregate a group into a ``Digest``. It uses sums, so duplicate rows count and partial digests are additive."""
    # Spark's hash functions skip nulls, so add null flags to detect a value that moves to an adjacent column.
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    hashes = [xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)]
    hash_parts = [
        shiftright(shiftleft(row_hash, bit_offset), 32)
        for row_hash in hashes
        for bit_offset in (0, 32)
    ]
    return array(count("*"), *[coalesce_zero(F.sum(part)) for part in hash_parts])


def combine_digests(digests: Iterable[Sequence[int]]) -> Digest:
    """Combine the digests of several tables into the digest of all their rows."""
    return tuple(map(sum, zip(*digests, strict=True)))

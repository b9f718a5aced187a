"""Select the rows at a few exact ranks without a global sort.

A histogram with bins in sort order locates the bin containing each target rank. Oversized bins are split with a finer
histogram, using the next sort key once all their rows are tied. Only counts are shuffled until the bins are small
enough; then only the rows in those bins are sorted, each bin within a single task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_
from os.path import commonprefix
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat_ws,
    count,
    desc_nulls_last,
    explode,
    floor,
    least,
    lit,
    log1p,
    nanvl,
    row_number,
    signum,
    struct,
    substring,
    when,
)

MAX_SORTED_ROWS = 200_000

# The initial numeric histogram uses LOG_BINS bins per factor of e; refinements use LINEAR_BINS bins in total.
LOG_BINS = 64
LINEAR_BINS = 1024
_LOG_MAGNITUDE_LIMIT = 1000.0

# Strings are binned by this many bytes after their common prefix.
PREFIX_BYTES = 2


class SortKey(NamedTuple):
    """A column to sort by. Nulls come last in either direction."""

    column: str
    descending: bool = False

    def order(self) -> Column:
        return (
            desc_nulls_last(self.column)
            if self.descending
            else asc_nulls_last(self.column)
        )

    def follows(self, value: Any) -> Column:
        """Return a predicate matching rows that sort strictly after ``value``."""
        if value is None:
            return lit(False)
        column = col(self.column)
        return column.isNull() | (column < value if self.descending else column > value)


@dataclass(frozen=True, eq=False)
class _Bin:
    """A histogram bin in one ordering: ``rows`` consecutive rows matching ``labels``, starting at offset ``before``."""

    ordering: int
    labels: tuple[tuple[Column, Any], ...] = ()
    before: int = 0
    rows: int = 0
    divisible: bool = True

    @cached_property
    def members(self) -> Column:
        return reduce(
            and_, [label.eqNullSafe(value) for label, value in self.labels], lit(True)
        )

    def holds(self, rank: int) -> bool:
        return self.before < rank <= self.before + self.rows


class _BinSplit(NamedTuple):
    """A split of a parent bin by a label expression that is non-decreasing in ``key``."""

    whole: _Bin
    key: SortKey
    label: Column


def select_rows_at_ranks(
    frame: DataFrame,
    orderings: Sequence[Sequence[SortKey]],
    ranks: Callable[[int], Sequence[int]],
) -> list[list[Row]]:
    """For each ordering, return the sort columns of the rows at the 1-based ranks given by ``ranks(row_count)``.

    Sort keys must be numeric or string columns. All orderings share each scan, but at least two scans are needed, so
    materialize ``frame`` first if it is expensive.
    """
    string_columns = {name for name, dtype in frame.dtypes if dtype == "string"}
    splits = [
        _BinSplit(
            _Bin(index),
            key,
            _initial_bin_label(key.column, key.column in string_columns),
        )
        for index, (key, *_) in enumerate(orderings)
    ]
    bins = list(_compute_histograms(frame, splits))
    target_ranks = ranks(sum(bin_.rows for bin_ in bins) // len(orderings))
    while True:
        bins = [bin_ for bin_ in bins if any(map(bin_.holds, target_ranks))]
        oversized_bins = [
            bin_ for bin_ in bins if bin_.rows > MAX_SORTED_ROWS and bin_.divisible
        ]
        if not oversized_bins:
            return (
                _pick(frame, orderings, bins, target_ranks)
                if bins
                else [[] for _ in orderings]
            )
        refined_bins = _compute_histograms(
            frame, list(_refine_splits(frame, orderings, oversized_bins))
        )
        bins = [*(bin_ for bin_ in bins if bin_ not in oversized_bins), *refined_bins]


def _compute_histograms(
    frame: DataFrame, splits: Sequence[_BinSplit]
) -> Iterator[_Bin]:
    """Yield the child bins of each split in sort order."""
    labels = [
        when(col("_bin") == index, split.label) for index, split in enumerate(splits)
    ]
    counts = defaultdict(dict)
    for row in (
        _explode_by_bin(frame, [split.whole for split in splits])
        .groupBy("_bin", *labels)
        .count()
        .collect()
    ):
        counts[row[0]][row[row[0] + 1]] = row[-1]
    for index, (parent, key, label) in enumerate(splits):
        bin_sizes, offset = counts[index], parent.before
        for value in sorted(bin_sizes.keys() - {None}, reverse=key.descending) + [
            None
        ] * (None in bin_sizes):
            size = bin_sizes[value]
            yield _Bin(
                parent.ordering,
                (*parent.labels, (label, value)),
                offset,
                size,
                divisible=size != parent.rows,
            )
            offset += size


def _refine_splits(
    frame: DataFrame, orderings: Sequence[Sequence[SortKey]], bins: Sequence[_Bin]
) -> Iterator[_BinSplit]:
    """Split each bin on its first non-constant sort key, between that key's minimum and maximum."""

    def build_key_stats(bin_: _Bin, key: SortKey) -> Column:
        value = when(bin_.members, col(key.column))
        is_constant = F.min(value).eqNullSafe(F.max(value)) & count(value).isin(
            0, bin_.rows
        )
        return struct(is_constant, F.min(value), F.max(value))

    stats = frame.agg(
        *[
            struct(*[build_key_stats(b, key) for key in orderings[b.ordering]])
            for b in bins
        ]
    ).first()
    for bin_, key_stats in zip(bins, stats):
        key, (_, low, high) = min(
            zip(orderings[bin_.ordering], key_stats), key=lambda entry: entry[1][0]
        )
        yield _BinSplit(bin_, key, _range_bin_label(col(key.column), low, high))


def _pick(
    frame: DataFrame,
    orderings: Sequence[Sequence[SortKey]],
    bins: Sequence[_Bin],
    ranks: Sequence[int],
) -> list[list[Row]]:
    columns = list(dict.fromkeys(key.column for keys in orderings for key in keys))
    sort_exprs = []
    for index, keys in enumerate(orderings):
        in_ordering = col("_bin").isin(
            [bin_id for bin_id, bin_ in enumerate(bins) if bin_.ordering == index]
        )
        for key in keys:
            value = when(in_ordering, col(key.column))
            sort_exprs.append(
                value.desc_nulls_last() if key.descending else value.asc_nulls_last()
            )
    targets = [
        f"{n} {rank - bin_.before}"
        for n, bin_ in enumerate(bins)
        for rank in ranks
        if bin_.holds(rank)
    ]
    position = row_number().over(Window.partitionBy("_bin").orderBy(*sort_exprs))
    ranked_df = _explode_by_bin(frame.select(*columns), bins).withColumn(
        "_place", position
    )
    matched_df = ranked_df.where(concat_ws(" ", "_bin", "_place").isin(targets)).select(
        "_bin", "_place", struct(*columns)
    )
    rows = {
        (bins[n].ordering, bins[n].before + position): row
        for n, position, row in matched_df.collect()
    }
    return [[rows[index, rank] for rank in ranks] for index in range(len(orderings))]


def _explode_by_bin(frame: DataFrame, bins: Sequence[_Bin]) -> DataFrame:
    bin_ids = array(*[when(bin_.members, bin_id) for bin_id, bin_ in enumerate(bins)])
    return frame.withColumn("_bin", explode(bin_ids)).where("_bin is not null")


def _initial_bin_label(column: str, is_string: bool) -> Column:
    """Build a bin label that needs no column statistics. NaN, which Spark sorts above infinity, gets its own bin."""
    if is_string:
        return substring(col(column).cast("binary"), 1, PREFIX_BYTES)
    value = col(column).cast("double")
    magnitude = signum(value) * least(log1p(F.abs(value)), lit(_LOG_MAGNITUDE_LIMIT))
    return floor(nanvl(magnitude, lit(2 * _LOG_MAGNITUDE_LIMIT)) * LOG_BINS)


def _range_bin_label(value: Column, low: Any, high: Any) -> Column:
    if low is None or not low < high:
        return when(value.isNotNull(), 0)
    if isinstance(low, str):
        return substring(
            value.cast("binary"),
            len(commonprefix([low.encode(), high.encode()])) + 1,
            PREFIX_BYTES,
        )
    # Subtracting before the cast could overflow, so only do it when the bounds are equal at double precision.
    if float(low) == float(high):
        return floor((value - low).cast("double") / float(high - low) * LINEAR_BINS)
    return floor(
        (value.cast("double") - float(low)) / (float(high) - float(low)) * LINEAR_BINS
    )

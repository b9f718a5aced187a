"""Mix sources to target weights on a low-discrepancy schedule, using only built-in Spark functions.

Each source is a stream of documents, reshuffled every epoch and split into blocks with a fixed word count.
Van der Corput points are mapped through the cumulative weights to assign a source to each schedule slot, and
a source's n-th slot receives its n-th block. Any contiguous range of the mix then approximates the target
proportions, and the full mix matches them to the word.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    getbit,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    when,
    xxhash64,
)

from ledgerloom.functions.numeric import array_literal, coalesce_zero, integer_divide
from ledgerloom.llm.corpus import (
    WORD_PATTERN,
    LookupTable,
    Rows,
    with_prefix_sum,
    written,
)
from ledgerloom.operators.joins import null_safe_join
from ledgerloom.operators.ranking import with_row_positions
from ledgerloom.session import get_shuffle_partitions

ROWS_PER_RANGE = 500_000


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with null last."""
    rows = Rows(docs)
    sources = rows.frame.select(
        rows["source"].cast("string").alias("source")
    ).distinct()
    ranked_sources, _ = with_row_positions(sources, [asc_nulls_last("source")])
    weight = array_literal(weight_cycle, "double")[
        (col("row_position") - 1) % len(weight_cycle)
    ]
    return ranked_sources.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class SourceMixer:
    """Sample ``budget`` times the corpus word count, allocated by a table of ``source`` and ``weight``.

    Each source is capped at ``max_epochs``, and any shortfall is redistributed among the others by weight.
    Null is treated as a regular source. Sources without a positive weight and texts without words contribute nothing.
    Duplicate rows count as separate documents. The result depends on the rows and the seed, but not on row order.
    """

    budget: float = 1.0
    max_epochs: float = 3.0
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (self.budget >= 0 and self.max_epochs > 0 and self.block_words > 0):
            raise ValueError(
                "budget must not be negative, and max_epochs and block_words must be positive"
            )

    def schedule(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return the mixing schedule, with one row per document chunk.

        Each row places ``words`` words of ``doc_id``, beginning at word ``start``, at ``offset`` within ``slot``, and
        includes the ``source`` and ``epoch``. Slots are read in ascending order; their numbers are not consecutive.
        """
        _, sources, chunks = self._plan(Rows(docs), weights)
        joined_df = sources.onto(chunks, ["number"], "row")
        return joined_df.select(
            "slot", "offset", "source", "doc_id", "epoch", "start", "words"
        )

    def usage(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its ``source``, ``source_size`` and ``target``.

        ``slots`` lists the schedule slots containing those words, and ``first_slot`` is the lowest, or null if empty.
        """
        doc_sizes, sources, chunks = self._plan(Rows(docs), weights)
        usage_df = chunks.groupBy("row").agg(
            F.sum("words").alias("taken"), collect_set("slot").alias("slots")
        )
        slot_columns = array_min("slots").alias("first_slot"), sort_array(
            coalesce("slots", array())
        ).alias("slots")
        return sources.onto(
            doc_sizes.join(usage_df, "row", "left"), ["source"], "row"
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce_zero("taken").alias("taken"),
            "source",
            *slot_columns,
        )

    def resample(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return whole input rows, each repeated as many times as it is sampled.

        A document truncated by its source's quota counts if at least half of its words are sampled.
        """
        rows = Rows(docs)
        _, _, chunks = self._plan(rows, weights)
        repeat_counts = (
            chunks.groupBy("id", "content")
            .agg(F.round(F.sum("words") / F.max("size")).cast("long").alias("times"))
            .where("times > 0")
        )
        keyed_df = rows.frame.withColumns({"id": rows.id, "content": _row_hash(rows)})
        numbered_df = keyed_df.withColumn(
            "copy", row_number().over(Window.partitionBy("id", "content").orderBy("id"))
        )
        joined_df = numbered_df.where("copy = 1").join(repeat_counts, ["id", "content"])
        return rows.restore(
            joined_df.withColumn("copy", explode(sequence(lit(1), "times")))
        )

    def _plan(
        self, rows: Rows, weights: DataFrame
    ) -> tuple[DataFrame, LookupTable, DataFrame]:
        doc_sizes = written(
            rows.frame.select(
                monotonically_increasing_id().alias("row"),
                rows["doc_id"].alias("doc_id"),
                rows.id.alias("id"),
                rows["source"].cast("string").alias("source"),
                regexp_count(rows.text, lit(WORD_PATTERN)).cast("long").alias("size"),
                _row_hash(rows).alias("content"),
            ),
            "document-sizes",
        )
        sources = self._quotas(doc_sizes, weights)
        num_blocks, num_docs = sources.frame.agg(
            coalesce_zero(F.sum("blocks")), coalesce_zero(F.sum("documents"))
        ).first()
        chunks = self._blocks(sources.onto(doc_sizes, ["source"], "row"), num_docs)
        return (
            doc_sizes,
            sources,
            chunks.join(self._slots(sources, num_blocks), ["number", "block"]),
        )

    def _quotas(self, doc_sizes: DataFrame, weights: DataFrame) -> LookupTable:
        """Compute each source's target, its quota in whole words and in blocks, and its global block offset."""
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
        valid_weights = weights.where("weight > 0 AND NOT isnan(weight)")
        source_weights = valid_weights.groupBy("source").agg(
            F.sum("weight").alias("weight")
        )
        numbered_df = null_safe_join(
            source_sizes, source_weights, ["source"], "left"
        ).withColumn("number", monotonically_increasing_id())
        sources = written(numbered_df, "sources")
        weight = coalesce_zero("weight").cast("double")
        max_words = col("source_size") * self.max_epochs

        # Water-filling: raise the words per unit of weight until the uncapped sources cover the remaining budget.
        words_per_weight, prev_num_capped = 0.0, -1
        while True:
            is_capped = max_words <= weight * words_per_weight
            total_words, capped_words, uncapped_weight, num_capped, num_sources = (
                sources.agg(
                    *[
                        coalesce_zero(F.sum(column))
                        for column in (
                            "source_size",
                            when(is_capped, max_words),
                            when(~is_capped, weight),
                        )
                    ],
                    count_if(is_capped),
                    count("*"),
                ).first()
            )
            if num_capped == prev_num_capped or not uncapped_weight:
                break
            words_per_weight = max(
                words_per_weight,
                (total_words * self.budget - capped_words) / uncapped_weight,
            )
            prev_num_capped = num_capped

        target = least(max_words, weight * words_per_weight)
        quota = least(F.round(target).cast("long"), floor(max_words))
        quotas = sources.withColumns(
            {
                "target": target,
                "quota": quota,
                "blocks": integer_divide(
                    quota + self.block_words - 1, self.block_words
                ),
                "lane": pmod(
                    xxhash64("source"),
                    lit(math.ceil((num_sources + 1) / ROWS_PER_RANGE)),
                ),
            }
        )
        return LookupTable(
            with_prefix_sum(
                quotas, "first_point", col("blocks"), [], ["lane"], ["source"]
            ),
            "quotas",
        )

    def _slots(self, sources: LookupTable, num_blocks: int) -> DataFrame:
        """Assign each ``slot`` a source ``number`` and a ``block``, which is its rank among that source's slots."""
        spark = sources.frame.sparkSession
        num_bits = max(num_blocks - 1, 1).bit_length()
        slot = col("slot")
        reversed_bits = sum(
            shiftleft(getbit(slot, lit(bit)).cast("long"), num_bits - 1 - bit)
            for bit in range(num_bits)
        )
        points = (
            spark.range(1 << num_bits).toDF("slot").withColumn("point", reversed_bits)
        )

        # Bin the points and source intervals to turn the range join into an equi-join.
        first_point = col("first_point")
        last_point = col("first_point") + col("blocks") - 1
        bin_size = max(
            1,
            min(
                num_blocks // max(sources.count, get_shuffle_partitions(spark)),
                ROWS_PER_RANGE,
            ),
        )
        bins = explode(
            sequence(
                integer_divide(first_point, bin_size),
                integer_divide(last_point, bin_size),
            )
        )
        intervals = sources.frame.where("blocks > 0").select(
            "number", "first_point", "blocks", bins.alias("cell")
        )
        slots = (
            points.withColumn("cell", integer_divide(col("point"), bin_size))
            .join(intervals, "cell")
            .where(col("point").between(first_point, last_point))
            .select(
                "slot",
                "number",
                floor(
                    slot / (1 << num_bits) * _range_count(points, "blocks", num_blocks)
                ).alias("lane"),
            )
        )
        return with_prefix_sum(
            slots, "block", lit(1), ["number"], ["lane"], ["slot"]
        ).drop("lane")

    def _blocks(self, doc_sizes: DataFrame, num_docs: int) -> DataFrame:
        """Split shuffled documents into the chunks that fill each ``block`` of a source, up to its quota."""
        epochs = sequence(lit(0), integer_divide(col("quota") - 1, col("source_size")))
        shuffle_hash = xxhash64("content", "epoch", lit(self.seed))
        range_id = floor(
            (shuffle_hash / 2.0**64 + 0.5)
            * _range_count(doc_sizes, "documents", num_docs)
        )
        shuffled_df = (
            doc_sizes.where("size > 0 AND quota > 0")
            .withColumn("epoch", explode(epochs))
            .withColumns({"lane": range_id, "draw": shuffle_hash})
            .select(
                "number",
                "quota",
                "row",
                "doc_id",
                "id",
                "content",
                "size",
                "epoch",
                "lane",
                "draw",
            )
        )
        offsets_df = with_prefix_sum(
            shuffled_df,
            "begin",
            col("size"),
            ["number"],
            ["epoch", "lane"],
            ["draw", "row"],
        )

        doc_start = col("begin")
        block_start = col("block") * self.block_words
        doc_end = least(doc_start + col("size"), "quota")
        chunk_start = greatest(doc_start, block_start)
        spanned_blocks = sequence(
            integer_divide(doc_start, self.block_words),
            integer_divide(doc_end - 1, self.block_words),
        )
        return (
            offsets_df.where("begin < quota")
            .withColumn("block", explode(spanned_blocks))
            .withColumns(
                {"start": chunk_start - doc_start, "offset": chunk_start - block_start}
            )
            .withColumn(
                "words", least(doc_end, block_start + self.block_words) - chunk_start
            )
            .drop("quota", "lane", "draw", "begin")
        )


def _range_count(df: DataFrame, count_column: str, total_rows: int) -> Column:
    """Return the number of range partitions for a source that has ``count_column`` rows out of ``total_rows``."""
    return ceil(
        col(count_column)
        / max(
            1,
            min(total_rows // get_shuffle_partitions(df.sparkSession), ROWS_PER_RANGE),
        )
    )


def _row_hash(rows: Rows) -> Column:
    """Hash all columns of a row, to determine the shuffle order and serve as a join key back to the input."""
    return xxhash64(
        *[
            expr
            for name in rows.frame.columns
            for expr in (col(name).cast("string"), isnull(name))
        ]
    )

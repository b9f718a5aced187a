"""Near-duplicate clustering with a chosen-path set similarity join (Christiani, Pagh and Sivertsen 2018).

Each document is a set of word shingles, summarised by a sketch of 128 MinHash tokens. Each tree node samples sketch
positions at random, ``1 / threshold`` on average, and routes each of its documents to one child per position, keyed by
the document's token there. Similar documents thus share one child on average, while dissimilar ones quickly separate.
Small nodes are compared pairwise on the full sets; oversized nodes are split further. Multiple independent trees are
used to reach the target recall.

Groups of duplicates take linear work. Identical sets enter the trees only once. The members of an oversized node are
first compared with its minimum id, and a node is pruned once all its members are known to be connected. Nodes that
are still oversized at the maximum depth are compared in blocks, so no node is ever truncated. Where that would need a
large many-to-many comparison, as with pages generated from one template, an exact prefix filter on the rarest shingles
narrows down the candidates first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from ledgerloom.llm import arrays
from ledgerloom.llm.components import (
    EDGE_SCHEMA,
    compare_in_cells,
    connected_components,
    spanning_links,
)
from ledgerloom.llm.corpus import (
    FIRST_SURROGATE_ID,
    LookupTable,
    Rows,
    write_compacted,
    written,
)
from ledgerloom.llm.crowds import possible_partners
from ledgerloom.llm.texts import TextBuffer, iter_text_slices, make_text_udf

SKETCH_TOKENS = 128
LEVELS_PER_SHUFFLE = 4
CELL_BYTES = 2 << 20
CELL_DOCUMENTS = 512
MAX_OUTSIDERS = 1024
_PATH_BATCH_SIZE = 100_000
_MAX_SPARSE_DOC_FREQ = 8
_SKETCH_SCHEMA = "n_shingles long, digest binary, tokens binary"


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    ASCII letters are lower-cased. A text shorter than ``shingle_words`` is a single shingle, and a text with no words
    matches nothing. There are no false positives, and a pair exactly at the threshold is connected with a probability
    of at least ``recall``. Nodes with more than ``node_size`` documents are oversized. Rows that share an id count as
    one cluster member, regardless of their texts. See the package documentation for other edge cases.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    node_size: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.node_size > 1
        ):
            raise ValueError(
                "Expected a threshold from 0.5 to 1, a recall below 1 and positive sizes"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Assign each row to a cluster, returning only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

        ``component_id`` is the minimum id in the connected component, or null if none of its members has an id.
        ``kept`` flags the rows with that id.
        """
        sketches, roots = self._connect(Rows(docs))
        root = coalesce("root", "id")
        return roots.onto(sketches, ["id"], "n_shingles", "left").select(
            "doc_id",
            "n_shingles",
            when(col("doc_id").isNotNull() | (root < FIRST_SURROGATE_ID), root).alias(
                "component_id"
            ),
            isnull("root").alias("kept"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per cluster: the one with the minimum id, breaking ties by text."""
        rows = Rows(docs)
        sketches, roots = self._connect(rows)
        keyed_df = rows.frame.withColumns({"id": rows.id, "variant": rows.variant})
        canonical_df = roots.onto(keyed_df, ["id"], "variant", "left").where(
            isnull("root")
        )
        # Ranking the rows within an id shuffles the texts, so skip it when ids are already unique.
        if not sketches.groupBy("id").count().where("count > 1").count():
            return rows.restore(canonical_df)
        tiebreakers = [col(name).cast("string") for name in rows.frame.columns]
        rank = row_number().over(
            Window.partitionBy("id").orderBy(rows["text"], *tiebreakers)
        )
        return rows.restore(canonical_df.withColumn("rank", rank).where("rank = 1"))

    def trees(self, depth: int) -> int:
        """Return how many trees of the given depth reach the target recall, given that all share the same sketch."""
        match_counts = np.arange(SKETCH_TOKENS + 1)
        match_pmf = np.array([float(math.comb(SKETCH_TOKENS, k)) for k in match_counts])
        match_pmf *= self.threshold**match_counts * (1 - self.threshold) ** (
            SKETCH_TOKENS - match_counts
        )
        p_extra_child, min_children = math.modf(1 / self.threshold)
        p_miss = np.zeros(SKETCH_TOKENS + 1)
        for _ in range(depth):
            p_child_miss = 1 - match_counts / SKETCH_TOKENS * (1 - p_miss)
            p_miss = p_child_miss**min_children * (
                1 - p_extra_child + p_extra_child * p_child_miss
            )
        return next(
            num_trees
            for num_trees in count(1)
            if match_pmf @ p_miss**num_trees <= 1 - self.recall
        )

    def _connect(self, rows: Rows) -> tuple[DataFrame, LookupTable]:
        texts = rows.frame.select(
            rows["doc_id"].alias("doc_id"), rows.id.alias("id"), rows.text.alias("text")
        )
        sketch = make_text_udf(self._sketch, _SKETCH_SCHEMA)("text")
        sketches = written(
            texts.withColumn("sketch", sketch).select("doc_id", "id", "sketch.*"),
            "sketches",
        )

        non_empty = sketches.where("n_shingles > 0").withColumn(
            "digest", base64("digest")
        )
        id_ranges = non_empty.groupBy("digest").agg(
            F.min("id").alias("first"), F.max("id").alias("last")
        )
        with_first_id = LookupTable(
            id_ranges.where("first < last").drop("last"), "equal-sets"
        ).onto(non_empty, ["digest"], "id", "left")
        duplicate_edges = with_first_id.where("first < id").select(
            col("id").alias("high"), col("first").alias("low")
        )
        unique_sketches = with_first_id.where("first IS NULL OR first = id").select(
            "id", "tokens"
        )
        edges = self._search(unique_sketches, texts.drop("doc_id"), sketches.count())
        return sketches, connected_components(edges.unionByName(duplicate_edges))

    def _search(
        self, sketches: DataFrame, texts: DataFrame, num_docs: int
    ) -> DataFrame:
        """Find edges by traversing the trees deep enough to separate documents that share a third of their tokens."""
        num_steps = max(
            2,
            math.ceil(
                math.log(max(num_docs / self.node_size, 1), 3) / LEVELS_PER_SHUFFLE
            ),
        )
        roots = [
            xxhash64(lit(self.seed), lit(tree))
            for tree in range(self.trees(num_steps * LEVELS_PER_SHUFFLE))
        ]
        frontier = sketches.withColumns({"nodes": array(*roots), "label": col("id")})
        edge_dfs = []
        for step in range(1, num_steps + 1):
            members, has_oversized = self._open_nodes(
                frontier.mapInArrow(self._descend, "node long, id long, label long")
            )
            if step == 1:
                candidates = LookupTable(
                    members.select("id").distinct(), "suspects"
                ).onto(texts, ["id"], "text")
                weight = greatest(
                    octet_length("text"), lit(CELL_BYTES // CELL_DOCUMENTS)
                )
                texts = written(
                    candidates.distinct().withColumn(
                        "weight", least(weight, lit(CELL_BYTES))
                    ),
                    "texts",
                )

            if (
                step == num_steps
                and has_oversized
                and (skewed_families := _find_skewed_families(members)).count
            ):
                members = skewed_families.onto(members, ["family"], "id", "left")
                is_skewed = col("crowded") & isnotnull("outsiders")
                edge_dfs += self._sift(
                    texts.join(members.where(is_skewed), "id", "left_semi")
                )
                members = members.where(~is_skewed)

            is_probe = ~col("crowded") | (
                col("outsider") if step == num_steps else col("id") == col("family")
            )
            edge_dfs.append(self._compare(members, is_probe, texts))
            edges = reduce(DataFrame.unionByName, edge_dfs)
            if not has_oversized:
                break
            labels = edges.groupBy(col("high").alias("id")).agg(
                F.min("low").alias("label")
            )
            oversized_nodes = (
                members.where("crowded")
                .groupBy("id")
                .agg(collect_set("node").alias("nodes"))
            )
            labelled = oversized_nodes.join(sketches, "id").join(labels, "id", "left")
            frontier = write_compacted(
                labelled.withColumn("label", coalesce("label", "id")), "walkers"
            )
        return edges

    def _compare(
        self, members: DataFrame, is_probe: Column, texts: DataFrame
    ) -> DataFrame:
        """Find edges between the probes and members of each family, a group of nodes with mostly the same documents."""
        families = (
            members.groupBy("family", "id")
            .agg(F.max(is_probe).alias("probe"))
            .join(texts, "id")
        )
        return write_compacted(
            compare_in_cells(families, CELL_BYTES, self._confirm, EDGE_SCHEMA), "links"
        )

    def _sift(self, crowd: DataFrame) -> Iterator[DataFrame]:
        """Yield edges that connect all similar texts in ``crowd``, using prefix filtering to group candidates.

        In an oversized group, only members not yet connected to its representative are compared with all others.
        """
        texts = written(crowd, "crowd")
        shingles = make_text_udf(self._listed_sets, "array<long>")("text").alias(
            "shingles"
        )
        shingle_sets = texts.select("id", xxhash64("text").alias("variant"), shingles)
        members = write_compacted(
            possible_partners(shingle_sets, self._ratio), "possible-partners"
        )
        is_oversized = col("holders") > self.node_size
        yield (
            edges := self._compare(
                members, ~is_oversized | (col("id") == col("family")), texts
            )
        )

        roots = connected_components(edges)
        with_roots = roots.onto(members.where(is_oversized), ["id"], "shingle", "left")
        with_roots = roots.onto(
            with_roots, ["family"], "id", "left", id="family", root="family_root"
        )
        is_disconnected = coalesce("root", "id") != coalesce("family_root", "family")
        if (
            unresolved := LookupTable(
                with_roots.where(is_disconnected).select("shingle").distinct(),
                "unsettled",
            )
        ).count:
            yield self._compare(
                unresolved.onto(with_roots, ["shingle"], "id"), is_disconnected, texts
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _open_nodes(self, paths: DataFrame) -> tuple[DataFrame, bool]:
        """Return the members of nodes with more than one label, and whether any node is oversized.

        Documents that share a label are known to be connected. ``outsider`` flags members whose label is greater than
        the node's minimum.
        """
        aggs = {"family": F.min("id"), "least": F.min("label"), "most": F.max("label")}
        node_stats = paths.groupBy("node").agg(
            F.count("*").alias("size"), *[agg.alias(name) for name, agg in aggs.items()]
        )
        oversized_nodes = LookupTable(
            node_stats.where(col("size") > self.node_size), "crowded-nodes"
        )
        is_oversized = col("size").isNotNull()
        small_node_window = Window.partitionBy("node", when(is_oversized, col("id")))
        members = (
            oversized_nodes.onto(paths, ["node"], "id", "left")
            .withColumns(
                {
                    name: coalesce(name, agg.over(small_node_window))
                    for name, agg in aggs.items()
                }
            )
            .where("least < most")
            .select(
                "node",
                "id",
                "family",
                is_oversized.alias("crowded"),
                expr("label > least").alias("outsider"),
            )
        )
        return write_compacted(members, "open-nodes"), oversized_nodes.count > 0

    def _sets(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        texts.data = texts.data + (texts.data - np.uint8(ord("A")) < 26) * np.uint8(32)
        return arrays.distinct_by_row(*texts.shingles(self.shingle_words))[:2]

    def _listed_sets(self, texts: TextBuffer) -> pa.ListArray:
        shingles, bounds = self._sets(texts)
        return arrays.to_list_array(shingles.view(np.int64), bounds)

    def _sketch(self, texts: TextBuffer) -> pa.StructArray:
        shingles, bounds = self._sets(texts)
        digests = np.column_stack(
            [
                arrays.row_sums(hashes, bounds)
                for hashes in (shingles, arrays.mix64(shingles))
            ]
        )
        non_empty = np.flatnonzero(np.diff(bounds))
        hashes32 = shingles.astype(np.uint32) | np.uint32(1)
        row_starts = bounds[non_empty]
        minhashes = np.zeros((SKETCH_TOKENS, len(texts)), np.uint32)
        for position, permutation in enumerate(
            arrays.mix64(np.arange(SKETCH_TOKENS) + self.seed * SKETCH_TOKENS).astype(
                np.uint32
            )
        ):
            minhashes[position, non_empty] = np.minimum.reduceat(
                hashes32 * (permutation | np.uint32(1)), row_starts
            )
        tokens = arrays.mix64(minhashes.T).astype(np.uint16)
        row_offsets = np.arange(len(texts) + 1)
        packed = [
            arrays.to_binary_array(matrix, matrix.shape[1] * row_offsets)
            for matrix in (digests, tokens)
        ]
        return pa.StructArray.from_arrays(
            [np.diff(bounds), *packed], ["n_shingles", "digest", "tokens"]
        )

    def _descend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each document from its current nodes to their descendants ``LEVELS_PER_SHUFFLE`` levels down."""
        for batch in batches:
            tokens = (
                arrays.from_binary_array(batch["tokens"])[0]
                .view(np.uint16)
                .reshape(-1, SKETCH_TOKENS)
            )
            all_nodes, all_rows = arrays.list_values(batch["nodes"])
            for start in range(0, len(all_nodes), _PATH_BATCH_SIZE):
                chunk = slice(start, start + _PATH_BATCH_SIZE)
                nodes = all_nodes[chunk].view(np.uint64)
                rows = all_rows[chunk]
                for _ in range(LEVELS_PER_SHUFFLE):
                    child_counts = (
                        1 / self.threshold + (nodes >> 32) / 2**32
                    ).astype(np.int64)
                    branches = arrays.mix64(
                        arrays.salt_hashes(
                            np.repeat(nodes, child_counts),
                            arrays.concat_ranges(0, child_counts),
                        )
                    )
                    rows = np.repeat(rows, child_counts)
                    nodes = arrays.mix64(
                        branches ^ tokens[rows, branches % SKETCH_TOKENS]
                    )
                yield batch.select(["id", "label"]).take(rows).add_column(
                    0, "node", pa.array(nodes.view(np.int64))
                )

    def _confirm(
        self, batch: pa.RecordBatch, cell_bounds: np.ndarray
    ) -> pa.RecordBatch:
        ids = batch["id"].to_numpy()
        shingle_sets = self._each_set(batch["text"])
        edges = []
        ratio = self._ratio
        for start, end in pairwise(cell_bounds):
            cell_sets = [next(shingle_sets) for _ in range(start, end)]
            sizes = np.array([len(shingle_set) for shingle_set in cell_sets])
            intersection = _intersection_sizes(cell_sets)
            union = sizes[:, None] + sizes - intersection
            is_similar = (intersection > 0) & (
                intersection * ratio.denominator >= union * ratio.numerator
            )
            edges.append(spanning_links(ids[start:end], *np.nonzero(is_similar)))
        return pa.concat_batches(edges)

    def _each_set(self, column: pa.Array) -> Iterator[np.ndarray]:
        for row_slice in iter_text_slices(column):
            shingles, bounds = self._sets(TextBuffer(column[row_slice]))
            yield from (shingles[start:end] for start, end in pairwise(bounds))


def _find_skewed_families(members: DataFrame) -> LookupTable:
    """Find families whose oversized nodes have too many ``outsiders`` to compare with every member."""
    outsider_counts = (
        members.where("crowded AND outsider")
        .groupBy("family")
        .agg(count_distinct("id").alias("outsiders"))
    )
    return LookupTable(
        outsider_counts.where(col("outsiders") > MAX_OUTSIDERS), "divided-families"
    )


def _intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return all pairwise intersection sizes as a strictly upper triangular matrix.

    Shingles with a low document frequency are counted pair by pair, and the rest by multiplying binary matrices.
    """
    num_sets = len(shingle_sets)
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    set_indices = np.repeat(
        np.arange(num_sets), [len(shingle_set) for shingle_set in shingle_sets]
    )[order]
    bounds = arrays.run_bounds(shingles[order])
    doc_freqs = np.diff(bounds)
    intersections = np.zeros((num_sets, num_sets), np.int64)

    is_rare = (doc_freqs > 1) & (doc_freqs <= _MAX_SPARSE_DOC_FREQ)
    positions = arrays.concat_ranges(bounds[:-1][is_rare], doc_freqs[is_rare])
    ends = np.repeat(bounds[1:][is_rare], doc_freqs[is_rare])
    for offset in range(1, min(num_sets, _MAX_SPARSE_DOC_FREQ)):
        pair_starts = positions[positions + offset < ends]
        np.add.at(
            intersections.reshape(-1),
            set_indices[pair_starts] * num_sets + set_indices[pair_starts + offset],
            1,
        )

    frequent = np.flatnonzero(doc_freqs > _MAX_SPARSE_DOC_FREQ)
    for start in range(0, len(frequent), 2048):
        chunk = frequent[start : start + 2048]
        incidence = np.zeros((num_sets, len(chunk)), np.float32)
        columns = arrays.row_indices(arrays.counts_to_bounds(doc_freqs[chunk]))
        incidence[
            set_indices[arrays.concat_ranges(bounds[chunk], doc_freqs[chunk])], columns
        ] = 1
        intersections += np.triu(incidence @ incidence.T, 1).astype(np.int64)
    return intersections

"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, crc32, lit, xxhash64

from ledgerloom.llm.corpus import Rows


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set used for evaluation. Null ids are never held out."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % 3 == 1, lit(False))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Sample up to ``max_ids`` labelled ids, returning ``text``, ``label`` and a deterministic pseudo-random ``draw``.

    Null ids and labels other than 0 and 1 are ignored. Multiple labels for the same id are averaged.
    """
    doc_rows, label_rows = Rows(docs), Rows(labels)
    texts = doc_rows.frame.select(
        doc_rows["doc_id"].cast("long").alias("id"), doc_rows.text.alias("text")
    )
    sampled_labels = (
        label_rows.frame.select(
            label_rows["doc_id"].cast("long").alias("id"),
            label_rows[label_col].cast("double").alias("label"),
        )
        .where("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts, "id", "left_semi")
        .orderBy(xxhash64("id"))
        .limit(max_ids)
    )
    return texts.join(broadcast(sampled_labels), "id").select(
        xxhash64("id", "text").alias("draw"), "label", "text"
    )

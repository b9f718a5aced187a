"""Five-stage pipeline that turns raw documents into packed training tokens.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve the
input columns. Every stage accepts an empty DataFrame and processes texts of any length without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, explode, expr, length, when

from ledgerloom.llm import queries
from ledgerloom.llm.attention import AttentionClassifier
from ledgerloom.llm.chosen_path import ChosenPathJoin
from ledgerloom.llm.corpus import Rows, RollingCheckpoint, read_corpus_table
from ledgerloom.llm.mixing import SourceMixer, assign_cyclic_weights
from ledgerloom.llm.packing import pack_best_fit
from ledgerloom.llm.prefix_free import remove_repeated_bytes
from ledgerloom.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labelled data in ``sf_dir``. Texts with no words are dropped."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    return AttentionClassifier.fit(
        training_docs, queries.read_training_labels(spark, sf_dir)
    ).filter(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster.

    Texts that are null or have no words never match and are kept. Duplicate rows, and rows that share an id, are
    reduced to one row.
    """
    return ChosenPathJoin(threshold=0.8, shingle_words=5).deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and recompute ``n_chars``.

    A document is dropped if all its text is removed. One with nothing removed is unchanged, even if its text is null.
    """
    rows = Rows(docs)
    input_df = rows.frame.withColumns(
        {"doc_id": rows["doc_id"], "text": rows["text"]}
    ).drop(rows["text"])
    deduped_df = remove_repeated_bytes(input_df, length=50, whole_characters=True)
    text = when(col("text").isNotNull(), col("kept_bytes").cast("string"))
    # Drop rows with explode: a filter would be pushed down below the substring removal, which would then run twice.
    remaining_text = explode(
        array_repeat(text, expr("int(n_removed = 0 OR n_removed < n_bytes)"))
    )
    n_chars = when(col("n_removed") > 0, length("kept")).otherwise(rows["n_chars"])
    return rows.restore(
        deduped_df.withColumn("kept", remaining_text), text=col("kept"), n_chars=n_chars
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match source weights that cycle through 5, 2, 1.

    Upsampled copies keep their id. Texts that are null or have no words are dropped. A null source is treated like
    any other source, and duplicate rows count as separate documents.
    """
    return SourceMixer().resample(
        docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1,024-token sequence.

    A null or empty text yields only the end-of-document token, long texts are split into chunks, and duplicate rows
    are packed separately.
    """
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(queries.TOKENIZER),
        queries.END_OF_DOCUMENT,
        queries.SEQUENCE_TOKENS,
    )
    return pack_best_fit(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for name, stage in STAGES:
        docs = checkpoint.written(stage(spark, docs, sf_dir), name)
    return docs

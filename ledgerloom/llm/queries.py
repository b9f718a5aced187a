"""Predefined corpus queries over a data directory, and their shared settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, size, trim

from ledgerloom.llm.anchors import remove_repeated_windows
from ledgerloom.llm.attention import AttentionClassifier
from ledgerloom.llm.chosen_path import ChosenPathJoin
from ledgerloom.llm.corpus import read_corpus_table
from ledgerloom.llm.labels import is_held_out
from ledgerloom.llm.license_templates import FAMILY_NAME_TEMPLATES, TEMPLATES
from ledgerloom.llm.licenses import scan_licenses
from ledgerloom.llm.link_trust import ALLOW, BLOCK, VERDICT_COLUMNS, Rule, UrlFilter
from ledgerloom.llm.mixing import SourceMixer, assign_cyclic_weights
from ledgerloom.llm.packing import pack_best_fit
from ledgerloom.llm.prefix_free import remove_repeated_bytes
from ledgerloom.llm.quality_rules import QualityRules
from ledgerloom.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out from training."""
    docs = _read_texts(spark, data_dir)
    return (
        AttentionClassifier.fit(docs, read_training_labels(spark, data_dir))
        .score(docs)
        .select(
            "doc_id",
            is_held_out(col("doc_id")).alias("held_out"),
            "score",
            (col("score") >= 0.5).cast("int").alias("predicted"),
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the fixed rules and the boosted tree model."""
    docs = _read_texts(spark, data_dir)
    return (
        QualityRules.fit(docs, read_training_labels(spark, data_dir))
        .judge(docs)
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
            "score",
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to its host's position in the link graph."""
    return (
        UrlFilter(URL_RULES)
        .judge(read_corpus_table(spark, data_dir, "pages"))
        .select("page_id", *VERDICT_COLUMNS)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and best score, plus where it mentions the main license families."""
    family_template_ids = [
        TEMPLATES.index(template) for template in FAMILY_NAME_TEMPLATES
    ]
    family_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_template_ids)
    )
    return (
        scan_licenses(_read_texts(spark, data_dir))
        .withColumn("named", family_matches)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(named)) AS n_base",
            "array_min(named.start) AS first_word",
            "array_max(named.start) AS last_word",
            "array_join(array_sort(array_distinct(named.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share 85% of their three-word shingles, directly or transitively."""
    return ChosenPathJoin(threshold=0.85, shingle_words=3).classes(
        _read_texts(spark, data_dir)
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that occurred earlier and summarize the result for each document."""
    deduped_df = remove_repeated_windows(_read_texts(spark, data_dir), window=20)
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and summarize the result for each document."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words used from each document in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return SourceMixer().usage(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces_df = tokenize_into_pieces(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    return pack_best_fit(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding held-out documents."""
    return read_corpus_table(spark, data_dir, "labels").where(
        ~is_held_out(col("doc_id"))
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")

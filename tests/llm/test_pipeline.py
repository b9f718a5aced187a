"""End-to-end tests that check each corpus pipeline stage using injected synthetic documents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.llm import queries
from ledgerloom.llm.corpus import written
from ledgerloom.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import (
    bag,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_documents_df(spark, texts):
    rows = [
        (doc_id, text, None, f"src{(doc_id or 0) % 3}", text and len(text) or 0)
        for doc_id, text in texts
    ]
    return with_conflicting_columns(documents(spark, rows, DOCUMENTS_SCHEMA))


def clean_texts(sample_dir):
    """Return texts labelled as high quality, with their words shuffled so that no two share a passage."""
    quality_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
        if row["quality"]
    }
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    word_lists = [
        words(row["text"])
        for row in rows
        if row["doc_id"] in quality_ids and 300 < len(words(row["text"])) < 900
    ][:24]
    return [
        " ".join(np.random.default_rng(n).permutation(doc_words))
        for n, doc_words in enumerate(word_lists)
    ]


def test_pipeline_removes_junk_and_duplicates_and_keeps_clean_documents(
    spark, sample_dir
):
    clean = clean_texts(sample_dir)
    unique_text = clean.pop()
    passage = " ".join(words(clean[2])[:60])
    junk = " ".join(f"{word}$$$" for word in words(clean[3]))
    injected = [
        (100, junk),
        (101, None),
        (102, clean[0]),
        (103, apply_random_edits(clean[1], 0, 2)),
        (104, f"{unique_text}\n{passage}"),
    ]
    docs = make_documents_df(
        spark, [*enumerate(clean), *injected, (0, clean[0]), (None, clean[4])]
    )

    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(
            written(stage(spark, outputs[-1] if outputs else docs, sample_dir), name)
        )
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    filtered, deduped, passage_deduped, mixed = (
        bag(output, "doc_id", "text") for output in outputs[:-1]
    )

    assert bag(docs, "doc_id", "text") - filtered == Counter(injected[:2])
    assert deduped == Counter([*enumerate(clean), injected[4]])
    assert passage_deduped == Counter([*enumerate(clean), (104, f"{unique_text}\n")])
    assert outputs[2].where("n_chars != length(text)").isEmpty()
    assert set(mixed) < set(passage_deduped) and max(mixed.values()) > 1

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    chunk_counts = Counter(
        (row.doc_id, row.start, bytes(row.ids)) for row in outputs[-1].collect()
    )
    assert {doc_id for doc_id, _, _ in chunk_counts} == {doc_id for doc_id, _ in mixed}
    for (doc_id, text), count in mixed.items():
        doc_chunks = sorted(chunk for chunk in chunk_counts if chunk[0] == doc_id)
        assert {chunk_counts[chunk] for chunk in doc_chunks} == {count}
        assert (
            tokenizer.decode(
                np.frombuffer(b"".join(ids for _, _, ids in doc_chunks), "<u4")[
                    :-1
                ].tolist()
            )
            == text
        )


def test_passage_deduplication_drops_only_newly_empty_documents(spark, sample_dir):
    text = generate_text(0, 40)
    docs = make_documents_df(spark, [(1, text), (2, text), (3, None), (None, "")])
    result_df = corpus_pipeline.cut_repeated_passages(spark, docs, sample_dir)
    assert bag(result_df, "doc_id", "text") == Counter(
        [(1, text), (3, None), (None, "")]
    )


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""Tests for the license scan against brute-force alignment of every template with every text. Texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.corpus import LookupTable
from ledgerloom.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from ledgerloom.llm.licenses import scan_licenses
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    bag,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def edit_distances(pattern, words):
    """Return the Levenshtein distance from `pattern` to each prefix of `words`."""
    row = list(range(len(words) + 1))
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (word != pattern_word),
                )
            )
    return row


def reference_matches(text, templates):
    words, matches = terms(text), []
    for template_index, template in enumerate(templates):
        pattern, covered = terms(template.text), set()
        max_edits = int(template.tolerance * len(pattern))
        distances = [
            edit_distances(pattern, words[start:]) for start in range(len(words))
        ]
        ends = range(1, len(words) + 1)
        best_by_end = {
            end: min((distances[start][end - start], -start) for start in range(end))
            for end in ends
        }
        for distance, end, start in sorted(
            (distance, end, -start) for end, (distance, start) in best_by_end.items()
        ):
            if distance <= max_edits and not (
                max_edits and covered & set(range(start, end))
            ):
                covered |= set(range(start, end))
                matches.append(
                    (
                        start,
                        end,
                        template_index,
                        template.label,
                        1 - distance / len(pattern),
                    )
                )
    return sorted(matches)


def reference_report(doc_id, text):
    words = terms(text)
    matches = [
        (start, label)
        for phrase, label in FAMILIES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def apply_word_edits(words, num_edits, rng, alphabet):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        edit_type = rng.randrange(3)
        words[position : position + (edit_type > 0)] = [rng.choice(alphabet)] * (
            edit_type < 2
        )
    return words


def test_scan_matches_brute_force_alignment(spark, no_broadcasts):
    rng, alphabet = random.Random(0), "abcdef"
    specs = [(1, 0), (2, 0), (3, 0.4), (5, 0), (8, 0.25), (12, 0.2), (25, 0.2)]
    templates = [
        LicenseTemplate(f"t{size}", " ".join(rng.choices(alphabet, k=size)), tolerance)
        for size, tolerance in specs
    ]
    templates.append(LicenseTemplate("echo", "a a"))

    def make_fragment():
        edited_words = apply_word_edits(
            rng.choice(templates).text.split(), rng.randrange(7), rng, alphabet
        )
        return " ".join(edited_words + rng.choices(alphabet, k=rng.choice([0, 0, 5])))

    texts = [" ".join(make_fragment() for _ in range(n % 5)) for n in range(120)]
    actual = sorted(
        scan_licenses(documents(spark, enumerate(texts)), templates).collect()
    )
    for row in actual:
        assert [tuple(match) for match in row.matches] == reference_matches(
            row.text, templates
        )
        assert row.labels == sorted({match.label for match in row.matches})
    assert {0.8, 1.0} <= {
        match.score for row in actual for match in row.matches if match.label == "t25"
    }


def test_locates_edited_notices_and_ignores_unrelated_text(spark):
    rng = random.Random(1)
    filler = generate_text("before", 300)
    texts = [
        f"{filler} {' '.join(apply_word_edits(terms(notice.text), 4, rng, 'x')).upper()} {filler}"
        for notice in NOTICE_TEMPLATES
    ]
    *notice_rows, filler_row = sorted(
        scan_licenses(documents(spark, enumerate([*texts, filler]))).collect()
    )
    for row, notice in zip(notice_rows, NOTICE_TEMPLATES, strict=True):
        match = max(row.matches, key=lambda match: match.end - match.start)
        assert match.label == notice.label and 0.8 <= match.score < 1
        assert (match.start, match.end) == pytest.approx(
            (300, row.n_words - 300), abs=4
        )
    assert filler_row[2:] == (300, [], [], 0.0)


def test_query_reports_all_matches_of_main_license_families(
    spark, sample_rows, tmp_path
):
    mentions = [
        "cc by CC-BY_cc.by",
        "MIT\nLicense",
        "mit licenses",
        "émit license",
        "gnu general public",
        "cc by",
    ]
    mentions += [
        "Apache License " * 40_000,
        "the GNU General Public License; CC BY-NC. All Rights Reserved",
    ]
    rows = [
        *sample_rows,
        *edge_case_rows(),
        *enumerate(mentions, -100),
        (-100, mentions[0]),
        (None, mentions[0]),
        (None, None),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.license_labels(spark, str(tmp_path)).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        reference_report(*row) for row in rows
    )
    assert {row.labels for row in actual if row.doc_id == -93} == {
        "all-rights-reserved,cc-by,cc-by-nc,gpl"
    }
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == bool(row.labels)


def test_shuffles_only_candidate_documents_when_spans_cannot_be_broadcast(
    spark, monkeypatch, request
):
    candidates = [
        (-1, "the MIT License"),
        (-1, "the MIT License"),
        (None, "cc by"),
        (-2, "permission is hereby granted"),
    ]
    docs = documents(
        spark, [*edge_case_rows(), *candidates, (-1, "the MIT campus"), (None, None)]
    )

    def run_scan(*templates):
        return Counter(map(repr, scan_licenses(docs, *templates).collect()))

    broadcast_result = run_scan()
    join_inputs = []
    original_onto = LookupTable.onto
    request.getfixturevalue("no_broadcasts")
    monkeypatch.setattr(
        LookupTable,
        "onto",
        lambda spans, texts, *args: join_inputs.append(texts)
        or original_onto(spans, texts, *args),
    )
    assert run_scan() == broadcast_result
    assert Counter(row[:2] for row in join_inputs[0].collect()) == Counter(candidates)
    assert run_scan([]).total() == broadcast_result.total()


def test_scan_preserves_extra_columns_and_handles_empty_inputs(spark):
    input_df = with_conflicting_columns(
        documents(spark, [(1, "MIT License")])
    ).selectExpr("*", "7 AS key", "8 AS spans")
    result_df = scan_licenses(input_df)
    assert result_df.columns[2:] == [
        *CONFLICTING_COLUMNS[:-1],
        "score",
        "key",
        "spans",
        "n_words",
        "matches",
        "labels",
    ]
    assert bag(result_df, "score", "key", "spans") == Counter([(1.0, 7, 8)])
    assert scan_licenses(input_df, []).first().labels == []
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="needs words"):
        scan_licenses(input_df, [LicenseTemplate("blank", " - ")])

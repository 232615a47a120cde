"""Tests for licence scanning: spans, coverage, and reference checks of winnowing and alignment."""

from random import Random

import numpy as np
import pytest

from stockwright.llm.license_texts import TEMPLATES
from stockwright.llm.licenses import TemplateIndex, align, scan_licenses, winnow
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    apply_random_edits,
    create_df,
    generate_words,
    add_conflicting_columns,
)

INDEX = TemplateIndex(TEMPLATES, min_coverage=0.8)


def find_license_spans(text, index=INDEX):
    return [
        (m["license"], text[m["start"] : m["end"]])
        for m in index.scan([text.encode()])[0]
    ]


@pytest.mark.parametrize(
    "name, template", TEMPLATES, ids=[name for name, _ in TEMPLATES]
)
def test_template_matches_only_its_own_license_in_any_context(name, template):
    rng = Random(template)
    texts = [
        " ".join([*generate_words(rng, size), template, *generate_words(rng, size)])
        for size in range(12)
    ]
    for matches in INDEX.scan([text.encode() for text in texts]):
        assert [(match["license"], match["coverage"]) for match in matches] == [
            (name, 1.0)
        ]


def test_reports_every_occurrence_with_character_offsets():
    text = "Été © ALL RIGHTS\n * reserved; déjà released under the MIT license. All rights reserved"
    assert find_license_spans(text) == [
        ("LicenseRef-All-Rights-Reserved", "ALL RIGHTS\n * reserved"),
        ("MIT", "under the MIT license"),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]


def test_coverage_counts_matched_words_in_edited_text():
    rng = Random(1)
    words = [f"w{i}" for i in range(200)]
    index = TemplateIndex([("Own", " ".join(words))], min_coverage=0.8)
    edited_words = (
        words[:20]
        + apply_random_edits(rng, words[20:90], 6)
        + generate_words(rng, 25)
        + words[100:]
    )
    (match,), truncated_matches = index.scan(
        [" ".join(w).encode() for w in (edited_words, words[:150])]
    )
    assert (match["matched_words"], match["coverage"], match["start"]) == (184, 0.92, 0)
    assert match["end"] == len(" ".join(edited_words)) and truncated_matches == []


def test_no_matches_for_similar_phrases_or_across_documents():
    texts = [
        b"under the old license",
        b"rights all reserved",
        b"so all",
        b"rights reserved",
    ]
    assert INDEX.scan(texts) == [[]] * 4


def test_winnowing_selects_minimum_of_each_window():
    hashes = np.random.default_rng(1).permutation(500).astype(np.uint64)
    expected = {start + hashes[start : start + 6].argmin() for start in range(495)}
    assert set(np.flatnonzero(winnow(hashes, 6))) == expected


def test_full_band_alignment_matches_smith_waterman():
    rng = np.random.default_rng(2)
    for _ in range(200):
        pattern, words = (rng.integers(4, size=rng.integers(1, 15)) for _ in range(2))
        scores = np.zeros((len(pattern) + 1, len(words) + 1))
        for i, j in np.ndindex(len(pattern), len(words)):
            diagonal_score = scores[i, j] + (2 if pattern[i] == words[j] else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
        assert align(pattern, words, -len(pattern), len(words)).score == scores.max()


def test_scan_returns_one_row_per_doc_for_edge_cases_and_long_docs(spark):
    long_text = " ".join(generate_words(Random(3), 400_000))
    rows = [
        (1, None),
        (2, ""),
        *[(None, "Licensed under CC BY-NC 4.0.")] * 2,
        (4, long_text),
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, [*rows, (5, f"{long_text} all rights reserved")])
    )
    scanned_rows = scan_licenses(docs_df).collect()
    actual = [
        [(match.license, match.start) for match in row.matches] for row in scanned_rows
    ]
    rights_reserved_matches = [("LicenseRef-All-Rights-Reserved", len(long_text) + 1)]
    assert actual == [
        [],
        [],
        [("CC-BY-NC-4.0", 0)],
        [("CC-BY-NC-4.0", 0)],
        [],
        rights_reserved_matches,
    ]
    assert_conflicting_columns_preserved(scanned_rows)

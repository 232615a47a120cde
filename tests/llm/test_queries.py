"""Tests for the corpus jobs on full tables, checked against pure-Python reference results."""

import html
import re
import zlib
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from stockwright import cli
from stockwright.llm import queries
from tests.llm.corpus import shingles, get_component_min_ids

NOTICES = {
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def rows_of(medium_dir):
    return lambda name: pq.read_table(f"{medium_dir}/{name}.parquet").to_pylist()


def test_each_source_is_sampled_to_within_half_a_document_of_its_target(
    spark, medium_dir, rows_of
):
    sizes = {
        doc["doc_id"]: len(doc["text"].encode().split()) for doc in rows_of("documents")
    }
    mixed = queries.source_mix(spark, medium_dir).collect()
    assert sorted((row.doc_id, row.size) for row in mixed) == sorted(sizes.items())
    targets = {row.source: row.target for row in mixed}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        source_rows = [row for row in mixed if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)


def test_shards_contain_each_document_once_and_are_balanced_by_bytes(
    spark, medium_dir, rows_of
):
    texts = {doc["doc_id"]: doc["text"].encode() for doc in rows_of("documents")}
    assignments = queries.shard_placement(spark, medium_dir).collect()
    expected = (
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert sorted(row[:3] for row in assignments) == sorted(expected)
    sizes = [
        sum(row.size for row in assignments if row.shard == shard) for shard in range(8)
    ]
    assert sizes == pytest.approx(
        [sum(sizes) / 8] * 8, abs=max(row.size for row in assignments)
    )


def test_near_duplicate_components_match_brute_force(spark, medium_dir, rows_of):
    docs = rows_of("documents")
    ids = [doc["doc_id"] for doc in docs]
    sets = [shingles(doc["text"]) for doc in docs]
    edges = [
        (a, b)
        for a, b in combinations(range(len(docs)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= 75 * len(sets[a] | sets[b])
    ]
    expected = zip(ids, map(len, sets), get_component_min_ids(ids, edges))
    actual = queries.near_duplicate_documents(spark, medium_dir).collect()
    assert edges and sorted(row[:3] for row in actual) == sorted(expected)


def test_detects_every_license_notice_and_ignores_plain_prose(
    spark, medium_dir, rows_of
):
    docs = rows_of("documents")
    matches = queries.license_matches(spark, medium_dir).collect()
    licensed = {
        (d["doc_id"], NOTICES[text])
        for d in docs
        for text in NOTICES
        if text in d["text"]
    }
    unlicensed = {
        (d["doc_id"], None)
        for d in docs
        if not re.search("under|rights", d["text"].lower())
    }
    assert (
        licensed
        and unlicensed
        and licensed | unlicensed <= {(row.doc_id, row.license) for row in matches}
    )


def test_flags_only_documents_containing_benchmark_items(spark, medium_dir, rows_of):
    items = [shingles(item["text"]) for item in rows_of("benchmark")]
    flags = dict(
        row[:2] for row in queries.benchmark_contamination(spark, medium_dir).collect()
    )
    confusion_matrix = Counter()
    for doc in rows_of("documents"):
        doc_shingles = shingles(doc["text"])
        containment = max(len(item & doc_shingles) / len(item) for item in items)
        confusion_matrix[round(containment), flags[doc["doc_id"]]] += 1
    assert confusion_matrix.keys() == {(0, False), (1, True)}


def test_text_extraction_preserves_all_visible_characters(spark, medium_dir, rows_of):
    texts = dict(row[:2] for row in queries.page_texts(spark, medium_dir).collect())
    for page in rows_of("pages"):
        with_bullets = page["html"].replace("<li>", "*")
        stripped = re.sub(r"(?s)<head>.*?</head>|<!--.*?-->|<[^>]*>", "", with_bullets)
        assert "".join(texts[page["page_id"]].split()) == "".join(
            html.unescape(stripped).split()
        )


def test_cli_runs_a_corpus_job(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    jobs = cli.get_module_jobs(queries)
    output = f"{tmp_path}/texts"
    assert len(jobs) == 10
    assert (
        cli.main(["page_texts", "--data-dir", small_dir, "--output", output], jobs) == 0
    )
    assert spark.read.parquet(output).filter("n_chars > 0").count() > 0

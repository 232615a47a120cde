"""Tests for the corpus jobs on empty tables and for each pipeline stage."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from stockwright.llm import queries, tables
from stockwright.session import run_concurrently
from stockwright.sources.storage import store
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    apply_random_edits,
    create_df,
    generate_words,
    add_conflicting_columns,
)

INPUT_SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
OUTPUT_SCHEMAS = {
    queries.toxicity_scores: "doc_id:bigint held_out:boolean score:double predicted:int",
    queries.warc_round_trip: """
        page_id:bigint payload_bytes:bigint payload_digest:string record_type:string
        refers_to:bigint""",
    queries.source_mix: """
        doc_id:bigint size:bigint source_size:bigint target:double taken:bigint source:string
        copies:int""",
    queries.shard_placement: """
        doc_id:bigint size:bigint text_crc32:bigint law:string shard:int slot:bigint
        grown_shard:int""",
    queries.near_duplicate_documents: """
        doc_id:bigint n_shingles:bigint component_id:bigint kept:boolean""",
    queries.license_matches: """
        doc_id:bigint license:string coverage:double matched_words:int start:bigint end:bigint""",
    queries.benchmark_contamination: """
        doc_id:bigint contaminated:boolean n_items:bigint item_id:bigint containment:double""",
    queries.page_texts: "page_id:bigint text:string n_chars:bigint",
    queries.near_duplicate_embeddings: """
        vec_id:bigint n_links:bigint component_id:bigint kept:boolean""",
    queries.url_verdicts: """
        page_id:bigint host:string path:string rule:string verdict:string template:string
        purity:double""",
    corpus_pipeline.run: """
        doc_id:bigint text:string source:string size:bigint shard:int slot:bigint""",
}


@pytest.fixture
def corpus(spark, tmp_path):
    def write_tables(**rows_by_table):
        for name, schema in INPUT_SCHEMAS.items():
            create_df(spark, schema, rows_by_table.get(name, [])).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def test_every_job_returns_expected_schema_and_no_rows_on_empty_tables(spark, corpus):
    data_dir = corpus()

    def check_job(job):
        result_df = job(spark, data_dir)
        assert [
            f"{name}:{dtype}" for name, dtype in result_df.dtypes
        ] == OUTPUT_SCHEMAS[job].split()
        assert result_df.collect() == []

    run_concurrently(spark, *(lambda job=job: check_job(job) for job in OUTPUT_SCHEMAS))


def test_each_stage_removes_only_the_expected_rows(spark, corpus):
    rng = Random(1)
    texts = [generate_words(rng, rng.randint(60, 140)) for _ in range(300)]
    benchmark_words = generate_words(rng, 25)
    clean = [(n, " ".join(words), "aaaabc"[n % 6]) for n, words in enumerate(texts)]
    clean += [
        (300, None, "a"),
        (301, "", None),
        (None, " ".join(generate_words(rng, 50)), None),
    ]
    # Synthetic data: any word starting with 'grump' counts as toxic.
    toxic = [
        (400 + n, f"{' '.join(generate_words(rng, 70))} grump{n}", "b")
        for n in range(80)
    ]
    duplicates = [
        clean[0],
        (500, clean[1][1], "c"),
        (501, " ".join(apply_random_edits(rng, texts[2], 1)), "c"),
    ]
    contaminated = [(600, " ".join(generate_words(rng, 30_000) + benchmark_words), "a")]
    labels = [
        *((doc[0], 0) for doc in clean[:200]),
        *((doc[0], 1) for doc in toxic[:60]),
    ]
    rows = clean + toxic + duplicates + contaminated
    data_dir = corpus(
        documents=rows, labels=labels, benchmark=[(1, " ".join(benchmark_words))]
    )

    docs_df = add_conflicting_columns(tables.read_table(spark, data_dir, "documents"))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, data_dir))
        results.append(docs_df.collect())
        assert_conflicting_columns_preserved(results[-1])

    non_toxic, deduplicated, decontaminated, mixed, sharded = (
        Counter(r[:3] for r in rows) for rows in results
    )
    assert non_toxic == Counter(clean + duplicates + contaminated)
    assert deduplicated == Counter(clean + contaminated)
    assert decontaminated == Counter(clean)
    assert (
        sharded == mixed
        and mixed.keys() < decontaminated.keys()
        and max(mixed.values()) == 3
    )
    sampled_words = Counter()
    available_words = Counter()
    for row in clean:
        word_count = len((row[1] or "").split())
        sampled_words[row[2]] += word_count * mixed[row]
        available_words[row[2]] += word_count
    # Source c's weight would give it half of all words, which exceeds the 3x upsampling cap.
    assert (
        sampled_words["c"] == 3 * available_words["c"]
        and sampled_words[None] == 3 * available_words[None]
    )
    assert sampled_words["b"] / sampled_words["a"] == pytest.approx(2, rel=0.03)
    assert sampled_words.total() == pytest.approx(available_words.total(), abs=140)
    assert {row.shard for row in results[-1]} == set(range(8))

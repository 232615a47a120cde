"""Tests for near-duplicate detection, checked against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from stockwright.llm import linking, sketches
from stockwright.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    apply_random_edits,
    create_df,
    generate_words,
    shingles,
    get_component_min_ids,
    add_conflicting_columns,
)


def cluster_by_brute_force(docs):
    sets = [shingles(text) for _, text in docs]
    edges = (
        (a, b)
        for a, b in combinations(range(len(docs)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    )
    ids = [doc_id for doc_id, _ in docs]
    rows = zip(ids, sets, get_component_min_ids(ids, edges))
    return Counter(
        (doc_id, len(shingle_set), root, doc_id == root)
        for doc_id, shingle_set, root in rows
    )


def found(spark, docs, **options):
    result_df = find_near_duplicates(
        create_df(spark, DOCS_SCHEMA, docs), MinHashSettings(**options)
    )
    return Counter(map(tuple, result_df.collect()))


def test_edge_cases_thresholds_and_chains_match_brute_force(spark):
    rng = Random(1)
    unique_words = [f"w{i}" for i in range(300)]
    long_doc = generate_words(rng, 60_000)
    chain = [generate_words(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    at_threshold = [unique_words[:104], unique_words[:79]]
    below_threshold = [unique_words[150:254], unique_words[150:228]]
    word_lists = [
        *at_threshold,
        *below_threshold,
        long_doc,
        apply_random_edits(rng, long_doc, 500),
        *chain[::-1],
    ]
    texts = [
        *map(" ".join, word_lists),
        None,
        None,
        "",
        "",
        " \t\n",
        "a b",
        "A\vB\r\n",
        "b a",
    ]
    texts += ["a\xa0b", "É", "é", "x " * 500, "x x x x x", "x x x x", "a\0 b"]
    docs = [
        *enumerate(texts),
        (None, "a b"),
        (None, "alone"),
        (3, texts[3]),
        (-7, "b  a"),
    ]

    result = found(spark, docs)

    assert result == cluster_by_brute_force(docs)
    assert {(1, 75, 0, False), (3, 74, 3, True), (None, 1, None, True)} <= result.keys()


def test_skewed_buckets_and_large_clusters_match_brute_force(spark):
    rng = Random(2)
    passage = generate_words(rng, 70)
    base_docs = [generate_words(rng, 100) for _ in range(2)]
    duplicates = [
        apply_random_edits(rng, base, rng.randint(0, 5))
        for base in base_docs
        for _ in range(110)
    ]
    overlapping = [
        passage + generate_words(rng, rng.randint(5, 45)) for _ in range(130)
    ]
    texts = [
        *duplicates,
        *overlapping,
        *(apply_random_edits(rng, words, 1) for words in overlapping[:40]),
    ]
    rng.shuffle(texts)
    docs = list(enumerate(map(" ".join, texts)))
    assert found(
        spark, docs, crowded=12, block_bytes=(6000, 6000)
    ) == cluster_by_brute_force(docs)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    words = generate_words(Random(3), 80)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-2])
    docs = [
        (5, text),
        (2, near_duplicate),
        (2, near_duplicate),
        (9, text),
        (7, "other"),
        (8, None),
        (10, None),
    ]
    deduplicated = drop_near_duplicates(
        add_conflicting_columns(create_df(spark, DOCS_SCHEMA, docs))
    ).collect()
    assert sorted(row[:2] for row in deduplicated) == [
        (2, near_duplicate),
        (7, "other"),
        (8, None),
        (10, None),
    ]
    assert_conflicting_columns_preserved(deduplicated)


def test_tiling_skips_pairs_within_a_large_family(spark):
    family = when(col("id") < 9990, -1).otherwise(col("id"))
    columns = {"group": lit(0), "node": col("id"), "weight": lit(1), "family": family}
    tiles_df = linking.replicate_to_tiles(
        spark.range(10_000).withColumns(columns), block_weight=500
    )
    sizes = [row["count"] for row in tiles_df.groupBy("tile").count().collect()]
    assert max(sizes) < 600 and sum(sizes) == 10_000 + 10 * 20


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAÉé \n\t\x0b\x1c\x00", max_size=40), min_size=1, max_size=4))
def test_hashing_preserves_shingle_counts_and_overlap(texts):
    hashed_sets = sketches.compute_shingle_sets([text.encode() for text in texts], 5)
    for text, hashes in zip(texts, hashed_sets):
        assert len(hashes) == len(shingles(text))
        assert len(np.intersect1d(hashes, hashed_sets[0])) == len(
            shingles(text) & shingles(texts[0])
        )


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_are_unbiased_with_no_more_variance_than_independent_hashes(size):
    elements = np.random.default_rng(size).integers(
        2**63, size=(400, size), dtype=np.uint64
    )
    full_sketches = sketches.compute_similarity_sketches(list(elements), 240)
    subset_sketches = sketches.compute_similarity_sketches(
        list(elements[:, : 3 * size // 4]), 240
    )
    jaccard_estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.75, abs=0.006)
    assert jaccard_estimates.std() < 1.1 * (0.75 * 0.25 / 240) ** 0.5


def test_singleton_set_fills_every_bin_regardless_of_batch():
    singleton = np.array([1], np.uint64)
    large_set = np.arange(2, 900, dtype=np.uint64)
    sketch, disjoint_sketch = sketches.compute_similarity_sketches(
        [singleton, singleton + 1], 240
    )
    assert (
        sketch == sketches.compute_similarity_sketches([large_set, singleton], 240)[1]
    ).all()
    assert (sketch == disjoint_sketch).sum() <= 1


def test_rejects_band_settings_with_low_recall():
    with pytest.raises(ValueError, match="miss links"):
        MinHashSettings(percent=50)

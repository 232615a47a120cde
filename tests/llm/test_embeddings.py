"""Tests for near-duplicate vector detection, checked against brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from stockwright.llm.embeddings import (
    PivotSettings,
    find_near_duplicate_vectors,
    measure_recall,
)
from tests.llm.corpus import create_df, get_component_min_ids, add_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors():
    """Generate singletons, near-threshold pairs, tight and loose clusters, and exact duplicates."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(302, 32))

    def add_noise(points, scale):
        return points + scale * rng.normal(size=points.shape)

    clusters = [
        add_noise(centres[[k] * 200], scale) for k, scale in ((300, 0.07), (301, 0.15))
    ]
    vectors = np.vstack([centres[:300], add_noise(centres[:150], 0.19), *clusters])
    vectors = np.vstack([vectors, vectors[::9]])
    return vectors, (rng.random(len(vectors)) < 0.2).astype(int)


def compute_exact_adjacency(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def create_vectors_df(spark, vectors, labels):
    return create_df(
        spark,
        VECTORS_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )


@pytest.mark.parametrize("layout", [{}, {"block_rows": (20, 20), "split_rows": 40}])
def test_links_and_components_match_brute_force_in_any_layout(spark, layout):
    vectors, labels = generate_clustered_vectors()
    adjacency = compute_exact_adjacency(vectors, labels)
    ids = range(len(vectors))
    settings = PivotSettings(**layout)
    result_df = find_near_duplicate_vectors(
        create_vectors_df(spark, vectors, labels), col("label"), settings
    )
    component_ids = get_component_min_ids(ids, np.argwhere(adjacency))
    expected = [
        (i, adjacency[i].sum(), component_ids[i], i == component_ids[i]) for i in ids
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_measured_recall_is_exact_for_low_recall_index(spark):
    vectors, labels = generate_clustered_vectors()
    vectors_df = create_vectors_df(spark, vectors, labels)
    low_recall_settings = PivotSettings(nearest=4, min_shared=4, block_rows=(64, 64))
    result_df = find_near_duplicate_vectors(
        vectors_df, col("label"), low_recall_settings
    )
    counts = np.array([row.n_links for row in sorted(result_df.collect())])
    true_counts = compute_exact_adjacency(vectors, labels).sum(axis=1)
    recall = measure_recall(
        vectors_df, result_df, col("label"), low_recall_settings, every=7
    )
    assert (counts <= true_counts).all()
    assert recall == counts[::7].sum() / true_counts[::7].sum() < 1


def test_invalid_vectors_are_unlinked_and_duplicates_are_linked(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    rows += [(23, [-1.0, -2.0], 1), (24, [1.0, 2.0, 0.0], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(4, [1.0, 2.0], 1), (4, [1.0, 2.0], 1), (None, [2.0, 4.0], 1)]
    rows += [
        (3, [1e200, 2e200], 1),
        (5, [1e-200, 2e-200], 1),
        (7, [1.0] * 9, 1),
        (6, [2.0] * 9, 1),
    ]
    expected += [(vec_id, 4, 3, vec_id == 3) for vec_id in (4, 4, None, 3, 5)]
    expected += [(7, 1, 6, False), (6, 1, 6, True)]
    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(create_df(spark, VECTORS_SCHEMA, rows)), col("label")
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)

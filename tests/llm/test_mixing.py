"""Tests for source mixing, checked against hand-computed targets and a sort-based reference."""

from collections import Counter, defaultdict
from random import Random

import pytest

from stockwright.llm import mixing
from stockwright.llm.queries import assign_cyclic_weights
from tests.builders import values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    add_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_targets_are_capped_and_excess_is_redistributed_by_weight(spark):
    sizes = {"B": 600, "a": 10, "b": 0, "é": 90, None: 300}
    docs = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    measured_df = mixing.measure_documents(create_df(spark, DOCS_SCHEMA, docs))
    weights_df = assign_cyclic_weights(measured_df)
    assert values(weights_df) == [(None, 2), ("B", 1), ("a", 2), ("b", 3), ("é", 1)]
    plan_rows = mixing.plan_mix(
        measured_df, weights_df, budgets=[1.0, 1.5, 9.0]
    ).collect()
    targets = {(row.budget, row.source): row.target for row in plan_rows}
    expected = {
        1.0: [242.5, 30, 0, 242.5, 485],
        1.5: [400, 30, 0, 270, 800],
        9.0: [1800, 30, 0, 270, 900],
    }
    for budget, expected_targets in expected.items():
        assert [targets[budget, source] for source in sizes] == pytest.approx(
            expected_targets
        )


def test_thresholds_match_full_sort_and_samples_are_nested_across_budgets(spark):
    rng = Random(1)
    sources = rng.choices(["hot", "small", None], [20, 1, 4], k=9000)
    docs = [
        (doc_id, "w " * rng.randint(1, 30), source)
        for doc_id, source in enumerate(sources)
    ]
    measured_df = mixing.measure_documents(create_df(spark, DOCS_SCHEMA, docs))
    weights_df = create_df(
        spark, WEIGHTS_SCHEMA, [("hot", 2.0), ("small", 1.0), (None, 1.0)]
    )
    plan_df = mixing.plan_mix(measured_df, weights_df, budgets=[0.1, 0.5, 1.0])
    mixes = defaultdict(list)
    copies_by_doc = defaultdict(list)
    for row in (
        mixing.with_copy_counts(measured_df, plan_df)
        .orderBy("budget", "draw")
        .collect()
    ):
        mixes[row.budget, row.source].append(row)
        copies_by_doc[row.doc_id].append(row.copies)
    assert len(mixes) == 9 and all(
        counts == sorted(counts) and counts[2] <= 3 for counts in copies_by_doc.values()
    )
    for rows in mixes.values():
        epochs, remainder = divmod(rows[0].target, sum(row.size for row in rows))
        for row in rows:
            assert row.copies == epochs + (remainder > row.size / 2)
            remainder -= row.size


def test_upsamples_edge_case_rows_intact_and_drops_unweighted_sources(
    spark, without_broadcasts
):
    weighted = [
        (1, "a\tb\xa0c", None),
        (1, "a\tb\xa0c", None),
        (None, None, None),
        (3, "", None),
    ]
    unweighted = [(4, "w " * 200_000, "other"), (5, "w", "zero"), (6, "w", "unset")]
    docs_df = add_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, weighted + unweighted)
    )
    measured_df = mixing.measure_documents(docs_df)
    assert [size for size, in values(measured_df, "size")] == [
        0,
        0,
        1,
        1,
        2,
        2,
        200_000,
    ]
    weights_df = create_df(
        spark, WEIGHTS_SCHEMA, [(None, 1.0), ("zero", 0.0), ("unset", None)]
    )
    mixed_rows = mixing.mix_documents(
        docs_df, mixing.plan_mix(measured_df, weights_df)
    ).collect()
    assert Counter(row[:3] for row in mixed_rows) == Counter(weighted * 3)
    assert_conflicting_columns_preserved(mixed_rows)

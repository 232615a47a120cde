"""Tests for benchmark decontamination, checked against brute-force item-document comparison."""

import re
from collections import Counter
from random import Random

import pytest

from stockwright.llm import decontamination
from tests.builders import values
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    apply_random_edits,
    create_df,
    generate_words,
    shingles,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("threshold", [0.4, 0.75])
def test_benchmark_matches_equal_brute_force(spark, threshold, stored_plans):
    rng = Random(1)
    items = [
        generate_words(rng, size) for size in (5, 6, 8, 12, 20, 21, 36, 37, 70, 300)
    ]
    docs = []
    for _ in range(300):
        item = rng.choice(items)
        excerpt = apply_random_edits(rng, item, rng.randint(0, 2))[
            : rng.randint(3, 2 * len(item))
        ]
        docs.append(
            generate_words(rng, rng.choice([0, 5, 900]))
            + excerpt
            + generate_words(rng, 3)
        )
    items, docs = (list(enumerate(map(" ".join, texts))) for texts in (items, docs))
    input_dfs = create_df(spark, DOCS_SCHEMA, docs), create_df(
        spark, ITEMS_SCHEMA, items
    )
    matches_df = decontamination.find_benchmark_matches(*input_dfs, threshold)
    item_shingle_sets = [shingles(text) for _, text in items]
    expected = [
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in docs)
        for item_id, item_shingles in enumerate(item_shingle_sets)
        if len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    ]
    assert (
        values(matches_df, "document.doc_id", "item_id", "item_size", "shared")
        == expected
    )
    assert 50 < len(expected) < 250
    assert stored_plans and not re.search(
        "Python|Pandas|Arrow|Cartesian", "".join(stored_plans)
    )


def test_reports_edge_case_rows_and_drops_only_contaminated_docs(
    spark, without_broadcasts
):
    question = "Quelle est la capitale de l'État du Maroc"
    items = [
        (1, question),
        (1, question),
        (None, question),
        (2, "yes"),
        (3, ""),
        (4, None),
    ]
    items += [(5, "a b c d e f g h")]
    filler = " ".join(generate_words(Random(2), 200_000))
    contaminated = [
        (1, f"{filler} «QUELLE est la\ncapitale de l'état, du Maroc?»"),
        (2, "Yes!"),
    ]
    contaminated += [(2, "Yes!"), (None, "a b c d e f g")]
    clean = [
        (1, "an id in use twice"),
        (None, "a b c d e f"),
        (6, "yes or no"),
        (7, None),
        (8, ""),
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, contaminated + clean)
    )

    matches_df = decontamination.find_benchmark_matches(
        docs_df, add_conflicting_columns(create_df(spark, ITEMS_SCHEMA, items))
    )

    flagged = [
        (1, True, 2, 1, 1.0),
        *[(2, True, 1, 2, 1.0)] * 2,
        (None, True, 1, 5, 0.75),
    ]
    expected = flagged + [(doc_id, False, 0, None, 0.0) for doc_id, _ in clean]
    assert Counter(
        values(decontamination.build_contamination_report(docs_df, matches_df))
    ) == Counter(expected)
    retained_rows = decontamination.drop_contaminated(docs_df, matches_df).collect()
    assert Counter(row[:2] for row in retained_rows) == Counter(clean)
    assert_conflicting_columns_preserved(retained_rows)

"""Tests for the toxicity classifier: recurrent network, windowed scoring and held-out accuracy."""

import zlib
from random import Random

import numpy as np
import pytest

from stockwright.llm import queries, recurrent, tables, toxicity, window_classifier
from stockwright.llm.window_classifier import NetworkSettings
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    create_df,
    generate_words,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_synthetic_text(rng, is_toxic):
    """Generate synthetic text in which any word starting with 'grump' counts as toxic."""
    words = generate_words(rng, rng.randint(3, 120))
    if is_toxic:
        words.insert(rng.randrange(len(words)), f"grump{generate_words(rng, 1)[0]}")
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    rng = Random(1)
    labels = [i % 4 == 0 for i in range(400)]
    texts = [generate_synthetic_text(rng, label).encode() for label in labels]
    return window_classifier.fit(texts, labels, 0.25, NetworkSettings(steps=120))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {n: w.astype(float) for n, w in recurrent.init_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 4, 3))
    labels = np.array([0, 1, 1, 0])
    mask = np.arange(5)[:, None] < np.array([5, 1, 3, 5])

    def compute_loss():
        logits = recurrent.logits(weights, inputs, mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, input_grads = recurrent.compute_gradients(
        weights, inputs, mask, labels
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_detects_unseen_toxic_word_variant_at_any_position(model):
    words = generate_words(Random(2), 100)
    texts = [
        " ".join([*words[:pos], "GRUMPily!", *words[pos:]]).encode()
        for pos in range(101)
    ]
    assert model.score(texts).min() > 0.5 > model.score([" ".join(words).encode()])[0]


def test_batch_scores_match_individual_scores(model):
    texts = [b"grumpba", b"", b"ba ke", b"grumpke " * 40, b"li"]
    individual_scores = [model.score([text])[0] for text in texts]
    assert model.score(texts) == pytest.approx(individual_scores, abs=1e-5)


def test_edge_case_and_very_long_texts_are_scored_and_filtered(spark, model):
    long_text = " ".join(generate_words(Random(3), 400_000))
    clean = [
        (1, None),
        (2, ""),
        (3, " ... "),
        (None, "ba ke"),
        (5, long_text),
        (6, "li"),
        (6, "li"),
    ]
    docs_df = add_conflicting_columns(
        create_df(
            spark, DOCS_SCHEMA, [*clean, (7, f"{long_text} grumpzu"), (None, "grumpmo")]
        )
    )
    scores = [row.score for row in toxicity.score_toxicity(docs_df, model).collect()]
    assert scores[:3] == [0, 0, 0] and max(scores[:7]) < 0.5 < min(scores[7:]) <= 1
    non_toxic_rows = toxicity.drop_toxic(docs_df, model).collect()
    assert [row[:2] for row in non_toxic_rows] == clean
    assert_conflicting_columns_preserved(non_toxic_rows)


def test_training_sample_is_bounded_and_uses_only_valid_labels(spark):
    docs_df = create_df(
        spark, DOCS_SCHEMA, [(i, f"text {i:05d}") for i in range(100)] * 2
    )
    edge_case_labels = [(None, 1), (90, None), (91, 7), (500, 1), (0, 0), (1, 0)]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [*((i, int(i < 20)) for i in range(80)), *edge_case_labels],
    )
    sample_df = toxicity.sample_training_data(
        docs_df, labels_df, 30, bytes_per_label=250
    )
    texts, labels, priors = zip(*sample_df.collect())
    assert (labels.count(0), labels.count(1), set(priors)) == (25, 20, {0.25})
    assert all(
        label == (int(text.split()[1]) < 20) for text, label in zip(texts, labels)
    )


def test_drops_no_rows_when_training_data_has_one_class(spark):
    docs_df = create_df(spark, DOCS_SCHEMA, [(1, "ba ke"), (2, None)])
    labels_df = create_df(spark, LABELS_SCHEMA, [(1, 1), (2, 0)])
    model = toxicity.fit_toxicity(toxicity.sample_training_data(docs_df, labels_df))
    assert model is None and toxicity.drop_toxic(docs_df, model).count() == 2


def test_held_out_documents_are_excluded_from_training_and_classified_accurately(
    spark, medium_dir
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    rows = queries.toxicity_scores(spark, medium_dir).collect()
    labels_df = tables.read_table(spark, medium_dir, "labels").select("doc_id", "toxic")
    true_labels = dict(labels_df.collect())
    training_rows = tables.read_training_labels(spark, medium_dir).collect()
    assert not any(is_held_out(row.doc_id) for row in training_rows)
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    toxic_scores, clean_scores = (
        np.array([r.score for r in held_out_rows if true_labels[r.doc_id] == k])
        for k in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.85
    assert (toxic_scores >= 0.5).mean() >= 0.6 and (clean_scores >= 0.5).mean() <= 0.05

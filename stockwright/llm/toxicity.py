"""Toxicity scoring with a recurrent network over all overlapping windows of each text.

The network (see ``window_classifier``) is trained in a single task on a bounded sample of labeled
documents. Scoring then takes one pass over the corpus, with no shuffle.
"""

from __future__ import annotations

import logging
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from stockwright.llm.rows import unwrap_rows, encode_utf8, wrap_rows
from stockwright.llm.window_classifier import NetworkSettings, WindowClassifier, fit
from stockwright.llm.words import limit_arrow_batch_size, iter_text_chunks
from stockwright.sources.storage import store

log = logging.getLogger(__name__)

THRESHOLD = 0.5


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the fold held out from training. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(False))


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_label: int = 2000,
    bytes_per_label: int = 8 * 2**20,
) -> DataFrame:
    """Return a sample of ``text`` with its ``toxic`` label and the toxic class ``prior``.

    Each label gets at most ``documents_per_label`` ids and ``bytes_per_label`` of distinct,
    untruncated texts. Texts over an eighth of that byte limit are skipped. Sampling is hash-based,
    so it is deterministic. Null ids and labels other than 0 and 1 are ignored, and an id with
    conflicting labels is treated as toxic.
    """
    doc_labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max("toxic").alias("toxic"))
    doc_labels = store(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    non_toxic_df, toxic_df = (
        doc_labels.filter(col("toxic") == label).orderBy(xxhash64("doc_id"))
        for label in (0, 1)
    )
    sampled_labels = non_toxic_df.limit(documents_per_label).union(
        toxic_df.limit(documents_per_label)
    )
    texts = docs.select("doc_id", encode_utf8("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    texts = (
        texts.filter(length("text") <= bytes_per_label // 8).drop("doc_id").distinct()
    )

    label_window = Window.partitionBy("toxic").orderBy(xxhash64("text"))
    cumulative_df = texts.withColumn("bytes", F.sum(length("text")).over(label_window))
    prior = lit(doc_labels.agg(avg("toxic")).first()[0]).cast("double").alias("prior")
    return cumulative_df.filter(col("bytes") <= bytes_per_label).select(
        "text", "toxic", prior
    )


def fit_toxicity(
    sample: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> WindowClassifier | None:
    """Train on the output of :func:`sample_training_data`. Return None if a class has no text."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        texts, labels, priors = zip(*rows) if rows else ((), (), (None,))
        if model := fit(texts, labels, priors[0], settings):
            model_params = model.vocabulary, model.embeddings, model.weights
            yield pa.record_batch({"learnt": [pickle.dumps(model_params)]})

    model_df = (
        limit_arrow_batch_size(store(sample))
        .coalesce(1)
        .mapInArrow(train_partition, "learnt binary")
    )
    for row in model_df.collect():
        return WindowClassifier(settings, *pickle.loads(row.learnt))
    log.warning("no toxic or no clean text to learn from; every text will score 0")
    return None


def score_toxicity(docs: DataFrame, model: WindowClassifier | None) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, the maximum over all windows of the row's ``text``.

    The score is 0 if the text is null or has no words, or if ``model`` is None. An existing
    ``score`` column is replaced.
    """
    return unwrap_rows(_score_documents(docs, model), "score")


def drop_toxic(
    docs: DataFrame, model: WindowClassifier | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return unwrap_rows(_score_documents(docs, model).filter(col("score") < threshold))


def _score_documents(docs: DataFrame, model: WindowClassifier | None) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            scores = model.score(texts) if model else np.zeros(len(texts))
            yield chunk.append_column("score", pa.array(scores))

    wrapped_df = limit_arrow_batch_size(wrap_rows(docs, text=encode_utf8("text")))
    return wrapped_df.mapInArrow(
        score_partition, StructType([wrapped_df.schema["row"]]).add("score", "double")
    )

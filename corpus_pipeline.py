"""Corpus pipeline: filter toxic content, deduplicate, decontaminate, mix and shard for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last return rows of ``docs`` unmodified, including extra columns. Null or empty
text is never treated as toxic, duplicate or contaminated. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.llm import decontamination, mixing, toxicity
from stockwright.llm.near_duplicates import drop_near_duplicates
from stockwright.llm.queries import SHARDS, assign_cyclic_weights
from stockwright.llm.sharding import shard_documents
from stockwright.llm.tables import read_table, read_training_labels
from stockwright.sources.storage import store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model fitted on the labelled ``docs``; no-op without a model."""
    training_sample = toxicity.sample_training_data(
        docs, read_training_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(training_sample))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains an item from the ``benchmark`` table."""
    matches = decontamination.find_benchmark_matches(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, matches)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight, preserving the total size."""
    doc_sizes = mixing.measure_documents(docs)
    return mixing.mix_documents(
        docs, mixing.plan_mix(doc_sizes, assign_cyclic_weights(doc_sizes))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``size``, ``shard`` and ``slot``. Each duplicate row gets its own slot."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs

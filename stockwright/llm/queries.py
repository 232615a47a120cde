"""Corpus operators as preconfigured ``(spark, data_dir)`` jobs, each run over a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    inline_outer,
    length,
    lit,
    when,
)

from stockwright.functions.frames import create_small_dataframe
from stockwright.llm import decontamination, mixing, toxicity, urls, warc
from stockwright.llm.embeddings import find_near_duplicate_vectors
from stockwright.llm.html_text import extract_text
from stockwright.llm.licenses import scan_licenses
from stockwright.llm.near_duplicates import find_near_duplicates
from stockwright.llm.rows import encode_utf8
from stockwright.llm.sharding import assign_shards, text_size_bytes, text_group_key
from stockwright.llm.tables import read_table, read_training_labels
from stockwright.operators.ranking import with_row_number
from stockwright.sources.storage import new_work_dir

SHARDS = 8
URL_RULES = (
    {"host": "com", "path": "/", "verdict": "allow"},
    {"host": "example.com", "path": "/en/", "verdict": "block"},
    {"host": "www.example.com", "path": "/en/", "verdict": "allow"},
    {"host": "net", "path": "/es/", "verdict": "block"},
    {"host": "net", "path": "/fr/", "verdict": "block"},
)


def assign_cyclic_weights(measured_df: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, 2, ... to the sources in code point order, nulls last."""
    sources = with_row_number(
        measured_df.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    return sources.select("source", ((col("position") - 1) % 3 + 1).alias("weight"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the 20% ``held_out`` fold from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(
        toxicity.sample_training_data(docs, read_training_labels(spark, data_dir))
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        toxicity.is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to ``folder`` as WARC, read them back and return their payload metadata."""
    folder = folder or new_work_dir(spark)
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    page_id = col("headers")[warc.PAGE_ID_HEADER].cast("long")
    records = warc.resolve_revisits(
        warc.read_warc(spark, folder),
        response_page=page_id,
        payload_bytes=length("payload").cast("long"),
        payload_digest=warc.base32_sha1(col("payload")),
    )
    return records.select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("response_page")).alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count ``taken`` per document in a corpus-sized mix with cyclic weights."""
    measured_df = mixing.measure_documents(read_table(spark, data_dir, "documents"))
    mixed_df = mixing.with_copy_counts(
        measured_df, mixing.plan_mix(measured_df, assign_cyclic_weights(measured_df))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a checksum for verifying the written shards.

    ``law`` names the sharding strategy, which balances shards by bytes. Adding a shard moves every
    boundary, so ``grown_shard`` is always null. Only sizes and hashes are shuffled, not the texts.
    Null text is treated as empty and has checksum 0.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        text_size_bytes().alias("size"),
        text_group_key().alias("group"),
        crc32(encode_utf8("text")).alias("text_crc32"),
    )
    return assign_shards(docs, col("size"), SHARDS, col("group"), ["doc_id"]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether it is the one to keep."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license found in a document, or one with null match fields if none."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", inline_outer("matches"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and the best match."""
    docs = read_table(spark, data_dir, "documents")
    matches = decontamination.find_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(docs, matches)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page."""
    texts = extract_text(read_table(spark, data_dir, "pages").select("page_id", "html"))
    return texts.select("page_id", "text", length("text").cast("long").alias("n_chars"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and connected component within its label."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within=col("label")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allow or block by ``URL_RULES``, falling back to learned templates."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.classify_urls(
        pages, create_small_dataframe(spark, URL_RULES, urls.RULE_SCHEMA)
    ).drop("url")

"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item and a long document have low Jaccard similarity even if one contains the other, so
the search is asymmetric. Each item is indexed by its k smallest shingle hashes (a bottom-k
sketch), and the fraction of those found in a document estimates containment.

Items are partitioned by size in powers of two. Each partition's k exceeds the number of missing
shingles allowed for its largest item, so there are no false negatives. Large items have small
min-hashes, so a document only probes with hashes up to the maximum indexed hash of the partitions
whose items it is long enough to match. Candidates are verified against the shingle text.

Implemented entirely with Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stockwright.llm.rows import document_key, unwrap_rows, wrap_rows
from stockwright.operators.joins import join_lookup
from stockwright.sources.storage import store

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.75

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
# Extra min-hashes beyond the number a match may be missing. A candidate must share this many, so
# a single common phrase in an item does not turn every document that uses it into a candidate.
_GUARANTEED_MIN_HASHES = 3


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = MIN_CONTAINMENT,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Find document-item pairs that share at least a ``threshold`` fraction of the item's shingles.

    Returns ``document`` (see :func:`document_key`), ``item_id``, ``item_size``, ``shared`` and
    ``containment``. Words are lowercased runs of letters and digits. Text shorter than ``width``
    words forms a single shingle, so such an item only matches a document with exactly those words.
    Text that is null or has no words never matches. Documents and items are deduplicated, and null
    ids are preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    items = _sketch_benchmark_items(benchmark, threshold, width)
    texts = docs.select(document_key().alias("document"), "text")
    candidates = store(_candidates(texts, items, width))

    candidate_docs = join_lookup(
        texts, candidates.select("document"), ["document"], "left_semi"
    )
    candidate_docs = _tokenize(candidate_docs.dropDuplicates(["document"]))
    candidate_docs = candidate_docs.select("document", _shingles(width).alias("own"))
    pairs = join_lookup(
        join_lookup(candidate_docs, candidates, ["document"]),
        items.drop("minima"),
        ["item"],
    )
    pairs = pairs.withColumn("shared", size(array_intersect("own", "shingles")))
    overlaps = store(
        pairs.select("document", "item_id", "item_size", "shared", "needed")
    )
    matches = overlaps.filter(col("shared") >= col("needed")).drop("needed")
    return matches.withColumn("containment", col("shared") / col("item_size"))


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match per row of ``docs``.

    The best match is the ``item_id`` with the highest ``containment``, with ties broken by highest
    id. Unmatched rows have a null ``item_id`` and a ``containment`` of 0.
    """
    match_summary = matches.groupBy("document").agg(
        count("*").alias("n_items"),
        F.max(struct("containment", "item_id")).alias("best"),
    )
    doc_keys = docs.select(document_key().alias("document"))
    return join_lookup(doc_keys, store(match_summary), ["document"], "left").select(
        "document.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.containment", lit(0.0)).alias("containment"),
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no benchmark match, unmodified."""
    keyed_docs = wrap_rows(docs, document=document_key())
    return unwrap_rows(
        join_lookup(keyed_docs, matches.select("document"), ["document"], "left_anti")
    )


def _sketch_benchmark_items(
    benchmark: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Compute ``shingles``, minimum overlap ``needed`` and sketch ``minima`` per distinct item."""
    items = _tokenize(benchmark.select("item_id", "text").distinct())
    hashes = transform(
        _shingle_starts(width), lambda start: _shingle_hash(start, width)
    )
    items = items.select(
        "item_id", _shingles(width).alias("shingles"), hashes.alias("hashes")
    )
    item_size = size("shingles")
    partition = ceil(log2(item_size))
    sketch_size = (
        floor(F.pow(2.0, partition) * (1 - threshold)) + _GUARANTEED_MIN_HASHES
    ).cast("int")
    sketches = items.select(
        monotonically_increasing_id().alias("item"),
        "item_id",
        "shingles",
        item_size.alias("item_size"),
        ceil(item_size * lit(threshold).cast("decimal(10,9)"))
        .cast("int")
        .alias("needed"),
        partition.alias("partition"),
        F.slice(sort_array(array_distinct("hashes")), 1, sketch_size).alias("minima"),
    )
    return store(sketches)


def _candidates(texts: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Find document-item pairs whose missing min-hashes are within the missing-shingle limit."""
    min_hits = size("minima") - (col("item_size") - col("needed"))
    index = items.select(
        "item", min_hits.alias("min_hits"), explode("minima").alias("hash")
    )
    positions = _tokenize(texts).select(
        "document",
        "words",
        _max_indexed_hash(items).alias("ceiling"),
        explode(_shingle_starts(width)).alias("at"),
    )
    probes = positions.withColumn("hash", _shingle_hash(col("at"), width))
    probes = probes.filter(col("hash") <= col("ceiling")).select("document", "hash")
    hits = join_lookup(probes, index, ["hash"]).groupBy("document", "item", "min_hits")
    hits = hits.agg(count_distinct("hash").alias("hits"))
    return hits.filter(col("hits") >= col("min_hits")).select("document", "item")


def _max_indexed_hash(items: DataFrame) -> Column:
    """Return the maximum indexed hash of the size partitions ``words`` is long enough to match.

    Collects one row per size partition, at most 32, to the driver.
    """
    partition_stats = items.groupBy("partition").agg(
        F.min("needed"), F.max(array_max("minima"))
    )
    upper_bound = lit(None).cast("long")
    for _, min_overlap, max_hash in sorted(
        partition_stats.collect(), key=lambda row: row[2]
    ):
        upper_bound = when(size("words") >= min_overlap, max_hash).otherwise(
            upper_bound
        )
    return upper_bound


def _tokenize(texts: DataFrame) -> DataFrame:
    """Tokenize ``text`` into a ``words`` column and drop rows with no words.

    The ``explode`` generator blocks predicate pushdown. With a plain projection, Spark would push
    the filter down and tokenize the text twice.
    """
    words = regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    return texts.withColumn("words", explode(array(words))).filter(size("words") > 0)


def _shingle_starts(width: int) -> Column:
    return sequence(lit(0), greatest(size("words") - width, lit(0)))


def _shingle_hash(start: Column, width: int) -> Column:
    return xxhash64(*_shingle_words(start, width))


def _shingles(width: int) -> Column:
    shingles = transform(
        _shingle_starts(width),
        lambda start: concat_ws(" ", *_shingle_words(start, width)),
    )
    return array_distinct(shingles)


def _shingle_words(start: Column, width: int) -> list[Column]:
    return [get("words", start + offset) for offset in range(width)]

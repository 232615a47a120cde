"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each document has a deterministic sampling hash, ``draw``. A source is repeated for as many full
epochs as fit its target, and documents that hash below its threshold get one extra copy. The
threshold comes from a histogram of word counts per hash bucket, refining only the boundary bucket.
All budgets use the same hashes, so a smaller mix is always a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stockwright.functions.frames import union_by_name
from stockwright.llm.rows import unwrap_rows, wrap_rows
from stockwright.operators.joins import join_lookup
from stockwright.sources.storage import store

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 60
_BUCKET_BITS = 10


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source``, word count (``size``) and hash (``draw``).

    Null text counts as zero words. Duplicate rows are each counted, and are sampled together
    because they have the same hash.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    return store(
        docs.select(
            "doc_id", "source", word_count.alias("size"), _draw(seed).alias("draw")
        )
    )


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``epochs`` and ``threshold`` per budget and source.

    ``weights`` has one ``weight`` per ``source``. Null is treated as a regular source, and sources
    without a positive weight get a target of zero. A budget is a multiple of the total word count,
    allocated by weight. Targets are capped at ``max_repeats`` times the source size, with the
    excess redistributed to other sources. The sampled word count differs from the target by at
    most half the size of the document at the threshold (including its duplicates).
    """
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise ValueError(
            "give at least one budget, none negative, and max_repeats of 1 or more"
        )
    sizes = doc_stats.groupBy(_source_key()).agg(F.sum("size").alias("source_size"))
    sources = sizes.join(weights.select(_source_key(), "weight"), "key", "left")
    sources = store(sources.withColumn("weight", greatest("weight", lit(0.0))))
    targets = union_by_name(
        _compute_source_targets(sources, budget, max_repeats)
        for budget in sorted(set(budgets))
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumn("epochs", epochs)
    plan = targets.join(
        _compute_sampling_thresholds(doc_stats, targets), ["key", "budget"], "left"
    )
    threshold = coalesce("threshold", lit(0)).alias("threshold")
    return store(
        plan.select(
            "budget", "key.source", "source_size", "target", "epochs", threshold
        )
    )


def with_copy_counts(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row to its source's plan, once per budget, and add the number of ``copies``."""
    keyed_plan = plan.select(_source_key(), "*").drop("source")
    joined = join_lookup(doc_stats.select(_source_key(), "*"), keyed_plan, ["key"])
    extra_copy = (col("draw") < col("threshold")).cast("int")
    return joined.withColumn("copies", (col("epochs") + extra_copy).cast("int")).drop(
        "key"
    )


def mix_documents(
    docs: DataFrame, plan: DataFrame, budget: float = 1.0, seed: int = 0
) -> DataFrame:
    """Return each row of ``docs`` unchanged, as many times as ``plan`` specifies for ``budget``.

    ``seed`` must match the one passed to ``measure_documents``. Empty input gives empty output.
    """
    hashed = wrap_rows(docs, source=col("source"), draw=_draw(seed))
    with_counts = with_copy_counts(hashed, plan.filter(col("budget") == budget))
    return unwrap_rows(
        with_counts.select("row", explode(array_repeat(lit(0), "copies")))
    )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess of capped sources (water-filling)."""
    max_words = col("source_size") * max_repeats
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining = F.sum("source_size") * budget - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(max_words.cast("double"), weight * words_per_weight)
    return sources.withColumns({"budget": lit(float(budget)), "target": target})


def _compute_sampling_thresholds(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold that samples the remainder of each target after its full epochs."""
    remaining = col("target") - col("epochs") * col("source_size")
    boundaries = targets.select(
        "key", "budget", lit(0).alias("bucket"), remaining.alias("rest")
    )
    boundaries = boundaries.filter(col("rest") > 0)
    candidates = doc_stats.select(_source_key(), "size", "draw").filter(col("size") > 0)
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        candidates = candidates.withColumn("bucket", shiftright("draw", shift))
        boundaries = store(_find_boundary_buckets(candidates, boundaries))
        if boundaries.filter(col("lowest") < col("highest")).isEmpty():
            break
        join_keys = ["key", "bucket"]
        candidates = store(
            join_lookup(
                candidates, boundaries.select(*join_keys), join_keys, "left_semi"
            )
        )
    round_up = (2 * col("rest") > col("words")).cast("long")
    return boundaries.select(
        "key", "budget", (col("lowest") + round_up).alias("threshold")
    )


def _find_boundary_buckets(candidates: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Refine each boundary to the sub-bucket where the cumulative word count exceeds ``rest``."""
    histogram = candidates.groupBy("key", "bucket").agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    histogram = histogram.withColumn("parent", shiftright("bucket", _BUCKET_BITS))
    parents = boundaries.select("key", "budget", col("bucket").alias("parent"), "rest")
    running_total = F.sum("words").over(
        Window.partitionBy("key", "parent", "budget").orderBy("bucket")
    )
    buckets = histogram.join(parents, ["key", "parent"])
    buckets = buckets.withColumn("rest", col("rest") - (running_total - col("words")))
    return buckets.filter((col("rest") >= 0) & (col("rest") < col("words")))


def _draw(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - _DRAW_BITS)


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("key")

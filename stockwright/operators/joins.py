"""Skew-aware lookup join for fact tables with hot keys, such as a best-selling SKU."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from stockwright.sources.storage import materialize

BROADCAST_BYTES_CONF = "spark.stockwright.broadcastBytes"
MAX_BROADCAST_BYTES = 64 * 2**20

# After salting this many of the most frequent keys, no other key has much over 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_SAMPLE_FRACTION = 0.01


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a materialized ``lookup`` with few rows per key (inner, left, semi or anti).

    The lookup is broadcast if its estimated size is within the session's threshold. Otherwise both
    sides are shuffled, with hot keys salted across several tasks. Hot keys are detected from a
    sample, which affects partitioning but never the result.
    """
    keys, conf = list(keys), facts.sparkSession.conf
    if _estimate_size_bytes(lookup) <= int(
        conf.get(BROADCAST_BYTES_CONF, str(MAX_BROADCAST_BYTES))
    ):
        return facts.join(broadcast(lookup), keys, how)
    join_key = struct(*keys)
    key_counts = (
        facts.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(join_key.alias("_hot_key"))
        .count()
    )
    # Cap each key's salt count at its sampled row count to bound replication of lookup rows.
    num_salts = least("count", lit(int(conf.get("spark.sql.shuffle.partitions"))))
    top_key_counts = key_counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS)
    hot_keys = broadcast(
        materialize(top_key_counts.select("_hot_key", num_salts.alias("_salts")))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, join_key == col("_hot_key"), "left")
        return joined.withColumn("_salt", salt).drop("_hot_key", "_salts")

    # Salt by partition ID because, unlike a random number, it is stable across task retries.
    salts_per_key = coalesce("_salts", lit(1))
    salted_facts = with_salt(facts, spark_partition_id() % salts_per_key)
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), salts_per_key - 1)))
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate in-memory size from the JSON-encoded size, a closer proxy than compressed file size."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0

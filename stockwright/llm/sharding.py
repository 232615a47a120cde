"""Split rows into contiguous shards of roughly equal byte size using global prefix sums.

Rows are range-partitioned and sorted, and each partition computes its own prefix sums. Partition
totals then convert the local sums to global ones, so no task reads more than its own partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    least,
    length,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from stockwright.llm.rows import unwrap_rows, encode_utf8, wrap_rows
from stockwright.llm.words import limit_arrow_batch_size
from stockwright.sources.storage import store


def text_size_bytes() -> Column:
    """Return the UTF-8 byte length of ``text`` plus one for a separator. Null text has size 1."""
    return length(encode_utf8("text")).cast("long") + 1


def text_group_key() -> Column:
    """Return a hash sort key that interleaves sources and keeps identical texts adjacent."""
    return xxhash64("text")


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Shard documents with :func:`assign_shards`, grouping identical texts."""
    return assign_shards(
        docs, text_size_bytes(), num_shards, text_group_key(), ["doc_id"]
    )


def assign_shards(
    df: DataFrame,
    size: Column,
    num_shards: int,
    group: Column,
    order_by: Sequence[str] = (),
    max_group_fraction: float = 0.1,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, a consecutive zero-based index within the shard.

    Rows are sorted by ``group`` and ``order_by``, nulls first, and split into equal sums of
    ``size``, which must be positive. Each row is assigned by its byte midpoint. A group stays in
    one shard unless it exceeds ``max_group_fraction`` of a shard; then it may be split for balance.

    Ties and duplicate rows get adjacent slots. Some shards stay empty if there are too few rows.
    Input columns with the same names as the added ones are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = wrap_rows(df, size=size.cast("long"), group=struct(group.alias("value")))
    offsets_df = _with_prefix_sums(keyed_df, [col("row")[name] for name in order_by])

    # Only groups that cross a shard boundary get an override, so there are fewer than num_shards.
    group_spans = offsets_df.groupBy("group", "total").agg(
        F.min("offset").alias("offset"),
        F.sum("size").alias("size"),
        (F.min(_shard_id(num_shards)) < F.max(_shard_id(num_shards))).alias("is_cut"),
    )
    overrides = group_spans.filter(
        col("is_cut") & (col("size") <= col("total") * max_group_fraction / num_shards)
    )
    overrides = store(overrides.select("group", _shard_id(num_shards).alias("shard")))
    offsets_df = offsets_df.join(broadcast(overrides), "group", "left")
    offsets_df = offsets_df.withColumn(
        "shard", coalesce("shard", _shard_id(num_shards))
    )

    shard_starts = offsets_df.groupBy("shard").agg(F.min("position").alias("first"))
    sharded_df = offsets_df.join(broadcast(shard_starts), "shard")
    sharded_df = sharded_df.withColumn("slot", col("position") - col("first"))
    return unwrap_rows(sharded_df, "size", "shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``shard=N`` partitions to a new directory. File name order matches slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _with_prefix_sums(keyed_df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add the bytes (``offset``) and rows (``position``) before each row, and ``total`` bytes."""
    # Break ties by source partition id so that a long run of equal keys spans several partitions.
    sort_keys = ["group", *order_by, "origin"]
    partitioned_df = keyed_df.withColumn(
        "origin", spark_partition_id()
    ).repartitionByRange(*sort_keys)
    partitioned_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "block", spark_partition_id()
    )
    schema = (
        StructType([*partitioned_df.schema])
        .add("offset", "long")
        .add("position", "long")
    )
    local_sums = store(
        limit_arrow_batch_size(partitioned_df).mapInArrow(
            _add_partition_prefix_sums, schema
        )
    )

    preceding_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = local_sums.groupBy("block").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    partition_offsets = partition_totals.select(
        "block",
        coalesce(F.sum("bytes").over(preceding_window), lit(0)).alias("bytes_before"),
        coalesce(F.sum("rows").over(preceding_window), lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    return local_sums.join(broadcast(store(partition_offsets)), "block").withColumns(
        {
            "offset": col("bytes_before") + col("offset"),
            "position": col("rows_before") + col("position"),
        }
    )


def _add_partition_prefix_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bytes_before = rows_before = 0
    for batch in batches:
        sizes = batch["size"].to_numpy()
        batch = batch.append_column(
            "offset", pa.array(bytes_before + np.cumsum(sizes) - sizes)
        )
        yield batch.append_column(
            "position", pa.array(rows_before + np.arange(len(sizes)))
        )
        bytes_before = bytes_before + sizes.sum()
        rows_before = rows_before + len(sizes)


def _shard_id(num_shards: int) -> Column:
    midpoint = col("offset") + col("size") / 2
    return least(floor(midpoint / col("total") * num_shards), lit(num_shards - 1)).cast(
        "int"
    )

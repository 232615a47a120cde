"""Partitioning and skew handling that keep the rows per task bounded as the input grows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_distinct, size, struct

from stockwright.functions.quantities import total
from stockwright.operators.joins import join_lookup
from stockwright.sources.storage import materialize

MAX_GROUP_ROWS_CONF = "spark.stockwright.maxGroupRows"
MAX_GROUP_ROWS = 100_000

ROWS_PER_TASK_CONF = "spark.stockwright.rowsPerTask"
ROWS_PER_TASK = 2_000_000

SIZE_COLUMN = "_size"


def compute_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions needed for each to fit in memory, at least one per core."""
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(ROWS_PER_TASK)))
    return max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )


def sum_group_sizes(group_sizes: DataFrame) -> int:
    """Return the total row count by summing ``SIZE_COLUMN`` across groups."""
    return group_sizes.agg(total(SIZE_COLUMN)).first()[0]


def repartition_by_key_range(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition by ``keys`` so that grouping by them needs no further shuffle.

    Use this for aggregations that barely reduce the row count, where Spark's map-side aggregation
    would hold nearly a whole input split. Unlike hash partitioning, range partitioning keeps
    similar rows together, which improves compression.
    """
    return rows.repartitionByRange(
        compute_num_partitions(rows.sparkSession, row_count), *keys
    )


def is_crowded(spark: SparkSession) -> Column:
    """Return whether a group is skewed: its ``SIZE_COLUMN`` exceeds the limit for a single task."""
    return col(SIZE_COLUMN) > int(
        spark.conf.get(MAX_GROUP_ROWS_CONF, str(MAX_GROUP_ROWS))
    )


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], group_sizes: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into (non-skewed, skewed) groups by ``SIZE_COLUMN``; the latter is None if empty."""
    skewed_sizes = group_sizes.filter(is_crowded(rows.sparkSession))
    skewed_keys = materialize(with_group_key(skewed_sizes, keys).select("_group"))
    if skewed_keys.isEmpty():
        return rows, None
    keyed_rows = with_group_key(rows, keys)
    non_skewed, skewed = (
        join_lookup(keyed_rows, skewed_keys, ["_group"], how)
        for how in ("left_anti", "left_semi")
    )
    return non_skewed.select(*rows.columns), skewed.select(*rows.columns)


def count_distinct_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    group_sizes: DataFrame,
    **columns_by_alias: str,
) -> DataFrame:
    """Compute exact per-group distinct counts of each column in ``columns_by_alias``, ignoring nulls.

    Spark's built-in distinct counts shuffle one copy of every row per column. This spreads a group
    across all tasks, so it is used for skewed groups. All other rows are shuffled only once.
    """
    # Adjacent rows, such as the lines of an order, tend to differ only in their last key. Placing
    # that column last improves shuffle compression.
    non_skewed, skewed = split_skewed_groups(
        rows.select(*columns_by_alias.values(), *keys), keys, group_sizes
    )
    set_size_exprs = (
        size(collect_set(column)).cast("bigint").alias(name)
        for name, column in columns_by_alias.items()
    )
    counts = (
        repartition_by_key_range(non_skewed, keys, sum_group_sizes(group_sizes))
        .groupBy(*keys)
        .agg(*set_size_exprs)
    )
    if skewed is None:
        return counts
    count_distinct_exprs = (
        count_distinct(column).alias(name) for name, column in columns_by_alias.items()
    )
    return counts.union(skewed.groupBy(*keys).agg(*count_distinct_exprs))


def with_group_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_group``, a struct of the keys that works as a join key even with null or no keys."""
    return rows.withColumn("_group", struct(*keys))

"""Row numbers and running totals for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, row_number, spark_partition_id

from stockwright.functions.quantities import zero_if_null
from stockwright.operators import groups
from stockwright.sources.storage import materialize, store

GROUP_SIZE_CONFIG_KEY = groups.MAX_GROUP_ROWS_CONF

SortOrder = Sequence[str | Column]


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    Spark limits each group to ``n`` rows per partition before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(F.col("position") <= n)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the ``group_size``."""
    numbered = with_running_totals(rows, keys, order_by, position=lit(1))
    return numbered.withColumnRenamed("position_in_group", "group_size")


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, **measures: Column
) -> DataFrame:
    """Add an inclusive running total ``<name>`` and a group total ``<name>_in_group`` per measure.

    A plain window sorts each group in one task, so it is used only for groups with few rows.
    Larger groups are range-partitioned into blocks, each offset by the total of the preceding
    blocks. ``order_by`` must have no ties, and measures must not be null.
    """
    if not keys:
        return _running_totals_by_blocks(rows, keys, order_by, measures)
    small, large = split_by_group_size(rows, keys)
    totals = _running_totals_by_window(small, keys, order_by, measures)
    return (
        totals
        if large is None
        else totals.union(_running_totals_by_blocks(large, keys, order_by, measures))
    )


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and skewed groups (``None`` if none exist)."""
    stored = store(rows)
    sizes = stored.groupBy(*keys).agg(count("*").alias(groups.SIZE_COLUMN))
    return groups.split_skewed_groups(stored, keys, sizes)


def with_range_blocks(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition the rows by ``order_by`` and add the partition ID as ``_block``.

    Range boundaries are sampled, so the result is materialized to keep blocks stable across reads.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("_block", spark_partition_id())
    )


def _running_totals_by_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    measures: Mapping[str, Column],
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    return rows.select(
        "*",
        *(
            _cumulative_sum(col, keys, order_by).alias(name)
            for name, col in measures.items()
        ),
        *(
            F.sum(col).over(group_window).alias(f"{name}_in_group")
            for name, col in measures.items()
        ),
    )


def _running_totals_by_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    measures: Mapping[str, Column],
) -> DataFrame:
    blocks = groups.with_group_key(with_range_blocks(rows, [*keys, *order_by]), keys)
    block_keys = ["_group", "_block"]
    block_sums = blocks.groupBy(*block_keys).agg(
        *(F.sum(col).alias(name) for name, col in measures.items())
    )
    group_window = Window.partitionBy("_group")
    preceding_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = block_sums.select(
        *block_keys,
        *(
            zero_if_null(F.sum(name).over(preceding_blocks)).alias(f"_{name}_offset")
            for name in measures
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_in_group")
            for name in measures
        ),
    )
    totals = (
        (F.col(f"_{name}_offset") + _cumulative_sum(col, block_keys, order_by)).alias(
            name
        )
        for name, col in measures.items()
    )
    return blocks.join(offsets, block_keys).select(
        *rows.columns, *totals, *(f"{name}_in_group" for name in measures)
    )


def _cumulative_sum(col: Column, keys: Sequence[str], order_by: SortOrder) -> Column:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return F.sum(col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

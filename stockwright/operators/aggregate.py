"""Daily totals of sales and stock per SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    try_divide,
)

from stockwright.functions.dates import parse_strict_date
from stockwright.functions.items import item_count, items_value
from stockwright.functions.quantities import zero_if_null, total, sum_if
from stockwright.operators.groups import SIZE_COLUMN, count_distinct_per_group
from stockwright.operators.lines import line_value, order_lines
from stockwright.sources.storage import COMPRESSION_CODEC, materialize, store

DAY_AND_SKU = ["batch_date", "sku"]


def sku_daily(lines: DataFrame) -> DataFrame:
    """Aggregate order lines by day and SKU. Despite its name, ``avg_quantity_per_order`` is per line.

    The day and SKU are never null, though the SKU may be ''. Sums use map-side aggregation, so
    only the identifier columns of each line are shuffled, for the distinct counts.
    """
    sums = store(
        lines.groupBy(*DAY_AND_SKU).agg(
            count("*").alias(SIZE_COLUMN),
            F.sum("quantity").alias("total_quantity"),
            count("quantity").alias("quantities"),
            F.sum(line_value()).alias("total_value"),
        ),
        COMPRESSION_CODEC,
    )
    distinct_columns = {"num_orders": "order_id", "num_stores": "store_id"}
    distinct_counts = count_distinct_per_group(
        lines, DAY_AND_SKU, sums, **distinct_columns
    )
    # Divide last: small integer counts compress well in files and shuffles, but fractions do not.
    avg_quantity = try_divide("total_quantity", "quantities").alias(
        "avg_quantity_per_order"
    )
    return sums.join(distinct_counts, DAY_AND_SKU, "left").select(
        *DAY_AND_SKU, "total_quantity", *distinct_columns, avg_quantity, "total_value"
    )


def aggregate_daily_sales(lines: DataFrame) -> DataFrame:
    """Sum units sold per day and SKU as ``daily_demand``."""
    return lines.groupBy(*DAY_AND_SKU).agg(total("quantity").alias("daily_demand"))


def daily_sales_from_aggregate(sku_aggregate: DataFrame) -> DataFrame:
    """Derive the output of ``aggregate_daily_sales`` from a stored SKU aggregate."""
    return sku_aggregate.select(
        *DAY_AND_SKU, zero_if_null("total_quantity").alias("daily_demand")
    )


def aggregate_sales_totals(sku_aggregate: DataFrame) -> DataFrame:
    """Return the number of SKUs sold and their total quantity and value per day."""
    return sku_aggregate.groupBy("batch_date").agg(
        count("*").alias("sku_count"),
        total("total_quantity").alias("total_quantity"),
        total("total_value").alias("total_value"),
    )


def aggregate_daily_stock(stock: DataFrame) -> DataFrame:
    """Sum units on hand per day and SKU across all warehouses as ``current_stock``.

    Reservations are not deducted.
    """
    stock_with_sku = stock.filter(col("sku").isNotNull())
    return stock_with_sku.groupBy(*DAY_AND_SKU).agg(
        total("available_qty").alias("current_stock")
    )


def summarize_stock(stock: DataFrame) -> DataFrame:
    """Return the ``aggregate_daily_stock`` totals plus reserved units and the warehouse count."""
    stock_with_sku = stock.filter(col("sku").isNotNull())
    return stock_with_sku.groupBy(*DAY_AND_SKU).agg(
        total("available_qty").alias("current_stock"),
        total("reserved_qty").alias("reserved_stock"),
        count_distinct("warehouse_id").alias("warehouse_count"),
    )


def filter_to_matching_days(df: DataFrame, other: DataFrame) -> DataFrame:
    """Keep the rows whose ``batch_date`` also appears in ``other``."""
    # The broadcast is small, at one row per day. A shuffle join would send a whole day to one task.
    return df.join(
        broadcast(other.select("batch_date").distinct()), "batch_date", "left_semi"
    )


def compute_batch_statistics(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute counts and totals for each raw daily batch, regardless of its records' own dates."""
    order_stats = orders.groupBy("batch_date").agg(
        count("*").alias("order_count"),
        count_distinct("store_id").alias("store_count"),
        F.sum(item_count()).alias("item_count"),
        F.sum(items_value()).alias("total_value"),
    )
    stock_stats = stock.groupBy("batch_date").agg(count("*").alias("stock_rows"))
    joined = order_stats.join(stock_stats, "batch_date", "full")
    return joined.select(
        "batch_date", *(zero_if_null(name).alias(name) for name in joined.columns[1:])
    )


def compare_orders_to_stock(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Full outer join ordered and available units, with nulls where a SKU is missing on one side."""
    ordered = aggregate_daily_sales(order_lines(orders)).withColumnRenamed(
        "daily_demand", "ordered_qty"
    )
    available = aggregate_daily_stock(stock).withColumnRenamed(
        "current_stock", "available_qty"
    )
    return ordered.join(available, DAY_AND_SKU, "full")


def get_lines_with_sales_date(orders: DataFrame) -> DataFrame:
    """Return the lines of on-time and late-arriving orders, with the order date as ``sales_date``."""
    dated_orders = orders.withColumn("sales_date", parse_strict_date(col("order_date")))
    return order_lines(dated_orders.filter(col("sales_date") <= col("batch_date")))


def compute_late_corrections(dated_lines: DataFrame) -> DataFrame:
    """Compute quantity corrections for each sales date and SKU with late-arriving lines."""
    is_late = col("sales_date") < col("batch_date")
    return (
        dated_lines.groupBy("sales_date", "sku")
        .agg(
            sum_if(~is_late, "quantity").alias("on_time_quantity"),
            sum_if(is_late, "quantity").alias("late_quantity"),
            total("quantity").alias("restated_quantity"),
            count_if(is_late).alias("late_lines"),
            F.max("batch_date").alias("last_batch_date"),
        )
        .filter(col("late_lines") > 0)
    )


def upsert_corrections(
    sku_aggregate: DataFrame, dated_lines: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Upsert corrected rows into the SKU aggregate.

    Corrected rows are recomputed from their lines rather than incremented, which keeps distinct
    counts accurate and makes the upsert idempotent. Affected days are aggregated in full and then
    filtered to the corrected keys, since filtering the lines by key would shuffle all of them.
    """
    corrected_keys = materialize(
        corrections.select(col("sales_date").alias("batch_date"), "sku")
    )
    lines = dated_lines.withColumn("batch_date", col("sales_date"))
    restated = sku_daily(filter_to_matching_days(lines, corrected_keys)).join(
        corrected_keys, DAY_AND_SKU, "left_semi"
    )
    return sku_aggregate.join(corrected_keys, DAY_AND_SKU, "left_anti").unionByName(
        restated
    )

"""Trace replenishment orders to store orders and allocate the ordered quantities to stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    try_multiply,
)

from stockwright.functions.quantities import total, int_div
from stockwright.operators.aggregate import DAY_AND_SKU
from stockwright.operators.joins import join_lookup
from stockwright.operators.ranking import with_running_totals, split_by_group_size
from stockwright.sources.storage import materialize


def trace_to_orders(demand: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each store order's contribution to the demand row for the same day and SKU."""
    metric_columns = ("daily_demand", "current_stock", "final_order_qty")
    group_keys = [*DAY_AND_SKU, "order_id", "store_id"]
    return (
        join_lookup(
            lines,
            materialize(demand.select(*DAY_AND_SKU, *metric_columns)),
            DAY_AND_SKU,
        )
        .groupBy(*group_keys, *metric_columns)
        .agg(count("*").alias("line_count"), total("quantity").alias("sold_quantity"))
        .select(*group_keys, "line_count", "sold_quantity", *metric_columns)
    )


def allocate_to_stores(demand: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocate order quantities to stores in proportion to sales, by the largest remainder method.

    Shares use exact integer division, so the allocations always sum to the order quantity.
    """
    order_qty = col("final_order_qty")
    store_sales = (
        join_lookup(
            lines, materialize(demand.select(*DAY_AND_SKU, order_qty)), DAY_AND_SKU
        )
        .filter(col("store_id").isNotNull())
        .groupBy(*DAY_AND_SKU, order_qty, "store_id")
        .agg(F.sum("quantity").alias("sold_quantity"))
        .filter(col("sold_quantity") > 0)
    )
    small_groups, large_groups = split_by_group_size(store_sales, DAY_AND_SKU)
    allocated = _allocate_in_one_task(small_groups)
    return (
        allocated
        if large_groups is None
        else allocated.union(_allocate_distributed(large_groups))
    )


def _allocate_distributed(store_sales: DataFrame) -> DataFrame:
    totals = store_sales.groupBy(*DAY_AND_SKU).agg(
        F.sum("sold_quantity").alias("all_sold")
    )
    shares = _with_base_shares(
        join_lookup(store_sales, materialize(totals), DAY_AND_SKU), col("all_sold")
    )
    increments = {"place": lit(1), "given": col("whole")}
    ranked = with_running_totals(
        shares, DAY_AND_SKU, _remainder_sort_order(), **increments
    )
    return _distribute_remaining_units(ranked, col("place"), col("given_in_group"))


def _allocate_in_one_task(store_sales: DataFrame) -> DataFrame:
    window = Window.partitionBy(*DAY_AND_SKU)
    shares = _with_base_shares(store_sales, F.sum("sold_quantity").over(window))
    rank = row_number().over(window.orderBy(*_remainder_sort_order()))
    return _distribute_remaining_units(shares, rank, F.sum("whole").over(window))


def _with_base_shares(store_sales: DataFrame, total_sold: Column) -> DataFrame:
    """Add each store's proportional share as an integer quotient (``whole``) and a ``remainder``."""
    order_qty = col("final_order_qty")
    sold_qty = col("sold_quantity")
    divisor = col("all_sold")
    # Decimal division is slow, so fall back to it only when the multiplication overflows 64 bits.
    numerators = (
        try_multiply(order_qty, sold_qty),
        order_qty.cast("decimal(18,0)") * sold_qty,
    )
    quotient = coalesce(*(int_div(numerator, divisor) for numerator in numerators))
    remainder = coalesce(
        *((numerator % divisor).cast("bigint") for numerator in numerators)
    )
    sales_with_total = store_sales.withColumn("all_sold", total_sold)
    return sales_with_total.withColumns({"whole": quotient, "remainder": remainder})


def _remainder_sort_order() -> list[Column]:
    return [desc("remainder"), asc("store_id")]


def _distribute_remaining_units(
    shares: DataFrame, rank: Column, base_total: Column
) -> DataFrame:
    gets_extra_unit = rank <= col("final_order_qty") - base_total
    allocated_qty = (col("whole") + gets_extra_unit.cast("int")).alias(
        "allocated_quantity"
    )
    return shares.select(*DAY_AND_SKU, "store_id", "sold_quantity", allocated_qty)

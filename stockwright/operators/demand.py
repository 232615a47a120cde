"""Net demand and order quantities for each sold SKU, based on sales, stock and safety stock."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    lit,
    when,
)

from stockwright.functions.quantities import (
    clip_lower,
    zero_if_null,
    pack_order_quantity,
    round_to_packs,
    round_to_step,
)
from stockwright.operators.aggregate import (
    DAY_AND_SKU,
    aggregate_daily_stock,
    filter_to_matching_days,
)
from stockwright.operators.ranking import top_n_per_group

# Defaults for sold SKUs that are missing from the product master.
DEFAULT_SAFETY_STOCK = 50
DEFAULT_UNIT_PRICE = Decimal("100.00")

ORDER_STEP = 10
POLICIES = ("round10", "pack_moq")


def pack_rule_or_default(rule_column: str, default: int | str) -> Column:
    """Return a product's pack rule, or ``default`` if the rule is null or the product is not active."""
    return coalesce(when(col("is_active"), col(rule_column)), lit(default))


def compute_stock_positions(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Join daily sales to that day's opening stock, ``current_stock``.

    Days with no stock snapshot are excluded, since they would be misread as zero stock.
    """
    positions = sales.join(aggregate_daily_stock(stock), DAY_AND_SKU, "left")
    return filter_to_matching_days(positions, stock).withColumn(
        "current_stock", zero_if_null("current_stock")
    )


def with_net_demand(positions: DataFrame) -> DataFrame:
    """Add ``net_demand``: sales minus stock plus safety stock, floored at 0."""
    net_demand = col("daily_demand") - col("current_stock") + col("safety_stock_qty")
    return positions.withColumn("net_demand", clip_lower(net_demand, 0))


def compute_net_demand(
    sales: DataFrame, stock: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute unrounded net demand per day and sold SKU, with the product's ordering terms.

    Both fact tables are aggregated to one row per day and SKU before any join, so best-selling
    SKUs do not skew the joins.
    """
    joined = compute_stock_positions(sales, stock).join(products, "sku", "left")
    return with_net_demand(
        joined.select(
            *DAY_AND_SKU,
            "product_name",
            "category",
            "supplier_id",
            "daily_demand",
            "current_stock",
            coalesce("safety_stock_qty", lit(DEFAULT_SAFETY_STOCK))
            .cast("bigint")
            .alias("safety_stock_qty"),
            coalesce("unit_price", lit(DEFAULT_UNIT_PRICE)).alias("unit_price"),
            clip_lower(pack_rule_or_default("pack_size", 1), 1).alias("pack_size"),
            clip_lower(pack_rule_or_default("moq", 1), 1).alias("moq"),
        )
    )


def apply_order_policy(net_demand_df: DataFrame, policy: str = "round10") -> DataFrame:
    """Round net demand according to ``policy`` and keep rows with a positive order quantity.

    ``round10`` rounds half up to tens. ``pack_moq`` rounds up to whole packs and then applies
    the minimum order quantity. Prices and values are exact decimals.
    """
    if policy not in POLICIES:
        raise ValueError(
            f"unknown rounding policy {policy!r}; choose one of {POLICIES}"
        )
    net_demand = col("net_demand")
    pack_size = col("pack_size")
    if policy == "round10":
        rounded_qty = final_qty = round_to_step(net_demand, ORDER_STEP)
    else:
        rounded_qty = round_to_packs(net_demand, pack_size)
        final_qty = pack_order_quantity(net_demand, pack_size, col("moq"))
    order_columns = {
        "rounded_demand": rounded_qty,
        "final_order_qty": final_qty,
        "order_value": final_qty * col("unit_price"),
    }
    return net_demand_df.withColumns(order_columns).filter(final_qty > 0)


def aggregate_demand_totals(demand: DataFrame) -> DataFrame:
    """Return the SKU count, total order quantity and value, and supplier count per day."""
    return demand.groupBy("batch_date").agg(
        count("*").alias("sku_count"),
        F.sum("final_order_qty").alias("total_quantity"),
        F.sum("order_value").alias("total_value"),
        count_distinct("supplier_id").alias("supplier_count"),
    )


def compare_policies(net_demand_df: DataFrame) -> DataFrame:
    """Compare both rounding policies for positive net demand, with the extra cost of ``pack_moq``."""
    net_demand = col("net_demand")
    round10_qty = round_to_step(net_demand, ORDER_STEP)
    pack_moq_qty = pack_order_quantity(net_demand, col("pack_size"), col("moq"))
    return net_demand_df.filter(net_demand > 0).select(
        *DAY_AND_SKU,
        "net_demand",
        "pack_size",
        "moq",
        round10_qty.alias("round10_qty"),
        pack_moq_qty.alias("pack_moq_qty"),
        ((pack_moq_qty - round10_qty) * col("unit_price")).alias("extra_value"),
    )


def get_top_demand_by_value(demand: DataFrame, n: int) -> DataFrame:
    """Return each day's top ``n`` demand rows by order value, breaking ties by ascending SKU."""
    top_demand = top_n_per_group(
        demand, ["batch_date"], [desc("order_value"), "sku"], n
    )
    return top_demand.select(
        "batch_date",
        "position",
        "sku",
        "product_name",
        "final_order_qty",
        "order_value",
    )


def roll_up_spend(demand: DataFrame) -> DataFrame:
    """Roll up demand by day, supplier and category, with subtotals and a grand total."""
    level = (
        when(grouping("batch_date") == 1, "TOTAL")
        .when(grouping("supplier_id") == 1, "DAY")
        .when(grouping("category") == 1, "SUPPLIER")
        .otherwise("CATEGORY")
    )
    totals = (
        demand.withColumn("supplier", col("supplier_id"))
        .rollup("batch_date", "supplier_id", "category")
        .agg(
            count_distinct("sku").alias("sku_count"),
            count_distinct("supplier").alias("supplier_count"),
            F.sum("final_order_qty").alias("total_quantity"),
            F.sum("order_value").alias("total_value"),
            level.alias("level"),
        )
    )
    return totals.select("level", *totals.columns[:-1])

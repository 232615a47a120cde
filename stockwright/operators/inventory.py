"""Stock analysis. Snapshots are aggregated by day first, so the date range bounds each history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    desc_nulls_last,
    lag,
    last,
    lead,
    least,
    max_by,
    min_by,
    posexplode,
    sequence,
    when,
)

from stockwright.functions.dates import last_day
from stockwright.functions.frames import union_by_name
from stockwright.functions.labels import first_matching_label
from stockwright.functions.quantities import clip_lower, zero_if_null, total
from stockwright.operators.aggregate import DAY_AND_SKU, aggregate_daily_stock
from stockwright.operators.exceptions import is_low_stock
from stockwright.operators.groups import (
    SIZE_COLUMN,
    is_crowded,
    sum_group_sizes,
    split_skewed_groups,
    compute_num_partitions,
)
from stockwright.operators.joins import join_lookup
from stockwright.operators.ordering import filter_active
from stockwright.operators.ranking import with_running_totals
from stockwright.operators.timeline import (
    date_ordered_window,
    date_range_window,
    next_batch_date,
)
from stockwright.schemas import MONEY_TYPE
from stockwright.sources.storage import materialize, store

WAREHOUSE_AND_SKU = ["warehouse_id", "sku"]


def aggregate_warehouse_stock(stock: DataFrame) -> DataFrame:
    """Sum available units per warehouse, SKU and snapshot date as ``stock``."""
    valid_stock = stock.dropna(subset=[*WAREHOUSE_AND_SKU, "available_qty"])
    return valid_stock.groupBy(*WAREHOUSE_AND_SKU, "batch_date").agg(
        F.sum("available_qty").alias("stock")
    )


def stock_today(stock: DataFrame) -> DataFrame:
    """Return each SKU's ``current_stock`` on the table's latest date, with that date as ``today``."""
    latest_stock = aggregate_daily_stock(
        stock.filter(col("batch_date") == last_day(stock))
    )
    return latest_stock.withColumnRenamed("batch_date", "today")


def find_reorder_alerts(stock: DataFrame, limits: DataFrame) -> DataFrame:
    """Find days on which a warehouse's unreserved stock of a SKU is outside its configured limits."""
    free_qty = col("free_qty")
    max_qty = col("max_stock_qty")
    unreserved = (total("available_qty") - total("reserved_qty")).alias("free_qty")
    status = first_matching_label(
        {
            "BELOW_SAFETY": free_qty < col("safety_stock_qty"),
            "REORDER": free_qty <= col("reorder_point"),
            "OVERSTOCK": free_qty > max_qty,
        }
    )
    positions = (
        stock.groupBy("batch_date", *WAREHOUSE_AND_SKU)
        .agg(unreserved)
        .join(limits, WAREHOUSE_AND_SKU)
    )
    return positions.filter(status.isNotNull()).select(
        "batch_date",
        *WAREHOUSE_AND_SKU,
        "free_qty",
        status.alias("status"),
        when(free_qty > max_qty, 0).otherwise(max_qty - free_qty).alias("refill_qty"),
    )


def plan_transfers(
    stock: DataFrame, limits: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Plan warehouse transfers that match each SKU's surpluses to its shortages, largest first.

    Running totals turn surpluses and shortages into two sequences of intervals. Splitting at every
    endpoint of either sequence yields the transfers without joining every pair of warehouses.
    """
    balance = col("stock") - col("reorder_point")
    imbalances = (
        aggregate_warehouse_stock(stock)
        .join(
            limits.join(filter_active(warehouses), "warehouse_id", "left_semi"),
            WAREHOUSE_AND_SKU,
        )
        .filter(balance != 0)
        .select(
            *DAY_AND_SKU, "warehouse_id", (balance > 0).alias("gives"), F.abs(balance)
        )
        .toDF(*DAY_AND_SKU, "warehouse_id", "gives", "units")
        .repartition(*DAY_AND_SKU)
    )
    cumulative_window = Window.partitionBy(*DAY_AND_SKU, "gives").orderBy(
        desc("units"), "warehouse_id"
    )
    endpoints = imbalances.withColumn("end", F.sum("units").over(cumulative_window))

    # In descending endpoint order, the last source and destination seen cover the current segment.
    endpoint_window = Window.partitionBy(*DAY_AND_SKU).orderBy(desc("end"))
    source = last(when(col("gives"), col("warehouse_id")), ignorenulls=True)
    destination = last(when(~col("gives"), col("warehouse_id")), ignorenulls=True)
    segments = endpoints.select(
        *DAY_AND_SKU,
        source.over(endpoint_window).alias("from_warehouse"),
        destination.over(endpoint_window).alias("to_warehouse"),
        (col("end") - lead("end", default=0).over(endpoint_window)).alias("quantity"),
    )
    return segments.dropna().filter(col("quantity") > 0)


def cover(
    sales: DataFrame, stock: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute days of cover for each day's opening stock, based on the previous seven days' sales."""
    history = union_by_name([aggregate_daily_stock(stock), sales]).withColumn(
        "demand_7d", zero_if_null(F.sum("daily_demand").over(date_range_window(-7, -1)))
    )
    lead_times = products.join(suppliers, "supplier_id", "left").select(
        "sku", "lead_time_days"
    )
    snapshots = history.filter(col("current_stock").isNotNull()).join(lead_times, "sku")
    demand_7d = col("demand_7d")
    unit_days = 7 * clip_lower("current_stock", 0)
    at_risk = (demand_7d > 0) & (
        unit_days < col("lead_time_days").cast("decimal(10,0)") * demand_7d
    )
    return snapshots.select(
        *DAY_AND_SKU,
        "current_stock",
        "demand_7d",
        when(demand_7d > 0, unit_days / demand_7d).alias("cover_days"),
        at_risk.eqNullSafe(True).alias("at_risk"),
    )


def find_stockout_periods(stock: DataFrame) -> DataFrame:
    """Find runs of consecutive snapshots in which a SKU was out of stock at a warehouse."""
    # Gaps and islands: each in-stock snapshot starts a new group, shared by the stockouts after it.
    history = aggregate_warehouse_stock(stock).withColumns(
        {
            "stretch": count_if(col("stock") > 0).over(
                date_ordered_window(*WAREHOUSE_AND_SKU)
            ),
            "next_count": next_batch_date(*WAREHOUSE_AND_SKU),
        }
    )
    return (
        history.filter(col("stock") <= 0)
        .groupBy(*WAREHOUSE_AND_SKU, "stretch")
        .agg(
            F.min("batch_date").alias("first_day"),
            F.max("batch_date").alias("last_day"),
            count("*").alias("counted_days"),
            F.min("stock").alias("lowest_stock"),
            max_by("next_count", "batch_date").alias("recovered_on"),
        )
        .drop("stretch")
    )


def forward_fill_stock(stock: DataFrame) -> DataFrame:
    """Forward-fill each stock snapshot until the next one, or through the table's latest date."""
    snapshots = aggregate_warehouse_stock(stock).withColumn(
        "next_count", next_batch_date(*WAREHOUSE_AND_SKU)
    )
    intervals = snapshots.withColumn(
        "until", coalesce(date_sub("next_count", 1), last_day(stock))
    )
    dates = posexplode(sequence("batch_date", "until")).alias("age_days", "stock_date")
    return intervals.select("*", dates).select(
        *WAREHOUSE_AND_SKU,
        "stock_date",
        col("stock").alias("available_qty"),
        col("batch_date").alias("counted_on"),
        "age_days",
    )


def find_unexplained_movements(
    sales: DataFrame, stock: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Find days on which a SKU's closing stock differs from opening stock plus receipts minus sales."""
    receipts = purchases.groupBy(col("received_date").alias("batch_date"), "sku").agg(
        F.sum("received_qty").alias("received_qty")
    )
    same_day_window = date_range_window(0, 0)
    next_day_window = date_range_window(1, 1)
    movements = union_by_name(
        [aggregate_daily_stock(stock), sales, receipts.dropna()]
    ).select(
        *DAY_AND_SKU,
        col("current_stock").alias("opening_stock"),
        zero_if_null(F.sum("received_qty").over(same_day_window)).alias("received_qty"),
        zero_if_null(F.sum("daily_demand").over(same_day_window)).alias("sold_qty"),
        F.sum("current_stock").over(next_day_window).alias("closing_stock"),
    )
    expected_stock = col("opening_stock") + col("received_qty") - col("sold_qty")
    unexplained_qty = col("closing_stock") - expected_stock
    return movements.withColumn("unexplained_qty", unexplained_qty).filter(
        unexplained_qty != 0
    )


def find_idle_stock(
    lines: DataFrame, stock: DataFrame, products: DataFrame, idle_days: int
) -> DataFrame:
    """Find products in stock on the latest date with no sales in the last ``idle_days`` days."""
    sales = lines.filter((col("quantity") > 0) & (col("batch_date") <= last_day(stock)))
    last_sales = sales.groupBy("sku").agg(F.max("batch_date").alias("last_sold_on"))
    has_recent_sale = datediff("today", "last_sold_on") < idle_days
    return (
        stock_today(stock)
        .filter(col("current_stock") > 0)
        .join(products, "sku")
        .join(last_sales, "sku", "left")
        .filter(~has_recent_sale.eqNullSafe(True))
        .select(
            "sku",
            "category",
            "current_stock",
            "last_sold_on",
            (col("current_stock") * col("unit_price"))
            .cast(MONEY_TYPE)
            .alias("tied_value"),
        )
    )


def compute_stock_valuation(
    stock: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Value daily stock at list price by warehouse and category, without deducting oversold units."""
    on_hand = clip_lower("units", 0)
    oversold = clip_lower(-col("units"), 0)
    keys = ["batch_date", "warehouse_id", "category"]
    totals = (
        stock.groupBy("batch_date", *WAREHOUSE_AND_SKU)
        .agg(total("available_qty").alias("units"))
        .join(products, "sku")
        .groupBy(*keys)
        .agg(
            count("*").alias("sku_count"),
            F.sum(on_hand).alias("units_on_hand"),
            F.sum(on_hand * col("unit_price")).cast(MONEY_TYPE).alias("stock_value"),
            F.sum(oversold).alias("oversold_units"),
        )
    )
    return totals.join(warehouses, "warehouse_id").select(
        *keys, "region", *totals.columns[len(keys) :]
    )


def compute_stock_ageing(stock: DataFrame, purchases: DataFrame) -> DataFrame:
    """Break down the latest stock by receipt date, assuming FIFO consumption."""
    on_hand = stock_today(stock).filter(col("current_stock") > 0)
    receipts = (
        purchases.filter(
            (col("received_qty") > 0) & (col("received_date") < last_day(stock))
        )
        .groupBy("sku", "received_date")
        .agg(F.sum("received_qty").alias("layer"))
    )
    # An undated FIFO layer, equal to current stock, sorts last and absorbs units no receipt covers.
    undated_layer = on_hand.select("sku", col("current_stock").alias("layer"))
    newest_first_window = Window.partitionBy("sku").orderBy(
        desc_nulls_last("received_date")
    )
    newer_receipts_qty = F.sum("layer").over(newest_first_window) - col("layer")
    layers = union_by_name([receipts, undated_layer]).join(on_hand, "sku")
    return layers.select(
        "sku",
        "received_date",
        datediff("today", "received_date").alias("age_days"),
        least("layer", col("current_stock") - newer_receipts_qty).alias("units"),
    ).filter(col("units") > 0)


def detect_state_changes(stock_totals: DataFrame, products: DataFrame) -> DataFrame:
    """Find days on which a product's stock state changed from its previous snapshot."""
    stock = col("current_stock")
    state = first_matching_label(
        {
            "STOCK_OUT": stock < 0,
            "EMPTY": stock == 0,
            "LOW_STOCK": is_low_stock(stock, col("safety_stock_qty")),
        },
        otherwise="OK",
    )
    states = stock_totals.join(products, "sku").select(
        "sku",
        "batch_date",
        lag(state, default="OK")
        .over(date_ordered_window("sku"))
        .alias("previous_state"),
        state.alias("state"),
        "current_stock",
    )
    return states.filter(col("state") != col("previous_state"))


def find_first_stock_breaches(
    latest_lines: DataFrame, sales: DataFrame, stock: DataFrame
) -> DataFrame:
    """Find the first timestamp in ``latest_lines`` when a day's cumulative sales exceed opening stock.

    ``latest_lines`` must contain every line from some cutoff onward, and ``sales`` the full-day
    totals. A pre-aggregation rules out most SKUs, so running totals are computed only for those
    that could exceed their stock. The filtering join and the window share one shuffle of the
    lines; running totals for skewed SKUs are computed separately, in blocks.
    """
    opening_stock = col("morning_stock")
    sold_before = col("sold_before")
    line_totals = store(
        latest_lines.groupBy(*DAY_AND_SKU).agg(
            count("*").alias(SIZE_COLUMN),
            total("quantity").alias("sold"),
            F.sum(clip_lower("quantity", 0)).alias("peak"),
        )
    )
    at_risk = store(
        line_totals.join(sales, DAY_AND_SKU)
        .withColumn("sold_before", col("daily_demand") - col("sold"))
        .join(
            aggregate_daily_stock(stock).withColumnRenamed(
                "current_stock", "morning_stock"
            ),
            DAY_AND_SKU,
        )
        .filter(sold_before + col("peak") > opening_stock)
        .select(*DAY_AND_SKU, SIZE_COLUMN, opening_stock, sold_before)
    )
    spark = latest_lines.sparkSession
    non_skewed, skewed = split_skewed_groups(latest_lines, DAY_AND_SKU, line_totals)
    # The default RANGE frame includes all lines with the same timestamp.
    cumulative_window = Window.partitionBy(*DAY_AND_SKU).orderBy("received_at")
    running_totals = (
        non_skewed.repartition(
            compute_num_partitions(spark, sum_group_sizes(line_totals)), *DAY_AND_SKU
        )
        .join(at_risk, DAY_AND_SKU)
        .withColumn(
            "sold_since", F.sum(zero_if_null("quantity")).over(cumulative_window)
        )
    )
    if skewed is not None:
        sales_by_timestamp = (
            join_lookup(skewed, at_risk.filter(is_crowded(spark)), DAY_AND_SKU)
            .groupBy(*DAY_AND_SKU, opening_stock, sold_before, "received_at")
            .agg(total("quantity").alias("sold"))
        )
        skewed_totals = with_running_totals(
            sales_by_timestamp, DAY_AND_SKU, ["received_at"], sold_since=col("sold")
        )
        running_totals = union_by_name([running_totals, skewed_totals])
    cumulative_sales = sold_before + col("sold_since")
    return (
        running_totals.filter(cumulative_sales > opening_stock)
        .groupBy(*DAY_AND_SKU, opening_stock)
        .agg(
            F.min("received_at").alias("breach_at"),
            min_by(cumulative_sales, "received_at").alias("demand_at_breach"),
        )
    )

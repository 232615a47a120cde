"""Purchase ledger analysis: open orders, late deliveries, supplier scorecards and line audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    inline,
    lit,
    percentile,
    struct,
    try_divide,
    when,
)

from stockwright.functions.dates import last_day
from stockwright.functions.frames import union_by_name
from stockwright.functions.labels import all_matching_labels
from stockwright.functions.quantities import (
    clip_lower,
    zero_if_null,
    round_to_step,
    total,
    sum_if,
)
from stockwright.operators.demand import ORDER_STEP
from stockwright.operators.joins import join_lookup
from stockwright.operators.timeline import date_ordered_window
from stockwright.schemas import MONEY_TYPE


def subtract_open_orders(demand: DataFrame, purchases: DataFrame) -> DataFrame:
    """Subtract the quantity on order at the start of the day from each positive net demand.

    A line is open from the day after its order date through its received date. To avoid a range
    join, each line emits a positive delta on its first open day and a negative delta the day
    after its last. A running sum of the deltas gives the open quantity.
    """
    received_date = col("received_date")
    quantity = col("quantity_ordered").cast("bigint")
    open_event = struct(
        date_add("order_date", 1).alias("batch_date"), quantity.alias("change")
    )
    close_event = struct(
        date_add(received_date, 1).alias("batch_date"), (-quantity).alias("change")
    )
    deltas = (
        purchases.filter(received_date.isNull() | (received_date > col("order_date")))
        .select("sku", inline(array(open_event, close_event)))
        .filter(col("batch_date").isNotNull())
        .groupBy("sku", "batch_date")
        .agg(F.sum("change").alias("change"))
    )
    positive_demand = demand.filter(col("net_demand") > 0).select(
        "sku", "batch_date", col("net_demand").alias("gross_need")
    )
    open_qty = zero_if_null(F.sum("change").over(date_ordered_window("sku")))
    timeline = union_by_name([positive_demand, deltas]).withColumn("open_qty", open_qty)
    net_demand = clip_lower(col("gross_need") - col("open_qty"), 0)
    return timeline.filter(col("gross_need").isNotNull()).select(
        "batch_date",
        "sku",
        "gross_need",
        "open_qty",
        net_demand.alias("net_demand"),
        round_to_step(net_demand, ORDER_STEP).alias("final_order_qty"),
    )


def with_due_dates(purchases: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return known suppliers' lines with ``due_date`` and ``today``, the ledger's latest order date."""
    matched = purchases.join(
        suppliers.select("supplier_id", "lead_time_days"), "supplier_id"
    )
    return matched.withColumns(
        {
            "due_date": date_add("order_date", "lead_time_days"),
            "today": last_day(purchases, "order_date"),
        }
    )


def find_late_deliveries(purchases: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return the lines that were received after their due date or are still open and overdue."""
    is_open = col("received_date").isNull()
    ordered_qty = col("quantity_ordered").cast("bigint")
    days_late = datediff(coalesce("received_date", "today"), "due_date")
    shortfall = ordered_qty - col("received_qty")
    late_lines = with_due_dates(purchases, suppliers).filter(days_late > 0)
    return late_lines.select(
        "line_id",
        "supplier_id",
        "sku",
        "due_date",
        when(is_open, "OVERDUE").otherwise("RECEIVED_LATE").alias("type"),
        days_late.alias("days_late"),
        when(is_open, ordered_qty)
        .when(shortfall < 0, 0)
        .otherwise(shortfall)
        .alias("missing_qty"),
    )


def build_supplier_scorecard(purchases: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute each supplier's spend, on-time rate, median lead time and fill rate.

    The ledger is pre-aggregated to one row per supplier and lead time. The exact median is
    computed from those counts, which avoids holding all of a supplier's lines in memory.
    """
    lead_time = col("lead")
    by_lead_time = purchases.groupBy(
        "supplier_id", datediff("received_date", "order_date").alias("lead")
    ).agg(
        count("*").alias("lines"),
        F.sum("line_total").alias("spend"),
        F.sum("received_qty").alias("received"),
        sum_if(col("received_qty").isNotNull(), "quantity_ordered").alias("ordered"),
    )
    delivered = lead_time >= 0
    on_time = delivered & (lead_time <= col("lead_time_days"))
    on_time_rate = try_divide(sum_if(on_time, "lines"), sum_if(delivered, "lines"))
    fill_rate = try_divide(sum_if(delivered, "received"), sum_if(delivered, "ordered"))
    return (
        suppliers.join(by_lead_time, "supplier_id", "left")
        .groupBy("supplier_id")
        .agg(
            total("lines").alias("line_count"),
            sum_if(lead_time.isNull(), "lines").alias("open_lines"),
            total("spend").cast(MONEY_TYPE).alias("spend"),
            on_time_rate.alias("on_time_rate"),
            percentile(when(delivered, lead_time), 0.5, zero_if_null("lines")).alias(
                "median_lead_days"
            ),
            fill_rate.alias("fill_rate"),
        )
    )


def audit_purchase_lines(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row for each calculation error or supplier rule violation on a purchase line."""
    dedup_keys = (
        "supplier_id",
        "order_date",
        "warehouse_id",
        "sku",
        "quantity_ordered",
    )
    first_per_key = purchases.groupBy(*dedup_keys).agg(
        F.min("line_id").alias("line_id")
    )
    terms = struct("supplier_id", "unit_price", "pack_size", "moq").alias("product")
    lines = join_lookup(purchases, products.select("sku", terms), ["sku"], "left").join(
        first_per_key.select("line_id", lit(True).alias("original")), "line_id", "left"
    )
    product = col("product")
    quantity = col("quantity_ordered")
    price = col("unit_price")
    findings = {
        "WRONG_TOTAL": col("line_total") != quantity * price,
        "RECEIVED_BEFORE_ORDER": col("received_date") < col("order_date"),
        "DUPLICATE": col("original").isNull(),
        "UNKNOWN_SKU": product.isNull(),
        "OFF_PACK": quantity % clip_lower(product.pack_size, 1) != 0,
        "BELOW_MOQ": quantity < product.moq,
        "OFF_LIST_PRICE": price != product.unit_price,
        "OTHER_SUPPLIER": col("supplier_id") != product.supplier_id,
    }
    return lines.select(
        "line_id",
        explode(all_matching_labels(findings)).alias("finding"),
        "supplier_id",
        "sku",
    )

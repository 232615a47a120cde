"""Day-by-day order simulations, each implemented as a fold over a small array column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from stockwright.functions.dates import first_day, last_day
from stockwright.functions.quantities import (
    clip_lower,
    ceil_div,
    zero_if_null,
    pack_order_quantity,
    round_to_step,
)
from stockwright.operators.aggregate import aggregate_daily_stock
from stockwright.operators.demand import ORDER_STEP
from stockwright.operators.inventory import stock_today
from stockwright.operators.ordering import (
    filter_active,
    compute_order_values,
    join_active_suppliers,
)
from stockwright.schemas import MONEY_TYPE

_BATCH_SCHEMA = (
    f"struct<first_day date, last_day date, order_days int, batch_value {MONEY_TYPE}>"
)
_PLANNED_ORDER_SCHEMA = "struct<plan_date date, quantity bigint, position_after bigint>"
_BACKTEST_STATE_SCHEMA = """struct<
    stock bigint, on_the_way array<bigint>, sold_days int, demand_qty bigint, order_count bigint,
    ordered_qty bigint, short_days bigint, stock_days bigint>"""


def build_order_plan(
    lines: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    horizon: int,
) -> DataFrame:
    """Plan orders for the next ``horizon`` days, assuming last week's average daily demand.

    A product is ordered whenever its inventory position (on hand plus on order) falls below its
    safety stock plus lead time demand.
    """
    today = last_day(stock)
    last_week = lines.filter(col("batch_date").between(date_sub(today, 6), today))
    inputs = (
        join_active_suppliers(filter_active(products), suppliers, "lead_time_days")
        .join(
            last_week.groupBy("sku").agg(F.sum("quantity").alias("week_demand")),
            "sku",
            "left",
        )
        .join(stock_today(stock).drop("today"), "sku", "left")
        .withColumns(
            {"today": today, "rate": ceil_div(clip_lower("week_demand", 0), 7)}
        )
    )
    daily_demand = col("rate")
    reorder_point = col("safety_stock_qty") + daily_demand * col("lead_time_days")

    def plan_day(acc: Column, day: Column) -> Column:
        previous_position = try_element_at(acc, lit(-1))["position_after"]
        position = (
            coalesce(previous_position, zero_if_null("current_stock")) - daily_demand
        )
        quantity = pack_order_quantity(
            reorder_point - position, col("pack_size"), col("moq")
        )
        return array_append(
            acc, struct(day, quantity, position + quantity).cast(_PLANNED_ORDER_SCHEMA)
        )

    dates = sequence(date_add("today", 1), date_add("today", horizon))
    plan = aggregate(dates, array().cast(f"array<{_PLANNED_ORDER_SCHEMA}>"), plan_day)
    planned = inputs.select("sku", "lead_time_days", inline(plan))
    return planned.filter(col("quantity") > 0).select(
        "sku",
        "plan_date",
        date_add("plan_date", "lead_time_days").alias("arrival_date"),
        "quantity",
        "position_after",
    )


def batch_orders_to_minimum(demand: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Accumulate each supplier's daily orders into batches, released on reaching the minimum value.

    The folded array holds one total per supplier and day, so the date range bounds its size.
    """
    min_order_value = col("min_order_value")
    histories = (
        compute_order_values(demand, suppliers)
        .groupBy("supplier_id", "min_order_value")
        .agg(
            sort_array(collect_list(struct("batch_date", "order_value"))).alias("days")
        )
    )

    def add_daily_order(acc: Column, order: Column) -> Column:
        last_batch = try_element_at(acc, lit(-1))
        value = order.order_value
        new_batch = struct(order.batch_date, order.batch_date, lit(1), value)
        extended_batch = struct(
            last_batch.first_day,
            order.batch_date,
            last_batch.order_days + 1,
            last_batch.batch_value + value,
        )
        released_batches = F.slice(acc, 1, size(acc) - 1)
        return when(
            last_batch.batch_value < min_order_value,
            array_append(released_batches, extended_batch.cast(_BATCH_SCHEMA)),
        ).otherwise(array_append(acc, new_batch.cast(_BATCH_SCHEMA)))

    batches = aggregate(
        "days", array().cast(f"array<{_BATCH_SCHEMA}>"), add_daily_order
    )
    return (
        histories.select("supplier_id", min_order_value, inline(batches))
        .withColumn("released", col("batch_value") >= min_order_value)
        .drop("min_order_value")
    )


def backtest_ordering_rule(
    sales: DataFrame, stock: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Simulate the daily ordering rule from the first stock snapshot to the last; return totals per SKU.

    On each date with sales, the net demand is ordered and arrives after the lead time. Each
    date's receipts are then added to stock and its sales subtracted, so stock may go negative.
    """
    opening_stock = aggregate_daily_stock(
        stock.filter(col("batch_date") == first_day(stock))
    )
    sales_in_range = sales.filter(
        col("batch_date").between(first_day(stock), last_day(stock))
    )
    sales_history = sort_array(
        collect_list(struct("batch_date", "daily_demand"))
    ).alias("sold")
    inputs = (
        join_active_suppliers(products, suppliers, "lead_time_days")
        .join(opening_stock.drop("batch_date"), "sku", "left")
        .join(sales_in_range.groupBy("sku").agg(sales_history), "sku", "left")
        .withColumn("calendar", sequence(first_day(stock), last_day(stock)))
        .filter(col("calendar").isNotNull())
    )

    def simulate_day(state: Column, day: Column) -> Column:
        next_sale = get("sold", state.sold_days)
        has_sales = next_sale.batch_date.eqNullSafe(day)
        demand = when(has_sales, next_sale.daily_demand).otherwise(0)
        net_demand = clip_lower(demand - state.stock + col("safety_stock_qty"), 0)
        order_qty = when(has_sales, round_to_step(net_demand, ORDER_STEP)).otherwise(0)
        queue = array_append(state.on_the_way, order_qty)
        arrival_count = (size(queue) > col("lead_time_days")).cast("int")
        closing_stock = state.stock + arrival_count * queue[0] - demand
        return struct(
            closing_stock,
            F.slice(queue, 1 + arrival_count, size(queue)),
            state.sold_days + has_sales.cast("int"),
            state.demand_qty + demand,
            state.order_count + (order_qty > 0).cast("int"),
            state.ordered_qty + order_qty,
            state.short_days + (closing_stock < 0).cast("int"),
            state.stock_days + clip_lower(closing_stock, 0),
        ).cast(_BACKTEST_STATE_SCHEMA)

    initial_state = struct(zero_if_null("current_stock"), array(), *[lit(0)] * 6).cast(
        _BACKTEST_STATE_SCHEMA
    )
    simulated = inputs.select(
        "*", inline(array(aggregate("calendar", initial_state, simulate_day)))
    )
    in_transit = aggregate(
        "on_the_way", lit(0).cast("long"), lambda acc, qty: acc + qty
    )
    return simulated.select(
        "sku",
        zero_if_null("current_stock").alias("opening_stock"),
        "demand_qty",
        "order_count",
        "ordered_qty",
        in_transit.alias("in_transit_qty"),
        "short_days",
        (col("stock_days") / size("calendar")).alias("mean_stock"),
        col("stock").alias("closing_stock"),
    )

"""Sales analysis: trends, ABC/XYZ classification, spikes and the buyers' weekly reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
)

from stockwright.functions.dates import week_start
from stockwright.functions.labels import first_matching_label
from stockwright.functions.quantities import (
    clip_lower,
    zero_if_null,
    total,
    sum_if,
    int_div,
)
from stockwright.operators.aggregate import DAY_AND_SKU
from stockwright.operators.groups import repartition_by_key_range
from stockwright.operators.joins import join_lookup
from stockwright.operators.lines import is_on_time, line_value, order_lines
from stockwright.operators.ordering import filter_active
from stockwright.operators.ranking import with_running_totals, top_n_per_group
from stockwright.operators.timeline import date_range_window
from stockwright.schemas import MONEY_TYPE
from stockwright.sources.storage import materialize


def compute_rolling_demand(sales: DataFrame) -> DataFrame:
    """Return daily demand with its rolling 7-day and 28-day totals and its 7-day lag."""
    demand = col("daily_demand")
    window_28d = date_range_window(-27, 0)
    return sales.select(
        *DAY_AND_SKU,
        "daily_demand",
        F.sum(demand).over(date_range_window(-6, 0)).alias("demand_7d"),
        F.sum(demand).over(window_28d).alias("demand_28d"),
        count_if(demand > 0).over(window_28d).alias("selling_days_28d"),
        zero_if_null(F.sum(demand).over(date_range_window(-7, -7))).alias(
            "week_before"
        ),
    )


def compute_demand_moments(sales: DataFrame, calendar_days: Column) -> DataFrame:
    """Return each sold SKU's total ``units`` over ``days`` dates and its daily demand ``scatter``.

    ``scatter`` is the population variance times ``days`` squared. It is an exact integer, and
    dates without sales count as 0 without needing to be zero-filled.
    """
    demand = col("daily_demand").cast("decimal(18,0)")
    sums = sales.groupBy("sku").agg(
        F.sum("daily_demand").alias("units"), F.sum(demand * demand).alias("squares")
    )
    scaled_variance = col("days") * col("squares") - _squared("units")
    return sums.withColumn("days", calendar_days).select(
        "sku", "units", "days", scaled_variance.alias("scatter")
    )


def propose_safety_stock(
    moments: DataFrame, products: DataFrame, suppliers: DataFrame, service_factor: float
) -> DataFrame:
    """Propose a safety stock and reorder point for each active product, including unsold ones.

    The safety stock is ``service_factor`` standard deviations of demand over the lead time.
    """
    days = col("days").cast("double")
    lead_time = clip_lower("lead_time_days", 0)
    mean = zero_if_null(col("units") / days)
    stddev = zero_if_null(
        sqrt(try_divide(col("scatter").cast("double"), days * (days - 1)))
    )
    safety_stock = service_factor * stddev * sqrt(lead_time)
    active_products = filter_active(products).join(
        suppliers.select("supplier_id", "lead_time_days"), "supplier_id"
    )
    return active_products.join(moments, "sku", "left").select(
        "sku",
        mean.alias("mean_demand"),
        stddev.alias("stddev_demand"),
        col("safety_stock_qty").alias("current_safety"),
        safety_stock.alias("proposed_safety"),
        (mean * lead_time + safety_stock).alias("proposed_reorder_point"),
    )


def classify_abc_xyz(moments: DataFrame, products: DataFrame) -> DataFrame:
    """Classify products A to C by cumulative share of sales value, X to Z by demand variability.

    Thresholds are compared as exact decimals, so boundary values are classified correctly.
    """
    value = col("sales_value")
    scaled_variance = col("scatter")
    sold_products = (
        moments.join(products.select("sku", "unit_price"), "sku")
        .withColumn("sales_value", (col("units") * col("unit_price")).cast(MONEY_TYPE))
        .filter((col("units") > 0) & (value > 0))
    )
    ranked = with_running_totals(
        sold_products, [], [value.desc(), "sku"], position=lit(1), value=value
    )
    prior_total = (col("value") - value).cast(MONEY_TYPE)
    grand_total = col("value_in_group").cast(MONEY_TYPE)
    abc = {
        "A": prior_total * 100 < grand_total * 80,
        "B": prior_total * 100 < grand_total * 95,
    }
    xyz = {
        "X": scaled_variance * 4 <= _squared("units"),
        "Y": scaled_variance <= _squared("units"),
    }
    return ranked.select(
        "sku",
        "sales_value",
        "position",
        first_matching_label(abc, otherwise="C").alias("abc_class"),
        (sqrt(scaled_variance) / col("units")).alias("variation"),
        first_matching_label(xyz, otherwise="Z").alias("xyz_class"),
    )


def build_weekly_cube(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Build a sales cube over week, store and category, with distinct order counts.

    Cubing the lines directly would expand them eightfold, so they are pre-aggregated by order,
    week and store, and then to counts. Nearly all orders belong to a single week and store, so
    their counts are additive across both. Only the other orders keep their ID for a distinct count.
    """
    cell_keys = ["week_start", "store_id"]
    on_time_orders = orders.filter(is_on_time()).withColumn(
        "week_start", week_start("batch_date")
    )
    multi_cell_ids = (
        on_time_orders.select("order_id", *cell_keys)
        .distinct()
        .groupBy("order_id")
        .count()
        .filter(col("count") > 1)
        .select("order_id", col("order_id").alias("spread_id"))
    )
    flagged = join_lookup(
        on_time_orders, materialize(multi_cell_ids), ["order_id"], "left"
    )
    lines = join_lookup(
        order_lines(flagged), products.select("sku", "category"), ["sku"], "left"
    )
    base_keys = [*cell_keys, "spread_id"]
    cells = lines.groupingSets(
        [[*base_keys, "category"], base_keys], *base_keys, "category"
    ).agg(
        grouping("category").alias("all_categories"),
        count_distinct("order_id").alias("orders"),
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_value()).alias("value"),
    )
    category_keys = ["all_categories", "category"]
    grouping_sets = [
        [*category_keys, *cell_keys],
        [*category_keys, "week_start"],
        [*category_keys, "store_id"],
        category_keys,
    ]
    grouping_id = (
        grouping("week_start") * 4 + grouping("store_id") * 2 + col("all_categories")
    )
    order_count = sum_if(col("spread_id").isNull(), "orders") + count_distinct(
        "spread_id"
    )
    measures = {
        "order_count": order_count,
        "line_count": F.sum("lines"),
        "total_quantity": total("units"),
        "total_value": total("value"),
    }
    cube = cells.groupingSets(grouping_sets, *category_keys, *cell_keys).agg(
        grouping_id.cast("int").alias("rolled_up"),
        *(m.alias(name) for name, m in measures.items()),
    )
    return cube.select("rolled_up", *cell_keys, "category", *measures)


def rank_store_best_sellers(lines: DataFrame, n: int) -> DataFrame:
    """Return each store's ``n`` best-selling SKUs per week, with their share of its units."""
    week_and_store = ["week_start", "store_id"]
    units = col("total_quantity")
    keys = [*week_and_store, "sku"]
    valid_lines = lines.filter(col("store_id").isNotNull() & (col("sku") != "")).select(
        week_start("batch_date").alias("week_start"), "store_id", "sku", "quantity"
    )
    weekly_sales = (
        repartition_by_key_range(valid_lines, keys, valid_lines.count())
        .groupBy(*keys)
        .agg(F.sum("quantity").alias("total_quantity"))
        .filter(units > 0)
    )
    store_totals = weekly_sales.groupBy(*week_and_store).agg(
        F.sum(units).alias("store_units")
    )
    best_sellers = top_n_per_group(
        weekly_sales, week_and_store, [units.desc(), "sku"], n
    )
    return best_sellers.join(store_totals, week_and_store).select(
        *week_and_store,
        "position",
        "sku",
        units,
        (units / col("store_units")).alias("share"),
    )


def detect_demand_spikes(series: DataFrame, min_score: float) -> DataFrame:
    """Return days with demand more than ``min_score`` median absolute deviations above the median.

    Medians are used because the spikes themselves would inflate a mean and a standard deviation.
    """
    demand = col("series.daily_demand")
    median = col("median_demand")
    deviations = transform(demand, lambda units: F.abs(units - median))
    daily_stats = (
        series.withColumn("median_demand", _median(demand, F.size("series")))
        .withColumn("spread", _median(deviations, F.size("series")))
        .select("sku", "median_demand", "spread", inline("series"))
    )
    score = (col("daily_demand") - median) / clip_lower("spread", 1.0)
    return daily_stats.filter(score > min_score).select(
        *DAY_AND_SKU, "daily_demand", "median_demand", "spread", score.alias("score")
    )


def smooth_demand(
    series: DataFrame, level_weight: float, trend_weight: float
) -> DataFrame:
    """Estimate each SKU's final demand level and trend using Holt's linear method."""

    def update_state(state: Column, demand: Column) -> Column:
        level = level_weight * demand + (1 - level_weight) * (state.level + state.trend)
        trend = trend_weight * (level - state.level) + (1 - trend_weight) * state.trend
        return struct(level.alias("level"), trend.alias("trend"))

    demand = col("series.daily_demand")
    initial_state = struct(
        demand[0].cast("double").alias("level"), lit(0.0).alias("trend")
    )
    final_state = aggregate(
        F.slice(demand, 2, F.size(demand)), initial_state, update_state
    )
    states = series.select("sku", inline(array(final_state)))
    return states.select(
        "sku",
        col("level").alias("final_level"),
        col("trend").alias("final_trend"),
        clip_lower(col("level") + col("trend"), 0.0).alias("next_day_forecast"),
    )


def _squared(name: str) -> Column:
    decimal_col = col(name).cast("decimal(18,0)")
    return decimal_col * decimal_col


def _median(values: Column, size: Column) -> Column:
    middle = F.slice(sort_array(values), int_div(size + 1, 2).cast("int"), 2 - size % 2)
    return aggregate(middle, lit(0.0), lambda acc, x: acc + x) / (2 - size % 2)

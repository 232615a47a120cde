"""Planning jobs: stock targets, demand trends and order plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import inventory, joint_orders, planning, sales, timeline
from stockwright.operators.joint_orders import CostSettings
from stockwright.operators.lines import sold_lines
from stockwright.plans.common import (
    DEMAND_CTES,
    SALES_CTES,
    STOCK_CTE,
    load_demand,
    load_daily_sales,
)
from stockwright.plans.sales import CALENDAR_CTES, moments_of
from stockwright.plans.stock import LATEST_STOCK_DATE
from stockwright.sources.tables import Tables


def safety_stock_sizing(
    spark: SparkSession, data_dir: str, service_factor: float = 1.65
) -> DataFrame:
    """Compute safety stock and reorder point per product from demand variability and lead time.

    The default ``service_factor`` gives a cycle service level of about 95%.
    """
    tables = Tables(spark, data_dir)
    return sales.propose_safety_stock(
        moments_of(tables), tables.products, tables.suppliers, service_factor
    )


SAFETY_STOCK_SIZING_SQL = f"""
WITH {CALENDAR_CTES}
SELECT sku, coalesce(avg(daily_demand), 0) AS mean_demand,
       coalesce(stddev_samp(daily_demand), 0) AS stddev_demand, safety_stock_qty AS current_safety,
       1.65 * stddev_demand * sqrt(greatest(lead_time_days, 0)) AS proposed_safety,
       mean_demand * greatest(lead_time_days, 0) + proposed_safety AS proposed_reorder_point
FROM products JOIN suppliers USING (supplier_id) LEFT JOIN every_day USING (sku)
WHERE products.is_active GROUP BY sku, safety_stock_qty, lead_time_days"""


def demand_smoothing(
    spark: SparkSession,
    data_dir: str,
    level_weight: float = 0.3,
    trend_weight: float = 0.1,
) -> DataFrame:
    """Compute each sold product's demand level, trend and next-day forecast with Holt's method."""
    tables = Tables(spark, data_dir)
    series = timeline.build_demand_series(load_daily_sales(tables), tables.orders)
    known_product_series = series.join(tables.products, "sku", "left_semi")
    return sales.smooth_demand(known_product_series, level_weight, trend_weight)


DEMAND_SMOOTHING_SQL = f"""
WITH RECURSIVE {CALENDAR_CTES},
states AS (
    SELECT sku, batch_date, daily_demand::DOUBLE AS level, 0::DOUBLE AS trend
    FROM every_day WHERE batch_date = (SELECT min(batch_date) FROM store_orders)
    UNION ALL
    SELECT d.sku, d.batch_date, 0.3 * d.daily_demand + 0.7 * (s.level + s.trend) AS next_level,
           0.1 * (next_level - s.level) + 0.9 * s.trend
    FROM states s JOIN every_day d ON d.sku = s.sku AND d.batch_date = s.batch_date + 1)
SELECT sku, level AS final_level, trend AS final_trend,
       greatest(level + trend, 0) AS next_day_forecast
FROM states SEMI JOIN products USING (sku)
WHERE batch_date = (SELECT max(batch_date) FROM store_orders)"""


def time_phased_order_plan(
    spark: SparkSession, data_dir: str, horizon: int = 14
) -> DataFrame:
    """Plan orders per product over ``horizon`` days, subject to lead time, pack size and MOQ."""
    tables = Tables(spark, data_dir)
    return planning.build_order_plan(
        sold_lines(tables.orders),
        tables.stock,
        tables.products,
        tables.suppliers,
        horizon,
    )


TIME_PHASED_ORDER_PLAN_SQL = f"""
WITH RECURSIVE {SALES_CTES}, {STOCK_CTE},
last_week AS (
    SELECT sku, sum(daily_demand) AS units FROM sales
    WHERE batch_date BETWEEN {LATEST_STOCK_DATE} - 6 AND {LATEST_STOCK_DATE} GROUP BY sku),
terms AS (
    SELECT sku, greatest(ceil(units / 7), 0)::BIGINT AS rate, lead_time_days, moq,
           safety_stock_qty + rate * lead_time_days AS target, greatest(pack_size, 1) AS pack,
           coalesce(current_stock, 0) AS opening
    FROM products JOIN suppliers USING (supplier_id) LEFT JOIN last_week USING (sku)
    LEFT JOIN (FROM stock WHERE batch_date = {LATEST_STOCK_DATE}) USING (sku)
    WHERE products.is_active AND suppliers.is_active AND {LATEST_STOCK_DATE} IS NOT NULL),
days AS (
    SELECT sku, 0 AS step, 0::BIGINT AS quantity, opening AS position_after FROM terms
    UNION ALL
    SELECT sku, step + 1,
           if(position_after - rate < target,
              greatest(ceil((target - position_after + rate) / pack) * pack, moq), 0)::BIGINT
               AS bought,
           position_after - rate + bought
    FROM days JOIN terms USING (sku) WHERE step < 14)
SELECT sku, {LATEST_STOCK_DATE} + step AS plan_date,
       {LATEST_STOCK_DATE} + step + lead_time_days AS arrival_date, quantity, position_after
FROM days JOIN terms USING (sku) WHERE quantity > 0"""


def minimum_order_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each supplier's daily orders until their total reaches its minimum order value."""
    tables = Tables(spark, data_dir)
    return planning.batch_orders_to_minimum(load_demand(tables), tables.suppliers)


MINIMUM_ORDER_CARRY_OVER_SQL = f"""
WITH RECURSIVE {DEMAND_CTES},
order_days AS (
    SELECT supplier_id, batch_date, min_order_value, sum(worth)::DECIMAL(28, 2) AS day_value,
           row_number() OVER (PARTITION BY supplier_id ORDER BY batch_date) AS n
    FROM placed GROUP BY supplier_id, batch_date, min_order_value),
held AS (
    SELECT supplier_id, n, batch_date, batch_date AS first_day, day_value AS so_far,
           day_value >= min_order_value AS reached
    FROM order_days WHERE n = 1
    UNION ALL
    SELECT d.supplier_id, d.n, d.batch_date, if(reached, d.batch_date, first_day),
           (if(reached, 0, so_far) + day_value)::DECIMAL(28, 2) AS now_held,
           now_held >= min_order_value
    FROM held JOIN order_days d ON d.supplier_id = held.supplier_id AND d.n = held.n + 1)
SELECT supplier_id, first_day, max(batch_date) AS last_day, count(*)::INT AS order_days,
       arg_max(so_far, n) AS batch_value, bool_or(reached) AS released
FROM held GROUP BY ALL"""


def ordering_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate stock levels and shortages under the daily ordering rule, allowing for lead times.

    Returns one row per product of an active supplier, covering all dates from the first stock
    snapshot to the last. Only the first snapshot's quantities are used, and the rule ignores open
    orders.
    """
    tables = Tables(spark, data_dir)
    return planning.backtest_ordering_rule(
        load_daily_sales(tables), tables.stock, tables.products, tables.suppliers
    )


ORDERING_RULE_BACKTEST_SQL = f"""
WITH RECURSIVE {SALES_CTES}, {STOCK_CTE},
span AS (SELECT min(batch_date) AS first_day, max(batch_date) AS last_day FROM stock_snapshots),
terms AS (
    SELECT p.sku, safety_stock_qty, greatest(lead_time_days, 0)::BIGINT AS delay, span.*,
           coalesce(current_stock, 0) AS opening_stock
    FROM products p JOIN suppliers s USING (supplier_id) JOIN span ON first_day IS NOT NULL
    LEFT JOIN stock ON stock.sku = p.sku AND batch_date = first_day WHERE s.is_active),
replay(sku, done, on_hand, placed, units) AS (
    SELECT sku, 0, opening_stock, []::BIGINT[], 0::BIGINT FROM terms
    UNION ALL
    SELECT sku, done + 1, on_hand - sold + if(done >= delay, so_far[done + 1 - delay], 0),
           so_far, sold
    FROM (SELECT r.*, delay, coalesce(daily_demand, 0) AS sold,
                 list_append(placed, greatest(
                     floor((daily_demand - on_hand + safety_stock_qty) / 10 + 0.5) * 10, 0)::BIGINT)
                     AS so_far
          FROM replay r JOIN terms USING (sku)
          LEFT JOIN sales ON sales.sku = r.sku AND batch_date = first_day + done
          WHERE first_day + done <= last_day))
SELECT sku, opening_stock, sum(units)::BIGINT AS demand_qty,
       count(*) FILTER (placed[-1] > 0) AS order_count, sum(placed[-1])::BIGINT AS ordered_qty,
       sum(if(done - 1 + delay > last_day - first_day, placed[-1], 0))::BIGINT AS in_transit_qty,
       count(*) FILTER (on_hand < 0) AS short_days, avg(greatest(on_hand, 0)) AS mean_stock,
       arg_max(on_hand, done) AS closing_stock
FROM replay JOIN terms USING (sku) WHERE done > 0 GROUP BY ALL"""


def joint_order_optimization(
    spark: SparkSession,
    data_dir: str,
    holding_cost: float = CostSettings.holding,
    shortage_cost: float = CostSettings.shortage,
    review_days: int = CostSettings.review_days,
) -> DataFrame:
    """Compute today's whole-pack quantities that minimize expected cost under supplier minimums.

    Returns one row per active product of an active supplier. The supplier's ``decision`` is ORDER
    (the per-product optimal quantities meet its minimum), TOP_UP (packs were added to meet it),
    WAIT (meeting it costs more than ordering nothing) or NO_NEED. ``cost_floor`` is a lower bound
    on the supplier's total ``expected_cost`` over all feasible orders.
    """
    tables = Tables(spark, data_dir)
    costs = CostSettings(holding_cost, shortage_cost, review_days)
    on_hand = inventory.stock_today(tables.stock)
    demand_outlook = joint_orders.build_demand_outlook(
        moments_of(tables), on_hand, tables.products, tables.suppliers, costs
    )
    return joint_orders.optimize_orders(demand_outlook, costs)

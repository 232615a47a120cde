"""Inventory jobs built on warehouse stock snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.dates import last_day, parse_day
from stockwright.operators import aggregate, inventory
from stockwright.operators.lines import sold_lines
from stockwright.plans.common import SALES_CTES, STOCK_CTE, load_daily_sales
from stockwright.sources.catalog import create_day_view
from stockwright.sources.tables import Tables

WAREHOUSE_STOCK_CTE = """
counts AS (
    SELECT warehouse_id, sku, batch_date, sum(available_qty)::BIGINT AS units FROM stock_snapshots
    WHERE warehouse_id IS NOT NULL AND sku IS NOT NULL AND available_qty IS NOT NULL
    GROUP BY ALL)"""

LATEST_STOCK_DATE = "(SELECT max(batch_date) FROM stock_snapshots)"


def stock_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily stock per SKU across all warehouses."""
    return aggregate.summarize_stock(Tables(spark, data_dir).stock)


STOCK_BY_SKU_SQL = """
SELECT batch_date, sku, coalesce(sum(available_qty), 0)::BIGINT AS current_stock,
       coalesce(sum(reserved_qty), 0)::BIGINT AS reserved_stock,
       count(DISTINCT warehouse_id) AS warehouse_count
FROM stock_snapshots WHERE sku IS NOT NULL GROUP BY ALL"""


def current_day_position(
    spark: SparkSession, data_dir: str, day: str | date | None = None
) -> DataFrame:
    """Create the ``orders_today`` and ``stock_today`` views and compare their quantities per SKU.

    Both views are filtered to ``day``, which defaults to the latest order batch date.
    """
    tables = Tables(spark, data_dir)
    batch_date = last_day(tables.orders) if day is None else parse_day(day)
    return aggregate.compare_orders_to_stock(
        create_day_view("orders_today", tables.orders, batch_date),
        create_day_view("stock_today", tables.stock, batch_date),
    )


CURRENT_DAY_POSITION_SQL = f"""
WITH {SALES_CTES}, {STOCK_CTE},
ordered AS (
    SELECT batch_date, sku, coalesce(sum(quantity), 0)::BIGINT AS ordered_qty
    FROM lines GROUP BY ALL)
SELECT batch_date, sku, ordered_qty, current_stock AS available_qty
FROM ordered FULL JOIN stock USING (batch_date, sku)
WHERE batch_date = (SELECT max(batch_date) FROM store_orders)"""


def warehouse_reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each warehouse's unreserved stock against its safety, reorder and maximum levels."""
    tables = Tables(spark, data_dir)
    return inventory.find_reorder_alerts(tables.stock, tables.safety_stocks)


WAREHOUSE_REORDER_ALERTS_SQL = """
WITH unreserved AS (
    SELECT batch_date, warehouse_id, sku,
           (sum(coalesce(available_qty, 0)) - sum(coalesce(reserved_qty, 0)))::BIGINT AS free_qty
    FROM stock_snapshots GROUP BY ALL)
SELECT batch_date, warehouse_id, sku, free_qty,
       CASE WHEN free_qty < safety_stock_qty THEN 'BELOW_SAFETY'
            WHEN free_qty <= reorder_point THEN 'REORDER'
            WHEN free_qty > max_stock_qty THEN 'OVERSTOCK' END AS status,
       if(max_stock_qty IS NULL, NULL, greatest(max_stock_qty - free_qty, 0)) AS refill_qty
FROM unreserved JOIN safety_stocks USING (sku, warehouse_id) WHERE status IS NOT NULL"""


def warehouse_transfer_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose transfers of surplus stock to cover warehouse shortages before purchasing more."""
    tables = Tables(spark, data_dir)
    return inventory.plan_transfers(
        tables.stock, tables.safety_stocks, tables.warehouses
    )


WAREHOUSE_TRANSFER_PROPOSALS_SQL = f"""
WITH {WAREHOUSE_STOCK_CTE},
queued AS (
    SELECT batch_date, sku, warehouse_id, units - reorder_point AS balance,
           sum(abs(balance)) OVER (PARTITION BY batch_date, sku, sign(balance)
                                   ORDER BY abs(balance) DESC, warehouse_id) AS high,
           high - abs(balance) AS low
    FROM counts JOIN safety_stocks USING (sku, warehouse_id) JOIN warehouses USING (warehouse_id)
    WHERE is_active)
SELECT batch_date, sku, giver.warehouse_id AS from_warehouse, taker.warehouse_id AS to_warehouse,
       (least(giver.high, taker.high) - greatest(giver.low, taker.low))::BIGINT AS quantity
FROM queued giver JOIN queued taker USING (batch_date, sku)
WHERE giver.balance > 0 AND taker.balance < 0 AND quantity > 0"""


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of cover per product and flag cover shorter than the supplier lead time."""
    tables = Tables(spark, data_dir)
    return inventory.cover(
        load_daily_sales(tables), tables.stock, tables.products, tables.suppliers
    )


DAYS_OF_COVER_SQL = f"""
WITH {SALES_CTES}, {STOCK_CTE},
paced AS (
    SELECT stock.*, coalesce(sum(daily_demand), 0)::BIGINT AS demand_7d
    FROM stock LEFT JOIN sales ON sales.sku = stock.sku
     AND sales.batch_date BETWEEN stock.batch_date - 7 AND stock.batch_date - 1
    GROUP BY ALL)
SELECT paced.*, if(demand_7d > 0, 7 * greatest(current_stock, 0) / demand_7d, NULL) AS cover_days,
       coalesce(cover_days < lead_time_days, false) AS at_risk
FROM paced JOIN products USING (sku) LEFT JOIN suppliers USING (supplier_id)"""


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stockout periods per warehouse and SKU, with their lowest stock and recovery date."""
    return inventory.find_stockout_periods(Tables(spark, data_dir).stock)


STOCKOUT_EPISODES_SQL = f"""
WITH {WAREHOUSE_STOCK_CTE},
looking_ahead AS (
    SELECT *, min(if(units > 0, batch_date, NULL))
              OVER (PARTITION BY warehouse_id, sku ORDER BY batch_date DESC) AS recovered_on
    FROM counts)
SELECT warehouse_id, sku, min(batch_date) AS first_day, max(batch_date) AS last_day,
       count(*) AS counted_days, min(units) AS lowest_stock, recovered_on
FROM looking_ahead WHERE units <= 0 GROUP BY ALL"""


def stock_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps in the stock history so that missing days are not treated as zero stock."""
    return inventory.forward_fill_stock(Tables(spark, data_dir).stock)


STOCK_CARRY_FORWARD_SQL = f"""
WITH {WAREHOUSE_STOCK_CTE},
grid AS (
    SELECT warehouse_id, sku,
           unnest(generate_series(min(batch_date), {LATEST_STOCK_DATE}, INTERVAL 1 DAY))::DATE
               AS stock_date
    FROM counts GROUP BY warehouse_id, sku)
SELECT grid.*, units AS available_qty, batch_date AS counted_on,
       (stock_date - batch_date)::INT AS age_days
FROM grid ASOF JOIN counts
  ON counts.warehouse_id = grid.warehouse_id AND counts.sku = grid.sku
 AND stock_date >= batch_date"""


def stock_movement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find day-over-day changes in opening stock that do not reconcile with receipts and sales."""
    tables = Tables(spark, data_dir)
    return inventory.find_unexplained_movements(
        load_daily_sales(tables), tables.stock, tables.purchase_lines
    )


STOCK_MOVEMENT_RECONCILIATION_SQL = f"""
WITH {SALES_CTES}, {STOCK_CTE},
receipts AS (
    SELECT received_date AS batch_date, sku, sum(received_qty)::BIGINT AS units
    FROM purchase_lines GROUP BY ALL),
closing AS (SELECT batch_date - 1 AS batch_date, sku, current_stock AS closing_stock FROM stock)
SELECT batch_date, sku, current_stock AS opening_stock, coalesce(units, 0) AS received_qty,
       coalesce(daily_demand, 0) AS sold_qty, closing_stock,
       closing_stock - opening_stock - received_qty + sold_qty AS unexplained_qty
FROM stock JOIN closing USING (batch_date, sku)
LEFT JOIN receipts USING (batch_date, sku) LEFT JOIN sales USING (batch_date, sku)
WHERE unexplained_qty <> 0"""


def idle_stock(spark: SparkSession, data_dir: str, idle_days: int = 28) -> DataFrame:
    """Find in-stock products with no sales in the last ``idle_days`` days, with their value."""
    tables = Tables(spark, data_dir)
    return inventory.find_idle_stock(
        sold_lines(tables.orders), tables.stock, tables.products, idle_days
    )


IDLE_STOCK_SQL = f"""
WITH {SALES_CTES}, {STOCK_CTE},
last_sales AS (
    SELECT sku, max(batch_date) AS last_sold_on FROM sold
    WHERE quantity > 0 AND batch_date <= {LATEST_STOCK_DATE} GROUP BY sku)
SELECT sku, category, current_stock, last_sold_on,
       (current_stock * unit_price)::DECIMAL(28, 2) AS tied_value
FROM stock JOIN products USING (sku) LEFT JOIN last_sales USING (sku)
WHERE batch_date = {LATEST_STOCK_DATE} AND current_stock > 0
  AND (last_sold_on IS NULL OR last_sold_on < batch_date - 27)"""


def inventory_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value daily stock at list price by warehouse and category; report oversold units separately."""
    tables = Tables(spark, data_dir)
    return inventory.compute_stock_valuation(
        tables.stock, tables.products, tables.warehouses
    )


INVENTORY_VALUATION_SQL = """
WITH held AS (
    SELECT batch_date, warehouse_id, sku, coalesce(sum(available_qty), 0)::BIGINT AS units
    FROM stock_snapshots GROUP BY ALL)
SELECT batch_date, warehouse_id, category, region, count(*) AS sku_count,
       sum(greatest(units, 0))::BIGINT AS units_on_hand,
       sum(greatest(units, 0) * unit_price)::DECIMAL(28, 2) AS stock_value,
       (-sum(least(units, 0)))::BIGINT AS oversold_units
FROM held JOIN products USING (sku) JOIN warehouses USING (warehouse_id) GROUP BY ALL"""


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of on-hand stock, assuming first in, first out (FIFO)."""
    tables = Tables(spark, data_dir)
    return inventory.compute_stock_ageing(tables.stock, tables.purchase_lines)


STOCK_AGEING_SQL = f"""
WITH {STOCK_CTE},
on_hand AS (SELECT * FROM stock WHERE batch_date = {LATEST_STOCK_DATE} AND current_stock > 0),
receipts AS (
    SELECT sku, received_date, sum(received_qty) AS received FROM purchase_lines
    WHERE received_qty > 0 AND received_date < {LATEST_STOCK_DATE} GROUP BY ALL)
SELECT sku, received_date, (batch_date - received_date)::INT AS age_days,
       least(received, current_stock + received
             - sum(received) OVER (PARTITION BY sku ORDER BY received_date DESC))::BIGINT AS units
FROM on_hand JOIN receipts USING (sku) QUALIFY units > 0
UNION ALL
SELECT sku, NULL, NULL, (current_stock - coalesce(sum(received), 0))::BIGINT AS units
FROM on_hand LEFT JOIN receipts USING (sku) GROUP BY sku, current_stock HAVING units > 0"""

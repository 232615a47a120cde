"""Shared job helpers: the demand pipeline over the input tables, in Spark and in SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from stockwright.functions.dates import parse_day
from stockwright.operators import demand
from stockwright.operators.aggregate import aggregate_daily_sales
from stockwright.operators.lines import sold_lines
from stockwright.sources.day_table import collect_distinct_days
from stockwright.sources.tables import Tables


def load_daily_sales(tables: Tables) -> DataFrame:
    return aggregate_daily_sales(sold_lines(tables.orders))


def load_needs(tables: Tables) -> DataFrame:
    return demand.compute_net_demand(
        load_daily_sales(tables), tables.stock, tables.products
    )


def load_demand(tables: Tables, policy: str = "round10") -> DataFrame:
    return demand.apply_order_policy(load_needs(tables), policy)


def resolve_days(day: str | date | None, *tables: DataFrame) -> list[date]:
    """Return the requested day, or every day in the tables if ``day`` is ``None``."""
    return collect_distinct_days(*tables) if day is None else [parse_day(day)]


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Until this step, money is computed and compared exactly."""
    decimal_cols = (
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    )
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


SALES_CTES = """
lines AS (
    SELECT batch_date, received_at, order_id, store_id, order_date, line_no::INT AS line_no,
           coalesce(item.sku, item.product_id, '') AS sku, item.quantity, item.unit_price
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS line_no
          FROM store_orders)),
sold AS (SELECT * FROM lines WHERE order_date = strftime(batch_date, '%Y-%m-%d')),
sales AS (
    SELECT batch_date, sku, coalesce(sum(quantity), 0)::BIGINT AS daily_demand
    FROM sold GROUP BY ALL)"""

STOCK_CTE = """
stock AS (
    SELECT batch_date, sku, coalesce(sum(available_qty), 0)::BIGINT AS current_stock
    FROM stock_snapshots WHERE sku IS NOT NULL GROUP BY ALL)"""

DEMAND_CTES = f"""{SALES_CTES}, {STOCK_CTE},
needs AS (
    SELECT batch_date, sku, product_name, category, supplier_id, daily_demand,
           coalesce(stock.current_stock, 0) AS on_hand,
           coalesce(products.safety_stock_qty, 50)::BIGINT AS safety,
           coalesce(products.unit_price, 100) AS price,
           daily_demand - on_hand + safety AS need,
           if(is_active AND pack_size >= 1, pack_size, 1) AS pack,
           if(is_active AND moq >= 1, moq, 1) AS least_qty
    FROM sales LEFT JOIN stock USING (batch_date, sku) LEFT JOIN products USING (sku)
    WHERE batch_date IN (SELECT batch_date FROM stock_snapshots)),
demand AS (
    SELECT *, (floor(need / 10 + 0.5) * 10)::BIGINT AS qty, qty * price AS worth
    FROM needs WHERE need >= 5),
placed AS (
    SELECT demand.*, supplier_name, lead_time_days,
           coalesce(suppliers.min_order_value, 0)::DECIMAL(10, 2) AS min_order_value
    FROM demand JOIN suppliers USING (supplier_id) WHERE suppliers.is_active)"""

VALID_ORDER_DATE = """
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date >= '0001'
         THEN try_cast(order_date AS DATE) END"""

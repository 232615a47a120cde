"""Incremental jobs that read the input tables as streams.

Each job processes the files that arrived since its last run on the same lake and returns the
current state of its output. Results do not depend on arrival order or on where a previous run
was interrupted. For long-running streams, use the classes in ``stockwright.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from stockwright.functions.quantities import total
from stockwright.plans.common import (
    DEMAND_CTES,
    SALES_CTES,
    STOCK_CTE,
    VALID_ORDER_DATE,
)
from stockwright.plans.ingest import ORDER_FILE_CTES
from stockwright.sources.lake import Lake, open_lake
from stockwright.sources.tables import Tables
from stockwright.streaming.orders import (
    DailyDemand,
    FileIngest,
    OrderDeduplicator,
    HourlySales,
)
from stockwright.streaming.stock import (
    LatestStock,
    NetDemand,
    StockAlerts,
    StockBreaches,
)


def stream_order_file_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append lines from new order files exactly once and return totals by day and store."""
    tables = Tables(spark, data_dir)
    job = FileIngest(Lake.at(spark, lake_dir))
    job.start(tables.stream("order_files")).awaitTermination()
    if (empty_files := tables.unstreamed_files("order_files")) is not None:
        job.quarantine_empty(empty_files)
    return (
        job.lines.read()
        .groupBy("batch_date", "store_id")
        .agg(
            count_distinct("file_path").alias("file_count"),
            count("*").alias("line_count"),
            total("quantity").alias("total_quantity"),
        )
    )


STREAM_ORDER_FILE_INGEST_SQL = f"""
WITH {ORDER_FILE_CTES}
SELECT batch_date, store_id, count(DISTINCT file_path) AS file_count, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM file_lines GROUP BY ALL"""


def stream_sku_daily_demand(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    max_days_late: int = 2,
) -> DataFrame:
    """Update daily totals per SKU, accepting orders up to ``max_days_late`` days late."""
    job = DailyDemand(Lake.at(spark, lake_dir), max_days_late)
    job.start(Tables(spark, data_dir).stream("store_orders")).awaitTermination()
    return job.totals.read()


STREAM_SKU_DAILY_DEMAND_SQL = f"""
WITH {SALES_CTES}
SELECT sales_date, sku, count(*) AS line_count,
       count(*) FILTER (sales_date < batch_date) AS late_lines,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(quantity * unit_price), 0) AS total_value
FROM (SELECT *, {VALID_ORDER_DATE} AS sales_date FROM lines)
WHERE batch_date - sales_date IN (0, 1, 2) GROUP BY ALL"""


def stream_order_dedup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate orders by ``order_id``, since stores may send an order more than once."""
    job = OrderDeduplicator(Lake.at(spark, lake_dir))
    job.start(Tables(spark, data_dir).stream("store_orders")).awaitTermination()
    return job.orders.read().drop("received_on")


STREAM_ORDER_DEDUP_SQL = """
SELECT order_id, store_id, received_at, coalesce(len(items), 0)::INT AS line_count,
       coalesce(list_sum([i.quantity FOR i IN items]), 0)::BIGINT AS total_quantity
FROM store_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY received_at, total_quantity, line_count, store_id NULLS FIRST) = 1"""


def stream_store_hourly_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate incoming orders by store and hour."""
    job = HourlySales(Lake.at(spark, lake_dir))
    job.start(Tables(spark, data_dir).stream("store_orders")).awaitTermination()
    return job.totals.read().drop("received_on")


STREAM_STORE_HOURLY_SALES_SQL = """
SELECT date_trunc('hour', received_at) AS hour_start, store_id, count(*) AS order_count,
       coalesce(sum(len(items)), 0)::BIGINT AS line_count,
       coalesce(sum(list_sum([i.quantity FOR i IN items])), 0)::BIGINT AS total_quantity,
       coalesce(sum(list_sum([i.quantity * i.unit_price FOR i IN items])), 0) AS total_value
FROM store_orders GROUP BY ALL"""


def stream_latest_stock(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain the latest stock record per warehouse and SKU from the snapshot stream."""
    job = LatestStock(Lake.at(spark, lake_dir))
    job.start(Tables(spark, data_dir).stream("stock_snapshots")).awaitTermination()
    return job.counts.read()


STREAM_LATEST_STOCK_SQL = """
SELECT warehouse_id, sku, batch_date, sum(s.available_qty)::BIGINT AS available_qty,
       coalesce(sum(s.reserved_qty), 0)::BIGINT AS reserved_qty, count(*) AS row_count
FROM stock_snapshots s
WHERE warehouse_id IS NOT NULL AND sku IS NOT NULL AND s.available_qty IS NOT NULL
GROUP BY warehouse_id, sku, batch_date
QUALIFY batch_date = max(batch_date) OVER (PARTITION BY warehouse_id, sku)"""


def stream_stock_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Alert when a product's stock state changes, instead of repeating an exception daily."""
    tables, lake = open_lake(spark, data_dir, lake_dir)
    job = StockAlerts(lake, tables.products)
    job.start(tables.stream("stock_snapshots")).awaitTermination()
    return job.alerts.read()


STREAM_STOCK_ALERTS_SQL = f"""
WITH {STOCK_CTE},
states AS (
    SELECT stock.*,
           CASE WHEN current_stock < 0 THEN 'STOCK_OUT' WHEN current_stock = 0 THEN 'EMPTY'
                WHEN current_stock < safety_stock_qty / 2 THEN 'LOW_STOCK' ELSE 'OK' END AS state
    FROM stock JOIN products USING (sku))
SELECT sku, batch_date,
       coalesce(lag(state) OVER (PARTITION BY sku ORDER BY batch_date), 'OK') AS previous_state,
       state, current_stock
FROM states QUALIFY state <> previous_state"""


def stream_stock_breach(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report when a SKU's cumulative demand for the day first exceeds its opening stock."""
    tables, lake = open_lake(spark, data_dir, lake_dir)
    job = StockBreaches(lake, tables.stock)
    job.start(tables.stream("store_orders")).awaitTermination()
    return job.breaches.read()


STREAM_STOCK_BREACH_SQL = f"""
WITH {SALES_CTES}, {STOCK_CTE},
running AS (
    SELECT batch_date, sku, current_stock, received_at,
           sum(coalesce(quantity, 0)) OVER (PARTITION BY batch_date, sku ORDER BY received_at)
               AS so_far
    FROM sold JOIN stock USING (batch_date, sku))
SELECT batch_date, sku, current_stock AS morning_stock, min(received_at) AS breach_at,
       arg_min(so_far, received_at)::BIGINT AS demand_at_breach
FROM running WHERE so_far > current_stock GROUP BY ALL"""


def stream_net_demand(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally update net demand from the order and stock snapshot streams."""
    tables, lake = open_lake(spark, data_dir, lake_dir)
    job = NetDemand(lake, tables.products)
    job.start(
        tables.stream("store_orders"), tables.stream("stock_snapshots")
    ).awaitTermination()
    return job.demand.read()


STREAM_NET_DEMAND_SQL = f"""
WITH {DEMAND_CTES}
SELECT batch_date, sku, daily_demand, on_hand AS current_stock, qty AS final_order_qty
FROM demand"""

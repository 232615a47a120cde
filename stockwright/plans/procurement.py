"""Procurement jobs: demand summaries, supplier orders and exception reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stockwright.operators import allocation, demand, exceptions, ordering
from stockwright.operators.lines import sold_lines
from stockwright.plans.batch import DailyBatch
from stockwright.plans.common import (
    DEMAND_CTES,
    load_demand,
    cast_money_to_double,
    load_needs,
    resolve_days,
)
from stockwright.plans.stages import filter_days, repartition_by_order, write_manifest
from stockwright.sources.day_table import rebalance_by_day, repartition_one_file_per_key
from stockwright.sources.lake import open_input_tables, open_lake
from stockwright.sources.storage import materialize
from stockwright.sources.tables import Tables

FLAG_CTES = f"""{DEMAND_CTES},
flags AS (
    SELECT *, 1 AS type_rank, 'LARGE_ORDER' AS type, 'WARNING' AS severity
    FROM demand WHERE qty > 1000
    UNION ALL SELECT *, 2, 'HIGH_VALUE', 'WARNING' FROM demand WHERE worth > 50000
    UNION ALL SELECT *, 3, 'STOCK_OUT', 'CRITICAL' FROM demand WHERE on_hand < 0
    UNION ALL SELECT *, 4, 'LOW_STOCK', 'WARNING'
              FROM demand WHERE on_hand > 0 AND on_hand < safety / 2)"""


def daily_demand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand per day into SKU count, order quantity, order value and supplier count."""
    return cast_money_to_double(
        demand.aggregate_demand_totals(load_demand(Tables(spark, data_dir)))
    )


DAILY_DEMAND_TOTALS_SQL = f"""
WITH {DEMAND_CTES}
SELECT batch_date, count(*) AS sku_count, sum(qty)::BIGINT AS total_quantity,
       sum(worth)::DOUBLE AS total_value, count(DISTINCT supplier_id) AS supplier_count
FROM demand GROUP BY ALL"""


def top_demand_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top ``count`` SKUs per day by order value."""
    return cast_money_to_double(
        demand.get_top_demand_by_value(load_demand(Tables(spark, data_dir)), count)
    )


TOP_DEMAND_PREVIEW_SQL = f"""
WITH {DEMAND_CTES}
SELECT batch_date,
       (row_number() OVER (PARTITION BY batch_date ORDER BY worth DESC, sku))::INT AS position,
       sku, product_name, qty AS final_order_qty, worth::DOUBLE AS order_value
FROM demand QUALIFY position <= 5"""


def rounding_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rounding to the nearest ten with rounding to pack size and MOQ for each SKU."""
    return cast_money_to_double(
        demand.compare_policies(load_needs(Tables(spark, data_dir)))
    )


ROUNDING_POLICY_COMPARISON_SQL = f"""
WITH {DEMAND_CTES}
SELECT batch_date, sku, need AS net_demand, pack AS pack_size, least_qty AS moq,
       (floor(need / 10 + 0.5) * 10)::BIGINT AS round10_qty,
       greatest(ceil(need / pack) * pack, least_qty)::BIGINT AS pack_moq_qty,
       ((pack_moq_qty - round10_qty) * price)::DOUBLE AS extra_value
FROM needs WHERE need > 0"""


def order_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up planned spend by day, supplier and category, with subtotals and a grand total."""
    return cast_money_to_double(
        demand.roll_up_spend(load_demand(Tables(spark, data_dir)))
    )


ORDER_SPEND_ROLLUP_SQL = f"""
WITH {DEMAND_CTES}
SELECT CASE grouping(batch_date, supplier_id, category)
           WHEN 0 THEN 'CATEGORY' WHEN 1 THEN 'SUPPLIER' WHEN 3 THEN 'DAY' ELSE 'TOTAL'
       END AS level,
       batch_date, supplier_id, category, count(DISTINCT sku) AS sku_count,
       count(DISTINCT supplier_id) AS supplier_count, sum(qty)::BIGINT AS total_quantity,
       sum(worth)::DOUBLE AS total_value
FROM demand GROUP BY ROLLUP (batch_date, supplier_id, category) HAVING count(*) > 0"""


def supplier_order_manifest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    day: str | date | None = None,
    policy: str = "round10",
) -> DataFrame:
    """Write and return the daily manifest of supplier orders with file name, quantity and value.

    For days with existing order files, the manifest describes those files, and both are regenerated
    together if demand has changed. Other days list the orders planned from their stored demand,
    with a null ``location``. ``policy`` applies only to demand that has to be computed first.
    """
    tables, lake = open_lake(spark, data_dir, lake_dir)
    batch = DailyBatch(tables, tables, lake, policy)
    days = resolve_days(day, tables.orders)
    batch.bring_up_to_date("orders", days)
    written_days = set(days) & set(lake.supplier_orders.days())
    batch.run(sorted(written_days), only=["orders"], resume=True)
    if unwritten_days := sorted(set(days) - written_days):
        planned_manifest = ordering.build_manifest_from_demand(
            lake.net_demand.read(unwritten_days), tables.suppliers
        )
        write_manifest(
            lake, planned_manifest.withColumn("location", lit(None)), unwritten_days
        )
    return cast_money_to_double(lake.order_manifest.read(days).drop("location"))


SUPPLIER_ORDER_MANIFEST_SQL = f"""
WITH {DEMAND_CTES}
SELECT batch_date, supplier_id, supplier_name,
       'ORDER_' || supplier_id || '_' || regexp_replace(supplier_name, '[ /]', '_', 'g')
           || '_' || batch_date || '.csv' AS file_name,
       count(*) AS product_count, sum(qty)::BIGINT AS total_quantity,
       sum(worth)::DOUBLE AS total_value
FROM placed GROUP BY ALL"""


def daily_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate supplier orders per day into order count, line count, quantity and value."""
    tables = Tables(spark, data_dir)
    manifest = ordering.build_manifest_from_demand(
        load_demand(tables), tables.suppliers
    )
    return cast_money_to_double(ordering.compute_order_totals(manifest))


DAILY_ORDER_TOTALS_SQL = f"""
WITH {DEMAND_CTES}
SELECT batch_date, count(DISTINCT supplier_id) AS order_count, count(*) AS line_count,
       sum(qty)::BIGINT AS total_quantity, sum(worth)::DOUBLE AS total_value
FROM placed GROUP BY ALL"""


def supplier_order_documents(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    day: str | date | None = None,
) -> DataFrame:
    """Write one JSON purchase order per day and supplier, rounded to pack size and MOQ.

    Files are streamed from the stored lines; items are collected into an array only in the
    returned DataFrame.
    """
    tables, lake = open_lake(spark, data_dir, lake_dir)
    days = resolve_days(day, tables.orders)
    supplier_demand = ordering.with_supplier_details(
        filter_days(days, load_demand(tables, "pack_moq")), tables.suppliers
    )
    lake.pack_order_lines.replace_days(rebalance_by_day(supplier_demand), days)
    lines = lake.pack_order_lines.read(days)
    document_text = ordering.render_order_documents(lines)
    lake.order_documents.replace_days(
        repartition_by_order(document_text, "place"), days
    )
    return ordering.order_documents(lines)


SUPPLIER_ORDER_DOCUMENTS_SQL = f"""
WITH {DEMAND_CTES},
packed AS (
    SELECT *, greatest(ceil(need / pack) * pack, least_qty)::BIGINT AS qty
    FROM needs WHERE need > 0)
SELECT batch_date AS order_date, supplier_id, supplier_name, contact_email, contact_phone,
       lead_time_days,
       list(struct_pack(sku, product_name, category, quantity_ordered := qty,
                        unit_price := price::DOUBLE, pack_size := pack,
                        total_price := (qty * price)::DOUBLE) ORDER BY sku) AS items,
       struct_pack(total_items := count(*), total_quantity := sum(qty)::BIGINT,
                   total_value := sum(qty * price)::DOUBLE, currency := 'MAD') AS summary
FROM packed JOIN suppliers USING (supplier_id) WHERE is_active GROUP BY ALL"""


def unplaced_demand(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the demand excluded from supplier orders, with a reason for each row."""
    tables = open_input_tables(spark, data_dir, lake_dir)
    return cast_money_to_double(
        ordering.find_unplaced_demand(load_demand(tables), tables.suppliers)
    )


UNPLACED_DEMAND_SQL = f"""
WITH {DEMAND_CTES}
SELECT batch_date, sku, supplier_id,
       CASE WHEN sku NOT IN (SELECT sku FROM products) THEN 'UNKNOWN_PRODUCT'
            WHEN supplier_id NOT IN (SELECT supplier_id FROM suppliers) THEN 'UNKNOWN_SUPPLIER'
            ELSE 'INACTIVE_SUPPLIER' END AS reason,
       qty AS quantity, worth::DOUBLE AS value
FROM demand ANTI JOIN placed USING (batch_date, sku)"""


def skipped_suppliers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Summarize unplaced demand per day for each unknown or inactive supplier."""
    tables = open_input_tables(spark, data_dir, lake_dir)
    draft_lines = ordering.build_draft_lines(
        load_demand(tables), tables.products, tables.suppliers
    )
    return cast_money_to_double(ordering.summarize_skipped_suppliers(draft_lines))


SKIPPED_SUPPLIERS_SQL = f"""
SELECT batch_date, supplier_id, reason, count(*) AS product_count,
       sum(quantity)::BIGINT AS total_quantity, sum(value) AS total_value
FROM ({UNPLACED_DEMAND_SQL}) WHERE supplier_id IS NOT NULL GROUP BY ALL"""


def minimum_order_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily supplier orders below the supplier's minimum order value."""
    tables = Tables(spark, data_dir)
    return ordering.find_orders_below_minimum(load_demand(tables), tables.suppliers)


MINIMUM_ORDER_VALUE_CHECK_SQL = f"""
WITH {DEMAND_CTES}
SELECT batch_date, supplier_id, count(*) AS product_count,
       sum(worth)::DECIMAL(28, 2) AS order_value, min_order_value,
       (min_order_value - sum(worth))::DECIMAL(28, 2) AS shortfall
FROM placed GROUP BY batch_date, supplier_id, min_order_value HAVING shortfall > 0"""


def inbound_delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate generated orders by delivery date and category, using supplier lead times."""
    tables = Tables(spark, data_dir)
    return ordering.build_delivery_calendar(
        load_demand(tables), tables.products, tables.suppliers
    )


INBOUND_DELIVERY_CALENDAR_SQL = f"""
WITH {DEMAND_CTES}
SELECT batch_date + lead_time_days AS delivery_date, placed.category,
       count(DISTINCT placed.supplier_id) AS supplier_count, count(*) AS line_count,
       sum(qty)::BIGINT AS total_quantity,
       sum(ceil(qty / greatest(pack_size, 1)))::BIGINT AS total_packs
FROM placed JOIN products USING (sku) GROUP BY ALL"""


def exception_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count critical exceptions and warnings per day."""
    return exceptions.count_by_severity(
        exceptions.flag_exceptions(load_demand(Tables(spark, data_dir)))
    )


EXCEPTION_SEVERITY_COUNTS_SQL = f"""
WITH {FLAG_CTES}
SELECT batch_date, count(*) AS total_exceptions,
       count(*) FILTER (severity = 'CRITICAL') AS critical_count,
       count(*) FILTER (severity = 'WARNING') AS warning_count
FROM flags GROUP BY ALL"""


def exception_report_documents(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    day: str | date | None = None,
) -> DataFrame:
    """Write each day's exceptions as one nested JSON digest, with counts per severity.

    Files are streamed from flat rows; exceptions are collected into an array only in the returned
    DataFrame.
    """
    tables, lake = open_lake(spark, data_dir, lake_dir)
    days = resolve_days(day, tables.orders)
    flags = materialize(
        exceptions.flag_exceptions(filter_days(days, load_demand(tables)))
    )
    digest_text = repartition_one_file_per_key(
        exceptions.render_digest(flags), ["batch_date"], "place"
    )
    lake.exception_digests.replace_days(digest_text, days)
    return exceptions.build_report_documents(flags)


EXCEPTION_REPORT_DOCUMENTS_SQL = f"""
WITH {FLAG_CTES}
SELECT batch_date, count(*) AS total_exceptions,
       count(*) FILTER (severity = 'CRITICAL') AS critical_count,
       count(*) FILTER (severity = 'WARNING') AS warning_count,
       list(struct_pack(type, severity, sku, product_name) ORDER BY type_rank, worth DESC, sku)
           AS exceptions
FROM flags GROUP BY ALL"""


def recurring_exceptions(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Find SKUs flagged with the same exception on at least ``min_days`` consecutive days."""
    return exceptions.find_recurring_exceptions(
        exceptions.flag_exceptions(load_demand(Tables(spark, data_dir))), min_days
    )


RECURRING_EXCEPTIONS_SQL = f"""
WITH {FLAG_CTES},
marked AS (
    SELECT *, batch_date - 1 IS DISTINCT FROM
              lag(batch_date) OVER (PARTITION BY sku, type ORDER BY batch_date) AS starts
    FROM flags),
runs AS (
    SELECT *, max(if(starts, batch_date, NULL))
              OVER (PARTITION BY sku, type ORDER BY batch_date) AS first_day
    FROM marked)
SELECT sku, type, first_day, max(batch_date) AS last_day, count(*)::INT AS run_days,
       max(qty) AS peak_quantity
FROM runs GROUP BY ALL HAVING count(*) >= 3"""


def large_order_trace(
    spark: SparkSession,
    data_dir: str,
    quantity_threshold: int = exceptions.Thresholds.large_order,
) -> DataFrame:
    """Trace each large replenishment order back to the store orders that caused it."""
    tables = Tables(spark, data_dir)
    large_orders = load_demand(tables).filter(
        col("final_order_qty") > quantity_threshold
    )
    return allocation.trace_to_orders(large_orders, sold_lines(tables.orders))


LARGE_ORDER_TRACE_SQL = f"""
WITH {DEMAND_CTES}
SELECT batch_date, sku, order_id, store_id, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS sold_quantity, daily_demand,
       on_hand AS current_stock, qty AS final_order_qty
FROM demand JOIN sold USING (batch_date, sku) WHERE qty > 1000 GROUP BY ALL"""


def store_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each SKU's order quantity to stores in whole units, in proportion to their sales."""
    tables = Tables(spark, data_dir)
    return allocation.allocate_to_stores(load_demand(tables), sold_lines(tables.orders))


STORE_ALLOCATION_SQL = f"""
WITH {DEMAND_CTES},
stores AS (
    SELECT batch_date, sku, store_id, qty, sum(quantity) AS units,
           sum(sum(quantity)) OVER (PARTITION BY batch_date, sku) AS all_units
    FROM demand JOIN sold USING (batch_date, sku) WHERE store_id IS NOT NULL
    GROUP BY batch_date, sku, store_id, qty HAVING sum(quantity) > 0),
shares AS (SELECT *, qty * units // all_units AS whole, qty * units % all_units AS rest FROM stores)
SELECT batch_date, sku, store_id, units::BIGINT AS sold_quantity,
       (whole + if(row_number() OVER (PARTITION BY batch_date, sku ORDER BY rest DESC, store_id)
                   <= qty - sum(whole) OVER (PARTITION BY batch_date, sku), 1, 0))::BIGINT
           AS allocated_quantity
FROM shares"""

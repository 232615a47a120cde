"""Data quality jobs that validate incoming data and repair it where possible."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockwright.functions.frames import labelled, union_by_name
from stockwright.operators import aggregate, estimates, quality
from stockwright.operators.lines import order_lines
from stockwright.plans import stages
from stockwright.plans.batch import DailyBatch
from stockwright.plans.common import SALES_CTES, VALID_ORDER_DATE
from stockwright.session import run_concurrently
from stockwright.sources.day_table import collect_distinct_days, rebalance_by_day
from stockwright.sources.lake import Lake, open_lake
from stockwright.sources.storage import materialize
from stockwright.sources.tables import Tables

# Business key columns for each raw feed. The first column is reported as ``code``.
BUSINESS_KEYS = {
    "store_orders": ("order_id",),
    "stock_snapshots": ("sku", "warehouse_id", "batch_date"),
    "product_feed": ("sku",),
    "supplier_feed": ("supplier_id",),
}

# The master table that each key references, and the foreign key columns of each table.
MASTER_TABLE_BY_KEY = {
    "sku": "products",
    "supplier_id": "suppliers",
    "warehouse_id": "warehouses",
}
FOREIGN_KEYS = {
    "store_orders": ("sku",),
    "stock_snapshots": ("sku", "warehouse_id"),
    "purchase_lines": ("sku", "supplier_id", "warehouse_id"),
    "safety_stocks": ("sku", "warehouse_id"),
    "products": ("supplier_id",),
    "product_feed": ("supplier_id",),
}

# Columns that the daily jobs and the master schema require to be populated.
REQUIRED_COLUMNS = {
    "store_orders": ("order_id", "store_id", "order_date", "items"),
    "stock_snapshots": (
        "snapshot_date",
        "warehouse_id",
        "sku",
        "available_qty",
        "reserved_qty",
    ),
    "product_feed": (
        "sku",
        "product_name",
        "category",
        "supplier_id",
        "unit_price",
        "pack_size",
        "moq",
        "safety_stock_qty",
    ),
    "supplier_feed": ("supplier_id", "supplier_name", "lead_time_days"),
}


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in the raw feeds."""
    tables = Tables(spark, data_dir)
    duplicates = {
        name: quality.find_duplicate_keys(tables.read(name), key).withColumnRenamed(
            key[0], "code"
        )
        for name, key in BUSINESS_KEYS.items()
    }
    return labelled("table_name", duplicates).select(
        "table_name", "code", "warehouse_id", "batch_date", "row_count"
    )


DUPLICATE_KEY_CHECK_SQL = """
SELECT *, count(*) AS row_count
FROM (SELECT 'stock_snapshots' AS table_name, sku AS code, warehouse_id, batch_date
      FROM stock_snapshots WHERE warehouse_id IS NOT NULL
      UNION ALL SELECT 'store_orders', order_id, NULL, NULL FROM store_orders
      UNION ALL SELECT 'product_feed', sku, NULL, NULL FROM product_feed
      UNION ALL SELECT 'supplier_feed', supplier_id, NULL, NULL FROM supplier_feed)
WHERE code IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def orphan_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching product, supplier or warehouse."""
    tables = Tables(spark, data_dir)
    child_tables = {name: tables.read(name) for name in FOREIGN_KEYS}
    child_tables["store_orders"] = order_lines(tables.orders, missing_sku=None)
    references = {
        name: quality.unpivot_codes(df, FOREIGN_KEYS[name])
        for name, df in child_tables.items()
    }
    master_keys = (
        quality.unpivot_codes(tables.read(name), [key])
        for key, name in MASTER_TABLE_BY_KEY.items()
    )
    return quality.find_orphan_codes(
        labelled("table_name", references), union_by_name(master_keys)
    )


_ITEM_CODES_SUBQUERY = """(SELECT coalesce(item.sku, item.product_id) AS sku
                  FROM (SELECT unnest(items) AS item FROM store_orders))"""

ORPHAN_REFERENCE_CHECK_SQL = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{key}' AS column_name, {key} AS code,
               count(*) AS row_count
        FROM {_ITEM_CODES_SUBQUERY if name == "store_orders" else name}
        WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {MASTER_TABLE_BY_KEY[key]})
        GROUP BY {key}""" for name, keys in FOREIGN_KEYS.items() for key in keys
)


def null_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in each required column."""
    tables = Tables(spark, data_dir)
    profiles = {
        name: quality.count_missing_values(tables.read(name), columns)
        for name, columns in REQUIRED_COLUMNS.items()
    }
    return labelled("table_name", profiles)


NULL_VALUE_CHECK_SQL = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count,
               count(*) FILTER (replace({column}::VARCHAR, ' ', '')
                                = '{"[]" if column == "items" else ""}') AS blank_count
        FROM {name}"""
    for name, columns in REQUIRED_COLUMNS.items()
    for column in columns
)


def raw_batch_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order, store, item and stock row counts and total value for each day's raw batch."""
    tables = Tables(spark, data_dir)
    return aggregate.compute_batch_statistics(tables.orders, tables.stock)


RAW_BATCH_STATISTICS_SQL = """
SELECT batch_date, count(*) FILTER (is_order) AS order_count,
       count(DISTINCT store_id) AS store_count, coalesce(sum(len(items)), 0)::BIGINT AS item_count,
       coalesce(sum(list_sum([i.quantity * i.unit_price FOR i IN items])), 0) AS total_value,
       count(*) FILTER (NOT is_order) AS stock_rows
FROM (SELECT batch_date, true AS is_order, store_id, items FROM store_orders
      UNION ALL SELECT batch_date, false, NULL, NULL FROM stock_snapshots)
GROUP BY batch_date"""


def order_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each batch's orders by date status: on time, late, future, missing or invalid."""
    return quality.summarize_order_timeliness(Tables(spark, data_dir).orders)


ORDER_DATE_CHECK_SQL = f"""
SELECT batch_date,
       CASE WHEN order_date IS NULL THEN 'MISSING' WHEN days_late IS NULL THEN 'INVALID'
            WHEN days_late = 0 THEN 'ON_TIME' WHEN days_late > 0 THEN 'LATE' ELSE 'FUTURE'
       END AS status,
       days_late, count(*) AS order_count,
       coalesce(sum(list_sum([i.quantity FOR i IN items])), 0)::BIGINT AS total_quantity
FROM (SELECT *, (batch_date - {VALID_ORDER_DATE})::INT AS days_late FROM store_orders)
GROUP BY ALL"""


def order_line_validation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write valid order lines, quarantine invalid ones, and return the latter with their errors."""
    tables, lake = open_lake(spark, data_dir, lake_dir)
    days = collect_distinct_days(tables.orders)
    lines = quality.validate_order_lines(order_lines(tables.orders), tables.products)
    valid_lines = lines.filter(~col("is_faulty"))
    invalid_lines = lines.filter("is_faulty")
    run_concurrently(
        spark,
        lambda: lake.clean_lines.replace_days(valid_lines, days),
        lambda: lake.faulty_lines.replace_days(rebalance_by_day(invalid_lines), days),
    )
    return lake.faulty_lines.read(days).select(
        "batch_date", "order_id", "line_no", "sku", "faults"
    )


ORDER_LINE_VALIDATION_SQL = f"""
WITH {SALES_CTES},
checked AS (
    SELECT batch_date, order_id, line_no, sku, list_filter([
               if(order_id IS NULL, 'NO_ORDER_ID', NULL), if(store_id IS NULL, 'NO_STORE', NULL),
               if(sku = '', 'NO_SKU', NULL), if(sku <> '' AND NOT known, 'UNKNOWN_SKU', NULL),
               if(quantity > 0, NULL, 'BAD_QUANTITY'),
               if(isfinite(unit_price) AND unit_price > 0, NULL, 'BAD_PRICE')
           ], lambda fault: fault IS NOT NULL) AS faults
    FROM (SELECT *, sku IN (SELECT sku FROM products) AS known FROM lines))
SELECT * FROM checked WHERE len(faults) > 0"""


def order_deduplication(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Keep the latest version of each order so that duplicates and resends do not inflate demand.

    Rows with a null ``order_id`` cannot be deduplicated and are quarantined.
    """
    orders = Tables(spark, data_dir).orders
    lake = Lake.at(spark, lake_dir)
    days = collect_distinct_days(orders)
    latest_orders = rebalance_by_day(quality.latest_orders(orders))
    null_id_orders = rebalance_by_day(orders.filter(col("order_id").isNull()))
    run_concurrently(
        spark,
        lambda: lake.latest_orders.replace_days(latest_orders, days),
        lambda: lake.unidentified_orders.replace_days(null_id_orders, days),
    )
    return lake.latest_orders.read(days).drop("items")


ORDER_DEDUPLICATION_SQL = """
SELECT order_id, store_id, order_date, batch_date, received_at,
       coalesce(len(items), 0)::INT AS line_count,
       coalesce(list_sum([i.quantity FOR i IN items]), 0)::BIGINT AS total_quantity,
       count(*) OVER (PARTITION BY order_id) AS copies
FROM store_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY received_at DESC, total_quantity DESC, line_count DESC, batch_date DESC,
             store_id DESC NULLS LAST, order_date DESC NULLS LAST) = 1"""


def late_order_restatement(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Restate the stored daily aggregate to include late-arriving orders.

    Returns the corrections. Only partitions with late orders are rewritten, after which the run log
    marks their downstream stages as stale.
    """
    tables, lake = open_lake(spark, data_dir, lake_dir)
    batch = DailyBatch(tables, tables, lake)
    lines = aggregate.get_lines_with_sales_date(tables.orders)
    _, corrections = run_concurrently(
        spark,
        lambda: batch.run(
            collect_distinct_days(tables.orders), only=["aggregate"], resume=True
        ),
        lambda: materialize(aggregate.compute_late_corrections(lines)),
    )
    days = collect_distinct_days(corrections, column="sales_date")
    restated = aggregate.upsert_corrections(
        lake.sku_daily.read(days), lines, corrections
    )
    batch.record("aggregate", days, partial(stages.store_aggregate, lake, restated))
    return corrections


LATE_ORDER_RESTATEMENT_SQL = f"""
WITH {SALES_CTES},
dated AS (SELECT *, {VALID_ORDER_DATE} AS sales_date, sales_date < batch_date AS late FROM lines)
SELECT sales_date, sku, coalesce(sum(quantity) FILTER (NOT late), 0)::BIGINT AS on_time_quantity,
       coalesce(sum(quantity) FILTER (late), 0)::BIGINT AS late_quantity,
       on_time_quantity + late_quantity AS restated_quantity, count(*) FILTER (late) AS late_lines,
       max(batch_date) FILTER (late) AS last_batch_date
FROM dated WHERE sales_date <= batch_date GROUP BY sales_date, sku HAVING late_lines > 0"""


def quantity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw batch's units into off-date, unknown-SKU, no-supplier and orderable totals."""
    tables = Tables(spark, data_dir)
    return quality.reconcile_units(tables.orders, tables.products, tables.suppliers)


QUANTITY_RECONCILIATION_SQL = f"""
WITH {SALES_CTES},
classed AS (
    SELECT batch_date, quantity,
           CASE WHEN order_date IS DISTINCT FROM strftime(batch_date, '%Y-%m-%d') THEN 'date'
                WHEN products.sku IS NULL THEN 'sku'
                WHEN suppliers.is_active THEN 'none' ELSE 'supplier' END AS obstacle
    FROM lines LEFT JOIN products USING (sku) LEFT JOIN suppliers USING (supplier_id))
SELECT batch_date, count(obstacle) AS raw_lines, coalesce(sum(quantity), 0)::BIGINT AS raw_qty,
       coalesce(sum(quantity) FILTER (obstacle = 'date'), 0)::BIGINT AS off_date_qty,
       coalesce(sum(quantity) FILTER (obstacle = 'sku'), 0)::BIGINT AS unknown_sku_qty,
       coalesce(sum(quantity) FILTER (obstacle = 'supplier'), 0)::BIGINT AS no_supplier_qty,
       coalesce(sum(quantity) FILTER (obstacle = 'none'), 0)::BIGINT AS orderable_qty
FROM (SELECT DISTINCT batch_date FROM store_orders) LEFT JOIN classed USING (batch_date)
GROUP BY batch_date"""


def price_deviation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices paid for each product with its list price to detect data entry errors."""
    tables = Tables(spark, data_dir)
    return quality.compute_price_deviations(order_lines(tables.orders), tables.products)


PRICE_DEVIATION_AUDIT_SQL = f"""
WITH {SALES_CTES},
priced AS (
    SELECT sku, products.unit_price AS list_price, products.unit_price::DOUBLE AS listed,
           lines.unit_price AS paid
    FROM lines JOIN products USING (sku) WHERE isfinite(lines.unit_price))
SELECT sku, list_price, count(*) AS priced_lines, count(*) FILTER (paid < listed) AS below_list,
       count(*) FILTER (paid > listed) AS above_list,
       count(*) FILTER (paid < listed / 2 OR paid > listed * 2) AS suspect_lines,
       min(paid) AS lowest_price, max(paid) AS highest_price
FROM priced GROUP BY ALL"""


def sku_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed SKUs on order lines, mapping each to a product if the match is unambiguous."""
    tables = Tables(spark, data_dir)
    return quality.suggest_sku_repairs(order_lines(tables.orders), tables.products)


SKU_CODE_REPAIR_SQL = f"""
WITH {SALES_CTES},
codes AS (
    SELECT sku, translate(regexp_replace(sku, '^ +| +$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz',
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM (SELECT sku FROM lines UNION SELECT sku FROM products)),
strays AS (
    SELECT sku AS raw_sku, plain, count(*) AS line_count,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM lines JOIN codes USING (sku) ANTI JOIN products USING (sku) WHERE sku <> '' GROUP BY ALL)
SELECT raw_sku, line_count, total_quantity, count(sku) AS candidates,
       if(count(sku) = 1, min(sku), NULL) AS repaired_sku
FROM strays LEFT JOIN (SELECT * FROM codes SEMI JOIN products USING (sku)) USING (plain)
GROUP BY ALL"""


def store_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a store sent no orders."""
    return quality.find_feed_gaps(Tables(spark, data_dir).orders, "store_id")


def warehouse_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a warehouse sent no snapshot, so its stock was treated as zero."""
    return quality.find_feed_gaps(Tables(spark, data_dir).stock, "warehouse_id")


_FEED_GAPS_TEMPLATE = """
WITH latest AS (SELECT max(batch_date) AS today FROM {feed}),
expected AS (
    SELECT {sender}, unnest(generate_series(min(batch_date), (FROM latest), INTERVAL 1 DAY))::DATE
               AS batch_date
    FROM {feed} WHERE {sender} IS NOT NULL GROUP BY {sender}),
silent AS (
    SELECT *,
           batch_date - (row_number() OVER (PARTITION BY {sender} ORDER BY batch_date))::INT AS run
    FROM expected ANTI JOIN {feed} USING ({sender}, batch_date))
SELECT {sender}, min(batch_date) AS gap_start, max(batch_date) AS gap_end,
       count(*)::INT AS gap_days, max(batch_date) = (FROM latest) AS still_open
FROM silent GROUP BY {sender}, run"""

STORE_FEED_GAPS_SQL = _FEED_GAPS_TEMPLATE.format(feed="store_orders", sender="store_id")
WAREHOUSE_FEED_GAPS_SQL = _FEED_GAPS_TEMPLATE.format(
    feed="stock_snapshots", sender="warehouse_id"
)


def stock_count_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspect stock counts, which the net demand calculation uses without validation.

    Returns one row per day, warehouse and SKU that fails a check: unknown or inactive warehouse,
    unknown SKU, duplicate rows (which get summed), a snapshot date that differs from the batch
    date, a null quantity, or more units reserved than available.
    """
    tables = Tables(spark, data_dir)
    return quality.find_invalid_stock_counts(
        tables.stock, tables.products, tables.warehouses
    )


STOCK_COUNT_VALIDATION_SQL = """
SELECT batch_date, s.warehouse_id, s.sku, count(*) AS row_count,
       coalesce(sum(s.available_qty), 0)::BIGINT AS available_qty,
       list_filter([
           if(count(w.warehouse_id) = 0, 'UNKNOWN_WAREHOUSE', NULL),
           if(count(w.warehouse_id) > count(*) FILTER (w.is_active), 'INACTIVE_WAREHOUSE', NULL),
           if(count(p.sku) = 0, 'UNKNOWN_SKU', NULL), if(count(*) > 1, 'COUNTED_TWICE', NULL),
           if(bool_or(snapshot_date IS DISTINCT FROM batch_date::VARCHAR), 'OFF_DATE', NULL),
           if(count(s.available_qty) < count(*), 'NO_QUANTITY', NULL),
           if(bool_or(reserved_qty > s.available_qty AND reserved_qty > 0), 'OVER_RESERVED', NULL)
       ], lambda fault: fault IS NOT NULL) AS faults
FROM stock_snapshots s LEFT JOIN products p ON p.sku = s.sku
LEFT JOIN warehouses w ON w.warehouse_id = s.warehouse_id
GROUP BY batch_date, s.warehouse_id, s.sku HAVING len(faults) > 0"""


def audit_order_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100
) -> DataFrame:
    """Return a deterministic audit sample of orders, stratified by store and day."""
    return estimates.stratified_sample(Tables(spark, data_dir).orders, one_in)


AUDIT_ORDER_SAMPLE_SQL = """
SELECT *, count(*) OVER (PARTITION BY batch_date, store_id) AS stratum_size,
       stratum_size / ceil(stratum_size / 100) AS weight
FROM (SELECT DISTINCT batch_date, store_id, order_id FROM store_orders
      WHERE store_id IS NOT NULL AND order_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY batch_date, store_id ORDER BY sha256(order_id))
        <= ceil(stratum_size / 100)"""

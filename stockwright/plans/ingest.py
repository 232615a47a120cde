"""Jobs that ingest raw files and tables into the lake."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from stockwright.functions.dates import parse_day
from stockwright.functions.frames import labelled, union_by_name
from stockwright.functions.quantities import total
from stockwright.operators import aggregate, demand, ordering
from stockwright.operators.lines import order_lines, sold_lines
from stockwright.plans import stages
from stockwright.plans.batch import STAGE_DEPENDENCIES, DailyBatch
from stockwright.plans.common import DEMAND_CTES, SALES_CTES, cast_money_to_double
from stockwright.plans.daily import DAILY_REPLENISHMENT_RUN_SQL
from stockwright.session import run_concurrently
from stockwright.sources import landing, raw_files
from stockwright.sources.day_table import (
    DayTable,
    collect_distinct_days,
    rebalance_by_day,
)
from stockwright.sources.lake import Lake, open_lake
from stockwright.sources.storage import materialize, store
from stockwright.sources.tables import Tables, TableSource

log = logging.getLogger(__name__)


def ingest_order_files(lake: Lake, files: DataFrame, days: list[date]) -> DataFrame:
    """Parse the order files for ``days`` once, quarantine invalid files and return valid ones."""
    parsed = store(raw_files.parse_order_files(files))
    lake.rejected_order_files.replace_days(
        rebalance_by_day(raw_files.get_rejected_order_files(parsed)), days
    )
    return parsed.filter(col("reason").isNull())


def ingest_stock_files(lake: Lake, files: DataFrame, days: list[date]) -> DataFrame:
    """Parse the stock files for ``days``, quarantine invalid lines and return valid ones."""
    parsed = raw_files.parse_stock_files(files)
    lake.rejected_stock_lines.replace_days(
        rebalance_by_day(raw_files.get_rejected_stock_lines(parsed)), days
    )
    return raw_files.get_valid_stock_lines(parsed)


@dataclass(frozen=True)
class LandedFeeds:
    """Orders and stock parsed from the files landed for ``days``; loading quarantines rejects."""

    lake: Lake
    days: list[date]

    @classmethod
    def land(cls, tables: Tables, lake: Lake, day: date | None = None) -> LandedFeeds:
        """Copy the order and stock files for ``day`` (default: all days) to the landing zone."""
        order_days, stock_days = run_concurrently(
            lake.spark,
            lambda: landing.land(
                tables.files_of("order_files", day), lake.landed_order_files
            ),
            lambda: landing.land(
                tables.files_of("stock_files", day), lake.landed_stock_files
            ),
        )
        return cls(lake, [day] if day else sorted({*order_days, *stock_days}))

    @cached_property
    def orders(self) -> DataFrame:
        files = landing.read_landed_files(self.lake.landed_order_files, self.days)
        return raw_files.get_valid_orders(
            ingest_order_files(self.lake, files, self.days)
        )

    @cached_property
    def stock(self) -> DataFrame:
        files = landing.read_landed_files(self.lake.landed_stock_files, self.days)
        return store(ingest_stock_files(self.lake, files, self.days))


ORDER_FILE_CTES = """
arrays AS (
    SELECT file_path, batch_date, file_text::JSON AS doc FROM order_files
    WHERE CASE WHEN json_valid(file_text) THEN json_type(file_text) = 'ARRAY' END),
good_files AS (
    SELECT * FROM arrays
    WHERE list_has_all(['OBJECT', 'NULL'],
              json_type(doc, '$[*]') || json_type(doc, '$[*].items[*]'))
      AND list_has_all(['ARRAY', 'NULL'], json_type(doc, '$[*].items'))
      AND list_has_all(['VARCHAR', 'NULL'],
              json_type(doc, '$[*].order_id') || json_type(doc, '$[*].store_id')
              || json_type(doc, '$[*].order_date') || json_type(doc, '$[*].items[*].sku')
              || json_type(doc, '$[*].items[*].product_id'))
      AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
              json_type(doc, '$[*].items[*].unit_price'))
      AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(doc, '$[*].items[*].quantity'))
      AND len(list_filter(doc ->> '$[*].items[*].quantity',
                          lambda q: q IS NOT NULL AND try_cast(q AS INT) IS NULL)) = 0),
file_orders AS (
    SELECT file_path, batch_date, unnest(json_extract(doc, '$[*]')) AS one FROM good_files),
file_items AS (
    SELECT file_path, batch_date, order_id, store_id, order_date, unnest(items) AS item
    FROM (SELECT file_path, batch_date, one ->> 'order_id' AS order_id,
                 one ->> 'store_id' AS store_id, one ->> 'order_date' AS order_date,
                 json_extract(one, '$.items[*]') AS items
          FROM file_orders)),
file_lines AS (
    SELECT * EXCLUDE (item), coalesce(item ->> 'sku', item ->> 'product_id', '') AS sku,
           (item ->> 'quantity')::INT AS quantity, (item ->> 'unit_price')::DOUBLE AS unit_price
    FROM file_items)"""

STOCK_FILE_CTES = r"""
text_lines AS (
    SELECT file_path, batch_date, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS parts FROM stock_files)),
stock_lines AS (
    SELECT *, string_split(line, ',') AS cells,
           CASE WHEN len(cells) <> 5 THEN 'FIELD_COUNT'
                WHEN len(list_filter(cells[4:5], lambda c: c <> '' AND (
                    NOT regexp_full_match(c, '-?[0-9]+') OR try_cast(c AS INT) IS NULL))) > 0
                THEN 'BAD_NUMBER' END AS reason
    FROM text_lines WHERE line_no > 1 AND line <> ''),
file_stock AS (
    SELECT file_path, batch_date, nullif(cells[1], '') AS snapshot_date,
           nullif(cells[2], '') AS warehouse_id, nullif(cells[3], '') AS sku,
           try_cast(cells[4] AS INT) AS available_qty, try_cast(cells[5] AS INT) AS reserved_qty
    FROM stock_lines WHERE reason IS NULL)"""


def raw_order_landing(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land every order file unchanged, and return the size and checksum of each landed copy."""
    files = Tables(spark, data_dir).order_files
    landing_zone = Lake.at(spark, lake_dir).landed_order_files
    return landing.verify_landed_files(
        files, landing_zone, landing.land(files, landing_zone)
    )


RAW_ORDER_LANDING_SQL = """
SELECT file_path, batch_date, strlen(file_text) AS size_bytes, sha256(file_text) AS sha256
FROM order_files"""


def order_file_flattening(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flatten JSON order files into order lines partitioned by day; quarantine invalid files."""
    files = Tables(spark, data_dir).order_files
    lake = Lake.at(spark, lake_dir)
    days = collect_distinct_days(files)
    orders = raw_files.get_valid_orders(ingest_order_files(lake, files, days))
    lake.file_order_lines.replace_days(order_lines(orders), days)
    return lake.file_order_lines.read(days)


ORDER_FILE_FLATTENING_SQL = f"WITH {ORDER_FILE_CTES} SELECT * FROM file_lines"


def stock_file_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load CSV stock files into a typed table partitioned by day; quarantine invalid lines."""
    files = Tables(spark, data_dir).stock_files
    lake = Lake.at(spark, lake_dir)
    days = collect_distinct_days(files)
    lake.file_stock.replace_days(ingest_stock_files(lake, files, days), days)
    return lake.file_stock.read(days)


STOCK_FILE_LOAD_SQL = f"WITH {STOCK_FILE_CTES} SELECT * FROM file_stock"


def raw_file_rejects(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the rejected order files and stock lines that must be resent."""
    tables, lake = open_lake(spark, data_dir, lake_dir)

    def quarantine(table: DayTable, files: DataFrame, rejects: DataFrame) -> DataFrame:
        days = collect_distinct_days(files)
        table.replace_days(rebalance_by_day(rejects), days)
        return table.read(days).drop("raw_text")

    rejected_files = raw_files.get_rejected_order_files(
        raw_files.parse_order_files(tables.order_files)
    )
    rejected_lines = raw_files.get_rejected_stock_lines(
        raw_files.parse_stock_files(tables.stock_files)
    )
    quarantined_dfs = run_concurrently(
        spark,
        lambda: quarantine(
            lake.rejected_order_files, tables.order_files, rejected_files
        ),
        lambda: quarantine(
            lake.rejected_stock_lines, tables.stock_files, rejected_lines
        ),
    )
    return union_by_name(quarantined_dfs)


RAW_FILE_REJECTS_SQL = f"""
WITH {ORDER_FILE_CTES}, {STOCK_FILE_CTES}
SELECT 'orders' AS source, file_path, NULL::BIGINT AS line_no, batch_date, 'BAD_JSON' AS reason
FROM order_files ANTI JOIN good_files USING (file_path)
UNION ALL
SELECT 'stock', file_path, line_no, batch_date, reason FROM stock_lines WHERE reason IS NOT NULL"""


def replenishment_from_raw_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land the order and stock files and build supplier orders directly from the landed partitions.

    Days with missing order or stock data are logged and produce no supplier orders.
    """
    tables, lake = open_lake(spark, data_dir, lake_dir)
    feeds = LandedFeeds.land(tables, lake)
    orders, stock = run_concurrently(spark, lambda: feeds.orders, lambda: feeds.stock)
    sales = materialize(aggregate.aggregate_daily_sales(sold_lines(orders)))
    demand_df = demand.apply_order_policy(
        demand.compute_net_demand(sales, stock, tables.products)
    )
    draft_lines = materialize(
        ordering.build_draft_lines(demand_df, tables.products, tables.suppliers)
    )
    order_outcomes, failures = run_concurrently(
        spark,
        lambda: stages.store_orders(lake, draft_lines, feeds.days),
        lambda: stages.find_missing_inputs(feeds.days, sales, stock),
    )
    stages.log_outcomes("replenishment", order_outcomes | failures)
    return cast_money_to_double(ordering.filter_placeable_lines(draft_lines)).select(
        "batch_date", "supplier_id", "sku", "quantity_ordered", "line_total"
    )


REPLENISHMENT_FROM_RAW_FILES_SQL = f"""
WITH {ORDER_FILE_CTES}, {STOCK_FILE_CTES},
sales AS (
    SELECT batch_date, sku, coalesce(sum(quantity), 0) AS units FROM file_lines
    WHERE order_date = strftime(batch_date, '%Y-%m-%d') GROUP BY ALL),
stock AS (SELECT batch_date, sku, sum(available_qty) AS on_hand FROM file_stock GROUP BY ALL)
SELECT batch_date, supplier_id, sku,
       (floor((units - coalesce(on_hand, 0) + safety_stock_qty) / 10 + 0.5) * 10)::BIGINT
           AS quantity_ordered,
       (quantity_ordered * unit_price)::DOUBLE AS line_total
FROM sales LEFT JOIN stock USING (batch_date, sku)
JOIN products USING (sku) JOIN suppliers USING (supplier_id)
WHERE suppliers.is_active AND quantity_ordered > 0
  AND batch_date IN (SELECT batch_date FROM file_stock)"""


def daily_run_from_files(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    day: str | date | None = None,
    stage: str | None = None,
    resume: bool = False,
    policy: str = "round10",
    database: str | None = None,
    masters: TableSource | None = None,
) -> DataFrame:
    """Run the full daily batch on the raw JSON order files and CSV stock files.

    Equivalent to ``daily_replenishment_run`` for sites without order and stock tables. The files
    are landed first, then the batch processes every landed file for its days.
    """
    tables, lake = open_lake(spark, data_dir, lake_dir)
    feeds = LandedFeeds.land(tables, lake, None if day is None else parse_day(day))
    batch = DailyBatch(feeds, masters or tables, lake, policy, database=database)
    batch.run(
        feeds.days, only=STAGE_DEPENDENCIES if stage is None else [stage], resume=resume
    )
    return batch.audit(feeds.days)


DAILY_RUN_FROM_FILES_SQL = f"""
WITH {ORDER_FILE_CTES}, {STOCK_FILE_CTES},
stock_snapshots AS (FROM file_stock),
store_orders AS (
    SELECT batch_date, NULL AS received_at, order_id, store_id, order_date,
           [struct_pack(sku, product_id := sku, quantity, unit_price)] AS items
    FROM file_lines
    UNION ALL BY NAME SELECT batch_date FROM order_files
    UNION ALL BY NAME SELECT batch_date FROM stock_files)
FROM ({DAILY_REPLENISHMENT_RUN_SQL})"""


def order_day_reload(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load redelivered and new days into the order line table and return totals per day and SKU.

    Days in the source order table that are missing from the lake are backfilled first. Each day
    with a valid file then has its partition overwritten from its valid files, even if they contain
    no lines. All other partitions are left untouched.
    """
    tables, lake = open_lake(spark, data_dir, lake_dir)
    table = lake.order_lines

    def backfill_missing_days() -> None:
        if missing_days := sorted(
            set(collect_distinct_days(tables.orders)) - set(table.days())
        ):
            lines = order_lines(stages.filter_days(missing_days, tables.orders))
            table.replace_days(lines.withColumn("source", lit("TABLE")), missing_days)

    files = tables.order_files
    _, valid_files = run_concurrently(
        spark,
        backfill_missing_days,
        lambda: ingest_order_files(lake, files, collect_distinct_days(files)),
    )
    file_lines = order_lines(raw_files.get_valid_orders(valid_files))
    table.replace_days(
        file_lines.withColumn("source", lit("FILES")),
        collect_distinct_days(valid_files),
    )
    return (
        table.read()
        .groupBy("batch_date", "sku", "source")
        .agg(count("*").alias("line_count"), total("quantity").alias("total_quantity"))
    )


ORDER_DAY_RELOAD_SQL = f"""
WITH {SALES_CTES}, {ORDER_FILE_CTES}
SELECT batch_date, sku, source, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM (SELECT batch_date, sku, 'FILES' AS source, quantity FROM file_lines
      UNION ALL
      SELECT batch_date, sku, 'TABLE', quantity FROM lines ANTI JOIN good_files USING (batch_date))
GROUP BY ALL"""


def lake_catalog_setup(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the lake database, populate its four external tables and count rows per partition.

    Aggregates and net demand already written by the batch are left unchanged.
    """
    tables, lake = open_lake(spark, data_dir, lake_dir)
    batch = DailyBatch(tables, tables, lake, database=database)
    catalog = batch.catalog
    external_tables = {
        "raw_orders": lake.raw_orders,
        "raw_stock": lake.raw_stock,
        "aggregated_orders": lake.sku_daily,
        "net_demand": lake.net_demand,
    }
    catalog.create_database(lake.path("catalog"))
    for name, table in external_tables.items():
        catalog.register(name, table)

    days = batch.input_days()
    run_concurrently(
        spark,
        lambda: batch.run(days, only=["aggregate", "demand"], resume=True),
        lambda: lake.raw_orders.replace_days(tables.orders, days),
        lambda: lake.raw_stock.replace_days(tables.stock, days),
    )
    for name, table in external_tables.items():
        catalog.add_days(name)
        catalog.verify(name, table)
    log.info("database %s holds %s", catalog.database, ", ".join(catalog.table_names()))
    dates_by_table = {
        name: catalog.read(name).select("batch_date") for name in external_tables
    }
    grouped = labelled("table_name", dates_by_table).groupBy("table_name", "batch_date")
    return grouped.agg(count("*").alias("row_count"))


LAKE_CATALOG_SETUP_SQL = f"""
WITH {DEMAND_CTES}
SELECT table_name, batch_date, count(*) AS row_count
FROM (SELECT 'raw_orders' AS table_name, batch_date FROM store_orders
      UNION ALL SELECT 'raw_stock', batch_date FROM stock_snapshots
      UNION ALL SELECT 'aggregated_orders', batch_date FROM sales
      UNION ALL SELECT 'net_demand', batch_date FROM demand)
GROUP BY ALL"""

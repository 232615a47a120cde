"""Jobs that run the daily batch or one of its stages.

Each job processes a single ``day`` or, by default, all days. A single-stage job first reruns any
upstream stages that the lake's run log marks as missing or stale, and raises ``DayFailed``
if a single day was requested and it fails.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from stockwright.functions.dates import parse_day
from stockwright.functions.frames import labelled, create_small_dataframe
from stockwright.functions.quantities import total
from stockwright.operators import ordering
from stockwright.operators.exceptions import Thresholds
from stockwright.plans import stages
from stockwright.plans.batch import STAGE_DEPENDENCIES, DailyBatch
from stockwright.plans.common import (
    DEMAND_CTES,
    SALES_CTES,
    STOCK_CTE,
    load_demand,
    cast_money_to_double,
    resolve_days,
    load_daily_sales,
)
from stockwright.sources.lake import open_lake
from stockwright.sources.storage import materialize
from stockwright.sources.tables import TableSource

_STAGE_RUN_SCHEMA = """
    batch_date date, stage_no int, stage string, outcome string, reason string, seconds double"""
# The operations team refers to the publish stage as ingesting the aggregate.
_REPORTED_STAGE_NAMES = {"publish": "ingest"}


def daily_replenishment_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    day: str | date | None = None,
    stage: str | None = None,
    resume: bool = False,
    policy: str = "round10",
    large_order: int = Thresholds.large_order,
    high_value: int = Thresholds.high_value,
    database: str | None = None,
    masters: TableSource | None = None,
) -> DataFrame:
    """Run the full batch, or a single ``stage``, and return one audit row per day.

    The status is OK, INCOMPLETE while stages are pending, or a failure: NO_ORDERS, NO_STOCK, or
    NO_INPUT if a stage ran before its upstream dependency. With ``resume``, stages that the run log
    marks as complete are skipped, and a failed day is retried once its input is available.
    ``database`` is the catalog database to publish the aggregate to. ``masters`` overrides the
    source of products and suppliers, for example with the master database.
    """
    tables, lake = open_lake(spark, data_dir, lake_dir)
    thresholds = Thresholds(large_order, high_value)
    batch = DailyBatch(tables, masters or tables, lake, policy, thresholds, database)
    days = batch.input_days() if day is None else [parse_day(day)]
    batch.run(
        days, only=STAGE_DEPENDENCIES if stage is None else [stage], resume=resume
    )
    return batch.audit(days)


DAILY_REPLENISHMENT_RUN_SQL = f"""
WITH {DEMAND_CTES},
days AS (
    SELECT batch_date, count(sku) AS skus_sold,
           CASE WHEN count(sku) = 0 THEN 'NO_ORDERS'
                WHEN batch_date NOT IN (SELECT batch_date FROM stock_snapshots) THEN 'NO_STOCK'
                ELSE 'OK' END AS status
    FROM (SELECT batch_date FROM store_orders UNION SELECT batch_date FROM stock_snapshots)
    LEFT JOIN sales USING (batch_date) GROUP BY batch_date),
figures AS (
    SELECT batch_date, count(sku) AS demand_rows, coalesce(sum(worth), 0)::DOUBLE AS demand_value,
           count(DISTINCT supplier_id) FILTER (is_active) AS supplier_orders,
           coalesce(sum(worth) FILTER (is_active), 0)::DOUBLE AS ordered_value,
           count(*) FILTER (qty > 1000) + count(*) FILTER (worth > 50000)
               + count(*) FILTER (on_hand < 0)
               + count(*) FILTER (on_hand > 0 AND on_hand < safety / 2) AS exceptions
    FROM days LEFT JOIN demand USING (batch_date) LEFT JOIN suppliers USING (supplier_id)
    WHERE status = 'OK' GROUP BY batch_date)
SELECT batch_date, status, skus_sold, demand_rows, demand_value, supplier_orders, ordered_value,
       exceptions
FROM days LEFT JOIN figures USING (batch_date)"""


def stage_run_report(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    day: str | date | None = None,
) -> DataFrame:
    """Run the full batch and report each stage's outcome and duration from the run log.

    ``outcome`` is DONE, FAILED with a ``reason``, or SKIPPED after a failure. A stage processes all
    days of a run together, so they report the same ``seconds``.
    """
    tables, lake = open_lake(spark, data_dir, lake_dir)
    days = resolve_days(day, tables.orders, tables.stock)
    DailyBatch(tables, tables, lake).run(days)
    run_log = lake.open_log()
    rows = [
        {
            "batch_date": batch_date,
            "stage_no": stage_no,
            "stage": _REPORTED_STAGE_NAMES.get(stage, stage),
            "outcome": "FAILED" if outcome.failed else outcome.status,
            "reason": outcome.status if outcome.failed else None,
            "seconds": outcome.seconds,
        }
        for batch_date in days
        for stage_no, stage in enumerate(STAGE_DEPENDENCIES, 1)
        if (outcome := run_log.outcome(stage, batch_date))
    ]
    return create_small_dataframe(spark, rows, _STAGE_RUN_SCHEMA)


def replenishment_resume(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    stop_after: str = "aggregate",
) -> DataFrame:
    """Simulate a restart: stop after a stage, resume the batch, and summarize the stored output.

    The resumed run recovers its state from the run log alone. It skips completed stages and
    overwrites partial output, so the supplier orders match those of an uninterrupted run and
    further restarts are no-ops.
    """
    stage_names = ["aggregate", "demand", "orders"]
    if stop_after not in stage_names:
        raise ValueError(f"cannot stop after {stop_after!r}; choose from {stage_names}")
    tables, lake = open_lake(spark, data_dir, lake_dir)
    initial_batch, resumed_batch = (DailyBatch(tables, tables, lake) for _ in range(2))
    days = initial_batch.input_days()
    initial_batch.run(
        days, only=stage_names[: stage_names.index(stop_after) + 1], resume=True
    )
    resumed_batch.run(days, only=stage_names, resume=True)
    outputs = {
        "aggregate": lake.sku_daily.read().select("batch_date", "total_quantity"),
        "demand": lake.net_demand.read().select("batch_date", "final_order_qty"),
        "orders": lake.supplier_orders.read().select("batch_date", "quantity_ordered"),
    }
    rows = labelled(
        "stage", {name: df.toDF("batch_date", "units") for name, df in outputs.items()}
    )
    return rows.groupBy("batch_date", "stage").agg(
        count("*").alias("row_count"), total("units").alias("total_quantity")
    )


REPLENISHMENT_RESUME_SQL = f"""
WITH {DEMAND_CTES}
SELECT batch_date, stage, count(*) AS row_count, sum(units)::BIGINT AS total_quantity
FROM (SELECT batch_date, 'aggregate' AS stage, daily_demand AS units FROM sales
      UNION ALL SELECT batch_date, 'demand', qty FROM demand
      UNION ALL SELECT batch_date, 'orders', qty FROM placed)
GROUP BY ALL"""


def sku_daily_aggregation(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    day: str | date | None = None,
) -> DataFrame:
    """Run the aggregate stage: flatten each day's orders and aggregate them by SKU."""
    tables, lake = open_lake(spark, data_dir, lake_dir)
    days = _run_single_stage(
        DailyBatch(tables, tables, lake), "aggregate", day, tables.orders
    )
    return lake.sku_daily.read(days)


SKU_DAILY_AGGREGATION_SQL = f"""
WITH {SALES_CTES}
SELECT batch_date, sku, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_id) AS num_orders, count(DISTINCT store_id) AS num_stores,
       avg(quantity) AS avg_quantity_per_order, sum(quantity * unit_price) AS total_value
FROM sold GROUP BY ALL"""


def aggregate_publication(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    day: str | date | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the publish stage: expose the aggregate as CSV, Parquet and JSON Lines tables.

    Returns daily totals per format, read back through the catalog. They must match across formats.
    """
    tables, lake = open_lake(spark, data_dir, lake_dir)
    batch = DailyBatch(tables, tables, lake, database=database)
    days = _run_single_stage(batch, "publish", day, tables.orders)
    keys = ["batch_date", "file_format"]
    sum_cols = ["total_quantity", "total_value"]
    published = labelled(
        "file_format", stages.read_published_copies(lake, batch.catalog, days)
    )
    grouped = published.groupBy(*keys)
    # Aggregate separately: with a distinct count, the sums would be shuffled for every input row.
    sums = grouped.agg(
        count("*").alias("row_count"), *(total(c).alias(c) for c in sum_cols)
    )
    sku_counts = grouped.agg(count_distinct("sku").alias("distinct_skus"))
    return sums.join(sku_counts, keys, "left").select(
        *keys, "row_count", "distinct_skus", *sum_cols
    )


AGGREGATE_PUBLICATION_SQL = f"""
WITH {SALES_CTES}
SELECT batch_date, unnest(['csv', 'parquet', 'json']) AS file_format,
       count(DISTINCT sku) AS row_count, count(DISTINCT sku) AS distinct_skus,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(quantity * unit_price), 0) AS total_value
FROM sold GROUP BY batch_date"""


def net_demand_calculation(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    day: str | date | None = None,
    policy: str = "round10",
) -> DataFrame:
    """Run the demand stage: compute daily net demand per SKU from stored aggregates and stock."""
    tables, lake = open_lake(spark, data_dir, lake_dir)
    batch = DailyBatch(tables, tables, lake, policy)
    days = _run_single_stage(batch, "demand", day, tables.orders, tables.stock)
    return cast_money_to_double(lake.net_demand.read(days))


NET_DEMAND_CALCULATION_SQL = f"""
WITH {DEMAND_CTES}
SELECT batch_date, sku, product_name, category, supplier_id, daily_demand,
       on_hand AS current_stock, safety AS safety_stock_qty, need AS net_demand,
       qty AS rounded_demand, qty AS final_order_qty, price::DOUBLE AS unit_price,
       worth::DOUBLE AS order_value
FROM demand"""


def supplier_order_generation(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    day: str | date | None = None,
    policy: str = "round10",
) -> DataFrame:
    """Run the orders stage: write one order file per day and supplier from stored net demand.

    The rounding ``policy`` applies only to demand that has to be computed first.
    """
    tables, lake = open_lake(spark, data_dir, lake_dir)
    days = _run_single_stage(
        DailyBatch(tables, tables, lake, policy), "orders", day, tables.orders
    )
    drafts, _ = stages.build_drafts_with_fallback(lake.net_demand.read(days), tables)
    return cast_money_to_double(
        ordering.filter_placeable_lines(drafts).drop("supplier_name")
    )


SUPPLIER_ORDER_GENERATION_SQL = f"""
WITH {DEMAND_CTES}
SELECT batch_date, placed.supplier_id, sku, placed.product_name, placed.category,
       qty AS quantity_ordered, if(is_active, pack_size, 1) AS pack_size,
       if(is_active, moq, 1) AS moq, price::DOUBLE AS unit_price, worth::DOUBLE AS line_total,
       coalesce(if(is_active, unit_of_measure, NULL), 'pièce') AS unit_of_measure
FROM placed JOIN products USING (sku)"""


def exception_check(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    day: str | date | None = None,
    large_order: int = Thresholds.large_order,
    high_value: int = Thresholds.high_value,
    policy: str = "round10",
) -> DataFrame:
    """Run the exceptions stage: flag large, high-value, stock-out and low-stock demand for buyers.

    A day without net demand is not an error. The rounding ``policy`` applies only to demand that
    has to be computed first.
    """
    tables, lake = open_lake(spark, data_dir, lake_dir)
    batch = DailyBatch(
        tables, tables, lake, policy, Thresholds(large_order, high_value)
    )
    days = resolve_days(day, tables.orders)
    batch.bring_up_to_date("exceptions", days)
    batch.run(days, only=["exceptions"])
    return cast_money_to_double(lake.exceptions.read(days).drop("order_value"))


EXCEPTION_CHECK_SQL = f"""
WITH {DEMAND_CTES}
SELECT batch_date, sku, 'LARGE_ORDER' AS type, 'WARNING' AS severity, product_name,
       qty AS quantity, NULL::DOUBLE AS value, NULL::BIGINT AS current_stock,
       NULL::BIGINT AS safety_stock, format('Commande volumineuse: {{:,}} unités', qty) AS message
FROM demand WHERE qty > 1000
UNION ALL
SELECT batch_date, sku, 'HIGH_VALUE', 'WARNING', product_name, NULL, worth::DOUBLE, NULL, NULL,
       format('Valeur élevée: {{:,.2f}} MAD', worth::DOUBLE)
FROM demand WHERE worth > 50000
UNION ALL
SELECT batch_date, sku, 'STOCK_OUT', 'CRITICAL', product_name, NULL, NULL, on_hand, NULL,
       format('Rupture de stock: {{:,}} unités', on_hand)
FROM demand WHERE on_hand < 0
UNION ALL
SELECT batch_date, sku, 'LOW_STOCK', 'WARNING', product_name, NULL, NULL, on_hand, safety,
       format('Stock bas: {{:,}} unités (sécurité: {{:,}})', on_hand, safety)
FROM demand WHERE on_hand > 0 AND on_hand < safety / 2"""


def fallback_net_demand(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute net demand even if the product master is unavailable.

    Uses the product master stored in the lake. If it cannot be read (e.g. in a new lake), warns and
    falls back to placeholder products.
    """
    tables, lake = open_lake(spark, data_dir, lake_dir)
    demand, _ = stages.compute_demand_with_fallback(
        load_daily_sales(tables), tables.stock, lake.masters
    )
    return cast_money_to_double(demand).select(
        "batch_date",
        "sku",
        "product_name",
        "category",
        "supplier_id",
        "daily_demand",
        "current_stock",
        "final_order_qty",
        "order_value",
    )


FALLBACK_NET_DEMAND_SQL = f"""
WITH {SALES_CTES}, {STOCK_CTE},
named AS (
    SELECT batch_date, sku,
           'Produit ' || (row_number() OVER (PARTITION BY batch_date
                                             ORDER BY daily_demand DESC, sku) - 1) AS product_name,
           'Catégorie A' AS category, 'SUP_001' AS supplier_id, daily_demand,
           coalesce(stock.current_stock, 0) AS current_stock
    FROM sales LEFT JOIN stock USING (batch_date, sku)
    WHERE batch_date IN (SELECT batch_date FROM stock_snapshots))
SELECT *, (floor((daily_demand - current_stock + 50) / 10 + 0.5) * 10)::BIGINT AS final_order_qty,
       final_order_qty::DOUBLE * 100 AS order_value
FROM named WHERE final_order_qty > 0"""


def fallback_supplier_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build supplier order lines even if the supplier master is unavailable.

    Supplier names and pack rules come from the master tables in the lake. If they cannot be read
    (e.g. in a new lake), warns and falls back to placeholder values.
    """
    tables, lake = open_lake(spark, data_dir, lake_dir)
    drafts, _ = stages.build_drafts_with_fallback(
        materialize(load_demand(tables)), lake.masters
    )
    return cast_money_to_double(ordering.filter_placeable_lines(drafts)).select(
        "batch_date",
        "supplier_id",
        "supplier_name",
        "sku",
        "quantity_ordered",
        "line_total",
        "pack_size",
        "moq",
        "unit_of_measure",
    )


FALLBACK_SUPPLIER_ORDERS_SQL = f"""
WITH {DEMAND_CTES},
sorted AS (
    SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY worth DESC, sku) AS place
    FROM demand),
firsts AS (
    SELECT *, min(place) OVER (PARTITION BY batch_date, supplier_id) AS first_place FROM sorted)
SELECT batch_date, supplier_id,
       'Fournisseur ' || (dense_rank() OVER (PARTITION BY batch_date ORDER BY first_place) - 1)
           AS supplier_name,
       sku, qty AS quantity_ordered, worth::DOUBLE AS line_total, 1 AS pack_size, 1 AS moq,
       'pièce' AS unit_of_measure
FROM firsts QUALIFY supplier_id IS NOT NULL"""


def _run_single_stage(
    batch: DailyBatch, stage: str, day: str | date | None, *sources: DataFrame
) -> list[date]:
    """Refresh upstream stages, then run ``stage`` for ``day`` or for all days in ``sources``.

    Returns the days processed.
    """
    days = resolve_days(day, *sources)
    batch.bring_up_to_date(stage, days)
    batch.run(days, only=[stage])
    if day is not None:
        batch.require(stage, days[0])
    return days

"""Jobs that report how input changes affect supplier orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import aggregate, demand, ordering
from stockwright.operators.lines import sold_lines
from stockwright.plans import stages
from stockwright.plans.batch import DailyBatch
from stockwright.plans.common import DEMAND_CTES, load_daily_sales
from stockwright.plans.ingest import ORDER_FILE_CTES, ingest_order_files
from stockwright.plans.master_data import PRODUCT_FEED_UPSERT_SQL, product_feed_upsert
from stockwright.session import run_concurrently
from stockwright.sources import raw_files
from stockwright.sources.day_table import collect_distinct_days
from stockwright.sources.lake import open_lake
from stockwright.sources.storage import materialize
from stockwright.sources.tables import Tables


def _build_order_lines(
    sales: DataFrame, products: DataFrame, tables: Tables
) -> DataFrame:
    demand_df = demand.apply_order_policy(
        demand.compute_net_demand(sales, tables.stock, products)
    )
    return ordering.filter_placeable_lines(
        ordering.build_draft_lines(demand_df, products, tables.suppliers)
    )


def master_change_impact(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the product feed into the master and return the order lines that change.

    A line may be added, removed, moved to another supplier, or changed in quantity or value. The
    previous master version stays readable, and no order files are modified.
    """
    tables, lake = open_lake(spark, data_dir, lake_dir)
    old_products = tables.products
    sales, _ = run_concurrently(
        spark,
        lambda: materialize(load_daily_sales(tables)),
        lambda: product_feed_upsert(spark, data_dir, lake.root),
    )
    new_products = lake.masters.read("products")
    return ordering.diff_order_lines(
        *(_build_order_lines(sales, df, tables) for df in (old_products, new_products))
    )


MASTER_CHANGE_IMPACT_SQL = f"""
WITH {DEMAND_CTES},
merged AS ({PRODUCT_FEED_UPSERT_SQL}),
renewed AS (
    SELECT batch_date, sku, m.supplier_id,
           (floor((daily_demand - on_hand + m.safety_stock_qty) / 10 + 0.5) * 10)::BIGINT AS qty,
           qty * m.unit_price AS worth
    FROM needs JOIN merged m USING (sku) JOIN suppliers s ON s.supplier_id = m.supplier_id
    WHERE s.is_active AND qty > 0)
SELECT batch_date, sku, o.supplier_id AS old_supplier_id, n.supplier_id AS new_supplier_id,
       coalesce(o.qty, 0) AS old_quantity, coalesce(n.qty, 0) AS new_quantity,
       coalesce(o.worth, 0)::DECIMAL(28, 2) AS old_value,
       coalesce(n.worth, 0)::DECIMAL(28, 2) AS new_value
FROM placed o FULL JOIN renewed n USING (batch_date, sku)
WHERE old_supplier_id IS DISTINCT FROM new_supplier_id OR old_quantity <> new_quantity
   OR old_value <> new_value"""


def supplier_order_amendments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the lines each supplier should add, change or cancel after store orders are resent.

    Days with stock counts but no supplier orders are first backfilled from the order table. Those
    with a valid order file are then recomputed from their valid files alone, and compared with
    the files already sent. Sent files are not modified; the amendments overwrite earlier ones.
    """
    tables, lake = open_lake(spark, data_dir, lake_dir)
    batch = DailyBatch(tables, tables, lake)
    files = tables.order_files
    stock_days = set(collect_distinct_days(tables.stock))
    file_days = collect_distinct_days(files)

    def backfill_orders() -> None:
        pending_days = sorted(
            day for day in stock_days if not batch.log.was_done("orders", day)
        )
        batch.bring_up_to_date("orders", pending_days)
        batch.run(pending_days, only=["orders"], resume=True)

    _, valid_files = run_concurrently(
        spark, backfill_orders, lambda: ingest_order_files(lake, files, file_days)
    )
    days = sorted(stock_days.intersection(collect_distinct_days(valid_files)))
    sales = aggregate.aggregate_daily_sales(
        sold_lines(raw_files.get_valid_orders(valid_files))
    )
    new_lines = _build_order_lines(sales, tables.products, tables)
    amendments = materialize(
        ordering.build_amendments(stages.read_sent_lines(lake, days), new_lines)
    )
    lake.order_amendments.replace_days(
        stages.repartition_by_order(amendments, "sku"), days
    )
    return amendments


SUPPLIER_ORDER_AMENDMENTS_SQL = f"""
WITH {DEMAND_CTES}, {ORDER_FILE_CTES},
resold AS (
    SELECT batch_date, sku, coalesce(sum(quantity), 0) AS units FROM file_lines
    WHERE order_date = strftime(batch_date, '%Y-%m-%d') GROUP BY ALL),
compared AS (
    SELECT batch_date, sku, p.supplier_id, p.unit_price, coalesce(qty, 0) AS sent_quantity,
           greatest(floor((units - coalesce(current_stock, 0) + safety_stock_qty) / 10 + 0.5) * 10,
                    0)::BIGINT AS new_quantity
    FROM (SELECT batch_date, sku, qty FROM placed) FULL JOIN resold USING (batch_date, sku)
    LEFT JOIN stock USING (batch_date, sku) JOIN products p USING (sku)
    JOIN suppliers s ON s.supplier_id = p.supplier_id
    WHERE s.is_active AND batch_date IN (SELECT batch_date FROM good_files)
      AND batch_date IN (SELECT batch_date FROM stock_snapshots))
SELECT batch_date, supplier_id, sku,
       CASE 0 WHEN sent_quantity THEN 'ADD' WHEN new_quantity THEN 'CANCEL' ELSE 'CHANGE' END
           AS action,
       sent_quantity, new_quantity,
       ((new_quantity - sent_quantity) * unit_price)::DECIMAL(28, 2) AS value_change
FROM compared WHERE sent_quantity <> new_quantity"""

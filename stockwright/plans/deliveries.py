"""Purchase ledger jobs covering open orders, late deliveries and supplier performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import purchasing
from stockwright.plans.common import DEMAND_CTES, load_needs
from stockwright.sources.tables import Tables


def net_demand_with_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract open purchase orders from net demand to avoid reordering goods in transit."""
    tables = Tables(spark, data_dir)
    return purchasing.subtract_open_orders(load_needs(tables), tables.purchase_lines)


NET_DEMAND_WITH_OPEN_ORDERS_SQL = f"""
WITH {DEMAND_CTES},
covered AS (
    SELECT batch_date, n.sku, need AS gross_need,
           coalesce(sum(quantity_ordered), 0)::BIGINT AS open_qty
    FROM needs n LEFT JOIN purchase_lines p
      ON p.sku = n.sku AND p.order_date < batch_date
     AND coalesce(p.received_date, 'infinity') >= batch_date
    WHERE need > 0 GROUP BY ALL)
SELECT *, greatest(gross_need - open_qty, 0) AS net_demand,
       (floor(net_demand / 10 + 0.5) * 10)::BIGINT AS final_order_qty
FROM covered"""


def late_delivery_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchase lines that arrived after the supplier's lead time or are still overdue."""
    tables = Tables(spark, data_dir)
    return purchasing.find_late_deliveries(tables.purchase_lines, tables.suppliers)


LATE_DELIVERY_EXCEPTIONS_SQL = """
WITH due AS (
    SELECT *, order_date + lead_time_days AS due_date,
           (SELECT max(order_date) FROM purchase_lines) AS today
    FROM purchase_lines JOIN suppliers USING (supplier_id))
SELECT line_id, supplier_id, sku, due_date, 'OVERDUE' AS type, (today - due_date)::INT AS days_late,
       quantity_ordered::BIGINT AS missing_qty
FROM due WHERE received_date IS NULL AND due_date < today
UNION ALL
SELECT line_id, supplier_id, sku, due_date, 'RECEIVED_LATE', (received_date - due_date)::INT,
       if(received_qty IS NULL, NULL, greatest(quantity_ordered::BIGINT - received_qty, 0))
FROM due WHERE received_date > due_date"""


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's on-time rate, fill rate and actual lead time."""
    tables = Tables(spark, data_dir)
    return purchasing.build_supplier_scorecard(tables.purchase_lines, tables.suppliers)


SUPPLIER_SCORECARD_SQL = """
WITH ledger AS (
    SELECT *, if(received_date >= order_date, received_date - order_date, NULL) AS took
    FROM suppliers LEFT JOIN purchase_lines USING (supplier_id))
SELECT supplier_id, count(line_id) AS line_count,
       count(line_id) - count(received_date) AS open_lines,
       coalesce(sum(line_total), 0)::DECIMAL(28, 2) AS spend,
       avg((took <= lead_time_days)::INT) AS on_time_rate, median(took)::DOUBLE AS median_lead_days,
       sum(received_qty) FILTER (took IS NOT NULL) / nullif(
           sum(quantity_ordered) FILTER (took IS NOT NULL AND received_qty IS NOT NULL), 0)
           AS fill_rate
FROM ledger GROUP BY supplier_id"""


def purchase_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit issued purchase lines for calculation errors and supplier rule violations."""
    tables = Tables(spark, data_dir)
    return purchasing.audit_purchase_lines(tables.purchase_lines, tables.products)


PURCHASE_LINE_AUDIT_SQL = """
WITH ledger AS (
    SELECT *, row_number() OVER (
        PARTITION BY supplier_id, order_date, warehouse_id, sku, quantity_ordered
        ORDER BY line_id) AS entry
    FROM purchase_lines),
findings AS (
    SELECT line_id, unnest([
               if(line_total <> quantity_ordered::BIGINT * l.unit_price, 'WRONG_TOTAL', NULL),
               if(received_date < order_date, 'RECEIVED_BEFORE_ORDER', NULL),
               if(entry > 1, 'DUPLICATE', NULL), if(p.sku IS NULL, 'UNKNOWN_SKU', NULL),
               if(quantity_ordered % greatest(pack_size, 1) <> 0, 'OFF_PACK', NULL),
               if(quantity_ordered < moq, 'BELOW_MOQ', NULL),
               if(l.unit_price <> p.unit_price, 'OFF_LIST_PRICE', NULL),
               if(l.supplier_id <> p.supplier_id, 'OTHER_SUPPLIER', NULL)]) AS finding,
           l.supplier_id, l.sku
    FROM ledger l LEFT JOIN products p ON p.sku = l.sku)
SELECT * FROM findings WHERE finding IS NOT NULL"""

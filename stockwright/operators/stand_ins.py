"""Fallback master data, so that orders can still be drafted when a master table is unavailable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, format_string, lit, row_number, struct

from stockwright.operators import demand, ordering
from stockwright.operators.ranking import with_row_number

# Defaults for every product and supplier when its master table cannot be read.
PRODUCT_NAME_TEMPLATE = "Produit %s"
PRODUCT_DEFAULTS = {
    "category": "Catégorie A",
    "supplier_id": "SUP_001",
    "unit_price": demand.DEFAULT_UNIT_PRICE,
    "safety_stock_qty": demand.DEFAULT_SAFETY_STOCK,
}
SUPPLIER_NAME_TEMPLATE = "Fournisseur %s"
DEFAULT_PACK_RULES = {
    "pack_size": 1,
    "moq": 1,
    "unit_of_measure": ordering.DEFAULT_UNIT,
}


def compute_needs(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute net demand like ``demand.compute_net_demand``, without a product master.

    Placeholder product names number each day's SKUs by units sold.
    """
    ranked = with_row_number(sales, ["batch_date"], [desc("daily_demand"), "sku"])
    defaults = {
        name: lit(value)
        for name, value in (PRODUCT_DEFAULTS | DEFAULT_PACK_RULES).items()
    }
    defaults["product_name"] = format_string(PRODUCT_NAME_TEMPLATE, col("position") - 1)
    return demand.with_net_demand(
        demand.compute_stock_positions(ranked, stock).withColumns(defaults)
    )


def draft_lines(demand_df: DataFrame) -> DataFrame:
    """Build draft lines like ``ordering.build_draft_lines``, without master data.

    Every referenced supplier gets an order. Each day's suppliers are numbered from 0 by their
    highest-value line. Unknown products share a number but have no supplier to order from.
    """
    top_line = F.min(struct(-col("order_value"), "sku")).alias("top_line")
    index = row_number().over(Window.partitionBy("batch_date").orderBy("top_line")) - 1
    suppliers = (
        demand_df.groupBy(*ordering.ORDER_KEY)
        .agg(top_line)
        .select(
            *ordering.ORDER_KEY,
            format_string(SUPPLIER_NAME_TEMPLATE, index).alias("supplier_name"),
        )
    )
    pack_rules = {name: lit(value) for name, value in DEFAULT_PACK_RULES.items()}
    lines = demand_df.join(suppliers, ordering.ORDER_KEY).withColumns(pack_rules)
    return ordering.to_draft_lines(lines.withColumn("reason", lit(None).cast("string")))

"""Flatten nested orders into order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, posexplode

from stockwright.functions.dates import matches_iso_date


def order_lines(orders: DataFrame, missing_sku: str | None = "") -> DataFrame:
    """Explode orders into one row per item, with the header columns and a 1-based ``line_no``.

    The SKU is ``sku``, falling back to the legacy ``product_id`` and then to ``missing_sku``. An
    order without items produces no rows, and a null item produces a line of nulls.
    """
    header_columns = [name for name in orders.columns if name != "items"]
    # Exploding the structs would read every item field. One array per field allows nested
    # column pruning, so the scan reads only the fields used downstream.
    item_arrays = orders.select(
        *header_columns,
        "items.sku",
        "items.product_id",
        "items.quantity",
        "items.unit_price",
    )
    item_index = col("slot")
    return item_arrays.select("*", posexplode("sku").alias("slot", "code")).select(
        *header_columns,
        (item_index + 1).alias("line_no"),
        coalesce("code", get("product_id", item_index), lit(missing_sku)).alias("sku"),
        get("quantity", item_index).alias("quantity"),
        get("unit_price", item_index).alias("unit_price"),
    )


def is_on_time() -> Column:
    """Return whether an order's ``order_date`` matches its ``batch_date``."""
    return matches_iso_date(col("order_date"), col("batch_date"))


def sold_lines(orders: DataFrame) -> DataFrame:
    """Return the lines that count as daily sales: those whose order date matches the batch date."""
    return order_lines(orders.filter(is_on_time()))


def line_value() -> Column:
    """Return the amount paid for a line: quantity times unit price."""
    return col("quantity") * col("unit_price")

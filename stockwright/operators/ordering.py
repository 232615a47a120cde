"""Build supplier order lines, manifests and documents from demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    date_add,
    lit,
    sort_array,
    struct,
    to_json,
    translate,
)

from stockwright.functions.labels import first_matching_label, is_true
from stockwright.functions.quantities import clip_lower, ceil_div, zero_if_null
from stockwright.operators.demand import pack_rule_or_default
from stockwright.operators.documents import build_document_lines
from stockwright.schemas import MONEY_TYPE

CURRENCY = "MAD"
# Unit of measure printed on an order line whose product is inactive or has no unit.
DEFAULT_UNIT = "pièce"

ORDER_KEY = ["batch_date", "supplier_id"]
_SUPPLIER_HEADER_COLUMNS = (
    "supplier_name",
    "contact_email",
    "contact_phone",
    "lead_time_days",
)


def filter_active(master: DataFrame) -> DataFrame:
    """Return the master rows where ``is_active`` is true, treating null as inactive."""
    return master.filter(col("is_active"))


def join_active_suppliers(
    demand: DataFrame, suppliers: DataFrame, *supplier_columns: str
) -> DataFrame:
    """Inner join demand to active suppliers, adding the given supplier columns."""
    return demand.join(
        filter_active(suppliers).select("supplier_id", *supplier_columns), "supplier_id"
    )


def to_draft_lines(demand_with_rules: DataFrame) -> DataFrame:
    """Project demand enriched with supplier name, pack rules and reason to the draft line schema."""
    return demand_with_rules.select(
        *ORDER_KEY,
        "supplier_name",
        "sku",
        "product_name",
        "category",
        col("final_order_qty").alias("quantity_ordered"),
        "pack_size",
        "moq",
        "unit_price",
        col("order_value").alias("line_total"),
        "unit_of_measure",
        "reason",
    )


def build_draft_lines(
    demand: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Build an order line for every demand row, with a ``reason`` if it cannot be placed.

    Pack rules are included for display only and do not affect quantities.
    """
    rules = products.select("sku", "is_active", "pack_size", "moq", "unit_of_measure")
    lines = _with_unplaced_reason(demand.drop("pack_size", "moq"), suppliers).join(
        rules, "sku", "left"
    )
    defaults = {"pack_size": 1, "moq": 1, "unit_of_measure": DEFAULT_UNIT}
    return to_draft_lines(
        lines.withColumns(
            {
                rule: pack_rule_or_default(rule, default)
                for rule, default in defaults.items()
            }
        )
    )


def filter_placeable_lines(drafts: DataFrame) -> DataFrame:
    """Return the draft lines that can be sent to a supplier."""
    return drafts.filter(col("reason").isNull()).drop("reason")


def order_file_name() -> Column:
    """Return the CSV file name for a supplier order."""
    safe_name = translate("supplier_name", " /", "__")
    stem = concat_ws("_", lit("ORDER"), "supplier_id", safe_name, "batch_date")
    return concat(stem, lit(".csv"))


def build_manifest(order_lines: DataFrame) -> DataFrame:
    """Return one row per supplier order, with its file name, product count, quantity and value."""
    orders = order_lines.groupBy(*ORDER_KEY, "supplier_name")
    return _to_manifest_rows(
        orders.agg(*_order_size_aggregates("quantity_ordered", "line_total"))
    )


def build_manifest_from_demand(demand: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Build the same manifest as ``build_manifest`` directly from demand rows."""
    orders = demand.groupBy(*ORDER_KEY).agg(
        *_order_size_aggregates("final_order_qty", "order_value")
    )
    return _to_manifest_rows(join_active_suppliers(orders, suppliers, "supplier_name"))


def compute_order_totals(order_manifest: DataFrame) -> DataFrame:
    """Compute the daily supplier order count, line count, total quantity and total value."""
    return order_manifest.groupBy("batch_date").agg(
        count("*").alias("order_count"),
        F.sum("product_count").alias("line_count"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_value").alias("total_value"),
    )


def with_supplier_details(demand: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Inner join demand to active suppliers, adding the purchase order header columns."""
    return join_active_suppliers(demand, suppliers, *_SUPPLIER_HEADER_COLUMNS)


def order_documents(lines: DataFrame) -> DataFrame:
    """Nest ``with_supplier_details`` lines into one purchase order per day and supplier.

    Items are sorted by SKU. A document holds at most one item for each of its supplier's products.
    """
    orders = lines.groupBy(
        col("batch_date").alias("order_date"), "supplier_id", *_SUPPLIER_HEADER_COLUMNS
    )
    return orders.agg(
        sort_array(collect_list(_order_item_struct())).alias("items"),
        _order_summary_struct(),
    )


def render_order_documents(lines: DataFrame) -> DataFrame:
    """Render the same documents as ``order_documents`` to JSON using ``build_document_lines``."""
    supplier_fields = (any_value(name).alias(name) for name in _SUPPLIER_HEADER_COLUMNS)
    header = struct(
        col("batch_date").alias("order_date"),
        "supplier_id",
        *supplier_fields,
        _order_summary_struct(),
    )
    header, item = (
        to_json(part, {"ignoreNullFields": "false"})
        for part in (header, _order_item_struct())
    )
    return build_document_lines(lines, ORDER_KEY, header, "items", item, ["sku"])


def find_unplaced_demand(demand: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return the demand rows excluded from supplier orders, each with the reason."""
    unplaced = _with_unplaced_reason(demand, suppliers).filter(
        col("reason").isNotNull()
    )
    return unplaced.select(
        "batch_date",
        "sku",
        "supplier_id",
        "reason",
        col("final_order_qty").alias("quantity"),
        col("order_value").alias("value"),
    )


def summarize_skipped_suppliers(drafts: DataFrame) -> DataFrame:
    """Aggregate unplaced lines per day for each supplier that has demand but receives no order."""
    unplaced = drafts.dropna(subset=["supplier_id", "reason"])
    return unplaced.groupBy(*ORDER_KEY, "reason").agg(
        *_order_size_aggregates("quantity_ordered", "line_total")
    )


def diff_order_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the old and new supplier, quantity and value for each day and SKU whose line differs.

    If one side has no line, its supplier is null and its quantity and value are 0.
    """
    join_keys = ["batch_date", "sku"]
    line = struct("supplier_id", "quantity_ordered", "line_total")
    before = old.select(*join_keys, line.alias("old"))
    after = new.select(*join_keys, line.alias("new"))
    joined = before.join(after, join_keys, "full")
    sides = ("old", "new")
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        *join_keys,
        *(col(f"{side}.supplier_id").alias(f"{side}_supplier_id") for side in sides),
        *(
            zero_if_null(f"{side}.quantity_ordered").alias(f"{side}_quantity")
            for side in sides
        ),
        *(
            zero_if_null(f"{side}.line_total").cast(MONEY_TYPE).alias(f"{side}_value")
            for side in sides
        ),
    )


def build_amendments(sent: DataFrame, new: DataFrame) -> DataFrame:
    """Build each supplier's ADD, CHANGE and CANCEL amendments by comparing sent and new lines."""
    join_keys = [*ORDER_KEY, "sku"]
    value_columns = ("quantity_ordered", "line_total")
    before = sent.select(*join_keys, *value_columns).toDF(
        *join_keys, "sent_quantity", "sent_value"
    )
    after = new.select(*join_keys, *value_columns).toDF(
        *join_keys, "new_quantity", "new_value"
    )
    sent_qty = zero_if_null("sent_quantity")
    new_qty = zero_if_null("new_quantity")
    changed = before.join(after, join_keys, "full").filter(sent_qty != new_qty)
    return changed.select(
        *join_keys,
        first_matching_label(
            {"ADD": sent_qty == 0, "CANCEL": new_qty == 0}, otherwise="CHANGE"
        ).alias("action"),
        sent_qty.alias("sent_quantity"),
        new_qty.alias("new_quantity"),
        (zero_if_null("new_value") - zero_if_null("sent_value"))
        .cast(MONEY_TYPE)
        .alias("value_change"),
    )


def compute_order_values(demand: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return each order's exact value and its supplier's minimum order value (0 if unset)."""
    orders = demand.groupBy(*ORDER_KEY).agg(
        count("*").alias("product_count"),
        F.sum("order_value").cast(MONEY_TYPE).alias("order_value"),
    )
    return join_active_suppliers(orders, suppliers, "min_order_value").select(
        *orders.columns,
        zero_if_null("min_order_value").cast("decimal(10,2)").alias("min_order_value"),
    )


def find_orders_below_minimum(demand: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return the orders below their supplier's minimum order value, with the ``shortfall``."""
    shortfall = col("min_order_value") - col("order_value")
    below_minimum = compute_order_values(demand, suppliers).filter(shortfall > 0)
    return below_minimum.withColumn("shortfall", shortfall.cast(MONEY_TYPE))


def build_delivery_calendar(
    demand: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Aggregate expected deliveries by delivery date and category."""
    packs = ceil_div(col("final_order_qty"), clip_lower("units_per_pack", 1))
    shipments = (
        demand.join(
            products.select("sku", col("pack_size").alias("units_per_pack")), "sku"
        )
        .groupBy(*ORDER_KEY, "category")
        .agg(
            count("*").alias("line_count"),
            F.sum("final_order_qty").alias("total_quantity"),
            F.sum(packs).alias("total_packs"),
        )
    )
    delivery_date = date_add("batch_date", "lead_time_days").alias("delivery_date")
    sums = (
        F.sum(name).alias(name)
        for name in ("line_count", "total_quantity", "total_packs")
    )
    deliveries = join_active_suppliers(shipments, suppliers, "lead_time_days").groupBy(
        delivery_date, "category"
    )
    return deliveries.agg(count_distinct("supplier_id").alias("supplier_count"), *sums)


def _with_unplaced_reason(demand: DataFrame, suppliers: DataFrame) -> DataFrame:
    supplier_lookup = suppliers.select(
        "supplier_id", "supplier_name", is_true("is_active").alias("takes")
    )
    reasons = {
        "UNKNOWN_PRODUCT": col("supplier_id").isNull(),
        "UNKNOWN_SUPPLIER": col("takes").isNull(),
        "INACTIVE_SUPPLIER": ~col("takes"),
    }
    return demand.join(supplier_lookup, "supplier_id", "left").withColumn(
        "reason", first_matching_label(reasons)
    )


def _order_item_struct() -> Column:
    return struct(
        "sku",
        "product_name",
        "category",
        col("final_order_qty").alias("quantity_ordered"),
        col("unit_price").cast("double").alias("unit_price"),
        "pack_size",
        col("order_value").cast("double").alias("total_price"),
    )


def _order_summary_struct() -> Column:
    return struct(
        count("*").alias("total_items"),
        F.sum("final_order_qty").alias("total_quantity"),
        F.sum("order_value").cast("double").alias("total_value"),
        lit(CURRENCY).alias("currency"),
    ).alias("summary")


def _order_size_aggregates(quantity_column: str, value_column: str) -> list[Column]:
    return [
        count("*").alias("product_count"),
        F.sum(quantity_column).alias("total_quantity"),
        F.sum(value_column).alias("total_value"),
    ]


def _to_manifest_rows(orders: DataFrame) -> DataFrame:
    metric_columns = ("product_count", "total_quantity", "total_value")
    return orders.select(
        *ORDER_KEY,
        "supplier_name",
        order_file_name().alias("file_name"),
        *metric_columns,
    )

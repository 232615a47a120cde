"""Master data maintenance: primary key, not-null and length constraints, and column defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lead,
    lit,
    localtimestamp,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from stockwright.functions.labels import all_matching_labels, first_matching_label
from stockwright.functions.quantities import clip_lower
from stockwright.operators.ordering import filter_active
from stockwright.operators.ranking import with_range_blocks, top_n_per_group


@dataclass(frozen=True)
class Constraints:
    key: str
    required: tuple[str, ...]
    max_length: Mapping[str, int]
    defaults: Mapping[str, object]


# Master table constraints: primary keys, required columns, maximum lengths and column defaults.
SUPPLIER_CONSTRAINTS = Constraints(
    key="supplier_id",
    required=("supplier_id", "supplier_name"),
    max_length={
        "supplier_id": 50,
        "supplier_name": 200,
        "contact_email": 100,
        "contact_phone": 20,
    },
    defaults={"lead_time_days": 2, "min_order_value": 0, "is_active": True},
)
PRODUCT_CONSTRAINTS = Constraints(
    key="sku",
    required=("sku", "product_name", "category", "supplier_id", "unit_price"),
    max_length={
        "sku": 50,
        "product_name": 200,
        "category": 100,
        "supplier_id": 50,
        "unit_of_measure": 20,
    },
    defaults={
        "pack_size": 1,
        "moq": 1,
        "unit_of_measure": "piece",
        "safety_stock_qty": 100,
        "is_active": True,
    },
)

# Safety stock in units by product category; any other category gets the column's default.
SAFETY_STOCK_BY_CATEGORY = {
    "PRODUITS_LAITIERS": 100,
    "BISCUITERIE": 200,
    "EPICERIE": 150,
    "CONSERVES": 300,
    "BOISSONS": 120,
    "HYGIENE": 180,
    "CONFISERIE": 150,
}

LOADED = "LOADED"


def with_defaults(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Fill nulls with the column defaults."""
    return df.withColumns(
        {
            name: coalesce(name, _default_value(df, constraints, name))
            for name in constraints.defaults
        }
    )


def with_load_outcome(
    feed: DataFrame, constraints: Constraints, suppliers: DataFrame | None = None
) -> DataFrame:
    """Add the ``outcome`` of inserting each feed row, in ``feed_id`` order, into an empty master table.

    Pass ``suppliers`` to validate ``supplier_id`` as a foreign key.
    """
    key = constraints.key
    validated = _with_validation_error(
        feed, constraints.required, constraints.max_length, suppliers
    )
    valid_rows = validated.filter(col("fault").isNull())
    first_per_key = valid_rows.groupBy(key).agg(F.min("feed_id").alias("feed_id"))
    # Join on the unique feed_id to avoid skew from heavily duplicated keys.
    flagged = validated.join(
        first_per_key.select("feed_id", lit(LOADED).alias("first")), "feed_id", "left"
    )
    outcome = coalesce("fault", "first", lit("DUPLICATE_KEY"))
    return flagged.select(*feed.columns, outcome.alias("outcome"))


def build_master_rows(feed_rows: DataFrame, constraints: Constraints) -> DataFrame:
    """Convert accepted feed rows to master rows, filling in defaults and adding ``created_at``."""
    rows = with_defaults(feed_rows, constraints).drop(
        "feed_id", "changed_at", "outcome"
    )
    return rows.withColumn("created_at", localtimestamp())


def find_missing_suppliers(suppliers: DataFrame, feed: DataFrame) -> DataFrame:
    """Build a master row for each missing supplier from its first feed row with all required values."""
    valid_rows = feed.dropna(subset=list(SUPPLIER_CONSTRAINTS.required))
    deduplicated = top_n_per_group(valid_rows, ["supplier_id"], ["feed_id"], 1)
    missing = deduplicated.join(suppliers, "supplier_id", "left_anti")
    return build_master_rows(missing, SUPPLIER_CONSTRAINTS).select(*suppliers.columns)


def validate_product_changes(feed: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add each product change's validation error as ``fault``, which is null for valid changes."""
    max_length = {"product_name": PRODUCT_CONSTRAINTS.max_length["product_name"]}
    return _with_validation_error(
        feed, (*PRODUCT_CONSTRAINTS.required, "changed_at"), max_length, suppliers
    )


def merge_product_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each SKU's latest valid change into the product master and add the ``action`` taken.

    Nulls in a change keep the existing values on update and take the defaults on insert.
    """
    latest = top_n_per_group(changes, ["sku"], [desc("changed_at"), desc("feed_id")], 1)
    joined = products.select("sku", struct("*").alias("old")).join(
        latest.select("sku", struct("*").alias("new")), "sku", "full"
    )
    old, new = col("old"), col("new")

    def merge_column(name: str) -> Column:
        fallback = when(
            old.isNull(), _default_value(products, PRODUCT_CONSTRAINTS, name)
        ).otherwise(old[name])
        return coalesce(new[name], fallback) if name in changes.columns else fallback

    action = first_matching_label(
        {"KEPT": new.isNull(), "INSERTED": old.isNull()}, otherwise="UPDATED"
    )
    merged_columns = (
        merge_column(name).alias(name) for name in products.columns if name != "sku"
    )
    return joined.select("sku", *merged_columns, action.alias("action"))


def with_safety_stock_column(products: DataFrame) -> DataFrame:
    """Add ``safety_stock_qty`` with its default value if the column is missing."""
    if "safety_stock_qty" in products.columns:
        return products
    return products.withColumn(
        "safety_stock_qty", lit(PRODUCT_CONSTRAINTS.defaults["safety_stock_qty"])
    )


def safety_stock_by_category() -> Column:
    """Return the safety stock for a product's category, or the default for an unlisted category."""
    category = col("category")
    cases = (
        when(category == name, units)
        for name, units in SAFETY_STOCK_BY_CATEGORY.items()
    )
    return coalesce(*cases, lit(PRODUCT_CONSTRAINTS.defaults["safety_stock_qty"]))


def get_product_details(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return active products with their supplier's name and terms, even if the supplier is inactive."""
    supplier_columns = ("supplier_name", "lead_time_days", "min_order_value")
    active_products = filter_active(products).drop("is_active", "created_at")
    joined = active_products.join(
        suppliers.select("supplier_id", *supplier_columns), "supplier_id"
    )
    return joined.select(*active_products.columns, *supplier_columns)


def find_product_conflicts(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return a ``finding`` for each active product attribute that would cause a wrong or dropped order."""
    pack_size = col("pack_size")
    findings = {
        "NO_ACTIVE_SUPPLIER": col("supplied").isNull(),
        "NO_PRICE": col("unit_price") <= 0,
        "NO_PACK_SIZE": pack_size < 1,
        "MOQ_OFF_PACK": col("moq") % clip_lower(pack_size, 1) > 0,
        "NEGATIVE_SAFETY_STOCK": col("safety_stock_qty") < 0,
    }
    active_suppliers = filter_active(suppliers).select(
        "supplier_id", lit(True).alias("supplied")
    )
    active_products = filter_active(products).join(
        active_suppliers, "supplier_id", "left"
    )
    return active_products.select(
        "sku", explode(all_matching_labels(findings)).alias("finding")
    )


def find_stock_limit_conflicts(limits: DataFrame) -> DataFrame:
    """Return a ``finding`` for each violation of safety stock <= reorder point <= maximum stock."""
    findings = {
        "REORDER_BELOW_SAFETY": col("reorder_point") < col("safety_stock_qty"),
        "MAXIMUM_BELOW_REORDER": col("max_stock_qty") < col("reorder_point"),
    }
    return limits.select(
        "sku", "warehouse_id", explode(all_matching_labels(findings)).alias("finding")
    )


def build_price_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 list price history per SKU, with no gaps or overlaps between versions.

    For changes with the same timestamp, the highest ``feed_id`` is kept. To avoid sorting a
    SKU's history in one task, it is range-partitioned into blocks. One summary row per block
    propagates the price, version count and next change across block boundaries.
    """
    price = col("unit_price")
    changed_at = col("changed_at")
    deduplicated = (
        feed.dropna(subset=["sku", "unit_price", "changed_at"])
        .groupBy("sku", changed_at)
        .agg(max_by(price, "feed_id").alias("unit_price"))
    )
    block_window = Window.partitionBy("sku", "_block").orderBy(changed_at)
    candidate_changes = (
        with_range_blocks(deduplicated, ["sku", changed_at])
        .withColumn("earlier", lag(price).over(block_window))
        .filter(~price.eqNullSafe(col("earlier")))
    )
    sku_window = Window.partitionBy("sku").orderBy("_block")
    matches_previous_block = col("opening").eqNullSafe(lag("closing").over(sku_window))
    block_summaries = (
        candidate_changes.groupBy("sku", "_block")
        .agg(
            min_by(price, changed_at).alias("opening"),
            max_by(price, changed_at).alias("closing"),
            count("*").alias("steps"),
            F.min(changed_at).alias("first_step"),
            F.min(when(col("earlier").isNotNull(), changed_at)).alias("second_step"),
        )
        .withColumn("carried", matches_previous_block)
        .withColumn("changes", col("steps") - col("carried").cast("int"))
        .filter(col("changes") > 0)
    )
    first_change = when(col("carried"), col("second_step")).otherwise(col("first_step"))
    block_boundaries = block_summaries.select(
        "sku",
        "_block",
        "carried",
        (F.sum("changes").over(sku_window) - col("changes")).alias("versions_before"),
        lead(first_change).over(sku_window).alias("next_change"),
    )
    is_change = col("earlier").isNotNull() | ~col("carried")
    changes = candidate_changes.join(block_boundaries, ["sku", "_block"]).filter(
        is_change
    )
    return changes.select(
        "sku",
        (col("versions_before") + row_number().over(block_window))
        .cast("int")
        .alias("version"),
        price,
        changed_at.alias("valid_from"),
        coalesce(lead(changed_at).over(block_window), "next_change").alias("valid_to"),
    )


def _default_value(df: DataFrame, constraints: Constraints, name: str) -> Column:
    value = (
        localtimestamp()
        if name == "created_at"
        else lit(constraints.defaults.get(name))
    )
    return value.cast(df.schema[name].dataType)


def _with_validation_error(
    feed: DataFrame,
    required: tuple[str, ...],
    max_length: Mapping[str, int],
    suppliers: DataFrame | None,
) -> DataFrame:
    error_conditions = {
        "MISSING_VALUE": reduce(or_, (col(name).isNull() for name in required)),
        "TOO_LONG": reduce(
            or_, (char_length(name) > limit for name, limit in max_length.items())
        ),
    }
    rows = feed
    if suppliers is not None:
        supplier_lookup = suppliers.select(
            "supplier_id", lit(True).alias("supplier_known")
        )
        rows = feed.join(supplier_lookup, "supplier_id", "left")
        error_conditions["UNKNOWN_SUPPLIER"] = col("supplier_known").isNull()
    return rows.select(
        *feed.columns, first_matching_label(error_conditions).alias("fault")
    )

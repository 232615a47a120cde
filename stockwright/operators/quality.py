"""Data quality: constraint checks for any table, and checks and repairs of the daily feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    translate,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField

from stockwright.functions.dates import last_day, matches_iso_date, parse_strict_date
from stockwright.functions.frames import labelled
from stockwright.functions.items import item_count, items_quantity
from stockwright.functions.labels import (
    all_matching_labels,
    first_matching_label,
    is_true,
)
from stockwright.functions.quantities import is_finite, zero_if_null, total, sum_if
from stockwright.operators.joins import join_lookup
from stockwright.operators.lines import is_on_time, order_lines
from stockwright.operators.timeline import next_batch_date
from stockwright.sources.storage import materialize


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return labelled("table_name", counts)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, ignoring rows with a null in any key column."""
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("row_count"))
    )
    return counts.filter(col("row_count") > 1)


def unpivot_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into ``column_name`` and ``code``, dropping null values."""
    return df.unpivot([], list(columns), "column_name", "code").filter(
        col("code").isNotNull()
    )


def find_orphan_codes(used_codes: DataFrame, known_codes: DataFrame) -> DataFrame:
    """Return used codes missing from master data, with their ``row_count``. See ``unpivot_codes``.

    Aggregating before the join means each code is joined once, however often it is used.
    """
    counts = used_codes.groupBy(*used_codes.columns).agg(count("*").alias("row_count"))
    return counts.join(known_codes, ["column_name", "code"], "left_anti").select(
        *counts.columns
    )


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls and blanks (empty trimmed strings or empty arrays) per column in one scan."""
    profiles = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(_is_blank(df.schema[name])).alias("blank_count"),
        )
        for name in columns
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def summarize_order_timeliness(orders: DataFrame) -> DataFrame:
    """Count each batch's orders and units by how ``order_date`` compares with ``batch_date``."""
    # Parse dates after grouping, since a batch has few distinct date strings.
    date_totals = orders.groupBy("batch_date", "order_date").agg(
        count("*").alias("orders"), F.sum(items_quantity()).alias("units")
    )
    days_late = datediff("batch_date", parse_strict_date(col("order_date")))
    status = first_matching_label(
        {
            "MISSING": col("order_date").isNull(),
            "INVALID": days_late.isNull(),
            "LATE": days_late > 0,
            "FUTURE": days_late < 0,
        },
        otherwise="ON_TIME",
    )
    groups = date_totals.groupBy(
        "batch_date", status.alias("status"), days_late.alias("days_late")
    )
    return groups.agg(
        F.sum("orders").alias("order_count"), F.sum("units").alias("total_quantity")
    )


def validate_order_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``is_faulty`` and the list of failed checks, ``faults``, to every order line."""
    sku, price = col("sku"), col("unit_price")
    faults = {
        "NO_ORDER_ID": col("order_id").isNull(),
        "NO_STORE": col("store_id").isNull(),
        "NO_SKU": sku == "",
        "UNKNOWN_SKU": (sku != "") & col("known").isNull(),
        "BAD_QUANTITY": zero_if_null("quantity") <= 0,
        "BAD_PRICE": ~(is_finite(price) & (price > 0)),
    }
    joined = join_lookup(
        lines, products.select("sku", lit(True).alias("known")), ["sku"], "left"
    )
    return joined.select(
        *lines.columns,
        greatest(*faults.values()).alias("is_faulty"),
        all_matching_labels(faults).alias("faults"),
    )


def latest_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders to the latest received version, adding its totals and a ``copies`` count.

    Duplicates are detected from the IDs alone, so only duplicated orders are sorted and compared.
    Map-side partial aggregation prevents skew from an order that was resent many times.
    """
    version = struct(
        "received_at",
        items_quantity().alias("total_quantity"),
        item_count().alias("line_count"),
        "batch_date",
        "store_id",
        "order_date",
        "items",
    )
    with_id = orders.filter(col("order_id").isNotNull())
    # Hashing keeps the lookup small. On a collision, a unique order is only compared with itself.
    id_hash = F.hash("order_id").alias("key")
    dup_keys = materialize(
        with_id.groupBy("order_id").count().filter("count > 1").select(id_hash)
    )
    versions = with_id.select(id_hash, "order_id", version.alias("version"))
    unique, duplicates = (
        join_lookup(versions, dup_keys, ["key"], how) for how in ("anti", "semi")
    )
    return (
        duplicates.groupBy("order_id")
        .agg(F.max("version").alias("version"), count("*").alias("copies"))
        .unionByName(unique.select("order_id", "version", lit(1).alias("copies")))
        .select("order_id", "version.*", "copies")
    )


def reconcile_units(
    orders: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Break down each batch's units by the first reason, if any, that they cannot be ordered."""
    flagged_orders = orders.withColumn("on_time", is_on_time().eqNullSafe(True))
    units = (
        order_lines(flagged_orders)
        .groupBy("batch_date", "on_time", "sku")
        .agg(count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    supplier_status = (
        products.select("sku", "supplier_id")
        .join(suppliers, "supplier_id", "left")
        .select("sku", is_true("is_active").alias("has_supplier"))
    )
    status_rules = {
        "off_date": ~col("on_time"),
        "unknown_sku": col("has_supplier").isNull(),
        "no_supplier": ~col("has_supplier"),
        "orderable": lit(True),
    }
    status = first_matching_label(status_rules)
    totals = (
        units.join(supplier_status, "sku", "left")
        .groupBy("batch_date")
        .agg(
            F.sum("lines").alias("raw_lines"),
            total("units").alias("raw_qty"),
            *(
                sum_if(status == name, "units").alias(f"{name}_qty")
                for name in status_rules
            ),
        )
    )
    return (
        orders.select("batch_date")
        .distinct()
        .join(totals, "batch_date", "left")
        .fillna(0)
    )


def compute_price_deviations(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compare the prices paid for each product with its list price.

    Prices under half or over twice the list price are suspect: more likely errors than promotions.
    """
    price = col("unit_price")
    list_price = col("list_price").cast("double")
    price_counts = lines.filter(is_finite(price)).groupBy("sku", "unit_price").count()
    return (
        price_counts.join(
            products.select("sku", col("unit_price").alias("list_price")), "sku"
        )
        .groupBy("sku", "list_price")
        .agg(
            F.sum("count").alias("priced_lines"),
            sum_if(price < list_price, "count").alias("below_list"),
            sum_if(price > list_price, "count").alias("above_list"),
            sum_if((price < list_price / 2) | (price > list_price * 2), "count").alias(
                "suspect_lines"
            ),
            F.min(price).alias("lowest_price"),
            F.max(price).alias("highest_price"),
        )
    )


def suggest_sku_repairs(lines: DataFrame, products: DataFrame) -> DataFrame:
    """List unknown SKUs, suggesting a repair when trimming and uppercasing gives a unique match."""
    normalized_sku = translate(trim("sku"), ascii_lowercase, ascii_uppercase).alias(
        "plain"
    )
    unknown_skus = (
        lines.filter(col("sku") != "")
        .groupBy("sku")
        .agg(count("*").alias("line_count"), total("quantity").alias("total_quantity"))
        .join(products, "sku", "left_anti")
    )
    candidates = products.groupBy(normalized_sku).agg(
        count("*").alias("candidates"), F.min("sku").alias("product")
    )
    matched = unknown_skus.select("*", normalized_sku).join(candidates, "plain", "left")
    return matched.select(
        col("sku").alias("raw_sku"),
        "line_count",
        "total_quantity",
        zero_if_null("candidates").alias("candidates"),
        when(col("candidates") == 1, col("product")).alias("repaired_sku"),
    )


def find_feed_gaps(feed: DataFrame, source_col: str) -> DataFrame:
    """Return each source's missing date ranges between its first batch and the feed's latest."""
    source_dates = feed.select(source_col, "batch_date").dropna().distinct()
    intervals = source_dates.select(
        source_col,
        date_add("batch_date", 1).alias("gap_start"),
        next_batch_date(source_col).alias("back_on"),
    )
    gap_end = coalesce(date_sub("back_on", 1), last_day(feed))
    gaps = intervals.withColumn("gap_end", gap_end).filter(
        col("gap_start") <= col("gap_end")
    )
    return gaps.select(
        source_col,
        "gap_start",
        "gap_end",
        (datediff("gap_end", "gap_start") + 1).alias("gap_days"),
        col("back_on").isNull().alias("still_open"),
    )


def find_invalid_stock_counts(
    stock: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Return stock totals by day, warehouse and SKU that fail validation, with their ``faults``."""
    available = col("available_qty")
    date_matches = matches_iso_date(col("snapshot_date"), col("batch_date")).eqNullSafe(
        True
    )
    counts = stock.groupBy("batch_date", "warehouse_id", "sku").agg(
        count("*").alias("row_count"),
        total(available).alias("units"),
        bool_and(date_matches).alias("on_date"),
        bool_or(available.isNull()).alias("uncounted"),
        bool_or((col("reserved_qty") > available) & (col("reserved_qty") > 0)).alias(
            "short"
        ),
    )
    faults = {
        "UNKNOWN_WAREHOUSE": col("in_use").isNull(),
        "INACTIVE_WAREHOUSE": ~col("in_use"),
        "UNKNOWN_SKU": col("known").isNull(),
        "COUNTED_TWICE": col("row_count") > 1,
        "OFF_DATE": ~col("on_date"),
        "NO_QUANTITY": col("uncounted"),
        "OVER_RESERVED": col("short"),
    }
    warehouse_status = warehouses.select(
        "warehouse_id", is_true("is_active").alias("in_use")
    )
    joined = counts.join(
        products.select("sku", lit(True).alias("known")), "sku", "left"
    )
    invalid = join_lookup(joined, warehouse_status, ["warehouse_id"], "left").filter(
        greatest(*faults.values())
    )
    return invalid.select(
        "batch_date",
        "warehouse_id",
        "sku",
        "row_count",
        col("units").alias("available_qty"),
        all_matching_labels(faults).alias("faults"),
    )


def _is_blank(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return trim(field.name) == ""
    if isinstance(field.dataType, ArrayType):
        return array_size(field.name) == 0
    return lit(False)

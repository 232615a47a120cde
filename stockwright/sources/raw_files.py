"""Parsers for raw order files (JSON) and stock files (CSV) from stores and warehouses.

The parsers take one row per file (``file_path``, ``batch_date``, ``file_text``), so the same code
handles individual files, the landing zone and streams. Each file is parsed and validated on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    inline,
    lit,
    nullif,
    posexplode,
    replace,
    schema_of_variant,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stockwright.functions.labels import first_matching_label

# Read string fields as variants, since Spark would otherwise silently coerce numbers to strings.
ORDER_DOCUMENT_SCHEMA = """struct<
    order_id variant, store_id variant, order_date variant,
    items array<struct<sku variant, product_id variant, quantity int, unit_price double>>>"""
_TYPED_ORDERS_SCHEMA = f"array<{ORDER_DOCUMENT_SCHEMA.replace('variant', 'string')}>"
_ENVELOPE_SCHEMA = f"parts array<array<{ORDER_DOCUMENT_SCHEMA}>>, unreadable string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

STOCK_LINE_SCHEMA = "snapshot_date string, warehouse_id string, sku string, available_qty int, reserved_qty int"


def parse_order_files(files_df: DataFrame) -> DataFrame:
    """Parse each file into ``orders``, or set ``reason`` and ``raw_text`` if it is invalid.

    A valid file is exactly one strict JSON array of correctly typed orders. Missing keys are null
    and unknown keys are ignored. Any validation error rejects the entire file.
    """
    # Spark's parser accepts a single object as an array and ignores content after the first
    # value. Wrapping the text as the first of two array elements detects both cases. The second
    # element holds a checksum of the text, so the input cannot forge it.
    checksum = xxhash64("file_text").cast("string")
    envelope = concat(
        lit('{"parts":['), "file_text", lit(',[{"order_id":"'), checksum, lit('"}]]}')
    )
    parsed_df = _expand_struct_once(
        files_df, from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    orders = get("parts", 0)
    trailer = get(get("parts", 1), 0)
    is_valid = (
        col("unreadable").isNull()
        & (array_size("parts") == 2)
        & (trailer["order_id"].cast("string") == checksum)
        & forall(orders, _has_string_codes)
    )
    validated_df = _expand_struct_once(
        parsed_df, F.struct(is_valid.eqNullSafe(True).alias("is_good"))
    )
    return validated_df.select(
        "file_path",
        "batch_date",
        when(col("is_good"), orders.cast(_TYPED_ORDERS_SCHEMA)).alias("orders"),
        when(~col("is_good"), "BAD_JSON").alias("reason"),
        when(~col("is_good"), col("file_text")).alias("raw_text"),
    )


def get_valid_orders(parsed_df: DataFrame) -> DataFrame:
    """Return one row per order from valid files, with its file path and batch date."""
    return parsed_df.select("file_path", "batch_date", inline("orders"))


def get_rejected_order_files(parsed_df: DataFrame) -> DataFrame:
    """Return rejected order files in the quarantine table schema."""
    return _select_rejects("orders", parsed_df.withColumn("line_no", lit(None)))


def parse_stock_files(files_df: DataFrame) -> DataFrame:
    """Parse each data line into a typed row, setting ``reason`` if the line is invalid.

    Lines end in LF or CRLF; the header and empty lines are skipped. Fields are neither quoted
    nor trimmed, and an empty field is null.
    """
    fields = StructType.fromDDL(STOCK_LINE_SCHEMA).fields
    raw_lines = split(replace("file_text", lit("\r\n"), lit("\n")), "\n")
    indexed_df = files_df.select(
        "*", posexplode(raw_lines).alias("index", "raw_text")
    ).drop("file_text")
    data_lines_df = indexed_df.filter((col("index") > 0) & (col("raw_text") != ""))
    split_df = _expand_struct_once(
        data_lines_df, F.struct(split("raw_text", ",").alias("cells"))
    )
    values = {
        field.name: nullif(get("cells", i), lit("")) for i, field in enumerate(fields)
    }
    rejection_rules = {
        "FIELD_COUNT": array_size("cells") != len(fields),
        "BAD_NUMBER": _is_invalid_int(values["available_qty"])
        | _is_invalid_int(values["reserved_qty"]),
    }
    return split_df.select(
        "file_path",
        "batch_date",
        *(
            values[field.name].try_cast(field.dataType).alias(field.name)
            for field in fields
        ),
        (col("index") + 1).alias("line_no"),
        first_matching_label(rejection_rules).alias("reason"),
        "raw_text",
    )


def get_valid_stock_lines(parsed_df: DataFrame) -> DataFrame:
    """Return valid stock lines, each with its file path and batch date."""
    return parsed_df.filter(col("reason").isNull()).drop(
        "line_no", "reason", "raw_text"
    )


def get_rejected_stock_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected stock lines in the quarantine table schema."""
    return _select_rejects("stock", parsed_df)


def _expand_struct_once(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Predicate pushdown through a projection would duplicate the expression for each field
    reference. A generator prevents this, as Spark cannot push filters on its output below it.
    """
    return df.select("*", inline(array(struct)))


def _select_rejects(source: str, parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNotNull()).select(
        lit(source).alias("source"),
        "file_path",
        col("line_no").cast("bigint"),
        "batch_date",
        "reason",
        "raw_text",
    )


def _has_string_codes(order: Column) -> Column:
    items_valid = forall(
        order["items"],
        lambda item: _is_string_or_null(item.sku) & _is_string_or_null(item.product_id),
    )
    header_valid = (
        _is_string_or_null(order.order_id)
        & _is_string_or_null(order.store_id)
        & _is_string_or_null(order.order_date)
    )
    return header_valid & coalesce(items_valid, lit(True))


def _is_string_or_null(value: Column) -> Column:
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")


def _is_invalid_int(value: Column) -> Column:
    return value.isNotNull() & (
        ~value.rlike(r"\A-?[0-9]+\z") | value.try_cast("int").isNull()
    )

"""Explicit schemas for the input tables. No job relies on schema inference."""

ITEM_SCHEMA = "struct<sku string, product_id string, product_name string, quantity int, unit_price double>"

STORE_ORDERS_SCHEMA = f"""
    order_id string, store_id string, order_date string, items array<{ITEM_SCHEMA}>,
    batch_date date, received_at timestamp_ntz"""

STOCK_SNAPSHOTS_SCHEMA = """
    snapshot_date string, warehouse_id string, sku string, available_qty int, reserved_qty int,
    batch_date date"""

RAW_FILES_SCHEMA = "file_path string, batch_date date, file_text string"

_PRODUCT_FIELDS = """
    sku string, product_name string, category string, supplier_id string,
    unit_price decimal(10,2), pack_size int, moq int, unit_of_measure string,
    safety_stock_qty int, is_active boolean"""

_SUPPLIER_FIELDS = """
    supplier_id string, supplier_name string, contact_email string, contact_phone string,
    lead_time_days int, min_order_value decimal(10,2), is_active boolean"""

WAREHOUSES_SCHEMA = """
    warehouse_id string, warehouse_name string, city string, region string, address string,
    capacity_m3 decimal(10,2), is_active boolean, created_at timestamp_ntz"""

SAFETY_STOCKS_SCHEMA = """
    sku string, warehouse_id string, safety_stock_qty int, reorder_point int, max_stock_qty int,
    last_updated timestamp_ntz"""

PURCHASE_LINES_SCHEMA = """
    line_id bigint, supplier_id string, order_date date, warehouse_id string, sku string,
    quantity_ordered int, unit_price decimal(10,2), line_total decimal(14,2),
    received_date date, received_qty int"""

INPUT_TABLE_SCHEMAS = {
    "store_orders": STORE_ORDERS_SCHEMA,
    "stock_snapshots": STOCK_SNAPSHOTS_SCHEMA,
    "order_files": RAW_FILES_SCHEMA,
    "stock_files": RAW_FILES_SCHEMA,
    "products": f"{_PRODUCT_FIELDS}, created_at timestamp_ntz",
    "suppliers": f"{_SUPPLIER_FIELDS}, created_at timestamp_ntz",
    "warehouses": WAREHOUSES_SCHEMA,
    "safety_stocks": SAFETY_STOCKS_SCHEMA,
    "product_feed": f"feed_id bigint, {_PRODUCT_FIELDS}, changed_at timestamp_ntz",
    "supplier_feed": f"feed_id bigint, {_SUPPLIER_FIELDS}",
    "purchase_lines": PURCHASE_LINES_SCHEMA,
}

MONEY_TYPE = "decimal(28,2)"

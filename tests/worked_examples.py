"""Small synthetic inputs for each job, with expected results calculated by hand from its rules."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from stockwright.plans import (
    data_quality,
    stock,
)
from tests.builders import stock_snapshot, day, item, order, product, supplier

D0, D1, D2, D3, D4 = map(day, range(5))


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    rows: list[tuple]


def sold(sku: str, *units: int | None, start_day: int = 0) -> list[dict]:
    """Build one order per day from ``start_day``, skipping days whose quantity is ``None``."""
    return [
        order(item(sku, n), on=day_offset)
        for day_offset, n in enumerate(units, start_day)
        if n is not None
    ]


def counts(sku: str, *units: int | None) -> list[dict]:
    return [
        stock_snapshot(sku, n, day_offset)
        for day_offset, n in enumerate(units)
        if n is not None
    ]


def warehouse(code: str = "WH-1", **overrides) -> dict:
    return {
        "warehouse_id": code,
        "warehouse_name": f"Dépôt {code}",
        "is_active": True,
    } | overrides


def limits(
    sku: str, safety_stock: int, reorder_point: int | None, max_stock: int | None
) -> dict:
    thresholds = {
        "safety_stock_qty": safety_stock,
        "reorder_point": reorder_point,
        "max_stock_qty": max_stock,
    }
    return {"sku": sku, "warehouse_id": "WH-1"} | thresholds


def purchase_line(
    line_id: int,
    order_day: int,
    received_day: int | None,
    units: int | None = 10,
    **overrides,
) -> dict:
    return {
        "line_id": line_id,
        "supplier_id": "SUP-1",
        "order_date": day(order_day),
        "sku": "A",
        "quantity_ordered": 10,
        "unit_price": Decimal(2),
        "line_total": Decimal(20),
        "received_date": None if received_day is None else day(received_day),
        "received_qty": units,
    } | overrides


def product_feed_row(
    feed_id: int, sku: str, supplier_id: str = "SUP-1", **overrides
) -> dict:
    feed_metadata = {"feed_id": feed_id, "changed_at": order()["received_at"]}
    return product(sku, supplier_id) | feed_metadata | overrides


# Net demand is A 1005, B 8, C 14, D 25, E 4, and 51 for x, which is not in the product master.
SINGLE_DAY_DATA = {
    "store_orders": [order(*map(item, "ABCDEx", (1005, 5, 14, 25, 4, 1)))],
    "stock_snapshots": [stock_snapshot("B", -3)],
    "products": [
        product("A"),
        product("B", unit_price=Decimal(900), category="FRAIS", pack_size=0),
        product("C", "SUP-2"),
        product("D", "GONE"),
        product("E"),
    ],
    "suppliers": [
        supplier(min_order_value=Decimal("11525.01")),
        supplier("SUP-2", is_active=None),
    ],
}

MASTER_DATA = {
    "products": [
        product("b", moq=7),
        product("A", "SUP-2", unit_price=Decimal(0), pack_size=0, safety_stock_qty=-1),
        product("C", "GONE", is_active=None),
    ],
    "suppliers": [supplier(), supplier("SUP-2", is_active=False)],
    "warehouses": [warehouse()],
    "safety_stocks": [limits("C", 5, 4, 3), limits("A", 5, 5, 5)],
}

DIRTY_DATA = {
    "store_orders": [
        order(
            item("A", 1, 1.25), item("A", 2, 5.25), item(" a", 4), None, order_id="X"
        ),
        order(item(None, 8, 2.5, product_id="B"), order_id="X", store_id=None),
        order(item("A", 16, None), order_date=str(day(-2)), store_id=" "),
        order(item("A", 32, 1.0), order_date="2025-02-30", order_id=None),
        order(order_date=None, order_id=None),
        order(order_date=str(D1), items=None),
    ],
    "stock_snapshots": [
        stock_snapshot("A", 5, reserved_qty=5),
        stock_snapshot("B", 5, reserved_qty=6),
        stock_snapshot("B", None),
        stock_snapshot("Z", 1, 1, warehouse_id="", snapshot_date=str(D0)),
    ],
    "products": [product("A"), product("B", "GONE")],
    "suppliers": [supplier()],
    "warehouses": [warehouse()],
}
_FEED_COLUMNS = {
    "product_feed": """
        sku product_name category supplier_id unit_price pack_size moq safety_stock_qty""",
    "supplier_feed": "supplier_id supplier_name lead_time_days",
}
_DIRTY_DATA_EXPECTED_ROWS = {
    data_quality.duplicate_key_check: [
        ("store_orders", "X", None, None, 2),
        ("stock_snapshots", "B", "WH-1", D0, 2),
    ],
    data_quality.orphan_reference_check: [
        ("store_orders", "sku", " a", 1),
        ("stock_snapshots", "sku", "Z", 1),
        ("stock_snapshots", "warehouse_id", "", 1),
        ("products", "supplier_id", "GONE", 1),
    ],
    data_quality.null_value_check: [
        ("store_orders", "order_id", 6, 2, 0),
        ("store_orders", "store_id", 6, 1, 1),
        ("store_orders", "order_date", 6, 1, 0),
        ("store_orders", "items", 6, 1, 1),
        ("stock_snapshots", "snapshot_date", 4, 0, 0),
        ("stock_snapshots", "warehouse_id", 4, 0, 1),
        ("stock_snapshots", "sku", 4, 0, 0),
        ("stock_snapshots", "available_qty", 4, 1, 0),
        ("stock_snapshots", "reserved_qty", 4, 0, 0),
        *(
            (feed, name, 0, 0, 0)
            for feed, names in _FEED_COLUMNS.items()
            for name in names.split()
        ),
    ],
    data_quality.raw_batch_statistics: [(D0, 6, 2, 7, 67.75, 3), (D1, 0, 0, 0, 0.0, 1)],
    data_quality.order_date_check: [
        (D0, "ON_TIME", 0, 2, 15),
        (D0, "LATE", 2, 1, 16),
        (D0, "INVALID", None, 1, 32),
        (D0, "MISSING", None, 1, 0),
        (D0, "FUTURE", -1, 1, 0),
    ],
    data_quality.quantity_reconciliation: [(D0, 7, 63, 48, 4, 8, 3)],
    data_quality.price_deviation_audit: [
        ("A", Decimal("2.50"), 3, 2, 1, 2, 1.0, 5.25),
        ("B", Decimal("2.50"), 1, 0, 0, 0, 2.5, 2.5),
    ],
    data_quality.sku_code_repair: [(" a", 1, 4, 1, "A")],
    data_quality.stock_count_validation: [
        (D0, "WH-1", "B", 2, 5, ["COUNTED_TWICE", "NO_QUANTITY", "OVER_RESERVED"]),
        (D1, "", "Z", 1, 1, ["UNKNOWN_WAREHOUSE", "UNKNOWN_SKU", "OFF_DATE"]),
    ],
}

PURCHASE_DATA = {
    "purchase_lines": [
        purchase_line(1, 0, 2),
        purchase_line(2, 0, 3, units=4),
        purchase_line(3, 0, 5, units=None),
        purchase_line(4, 1, None, None),
        purchase_line(5, 2, None, None),
        purchase_line(6, 3, 1),
        purchase_line(7, 0, 0, units=13),
        purchase_line(8, 4, 9, supplier_id="GONE"),
    ],
    "suppliers": [supplier(), supplier("SUP-2")],
}
BASKET_DATA = {
    "store_orders": [
        order(*map(item, skus))
        for skus, order_count in (("AB", 20), ("BC", 10), ("CD", 9), ("A", 1))
        for _ in range(order_count)
    ]
}
TWO_PRODUCT_MASTER_DATA = {
    "products": [product("A"), product("B")],
    "suppliers": [supplier()],
}

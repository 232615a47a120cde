"""Boundary tests for the replenishment rules, with hand-computed expected rows."""

from decimal import Decimal

import pytest

from stockwright.plans import daily, deliveries, planning, procurement, stock
from stockwright.plans.common import load_demand
from stockwright.sources.tables import Tables
from tests.builders import stock_snapshot, day, item, order, product, supplier, values


@pytest.fixture
def needing(tables):
    """Return a factory that writes tables with the given demand per SKU and no stock for those SKUs."""

    def write_tables(demand_by_sku, **product_overrides):
        return tables(
            store_orders=[
                order(*(item(sku, units) for sku, units in demand_by_sku.items()))
            ],
            stock_snapshots=[stock_snapshot("OTHER", 1)],
            products=[product(sku, **product_overrides) for sku in demand_by_sku],
            suppliers=[supplier(supplier_name="Huiles & Thés  S/A")],
        )

    return write_tables


def test_repeated_sku_counts_as_two_lines_of_one_order(spark, tables):
    late_order = order(item("A", 100), order_date=str(day(-1)))
    data_dir = tables(
        store_orders=[order(item("A", 2, 1.5), item("A", 4, 2.0)), late_order]
    )
    assert values(daily.sku_daily_aggregation(spark, data_dir)) == [
        (day(0), "A", 6, 1, 1, 3.0, 11.0)
    ]


def test_stock_sums_across_warehouses_without_deducting_reservations(spark, tables):
    snapshots = [
        stock_snapshot("A", 10, reserved_qty=4),
        stock_snapshot("A", -3, warehouse_id="WH-2"),
    ]
    data_dir = tables(stock_snapshots=[*snapshots, stock_snapshot(None, 5)])
    assert values(stock.stock_by_sku(spark, data_dir)) == [(day(0), "A", 7, 4, 2)]


def test_demand_rounds_half_up_to_tens(spark, needing):
    demand_df = load_demand(
        Tables(spark, needing({"A": 4, "B": 5, "C": 14, "D": 15, "E": 25}))
    )
    assert values(demand_df, "sku", "final_order_qty") == [
        ("B", 10),
        ("C", 10),
        ("D", 20),
        ("E", 30),
    ]


def test_pack_policy_rounds_to_pack_size_then_applies_moq(spark, needing):
    data_dir = needing({"A": 1, "B": 61, "C": 0}, pack_size=6, moq=60)
    demand_df = load_demand(Tables(spark, data_dir), "pack_moq")
    assert values(demand_df, "sku", "rounded_demand", "final_order_qty") == [
        ("A", 6, 60),
        ("B", 66, 66),
    ]


def test_rejects_unknown_rounding_policy(spark, empty_dir):
    with pytest.raises(ValueError, match="rounding policy"):
        load_demand(Tables(spark, empty_dir), "nearest")


def test_unknown_sku_uses_defaults_and_stocked_sku_is_not_ordered(spark, tables):
    data_dir = tables(
        store_orders=[
            order(item("NEW", 10), item("A", 10)),
            order(item("NEW", 10), on=1),
        ],
        stock_snapshots=[stock_snapshot("A", 500)],
        products=[product("A", safety_stock_qty=100)],
    )
    assert values(daily.net_demand_calculation(spark, data_dir)) == [
        (day(0), "NEW", None, None, None, 10, 0, 50, 60, 60, 60, 100.0, 6000.0)
    ]


def test_demand_splits_into_ordered_and_unplaced_rows(spark, tables):
    data_dir = tables(
        store_orders=[order(*(item(sku, 10) for sku in "ABCDE"))],
        stock_snapshots=[stock_snapshot("A", 0)],
        products=[
            product("A"),
            product("B", is_active=False),
            product("C", "CLOSED"),
            product("D", "NOBODY"),
        ],
        suppliers=[supplier(), supplier("CLOSED", is_active=None)],
    )
    lines_df = daily.supplier_order_generation(spark, data_dir)
    assert values(
        lines_df, "sku", "quantity_ordered", "pack_size", "moq", "unit_of_measure"
    ) == [
        ("A", 10, 6, 12, "box"),
        ("B", 10, 1, 1, "pièce"),
    ]
    assert values(procurement.unplaced_demand(spark, data_dir), "sku", "reason") == [
        ("C", "INACTIVE_SUPPLIER"),
        ("D", "UNKNOWN_SUPPLIER"),
        ("E", "UNKNOWN_PRODUCT"),
    ]


def test_order_file_name_keeps_accents_and_replaces_separators(spark, needing):
    manifest_df = procurement.supplier_order_manifest(spark, needing({"A": 10}))
    assert (
        manifest_df.first().file_name == "ORDER_SUP-1_Huiles_&_Thés__S_A_2025-03-03.csv"
    )


def test_size_and_value_thresholds_are_exclusive_and_configurable(spark, needing):
    data_dir = needing({"AT": 1000, "OVER": 1010}, unit_price=Decimal(50))
    assert values(daily.exception_check(spark, data_dir), "sku", "type", "message") == [
        ("OVER", "HIGH_VALUE", "Valeur élevée: 50,500.00 MAD"),
        ("OVER", "LARGE_ORDER", "Commande volumineuse: 1,010 unités"),
    ]
    exceptions_df = daily.exception_check(
        spark, data_dir, large_order=999, high_value=60000
    )
    assert values(exceptions_df, "sku", "type") == [
        ("AT", "LARGE_ORDER"),
        ("OVER", "LARGE_ORDER"),
    ]


def test_zero_stock_is_not_flagged_as_stockout_or_low_stock(spark, tables):
    stock_levels = {"MINUS": -1, "ZERO": 0, "UNDER": 49, "HALF": 50}
    data_dir = tables(
        store_orders=[order(*map(item, stock_levels))],
        stock_snapshots=[
            stock_snapshot(sku, units) for sku, units in stock_levels.items()
        ],
        products=[product(sku, safety_stock_qty=100) for sku in stock_levels],
    )
    assert values(
        daily.exception_check(spark, data_dir), "sku", "severity", "message"
    ) == [
        ("MINUS", "CRITICAL", "Rupture de stock: -1 unités"),
        ("UNDER", "WARNING", "Stock bas: 49 unités (sécurité: 100)"),
    ]


def test_purchase_is_open_from_next_day_through_receipt_date(spark, tables):
    purchase = {"line_id": 1, "sku": "A", "quantity_ordered": 30}
    data_dir = tables(
        store_orders=[order(item("A", 20), on=offset) for offset in range(4)],
        stock_snapshots=[stock_snapshot("A", 0, offset) for offset in range(4)],
        products=[product("A")],
        purchase_lines=[purchase | {"order_date": day(0), "received_date": day(2)}],
    )
    demand_df = deliveries.net_demand_with_open_orders(spark, data_dir)
    assert [
        row[1:]
        for row in values(demand_df, "batch_date", "open_qty", "final_order_qty")
    ] == [
        (0, 20),
        (30, 0),
        (30, 0),
        (0, 20),
    ]


def test_small_orders_carry_over_until_min_order_value(spark, tables):
    data_dir = tables(
        store_orders=[order(item("A", 10), on=offset) for offset in range(3)],
        stock_snapshots=[stock_snapshot("A", 0, offset) for offset in range(3)],
        products=[product("A")],
        suppliers=[supplier(min_order_value=Decimal(50))],
    )
    assert values(planning.minimum_order_carry_over(spark, data_dir)) == [
        ("SUP-1", day(0), day(1), 2, 50, True),
        ("SUP-1", day(2), day(2), 1, 25, False),
    ]


def test_allocations_sum_to_total_when_intermediates_exceed_64_bits(spark, tables):
    int32_max = 2**31 - 1
    orders = [
        order(*[item("A", int32_max)] * line_count, store_id=f"S{line_count}")
        for line_count in (1, 5)
    ]
    data_dir = tables(
        store_orders=orders,
        stock_snapshots=[stock_snapshot("A", 0)],
        products=[product("A")],
    )
    allocations_df = procurement.store_allocation(spark, data_dir)
    assert values(allocations_df, "store_id", "allocated_quantity") == [
        ("S1", int32_max),
        ("S5", 5 * int32_max - 2),
    ]


def test_transfers_match_largest_surplus_to_largest_shortage(spark, tables):
    stock_levels = {"W1": 18, "W2": 13, "W3": 4, "W4": 6}
    data_dir = tables(
        stock_snapshots=[
            stock_snapshot("A", units, warehouse_id=code)
            for code, units in stock_levels.items()
        ],
        safety_stocks=[
            {"sku": "A", "warehouse_id": code, "reorder_point": 10}
            for code in stock_levels
        ],
        warehouses=[{"warehouse_id": code, "is_active": True} for code in stock_levels],
    )
    transfers_df = stock.warehouse_transfer_proposals(spark, data_dir)
    assert values(transfers_df, "from_warehouse", "to_warehouse", "quantity") == [
        ("W1", "W3", 6),
        ("W1", "W4", 2),
        ("W2", "W4", 2),
    ]

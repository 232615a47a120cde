"""Tests for joint order optimization against an exhaustive search with numerically integrated costs."""

from decimal import Decimal
from functools import reduce
from random import Random

import numpy as np
import pytest

from stockwright.functions.frames import create_small_dataframe
from stockwright.operators.joint_orders import CostSettings, optimize_orders
from stockwright.plans import planning

OUTLOOK_SCHEMA = """
    supplier_id string, sku string, unit_price decimal(10,2), pack_size int, moq int,
    min_order_value decimal(28,2), current_stock bigint, expected_demand double, scale double"""
COSTS = CostSettings()
_QUANTILE_LEVELS = (np.arange(20000) + 0.5) / 20000
LOGISTIC_QUANTILES = np.log(_QUANTILE_LEVELS / (1 - _QUANTILE_LEVELS))


def generate_random_outlook(supplier_count, size=3):
    rng = Random(4)
    for supplier_index in range(supplier_count):
        min_order_value, stock = Decimal(rng.choice([0, 300, 900, 2500])), rng.choice(
            [5, 30, 200]
        )
        yield [
            {
                "supplier_id": f"S{supplier_index}",
                "sku": f"S{supplier_index}-{product_index}",
                "unit_price": Decimal(rng.randint(5, 20)),
                "pack_size": rng.choice([4, 6, 12]),
                "moq": rng.choice([1, 10, 30]),
                "min_order_value": min_order_value * size // 3,
                "current_stock": stock,
                "expected_demand": rng.uniform(10, 50),
                "scale": rng.uniform(1, 8),
            }
            for product_index in range(size)
        ]


def expected_cost(product, quantity):
    demand = product["expected_demand"] + product["scale"] * LOGISTIC_QUANTILES
    ending_stock = product["current_stock"] + quantity - demand
    cost_factors = np.where(
        ending_stock > 0, COSTS.holding * ending_stock, -COSTS.shortage * ending_stock
    )
    return float(product["unit_price"]) * cost_factors.mean()


def find_min_order_cost(products):
    """Return the lowest expected cost of any whole-pack order that is empty or meets the minimum value."""
    costs, line_values = [], []
    for product in products:
        quantities = [
            units
            for units in range(0, 520, product["pack_size"])
            if not 0 < units < product["moq"]
        ]
        costs.append([expected_cost(product, units) for units in quantities])
        line_values.append(
            [units * float(product["unit_price"]) for units in quantities]
        )
    total_cost = reduce(np.add.outer, costs)
    order_value = reduce(np.add.outer, line_values)
    return total_cost[
        (order_value == 0) | (order_value >= float(products[0]["min_order_value"]))
    ].min()


def assert_order_constraints(lines):
    order_value = sum(line.line_value for line in lines)
    assert order_value == 0 or order_value >= lines[0].min_order_value
    assert all(
        line.quantity >= 0 and line.quantity % line.pack_size == 0 for line in lines
    )


def test_orders_are_feasible_and_near_optimal(spark):
    suppliers = list(generate_random_outlook(40))
    outlook_df = create_small_dataframe(
        spark, [row for products in suppliers for row in products], OUTLOOK_SCHEMA
    )
    lines_by_sku = {
        row.sku: row for row in optimize_orders(outlook_df, COSTS).collect()
    }
    assert {row.decision for row in lines_by_sku.values()} == {
        "ORDER",
        "TOP_UP",
        "WAIT",
        "NO_NEED",
    }
    for products in suppliers:
        lines = [lines_by_sku[product["sku"]] for product in products]
        assert_order_constraints(lines)
        assert not any(
            0 < line.quantity < product["moq"] for product, line in zip(products, lines)
        )
        cost = sum(
            expected_cost(product, line.quantity)
            for product, line in zip(products, lines)
        )
        assert sum(line.expected_cost for line in lines) == pytest.approx(
            cost, rel=1e-3
        )
        max_cost_ratio = 1.001 if lines[0].decision in ("ORDER", "NO_NEED") else 1.1
        min_cost = find_min_order_cost(products)
        assert (
            cost <= max_cost_ratio * min_cost
            and lines[0].cost_floor <= 1.001 * min_cost
        )


def test_large_suppliers_are_near_cost_lower_bound_and_include_zero_price_products(
    spark,
):
    products = [
        row
        for supplier_rows in generate_random_outlook(16, size=60)
        for row in supplier_rows
    ]
    free_products = [
        row | {"sku": f"free {row['sku']}", "unit_price": Decimal(0)}
        for row in products[::60]
    ]
    rows = optimize_orders(
        create_small_dataframe(spark, products + free_products, OUTLOOK_SCHEMA), COSTS
    ).collect()
    assert [row.quantity for row in rows if row.sku.startswith("free")] == [0] * 16
    assert "TOP_UP" in {row.decision for row in rows}
    for supplier_id in {row.supplier_id for row in rows}:
        lines = [row for row in rows if row.supplier_id == supplier_id]
        assert_order_constraints(lines)
        assert (
            0.9999
            <= sum(line.expected_cost for line in lines) / lines[0].cost_floor
            <= 1.01
        )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_returns_feasible_order_for_every_supplier(spark, request, folder):
    rows = planning.joint_order_optimization(
        spark, request.getfixturevalue(folder)
    ).collect()
    assert any(row.quantity for row in rows)
    for supplier_id in {row.supplier_id for row in rows}:
        assert_order_constraints(
            [row for row in rows if row.supplier_id == supplier_id]
        )

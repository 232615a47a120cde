"""Tests for frequent itemsets and connected components, checked against brute force."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from stockwright.functions.frames import create_small_dataframe
from stockwright.operators.components import connected_components
from tests.builders import item, order, values


def generate_random_orders():
    """Generate small baskets, plus a few large ones that span multiple rows."""
    rng = Random(3)
    skus = [f"P{i:02}" for i in range(18)]
    weights = [1 / (rank + 1) for rank in range(len(skus))]

    def sample_items():
        return map(item, rng.choices(skus, weights, k=rng.randint(1, 5)))

    small_orders = [order(*sample_items()) for _ in range(70)]
    large_orders = [
        order(*sample_items(), order_id=f"LARGE-{i % 6}") for i in range(48)
    ]
    return [
        *small_orders,
        *large_orders,
        order(item(""), item(None), None),
        order(item("P00"), order_id=None),
    ]


def find_frequent_itemsets_by_brute_force(orders, min_baskets):
    baskets = {}
    for row in (row for row in orders if row["order_id"]):
        skus = {line["sku"] for line in row["items"] if line and line["sku"]}
        baskets.setdefault(row["order_id"], set()).update(skus)
    counts = Counter(
        itemset
        for basket in baskets.values()
        for size in (2, 3, 4)
        for itemset in combinations(sorted(basket), size)
    )
    return sorted(
        (list(itemset), len(itemset), n)
        for itemset, n in counts.items()
        if n >= min_baskets
    )


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = Random(1).sample(range(200), 200)
    star = [(300, leaf) for leaf in range(250, 300)]
    edges = [*zip(chain, chain[1:]), *star, (401, 402), (402, 400), (400, 401)]
    edges_df = create_small_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], "a int, b int"
    )
    components = (range(200), range(250, 301), range(400, 403))
    assert values(connected_components(edges_df)) == [
        (n, component[0]) for component in components for n in component
    ]

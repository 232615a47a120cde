"""Whole-pack orders that meet each supplier's minimum value at the lowest expected cost.

Each product is a newsvendor problem: leftover stock incurs a holding cost, and unmet demand
incurs a shortage cost. A supplier's products are coupled only by its minimum order value, so:

1. Optimize each product's quantity independently.
2. Top up an order below the minimum with the packs that have the lowest marginal cost per MAD,
   stopping short of the minimum, then close the gap with the product that does so most cheaply.
3. Place the order only if it still costs less than ordering nothing from that supplier.

Steps 1 and 3 are exact. Step 2 is a greedy knapsack heuristic, so it can exceed the optimum by
about the cost of its last increment. Each supplier's ``cost_floor`` is a lower bound on that
optimum, and therefore bounds the optimality gap.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from stockwright.functions.frames import union_by_name
from stockwright.functions.labels import first_matching_label
from stockwright.functions.quantities import clip_lower, zero_if_null, round_to_packs
from stockwright.operators.joins import join_lookup
from stockwright.operators.ordering import filter_active, join_active_suppliers
from stockwright.operators.ranking import with_running_totals, top_n_per_group
from stockwright.schemas import MONEY_TYPE
from stockwright.sources.storage import materialize

# Candidate top-ups grow one pack at a time at first, then geometrically up to about a billion packs.
_EXTRA_PACKS = sorted({*range(9), *(round(8 * 1.4**power) for power in range(56))})
_MULTIPLIER_STEPS = 32


@dataclass(frozen=True)
class CostSettings:
    """Holding and shortage costs as fractions of the unit price, and the review period: the
    number of days beyond the lead time that an order must cover.
    """

    holding: float = 0.03
    shortage: float = 0.30
    review_days: int = 7

    def expected(self, quantity: Column) -> Column:
        """Return the expected cost of ordering ``quantity`` for a ``build_demand_outlook`` row.

        Demand is assumed to be logistic: close to normal, with a closed form for the shortfall.
        """
        scale = col("scale")
        surplus = col("current_stock") + quantity - col("expected_demand")
        shortfall = clip_lower(-surplus, 0.0) + scale * log1p(
            exp(-F.abs(surplus) / scale)
        )
        cost_factor = self.holding * (surplus + shortfall) + self.shortage * shortfall
        return _price() * cost_factor


def build_demand_outlook(
    moments: DataFrame,
    on_hand: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    costs: CostSettings,
) -> DataFrame:
    """Return each orderable product's terms, stock, and demand over the lead time plus review period."""
    coverage_days = clip_lower("lead_time_days", 0) + costs.review_days
    mean = clip_lower(col("units") / col("days"), 0.0) * coverage_days
    stddev = sqrt(col("scatter").cast("double") * coverage_days) / col("days")
    return (
        join_active_suppliers(
            filter_active(products), suppliers, "lead_time_days", "min_order_value"
        )
        .join(moments, "sku", "left")
        .join(on_hand, "sku", "left")
        .select(
            "supplier_id",
            "sku",
            "unit_price",
            clip_lower("pack_size", 1).alias("pack_size"),
            "moq",
            zero_if_null("min_order_value").cast(MONEY_TYPE).alias("min_order_value"),
            zero_if_null("current_stock").alias("current_stock"),
            mean.alias("expected_demand"),
            clip_lower(stddev * math.sqrt(3) / math.pi, 1e-9).alias("scale"),
        )
    )


def optimize_orders(outlook: DataFrame, costs: CostSettings) -> DataFrame:
    """Compute the order quantity of every product in the outlook, with its supplier's ``decision``.

    A product without a positive price has no cost to optimize and is returned with quantity 0.
    """
    products = materialize(
        outlook.withColumn("own_best_qty", _optimal_order(costs)["quantity"])
    )
    unconstrained_qty = col("own_best_qty")
    quantity = col("quantity")
    priced = products.filter(col("unit_price") > 0)
    proposed = products.join(
        _top_up_to_minimum(priced, costs), "sku", "left"
    ).withColumn("quantity", coalesce("quantity", unconstrained_qty))
    proposed = materialize(proposed)
    decision = first_matching_label(
        {
            "NO_NEED": F.sum(quantity) == 0,
            "ORDER": F.sum(quantity) == F.sum(unconstrained_qty),
            "TOP_UP": F.sum(costs.expected(quantity) - costs.expected(lit(0))) < 0,
        },
        otherwise="WAIT",
    )
    decisions = proposed.groupBy("supplier_id").agg(decision.alias("decision"))
    decisions = decisions.join(
        _compute_cost_lower_bounds(products, costs), "supplier_id"
    )
    final_qty = when(col("decision") == "WAIT", 0).otherwise(quantity)
    return join_lookup(proposed, materialize(decisions), ["supplier_id"]).select(
        "supplier_id",
        "sku",
        "decision",
        "min_order_value",
        "pack_size",
        "current_stock",
        "expected_demand",
        unconstrained_qty,
        final_qty.alias("quantity"),
        (final_qty * col("unit_price")).cast(MONEY_TYPE).alias("line_value"),
        costs.expected(final_qty).alias("expected_cost"),
        "cost_floor",
    )


def _min_order_quantity() -> Column:
    return round_to_packs(clip_lower("moq", 1), col("pack_size"))


def _price() -> Column:
    return clip_lower(col("unit_price").cast("double"), 0.0)


def _optimal_order(costs: CostSettings, multiplier: Column | float = 0.0) -> Column:
    """Return a product's optimal ``quantity`` and its ``cost``, net of ``multiplier`` per MAD ordered.

    The cost is convex, so the optimal quantity is 0 or a neighbour of the continuous optimum.
    """
    pack_size = col("pack_size")
    odds = lit((costs.shortage + multiplier) / (costs.holding - multiplier))
    target = col("expected_demand") + col("scale") * log(odds)
    lower_qty = greatest(
        floor((target - col("current_stock")) / pack_size) * pack_size,
        _min_order_quantity(),
    )
    candidates = (lit(0).cast("bigint"), lower_qty, lower_qty + pack_size)
    net_costs = ((costs.expected(q) - multiplier * _price() * q, q) for q in candidates)
    return least(
        *(struct(cost.alias("cost"), q.alias("quantity")) for cost, q in net_costs)
    )


def _compute_cost_lower_bounds(products: DataFrame, costs: CostSettings) -> DataFrame:
    """Compute each supplier's Lagrangian lower bound on the cost of any feasible order.

    Replacing the minimum-value constraint with a credit per MAD above it can only lower the cost
    of an order that meets it, and makes the problem separable by product. Any multiplier gives
    a valid bound.
    """
    steps = explode(sequence(lit(0), lit(_MULTIPLIER_STEPS - 1)))
    # The best multipliers lie just below the holding cost, which is the cost per MAD of an unsold pack.
    multiplier = costs.holding * (1 - F.pow(1 - col("step") / _MULTIPLIER_STEPS, 3))
    grid = products.withColumn("step", steps).withColumn("reward", multiplier)
    relaxed_cost = F.sum(_optimal_order(costs, col("reward"))["cost"])
    dual_bound = relaxed_cost + col("reward") * F.max("min_order_value")
    lower_bound = least(dual_bound, F.sum(costs.expected(lit(0)))).alias("floor")
    lower_bounds = grid.groupBy("supplier_id", "reward").agg(lower_bound)
    return lower_bounds.groupBy("supplier_id").agg(F.max("floor").alias("cost_floor"))


def _top_up_to_minimum(products: DataFrame, costs: CostSettings) -> DataFrame:
    """Top up orders below the minimum value and return each product's resulting ``quantity``."""
    quantity = col("quantity")
    price = col("unit_price")
    below_minimum = _find_orders_below_minimum(products, col("own_best_qty"))
    topped_up = materialize(
        _apply_cheapest_increments(below_minimum, costs).drop("lacking")
    )
    required_qty = round_to_packs(
        quantity + ceil(col("lacking") / price), col("pack_size")
    )
    feasible_qty = greatest(required_qty, _min_order_quantity())
    sort_keys = [costs.expected(feasible_qty) - costs.expected(quantity), "sku"]
    final_top_ups = top_n_per_group(
        _find_orders_below_minimum(topped_up, quantity), ["supplier_id"], sort_keys, 1
    )
    combined = union_by_name(
        [topped_up, final_top_ups.withColumn("quantity", feasible_qty)]
    )
    return combined.groupBy("sku").agg(F.max(quantity).alias("quantity"))


def _find_orders_below_minimum(products: DataFrame, quantity: Column) -> DataFrame:
    """Return the products of positive-value orders below the minimum, with the shortfall as ``lacking``."""
    value = F.sum(quantity * col("unit_price"))
    orders = products.groupBy("supplier_id").agg(
        value.alias("value"),
        (F.max("min_order_value") - value).cast(MONEY_TYPE).alias("lacking"),
    )
    below_minimum = orders.filter((col("value") > 0) & (col("lacking") > 0)).drop(
        "value"
    )
    return join_lookup(products, materialize(below_minimum), ["supplier_id"])


def _apply_cheapest_increments(
    below_minimum: DataFrame, costs: CostSettings
) -> DataFrame:
    """Add ``quantity`` by applying the cheapest increments while the order stays below its minimum."""
    unconstrained_qty = col("own_best_qty")
    pack_size = col("pack_size")
    price = col("unit_price")
    lower = col("lower")
    upper = col("upper")
    shortfall = col("lacking")
    start_qty = greatest(unconstrained_qty, _min_order_quantity())
    candidates = transform(
        lit(_EXTRA_PACKS), lambda packs: start_qty + packs.cast("long") * pack_size
    )
    marginal_cost = costs.expected(upper) - costs.expected(lower)
    increments = (
        below_minimum.withColumn("ladder", candidates)
        .select("*", posexplode("ladder").alias("rung", "upper"))
        .withColumn(
            "lower", coalesce(get("ladder", col("rung") - 1), unconstrained_qty)
        )
        .filter((upper > lower) & ((lower - unconstrained_qty) * price < shortfall))
        .withColumn("step_value", ((upper - lower) * price).cast(MONEY_TYPE))
        .withColumn("cost_per_mad", F.round(marginal_cost / col("step_value"), 9))
        .drop("ladder")
    )
    sort_keys = ["cost_per_mad", "rung", "sku"]
    cumulative = with_running_totals(
        increments, ["supplier_id"], sort_keys, added=col("step_value")
    )
    accepted_qty = when(col("added") < shortfall, upper).otherwise(unconstrained_qty)
    return cumulative.groupBy(*below_minimum.columns).agg(
        F.max(accepted_qty).alias("quantity")
    )

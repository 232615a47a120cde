"""Detect anomalous orders by comparing each order with its store's baseline."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    var_pop,
    when,
)

from stockwright.functions.items import item_count, items_quantity, items_value
from stockwright.functions.quantities import clip_lower, is_finite, zero_if_null
from stockwright.operators.joins import join_lookup
from stockwright.operators.lines import order_lines
from stockwright.sources.storage import materialize

# Order features and the minimum standard deviation used to scale each one.
# Without this floor, any change in a near-constant feature would be flagged as an anomaly.
FEATURE_MIN_SCALES = {
    "basket_size": 0.2,
    "largest_quantity": 0.3,
    "basket_value": 0.3,
    "price_gap": 0.2,
    "unknown_share": 0.1,
    "void_share": 0.1,
}
# Store baselines are shrunk towards the chain-wide baseline, which counts as this many orders.
_CHAIN_PRIOR_WEIGHT = 20
# When fitting store baselines, clip features to this many standard deviations from the chain mean.
_CLIP_LIMIT = 4

_ORDER_KEYS = ["batch_date", "store_id", "order_id", "received_at"]
_SIZE_COLUMNS = ["line_count", "total_quantity", "order_value"]


def extract_order_features(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per order with its size metrics and the features in ``FEATURE_MIN_SCALES``.

    Exact duplicates count once. An order without items is treated as having a single void line.
    """
    size_exprs = dict(
        zip(
            _SIZE_COLUMNS,
            (item_count(), items_quantity(), items_value(finite_only=True)),
        )
    )
    price_lookup = products.select(
        "sku", col("unit_price").cast("double").alias("list_price")
    )
    unit_price = col("unit_price")
    list_price = col("list_price")
    quantity = zero_if_null("quantity")
    price_gap = when(
        is_finite(unit_price), F.abs(_signed_log(unit_price) - _signed_log(list_price))
    )
    items = when(item_count() > 0, col("items")).otherwise(array(lit(None)))
    return (
        join_lookup(
            order_lines(orders.withColumns(size_exprs | {"items": items})),
            price_lookup,
            ["sku"],
            "left",
        )
        .groupBy(*_ORDER_KEYS, *_SIZE_COLUMNS)
        .agg(
            log(clip_lower("line_count", 1)).alias("basket_size"),
            _signed_log(F.max(F.abs(quantity.cast("bigint")))).alias(
                "largest_quantity"
            ),
            _signed_log(col("order_value")).alias("basket_value"),
            zero_if_null(F.max(price_gap)).alias("price_gap"),
            avg(list_price.isNull().cast("int")).alias("unknown_share"),
            avg((quantity <= 0).cast("int")).alias("void_share"),
        )
    )


def score(features: DataFrame, min_score: float) -> DataFrame:
    """Score each order by its distance from its store's baseline, in standard deviations.

    ``main_trait`` is the feature that contributes most to ``score``. Orders without a store are
    compared with the chain-wide baseline.
    """
    features = materialize(features)
    chain_baseline = features.agg(
        *(
            _baseline_struct(avg(name), var_pop(name), name)
            for name in FEATURE_MIN_SCALES
        )
    )
    orders = features.withColumn(
        "chain", materialize(chain_baseline.select(struct("*"))).scalar()
    )
    by_store = orders.filter(col("store_id").isNotNull()).groupBy("store_id", "chain")
    store_baselines = by_store.agg(
        struct(*map(_store_baseline, FEATURE_MIN_SCALES)).alias("store")
    ).drop("chain")
    baseline = coalesce("store", "chain")
    z_scores = {
        name: F.abs(col(name) - baseline[name].mean) / baseline[name].spread
        for name in FEATURE_MIN_SCALES
    }
    distance = sqrt(sum(z * z for z in z_scores.values()))
    named_scores = (
        struct(z_scores[name].alias("step"), lit(name).alias("trait"))
        for name in FEATURE_MIN_SCALES
    )
    return join_lookup(
        orders, materialize(store_baselines), ["store_id"], "left"
    ).select(
        *_ORDER_KEYS,
        *_SIZE_COLUMNS,
        distance.alias("score"),
        greatest(*named_scores)["trait"].alias("main_trait"),
        (distance > min_score).alias("is_unusual"),
    )


def _signed_log(value: Column) -> Column:
    """Apply a sign-preserving log1p transform that is finite for any input."""
    magnitude = least(F.abs(value), lit(sys.float_info.max))
    return when(value < 0, -log1p(magnitude)).otherwise(log1p(magnitude))


def _store_baseline(name: str) -> Column:
    prior = col("chain")[name]
    clip_bound = _CLIP_LIMIT * prior.spread
    deviation = greatest(least(col(name) - prior.mean, clip_bound), -clip_bound)
    weight = count("*") + _CHAIN_PRIOR_WEIGHT
    shift = F.sum(deviation) / weight
    variance = (
        F.sum(deviation * deviation) + _CHAIN_PRIOR_WEIGHT * prior.spread**2
    ) / weight - shift * shift
    return _baseline_struct(prior.mean + shift, variance, name)


def _baseline_struct(mean: Column, variance: Column, name: str) -> Column:
    stddev = sqrt(clip_lower(variance, FEATURE_MIN_SCALES[name] ** 2))
    return struct(mean.alias("mean"), stddev.alias("spread")).alias(name)

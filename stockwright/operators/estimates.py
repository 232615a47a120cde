"""Sampling and approximate aggregates, using sketches whose size does not grow with sales volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sha2,
    when,
    xxhash64,
)

from stockwright.functions.dates import week_start
from stockwright.functions.items import items_value
from stockwright.functions.quantities import ceil_div
from stockwright.operators.aggregate import DAY_AND_SKU
from stockwright.operators.ranking import with_row_number

# 2**13 registers: a standard error of about 1.2% in at most 8 KB per sketch.
HLL_PRECISION = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Enough counters to keep the error in a SKU's count below 0.1% of the day's lines.
MAX_TRACKED_SKUS = 4096


def stratified_sample(orders: DataFrame, downsample_factor: int) -> DataFrame:
    """Sample one in ``downsample_factor`` orders per day and store, rounded up, with sampling weights.

    Orders with the lowest SHA-256 of their ID are selected, so the sample is deterministic.
    """
    stratum_keys = ["batch_date", "store_id"]
    population = orders.select(*stratum_keys, "order_id").dropna().distinct()
    ranked = with_row_number(population, stratum_keys, [sha2("order_id", 256)])
    stratum_size = col("group_size")
    sample_size = ceil_div(stratum_size, downsample_factor)
    return ranked.filter(col("position") <= sample_size).select(
        *stratum_keys,
        "order_id",
        stratum_size.alias("stratum_size"),
        (stratum_size / sample_size).alias("weight"),
    )


def reach_sketches(lines: DataFrame) -> DataFrame:
    """Return the line count and mergeable HLL sketches of orders and stores per day and SKU."""
    return lines.groupBy(*DAY_AND_SKU).agg(
        count("*").alias("line_count"),
        _hll_sketch("order_id").alias("orders"),
        _hll_sketch("store_id").alias("stores"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each SKU's distinct orders and stores per week and overall (null ``week_start``)."""
    weekly = sketches.withColumn("week_start", week_start("batch_date"))
    return weekly.groupingSets(
        [["sku", "week_start"], ["sku"]], "sku", "week_start"
    ).agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("stores")).alias("approx_stores"),
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order values for each store."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    order_values = orders.filter(col("store_id").isNotNull()).select(
        "store_id", items_value(finite_only=True).alias("value")
    )
    quantiles = percentile_approx(
        "value", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return order_values.groupBy("store_id").agg(
        count("*").alias("order_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def find_frequent_skus(lines: DataFrame, min_share: float) -> DataFrame:
    """Find SKUs that appear on at least ``min_share`` of a day's lines, using a frequent-items sketch.

    The threshold is lowered by the sketch's error bound to avoid false negatives.
    """
    error = 4 / MAX_TRACKED_SKUS
    if min_share < 2 * error:
        raise ValueError(
            f"shares under {2 * error:.2%} are finer than the sketch can tell"
        )
    top_k = call_function(
        "approx_top_k", col("sku"), lit(MAX_TRACKED_SKUS), lit(MAX_TRACKED_SKUS)
    )
    daily_top_k = lines.groupBy("batch_date").agg(
        top_k.alias("top"), count("*").alias("day_lines")
    )
    sku_counts = daily_top_k.select(
        "batch_date", inline("top").alias("sku", "approx_lines"), "day_lines"
    )
    return sku_counts.filter(
        col("approx_lines") >= (min_share - error) * col("day_lines")
    )


def _hll_sketch(column_name: str) -> Column:
    # Hash the IDs first, because the sketch ignores empty strings.
    hashed = when(col(column_name).isNotNull(), xxhash64(column_name))
    return hll_sketch_agg(hashed, HLL_PRECISION)

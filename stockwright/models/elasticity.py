"""Price elasticity per category: the slope of log demand on log price within each product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    log,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from stockwright.functions.quantities import is_finite
from stockwright.operators.aggregate import DAY_AND_SKU
from stockwright.operators.ranking import with_running_totals


def compute_price_points(lines: DataFrame) -> DataFrame:
    """Compute the exact median ``price`` paid and total ``units`` sold per day and SKU.

    The median is robust to data entry errors. It is derived from cumulative line counts per price,
    so no task has to hold all prices of a high-volume SKU in memory.
    """
    price = col("unit_price")
    price_counts = (
        lines.filter((col("quantity") > 0) & (price > 0) & is_finite(price))
        .groupBy(*DAY_AND_SKU, price)
        .agg(count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    cumulative_counts = with_running_totals(
        price_counts, DAY_AND_SKU, [price], up_to=col("lines")
    )
    running_count = col("up_to")
    total_count = col("up_to_in_group")
    is_median = total_count.between(
        2 * (running_count - col("lines")), 2 * running_count
    )
    return cumulative_counts.groupBy(*DAY_AND_SKU).agg(
        avg(when(is_median, price)).alias("price"), F.sum("units").alias("units")
    )


def estimate_category_elasticities(
    price_points: DataFrame, products: DataFrame
) -> DataFrame:
    """Fit one least-squares slope per category, with product fixed effects.

    Products with no price variation carry no information about the slope and are excluded.
    """
    x, y = log("price"), log("units")
    sku_stats = price_points.groupBy("sku").agg(
        count("*").alias("points"),
        regr_sxy(y, x).alias("covariation"),
        regr_sxx(y, x).alias("variation"),
        (F.min("price") < F.max("price")).alias("price_moved"),
    )
    return (
        sku_stats.filter("price_moved")
        .join(products, "sku")
        .groupBy("category")
        .agg(
            count("*").alias("product_count"),
            F.sum("points").alias("point_count"),
            try_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
        )
    )

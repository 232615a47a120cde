"""Predict which products in stock at the start of a day will be out of stock a few days later."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, datediff, lit, log, log1p

from stockwright.functions.dates import last_day
from stockwright.functions.quantities import clip_lower, zero_if_null
from stockwright.models.risk import with_risk
from stockwright.operators.aggregate import DAY_AND_SKU, aggregate_daily_stock
from stockwright.operators.timeline import date_range_window
from stockwright.sources.storage import materialize

_LOOKBACK_DAYS = 28


def predict_stockout_risk(
    sales: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    days_ahead: int,
    recent_days: int,
) -> DataFrame:
    """Return stockout risk and outcome for examples with an outcome in the last ``recent_days``.

    An example is a product that is in stock on one day and has a stock snapshot ``days_ahead``
    later. To avoid leakage, training uses only outcomes observed before the first scored date.
    """
    feature_exprs = _feature_columns()
    future_stock = F.sum("current_stock").over(
        date_range_window(days_ahead, days_ahead)
    )
    examples = materialize(
        aggregate_daily_stock(stock)
        .join(sales, DAY_AND_SKU, "left")
        .join(products.select("sku", "safety_stock_qty"), "sku")
        .select(
            "sku",
            "batch_date",
            "current_stock",
            (future_stock <= 0).alias("ran_out"),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        )
        .filter((col("current_stock") > 0) & col("ran_out").isNotNull())
        .withColumn("age", datediff(last_day(stock), "batch_date"))
    )
    test_df = examples.filter(col("age") < recent_days + days_ahead)
    train_df = examples.filter(col("age") >= recent_days + 2 * days_ahead)
    assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
    return with_risk(
        test_df, train_df.withColumn("count", lit(1)), "ran_out", assembler
    ).select("sku", "batch_date", "current_stock", "ran_out", "risk")


def _feature_columns() -> dict[str, Column]:
    """Build features from opening stock and prior days. Same-day sales are not yet available."""
    stock = col("current_stock")
    lookback_window = date_range_window(-_LOOKBACK_DAYS, -1)
    demand = zero_if_null("daily_demand")
    avg_demand = avg(demand).over(lookback_window)
    last_week_demand = coalesce(avg(demand).over(date_range_window(-7, -6)), avg_demand)
    previous_stock = coalesce(F.sum(stock).over(date_range_window(-1, -1)), stock)
    log_cover = _log_ratio(stock, avg_demand)
    return {
        "cover": log_cover,
        "cover_beyond_two_days": clip_lower(log_cover - log(lit(2.0)), 0.0),
        # If stock was already low yesterday, a replenishment is more likely to be in transit.
        "cover_yesterday": _log_ratio(previous_stock, avg_demand),
        "usual_cover": _log_ratio(
            coalesce(avg(stock).over(lookback_window), stock), avg_demand
        ),
        "safety_cover": _log_ratio(col("safety_stock_qty"), avg_demand),
        "same_days_last_week": _log_ratio(last_week_demand, avg_demand),
        "share_of_days_out": zero_if_null(
            avg((stock <= 0).cast("int")).over(lookback_window)
        ),
    }


def _log_ratio(numerator: Column, denominator: Column) -> Column:
    return log1p(clip_lower(numerator, 0)) - log1p(clip_lower(denominator, 0))

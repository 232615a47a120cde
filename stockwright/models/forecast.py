"""Forecast daily demand per product one week ahead.

Each forecast is a weekday seasonality factor times a weighted blend of the product's recent demand
levels. The weights come from a single regression across all products, trained to predict each
historical week from the preceding weeks.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_sub,
    datediff,
    desc,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    median,
    posexplode,
    sequence,
)

from stockwright.functions.dates import first_day, last_day
from stockwright.functions.quantities import (
    clip_lower,
    zero_if_null,
    total,
    sum_if,
    int_div,
)
from stockwright.sources.storage import materialize

_DAYS_PER_WEEK = 7
_LEVEL_COLUMNS = ["last_days", "last_week", "last_month", "all_time"]
# Cap labels at this multiple of the highest demand level so bulk orders do not dominate the fit.
_OUTLIER_CAP_FACTOR = 3


def forecast_last_week(
    sales: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Forecast each product's demand for the last seven dates of ``orders`` from earlier data.

    The result includes ``actual`` and ``week_before`` demand for evaluating the ``forecast``.
    """
    # Weeks and the days within them are indexed backwards: week 0, slot 0 is the last date.
    days_ago = datediff(last_day(orders), "batch_date")
    daily_sales = materialize(
        sales.join(products, "sku", "left_semi").select(
            "sku",
            int_div(days_ago, _DAYS_PER_WEEK).alias("week"),
            (days_ago % _DAYS_PER_WEEK).alias("slot"),
            "daily_demand",
        )
    )
    weekday_factors = _compute_weekday_factors(daily_sales.filter(col("week") > 0))
    features = materialize(
        _build_features(
            _build_weekly_demand(daily_sales, orders, products), weekday_factors
        )
    )
    forecast = _fit_level_blend(
        features.filter((col("week") > 0) & (col("last_month") > 0))
    )
    return features.filter(col("week") == 0).select(
        "sku",
        date_sub(last_day(orders), "slot").alias("forecast_date"),
        "actual",
        "week_before",
        clip_lower(forecast, 0.0).alias("forecast"),
    )


def _compute_weekday_factors(daily_sales: DataFrame) -> list[float]:
    """Compute median chain-wide demand for each weekday slot, relative to an average day."""
    daily_totals = daily_sales.groupBy("week", "slot").agg(
        total(clip_lower("daily_demand", 0)).alias("units")
    )
    trading_days = daily_totals.filter(col("units") > 0)
    median_by_slot = dict(trading_days.groupBy("slot").agg(median("units")).collect())
    mean = sum(median_by_slot.values()) / len(median_by_slot) if median_by_slot else 1.0
    return [median_by_slot.get(slot, mean) / mean for slot in range(_DAYS_PER_WEEK)]


def _build_weekly_demand(
    daily_sales: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one row per product and week in the date range, with a seven-slot ``demand`` array."""
    oldest_week = int_div(datediff(last_day(orders), first_day(orders)), _DAYS_PER_WEEK)
    week_spine = products.withColumn("weeks", sequence(lit(0), oldest_week)).select(
        "sku", explode("weeks").alias("week")
    )
    demand = array(
        *(sum_if(col("slot") == slot, "daily_demand") for slot in range(_DAYS_PER_WEEK))
    )
    padded_sales = daily_sales.unionByName(
        week_spine, allowMissingColumns=True
    ).repartition("sku")
    return padded_sales.groupBy("sku", "week").agg(demand.alias("demand"))


def _build_features(
    weekly_demand: DataFrame, weekday_factors: list[float]
) -> DataFrame:
    """Build one row per product and date, with demand levels computed from prior weeks only."""
    deseasonalized = [
        clip_lower(col("demand")[slot], 0) / factor
        for slot, factor in enumerate(weekday_factors)
    ]
    sku_window = Window.partitionBy("sku").orderBy(desc("week"))
    levels = [
        lag(_trimmed_mean(deseasonalized[:3])).over(sku_window),
        lag("level").over(sku_window),
        avg("level").over(sku_window.rowsBetween(-4, -1)),
        avg("level").over(sku_window.rowsBetween(Window.unboundedPreceding, -1)),
    ]
    weekly_features = weekly_demand.withColumn(
        "level", _trimmed_mean(deseasonalized)
    ).withColumns(
        {**dict(zip(_LEVEL_COLUMNS, levels)), "earlier": lag("demand").over(sku_window)}
    )
    factor = get(lit(weekday_factors), "slot")
    return weekly_features.select(
        "*", posexplode("demand").alias("slot", "actual")
    ).select(
        "sku",
        "week",
        "slot",
        "actual",
        zero_if_null(get("earlier", "slot")).alias("week_before"),
        *((zero_if_null(name) * factor).alias(name) for name in _LEVEL_COLUMNS),
    )


def _fit_level_blend(train_df: DataFrame) -> Column:
    """Fit a weighted sum of the demand levels, falling back to ``last_month`` with no history."""
    baseline = col("last_month")
    if train_df.isEmpty():
        return baseline
    label_cap = _OUTLIER_CAP_FACTOR * greatest(*_LEVEL_COLUMNS)
    examples = train_df.withColumns(
        {
            "label": least(clip_lower("actual", 0), label_cap),
            "weight": 1 / (1 + baseline),
        }
    )
    assembler = VectorAssembler(inputCols=_LEVEL_COLUMNS, outputCol="features")
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal"
    )
    # Round for reproducibility: the last digits depend on task completion order.
    weights = (
        regression.fit(assembler.transform(examples)).coefficients.toArray().round(6)
    )
    return sum(
        col(name) * float(weight) for name, weight in zip(_LEVEL_COLUMNS, weights)
    )


def _trimmed_mean(values: list[Column]) -> Column:
    """Return the mean excluding the maximum and minimum, such as a bulk order or missing batch."""
    return (sum(values) - greatest(*values) - least(*values)) / (len(values) - 2)

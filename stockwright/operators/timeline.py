"""Daily time series helpers. Inputs have one row per entity and day, so window and array sizes
are bounded by the number of calendar days, regardless of sales volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    collect_list,
    concat,
    datediff,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
)

from stockwright.functions.dates import first_day, last_day


def date_ordered_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("batch_date")


def next_batch_date(*keys: str) -> Column:
    """Return the next ``batch_date`` that has a row for the same keys."""
    return lead("batch_date").over(date_ordered_window(*keys))


def date_range_window(start: int, end: int, key: str = "sku") -> WindowSpec:
    """Return a per-key window from ``start`` to ``end`` days relative to this row, inclusive."""
    return (
        Window.partitionBy(key)
        .orderBy(unix_date("batch_date"))
        .rangeBetween(start, end)
    )


def count_calendar_days(df: DataFrame) -> Column:
    """Count the days from a table's first ``batch_date`` to its last, inclusive."""
    return df.agg(datediff(F.max("batch_date"), F.min("batch_date")) + 1).scalar()


def build_demand_series(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Build a date-ordered demand ``series`` per sold SKU over the date range of ``orders``.

    Dates without sales are zero-filled.
    """
    sku_sales = sales.groupBy("sku").agg(
        collect_list(struct("batch_date", "daily_demand")).alias("sold")
    )
    with_calendar = sku_sales.withColumn(
        "calendar", sequence(first_day(orders), last_day(orders))
    )
    zero_demand = lit(0).cast("bigint").alias("daily_demand")
    zero_filled = transform(
        array_except("calendar", "sold.batch_date"),
        lambda day: struct(day.alias("batch_date"), zero_demand),
    )
    return with_calendar.select(
        "sku", sort_array(concat("sold", zero_filled)).alias("series")
    )

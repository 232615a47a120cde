"""Jobs that fit models to historical data. Predictions are returned with actuals for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.models import (
    anomalies,
    delays,
    elasticity,
    forecast,
    segments,
    stockouts,
)
from stockwright.operators.lines import order_lines, sold_lines
from stockwright.plans.common import SALES_CTES, load_daily_sales
from stockwright.sources.tables import Tables


def demand_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's daily demand for the latest week from the preceding weeks."""
    tables = Tables(spark, data_dir)
    return forecast.forecast_last_week(
        load_daily_sales(tables), tables.orders, tables.products
    )


def stockout_risk_model(
    spark: SparkSession, data_dir: str, days_ahead: int = 2, recent_days: int = 7
) -> DataFrame:
    """Predict the risk that an in-stock product is out of stock ``days_ahead`` days later."""
    tables = Tables(spark, data_dir)
    return stockouts.predict_stockout_risk(
        load_daily_sales(tables), tables.stock, tables.products, days_ahead, recent_days
    )


def delivery_delay_model(
    spark: SparkSession, data_dir: str, recent_days: int = 14
) -> DataFrame:
    """Predict the risk that each recent purchase line exceeds its supplier's lead time."""
    tables = Tables(spark, data_dir)
    return delays.predict_delay_risk(
        tables.purchase_lines, tables.suppliers, recent_days
    )


def store_segmentation(
    spark: SparkSession, data_dir: str, num_segments: int = 4, min_lines: int = 200
) -> DataFrame:
    """Cluster stores into ``num_segments`` segments by the category mix of their orders."""
    tables = Tables(spark, data_dir)
    profiles = segments.build_store_profiles(
        order_lines(tables.orders), tables.products, min_lines
    )
    return segments.segment(profiles, num_segments)


def order_anomaly_scores(
    spark: SparkSession, data_dir: str, min_score: float = 6.0
) -> DataFrame:
    """Score each order against its store's baseline to detect anomalies that fixed rules miss."""
    tables = Tables(spark, data_dir)
    return anomalies.score(
        anomalies.extract_order_features(tables.orders, tables.products), min_score
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category: the percent change in demand per 1% price rise."""
    tables = Tables(spark, data_dir)
    price_points = elasticity.compute_price_points(sold_lines(tables.orders))
    return elasticity.estimate_category_elasticities(price_points, tables.products)


PRICE_ELASTICITY_SQL = f"""
WITH {SALES_CTES},
points AS (
    SELECT sku, median(unit_price) AS price, ln(price) AS x, ln(sum(quantity)) AS y FROM sold
    WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price) GROUP BY sku, batch_date),
centred AS (
    SELECT sku, x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy FROM points
    WINDOW product AS (PARTITION BY sku) QUALIFY count(DISTINCT price) OVER product > 1)
SELECT category, count(DISTINCT sku) AS product_count, count(*) AS point_count,
       sum(dx * dy) / sum(dx * dx) AS elasticity
FROM centred JOIN products USING (sku) GROUP BY category"""

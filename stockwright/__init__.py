"""Retail replenishment on Spark: generate supplier orders from store orders and stock levels."""

__version__ = "0.1.0"

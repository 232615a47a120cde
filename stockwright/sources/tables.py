"""Readers for input tables, each stored as a Parquet file or directory named ``<table>.parquet``.

Raw order and stock data may instead be stored as individual files in ``orders/YYYY-MM-DD`` and
``stock/YYYY-MM-DD``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockwright.schemas import INPUT_TABLE_SCHEMAS
from stockwright.sources import day_folders, storage

log = logging.getLogger(__name__)

# Maximum input size per micro-batch, so a large backlog is processed incrementally.
BYTES_PER_TRIGGER = 64 * 2**30

_RAW_FILE_FOLDERS = {"order_files": "orders", "stock_files": "stock"}


class TableSource(Protocol):
    """Interface for reading tables by name from a directory, the master store or a database."""

    def read(self, name: str) -> DataFrame: ...


def _cached_table_property(name: str) -> cached_property:
    return cached_property(lambda tables: tables.read(name))


@dataclass(frozen=True)
class Tables:
    """The input tables in ``data_dir``, read with their declared schemas.

    Each table property caches its file listing, so all steps of a job see the same rows.
    """

    spark: SparkSession
    data_dir: str

    orders = _cached_table_property("store_orders")
    stock = _cached_table_property("stock_snapshots")
    order_files = _cached_table_property("order_files")
    stock_files = _cached_table_property("stock_files")
    products = _cached_table_property("products")
    suppliers = _cached_table_property("suppliers")
    warehouses = _cached_table_property("warehouses")
    safety_stocks = _cached_table_property("safety_stocks")
    product_feed = _cached_table_property("product_feed")
    supplier_feed = _cached_table_property("supplier_feed")
    purchase_lines = _cached_table_property("purchase_lines")

    def location(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def has(self, name: str) -> bool:
        return storage.exists(self.spark, self.location(name))

    def read(self, name: str) -> DataFrame:
        if root := self._loose_root(name):
            return day_folders.read_files(self.spark, root)
        return self.spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
            self.location(name)
        )

    def files_of(self, name: str, day: date | None) -> DataFrame:
        """Read ``order_files`` or ``stock_files`` for one day, or all days if ``day`` is ``None``."""
        if day is None:
            return self.read(name)
        if root := self._loose_root(name):
            return day_folders.read_files(self.spark, root, [day])
        return self.read(name).filter(col("batch_date") == day)

    def unstreamed_files(self, name: str) -> DataFrame | None:
        """Return the zero-byte raw files that ``stream`` skips, or ``None`` for a Parquet source."""
        root = self._loose_root(name)
        return day_folders.empty_files(self.spark, root) if root else None

    def stream(
        self, name: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
    ) -> DataFrame:
        """Read the table as a stream that processes each file once."""
        if root := self._loose_root(name):
            return day_folders.stream_files(self.spark, root, bytes_per_trigger)
        path = self.location(name)
        if storage.is_file(self.spark, path):
            # The file stream source rejects a single file path but accepts a glob that matches it.
            path = f"{self.data_dir}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(INPUT_TABLE_SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", bytes_per_trigger).parquet(path)

    def _loose_root(self, name: str) -> str | None:
        if name in _RAW_FILE_FOLDERS and not self.has(name):
            return f"{self.data_dir}/{_RAW_FILE_FOLDERS[name]}"
        return None


def try_read_table(source: TableSource, name: str) -> DataFrame | None:
    """Read a table, or log a warning and return ``None`` if it is missing, corrupt or unreachable."""
    try:
        df = source.read(name)
        df.isEmpty()
    except (PySparkException, Py4JJavaError, FileNotFoundError) as error:
        log.warning("cannot read %s: %s", name, str(error).partition("\n")[0])
        return None
    return df

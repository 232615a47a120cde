"""Data lake table definitions: locations, file formats and schemas."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockwright import schemas
from stockwright.schemas import MONEY_TYPE
from stockwright.sources import storage
from stockwright.sources.day_table import DayTable
from stockwright.sources.master_store import MasterStore
from stockwright.sources.raw_files import STOCK_LINE_SCHEMA
from stockwright.sources.run_log import RunLog
from stockwright.sources.storage import COMPRESSION_CODEC
from stockwright.sources.tables import Tables

ORDERS_FOLDER = "output/supplier_orders"

_ITEM_FIELDS = "sku string, quantity int, unit_price double"
_ORDER_FIELDS = "order_id string, store_id string, order_date string"

LANDED_FILE_SCHEMA = "file_path string, batch_date date, content binary"
ORDER_LINE_SCHEMA = f"batch_date date, {_ORDER_FIELDS}, line_no int, {_ITEM_FIELDS}"
FILE_ORDER_LINE_SCHEMA = (
    f"file_path string, batch_date date, {_ORDER_FIELDS}, {_ITEM_FIELDS}"
)
FILE_STOCK_LINE_SCHEMA = f"file_path string, batch_date date, {STOCK_LINE_SCHEMA}"
REJECT_SCHEMA = """
    source string, file_path string, line_no bigint, batch_date date, reason string,
    raw_text string"""
LATEST_ORDER_SCHEMA = f"""
    {_ORDER_FIELDS}, batch_date date, received_at timestamp_ntz, line_count int, total_quantity bigint,
    copies bigint, items array<{schemas.ITEM_SCHEMA}>"""
SKU_DAILY_SCHEMA = """
    batch_date date, sku string, total_quantity bigint, num_orders bigint, num_stores bigint,
    avg_quantity_per_order double, total_value double"""
REACH_SKETCH_SCHEMA = (
    "batch_date date, sku string, line_count bigint, orders binary, stores binary"
)
NET_DEMAND_SCHEMA = f"""
    batch_date date, sku string, product_name string, category string, supplier_id string,
    daily_demand bigint, current_stock bigint, safety_stock_qty bigint, net_demand bigint,
    rounded_demand bigint, final_order_qty bigint, unit_price decimal(10,2), order_value {MONEY_TYPE}"""
SUPPLIER_ORDER_LINE_SCHEMA = f"""
    batch_date date, supplier_id string, sku string, product_name string, category string,
    quantity_ordered bigint, pack_size int, moq int, unit_price decimal(10,2), line_total {MONEY_TYPE},
    unit_of_measure string, supplier_folder string"""
PACK_ORDER_LINE_SCHEMA = f"""
    batch_date date, supplier_id string, supplier_name string, contact_email string,
    contact_phone string, lead_time_days int, sku string, product_name string, category string,
    final_order_qty bigint, unit_price decimal(10,2), pack_size int, order_value {MONEY_TYPE}"""
AMENDMENT_SCHEMA = f"""
    batch_date date, supplier_id string, sku string, action string, sent_quantity bigint,
    new_quantity bigint, value_change {MONEY_TYPE}, supplier_folder string"""
MANIFEST_SCHEMA = f"""
    batch_date date, supplier_id string, supplier_name string, file_name string,
    product_count bigint, total_quantity bigint, total_value {MONEY_TYPE}, location string"""
SKIPPED_SUPPLIER_SCHEMA = f"""
    batch_date date, supplier_id string, reason string, product_count bigint,
    total_quantity bigint, total_value {MONEY_TYPE}"""
EXCEPTION_SCHEMA = f"""
    batch_date date, sku string, type string, severity string, product_name string,
    quantity bigint, value {MONEY_TYPE}, current_stock bigint, safety_stock bigint, message string,
    order_value {MONEY_TYPE}"""
AUDIT_SCHEMA = """
    batch_date date, status string, skus_sold bigint, demand_rows bigint, demand_value double,
    supplier_orders bigint, ordered_value double, exceptions bigint"""
DAY_TEXT_SCHEMA = "batch_date date, value string"
SUPPLIER_TEXT_SCHEMA = "batch_date date, supplier_folder string, value string"

_RAW_TEXT_OPTIONS = {"bulky": True, "compression": "gzip"}


def _day_table_property(
    folder: str, schema: str, file_format: str = "parquet", **options
) -> property:
    return property(lambda lake: lake.day_table(folder, schema, file_format, **options))


def _supplier_table_property(folder: str, schema: str, file_format: str) -> property:
    return _day_table_property(
        folder, schema, file_format, split_by=("supplier_folder",)
    )


@dataclass(frozen=True)
class Lake:
    """Provides access to the data lake tables under ``root``."""

    spark: SparkSession
    root: str

    landed_order_files = _day_table_property("raw/order_files", LANDED_FILE_SCHEMA)
    landed_stock_files = _day_table_property("raw/stock_files", LANDED_FILE_SCHEMA)
    raw_orders = _day_table_property(
        "raw/orders", schemas.STORE_ORDERS_SCHEMA, "json", **_RAW_TEXT_OPTIONS
    )
    raw_stock = _day_table_property(
        "raw/stock", schemas.STOCK_SNAPSHOTS_SCHEMA, "csv", **_RAW_TEXT_OPTIONS
    )

    file_order_lines = _day_table_property(
        "loaded/file_order_lines", FILE_ORDER_LINE_SCHEMA
    )
    file_stock = _day_table_property("loaded/file_stock", FILE_STOCK_LINE_SCHEMA)
    order_lines = _day_table_property(
        "loaded/order_lines", f"{ORDER_LINE_SCHEMA}, source string"
    )
    clean_lines = _day_table_property("loaded/clean_lines", ORDER_LINE_SCHEMA)
    latest_orders = _day_table_property("loaded/latest_orders", LATEST_ORDER_SCHEMA)

    sold_lines = _day_table_property(
        "processed/sold_lines",
        ORDER_LINE_SCHEMA,
        bulky=True,
        compression=COMPRESSION_CODEC,
    )
    sku_daily = _day_table_property("processed/sku_daily", SKU_DAILY_SCHEMA, "csv")
    net_demand = _day_table_property("processed/net_demand", NET_DEMAND_SCHEMA, "csv")
    reach_sketches = _day_table_property(
        "processed/reach_sketches", REACH_SKETCH_SCHEMA
    )

    sku_daily_parquet = _day_table_property(
        "published/sku_daily_parquet", SKU_DAILY_SCHEMA, compression=COMPRESSION_CODEC
    )
    sku_daily_json = _day_table_property(
        "published/sku_daily_json", SKU_DAILY_SCHEMA, "json", compression="gzip"
    )

    supplier_orders = _supplier_table_property(
        ORDERS_FOLDER, SUPPLIER_ORDER_LINE_SCHEMA, "csv"
    )
    order_manifest = _day_table_property("output/order_manifest", MANIFEST_SCHEMA)
    skipped_suppliers = _day_table_property(
        "output/skipped_suppliers", SKIPPED_SUPPLIER_SCHEMA
    )
    order_amendments = _supplier_table_property(
        "output/order_amendments", AMENDMENT_SCHEMA, "csv"
    )
    pack_order_lines = _day_table_property(
        "output/pack_order_lines", PACK_ORDER_LINE_SCHEMA
    )
    order_documents = _supplier_table_property(
        "output/order_documents", SUPPLIER_TEXT_SCHEMA, "text"
    )
    exceptions = _day_table_property("output/exceptions", EXCEPTION_SCHEMA)
    exception_reports = _day_table_property(
        "output/exception_reports", DAY_TEXT_SCHEMA, "text"
    )
    exception_digests = _day_table_property(
        "output/exception_digests", DAY_TEXT_SCHEMA, "text"
    )

    rejected_order_files = _day_table_property("quarantine/order_files", REJECT_SCHEMA)
    rejected_stock_lines = _day_table_property("quarantine/stock_lines", REJECT_SCHEMA)
    faulty_lines = _day_table_property(
        "quarantine/order_lines", f"{ORDER_LINE_SCHEMA}, faults array<string>"
    )
    unidentified_orders = _day_table_property(
        "quarantine/orders_without_id", schemas.STORE_ORDERS_SCHEMA
    )

    audit = _day_table_property("logs/audit", AUDIT_SCHEMA)

    @classmethod
    def at(cls, spark: SparkSession, lake_dir: str | None = None) -> Lake:
        """Open the lake at ``lake_dir``, or a new one under the session's shared directory."""
        return cls(
            spark,
            str(lake_dir).rstrip("/") if lake_dir else storage.new_work_dir(spark),
        )

    @property
    def masters(self) -> MasterStore:
        return MasterStore(self.spark, self.path("masters"))

    @property
    def default_database(self) -> str:
        """Catalog database name derived from the root path, so two lakes never share tables."""
        return f"stockwright_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"

    def open_log(self) -> RunLog:
        """Load the current run log for the daily batch stages."""
        return RunLog(self.spark, self.path("logs/stages"))

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def day_table(
        self, folder: str, schema: str, file_format: str = "parquet", **options
    ) -> DayTable:
        return DayTable(self.spark, self.path(folder), schema, file_format, **options)

    def save(self, folder: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned Parquet table with ``df`` and read it back."""
        df.write.mode("overwrite").parquet(self.path(folder))
        return self.spark.read.schema(df.schema).parquet(self.path(folder))


@dataclass(frozen=True)
class _TablesWithMasters(Tables):
    masters: MasterStore

    def location(self, name: str) -> str:
        return (
            self.masters.location(name)
            if self.masters.has(name)
            else super().location(name)
        )


def open_lake(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> tuple[Tables, Lake]:
    """Return a job's input tables and lake. Master tables in the lake override matching inputs."""
    lake = Lake.at(spark, lake_dir)
    return _TablesWithMasters(spark, data_dir, lake.masters), lake


def open_input_tables(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> Tables:
    """Return a read-only job's input tables, preferring master tables in ``lake_dir`` if given."""
    return (
        open_lake(spark, data_dir, lake_dir)[0] if lake_dir else Tables(spark, data_dir)
    )

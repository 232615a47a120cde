"""Test data builders with sensible defaults, so that tests specify only the relevant fields."""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwright.schemas import INPUT_TABLE_SCHEMAS

_serial = count(1)


def day(number: int) -> date:
    """Return the date ``number`` days after the base date, which is a Monday."""
    return date(2025, 3, 3) + timedelta(days=number)


def item(
    sku: str | None, quantity: int | None = 1, unit_price: float | None = 1.0, **more
) -> dict:
    return {"sku": sku, "quantity": quantity, "unit_price": unit_price} | more


def order(*items: dict | None, on: int = 0, **more) -> dict:
    return {
        "order_id": f"O-{next(_serial)}",
        "store_id": "STORE-1",
        "order_date": str(day(on)),
        "items": list(items),
        "batch_date": day(on),
        "received_at": datetime.combine(day(on), time(12)),
    } | more


def stock_snapshot(sku: str | None, units: int | None, on: int = 0, **more) -> dict:
    return {
        "snapshot_date": str(day(on)),
        "warehouse_id": "WH-1",
        "sku": sku,
        "available_qty": units,
        "reserved_qty": 0,
        "batch_date": day(on),
    } | more


def product(sku: str, supplier_id: str = "SUP-1", **more) -> dict:
    return {
        "sku": sku,
        "product_name": f"Thé {sku}",
        "category": "EPICERIE",
        "supplier_id": supplier_id,
        "unit_price": Decimal("2.50"),
        "pack_size": 6,
        "moq": 12,
        "unit_of_measure": "box",
        "safety_stock_qty": 0,
        "is_active": True,
    } | more


def supplier(supplier_id: str = "SUP-1", **more) -> dict:
    return {
        "supplier_id": supplier_id,
        "supplier_name": f"Société {supplier_id}",
        "lead_time_days": 2,
        "min_order_value": Decimal(0),
        "is_active": True,
    } | more


def raw_file(name: str, text: str, on: int = 0) -> dict:
    return {"file_path": f"{day(on)}/{name}", "batch_date": day(on), "file_text": text}


def order_file(name: str, *items: dict | None, on: int = 0) -> dict:
    return raw_file(name, json.dumps([order(*items, on=on)], default=str, indent=2), on)


def append_rows(data_dir: str | Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLE_SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{next(_serial)}.parquet"
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables; those not given are empty."""
    for table_name in INPUT_TABLE_SCHEMAS:
        append_rows(data_dir, table_name, rows.pop(table_name, []))
    assert not rows, f"no such tables: {list(rows)}"
    return str(data_dir)


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    records = map(tuple, rows.select(*(columns or rows.columns)).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def get_data_file_mtimes(data_dir: str | Path) -> dict[str, int]:
    """Map each data file under ``data_dir`` to its modification time in nanoseconds."""
    files = (path for path in Path(data_dir).rglob("part-*") if path.is_file())
    return {str(path): path.stat().st_mtime_ns for path in sorted(files)}

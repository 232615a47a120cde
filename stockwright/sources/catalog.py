"""Register lake tables in the Spark catalog and run ad hoc SELECT queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_date

from stockwright.sources.day_table import READ_OPTIONS, DayTable
from stockwright.sources.storage import make_folder


@dataclass(frozen=True)
class Catalog:
    """A database of external tables. Dropping a table does not delete its files."""

    spark: SparkSession
    database: str

    def create_database(self, location: str) -> None:
        name = _quote_identifier(self.database)
        location = make_folder(self.spark, location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_literal(location)}"
        )

    def register(self, name: str, table: DayTable, replace: bool = False) -> None:
        """Register ``table`` as an external table. Call ``add_days`` to discover its partitions."""
        if replace:
            self.drop(name)
        # The catalog would resolve a relative path against the database location.
        path = make_folder(self.spark, table.path)
        options = {"path": path, **READ_OPTIONS.get(table.file_format, {})}
        options_sql = ", ".join(
            f"{_quote_literal(key)} {_quote_literal(value)}"
            for key, value in options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._qualified(name)} ({table.schema})"
            f" USING {table.file_format} OPTIONS ({options_sql})"
            f" PARTITIONED BY ({', '.join((table.day_column, *table.split_by))})"
        )

    def add_days(self, name: str) -> None:
        """Register date partitions that exist in storage but are not yet in the catalog."""
        self.spark.catalog.recoverPartitions(self._qualified(name))

    def drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def table_names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {_quote_identifier(self.database)}")
        return sorted(row.tableName for row in tables.collect() if not row.isTemporary)

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def row_count(self, name: str) -> int | None:
        """Return the table's row count, or ``None`` if the table does not exist."""
        return self.read(name).count() if self.has(name) else None

    def verify(self, name: str, table: DayTable) -> None:
        """Raise unless the table exists and its column names and types match the declared schema."""
        if not self.has(name):
            raise LookupError(f"table {name} is missing from database {self.database}")
        expected_schema = {
            field.name: field.dataType.simpleString() for field in table.fields
        }
        actual_schema = dict(self.read(name).dtypes)
        if actual_schema != expected_schema:
            raise TypeError(
                f"table {name} has columns {actual_schema}, not {expected_schema}"
            )

    def _qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"


def create_day_view(
    name: str, df: DataFrame, day: date | Column | None = None
) -> DataFrame:
    """Create a temporary view filtered to ``day``, or by default the current date at query time."""
    view = df.filter(col("batch_date") == (current_date() if day is None else day))
    view.createOrReplaceTempView(name)
    return view


def run_select(
    spark: SparkSession,
    views: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, object] | Sequence[object] | None = None,
) -> DataFrame:
    """Run a SELECT over the given views, binding its ``:name`` or ``?`` parameters as values.

    Non-query statements are rejected before execution.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    query = statement.strip().removesuffix(";")
    try:
        # Only a query parses as a subquery, and analysing it does not execute it.
        spark.sql(f"SELECT 1 FROM (\n{query}\n)", args=parameters)
    except ParseException as error:
        raise ValueError(f"expected a single SELECT statement: {error}") from error
    return spark.sql(query, args=parameters)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

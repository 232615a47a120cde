"""A date-partitioned table in which reruns overwrite entire daily partitions."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat_ws, left, lit, regexp_replace, sha2
from pyspark.sql.types import StructType

from stockwright.functions.frames import create_small_dataframe, union_by_name
from stockwright.session import (
    MAX_FILE_WRITERS_CONFIG_KEY,
    default_setting,
    run_concurrently,
)
from stockwright.sources import storage

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# By default, Spark truncates JSON timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
WRITE_OPTIONS = {"csv": _CSV_OPTIONS, "json": _JSON_OPTIONS}
READ_OPTIONS = {
    # Null is written as an empty field and '' as two quotes. Spark only distinguishes them on read
    # if nullValue is non-empty, so use a sentinel wrapped in Unicode noncharacters.
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": "\uffffnull\uffff",
        "mode": "FAILFAST",
    },
    "json": {**_JSON_OPTIONS, "mode": "FAILFAST"},
}


def collect_distinct_days(*dfs: DataFrame, column: str = "batch_date") -> list[date]:
    """Return the sorted distinct dates in the DataFrames. Only one row per day is collected."""
    days_df = union_by_name(df.select(column) for df in dfs).distinct()
    return sorted(row[0] for row in days_df.collect())


@dataclass(frozen=True)
class DayTable:
    """A table under ``path/<day column>=YYYY-MM-DD``, optionally subpartitioned by ``split_by``.

    Uses standard Hive-style partitioning, so any engine can read the table. All formats preserve
    strings exactly, including whitespace, quotes, line breaks and the difference between '' and null.

    Set ``bulky`` for a table that is about as large as its input. Write tasks then keep one file
    open per day, because sorting by day would spill all their rows to disk.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    day_column: str = "batch_date"
    split_by: tuple[str, ...] = ()
    bulky: bool = False
    compression: str | None = None

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def folder(self, day: date) -> str:
        return f"{self.path}/{self.day_column}={day.isoformat()}"

    def days(self) -> list[date]:
        """List the days that have a partition directory, including any emptied by a rerun."""
        prefix = f"{self.day_column}="
        names = storage.list_child_names(self.spark, self.path)
        return [
            date.fromisoformat(n.removeprefix(prefix))
            for n in names
            if n.startswith(prefix)
        ]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days (all by default) without listing files in other partitions."""
        existing_days = self.days()
        selected_days = (
            existing_days if days is None else sorted(set(existing_days) & set(days))
        )
        if not selected_days:
            return create_small_dataframe(self.spark, [], self.schema)
        paths = (
            self.path
            if selected_days == existing_days
            else [self.folder(day) for day in selected_days]
        )
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        reader = reader.options(
            basePath=self.path, **READ_OPTIONS.get(self.file_format, {})
        )
        return reader.load(paths).select(*self.fields.names)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        writer = self._writer(self._conform(df), "dynamic")
        concurrent_writers = default_setting(
            df.sparkSession, MAX_FILE_WRITERS_CONFIG_KEY
        )
        with concurrent_writers if self.bulky else nullcontext():
            writer.partitionBy(self.day_column, *self.split_by).save(self.path)

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Replace all data for ``days`` with ``df``, clearing any day that has no new rows.

        A single dynamic overwrite covers all days but skips partitions that receive no rows.
        Subpartitioned days are therefore cleared before the write, and other days are cleared
        afterwards if the write skipped them. ``df`` must not read from the partitions being replaced.
        """
        existing_days = set(days) & set(self.days())
        if self.split_by:
            self._empty_days(existing_days)
            self.overwrite_partitions(df)
            return
        old_files = {
            day: storage.find_any_child(self.spark, self.folder(day))
            for day in existing_days
        }
        self.overwrite_partitions(df)
        stale_days = [
            day
            for day, path in old_files.items()
            if path and storage.exists(self.spark, path)
        ]
        self._empty_days(stale_days)

    def _empty_days(self, days: Collection[date]) -> None:
        def clear_partition(day: date) -> None:
            # A partitioned write of an empty DataFrame produces no data files.
            empty_writer = self._writer(
                create_small_dataframe(self.spark, [], self.schema), "static"
            )
            empty_writer.partitionBy(self.day_column, *self.split_by).save(
                self.folder(day)
            )

        run_concurrently(self.spark, *(partial(clear_partition, day) for day in days))

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.fields)
        )

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        options = WRITE_OPTIONS.get(self.file_format, {})
        if self.compression:
            options = {**options, "compression": self.compression}
        writer = df.write.format(self.file_format).mode("overwrite")
        return writer.options(partitionOverwriteMode=overwrite_mode, **options)


def repartition_one_file_per_key(
    df: DataFrame, keys: list[str], *sort_columns: str | Column
) -> DataFrame:
    """Repartition so that a write partitioned by ``keys`` produces one sorted file per partition.

    Uses the session's shuffle partition count, with at least one task per core. The explicit count
    stops AQE from coalescing partitions, since write cost depends on file count as well as size.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return df.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys, *sort_columns
    )


def safe_folder_name(code_column: str) -> Column:
    """Build a unique directory name from a sanitized prefix and a hash of the full code."""
    prefix = left(regexp_replace(code_column, "[^A-Za-z0-9-]", "_"), lit(40))
    return concat_ws("_", prefix, left(sha2(code_column, 256), lit(16)))


def rebalance_by_day(df: DataFrame, day_column: str = "batch_date") -> DataFrame:
    """Rebalance partitions to co-locate rows from the same day. Spark splits skewed days."""
    return df.hint("rebalance", day_column)

"""Read raw files from ``<root>/YYYY-MM-DD`` landing folders, one row per file."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    split_part,
    substring_index,
    url_decode,
)

from stockwright.functions.dates import parse_day, parse_strict_date
from stockwright.sources import storage

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DAY_FOLDER_GLOB = "????-??-??"


def read_files(
    spark: SparkSession, root: str, days: Collection[date] | None = None
) -> DataFrame:
    """Read ``file_path`` (relative to the parent of ``root``), ``batch_date`` and ``file_text``.

    If ``days`` is given, other date folders are pruned before their files are listed.
    """
    scan = _scan_day_folders(spark, root, days)
    non_empty_files = _to_raw_file_rows(
        scan.select(_relative_path("_metadata.file_path"), "content")
    )
    return non_empty_files.unionByName(_list_empty_files(scan))


def empty_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``read_files`` rows for zero-byte files, which streaming reads skip."""
    return _list_empty_files(_scan_day_folders(spark, root, None))


def stream_files(spark: SparkSession, root: str, bytes_per_trigger: int) -> DataFrame:
    """Stream each non-empty file once, with the same schema as ``read_files``."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    scan = reader.option("maxBytesPerTrigger", bytes_per_trigger).load(
        f"{root}/{_DAY_FOLDER_GLOB}"
    )
    return _to_raw_file_rows(
        scan.select(_relative_path("_metadata.file_path"), "content")
    )


def _scan_day_folders(
    spark: SparkSession, root: str, days: Collection[date] | None
) -> DataFrame:
    """Scan the date folders under ``root``, skipping any other entries with a warning."""
    if not storage.exists(spark, root):
        raise FileNotFoundError(f"there is no folder {root}")
    folders = []
    for name in storage.list_child_names(spark, root):
        try:
            day = parse_day(name)
        except ValueError:
            log.warning("%s/%s is not named after a day and is left unread", root, name)
            continue
        if days is None or day in days:
            folders.append(f"{root}/{name}")
    return spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(folders)


def _list_empty_files(scan: DataFrame) -> DataFrame:
    """Find empty files, which Spark lists but returns no rows for. The listing stays in the JVM."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    all_paths = DataFrame(uri_dataset.toDF(), spark).select(_relative_path("value"))
    empty_file_paths = all_paths.join(
        scan.select(_relative_path("_metadata.file_path")), "file_path", "left_anti"
    )
    return _to_raw_file_rows(empty_file_paths.withColumn("content", lit(b"")))


def _to_raw_file_rows(binary_files: DataFrame) -> DataFrame:
    day = parse_strict_date(split_part("file_path", lit("/"), lit(2)))
    return binary_files.filter(day.isNotNull()).select(
        "file_path",
        day.alias("batch_date"),
        col("content").cast("string").alias("file_text"),
    )


def _relative_path(uri_col: str) -> Column:
    encoded_path = substring_index(uri_col, "/", -3)
    return url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias("file_path")

"""Landing zone that preserves raw files byte for byte in a few Parquet files per day.

Stores send many small files, and storing them individually would overload file system metadata.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, sha2

from stockwright.sources.day_table import DayTable, collect_distinct_days
from stockwright.sources.storage import materialize

_FILE_KEY = ["batch_date", "file_path"]


def land(files_df: DataFrame, landing_table: DayTable) -> list[date]:
    """Upsert files into their daily partitions and return the affected days.

    Each file replaces any existing copy with the same date and path; other files are preserved.
    """
    days = collect_distinct_days(files_df)
    binary_df = _to_binary_rows(files_df)
    if set(days) & set(landing_table.days()):
        unchanged_df = landing_table.read(days).join(files_df, _FILE_KEY, "left_anti")
        binary_df = binary_df.unionByName(materialize(unchanged_df))
    landing_table.overwrite_partitions(binary_df)
    return days


def read_landed_files(
    landing_table: DayTable, days: list[date] | None = None
) -> DataFrame:
    """Read landed files as text for parsing."""
    return landing_table.read(days).select(
        *_FILE_KEY, col("content").cast("string").alias("file_text")
    )


def verify_landed_files(
    files_df: DataFrame, landing_table: DayTable, days: list[date]
) -> DataFrame:
    """Return each landed file's size and SHA-256. Raise ``OSError`` if any is missing or differs."""
    landed_df = materialize(
        _fingerprints(landing_table.read(days)).join(files_df, _FILE_KEY, "left_semi")
    )
    mismatch = (
        _fingerprints(_to_binary_rows(files_df))
        .join(landed_df, landed_df.columns, "left_anti")
        .first()
    )
    if mismatch:
        raise OSError(
            f"{mismatch.file_path} did not land intact in {landing_table.path}"
        )
    return landed_df.select("file_path", "batch_date", "size_bytes", "sha256")


def _to_binary_rows(files_df: DataFrame) -> DataFrame:
    return files_df.select(*_FILE_KEY, col("file_text").cast("binary").alias("content"))


def _fingerprints(binary_df: DataFrame) -> DataFrame:
    size = octet_length("content").cast("bigint")
    return binary_df.select(
        *_FILE_KEY, size.alias("size_bytes"), sha2("content", 256).alias("sha256")
    )

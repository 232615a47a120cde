"""Versioned master tables. Each rewrite uses a new directory, so failures don't affect readers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockwright.sources import storage

_VERSION_PREFIX = "version-"


@dataclass(frozen=True)
class MasterStore:
    """Parquet tables under ``path/<table>/version-N``; the latest committed version is current."""

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def has(self, name: str) -> bool:
        return self._current(name) is not None

    def location(self, name: str) -> str:
        """Return the directory of the table's current version."""
        current_path = self._current(name)
        if current_path is None:
            raise FileNotFoundError(f"{self.path} holds no {name} table")
        return current_path

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the table's next version and read it back."""
        next_version = max(self._numbers(name), default=0) + 1
        folder = self._folder(name, next_version)
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def insert(self, name: str, rows: DataFrame) -> None:
        """Append rows to the current version without rewriting existing files."""
        rows.write.mode("append").parquet(self.location(name))

    def _current(self, name: str) -> str | None:
        folders = (
            self._folder(name, version)
            for version in sorted(self._numbers(name), reverse=True)
        )
        return next(
            (f for f in folders if storage.exists(self.spark, f"{f}/_SUCCESS")), None
        )

    def _numbers(self, name: str) -> list[int]:
        children = storage.list_child_names(self.spark, f"{self.path}/{name}")
        return [
            int(child.removeprefix(_VERSION_PREFIX))
            for child in children
            if child.startswith(_VERSION_PREFIX)
        ]

    def _folder(self, name: str, version: int) -> str:
        return f"{self.path}/{name}/{_VERSION_PREFIX}{version:06d}"

"""Exactly-once streaming sinks for date-partitioned tables.

Late rows must never be dropped, so there is no watermark that would let Spark evict state.
State is therefore kept in the target tables instead of on the executors: each micro-batch is
reduced to partial aggregates, which are merged into only the affected date partitions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stockwright.functions.frames import union_by_name
from stockwright.sources import storage
from stockwright.sources.day_table import (
    DayTable,
    collect_distinct_days,
    rebalance_by_day,
)
from stockwright.sources.lake import Lake


def start(
    stream: DataFrame,
    lake: Lake,
    name: str,
    on_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start the named streaming query, resuming from its checkpoint.

    ``every`` is the trigger interval, such as "5 minutes". If it is omitted, the query processes
    all available data and then stops.
    """
    writer = stream.writeStream.foreachBatch(on_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", lake.path(f"streams/{name}/checkpoint")
    ).start()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across multiple writes, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def open_append_table(lake: Lake, folder: str, schema: str) -> DayTable:
    """Return a table for ``append_once``, partitioned by date and then by micro-batch."""
    table_schema = f"{schema}, micro_batch bigint"
    return lake.day_table(folder, table_schema, split_by=("micro_batch",), bulky=True)


def append_once(table: DayTable, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently. A replayed batch overwrites its own partitions."""
    table.overwrite_partitions(rows.withColumn("micro_batch", lit(batch_id)))


def snapshot_before_batch(
    table: DayTable, batch_id: int, get_affected_days: Callable[[], list[date]]
) -> tuple[list[date], DataFrame | None]:
    """Return the days a micro-batch will overwrite and their pre-batch rows, if any.

    The first call for a batch snapshots those partitions. A replay reads the same snapshot, so
    partial writes from the first attempt do not affect the result.
    """
    spark = table.spark
    snapshot_path = f"{table.path}_undo/rows"
    marker_path = f"{table.path}_undo/batch.json"
    marker = _parse_marker(storage.read_text_file(spark, marker_path))
    if marker.get("batch_id") != batch_id:
        days = get_affected_days()
        has_rows = bool(set(days) & set(table.days()))
        if has_rows:
            table.read(days).write.mode("overwrite").parquet(snapshot_path)
        marker = {
            "batch_id": batch_id,
            "days": list(map(str, days)),
            "has_rows": has_rows,
        }
        storage.write_text_file(spark, marker_path, json.dumps(marker))
    snapshot_df = (
        spark.read.schema(table.schema).parquet(snapshot_path)
        if marker["has_rows"]
        else None
    )
    return [date.fromisoformat(day) for day in marker["days"]], snapshot_df


@dataclass(frozen=True)
class MergeSink:
    """Upserts micro-batches into ``table`` with exactly-once semantics.

    ``combine`` reduces rows in the table's schema to one per key, and must be commutative and
    associative. If a key can move between date partitions, pass its columns as ``moving_key`` so
    that the partition currently containing it is included in the merge.
    """

    table: DayTable
    combine: Callable[[DataFrame], DataFrame]
    moving_key: Sequence[str] = ()

    def __call__(self, rows: DataFrame, batch_id: int) -> list[date]:
        """Merge one micro-batch and return the days that were rewritten."""
        with cached(self.combine(rows)) as updates_df:
            days, snapshot_df = snapshot_before_batch(
                self.table, batch_id, lambda: self._days_touched(updates_df)
            )
            merged_df = (
                updates_df
                if snapshot_df is None
                else self.combine(snapshot_df.unionByName(updates_df))
            )
            self.table.replace_days(
                rebalance_by_day(merged_df, self.table.day_column), days
            )
        return days

    def _days_touched(self, updates_df: DataFrame) -> list[date]:
        if not (self.moving_key and self.table.days()):
            return collect_distinct_days(updates_df, column=self.table.day_column)
        # Keys tend to increase over time, so filtering on the batch's key range skips most files.
        leading_key = col(self.moving_key[0])
        min_key, max_key = updates_df.agg(
            F.min(leading_key), F.max(leading_key)
        ).first()
        candidates_df = self.table.read().filter(leading_key.between(min_key, max_key))
        matched_df = candidates_df.join(updates_df, list(self.moving_key), "left_semi")
        return collect_distinct_days(
            updates_df, matched_df, column=self.table.day_column
        )


@dataclass(frozen=True)
class TieredSink:
    """Maintains one row per key using tiered compaction, so cost tracks batch size, not history.

    Each micro-batch is written as a separate run: a table configured like ``layout`` and stored
    under its path. Every ``fan_in``-th batch is instead compacted with the preceding runs into one
    run of the next tier, cascading when that tier is full. Each row is therefore rewritten once
    per tier, and ``read`` has few runs to merge.

    A batch only overwrites an obsolete run and then writes a commit marker for it, so its input
    runs are intact on replay. ``combine`` has the same requirements as in ``MergeSink``.
    """

    layout: DayTable
    combine: Callable[[DataFrame], DataFrame]
    fan_in: int = 8

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        current_runs = self._runs(batch_id)
        next_runs = self._runs(batch_id + 1)
        (target,) = next_runs - current_runs
        merged_df = self.combine(
            union_by_name([rows, *(run.read() for run in current_runs - next_runs)])
        )
        target.replace_days(
            rebalance_by_day(merged_df, target.day_column), target.days()
        )
        marker = json.dumps({"batches": batch_id + 1})
        storage.write_text_file(target.spark, f"{target.path}.json", marker)

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        spark, path = self.layout.spark, self.layout.path
        marker_names = (
            name
            for name in storage.list_child_names(spark, path)
            if name.endswith(".json")
        )
        markers = (
            _parse_marker(storage.read_text_file(spark, f"{path}/{name}"))
            for name in marker_names
        )
        runs = self._runs(
            max((marker.get("batches", 0) for marker in markers), default=0)
        )
        df = union_by_name(run.read() for run in runs or [self.layout])
        return self.combine(df).select(*df.columns) if len(runs) > 1 else df

    def _runs(self, num_batches: int) -> set[DayTable]:
        """Return the active runs. Each base-``fan_in`` digit of the count is one tier's size."""
        runs, tier = set(), 0
        while num_batches:
            num_batches, num_runs = divmod(num_batches, self.fan_in)
            paths = (
                f"{self.layout.path}/run-{tier}-{slot}" for slot in range(num_runs)
            )
            runs.update(replace(self.layout, path=path) for path in paths)
            tier += 1
        return runs


def _parse_marker(text: str | None) -> dict:
    """Parse a marker. If missing or truncated, its batch has not been applied, so return ``{}``."""
    try:
        return json.loads(text or "")
    except json.JSONDecodeError:
        return {}


def make_sum_combiner(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``combine`` function that groups by ``keys`` and sums all other columns."""

    def combine(rows: DataFrame) -> DataFrame:
        measures = (name for name in rows.columns if name not in keys)
        return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))

    return combine

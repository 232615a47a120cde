"""Append-only log of stage outcomes per batch date, used to resume after a restart."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, inline, struct

from stockwright.sources import storage

STARTED = "STARTED"
DONE = "DONE"
SKIPPED = "SKIPPED"

_SCHEMA = """
    entry_no bigint, stage string, batch_date date, status string, row_count bigint,
    total_quantity bigint, total_value double, supplier_count bigint, critical_count bigint,
    warning_count bigint, stand_ins boolean, seconds double, logged_at timestamp"""


@dataclass(frozen=True)
class Outcome:
    """A stage's result for one day. Any status other than STARTED, DONE or SKIPPED is a failure.

    ``stand_ins`` flags the use of placeholder master data. Days run together share ``seconds``.
    """

    status: str = DONE
    row_count: int = 0
    total_quantity: int = 0
    total_value: float = 0.0
    supplier_count: int = 0
    critical_count: int = 0
    warning_count: int = 0
    stand_ins: bool = field(default=False, compare=False)
    seconds: float | None = field(default=None, compare=False)

    @property
    def failed(self) -> bool:
        return self.status not in (STARTED, DONE, SKIPPED)


class RunLog:
    """A JSON Lines log under ``path`` that caches the latest entry per stage and day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._latest: dict[tuple[str, date], tuple[int, Outcome]] = {}
        if storage.exists(spark, path):
            entry = struct(
                "entry_no", *(outcome_field.name for outcome_field in fields(Outcome))
            )
            latest_df = self.read().groupBy("stage", "batch_date").agg(F.max(entry))
            for stage, day, (entry_no, *outcome_values) in latest_df.collect():
                self._latest[stage, day] = entry_no, Outcome(*outcome_values)

    def read(self) -> DataFrame:
        """Read the full history, skipping lines truncated by a crash."""
        lines_df = self.spark.read.text(self.path).filter(col("value").endswith("}"))
        return lines_df.select(inline(array(from_json("value", _SCHEMA))))

    def append(self, stage: str, outcomes: Mapping[date, Outcome]) -> None:
        entry_no = max((number for number, _ in self._latest.values()), default=0) + 1
        now = datetime.now(timezone.utc).isoformat(timespec="milliseconds")
        entry = {"entry_no": entry_no, "stage": stage, "logged_at": now}
        records = (
            entry | {"batch_date": str(day)} | asdict(outcome)
            for day, outcome in outcomes.items()
        )
        text = "".join(f"{json.dumps(record)}\n" for record in records)
        storage.write_text_file(self.spark, f"{self.path}/{entry_no:09d}.json", text)
        self._latest.update(
            {(stage, day): (entry_no, outcome) for day, outcome in outcomes.items()}
        )

    def has_started(self, stage: str, day: date) -> bool:
        return (stage, day) in self._latest

    def was_done(self, stage: str, day: date) -> bool:
        """Return whether the stage's latest run for the day succeeded, even if it is now stale."""
        outcome = self.outcome(stage, day)
        return outcome is not None and outcome.status == DONE

    def outcome(
        self, stage: str, day: date, after: tuple[str, ...] = ()
    ) -> Outcome | None:
        """Return the stage's latest outcome for the day.

        Return ``None`` if it never ran, was interrupted, or any stage in ``after`` has run since.
        """
        entry_no, outcome = self._latest.get((stage, day), (0, Outcome(STARTED)))
        is_stale = any(
            self._latest.get((upstream, day), (0,))[0] > entry_no for upstream in after
        )
        return None if is_stale or outcome.status == STARTED else outcome

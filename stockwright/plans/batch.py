"""Daily batch orchestration: runs the stages in order and logs them for auditing and resuming."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame

from stockwright.functions.frames import create_small_dataframe
from stockwright.operators import aggregate
from stockwright.operators.exceptions import Thresholds
from stockwright.operators.lines import sold_lines
from stockwright.plans import stages
from stockwright.plans.stages import NO_ORDERS, NO_STOCK, Days, Outcomes, filter_days
from stockwright.sources.catalog import Catalog
from stockwright.sources.day_table import collect_distinct_days
from stockwright.sources.lake import AUDIT_SCHEMA, Lake
from stockwright.sources.run_log import DONE, SKIPPED, STARTED, Outcome, RunLog
from stockwright.sources.storage import materialize
from stockwright.sources.tables import TableSource, try_read_table

log = logging.getLogger(__name__)

# Stages in execution order, each mapped to its chain of upstream stages.
STAGE_DEPENDENCIES = {
    "aggregate": (),
    "publish": ("aggregate",),
    "demand": ("aggregate",),
    "orders": ("aggregate", "demand"),
    "exceptions": ("aggregate", "demand"),
}
_AUDITED_STAGES = ("aggregate", "demand", "orders", "exceptions")

NO_INPUT = Outcome("NO_INPUT")
_FAILURE_MESSAGES = {
    NO_ORDERS.status: "there are no order lines",
    NO_STOCK.status: "there are no stock counts",
    NO_INPUT.status: "the stage before it has not run",
}


class DayFailed(LookupError):
    """Raised when a stage has failed for the single requested day."""


class Feeds(Protocol):
    """Source of orders and stock counts. Each is accessed lazily, only when a stage needs it."""

    orders: DataFrame
    stock: DataFrame


@dataclass(frozen=True)
class DailyBatch:
    """Builds supplier orders and exception reports in ``lake`` from orders and stock in ``feeds``.

    The aggregate is published to the catalog ``database``, or the lake's default database if unset.
    """

    feeds: Feeds
    masters: TableSource
    lake: Lake
    policy: str = "round10"
    thresholds: Thresholds = Thresholds()
    database: str | None = None

    @cached_property
    def log(self) -> RunLog:
        return self.lake.open_log()

    @property
    def catalog(self) -> Catalog:
        return Catalog(self.lake.spark, self.database or self.lake.default_database)

    def input_days(self) -> list[date]:
        """Return every day that has order or stock data."""
        return collect_distinct_days(self.feeds.orders, self.feeds.stock)

    def run(
        self,
        days: Days,
        only: Collection[str] = STAGE_DEPENDENCIES,
        resume: bool = False,
    ) -> None:
        """Run the stages in ``only``. A failure skips downstream stages for that day only.

        With ``resume``, a finished stage is rerun only if it failed on a missing input or used
        fallback master data, and the missing data is now available.
        """
        if unknown := set(only) - set(STAGE_DEPENDENCIES):
            raise ValueError(
                f"unknown stage {sorted(unknown)}; choose from {list(STAGE_DEPENDENCIES)}"
            )
        start_time = time.perf_counter()
        for stage in (stage for stage in STAGE_DEPENDENCIES if stage in only):
            self._attempt(stage, self._unsettled(stage, days) if resume else days)
        log.info(
            "the run of %d days took %.1f s",
            len(days),
            time.perf_counter() - start_time,
        )

    def bring_up_to_date(self, stage: str, days: Days) -> None:
        """Run the upstream stages of ``stage`` for days where their output is missing or stale.

        Net demand needs only the units sold. If only net demand is required and the day has never
        been aggregated, it is computed directly from the orders; a later aggregate invalidates it.
        """
        unaggregated = [
            day for day in days if not self.log.has_started("aggregate", day)
        ]
        direct_days = unaggregated if "demand" in STAGE_DEPENDENCIES[stage] else []
        self.record(
            "demand", self._unsettled("demand", direct_days), self._demand_from_orders
        )
        for upstream in STAGE_DEPENDENCIES[stage]:
            self._attempt(
                upstream,
                self._unsettled(upstream, sorted(set(days) - set(direct_days))),
            )

    def record(
        self, stage: str, days: Days, run_stage: Callable[[Days], Outcomes]
    ) -> None:
        """Call ``run_stage`` to overwrite the output for ``days``, logging its start and end."""
        if not days:
            return
        self.log.append(stage, dict.fromkeys(days, Outcome(STARTED)))
        start_time = time.perf_counter()
        outcomes = run_stage(days)
        seconds = time.perf_counter() - start_time
        processed = (
            day for day, outcome in outcomes.items() if outcome.status != SKIPPED
        )
        self._conclude(
            stage,
            outcomes | {d: replace(outcomes[d], seconds=seconds) for d in processed},
        )

    def require(self, stage: str, day: date) -> None:
        """Raise ``DayFailed`` if the stage or any upstream stage has failed for the day."""
        for name in (*STAGE_DEPENDENCIES[stage], stage):
            if (outcome := self.outcome(name, day)) and outcome.failed:
                reason = _FAILURE_MESSAGES[outcome.status]
                raise DayFailed(
                    f"{name} failed for {day} with {outcome.status}: {reason}"
                )

    def outcome(self, stage: str, day: date) -> Outcome | None:
        """Return the stage's outcome for the day, or ``None`` if it is unfinished or stale."""
        return self.log.outcome(stage, day, after=STAGE_DEPENDENCIES[stage])

    def audit(self, days: Days) -> DataFrame:
        """Write one audit row for each of ``days``, and return the rows as stored."""
        rows = [{"batch_date": day, **self._audit_figures(day)} for day in days]
        self.lake.audit.replace_days(
            create_small_dataframe(self.lake.spark, rows, AUDIT_SCHEMA), days
        )
        return self.lake.audit.read(days)

    def _unsettled(self, stage: str, days: Days) -> list[date]:
        """Return days where the stage is unfinished or stale, or its missing input has arrived."""
        outcomes = {
            day: outcome for day in days if (outcome := self.outcome(stage, day))
        }
        pending = {day for day in days if outcomes.get(day) in (None, NO_INPUT)}
        if no_order_days := [day for day in outcomes if outcomes[day] == NO_ORDERS]:
            pending.update(
                collect_distinct_days(
                    sold_lines(filter_days(no_order_days, self.feeds.orders))
                )
            )
        if no_stock_days := [day for day in outcomes if outcomes[day] == NO_STOCK]:
            pending.update(
                collect_distinct_days(filter_days(no_stock_days, self.feeds.stock))
            )
        if fallback_days := [day for day in outcomes if outcomes[day].stand_ins]:
            required_tables = (
                ["products"] if stage == "demand" else ["products", "suppliers"]
            )
            if all(
                try_read_table(self.masters, name) is not None
                for name in required_tables
            ):
                pending.update(fallback_days)
        return sorted(pending)

    def _attempt(self, stage: str, days: Days) -> None:
        deps = STAGE_DEPENDENCIES[stage]
        upstream = {
            day: self.outcome(deps[-1], day) if deps else Outcome() for day in days
        }
        if blocked_days := [day for day in days if upstream[day] in (None, NO_INPUT)]:
            outcome = Outcome(SKIPPED) if stage == "exceptions" else NO_INPUT
            self._conclude(stage, dict.fromkeys(blocked_days, outcome))
        # Days that failed upstream are processed too. They have no input, so this clears any
        # output that a previous run wrote for them.
        ready_days = [day for day in days if day not in blocked_days]
        skipped = {
            day: Outcome(SKIPPED) for day in ready_days if upstream[day].status != DONE
        }
        self.record(
            stage, ready_days, lambda _: self._work(stage, ready_days) | skipped
        )

    def _conclude(self, stage: str, outcomes: Outcomes) -> None:
        self.log.append(stage, outcomes)
        stages.log_outcomes(stage, outcomes)

    def _work(self, stage: str, days: Days) -> Outcomes:
        lake = self.lake
        if stage == "aggregate":
            return stages.run_aggregate_stage(lake, self.feeds.orders, days)
        if stage == "publish":
            return stages.run_publish_stage(lake, self.catalog, days)
        if stage == "demand":
            return self._demand(
                aggregate.daily_sales_from_aggregate(lake.sku_daily.read(days)), days
            )
        if stage == "orders":
            return stages.run_orders_stage(lake, self.masters, days)
        return stages.run_exceptions_stage(lake, days, self.thresholds)

    def _demand_from_orders(self, days: Days) -> Outcomes:
        lines = sold_lines(filter_days(days, self.feeds.orders))
        return self._demand(materialize(aggregate.aggregate_daily_sales(lines)), days)

    def _demand(self, sales: DataFrame, days: Days) -> Outcomes:
        stock = self.feeds.stock
        return stages.run_demand_stage(
            self.lake, sales, stock, self.masters, days, self.policy
        )

    def _audit_figures(self, day: date) -> dict:
        outcomes = [self.outcome(stage, day) for stage in _AUDITED_STAGES]
        sales, demand, orders, exceptions = outcomes
        metrics = {"skus_sold": sales.row_count if sales else None}
        if failures := [
            outcome.status for outcome in outcomes if outcome and outcome.failed
        ]:
            return metrics | {"status": failures[0]}
        if not all(outcome and outcome.status == DONE for outcome in outcomes):
            return metrics | {"status": "INCOMPLETE"}
        return metrics | {
            "status": "OK",
            "demand_rows": demand.row_count,
            "demand_value": demand.total_value,
            "supplier_orders": orders.supplier_count,
            "ordered_value": orders.total_value,
            "exceptions": exceptions.row_count,
        }

"""Streaming jobs for store orders. Each class defines its output tables; ``start`` runs its query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, struct, to_date, window
from pyspark.sql.streaming import StreamingQuery

from stockwright import schemas
from stockwright.functions.dates import parse_strict_date
from stockwright.functions.items import item_count, items_quantity, items_value
from stockwright.functions.quantities import zero_if_null
from stockwright.operators.lines import line_value, order_lines
from stockwright.session import run_concurrently
from stockwright.sources import raw_files
from stockwright.sources.day_table import rebalance_by_day
from stockwright.sources.lake import FILE_ORDER_LINE_SCHEMA, REJECT_SCHEMA, Lake
from stockwright.streaming import sinks


class FileIngest:
    """Appends the lines of each new order file exactly once, and quarantines invalid files."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.lines = sinks.open_append_table(
            lake, "streams/file_ingest/lines", FILE_ORDER_LINE_SCHEMA
        )
        self.rejects = sinks.open_append_table(
            lake, "streams/file_ingest/rejects", REJECT_SCHEMA
        )
        self.empty_files = lake.day_table(
            "streams/file_ingest/empty_files", REJECT_SCHEMA
        )

    def start(self, files_df: DataFrame, every: str | None = None) -> StreamingQuery:
        parsed_df = raw_files.parse_order_files(files_df)
        return sinks.start(parsed_df, self.lake, "file_ingest", self._store, every)

    def quarantine_empty(self, files_df: DataFrame) -> None:
        """Record the current zero-byte raw files, for which the file stream emits no rows."""
        rejected_df = raw_files.get_rejected_order_files(
            raw_files.parse_order_files(files_df)
        )
        self.empty_files.replace_days(
            rebalance_by_day(rejected_df), self.empty_files.days()
        )

    def _store(self, parsed_df: DataFrame, batch_id: int) -> None:
        with sinks.cached(parsed_df):
            sinks.append_once(
                self.lines, order_lines(raw_files.get_valid_orders(parsed_df)), batch_id
            )
            sinks.append_once(
                self.rejects,
                rebalance_by_day(raw_files.get_rejected_order_files(parsed_df)),
                batch_id,
            )


class DailyDemand:
    """Aggregates sales by date and SKU, quarantining orders that are too late or have invalid dates."""

    TOTALS = """
        sales_date date, sku string, line_count bigint, late_lines bigint, total_quantity bigint,
        total_value double"""

    def __init__(self, lake: Lake, max_days_late: int = 2):
        self.lake = lake
        self.max_days_late = max_days_late
        self.totals = lake.day_table(
            "streams/daily_demand/totals", self.TOTALS, day_column="sales_date"
        )
        self.set_aside = sinks.open_append_table(
            lake, "streams/daily_demand/set_aside", schemas.STORE_ORDERS_SCHEMA
        )

    def start(self, orders_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return sinks.start(orders_df, self.lake, "daily_demand", self._store, every)

    def _store(self, orders_df: DataFrame, batch_id: int) -> None:
        dated_df = orders_df.withColumn(
            "sales_date", parse_strict_date(col("order_date"))
        )
        days_late = datediff("batch_date", "sales_date")
        is_accepted = days_late.between(0, self.max_days_late).eqNullSafe(True)
        lines_df = order_lines(dated_df.filter(is_accepted)).select(
            "sales_date",
            "sku",
            lit(1).alias("line_count"),
            (days_late > 0).cast("int").alias("late_lines"),
            zero_if_null("quantity").alias("total_quantity"),
            zero_if_null(line_value()).alias("total_value"),
        )
        merge_sink = sinks.MergeSink(
            self.totals, sinks.make_sum_combiner("sales_date", "sku")
        )
        run_concurrently(
            self.lake.spark,
            lambda: merge_sink(lines_df, batch_id),
            lambda: sinks.append_once(
                self.set_aside,
                rebalance_by_day(dated_df.filter(~is_accepted)),
                batch_id,
            ),
        )


class OrderDeduplicator:
    """Deduplicates orders by ID, keeping the earliest record however late duplicates arrive."""

    ORDERS = """
        order_id string, store_id string, received_at timestamp_ntz, line_count int,
        total_quantity bigint, received_on date"""

    def __init__(self, lake: Lake):
        self.lake = lake
        table = lake.day_table(
            "streams/first_copies/runs", self.ORDERS, day_column="received_on"
        )
        self.orders = sinks.TieredSink(table, self._earliest)

    def start(self, orders_df: DataFrame, every: str | None = None) -> StreamingQuery:
        summaries_df = orders_df.filter(col("order_id").isNotNull()).select(
            "order_id",
            "store_id",
            "received_at",
            item_count().alias("line_count"),
            items_quantity().alias("total_quantity"),
            to_date("received_at").alias("received_on"),
        )
        return sinks.start(summaries_df, self.lake, "first_copies", self.orders, every)

    @staticmethod
    def _earliest(summaries_df: DataFrame) -> DataFrame:
        record = struct(
            "received_at", "total_quantity", "line_count", "store_id", "received_on"
        )
        earliest_df = summaries_df.groupBy("order_id").agg(F.min(record).alias("kept"))
        return earliest_df.select("order_id", "kept.*")


class HourlySales:
    """Aggregates incoming orders by store in one-hour tumbling windows."""

    TOTALS = """
        hour_start timestamp_ntz, store_id string, order_count bigint, line_count bigint,
        total_quantity bigint, total_value double, received_on date"""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.totals = lake.day_table(
            "streams/hourly_sales/totals", self.TOTALS, day_column="received_on"
        )

    def start(self, orders_df: DataFrame, every: str | None = None) -> StreamingQuery:
        order_metrics_df = orders_df.select(
            window("received_at", "1 hour")["start"].alias("hour_start"),
            "store_id",
            lit(1).alias("order_count"),
            item_count().alias("line_count"),
            items_quantity().alias("total_quantity"),
            items_value().alias("total_value"),
            to_date("received_at").alias("received_on"),
        )
        hourly_combiner = sinks.make_sum_combiner(
            "received_on", "hour_start", "store_id"
        )
        sink = sinks.MergeSink(self.totals, hourly_combiner)
        return sinks.start(order_metrics_df, self.lake, "hourly_sales", sink, every)

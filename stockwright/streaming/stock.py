"""Stock monitoring streams. Each class defines its tables, and ``start`` keeps them up to date.

Late rows can invalidate alerts, breaches and demand. These outputs are therefore never appended
to, but recomputed from the stored totals for the days that a micro-batch may have affected.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from stockwright.functions.frames import union_by_name
from stockwright.functions.quantities import zero_if_null
from stockwright.operators import demand, inventory
from stockwright.operators.aggregate import DAY_AND_SKU
from stockwright.operators.inventory import WAREHOUSE_AND_SKU
from stockwright.operators.lines import sold_lines
from stockwright.operators.ranking import top_n_per_group
from stockwright.session import run_concurrently
from stockwright.sources.day_table import rebalance_by_day
from stockwright.sources.lake import Lake
from stockwright.streaming import sinks


class LatestStock:
    """Maintains the latest stock count per warehouse and SKU. Rows from the same day are summed."""

    COUNTS = """
        warehouse_id string, sku string, batch_date date, available_qty bigint,
        reserved_qty bigint, row_count bigint"""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.counts = lake.day_table("streams/latest_stock/counts", self.COUNTS)

    def start(self, stock_df: DataFrame, every: str | None = None) -> StreamingQuery:
        counts_df = stock_df.dropna(
            subset=[*WAREHOUSE_AND_SKU, "available_qty"]
        ).select(
            *WAREHOUSE_AND_SKU,
            "batch_date",
            "available_qty",
            zero_if_null("reserved_qty").alias("reserved_qty"),
            lit(1).alias("row_count"),
        )
        sink = sinks.MergeSink(
            self.counts, self._latest_day, moving_key=WAREHOUSE_AND_SKU
        )
        return sinks.start(counts_df, self.lake, "latest_stock", sink, every)

    @staticmethod
    def _latest_day(counts_df: DataFrame) -> DataFrame:
        daily_df = sinks.make_sum_combiner(*WAREHOUSE_AND_SKU, "batch_date")(counts_df)
        return top_n_per_group(
            daily_df, WAREHOUSE_AND_SKU, [desc("batch_date")], 1
        ).drop("position")


class StockAlerts:
    """Maintains an alert for each day on which a product's stock state changes."""

    TOTALS = "batch_date date, sku string, current_stock bigint"
    ALERTS = """
        sku string, batch_date date, previous_state string, state string, current_stock bigint"""

    def __init__(self, lake: Lake, products: DataFrame):
        self.lake, self.products = lake, products
        self.totals = lake.day_table("streams/stock_alerts/totals", self.TOTALS)
        self.alerts = lake.day_table("streams/stock_alerts/alerts", self.ALERTS)

    def start(self, stock_df: DataFrame, every: str | None = None) -> StreamingQuery:
        current_stock = zero_if_null("available_qty").alias("current_stock")
        counts_df = stock_df.filter(col("sku").isNotNull()).select(
            *DAY_AND_SKU, current_stock
        )
        return sinks.start(counts_df, self.lake, "stock_alerts", self._store, every)

    def _store(self, counts_df: DataFrame, batch_id: int) -> None:
        affected_days = sinks.MergeSink(
            self.totals, sinks.make_sum_combiner(*DAY_AND_SKU)
        )(counts_df, batch_id)
        if not affected_days:
            return
        days = [day for day in self.totals.days() if day >= affected_days[0]]
        # Seed each product's state from its latest prior alert instead of reading its full history.
        prior_alerts_df = self.alerts.read(
            [day for day in self.alerts.days() if day < affected_days[0]]
        )
        latest_alerts_df = top_n_per_group(
            prior_alerts_df, ["sku"], [desc("batch_date")], 1
        )
        history_df = self.totals.read(days).unionByName(
            latest_alerts_df.select(*counts_df.columns)
        )
        changes_df = inventory.detect_state_changes(history_df, self.products)
        alerts_df = changes_df.filter(col("batch_date") >= affected_days[0])
        self.alerts.replace_days(rebalance_by_day(alerts_df), days)


class StockBreaches:
    """Tracks the first time each day that a SKU's cumulative orders exceed its opening stock.

    A micro-batch cannot affect anything before its earliest order. Earlier breaches are retained,
    and only lines from that timestamp on are read: a small set if orders arrive roughly in order.
    """

    LINES = "batch_date date, sku string, received_at timestamp_ntz, quantity int"
    TOTALS = "batch_date date, sku string, daily_demand bigint"
    BREACHES = """
        batch_date date, sku string, morning_stock bigint, breach_at timestamp_ntz,
        demand_at_breach bigint"""

    def __init__(self, lake: Lake, stock_df: DataFrame):
        self.lake, self.stock = lake, stock_df
        self.lines = sinks.open_append_table(
            lake, "streams/stock_breaches/lines", self.LINES
        )
        self.totals = lake.day_table("streams/stock_breaches/totals", self.TOTALS)
        self.breaches = lake.day_table("streams/stock_breaches/breaches", self.BREACHES)

    def start(self, orders_df: DataFrame, every: str | None = None) -> StreamingQuery:
        lines_df = sold_lines(orders_df).select(*DAY_AND_SKU, "received_at", "quantity")
        return sinks.start(lines_df, self.lake, "stock_breaches", self._store, every)

    def _store(self, lines_df: DataFrame, batch_id: int) -> None:
        sales_df = lines_df.select(
            *DAY_AND_SKU, zero_if_null("quantity").alias("daily_demand")
        )
        days, _ = run_concurrently(
            self.lake.spark,
            lambda: sinks.MergeSink(self.totals, sinks.make_sum_combiner(*DAY_AND_SKU))(
                sales_df, batch_id
            ),
            lambda: sinks.append_once(self.lines, lines_df, batch_id),
        )
        if days:
            self.breaches.replace_days(
                rebalance_by_day(self._breaches(days, batch_id)), days
            )

    def _breaches(self, days: list[date], batch_id: int) -> DataFrame:
        lines_df = self.lines.read(days)
        # Collect the timestamp as a string, since a Python datetime would be assigned a time zone.
        min_received_at = F.min("received_at").cast("string")
        (cutoff_str,) = (
            lines_df.filter(col("micro_batch") == batch_id).agg(min_received_at).first()
        )
        cutoff = lit(cutoff_str).cast("timestamp_ntz")
        recent_lines_df = lines_df.filter(col("received_at") >= cutoff)
        stock_df = self.stock.filter(col("batch_date").isin(days))
        breaches_df = inventory.find_first_stock_breaches(
            recent_lines_df, self.totals.read(days), stock_df
        )
        _, snapshot_df = sinks.snapshot_before_batch(
            self.breaches, batch_id, lambda: days
        )
        if snapshot_df is None:
            return breaches_df
        retained_df = snapshot_df.filter(col("breach_at") < cutoff)
        return retained_df.unionByName(
            breaches_df.join(retained_df, DAY_AND_SKU, "left_anti")
        )


class NetDemand:
    """Keeps net demand up to date as orders and stock counts arrive.

    The two streams are unioned rather than joined, so neither waits for the other. Each adds to
    its own column of the shared daily totals, which stays null until that stream provides a row.
    """

    TOTALS = "batch_date date, sku string, daily_demand bigint, available_qty bigint"
    DEMAND = """
        batch_date date, sku string, daily_demand bigint, current_stock bigint,
        final_order_qty bigint"""

    def __init__(self, lake: Lake, products: DataFrame):
        self.lake, self.products = lake, products
        self.totals = lake.day_table("streams/net_demand/totals", self.TOTALS)
        self.demand = lake.day_table("streams/net_demand/demand", self.DEMAND)

    def start(
        self, orders_df: DataFrame, stock_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        sales_df = sold_lines(orders_df).select(
            *DAY_AND_SKU, zero_if_null("quantity").alias("daily_demand")
        )
        counts_df = stock_df.select(
            *DAY_AND_SKU, zero_if_null("available_qty").alias("available_qty")
        )
        return sinks.start(
            union_by_name([sales_df, counts_df]),
            self.lake,
            "net_demand",
            self._store,
            every,
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        days = sinks.MergeSink(self.totals, sinks.make_sum_combiner(*DAY_AND_SKU))(
            batch_df, batch_id
        )
        totals_df = self.totals.read(days)
        sales_df = totals_df.dropna(subset="daily_demand")
        stock_df = totals_df.dropna(subset="available_qty")
        demand_df = demand.apply_order_policy(
            demand.compute_net_demand(sales_df, stock_df, self.products)
        )
        self.demand.replace_days(rebalance_by_day(demand_df), days)

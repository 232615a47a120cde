"""The four exception rules that flag daily demand for buyer review, and their reports."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    explode,
    format_number,
    format_string,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from stockwright.functions.labels import all_matching_labels
from stockwright.operators.documents import build_document_lines


@dataclass(frozen=True)
class Thresholds:
    """Quantity (units) and value (MAD) thresholds. Demand rows strictly above them are flagged."""

    large_order: int = 1000
    high_value: Decimal | int = 50000


@dataclass(frozen=True)
class Rule:
    severity: str
    message: str
    figures: tuple[str, ...]


# Exception types in report order, each with its severity, message template and template metrics.
RULES = {
    "LARGE_ORDER": Rule("WARNING", "Commande volumineuse: %s unités", ("quantity",)),
    "HIGH_VALUE": Rule("WARNING", "Valeur élevée: %s MAD", ("value",)),
    "STOCK_OUT": Rule("CRITICAL", "Rupture de stock: %s unités", ("current_stock",)),
    "LOW_STOCK": Rule(
        "WARNING",
        "Stock bas: %s unités (sécurité: %s)",
        ("current_stock", "safety_stock"),
    ),
}

# Maps each metric to its demand column and the number of decimal places shown in messages.
METRICS = {
    "quantity": ("final_order_qty", 0),
    "value": ("order_value", 2),
    "current_stock": ("current_stock", 0),
    "safety_stock": ("safety_stock_qty", 0),
}
_SUMMARY_COLUMNS = ("type", "severity", "sku", "product_name")


def is_low_stock(stock: Column, safety_stock: Column) -> Column:
    """Return whether stock is positive but below half the safety stock."""
    return (stock > 0) & (stock * 2 < safety_stock)


def flag_exceptions(
    demand: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per demand row and matching rule, with the rule's ``type`` and ``severity``."""
    stock = col("current_stock")
    conditions = {
        "LARGE_ORDER": col("final_order_qty") > thresholds.large_order,
        "HIGH_VALUE": col("order_value") > thresholds.high_value,
        "STOCK_OUT": stock < 0,
        "LOW_STOCK": is_low_stock(stock, col("safety_stock_qty")),
    }
    severity = _value_by_type(
        {name: lit(rule.severity) for name, rule in RULES.items()}
    )
    return demand.withColumn(
        "type", explode(all_matching_labels(conditions))
    ).withColumn("severity", severity)


def format_exceptions(flags: DataFrame) -> DataFrame:
    """Format flagged rows for buyers, keeping ``order_value`` for sorting the report.

    Metrics not used in a row's message are null.
    """
    base_columns = ("batch_date", "sku", "type", "severity", "product_name")
    return flags.select(*base_columns, *_message_columns(), "order_value")


def count_by_severity(flags: DataFrame) -> DataFrame:
    """Count exceptions in total and by severity for each day that has any."""
    return flags.groupBy("batch_date").agg(*_counts())


def build_report_documents(flags: DataFrame) -> DataFrame:
    """Build one nested report row per day, with at most four short entries per SKU to order."""
    entry = struct(*_SUMMARY_COLUMNS).alias("entry")
    sorted_entries = sort_array(collect_list(struct(*_report_sort_order(), entry)))
    return flags.groupBy("batch_date").agg(
        *_counts(), sorted_entries["entry"].alias("exceptions")
    )


def render_digest(flags: DataFrame) -> DataFrame:
    """Render the same content as ``build_report_documents`` using ``build_document_lines``."""
    header, entry = (
        to_json(struct(*columns), {"ignoreNullFields": "false"})
        for columns in (("batch_date", *_counts()), _SUMMARY_COLUMNS)
    )
    return build_document_lines(
        flags, ["batch_date"], header, "exceptions", entry, _report_sort_order()
    )


def render_report(exceptions: DataFrame) -> DataFrame:
    """Render full daily reports from ``format_exceptions`` output using ``build_document_lines``."""
    header = to_json(struct(col("batch_date").alias("date"), _counts()[0]))
    entry = to_json(struct(*_SUMMARY_COLUMNS, *METRICS, "message"))
    return build_document_lines(
        exceptions, ["batch_date"], header, "exceptions", entry, _report_sort_order()
    )


def find_recurring_exceptions(flags: DataFrame, min_days: int) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with the same SKU and exception type."""
    # Gaps and islands: the date minus its row number is constant within a run of consecutive dates.
    row_number = F.row_number().over(
        Window.partitionBy("sku", "type").orderBy("batch_date")
    )
    return (
        flags.withColumn("run", date_sub("batch_date", row_number))
        .groupBy("sku", "type", "run")
        .agg(
            F.min("batch_date").alias("first_day"),
            F.max("batch_date").alias("last_day"),
            count("*").cast("int").alias("run_days"),
            F.max("final_order_qty").alias("peak_quantity"),
        )
        .filter(col("run_days") >= min_days)
        .drop("run")
    )


def _value_by_type(choices: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col("type") == name, value) for name, value in choices.items())
    )


def _message_columns() -> list[Column]:
    metric_columns = [
        _value_by_type(
            {
                name: col(column)
                for name, rule in RULES.items()
                if metric in rule.figures
            }
        ).alias(metric)
        for metric, (column, _) in METRICS.items()
    ]
    messages = {
        name: format_string(
            rule.message, *(format_number(*METRICS[metric]) for metric in rule.figures)
        )
        for name, rule in RULES.items()
    }
    return [*metric_columns, _value_by_type(messages).alias("message")]


def _report_sort_order() -> list[Column]:
    type_rank = _value_by_type({name: lit(index) for index, name in enumerate(RULES)})
    return [type_rank, -col("order_value"), col("sku")]


def _counts() -> list[Column]:
    return [
        count("*").alias("total_exceptions"),
        count_if(col("severity") == "CRITICAL").alias("critical_count"),
        count_if(col("severity") == "WARNING").alias("warning_count"),
    ]

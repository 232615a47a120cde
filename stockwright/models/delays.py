"""Predict the probability that a purchase line misses its supplier's lead time."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, dayname, greatest

from stockwright.models.risk import with_risk
from stockwright.operators.purchasing import with_due_dates
from stockwright.sources.storage import materialize

# Features available at order time. Feature hashing keeps the model size fixed.
_FEATURE_COLUMNS = ["supplier_id", "warehouse_id", "due_weekday"]
_HASH_BUCKETS = 2**14


def predict_delay_risk(
    purchases: DataFrame, suppliers: DataFrame, recent_days: int
) -> DataFrame:
    """Return delay risk and outcome for lines ordered in the last ``recent_days`` and already due.

    The model is trained only on lines ordered and due before that period. Lines with identical
    features are pre-aggregated, so the cost of fitting does not grow with the purchase history.
    """
    on_time = col("received_date") <= col("due_date")
    lines = with_due_dates(purchases, suppliers).withColumns(
        {"is_late": ~on_time.eqNullSafe(True), "due_weekday": dayname("due_date")}
    )
    cutoff_date = date_sub("today", recent_days - 1)
    historical_lines = lines.filter(greatest("order_date", "due_date") < cutoff_date)
    train_df = materialize(
        historical_lines.groupBy(*_FEATURE_COLUMNS, "is_late").count()
    )
    test_df = lines.filter(
        (col("order_date") >= cutoff_date) & (col("due_date") <= col("today"))
    )
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=_HASH_BUCKETS
    )
    return with_risk(test_df, train_df, "is_late", hasher).select(
        "line_id", "supplier_id", "due_date", "is_late", col("risk").alias("delay_risk")
    )

"""Estimate the probability of a binary outcome with logistic regression."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stockwright.functions.quantities import total, sum_if


def with_risk(
    df: DataFrame, train_df: DataFrame, label_col: str, encoder: Transformer
) -> DataFrame:
    """Fit on ``train_df`` and add ``risk``, the probability that ``label_col`` is true, to ``df``.

    Training rows are weighted by ``count``. ``encoder`` must produce a ``features`` column with
    roughly unit-scale values. Each coefficient has a standard normal prior to avoid overfitting
    rare features. If either class is missing from the training data, use the smoothed base rate.
    """
    total_count, positive_count = train_df.agg(
        total("count"), sum_if(col(label_col), "count")
    ).first()
    if positive_count in (0, total_count):
        return df.withColumn("risk", lit((positive_count + 1) / (total_count + 2)))
    examples = encoder.transform(train_df).withColumn(
        "label", col(label_col).cast("double")
    )
    reg_params = {"regParam": 1 / total_count, "standardization": False}
    model = LogisticRegression(weightCol="count", tol=1e-4, **reg_params).fit(examples)
    predictions = model.transform(encoder.transform(df))
    return predictions.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("risk")
    )

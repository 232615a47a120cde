"""Render JSON documents of any size as text lines, without holding a whole document in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, regexp_replace, struct, when

from stockwright.operators.joins import join_lookup
from stockwright.sources.storage import materialize


def build_document_lines(
    df: DataFrame,
    keys: Sequence[str],
    header: Column,
    array_field: str,
    entry: Column,
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Render each row of a materialized DataFrame as a JSON fragment in ``value``.

    Fragments with the same ``keys``, sorted by ``place``, form one document. It contains the fields
    of ``header``, an aggregate expression returning a JSON object, and each row's JSON ``entry``
    under ``array_field``. ``order_by`` must have no ties. Rows are rendered without collecting the
    group, since each fragment depends only on whether its row is first or last in the document.
    """
    sort_key = col("place")
    keyed_df = df.withColumn("place", struct(*order_by))
    prefix = concat(regexp_replace(header, r"\}\z", ""), lit(f',"{array_field}":[\n'))
    boundaries = keyed_df.groupBy(*keys).agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        prefix.alias("opening"),
    )
    fragment = concat(
        when(sort_key == col("first"), col("opening")).otherwise(""),
        entry,
        when(sort_key == col("last"), "\n]}").otherwise(","),
    )
    return join_lookup(keyed_df, materialize(boundaries), keys).select(
        *keys, sort_key, fragment.alias("value")
    )

"""Column expressions for documents, and helpers to filter rows without altering their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def encode_utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def document_key() -> Column:
    """Build a document key that tolerates null or reused ids. Only duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct next to the working ``columns`` to avoid name collisions."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased_columns)


def unwrap_rows(df: DataFrame, *added_columns: str) -> DataFrame:
    """Undo :func:`wrap_rows` and append ``added_columns``, replacing any of the same name."""
    original_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_columns), *added_columns
    )

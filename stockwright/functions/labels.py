"""Derive labels from a mapping of named conditions in a single pass over the rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first matching rule. A null condition is treated as false."""
    labels = (when(condition, name) for name, condition in rules.items())
    return coalesce(*labels, lit(otherwise))


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules, in rule order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )


def is_true(flag: str) -> Column:
    """Check whether a nullable flag is true, treating null as false."""
    return col(flag).eqNullSafe(True)

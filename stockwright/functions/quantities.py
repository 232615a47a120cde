"""Sums and rounding rules. Quantities use integer arithmetic to avoid floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, greatest, lit, when


def zero_if_null(value: str | Column) -> Column:
    return coalesce(value, lit(0))


def clip_lower(value: str | Column, lower_bound: int | float) -> Column:
    """Clip ``value`` to at least ``lower_bound``; null also becomes ``lower_bound``."""
    return greatest(value, lit(lower_bound))


def total(value: str | Column) -> Column:
    """Sum ``value``, treating nulls as 0 and returning 0 for empty input."""
    return zero_if_null(F.sum(value))


def sum_if(condition: Column, value: str | Column) -> Column:
    """Return the ``total`` of ``value`` over rows that match ``condition``."""
    return total(when(condition, col(value) if isinstance(value, str) else value))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round up. Requires a non-negative dividend and a positive divisor."""
    return int_div(dividend.cast("bigint") + divisor - 1, divisor)


def round_to_step(quantity: Column, step: int) -> Column:
    """Round a non-negative quantity half up to a multiple of ``step`` (step 10: 4 -> 0, 5 -> 10)."""
    return int_div(quantity + step // 2, step) * step


def round_to_packs(quantity: Column, pack_size: Column) -> Column:
    """Round a non-negative quantity up to whole packs, using a pack size of at least 1."""
    units_per_pack = clip_lower(pack_size, 1)
    return ceil_div(quantity, units_per_pack) * units_per_pack


def pack_order_quantity(demand: Column, pack_size: Column, moq: Column) -> Column:
    """Round ``demand`` up to whole packs, then apply the minimum order quantity; 0 if no demand."""
    return when(demand > 0, greatest(round_to_packs(demand, pack_size), moq)).otherwise(
        0
    )


def is_finite(value: Column) -> Column:
    """Check that ``value`` is not null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))

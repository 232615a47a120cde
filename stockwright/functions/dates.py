"""Date expressions. Source dates arrive as strings, and only strict YYYY-MM-DD is accepted."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, weekday, when

_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_day(day: str | date) -> date:
    """Parse a job's date argument; raise ``ValueError`` unless it is a valid YYYY-MM-DD date."""
    date_str = str(day)
    try:
        if re.fullmatch(_ISO_DATE_PATTERN, date_str):
            return date.fromisoformat(date_str)
    except ValueError:
        pass
    raise ValueError(f"{date_str!r} is not a valid YYYY-MM-DD date")


def parse_strict_date(date_str: Column) -> Column:
    """Parse ``date_str`` as a strict YYYY-MM-DD date, returning null if it is invalid."""
    return when(date_str.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), date_str.try_cast("date"))


def matches_iso_date(date_str: Column, day: Column) -> Column:
    """Check whether ``date_str`` equals ``day`` formatted as YYYY-MM-DD."""
    return date_str == day.cast("string")


def week_start(day: str | Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def first_day(df: DataFrame, column: str = "batch_date") -> Column:
    """Return the earliest date in ``column`` as a scalar subquery."""
    return df.agg(F.min(column)).scalar()


def last_day(df: DataFrame, column: str = "batch_date") -> Column:
    """Return the latest date in ``column`` as a scalar subquery."""
    return df.agg(F.max(column)).scalar()

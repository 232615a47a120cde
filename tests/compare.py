"""Compare a DataFrame with the result of a DuckDB query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from stockwright.schemas import INPUT_TABLE_SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each input table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            if table_path.exists():
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, column order, types and rows match, ignoring row order."""
    expected = run_sql(data_dir, query)
    expected_dtypes = [
        (f.name, from_arrow_type(f.type, True).simpleString()) for f in expected.schema
    ]
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.toArrow().to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert multiset equality, allowing for floating-point error caused by summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"


def _flatten(value: object) -> list:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return [len(value), *(leaf for element in value for leaf in _flatten(element))]
    return [value]


def _sort_key(row: object) -> tuple[list[str], list[str]]:
    leaves = _flatten(row)
    non_floats = [repr(leaf) for leaf in leaves if not isinstance(leaf, float)]
    return non_floats, [
        f"{leaf + 0.0:.6g}" for leaf in leaves if isinstance(leaf, float)
    ]


def _is_close(actual: object, expected: object) -> bool:
    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) or (a != a and b != b)
        return a == b

    left, right = _flatten(actual), _flatten(expected)
    return len(left) == len(right) and all(map(values_match, left, right))

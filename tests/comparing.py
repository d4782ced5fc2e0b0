"""Helpers for comparing results as multisets of rows and against DuckDB SQL queries."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return a multiset of hashable rows, with floats rounded to nine decimal places."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows, ignoring order but counting duplicates."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{missing.total()} of {expected.total()} rows are missing, such as {list(missing)[:3]};"
        f" {extra.total()} are extra, such as {list(extra)[:3]}"
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet files in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, column order and rows as the query result."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime):
        return value.timestamp()
    return round(value, 9) if isinstance(value, float) else value

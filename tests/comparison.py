"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same files."""

import re
from pathlib import Path

import duckdb
import pytest

from movemerit.sources.schemas import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that the schema and rows match, including row order if the SQL ends with ORDER BY."""
    connection = connect_duckdb(data_dir)
    sql_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]
    assert df.dtypes == expected_dtypes
    ordered = re.search(r"\nORDER BY .*\n\Z", sql) is not None
    assert_same_rows(df.collect(), connection.sql(sql).fetchall(), ordered)


def assert_same_rows(actual, expected, ordered=False):
    """Assert that the rows are equal within floating-point tolerance."""
    actual = list(map(tuple, actual))
    expected = list(map(tuple, expected))
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(
                approx_values
            ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df):
    """Return the full physical plan, as printed by ``explain("formatted")``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def _sort_key(row):
    return [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]

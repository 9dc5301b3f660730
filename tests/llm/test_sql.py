"""Test queries that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from movemerit.llm.queries import near_duplicates, substring_dedup
from movemerit.llm.sql import NEAR_DUPLICATE_GROUPS, SUBSTRING_DEDUP_WORDS
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (substring_dedup, SUBSTRING_DEDUP_WORDS),
        (near_duplicates, NEAR_DUPLICATE_GROUPS),
    ],
    ids=["substring_dedup", "near_duplicates"],
)
def test_query_matches_duckdb(shuffling_spark, company_dir, query, sql):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{company_dir}/documents.parquet'")
    result = query(shuffling_spark, company_dir)
    expected = connection.sql(sql)
    assert result.columns == list(expected.columns)
    assert_same_rows(result.collect(), expected.fetchall())

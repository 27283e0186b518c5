"""Test the corpus queries that have a SQL equivalent against DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from tests.support import assert_same_rows
from tillwatch.llm import queries, queries_sql
from tillwatch.sources.tables import table_path


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicates", "archived_pages"]
)
def test_query_matches_reference_sql(spark, medium, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(table_path(medium, table)).create_view(table)
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    assert_same_rows(getattr(queries, name)(spark, medium), expected)

"""Check that queries with a SQL equivalent return the same rows in Spark and DuckDB."""

import duckdb
import pytest

from gridtally.llm import queries, sql
from tests.comparing import assert_same_rows

SQL_BY_QUERY = {
    queries.exact_copies: sql.EXACT_DUPLICATES_SQL,
    queries.url_verdicts: sql.URL_VERDICTS_SQL,
    queries.near_copies: sql.NEAR_DUPLICATES_SQL,
    queries.repeated_lines: sql.REPEATED_LINES_SQL,
    queries.benchmark_overlap: sql.BENCHMARK_OVERLAP_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, market_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{market_dir}/{table}.parquet'"
            )
        expected = connection.sql(SQL_BY_QUERY[query])
        result = query(spark, market_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())

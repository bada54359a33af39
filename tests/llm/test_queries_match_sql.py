"""Test that Spark queries with a SQL equivalent return the same results as DuckDB."""

import duckdb
import pytest

from barcast.llm import queries, sql
from tests.llm.corpus import sample_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, sql.NEAR_DUPLICATES),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["near duplicates", "benchmark contamination"],
)
def test_query_matches_reference_sql(spark, query, statement):
    data_dir = sample_dir("sf0.01")
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(statement)
    actual = query(spark, data_dir)
    assert actual.columns == expected.columns
    assert sorted(actual.collect()) == sorted(expected.fetchall())

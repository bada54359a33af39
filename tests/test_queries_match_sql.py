"""Tests that every query with a SQL equivalent matches DuckDB on the market data, including edge-case rows."""

import pytest

from barcast.plans import sql
from barcast.plans.catalog import QUERIES
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql.names()])
def test_query_matches_reference_sql(name, result, expected):
    assert expected[name].num_rows > 0
    assert_same_rows(result(name), expected[name], tolerance=1e-7)

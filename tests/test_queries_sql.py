"""Catalog queries against independent DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from clickpath.plans import catalog, duckdb_sql
from tests.helpers import assert_same_rows, duckdb_over, rows, spark_rows

CHECKED = [name.lower() for name in dir(duckdb_sql) if name.isupper() and not name.startswith("_")]


@pytest.fixture(scope="module")
def con(medium_dir):
    return duckdb_over(medium_dir)


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_query_matches_sql(spark, medium_dir, con, name):
    actual = getattr(catalog, name)(spark, medium_dir)
    expected = con.execute(getattr(duckdb_sql, name.upper())).df()
    assert actual.columns == list(expected.columns)
    assert_same_rows(spark_rows(actual), rows(expected))

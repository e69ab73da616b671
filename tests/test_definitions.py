"""Tests that each query with a SQL definition returns the same rows as that SQL in DuckDB."""

import pytest

from tests.compare import assert_matches_sql
from wiretally.definitions import get_sql_definition
from wiretally.registry import QUERIES

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]


@pytest.mark.parametrize("data_dir", ["small", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, data_dir, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), get_sql_definition(query), data_dir)

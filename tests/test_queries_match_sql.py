"""Check each query that has a SQL equivalent against that SQL's result in DuckDB."""

from importlib import import_module

import pytest

from shelfcast.queries import steps
from shelfcast.queries.catalog import all_queries
from tests.comparison import assert_tables_equal, run_sql

QUERIES = all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}

# The other queries also exercise the single steps, so those only need the edge-case dataset.
CASES = [
    (name, dataset)
    for name in SQL
    for dataset in ("odd", "small", "empty")
    if dataset == "odd" or QUERIES[name].__module__ != steps.__name__
]


def assert_query_matches_sql(tables, name):
    assert_tables_equal(
        QUERIES[name](tables.spark, tables.folder), run_sql(tables.folder, SQL[name])
    )


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(request, name, tables):
    assert_query_matches_sql(request.getfixturevalue(tables), name)

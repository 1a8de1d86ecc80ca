"""Tests that each query with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

from importlib.resources import files

import pytest

from tests.comparing import assert_same_rows, run_sql
from traywise.plans.catalog import all_queries, load_sql

QUERIES_WITH_SQL = [
    name
    for name in all_queries()
    if files("traywise.plans").joinpath("sql", f"{name}.sql").is_file()
]


@pytest.mark.parametrize("data", ["messy", "tables"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(load_sql(name), data_dir)
    assert expected
    assert_same_rows(all_queries()[name](spark, data_dir), expected)

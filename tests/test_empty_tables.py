"""Tests for query behavior when all input tables are empty."""

from __future__ import annotations

import pytest

from tests.building import append_parquet_file
from traywise.plans.catalog import all_queries
from traywise.sources.tables import SCHEMAS

WORKBOOK_QUERIES = (
    "extract_weekly_usage",
    "extract_daily_sales",
    "weekly_usage_preview",
    "daily_sales_preview",
    "tray_policy_comparison",
    "run_all_stages",
)


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_parquet_file(data_dir, name, [])
    return str(data_dir)


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name not in WORKBOOK_QUERIES]
)
def test_empty_input_returns_empty_result(spark, empty, name):
    assert all_queries()[name](spark, empty).collect() == []


@pytest.mark.parametrize("name", WORKBOOK_QUERIES)
def test_extraction_without_workbooks_raises(spark, empty, name):
    with pytest.raises(
        (FileNotFoundError, RuntimeError), match="xls|decoded_workbooks"
    ):
        all_queries()[name](spark, empty)

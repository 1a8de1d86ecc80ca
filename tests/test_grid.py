"""Tests for cell tables with duplicates, blank values and null keys."""

from __future__ import annotations

import math

import pytest

from tests.building import day, midnight, make_rows, table
from tests.comparing import to_sorted_tuples
from traywise.operators import grid
from traywise.operators.distribution import MAX_GROUP_ROWS

EDGE_CASE_CELLS = make_rows(
    "file_name sheet_idx row_no col_no text_value num_value ts_value",
    [
        ("a.xlsx", 1, 1, 1, " $1,200 ", None, None),
        ("a.xlsx", 1, 1, 2, None, None, None),
        ("a.xlsx", 1, 2, 1, "", math.nan, None),
        (None, None, None, 1, "5%", None, None),
        (None, None, None, 2, None, 7.0, midnight(3)),
    ],
)


@pytest.fixture(params=[1, MAX_GROUP_ROWS + 1_000], ids=["repeats", "flood"])
def odd_cells(spark, request):
    """Return each edge-case cell twice, plus extra duplicates of the first cell."""
    first_cell_df = table(spark, "report_cells", EDGE_CASE_CELLS[:1])
    duplicates_df = spark.range(request.param).crossJoin(first_cell_df).drop("id")
    return table(spark, "report_cells", EDGE_CASE_CELLS * 2).union(duplicates_df)


def test_rows_from_cells_deduplicates_cells(odd_cells):
    assert to_sorted_tuples(
        grid.rows_from_cells(odd_cells), "file_name", "row_no", "cells"
    ) == [
        (None, None, {1: ("5%", None, None), 2: (None, 7, day(3))}),
        ("a.xlsx", 1, {1: ("$1,200", None, None), 2: (None, None, None)}),
        ("a.xlsx", 2, {1: ("", None, None)}),
    ]


def test_rows_from_cells_handles_empty_input(spark):
    assert grid.rows_from_cells(table(spark, "report_cells", [])).isEmpty()


def test_parses_each_distinct_cell_once(spark, odd_cells):
    conflicting_df = table(
        spark, "report_cells", [EDGE_CASE_CELLS[0] | {"text_value": "1/2"}]
    )
    parsed_df = grid.parse_distinct_cells(odd_cells.union(conflicting_df)).drop(
        "store_id", "sheet_idx"
    )
    assert to_sorted_tuples(parsed_df, "*") == [
        (None, None, 1, "5%", None, 5, None),
        (None, None, 2, None, 7, 7, day(3)),
        ("a.xlsx", 1, 1, "$1,200", 1200, 1200, None),
        ("a.xlsx", 1, 1, "1/2", None, None, day(2)),
        ("a.xlsx", 1, 2, None, None, None, None),
        ("a.xlsx", 2, 1, "", None, None, None),
    ]


def test_parse_distinct_cells_handles_empty_input(spark):
    assert grid.parse_distinct_cells(table(spark, "report_cells", [])).isEmpty()

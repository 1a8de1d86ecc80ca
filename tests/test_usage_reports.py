"""Tests for item extraction from usage reports and diagnostics for unmatched items."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tests.building import (
    make_row_cells,
    grid_to_cells,
    midnight,
    make_rows,
    build_sheet_rows,
    table,
)
from tests.comparing import records, run_sql, to_sorted_tuples
from traywise.jobs.extraction import build_items_df
from traywise.operators import report_quality, usage_reports
from traywise.plans import cells as cell_queries
from traywise.plans.catalog import load_sql

HEADER_ROW = make_row_cells(
    1, " ITEM ", "Actual Usage", "Usage Variance ($)", "Actual COGS %", "Actual Usage"
)
ITEM_ROW = make_row_cells(1, " Sub Roll ", "1,210", "-$15.00", "4.5%", 999)
OTHER_ITEM_ROW = make_row_cells(1, "Sub Roll", 1, 0, 0)


@pytest.fixture
def sub_roll(spark):
    return build_items_df(spark, ["Sub Roll"])


def test_extracts_first_item_row_from_first_matching_sheet(spark, sub_roll):
    report = {
        4: HEADER_ROW,
        5: make_row_cells(1, "Wrap", 10),
        6: ITEM_ROW,
        7: OTHER_ITEM_ROW,
    }
    sheets = ({1: {1: "Cover"}}, report, {1: HEADER_ROW, 2: OTHER_ITEM_ROW})
    rows = build_sheet_rows(spark, *sheets, file_name="Usage Week 7, 2025.xlsx")
    [record] = records(usage_reports.extract_item_metrics(rows, sub_roll))
    assert {name: value for name, value in record.items() if value is not None} == {
        "store_id": 1,
        "file_name": "Usage Week 7, 2025.xlsx",
        "item": "Sub Roll",
        "sheet_idx": 2,
        "row_no": 6,
        "week_no": 7,
        "report_year": 2025,
        "actual_usage": 1210,
        "usage_variance_usd": -15,
        "actual_cogs_pct": 4.5,
    }


def test_item_search_trace_reports_outcome_per_sheet(spark, sub_roll):
    sheets = (
        {1: HEADER_ROW, 62: ITEM_ROW},
        {1: {1: "Sub Roll"}, 4: HEADER_ROW, 6: ITEM_ROW},
        {1: HEADER_ROW, 2: {1: "sub roll"}},
        {1: HEADER_ROW | {9: "Sub Roll"}},
        {1: HEADER_ROW, 61: ITEM_ROW},
        {
            4: HEADER_ROW,
            5: {7: "Sub Roll"},
            8: {2: "Item"},
            9: {2: "Sub Roll"},
            200: ITEM_ROW,
        },
    )
    trace = usage_reports.trace_item_search(build_sheet_rows(spark, *sheets), sub_roll)
    assert to_sorted_tuples(
        trace, "sheet_idx", "anchor_row", "header_row", "item_row", "outcome"
    ) == [
        (1, 62, None, None, "no_header"),
        (2, 1, None, None, "no_header"),
        (4, 1, 1, None, "no_item_row"),
        (5, 61, 1, 61, "used"),
        (6, 5, 4, 200, "shadowed"),
    ]


def test_line_items_use_their_section_header(spark):
    grid = {
        1: {1: "Title"},
        2: HEADER_ROW,
        3: ITEM_ROW,
        4: make_row_cells(1, "Total", 1210),
        5: make_row_cells(1, "Actual Usage", "item"),
        6: make_row_cells(1, 3, " "),
        500: make_row_cells(1, 7, "Tea"),
    }
    line_items = usage_reports.extract_line_items(build_sheet_rows(spark, grid))
    expected = [(3, 2, "Sub Roll", 1210), (500, 5, "Tea", 7)]
    assert (
        to_sorted_tuples(line_items, "row_no", "header_row", "item", "actual_usage")
        == expected
    )


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


def test_fuzzy_matches_equal_brute_force_search(spark):
    # Use synthetic names from a small alphabet so that fuzzy matches are common.
    rng = Random(3)
    items = ["añb", "Ab\U0001f956a", "b", "İab a"]

    def random_text():
        return "".join(rng.choices("aAbñÑİ \U0001f956", k=rng.randint(0, 6)))

    grids = {
        f"{n}.xlsx": {r: {1: random_text(), 2: random_text()} for r in range(1, 30)}
        for n in range(12)
    }
    cells = [
        cell
        for name, grid in grids.items()
        for cell in grid_to_cells(grid, file_name=name)
    ]
    text_counts = Counter(
        (cell["file_name"], cell["text_value"].strip()) for cell in cells
    )
    expected = sorted(
        (name, item, text, distance, count)
        for (name, text), count in text_counts.items()
        for item in items
        if (name, item) not in text_counts
        and (distance := edit_distance(text.lower(), item.lower())) <= 2
    )
    matches = report_quality.find_fuzzy_item_matches(
        table(spark, "report_cells", cells + cells[::3]), build_items_df(spark, items)
    )
    assert (
        to_sorted_tuples(
            matches, "file_name", "item", "found_text", "distance", "n_cells"
        )
        == expected
    )


@pytest.mark.parametrize("data", ["messy", "tables"])
def test_approx_item_reach_is_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = {
        row["item"]: row for row in run_sql(load_sql("exact_item_reach"), data_dir)
    }
    estimates = records(cell_queries.approx_item_reach(spark, data_dir))
    assert sorted(row["item"] for row in estimates) == sorted(exact)
    for row in estimates:
        expected = exact[row["item"]]
        assert (row["tracked"], row["n_lines"]) == (
            expected["tracked"],
            expected["n_lines"],
        )
        assert row["approx_stores"] == pytest.approx(expected["n_stores"], rel=0.05)
        assert row["approx_files"] == pytest.approx(expected["n_files"], rel=0.05)


def test_submission_calendar(spark):
    uploads = make_rows(
        "store_id file_name modified_at",
        [
            (1, "week12025.xlsx", midnight(9)),
            (1, "Week 1, 2025 again.xlsx", midnight(9)),
            (1, "Week 1, 2025 early.xlsx", midnight(8)),
            (1, "Week 40 2025.xlsx", midnight(8)),
            (1, "Week 41 2025.xlsx", midnight(8)),
            (1, "Week 2 2024.xlsx", midnight(8)),
            (2, "no period.xlsx", midnight(8)),
        ],
    )
    calendar = report_quality.submission_calendar(
        table(spark, "workbook_files", uploads)
    )
    expected = {
        (store, week): (0, None, "missing") for store in (1, 2) for week in range(1, 41)
    }
    expected[1, 1] = (3, "Week 1, 2025 again.xlsx", "repeated")
    expected[1, 40] = (1, "Week 40 2025.xlsx", "single")
    assert to_sorted_tuples(calendar, "*") == [
        key + value for key, value in expected.items()
    ]

"""Tests for planning sheet parsing, checked against hand-computed values."""

from __future__ import annotations

import pytest

from tests.building import make_row_cells, day, midnight, build_sheet_rows, table
from tests.comparing import records, to_sorted_tuples
from traywise.domain import SHIFT_SALES_COLUMNS, TRAY_COLUMNS, Horizon, TrayScenarios
from traywise.operators import feeds, planners, scenarios

MAIN_TABLE = {
    2: make_row_cells(4, *map(midnight, range(1, 7)), "1/7"),
    5: make_row_cells(3, " Total ", 1000, "$1,250.50", "--", 900, "n/a", 1100, 1200),
    9: make_row_cells(3, "AM Projected", 825, 2100, 826, 600, 0, 550, 700),
    10: make_row_cells(3, "PM Projected", 550, 1100, 551, None, 0, 600, 700),
    # Boundary case: the minimum number of dates, with the total row at the maximum offset.
    12: make_row_cells(4, "1/2", "1/3", "1/8", "1/9", "2/30"),
    37: make_row_cells(3, "TOTAL", 9999, 950, 1500, 800, 5),
    # Invalid blocks: one with too few dates, then one whose total row is past the maximum offset.
    40: make_row_cells(4, "1/20", "1/21", "1/22", "1/23"),
    41: make_row_cells(3, "Total", 1, 1, 1, 1),
    50: make_row_cells(4, "2/1", "2/2", "2/3", "2/4", "2/5"),
    76: make_row_cells(3, "Total", 2, 2, 2, 2, 2),
}
SIDE_TABLE = {
    1: make_row_cells(16, "AM", None, "PM"),
    3: make_row_cells(15, "1/1", 4, 3, 2),
    4: make_row_cells(15, "1/2", 5, 4, "-"),
    8: make_row_cells(15, "1/4", 3, 2, 1),
    9: make_row_cells(15, "1/6", 9, 9, 9),
    20: make_row_cells(16, " am ", None, "pm"),
    21: make_row_cells(15, "1/1", 6, 5, 3),
}
PLANNER = {
    n: MAIN_TABLE.get(n, {}) | SIDE_TABLE.get(n, {}) for n in MAIN_TABLE | SIDE_TABLE
}


@pytest.fixture
def rows(spark):
    return build_sheet_rows(spark, PLANNER)


def test_duplicate_dates_keep_first_sales_and_last_trays(rows):
    null_trays = (None,) * 4
    sales_df = planners.daily_sales(rows, "Projection Sheet")
    assert to_sorted_tuples(
        sales_df, "business_date", "total_sales", *TRAY_COLUMNS
    ) == [
        (day(1), 1000, 6, 5, 3, 9),
        (day(2), 1250.5, 5, 4, None, None),
        (day(3), 950, *null_trays),
        (day(4), 900, 3, 2, 1, 4),
        (day(6), 1100, *null_trays),
        (day(7), 1200, *null_trays),
        (day(8), 1500, *null_trays),
        (day(9), 800, *null_trays),
    ]


def test_year_applies_only_to_text_dates(rows):
    dates = [
        d
        for (d,) in to_sorted_tuples(
            planners.extract_daily_totals(rows, 2031), "business_date"
        )
    ]
    assert [(d.year, d.day) for d in dates] == [
        *((2025, day_of_month) for day_of_month in (1, 2, 4, 6)),
        *((2031, day_of_month) for day_of_month in (2, 3, 7, 8, 9)),
    ]


def test_audit_reports_status_of_each_week_block(spark):
    header_without_total = {1: make_row_cells(4, "3/1", "3/2", "3/3", "3/4", "3/5")}
    audit_df = planners.audit_week_blocks(
        build_sheet_rows(spark, MAIN_TABLE | header_without_total)
    )
    assert to_sorted_tuples(
        audit_df, "row_no", "date_cells", "total_row", "status", "days_read"
    ) == [
        (1, 5, 5, "borrowed_total", 3),
        (2, 7, 5, "ok", 5),
        (12, 5, 37, "ok", 4),
        (40, 4, None, "too_few_dates", 0),
        (50, 5, None, "no_total", 0),
    ]


def test_projections_require_date_typed_cell_but_allow_null_amount(rows):
    assert to_sorted_tuples(
        planners.projected_sales(rows), "business_date", *SHIFT_SALES_COLUMNS
    ) == [
        (day(1), 825, 550),
        (day(2), 2100, 1100),
        (day(3), 826, 551),
        (day(4), 600, None),
        (day(5), 0, 0),
        (day(6), 550, 600),
    ]


def test_compares_tray_scenarios_with_weekly_report(spark, rows):
    usage = {"actual_usage": 110, "theoretical_usage": 100, "usage_variance": -10}
    reports_df = table(
        spark, "weekly_usage", [{"week_no": 1, **usage}, {"week_no": 2, **usage}]
    )
    projections_df = feeds.filter_to_horizon(planners.projected_sales(rows), Horizon())
    tray_scenarios = TrayScenarios((275, 300, 1000))
    [week] = records(
        scenarios.compare_scenarios(projections_df, reports_df, tray_scenarios)
    )
    expected = {
        "projected_breads_275": 288,
        "projected_breads_300": 240,
        "projected_breads_1000": 120,
        "difference_300_minus_275": -48,
        "difference_1000_minus_275": -168,
        "projected_vs_actual_275": 178,
        "projected_vs_theoretical_300": 140,
        "unused_breads_from_usage_variance": 10,
        "unused_breads_usd": None,
    }
    assert {name: week[name] for name in expected} == expected

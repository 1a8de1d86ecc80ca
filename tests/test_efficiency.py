"""Tests for planned versus actual usage, with hand-calculated expected values."""

from __future__ import annotations

import pytest

from tests.building import day, make_rows, table
from tests.comparing import read_csv_rows, read_text_output, to_sorted_tuples
from traywise.domain import Horizon
from traywise.jobs import analysis
from traywise.operators import efficiency

DAILY_SALES_ROWS = make_rows(
    "business_date total_sales bread_am_projection bread_pm_projection bread_total_projection",
    [
        (day(0), 900, 3, 1, 4),
        (day(1), 1000, 4, 2, 6),
        (day(7), 1200, 3, 1, 4),
        (day(8), 1500, 5, 3, 8),
        (day(9), 800, 2, None, None),
        (day(15), 700, None, None, None),
        (day(22), 600, 2, 1, 3),
        (day(280), 1100, 3, 2, 5),
        (day(281), 1300, 4, 2, 6),
    ],
)
WEEKLY_USAGE_ROWS = make_rows(
    "report_year week_no actual_usage theoretical_usage usage_variance usage_variance_usd",
    [
        (2025, 1, 110, 100, -10, -5),
        (2025, 2, 96, 96, 0, 0),
        (None, 3, 50, 54, 4, 2),
        (2024, 40, 70, 55, -15, -7.5),
        (2024, 41, 80, 80, 0, 0),
    ],
)


@pytest.fixture
def feeds(spark):
    return table(spark, "daily_sales", DAILY_SALES_ROWS), table(
        spark, "weekly_usage", WEEKLY_USAGE_ROWS
    )


def test_computes_usage_gaps_and_calibration(feeds):
    columns = (
        "week_no projected_am projected_total projected_breads projected_vs_actual_usage "
        "projected_vs_actual_usage_usd projected_unused_gap theoretical_per_projected_unit "
        "projected_as_theoretical_usage projected_vs_actual_error"
    )
    assert to_sorted_tuples(efficiency.plan_efficiency(*feeds), *columns.split()) == [
        (1, 7, 10, 120, 10, 5, 10, 10, 110, 0),
        (2, 7, 8, 96, 0, None, 0, 12, 88, -8),
        (3, 0, 0, 0, -50, -25, -50, None, 0, -50),
        (40, 3, 5, 60, -10, -5, -10, 11, 55, -15),
    ]


def test_item_horizon_and_tray_size_are_configurable(feeds):
    efficiency_df = efficiency.plan_efficiency(
        *feeds, horizon=Horizon(day(0), weeks=1), tray_size=6
    )
    assert to_sorted_tuples(
        efficiency_df, "week_no", "total_sales", "projected_breads"
    ) == [(1, 1900, 60)]
    assert efficiency.plan_efficiency(*feeds, item="Mini Roll").isEmpty()


def test_correction_replaces_whole_record_but_duplicates_without_record_id_are_summed(
    spark,
):
    correction = {**DAILY_SALES_ROWS[1], "total_sales": None}
    feed_df = table(spark, "daily_sales", [DAILY_SALES_ROWS[1], correction])
    columns = ("projected_total", "total_sales")
    assert to_sorted_tuples(efficiency.weekly_plans(feed_df), *columns) == [(6, 0)]
    assert to_sorted_tuples(
        efficiency.weekly_plans(feed_df.drop("record_id")), *columns
    ) == [(12, 1000)]


def test_job_writes_efficiency_table_and_reports(feeds, tmp_path):
    output_dir = tmp_path / "new" / "folder"
    analysis.write_efficiency_reports(
        analysis.analyze_efficiency(*feeds, str(output_dir)), str(output_dir)
    )
    assert [row["week_no"] for row in read_csv_rows(output_dir / "efficiency")] == [
        "1",
        "2",
        "3",
        "40",
    ]
    assert len(read_csv_rows(output_dir / "efficiency_correlations")) == 64
    assert len(read_csv_rows(output_dir / "efficiency_preview")) == 4
    assert read_text_output(output_dir / "efficiency_summary").splitlines()[:6] == [
        "Store 1",
        "  Weeks compared: 4",
        "  Average projected breads: 69.00",
        "  Average actual usage: 81.50",
        "  Average unused breads: 5.25",
        "  Average unused breads ($): 2.63",
    ]


def test_weekly_usage_is_allocated_in_proportion_to_daily_sales(spark, tmp_path):
    zero_sum_rows = make_rows(
        "business_date total_sales", [(day(8), 0.1), (day(9), 0.2), (day(10), -0.3)]
    )
    sales_df = table(spark, "daily_sales", DAILY_SALES_ROWS[:3] + zero_sum_rows)
    analysis.estimate_daily_usage(
        sales_df, table(spark, "weekly_usage", WEEKLY_USAGE_ROWS), str(tmp_path)
    )
    assert [list(row.values()) for row in read_csv_rows(tmp_path / "daily_usage")] == [
        ["1", "2025-01-01", "1000.0", "50.0"],
        ["1", "2025-01-07", "1200.0", "60.0"],
        ["1", "2025-01-08", "0.1", ""],
        ["1", "2025-01-09", "0.2", ""],
        ["1", "2025-01-10", "-0.3", ""],
    ]

"""Test queries on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import pytest

from tests.building import (
    make_row_cells,
    append_parquet_file,
    grid_to_cells,
    day,
    midnight,
    make_rows,
)
from tests.comparing import assert_same_rows, records
from traywise.plans.catalog import all_queries

NAN = float("nan")
SHIFT_COLUMNS = "am_projected_sales pm_projected_sales"
POLICY_COLUMNS = "policy_id tray_value am_cover pm_cover"


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that writes input tables and returns a query assertion helper.

    The helper runs a named query and compares the selected columns with the expected rows.
    """

    def write_tables(**tables):
        for name, rows in tables.items():
            append_parquet_file(tmp_path, name, rows)

        def expect(query_name, columns, expected_rows, where="true"):
            result = all_queries()[query_name](spark, str(tmp_path)).filter(where)
            assert_same_rows(
                records(result.select(*columns.split())),
                make_rows(columns, expected_rows),
            )

        return expect

    return write_tables


def days(columns, values_by_day, **constants):
    """Build daily rows from a mapping of day numbers to column values."""
    rows = [
        (day(n), *(v if isinstance(v, tuple) else (v,)))
        for n, v in values_by_day.items()
    ]
    return [row | constants for row in make_rows(f"business_date {columns}", rows)]


def weeks(columns, values_by_week, **constants):
    """Build daily rows that repeat each week's values on all seven days."""
    values_by_day = {
        7 * week - offset: value
        for week, value in values_by_week.items()
        for offset in range(7)
    }
    return days(columns, values_by_day, **constants)


def reports(columns, rows, **constants):
    return [
        {"report_year": 2025, **row, **constants} for row in make_rows(columns, rows)
    ]


def make_increasing_usage(*missing_days):
    series = {n: (100 * n, 10 * n) for n in range(1, 21) if n not in missing_days}
    return days("total_sales bread_used_est", series)


def test_features_use_row_based_windows_and_require_seven_values(given):
    correction = days("total_sales bread_used_est", {13: (NAN, 130)})
    expect = given(daily_usage=make_increasing_usage(10) + correction)
    expect(
        "demand_features",
        "business_date dow lag_1 roll7 sales_roll7",
        [
            (day(7), 1, 60, 40, 400),
            (day(8), 2, 70, 50, 500),
            (day(9), 3, 80, 60, 600),
            (day(11), 5, 90, 500 / 7, 5000 / 7),
            (day(12), 6, 110, 580 / 7, 5800 / 7),
            (day(20), 0, 190, 170, 1700),
        ],
    )
    expect(
        "causal_demand_features",
        "business_date sales_lag_1 lag_1 roll7 bread_used_est",
        [
            (day(8), 700, 70, 40, 80),
            (day(9), 800, 80, 50, 90),
            (day(11), 900, 90, 60, 110),
            (day(12), 1100, 110, 500 / 7, 120),
            (day(13), 1200, 120, 580 / 7, 130),
        ],
    )


def test_folds_and_baselines_on_increasing_series(given):
    expect = given(daily_usage=make_increasing_usage())
    test_folds = [None, None, None, None, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4]
    train_folds = [5, 5, 5, 5, 4, 4, 3, 3, 2, 2, 1, 1, 0, 0]
    rows = zip(map(day, range(7, 21)), range(14), test_folds, train_folds)
    expect("time_series_folds", "business_date date_index test_fold train_folds", rows)
    errors = {
        "lag_1": [10] * 5,
        "train_mean": [30, 40, 50, 60, 70],
        "sales_rate": [0] * 5,
    }
    rows = [
        (fold, name, 2, mae)
        for name, maes in errors.items()
        for fold, mae in enumerate(maes)
    ]
    expect("baseline_backtest", "fold baseline test_rows mae", rows)


def test_correlations_use_pairwise_complete_rows(given):
    usage = [(1, 10, 5, None), (2, 30, 5, None), (3, 20, 5, None), (4, NAN, 5, -1)]
    expect = given(
        daily_sales=weeks("bread_total_projection", {1: 1, 2: 2, 3: 3, 4: 9}),
        weekly_usage=reports(
            "week_no actual_usage theoretical_usage usage_variance", usage
        ),
    )
    expect(
        "efficiency_correlations",
        "column_b n_pairs correlation",
        [
            ("projected_total", 4, 1),
            ("projected_breads", 4, 1),
            ("actual_usage", 3, 0.5),
            ("theoretical_usage", 4, None),
            ("usage_variance", 1, None),
            ("usage_variance_usd", 0, None),
            ("unused_breads_from_usage_variance", 1, None),
            ("unused_breads_usd", 0, None),
        ],
        where="column_a = 'projected_total'",
    )


def test_efficiency_preview_orders_by_week_year_and_record_id(given):
    usage = [(2, 2025, 50)] * 9 + [(1, None, 80), (1, 2025, 70), (1, 2024, 91)]
    expect = given(
        daily_sales=weeks("bread_total_projection", {1: 1, 2: None}),
        weekly_usage=reports("week_no report_year actual_usage", usage),
    )
    expect(
        "efficiency_preview",
        "line_no record_id projected_vs_actual_usage actual_per_projected_unit",
        [(1, 12, -7, 13), (2, 11, 14, 10), (3, 10, 4, 80 / 7)]
        + [(3 + record_id, record_id, -50, None) for record_id in range(1, 8)],
    )


def test_scenarios_count_each_report_once(given):
    # The first day needs 3 + 2 trays (AM + PM) at $275 per tray and 2 + 1 at $300.
    usage = [(1, 40, -4, -2), (1, None, -6, None), (2, 10, None, 0.5), (3, 1, 1, 1)]
    expect = given(
        projected_sales=days(
            SHIFT_COLUMNS, {1: (600, 600), 2: (275, 0), 8: (900, None)}
        ),
        weekly_usage=reports(
            "week_no theoretical_usage usage_variance usage_variance_usd", usage
        ),
    )
    expect(
        "scenario_preview",
        "line_no week_no projected_breads_275 projected_breads_300",
        [(1, 1, 72, 48), (2, 1, 72, 48), (3, 2, 0, 0)],
    )
    expect(
        "scenario_summary",
        "weeks_compared avg_projected_breads_275 avg_difference_300_minus_275 "
        "avg_projected_vs_theoretical_300 avg_unused_breads total_unused_breads_usd",
        [(3, 48, -16, -1, 5, 1.5)],
    )


def test_coverage_profile_breaks_longest_gap_ties_by_earliest_date(given):
    sales = {1: (0, None), 3: (5, 0), 6: (NAN, 1), 9: (None, None)}
    given(daily_sales=days("total_sales bread_total_projection", sales))(
        "coverage_profile",
        "n_days missing_days longest_gap gap_start sales_days planned_days",
        [(4, 5, 2, day(4), 2, 2)],
    )


def test_header_drift_and_unparsed_values(given):
    grid = {
        2: make_row_cells(
            1, " ITEM", "Actual Usage", "Actual Usage", "average upk", "Actual UPK"
        ),
        3: make_row_cells(
            1, "Sub Roll", " (5) ", "hidden by the first", "no header", "$1,210"
        ),
        4: make_row_cells(1, "Wrap", "(5)", None, None, "12d"),
    }
    cells = grid_to_cells(grid) * 2 + grid_to_cells({7: grid[2]}, store_id=2)
    expect = given(report_cells=cells)
    expect(
        "report_header_drift",
        "layout header_rows n_files n_stores missing_metrics repeated_metrics",
        [("ITEM|Actual Usage|Actual Usage|average upk|Actual UPK", 2, 2, 2, 9, 1)],
    )
    expect(
        "unparsed_metric_values",
        "metric raw_text n_cells n_stores",
        [("actual_usage", "(5)", 2, 1), ("actual_upk", "12d", 1, 1)],
    )


def test_validation_reports_rule_violations(given):
    sales = {
        335: (0, 1, 2, 3.0000005),
        336: (NAN, None, None, None),
        1: (5, -1, None, None),
        2: (5, 1, None, 1),
    }
    usage = [(53, 9, 10, 1.01, 0), (54, 9, 10, 1.02, -1), (None, -1, None, 7, 7)]
    expect = given(
        daily_sales=days(
            "total_sales bread_am_projection bread_pm_projection bread_total_projection",
            sales,
        ),
        weekly_usage=reports(
            "week_no actual_usage theoretical_usage usage_variance usage_variance_usd",
            usage,
        ),
    )
    for query, violations in {
        "validate_daily_sales": {
            2: "missing_sales future_date",
            3: "negative_value one_shift_missing",
            4: "one_shift_missing total_mismatch",
        },
        "validate_weekly_usage": {
            2: "week_out_of_range variance_mismatch cost_sign",
            3: "no_period missing_usage negative_usage",
        },
    }.items():
        expect(
            query,
            "record_id rule",
            [(n, r) for n, rules in violations.items() for r in rules.split()],
        )


def test_reconciliation_calibration_and_streaks(given):
    plans = weeks(
        "bread_total_projection", {1: 1, 2: 1, 3: 1, 4: 2, 5: 1, 6: 1, 8: None}
    )
    usage = [
        (1, 80, 70),
        (2, 74, 84),
        (3, 84, None),
        (4, 170, 196),
        (5, 90, 70),
        (7, 1, 1),
        (8, 1, 1),
    ]
    expect = given(
        daily_sales=plans + days("bread_total_projection", {43: 2}),
        weekly_usage=reports("week_no actual_usage theoretical_usage", usage),
    )
    expect(
        "plan_usage_reconciliation",
        "week_no n_days planned_days gap_vs_actual status",
        [
            (5, 7, 7, -6, "complete"),
            (6, 7, 7, None, "no_report"),
            (7, 1, 1, 23, "partial"),
            (8, 7, 0, None, "no_plan"),
        ],
        where="week_no >= 5",
    )
    expect(
        "walk_forward_calibration",
        "week_no prior_weeks calibration_scale error_vs_theoretical error_vs_actual",
        [
            (1, 0, None, None, None),
            (2, 1, 10, -14, -4),
            (4, 2, 11, -42, -16),
            (5, 3, 12, 14, -6),
        ],
    )
    expect(
        "plan_gap_streaks",
        "first_week last_week direction total_gap worst_gap",
        [(1, 2, "over", 14, 10), (4, 5, "under", -8, -6)],
    )


def test_gap_decomposition_effects_sum_to_total_gap(given):
    given(
        daily_sales=weeks(
            "total_sales bread_total_projection", {1: (100, 1), 2: (0, 1)}
        ),
        projected_sales=weeks(SHIFT_COLUMNS, {1: (70, 40), 2: (70, 40)}),
        weekly_usage=reports(
            "week_no actual_usage theoretical_usage", [(1, 75, 70), (2, 75, 70)]
        ),
    )(
        "plan_gap_decomposition",
        "week_no total_gap rule_effect projection_effect waste_effect",
        [(1, 9, 7, 7, -5)],
    )


def test_accuracy_uses_only_projections_reported_before_business_date(given):
    on_time_projections = days(
        SHIFT_COLUMNS,
        {1: (60, 50), 8: (30, 40), 2: (3, 4), 3: (9, None)},
        reported_at=midnight(0),
    )
    given(
        projected_sales=on_time_projections
        + days(SHIFT_COLUMNS, {1: (50, 50)}, reported_at=midnight(1)),
        daily_sales=days("total_sales", {1: 100, 8: 100, 2: 0, 3: 5}),
    )(
        "sales_projection_accuracy",
        "dow n_days bias mae wape",
        [(2, 2, -10, 20, 0.2), (3, 1, 7, 7, None)],
    )


def test_morning_prep_surplus_does_not_offset_shortfall(given):
    morning_prep = {1: (4, 1), 8: (2, 5), 15: (3, -1), 22: (None, 1), 2: (0, 0)}
    given(daily_sales=days("bread_am_projection bread_in_process_by_11", morning_prep))(
        "morning_prep_shortfall",
        "dow n_days short_days short_breads ready_share",
        [(2, 2, 1, 36, 0.5), (3, 1, 0, 0, None)],
    )


def test_tray_policy_ranking_calibration_and_adherence(given):
    # Each day needs 2 + 1 trays (AM + PM) at $300 per tray and 3 + 2 from $200 to $299.
    expect = given(
        projected_sales=weeks(
            SHIFT_COLUMNS, {1: (600, 600), 2: (600, 600), 3: (-1, 600)}
        ),
        weekly_usage=reports("week_no actual_usage", [(1, 252), (2, 420), (3, 5)]),
        daily_sales=days(
            "bread_am_projection bread_pm_projection",
            {1: (2, 1), 2: (3, 2), 3: (2, 0.5)},
        ),
        tray_policies=make_rows(
            POLICY_COLUMNS,
            [(7, 275, 1, 0.5), (4, 300, 1, 0.5), (1, 0, 1, 1), (2, 600, 1, 0)],
        ),
    )
    expect(
        "tray_policy_sweep",
        "policy_id n_weeks short_weeks surplus_breads short_breads policy_rank",
        [(4, 2, 1, 0, 168, 1), (7, 2, 0, 168, 0, 2), (2, 2, 2, 0, 504, 3)],
    )
    expect(
        "calibrate_tray_value",
        "n_weeks tray_value covered_weeks projected_breads",
        [(2, 299, 2, 840)],
    )
    expect(
        "plan_policy_adherence",
        "policy_id n_days matched_days extra_trays",
        [(4, 3, 1, 1.5)],
    )


def test_waste_rollup_and_store_ranking(given):
    usage = [(1, 100, -10, -5), (2, 100, -30, -5), (3, 0, -4, -2), (4, None, 6, 3)]
    expect = given(
        weekly_usage=reports(
            "store_id theoretical_usage usage_variance usage_variance_usd",
            usage,
            week_no=1,
        ),
        store_directory=make_rows(
            "store_id market district", [(1, "M", "D"), (2, "M", None)]
        ),
    )
    expect(
        "waste_rollup",
        "level market district store_id n_stores unused_usd waste_rate",
        [
            ("chain", None, None, None, 3, 12, 0.22),
            ("market", "M", None, None, 2, 10, 0.2),
            ("market", None, None, None, 1, 2, None),
            ("district", "M", "D", None, 1, 5, 0.1),
            ("district", "M", None, None, 1, 5, 0.3),
            ("district", None, None, None, 1, 2, None),
            ("store", "M", "D", 1, 1, 5, 0.1),
            ("store", "M", None, 2, 1, 5, 0.3),
            ("store", None, None, 3, 1, 2, None),
        ],
    )
    expect(
        "top_waste_stores",
        "market waste_rank store_id unused_usd market_share",
        [("M", 1, 1, 5, 0.5), ("M", 2, 2, 5, 0.5), (None, 1, 3, 2, 1)],
    )


def test_peer_benchmark_excludes_own_store_and_ranks_ties_equally(given):
    usage = [(1, 10), (2, 20), (3, 20), (4, 7), (5, 1)]
    given(
        weekly_usage=reports("store_id actual_upk", usage, week_no=1),
        store_directory=make_rows(
            "store_id district", [(1, "D"), (2, "D"), (3, "D"), (4, "d"), (5, None)]
        ),
    )(
        "upk_peer_benchmark",
        "store_id n_peers peer_upk upk_gap upk_rank",
        [(1, 2, 20, -10, 3), (2, 2, 15, 5, 1), (3, 2, 15, 5, 1), (4, 0, None, None, 1)],
    )


def test_outliers_exceed_five_median_absolute_deviations(given):
    usage = list(enumerate([4, 9, 9, 10, 10, 11, 11, 15], start=1))
    short_history = reports("week_no actual_upk", usage[:7], store_id=2)
    given(weekly_usage=reports("week_no actual_upk", usage) + short_history)(
        "usage_outliers",
        "store_id week_no median_upk mad_upk score",
        [(1, 1, 10, 1, -6)],
    )


def test_year_over_year_compares_only_consecutive_years(given):
    usage = [
        (2024, 1, 80, -4, -2),
        (2025, 1, 100, 0, -3),
        (2024, 2, 0, 1, 1),
        (2025, 2, 5, 2, None),
        (2023, 3, 1, 1, 1),
        (2025, 3, 1, 1, 1),
    ]
    columns = "report_year week_no actual_usage usage_variance usage_variance_usd"
    given(weekly_usage=reports(columns, usage))(
        "year_over_year_usage",
        "week_no usage_change unused_usd prior_unused_usd unit_cost prior_unit_cost",
        [(1, 0.25, 3, 2, None, 0.5), (2, None, None, -1, None, 1)],
    )


def test_par_levels_use_discrete_90th_percentile(given):
    wednesdays = {7 * n - 6: 12 * n for n in range(1, 11)}
    given(daily_usage=days("bread_used_est", wednesdays | {2: 110, 9: 0}))(
        "weekday_par_levels",
        "dow n_days mean_usage weekday_index p90_usage par_trays",
        [(2, 10, 66, 66 / 70, 108, 9), (3, 1, 110, 110 / 70, 110, 10)],
    )


def test_linear_regression_of_usage_on_sales(given):
    points_by_store = {
        1: [(100, 2), (200, 8), (300, 5), (0, 9)],
        2: [(50, 1), (50, 3)],
        3: [(1, 0), (2, 0)],
    }
    usage = [
        row
        for store_id, points in points_by_store.items()
        for row in days(
            "total_sales bread_used_est", dict(enumerate(points)), store_id=store_id
        )
    ]
    given(daily_usage=usage)(
        "usage_per_dollar_fit",
        "store_id n_days slope intercept r_squared implied_tray_value",
        [
            (1, 3, 0.015, 2, 0.25, 480),
            (2, 2, None, None, None, 300),
            (3, 2, 0, 0, None, None),
        ],
    )


def test_smoothing_minimizes_error_and_breaks_ties_by_smallest_alpha(given):
    converging_usage = days("bread_used_est", {1: 10, 8: 20, 15: 0, 29: 14, 2: 7})
    given(
        daily_usage=converging_usage
        + days("bread_used_est", {1: 10, 8: 20}, store_id=2)
    )(
        "smoothed_demand_forecast",
        "store_id dow n_days alpha forecast mae",
        [(1, 2, 3, 0.4, 14, 5), (1, 3, 1, 0.4, 7, None), (2, 2, 2, 0.1, 11, 10)],
    )


def test_requirements_use_latest_positive_rates_from_prior_weeks(given):
    usage = [
        (2024, 50, 40, -4, -2),
        (2025, 1, 0, -2, -3),
        (2025, 2, 50, 0, 1),
        (2025, 4, 99, 1, 9),
    ]
    columns = "report_year week_no avg_upk usage_variance usage_variance_usd"
    projections = {
        1: (600, 400),
        2: (500, 0),
        3: (-1, 5),
        8: (500, 500),
        15: (1, None),
        22: (1500, 500),
    }
    given(
        projected_sales=days(SHIFT_COLUMNS, projections),
        weekly_usage=reports(columns, usage)
        + reports("week_no item", [(2, "Wrap"), (99, "Cup")]),
    )(
        "item_requirements_plan",
        "item week_no n_days upk unit_cost required_units required_usd",
        [
            ("Sub Roll", 1, 2, 40, 0.5, 60, 30),
            ("Sub Roll", 2, 1, 40, 1.5, 40, 60),
            ("Sub Roll", 4, 1, 50, 1.5, 100, 150),
            ("Wrap", 4, 1, None, None, None, None),
        ],
    )


def test_label_audit_separates_level_error_from_shape_error(given):
    given(
        daily_sales=days("total_sales", {1: 100, 2: 300, 3: 400, 8: 50}),
        weekly_usage=reports("week_no actual_usage", [(1, 80), (2, 0)]),
        daily_usage=days("bread_used_est", {1: 22, 2: 58, 3: NAN, 8: 4}),
    )(
        "usage_label_audit",
        "week_no n_days split_usage store_usage mae shape_mae",
        [(1, 2, 40, 80, 20, 2), (2, 1, 0, 4, 4, None)],
    )


def test_scorecard_compares_four_plans_with_usage(given):
    # Usage is always 50, so the model plans 5 trays. The $275 and $300 rules plan 3 + 2 and 2 + 1.
    given(
        daily_usage=days(
            "total_sales bread_used_est", dict.fromkeys(range(1, 41), (1, 50))
        ),
        projected_sales=days(
            SHIFT_COLUMNS, dict.fromkeys(range(1, 40), (600, 600)) | {40: (1, None)}
        ),
        daily_sales=days(
            "bread_total_projection", {12: 9, 13: 4, 14: 6, 15: NAN, 40: 9}
        ),
    )(
        "model_plan_scorecard",
        "n_days used_breads manager_surplus manager_short rule_275_surplus rule_275_short "
        "rule_300_surplus rule_300_short model_trays model_surplus model_short",
        [(2, 100, 22, 2, 20, 0, 0, 28, 10, 20, 0)],
    )


def test_ledger_alignment_detects_off_by_one_week_numbering(given):
    sales = {n: 1000 + n * n % 97 for n in range(-20, 50)}
    totals = [
        (week, sum(sales[7 * week - offset - 9] for offset in range(7)))
        for week in (1, 2, 3)
    ]
    ledger = reports("week_no adjusted_sales", totals)
    given(daily_sales=days("total_sales", sales), ledger_usage=ledger)(
        "ledger_week_alignment", "n_weeks shift_days best_error", [(3, -9, 0)]
    )

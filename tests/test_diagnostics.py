"""Tests that each diagnostic detects an anomaly injected into its input."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.building import day, make_rows, table
from tests.comparing import records, to_sorted_tuples
from traywise.models.drift import feature_drift
from traywise.operators.policies import evaluate_overrides
from traywise.operators.reconciliation import estimate_week_offsets
from traywise.operators.waste import unit_cost_changes


def test_detects_stores_with_shifted_reporting_weeks(spark):
    true_shifts, rng = {1: 0, 2: -2, 3: 3}, Random(4)
    sales = {n: rng.uniform(1000, 3000) for n in range(-5, 50)}
    daily_rows = [
        (store, day(n), amount) for store in true_shifts for n, amount in sales.items()
    ]
    reports = [
        (store, 2025, week, sum(sales[7 * week - lag + shift] for lag in range(7)))
        for store, shift in true_shifts.items()
        for week in range(1, 7)
    ]
    outlier_report = (*reports.pop()[:3], 12.0)
    offsets_df = estimate_week_offsets(
        table(
            spark,
            "daily_sales",
            make_rows("store_id business_date total_sales", daily_rows),
        ),
        table(
            spark,
            "weekly_usage",
            make_rows(
                "store_id report_year week_no adjusted_sales",
                [*reports, outlier_report],
            ),
        ),
    )
    assert dict(to_sorted_tuples(offsets_df, "store_id", "shift_days")) == true_shifts
    for store in records(offsets_df):
        assert (store["n_weeks"], store["best_error"]) == (6, pytest.approx(0))
        assert (store["assumed_error"] > 0.01) == (store["shift_days"] != 0)


def test_overrides_are_evaluated_against_daily_usage(spark):
    def make_daily_table(name, columns, rows):
        dated_rows = [(day(n), *row) for n, row in enumerate(rows, 1)]
        return table(spark, name, make_rows(f"business_date {columns}", dated_rows))

    # The rule plans 3 + 1 trays, or 48 breads, on each of these days.
    evaluation_df = evaluate_overrides(
        make_daily_table(
            "daily_sales", "bread_total_projection", [(4,), (6,), (3,), (None,)]
        ),
        make_daily_table(
            "projected_sales", "am_projected_sales pm_projected_sales", [(825, 550)] * 4
        ),
        make_daily_table("daily_usage", "bread_used_est", [(50,), (70,), (48,), (10,)]),
    )
    columns = (
        "n_days",
        "override_days",
        "better_days",
        "worse_days",
        "rule_miss",
        "breads_saved",
    )
    assert to_sorted_tuples(evaluation_df, *columns) == [(3, 2, 1, 1, 8, 8)]


def test_distinguishes_price_increase_from_waste_increase(spark):
    variances = [
        (2024, 52, -10, -5),
        (2025, 1, -12, -9),
        (2025, 1, 4, 3),
        (2025, 1, -7, 99),
    ]
    rows = make_rows("report_year week_no usage_variance usage_variance_usd", variances)
    costs_df = unit_cost_changes(table(spark, "weekly_usage", rows))
    assert to_sorted_tuples(
        costs_df, "report_year", "unit_cost", "cost_change", "price_effect_usd"
    ) == [
        (2024, 0.5, None, None),
        (2025, 0.75, 0.5, 2),
    ]


def test_drift_is_detected_only_in_shifted_column(spark):
    rows = [
        (day(n), 1000 + 100 * (n % 4), 50 * (n % 4) + 100 * (n > 40))
        for n in range(1, 61)
    ]
    usage_df = table(
        spark,
        "daily_usage",
        make_rows("business_date total_sales bread_used_est", rows),
    )
    drift_df = feature_drift(
        usage_df, ["total_sales", "bread_used_est"], first_recent=day(41)
    )
    assert to_sorted_tuples(drift_df, "*") == [
        ("bread_used_est", 40, 20, 0.5, 0.5),
        ("total_sales", 40, 20, 0, 0),
    ]
    assert feature_drift(usage_df, ["total_sales"], first_recent=day(1)).isEmpty()


def test_drift_is_exact_for_values_less_than_one_percent_apart(spark):
    rng = np.random.default_rng(5)
    baseline = rng.uniform(1000, 1003, 300).round(2)
    recent = rng.uniform(1001, 1004, 80).round(2)
    rows = [(day(1), x) for x in baseline] + [(day(2), x) for x in recent]
    usage_df = table(spark, "daily_usage", make_rows("business_date total_sales", rows))
    [drift] = records(feature_drift(usage_df, ["total_sales"], first_recent=day(2)))
    cdf_diffs = [abs((baseline <= x).mean() - (recent <= x).mean()) for _, x in rows]
    assert drift["ks_distance"] == pytest.approx(max(cdf_diffs), abs=1e-12)
    assert drift["unseen_share"] == (recent > baseline.max()).mean()

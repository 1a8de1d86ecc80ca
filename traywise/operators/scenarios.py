"""Simulate bread production under alternative tray values and compare it with reported usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from traywise.domain import METRICS, STORE_DAY_KEY, STORE_WEEK_KEY, TrayScenarios
from traywise.functions.numbers import sum_or_zero
from traywise.functions.trays import trays_to_breads, trays_needed
from traywise.operators.efficiency import join_reports_to_plans, reported_waste


def daily_plans(
    projections: DataFrame, scenarios: TrayScenarios = TrayScenarios()
) -> DataFrame:
    """Compute tray and bread counts for each projected day and tray value."""
    plan_structs = [
        struct(
            lit(value).alias("tray_value"),
            *(
                column.alias(name)
                for name, column in _daily_plan_columns(value, scenarios).items()
            ),
        )
        for value in scenarios.tray_values
    ]
    return projections.select(*STORE_DAY_KEY, inline(array(*plan_structs)))


def weekly_breads(
    projections: DataFrame, scenarios: TrayScenarios = TrayScenarios()
) -> DataFrame:
    """Sum breads by store and ``week_no`` for each tray value, with differences from the baseline.

    Trays are rounded up per shift before aggregation. A day with a missing shift contributes 0.
    """
    total_exprs = [
        sum_or_zero(_daily_plan_columns(value, scenarios)["projected_breads"]).alias(
            _breads_column_name(value)
        )
        for value in scenarios.tray_values
    ]
    weekly_df = projections.groupBy(*STORE_WEEK_KEY).agg(*total_exprs)
    return weekly_df.withColumns(_baseline_difference_columns(scenarios))


def compare_scenarios(
    projections: DataFrame,
    reports: DataFrame,
    scenarios: TrayScenarios = TrayScenarios(),
) -> DataFrame:
    """Compare each scenario's projected breads with actual and theoretical usage.

    Returns one row per report of the planned item whose week has projections.
    ``projections`` must have one row per store and day, including ``week_no``.
    """
    weekly_df = weekly_breads(projections, scenarios)
    difference_exprs = {
        f"projected_vs_{basis}_{value}": col(_breads_column_name(value))
        - col(f"{basis}_usage")
        for value in scenarios.tray_values
        for basis in ("actual", "theoretical")
    }
    id_cols = ["record_id"] if "record_id" in reports.columns else []
    plan_cols = weekly_df.drop("store_id").columns
    return (
        join_reports_to_plans(weekly_df, reports)
        .select(*id_cols, "store_id", "file_name", *plan_cols, *METRICS, "report_year")
        .withColumns({**difference_exprs, **reported_waste()})
    )


def summarize(
    comparison: DataFrame, scenarios: TrayScenarios = TrayScenarios()
) -> DataFrame:
    """Return each store's weekly averages for every scenario, along with its reported waste."""
    avg_cols = [
        *map(_breads_column_name, scenarios.tray_values),
        *_baseline_difference_columns(scenarios),
        *(f"projected_vs_theoretical_{value}" for value in scenarios.tray_values),
    ]
    return comparison.groupBy("store_id").agg(
        count("*").alias("weeks_compared"),
        *(avg(name).alias(f"avg_{name}") for name in avg_cols),
        avg("unused_breads_from_usage_variance").alias("avg_unused_breads"),
        sum_or_zero("unused_breads_usd").alias("total_unused_breads_usd"),
    )


def preview_columns(scenarios: TrayScenarios = TrayScenarios()) -> list[str]:
    """Return the comparison columns to show in a manager's preview."""
    return [
        "week_no",
        *map(_breads_column_name, scenarios.tray_values),
        *_baseline_difference_columns(scenarios),
        "actual_usage",
        "theoretical_usage",
        "usage_variance",
        "usage_variance_usd",
    ]


def headline_column(scenarios: TrayScenarios = TrayScenarios()) -> str:
    """Return the name of the column with the last scenario's difference from the baseline.

    Falls back to the baseline's projected breads column if there is no other scenario.
    """
    return [
        _breads_column_name(scenarios.tray_values[0]),
        *_baseline_difference_columns(scenarios),
    ][-1]


def _daily_plan_columns(tray_value: int, scenarios: TrayScenarios) -> dict[str, Column]:
    am_trays = trays_needed(col("am_projected_sales"), tray_value, scenarios.am_cover)
    pm_trays = trays_needed(col("pm_projected_sales"), tray_value, scenarios.pm_cover)
    breads = trays_to_breads(am_trays, pm_trays, scenarios.tray_size)
    return {"am_trays": am_trays, "pm_trays": pm_trays, "projected_breads": breads}


def _breads_column_name(tray_value: int) -> str:
    return f"projected_breads_{tray_value}"


def _baseline_difference_columns(scenarios: TrayScenarios) -> dict[str, Column]:
    baseline, *alternatives = scenarios.tray_values
    return {
        f"difference_{value}_minus_{baseline}": (
            col(_breads_column_name(value)) - col(_breads_column_name(baseline))
        )
        for value in alternatives
    }

"""Queries that simulate tray policies, calibrate them per store and measure adherence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traywise.domain import PERIOD_KEY, PLANNED_ITEM, SHIFT_SALES_COLUMNS, Horizon
from traywise.jobs.analysis import write_summary
from traywise.operators import feeds, policies, scenarios
from traywise.operators.bootstrap import mean_intervals
from traywise.operators.efficiency import filter_item_reports
from traywise.operators.summaries import top_n_per_group
from traywise.runtime import make_run_path
from traywise.sources.tables import read_table


def daily_tray_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily AM and PM tray counts at $275 and $300 of projected sales per tray."""
    feed = read_table(spark, data_dir, "projected_sales")
    return scenarios.daily_plans(feeds.latest_daily_records(feed, *SHIFT_SALES_COLUMNS))


def scenario_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly bread counts at $275 and $300 per tray, including weeks with no report yet."""
    return scenarios.weekly_breads(_daily_projections(spark, data_dir))


def scenario_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the per-store impact of moving from $275 to $300, and write a text report."""
    run_dir = output_dir or make_run_path(spark, "scenarios")
    summary = scenarios.summarize(_scenario_comparison(spark, data_dir))
    return write_summary(summary, f"{run_dir}/scenario_summary")


def scenario_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's first ten weeks under both tray values, alongside its usage."""
    return top_n_per_group(
        _scenario_comparison(spark, data_dir),
        order=["week_no", "report_year", "record_id"],
        columns=["record_id", *scenarios.preview_columns()],
    )


def tray_policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute surplus and shortage per store and candidate policy, and rank the policies."""
    candidates = read_table(spark, data_dir, "tray_policies")
    return policies.sweep_policies(_complete_weeks(spark, data_dir), candidates)


def calibrate_tray_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's highest tray value that would have covered usage in 90% of weeks."""
    return policies.find_max_covering_tray_value(_complete_weeks(spark, data_dir))


def plan_policy_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the policy that each store's recorded plans follow and measure their deviation."""
    plans = read_table(spark, data_dir, "daily_sales")
    return policies.infer_followed_policy(
        feeds.latest_daily_records(plans, "bread_am_projection", "bread_pm_projection"),
        feeds.latest_daily_records(
            read_table(spark, data_dir, "projected_sales"), *SHIFT_SALES_COLUMNS
        ),
        read_table(spark, data_dir, "tray_policies"),
    )


def plan_override_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether each store's recorded plans match daily usage better than the $275 rule."""
    return policies.evaluate_overrides(
        feeds.latest_daily_records(
            read_table(spark, data_dir, "daily_sales"), "bread_total_projection"
        ),
        feeds.latest_daily_records(
            read_table(spark, data_dir, "projected_sales"), *SHIFT_SALES_COLUMNS
        ),
        feeds.latest_daily_records(
            read_table(spark, data_dir, "daily_usage"), "bread_used_est"
        ),
    )


def policy_difference_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the usage error at $300 and $275 per market, with a 95% confidence interval."""
    store_errors = policies.compare_scenario_errors(_complete_weeks(spark, data_dir))
    with_market = store_errors.join(
        read_table(spark, data_dir, "store_directory"), "store_id", "left"
    )
    intervals = mean_intervals(
        with_market, group="market", member="store_id", value="difference"
    )
    return intervals.withColumnsRenamed({"size": "n_stores", "mean": "mean_difference"})


def _daily_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = feeds.filter_to_horizon(
        read_table(spark, data_dir, "projected_sales"), Horizon()
    )
    return feeds.latest_daily_records_by_week(feed, ["week_no"], *SHIFT_SALES_COLUMNS)


def _scenario_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = filter_item_reports(
        read_table(spark, data_dir, "weekly_usage"), PLANNED_ITEM
    )
    return scenarios.compare_scenarios(_daily_projections(spark, data_dir), reports)


def _complete_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    projections = feeds.with_period(read_table(spark, data_dir, "projected_sales"))
    usage = read_table(spark, data_dir, "weekly_usage")
    return policies.select_complete_weeks(
        feeds.latest_records_as_weeks(projections, PERIOD_KEY, *SHIFT_SALES_COLUMNS),
        feeds.latest_item_reports(usage, PLANNED_ITEM, "actual_usage"),
    )

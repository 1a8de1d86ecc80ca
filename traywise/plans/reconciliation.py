"""Queries that reconcile stores' planned bread with their actual usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from traywise.domain import (
    DAYS_PER_WEEK,
    PERIOD_KEY,
    PLANNED_ITEM,
    SHIFT_SALES_COLUMNS,
    TRAY_SIZE,
)
from traywise.jobs import analysis
from traywise.operators import efficiency, feeds, reconciliation, summaries
from traywise.runtime import make_run_path
from traywise.sources.tables import read_table


def projection_efficiency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare weekly planned bread with actual and theoretical usage, including the gap's cost."""
    return analysis.analyze_efficiency(
        read_table(spark, data_dir, "daily_sales"),
        read_table(spark, data_dir, "weekly_usage"),
        output_dir or make_run_path(spark, "efficiency"),
    )


def projection_efficiency_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare planned bread with usage for the stores that report by CSV."""
    files = read_table(spark, data_dir, "csv_files")
    run_dir = output_dir or make_run_path(spark, "efficiency")
    return analysis.analyze_efficiency_from_csv(files, run_dir)


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate planned trays, breads and sales by store and week, even without a usage report."""
    plans = efficiency.weekly_plans(read_table(spark, data_dir, "daily_sales"))
    return plans.withColumn("projected_breads", col("projected_total") * TRAY_SIZE)


def efficiency_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average the weekly efficiency metrics per store, and write a text report."""
    run_dir = output_dir or make_run_path(spark, "efficiency")
    summary = efficiency.summarize(_weekly_plan_efficiency(spark, data_dir))
    return analysis.write_summary(summary, f"{run_dir}/efficiency_summary")


def efficiency_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's correlation matrix of weekly plan, usage and waste."""
    weekly_efficiency = _weekly_plan_efficiency(spark, data_dir)
    return summaries.correlation_matrix(
        weekly_efficiency, efficiency.CORRELATED_COLUMNS
    )


def efficiency_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's first ten weeks of efficiency metrics, with manager-facing columns."""
    return summaries.top_n_per_group(
        _weekly_plan_efficiency(spark, data_dir),
        order=["week_no", "report_year", "record_id"],
        columns=["record_id", *efficiency.PREVIEW_COLUMNS],
    )


def estimate_daily_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate weekly actual usage to days in proportion to sales, as the demand model's label."""
    return analysis.estimate_daily_usage(
        read_table(spark, data_dir, "daily_sales"),
        read_table(spark, data_dir, "weekly_usage"),
        output_dir or make_run_path(spark, "daily-usage"),
    )


def usage_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far sales-allocated weekly usage deviates from store-reported daily usage."""
    sales, usage = (
        read_table(spark, data_dir, name) for name in ("daily_sales", "weekly_usage")
    )
    return reconciliation.audit_estimates(
        analysis.compute_daily_usage(sales, usage, PLANNED_ITEM),
        feeds.latest_daily_records(
            read_table(spark, data_dir, "daily_usage"), "bread_used_est"
        ),
    )


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each store's daily time series."""
    feed = read_table(spark, data_dir, "daily_sales")
    return summaries.summarize_coverage(
        feeds.latest_daily_records(feed, "total_sales", "bread_total_projection")
    )


def plan_usage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile plans and reports across all years, including weeks where either is incomplete."""
    days = _latest_daily_records(
        spark, data_dir, "daily_sales", "bread_total_projection"
    )
    return reconciliation.reconcile_periods(
        days, _latest_bread_reports(spark, data_dir)
    )


def report_week_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each store's reports cover the same seven days as the matching plans."""
    sales, usage = (
        read_table(spark, data_dir, name) for name in ("daily_sales", "weekly_usage")
    )
    return reconciliation.estimate_week_offsets(
        feeds.latest_daily_records(sales, "total_sales"),
        feeds.latest_item_reports(usage, PLANNED_ITEM, "adjusted_sales"),
    )


def ledger_week_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the day offset of each store's ledger weeks, allowing for off-by-one numbering."""
    sales, ledger = (
        read_table(spark, data_dir, name) for name in ("daily_sales", "ledger_usage")
    )
    return reconciliation.estimate_week_offsets(
        feeds.latest_daily_records(sales, "total_sales"),
        feeds.latest_item_reports(ledger, PLANNED_ITEM, "adjusted_sales"),
        max_shift=DAYS_PER_WEEK + reconciliation.MAX_WEEK_SHIFT,
    )


def walk_forward_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well a store's usage per tray in prior weeks predicts the following week."""
    days = _latest_daily_records(
        spark, data_dir, "daily_sales", "bread_total_projection"
    )
    return reconciliation.backtest_walk_forward(
        days, _latest_bread_reports(spark, data_dir)
    )


def plan_gap_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive weeks in which a store over-planned or under-planned bread."""
    days = _latest_daily_records(
        spark, data_dir, "daily_sales", "bread_total_projection"
    )
    return reconciliation.find_gap_streaks(days, _latest_bread_reports(spark, data_dir))


def plan_gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each week's gap into planning rule, sales projection error and waste."""
    return reconciliation.decompose_gaps(
        _latest_daily_records(
            spark, data_dir, "daily_sales", "total_sales", "bread_total_projection"
        ),
        _latest_daily_records(spark, data_dir, "projected_sales", *SHIFT_SALES_COLUMNS),
        _latest_bread_reports(spark, data_dir),
    )


def sales_projection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of advance sales projections per store and weekday."""
    return reconciliation.projection_accuracy(
        read_table(spark, data_dir, "projected_sales"),
        read_table(spark, data_dir, "daily_sales"),
    )


def morning_prep_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weekdays on which a store's morning baking falls short of its plan."""
    feed = read_table(spark, data_dir, "daily_sales")
    days = feeds.latest_daily_records(
        feed, "bread_am_projection", "bread_in_process_by_11"
    )
    return reconciliation.morning_shortfall(days)


def _weekly_plan_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = efficiency.drop_passthrough_columns(
        read_table(spark, data_dir, "weekly_usage")
    )
    return efficiency.plan_efficiency(
        read_table(spark, data_dir, "daily_sales"), reports
    )


def _latest_daily_records(
    spark: SparkSession, data_dir: str, table: str, *values: str
) -> DataFrame:
    feed = feeds.with_period(read_table(spark, data_dir, table))
    return feeds.latest_daily_records_by_week(feed, PERIOD_KEY, *values)


def _latest_bread_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "weekly_usage")
    return feeds.latest_item_reports(
        feed, PLANNED_ITEM, "actual_usage", "theoretical_usage"
    )

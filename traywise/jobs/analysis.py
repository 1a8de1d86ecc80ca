"""Analysis jobs: plan vs. usage comparison, tray value scenarios and daily usage estimation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from traywise.domain import (
    PERIOD_KEY,
    PLANNED_ITEM,
    STORE_PERIOD_KEY,
    TRAY_SIZE,
    Horizon,
    TrayScenarios,
)
from traywise.jobs import extraction
from traywise.jobs.handoffs import load_csv_files
from traywise.operators import efficiency, feeds, planners, scenarios, summaries
from traywise.operators.reconciliation import allocate_usage_to_days
from traywise.runtime import checkpoint, run_concurrently
from traywise.sources.csv_files import (
    DAILY_SALES_CSV,
    WEEKLY_USAGE_CSV,
    CsvLayout,
    get_accepted_lines,
)
from traywise.sources.outputs import write_csv, write_report
from traywise.sources.workbooks import PLANNER_FOLDER, REPORT_FOLDER

_TIME_ORDER = ("week_no", "report_year", "file_name")


def analyze_efficiency(
    daily_sales_df: DataFrame,
    weekly_usage_df: DataFrame,
    output_dir: str,
    item: str = PLANNED_ITEM,
    horizon: Horizon = Horizon(),
    tray_size: int = TRAY_SIZE,
) -> DataFrame:
    """Compare weekly plans with usage from feeds or extracted tables; write the ``efficiency`` CSV."""
    comparison_df = efficiency.plan_efficiency(
        daily_sales_df, weekly_usage_df, item, horizon, tray_size
    )
    return _publish_csv(comparison_df, f"{output_dir}/efficiency", _TIME_ORDER)


def analyze_efficiency_from_csv(
    csv_files_df: DataFrame,
    output_dir: str,
    horizon: Horizon = Horizon(),
    tray_size: int = TRAY_SIZE,
) -> DataFrame:
    """Run the efficiency analysis and reports on each store's latest CSV file of each kind.

    Each file supersedes earlier ones, so only the latest is read, even if it is empty. Its lines
    are not deduplicated, and invalid lines are quarantined alongside the results.
    """

    def load_latest_files(layout: CsvLayout) -> DataFrame:
        files_df = csv_files_df.filter(col("kind") == layout.kind)
        metadata_df = files_df.select("store_id", "modified_at", "file_id")
        latest_metadata_df = feeds.keep_last(
            metadata_df, ["store_id"], ["modified_at", "file_id"]
        )
        latest_files_df = files_df.join(
            latest_metadata_df.select("file_id"), "file_id", "left_semi"
        )
        return get_accepted_lines(
            load_csv_files(latest_files_df, layout, output_dir), layout
        )

    sales_df, reports_df = run_concurrently(
        csv_files_df.sparkSession,
        lambda: load_latest_files(DAILY_SALES_CSV),
        lambda: load_latest_files(WEEKLY_USAGE_CSV),
    )
    plans_df = efficiency.weekly_plans(sales_df, horizon)
    comparison_df = efficiency.compare_with_usage(plans_df, reports_df, tray_size)
    comparison_df = _publish_csv(comparison_df, f"{output_dir}/efficiency", _TIME_ORDER)
    write_efficiency_reports(comparison_df, output_dir)
    return comparison_df


def write_efficiency_reports(comparison_df: DataFrame, output_dir: str) -> None:
    """Write each store's summary, correlation matrix and a preview of its first ten weeks."""
    correlations_df = summaries.correlation_matrix(
        comparison_df, efficiency.CORRELATED_COLUMNS
    )
    run_concurrently(
        comparison_df.sparkSession,
        lambda: write_summary(
            efficiency.summarize(comparison_df), f"{output_dir}/efficiency_summary"
        ),
        lambda: write_csv(
            correlations_df,
            f"{output_dir}/efficiency_correlations",
            ["column_a", "column_b"],
        ),
        lambda: _write_preview(
            comparison_df,
            efficiency.PREVIEW_COLUMNS,
            f"{output_dir}/efficiency_preview",
        ),
    )


def compare_tray_values(
    uploads_df: DataFrame,
    output_dir: str,
    rules: TrayScenarios = TrayScenarios(),
    item: str = PLANNED_ITEM,
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Recompute weekly plans from raw workbooks for each tray value and compare them with usage.

    Writes the ``scenarios`` CSV, per-store summaries and ten-week previews, and ``skipped_planners``.
    """
    spark = uploads_df.sparkSession
    workbooks_df = extraction.select_workbooks(
        uploads_df, REPORT_FOLDER, PLANNER_FOLDER
    )
    decoded_df = extraction.decode_to_table(workbooks_df, output_dir)
    reports_df = extraction.parse_weekly_usage(
        decoded_df, extraction.build_items_df(spark, [item])
    )
    comparison_df = checkpoint(
        evaluate_scenarios(decoded_df, reports_df, rules, horizon)
    )
    summary_df = scenarios.summarize(comparison_df, rules)
    preview_columns = scenarios.preview_columns(rules)
    run_concurrently(
        spark,
        lambda: write_csv(comparison_df, f"{output_dir}/scenarios", _TIME_ORDER),
        lambda: write_summary(summary_df, f"{output_dir}/scenario_summary"),
        lambda: _write_preview(
            comparison_df, preview_columns, f"{output_dir}/scenario_preview"
        ),
        lambda: extraction.report_skipped_planners(decoded_df, output_dir),
    )
    return comparison_df


def evaluate_scenarios(
    decoded_df: DataFrame, reports_df: DataFrame, rules: TrayScenarios, horizon: Horizon
) -> DataFrame:
    """Apply ``rules`` to the decoded planners' sales projections and compare the plans with usage."""
    projections_df = planners.projected_sales(extraction.get_planner_rows(decoded_df))
    return scenarios.compare_scenarios(
        feeds.filter_to_horizon(projections_df, horizon), reports_df, rules
    )


def estimate_daily_usage(
    daily_sales_df: DataFrame,
    weekly_usage_df: DataFrame,
    output_dir: str,
    item: str = PLANNED_ITEM,
) -> DataFrame:
    """Estimate daily usage for the demand model and write it to the ``daily_usage`` CSV."""
    estimates_df = compute_daily_usage(daily_sales_df, weekly_usage_df, item)
    return _publish_csv(estimates_df, f"{output_dir}/daily_usage", ["business_date"])


def compute_daily_usage(
    daily_sales_df: DataFrame, weekly_usage_df: DataFrame, item: str
) -> DataFrame:
    """Compute daily usage estimates from feeds or extracted tables.

    Extracted reports have no timestamp, so each store and week is deduplicated by keeping the
    report whose file name sorts last.
    """
    sales_df = feeds.with_period(daily_sales_df)
    if feeds.is_versioned_feed(sales_df):
        sales_df = feeds.latest_daily_records_by_week(
            sales_df, PERIOD_KEY, "total_sales"
        )
    else:
        sales_df = feeds.null_non_finite(sales_df)
    if feeds.is_versioned_feed(weekly_usage_df):
        reports_df = feeds.latest_item_reports(weekly_usage_df, item, "actual_usage")
    else:
        item_reports_df = efficiency.filter_item_reports(weekly_usage_df, item)
        usage_df = item_reports_df.select(
            *STORE_PERIOD_KEY, "file_name", "actual_usage"
        )
        reports_df = feeds.keep_last(usage_df, STORE_PERIOD_KEY, ["file_name"])
    return allocate_usage_to_days(sales_df, reports_df)


def write_summary(summary_df: DataFrame, path: str) -> DataFrame:
    """Write a per-store summary as a text report with two decimals, and return it unrounded."""
    summary_df = checkpoint(summary_df)
    write_report(summaries.format_as_paragraphs(summary_df), path)
    return summary_df


def _publish_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> DataFrame:
    # Checkpoint first: a global sort samples its input, which would otherwise compute it twice.
    df = checkpoint(df)
    write_csv(df, path, order_by)
    return df


def _write_preview(comparison_df: DataFrame, columns: Sequence[str], path: str) -> None:
    preview_df = summaries.top_n_per_group(
        comparison_df, [*_TIME_ORDER, *columns], columns
    )
    write_csv(preview_df, path, ["line_no"])

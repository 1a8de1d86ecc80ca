"""Queries over the raw workbooks that stores upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traywise.jobs import analysis, extraction
from traywise.jobs.workflow import Workflow
from traywise.operators.report_quality import submission_calendar
from traywise.runtime import make_run_path
from traywise.sources.tables import read_table
from traywise.sources.workbooks import REPORT_FOLDER, is_workbook_in


def extract_weekly_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the tracked items' metrics from every weekly report workbook."""
    return extraction.extract_weekly_usage(
        read_table(spark, data_dir, "workbook_files"),
        read_table(spark, data_dir, "tracked_items"),
        output_dir or make_run_path(spark, "weekly-usage"),
    )


def extract_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract sales and planned trays per store and day from the planning workbooks."""
    uploads = read_table(spark, data_dir, "workbook_files")
    return extraction.extract_daily_sales(
        uploads, output_dir or make_run_path(spark, "daily-sales")
    )


def weekly_usage_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first ten extracted reports per store and item for manual review."""
    return extraction.preview_weekly_usage(
        extract_weekly_usage(spark, data_dir, output_dir)
    )


def daily_sales_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each store's first ten extracted days, with its total row count and date range."""
    return extraction.preview_days(extract_daily_sales(spark, data_dir, output_dir))


def tray_policy_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare weekly bread counts at $275 and $300 per tray with usage, all from raw workbooks."""
    uploads = read_table(spark, data_dir, "workbook_files")
    return analysis.compare_tray_values(
        uploads, output_dir or make_run_path(spark, "tray-values")
    )


def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run or resume the whole workflow and return each stage's control totals."""
    return Workflow(
        read_table(spark, data_dir, "workbook_files"),
        read_table(spark, data_dir, "tracked_items"),
        output_dir or make_run_path(spark, "workflow"),
    ).run()


def workbook_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all non-empty cells from readable uploads, typed as text, number or timestamp."""
    uploads = read_table(spark, data_dir, "workbook_files")
    return extraction.store_cells(uploads, output_dir or make_run_path(spark, "cells"))


def extraction_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the number of records extracted from each upload, or the reason there are none."""
    return extraction.audit_uploads(
        read_table(spark, data_dir, "workbook_files"),
        read_table(spark, data_dir, "tracked_items"),
        output_dir or make_run_path(spark, "audit"),
    )


def report_submission_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's missing and duplicate weekly reports without opening any workbook."""
    uploads = read_table(spark, data_dir, "workbook_files")
    return submission_calendar(uploads.filter(is_workbook_in(REPORT_FOLDER)))

"""Queries that load, validate, consolidate and publish data exchanged by stores and analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from traywise.domain import PLANNED_ITEM
from traywise.jobs import extraction, handoffs
from traywise.operators import validation
from traywise.operators.distribution import (
    aggregate_in_bounded_tasks,
    repartition_small_input,
)
from traywise.operators.feeds import distinct_records
from traywise.plans import cells
from traywise.runtime import make_run_path
from traywise.sources.csv_files import (
    DAILY_SALES_CSV,
    WEEKLY_USAGE_CSV,
    get_accepted_lines,
    parse_csv_files,
    get_rejected_lines,
)
from traywise.sources.tables import read_table
from traywise.sources.workbooks import REPORT_FOLDER, decode_workbooks, is_workbook_in


def load_daily_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid lines from all daily sales CSV files as typed rows and quarantine the rest."""
    files = _read_csv_files(spark, data_dir)
    run_dir = output_dir or make_run_path(spark, "csv")
    return get_accepted_lines(
        handoffs.load_csv_files(files, DAILY_SALES_CSV, run_dir), DAILY_SALES_CSV
    )


def load_weekly_usage_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid lines from all weekly usage CSV files as typed rows and quarantine the rest."""
    files = _read_csv_files(spark, data_dir)
    run_dir = output_dir or make_run_path(spark, "csv")
    lines = handoffs.load_csv_files(files, WEEKLY_USAGE_CSV, run_dir)
    return get_accepted_lines(lines, WEEKLY_USAGE_CSV)


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rejected CSV lines with their location and reason, so stores can fix them."""
    files = _read_csv_files(spark, data_dir)
    daily, weekly = (
        get_rejected_lines(parse_csv_files(files, layout)).withColumn(
            "kind", lit(layout.kind)
        )
        for layout in (DAILY_SALES_CSV, WEEKLY_USAGE_CSV)
    )
    return daily.unionByName(weekly)


def publish_weekly_usage_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each store's usage history as CSV in chronological order, and read it back."""
    usage = read_table(spark, data_dir, "weekly_usage")
    return handoffs.publish_usage(
        usage, output_dir or make_run_path(spark, "published")
    )


def consolidate_weekly_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine weekly usage from all four reporting channels, tagging each row with its source."""
    uploads = read_table(spark, data_dir, "workbook_files").filter(
        is_workbook_in(REPORT_FOLDER)
    )
    items = read_table(spark, data_dir, "tracked_items")
    csv_lines = parse_csv_files(_read_csv_files(spark, data_dir), WEEKLY_USAGE_CSV)
    sources = {
        "feed": aggregate_in_bounded_tasks(
            read_table(spark, data_dir, "weekly_usage"), ["record_id"], distinct_records
        ),
        "cells": cells.report_item_metrics(spark, data_dir),
        "workbook": extraction.parse_weekly_usage(decode_workbooks(uploads), items),
        "csv": get_accepted_lines(csv_lines, WEEKLY_USAGE_CSV).withColumn(
            "item", lit(PLANNED_ITEM)
        ),
    }
    return handoffs.consolidate_usage(
        sources, output_dir or make_run_path(spark, "consolidated")
    )


def validate_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily sales rule violations. Valid and invalid records are written separately."""
    validated = handoffs.validate_feed(
        read_table(spark, data_dir, "daily_sales"),
        validation.daily_sales_rules(),
        f"{output_dir or make_run_path(spark, 'checks')}/daily_sales_checks",
    )
    return validation.explode_violations(validated, "store_id", "business_date")


def validate_weekly_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return weekly usage rule violations. Valid and invalid records are written separately."""
    validated = handoffs.validate_feed(
        read_table(spark, data_dir, "weekly_usage"),
        validation.weekly_usage_rules(),
        f"{output_dir or make_run_path(spark, 'checks')}/weekly_usage_checks",
    )
    return validation.explode_violations(validated, "store_id", "item", "file_name")


def _read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "csv_files"), "file_id")

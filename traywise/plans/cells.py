"""Queries over usage reports and planners that are already stored as tables of cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from traywise.domain import PLANNER_SHEET
from traywise.operators import planners, report_quality, usage_reports
from traywise.operators.grid import parse_distinct_cells, rows_from_cells
from traywise.runtime import make_run_path
from traywise.sources.outputs import write_table
from traywise.sources.tables import read_table


def parse_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every report and planner cell as a normalized label, an amount, a metric and a date."""
    report_df, plan_df = (
        parse_distinct_cells(read_table(spark, data_dir, table)).select(
            lit(source).alias("source"), "*"
        )
        for source, table in (("report", "report_cells"), ("plan", "plan_cells"))
    )
    return report_df.unionByName(plan_df)


def report_item_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tracked items' metrics from every report, with their source sheet and row."""
    items = read_table(spark, data_dir, "tracked_items")
    return usage_reports.extract_item_metrics(_report_rows(spark, data_dir), items)


def report_item_search_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the search outcome for each tracked item on every sheet that mentions it."""
    items = read_table(spark, data_dir, "tracked_items")
    return usage_reports.trace_item_search(_report_label_rows(spark, data_dir), items)


def report_line_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all report line items, including untracked ones, to the ``line_items`` table."""
    line_items_df = usage_reports.extract_line_items(_report_rows(spark, data_dir))
    return write_table(
        line_items_df, f"{output_dir or make_run_path(spark, 'reports')}/line_items"
    )


def report_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header layouts in use, with their counts of missing and duplicate metrics."""
    return report_quality.summarize_header_layouts(_report_label_rows(spark, data_dir))


def item_name_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings of tracked items that appear to be missing from a report."""
    return report_quality.find_fuzzy_item_matches(
        read_table(spark, data_dir, "report_cells"),
        read_table(spark, data_dir, "tracked_items"),
    )


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how widely each item name is used in the reports, to help choose items to track."""
    items = read_table(spark, data_dir, "tracked_items")
    return report_quality.estimate_item_coverage(
        _report_label_rows(spark, data_dir), items
    )


def unparsed_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the text values that fail to parse as metrics, so the most frequent can be fixed."""
    return report_quality.find_unparsed_metrics(_report_label_rows(spark, data_dir))


def planner_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract daily sales from the planners, with their source and a flag for conflicting entries."""
    return planners.extract_daily_totals(
        rows_from_cells(_planner_cells(spark, data_dir))
    )


def shift_projection_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the AM and PM trays that managers planned, including days with no sales yet."""
    in_side_table = col("col_no").between(planners.TRAY_DATE_COLUMN, planners.PM_COLUMN)
    return planners.extract_shift_plans(
        rows_from_cells(_planner_cells(spark, data_dir).filter(in_side_table))
    )


def projected_sales_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the AM and PM sales that managers projected for each day."""
    in_main_table = col("col_no").between(
        planners.LABEL_COLUMN, planners.LAST_DAY_COLUMN
    )
    cells = _planner_cells(spark, data_dir).filter(in_main_table)
    return planners.projected_sales(rows_from_cells(cells))


def enrich_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich daily sales with planned trays, for stores whose planners are stored as cells."""
    return planners.daily_sales(
        rows_from_cells(_planner_cells(spark, data_dir)), PLANNER_SHEET
    )


def planner_block_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planner weeks that extraction drops or matches to another week's totals."""
    return planners.audit_week_blocks(rows_from_cells(_planner_cells(spark, data_dir)))


def _report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows_from_cells(read_table(spark, data_dir, "report_cells"))


def _report_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build report rows from text cells only, skipping the half of all cells that are numeric."""
    cells = read_table(spark, data_dir, "report_cells")
    return rows_from_cells(cells.filter(col("text_value").isNotNull()))


def _planner_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plan_cells").filter(
        col("sheet") == PLANNER_SHEET
    )

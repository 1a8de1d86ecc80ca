"""Extract typed tables from uploaded workbooks and report every skipped file.

``uploads`` is the ``workbook_files`` table, or the same files read from the stores' folders with
:func:`traywise.sources.folders.read_workbook_folder`.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from traywise.domain import METRICS, PERIOD_KEY, PLAN_YEAR, PLANNER_SHEET
from traywise.operators import planners, summaries, usage_reports
from traywise.operators.grid import rows_from_workbooks
from traywise.runtime import checkpoint, run_concurrently, create_local_dataframe
from traywise.sources.outputs import write_csv, write_table
from traywise.sources.tables import small_parquet_batches
from traywise.sources.workbooks import (
    PLANNER_FOLDER,
    REPORT_FOLDER,
    decode_workbooks,
    explode_decoded_cells,
    select_decoded_files,
    select_decoded_rows,
    is_workbook_in,
)

log = logging.getLogger(__name__)

UPLOAD_COLUMNS = ("file_id", "store_id", "folder", "file_name")


class NothingExtractedError(RuntimeError):
    """Raised when workbooks exist but none of them has the expected layout."""


def build_items_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Build a DataFrame of distinct item names with the ``tracked_items`` schema."""
    return create_local_dataframe(
        spark, [(name,) for name in dict.fromkeys(names)], "item string"
    )


def extract_weekly_usage(
    uploads: DataFrame, items: DataFrame, output_dir: str
) -> DataFrame:
    """Extract one row per file and item from the weekly reports.

    Writes the CSV folders ``weekly_usage`` (sorted by period per store), ``weekly_usage_preview``
    and ``file_report``. The report is written even if the job fails because nothing was extracted,
    since it explains the failure.
    """
    decoded = decode_to_table(select_workbooks(uploads, REPORT_FOLDER), output_dir)
    extracted = checkpoint(parse_weekly_usage(decoded, items, "file_id"))
    usage = extracted.drop("file_id")
    statuses = _get_file_statuses(decoded, extracted.groupBy("file_id").count())

    def write_usage() -> None:
        require_non_empty(usage, "tracked item")
        preview = preview_weekly_usage(usage)
        run_concurrently(
            uploads.sparkSession,
            lambda: write_csv(
                usage, f"{output_dir}/weekly_usage", [*PERIOD_KEY, "file_name", "item"]
            ),
            lambda: write_csv(
                preview, f"{output_dir}/weekly_usage_preview", ["item", "line_no"]
            ),
        )

    run_concurrently(
        uploads.sparkSession,
        lambda: write_csv(statuses, f"{output_dir}/file_report", ["file_name"]),
        write_usage,
    )
    return usage


def extract_daily_sales(
    uploads: DataFrame, output_dir: str, year: int = PLAN_YEAR
) -> DataFrame:
    """Extract one row of sales and planned trays per store and day from the planners.

    Writes the CSV folders ``daily_sales`` (sorted by date per store), ``daily_sales_preview`` and
    ``skipped_planners``.
    """
    decoded = decode_to_table(select_workbooks(uploads, PLANNER_FOLDER), output_dir)
    daily_sales, _ = run_concurrently(
        uploads.sparkSession,
        lambda: checkpoint(parse_daily_sales(decoded, year)),
        lambda: report_skipped_planners(decoded, output_dir),
    )
    require_non_empty(daily_sales, "week of sales")
    stats, *_ = run_concurrently(
        uploads.sparkSession,
        daily_sales.agg(
            count("*"), F.min("business_date"), F.max("business_date")
        ).first,
        lambda: write_csv(daily_sales, f"{output_dir}/daily_sales", ["business_date"]),
        lambda: write_csv(
            preview_days(daily_sales), f"{output_dir}/daily_sales_preview", ["line_no"]
        ),
    )
    log.info("Extracted %d store days from %s to %s", *stats)
    return daily_sales


def preview_weekly_usage(usage: DataFrame) -> DataFrame:
    """Return the first ten extracted reports per store and item, for manual review."""
    preview_columns = ["file_name", "week_no", "report_year", *METRICS]
    return summaries.top_n_per_group(
        usage, [*PERIOD_KEY, "file_name"], preview_columns, per=("store_id", "item")
    )


def preview_days(daily_sales: DataFrame) -> DataFrame:
    """Return each store's first ten extracted days, with its total row count and date range."""
    store_window = Window.partitionBy("store_id")
    with_stats = daily_sales.withColumns(
        {
            "n_rows": count("*").over(store_window),
            "first_date": F.min("business_date").over(store_window),
            "last_date": F.max("business_date").over(store_window),
        }
    )
    return summaries.top_n_per_group(
        with_stats, ["business_date"], with_stats.drop("store_id").columns
    )


def store_cells(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Decode every upload, regardless of file name, into the tables ``cells`` and ``undecodable``."""
    decoded = decode_to_table(uploads, output_dir)
    cells = explode_decoded_cells(decoded).drop("folder", "modified_at")
    undecodable = (
        select_decoded_files(decoded)
        .select(*UPLOAD_COLUMNS, "problem")
        .dropna(subset=["problem"])
    )
    written_cells, _ = run_concurrently(
        uploads.sparkSession,
        lambda: write_table(cells, f"{output_dir}/cells"),
        lambda: write_table(undecodable, f"{output_dir}/undecodable"),
    )
    return written_cells


def audit_uploads(
    uploads: DataFrame, items: DataFrame, output_dir: str, year: int = PLAN_YEAR
) -> DataFrame:
    """Write the ``audit`` table with each upload's extraction status and record count."""
    is_in_scope = is_workbook_in(REPORT_FOLDER, PLANNER_FOLDER)
    decoded = decode_to_table(uploads.filter(is_in_scope), output_dir)
    item_counts = (
        parse_weekly_usage(decoded, items, "file_id").groupBy("file_id").count()
    )
    entries = planners.extract_sales_entries(get_planner_rows(decoded, "file_id"), year)
    day_counts = entries.groupBy("file_id").agg(
        count_distinct("business_date").alias("count")
    )
    statuses = _get_file_statuses(decoded, item_counts.unionByName(day_counts)).drop(
        "problem"
    )
    ignored = uploads.filter(~is_in_scope).select(
        *UPLOAD_COLUMNS, lit("ignored"), lit(0)
    )
    return write_table(statuses.union(ignored), f"{output_dir}/audit")


def select_workbooks(uploads: DataFrame, *folders: str) -> DataFrame:
    """Return the workbooks directly in ``folders``. Raises ``FileNotFoundError`` if none exist."""
    workbooks = uploads.filter(is_workbook_in(*folders))
    if workbooks.isEmpty():
        raise FileNotFoundError(f"No store has a *.xls* file in {' or '.join(folders)}")
    return workbooks


def decode_to_table(workbooks: DataFrame, output_dir: str) -> DataFrame:
    """Materialize the decoded workbooks, since decoding is expensive and jobs reuse the result."""
    with small_parquet_batches(workbooks.sparkSession):
        return write_table(
            decode_workbooks(workbooks), f"{output_dir}/decoded_workbooks"
        )


def parse_weekly_usage(
    decoded: DataFrame, items: DataFrame, *extra_columns: str
) -> DataFrame:
    """Parse item metrics from the decoded weekly reports, keeping the uploads' ``extra_columns``."""
    reports = select_decoded_rows(decoded).filter(col("folder") == REPORT_FOLDER)
    item_metrics = usage_reports.extract_item_metrics(
        rows_from_workbooks(reports, *extra_columns), items
    )
    return item_metrics.drop("sheet_idx", "row_no")


def get_planner_rows(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rows of the planning sheet in the decoded planners."""
    is_planner_sheet = (col("folder") == PLANNER_FOLDER) & (
        col("sheet") == PLANNER_SHEET
    )
    return rows_from_workbooks(
        select_decoded_rows(decoded).filter(is_planner_sheet), *extra_columns
    )


def parse_daily_sales(decoded: DataFrame, year: int) -> DataFrame:
    """Parse sales and planned trays per store and day from the decoded planners."""
    return planners.daily_sales(get_planner_rows(decoded), PLANNER_SHEET, year)


def report_skipped_planners(decoded: DataFrame, output_dir: str) -> None:
    """Write a report of the planners that are unreadable or missing the planning sheet."""
    files = select_decoded_files(decoded).filter(col("folder") == PLANNER_FOLDER)
    skipped = files.select(*UPLOAD_COLUMNS, _skip_reason().alias("status"), "problem")
    write_csv(
        skipped.dropna(subset=["status"]),
        f"{output_dir}/skipped_planners",
        ["file_name"],
    )


def require_non_empty(df: DataFrame, record_description: str) -> None:
    """Raise if ``df`` is empty, so that an empty result never overwrites valid output."""
    if df.isEmpty():
        raise NothingExtractedError(
            f"No workbook has a {record_description} where it is expected"
        )


def _skip_reason() -> Column:
    is_planner = col("folder") == PLANNER_FOLDER
    is_missing_sheet = is_planner & ~array_contains("sheet_names", PLANNER_SHEET)
    return when(col("problem").isNotNull(), "unsupported_format").when(
        is_missing_sheet, "no_sheet"
    )


def _get_file_statuses(decoded: DataFrame, record_counts: DataFrame) -> DataFrame:
    extraction_status = when(col("count").isNull(), "not_found").otherwise("extracted")
    files = select_decoded_files(decoded).join(record_counts, "file_id", "left")
    return files.select(
        *UPLOAD_COLUMNS,
        coalesce(_skip_reason(), extraction_status).alias("status"),
        coalesce("count", lit(0)).alias("n_records"),
        "problem",
    )

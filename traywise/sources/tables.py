"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data folder."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from traywise.domain import METRICS, SHIFT_SALES_COLUMNS, TRAY_COLUMNS
from traywise.runtime import setting


def double_columns_ddl(columns: Iterable[str]) -> str:
    """Return a DDL fragment that declares each column as a double."""
    return ", ".join(f"{name} double" for name in columns)


def _build_feed_schema(columns_ddl: str) -> str:
    return (
        f"record_id bigint, store_id bigint, {columns_ddl}, reported_at timestamp_ntz"
    )


_CELLS_SCHEMA = (
    "store_id bigint, file_name string, sheet_idx int, sheet string, row_no int, col_no int, "
    "text_value string, num_value double, ts_value timestamp_ntz"
)
_REPORTS_SCHEMA = _build_feed_schema(
    f"item string, {double_columns_ddl(METRICS)}, week_no int, report_year int, file_name string"
)

SCHEMAS = {
    "workbook_files": (
        "file_id bigint, store_id bigint, folder string, file_name string, "
        "modified_at timestamp_ntz, file_bytes binary"
    ),
    "csv_files": (
        "file_id bigint, store_id bigint, kind string, file_name string, "
        "modified_at timestamp_ntz, csv_text string"
    ),
    "report_cells": _CELLS_SCHEMA,
    "plan_cells": _CELLS_SCHEMA,
    "daily_sales": _build_feed_schema(
        f"business_date date, total_sales double, sheet string, {double_columns_ddl(TRAY_COLUMNS)}"
    ),
    "projected_sales": _build_feed_schema(
        f"business_date date, {double_columns_ddl(SHIFT_SALES_COLUMNS)}"
    ),
    "daily_usage": _build_feed_schema(
        "business_date date, total_sales double, bread_used_est double"
    ),
    "weekly_usage": _REPORTS_SCHEMA,
    "ledger_usage": _REPORTS_SCHEMA,
    "store_directory": "store_id bigint, store_name string, district string, market string",
    "tracked_items": "item string, category string",
    "tray_policies": "policy_id bigint, tray_value double, am_cover double, pm_cover double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def small_parquet_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily read Parquet in batches of 32 rows, since each row may contain a whole file."""
    return setting(spark, "spark.sql.parquet.columnarReaderBatchSize", "32")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Read an input table as a file stream, splitting any backlog into bounded micro-batches."""
    # The file source requires a directory unless its path is a glob, and a table may be one file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(pattern)

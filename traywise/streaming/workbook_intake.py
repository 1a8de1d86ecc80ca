"""Streaming ingestion of uploaded weekly report workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from traywise.domain import METRICS, STORE_ITEM_PERIOD_KEY
from traywise.functions.dates import has_valid_period
from traywise.jobs.extraction import parse_weekly_usage
from traywise.operators.feeds import keep_last
from traywise.runtime import cached
from traywise.sources.keyed_table import (
    PARTITION_BY_PERIOD,
    PARTITION_BY_STORE,
    KeyedTable,
)
from traywise.sources.tables import double_columns_ddl, small_parquet_batches
from traywise.sources.workbooks import (
    REPORT_FOLDER,
    decode_workbooks,
    select_decoded_files,
    is_workbook_in,
)
from traywise.streaming.live_table import LiveTable, start_upsert_stream

_UPLOAD_ORDER = ("modified_at", "file_id")
_USAGE_SCHEMA = (
    "store_id bigint, item string, report_year int, week_no int, file_id bigint, file_name string, "
    f"{double_columns_ddl(METRICS)}, modified_at timestamp_ntz"
)
_QUARANTINE_SCHEMA = (
    "file_id bigint, store_id bigint, file_name string, item string, problem string, "
    f"{double_columns_ddl(METRICS)}"
)


def get_quarantine_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of unreadable uploads (null item) and rows without a valid report week."""
    keys = ("store_id", "file_id", "item")
    return KeyedTable(
        spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, keys, PARTITION_BY_STORE
    )


def start_workbook_intake(
    uploads: DataFrame, items: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Start a stream that keeps the most recently uploaded metrics per store, item and week.

    The checkpoint tracks processed input, so a restart does not decode completed files again.
    """
    spark = uploads.sparkSession
    path = f"{folder}/uploaded_usage"
    usage_table = KeyedTable(
        spark, path, _USAGE_SCHEMA, STORE_ITEM_PERIOD_KEY, PARTITION_BY_PERIOD
    )
    quarantine_table = get_quarantine_table(spark, folder)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with (
            cached(decode_workbooks(batch_df)) as decoded_df,
            cached(
                parse_weekly_usage(decoded_df, items, *_UPLOAD_ORDER)
            ) as extracted_df,
        ):
            valid_df = extracted_df.filter(has_valid_period())
            candidates_df = usage_table.lookup(
                valid_df.select(*STORE_ITEM_PERIOD_KEY)
            ).unionByName(valid_df)
            usage_table.upsert(
                keep_last(candidates_df, STORE_ITEM_PERIOD_KEY, _UPLOAD_ORDER)
            )

            invalid_period_df = extracted_df.filter(~has_valid_period()).withColumn(
                "problem", lit("no_period")
            )
            unreadable_df = select_decoded_files(decoded_df).filter(
                col("problem").isNotNull()
            )
            quarantine_table.upsert(
                invalid_period_df.unionByName(unreadable_df, allowMissingColumns=True)
            )

    # A streaming query keeps the session config it was started with.
    with small_parquet_batches(spark):
        return start_upsert_stream(
            uploads.filter(is_workbook_in(REPORT_FOLDER)),
            usage_table,
            interval,
            process_batch,
        )

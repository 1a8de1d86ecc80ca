"""SCD Type 2 history of weekly reports, with a validity interval for each version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from traywise.domain import STORE_ITEM_PERIOD_KEY
from traywise.functions.dates import has_valid_period
from traywise.operators.distribution import (
    MAX_GROUP_ROWS,
    has_oversized_group,
    with_running_sums_and_lags,
)
from traywise.operators.feeds import VERSION_COLUMNS, distinct_records
from traywise.sources.keyed_table import PARTITION_BY_PERIOD, KeyedTable
from traywise.sources.tables import double_columns_ddl

METRIC_COLUMNS = ("actual_usage", "theoretical_usage", "usage_variance_usd")

_SCHEMA = (
    "record_id bigint, store_id bigint, item string, report_year int, week_no int, version_no int, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, "
    f"{double_columns_ddl(METRIC_COLUMNS)}, actual_usage_change double"
)


class ReportHistory:
    """A persisted report version history that supports point-in-time queries."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        keys = (*STORE_ITEM_PERIOD_KEY, "record_id")
        self.versions = KeyedTable(
            spark, f"{folder}/report_history", _SCHEMA, keys, PARTITION_BY_PERIOD
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of records from the ``weekly_usage`` feed.

        All versions of the affected reports are renumbered, so a late-arriving record is inserted
        in order and the validity intervals of adjacent versions are corrected.
        """
        incoming_df = batch_df.filter(has_valid_period()).select(
            *STORE_ITEM_PERIOD_KEY, *VERSION_COLUMNS, *METRIC_COLUMNS
        )
        history_df = self.versions.lookup(incoming_df.select(*STORE_ITEM_PERIOD_KEY))
        existing_df = history_df.withColumnRenamed("valid_from", "reported_at").select(
            *incoming_df.columns
        )
        self.versions.upsert(
            assign_version_numbers(existing_df.unionByName(incoming_df))
        )

    def read(self) -> DataFrame:
        """Return all versions of all reports."""
        return self.versions.read()

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the version of each report that was valid at ``timestamp``."""
        as_of_ts = lit(timestamp.isoformat()).cast("timestamp_ntz")
        not_expired = col("is_current") | (as_of_ts < col("valid_to"))
        return self.read().filter((col("valid_from") <= as_of_ts) & not_expired)


def assign_version_numbers(
    records_df: DataFrame, max_versions: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Deduplicate records and add version numbers and validity intervals, handling skewed keys."""
    keys = STORE_ITEM_PERIOD_KEY
    usage = col("actual_usage")
    is_skewed = has_oversized_group(records_df, keys, max_versions)
    versions_df = with_running_sums_and_lags(
        distinct_records(records_df),
        keys,
        VERSION_COLUMNS,
        split=is_skewed,
        sums={"n_earlier": lit(1)},
        previous={"earlier_usage": usage},
    )
    newest_first = [desc(name) for name in VERSION_COLUMNS]
    versions_df = with_running_sums_and_lags(
        versions_df,
        keys,
        newest_first,
        split=is_skewed,
        previous={"valid_to": col("reported_at")},
    )
    return versions_df.withColumns(
        {
            "version_no": col("n_earlier") + 1,
            "valid_from": col("reported_at"),
            "is_current": col("valid_to").isNull(),
            "actual_usage_change": usage - col("earlier_usage"),
        }
    )

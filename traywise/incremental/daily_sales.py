"""Daily sales table with one row per store and day, upserted with corrections and late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from traywise.domain import STORE_DAY_KEY, TRAY_COLUMNS
from traywise.operators.feeds import VERSION_COLUMNS, keep_last
from traywise.sources.keyed_table import PARTITION_BY_WEEK, KeyedTable
from traywise.sources.tables import double_columns_ddl

_CURRENT_SALES_SCHEMA = (
    "store_id bigint, business_date date, record_id bigint, total_sales double, sheet string, "
    f"{double_columns_ddl(TRAY_COLUMNS)}, reported_at timestamp_ntz, "
    "n_versions bigint, first_reported_at timestamp_ntz"
)
_SEEN_RECORDS_SCHEMA = (
    "store_id bigint, business_date date, record_id bigint, reported_at timestamp_ntz"
)


class CurrentDailySales:
    """The latest record per store and day, with its version count and first report time.

    Incrementing a counter would double-count replayed records. Instead, all record IDs are tracked
    in a separate narrow table, from which the version stats of the affected days are recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        record_keys = (*STORE_DAY_KEY, "record_id")
        self.days = KeyedTable(
            spark,
            f"{folder}/current_days",
            _CURRENT_SALES_SCHEMA,
            STORE_DAY_KEY,
            PARTITION_BY_WEEK,
        )
        self.seen = KeyedTable(
            spark,
            f"{folder}/seen_records",
            _SEEN_RECORDS_SCHEMA,
            record_keys,
            PARTITION_BY_WEEK,
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of records from the ``daily_sales`` feed."""
        self.seen.upsert(batch_df.select(*STORE_DAY_KEY, *VERSION_COLUMNS).distinct())
        version_stats_df = (
            self.seen.read(during=batch_df)
            .groupBy(*STORE_DAY_KEY)
            .agg(
                count("*").alias("n_versions"),
                F.min("reported_at").alias("first_reported_at"),
            )
        )
        existing_df = self.days.lookup(batch_df.select(*STORE_DAY_KEY)).select(
            *batch_df.columns
        )
        latest_df = keep_last(
            existing_df.unionByName(batch_df), STORE_DAY_KEY, VERSION_COLUMNS
        )
        self.days.upsert(latest_df.join(version_stats_df, list(STORE_DAY_KEY)))

    def read(self) -> DataFrame:
        """Return the table as of the last fully merged batch."""
        return self.days.read()

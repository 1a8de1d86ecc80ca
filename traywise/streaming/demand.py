"""Streaming feature computation and scoring for the demand models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from traywise.domain import DAYS_PER_WEEK, SHIFT_SALES_COLUMNS, STORE_DAY_KEY
from traywise.models.projection_rates import RateModel
from traywise.operators.features import USAGE_COLUMNS, with_history
from traywise.operators.feeds import VERSION_COLUMNS, latest_daily_records
from traywise.sources.keyed_table import (
    PARTITION_BY_STORE,
    PARTITION_BY_WEEK,
    KeyedTable,
)
from traywise.streaming.live_table import LiveTable, start_upsert_stream

_FEATURES_SCHEMA = (
    "store_id bigint, business_date date, total_sales double, bread_used_est double, dow int, "
    "lag_1 double, roll7 double, sales_roll7 double, "
    "last_days array<struct<business_date: date, reported_at: timestamp_ntz, record_id: bigint, "
    "total_sales: double, bread_used_est: double>>"
)
_SCORES_SCHEMA = (
    "store_id bigint, business_date date, record_id bigint, projected_total_sales double, "
    "prediction double"
)


def start_latest_features(
    daily_usage: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Start a stream that maintains the features for each store's latest day.

    Each row also holds the records of the store's seven latest days in ``last_days``. Days are
    never deleted, so a day evicted from that window is never needed again and the state is bounded
    to seven records per store.
    """
    path = f"{folder}/latest_features"
    table = KeyedTable(
        daily_usage.sparkSession,
        path,
        _FEATURES_SCHEMA,
        ("store_id",),
        PARTITION_BY_STORE,
    )
    store_window = Window.partitionBy("store_id")
    record_struct = struct("business_date", *VERSION_COLUMNS, *USAGE_COLUMNS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        existing_df = table.lookup(batch_df.select("store_id")).select(
            "store_id", inline("last_days")
        )
        last_days_df = (
            latest_daily_records(
                existing_df.unionByName(batch_df.select(*existing_df.columns)),
                *USAGE_COLUMNS,
            )
            .withColumn(
                "recency",
                row_number().over(store_window.orderBy(desc("business_date"))),
            )
            .filter(col("recency") <= DAYS_PER_WEEK)
            .withColumn("last_days", collect_list(record_struct).over(store_window))
        )
        table.upsert(with_history(last_days_df).filter(col("recency") == 1))

    return start_upsert_stream(daily_usage, table, interval, process_batch)


def start_demand_scoring(
    projected_sales: DataFrame,
    model_path: str,
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Start a stream that scores the latest projection for each day after the training period."""
    spark = projected_sales.sparkSession
    model = RateModel.load(spark, model_path)
    is_out_of_sample = col("business_date") >= lit(model.trained_before).cast("date")
    table = KeyedTable(
        spark,
        f"{folder}/demand_scores",
        _SCORES_SCHEMA,
        STORE_DAY_KEY,
        PARTITION_BY_WEEK,
    )
    latest_df = latest_daily_records(
        projected_sales.filter(is_out_of_sample), *SHIFT_SALES_COLUMNS
    )
    return start_upsert_stream(
        latest_df,
        table,
        interval,
        lambda batch_df, _: table.upsert(model.predict(batch_df)),
    )

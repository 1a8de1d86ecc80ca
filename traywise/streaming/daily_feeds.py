"""Streaming views of the daily feeds: weekly totals, shortage alerts and feed lateness metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    count,
    count_if,
    datediff,
    lit,
    size,
    struct,
)

from traywise.domain import STORE_DAY_KEY, STORE_WEEK_KEY, TRAY_SIZE, Horizon
from traywise.functions.numbers import finite_or_null
from traywise.operators.efficiency import WEEKLY_TOTALS
from traywise.operators.feeds import (
    VERSION_COLUMNS,
    latest_records_as_weeks,
    filter_to_horizon,
)
from traywise.runtime import cached
from traywise.sources.keyed_table import PARTITION_BY_WEEK, KeyedTable
from traywise.sources.tables import double_columns_ddl
from traywise.streaming.live_table import LiveTable, start_upsert_stream

# A record is due the day after its business date.
DUE_AFTER_DAYS = 1

# Weekly totals have one row for every seven daily rows, so their partitions cover a longer range.
_PARTITION_BY_SEVEN_WEEKS = "week_no DIV 7"
_PARTITION_BY_REPORTED_WEEK = "unix_date(reported_day) DIV 7"

_TOTALS_SCHEMA = (
    f"store_id bigint, week_no int, n_days bigint, {double_columns_ddl(WEEKLY_TOTALS)}, "
    "projected_breads double"
)
_ALERTS_SCHEMA = (
    "store_id bigint, business_date date, plan_record_id bigint, usage_record_id bigint, "
    "projected_breads double, bread_used_est double, short_breads double"
)
_LATENESS_SCHEMA = (
    "market string, reported_day date, n_records bigint, late_records bigint, "
    "future_records bigint, max_delay_days int, batch_id bigint"
)
_LATENESS_COUNTS = ("n_records", "late_records", "future_records")


def start_weekly_totals(
    daily_sales: DataFrame,
    folder: str,
    horizon: Horizon = Horizon(),
    tray_size: int = TRAY_SIZE,
    interval: str | None = None,
) -> LiveTable:
    """Start a stream that maintains each store's weekly plan and sales totals.

    A week's state holds the latest record for each day, and its totals are recomputed from that
    state. A correction therefore replaces the earlier value, and duplicates have no effect.
    """
    weeks_df = latest_records_as_weeks(
        filter_to_horizon(daily_sales, horizon), ["week_no"], *WEEKLY_TOTALS.values()
    )
    totals_df = weeks_df.select(
        *STORE_WEEK_KEY,
        size("days").alias("n_days"),
        *(
            _array_sum(col("days")[daily_col]).alias(name)
            for name, daily_col in WEEKLY_TOTALS.items()
        ),
    ).withColumn("projected_breads", col("projected_total") * tray_size)
    path = f"{folder}/weekly_totals"
    table = KeyedTable(
        totals_df.sparkSession,
        path,
        _TOTALS_SCHEMA,
        STORE_WEEK_KEY,
        _PARTITION_BY_SEVEN_WEEKS,
    )
    return start_upsert_stream(totals_df, table, interval)


def start_shortage_alerts(
    daily_sales: DataFrame,
    daily_usage: DataFrame,
    folder: str,
    tray_size: int = TRAY_SIZE,
    interval: str | None = None,
) -> LiveTable:
    """Start a stream that maintains an alert for each day a store used more bread than planned.

    Stream-stream joins are append-only. Instead, both feeds are unioned into one aggregation that
    keeps the latest record from each side, so a correction can also update or retract an alert.
    """
    plans_df = _to_versioned_struct(
        daily_sales, "plan", finite_or_null(col("bread_total_projection")) * tray_size
    )
    usage_df = _to_versioned_struct(
        daily_usage, "usage", finite_or_null(col("bread_used_est"))
    )
    is_corrected = (F.min("plan.record_id") < F.max("plan.record_id")) | (
        F.min("usage.record_id") < F.max("usage.record_id")
    )
    is_shortage = (col("bread_used_est") > col("projected_breads")).eqNullSafe(True)
    alert_changes_df = (
        plans_df.unionByName(usage_df, allowMissingColumns=True)
        .groupBy(*STORE_DAY_KEY)
        .agg(
            *(F.max(side).alias(side) for side in ("plan", "usage")),
            is_corrected.alias("corrected"),
        )
        .withColumns(
            {
                "plan_record_id": col("plan.record_id"),
                "usage_record_id": col("usage.record_id"),
                "projected_breads": col("plan.breads"),
                "bread_used_est": col("usage.breads"),
                "short_breads": col("usage.breads") - col("plan.breads"),
            }
        )
        # A day that was never corrected cannot have an alert to retract.
        .filter(is_shortage | col("corrected"))
    )
    path = f"{folder}/shortage_alerts"
    table = KeyedTable(
        alert_changes_df.sparkSession,
        path,
        _ALERTS_SCHEMA,
        STORE_DAY_KEY,
        PARTITION_BY_WEEK,
    )
    return start_upsert_stream(
        alert_changes_df,
        table,
        interval,
        lambda batch_df, _: table.upsert(batch_df, ~is_shortage),
    )


def start_feed_lateness(
    daily_sales: DataFrame,
    store_directory: DataFrame,
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Start a stream that counts total, late and future-dated records per market and reported day.

    Records are deduplicated by ID, and each micro-batch's counts are added to the stored totals.
    Each stored row tracks the last batch ID applied, so a replayed batch is not double-counted.
    """
    keys = ("market", "reported_day")
    path = f"{folder}/feed_lateness"
    table = KeyedTable(
        daily_sales.sparkSession,
        path,
        _LATENESS_SCHEMA,
        keys,
        _PARTITION_BY_REPORTED_WEEK,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_lateness_by_store(batch_df)) as store_counts_df:
            enriched_df = store_counts_df.join(
                store_directory.select("store_id", "market"), "store_id", "left"
            )
            totals_df = (
                table.read(during=store_counts_df)
                .unionByName(
                    enriched_df.withColumn("is_new", lit(True)),
                    allowMissingColumns=True,
                )
                .groupBy(*keys)
                .agg(
                    *(F.sum(name).alias(name) for name in _LATENESS_COUNTS),
                    *(
                        F.max(name).alias(name)
                        for name in ("max_delay_days", "batch_id", "is_new")
                    ),
                )
            )
            needs_update = col("is_new") & ~col("batch_id").eqNullSafe(batch_id)
            table.upsert(
                totals_df.filter(needs_update).withColumn("batch_id", lit(batch_id))
            )

    deduplicated_df = daily_sales.select(
        *STORE_DAY_KEY, *VERSION_COLUMNS
    ).dropDuplicates(["record_id"])
    return start_upsert_stream(deduplicated_df, table, interval, process_batch)


def _aggregate_lateness_by_store(df: DataFrame) -> DataFrame:
    """Pre-aggregate per store and reported day, so a high-volume store does not skew the join."""
    reported_day = col("reported_at").cast("date")
    delay_days = datediff(reported_day, "business_date")
    return df.groupBy("store_id", reported_day.alias("reported_day")).agg(
        count("*").alias("n_records"),
        count_if(delay_days > DUE_AFTER_DAYS).alias("late_records"),
        count_if(delay_days < 0).alias("future_records"),
        F.max(delay_days).alias("max_delay_days"),
    )


def _to_versioned_struct(
    feed_df: DataFrame, struct_name: str, breads: Column
) -> DataFrame:
    return feed_df.select(
        *STORE_DAY_KEY,
        struct(*VERSION_COLUMNS, breads.alias("breads")).alias(struct_name),
    )


def _array_sum(array_col: Column) -> Column:
    return aggregate(array_compact(array_col), lit(0.0), lambda acc, x: acc + x)

"""Streaming queries that process all available input and return the resulting live table.

Reuse the same ``output_dir`` to read only the files added since the last run. With an ``interval``
such as "1 minute", the call keeps updating the table until the stream is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traywise.models.folds import holdout_start
from traywise.models.projection_rates import RateModel
from traywise.runtime import make_run_path
from traywise.sources.tables import read_table, stream_table
from traywise.streaming import daily_feeds, demand, workbook_intake


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return the latest uploaded metrics per store, item and week."""
    live_table = workbook_intake.start_workbook_intake(
        stream_table(spark, data_dir, "workbook_files"),
        read_table(spark, data_dir, "tracked_items"),
        output_dir or make_run_path(spark, "intake"),
        interval=interval,
    )
    return live_table.result().drop("modified_at")


def stream_weekly_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return each store's weekly plan and sales totals, with all corrections applied."""
    sales_stream = stream_table(spark, data_dir, "daily_sales")
    run_dir = output_dir or make_run_path(spark, "weekly-totals")
    return daily_feeds.start_weekly_totals(
        sales_stream, run_dir, interval=interval
    ).result()


def stream_shortage_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return open alerts for days on which a store used more bread than it planned."""
    live_table = daily_feeds.start_shortage_alerts(
        stream_table(spark, data_dir, "daily_sales"),
        stream_table(spark, data_dir, "daily_usage"),
        output_dir or make_run_path(spark, "alerts"),
        interval=interval,
    )
    return live_table.result()


def stream_feed_lateness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return the daily feed's volume and lateness per market and submission date."""
    live_table = daily_feeds.start_feed_lateness(
        stream_table(spark, data_dir, "daily_sales"),
        read_table(spark, data_dir, "store_directory"),
        output_dir or make_run_path(spark, "lateness"),
        interval=interval,
    )
    return live_table.result().drop("batch_id")


def stream_latest_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return the model features for each store's latest day."""
    usage_stream = stream_table(spark, data_dir, "daily_usage")
    run_dir = output_dir or make_run_path(spark, "features")
    return (
        demand.start_latest_features(usage_stream, run_dir, interval)
        .result()
        .drop("last_days")
    )


def stream_demand_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Predict bread demand from recent and upcoming sales projections.

    The first run trains on all but the last 28 days of usage. Later runs reuse that model.
    """
    run_dir = output_dir or make_run_path(spark, "scoring")
    model_path = f"{run_dir}/rate_model"
    if not RateModel.is_saved(spark, model_path):
        usage = read_table(spark, data_dir, "daily_usage")
        projections = read_table(spark, data_dir, "projected_sales")
        RateModel.fit(projections, usage, holdout_start(usage), quantile=0.5).save(
            model_path
        )
    projection_stream = stream_table(spark, data_dir, "projected_sales")
    return demand.start_demand_scoring(
        projection_stream, model_path, run_dir, interval
    ).result()

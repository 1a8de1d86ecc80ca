"""Operators for append-only feeds with duplicate, corrected and late-arriving records.

Records are deduplicated with an aggregation rather than a window. Partial aggregation reduces each
task's rows to one per key, so the shuffle stays small even if a store resends the same day many
times. After deduplication a store's row count is bounded by the number of dates, which makes
per-store windows safe.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline_outer,
    struct,
    weekday,
    when,
)

from traywise.domain import (
    DAYS_PER_WEEK,
    STORE_DAY_KEY,
    STORE_ITEM_PERIOD_KEY,
    STORE_PERIOD_KEY,
    Horizon,
)
from traywise.functions.dates import has_valid_period, horizon_week, date_to_period
from traywise.functions.numbers import finite_or_null

# Sort order for records with the same key; the greatest is the latest version.
VERSION_COLUMNS = ("reported_at", "record_id")


def is_versioned_feed(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a versioned feed rather than an already deduplicated table."""
    return set(VERSION_COLUMNS) <= set(rows.columns)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row in ascending ``order_by`` order."""
    return _keep_one_per_key(F.min, rows, keys, order_by)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row in ascending ``order_by`` order."""
    return _keep_one_per_key(F.max, rows, keys, order_by)


def _keep_one_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    deduped_df = rows.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("kept")
    )
    return deduped_df.select(*keys, "kept.*")


def null_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    double_cols = [name for name, data_type in rows.dtypes if data_type == "double"]
    return rows.withColumns({name: finite_or_null(col(name)) for name in double_cols})


def distinct_records(feed: DataFrame) -> DataFrame:
    """Deduplicate on ``record_id``, retaining superseded versions."""
    return null_non_finite(feed.dropDuplicates(["record_id"]))


def latest_daily_records(feed: DataFrame, *value_cols: str) -> DataFrame:
    """Return the latest record per store and date. Nulls are not filled from older versions."""
    records_df = feed.select(*STORE_DAY_KEY, *VERSION_COLUMNS, *value_cols)
    return null_non_finite(keep_last(records_df, STORE_DAY_KEY, VERSION_COLUMNS))


def current_reports(weekly_usage: DataFrame, *value_cols: str) -> DataFrame:
    """Return the latest record per store, item and period, excluding invalid periods."""
    valid_df = weekly_usage.filter(has_valid_period()).select(
        *STORE_ITEM_PERIOD_KEY, *VERSION_COLUMNS, *value_cols
    )
    return null_non_finite(keep_last(valid_df, STORE_ITEM_PERIOD_KEY, VERSION_COLUMNS))


def latest_item_reports(
    weekly_usage: DataFrame, item: str, *value_cols: str
) -> DataFrame:
    """Like :func:`current_reports` for one item, keyed and partitioned by store and period."""
    valid_df = weekly_usage.filter(has_valid_period() & (col("item") == item))
    latest_df = keep_last(
        valid_df.select(*STORE_PERIOD_KEY, *VERSION_COLUMNS, *value_cols),
        STORE_PERIOD_KEY,
        VERSION_COLUMNS,
    )
    return null_non_finite(latest_df.drop(*VERSION_COLUMNS))


def filter_to_horizon(daily_df: DataFrame, horizon: Horizon) -> DataFrame:
    """Filter to dates within the horizon and add the horizon-relative ``week_no``."""
    in_horizon_df = daily_df.filter(
        col("business_date").between(horizon.start, horizon.last_day)
    )
    return in_horizon_df.withColumn("week_no", horizon_week("business_date", horizon))


def with_period(daily_df: DataFrame) -> DataFrame:
    """Add the ``report_year`` and ``week_no`` whose usage report covers each row's date."""
    return daily_df.withColumns(date_to_period("business_date"))


def latest_records_as_weeks(
    feed: DataFrame, week_cols: Sequence[str], *value_cols: str
) -> DataFrame:
    """Return one row per store and week, with each date's latest record in the ``days`` array.

    Using one aggregate per weekday deduplicates and groups by week in a single shuffle, and needs
    only one stateful operator when ``feed`` is a stream.
    """
    record = struct(*VERSION_COLUMNS, "business_date", *value_cols)
    latest_by_weekday = [
        F.max(when(col("dow") == dow, record)) for dow in range(DAYS_PER_WEEK)
    ]
    return (
        null_non_finite(
            feed.select(*STORE_DAY_KEY, *week_cols, *VERSION_COLUMNS, *value_cols)
        )
        .withColumn("dow", weekday("business_date"))
        .groupBy("store_id", *week_cols)
        .agg(array_compact(array(*latest_by_weekday)).alias("days"))
    )


def latest_daily_records_by_week(
    feed: DataFrame, week_cols: Sequence[str], *value_cols: str
) -> DataFrame:
    """Like :func:`latest_daily_records`, but partitioned by store and week.

    Grouping or joining the result on those keys needs no further shuffle.
    """
    return latest_records_as_weeks(feed, week_cols, *value_cols).select(
        "store_id", *week_cols, inline_outer("days")
    )

"""Demand model features, built from one row of sales and usage per store and day.

Lags and rolling windows are row-based, so days on which a store was closed or sent no data are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    date_add,
    desc,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    weekday,
    when,
)

from traywise.domain import DAYS_PER_WEEK, STORE_DAY_KEY

LABEL = "bread_used_est"
USAGE_COLUMNS = ("total_sales", LABEL)
FEATURES = ("total_sales", "dow", "lag_1", "roll7", "sales_roll7")
CAUSAL_FEATURES = ("sales_lag_1", "dow", "lag_1", "roll7", "sales_roll7")


def with_history(days: DataFrame, rows_back: int = 0) -> DataFrame:
    """Add the weekday, one-row lags, and 7-row rolling means ending ``rows_back`` rows earlier."""
    store_window = Window.partitionBy("store_id").orderBy("business_date")
    return days.withColumns(
        {
            "dow": weekday("business_date"),
            "lag_1": lag(LABEL).over(store_window),
            "sales_lag_1": lag("total_sales").over(store_window),
            "roll7": _rolling_week_mean(LABEL, store_window, rows_back),
            "sales_roll7": _rolling_week_mean("total_sales", store_window, rows_back),
        }
    )


def same_day_features(days: DataFrame) -> DataFrame:
    """Return :data:`FEATURES` and the label, dropping rows with missing values.

    These features leak the target: they include same-day sales, and ``roll7`` includes the label.
    Backtests on them overstate forecast accuracy; see :func:`day_ahead_features`.
    """
    return with_history(days).select(*STORE_DAY_KEY, *FEATURES, LABEL).dropna()


def day_ahead_features(days: DataFrame) -> DataFrame:
    """Return complete rows of :data:`CAUSAL_FEATURES`, all known the evening before, and the label."""
    return (
        with_history(days, rows_back=1)
        .select(*STORE_DAY_KEY, *CAUSAL_FEATURES, LABEL)
        .dropna()
    )


def next_days(days: DataFrame) -> DataFrame:
    """Return each store's next date and the ``recent_mean`` of its last seven non-null labels."""
    labeled_day = when(col(LABEL).isNotNull(), struct("business_date", LABEL))
    recent_days = F.slice(
        sort_array(collect_list(labeled_day), asc=False), 1, DAYS_PER_WEEK
    )
    recent_total = aggregate(recent_days, lit(0.0), lambda acc, day: acc + day[LABEL])
    return days.groupBy("store_id").agg(
        date_add(F.max("business_date"), 1).alias("business_date"),
        try_divide(recent_total, size(recent_days)).alias("recent_mean"),
    )


def next_day_features(days: DataFrame) -> DataFrame:
    """Return complete rows of :data:`CAUSAL_FEATURES` for the day after each store's latest date."""
    recency_window = Window.partitionBy("store_id").orderBy(desc("business_date"))
    ranked_df = days.withColumn("recency", row_number().over(recency_window))
    last_week_df = ranked_df.filter(col("recency") <= DAYS_PER_WEEK)
    next_day_df = next_days(last_week_df).select(
        *STORE_DAY_KEY, lit(True).alias("is_coming")
    )
    features_df = with_history(
        last_week_df.unionByName(next_day_df, allowMissingColumns=True), rows_back=1
    )
    return (
        features_df.filter("is_coming")
        .select(*STORE_DAY_KEY, *CAUSAL_FEATURES)
        .dropna()
    )


def _rolling_week_mean(column: str, window: WindowSpec, rows_back: int) -> Column:
    """Return the 7-row mean, or null if any value is null. Lags are cheaper than a sliding frame."""
    offsets = reversed(range(rows_back, rows_back + DAYS_PER_WEEK))
    lagged_values = (lag(column, offset).over(window) for offset in offsets)
    return sum(lagged_values, lit(0.0)) / DAYS_PER_WEEK

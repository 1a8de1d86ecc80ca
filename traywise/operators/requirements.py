"""Compute each store's weekly stock requirements from sales projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    last,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from traywise.domain import (
    PERIOD_KEY,
    SHIFT_SALES_COLUMNS,
    STORE_ITEM_PERIOD_KEY,
    STORE_PERIOD_KEY,
)
from traywise.operators import feeds

# UPK is the number of units used per this many dollars of sales.
UPK_DOLLARS = 1000


def item_requirements(projected_sales: DataFrame, weekly_usage: DataFrame) -> DataFrame:
    """Compute the required units and dollars per store, item and projected week from the two feeds.

    This is an as-of join: each week uses the latest positive average UPK and unit cost from earlier
    periods, where unit cost is a report's dollar variance divided by its unit variance. A report is
    valid until the store's next one for that item, so a week matches at most one report per item.
    """
    am_sales, pm_sales = map(col, SHIFT_SALES_COLUMNS)
    daily_df = feeds.latest_daily_records_by_week(
        feeds.with_period(projected_sales), PERIOD_KEY, *SHIFT_SALES_COLUMNS
    )
    weeks_df = (
        daily_df.filter((am_sales >= 0) & (pm_sales >= 0))
        .groupBy(*STORE_PERIOD_KEY)
        .agg(
            count("*").alias("n_days"),
            F.sum(am_sales + pm_sales).alias("projected_total_sales"),
        )
    )
    # collect_list is safe here because a store has at most one row per calendar week.
    week = struct(*PERIOD_KEY, "n_days", "projected_total_sales")
    store_weeks_df = weeks_df.groupBy("store_id").agg(collect_list(week).alias("weeks"))

    reports = feeds.current_reports(
        weekly_usage, "avg_upk", "usage_variance", "usage_variance_usd"
    )
    item_window = Window.partitionBy("store_id", "item").orderBy(*PERIOD_KEY)

    def forward_fill_positive(value: Column) -> Column:
        return last(when(value > 0, value), ignorenulls=True).over(item_window)

    rates_df = reports.select(
        "store_id",
        "item",
        struct(*PERIOD_KEY).alias("reported"),
        lead(struct(*PERIOD_KEY)).over(item_window).alias("replaced"),
        forward_fill_positive(col("avg_upk")).alias("upk"),
        forward_fill_positive(try_divide("usage_variance_usd", "usage_variance")).alias(
            "unit_cost"
        ),
    )

    def is_in_validity_range(week: Column) -> Column:
        period = struct(*(week[name].alias(name) for name in PERIOD_KEY))
        return (period > col("reported")) & coalesce(
            period <= col("replaced"), lit(True)
        )

    item_weeks_df = rates_df.join(store_weeks_df, "store_id").select(
        "*", inline(F.filter("weeks", is_in_validity_range))
    )
    required_units = col("upk") * col("projected_total_sales") / UPK_DOLLARS
    return item_weeks_df.select(
        *STORE_ITEM_PERIOD_KEY,
        "n_days",
        "projected_total_sales",
        "upk",
        "unit_cost",
        required_units.alias("required_units"),
        (required_units * col("unit_cost")).alias("required_usd"),
    )

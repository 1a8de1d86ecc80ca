"""Compare planned bread with each store's actual usage and its theoretical, sales-based usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from traywise.domain import METRICS, PLANNED_ITEM, STORE_WEEK_KEY, TRAY_SIZE, Horizon
from traywise.functions.numbers import negate, sum_or_zero
from traywise.operators import feeds

# Maps each weekly total to the daily column it sums.
WEEKLY_TOTALS = {
    "projected_am": "bread_am_projection",
    "projected_pm": "bread_pm_projection",
    "projected_total": "bread_total_projection",
    "total_sales": "total_sales",
}

CORRELATED_COLUMNS = (
    "projected_total",
    "projected_breads",
    "actual_usage",
    "theoretical_usage",
    "usage_variance",
    "usage_variance_usd",
    "unused_breads_from_usage_variance",
    "unused_breads_usd",
)

PREVIEW_COLUMNS = (
    "week_no",
    "projected_total",
    "projected_breads",
    "actual_usage",
    "theoretical_usage",
    "projected_vs_actual_usage",
    "projected_vs_theoretical_usage",
    "usage_variance",
    "usage_variance_usd",
    "unused_breads_from_usage_variance",
    "unused_breads_usd",
    "actual_per_projected_unit",
    "theoretical_per_projected_unit",
)

_SUMMARY_MEANS = {
    "avg_projected_breads": "projected_breads",
    "avg_actual_usage": "actual_usage",
    "avg_unused_breads": "unused_breads_from_usage_variance",
    "avg_unused_breads_usd": "unused_breads_usd",
    "avg_projected_vs_actual_usage": "projected_vs_actual_usage",
    "avg_projected_vs_theoretical_usage": "projected_vs_theoretical_usage",
    "avg_actual_per_projected_unit": "actual_per_projected_unit",
    "avg_theoretical_per_projected_unit": "theoretical_per_projected_unit",
}


def plan_efficiency(
    daily_sales: DataFrame,
    weekly_usage: DataFrame,
    item: str = PLANNED_ITEM,
    horizon: Horizon = Horizon(),
    tray_size: int = TRAY_SIZE,
) -> DataFrame:
    """Compare the horizon's weekly plans with every usage report for the planned ``item``.

    The comparison reads the reports twice. Deduplicating a feed on all columns lets both reads reuse
    one shuffle, so the source is scanned once. Use :func:`drop_passthrough_columns` to prune that scan.
    """
    reports_df = weekly_usage.filter(col("item") == item)
    reports_df = feeds.null_non_finite(
        reports_df.distinct() if feeds.is_versioned_feed(reports_df) else reports_df
    )
    return compare_with_usage(weekly_plans(daily_sales, horizon), reports_df, tray_size)


def drop_passthrough_columns(weekly_usage: DataFrame) -> DataFrame:
    """Drop the report columns that the comparison only passes through."""
    passthrough_columns = (
        name for name in (*METRICS, "file_name") if name not in CORRELATED_COLUMNS
    )
    return weekly_usage.drop(*passthrough_columns)


def filter_item_reports(weekly_usage: DataFrame, item: str) -> DataFrame:
    """Return the reports for ``item``. Versioned feeds are deduplicated, keeping every restatement."""
    reports_df = weekly_usage.filter(col("item") == item)
    clean_fn = (
        feeds.distinct_records
        if feeds.is_versioned_feed(reports_df)
        else feeds.null_non_finite
    )
    return clean_fn(reports_df)


def weekly_plans(daily_sales: DataFrame, horizon: Horizon = Horizon()) -> DataFrame:
    """Sum trays and sales per store and week. Missing values count as 0 and partial weeks are kept.

    For a versioned feed, only each day's latest record is included; otherwise all rows are.
    """
    daily_df = feeds.filter_to_horizon(daily_sales, horizon)
    if feeds.is_versioned_feed(daily_df):
        daily_df = feeds.latest_daily_records_by_week(
            daily_df, ["week_no"], *WEEKLY_TOTALS.values()
        )
    else:
        daily_df = feeds.null_non_finite(daily_df)
    totals = (
        sum_or_zero(daily_column).alias(name)
        for name, daily_column in WEEKLY_TOTALS.items()
    )
    return daily_df.groupBy(*STORE_WEEK_KEY).agg(count("*").alias("n_days"), *totals)


def join_reports_to_plans(plans_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Join reports to plans on store and week number, ignoring the year.

    A store may report the same week any number of times. Spark only splits such a skewed key if both
    sides are shuffled for the join itself. Casting the join key to bigint forces a shuffle of the
    small plans table instead of reusing the partitioning from its aggregation.
    """
    widened_key = {"week_no": col("week_no").cast("bigint")}
    joined_df = reports_df.withColumns(widened_key).join(
        plans_df.withColumns(widened_key), list(STORE_WEEK_KEY)
    )
    return joined_df.withColumn("week_no", col("week_no").cast("int"))


def reported_waste() -> dict[str, Column]:
    """Return columns for unused breads and their cost, which are reported as negative variances."""
    return {
        "unused_breads_from_usage_variance": negate(col("usage_variance")),
        "unused_breads_usd": negate(col("usage_variance_usd")),
    }


def compare_with_usage(
    plans_df: DataFrame, reports_df: DataFrame, tray_size: int = TRAY_SIZE
) -> DataFrame:
    """Compute plan-versus-usage metrics for each report of the planned item that has a weekly plan.

    Differences are positive when too much was planned. The dollar difference uses the unit cost
    implied by the report's two variances. The last three columns evaluate the calibrated plan, which
    uses the store's mean usage per tray instead of the nominal tray size.
    """
    trays, actual, theoretical, variance = map(
        col, ("projected_total", "actual_usage", "theoretical_usage", "usage_variance")
    )
    breads = trays * tray_size
    calibrated_breads = trays * col("usage_per_tray")
    derived_columns = {
        "projected_breads": breads,
        "projected_vs_actual_usage": breads - actual,
        "projected_vs_theoretical_usage": breads - theoretical,
        "projected_vs_actual_usage_usd": try_divide(
            (breads - actual) * col("usage_variance_usd"), variance
        ),
        **reported_waste(),
        "projected_unused_breads_vs_theoretical": breads - theoretical,
        "projected_unused_gap": breads - theoretical + variance,
        "actual_per_projected_unit": try_divide(actual, trays),
        "theoretical_per_projected_unit": try_divide(theoretical, trays),
        "usage_variance_per_projected_unit": try_divide(variance, trays),
        "projected_as_theoretical_usage": calibrated_breads,
        "projected_vs_theoretical_error": calibrated_breads - theoretical,
        "projected_vs_actual_error": calibrated_breads - actual,
    }
    id_columns = ["record_id"] if "record_id" in reports_df.columns else []
    return join_reports_to_plans(
        _with_usage_per_tray(plans_df, reports_df), reports_df
    ).select(
        *id_columns,
        *STORE_WEEK_KEY,
        *WEEKLY_TOTALS,
        *(
            name
            for name in (*METRICS, "report_year", "file_name")
            if name in reports_df.columns
        ),
        *(expr.alias(name) for name, expr in derived_columns.items()),
    )


def _with_usage_per_tray(plans_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Add the mean theoretical usage per planned tray across each store's matched reports.

    Reports are pre-aggregated by week, so the window holds one row per week of the horizon
    regardless of how many reports the store has sent.
    """
    usage_totals_df = reports_df.groupBy(*STORE_WEEK_KEY).agg(
        F.sum("theoretical_usage").alias("usage_sum"),
        count("theoretical_usage").alias("usage_count"),
    )
    store_window = Window.partitionBy("store_id")
    trays = col("projected_total")
    ratio_sum = F.sum(try_divide("usage_sum", trays)).over(store_window)
    ratio_count = F.sum(when(trays != 0, col("usage_count"))).over(store_window)
    return plans_df.join(usage_totals_df, list(STORE_WEEK_KEY)).select(
        *STORE_WEEK_KEY,
        *WEEKLY_TOTALS,
        try_divide(ratio_sum, ratio_count).alias("usage_per_tray"),
    )


def summarize(efficiency_df: DataFrame) -> DataFrame:
    """Return the number of compared reports and the unweighted metric means for each store."""
    means = (avg(column).alias(name) for name, column in _SUMMARY_MEANS.items())
    return efficiency_df.groupBy("store_id").agg(
        count("*").alias("weeks_compared"), *means
    )

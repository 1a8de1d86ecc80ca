"""Reconcile plans with reported usage, by period and across years.

Unlike the horizon comparison, these operators join on year and week. They take one row per store
and day, with its period attached, and one report of the planned item per store and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lit,
    map_from_arrays,
    max_by,
    median,
    min_by,
    row_number,
    struct,
    try_divide,
    weekday,
    when,
)

from traywise.domain import (
    DAYS_PER_WEEK,
    PERIOD_KEY,
    SHIFT_SALES_COLUMNS,
    STORE_DAY_KEY,
    STORE_PERIOD_KEY,
    TRAY_SIZE,
)
from traywise.operators.feeds import latest_daily_records, with_period

MIN_STREAK_WEEKS = 2
AUDIT_DECIMALS = 6

# Shifting up to three days in either direction covers every possible first day of the week.
MAX_WEEK_SHIFT = 3


def sum_complete_weeks(daily_df: DataFrame, *value_cols: str) -> DataFrame:
    """Sum ``value_cols`` per store and period, keeping periods with seven days free of nulls."""
    return (
        daily_df.dropna(subset=list(value_cols))
        .groupBy(*STORE_PERIOD_KEY)
        .agg(
            count("*").alias("n_days"),
            *(F.sum(name).alias(name) for name in value_cols),
        )
        .filter(col("n_days") == DAYS_PER_WEEK)
        .drop("n_days")
    )


def allocate_usage_to_days(daily_df: DataFrame, reports: DataFrame) -> DataFrame:
    """Estimate daily usage by allocating each week's actual usage in proportion to sales.

    Stock is only counted weekly, while the demand model needs a label for every day.
    """
    week_sales = F.sum("total_sales").over(Window.partitionBy(*STORE_PERIOD_KEY))
    allocated_usage = try_divide(col("actual_usage") * col("total_sales"), "week_sales")
    estimate = when(F.round("week_sales", 2) != 0, allocated_usage)
    return (
        daily_df.join(
            reports.select(*STORE_PERIOD_KEY, "actual_usage"), list(STORE_PERIOD_KEY)
        )
        .withColumn("week_sales", week_sales)
        .select(*STORE_DAY_KEY, "total_sales", estimate.alias("bread_used_est"))
    )


def audit_estimates(estimates: DataFrame, recorded_usage: DataFrame) -> DataFrame:
    """Compare estimated daily usage with store-recorded usage, per store and week.

    ``mae`` is the daily mean absolute error. ``shape_mae`` is the same error after rescaling the
    estimates to the store's weekly total, which isolates allocation error from stock count error.
    """
    estimated, recorded = col("split"), col("own")
    joined_df = estimates.selectExpr(*STORE_DAY_KEY, "bread_used_est AS split").join(
        recorded_usage.selectExpr(*STORE_DAY_KEY, "bread_used_est AS own"),
        list(STORE_DAY_KEY),
    )
    week_window = Window.partitionBy(*STORE_PERIOD_KEY)
    rescaled = try_divide(
        estimated * F.sum(recorded).over(week_window),
        F.sum(estimated).over(week_window),
    )
    shape_error = avg(F.abs(col("levelled") - recorded))
    metrics = {
        "split_usage": F.sum(estimated),
        "store_usage": F.sum(recorded),
        "mae": avg(F.abs(estimated - recorded)),
        "shape_mae": when(F.round(F.sum(estimated), AUDIT_DECIMALS) != 0, shape_error),
    }
    rounded_metrics = (
        F.round(metric, AUDIT_DECIMALS).alias(name) for name, metric in metrics.items()
    )
    daily_df = with_period(joined_df.dropna()).withColumn("levelled", rescaled)
    return daily_df.groupBy(*STORE_PERIOD_KEY).agg(
        count("*").alias("n_days"), *rounded_metrics
    )


def reconcile_periods(
    daily_df: DataFrame, reports: DataFrame, tray_size: int = TRAY_SIZE
) -> DataFrame:
    """Full outer join weekly plan totals to reports, adding gaps and a completeness status."""
    weekly_plans_df = daily_df.groupBy(*STORE_PERIOD_KEY).agg(
        count("*").alias("n_days"),
        count("bread_total_projection").alias("planned_days"),
        (F.sum("bread_total_projection") * tray_size).alias("projected_breads"),
    )
    status = (
        when(col("reported").isNull(), "no_report")
        .when(col("planned_days") == 0, "no_plan")
        .when(col("planned_days") < DAYS_PER_WEEK, "partial")
        .otherwise("complete")
    )
    joined_df = weekly_plans_df.join(
        reports.withColumn("reported", lit(True)), list(STORE_PERIOD_KEY), "full"
    )
    return joined_df.fillna(0, ["n_days", "planned_days"]).select(
        *weekly_plans_df.columns,
        "actual_usage",
        "theoretical_usage",
        (col("projected_breads") - col("actual_usage")).alias("gap_vs_actual"),
        (col("projected_breads") - col("theoretical_usage")).alias(
            "gap_vs_theoretical"
        ),
        status.alias("status"),
    )


def estimate_week_offsets(
    daily_df: DataFrame, reports: DataFrame, max_shift: int = MAX_WEEK_SHIFT
) -> DataFrame:
    """Estimate how many days after the assumed week start each store's reporting week begins.

    A report includes its week's sales, so the best shift is the one whose seven-day sales totals
    are closest to the reported ones. ``assumed_error`` and ``best_error`` are the median relative
    errors with no shift and with ``shift_days``, over the weeks that are complete under every shift.
    """
    shifts = list(range(-max_shift, max_shift + 1))
    shift = col("shift_days")
    reported_sales = col("adjusted_sales")
    shifted_df = (
        daily_df.dropna(subset=["total_sales"])
        .repartition("store_id")
        .withColumn("shift_days", explode(lit(shifts)))
        .withColumn("business_date", date_sub("business_date", shift))
    )
    sales_by_shift = array(
        *(F.sum(when(shift == n, col("total_sales"))) for n in shifts)
    )
    errors_df = (
        with_period(shifted_df)
        .groupBy(*STORE_PERIOD_KEY)
        .agg(
            count("*").alias("n_days"),
            map_from_arrays(lit(shifts), sales_by_shift).alias("sums"),
        )
        .filter(col("n_days") == DAYS_PER_WEEK * len(shifts))
        .join(reports.filter(reported_sales > 0), list(STORE_PERIOD_KEY))
        .repartition("store_id")
        .select(
            "store_id", reported_sales, explode("sums").alias("shift_days", "sales")
        )
        .groupBy("store_id", "shift_days")
        .agg(
            count("*").alias("n_weeks"),
            median(F.abs(try_divide("sales", reported_sales) - 1)).alias("error"),
        )
    )
    sort_key = struct(F.round("error", 9), F.abs(shift), shift)
    return errors_df.groupBy("store_id").agg(
        F.max("n_weeks").alias("n_weeks"),
        min_by(shift, sort_key).alias("shift_days"),
        F.min("error").alias("best_error"),
        F.max(when(shift == 0, col("error"))).alias("assumed_error"),
    )


def backtest_walk_forward(daily_df: DataFrame, reports: DataFrame) -> DataFrame:
    """Predict each fully planned week's usage from the usage per tray of earlier weeks only."""
    trays = col("projected_total")
    theoretical = col("theoretical_usage")
    weeks_df = (
        sum_complete_weeks(daily_df, "bread_total_projection")
        .withColumnRenamed("bread_total_projection", "projected_total")
        .join(reports, list(STORE_PERIOD_KEY))
        .filter((trays > 0) & theoretical.isNotNull())
    )
    store_window = Window.partitionBy("store_id").orderBy(*PERIOD_KEY)
    prior_weeks_window = store_window.rowsBetween(Window.unboundedPreceding, -1)
    calibrated = trays * col("calibration_scale")
    return weeks_df.withColumns(
        {
            "prior_weeks": count("*").over(prior_weeks_window),
            "calibration_scale": avg(try_divide(theoretical, trays)).over(
                prior_weeks_window
            ),
        }
    ).select(
        *STORE_PERIOD_KEY,
        "projected_total",
        "prior_weeks",
        "calibration_scale",
        calibrated.alias("calibrated_usage"),
        (calibrated - theoretical).alias("error_vs_theoretical"),
        (calibrated - col("actual_usage")).alias("error_vs_actual"),
    )


def find_gap_streaks(
    daily_df: DataFrame, reports: DataFrame, tray_size: int = TRAY_SIZE
) -> DataFrame:
    """Find runs of consecutive, fully planned weeks within a year whose gaps have the same sign."""
    gap = col("gap")
    unrounded_gap = col("bread_total_projection") * tray_size - col("actual_usage")
    # Gaps and islands: within one direction, week number minus row number identifies a run.
    direction_window = Window.partitionBy(
        "store_id", "report_year", "direction"
    ).orderBy("week_no")
    return (
        sum_complete_weeks(daily_df, "bread_total_projection")
        .join(reports, list(STORE_PERIOD_KEY))
        .withColumn("gap", F.round(unrounded_gap, 6))
        .filter(gap != 0)
        .withColumn("direction", when(gap > 0, "over").otherwise("under"))
        .withColumn("run", col("week_no") - row_number().over(direction_window))
        .groupBy("store_id", "report_year", "direction", "run")
        .agg(
            F.min("week_no").alias("first_week"),
            F.max("week_no").alias("last_week"),
            count("*").alias("n_weeks"),
            F.sum(gap).alias("total_gap"),
            max_by(gap, F.abs(gap)).alias("worst_gap"),
        )
        .filter(col("n_weeks") >= MIN_STREAK_WEEKS)
        .select(
            "store_id",
            "report_year",
            "first_week",
            "last_week",
            "direction",
            "n_weeks",
            "total_gap",
            "worst_gap",
        )
    )


def decompose_gaps(
    daily_df: DataFrame,
    projections: DataFrame,
    reports: DataFrame,
    tray_size: int = TRAY_SIZE,
) -> DataFrame:
    """Decompose the gap between planned and used breads into three additive components.

    ``rule_effect`` is bread planned beyond what the projected sales would have needed,
    ``projection_effect`` is bread for sales that were projected but not made, and ``waste_effect``
    is theoretical usage minus actual usage.
    """
    actual, theoretical, sales = map(
        col, ("actual_usage", "theoretical_usage", "total_sales")
    )
    planned_breads = col("bread_total_projection") * tray_size
    projected_sales = col("am_projected_sales") + col("pm_projected_sales")
    usage_per_dollar = try_divide(theoretical, sales)
    return (
        sum_complete_weeks(daily_df, "total_sales", "bread_total_projection")
        .join(
            sum_complete_weeks(projections, *SHIFT_SALES_COLUMNS),
            list(STORE_PERIOD_KEY),
        )
        .join(reports, list(STORE_PERIOD_KEY))
        .filter((sales > 0) & actual.isNotNull() & theoretical.isNotNull())
        .select(
            *STORE_PERIOD_KEY,
            (planned_breads - actual).alias("total_gap"),
            (planned_breads - usage_per_dollar * projected_sales).alias("rule_effect"),
            (usage_per_dollar * (projected_sales - sales)).alias("projection_effect"),
            (theoretical - actual).alias("waste_effect"),
        )
    )


def projection_accuracy(projection_feed: DataFrame, sales_feed: DataFrame) -> DataFrame:
    """Compute the bias, MAE and WAPE of sales projections per store and weekday.

    Takes the raw feeds so that revisions sent on or after the business date can be excluded,
    avoiding look-ahead bias.
    """
    prior_projections_df = projection_feed.filter(
        col("reported_at").cast("date") < col("business_date")
    )
    error = col("am_projected_sales") + col("pm_projected_sales") - col("total_sales")
    return (
        latest_daily_records(prior_projections_df, *SHIFT_SALES_COLUMNS)
        .join(latest_daily_records(sales_feed, "total_sales"), list(STORE_DAY_KEY))
        .filter(error.isNotNull())
        .groupBy("store_id", weekday("business_date").alias("dow"))
        .agg(
            count("*").alias("n_days"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            try_divide(F.sum(F.abs(error)), F.sum(F.abs("total_sales"))).alias("wape"),
        )
    )


def morning_shortfall(daily_df: DataFrame, tray_size: int = TRAY_SIZE) -> DataFrame:
    """Compute the shortfall of trays in process by 11:00 against the AM plan, per store and weekday."""
    planned_trays = col("bread_am_projection")
    ready_trays = col("bread_in_process_by_11")
    shortfall = greatest(planned_trays - ready_trays, lit(0.0))
    return (
        daily_df.filter((planned_trays >= 0) & (ready_trays >= 0))
        .groupBy("store_id", weekday("business_date").alias("dow"))
        .agg(
            count("*").alias("n_days"),
            count_if(shortfall > 0).alias("short_days"),
            (F.sum(shortfall) * tray_size).alias("short_breads"),
            (1 - try_divide(F.sum(shortfall), F.sum(planned_trays))).alias(
                "ready_share"
            ),
        )
    )

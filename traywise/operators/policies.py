"""Evaluate candidate tray policies per store and infer the policy each store currently follows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    size,
    when,
)

from traywise.domain import (
    DAYS_PER_WEEK,
    STORE_DAY_KEY,
    STORE_PERIOD_KEY,
    TRAY_SIZE,
    TrayScenarios,
)
from traywise.functions.numbers import sum_or_zero
from traywise.functions.trays import baseline_trays, trays_needed
from traywise.operators.distribution import cross_join_options
from traywise.operators.feeds import null_non_finite


def filter_valid_policies(policies: DataFrame) -> DataFrame:
    """Keep the candidate policies with a positive, finite tray value."""
    return null_non_finite(policies).filter(col("tray_value") > 0)


def select_complete_weeks(projected_weeks: DataFrame, reports: DataFrame) -> DataFrame:
    """Select periods with non-negative projections for all 14 shifts and non-null actual usage.

    ``projected_weeks`` comes from :func:`traywise.operators.feeds.latest_records_as_weeks`. The
    result has each shift's seven amounts in the arrays ``am`` and ``pm``, and ``actual_usage``. It
    is partitioned by store, so evaluating many policies on it needs no further shuffle.
    """
    valid_days = F.filter(
        "days",
        lambda day: (day["am_projected_sales"] >= 0) & (day["pm_projected_sales"] >= 0),
    )
    return (
        projected_weeks.filter(size(valid_days) == DAYS_PER_WEEK)
        .join(reports.filter(col("actual_usage").isNotNull()), list(STORE_PERIOD_KEY))
        .select(
            *STORE_PERIOD_KEY,
            col("days.am_projected_sales").alias("am"),
            col("days.pm_projected_sales").alias("pm"),
            "actual_usage",
        )
        .repartition("store_id")
    )


def sweep_policies(
    weeks_df: DataFrame, policies: DataFrame, tray_size: int = TRAY_SIZE
) -> DataFrame:
    """Rank policies per store by total surplus plus shortage over complete weeks, lowest first."""
    trays = _week_trays(col("tray_value"), col("am_cover"), col("pm_cover"))
    gap = col("gap")
    scores_df = (
        cross_join_options(weeks_df, filter_valid_policies(policies))
        .withColumn("gap", trays * tray_size - col("actual_usage"))
        .groupBy("store_id", "policy_id")
        .agg(
            count("*").alias("n_weeks"),
            count_if(gap < 0).alias("short_weeks"),
            sum_or_zero(when(gap > 0, gap)).alias("surplus_breads"),
            sum_or_zero(when(gap < 0, -gap)).alias("short_breads"),
        )
    )
    total_abs_error = F.round(col("surplus_breads") + col("short_breads"), 6)
    rank_window = Window.partitionBy("store_id").orderBy(total_abs_error, "policy_id")
    return scores_df.withColumn("policy_rank", row_number().over(rank_window))


def find_max_covering_tray_value(
    weeks_df: DataFrame,
    rule: TrayScenarios = TrayScenarios(),
    min_value: int = 100,
    max_value: int = 600,
    covered_percent: int = 90,
) -> DataFrame:
    """Find each store's largest integer tray value covering ``covered_percent`` of complete weeks.

    Planned bread never increases with the tray value, so each week's limit is found by binary
    search and the store's result is an order statistic of those limits. With the default bounds
    this takes 9 evaluations per week instead of 501.
    """

    def planned_breads(tray_value: Column) -> Column:
        return _week_trays(tray_value, rule.am_cover, rule.pm_cover) * rule.tray_size

    def step_up_if_covered(tray_value: Column, step: Column) -> Column:
        next_value = tray_value + step
        is_covered = (next_value <= max_value) & (
            planned_breads(next_value) >= col("actual_usage")
        )
        return when(is_covered, next_value).otherwise(tray_value)

    steps = [
        2**power for power in reversed(range((max_value - min_value + 1).bit_length()))
    ]
    limit = aggregate(lit(steps), lit(min_value - 1), step_up_if_covered)
    store_window = Window.partitionBy("store_id")
    covered_week_count = count("*").over(store_window.orderBy(desc("limit")))
    meets_coverage = (
        covered_week_count * 100 >= count("*").over(store_window) * covered_percent
    )
    candidate = when(meets_coverage & (col("limit") >= min_value), col("limit"))
    return (
        weeks_df.withColumn("limit", limit)
        .withColumn("candidate", candidate)
        .withColumn("chosen", F.max("candidate").over(store_window))
        .groupBy("store_id")
        .agg(
            count("*").alias("n_weeks"),
            F.max("chosen").alias("tray_value"),
            F.sum((col("limit") >= col("chosen")).cast("int")).alias("covered_weeks"),
            F.sum(planned_breads(col("chosen")))
            .try_cast("bigint")
            .alias("projected_breads"),
        )
    )


def compare_scenario_errors(
    weeks_df: DataFrame, scenarios: TrayScenarios = TrayScenarios()
) -> DataFrame:
    """Return each store's weekly MAE in breads for the second tray value minus that for the first."""

    def abs_error(tray_value: int) -> Column:
        trays = _week_trays(tray_value, scenarios.am_cover, scenarios.pm_cover)
        return F.abs(trays * scenarios.tray_size - col("actual_usage"))

    baseline, challenger = scenarios.tray_values
    mae_difference = avg(abs_error(challenger) - abs_error(baseline))
    return weeks_df.groupBy("store_id").agg(mae_difference.alias("difference"))


def infer_followed_policy(
    plans: DataFrame, projections: DataFrame, policies: DataFrame
) -> DataFrame:
    """Find the policy matching the most manager plans per store, and the net extra trays planned.

    ``plans`` and ``projections`` have one row per store and day.
    """
    plan_cols = ["bread_am_projection", "bread_pm_projection"]
    daily_df = (
        plans.join(projections, list(STORE_DAY_KEY))
        .select("store_id", *plan_cols, "am_projected_sales", "pm_projected_sales")
        .dropna()
        .repartition("store_id")
    )
    am_extra, pm_extra = (
        col(f"bread_{shift}_projection")
        - trays_needed(
            col(f"{shift}_projected_sales"), col("tray_value"), col(f"{shift}_cover")
        )
        for shift in ("am", "pm")
    )
    rank_window = Window.partitionBy("store_id").orderBy(
        desc("matched_days"), "policy_id"
    )
    return (
        cross_join_options(daily_df, filter_valid_policies(policies))
        .groupBy("store_id", "policy_id")
        .agg(
            count("*").alias("n_days"),
            count_if((am_extra == 0) & (pm_extra == 0)).alias("matched_days"),
            F.sum(am_extra + pm_extra).alias("extra_trays"),
        )
        .withColumn("choice", row_number().over(rank_window))
        .filter(col("choice") == 1)
        .drop("choice")
    )


def evaluate_overrides(
    plans: DataFrame,
    projections: DataFrame,
    usage: DataFrame,
    rule: TrayScenarios = TrayScenarios(),
) -> DataFrame:
    """Measure per store whether manager overrides are closer to daily usage than the baseline rule.

    The inputs have one row per store and day. ``written_miss`` and ``rule_miss`` are the mean
    absolute errors, in breads, of the manager plans and the rule. ``breads_saved`` is the total
    reduction in absolute error relative to the rule.
    """
    plan_trays = col("bread_total_projection")
    used_breads = col("bread_used_est")
    rule_trays = baseline_trays(
        col("am_projected_sales"), col("pm_projected_sales"), rule
    )
    plan_error, rule_error = (
        F.abs(trays * float(rule.tray_size) - used_breads)
        for trays in (plan_trays, rule_trays)
    )
    return (
        plans.join(projections, list(STORE_DAY_KEY))
        .join(usage, list(STORE_DAY_KEY))
        .filter(plan_error.isNotNull() & rule_error.isNotNull())
        .groupBy("store_id")
        .agg(
            count("*").alias("n_days"),
            count_if(plan_trays != rule_trays).alias("override_days"),
            count_if(plan_error < rule_error).alias("better_days"),
            count_if(plan_error > rule_error).alias("worse_days"),
            avg(plan_error).alias("written_miss"),
            avg(rule_error).alias("rule_miss"),
            F.sum(rule_error - plan_error).alias("breads_saved"),
        )
    )


def _week_trays(
    tray_value: Column | float, am_cover: Column | float, pm_cover: Column | float
) -> Column:
    """Sum the trays for a complete week's 14 shifts, as a double to avoid overflow on bad input."""
    shift_trays = [
        trays_needed(amounts[day], tray_value, cover)
        for amounts, cover in ((col("am"), am_cover), (col("pm"), pm_cover))
        for day in range(DAYS_PER_WEEK)
    ]
    return sum(shift_trays, lit(0.0))

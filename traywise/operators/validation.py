"""Data quality rules that flag feed records that would distort an analysis."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    least,
    signum,
    size,
    when,
)

from traywise.domain import MAX_WEEK_NO, TRAY_COLUMNS

# Allow for floating-point error in tray totals, and for the rounding of the three reported values
# (actual, theoretical and variance) in the variance check.
TRAY_TOLERANCE = 0.000001
VARIANCE_TOLERANCE = 0.015


def daily_sales_rules() -> dict[str, Column]:
    """Return the violation condition of each daily sales rule, keyed by rule name."""
    am_trays = col("bread_am_projection")
    pm_trays = col("bread_pm_projection")
    total = col("bread_total_projection")
    shift_sum = am_trays + pm_trays
    return {
        "missing_sales": col("total_sales").isNull(),
        "negative_value": least("total_sales", *TRAY_COLUMNS) < 0,
        "one_shift_missing": am_trays.isNull() != pm_trays.isNull(),
        "total_mismatch": (
            (total.isNull() != shift_sum.isNull())
            | (F.abs(total - shift_sum) > TRAY_TOLERANCE)
        ),
        "future_date": col("business_date") > col("reported_at").cast("date"),
    }


def weekly_usage_rules() -> dict[str, Column]:
    """Return the violation condition of each weekly usage rule, keyed by rule name."""
    week, actual, theoretical = map(
        col, ("week_no", "actual_usage", "theoretical_usage")
    )
    variance = col("usage_variance")
    return {
        "no_period": week.isNull() | col("report_year").isNull(),
        "week_out_of_range": ~week.between(1, MAX_WEEK_NO),
        "missing_usage": actual.isNull() | theoretical.isNull(),
        "negative_usage": least(actual, theoretical) < 0,
        "variance_mismatch": F.abs(variance - (theoretical - actual))
        > VARIANCE_TOLERANCE,
        "cost_sign": signum(variance) * signum("usage_variance_usd") < 0,
    }


def validate_records(records: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add each record's ``broken_rules`` and its ``status``, "clean" or "quarantined".

    A rule that evaluates to null is not a violation. Input values are never corrected.
    """
    violations = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    status = when(size("broken_rules") == 0, "clean").otherwise("quarantined")
    return records.withColumn("broken_rules", violations).withColumn("status", status)


def explode_violations(validated_df: DataFrame, *context_cols: str) -> DataFrame:
    """Return one row per record and violated rule, including ``context_cols``."""
    quarantined_df = validated_df.filter(col("status") == "quarantined")
    return quarantined_df.select(
        "record_id", explode("broken_rules").alias("rule"), *context_cols
    )

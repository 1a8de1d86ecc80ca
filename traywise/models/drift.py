"""Feature drift detection between recent data and the demand model's training data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, try_divide, when

from traywise.operators.distribution import with_running_sums_and_lags
from traywise.runtime import checkpoint

_PERIODS = ("earlier", "recent")


def feature_drift(
    df: DataFrame, columns: Sequence[str], first_recent: date | None
) -> DataFrame:
    """Compare each column's distribution on or after ``first_recent`` with its earlier one.

    ``ks_distance`` is the two-sample Kolmogorov-Smirnov statistic, from 0 to 1. ``unseen_share``
    is the fraction of recent values outside the earlier range, where trees cannot extrapolate.
    Both are exact. Columns with no values in one of the periods are omitted.
    """
    is_recent = col("business_date") >= lit(first_recent).cast("date")
    value_counts = checkpoint(
        df.unpivot("business_date", list(columns), "feature", "value")
        .dropna(subset=["value"])
        .groupBy("feature", "value")
        .agg(count_if(~is_recent).alias("earlier"), count_if(is_recent).alias("recent"))
    )
    earlier_value = when(col("earlier") > 0, col("value"))
    feature_stats = value_counts.groupBy("feature").agg(
        *(F.sum(period).alias(f"{period}_rows") for period in _PERIODS),
        F.min(earlier_value).alias("least"),
        F.max(earlier_value).alias("greatest"),
    )
    running_sums = {f"{period}_below": col(period) for period in _PERIODS}
    earlier_cdf, recent_cdf = (
        try_divide(f"{period}_below", f"{period}_rows") for period in _PERIODS
    )
    is_in_range = col("value").between(col("least"), col("greatest"))
    out_of_range_count = F.sum(when(is_in_range, 0).otherwise(col("recent")))
    return (
        with_running_sums_and_lags(
            value_counts, ["feature"], ["value"], split=True, sums=running_sums
        )
        .join(
            broadcast(feature_stats), "feature"
        )  # Safe to broadcast: one row per feature.
        .groupBy("feature", "earlier_rows", "recent_rows")
        .agg(
            F.max(F.abs(earlier_cdf - recent_cdf)).alias("ks_distance"),
            try_divide(out_of_range_count, "recent_rows").alias("unseen_share"),
        )
        .dropna(subset=["ks_distance"])
    )

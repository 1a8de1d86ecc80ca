"""Per-store demand statistics, computed from one row of sales and usage per store and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    col,
    collect_list,
    count,
    covar_pop,
    element_at,
    explode,
    lit,
    rank,
    sort_array,
    struct,
    try_divide,
    var_pop,
    weekday,
    when,
)

from traywise.domain import TRAY_SIZE
from traywise.functions.numbers import correlation, is_non_constant
from traywise.functions.trays import trays_for_breads
from traywise.operators.features import LABEL

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 10))


def filter_open_days(daily_df: DataFrame) -> DataFrame:
    """Keep days with positive bread usage, add ``dow`` and repartition by store."""
    open_days_df = daily_df.filter(col(LABEL) > 0).withColumn(
        "dow", weekday("business_date")
    )
    return open_days_df.repartition("store_id")


def par_levels(daily_df: DataFrame, tray_size: int = TRAY_SIZE) -> DataFrame:
    """Return mean usage and the tray count covering 90th-percentile usage, per store and weekday."""
    store_window = Window.partitionBy("store_id")
    store_mean = F.sum("usage").over(store_window) / F.sum("n_days").over(store_window)
    weekday_mean = col("usage") / col("n_days")
    p90 = element_at("ascending", ceil(col("n_days") * 9 / 10).cast("int"))
    return (
        filter_open_days(daily_df)
        .groupBy("store_id", "dow")
        .agg(
            count("*").alias("n_days"),
            F.sum(LABEL).alias("usage"),
            sort_array(collect_list(LABEL)).alias("ascending"),
        )
        .select(
            "store_id",
            "dow",
            "n_days",
            weekday_mean.alias("mean_usage"),
            (weekday_mean / store_mean).alias("weekday_index"),
            p90.alias("p90_usage"),
            trays_for_breads(p90, tray_size).alias("par_trays"),
        )
    )


def usage_per_dollar(daily_df: DataFrame, tray_size: int = TRAY_SIZE) -> DataFrame:
    """Fit a linear regression of usage on sales per store and compute the implied sales per tray."""
    sales, usage = col("total_sales"), col(LABEL)
    fitted_slope = try_divide(covar_pop(sales, usage), var_pop(sales))
    slope = when(
        is_non_constant(sales),
        when(is_non_constant(usage), fitted_slope).otherwise(0.0),
    )
    tray_value = when(
        F.sum(usage) > 0, try_divide(F.sum(sales) * tray_size, F.sum(usage))
    )
    return (
        daily_df.filter((sales > 0) & usage.isNotNull())
        .groupBy("store_id")
        .agg(
            count("*").alias("n_days"),
            slope.alias("slope"),
            (avg(usage) - slope * avg(sales)).alias("intercept"),
            F.pow(correlation(sales, usage), 2).alias("r_squared"),
            tray_value.alias("implied_tray_value"),
        )
    )


def smoothed_forecasts(
    daily_df: DataFrame, alphas: Sequence[float] = SMOOTHING_WEIGHTS
) -> DataFrame:
    """Apply exponential smoothing per store and weekday, using each store's lowest-error alpha."""

    def update_state(state: Column, usage: Column) -> Column:
        error = usage - state["level"]
        level = state["level"] + col("alpha") * error
        return _smoothing_state(level, state["missed"] + F.abs(error))

    history = sort_array(collect_list(struct("business_date", LABEL)))[LABEL]
    initial_state = _smoothing_state(col("history")[0], lit(0.0))
    store_error = F.sum("fit.missed").over(Window.partitionBy("store_id", "alpha"))
    rank_window = Window.partitionBy("store_id").orderBy("store_error", "alpha")
    return (
        filter_open_days(daily_df)
        .groupBy("store_id", "dow")
        .agg(count("*").alias("n_days"), history.alias("history"))
        .withColumn("alpha", explode(lit(list(alphas))))
        .withColumn("fit", aggregate("history", initial_state, update_state))
        .withColumn("store_error", F.round(store_error, 6))
        .withColumn("choice", rank().over(rank_window))
        .filter(col("choice") == 1)
        .select(
            "store_id",
            "dow",
            "n_days",
            "alpha",
            col("fit.level").alias("forecast"),
            try_divide("fit.missed", col("n_days") - 1).alias("mae"),
        )
    )


def _smoothing_state(level: Column, total_abs_error: Column) -> Column:
    return struct(level.alias("level"), total_abs_error.alias("missed"))

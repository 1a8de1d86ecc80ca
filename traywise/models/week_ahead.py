"""Week-ahead usage forecast per store, used for ordering and thawing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    explode,
    get,
    greatest,
    lit,
    median,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from traywise.domain import DAYS_PER_WEEK, STORE_DAY_KEY
from traywise.operators.features import LABEL

HISTORY_DAYS = 26 * DAYS_PER_WEEK
LEVEL_DAYS = 4 * DAYS_PER_WEEK
MIN_RECENT_DAYS = 14


def forecast_week(
    daily_df: DataFrame, origin: date | None, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Forecast the seven days after ``origin`` and join the actual usage where available.

    Each forecast is the store's median usage for that weekday over the last ``history_days``, scaled
    by the median ratio of the last four weeks' usage to those medians. Medians are robust to
    closures, catering orders and typos. ``daily_df`` has one row per store and day; a store needs
    usage data for at least 14 of the last 28 days.
    """
    origin_date = lit(origin).cast("date")
    usage = col(LABEL)
    business_date = col("business_date")
    dow = F.weekday("business_date")
    history_df = daily_df.filter(
        business_date.between(date_sub(origin_date, history_days - 1), origin_date)
    )
    weekday_medians = [
        coalesce(median(when(dow == weekday, usage)), median(usage))
        for weekday in range(DAYS_PER_WEEK)
    ]
    recent_usage = when(
        business_date > date_sub(origin_date, LEVEL_DAYS),
        struct(dow.alias("dow"), usage),
    )
    store_stats_df = (
        history_df.filter(usage.isNotNull())
        .repartition("store_id")
        .groupBy("store_id")
        .agg(
            array(*weekday_medians).alias("usual"),
            collect_list(recent_usage).alias("recent"),
        )
        .filter(size("recent") >= MIN_RECENT_DAYS)
    )

    ratios = transform("recent", lambda d: try_divide(d[LABEL], col("usual")[d["dow"]]))
    level = coalesce(get("ratios", (size("ratios") / 2).cast("int")), lit(1.0))
    forecasts_df = (
        store_stats_df.withColumn("ratios", sort_array(array_compact(ratios)))
        .withColumn("horizon", explode(sequence(lit(1), lit(DAYS_PER_WEEK))))
        .withColumn("business_date", date_add(origin_date, col("horizon")))
        .withColumn("forecast", greatest(col("usual")[dow] * level, lit(0.0)))
    )
    actuals_df = daily_df.filter(business_date > origin_date).select(
        *STORE_DAY_KEY, LABEL
    )
    joined_df = forecasts_df.join(actuals_df, list(STORE_DAY_KEY), "left")
    return joined_df.select(*STORE_DAY_KEY, "horizon", "forecast", LABEL)

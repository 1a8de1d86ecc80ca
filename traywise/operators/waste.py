"""Chain-wide waste analysis. The operators expect one usage report per store, item and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping,
    lag,
    lit,
    median,
    min_by,
    percentile_approx,
    row_number,
    signum,
    struct,
    try_divide,
    when,
)

from traywise.domain import PERIOD_KEY, STORE_ITEM_PERIOD_KEY
from traywise.functions.numbers import negate
from traywise.operators.distribution import (
    MAX_GROUP_ROWS,
    has_oversized_group,
    with_running_sums_and_lags,
)

# This accuracy bounds the quantile sketch's rank error at 0.05% of the rows.
_QUANTILE_ACCURACY = 2_000


def waste_by_level(reports: DataFrame, store_directory: DataFrame) -> DataFrame:
    """Roll up each item's yearly waste to the store, district, market and chain levels.

    Reports are pre-aggregated by store, so the join and rollup run on a much smaller table whose
    row count is the distinct store count. A null market or district forms its own group.
    """
    metric_cols = ["theoretical_usage", "usage_variance", "usage_variance_usd"]
    store_totals_df = (
        reports.dropna(subset=metric_cols)
        .groupBy("store_id", "item", "report_year")
        .agg(
            count("*").alias("n_reports"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
        .join(store_directory, "store_id", "left")
    )
    keys = ["item", "report_year", "market", "district", "store_id"]
    level = (
        when(grouping("market") == 1, "chain")
        .when(grouping("district") == 1, "market")
        .when(grouping("store_id") == 1, "district")
        .otherwise("store")
    )
    rollup_df = store_totals_df.groupingSets(
        [keys[:depth] for depth in range(2, 6)], *keys
    ).agg(
        level.alias("level"),
        F.sum("n_reports").alias("n_reports"),
        count("*").alias("n_stores"),
        negate(F.sum("usage_variance")).alias("unused_units"),
        negate(F.sum("usage_variance_usd")).alias("unused_usd"),
        F.sum("theoretical_usage").alias("needed_units"),
    )
    return rollup_df.select(
        *keys[:2],
        "level",
        *keys[2:],
        "n_reports",
        "n_stores",
        "unused_units",
        "unused_usd",
        try_divide("unused_units", "needed_units").alias("waste_rate"),
    )


def rank_stores_by_waste_cost(
    reports: DataFrame, store_directory: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top stores by waste cost per market and year, each with its highest-cost item."""
    item_cost = col("item_cost")
    store_costs_df = (
        reports.dropna(subset=["usage_variance_usd"])
        .groupBy("store_id", "report_year", "item")
        .agg(negate(F.sum("usage_variance_usd")).alias("item_cost"))
        .groupBy("store_id", "report_year")
        .agg(
            F.round(F.sum(item_cost), 2).alias("unused_usd"),
            min_by("item", struct(negate(F.round(item_cost, 2)), "item")).alias(
                "worst_item"
            ),
        )
        .filter(col("unused_usd") > 0)
        .join(store_directory.select("store_id", "market"), "store_id", "left")
        .withColumn("league", struct("market", "report_year"))
    )
    # Markets can be heavily skewed. The total uses partial aggregation and the rank limit applies
    # before the shuffle, whereas one window for both would send the whole market to one task.
    market_totals_df = store_costs_df.groupBy("league").agg(
        F.sum("unused_usd").alias("league_usd")
    )
    rank_window = Window.partitionBy("league").orderBy(desc("unused_usd"), "store_id")
    return (
        store_costs_df.withColumn("waste_rank", row_number().over(rank_window))
        .filter(col("waste_rank") <= top_n)
        .join(market_totals_df, "league")
        .select(
            "market",
            "report_year",
            "waste_rank",
            "store_id",
            "unused_usd",
            (col("unused_usd") / col("league_usd")).alias("market_share"),
            "worst_item",
        )
    )


def benchmark_against_peers(
    reports: DataFrame,
    store_directory: DataFrame,
    max_district_stores: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compare each store's usage per 1000 dollars with its district peers, by item and period.

    The peer sum adds the running sums of the stores ranked above and below instead of subtracting
    the store's value from a total, so an extreme outlier cannot cause floating-point precision
    loss in its own benchmark.
    """
    districts_df = store_directory.select("store_id", "district").dropna()
    is_skewed = has_oversized_group(districts_df, ["district"], max_district_stores)
    peer_keys = ["district", "item", *PERIOD_KEY]
    upk = col("actual_upk")
    one = lit(1)
    df = (
        reports.select(*STORE_ITEM_PERIOD_KEY, upk)
        .dropna()
        .join(districts_df, "store_id")
    )

    ascending = [upk, "store_id"]
    descending = [upk.desc(), desc("store_id")]
    df = with_running_sums_and_lags(
        df, peer_keys, descending, split=is_skewed, sums={"n_above": one, "above": upk}
    )
    df = with_running_sums_and_lags(
        df, peer_keys, ascending, split=is_skewed, sums={"n_below": one, "below": upk}
    )
    tie_keys = [*peer_keys, "actual_upk"]
    df = with_running_sums_and_lags(
        df, tie_keys, [desc("store_id")], split=is_skewed, sums={"n_tied_above": one}
    )

    n_peers = col("n_above") + col("n_below")
    peer_upk = try_divide(col("above") + col("below"), n_peers)
    return df.select(
        *STORE_ITEM_PERIOD_KEY,
        "district",
        upk,
        n_peers.alias("n_peers"),
        peer_upk.alias("peer_upk"),
        (upk - peer_upk).alias("upk_gap"),
        (col("n_above") - col("n_tied_above") + 1).cast("int").alias("upk_rank"),
    )


def find_outlier_weeks(
    reports: DataFrame, min_weeks: int = 8, max_score: float = 5.0
) -> DataFrame:
    """Return weeks whose usage per 1000 dollars is an outlier for the store and item.

    The score is the distance from the median in median absolute deviations (MAD). Medians are
    used because the miscounts being detected would skew a mean.
    """
    series_window = Window.partitionBy("store_id", "item")
    upk = col("actual_upk")
    deviation = upk - col("median_upk")
    return (
        reports.filter(upk.isNotNull())
        .withColumns(
            {
                "n_weeks": count("*").over(series_window),
                "median_upk": median(upk).over(series_window),
            }
        )
        .filter(col("n_weeks") >= min_weeks)
        .withColumn("mad_upk", median(F.abs(deviation)).over(series_window))
        .withColumn("score", try_divide(deviation, "mad_upk"))
        .filter((col("mad_upk") >= 0.000001) & (F.abs(F.round("score", 6)) > max_score))
        .select(
            *STORE_ITEM_PERIOD_KEY, "record_id", upk, "median_upk", "mad_upk", "score"
        )
    )


def year_over_year(reports: DataFrame) -> DataFrame:
    """Compare each report with the prior year's report for the same store, item and week."""
    year_window = Window.partitionBy("store_id", "item", "week_no").orderBy(
        "report_year"
    )
    metrics = struct(
        col("report_year").cast("bigint").alias("year"),
        col("actual_usage").alias("usage"),
        negate(col("usage_variance_usd")).alias("unused_usd"),
        try_divide("usage_variance_usd", "usage_variance").alias("unit_cost"),
    )
    current, prior = col("now"), col("prior")
    return (
        reports.withColumn("now", metrics)
        .withColumn("prior", lag(current).over(year_window))
        .filter(current["year"] - prior["year"] == 1)
        .select(
            *STORE_ITEM_PERIOD_KEY,
            "actual_usage",
            prior["usage"].alias("prior_actual_usage"),
            try_divide(current["usage"] - prior["usage"], prior["usage"]).alias(
                "usage_change"
            ),
            current["unused_usd"].alias("unused_usd"),
            prior["unused_usd"].alias("prior_unused_usd"),
            current["unit_cost"].alias("unit_cost"),
            prior["unit_cost"].alias("prior_unit_cost"),
        )
    )


def unit_cost_changes(reports: DataFrame) -> DataFrame:
    """Compute each item's chain-wide unit cost per period and how its changes affect waste cost.

    Reports contain no price, so it is derived from the dollar and unit variances where their signs
    match. ``price_effect_usd`` is the part of the period's waste cost attributable to the change
    from the previous price, so that a price increase is not mistaken for more waste by stores.
    """
    variance_units = col("usage_variance")
    variance_usd = col("usage_variance_usd")
    cost = col("unit_cost")
    previous_cost = col("previous_unit_cost")
    period_window = Window.partitionBy("item").orderBy(*PERIOD_KEY)
    return (
        reports.filter(signum(variance_units) * signum(variance_usd) > 0)
        .groupBy("item", *PERIOD_KEY)
        .agg(
            count("*").alias("n_reports"),
            negate(F.sum(variance_units)).alias("unused_units"),
            (F.sum(F.abs(variance_usd)) / F.sum(F.abs(variance_units))).alias(
                "unit_cost"
            ),
        )
        .withColumn("previous_unit_cost", lag(cost).over(period_window))
        .withColumn("cost_change", try_divide(cost - previous_cost, previous_cost))
        .withColumn("price_effect_usd", (cost - previous_cost) * col("unused_units"))
    )


def cost_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of weekly waste cost for each item, per period and overall."""
    keys = ["item", *PERIOD_KEY]
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    costs_df = reports.select(
        *keys, negate(col("usage_variance_usd")).alias("cost")
    ).dropna()
    approx_quantiles = percentile_approx(
        "cost", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    grouped = costs_df.groupingSets([keys, ["item"]], *keys)
    return grouped.agg(
        count("*").alias("n_reports"), approx_quantiles.alias("quantiles")
    ).select(
        *keys,
        "n_reports",
        *(col("quantiles")[index].alias(name) for index, name in enumerate(quantiles)),
    )

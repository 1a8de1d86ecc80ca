"""Compare the demand model's baking plan with the managers' plans and the tray rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_sum

from traywise.domain import SHIFT_SALES_COLUMNS, STORE_DAY_KEY, TrayScenarios
from traywise.functions.trays import baseline_trays, trays_for_breads
from traywise.jobs.forecasting import get_current_daily_usage
from traywise.models import boosting
from traywise.models.boosting import BoostingSettings
from traywise.models.folds import holdout_start
from traywise.operators.distribution import repartition_by_store
from traywise.operators.features import CAUSAL_FEATURES, LABEL, day_ahead_features
from traywise.operators.feeds import latest_daily_records
from traywise.runtime import setting
from traywise.sources.outputs import write_table

# Like the rules, the model uses the manager's sales projection instead of the previous day's sales.
PLANNING_FEATURES = (
    "projected_sales",
    *(f for f in CAUSAL_FEATURES if f != "sales_lag_1"),
)


def score_plans(
    daily_usage: DataFrame,
    projected_sales: DataFrame,
    daily_sales: DataFrame,
    output_dir: str,
    rules: TrayScenarios = TrayScenarios(),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Compute each store's surplus and shortage over the last 28 days for every planning method.

    The model is fitted on the days before this holdout. Only days for which all plans exist are
    evaluated. Writes their predictions and tray counts to ``planned_days``, the result to
    ``scorecard`` and the model's feature rows to ``planning_features``.
    """
    am, pm = map(col, SHIFT_SALES_COLUMNS)
    features = _write_features(
        daily_usage, projected_sales, f"{output_dir}/planning_features"
    )
    is_holdout = col("business_date") >= lit(holdout_start(daily_usage)).cast("date")
    manager_plans = latest_daily_records(
        daily_sales.filter(is_holdout), "bread_total_projection"
    ).dropna()
    test_features = features.filter(is_holdout).join(manager_plans, list(STORE_DAY_KEY))
    scored = boosting.fit_and_score(
        features.filter(~is_holdout), test_features, PLANNING_FEATURES, settings
    )

    trays_by_plan = {
        "manager": col("bread_total_projection"),
        **{
            f"rule_{value}": baseline_trays(
                am, pm, replace(rules, tray_values=(value,))
            )
            for value in rules.tray_values
        },
        "model": trays_for_breads(col("prediction"), rules.tray_size),
    }
    tray_columns = (
        count.alias(f"{plan}_trays") for plan, count in trays_by_plan.items()
    )
    planned_days = scored.select(*STORE_DAY_KEY, LABEL, "prediction", *tray_columns)
    planned_days = write_table(planned_days, f"{output_dir}/planned_days")

    aggregations = [F.count("*").alias("n_days"), F.sum(LABEL).alias("used_breads")]
    for plan in trays_by_plan:
        if plan == "model":
            aggregations.append(try_sum("model_trays").alias("model_trays"))
        net_surplus = col(f"{plan}_trays").cast("double") * rules.tray_size - col(LABEL)
        aggregations.append(
            F.sum(greatest(lit(0.0), net_surplus)).alias(f"{plan}_surplus")
        )
        aggregations.append(
            F.sum(greatest(lit(0.0), -net_surplus)).alias(f"{plan}_short")
        )
    return write_table(
        planned_days.groupBy("store_id").agg(*aggregations), f"{output_dir}/scorecard"
    )


def _write_features(
    daily_usage: DataFrame, projected_sales: DataFrame, path: str
) -> DataFrame:
    """Write the day-ahead features for the days that have projected sales for both shifts."""
    am, pm = map(col, SHIFT_SALES_COLUMNS)
    features = day_ahead_features(
        get_current_daily_usage(repartition_by_store(daily_usage))
    )
    projections = latest_daily_records(
        repartition_by_store(projected_sales), *SHIFT_SALES_COLUMNS
    )
    joined = features.join(
        projections.select(*STORE_DAY_KEY, *SHIFT_SALES_COLUMNS).dropna(),
        list(STORE_DAY_KEY),
    )
    # Both sides are already partitioned by store. Spark would otherwise reshuffle by store and day.
    with setting(
        joined.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ):
        return write_table(joined.withColumn("projected_sales", am + pm), path)

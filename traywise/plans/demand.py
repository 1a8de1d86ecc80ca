"""Queries that describe, backtest and forecast daily bread demand."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from traywise.domain import STORE_DAY_KEY
from traywise.jobs import forecasting, scorecard
from traywise.models import folds
from traywise.models.baselines import backtest_baselines
from traywise.models.drift import feature_drift
from traywise.models.projection_rates import service_level_plan
from traywise.models.segments import segment_stores
from traywise.models.week_ahead import forecast_week
from traywise.operators import demand_patterns
from traywise.operators.features import (
    FEATURES,
    LABEL,
    day_ahead_features,
    same_day_features,
)
from traywise.operators.feeds import latest_daily_records
from traywise.operators.requirements import item_requirements
from traywise.runtime import checkpoint, make_run_path
from traywise.sources.outputs import write_table
from traywise.sources.tables import read_table


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the demand model's five features and its label for every store and day."""
    return same_day_features(_daily_sales_and_usage(spark, data_dir))


def causal_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build day-ahead demand features with no data leakage from the day being predicted."""
    return day_ahead_features(_daily_sales_and_usage(spark, data_dir))


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feature rows to the five expanding-window backtest folds."""
    return folds.fold_assignments(
        checkpoint(demand_features(spark, data_dir).select(*STORE_DAY_KEY))
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest errors for three heuristic baselines."""
    return backtest_baselines(checkpoint(demand_features(spark, data_dir)))


def train_demand_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the chain-wide model, refit it on all days and save it."""
    output_path = output_dir or make_run_path(spark, "model")
    return forecasting.train_model(_read_daily_usage(spark, data_dir), output_path)


def predict_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict breads and trays for the last 28 days, using a saved model with those days held out."""
    output_path = output_dir or make_run_path(spark, "predictions")
    return forecasting.predict_holdout(_read_daily_usage(spark, data_dir), output_path)


def causal_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate out-of-fold predictions using only data available by the previous evening."""
    output_path = output_dir or make_run_path(spark, "backtest")
    return forecasting.backtest_day_ahead(
        _read_daily_usage(spark, data_dir), output_path
    )


def next_day_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast breads and trays for the day after each store's latest date, with the forecast basis."""
    output_path = output_dir or make_run_path(spark, "next-day")
    return forecasting.forecast_next_day(
        _read_daily_usage(spark, data_dir), output_path
    )


def model_plan_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each store's surplus and shortage under the manager's plan, both rules and the model."""
    return scorecard.score_plans(
        _read_daily_usage(spark, data_dir),
        read_table(spark, data_dir, "projected_sales"),
        read_table(spark, data_dir, "daily_sales"),
        output_dir or make_run_path(spark, "scorecard"),
    )


def item_requirements_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write the units and cost of every item each store needs for its projected weeks."""
    feeds = (
        read_table(spark, data_dir, name)
        for name in ("projected_sales", "weekly_usage")
    )
    output_path = output_dir or make_run_path(spark, "requirements")
    return write_table(item_requirements(*feeds), f"{output_path}/item_requirements")


def per_store_demand_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest, refit and save one model for every store."""
    output_path = output_dir or make_run_path(spark, "store-models")
    return forecasting.train_store_models(
        _read_daily_usage(spark, data_dir), output_path
    )


def tune_demand_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute holdout errors by tree depth and number of trees, and save the best model."""
    output_path = output_dir or make_run_path(spark, "tuned-model")
    return forecasting.tune_model(_read_daily_usage(spark, data_dir), output_path)


def demand_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's permutation importance as the increase in holdout error."""
    return forecasting.rank_features(_read_daily_usage(spark, data_dir))


def demand_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and label drift in the last 28 days, as a signal for retraining."""
    recent_start_date = folds.holdout_start(_read_daily_usage(spark, data_dir))
    return feature_drift(
        demand_features(spark, data_dir), (*FEATURES, LABEL), recent_start_date
    )


def week_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last seven days from earlier data and include actual usage for comparison."""
    end_date = folds.last_date(_read_daily_usage(spark, data_dir))
    return forecast_week(
        _usage(spark, data_dir), origin=end_date and end_date - timedelta(weeks=1)
    )


def service_level_tray_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan trays for the last 28 days at a 90% service level and compare them with the 275 rule."""
    usage = _read_daily_usage(spark, data_dir)
    projections = read_table(spark, data_dir, "projected_sales")
    return service_level_plan(
        projections, usage, folds.holdout_start(usage), folds.HOLDOUT_DAYS
    )


def weekday_par_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's weekday demand profile and tray par levels for a 90% service level."""
    return demand_patterns.par_levels(_usage(spark, data_dir))


def usage_per_dollar_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of usage on sales per store and derive the implied tray value."""
    return demand_patterns.usage_per_dollar(_daily_sales_and_usage(spark, data_dir))


def smoothed_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's next usage for each weekday using exponential smoothing."""
    return demand_patterns.smoothed_forecasts(_usage(spark, data_dir))


def store_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores by weekday demand profile into four segments that can share planning rules."""
    return segment_stores(_usage(spark, data_dir))


def _read_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_usage")


def _usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_daily_records(_read_daily_usage(spark, data_dir), LABEL)


def _daily_sales_and_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.get_current_daily_usage(_read_daily_usage(spark, data_dir))

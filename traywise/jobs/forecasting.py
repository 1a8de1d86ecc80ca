"""Jobs that train, tune and apply the demand models.

``daily_usage`` is the feed of that name, or any table with one row of ``total_sales`` and
``bread_used_est`` per store and day, such as the output of the daily usage estimate.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, when

from traywise.domain import DAYS_PER_WEEK, STORE_DAY_KEY, TRAY_SIZE, TrayScenarios
from traywise.functions.trays import trays_for_breads
from traywise.models import boosting, evaluation, per_store
from traywise.models.boosting import BoostingSettings
from traywise.models.folds import (
    expanding_folds,
    holdout_fold,
    holdout_start,
    last_date,
)
from traywise.models.projection_rates import service_level_plan
from traywise.models.week_ahead import HISTORY_DAYS, forecast_week
from traywise.operators import feeds
from traywise.operators.features import (
    CAUSAL_FEATURES,
    FEATURES,
    LABEL,
    USAGE_COLUMNS,
    day_ahead_features,
    next_day_features,
    next_days,
    same_day_features,
)
from traywise.runtime import checkpoint, run_concurrently, create_local_dataframe
from traywise.sources.outputs import write_report, write_table

log = logging.getLogger(__name__)

DEPTHS = (2, 3, 5)
TREE_COUNTS = (50, 100)

_TUNING_SCHEMA = "max_depth int, n_trees int, train_rows bigint, test_rows bigint, mae double, is_best boolean"


def get_current_daily_usage(daily_usage: DataFrame) -> DataFrame:
    """Return one row per store and day, keeping the latest records if the input is versioned."""
    if feeds.is_versioned_feed(daily_usage):
        return feeds.latest_daily_records(daily_usage, *USAGE_COLUMNS)
    return feeds.null_non_finite(daily_usage)


def train_model(
    daily_usage: DataFrame,
    model_dir: str,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Backtest the model on five folds, refit it on all rows and save it. Returns the fold errors."""
    features = _write_features(
        same_day_features(get_current_daily_usage(daily_usage)), f"{model_dir}/features"
    )
    folds = expanding_folds(features)
    predictions, _ = run_concurrently(
        features.sparkSession,
        lambda: evaluation.out_of_fold_predictions(features, FEATURES, folds, settings),
        lambda: fit_and_save(features, model_dir, settings),
    )
    errors = evaluation.fold_errors(predictions, folds)
    _write_error_report(errors, f"{model_dir}/backtest_report")
    return errors


def fit_and_save(
    features: DataFrame, model_dir: str, settings: BoostingSettings
) -> None:
    """Fit on all feature rows and save the model. Empty input leaves any saved model unchanged."""
    if features.isEmpty():
        log.warning("No store has seven complete days in a row, so no model was saved")
    else:
        boosting.save_model(boosting.fit_model(features, FEATURES, settings), model_dir)


def predict(
    daily_usage: DataFrame,
    model_dir: str,
    output_dir: str,
    start_date: date,
    tray_size: int = TRAY_SIZE,
    by_store: bool = False,
) -> DataFrame:
    """Score the days on or after ``start_date`` and write the ``predictions`` table.

    Uses the saved chain-wide model, or the per-store models if ``by_store`` is set.
    """
    features = same_day_features(get_current_daily_usage(daily_usage)).filter(
        col("business_date") >= start_date
    )
    if by_store:
        models = features.sparkSession.read.parquet(f"{model_dir}/store_models")
        scored = per_store.score_with_store_models(models, features)
    else:
        scored = boosting.score(boosting.load_model(model_dir), features)
    return _write_predictions(scored, output_dir, tray_size)


def predict_holdout(
    daily_usage: DataFrame,
    output_dir: str,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Dry-run a release: fit without the last 28 days, save and reload the model, and score them."""
    features = checkpoint(same_day_features(get_current_daily_usage(daily_usage)))
    holdout = holdout_fold(features, holdout_start(daily_usage))
    if holdout is None:
        scored = _empty_predictions(features)
    else:
        model_dir = f"{output_dir}/rehearsal"
        fit_and_save(holdout.training_set(features), model_dir, settings)
        scored = boosting.score(
            boosting.load_model(model_dir), holdout.test_set(features)
        )
    return _write_predictions(scored, output_dir, TRAY_SIZE)


def backtest_day_ahead(
    daily_usage: DataFrame,
    output_dir: str,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Backtest on features available the previous evening and write all out-of-fold predictions."""
    features = day_ahead_features(get_current_daily_usage(daily_usage))
    features = _write_features(features, f"{output_dir}/day_ahead_features")
    folds = expanding_folds(features)
    predictions = evaluation.out_of_fold_predictions(
        features, CAUSAL_FEATURES, folds, settings
    )
    predictions = write_table(predictions, f"{output_dir}/out_of_fold_predictions")
    _write_error_report(
        evaluation.fold_errors(predictions, folds), f"{output_dir}/day_ahead_report"
    )
    return predictions


def forecast_next_day(
    daily_usage: DataFrame,
    output_dir: str,
    settings: BoostingSettings = BoostingSettings(),
    tray_size: int = TRAY_SIZE,
) -> DataFrame:
    """Fit the day-ahead model on all days and write each store's forecast to ``next_day``.

    ``basis`` identifies the source of a forecast. It is "model" if the store's last seven rows are
    complete, and otherwise "recent_mean", a fallback to the mean of its last seven non-null usage
    values. A store that has never reported usage gets "no_usage" and nulls.
    """
    usage = checkpoint(get_current_daily_usage(daily_usage))
    train_features = checkpoint(day_ahead_features(usage))
    forecast_features = next_day_features(usage)
    scored = boosting.fit_and_score(
        train_features, forecast_features, CAUSAL_FEATURES, settings
    )
    store_predictions = next_days(usage).join(
        scored.select("store_id", "prediction"), "store_id", "left"
    )
    basis = (
        when(col("prediction").isNotNull(), "model")
        .when(col("recent_mean").isNotNull(), "recent_mean")
        .otherwise("no_usage")
    )
    with_fallback = store_predictions.withColumns(
        {"basis": basis, "prediction": coalesce("prediction", "recent_mean")}
    )
    forecasts = with_fallback.select(
        *STORE_DAY_KEY, "prediction", _predicted_trays(tray_size), "basis"
    )
    return write_table(forecasts, f"{output_dir}/next_day")


def forecast_next_week(
    daily_usage: DataFrame, output_dir: str, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Write per-store forecasts for the seven days after the chain's latest date to ``next_week``."""
    forecasts = forecast_week(
        get_current_daily_usage(daily_usage), last_date(daily_usage), history_days
    )
    return write_table(forecasts.drop(LABEL), f"{output_dir}/next_week")


def plan_next_week(
    projected_sales: DataFrame,
    daily_usage: DataFrame,
    output_dir: str,
    rules: TrayScenarios = TrayScenarios(),
) -> DataFrame:
    """Write service-level tray counts for next week's projected days to ``tray_plan``."""
    latest_date = last_date(daily_usage)
    start_date = latest_date and latest_date + timedelta(days=1)
    plan = service_level_plan(
        projected_sales, daily_usage, start_date, DAYS_PER_WEEK, rules
    )
    return write_table(plan.drop(LABEL), f"{output_dir}/tray_plan")


def tune_model(
    daily_usage: DataFrame,
    model_dir: str,
    depths: Sequence[int] = DEPTHS,
    tree_counts: Sequence[int] = TREE_COUNTS,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Grid-search depth and tree count, validating on the last 28 days, and save the best model.

    Ties go to the simpler model. The saved model is fitted on the days before the holdout.
    """
    spark = daily_usage.sparkSession
    features = checkpoint(same_day_features(get_current_daily_usage(daily_usage)))
    holdout = holdout_fold(features, holdout_start(daily_usage))
    if holdout is None:
        return create_local_dataframe(spark, [], _TUNING_SCHEMA)
    grid = [
        replace(settings, max_depth=d, n_trees=n) for d in depths for n in tree_counts
    ]
    errors, models = evaluation.run_grid_search(features, FEATURES, holdout, grid)
    best_settings = min(grid, key=lambda s: (errors[s], s.max_depth, s.n_trees))
    boosting.save_model(models[best_settings], model_dir)
    row_counts = (holdout.train_rows, holdout.test_rows)
    report = [
        (s.max_depth, s.n_trees, *row_counts, errors[s], s == best_settings)
        for s in grid
    ]
    return create_local_dataframe(spark, report, _TUNING_SCHEMA)


def rank_features(
    daily_usage: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Rank the features by permutation importance on the last 28 days."""
    features = checkpoint(same_day_features(get_current_daily_usage(daily_usage)))
    holdout = holdout_fold(features, holdout_start(daily_usage))
    if holdout is None:
        return create_local_dataframe(
            features.sparkSession, [], evaluation.IMPORTANCE_SCHEMA
        )
    model = boosting.fit_model(holdout.training_set(features), FEATURES, settings)
    return evaluation.permutation_importance(
        model, holdout.test_set(features), settings.seed
    )


def train_store_models(
    daily_usage: DataFrame,
    model_dir: str,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Backtest and fit one model per store, and write ``store_models`` and ``skipped_stores``."""
    models = per_store.fit_store_models(get_current_daily_usage(daily_usage), settings)
    models = write_table(models, f"{model_dir}/store_models")
    skipped = (
        daily_usage.select("store_id").distinct().join(models, "store_id", "left_anti")
    )
    write_table(skipped, f"{model_dir}/skipped_stores")
    return per_store.backtest_errors(models)


def _write_features(features: DataFrame, path: str) -> DataFrame:
    """Write feature rows sorted by date, so that scoring a fold reads only that fold's dates."""
    return write_table(features.sortWithinPartitions("business_date"), path)


def _empty_predictions(features: DataFrame) -> DataFrame:
    return features.limit(0).withColumn("prediction", lit(0.0))


def _predicted_trays(tray_size: int) -> Column:
    return trays_for_breads(col("prediction"), tray_size).alias("predicted_trays")


def _write_predictions(scored: DataFrame, output_dir: str, tray_size: int) -> DataFrame:
    predictions = scored.select(
        *STORE_DAY_KEY, LABEL, "prediction", _predicted_trays(tray_size)
    )
    return write_table(predictions, f"{output_dir}/predictions")


def _write_error_report(errors: DataFrame, path: str) -> None:
    template = "Fold %d, %s to %s: mean absolute error %.2f (all folds: %.2f)"
    line = format_string(
        template, "fold", "test_start_text", "test_end_text", "mae", "mean_mae"
    )
    date_strings = {
        f"{name}_text": col(name).cast("string") for name in ("test_start", "test_end")
    }
    report = errors.withColumns(date_strings).select(line.alias("text"))
    write_report(report.coalesce(1), path)  # One line per fold.
    for (text,) in report.collect():
        log.info(text)

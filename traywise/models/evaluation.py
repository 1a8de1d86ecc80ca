"""Backtesting, hyperparameter tuning and feature importance for the chain-wide demand model.

These functions read their input several times, so pass a checkpoint or a stored table.
Independent fits are submitted concurrently, because each spends much of its time between stages.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from traywise.domain import STORE_DAY_KEY
from traywise.models.baselines import mean_absolute_error
from traywise.models.boosting import (
    BoostingSettings,
    errors_by_tree_count,
    feature_names,
    truncate_model,
    fit_model,
    score,
)
from traywise.models.folds import Fold
from traywise.operators.features import LABEL
from traywise.runtime import run_concurrently, create_local_dataframe

PREDICTION_SCHEMA = (
    f"store_id bigint, business_date date, fold int, {LABEL} double, prediction double"
)
FOLD_ERROR_SCHEMA = (
    "fold int, train_rows bigint, test_rows bigint, test_start date, test_end date, "
    "mae double, mean_mae double"
)
IMPORTANCE_SCHEMA = (
    "feature string, test_rows bigint, base_mae double, shuffled_mae double, "
    "importance double, importance_rank int"
)

_ROWS_PER_PERMUTATION_CYCLE = 100_000


def out_of_fold_predictions(
    df: DataFrame,
    features: Sequence[str],
    folds: Sequence[Fold],
    settings: BoostingSettings,
) -> DataFrame:
    """Score each fold's test rows with a model trained on all rows before that fold."""

    def predict_fold(fold: Fold) -> DataFrame:
        core_fraction = fold.train_rows / sum(other.train_rows for other in folds)
        model = fit_model(fold.training_set(df), features, settings, core_fraction)
        scored_df = score(model, fold.test_set(df))
        return scored_df.select(
            *STORE_DAY_KEY, lit(fold.number).alias("fold"), LABEL, "prediction"
        )

    spark = df.sparkSession
    if not folds:
        return create_local_dataframe(spark, [], PREDICTION_SCHEMA)
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(predict_fold, f) for f in folds)),
    )


def fold_errors(predictions: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return each fold's row counts, test dates and MAE, plus the unweighted mean across folds."""
    mae_by_fold = dict(predictions.groupBy("fold").agg(mean_absolute_error()).collect())
    mean_mae = sum(sorted(mae_by_fold.values())) / max(len(mae_by_fold), 1)
    report = [
        (
            f.number,
            f.train_rows,
            f.test_rows,
            f.test_start,
            f.test_end,
            mae_by_fold[f.number],
            mean_mae,
        )
        for f in folds
    ]
    return create_local_dataframe(predictions.sparkSession, report, FOLD_ERROR_SCHEMA)


def run_grid_search(
    df: DataFrame,
    features: Sequence[str],
    holdout: Fold,
    grid: Sequence[BoostingSettings],
) -> tuple[dict[BoostingSettings, float], dict[BoostingSettings, PipelineModel]]:
    """Return the holdout MAE and the fitted model for each entry in ``grid``.

    Truncating a boosted model is equivalent to training it with fewer trees, so settings that
    differ only in ``n_trees`` share one fit.
    """
    max_trees = max(settings.n_trees for settings in grid)
    fit_settings = {settings: replace(settings, n_trees=max_trees) for settings in grid}
    to_fit = list(dict.fromkeys(fit_settings.values()))
    train_df = holdout.training_set(df)
    test_df = holdout.test_set(df)

    def fit_and_evaluate(
        settings: BoostingSettings,
    ) -> tuple[PipelineModel, list[float]]:
        # The deepest fit has the most levels to compute and finishes last, so it may use all cores.
        core_fraction = settings.max_depth / max(
            1, *(other.max_depth for other in to_fit)
        )
        model = fit_model(train_df, features, settings, core_fraction)
        return model, errors_by_tree_count(model, test_df)

    fits = dict(
        zip(
            to_fit,
            run_concurrently(
                df.sparkSession, *(partial(fit_and_evaluate, s) for s in to_fit)
            ),
        )
    )
    errors, models = {}, {}
    for settings in grid:
        model, error_curve = fits[fit_settings[settings]]
        models[settings] = truncate_model(model, settings.n_trees)
        errors[settings] = error_curve[settings.n_trees - 1]
    return errors, models


def permutation_importance(model: PipelineModel, df: DataFrame, seed: int) -> DataFrame:
    """Rank features by the increase in MAE on ``df`` when each one is permuted across rows."""
    features = feature_names(model)
    n_rows = df.count()
    permuted_df = (
        with_permuted_columns(
            df, features, math.ceil(n_rows / _ROWS_PER_PERMUTATION_CYCLE), seed
        )
        .withColumn("shuffled", explode(lit([None, *features])))
        .withColumns(
            {
                name: when(col("shuffled") == name, col("donor")[name]).otherwise(
                    col(name)
                )
                for name in features
            }
        )
    )
    errors = dict(
        score(model, permuted_df)
        .groupBy("shuffled")
        .agg(mean_absolute_error())
        .collect()
    )
    base_mae = errors.pop(None)
    ranked_features = sorted(errors, key=lambda name: (base_mae - errors[name], name))
    report = [
        (name, n_rows, base_mae, errors[name], errors[name] - base_mae, rank)
        for rank, name in enumerate(ranked_features, start=1)
    ]
    return create_local_dataframe(df.sparkSession, report, IMPORTANCE_SCHEMA)


def with_permuted_columns(
    df: DataFrame, columns: Sequence[str], n_cycles: int, seed: int
) -> DataFrame:
    """Add a ``donor`` struct with the ``columns`` of another random row, using each row once.

    Rows are hashed into ``n_cycles`` buckets, and each takes the values of the next row in its
    bucket, wrapping around at the end. This permutes the whole table without a global row number,
    and any row can be paired with any other.
    """
    row_hash = xxhash64(lit(seed), *STORE_DAY_KEY)
    cycle_window = Window.partitionBy(pmod(row_hash, lit(n_cycles))).orderBy(
        row_hash, *STORE_DAY_KEY
    )
    values = struct(*columns)
    next_values = coalesce(
        lead(values).over(cycle_window), first(values).over(cycle_window)
    )
    return df.withColumn("donor", next_values)

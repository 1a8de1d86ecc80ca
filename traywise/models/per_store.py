"""Per-store demand models, trained in parallel by partitioning stores across Spark tasks.

A store has at most one feature row per day, so the number of dates bounds a task's memory usage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from traywise.models import small_trees
from traywise.models.boosting import BoostingSettings
from traywise.models.folds import N_FOLDS
from traywise.operators.features import FEATURES, LABEL, same_day_features
from traywise.runtime import register_pickle_by_value

register_pickle_by_value(__name__, small_trees.__name__)

MODEL_SCHEMA = (
    "store_id bigint, feature_names array<string>, n_trees int, baseline double, "
    "split_features array<int>, split_thresholds array<double>, leaf_values array<double>, "
    "backtest array<struct<fold: int, train_rows: bigint, test_rows: bigint, "
    "test_start: date, test_end: date, mae: double>>"
)
_TREE_ARRAYS = ("split_features", "split_thresholds", "leaf_values")


def fit_store_models(
    daily_df: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Return one row per store with enough data: a model fit on all its rows, and its backtest."""
    tree_settings = (settings.n_trees, settings.max_depth, settings.learning_rate)

    def fit(store_pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_store(
            store_pdf.sort_values("business_date"), n_folds, *tree_settings
        )

    # Set the partition count explicitly, or AQE would coalesce these small, CPU-heavy partitions.
    n_partitions = int(daily_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    features_df = same_day_features(daily_df.repartition(n_partitions, "store_id"))
    return features_df.groupBy("store_id").applyInPandas(fit, MODEL_SCHEMA)


def backtest_errors(models: DataFrame) -> DataFrame:
    """Flatten the backtest results to one row per store and fold."""
    return models.select("store_id", inline("backtest"))


def score_with_store_models(models: DataFrame, rows: DataFrame) -> DataFrame:
    """Add a ``prediction`` from each row's store model, or null if the store has no model."""
    cogrouped = rows.groupBy("store_id").cogroup(
        models.drop("backtest").groupBy("store_id")
    )
    return cogrouped.applyInPandas(
        _score_store, f"{rows.schema.toDDL()}, prediction double"
    )


def _fit_store(
    store_pdf: pd.DataFrame,
    n_folds: int,
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> pd.DataFrame:
    n_rows = len(store_pdf)
    test_rows = len(store_pdf) // (n_folds + 1)
    if test_rows == 0:
        return pd.DataFrame()
    x = store_pdf[list(FEATURES)].to_numpy(float)
    y = store_pdf[LABEL].to_numpy(float)
    dates = store_pdf["business_date"].tolist()
    train_sizes = range(n_rows - n_folds * test_rows, n_rows + 1, test_rows)
    *fold_models, final_model = small_trees.fit_expanding_windows(
        x, y, train_sizes, n_trees, depth, learning_rate
    )
    backtest = []
    for fold, (train_rows, model) in enumerate(zip(train_sizes, fold_models)):
        test_slice = slice(train_rows, train_rows + test_rows)
        backtest.append(
            {
                "fold": fold,
                "train_rows": train_rows,
                "test_rows": test_rows,
                "test_start": dates[test_slice][0],
                "test_end": dates[test_slice][-1],
                "mae": np.abs(model.predict(x[test_slice]) - y[test_slice]).mean(),
            }
        )
    model_record = {
        "store_id": store_pdf["store_id"].iloc[0],
        "feature_names": list(FEATURES),
        "n_trees": n_trees,
        "baseline": final_model.baseline,
        **{name: getattr(final_model, name).ravel() for name in _TREE_ARRAYS},
        "backtest": backtest,
    }
    return pd.DataFrame([model_record])


def _score_store(rows: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
    if models.empty:
        return rows.assign(prediction=np.nan)
    model_record = models.iloc[0]
    tree_arrays = [
        np.reshape(model_record[name], (model_record["n_trees"], -1))
        for name in _TREE_ARRAYS
    ]
    x = rows[list(model_record["feature_names"])].to_numpy(float)
    return rows.assign(
        prediction=small_trees.Ensemble(model_record["baseline"], *tree_arrays).predict(
            x
        )
    )

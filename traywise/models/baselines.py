"""Heuristic baselines for daily demand, backtested as a benchmark for the trained models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
)

from traywise.models.folds import with_folds
from traywise.operators.features import LABEL


def backtest_baselines(features_df: DataFrame) -> DataFrame:
    """Return per-fold MAE for previous-day usage, the training mean, and sales times a usage rate.

    Folds use an expanding window, so training sums are running totals over the preceding dates and
    rows need not be duplicated per fold. Stores with no training sales use the chain-wide rate.
    """
    df = with_folds(features_df).withColumn("fold", coalesce("test_fold", lit(-1)))
    fold_totals = df.groupBy("fold").agg(
        count("*").alias("n_rows"),
        *(F.sum(name).alias(name) for name in (LABEL, "total_sales")),
    )
    train_window = Window.orderBy("fold").rangeBetween(Window.unboundedPreceding, -1)
    chain_stats = fold_totals.select(
        "fold",
        try_divide(
            F.sum(LABEL).over(train_window), F.sum("n_rows").over(train_window)
        ).alias("train_mean"),
        _usage_rate(train_window).alias("chain_rate"),
    )
    usage_rate = coalesce("store_rate", "chain_rate", lit(0.0))
    return (
        df.withColumn("store_rate", _usage_rate(train_window.partitionBy("store_id")))
        .filter(col("fold") >= 0)
        .join(broadcast(chain_stats), "fold")  # Safe to broadcast: one row per fold.
        .withColumn("sales_rate", col("total_sales") * usage_rate)
        .unpivot(
            ["fold", LABEL],
            ["lag_1", "train_mean", "sales_rate"],
            "baseline",
            "prediction",
        )
        .groupBy("fold", "baseline")
        .agg(count("*").alias("test_rows"), mean_absolute_error().alias("mae"))
    )


def mean_absolute_error() -> Column:
    """Return an aggregate expression for the MAE between ``prediction`` and the label."""
    return avg(F.abs(col("prediction") - col(LABEL)))


def _usage_rate(train_window: WindowSpec) -> Column:
    sales = F.sum("total_sales").over(train_window)
    return when(sales > 0, try_divide(F.sum(LABEL).over(train_window), sales))

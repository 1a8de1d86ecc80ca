"""Time-based train/test splits of the feature rows.

All stores share the same split dates. Splitting each store's series separately would leak data: a
pooled model could train on one store's future while being tested on another's past.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from traywise.domain import STORE_DAY_KEY

N_FOLDS = 5
HOLDOUT_DAYS = 28


@dataclass(frozen=True)
class Fold:
    """A train/test split that tests on a date range and trains on all earlier dates."""

    number: int
    train_rows: int
    test_rows: int
    test_start: date
    test_end: date

    def training_set(self, df: DataFrame) -> DataFrame:
        return df.filter(col("business_date") < self.test_start)

    def test_set(self, df: DataFrame) -> DataFrame:
        return df.filter(col("business_date").between(self.test_start, self.test_end))


def fold_calendar(df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Return one row per distinct date, with its ``n_rows``, ``date_index`` and ``test_fold``.

    The latest dates form ``n_folds`` test periods of equal length. The earlier dates, at least one
    period's worth, are only used for training and have a null ``test_fold``. The result is empty if
    there are too few dates.
    """
    daily_counts = df.groupBy("business_date").agg(count("*").alias("n_rows"))
    dates_df = daily_counts.agg(
        sort_array(collect_list(struct(*daily_counts.columns))).alias("dates")
    )
    fold_length = floor(size("dates") / (n_folds + 1))
    folds_from_end = floor(
        try_divide(size("dates") - 1 - col("date_index"), fold_length)
    )
    test_fold = when(folds_from_end < n_folds, n_folds - 1 - folds_from_end).cast("int")
    return (
        dates_df.filter(fold_length > 0)
        .select("dates", posexplode("dates").alias("date_index", "date"))
        .select("date.*", "date_index", test_fold.alias("test_fold"))
    )


def with_folds(df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add each row's ``date_index`` and ``test_fold``."""
    # Safe to broadcast: one row per date, regardless of the number of stores.
    calendar = broadcast(fold_calendar(df, n_folds).drop("n_rows"))
    return df.join(calendar, "business_date")


def fold_assignments(df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Return each store-day's test fold and the number of folds that train on it."""
    train_folds = coalesce(n_folds - 1 - col("test_fold"), lit(n_folds))
    assigned_df = with_folds(df, n_folds)
    return assigned_df.select(
        *STORE_DAY_KEY, "date_index", "test_fold", train_folds.alias("train_folds")
    )


def expanding_folds(df: DataFrame, n_folds: int = N_FOLDS) -> list[Fold]:
    """Return the expanding-window folds of :func:`fold_calendar` in chronological order."""
    periods = (
        fold_calendar(df, n_folds)
        .groupBy("test_fold")
        .agg(F.min("business_date"), F.max("business_date"), F.sum("n_rows"))
        .collect()
    )
    folds, train_rows = [], 0
    for fold_number, start, end, n_rows in sorted(
        periods, key=lambda period: period[1]
    ):
        if fold_number is not None:
            folds.append(Fold(fold_number, train_rows, n_rows, start, end))
        train_rows += n_rows
    return folds


def last_date(df: DataFrame) -> date | None:
    """The greatest ``business_date``, or None without rows."""
    return df.agg(F.max("business_date")).first()[0]


def holdout_start(df: DataFrame, n_days: int = HOLDOUT_DAYS) -> date | None:
    """Return the first date of the trailing ``n_days`` days, or None if ``df`` is empty."""
    end = last_date(df)
    return end and end - timedelta(days=n_days - 1)


def holdout_fold(df: DataFrame, start: date | None) -> Fold | None:
    """Return a fold that tests from ``start`` onward, or None if its train or test set is empty."""
    is_holdout = col("business_date") >= lit(start).cast("date")
    split_stats = df.agg(
        count_if(~is_holdout), count_if(is_holdout), F.max("business_date")
    )
    train_rows, test_rows, end = split_stats.first()
    return (
        Fold(0, train_rows, test_rows, start, end) if train_rows and test_rows else None
    )

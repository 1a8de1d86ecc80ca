"""Tests for week-ahead forecasts, projection rates and store segments.

Predictions are evaluated on held-out days.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.building import day, make_rows, table
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from traywise.models.projection_rates import RateModel
from traywise.models.segments import segment_stores
from traywise.models.week_ahead import forecast_week
from traywise.operators.features import LABEL
from traywise.plans import demand, streams
from traywise.plans.catalog import load_sql

DAY_KEY = ["store_id", "business_date"]


def query_to_pandas(name, data_dir):
    return pd.DataFrame(run_sql(load_sql(name), data_dir))


def get_cutoff_date(usage, n_days):
    return usage["business_date"].max() - timedelta(days=n_days)


def test_week_ahead_beats_last_value_baseline(spark, tables):
    usage = query_to_pandas("current_usage", tables)
    train = usage[usage["business_date"] <= get_cutoff_date(usage, 7)].dropna(
        subset=LABEL
    )
    recent_counts = (
        train[train["business_date"] > get_cutoff_date(usage, 35)]
        .groupby("store_id")
        .size()
    )
    last_values = train.sort_values("business_date").groupby("store_id")[LABEL].last()

    forecasts = demand.week_ahead_forecast(spark, tables).toPandas()
    eligible_stores = recent_counts[recent_counts >= 14].index
    assert forecasts.groupby("store_id").size().to_dict() == dict.fromkeys(
        eligible_stores, 7
    )
    baseline_mae = (
        (forecasts["store_id"].map(last_values) - forecasts[LABEL]).abs().mean()
    )
    assert (forecasts["forecast"] - forecasts[LABEL]).abs().mean() < baseline_mae * 0.75


def test_week_ahead_tracks_seasonality_and_level_without_leakage(spark):
    def get_usage(store, n):
        level_shifted = (10 + n % 7) * (2 if n > 70 else 1)
        return {1: level_shifted, 2: 0, 3: -5, 4: 9 if n > 85 else None}[store]

    series = [
        (store, day(n), get_usage(store, n))
        for store in (1, 2, 3, 4)
        for n in range(1, 102)
    ]
    usage_df = table(
        spark, "daily_usage", make_rows(f"store_id business_date {LABEL}", series)
    )
    forecast_df = forecast_week(usage_df, origin=day(98))
    assert to_sorted_tuples(forecast_df, "store_id", "horizon", "forecast", LABEL) == [
        (
            store,
            h,
            max(get_usage(store, 98 + h), 0),
            get_usage(store, 98 + h) if h <= 3 else None,
        )
        for store in (1, 2, 3)
        for h in range(1, 8)
    ]
    past_only_forecast_df = forecast_week(
        usage_df.where(col("business_date") <= day(98)), day(98)
    )
    assert_same_rows(past_only_forecast_df.drop(LABEL), forecast_df.drop(LABEL))


def test_shorter_history_adapts_to_new_weekday_pattern(spark):
    series = [(day(n), 30 if n > 70 and n % 7 == 1 else 10) for n in range(1, 99)]
    usage_df = table(spark, "daily_usage", make_rows(f"business_date {LABEL}", series))
    for history_days, expected in ((182, 10), (28, 30)):
        forecast_df = forecast_week(usage_df, day(98), history_days).where(
            "horizon = 1"
        )
        assert to_sorted_tuples(forecast_df, "forecast") == [(expected,)]


def test_service_level_plan_achieves_p90_coverage(spark, tables):
    usage = query_to_pandas("current_usage", tables)
    projections = query_to_pandas("current_projections", tables)
    start = get_cutoff_date(usage, 27)
    end = get_cutoff_date(usage, 0)
    baseline_p90 = (
        usage[usage["business_date"] < start].groupby("store_id")[LABEL].quantile(0.9)
    )
    holdout = projections[projections["business_date"].between(start, end)].dropna(
        subset=["am", "pm"]
    )

    plan = demand.service_level_tray_plan(spark, tables).toPandas()
    assert len(plan) == len(holdout)
    plan = plan.merge(holdout, on=DAY_KEY)
    assert (
        plan["rule_trays"]
        == np.ceil(plan["am"] / 275) + np.ceil(plan["pm"] / 275 * 0.5)
    ).all()
    assert (plan["model_trays"] == np.ceil(plan["demand_p90"] / 12)).all()

    def pinball_loss(predicted):
        residual = plan[LABEL] - predicted
        return np.maximum(0.9 * residual, -0.1 * residual).mean()

    assert 0.8 < (plan["demand_p90"] >= plan[LABEL])[plan[LABEL].notna()].mean() < 0.97
    assert pinball_loss(plan["demand_p90"]) < pinball_loss(
        plan["store_id"].map(baseline_p90)
    )


def test_demand_scoring_beats_store_mean_baseline(spark, tables):
    usage = query_to_pandas("current_usage", tables)
    train = usage[usage["business_date"] < get_cutoff_date(usage, 27)]
    scored = (
        streams.stream_demand_scoring(spark, tables).toPandas().merge(usage, on=DAY_KEY)
    )
    baseline = scored["store_id"].map(train.groupby("store_id")[LABEL].mean())
    model_mae = (scored["prediction"] - scored[LABEL]).abs().mean()
    baseline_mae = (baseline - scored[LABEL]).abs().mean()
    assert model_mae < baseline_mae * 0.75


@pytest.mark.parametrize(
    ("past_sales", "before", "expected"),
    [
        (500, day(2), [100, 100, 0, None]),
        (0, day(2), [50, 50, 50, None]),
        (500, day(1), [None] * 4),
    ],
    ids=["one day", "no sales projected", "nothing to learn"],
)
def test_rate_model_handles_unseen_stores_and_invalid_projections(
    spark, past_sales, before, expected
):
    columns = "store_id business_date am_projected_sales pm_projected_sales"
    train_df = table(
        spark,
        "projected_sales",
        make_rows(columns, [(1, day(1), past_sales, past_sales)]),
    )
    usage_df = table(spark, "daily_usage", [{"business_date": day(1), LABEL: 50}])
    future_rows = [(store, day(2), 1500, 500) for store in (1, 2)]
    future_rows += [(1, day(3), -9, 0), (1, day(4), 9, None)]
    model = RateModel.fit(train_df, usage_df, before, quantile=0.5)
    scored_df = model.predict(
        table(spark, "projected_sales", make_rows(columns, future_rows))
    )
    predictions = [
        prediction
        for _, prediction in to_sorted_tuples(scored_df, "record_id", "prediction")
    ]
    assert predictions == [
        breads and pytest.approx(breads, rel=0.001) for breads in expected
    ]


def test_assigns_stores_to_nearest_of_four_compact_segments(spark, tables):
    usage = query_to_pandas("current_usage", tables).query(f"{LABEL} > 0")
    means = usage.pivot_table(LABEL, "store_id", "dow").dropna()
    profiles = means.div(means.sum(axis=1), axis=0)

    segments = demand.store_demand_segments(spark, tables).toPandas()
    segments = segments.set_index("store_id").sort_index()
    assert segments.index.tolist() == profiles.index.tolist()
    centroids = profiles.groupby(segments["segment"]).mean()
    assert centroids.index.tolist() == [
        min(ids) for ids in segments.groupby("segment").groups.values()
    ]
    assert len(centroids) == 4
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert segments["distance"].tolist() == pytest.approx(
        distances.min(axis=1), abs=1e-4
    )
    assert segments["peak_share"].tolist() == pytest.approx(
        profiles.max(axis=1).tolist()
    )
    assert (segments["distance"] ** 2).sum() < (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 2


def test_segmentation_with_fewer_distinct_profiles_than_segments(spark):
    profiles = {
        5: [0.1] * 7,
        3: [7.7] * 7,
        4: [1, 1, 1, 1, 1, 1, 4],
        6: [1, 1, 1, 1, 1, 1, 0],
    }
    series = [
        (store, day(n), usage)
        for store, week in profiles.items()
        for n, usage in enumerate(week)
    ]
    usage_df = table(
        spark, "daily_usage", make_rows(f"store_id business_date {LABEL}", series)
    )
    segments_df = segment_stores(usage_df).withColumn(
        "distance", F.round("distance", 9)
    )
    assert to_sorted_tuples(segments_df, "store_id", "segment", "distance") == [
        (3, 3, 0),
        (4, 4, 0),
        (5, 3, 0),
    ]

"""Tests for the tree models. Behavior tests use a few trees; accuracy tests use the defaults."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, date_add, lit, weekday, when, xxhash64

from tests.building import day, table
from tests.comparing import (
    assert_same_rows,
    records,
    run_sql,
    read_text_output,
    to_sorted_tuples,
)
from traywise.jobs import forecasting, scorecard
from traywise.models import binned_trees, boosting, evaluation, folds, small_trees
from traywise.models.boosting import BoostingSettings
from traywise.operators import features
from traywise.operators.features import (
    FEATURES,
    LABEL,
    day_ahead_features,
    next_day_features,
    same_day_features,
)
from traywise.plans import demand
from traywise.plans.catalog import load_sql
from traywise.runtime import run_concurrently
from traywise.sources.tables import read_table

SMALL_MODEL_SETTINGS = BoostingSettings(n_trees=3)
DAY_KEY = ["store_id", "business_date"]


def make_increasing_series(n_days, store_id=1):
    return [
        {
            "store_id": store_id,
            "business_date": day(n),
            "total_sales": 100 * n,
            LABEL: 10 * n,
        }
        for n in range(1, n_days + 1)
    ]


def mae(pdf, prediction_col):
    return (pdf[prediction_col] - pdf[LABEL]).abs().mean()


@pytest.fixture(scope="module")
def full_size(spark, tables):
    """Return the results of the chain-wide model queries on the sample tables."""
    queries = {
        "train": demand.train_demand_model,
        "predict": demand.predict_demand,
        "causal": demand.causal_backtest,
        "tune": demand.tune_demand_model,
        "importance": demand.demand_feature_importance,
    }
    tasks = [
        lambda query=query: query(spark, tables).toPandas()
        for query in queries.values()
    ]
    return dict(zip(queries, run_concurrently(spark, *tasks)))


@pytest.fixture(scope="module")
def sample_features(tables):
    return pd.DataFrame(run_sql(load_sql("demand_features"), tables))


def test_backtest_halves_lag_1_baseline_mae(full_size, tables):
    baseline = pd.DataFrame(run_sql(load_sql("baseline_backtest"), tables)).query(
        "baseline == 'lag_1'"
    )
    metrics = full_size["train"]
    assert (
        metrics["test_rows"].tolist()
        == baseline.sort_values("fold")["test_rows"].tolist()
    )
    assert metrics["mean_mae"].tolist() == pytest.approx([metrics["mae"].mean()] * 5)
    assert metrics["mae"].mean() < baseline["mae"].mean() / 2


def test_holdout_predictions_tuning_and_importance_are_consistent(
    full_size, sample_features
):
    scored = full_size["predict"].merge(sample_features.drop(columns=LABEL), on=DAY_KEY)
    assert scored["business_date"].nunique() == 28
    assert mae(scored, "prediction") < mae(scored, "lag_1") / 2
    assert (
        scored["predicted_trays"] == np.ceil(scored["prediction"].clip(0) / 12)
    ).all()

    tuning = full_size["tune"].set_index(["max_depth", "n_trees"])
    assert tuning.loc[(3, 100), "mae"] == pytest.approx(mae(scored, "prediction"))
    assert tuning.query("is_best")["mae"].tolist() == [tuning["mae"].min()]
    assert set(tuning["train_rows"] + tuning["test_rows"]) == {len(sample_features)}

    importance = full_size["importance"].set_index("feature")
    assert importance["base_mae"].tolist() == pytest.approx(
        [mae(scored, "prediction")] * 5
    )
    assert importance.loc["total_sales", "importance_rank"] == 1


def test_day_ahead_predictions_beat_lag_1_baseline(full_size, tables):
    causal_features = pd.DataFrame(run_sql(load_sql("causal_demand_features"), tables))
    scored = full_size["causal"].merge(causal_features.drop(columns=LABEL), on=DAY_KEY)
    assert len(scored) == len(full_size["causal"])
    assert mae(scored, "prediction") < mae(scored, "lag_1")


def test_day_ahead_predictions_do_not_leak_future_data(spark, small_tables, tmp_path):
    usage_df = read_table(spark, small_tables, "daily_usage")
    cutoff = day(150)
    factor = when(col("business_date") >= cutoff, 3).otherwise(1)
    perturbed_df = usage_df.withColumns(
        {name: col(name) * factor for name in ("total_sales", LABEL)}
    )
    original_predictions, perturbed_predictions = (
        forecasting.backtest_day_ahead(df, str(tmp_path / name), SMALL_MODEL_SETTINGS)
        .where(col("business_date") <= cutoff)
        .drop(LABEL)
        for name, df in (("first", usage_df), ("second", perturbed_df.repartition(3)))
    )
    assert not original_predictions.isEmpty()
    assert_same_rows(original_predictions, perturbed_predictions)


def test_next_day_features_match_training_features(spark):
    usage_df = table(
        spark,
        "daily_usage",
        make_increasing_series(20) + make_increasing_series(6, store_id=2),
    )
    inference_df = next_day_features(usage_df.where(col("business_date") < day(20)))
    training_df = day_ahead_features(usage_df).where(col("business_date") == day(20))
    assert inference_df.count() == 1
    assert_same_rows(inference_df, training_df.drop(LABEL))


def test_next_day_forecast_captures_weekly_seasonality(spark, tmp_path):
    rows = make_increasing_series(40) + make_increasing_series(37, store_id=2)
    seasonal_rows = [
        row | {LABEL: 100 if row["business_date"].weekday() == 0 else 50}
        for row in rows
    ]
    usage_df = table(spark, "daily_usage", seasonal_rows)
    forecasts_df = forecasting.forecast_next_day(
        usage_df, str(tmp_path), SMALL_MODEL_SETTINGS
    )
    assert to_sorted_tuples(forecasts_df, "*") == [
        (1, day(41), 100, 9, "model"),
        (2, day(38), 50, 5, "model"),
    ]


def test_next_day_forecast_covers_every_store(spark, tmp_path):
    constant = [row | {LABEL: 50} for row in make_increasing_series(9)]
    recent_null = [
        row | {LABEL: None} if row[LABEL] == 80 else row
        for row in make_increasing_series(9, 2)
    ]
    all_null = [row | {LABEL: None} for row in make_increasing_series(8, store_id=4)]
    usage_df = table(
        spark,
        "daily_usage",
        constant + recent_null + make_increasing_series(3, 3) + all_null,
    )
    expected_fallbacks = [
        (2, day(10), 360 / 7, 5, "recent_mean"),
        (3, day(4), 20, 2, "recent_mean"),
        (4, day(9), None, None, "no_usage"),
    ]
    forecasts_df = forecasting.forecast_next_day(
        usage_df, str(tmp_path), SMALL_MODEL_SETTINGS
    )
    assert to_sorted_tuples(forecasts_df, "*") == [
        (1, day(10), 50, 5, "model"),
        *expected_fallbacks,
    ]
    fallback_df = forecasting.forecast_next_day(
        usage_df.where("store_id > 1"), str(tmp_path)
    )
    assert to_sorted_tuples(fallback_df, "*") == expected_fallbacks


def test_training_reports_folds_and_saves_model(spark, tmp_path):
    usage_df = table(spark, "daily_usage", make_increasing_series(20))
    metrics_df = forecasting.train_model(usage_df, str(tmp_path), SMALL_MODEL_SETTINGS)
    assert to_sorted_tuples(
        metrics_df, "fold", "train_rows", "test_rows", "test_start", "test_end"
    ) == [(k, 4 + 2 * k, 2, day(11 + 2 * k), day(12 + 2 * k)) for k in range(5)]
    assert "2025-01-12: mean absolute error 15.00" in read_text_output(
        tmp_path / "backtest_report"
    )

    features_df = same_day_features(usage_df)
    saved_model = boosting.load_model(str(tmp_path))
    assert boosting.feature_names(saved_model) == list(FEATURES)
    refitted_model = boosting.fit_model(features_df, FEATURES, SMALL_MODEL_SETTINGS)
    assert_same_rows(
        boosting.score(saved_model, features_df),
        boosting.score(refitted_model, features_df),
    )
    with pytest.raises(ValueError, match="roll7"):
        boosting.score(saved_model, features_df.drop("roll7"))


def test_handles_series_too_short_for_test_split(spark, tmp_path):
    usage_df = table(spark, "daily_usage", make_increasing_series(7))
    output_dir = str(tmp_path)
    assert forecasting.train_model(usage_df, output_dir, SMALL_MODEL_SETTINGS).isEmpty()
    assert to_sorted_tuples(
        forecasting.predict(usage_df, output_dir, output_dir, day(1)), "prediction"
    ) == [(70,)]
    assert forecasting.predict_holdout(
        usage_df, output_dir, SMALL_MODEL_SETTINGS
    ).isEmpty()
    assert forecasting.tune_model(usage_df, output_dir).isEmpty()


def test_tuning_breaks_ties_with_simplest_model(spark, tmp_path):
    constant_df = table(
        spark, "daily_usage", [row | {LABEL: 50} for row in make_increasing_series(40)]
    )
    trials_df = forecasting.tune_model(
        constant_df, str(tmp_path), depths=(2, 1), tree_counts=(3, 2)
    )
    assert to_sorted_tuples(
        trials_df.where("is_best"), "max_depth", "n_trees", "mae"
    ) == [(1, 2, 0)]
    ensemble = boosting.load_model(str(tmp_path)).stages[-1]
    assert (ensemble.getMaxDepth(), ensemble.getNumTrees) == (1, 2)


def test_learns_step_function_in_narrow_sales_range(spark):
    rows = [
        {"total_sales": x, LABEL: 100 + 200 * (x >= 4025)} for x in range(3970, 4080)
    ]
    df = table(spark, "daily_usage", rows)
    model = boosting.fit_model(df, ["total_sales"], SMALL_MODEL_SETTINGS)
    assert mae(boosting.score(model, df).toPandas(), "prediction") == 0


def test_subsequent_trees_are_scaled_by_learning_rate(spark):
    df = spark.createDataFrame(
        [(1, 0.0), (2, 20.0), (3, 100.0)], f"x int, {LABEL} double"
    )
    model = boosting.fit_model(df, ["x"], BoostingSettings(n_trees=2, max_depth=1))
    # The first stump predicts 10, 10 and 100; the second fits -10, 5 and 5 to the residuals.
    predictions = to_sorted_tuples(boosting.score(model, df), "prediction")
    assert [value for (value,) in predictions] == pytest.approx([9, 10.5, 100.5])


def make_noisy_rows(spark, n_rows):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        {"a": rng.normal(size=n_rows), "b": rng.integers(0, 7, n_rows) / 1}
    )
    pdf[LABEL] = np.sin(2 * pdf["a"]) * pdf["b"] + rng.normal(size=n_rows)
    return pdf, spark.createDataFrame(pdf)


def test_multi_partition_histogram_boosting_matches_mllib(spark):
    pdf, df = make_noisy_rows(spark, 2000)
    columns = [pdf[name].to_numpy() for name in "ab"]
    edges = [binned_trees.bin_edges(column, 32) for column in columns]
    trees = binned_trees.boost(df.repartition(3), edges, n_trees=50, depth=2, rate=0.1)
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    gbt = GBTRegressor(
        labelCol=LABEL, maxIter=50, maxDepth=2, stepSize=0.05, maxBins=32
    )
    expected = [
        row.prediction
        for row in gbt.fit(assembled_df).transform(assembled_df).collect()
    ]
    assert sum(tree.predict(columns) for tree in trees) == pytest.approx(expected)


def test_permuted_column_is_uncorrelated_permutation(spark):
    df = table(spark, "daily_usage", make_increasing_series(300))
    pairs = to_sorted_tuples(
        evaluation.with_permuted_columns(df, [LABEL], 4, seed=1),
        LABEL,
        f"donor.{LABEL}",
    )
    original, permuted = zip(*pairs)
    assert sorted(permuted) == list(original)
    assert abs(np.corrcoef(original, permuted)[0, 1]) < 0.2


def brute_force_tree_predictions(x, residual, depth):
    """Return the fitted values of one regression tree built by exhaustive split search."""
    splits = [
        x[:, f] <= value for f in range(x.shape[1]) for value in np.unique(x[:, f])[:-1]
    ]
    fitted = np.full(len(x), residual.mean())
    if depth and splits:
        errors = [
            sum(residual[mask].var() * mask.sum() for mask in (s, ~s)) for s in splits
        ]
        left_mask = splits[np.argmin(errors)]
        for mask in (left_mask, ~left_mask):
            fitted[mask] = brute_force_tree_predictions(
                x[mask], residual[mask], depth - 1
            )
    return fitted


def test_small_trees_match_exhaustive_search():
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(size=40), rng.integers(0, 3, 40), np.ones(40)])
    y = 3 * x[:, 0] + x[:, 1] ** 2 + rng.normal(size=40)
    sizes = [1, 2, 17, 40]
    for size, model in zip(
        sizes, small_trees.fit_expanding_windows(x, y, sizes, 8, 3, 0.1)
    ):
        expected = np.full(size, y[:size].mean())
        for _ in range(8):
            expected += 0.1 * brute_force_tree_predictions(
                x[:size], y[:size] - expected, 3
            )
        assert model.predict(x[:size]) == pytest.approx(expected)


def test_small_trees_sort_features_only_once(monkeypatch):
    calls, original_argsort = [], np.argsort
    monkeypatch.setattr(
        np, "argsort", lambda *a, **k: calls.append(1) or original_argsort(*a, **k)
    )
    x = np.random.default_rng(3).normal(size=(60, 2))
    small_trees.fit_expanding_windows(x, x.sum(axis=1), [30, 60], 10, 3, 0.1)
    assert len(calls) == 1


def test_store_models_are_independent_and_saved_for_prediction(spark, tmp_path):
    other_stores = (
        make_increasing_series(12, store_id=2)
        + make_increasing_series(11, store_id=3)
        + make_increasing_series(2, 4)
    )
    usage_df = table(spark, "daily_usage", make_increasing_series(20) + other_stores)
    output_dir = str(tmp_path)
    single_store_metrics = records(
        forecasting.train_store_models(usage_df.where("store_id = 1"), output_dir)
    )
    metrics_df = forecasting.train_store_models(usage_df, output_dir)
    assert_same_rows(metrics_df.where("store_id = 1"), single_store_metrics)
    assert to_sorted_tuples(
        metrics_df.where("store_id != 1"), "store_id", "train_rows", "test_start"
    ) == [(2, 1 + k, day(8 + k)) for k in range(5)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/skipped_stores"), "store_id"
    ) == [(3,), (4,)]
    for row in records(
        forecasting.predict(usage_df, output_dir, output_dir, day(11), by_store=True)
    ):
        expected = None if row["store_id"] == 3 else pytest.approx(row[LABEL], abs=0.1)
        assert row["prediction"] == expected


def test_store_models_beat_lag_1_baseline(spark, tables, sample_features):
    metrics = demand.per_store_demand_models(spark, tables).toPandas()
    test_set = metrics.merge(sample_features).query(
        "test_start <= business_date <= test_end"
    )
    baseline_errors = (
        (test_set["lag_1"] - test_set[LABEL])
        .abs()
        .groupby([test_set["store_id"], test_set["fold"]])
    )
    assert len(test_set) == metrics["test_rows"].sum()
    assert (
        len(metrics)
        == folds.N_FOLDS * (sample_features.groupby("store_id").size() >= 6).sum()
    )
    assert metrics["mae"].mean() < baseline_errors.mean().mean() * 2 / 3


@pytest.fixture
def boosted_rows(monkeypatch):
    """Record the number of rows each fit passes to the histogram booster."""
    counts = []

    def boost_spy(df, *args):
        counts.append(df.count())
        return binned_trees.boost(df, *args)

    monkeypatch.setattr(boosting, "boost", boost_spy)
    return counts


def test_each_day_ahead_fold_trains_on_all_earlier_rows(spark, tmp_path, boosted_rows):
    usage_df = table(spark, "daily_usage", make_increasing_series(20))
    forecasting.backtest_day_ahead(usage_df, str(tmp_path), SMALL_MODEL_SETTINGS)
    assert sorted(boosted_rows) == [3, 5, 7, 9, 11]


def test_each_candidate_depth_trains_on_all_earlier_rows(spark, tmp_path, boosted_rows):
    usage_df = table(spark, "daily_usage", make_increasing_series(40))
    forecasting.tune_model(usage_df, str(tmp_path), depths=(1, 5), tree_counts=(2,))
    assert boosted_rows == [6, 6]


def test_next_day_forecast_trains_on_all_available_rows(spark, tmp_path, boosted_rows):
    usage_df = table(spark, "daily_usage", make_increasing_series(20))
    forecasting.forecast_next_day(usage_df, str(tmp_path), SMALL_MODEL_SETTINGS)
    assert boosted_rows == [13]


def test_scorecard_fits_model_once(spark, small_tables, tmp_path, boosted_rows):
    table_names = ("daily_usage", "projected_sales", "daily_sales")
    feeds = (read_table(spark, small_tables, name) for name in table_names)
    assert not scorecard.score_plans(
        *feeds, str(tmp_path), settings=SMALL_MODEL_SETTINGS
    ).isEmpty()
    assert len(boosted_rows) == 1


@pytest.fixture
def counted_rows(monkeypatch):
    """Record the number of rows each booster job aggregates into a histogram."""
    counts, original_reduce = [], RDD.reduce

    def reduce_spy(histograms, merge_fn):
        merged = original_reduce(histograms, merge_fn)
        counts.append(merged[0, 0].sum())
        return merged

    monkeypatch.setattr(RDD, "reduce", reduce_spy)
    return counts


def test_derived_histograms_give_same_trees_from_fewer_rows(
    spark, monkeypatch, counted_rows
):
    pdf, df = make_noisy_rows(spark, 400_000)
    edges = [binned_trees.bin_edges(pdf[name].to_numpy(), 32) for name in "ab"]
    derived_trees = binned_trees.boost(
        df.coalesce(2), edges, n_trees=12, depth=3, rate=0.1
    )
    assert np.mean(counted_rows) < len(pdf) / 2

    monkeypatch.setattr(binned_trees, "_MIN_ROWS_TO_DERIVE", np.inf)
    full_scan_trees = binned_trees.boost(
        df.coalesce(2), edges, n_trees=12, depth=3, rate=0.1
    )
    for tree, expected in zip(derived_trees, full_scan_trees, strict=True):
        assert tree.splits == expected.splits
        assert tree.values == pytest.approx(expected.values, abs=1e-10)


def test_tuning_does_not_refit_best_model_with_fewer_trees(
    spark, tmp_path, boosted_rows
):
    constant_df = table(
        spark, "daily_usage", [row | {LABEL: 50} for row in make_increasing_series(40)]
    )
    forecasting.tune_model(constant_df, str(tmp_path), depths=(1,), tree_counts=(2, 3))
    assert boosted_rows == [6]
    assert boosting.load_model(str(tmp_path)).stages[-1].getNumTrees == 2


def test_truncated_model_matches_fit_with_fewer_trees(spark):
    _, df = make_noisy_rows(spark, 200)
    full_model = boosting.fit_model(df, ["a", "b"], BoostingSettings(n_trees=5))
    (truncated,) = boosting.truncate_model(
        full_model, SMALL_MODEL_SETTINGS.n_trees
    ).stages
    (expected,) = boosting.fit_model(df, ["a", "b"], SMALL_MODEL_SETTINGS).stages
    for name in ("trees", "settings", "inputCols"):
        assert truncated.getOrDefault(name) == expected.getOrDefault(name)
    with pytest.raises(ValueError, match="from 1 to 5"):
        boosting.truncate_model(full_model, 6)


def test_next_day_features_limit_lookback_to_seven_rows_per_store(spark, monkeypatch):
    row_counts = []
    original_with_history = features.with_history

    def with_history_spy(df, lookback_rows):
        row_counts.append(df.count())
        return original_with_history(df, lookback_rows)

    monkeypatch.setattr(features, "with_history", with_history_spy)
    usage_df = table(
        spark,
        "daily_usage",
        make_increasing_series(40) + make_increasing_series(29, store_id=2)[::2],
    )
    actual = to_sorted_tuples(next_day_features(usage_df), *DAY_KEY, "lag_1", "roll7")
    assert actual == [(1, day(41), 400, 370), (2, day(30), 290, 230)]
    assert row_counts == [2 * (7 + 1)]


def test_large_scorecard_avoids_aggregating_all_rows_per_tree_level(
    spark, tmp_path, counted_rows
):
    n_stores, n_days = 2100, 175
    trays = weekday("business_date") + 1.0
    feed_df = spark.range(n_stores * n_days).select(
        col("id").alias("record_id"),
        (col("id") % n_stores).alias("store_id"),
        date_add(lit(day(1)), (col("id") / n_stores).cast("int")).alias(
            "business_date"
        ),
        lit(day(200)).alias("reported_at"),
        *(lit(550.0).alias(f"{shift}_projected_sales") for shift in ("am", "pm")),
    )
    feed_df = feed_df.withColumns(
        {
            "total_sales": lit(1100.0),
            LABEL: 12 * trays - 6,
            "bread_total_projection": trays - 1,
        }
    )
    scorecard_df = scorecard.score_plans(
        feed_df, feed_df, feed_df, str(tmp_path), settings=SMALL_MODEL_SETTINGS
    )
    metrics = to_sorted_tuples(
        scorecard_df,
        "n_days",
        "manager_short",
        "model_trays",
        "model_surplus",
        "model_short",
    )
    assert metrics == [(28, 28 * 6, 112, 28 * 6, 0)] * n_stores
    assert counted_rows[0] == n_stores * (n_days - 7 - 28)
    assert max(counted_rows[1:]) <= counted_rows[0] / 2


@pytest.mark.parametrize(("n_values", "most_ranked"), [(100_000, 40_000), (1, 100_000)])
def test_bin_edge_sampling_sorts_few_rows_and_matches_full_sort(
    spark, monkeypatch, n_values, most_ranked
):
    df = spark.range(100_000).select(
        (col("id") % n_values).alias("x"), lit(1.0).alias(LABEL)
    )
    expected_df = df.orderBy(
        xxhash64(lit(SMALL_MODEL_SETTINGS.seed), "x", LABEL)
    ).limit(SMALL_MODEL_SETTINGS.max_bins**2)
    sorted_row_counts = []
    sampled_values = []
    original_order_by = type(df).orderBy

    def order_by_spy(candidates_df, *sort_cols):
        sorted_row_counts.append(candidates_df.count())
        return original_order_by(candidates_df, *sort_cols)

    def bin_edges_spy(values, max_bins):
        sampled_values.extend(values)
        return binned_trees.bin_edges(values, max_bins)

    monkeypatch.setattr(type(df), "orderBy", order_by_spy)
    monkeypatch.setattr(boosting, "bin_edges", bin_edges_spy)
    boosting.fit_model(df, ["x"], SMALL_MODEL_SETTINGS)
    assert sampled_values == [row.x for row in expected_df.collect()]
    assert sorted_row_counts[0] < 40_000
    assert sum(sorted_row_counts) <= most_ranked


def test_task_count_above_core_count_rounds_up_to_multiple_of_cores():
    row_counts_in_millions = (1, 9, 48, 53, 97)
    assert [
        boosting._task_count(n * 10**6, cores=12) for n in row_counts_in_millions
    ] == [1, 6, 12, 24, 36]

"""Tests for statistical estimates with no exact SQL equivalent, checked against brute force."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_same_rows, records, run_sql
from traywise.operators.bootstrap import count_block_draws, mean_intervals
from traywise.plans import policies, waste
from traywise.plans.catalog import load_sql
from traywise.runtime import create_local_dataframe


def assert_bootstrap_bounds(interval, values):
    means = np.random.default_rng(0).choice(values, (40_000, len(values))).mean(axis=1)
    p1, p5, p95, p99 = np.quantile(means, [0.01, 0.05, 0.95, 0.99])
    assert p1 - 1e-9 <= interval["ci_low"] <= p5 + 1e-9
    assert p95 - 1e-9 <= interval["ci_high"] <= p99 + 1e-9


@pytest.mark.parametrize("size", [1, 3, 40, 700])
def test_replicate_sample_size_equals_group_size(size):
    draw_counts = [
        count_block_draws(block, size, 16, 2_000) for block in range(-(-size // 16))
    ]
    assert (sum(draw_counts) == size).all()
    assert draw_counts[-1].mean() == pytest.approx((size - 1) % 16 + 1, rel=0.05)


@pytest.mark.parametrize("block_members", [16, 10_000])
def test_bootstrap_for_tiny_skewed_and_large_groups(spark, block_members):
    rng = np.random.default_rng(1)
    groups = {
        "one": [4.25],
        "two": [1.0, 5.0],
        None: [0.0, 1.0, 10.0],
        "skewed": rng.lognormal(0, 2, 40).tolist(),
        "large": [*rng.normal(0, 1, 700), 400.0],
    }
    rows = [
        (name, n, x) for name, values in groups.items() for n, x in enumerate(values)
    ]
    df = create_local_dataframe(spark, rows, "market string, store bigint, x double")
    compute_intervals = partial(mean_intervals, block_members=block_members)
    intervals = records(compute_intervals(df, "market", "store", "x"))
    assert len(intervals) == len(groups)
    for interval in intervals:
        values = groups[interval["market"]]
        assert (interval["size"], interval["mean"]) == pytest.approx(
            (len(values), np.mean(values))
        )
        assert_bootstrap_bounds(interval, values)
    assert_same_rows(
        compute_intervals(df.repartition(5), "market", "store", "x"), intervals
    )


@pytest.mark.parametrize("data", ["messy", "tables"])
def test_policy_difference_intervals(spark, request, data):
    data_dir = request.getfixturevalue(data)
    diffs_by_market = defaultdict(list)
    for store in run_sql(load_sql("store_miss_differences"), data_dir):
        diffs_by_market[store["market"]].append(store["difference"])
    intervals = records(policies.policy_difference_interval(spark, data_dir))
    store_counts = {
        market: len(differences) for market, differences in diffs_by_market.items()
    }
    assert {
        interval["market"]: interval["n_stores"] for interval in intervals
    } == store_counts
    for interval in intervals:
        assert interval["mean_difference"] == pytest.approx(
            np.mean(diffs_by_market[interval["market"]])
        )
        assert_bootstrap_bounds(interval, sorted(diffs_by_market[interval["market"]]))


@pytest.mark.parametrize("data", ["messy", "tables"])
def test_store_effects_match_full_ridge_regression(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reports = pd.DataFrame(run_sql(load_sql("current_reports"), data_dir))
    expected = []
    for item, group in reports.query(
        "actual_usage > 0 and theoretical_usage > 0"
    ).groupby("item"):
        ratio = group["actual_usage"] / group["theoretical_usage"]
        store_dummies = pd.get_dummies(group["store_id"])
        week_dummies = pd.get_dummies(group["report_year"] * 100 + group["week_no"])
        design = np.hstack([store_dummies, week_dummies]).astype(float)
        regularized_gram = design.T @ design + np.eye(design.shape[1])
        effects = np.linalg.solve(regularized_gram, design.T @ (ratio - ratio.mean()))
        expected += [
            {
                "item": item,
                "store_id": store,
                "n_weeks": store_dummies[store].sum(),
                "raw_ratio": ratio[store_dummies[store]].mean(),
                "adjusted_ratio": ratio.mean() + effect,
            }
            for store, effect in zip(store_dummies.columns, effects)
        ]
    assert_same_rows(waste.adjusted_store_waste(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["messy", "tables"])
def test_waste_quantiles_are_observed_costs_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    costs_by_group = defaultdict(list)
    for report in run_sql(load_sql("current_reports"), data_dir):
        if report["usage_variance_usd"] is not None:
            for period in ((report["report_year"], report["week_no"]), (None, None)):
                costs_by_group[report["item"], *period].append(
                    -report["usage_variance_usd"]
                )
    quantiles = records(waste.approx_waste_quantiles(spark, data_dir))
    assert len(quantiles) == len(costs_by_group)
    for row in quantiles:
        costs, n = (
            sorted(costs_by_group[row["item"], row["report_year"], row["week_no"]]),
            row["n_reports"],
        )
        assert n == len(costs)
        for name, q in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
            within_tolerance = [
                c
                for rank, c in enumerate(costs, 1)
                if abs(rank - q * n) <= 0.005 * n + 1
            ]
            assert row[name] in within_tolerance

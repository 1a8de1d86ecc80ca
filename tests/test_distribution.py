"""Tests that the code paths for skewed keys and long lists match the default paths."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from traywise.operators import distribution, feeds, waste
from traywise.plans.catalog import load_sql
from traywise.runtime import create_local_dataframe
from traywise.sources.tables import read_table


@pytest.mark.parametrize("split", [False, True])
def test_running_sums_and_lags_match_reference_loop(spark, split):
    rng = Random(5)
    groups = rng.choices(["hot", None, "a", "b"], [60, 30, 5, 1], k=400)
    rows = [
        (group, position, rng.choice([None, 1, 7]))
        for position, group in enumerate(groups)
    ]
    expected, totals, last_values = [], {}, {}
    for group, position, value in reversed(rows):
        expected.append((position, totals.get(group, 0), last_values.get(group)))
        totals[group], last_values[group] = totals.get(group, 0) + (value or 0), value

    result_df = distribution.with_running_sums_and_lags(
        create_local_dataframe(spark, rows, "key string, position int, value int"),
        ["key"],
        [desc("position")],
        split=split,
        sums={"total": col("value")},
        previous={"before": col("value")},
    )
    assert to_sorted_tuples(result_df, "position", "total", "before") == sorted(
        expected
    )


def test_detects_oversized_groups(spark):
    df = create_local_dataframe(spark, [(1,), (1,), (1,), (2,)], "key int")
    assert distribution.has_oversized_group(df, ["key"], limit=2)
    assert not distribution.has_oversized_group(df, ["key"], limit=3)


def count_in_small_tasks(df, task_rows):
    return distribution.aggregate_in_bounded_tasks(
        df, ["key"], lambda subset_df: subset_df.groupBy("key").count(), task_rows
    )


@pytest.mark.parametrize("task_rows", [10, 1_000])
@pytest.mark.parametrize(
    "keys", [[], [None], [*[None] * 40, *["hot"] * 50, "", "a", "a", "b"]]
)
def test_bounded_aggregation_handles_null_duplicate_and_skewed_keys(
    spark, keys, task_rows
):
    df = create_local_dataframe(spark, [(key,) for key in keys], "key string")
    expected = [{"key": key, "count": count} for key, count in Counter(keys).items()]
    assert_same_rows(count_in_small_tasks(df, task_rows), expected)


@pytest.mark.parametrize(
    ("n_rows", "splits", "tasks"),
    [(15_000, 4, 150), (30_000, 4, 200), (30_000, 120, 300), (200_000, 4, 2_000)],
)
def test_partition_count_scales_with_row_count(spark, n_rows, splits, tasks):
    counts_df = count_in_small_tasks(
        spark.range(0, n_rows, 1, splits).toDF("key"), task_rows=100
    )
    assert counts_df.rdd.getNumPartitions() == max(
        tasks, spark.sparkContext.defaultParallelism
    )


def test_skewed_key_is_aggregated_map_side(spark):
    def max_rows_per_partition(subset_df):
        partition_counts_df = subset_df.groupBy("key", spark_partition_id()).count()
        return partition_counts_df.groupBy("key").agg(F.max("count").alias("most"))

    skewed_key = when(col("id") % 5 == 0, 0).otherwise(col("id"))
    df = spark.range(0, 5_000, 1, 10).select(skewed_key.alias("key"))
    aggregated_df = distribution.aggregate_in_bounded_tasks(
        df, ["key"], max_rows_per_partition, task_rows=500
    )
    assert max(to_sorted_tuples(aggregated_df, "most")) == (100,)


@pytest.mark.parametrize("n_options", [0, 3, 4])
def test_cross_join_options_handles_short_and_long_lists(spark, n_options):
    option_rows = [(0.1 + 0.2, 'é"'), (None, ""), (1e-300, "b"), (2.0, None)][
        :n_options
    ]
    options_df = create_local_dataframe(spark, option_rows, "cover double, name string")
    joined_df = distribution.cross_join_options(
        spark.range(20), options_df, max_inline=3
    )
    expected = [
        {"id": n, "cover": c, "name": name}
        for n in range(20)
        for c, name in option_rows
    ]
    assert_same_rows(joined_df, expected)


def test_peer_benchmark_handles_oversized_district(spark, messy):
    reports_df = feeds.current_reports(
        read_table(spark, messy, "weekly_usage"), "actual_upk"
    )
    directory_df = read_table(spark, messy, "store_directory")
    benchmark_df = waste.benchmark_against_peers(
        reports_df, directory_df, max_district_stores=1
    )
    assert_same_rows(benchmark_df, run_sql(load_sql("upk_peer_benchmark"), messy))

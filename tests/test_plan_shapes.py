"""Tests for the physical plan properties that determine whether the queries scale."""

from __future__ import annotations

import inspect
import io
import re
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql.functions import col, rand, spark_partition_id, when

from tests.comparing import assert_same_rows
from traywise.jobs import handoffs, scorecard
from traywise.models.boosting import BoostingSettings
from traywise.operators import efficiency, summaries
from traywise.operators.distribution import (
    MAX_GROUP_ROWS,
    semi_join_skewed,
    repartition_small_input,
)
from traywise.plans.catalog import all_queries
from traywise.sources.datasets import read_dataset
from traywise.sources.outputs import write_csv, write_table
from traywise.sources.tables import read_table

# Exclude queries that write output or fit a model: their plans only read the materialized result.
LAZY_QUERIES = [
    name
    for name, query in all_queries().items()
    if "output_dir" not in inspect.signature(query).parameters
    and name not in ("demand_feature_importance", "store_demand_segments")
]
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def settings(spark, values):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_queries_avoid_cross_joins_and_row_wise_python_udfs(spark, small_tables, name):
    plan = get_query_plan(all_queries()[name](spark, small_tables))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables):
    plan = get_query_plan(all_queries()["efficiency_correlations"](spark, small_tables))
    assert "GreaterThanOrEqual(business_date,2025-01-01)" in plan
    assert "EqualTo(item,Sub Roll)" in plan
    assert not re.search("ReadSchema.*(sheet|file_name|actual_upk)", plan)


def count_scans_and_shuffles(spark, df) -> tuple[int, int]:
    """Run ``df`` with auto-broadcast disabled and count the final plan's scans and shuffles."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df.collect()
        final_plan = get_query_plan(df).split("== Initial Plan ==")[0]
    return len(re.findall("Scan parquet", final_plan)), len(
        re.findall(r"- Exchange \(", final_plan)
    )


def test_plan_efficiency_scans_each_feed_once(spark, small_tables):
    feeds = [
        read_table(spark, small_tables, name)
        for name in ("daily_sales", "weekly_usage")
    ]
    assert count_scans_and_shuffles(spark, efficiency.plan_efficiency(*feeds)) == (2, 6)


def test_enrich_daily_sales_scans_planners_once(spark, small_tables):
    enriched_df = all_queries()["enrich_daily_sales"](spark, small_tables)
    assert count_scans_and_shuffles(spark, enriched_df) == (1, 3)


def get_pre_shuffle_plans(df, column: str) -> list[str]:
    """Return the plan fragment between each scan that reads ``column`` and its shuffle."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    stages = stdout.getvalue().split("- Exchange ")
    scans = (
        re.search(rf"FileScan parquet \[[^\]]*\b{column}#", stage) for stage in stages
    )
    return [scan.string[: scan.start()] for scan in scans if scan]


def test_consolidation_has_no_aggregate_or_sort_before_shuffle(
    spark, small_tables, monkeypatch
):
    monkeypatch.setattr(handoffs, "write_table", lambda df, path: df)
    usage_df = all_queries()["consolidate_weekly_usage"](spark, small_tables)
    for column in ("col_no", "record_id"):
        [fragment] = get_pre_shuffle_plans(usage_df, column)
        assert not re.search("Aggregate|Sort", fragment)


def test_cell_parsing_has_no_aggregate_or_sort_before_shuffle(spark, small_tables):
    parsed_df = all_queries()["parse_cell_values"](spark, small_tables)
    report_fragment, planner_fragment = get_pre_shuffle_plans(parsed_df, "col_no")
    assert not re.search("Aggregate|Sort", report_fragment + planner_fragment)


@pytest.fixture
def score_plans(spark, small_tables, tmp_path_factory, monkeypatch):
    """Return a function that builds the scorecard for a usage feed.

    The function also returns the scan and shuffle counts of the model's feature query.
    """
    plan_dfs = [
        read_table(spark, small_tables, name)
        for name in ("projected_sales", "daily_sales")
    ]
    recorded_counts = []

    def write_table_spy(df, path):
        if path.endswith("planning_features"):
            recorded_counts.append(count_scans_and_shuffles(spark, df))
        return write_table(df, path)

    def score(usage_df):
        output_dir = str(tmp_path_factory.mktemp("card"))
        fast_settings = BoostingSettings(n_trees=2)
        return (
            scorecard.score_plans(
                usage_df, *plan_dfs, output_dir, settings=fast_settings
            ),
            recorded_counts.pop(),
        )

    monkeypatch.setattr(scorecard, "write_table", write_table_spy)
    return score


def test_scorecard_features_shuffle_each_feed_once(spark, small_tables, score_plans):
    _, counts = score_plans(read_table(spark, small_tables, "daily_usage"))
    assert counts == (2, 2)


def test_hot_key_is_deduplicated_before_shuffle_by_store(
    spark, small_tables, score_plans
):
    usage_df = read_table(spark, small_tables, "daily_usage")
    duplicates_df = (
        usage_df.filter("record_id = 1")
        .crossJoin(spark.range(MAX_GROUP_ROWS))
        .drop("id")
    )
    scorecard_df, (_, n_shuffles) = score_plans(usage_df.union(duplicates_df))
    assert n_shuffles == 3
    assert_same_rows(scorecard_df, score_plans(usage_df)[0])


def test_large_csv_is_split_unless_it_has_free_text(spark, tmp_path):
    def count_partitions(header, line):
        (tmp_path / header).write_text(f"{header}\n" + f"{line}\n" * 2_000)
        df = read_dataset(
            spark, str(tmp_path / header), "csv", "total_sales double, item string"
        )
        assert df.count() == 2_000
        return df.rdd.getNumPartitions()

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert (
            count_partitions("total_sales", "1234.5")
            > 1
            == count_partitions("item", '"Sub\nRoll"')
        )


def test_submission_calendar_prunes_file_bytes_column(spark, small_tables):
    calendar_df = all_queries()["report_submission_calendar"](spark, small_tables)
    assert "file_bytes" not in get_query_plan(calendar_df)


def make_skewed_reports(spark):
    """Build reports in which a single store-week key holds a third of all rows."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 2_000)
    return spark.range(0, 90_000, numPartitions=8).select(
        (key / 40).cast("bigint").alias("store_id"),
        (key % 40).cast("int").alias("week_no"),
        rand(1).alias("actual_usage"),
    )


def test_report_to_plan_join_splits_skewed_week(spark):
    reports_df = make_skewed_reports(spark)
    joined_df = efficiency.join_reports_to_plans(
        reports_df.groupBy("store_id", "week_no").count(), reports_df
    )
    skew_conf = {
        **AGGRESSIVE_SKEW_JOIN_CONF,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_conf):
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in get_query_plan(joined_df)


def test_semi_join_splits_skewed_store(spark):
    reports_df = make_skewed_reports(spark)
    joined_df = semi_join_skewed(reports_df, reports_df.select("store_id"))
    skew_conf = {
        **AGGRESSIVE_SKEW_JOIN_CONF,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_conf):
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in get_query_plan(joined_df)


def test_skewed_week_is_written_by_multiple_tasks(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_csv(make_skewed_reports(spark), str(tmp_path / "weeks"), ["week_no"])
    row_counts = [
        len(path.read_text().splitlines()) - 1 for path in tmp_path.glob("weeks/*.csv")
    ]
    assert sum(row_counts) == 90_000
    assert max(row_counts) < 20_000


def test_single_row_group_is_repartitioned_across_cores(spark, tables):
    with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        repartitioned_df = repartition_small_input(
            read_table(spark, tables, "workbook_files"), "file_id"
        )
        non_empty_partitions = (
            repartitioned_df.select(spark_partition_id()).distinct().count()
        )
    assert non_empty_partitions >= min(spark.sparkContext.defaultParallelism, 8)


def test_correlation_matrix_splits_skewed_store_before_aggregating(spark):
    matrix_df = summaries.correlation_matrix(
        make_skewed_reports(spark), ["actual_usage", "week_no"]
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        assert len(matrix_df.collect()) == 50 * 4
        assert "skewed" in get_query_plan(matrix_df)

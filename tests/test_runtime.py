"""Tests for checkpoint directories, concurrent actions and temporary Spark settings."""

from __future__ import annotations

from contextlib import ExitStack
from unittest.mock import MagicMock

import pytest

from traywise import runtime


def make_session(master, checkpoint_dir):
    spark = MagicMock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_run_paths_are_unique_and_under_checkpoint_dir(spark):
    run_paths = {runtime.make_run_path(spark, "job") for _ in range(2)}
    assert len(run_paths) == 2
    assert all(
        path.startswith(spark.conf.get("spark.checkpoint.dir")) for path in run_paths
    )


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///shared")
    assert runtime.get_shared_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_session("yarn", None))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(spark, spark.range(3).count, lambda: "done") == [
        3,
        "done",
    ]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_setting_is_restored_after_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    original = spark.conf.get(conf_key)
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(runtime.setting(spark, conf_key, "7"))
    first.close()
    assert spark.conf.get(conf_key) == "7"
    second.close()
    assert spark.conf.get(conf_key) == original

"""Tests for interrupting and resuming the end-to-end workflow."""

from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows, records
from traywise.jobs.extraction import build_items_df
from traywise.jobs.workflow import STAGE_INPUTS, Workflow, WorkflowError
from traywise.models.boosting import BoostingSettings, feature_names, load_model
from traywise.operators.features import FEATURES
from traywise.plans import workbooks
from traywise.sources.tables import read_table


@pytest.fixture
def workflow_in(spark, small_tables, tmp_path):
    def build_workflow(name, items=None):
        uploads = read_table(spark, small_tables, "workbook_files")
        items = items or read_table(spark, small_tables, "tracked_items")
        return Workflow(
            uploads, items, str(tmp_path / name), settings=BoostingSettings(n_trees=2)
        )

    return build_workflow


def break_down(self):
    raise OSError("disk full")


def test_resumed_run_matches_clean_run(workflow_in, tmp_path, monkeypatch):
    def get_marker_mtimes():
        markers = tmp_path.glob("resumed/stages/*/_SUCCESS")
        return {marker.parent.name: marker.stat().st_mtime_ns for marker in markers}

    expected = records(workflow_in("clean").run())
    workflow = workflow_in("resumed")
    assert len(expected) == 6
    with monkeypatch.context() as patch, pytest.raises(
        WorkflowError, match="daily_sales"
    ):
        patch.setattr(Workflow, "daily_sales", break_down)
        workflow.run()
    failed_mtimes = get_marker_mtimes()
    assert set(failed_mtimes) == {"decoded_workbooks", "weekly_usage", "scenarios"}

    # Simulate partial output left by an interrupted write.
    (tmp_path / "resumed/stages/daily_sales").mkdir()
    (tmp_path / "resumed/stages/daily_sales/part-0.parquet").write_bytes(b"PAR1")
    with pytest.raises(WorkflowError):
        workflow.output("daily_sales")
    assert_same_rows(workflow.run(), expected)
    resumed_mtimes = get_marker_mtimes()
    assert (
        set(resumed_mtimes) == set(STAGE_INPUTS)
        and failed_mtimes.items() <= resumed_mtimes.items()
    )

    assert_same_rows(workflow.run(), expected)
    assert get_marker_mtimes() == resumed_mtimes
    assert feature_names(load_model(workflow.work_dir)) == list(FEATURES)


def test_interrupted_redo_invalidates_stale_stages(workflow_in, monkeypatch):
    initial_counts = {
        row["stage"]: row["n_rows"] for row in records(workflow_in("run").run())
    }
    filtered_workflow = workflow_in(
        "run", workflow_in("run").items.filter("item != 'Sub Roll'")
    )
    with monkeypatch.context() as patch, pytest.raises(
        WorkflowError, match="daily_usage"
    ):
        patch.setattr(Workflow, "daily_usage", break_down)
        filtered_workflow.run(redo=["weekly_usage"])
    assert [s for s in STAGE_INPUTS if not filtered_workflow.is_finished(s)] == [
        "daily_usage",
        "model",
    ]

    rerun_counts = {
        row["stage"]: row["n_rows"] for row in records(filtered_workflow.run())
    }
    assert rerun_counts["daily_sales"] == initial_counts["daily_sales"]
    assert (
        rerun_counts["efficiency"]
        == rerun_counts["model"]
        == 0
        < initial_counts["model"]
    )


def test_stages_match_standalone_jobs_when_bread_item_is_untracked(
    spark, small_tables, workflow_in
):
    workflow = workflow_in("run", build_items_df(spark, ["Mini Roll"]))
    totals = {row["stage"]: row for row in records(workflow.run())}
    assert (totals["model"]["n_rows"], totals["model"]["control_total"]) == (0, 0)
    scenarios = workbooks.tray_policy_comparison(spark, small_tables)
    assert_same_rows(workflow.output("scenarios"), scenarios)
    daily_sales = workbooks.extract_daily_sales(spark, small_tables)
    assert_same_rows(workflow.output("daily_sales"), daily_sales)
    difference = sum(row["difference_300_minus_275"] for row in records(scenarios))
    assert totals["scenarios"]["control_total"] == difference

"""Resumable workflow that runs all stages from raw workbooks to the saved demand model.

Each stage writes the Parquet table ``stages/<name>``, which downstream stages read. A stage is
finished only if Spark has marked its table as complete and none of its inputs is newer. New
uploads and changed settings are not detected: pass the first affected stage in ``redo``.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from contextlib import nullcontext
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from traywise.domain import PLANNED_ITEM, Horizon, TrayScenarios
from traywise.functions.numbers import sum_or_zero
from traywise.jobs import analysis, extraction, forecasting
from traywise.models.boosting import BoostingSettings
from traywise.operators.efficiency import filter_item_reports, plan_efficiency
from traywise.operators.features import LABEL, same_day_features
from traywise.operators.scenarios import headline_column
from traywise.runtime import checkpoint
from traywise.sources import paths
from traywise.sources.outputs import write_table
from traywise.sources.tables import small_parquet_batches
from traywise.sources.workbooks import PLANNER_FOLDER, REPORT_FOLDER, decode_workbooks

log = logging.getLogger(__name__)

# Stages in execution order, each mapped to its upstream dependencies.
STAGE_INPUTS = {
    "decoded_workbooks": (),
    "weekly_usage": ("decoded_workbooks",),
    "daily_sales": ("decoded_workbooks",),
    "efficiency": ("weekly_usage", "daily_sales"),
    "scenarios": ("decoded_workbooks", "weekly_usage"),
    "daily_usage": ("weekly_usage", "daily_sales"),
    "model": ("daily_usage",),
}


class WorkflowError(RuntimeError):
    """Raised when stages failed or are unfinished. A rerun resumes with the unfinished stages."""


@dataclass(frozen=True)
class Workflow:
    """A single workflow run. Each stage is computed by the method of the same name."""

    uploads: DataFrame
    items: DataFrame
    work_dir: str
    planned_item: str = PLANNED_ITEM
    horizon: Horizon = Horizon()
    rules: TrayScenarios = TrayScenarios()
    settings: BoostingSettings = BoostingSettings()

    def run(self, redo: Collection[str] = ()) -> DataFrame:
        """Run unfinished and ``redo`` stages and their dependents; return the control totals."""
        blocked, failures = set(), {}
        for stage, inputs in STAGE_INPUTS.items():
            if blocked.intersection(inputs):
                log.warning("Stage %s cannot run without its inputs", stage)
                blocked.add(stage)
            elif stage not in redo and self.is_finished(stage):
                log.info("Stage %s is already finished", stage)
            else:
                try:
                    self._write(stage)
                except Exception as error:
                    log.exception("Stage %s failed", stage)
                    failures[stage] = error
                    blocked.add(stage)
        if failures:
            first_error = next(iter(failures.values()))
            raise WorkflowError(
                f"Failed stages: {', '.join(failures)}"
            ) from first_error
        return self.control_totals()

    def is_finished(self, stage: str) -> bool:
        """Return whether a stage's table is fully written and up to date with its inputs."""
        spark = self.uploads.sparkSession
        if not paths.is_complete(spark, self._table(stage)):
            return False
        completed_at = paths.get_completion_time_ms(spark, self._table(stage))
        return all(
            self.is_finished(upstream)
            and paths.get_completion_time_ms(spark, self._table(upstream))
            <= completed_at
            for upstream in STAGE_INPUTS[stage]
        )

    def output(self, stage: str) -> DataFrame:
        """Read the output table of a finished stage."""
        if not self.is_finished(stage):
            raise WorkflowError(f"Stage {stage} has not finished")
        return self.uploads.sparkSession.read.parquet(self._table(stage))

    def control_totals(self) -> DataFrame:
        """Return each result's row count, store count and control total, for comparing runs."""
        control_columns = {
            "weekly_usage": "actual_usage",
            "daily_sales": "total_sales",
            "efficiency": "projected_breads",
            "scenarios": headline_column(self.rules),
            "daily_usage": LABEL,
            "model": LABEL,
        }
        totals = [
            self.output(stage).agg(
                lit(stage).alias("stage"),
                count("*").alias("n_rows"),
                count_distinct("store_id").alias("n_stores"),
                sum_or_zero(col(column).cast("double")).alias("control_total"),
            )
            for stage, column in control_columns.items()
        ]
        return reduce(DataFrame.union, totals)

    def decoded_workbooks(self) -> DataFrame:
        workbooks = extraction.select_workbooks(
            self.uploads, REPORT_FOLDER, PLANNER_FOLDER
        )
        return decode_workbooks(workbooks)

    def weekly_usage(self) -> DataFrame:
        usage = checkpoint(
            extraction.parse_weekly_usage(self.output("decoded_workbooks"), self.items)
        )
        extraction.require_non_empty(usage, "tracked item")
        return usage

    def daily_sales(self) -> DataFrame:
        decoded = self.output("decoded_workbooks")
        sales = checkpoint(
            extraction.parse_daily_sales(decoded, self.horizon.start.year)
        )
        extraction.require_non_empty(sales, "week of sales")
        return sales

    def efficiency(self) -> DataFrame:
        sales = self.output("daily_sales")
        usage = self.output("weekly_usage")
        return plan_efficiency(
            sales, usage, self.planned_item, self.horizon, self.rules.tray_size
        )

    def scenarios(self) -> DataFrame:
        decoded = self.output("decoded_workbooks")
        usage = self.output("weekly_usage")
        if self.items.filter(col("item") == self.planned_item).isEmpty():
            planned_items = extraction.build_items_df(
                decoded.sparkSession, [self.planned_item]
            )
            usage = extraction.parse_weekly_usage(decoded, planned_items)
        reports = filter_item_reports(usage, self.planned_item)
        return analysis.evaluate_scenarios(decoded, reports, self.rules, self.horizon)

    def daily_usage(self) -> DataFrame:
        sales = self.output("daily_sales")
        usage = self.output("weekly_usage")
        return analysis.compute_daily_usage(sales, usage, self.planned_item)

    def model(self) -> DataFrame:
        """Save the model and return its training rows, whose later write marks both as complete."""
        features = checkpoint(same_day_features(self.output("daily_usage")))
        forecasting.fit_and_save(features, self.work_dir, self.settings)
        return features

    def _write(self, stage: str) -> None:
        is_root_stage = not STAGE_INPUTS[stage]
        with (
            small_parquet_batches(self.uploads.sparkSession)
            if is_root_stage
            else nullcontext()
        ):
            write_table(getattr(self, stage)(), self._table(stage))

    def _table(self, stage: str) -> str:
        return f"{self.work_dir}/stages/{stage}"

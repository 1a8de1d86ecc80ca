"""Bread planning, waste analysis and demand forecasting jobs."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from traywise.domain import PLAN_YEAR, PLANNED_ITEM, TRAY_SIZE, Horizon, TrayScenarios
from traywise.incremental import efficiency as stored_efficiency
from traywise.incremental.daily_sales import CurrentDailySales
from traywise.incremental.report_history import ReportHistory
from traywise.jobs import analysis, extraction, forecasting, handoffs
from traywise.jobs.workflow import STAGE_INPUTS, Workflow
from traywise.models.boosting import BoostingSettings
from traywise.models.week_ahead import HISTORY_DAYS
from traywise.plans.catalog import all_queries
from traywise.runtime import build_session
from traywise.sources.csv_files import DAILY_SALES_CSV, WEEKLY_USAGE_CSV
from traywise.sources.datasets import read_dataset
from traywise.sources.folders import (
    read_csv_folder,
    read_store_workbooks,
    read_workbook_folder,
)
from traywise.sources.outputs import write_table
from traywise.sources.tables import SCHEMAS
from traywise.sources.workbooks import PLANNER_FOLDER, REPORT_FOLDER

_CSV_LAYOUTS = {layout.kind: layout for layout in (DAILY_SALES_CSV, WEEKLY_USAGE_CSV)}


def extract_weekly_usage(spark: SparkSession, args: Namespace) -> None:
    """Extract a usage table from the stores' weekly report workbooks."""
    uploads_df = _load_uploads(spark, args, REPORT_FOLDER)
    extraction.extract_weekly_usage(
        uploads_df, extraction.build_items_df(spark, args.items), args.output
    )


def extract_daily_sales(spark: SparkSession, args: Namespace) -> None:
    """Extract daily sales and planned trays from the stores' planning workbooks."""
    uploads_df = _load_uploads(spark, args, PLANNER_FOLDER)
    extraction.extract_daily_sales(uploads_df, args.output, args.year)


def decode_cells(spark: SparkSession, args: Namespace) -> None:
    """Decode all workbooks and write their cells to a single table."""
    extraction.store_cells(_load_uploads(spark, args), args.output)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Report the extraction status of every uploaded file."""
    uploads_df = _load_uploads(spark, args)
    items_df = extraction.build_items_df(spark, args.items)
    status_df = extraction.audit_uploads(uploads_df, items_df, args.output, args.year)
    status_df.groupBy("status").count().show()


def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load the stores' CSV files of one kind into a typed table and quarantine invalid lines."""
    files_df = read_csv_folder(spark, args.csv_dir, args.kind)
    lines_df = handoffs.load_csv_files(files_df, _CSV_LAYOUTS[args.kind], args.output)
    lines_df.groupBy("status", "reason").count().show()


def efficiency(spark: SparkSession, args: Namespace) -> None:
    """Compare planned bread with weekly usage and write per-store reports."""
    sales_df = _load_dataset(spark, args, "daily_sales")
    usage_df = _load_dataset(spark, args, "weekly_usage")
    comparison_df = analysis.analyze_efficiency(
        sales_df, usage_df, args.output, args.item, _build_horizon(args), args.tray_size
    )
    analysis.write_efficiency_reports(comparison_df, args.output)


def efficiency_from_csv(spark: SparkSession, args: Namespace) -> None:
    """Compare planned bread with weekly usage, reading two folders of raw store CSV files."""
    sales_files_df = read_csv_folder(spark, args.daily_sales, "daily_sales")
    files_df = sales_files_df.unionByName(
        read_csv_folder(spark, args.weekly_usage, "weekly_usage")
    )
    analysis.analyze_efficiency_from_csv(
        files_df, args.output, _build_horizon(args), args.tray_size
    )


def compare_trays(spark: SparkSession, args: Namespace) -> None:
    """Recompute the weekly plans for several tray values and compare each with usage."""
    uploads_df = _load_uploads(spark, args, REPORT_FOLDER, PLANNER_FOLDER)
    analysis.compare_tray_values(
        uploads_df, args.output, _build_scenarios(args), args.item, _build_horizon(args)
    )


def estimate_usage(spark: SparkSession, args: Namespace) -> None:
    """Allocate weekly usage to days, as input for the demand model."""
    sales_df = _load_dataset(spark, args, "daily_sales")
    usage_df = _load_dataset(spark, args, "weekly_usage")
    analysis.estimate_daily_usage(sales_df, usage_df, args.output, args.item)


def train(spark: SparkSession, args: Namespace) -> None:
    """Backtest the demand model, refit it on the full dataset and save it."""
    train_fn = (
        forecasting.train_store_models if args.per_store else forecasting.train_model
    )
    train_fn(
        _load_dataset(spark, args, "daily_usage"),
        args.model_dir,
        _build_boosting_settings(args),
    )


def tune(spark: SparkSession, args: Namespace) -> None:
    """Tune tree depth and count, validating on the last 28 days, and save the best model."""
    usage_df = _load_dataset(spark, args, "daily_usage")
    forecasting.tune_model(
        usage_df, args.model_dir, args.depths, args.tree_counts
    ).show()


def predict(spark: SparkSession, args: Namespace) -> None:
    """Predict daily usage, in breads and trays, with a saved demand model."""
    usage_df = _load_dataset(spark, args, "daily_usage")
    forecasting.predict(
        usage_df,
        args.model_dir,
        args.output,
        args.start,
        args.tray_size,
        args.per_store,
    )


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast each store's usage for the next day and the next week."""
    usage_df = _load_dataset(spark, args, "daily_usage")
    forecasting.forecast_next_day(
        usage_df, args.output, _build_boosting_settings(args), args.tray_size
    )
    forecasting.forecast_next_week(usage_df, args.output, args.history_days)


def plan_trays(spark: SparkSession, args: Namespace) -> None:
    """Plan next week's trays from sales projections at a 90 percent service level."""
    feeds = _load_dataset(spark, args, "projected_sales"), _load_dataset(
        spark, args, "daily_usage"
    )
    forecasting.plan_next_week(*feeds, args.output, _build_scenarios(args))


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the full pipeline, from workbook extraction to model training."""
    workflow = Workflow(
        uploads=_load_uploads(spark, args, REPORT_FOLDER, PLANNER_FOLDER),
        items=extraction.build_items_df(spark, [*args.items, args.item]),
        work_dir=args.output,
        planned_item=args.item,
        horizon=_build_horizon(args),
        rules=_build_scenarios(args),
        settings=_build_boosting_settings(args),
    )
    workflow.run(args.redo).show()


def merge_sales(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of records into the current daily sales table."""
    CurrentDailySales(spark, args.output).merge(
        _load_dataset(spark, args, "daily_sales")
    )


def merge_reports(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of weekly usage records into the report history table."""
    ReportHistory(spark, args.output).merge(_load_dataset(spark, args, "weekly_usage"))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the plan vs. usage table for stores with new records."""
    sales_df = _load_dataset(spark, args, "daily_sales")
    usage_df = _load_dataset(spark, args, "weekly_usage")
    batches = [
        read_dataset(spark, path, args.format, "store_id bigint") for path in args.new
    ]
    stores_df = stored_efficiency.get_affected_stores(*batches) if batches else None
    snapshots = stored_efficiency.refresh_efficiency(
        sales_df,
        usage_df,
        args.output,
        stores_df,
        args.item,
        _build_horizon(args),
        args.tray_size,
    )
    write_table(
        stored_efficiency.compare_snapshots(*snapshots), f"{args.output}/movements"
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of tables and write the result under OUTPUT/results."""
    query_fn = all_queries()[args.name]
    options = {"output_dir": args.output, "interval": args.interval}
    kwargs = {
        name: options[name]
        for name in inspect.signature(query_fn).parameters
        if name in options
    }
    write_table(
        query_fn(spark, args.tables, **kwargs), f"{args.output}/results/{args.name}"
    ).show()


_OPTIONS = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "--input": {"help": "folder of uploads that has a subfolder per store"},
    "--store": {"type": int, "help": "the store that inputs without a store belong to"},
    "--reports": {
        "help": "in place of --input: one store's weekly report or folder of them"
    },
    "--planners": {
        "help": "in place of --input: one store's planner or folder of them"
    },
    "--csv-dir": {
        "required": True,
        "help": "folder of CSV files that has a subfolder per store",
    },
    "--tables": {"required": True, "help": "folder of <table>.parquet"},
    "--daily-sales": {"required": True, "help": "where the daily sales are"},
    "--weekly-usage": {"required": True, "help": "where the weekly usage is"},
    "--daily-usage": {"required": True, "help": "where the daily usage is"},
    "--projected-sales": {"required": True, "help": "where the sales projections are"},
    "--redo": {
        "nargs": "+",
        "choices": list(STAGE_INPUTS),
        "default": (),
        "help": "finished stages to run again, with all that is built on them",
    },
    "--new": {
        "nargs": "*",
        "default": (),
        "help": "batches added since the last refresh",
    },
    "--format": {
        "choices": ("csv", "parquet"),
        "default": "csv",
        "help": "format of the inputs",
    },
    "--kind": {
        "choices": list(_CSV_LAYOUTS),
        "required": True,
        "help": "what the files hold",
    },
    "--interval": {
        "help": "keep a stream running, with a batch this often, such as '1 minute'"
    },
    "--output": {"required": True, "help": "folder that receives the job's subfolders"},
    "--model-dir": {"required": True, "help": "folder of the saved model"},
    "--items": {
        "nargs": "+",
        "default": [PLANNED_ITEM],
        "help": "exact names to look for",
    },
    "--item": {"default": PLANNED_ITEM, "help": "the item that the plans count"},
    "--year": {
        "type": int,
        "default": PLAN_YEAR,
        "help": "year of dates written as M/D",
    },
    "--start": {
        "type": date.fromisoformat,
        "default": Horizon.start,
        "help": "first day",
    },
    "--weeks": {
        "type": int,
        "default": Horizon.weeks,
        "help": "number of weeks to compare",
    },
    "--tray-size": {"type": int, "default": TRAY_SIZE, "help": "breads per tray"},
    "--tray-values": {
        "type": int,
        "nargs": "+",
        "default": TrayScenarios.tray_values,
        "help": "sales dollars per tray, baseline first",
    },
    "--am-cover": {
        "type": float,
        "default": TrayScenarios.am_cover,
        "help": "share of AM sales",
    },
    "--pm-cover": {
        "type": float,
        "default": TrayScenarios.pm_cover,
        "help": "share of PM sales",
    },
    "--trees": {
        "type": int,
        "default": BoostingSettings.n_trees,
        "help": "number of trees",
    },
    "--depth": {
        "type": int,
        "default": BoostingSettings.max_depth,
        "help": "depth of each tree",
    },
    "--depths": {
        "type": int,
        "nargs": "+",
        "default": forecasting.DEPTHS,
        "help": "depths to try",
    },
    "--tree-counts": {
        "type": int,
        "nargs": "+",
        "default": forecasting.TREE_COUNTS,
        "help": "numbers of trees to try",
    },
    "--history-days": {
        "type": int,
        "default": HISTORY_DAYS,
        "help": "days from which next week's weekday pattern is taken",
    },
    "--per-store": {"action": "store_true", "help": "use one model for each store"},
}

_UPLOAD_OPTIONS = ("--input", "--store", "--reports", "--planners", "--output")
_FEED_OPTIONS = ("--daily-sales", "--weekly-usage")
_PLAN_OPTIONS = ("--start", "--weeks", "--tray-size")
_POLICY_OPTIONS = ("--tray-values", "--am-cover", "--pm-cover")
_SCENARIO_OPTIONS = ("--item", *_PLAN_OPTIONS, *_POLICY_OPTIONS)
_BOOSTING_OPTIONS = ("--trees", "--depth")
_USAGE_OPTIONS = ("--daily-usage", "--format")
_MODEL_OPTIONS = (*_USAGE_OPTIONS, "--store", "--model-dir")
_COMMANDS = {
    extract_weekly_usage: (*_UPLOAD_OPTIONS, "--items"),
    extract_daily_sales: (*_UPLOAD_OPTIONS, "--year"),
    decode_cells: _UPLOAD_OPTIONS,
    audit: (*_UPLOAD_OPTIONS, "--items", "--year"),
    load_csv: ("--csv-dir", "--kind", "--output"),
    efficiency: (
        *_FEED_OPTIONS,
        "--format",
        "--store",
        "--output",
        "--item",
        *_PLAN_OPTIONS,
    ),
    efficiency_from_csv: (*_FEED_OPTIONS, "--output", *_PLAN_OPTIONS),
    compare_trays: (*_UPLOAD_OPTIONS, *_SCENARIO_OPTIONS),
    estimate_usage: (*_FEED_OPTIONS, "--format", "--store", "--output", "--item"),
    train: (*_MODEL_OPTIONS, "--per-store", *_BOOSTING_OPTIONS),
    tune: (*_MODEL_OPTIONS, "--depths", "--tree-counts"),
    predict: (*_MODEL_OPTIONS, "--per-store", "--output", "--start", "--tray-size"),
    forecast: (
        *_USAGE_OPTIONS,
        "--store",
        "--output",
        *_BOOSTING_OPTIONS,
        "--tray-size",
        "--history-days",
    ),
    plan_trays: (
        "--projected-sales",
        *_USAGE_OPTIONS,
        "--output",
        "--tray-size",
        *_POLICY_OPTIONS,
    ),
    run_all: (
        *_UPLOAD_OPTIONS,
        "--redo",
        "--items",
        *_SCENARIO_OPTIONS,
        *_BOOSTING_OPTIONS,
    ),
    merge_sales: ("--daily-sales", "--format", "--output"),
    merge_reports: ("--weekly-usage", "--format", "--output"),
    refresh: (
        *_FEED_OPTIONS,
        "--new",
        "--format",
        "--output",
        "--item",
        *_PLAN_OPTIONS,
    ),
    query: ("name", "--tables", "--output", "--interval"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments. The subcommand's handler is returned in ``run``."""
    parser = ArgumentParser(prog="traywise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("traywise").setLevel(logging.INFO)
    args.run(build_session(f"traywise {args.command}"), args)


def _load_uploads(spark: SparkSession, args: Namespace, *folders: str) -> DataFrame:
    """Load the uploaded workbooks for all stores (``--input``) or a single store (``--store``)."""
    path_options = {REPORT_FOLDER: args.reports, PLANNER_FOLDER: args.planners}
    paths = {folder: path for folder, path in path_options.items() if path}
    if args.input and not paths and args.store is None:
        return read_workbook_folder(spark, args.input, *folders)
    if (
        args.input
        or args.store is None
        or not paths
        or not paths.keys() >= set(folders)
    ):
        raise SystemExit(
            "Give either --input, or --store with the --reports or --planners needed"
        )
    dfs = [
        read_store_workbooks(spark, path, args.store, folder)
        for folder, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, dfs)


def _load_dataset(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    """Load an input table, filling a missing ``store_id`` or ``item`` column from the CLI options."""
    df = read_dataset(spark, getattr(args, table), args.format, SCHEMAS[table])
    if "store_id" not in df.columns:
        if getattr(args, "store", None) is None:
            raise SystemExit(
                f"{getattr(args, table)} has no store_id, and no --store is given"
            )
        df = df.withColumn("store_id", lit(args.store).cast("bigint"))
    if table == "weekly_usage" and "item" not in df.columns and "item" in args:
        df = df.withColumn("item", lit(args.item))
    return df


def _build_horizon(args: Namespace) -> Horizon:
    return Horizon(args.start, args.weeks)


def _build_scenarios(args: Namespace) -> TrayScenarios:
    return TrayScenarios(
        tuple(args.tray_values), args.am_cover, args.pm_cover, args.tray_size
    )


def _build_boosting_settings(args: Namespace) -> BoostingSettings:
    return BoostingSettings(n_trees=args.trees, max_depth=args.depth)

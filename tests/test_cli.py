"""End-to-end CLI tests that chain commands as an analyst would on one store's files."""

from __future__ import annotations

import pytest

from tests.building import (
    make_row_cells,
    append_parquet_file,
    day,
    midnight,
    build_workbook,
)
from tests.comparing import read_csv_rows, read_text_output, to_sorted_tuples
from traywise import cli
from traywise.domain import METRICS, PLANNER_SHEET
from traywise.models.boosting import load_model

WEEKS = range(1, 5)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing @ with the test's temp directory."""

    def run_command(command_line):
        args = cli.parse_arguments(
            [arg.replace("@", str(tmp_path)) for arg in command_line.split()]
        )
        args.run(spark, args)

    return run_command


@pytest.fixture(autouse=True)
def uploads(tmp_path):
    """Write four weeks of workbooks: $1000 and 6 trays per day, 490 baguettes used per week."""
    files, planner = {}, {}
    for week in WEEKS:
        start_row, dates = 20 * week, [
            midnight(7 * (week - 1) + n) for n in range(1, 8)
        ]
        planner[start_row] = make_row_cells(4, *dates)
        sales_rows = [
            (3, "Total", 1000),
            (7, "AM Projected", 825),
            (8, "PM Projected", 600),
        ]
        for row_offset, label, amount in sales_rows:
            planner[start_row + row_offset] = make_row_cells(3, label, *[amount] * 7)
        planner[start_row + 10] = make_row_cells(16, "AM", None, "PM")
        planner |= {
            start_row + 11 + n: make_row_cells(15, date, 4, 3, 2)
            for n, date in enumerate(dates)
        }
        report = {
            1: make_row_cells(1, "Item", "Actual Usage"),
            2: make_row_cells(1, "Baguette", 490),
        }
        files[f"weekly/Week {week}, 2025.xlsx"] = build_workbook({"Usage": report})
    files["planning/Planner.xlsx"] = build_workbook({PLANNER_SHEET: planner})
    for name, content in files.items():
        path = tmp_path / "in" / "7" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)


def read_csv_column(directory, column):
    return [row[column] for row in read_csv_rows(directory)]


def test_pipeline_from_workbooks_to_predictions(spark, run, tmp_path):
    table_args = "--daily-sales @/out/daily_sales --weekly-usage @/out/weekly_usage --item Baguette"
    run("extract-weekly-usage --input @/in --output @/out --items Baguette")
    run("extract-daily-sales --input @/in --output @/out --year 2025")
    run(f"efficiency {table_args} --output @/out --weeks 3 --tray-size 10")
    assert (
        read_csv_column(tmp_path / "out/efficiency", "projected_vs_actual_usage")
        == ["-70.0"] * 3
    )
    assert "Average unused breads: n/a" in read_text_output(
        tmp_path / "out/efficiency_summary"
    )

    run(f"estimate-usage {table_args} --output @/out")
    run("train --daily-usage @/out/daily_usage --model-dir @/model --trees 2")
    run(
        "predict --daily-usage @/out/daily_usage --model-dir @/model --output @/out "
        "--start 2025-01-28"
    )
    predictions_df = spark.read.parquet(str(tmp_path / "out/predictions"))
    assert to_sorted_tuples(
        predictions_df, "store_id", "prediction", "predicted_trays"
    ) == [(7, 70, 6)]


def test_compare_trays_with_report_dir_requires_planner_and_store(run, tmp_path):
    (tmp_path / "plan.xlsx").write_bytes(
        (tmp_path / "in/7/planning/Planner.xlsx").read_bytes()
    )
    command = "compare-trays --reports @/in/7/weekly --item Baguette --output @/out"
    for invalid_args in ("--planners @/plan.xlsx", "--store 12", "--input @/in"):
        with pytest.raises(SystemExit, match="either"):
            run(f"{command} {invalid_args}")
    run(f"{command} --planners @/plan.xlsx --store 12")
    assert read_csv_column(tmp_path / "out/scenarios", "store_id") == ["12"] * 4
    assert (
        read_csv_column(tmp_path / "out/scenarios", "difference_300_minus_275")
        == ["-84"] * 4
    )


def test_single_store_csv_files_can_omit_store_and_item_columns(run, tmp_path):
    tray_columns = "bread_am_projection,bread_pm_projection,bread_total_projection"
    daily_lines = [
        f"date,total_sales,{tray_columns}",
        *(f"2025-01-{n:02d},1000.0,4,2,6" for n in range(1, 15)),
    ]
    header = ",".join([*METRICS, "week", "year", "file"]).replace("_usd", "_$")
    weekly_lines = [
        header,
        "490, 480,,-10, -4.5,,,,,,,2.0,2025.0,a.xls",
        "1,1,,0,0,,,,,,,,,undated.xls",
    ]
    (tmp_path / "days.csv").write_text("\n".join(daily_lines))
    (tmp_path / "weeks.csv").write_text("\n".join(weekly_lines))
    command = (
        "efficiency --daily-sales @/days.csv --weekly-usage @/weeks.csv --output @/out"
    )
    with pytest.raises(SystemExit, match="--store"):
        run(command)
    run(f"{command} --store 12")
    [row] = read_csv_rows(tmp_path / "out/efficiency")
    assert (row["store_id"], row["week_no"]) == ("12", "2")
    assert float(row["projected_vs_actual_usage_usd"]) == pytest.approx(14 * 0.45)


def test_tune_saves_model_with_best_hyperparameters(spark, run, tmp_path, small_tables):
    usage_args = f"--daily-usage {small_tables}/daily_usage.parquet --format parquet"
    run(f"tune {usage_args} --model-dir @/model --depths 1 4 --tree-counts 2")
    assert load_model(str(tmp_path / "model")).stages[-1].getMaxDepth() == 4


def test_forecasts_and_tray_plans_cover_future_dates(spark, run, tmp_path):
    actuals = {"total_sales": 1375, "bread_used_est": 55}
    projections = {"am_projected_sales": 825, "pm_projected_sales": 550}
    for name, values, n_days in (
        ("daily_usage", actuals, 30),
        ("projected_sales", projections, 32),
    ):
        append_parquet_file(
            tmp_path,
            name,
            [{"business_date": day(n + 1), **values} for n in range(n_days)],
        )
    common_args = "--daily-usage @/daily_usage.parquet --format parquet --output @/out"
    run(f"forecast {common_args} --trees 2")
    run(f"plan-trays {common_args} --projected-sales @/projected_sales.parquet")

    def read_output(name, *columns):
        return to_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/out/{name}"), "business_date", *columns
        )

    assert read_output("next_day", "prediction") == [(day(31), 55)]
    assert read_output("next_week", "forecast") == [(day(n), 55) for n in range(31, 38)]
    assert read_output("tray_plan", "model_trays", "rule_trays") == [
        (day(31), 5, 4),
        (day(32), 5, 4),
    ]


def test_load_csv_preserves_input_files_under_output_dir(spark, run, tmp_path):
    csv_path = tmp_path / "weekly_usage" / "7" / "export.csv"
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text("week,actual_usage\n7.0,490\n8,many\n")
    run("load-csv --csv-dir @/weekly_usage --kind weekly_usage --output @")
    assert csv_path.exists()
    lines_df = spark.read.parquet(str(tmp_path / "weekly_usage_lines"))
    assert to_sorted_tuples(
        lines_df, "week_no", "actual_usage", "status", "reason"
    ) == [
        (7, 490, "accepted", None),
        (8, None, "rejected", "bad_actual_usage"),
    ]


def test_other_workbook_commands_write_outputs(spark, run, tmp_path):
    rule_args = "--item Baguette --tray-values 275 200 --pm-cover 1"
    run(f"compare-trays --input @/in --output @/out {rule_args}")
    assert (
        read_csv_column(tmp_path / "out/scenarios", "difference_200_minus_275")
        == ["168"] * 4
    )
    run("audit --input @/in --output @/out --items Baguette")
    audit_df = spark.read.parquet(str(tmp_path / "out/audit"))
    assert to_sorted_tuples(audit_df, "n_records") == [(1,)] * 4 + [(28,)]
    run("decode-cells --input @/in --output @/out")
    assert (
        spark.read.parquet(str(tmp_path / "out/cells"))
        .filter("num_value = 490")
        .count()
        == 4
    )
    run("run-all --input @/in --output @/work --item Baguette --trees 2")
    assert spark.read.parquet(str(tmp_path / "work/stages/model")).count() == 22


def test_efficiency_from_csv_directories(run, tmp_path):
    command = (
        "efficiency-from-csv --daily-sales @/days --weekly-usage @/weeks --output @/out"
    )
    files = {
        "days": "date,bread_total_projection\n2025-01-01,6\n2025-01-02,7\nbad,1\n",
        "weeks": "actual_usage,usage_variance_$,week\n150, -17.50,1\n",
    }
    for directory, text in files.items():
        with pytest.raises(FileNotFoundError, match=directory):
            run(command)
        (tmp_path / directory / "7").mkdir(parents=True)
        (tmp_path / directory / "7" / "export.csv").write_text(text)
    run(command)
    assert read_csv_column(
        tmp_path / "out/efficiency", "projected_vs_actual_usage"
    ) == ["6.0"]
    assert list(tmp_path.glob("out/*/status=rejected"))


def test_feed_commands_write_outputs(spark, run, tmp_path, small_tables):
    daily_sales_arg = f"--daily-sales {small_tables}/daily_sales.parquet"
    weekly_usage_arg = f"--weekly-usage {small_tables}/weekly_usage.parquet"
    run(f"merge-sales {daily_sales_arg} --format parquet --output @/out")
    run(f"merge-reports {weekly_usage_arg} --format parquet --output @/out")
    new_sales_arg = f"--new {small_tables}/daily_sales.parquet"
    run(
        f"refresh {daily_sales_arg} {weekly_usage_arg} {new_sales_arg} --format parquet --output @/out"
    )
    run(f"query coverage_profile --tables {small_tables} --output @/out")
    run(f"query scenario_summary --tables {small_tables} --output @/out")
    for table in (
        "current_days/*",
        "report_history/*",
        "movements",
        "results/coverage_profile",
    ):
        assert not spark.read.parquet(f"{tmp_path}/out/{table}").isEmpty()
    assert "Total unused breads ($)" in read_text_output(
        tmp_path / "out/scenario_summary"
    )

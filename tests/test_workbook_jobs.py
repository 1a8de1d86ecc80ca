"""Test the raw workbook jobs against reference SQL run on the workbooks' source cells."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.building import table, build_workbook
from tests.comparing import (
    assert_same_rows,
    read_csv_rows,
    records,
    run_sql,
    read_text_output,
    to_sorted_tuples,
)
from tests.messy import (
    ITEMS,
    build_clean_cells,
    messy_tables,
    planner_books,
    report_books,
)
from traywise.domain import METRICS, PLANNER_SHEET
from traywise.jobs import extraction
from traywise.plans import workbooks as queries
from traywise.plans.catalog import load_sql
from traywise.sources import workbooks
from traywise.sources.folders import read_workbook_folder
from traywise.sources.tables import read_table

UNREADABLE_FILES = ["empty Week 5 2025.xlsx", "recovered.xlsx", "~$Week 1 2025.xlsx"]


def expected_usage(built_cells):
    item_metrics = run_sql(load_sql("report_item_metrics"), built_cells)
    return [
        {k: v for k, v in row.items() if k not in ("sheet_idx", "row_no")}
        for row in item_metrics
    ]


def test_workbook_cells_round_trip(spark, messy, tmp_path):
    cells = queries.workbook_cells(spark, messy, str(tmp_path))
    null_values = dict.fromkeys(["text_value", "num_value", "ts_value"])
    expected = [
        null_values | cell
        for cell in build_clean_cells(report_books())
        + build_clean_cells(planner_books())
    ]
    assert_same_rows(cells.filter(F.col("store_id") != 9).drop("file_id"), expected)
    assert (
        cells.filter(F.col("store_id") == 9).select("file_id").distinct().count() == 3
    )
    undecodable = spark.read.parquet(str(tmp_path / "undecodable"))
    assert to_sorted_tuples(undecodable, "file_name") == [
        (name,) for name in UNREADABLE_FILES
    ]


def test_decodes_workbook_spanning_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(workbooks, "_CELLS_PER_BATCH", 7)
    grid = {row: {1: row, 2: "x"} for row in range(1, 30)}
    uploads = table(
        spark, "workbook_files", [{"file_bytes": build_workbook({"S": grid})}] * 2
    )
    cells = workbooks.explode_decoded_cells(workbooks.decode_workbooks(uploads))
    expected = [
        (file_id, row, col) for file_id in (1, 2) for row in grid for col in (1, 2)
    ]
    assert to_sorted_tuples(cells, "file_id", "row_no", "col_no") == expected


def test_extract_weekly_usage(spark, messy, built_cells, tmp_path):
    expected = expected_usage(built_cells)
    assert_same_rows(
        queries.extract_weekly_usage(spark, messy, str(tmp_path)), expected
    )

    csv_rows = read_csv_rows(tmp_path / "weekly_usage")
    sort_columns = ("store_id", "report_year", "week_no")
    sort_keys = [
        [float(row[name] or "inf") for name in sort_columns] for row in csv_rows
    ]
    assert len(csv_rows) == len(expected) and sort_keys == sorted(sort_keys)
    n_extracted_files = len({(row["store_id"], row["file_name"]) for row in expected})
    assert Counter(
        row["status"] for row in read_csv_rows(tmp_path / "file_report")
    ) == {
        "extracted": n_extracted_files,
        "not_found": len(report_books()) - n_extracted_files,
        "unsupported_format": 2,
    }


def test_extract_daily_sales(spark, messy, built_cells, tmp_path, caplog):
    expected = run_sql(load_sql("enrich_daily_sales"), built_cells)
    with caplog.at_level("INFO", "traywise"):
        assert_same_rows(
            queries.extract_daily_sales(spark, messy, str(tmp_path)), expected
        )

    days = sorted((row["store_id"], str(row["business_date"])) for row in expected)
    csv_rows = read_csv_rows(tmp_path / "daily_sales")
    assert [(int(row["store_id"]), row["business_date"]) for row in csv_rows] == days
    dates = sorted(day for _, day in days)
    assert f"{len(days)} store days from {dates[0]} to {dates[-1]}" in caplog.text
    report = read_csv_rows(tmp_path / "skipped_planners")
    skipped = {(row["file_name"], row["status"]) for row in report}
    assert skipped == {
        ("Draft.xlsx", "no_sheet"),
        ("recovered.xlsx", "unsupported_format"),
    }


def test_extraction_audit(spark, messy, built_cells):
    entries = run_sql(load_sql("planner_sales_entries"), built_cells)
    record_keys = {(e["store_id"], e["file_name"], e["business_date"]) for e in entries}
    record_keys |= {
        (r["store_id"], r["file_name"], r["item"]) for r in expected_usage(built_cells)
    }
    counts = Counter(key[:2] for key in record_keys)

    def expected_status(store_id, file_name):
        if store_id == 9:
            return "ignored"
        if file_name in UNREADABLE_FILES:
            return "unsupported_format"
        if file_name == "Draft.xlsx":
            return "no_sheet"
        return "extracted" if counts[store_id, file_name] else "not_found"

    file_keys = sorted(
        (f["store_id"], f["file_name"]) for f in messy_tables()["workbook_files"]
    )
    audit = queries.extraction_audit(spark, messy)
    assert to_sorted_tuples(audit, "store_id", "file_name", "status", "n_records") == [
        (*key, expected_status(*key), counts[key]) for key in file_keys
    ]


def test_tray_policy_comparison(spark, messy, built_cells, tmp_path):
    weekly_breads = {}
    for row in run_sql(load_sql("projected_sales_blocks"), built_cells):
        day = row["business_date"]
        am = row["am_projected_sales"]
        pm = row["pm_projected_sales"]
        week_no = (day.timetuple().tm_yday + 6) // 7
        if day.year == 2025 and week_no <= 40:
            breads = weekly_breads.setdefault(
                (row["store_id"], week_no), {275: 0, 300: 0}
            )
            for tray_value in breads if None not in (am, pm) else ():
                breads[tray_value] += 12 * (
                    math.ceil(am / tray_value) + math.ceil(pm / tray_value * 0.5)
                )
    expected = [
        {
            name: report[name]
            for name in ("store_id", "file_name", "report_year", *METRICS)
        }
        | {
            f"projected_breads_{tray_value}": total
            for tray_value, total in breads.items()
        }
        for report in expected_usage(built_cells)
        if report["item"] == "Sub Roll"
        and (breads := weekly_breads.get((report["store_id"], report["week_no"])))
    ]
    comparison = queries.tray_policy_comparison(spark, messy, str(tmp_path))
    assert_same_rows(comparison.select(*expected[0]), expected)
    assert len(read_csv_rows(tmp_path / "scenarios")) == len(expected)
    assert read_csv_rows(tmp_path / "scenario_preview") and read_csv_rows(
        tmp_path / "skipped_planners"
    )
    assert "Average difference 300 minus 275" in read_text_output(
        tmp_path / "scenario_summary"
    )


def test_folder_source_matches_upload_table(spark, messy, store_folders):
    columns = ("store_id", "folder", "file_name", "file_bytes")
    uploads = read_table(spark, messy, "workbook_files").select(*columns)
    all_files = read_workbook_folder(spark, store_folders)
    assert_same_rows(all_files.select(*columns), uploads)
    assert len({row["file_id"] for row in records(all_files)}) == uploads.count()
    weekly_files = read_workbook_folder(spark, f"file://{store_folders}/", "weekly")
    assert_same_rows(
        weekly_files.select(*columns), uploads.filter(F.col("folder") == "weekly")
    )


def test_every_file_in_folder_is_extracted_or_audited(spark, tmp_path):
    report = build_workbook(
        {"S": {1: {1: "Item", 2: "Actual Usage"}, 2: {1: "Sub Roll", 2: 5}}}
    )
    valid_files = [
        "Week 1 2025.xlsx",
        "_Week 2 2025.xlsx",
        ".Week 3 2025.xlsx",
        "Week 5 2025 10:30 %20.xlsx",
    ]
    files = dict.fromkeys([*valid_files, "gone.xlsx", ".gone.xlsx.crc"], report) | {
        "empty.xlsx": b""
    }
    folder = tmp_path / "up loads" / "7" / "weekly"
    folder.mkdir(parents=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    uploads = read_workbook_folder(spark, str(tmp_path / "up loads"), "weekly")
    (folder / "gone.xlsx").unlink()

    items = extraction.build_items_df(spark, ["Sub Roll"])
    output_dir = tmp_path / "out"
    usage = extraction.extract_weekly_usage(uploads, items, str(output_dir))
    assert to_sorted_tuples(usage, "week_no", "actual_usage") == [
        (1, 5),
        (2, 5),
        (3, 5),
        (5, 5),
    ]
    audit = {row["file_name"]: row for row in read_csv_rows(output_dir / "file_report")}
    unreadable = dict.fromkeys(["gone.xlsx", "empty.xlsx"], "unsupported_format")
    statuses = {name: row["status"] for name, row in audit.items()}
    assert statuses == dict.fromkeys(valid_files, "extracted") | unreadable
    assert "could not be opened" in audit["gone.xlsx"]["problem"]


def test_previews_show_first_ten_rows_per_group(spark, messy, built_cells, tmp_path):
    def take_first_ten(rows, partition_by, order_by):
        counts, preview = Counter(), []
        for row in sorted(
            rows, key=lambda row: [(row[n] is None, row[n]) for n in order_by]
        ):
            key = tuple(row[name] for name in partition_by)
            counts[key] += 1
            preview += [row | {"line_no": counts[key]}] if counts[key] <= 10 else []
        return preview

    order_by = ("report_year", "week_no", "file_name")
    usage_preview = take_first_ten(
        expected_usage(built_cells), ("store_id", "item"), order_by
    )
    assert_same_rows(
        queries.weekly_usage_preview(spark, messy, str(tmp_path)), usage_preview
    )
    assert len(read_csv_rows(tmp_path / "weekly_usage_preview")) == len(usage_preview)

    daily_sales = run_sql(
        "SELECT *, count(*) OVER store AS n_rows, min(business_date) OVER store AS first_date, "
        f"max(business_date) OVER store AS last_date FROM ({load_sql('enrich_daily_sales')}) "
        "WINDOW store AS (PARTITION BY store_id)",
        built_cells,
    )
    sales_preview = take_first_ten(daily_sales, ("store_id",), ("business_date",))
    assert len(sales_preview) < len(daily_sales)
    assert_same_rows(
        queries.daily_sales_preview(spark, messy, str(tmp_path)), sales_preview
    )
    assert len(read_csv_rows(tmp_path / "daily_sales_preview")) == len(sales_preview)


@pytest.mark.parametrize("folder", ["weekly", "planning"])
def test_empty_extraction_raises_and_preserves_existing_output(spark, tmp_path, folder):
    def run_extraction(**upload):
        uploads = table(spark, "workbook_files", [upload])
        if folder == "weekly":
            items = extraction.build_items_df(spark, ITEMS)
            extraction.extract_weekly_usage(uploads, items, str(tmp_path))
        else:
            extraction.extract_daily_sales(uploads, str(tmp_path))

    existing_files = [
        tmp_path / name / "part-0.csv" for name in ("weekly_usage", "daily_sales")
    ]
    for path in existing_files:
        path.parent.mkdir()
        path.write_text("kept")
    empty_workbook = build_workbook({PLANNER_SHEET: {1: {1: "Nothing here"}}})
    with pytest.raises(FileNotFoundError):
        run_extraction(folder=f"{folder}/archive", file_bytes=empty_workbook)
    with pytest.raises(extraction.NothingExtractedError):
        run_extraction(folder=folder, file_bytes=empty_workbook)
    assert [path.read_text() for path in existing_files] == ["kept", "kept"]

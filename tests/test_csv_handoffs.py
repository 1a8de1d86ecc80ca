"""Tests for store CSV ingestion, feed validation and usage publishing."""

from __future__ import annotations

import csv
import math
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.building import append_parquet_file, day, table
from tests.comparing import (
    assert_same_rows,
    read_csv_rows,
    records,
    run_sql,
    to_sorted_tuples,
)
from traywise.jobs import handoffs
from traywise.operators import validation
from traywise.plans import cells, reconciliation, workbooks
from traywise.plans import handoffs as queries
from traywise.plans.catalog import load_sql
from traywise.sources.csv_files import (
    DAILY_SALES_CSV,
    WEEKLY_USAGE_CSV,
    get_accepted_lines,
    parse_csv_files,
    get_rejected_lines,
)
from traywise.sources.tables import read_table


def parse_field(text, field):
    if not text and not field.required:
        return None
    if field.data_type == "string":
        return text
    if field.data_type == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        return date.fromisoformat(text)
    if (
        field.data_type == "date"
        or "_" in text
        or not math.isfinite(number := float(text))
    ):
        raise ValueError(text)
    if field.data_type == "int" and not (number.is_integer() and abs(number) < 2**31):
        raise ValueError(text)
    return int(number) if field.data_type == "int" else number


def load_with_reference_parser(files, layout):
    """Parse files with Python's csv module; return accepted rows and the rejected line count."""
    accepted_rows, rejected_count = [], 0
    for file in (file for file in files if file["kind"] == layout.kind):
        header, *lines = filter(
            None, re.split("\r?\n", file["csv_text"].removeprefix("\ufeff"))
        )
        for line in lines:
            row = {"file_id": file["file_id"], "store_id": file["store_id"]}
            try:
                fields = dict(
                    zip(
                        header.split(","), *csv.reader([line], strict=True), strict=True
                    )
                )
                for field in layout.fields:
                    matches = [
                        fields[h] for h in field.headers or [field.name] if h in fields
                    ]
                    row[field.name] = parse_field("".join(matches[:1]).strip(), field)
                accepted_rows.append(row)
            except (ValueError, csv.Error):
                rejected_count += 1
    return accepted_rows, rejected_count


def test_csv_loads_match_reference_parser(spark, tables):
    files = records(read_table(spark, tables, "csv_files"))
    daily_rows, n_daily_rejected = load_with_reference_parser(files, DAILY_SALES_CSV)
    weekly_rows, n_weekly_rejected = load_with_reference_parser(files, WEEKLY_USAGE_CSV)
    assert_same_rows(queries.load_daily_sales_csv(spark, tables), daily_rows)
    assert_same_rows(queries.load_weekly_usage_csv(spark, tables), weekly_rows)
    rejected_by_kind = Counter(
        line["kind"] for line in records(queries.rejected_csv_lines(spark, tables))
    )
    assert rejected_by_kind == {
        "daily_sales": n_daily_rejected,
        "weekly_usage": n_weekly_rejected,
    }


def test_every_data_line_is_accepted_or_rejected(spark, tmp_path):
    # Synthetic file covering each kind of malformed line.
    lines = [
        "\ufeff",
        'note,"sheet",total_sales,date',
        '"a, ""b""", " Plan, ""A"" " , 1e3 ,2025-01-01',
        "",
        ",,,2025-01-02",
        ",,,2025-01-02",
        ',"","7",2025-01-03',
        'note,"sheet",total_sales,date',
        ",,12d,2025-01-04",
        ",,1,2025-02-30",
        ",,1,",
        ",,1,2025-01-05,extra",
        " ",
        ',,1,"2025-01-06',
    ]
    csv_texts = ["\r\n".join(lines), "date,total_sales\n", "", "\n\n"]
    files_df = table(
        spark, "csv_files", [{"kind": "daily_sales", "csv_text": t} for t in csv_texts]
    )
    loaded_df = handoffs.load_csv_files(files_df, DAILY_SALES_CSV, str(tmp_path))
    columns = ("business_date", "total_sales", "sheet", "bread_am_projection")
    assert to_sorted_tuples(
        get_accepted_lines(loaded_df, DAILY_SALES_CSV), *columns
    ) == [
        (day(1), 1000, 'Plan, "A"', None),
        (day(2), None, None, None),
        (day(2), None, None, None),
        (day(3), 7, None, None),
    ]
    reasons = [
        "bad_business_date",
        "bad_total_sales",
        "bad_business_date",
        "bad_business_date",
    ]
    reasons += ["field_count", "field_count", "open_quote"]
    assert to_sorted_tuples(
        get_rejected_lines(loaded_df), "line_no", "reason", "rejected_line"
    ) == list(zip(range(8, 15), reasons, lines[7:]))


def test_weekly_csv_accepts_header_aliases(spark):
    long_name = 'x, ""y"" ' * 50_000 + "z"
    csv_texts = [
        f'usage_variance_$,week,year,file\n -17.50,7.0,2025.0,"{long_name}"\n1,7.5,2025,a\n',
        "week,usage_variance_usd\n,2\n3000000000,3\n",
    ]
    files_df = table(
        spark, "csv_files", [{"kind": "weekly_usage", "csv_text": t} for t in csv_texts]
    )
    accepted_df = get_accepted_lines(
        parse_csv_files(files_df, WEEKLY_USAGE_CSV), WEEKLY_USAGE_CSV
    )
    assert to_sorted_tuples(
        accepted_df, "usage_variance_usd", "week_no", "report_year", "file_name"
    ) == [
        (-17.5, 7, 2025, long_name.replace('""', '"')),
        (2, None, None, None),
    ]


def test_csv_efficiency_matches_feed_efficiency_on_latest_files(
    spark, tables, tmp_path
):
    files = records(read_table(spark, tables, "csv_files"))
    files.sort(key=lambda file: (file["modified_at"], file["file_id"]))
    latest_files = {(file["store_id"], file["kind"]): file for file in files}.values()
    totals = {}
    for row in load_with_reference_parser(latest_files, DAILY_SALES_CSV)[0]:
        metrics = {
            name: value for name, value in row.items() if isinstance(value, float)
        }
        totals.setdefault((row["store_id"], row["business_date"]), Counter()).update(
            metrics
        )
    daily_rows = [
        {"store_id": s, "business_date": d, **sums} for (s, d), sums in totals.items()
    ]
    append_parquet_file(tmp_path, "daily_sales", daily_rows)
    append_parquet_file(
        tmp_path,
        "weekly_usage",
        load_with_reference_parser(latest_files, WEEKLY_USAGE_CSV)[0],
    )
    reference_sql = (
        f"SELECT * EXCLUDE (record_id) FROM ({load_sql('projection_efficiency')})"
    )
    efficiency_df = reconciliation.projection_efficiency_from_csv(spark, tables)
    assert_same_rows(efficiency_df, run_sql(reference_sql, str(tmp_path)))


def test_each_record_is_written_once_as_clean_or_quarantined(spark, messy, tmp_path):
    feed_df = read_table(spark, messy, "daily_sales")
    handoffs.validate_feed(feed_df, validation.daily_sales_rules(), str(tmp_path))
    clean_ids, quarantined_ids = (
        to_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/checked_records/status={status}"),
            "record_id",
        )
        for status in ("clean", "quarantined")
    )
    invalid_ids = {
        (row["record_id"],) for row in run_sql(load_sql("validate_daily_sales"), messy)
    }
    assert quarantined_ids == sorted(invalid_ids)
    assert clean_ids == sorted(
        set(to_sorted_tuples(feed_df, "record_id")) - invalid_ids
    )


@pytest.mark.parametrize("max_store_rows", [10, 10_000])
def test_republishing_overwrites_all_files_including_oversized_stores(
    spark, messy, tmp_path, max_store_rows
):
    handoffs.publish_usage(
        table(spark, "weekly_usage", [{"store_id": 404}]), str(tmp_path)
    )
    feed_df = read_table(spark, messy, "weekly_usage")
    published_df = handoffs.publish_usage(feed_df, str(tmp_path), max_store_rows)
    assert_same_rows(published_df, run_sql(load_sql("publish_weekly_usage_csv"), messy))
    line_numbers = [
        int(row["line_no"])
        for row in read_csv_rows(tmp_path / "usage_by_store/store_id=1")
    ]
    assert (
        line_numbers == list(range(1, len(line_numbers) + 1)) and len(line_numbers) > 10
    )


def test_consolidation_unions_all_four_sources(spark, small_tables):
    csv_df = queries.load_weekly_usage_csv(spark, small_tables)
    rows_by_source = {
        "feed": run_sql(load_sql("usage_records"), small_tables),
        "cells": records(cells.report_item_metrics(spark, small_tables)),
        "workbook": records(workbooks.extract_weekly_usage(spark, small_tables)),
        "csv": records(csv_df.withColumn("item", lit("Sub Roll"))),
    }
    assert all(rows_by_source.values())
    expected = [
        {"source": source}
        | {name: row[name] for name in ("store_id", *handoffs.USAGE_COLUMNS)}
        for source, rows in rows_by_source.items()
        for row in rows
    ]
    assert_same_rows(queries.consolidate_weekly_usage(spark, small_tables), expected)

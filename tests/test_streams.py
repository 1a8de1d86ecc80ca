"""Test that streams restarted between shuffled, overlapping batches match the batch results."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col

from tests.building import append_parquet_file, day, midnight
from tests.comparing import assert_same_rows, records, run_sql, to_sorted_tuples
from tests.messy import messy_tables, overlapping_batches
from traywise.domain import METRICS, SHIFT_SALES_COLUMNS, STORE_ITEM_PERIOD_KEY
from traywise.models.projection_rates import RateModel
from traywise.operators.feeds import latest_daily_records
from traywise.plans import streams
from traywise.plans.catalog import load_sql
from traywise.sources.tables import read_table, stream_table
from traywise.streaming.daily_feeds import start_shortage_alerts
from traywise.streaming.workbook_intake import get_quarantine_table

# (streaming query, name of the reference SQL for its final table, input feeds)
STREAM_SQL_CASES = [
    (streams.stream_weekly_rollup, "weekly_rollup", ["daily_sales"]),
    (streams.stream_shortage_alerts, "shortage_alerts", ["daily_sales", "daily_usage"]),
    (streams.stream_feed_lateness, "feed_lateness", ["daily_sales"]),
    (streams.stream_latest_features, "latest_features", ["daily_usage"]),
]


def run_in_batches(
    spark, tmp_path, query, feeds, static=("store_directory", "tracked_items")
):
    """Run the query once per batch, simulating a crash before the second run's commit."""
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for name in static:
        append_parquet_file(data_dir, name, messy_tables()[name])
    for batch_index, batches in enumerate(zip(*map(overlapping_batches, feeds))):
        for name, batch in zip(feeds, batches):
            append_parquet_file(data_dir, name, batch)
        result = query(spark, str(data_dir), str(output_dir))
        if batch_index == 1:
            commit_files = list(output_dir.glob("*_checkpoint/commits/*1*"))
            assert commit_files
            for path in commit_files:
                path.unlink()
    return result


@pytest.mark.parametrize(("query", "sql", "feeds"), STREAM_SQL_CASES)
def test_streams_handle_restarts_and_out_of_order_data(
    spark, messy, tmp_path, query, sql, feeds
):
    assert_same_rows(
        run_in_batches(spark, tmp_path, query, feeds), run_sql(load_sql(sql), messy)
    )


@pytest.mark.parametrize(("query", "sql"), [case[:2] for case in STREAM_SQL_CASES])
def test_streams_match_sql_on_sample_tables(spark, tables, query, sql):
    assert_same_rows(query(spark, tables), run_sql(load_sql(sql), tables))


def test_running_stream_emits_and_retracts_alert(spark, tmp_path):
    def make_batch(record_id, **metrics):
        version = {"record_id": record_id, "reported_at": midnight(record_id)}
        return [{"business_date": day(1), **version, **metrics}]

    append_parquet_file(tmp_path, "daily_sales", [])
    append_parquet_file(tmp_path, "daily_usage", make_batch(1, bread_used_est=30))
    feeds = [
        stream_table(spark, str(tmp_path), name)
        for name in ("daily_sales", "daily_usage")
    ]
    stream = start_shortage_alerts(
        *feeds, str(tmp_path / "output"), interval="100 milliseconds"
    )
    try:
        for record_id, trays, shortages in [(2, 2, [(6,)]), (4, 3, []), (3, 1, [])]:
            append_parquet_file(
                tmp_path,
                "daily_sales",
                make_batch(record_id, bread_total_projection=trays),
            )
            stream.query.processAllAvailable()
            assert to_sorted_tuples(stream.table.read(), "short_breads") == shortages
    finally:
        stream.query.stop()


def test_feed_lateness_accumulates_counts_across_micro_batches(spark, tmp_path):
    def append_sales(*record_ids):
        dates = {"business_date": day(1), "reported_at": midnight(5)}
        append_parquet_file(
            tmp_path, "daily_sales", [{"record_id": n, **dates} for n in record_ids]
        )

    append_parquet_file(tmp_path, "store_directory", [])
    append_sales(1, 2)
    dirs = str(tmp_path), str(tmp_path / "output")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_feed_lateness, spark, *dirs, "100 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for record_ids in ((2, 3), (1,), (4,)):
                query.processAllAvailable()
                append_sales(*record_ids)
            query.processAllAvailable()
        finally:
            query.stop()
    assert to_sorted_tuples(future.result(), "*") == [(None, day(5), 4, 4, 0, 4)]


def test_workbook_intake_keeps_latest_and_quarantines_invalid_rows(
    spark, built_cells, tmp_path
):
    uploads = {
        (f["store_id"], f["file_name"]): f for f in messy_tables()["workbook_files"]
    }
    item_metrics = run_sql(load_sql("report_item_metrics"), built_cells)
    extracted = [
        row | uploads[row["store_id"], row["file_name"]] for row in item_metrics
    ]
    extracted.sort(key=lambda row: (row["modified_at"], row["file_id"]))
    valid_rows = [row for row in extracted if row["week_no"] in range(1, 54)]
    latest_by_key = {
        tuple(row[name] for name in STORE_ITEM_PERIOD_KEY): row for row in valid_rows
    }
    columns = (*STORE_ITEM_PERIOD_KEY, "file_id", "file_name", *METRICS)
    assert len(latest_by_key) < len(valid_rows)

    result = run_in_batches(
        spark, tmp_path, streams.stream_workbook_intake, ["workbook_files"]
    )
    assert_same_rows(
        result,
        [{name: row[name] for name in columns} for row in latest_by_key.values()],
    )
    quarantined = records(get_quarantine_table(spark, str(tmp_path / "output")).read())
    assert sum(row["problem"] == "no_period" for row in quarantined) == len(
        extracted
    ) - len(valid_rows)
    assert sum(row["item"] is None for row in quarantined) == 2


def test_stream_scores_match_batch_predictions_of_initial_model(spark, messy, tmp_path):
    query = streams.stream_demand_scoring
    result = run_in_batches(
        spark, tmp_path, query, ["projected_sales"], static=["daily_usage"]
    )
    model = RateModel.load(spark, str(tmp_path / "output" / "rate_model"))
    projections = latest_daily_records(
        read_table(spark, messy, "projected_sales"), *SHIFT_SALES_COLUMNS
    )
    expected = model.predict(
        projections.filter(col("business_date") >= model.trained_before)
    )
    assert not result.isEmpty()
    assert_same_rows(result, expected.select(*result.columns))

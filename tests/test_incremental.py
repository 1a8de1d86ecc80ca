"""Tests that incremental results are independent of batching, replays and interrupted writes."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, raise_error

from tests.building import day, midnight, make_rows, table
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tests.messy import messy_tables, overlapping_batches
from traywise.incremental import efficiency
from traywise.incremental.daily_sales import CurrentDailySales
from traywise.incremental.report_history import ReportHistory, assign_version_numbers
from traywise.operators.feeds import null_non_finite
from traywise.plans.catalog import load_sql
from traywise.runtime import create_local_dataframe
from traywise.sources.keyed_table import PARTITION_BY_WEEK, KeyedTable
from traywise.sources.tables import read_table

SCHEMA = "key string, value int"
DATED_SCHEMA = "business_date date, value int"


def epoch_week(day_number):
    return (day(day_number) - date(1970, 1, 1)).days // 7


def get_week_partitions(files):
    return {int(re.search(r"_part=(\d+)", str(file))[1]) for file in files}


def test_keyed_table_upserts_and_deletes_by_key(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",), compact_after=2)
    assert keyed_table.read().isEmpty()
    batches = [
        {"a": 1, None: 2},
        {"a": None, "b": 3},
        {"b": -1, "c": 4},
        {None: -1},
        {"b": 5},
    ]
    state, snapshots = {}, []
    for changes in batches:
        keyed_table.upsert(
            create_local_dataframe(spark, changes.items(), SCHEMA),
            delete_when=col("value") < 0,
        )
        state = {key: value for key, value in (state | changes).items() if value != -1}
        snapshots.append((keyed_table.read(), state))
    assert all(dict(df.collect()) == expected for df, expected in snapshots)
    assert list(tmp_path.glob("*snapshot*"))
    keys_df = create_local_dataframe(spark, [("b",), ("b",), ("z",)], "key string")
    assert to_sorted_tuples(keyed_table.lookup(keys_df), "*") == [("b", 5)]


def test_lookup_prunes_week_partitions(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        DATED_SCHEMA,
        ("business_date",),
        PARTITION_BY_WEEK,
        compact_after=1,
    )
    for value in (1, 2):
        keyed_table.upsert(
            create_local_dataframe(
                spark, [(day(n), value) for n in range(value, 99)], DATED_SCHEMA
            )
        )
    result_df = keyed_table.lookup(
        create_local_dataframe(spark, [(day(1),), (day(90),)], "business_date date")
    )
    assert to_sorted_tuples(result_df, "*") == [(day(1), 1), (day(90), 2)]
    assert get_week_partitions(result_df.inputFiles()) == {
        epoch_week(1),
        epoch_week(90),
    }
    assert keyed_table.lookup(
        create_local_dataframe(spark, [], "business_date date")
    ).isEmpty()


def test_small_upserts_skip_unaffected_partitions_and_bound_directory_count(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            DATED_SCHEMA,
            ("business_date",),
            PARTITION_BY_WEEK,
            compact_after=3,
        )

    state = {day(n): 0 for n in (-265, -100, 30, 60, 100)}
    open_table().upsert(create_local_dataframe(spark, state.items(), DATED_SCHEMA))
    [initial_dir] = tmp_path.iterdir()
    initial_files = set(initial_dir.rglob("*.parquet"))
    keyed_table = open_table()
    for batch_no in range(1, 41):
        changes = {day(100): batch_no} | (
            {day(-265): batch_no} if batch_no == 40 else {}
        )
        batch_df = create_local_dataframe(spark, changes.items(), DATED_SCHEMA)
        keyed_table.upsert(batch_df)
        state |= changes
        assert len(list(tmp_path.iterdir())) <= 13

    affected_weeks = {epoch_week(100), epoch_week(-265)}
    assert (
        get_week_partitions(keyed_table.read(during=batch_df).inputFiles())
        == affected_weeks
    )
    assert (
        get_week_partitions(set(tmp_path.rglob("*.parquet")) - initial_files)
        == affected_weeks
    )
    assert dict(open_table().read().collect()) == state
    assert all(path.exists() for path in initial_files)
    assert keyed_table.outdated() == [(initial_dir.name, epoch_week(100))]


def test_empty_upsert_leaves_no_directory(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), SCHEMA, ("key",)).upsert(
        create_local_dataframe(spark, [], SCHEMA)
    )
    assert not list(tmp_path.iterdir())


def test_read_ignores_uncommitted_upsert(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",))
    for value in (1, 2):
        keyed_table.upsert(create_local_dataframe(spark, [("a", value)], SCHEMA))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert to_sorted_tuples(keyed_table.read(), "*") == [("a", 1)]
    keyed_table.upsert(create_local_dataframe(spark, [("b", 3)], SCHEMA))
    assert to_sorted_tuples(keyed_table.read(), "*") == [("a", 1), ("b", 3)]


def test_merged_sales_match_latest_records(spark, messy, tmp_path):
    for batch in overlapping_batches("daily_sales"):
        CurrentDailySales(spark, str(tmp_path)).merge(
            table(spark, "daily_sales", batch)
        )

    versions_by_key = {}
    for row in messy_tables()["daily_sales"]:
        versions = versions_by_key.setdefault(
            (row["store_id"], row["business_date"]), {}
        )
        versions[row["record_id"]] = row["reported_at"]
    sql = f"SELECT * EXCLUDE (report_year, week_no) FROM ({load_sql('current_sales')})"
    expected = run_sql(sql, messy)
    for row in expected:
        versions = versions_by_key[row["store_id"], row["business_date"]]
        row.update(n_versions=len(versions), first_reported_at=min(versions.values()))
    assert_same_rows(
        null_non_finite(CurrentDailySales(spark, str(tmp_path)).read()), expected
    )


def test_failed_merge_can_be_retried(spark, tmp_path):
    sales = CurrentDailySales(spark, str(tmp_path))
    versions = make_rows("business_date total_sales", [(day(1), 5), (day(1), 6)])
    feed_df = table(spark, "daily_sales", versions)
    correction_df = feed_df.filter(col("record_id") == 2).repartition(1)
    sales.merge(feed_df.filter(col("record_id") == 1))
    with pytest.raises(Exception, match="lost"):
        sales.merge(
            correction_df.withColumn("total_sales", raise_error("lost").cast("double"))
        )
    assert to_sorted_tuples(sales.read(), "total_sales", "n_versions") == [(5, 1)]
    sales.merge(correction_df)
    assert to_sorted_tuples(sales.read(), "total_sales", "n_versions") == [(6, 2)]


def test_merge_handles_dates_with_mistyped_years(spark, tmp_path):
    sales = CurrentDailySales(spark, str(tmp_path))
    dates = [date(25, 3, 1), date(9999, 12, 31)]
    for _ in range(2):
        sales.merge(table(spark, "daily_sales", [{"business_date": d} for d in dates]))
    assert to_sorted_tuples(sales.read(), "business_date", "n_versions") == [
        (d, 1) for d in dates
    ]


def test_late_arriving_version_is_inserted_in_order(spark, tmp_path):
    first, late, last = (
        {"report_year": 2025, "week_no": 1, **version}
        for version in make_rows(
            "record_id reported_at actual_usage",
            [(1, midnight(8), 100), (3, midnight(9), 110), (2, midnight(10), 105)],
        )
    )
    history = ReportHistory(spark, str(tmp_path))
    for batch in (
        [first, last],
        [late, {**late, "record_id": 4, "week_no": 99}],
        [first],
    ):
        history.merge(table(spark, "weekly_usage", batch))
    columns = (
        "version_no",
        "record_id",
        "valid_to",
        "is_current",
        "actual_usage_change",
    )
    assert to_sorted_tuples(history.read(), *columns) == [
        (1, 1, midnight(9), False, None),
        (2, 3, midnight(10), False, 10),
        (3, 2, None, True, -5),
    ]
    assert to_sorted_tuples(
        history.as_of(midnight(10) - timedelta(seconds=1)), "actual_usage"
    ) == [(110,)]
    assert to_sorted_tuples(history.as_of(midnight(10)), "actual_usage") == [(105,)]


def test_version_numbers_are_unchanged_when_report_exceeds_max_versions(spark):
    versions = [
        {
            "report_year": 2025,
            "week_no": 1,
            "reported_at": midnight(n % 3),
            "actual_usage": n,
        }
        for n in range(200)
    ]
    feed_df = table(spark, "weekly_usage", versions)
    assert_same_rows(
        assign_version_numbers(feed_df, max_versions=10),
        assign_version_numbers(feed_df),
    )


def test_refresh_recomputes_only_changed_stores(spark, messy, tmp_path):
    daily_df, weekly_df = (
        read_table(spark, messy, name) for name in ("daily_sales", "weekly_usage")
    )
    is_new_day = (col("store_id") == 1) & (col("record_id") > 200)
    is_new_report = (col("store_id") == 3) & (col("record_id") > 200)
    efficiency.refresh_efficiency(
        daily_df.filter(~is_new_day), weekly_df.filter(~is_new_report), str(tmp_path)
    )
    changed_stores_df = efficiency.get_affected_stores(
        daily_df.filter(is_new_day), weekly_df.filter(is_new_report)
    )
    expected = run_sql(load_sql("projection_efficiency"), messy)

    before_df, after_df = efficiency.refresh_efficiency(
        daily_df, weekly_df, str(tmp_path), changed_stores_df
    )
    assert_same_rows(after_df, expected)
    written_df = spark.read.parquet(
        str(max((tmp_path / "current_efficiency").iterdir()))
    )
    assert to_sorted_tuples(written_df.select("store_id").distinct(), "store_id") == [
        (1,),
        (3,),
    ]
    assert set(
        to_sorted_tuples(
            efficiency.compare_snapshots(before_df, after_df).filter("is_new"),
            "store_id",
        )
    ) == {(3,)}

    _, rerun_df = efficiency.refresh_efficiency(
        daily_df, weekly_df, str(tmp_path), changed_stores_df
    )
    assert_same_rows(rerun_df, expected)


def test_filters_feeds_by_store_with_and_without_broadcast(spark, messy):
    feed_df = read_table(spark, messy, "daily_sales").select("record_id", "store_id")
    stores_df = create_local_dataframe(
        spark, [(1,), (1,), (3,), (404,)], "store_id bigint"
    )
    for max_broadcast in (1, 10):
        [filtered_df] = efficiency.filter_feeds_by_stores(
            stores_df, feed_df, max_broadcast=max_broadcast
        )
        assert_same_rows(filtered_df, feed_df.filter("store_id IN (1, 3)"))

"""Ingestion and export jobs: CSV loading, feed validation, consolidation and publishing."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from traywise.domain import METRICS
from traywise.operators.distribution import (
    MAX_GROUP_ROWS,
    has_oversized_group,
    with_running_sums_and_lags,
)
from traywise.operators.feeds import distinct_records, null_non_finite
from traywise.operators.validation import validate_records
from traywise.sources.csv_files import CsvLayout, parse_csv_files
from traywise.sources.outputs import (
    asc_nulls_last,
    read_csv,
    write_csv_per_store,
    write_table,
)
from traywise.sources.tables import small_parquet_batches

USAGE_COLUMNS = ("item", "week_no", "report_year", "file_name", *METRICS)


def load_csv_files(files: DataFrame, layout: CsvLayout, output_dir: str) -> DataFrame:
    """Parse, write and return all data lines from CSV files of one kind.

    A single pass writes typed rows to ``<kind>_lines/status=accepted`` and quarantined rows to
    ``<kind>_lines/status=rejected``, so the two partitions always reconcile with the input.
    """
    path = f"{output_dir}/{layout.kind}_lines"
    with small_parquet_batches(files.sparkSession):
        return write_table(parse_csv_files(files, layout), path, ["status"])


def validate_feed(
    feed: DataFrame, rules: Mapping[str, Column], output_dir: str
) -> DataFrame:
    """Deduplicate and validate the feed, then write and return each record with its violations.

    A single pass writes ``checked_records/status=clean`` and ``checked_records/status=quarantined``.
    """
    validated = validate_records(distinct_records(feed), rules)
    return write_table(validated, f"{output_dir}/checked_records", ["status"])


def consolidate_usage(sources: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Union the usage from all reporting channels into one table with a ``source`` column."""
    source_dfs = [
        usage.select(lit(source).alias("source"), "store_id", *USAGE_COLUMNS)
        for source, usage in sources.items()
    ]
    usage = null_non_finite(reduce(DataFrame.unionByName, source_dfs))
    return write_table(usage, f"{output_dir}/consolidated_usage")


def publish_usage(
    weekly_usage: DataFrame, output_dir: str, max_store_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Write each store's usage history to its own CSV folder, then read it back and return it.

    Lines are numbered chronologically, so a history that spans several files can be reassembled.
    """
    needs_split = has_oversized_group(weekly_usage, ["store_id"], max_store_rows)
    sort_order = asc_nulls_last(["report_year", "week_no", "item", "record_id"])
    numbered = with_running_sums_and_lags(
        distinct_records(weekly_usage),
        ["store_id"],
        sort_order,
        split=needs_split,
        sums={"earlier": lit(1)},
    )
    lines = numbered.select(
        "record_id", "store_id", (col("earlier") + 1).alias("line_no"), *USAGE_COLUMNS
    ).replace("", None, ["item", "file_name"])
    path = f"{output_dir}/usage_by_store"
    # Unless a store had to be split, numbering has already shuffled its lines into one partition.
    sort = lines.orderBy if needs_split else lines.sortWithinPartitions
    write_csv_per_store(sort("store_id", "line_no"), path)
    return read_csv(lines.sparkSession, path, lines.schema, line_breaks=True).select(
        *lines.columns
    )

"""Usage report data quality checks: missing files, header drift, item typos, unparseable metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    exists,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    levenshtein,
    lit,
    lower,
    map_entries,
    map_from_entries,
    map_values,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from traywise.domain import METRIC_HEADERS, METRICS, Horizon
from traywise.functions.dates import parse_period_from_file_name
from traywise.functions.text import equals_ignore_case, trimmed
from traywise.operators.grid import CELL_KEY, FILE_KEY, cell_at, metric_in
from traywise.operators.usage_reports import KEY_LABEL, find_item_rows

# 2**14 HyperLogLog registers give a standard error near 0.8%; small counts are exact in practice.
_SKETCH_BITS = 14


def submission_calendar(uploads: DataFrame, horizon: Horizon = Horizon()) -> DataFrame:
    """Classify each store's horizon weeks as missing, single or repeated, based on file names."""
    period = parse_period_from_file_name("file_name")
    in_year = period["report_year"] == horizon.start.year
    in_horizon = in_year & period["week_no"].between(1, horizon.weeks)
    newest_file = max_by("file_name", struct("modified_at", "file_id")).alias(
        "newest_file"
    )
    # Group files that match no horizon week under week 0, so their store still appears in the output.
    uploads_by_week = uploads.groupBy(
        "store_id", when(in_horizon, period["week_no"]).otherwise(0).alias("week_no")
    )
    calendars_df = (
        uploads_by_week.agg(
            struct(F.count("*").alias("n_files"), newest_file).alias("files")
        )
        .groupBy("store_id")
        .agg(
            map_from_entries(collect_list(struct("week_no", "files"))).alias("by_week")
        )
    )
    files = col("by_week")[col("week_no")]
    status = when(files.isNull(), "missing").when(files["n_files"] == 1, "single")
    week_numbers = explode(sequence(lit(1), lit(horizon.weeks)))
    return calendars_df.withColumn("week_no", week_numbers).select(
        "store_id",
        "week_no",
        coalesce(files["n_files"], lit(0)).alias("n_files"),
        files["newest_file"].alias("newest_file"),
        status.otherwise("repeated").alias("status"),
    )


def summarize_header_layouts(rows: DataFrame) -> DataFrame:
    """Count the rows, files, stores, and missing or duplicate metrics of each header layout."""
    labels = sort_array(map_entries("cells"))["value"]["label"]
    layout = array_join(array_remove(labels, ""), "|")
    layout_counts_df = (
        rows.filter(
            exists(
                map_values("cells"),
                lambda cell: equals_ignore_case(cell["label"], KEY_LABEL),
            )
        )
        .groupBy(layout.alias("layout"), *FILE_KEY)
        .count()
        .groupBy("layout")
        .agg(
            F.sum("count").alias("header_rows"),
            F.count("*").alias("n_files"),
            count_distinct("store_id").alias("n_stores"),
        )
    )
    header_counts = transform(
        lit(list(METRIC_HEADERS.values())),
        lambda header: size(
            F.filter(split("layout", r"\|"), lambda label: label == header)
        ),
    )
    return layout_counts_df.withColumns(
        {
            "missing_metrics": size(F.filter(header_counts, lambda count: count == 0)),
            "repeated_metrics": size(F.filter(header_counts, lambda count: count > 1)),
        }
    )


def find_fuzzy_item_matches(
    cells: DataFrame, items: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find texts within ``max_distance`` edits of an item, in files with no exact match for it.

    An edit changes a string's length by at most one, so length is used as a blocking key: each text
    is only joined to items of similar length.
    """
    texts_df = cells.filter(col("text_value").isNotNull())
    texts_df = texts_df.select(*CELL_KEY, trimmed("text_value").alias("found_text"))
    normalized_df = texts_df.withColumn("text", lower("found_text")).withColumn(
        "size", length("text")
    )
    targets_df = items.select("item", lower("item").alias("target"))
    candidate_lengths = sequence(
        length("target") - max_distance, length("target") + max_distance
    )
    matches_df = (
        normalized_df.join(
            targets_df.withColumn("size", explode(candidate_lengths)), "size"
        )
        .withColumn("distance", levenshtein("text", "target", max_distance))
        .filter(col("distance") >= 0)
    )
    has_exact_match = bool_or(col("found_text") == col("item"))
    return (
        matches_df.groupBy(*FILE_KEY, "item", "found_text", "distance")
        .agg(count_distinct("sheet_idx", "row_no", "col_no").alias("n_cells"))
        .withColumn(
            "spelt_right", has_exact_match.over(Window.partitionBy(*FILE_KEY, "item"))
        )
        .filter(~col("spelt_right"))
        .drop("spelt_right")
    )


def estimate_item_coverage(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate distinct stores and files per reported item, using mergeable HyperLogLog sketches."""
    sketches_df = (
        find_item_rows(rows)
        .groupBy("item")
        .agg(
            F.count("*").alias("n_lines"),
            hll_sketch_agg("store_id", _SKETCH_BITS).alias("stores"),
            hll_sketch_agg(xxhash64(*FILE_KEY), _SKETCH_BITS).alias("files"),
        )
    )
    return sketches_df.join(
        items.select("item", lit(True).alias("listed")), "item", "left"
    ).select(
        "item",
        col("listed").isNotNull().alias("tracked"),
        "n_lines",
        hll_sketch_estimate("stores").alias("approx_stores"),
        hll_sketch_estimate("files").alias("approx_files"),
    )


def find_unparsed_metrics(rows: DataFrame) -> DataFrame:
    """Return the unparseable texts in each metric column, with their cell and store counts."""
    metric_cells_df = (
        find_item_rows(rows)
        .select("store_id", posexplode(transform("header.metric_cols", cell_at)))
        .toDF("store_id", "position", "cell")
    )
    cell = col("cell")
    metric = lit(list(METRICS))[col("position")]
    return (
        metric_cells_df.filter(cell["label"].isNotNull() & metric_in(cell).isNull())
        .groupBy(metric.alias("metric"), cell["label"].alias("raw_text"))
        .agg(
            F.count("*").alias("n_cells"), count_distinct("store_id").alias("n_stores")
        )
    )

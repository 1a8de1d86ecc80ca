"""Locate and extract the item table in weekly usage reports, at any position on any sheet.

A report has a header row with an "Item" cell and some metric labels, in any column order, and one
row per item below it. The operators take sheet rows (see :mod:`traywise.operators.grid`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    first,
    last,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from traywise.domain import METRIC_HEADERS, METRICS
from traywise.functions.dates import parse_period_from_file_name
from traywise.functions.text import equals_ignore_case
from traywise.operators.grid import (
    cell_at,
    file_columns,
    find_leftmost_column,
    metric_in,
    sheet_window,
)

# The item column's header label, the total row's label, and the maximum number of rows to search
# for a header above an item's first occurrence.
KEY_LABEL = "item"
TOTAL_LABEL = "total"
MAX_HEADER_ROW_DISTANCE = 60


def extract_item_metrics(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Extract the metrics for each of ``items`` per file, from the first sheet with a matching row.

    The period is parsed from the file name. A metric is null if its header is missing or its cell
    is not numeric; the row still counts as a match.
    """
    file_cols = file_columns(rows)
    item_window = Window.partitionBy(*file_cols, "item").orderBy("sheet_idx", "row_no")
    item_rows_df = (
        _find_item_mentions(rows, items)
        .filter("is_item_line")
        .withColumn("choice", row_number().over(item_window))
        .filter(col("choice") == 1)
        .withColumns(parse_period_from_file_name("file_name"))
    )
    return _with_metrics(
        item_rows_df,
        *file_cols,
        "item",
        "sheet_idx",
        "row_no",
        "week_no",
        "report_year",
    )


def trace_item_search(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Report the :func:`extract_item_metrics` search outcome for each sheet that mentions an item."""
    file_cols = file_columns(rows)
    searches_df = (
        _find_item_mentions(rows, items)
        .groupBy(*file_cols, "item", "sheet_idx")
        .agg(
            F.min("row_no").alias("anchor_row"),
            F.min("header.row_no").alias("header_row"),
            F.min("header.key_col").alias("key_col"),
            F.min(when(col("is_item_line"), col("row_no"))).alias("item_row"),
        )
    )
    has_item_row = col("item_row").isNotNull()
    selected_sheet = F.min(when(has_item_row, col("sheet_idx"))).over(
        Window.partitionBy(*file_cols, "item")
    )
    outcome = (
        when(col("header_row").isNull(), "no_header")
        .when(~has_item_row, "no_item_row")
        .when(col("sheet_idx") == selected_sheet, "used")
        .otherwise("shadowed")
    )
    trace_cols = ("anchor_row", "header_row", "key_col", "item_row")
    return searches_df.select(
        *file_cols, "sheet_idx", "item", *trace_cols, outcome.alias("outcome")
    )


def find_item_rows(rows: DataFrame) -> DataFrame:
    """Return rows with an ``item`` under the nearest preceding ``header``, at any distance."""
    row_window = sheet_window(rows).orderBy("row_no")
    key_col = find_leftmost_column(_is_key_label)
    return (
        rows.withColumn("header", when(key_col.isNotNull(), _parse_header_row()))
        .withColumn("header", last("header", ignorenulls=True).over(row_window))
        .filter(col("header.row_no") < col("row_no"))
        .withColumn("item", cell_at(col("header.key_col"))["label"])
        .filter((col("item") != "") & ~equals_ignore_case("item", TOTAL_LABEL))
    )


def extract_line_items(rows: DataFrame) -> DataFrame:
    """Extract all line items and their metrics from every sheet, including untracked items."""
    item_rows_df = find_item_rows(rows).withColumn("header_row", col("header.row_no"))
    return _with_metrics(
        item_rows_df, *file_columns(rows), "sheet_idx", "row_no", "header_row", "item"
    )


def _find_item_mentions(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Return each cell that matches one of ``items``, with the header resolved for that item and sheet.

    The header is resolved from the item's first occurrence on the sheet only, so an occurrence in
    the title prevents a match in the table below. Rows with neither an item nor a header are
    filtered out before the single shuffle.
    """
    file_cols = file_columns(rows)
    label = col("cell.label")
    is_item_match = col("item").isNotNull()
    candidate_cells_df = (
        rows.select("*", explode("cells").alias("col_no", "cell"))
        .filter(label.isNotNull())
        .join(items.select("item"), label == col("item"), "left")
        .filter(is_item_match | _is_key_label(label))
        .select(
            *file_cols,
            "sheet_idx",
            "row_no",
            "col_no",
            "item",
            when(_is_key_label(label), _parse_header_row()).alias("header"),
            when(is_item_match, col("cells")).alias("cells"),
        )
        .repartition(*file_cols)
    )
    row_window = sheet_window(rows).orderBy("row_no")
    item_window = Window.partitionBy(*file_cols, "item", "sheet_idx").orderBy("row_no")
    header_in_range = when(
        col("row_no") - col("header.row_no") <= MAX_HEADER_ROW_DISTANCE, col("header")
    )
    return (
        candidate_cells_df.withColumn(
            "header", last("header", ignorenulls=True).over(row_window)
        )
        .filter(is_item_match)
        .withColumn("header", first(header_in_range).over(item_window))
        .withColumn(
            "is_item_line",
            (col("col_no") == col("header.key_col"))
            & (col("row_no") > col("header.row_no")),
        )
    )


def _is_key_label(label: Column) -> Column:
    return equals_ignore_case(label, KEY_LABEL)


def _parse_header_row() -> Column:
    """Return a header row's item and metric column positions, using the leftmost of any duplicates."""
    metric_cols = transform(
        lit(list(METRIC_HEADERS.values())),
        lambda header: find_leftmost_column(lambda label: label == header),
    )
    return struct(
        "row_no",
        find_leftmost_column(_is_key_label).alias("key_col"),
        metric_cols.alias("metric_cols"),
    )


def _with_metrics(item_rows_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    values = transform(transform("header.metric_cols", cell_at), metric_in)
    return item_rows_df.withColumn("values", values).select(
        *passthrough_cols,
        *(col("values")[index].alias(name) for index, name in enumerate(METRICS)),
    )

"""Sheet rows: the spreadsheet representation used by the extraction operators.

A sheet row has ``sheet_idx``, ``row_no`` and ``cells``, a map from column number to the cell's
trimmed ``label``, its ``number`` and its ``day``. All other columns identify the file. Blank cells
and rows are omitted, so offsets must be computed from row numbers rather than by counting rows.

Lookups use windows partitioned by sheet. The file format limits a sheet to 1,048,576 rows of 16,384
columns, so window partition size does not grow with the number of files that a store sends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    map_filter,
    map_from_entries,
    map_keys,
    struct,
    transform_values,
)

from traywise.domain import PLAN_YEAR
from traywise.functions.dates import parse_cell_date
from traywise.functions.numbers import finite_or_null, parse_amount, parse_metric
from traywise.functions.text import trimmed
from traywise.operators.distribution import (
    aggregate_in_bounded_tasks,
    with_column_no_pushdown,
)

FILE_KEY = ("store_id", "file_name")
SHEET_ROW_KEY = (*FILE_KEY, "sheet_idx", "row_no")
CELL_KEY = (*SHEET_ROW_KEY, "col_no")


def rows_from_cells(cells: DataFrame) -> DataFrame:
    """Group a cell-level table into sheet rows, dropping duplicate cells."""
    return aggregate_in_bounded_tasks(cells, SHEET_ROW_KEY, _group_cells_by_row)


def _group_cells_by_row(cells: DataFrame) -> DataFrame:
    cell = _normalize_cell(
        col("text_value"), finite_or_null(col("num_value")), col("ts_value")
    )
    entries = collect_set(struct("col_no", cell))
    return cells.groupBy(*SHEET_ROW_KEY).agg(map_from_entries(entries).alias("cells"))


def rows_from_workbooks(decoded_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert decoded workbooks to sheet rows without a shuffle, keeping ``passthrough_cols``."""
    cells = transform_values(
        "cells",
        lambda _, cell: _normalize_cell(
            cell["text_value"], cell["num_value"], cell["ts_value"]
        ),
    )
    rows = decoded_df.select(*SHEET_ROW_KEY, *passthrough_cols, "cells")
    return with_column_no_pushdown(rows, "cells", cells)


def _normalize_cell(text: Column, number: Column, timestamp: Column) -> Column:
    return struct(
        trimmed(text).alias("label"),
        number.alias("number"),
        timestamp.cast("date").alias("day"),
    )


def file_columns(rows: DataFrame) -> list[str]:
    """Return the names of the columns that identify a sheet row's source file."""
    return [
        name for name in rows.columns if name not in ("sheet_idx", "row_no", "cells")
    ]


def sheet_window(rows: DataFrame) -> WindowSpec:
    """Return a window partitioned by file and sheet."""
    return Window.partitionBy(*file_columns(rows), "sheet_idx")


def cell_at(col_no: Column | int) -> Column:
    """Return the row's cell at ``col_no``, or null if it is blank."""
    return col("cells")[col_no]


def find_leftmost_column(predicate: Callable[[Column], Column]) -> Column:
    """Return the lowest column number whose label satisfies ``predicate``, or null if none does."""
    return array_min(
        map_keys(map_filter("cells", lambda _, cell: predicate(cell["label"])))
    )


def parse_cell_amount(cell: Column) -> Column:
    """Parse a cell as an amount in dollars or trays."""
    return parse_amount(cell["number"], cell["label"])


def metric_in(cell: Column) -> Column:
    """Parse a cell as a report metric."""
    return parse_metric(cell["number"], cell["label"])


def parse_distinct_cells(cells: DataFrame, year: int = PLAN_YEAR) -> DataFrame:
    """Deduplicate cells and parse each as a label, an amount, a metric and a date."""
    text = col("text_value")
    number = col("num_value")
    values_df = cells.select(*CELL_KEY, text, number, "ts_value")
    # The cells of a sheet row compress well together, and the file format bounds their number.
    distinct_df = aggregate_in_bounded_tasks(
        values_df, SHEET_ROW_KEY, lambda df: df.distinct()
    )
    return distinct_df.withColumn("label", trimmed(text)).select(
        *CELL_KEY,
        "label",
        parse_amount(number, text).alias("amount"),
        parse_metric(number, text).alias("metric"),
        parse_cell_date(col("ts_value").cast("date"), col("label"), year).alias(
            "cell_date"
        ),
    )

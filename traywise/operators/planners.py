"""Extract daily sales, tray plans and sales projections from managers' planning sheets.

A planner has one block per week. Dates run across a row, and the rows below it are named in a label
column; a side table lists each day's trays. The operators take the sheet rows of the planner tab
(see :mod:`traywise.operators.grid`). A day may be entered more than once, within or across
planners, so each operator documents which duplicate it keeps, ordered by file name and position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    desc,
    inline,
    last,
    lit,
    map_entries,
    map_filter,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from traywise.domain import PLAN_YEAR, SHIFT_SALES_COLUMNS, STORE_DAY_KEY, TRAY_COLUMNS
from traywise.functions.dates import looks_like_date, parse_cell_date
from traywise.functions.text import equals_ignore_case
from traywise.operators.distribution import with_column_no_pushdown
from traywise.operators.feeds import keep_first, keep_last
from traywise.operators.grid import (
    parse_cell_amount,
    cell_at,
    file_columns,
    sheet_window,
)

# Planner template: the label column and the criteria for detecting a week and its total row.
LABEL_COLUMN = 3
TOTAL_LABEL = "total"
MIN_WEEK_DATES = 5
MAX_TOTAL_ROW_DISTANCE = 25
# Projection rows: their labels, the AM row's offset from the date row, and the seven day columns.
AM_LINE_LABEL = "am projected"
PM_LINE_LABEL = "pm projected"
PROJECTION_OFFSET = 7
FIRST_DAY_COLUMN, LAST_DAY_COLUMN = 4, 10
# Side table: its columns and the number of rows under the "AM" ... "PM" header.
TRAY_DATE_COLUMN = 15
AM_COLUMN = 16
IN_PROCESS_COLUMN = 17
PM_COLUMN = 18
TRAY_TABLE_ROWS = 7

# A row with at least this many dates was probably meant as a week, so the audit includes it.
MIN_AUDITED_DATES = 3

_ROW_POSITION_COLUMNS = ("file_name", "sheet_idx", "row_no")


def extract_sales_entries(rows: DataFrame, year: int = PLAN_YEAR) -> DataFrame:
    """Return one row per date cell that has an amount in the same column of its week's total row."""
    position_cols = [*file_columns(rows), "sheet_idx", "row_no"]
    weeks_df = _find_date_rows(rows, MIN_WEEK_DATES).filter(col("total").isNotNull())
    return weeks_df.select(*position_cols, inline(_days_with_totals(year)))


def extract_daily_totals(rows: DataFrame, year: int = PLAN_YEAR) -> DataFrame:
    """Return the first sales entry per store and date, flagging conflicting duplicates."""
    entries_by_day = extract_sales_entries(rows, year).groupBy(*STORE_DAY_KEY)
    return entries_by_day.agg(
        F.min(struct(*_ROW_POSITION_COLUMNS, "col_no", "total_sales")).alias("first"),
        count("*").alias("n_candidates"),
        (F.min("total_sales") < F.max("total_sales")).alias("conflicting"),
    ).select(
        *STORE_DAY_KEY,
        *(f"first.{name}" for name in ("total_sales", "file_name", "row_no", "col_no")),
        "n_candidates",
        "conflicting",
    )


def extract_shift_plans(rows: DataFrame, year: int = PLAN_YEAR) -> DataFrame:
    """Extract planned trays, keeping the last entry per store and date even if it is blank."""
    side_table_df = _with_tray_cells(rows, year).filter(_is_side_table_row())
    entries_df = _with_header_above(side_table_df, sheet_window(rows)).filter(
        _is_tray_entry()
    )
    latest_df = keep_last(
        entries_df.select(*STORE_DAY_KEY, *_ROW_POSITION_COLUMNS, *TRAY_COLUMNS),
        STORE_DAY_KEY,
        _ROW_POSITION_COLUMNS,
    )
    return latest_df.select(*STORE_DAY_KEY, *TRAY_COLUMNS, "file_name", "row_no")


def daily_sales(rows: DataFrame, sheet_name: str, year: int = PLAN_YEAR) -> DataFrame:
    """Return each day's sales with its planned trays, if any.

    Matches a left join of :func:`extract_daily_totals` to :func:`extract_shift_plans`, but extracts
    both entry types in one pass over the sheet and combines them in one aggregation.
    """
    parsed_df = _with_tray_cells(_with_dates(rows), year)
    parsed_df = parsed_df.filter(
        (size("dates") >= MIN_WEEK_DATES) | _is_total_row() | _is_side_table_row()
    )
    enriched_df = _with_header_above(
        _with_total_below(parsed_df, sheet_window(rows)), sheet_window(rows)
    )

    sales_entries = coalesce(_days_with_totals(year), array())
    null_sales = lit(None).cast("double").alias("total_sales")
    tray_entry = struct(
        lit(TRAY_DATE_COLUMN).alias("col_no"), "business_date", null_sales
    )
    all_entries = when(
        _is_tray_entry(), concat(sales_entries, array(tray_entry))
    ).otherwise(sales_entries)
    entries_df = enriched_df.select(
        "store_id", *_ROW_POSITION_COLUMNS, *TRAY_COLUMNS, inline(all_entries)
    )
    is_sale = col("total_sales").isNotNull()
    daily_df = entries_df.groupBy(*STORE_DAY_KEY).agg(
        F.min(
            when(is_sale, struct(*_ROW_POSITION_COLUMNS, "col_no", "total_sales"))
        ).alias("sale"),
        F.max(when(~is_sale, struct(*_ROW_POSITION_COLUMNS, *TRAY_COLUMNS))).alias(
            "plan"
        ),
    )
    return daily_df.filter("sale IS NOT NULL").select(
        *STORE_DAY_KEY,
        "sale.total_sales",
        lit(sheet_name).alias("sheet"),
        *(f"plan.{name}" for name in TRAY_COLUMNS),
    )


def projected_sales(rows: DataFrame) -> DataFrame:
    """Extract AM and PM projected sales, keeping the first entry per store and date even if blank.

    Only datetime cells count as projection dates; text dates are ignored. Each row derives its
    block's AM row number as a grouping key, so a block's date, AM and PM rows are combined in one
    aggregation without a join or a sort.
    """
    label = cell_at(LABEL_COLUMN)["label"]
    row_no = col("row_no").cast("bigint")
    day_col_nos = sequence(lit(FIRST_DAY_COLUMN), lit(LAST_DAY_COLUMN))
    week_cells_df = rows.withColumn("week", transform(day_col_nos, cell_at))
    roles = {
        "dates": (array_max("week.day").isNotNull(), row_no + PROJECTION_OFFSET),
        "am": (equals_ignore_case(label, AM_LINE_LABEL), row_no),
        "pm": (equals_ignore_case(label, PM_LINE_LABEL), row_no - 1),
    }
    role_structs = [
        when(condition, struct(lit(role).alias("role"), am_row.alias("am_row")))
        for role, (condition, am_row) in roles.items()
    ]
    sheet_key = [*file_columns(rows), "sheet_idx"]
    blocks_df = (
        week_cells_df.select(
            *sheet_key, "week", inline(array_compact(array(*role_structs)))
        )
        .groupBy(*sheet_key, "am_row")
        .agg(
            *(
                F.max(when(col("role") == role, col("week"))).alias(role)
                for role in roles
            )
        )
        .dropna(subset=list(roles))
    )
    entries_df = (
        blocks_df.select(
            *sheet_key, "am_row", posexplode(arrays_zip(*roles)).alias("offset", "day")
        )
        .select(
            *sheet_key,
            col("am_row").cast("int").alias("row_no"),
            "offset",
            col("day.dates.day").alias("business_date"),
            parse_cell_amount(col("day.am")).alias("am_projected_sales"),
            parse_cell_amount(col("day.pm")).alias("pm_projected_sales"),
        )
        .filter(col("business_date").isNotNull())
    )
    deduped_df = keep_first(
        entries_df, STORE_DAY_KEY, [*_ROW_POSITION_COLUMNS, "offset"]
    )
    return deduped_df.select(
        *STORE_DAY_KEY, *SHIFT_SALES_COLUMNS, "file_name", "row_no"
    )


def audit_week_blocks(rows: DataFrame, year: int = PLAN_YEAR) -> DataFrame:
    """Report the extraction status and matched total row of each candidate date row."""
    date_rows_df = _find_date_rows(rows, MIN_AUDITED_DATES).withColumn(
        "total_row", col("total.row_no")
    )
    # A block's total row is at or below its date row, so the minimum over later rows is the next
    # block's total row.
    bottom_up_window = sheet_window(rows).orderBy(desc("row_no"))
    next_total_row = F.min("total_row").over(
        bottom_up_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    status = (
        when(size("dates") < MIN_WEEK_DATES, "too_few_dates")
        .when(col("total_row").isNull(), "no_total")
        .when(col("total_row") == next_total_row, "borrowed_total")
        .otherwise("ok")
    )
    return date_rows_df.select(
        *file_columns(rows),
        "sheet_idx",
        "row_no",
        size("dates").alias("date_cells"),
        "total_row",
        status.alias("status"),
        size(_days_with_totals(year)).alias("days_read"),
    )


def _find_date_rows(rows: DataFrame, min_dates: int) -> DataFrame:
    """Return rows with at least ``min_dates`` date-like cells, adding ``dates`` and ``total``.

    ``total`` is only populated for rows with enough dates to count as a week.
    """
    has_dates = size("dates") >= min_dates
    candidates_df = _with_dates(rows).filter(has_dates | _is_total_row())
    return _with_total_below(candidates_df, sheet_window(rows)).filter(has_dates)


def _with_dates(rows: DataFrame) -> DataFrame:
    date_cells = map_filter(
        "cells", lambda _, cell: looks_like_date(cell["day"], cell["label"])
    )
    return with_column_no_pushdown(rows, "dates", date_cells)


def _is_total_row() -> Column:
    return equals_ignore_case(cell_at(LABEL_COLUMN)["label"], TOTAL_LABEL)


def _with_total_below(rows: DataFrame, window: WindowSpec) -> DataFrame:
    bottom_up_window = window.orderBy(desc("row_no"))
    within_max_distance = col("total.row_no") - col("row_no") <= MAX_TOTAL_ROW_DISTANCE
    return (
        rows.withColumn("total", when(_is_total_row(), struct("row_no", "cells")))
        .withColumn("total", last("total", ignorenulls=True).over(bottom_up_window))
        .withColumn(
            "total",
            when(within_max_distance & (size("dates") >= MIN_WEEK_DATES), col("total")),
        )
    )


def _with_tray_cells(rows: DataFrame, year: int) -> DataFrame:
    """Parse the side table columns of every row and mark header rows in ``header_row``."""
    is_header = equals_ignore_case(
        cell_at(AM_COLUMN)["label"], "am"
    ) & equals_ignore_case(cell_at(PM_COLUMN)["label"], "pm")
    am_trays = col("bread_am_projection")
    pm_trays = col("bread_pm_projection")
    return rows.withColumns(
        {
            "header_row": when(is_header, col("row_no")),
            "business_date": _parse_date(cell_at(TRAY_DATE_COLUMN), year),
            "bread_am_projection": parse_cell_amount(cell_at(AM_COLUMN)),
            "bread_in_process_by_11": parse_cell_amount(cell_at(IN_PROCESS_COLUMN)),
            "bread_pm_projection": parse_cell_amount(cell_at(PM_COLUMN)),
        }
    ).withColumn("bread_total_projection", am_trays + pm_trays)


def _is_side_table_row() -> Column:
    return col("header_row").isNotNull() | col("business_date").isNotNull()


def _with_header_above(rows: DataFrame, window: WindowSpec) -> DataFrame:
    lookback_window = window.orderBy(col("row_no").cast("bigint")).rangeBetween(
        -TRAY_TABLE_ROWS, -1
    )
    return rows.withColumn("header_row", F.max("header_row").over(lookback_window))


def _is_tray_entry() -> Column:
    return col("header_row").isNotNull() & col("business_date").isNotNull()


def _days_with_totals(year: int) -> Column:
    """Pair each valid date in a date row with the amount in the same column of its total row."""
    days = transform(
        map_entries("dates"),
        lambda entry: struct(
            entry["key"].alias("col_no"),
            _parse_date(entry["value"], year).alias("business_date"),
            parse_cell_amount(col("total.cells")[entry["key"]]).alias("total_sales"),
        ),
    )
    return F.filter(
        days,
        lambda day: day["business_date"].isNotNull() & day["total_sales"].isNotNull(),
    )


def _parse_date(cell: Column, year: int) -> Column:
    return parse_cell_date(cell["day"], cell["label"], year)

"""Column expressions for parsing store-entered dates and deriving 7-day reporting weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    datediff,
    dayofyear,
    floor,
    lit,
    regexp_extract,
    translate,
    when,
)

from traywise.domain import DAYS_PER_WEEK, MAX_WEEK_NO, Horizon

# Patterns for the week and year in report file names, and for hand-entered and CSV dates.
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*"
FILE_PERIOD_PATTERN = rf"(?i)week{_WHITESPACE_PATTERN}(\d{{1,2}}){_WHITESPACE_PATTERN}[, -]?{_WHITESPACE_PATTERN}(\d{{4}})"
MONTH_DAY_PATTERN = r"^\d{1,2}/\d{1,2}\z"
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_period_from_file_name(file_name: Column | str) -> dict[str, Column]:
    """Extract unvalidated ``week_no`` and ``report_year`` from a file name; null if no match."""
    return {
        name: regexp_extract(file_name, FILE_PERIOD_PATTERN, group).try_cast("int")
        for group, name in enumerate(("week_no", "report_year"), start=1)
    }


def date_to_period(date_col: Column | str) -> dict[str, Column]:
    """Derive ``report_year`` and ``week_no``. Weeks restart on 1 January, so week 53 is partial."""
    return {
        "report_year": F.year(date_col),
        "week_no": _elapsed_days_to_week(dayofyear(date_col) - 1),
    }


def horizon_week(date_col: Column | str, horizon: Horizon) -> Column:
    """Return a date's 1-based week number relative to the start of the horizon."""
    return _elapsed_days_to_week(datediff(date_col, lit(horizon.start)))


def _elapsed_days_to_week(elapsed_days: Column) -> Column:
    return (floor(elapsed_days / DAYS_PER_WEEK) + 1).cast("int")


def has_valid_period() -> Column:
    """Check that ``report_year`` is set and ``week_no`` is in range. Never returns null."""
    week = col("week_no")
    return (
        col("report_year").isNotNull() & week.isNotNull() & week.between(1, MAX_WEEK_NO)
    )


def looks_like_date(date_col: Column, label: Column) -> Column:
    """Check whether a cell is a datetime or "M/D" text, including invalid dates such as "2/30"."""
    return date_col.isNotNull() | label.rlike(MONTH_DAY_PATTERN)


def parse_cell_date(date_col: Column, label: Column, year: int) -> Column:
    """Return a cell's date value, falling back to its "M/D" label parsed as a date in ``year``."""
    date_str = concat(lit(f"{year:04d}-"), translate(label, "/", "-"))
    return coalesce(
        date_col, when(label.rlike(MONTH_DAY_PATTERN), date_str.try_cast("date"))
    )


def parse_iso_date(text: Column) -> Column:
    """Parse trimmed yyyy-MM-dd text as a date; null for other formats and invalid dates."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))

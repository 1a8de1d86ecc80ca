"""Parse the CSV files that stores upload into typed rows.

Spark's CSV reader applies one header to all files, but these files have schema drift: columns are
reordered, dropped and added. Each file's header is therefore matched to a declared layout, and its
lines are parsed with column expressions in a single pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    nullifzero,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from traywise.domain import METRICS, TRAY_COLUMNS
from traywise.functions.dates import parse_iso_date
from traywise.functions.numbers import parse_decimal, parse_whole_number
from traywise.functions.text import trimmed
from traywise.operators.distribution import with_column_no_pushdown

_PARSERS = {
    "date": parse_iso_date,
    "double": parse_decimal,
    "int": parse_whole_number,
    "string": lambda text: when(text != "", text),
}
_FIELD_BEFORE_COMMA = r'\G((?:[^,"]++|"[^"]*+")*+),'


@dataclass(frozen=True)
class CsvField:
    """A column to load. ``headers`` lists its accepted header names and defaults to ``name``."""

    name: str
    data_type: str
    headers: tuple[str, ...] = ()
    required: bool = False


@dataclass(frozen=True)
class CsvLayout:
    """The declared schema of one kind of CSV file."""

    kind: str
    fields: tuple[CsvField, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


DAILY_SALES_CSV = CsvLayout(
    "daily_sales",
    (
        CsvField("business_date", "date", ("date",), required=True),
        CsvField("total_sales", "double"),
        CsvField("sheet", "string"),
        *(CsvField(name, "double") for name in TRAY_COLUMNS),
    ),
)

_METRIC_HEADER_ALIASES = {
    "usage_variance_usd": ("usage_variance_usd", "usage_variance_$")
}
WEEKLY_USAGE_CSV = CsvLayout(
    "weekly_usage",
    (
        CsvField("week_no", "int", ("week",)),
        CsvField("report_year", "int", ("year",)),
        CsvField("file_name", "string", ("file",)),
        *(
            CsvField(name, "double", _METRIC_HEADER_ALIASES.get(name, ()))
            for name in METRICS
        ),
    ),
)


def parse_csv_files(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse files of the layout's kind into one row per data line, including invalid lines.

    Each row's ``status`` is "accepted" or "rejected". Rejected rows include the ``reason`` and the
    raw text in ``rejected_line``; ``csv_name`` and ``line_no`` identify the source line.
    """
    lines = _extract_data_lines(files.filter(col("kind") == layout.kind), layout)
    lineage_cols = ["file_id", "store_id", "csv_name", "line_no"]
    raw_fields = with_column_no_pushdown(
        lines, "fields", _split_fields(col("line"))
    ).select(
        *lineage_cols,
        "line",
        when(_has_unclosed_quote(col("line")), "open_quote")
        .when(size("fields") != col("width"), "field_count")
        .alias("shape_fault"),
        *(
            trimmed(get("fields", col("positions")[index])).alias(f"{field.name}_text")
            for index, field in enumerate(layout.fields)
        ),
    )
    parsed = raw_fields.withColumns(
        {
            field.name: _PARSERS[field.data_type](col(f"{field.name}_text"))
            for field in layout.fields
        }
    ).withColumn(
        "reason", coalesce("shape_fault", *map(_validate_field, layout.fields))
    )
    is_rejected = col("reason").isNotNull()
    return parsed.select(
        *lineage_cols,
        *layout.columns,
        "reason",
        when(is_rejected, col("line")).alias("rejected_line"),
        when(is_rejected, "rejected").otherwise("accepted").alias("status"),
    )


def get_accepted_lines(parsed: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the accepted lines as typed rows."""
    accepted = parsed.filter(col("status") == "accepted")
    return accepted.select("file_id", "store_id", *layout.columns)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their source location and rejection reason."""
    rejected = parsed.filter(col("status") == "rejected")
    return rejected.select(
        "file_id", "store_id", "csv_name", "line_no", "reason", "rejected_line"
    )


def _extract_data_lines(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return non-empty data lines with their header's column count and layout field positions."""
    lineage_cols = ["file_id", "store_id", "csv_name"]
    with_lines = files.withColumnRenamed("file_name", "csv_name").select(
        *lineage_cols,
        split(regexp_replace("csv_text", "^\ufeff", ""), "\r?\n").alias("lines"),
    )
    header_line_no = array_position(transform("lines", lambda line: line != ""), True)
    with_header = with_lines.withColumn(
        "header_index", (header_line_no - 1).cast("int")
    ).withColumn(
        "header", transform(_split_fields(get("lines", "header_index")), trimmed)
    )
    with_positions = with_header.select(
        *lineage_cols,
        "lines",
        "header_index",
        size("header").alias("width"),
        array(*map(_find_header_index, layout.fields)).alias("positions"),
    )
    return (
        with_positions.select("*", posexplode_outer("lines").alias("index", "line"))
        .filter((col("index") > col("header_index")) & (col("line") != ""))
        .select(
            *lineage_cols,
            (col("index") + 1).alias("line_no"),
            "line",
            "width",
            "positions",
        )
    )


def _find_header_index(field: CsvField) -> Column:
    aliases = field.headers or (field.name,)
    positions = [nullifzero(array_position("header", alias)) for alias in aliases]
    return (coalesce(*positions) - 1).cast("int")


def _split_fields(line: Column) -> Column:
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_BEFORE_COMMA))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(piece: Column) -> Column:
    unquoted = regexp_replace(trimmed(piece), r'(?s)^"(.*)"\z', "$1")
    return when(piece.contains('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        piece
    )


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)


def _validate_field(field: CsvField) -> Column:
    expects_value = lit(True) if field.required else col(f"{field.name}_text") != ""
    return when(expects_value & col(field.name).isNull(), f"bad_{field.name}")

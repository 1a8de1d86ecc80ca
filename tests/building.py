"""Builders for small synthetic test inputs: tables, cell grids and workbook files."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from traywise.domain import PLANNER_SHEET
from traywise.operators.grid import rows_from_cells
from traywise.sources.tables import SCHEMAS

# Row number -> column number -> text, number or datetime.
Grid = Mapping[int, Mapping[int, object]]

DEFAULT_REPORTED_AT = datetime(2025, 12, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 1 January 2025."""
    return date(2024, 12, 31) + timedelta(days=number)


def midnight(number: int) -> datetime:
    return datetime(2024, 12, 31) + timedelta(days=number)


def build_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table with sequential ids and defaults for other required columns."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    defaults = {
        "store_id": 1,
        "item": "Sub Roll",
        "sheet": PLANNER_SHEET,
        "file_name": "report.xlsx",
        "reported_at": DEFAULT_REPORTED_AT,
        "modified_at": DEFAULT_REPORTED_AT,
    }
    records = [
        {"record_id": n, "file_id": n, **defaults, **row}
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_rows(columns: str, rows: Iterable[tuple]) -> list[dict]:
    """Convert tuples to dicts keyed by the given space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def append_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping]
) -> None:
    """Append one Parquet file to a table atomically, since a streaming query may be reading it."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(table_name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def make_row_cells(first_column: int, *values: object) -> dict[int, object]:
    """Map values to consecutive columns of one row; None leaves the cell blank."""
    return {
        col: value
        for col, value in enumerate(values, first_column)
        if value is not None
    }


def grid_to_cells(grid: Grid, **metadata: object) -> list[dict]:
    """Flatten a grid into cell table rows."""
    value_columns = {str: "text_value", datetime: "ts_value"}
    return [
        {
            "sheet_idx": 1,
            **metadata,
            "row_no": r,
            "col_no": c,
            value_columns.get(type(v), "num_value"): v,
        }
        for r, row in grid.items()
        for c, v in row.items()
    ]


def build_sheet_rows(
    spark: SparkSession, *grids: Grid, file_name: str = "report.xlsx"
) -> DataFrame:
    """Build the sheet rows DataFrame for a single file with one sheet per grid."""
    cells = [
        cell
        for sheet_idx, grid in enumerate(grids, 1)
        for cell in grid_to_cells(grid, sheet_idx=sheet_idx, file_name=file_name)
    ]
    return rows_from_cells(table(spark, "report_cells", cells))


def build_workbook(sheets: Mapping[str, Grid]) -> bytes:
    """Build an XLSX file containing the given sheets."""
    styles = '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'
    return build_workbook_from_xml(
        {name: _sheet_xml(grid) for name, grid in sheets.items()}, styles=styles
    )


def build_workbook_from_xml(
    sheets: Mapping[str, str], strings: str = "", styles: str = "", settings: str = ""
) -> bytes:
    """Build an XLSX file from raw XML fragments. The archive stores the sheets in reverse order."""
    sheet_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="s{n}"/>'
        for name, n in sheet_numbers.items()
    )
    relationships = {
        f"s{n}": ("worksheet", f"worksheets/sheet{n}.xml")
        for n in sheet_numbers.values()
    }
    relationships |= {
        "t": ("sharedStrings", "/xl/sharedStrings.xml"),
        "f": ("styles", "styles.xml"),
    }
    return archive(
        {
            "_rels/.rels": _relationships_xml(
                {"w": ("officeDocument", "xl/workbook.xml")}
            ),
            "xl/_rels/workbook.xml.rels": _relationships_xml(relationships),
            "xl/workbook.xml": (
                f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
                f"{settings}<sheets>{sheets_xml}</sheets></workbook>"
            ),
            "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings}</sst>',
            "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{styles}</styleSheet>',
            **{
                f"xl/worksheets/sheet{sheet_numbers[name]}.xml": (
                    f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{xml}</sheetData></worksheet>'
                )
                for name, xml in reversed(sheets.items())
            },
        }
    )


def archive(parts: Mapping[str, str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as zip_file:
        for path, text in parts.items():
            zip_file.writestr(path, text)
    return buffer.getvalue()


def _relationships_xml(relationships: Mapping[str, tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f"<Relationships>{entries}</Relationships>"


def _sheet_xml(grid: Grid) -> str:
    return "".join(
        f'<row r="{r}">{"".join(_cell_xml(r, c, v) for c, v in sorted(row.items()))}</row>'
        for r, row in sorted(grid.items())
    )


def _cell_xml(row_no: int, col_no: int, value: object) -> str:
    address = f"{chr(ord('A') + col_no - 1)}{row_no}"
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    if isinstance(value, datetime):
        serial = (value - datetime(1899, 12, 30)) / timedelta(days=1)
        return f'<c r="{address}" s="1"><v>{serial}</v></c>'
    return f'<c r="{address}"><v>{value}</v></c>'

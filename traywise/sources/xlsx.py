"""Parse cell values from an XLSX workbook (ECMA-376). Spark runs this once per uploaded file."""

from __future__ import annotations

import io
import lzma
import math
import posixpath
import re
import string
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import IO
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)
from zipfile import BadZipFile, ZipFile

# A cell is (text, number, timestamp) with exactly one of them set; a grid is row -> column -> cell.
Cell = tuple[str | None, float | None, datetime | None]
Grid = dict[int, dict[int, Cell]]

# Exceptions raised while unzipping or parsing corrupt, encrypted or non-XLSX content.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Defined by the file format: sheet size limits and the built-in date and time number format IDs.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)

# Quoted, escaped and bracketed parts of a number format, except elapsed-time codes such as "[h]".
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_DATE_CODES = re.compile("[dmyhs]", re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile("_x([0-9A-Fa-f]{4})_")
_LETTER_VALUES = {
    letter: index % 26 + 1 for index, letter in enumerate(string.ascii_letters)
}
_CHUNK_BYTES = 2**16


def read_sheets(content: bytes) -> list[tuple[str, Grid]]:
    """Return the name and non-empty cells of each sheet, in tab order.

    Raises one of ``CORRUPT_FILE_ERRORS`` if the workbook is unreadable.
    """
    with ZipFile(io.BytesIO(content)) as archive:
        if corrupt_member := archive.testzip():
            raise BadZipFile(f"Bad checksum for {corrupt_member}")
        workbook_path = dict(_read_relationships(archive, "").values())[
            "officeDocument"
        ]
        workbook = fromstring(archive.read(workbook_path))
        if not workbook.tag.endswith("workbook"):
            raise ValueError("The archive holds another kind of document")
        relationships = _read_relationships(archive, workbook_path)
        reader = _SheetReader(archive, workbook, dict(relationships.values()))
        sheets = []
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            _, sheet_path = relationships[attributes["id"]]
            sheets.append((_unescape(attributes["name"]), reader.grid(sheet_path)))
        return sheets


class _SheetReader:
    """Reads sheets using the workbook's shared string table, date styles and date system."""

    def __init__(
        self, archive: ZipFile, workbook: Element, part_paths: dict[str, str]
    ) -> None:
        self.archive = archive
        self.strings: list[str] = []
        self.date_styles: set[str] = set()
        if path := part_paths.get("sharedStrings"):
            self.strings = [
                _extract_text(item) for item in fromstring(archive.read(path))
            ]
        if path := part_paths.get("styles"):
            self.date_styles = _find_date_styles(fromstring(archive.read(path)))
        properties = workbook.find("{*}workbookPr")
        self.from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )

    def grid(self, path: str) -> Grid:
        grid: Grid = {}
        row_no = 0
        with self.archive.open(path) as stream:
            for row in _iter_row_elements(stream):
                row_no = int(row.get("r", row_no + 1))
                if cells := self._row(row):
                    if not (
                        0 < row_no <= MAX_ROWS
                        and 0 < min(cells) <= max(cells) <= MAX_COLUMNS
                    ):
                        raise ValueError("A cell lies outside the sheet")
                    grid.setdefault(row_no, {}).update(cells)
        return grid

    def _row(self, row: Element) -> dict[int, Cell]:
        namespace = row.tag.removesuffix("row")
        value_tag, col_no, cells = f"{namespace}v", 0, {}
        for element in row.findall(f"{namespace}c"):
            letters = element.get("r", "").rstrip(string.digits)
            col_no = (
                _LETTER_VALUES.get(letters)
                or _parse_column_number(letters)
                or col_no + 1
            )
            if cell := self._cell(element, element.findtext(value_tag)):
                cells[col_no] = cell
        return cells

    def _cell(self, element: Element, raw_value: str | None) -> Cell | None:
        cell_type = element.get("t", "n")
        if cell_type == "inlineStr":
            text = "".join(map(_extract_text, element))
        elif not raw_value:
            return None
        elif cell_type == "n":
            return self._number(float(raw_value), element.get("s", "0"))
        elif cell_type == "b":
            return None, float(raw_value.strip() in ("1", "true")), None
        elif cell_type == "d":
            timestamp = datetime.fromisoformat(raw_value) + timedelta(seconds=0.5)
            return None, None, timestamp.replace(microsecond=0, tzinfo=None)
        else:
            text = (
                self.strings[int(raw_value)]
                if cell_type == "s"
                else _unescape(raw_value)
            )
        return (text, None, None) if text else None

    def _number(self, number: float, style_idx: str) -> Cell | None:
        if not math.isfinite(number):
            return None
        if style_idx not in self.date_styles:
            return None, number, None
        if self.from_1904:
            epoch = datetime(1904, 1, 1)
        else:
            # The 1900 date system treats 1900 as a leap year: serial 60 is a nonexistent 29 February.
            epoch = datetime(1899, 12, 31 if 1 <= number < 60 else 30)
        try:
            return (
                None,
                None,
                epoch + timedelta(seconds=math.floor(number * 86_400 + 0.5)),
            )
        except OverflowError:
            return None, number, None


def _iter_row_elements(stream: IO[bytes]) -> Iterator[Element]:
    """Yield a sheet's rows as they are parsed, to avoid holding its entire XML in memory."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    while chunk := stream.read(_CHUNK_BYTES):
        parser.feed(chunk)
        for rows in document.findall("*/{*}sheetData"):
            yield from rows[:-1]
            del rows[:-1]
    parser.close()
    yield from document.findall("*/{*}sheetData/*")


def _read_relationships(archive: ZipFile, path: str) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of the part at ``path`` to its (type, target path in the archive)."""
    folder, name = posixpath.split(path)
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in fromstring(
            archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
    }


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that format a number as a date or time."""
    is_date_format = dict.fromkeys(DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        codes = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
            _DATE_CODES.search(codes)
        )
    return {
        str(style_idx)
        for style_idx, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _extract_text(item: Element) -> str:
    """Return a string item's plain text or concatenated rich text runs, without phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    elements = [item, *item.findall(f"{namespace}r")]
    return _unescape(
        "".join(element.findtext(f"{namespace}t", "") for element in elements)
    )


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + _LETTER_VALUES[letter]
    return number

"""Tests for decoding a single XLSX workbook, using hand-written XML."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime
from xml.sax.saxutils import quoteattr

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import archive, build_workbook, build_workbook_from_xml
from traywise.sources import xlsx


def read_first_cell(cell_xml, **parts):
    [(_, grid)] = xlsx.read_sheets(
        build_workbook_from_xml({"S": f"<row>{cell_xml}</row>"}, **parts)
    )
    return next(value for value in grid[1][1] if value is not None) if grid else None


def read_formatted_number(number, code, settings=""):
    formats = (
        f'<numFmts><numFmt numFmtId="164" formatCode={quoteattr(str(code))}/></numFmts>'
    )
    style = f'<xf numFmtId="{code if isinstance(code, int) else 164}"/>'
    unused_style = '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
    styles = f"{formats}{unused_style}<cellXfs><xf/>{style}</cellXfs>"
    return read_first_cell(
        f'<c s="1"><v>{number}</v></c>', styles=styles, settings=settings
    )


@pytest.mark.parametrize(
    ("xml", "value"),
    [
        ("<c><v>-1.5E2</v></c>", -150.0),
        ("<c><v>0</v></c>", 0.0),
        ('<c t="b"><v>1</v></c>', 1.0),
        ('<c t="b"><v>0</v></c>', 0.0),
        ('<c t="e"><v>#REF!</v></c>', "#REF!"),
        ('<c t="d"><v>2025-01-07T09:59:59.6</v></c>', datetime(2025, 1, 7, 10)),
        ("<c><f>A2+1</f><v>3</v></c>", 3.0),
        ('<c t="str"><f>A2</f><v> a &amp; b</v></c>', " a & b"),
        ('<c t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is></c>', "a\rb_x000D_"),
        (
            '<c t="inlineStr"><is><t>_xD83E__xDD56_ _xD800_</t></is></c>',
            "\U0001f956 \ufffd",
        ),
        (
            '<c t="inlineStr"><is><r><t>Sub</t></r><r><t> Roll</t></r></is></c>',
            "Sub Roll",
        ),
        ('<c t="s"><v>0</v></c>', "Item <1>"),
        ('<c t="s"><v>1</v></c>', None),
        ('<c t="str"><f>""</f><v></v></c>', None),
        ("<c><f>A2+1</f></c>", None),
        ("<c><v>NaN</v></c>", None),
        ('<c s="1"/>', None),
    ],
)
def test_decodes_cell_types(xml, value):
    rich_text = "<r><rPr><b/></rPr><t>Item</t></r><r><t> &lt;1&gt;</t></r><rPh><t>hint</t></rPh>"
    assert read_first_cell(xml, strings=f"<si>{rich_text}</si><si><t/></si>") == value


@pytest.mark.parametrize(
    "code", [14, 22, 46, "m/d", r"[$-409]ddd\ d\-mmm;@", "[h]", "YYYY"]
)
def test_date_formats(code):
    assert read_formatted_number(45658.5, code) == datetime(2025, 1, 1, 12)


@pytest.mark.parametrize(
    "code",
    [
        0,
        4,
        49,
        "General",
        '0.0" used"',
        r"#,##0;[Red]\-#,##0",
        r"0\d",
        "0_s",
        "0.0E+00",
    ],
)
def test_number_formats(code):
    assert read_formatted_number(45658.5, code) == 45658.5


def test_date_systems_and_rounding():
    assert read_formatted_number(44196, 14, '<workbookPr date1904="1"/>') == datetime(
        2025, 1, 1
    )
    assert read_formatted_number(45658.9999999, 22) == datetime(2025, 1, 2)
    assert read_formatted_number(1, 14) == datetime(1900, 1, 1)
    assert read_formatted_number(61, 14) == datetime(1900, 3, 1)
    assert read_formatted_number(1e12, 14) == 1e12


def test_cell_positions_and_sheet_order():
    sheets = {
        "B & C": (
            '<row r="5"><c r="AB5"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
        ),
        "Empty": "",
        "A": '<row r="1"><c r="XFD1"><v>4</v></c></row>',
    }
    assert xlsx.read_sheets(build_workbook_from_xml(sheets)) == [
        (
            "B & C",
            {5: {28: (None, 1, None), 29: (None, 2, None)}, 6: {1: (None, 3, None)}},
        ),
        ("Empty", {}),
        ("A", {1: {16_384: (None, 4, None)}}),
    ]


def test_decodes_all_cells_of_multi_chunk_sheet():
    grid = {row: {1: f"Crème {row}", 26: row / 4} for row in range(1, 5_001)}
    [(_, decoded)] = xlsx.read_sheets(build_workbook({"Long": grid}))
    assert decoded == {
        row: {1: (cells[1], None, None), 26: (None, cells[26], None)}
        for row, cells in grid.items()
    }


# Synthetic workbooks: one valid, the rest deliberately malformed.
VALID_WORKBOOK = build_workbook({"S": {1: {1: "Item", 2: 3.5}}})
INVALID_WORKBOOKS = {
    "empty": b"",
    "cut off": VALID_WORKBOOK[:-40],
    "markup": b"<html><table></table></html>",
    "old binary": b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1" + bytes(100),
    "other archive": archive({"memo.xml": "<memo/>"}),
    "bad second sheet": build_workbook_from_xml(
        {"A": "<row><c><v>1</v></c></row>", "B": "<row>"}
    ),
    "unknown string": build_workbook_from_xml(
        {"A": '<row><c t="s"><v>9</v></c></row>'}
    ),
    "off the sheet": build_workbook_from_xml(
        {"A": '<row r="9999999999"><c><v>1</v></c></row>'}
    ),
}


@pytest.mark.parametrize("name", INVALID_WORKBOOKS)
def test_invalid_workbooks_raise_corrupt_file_errors(name):
    with pytest.raises(xlsx.CORRUPT_FILE_ERRORS):
        xlsx.read_sheets(INVALID_WORKBOOKS[name])


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(0, len(VALID_WORKBOOK) - 1), st.integers(0, 255), max_size=6
    )
)
def test_fuzzed_workbooks_raise_only_corrupt_file_errors(mutations):
    with suppress(*xlsx.CORRUPT_FILE_ERRORS):
        xlsx.read_sheets(
            bytes(
                mutations.get(index, byte) for index, byte in enumerate(VALID_WORKBOOK)
            )
        )

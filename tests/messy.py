"""Synthetic store-chain data, deliberately far dirtier than real data to cover edge cases.

Includes NaN and infinity, ``reported_at`` ties, duplicate rows, stores with a single day of data,
keys with many versions, and worksheets with randomly placed labels, dates and malformed values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from datetime import timedelta
from functools import cache
from random import Random

from tests.building import Grid, grid_to_cells, day, midnight, make_rows, build_workbook
from traywise.domain import METRIC_HEADERS, METRICS, PLANNER_SHEET

ITEMS = ("Sub Roll", "Jalapeño Wrap", "Mini Roll")
STORE_DAYS = {
    -3: range(-20, 70),
    1: range(-20, 110),
    2: range(255, 375),
    3: range(1, 60),
    4: range(5, 6),
    5: range(1, 45),
    2**40: range(1, 30),
}
REPORT_NAMES = (
    "Usage Week 1, 2025.xlsx",
    "WEEK02-2025.xlsm",
    "week32025 100%.xls",
    "Café week 2 2024.xlsx",
    "Week 1 2025 replaces Week 9 2025.xlsx",
    "Week 99 2025.xlsx",
    "usage_week_07_2025.xlsx",
)
DIRTY_VALUES = (
    "--",
    "(5)",
    "12d",
    "nan",
    "1e999",
    " ",
    "$1,210.5",
    "4.5%",
    "-$15",
    "\xa07\t",
    ".5",
    "1_0",
)


@cache
def messy_tables() -> dict[str, list[dict]]:
    """Return the rows of every table except the CSV files, keyed by table name."""
    random = Random(20250101)
    daily_keys = [
        {"store_id": s, "business_date": day(n)}
        for s, day_range in STORE_DAYS.items()
        for n in day_range
    ]
    weekly_keys = [
        {"store_id": store, "item": item, "report_year": year, "week_no": week}
        for store in (*STORE_DAYS, 77)
        for item in (*ITEMS, ' "Odd", item ', "")
        for year in (2022, 2024, 2025, None)
        for week in (*range(12), 39, 40, 41, 52, 53, 99, None)
        if random.random() < (0.9 if item == ITEMS[0] else 0.3)
    ]
    return {
        "daily_sales": _generate_feed(random, daily_keys, _generate_sales),
        "projected_sales": _generate_feed(random, daily_keys, _generate_projection),
        "daily_usage": _generate_feed(random, daily_keys, _generate_usage),
        "weekly_usage": _generate_feed(random, weekly_keys, _generate_report),
        "report_cells": _generate_cell_table(random, report_books()),
        "plan_cells": _generate_cell_table(random, planner_books()),
        "workbook_files": _generate_uploads(random),
        "tracked_items": [{"item": item, "category": "Bakery"} for item in ITEMS],
        "store_directory": make_rows(
            "store_id store_name district market",
            [
                (-3, "a", "North", "Coast"),
                (1, "a", "North", "Coast"),
                (2, "b", "North", None),
                (3, "c", None, "Coast"),
                (4, "d", None, None),
                (5, "e", "north", "Hills"),
                (99, "f", "South", "Hills"),
            ],
        ),
        "tray_policies": make_rows(
            "policy_id tray_value am_cover pm_cover",
            [
                (7, 275, 1, 0.5),
                (2, 275, 1, 0.5),
                (3, 300, 0.9, 0.4),
                (4, 0, 1, 1),
                (5, -10, 1, 1),
                (6, math.nan, 1, 1),
                (1, math.inf, 1, 1),
            ],
        ),
    }


@cache
def report_books() -> dict[tuple[int, str], dict[str, Grid]]:
    """Return the sheets of each usage report workbook, keyed by store and file name."""
    random = Random(7)
    return {
        (store, name): {
            f"Tab {n}": _generate_report_grid(random)
            for n in range(random.randint(1, 3))
        }
        for store in (1, 2, 3, 4)
        for name in REPORT_NAMES
    }


@cache
def planner_books() -> dict[tuple[int, str], dict[str, Grid]]:
    """Return the sheets of each planner workbook, keyed by store and file name."""
    random = Random(8)
    sheet_names = {
        "Plan.xlsx": ("Notes", PLANNER_SHEET),
        "plan v2.xlsx": (PLANNER_SHEET,),
        "Éclair.xlsx": (PLANNER_SHEET, f"{PLANNER_SHEET} (old)"),
        "Draft.xlsx": (PLANNER_SHEET.lower(),),
    }
    return {
        (store, name): {
            sheet: _generate_planner_grid(random) for sheet in sheet_names[name]
        }
        for store in (1, 2, 3)
        for name in sheet_names
    }


def overlapping_batches(name: str) -> list[list[dict]]:
    """Shuffle a table's rows and split them into three batches, each overlapping the previous."""
    rows = Random(9).sample(messy_tables()[name], len(messy_tables()[name]))
    tenth = len(rows) // 10
    return [rows[: 4 * tenth], rows[3 * tenth : 7 * tenth], rows[6 * tenth :]]


def build_clean_cells(workbooks: dict[tuple[int, str], dict[str, Grid]]) -> list[dict]:
    """Flatten workbooks into a table with exactly one row per cell."""
    return [
        cell
        for (store, name), sheets in workbooks.items()
        for index, (sheet, grid) in enumerate(sheets.items(), 1)
        for cell in grid_to_cells(
            grid, store_id=store, file_name=name, sheet_idx=index, sheet=sheet
        )
    ]


def _generate_uploads(random: Random) -> list[dict]:
    """Generate file rows for all reports and planners, plus invalid uploads.

    Three files are unreadable, and every file for store 9 has the wrong folder or extension.
    """
    report_bytes = build_workbook({"Usage": {1: {1: "Item"}, 2: {1: ITEMS[0]}}})
    files = [
        *(
            (s, "weekly", name, build_workbook(sheets))
            for (s, name), sheets in report_books().items()
        ),
        *(
            (s, "planning", name, build_workbook(sheets))
            for (s, name), sheets in planner_books().items()
        ),
        (1, "weekly", "empty Week 5 2025.xlsx", b""),
        (1, "weekly", "~$Week 1 2025.xlsx", b"\x06office"),
        (2, "planning", "recovered.xlsx", report_bytes[:200]),
        (9, "weekly/archive", "Week 1 2025.xlsx", report_bytes),
        (9, "weekly", "Week 2 2025.XLSX", report_bytes),
        (9, "other/weekly", "Week 3 2025.xlsx", report_bytes),
    ]
    return [
        {**file, "file_id": file_id, "modified_at": midnight(random.randint(1, 2))}
        for file_id, file in enumerate(
            make_rows("store_id folder file_name file_bytes", files)
        )
    ]


def _generate_feed(
    random: Random,
    keys: Iterable[dict],
    generate_values: Callable[[Random, dict], dict],
) -> list[dict]:
    rows = []
    for key in keys:
        base_time = midnight((key.get("business_date", day(180)) - day(0)).days)
        for _ in range(random.choices((0, 1, 2, 6), (2, 80, 15, 3))[0]):
            reported_at = base_time + timedelta(
                hours=random.choice((-48, -1, 0, 0, 30, 4000))
            )
            rows.append(
                {**key, **generate_values(random, key), "reported_at": reported_at}
            )
    random.shuffle(rows)
    rows = [{**row, "record_id": record_id} for record_id, row in enumerate(rows, -50)]
    return rows + random.choices(rows, k=len(rows) // 10)


def _maybe_corrupt(random: Random, value: float, rate: float = 0.03) -> float | None:
    corrupt_values = (
        None,
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -value,
        10 * value,
    )
    return random.choice(corrupt_values) if random.random() < rate else value


def _generate_sales(random: Random, key: dict) -> dict:
    am, pm = (
        (4, 2)
        if key["store_id"] == 5
        else (random.randint(6, 10) / 2, random.randint(1, 3))
    )
    return {
        "total_sales": _maybe_corrupt(random, round(random.uniform(1500, 2500), 2)),
        "bread_am_projection": _maybe_corrupt(random, am),
        "bread_in_process_by_11": _maybe_corrupt(random, random.randint(2, 5)),
        "bread_pm_projection": _maybe_corrupt(random, pm),
        "bread_total_projection": (
            None if key["store_id"] == 4 else _maybe_corrupt(random, am + pm)
        ),
    }


def _generate_projection(random: Random, key: dict) -> dict:
    scale = 0.01 if key["store_id"] == 3 else 1
    return {
        "am_projected_sales": _maybe_corrupt(
            random, scale * random.choice((825, 826, 1100, 934.5, 2100))
        ),
        "pm_projected_sales": _maybe_corrupt(
            random, scale * random.choice((550, 551, 600, 1100))
        ),
    }


def _generate_usage(random: Random, key: dict) -> dict:
    sales = 1000.1 if key["store_id"] == 3 else round(random.uniform(1000, 3000), 2)
    usage = 70.1 if key["store_id"] == 5 else round(sales / 27 + random.gauss(0, 3), 1)
    return {
        "total_sales": _maybe_corrupt(random, sales),
        "bread_used_est": _maybe_corrupt(random, usage),
    }


def _generate_report(random: Random, key: dict) -> dict:
    actual = random.randint(400, 600)
    variance = random.randint(-12, 4) * 2.5
    metrics = {name: round(random.uniform(38, 40), 1) for name in METRICS} | {
        "actual_usage": actual,
        "theoretical_usage": actual + variance,
        "usage_variance": variance,
        "usage_variance_usd": round(variance * 0.43, 2),
    }
    name = random.choice((*REPORT_NAMES, "", ' a "b", \\c ', "two\nlines", "#null"))
    return {"file_name": name} | {
        k: _maybe_corrupt(random, v, 0.08) for k, v in metrics.items()
    }


def _generate_cell_table(
    random: Random, workbooks: dict[tuple[int, str], dict[str, Grid]]
) -> list[dict]:
    cells = build_clean_cells(workbooks)
    corruptions = [
        {"num_value": math.nan},
        {"num_value": 3.0},
        {"text_value": "8"},
        {"text_value": ""},
        {"text_value": None, "num_value": None, "ts_value": None},
    ]
    for cell in random.sample(cells, len(cells) // 30):
        cell.update(random.choice(corruptions))
    cells += random.choices(cells, k=len(cells) // 10)
    random.shuffle(cells)
    return cells


def _generate_cell_value(random: Random) -> object:
    return (
        random.choice(DIRTY_VALUES)
        if random.random() < 0.3
        else random.randint(-8, 4000) / 4
    )


def _generate_report_grid(random: Random) -> Grid:
    item_names = (
        *ITEMS,
        " Sub Roll\xa0",
        "sub roll",
        "Sub Rol",
        "Jalapen\u0303o Wrap",
        "TOTAL",
        "Tea",
    )
    headers = (
        *METRIC_HEADERS.values(),
        "actual usage",
        " Actual UPK ",
        "Average UPK|Note",
        "item",
    )
    grid, row_no, key_col = {}, 0, 1
    for _ in range(random.randint(1, 14)):
        row_no += random.choices((1, 2, 59, 60, 61), (20, 3, 1, 2, 2))[0]
        if random.random() < (0.2 if grid else 0.8):
            key_col = random.choice((1, 1, 2))
            row = {
                col: random.choice(headers) for col in random.sample(range(1, 16), 11)
            }
            row[key_col] = random.choice(("Item", " ITEM\t"))
        else:
            row = {
                col: _generate_cell_value(random)
                for col in random.sample(range(1, 16), 12)
            }
            row[random.choices((key_col, 7), (9, 1))[0]] = random.choice(item_names)
        grid[row_no] = row
    return grid


def _generate_planner_grid(random: Random) -> Grid:
    def generate_date() -> object:
        day_offset = random.randint(-3, 30)
        date_text = f"{day(day_offset).month}/{day(day_offset).day}"
        non_timestamp_values = (
            date_text,
            f" {date_text} ",
            "2/30",
            "1/7/2025",
            "01/02",
            45658,
        )
        timestamp = midnight(day_offset) + timedelta(hours=random.choice((0, 23)))
        return (
            timestamp if random.random() < 0.6 else random.choice(non_timestamp_values)
        )

    grid: dict[int, dict[int, object]] = {row_no: {} for row_no in range(1, 161)}
    for row_no in random.sample(range(1, 125), 9):
        grid[row_no] |= {
            c: generate_date()
            for c in random.sample(range(2, 13), random.randint(2, 9))
        }
        labels_by_row = {
            row_no + random.choice((0, 3, 25, 26)): random.choice(("Total", " TOTAL "))
        }
        am_row = row_no + random.choice((7, 7, 7, 1))
        labels_by_row |= {
            am_row: "AM Projected ",
            am_row + random.choice((1, 1, 2)): "pm projected",
        }
        for label_row, label in labels_by_row.items():
            values = {
                col: _generate_cell_value(random)
                for col in random.sample(range(2, 13), 9)
            }
            grid[label_row] = values | grid[label_row] | {3: label}
    for row_no in random.sample(range(1, 150), 5):
        for row_offset in random.sample(range(10), 6):
            values = {
                col: _generate_cell_value(random)
                for col in random.sample(range(16, 20), 3)
            }
            grid[row_no + row_offset] |= {15: generate_date(), **values}
        grid[row_no] |= {16: " am", 18: random.choice(("PM", "PM", "P.M."))}
    return {row_no: row for row_no, row in grid.items() if row}

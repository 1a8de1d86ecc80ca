"""Unit tests for the column expressions."""

from __future__ import annotations

import math
import sys
from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit

from traywise.domain import Horizon, TrayScenarios
from traywise.functions import dates, numbers, text, trays
from traywise.runtime import create_local_dataframe


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, data_type, cases):
        df = create_local_dataframe(
            spark, [(value,) for value in cases], f"x {data_type}"
        )
        results = [row[0] for row in df.select(expression(col("x"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_trimmed_strips_only_leading_and_trailing_whitespace(check):
    cases = {
        "\t\xa0 a  b\u3000\n": "a  b",
        " \u2003": "",
        "\u200bx": "\u200bx",
        None: None,
    }
    check(text.trimmed, "string", cases)


def test_whitespace_matches_isspace_except_separator_controls():
    whitespace = {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }
    assert set(text.WHITE_SPACE) == whitespace - set("\x1c\x1d\x1e\x1f")


def test_parses_amounts_and_metrics_from_text(check):
    invalid = [
        "",
        "-",
        "--",
        "(5)",
        "12d",
        "1f",
        "0x10",
        "nan",
        "inf",
        "1e999",
        "1_000",
        "1 000",
    ]
    invalid.append("\N{ARABIC-INDIC DIGIT THREE}")
    cases = {
        "$1,250.50": 1250.5,
        "-$15": -15,
        "1e3": 1000,
        " .5\n": 0.5,
        "5.": 5,
        "$ 7": 7,
    }
    cases |= dict.fromkeys(invalid)
    nan_col = lit(math.nan)
    check(lambda x: numbers.parse_amount(nan_col, x), "string", cases | {"4.5%": None})
    check(lambda x: numbers.parse_metric(nan_col, x), "string", cases | {"4.5%": 4.5})


def test_finite_number_takes_precedence_over_text(check):
    cases = {0.045: 0.045, math.inf: 9, -math.inf: 9, None: 9}
    check(lambda x: numbers.parse_metric(x, lit("9%")), "double", cases)


def test_parses_whole_numbers(check):
    cases = {"7": 7, "7.0": 7, "2e3": 2000, "7.5": None}
    cases |= {"2147483647": 2**31 - 1, "2147483648": None}
    check(numbers.parse_whole_number, "string", cases)


def test_negate_avoids_negative_zero(check):
    check(
        lambda x: numbers.negate(x).cast("string"), "double", {0.0: "0.0", 2.0: "-2.0"}
    )


def test_parses_period_from_file_name(check):
    cases = {
        "Usage Week 7, 2025.xlsx": [7, 2025],
        "Week\u00a07\u202f-\u30002025.xlsx": [7, 2025],
        "WEEK12-2025.xlsx": [12, 2025],
        "week12025.xlsx": [1, 2025],
        "Week 99 2025 replaces Week 1 2024.xlsx": [99, 2025],
        "Week 2025.xlsx": [None, None],
        "usage_week_07_2025.xlsx": [None, None],
    }
    check(
        lambda x: array(*dates.parse_period_from_file_name(x).values()), "string", cases
    )


def test_parses_month_day_dates(check):
    null_date = lit(None).cast("date")
    cases = {"1/7": date(2025, 1, 7), "01/07": date(2025, 1, 7)}
    cases |= dict.fromkeys(["2/29", "13/9", "0/1", "1/7/2025", "1-7", "7"])
    check(lambda x: dates.parse_cell_date(null_date, x, 2025), "string", cases)
    check(
        lambda x: dates.parse_cell_date(null_date, x, 2024),
        "string",
        {"2/29": date(2024, 2, 29)},
    )
    check(
        lambda x: dates.looks_like_date(null_date, x),
        "string",
        {"13/9": True, "1/7/25": False},
    )


def test_parses_iso_dates(check):
    invalid = [
        "2025-1-7",
        "2025-02-30",
        "2025-01-07 10:00",
        "0000-01-01",
        "1/7/2025",
        "",
    ]
    check(
        dates.parse_iso_date,
        "string",
        {"2025-01-07": date(2025, 1, 7)} | dict.fromkeys(invalid),
    )


def test_week_number_resets_yearly_but_horizon_week_does_not(check):
    cases = {
        date(2024, 12, 31): [2024, 53, 0],
        date(2025, 1, 7): [2025, 1, 1],
        date(2025, 1, 8): [2025, 2, 2],
        date(2025, 10, 7): [2025, 40, 40],
        date(2026, 1, 1): [2026, 1, 53],
    }
    check(
        lambda x: array(
            *dates.date_to_period(x).values(), dates.horizon_week(x, Horizon())
        ),
        "date",
        cases,
    )


def test_trays_round_up_after_dividing(check):
    cases = {825: 3, 826: 4, -300: -1, None: None}
    check(lambda x: trays.trays_needed(x, 275, 1.0), "double", cases)
    check(lambda x: trays.trays_needed(x, 275, 0.5), "double", {550: 1, 551: 2})
    check(lambda x: trays.trays_needed(x, 300, 1.0), "double", {2100: 7})
    check(trays.trays_for_breads, "double", {24: 2, 24.1: 3, -30: 0, None: None})


def test_overflowing_amount_returns_null(check):
    def sales_to_breads(sales):
        return trays.trays_to_breads(trays.trays_needed(sales, 275, 1.0), lit(1))

    check(sales_to_breads, "double", {1e300: None, 275: 24})


@pytest.mark.parametrize("values", [(), (275, 275), (275, 0)])
def test_rejects_invalid_tray_values(values):
    with pytest.raises(ValueError):
        TrayScenarios(values)

"""Helpers for comparing Spark results with independently computed expected rows."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)


def read_csv_rows(directory: Path) -> list[dict[str, str]]:
    """Read the rows of all CSV files in a directory, in file name order, without Spark."""
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_text_output(directory: Path) -> str:
    return "".join(
        path.read_text(encoding="utf-8") for path in sorted(directory.glob("*.txt"))
    )


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run DuckDB SQL against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: DataFrame | Iterable[Mapping]
) -> None:
    """Assert that columns and rows match, ignoring order and comparing floats with a tolerance."""
    left, right = (
        records(r) if isinstance(r, DataFrame) else list(r) for r in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    if not left:
        return
    assert sorted(left[0]) == sorted(right[0])
    float_columns = {
        name for row in left for name, value in row.items() if isinstance(value, float)
    }
    columns = sorted(left[0], key=lambda name: (name in float_columns, name))
    for rows in (left, right):
        rows.sort(key=lambda row: _sort_key(row[name] for name in columns))
    for actual_row, expected_row in zip(left, right):
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in columns
            if not _values_match(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"(got, expected) {mismatches} in {actual_row}"


def _sort_key(values: Iterable) -> tuple:
    return tuple(
        (
            (0,)
            if value is None
            else (1, round(value, 5) if isinstance(value, float) else value)
        )
        for value in values
    )


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return actual == wanted

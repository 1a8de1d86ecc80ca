"""Look up queries and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from traywise.plans import (
    cells,
    demand,
    handoffs,
    policies,
    reconciliation,
    streams,
    waste,
    workbooks,
)

QUERY_MODULES = (
    workbooks,
    cells,
    handoffs,
    reconciliation,
    policies,
    waste,
    demand,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql(name: str) -> str:
    """Load the DuckDB statement in ``sql/<name>.sql``, including the shared CTEs it depends on."""
    return prepend_shared_ctes(_read_sql_file(name))


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the SQL files listed in ``-- uses:`` lines as CTEs, resolving them recursively."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for name in line.split(", "):
                collect_dependencies(_read_sql_file(name))
                ctes.setdefault(name, _read_sql_file(name))

    collect_dependencies(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


def _read_sql_file(name: str) -> str:
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")

"""Column expressions that convert projected sales dollars into whole trays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import ceil, lit, try_add, try_multiply, when

from traywise.domain import TRAY_SIZE, TrayScenarios


def trays_needed(
    sales: Column, tray_value: Column | float, coverage: Column | float
) -> Column:
    """Return the number of trays needed for one shift, rounded up.

    Divide first to avoid floating-point error: 2100 dollars at 300 per tray is exactly 7 trays,
    but multiplying by a precomputed 1/300 gives slightly more than 7, which rounds up to 8.
    """
    return ceil((sales / tray_value) * coverage)


def baseline_trays(
    am_sales: Column, pm_sales: Column, scenarios: TrayScenarios
) -> Column:
    """Return total AM and PM trays at the baseline tray value; null if either shift is missing."""
    tray_value = scenarios.tray_values[0]
    return try_add(
        trays_needed(am_sales, tray_value, scenarios.am_cover),
        trays_needed(pm_sales, tray_value, scenarios.pm_cover),
    )


def trays_to_breads(
    am_trays: Column, pm_trays: Column, tray_size: int = TRAY_SIZE
) -> Column:
    """Convert a day's trays to breads; null if a shift is missing or a mistyped value overflows."""
    return try_multiply(try_add(am_trays, pm_trays), lit(tray_size))


def trays_for_breads(breads: Column, tray_size: int = TRAY_SIZE) -> Column:
    """Convert ``breads`` to whole trays, rounding up and clamping negative values to 0."""
    return ceil(when(breads < 0, 0.0).otherwise(breads) / tray_size)

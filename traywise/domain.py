"""Domain definitions shared by all jobs: units, keys, report headers and planning defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# Plans are measured in trays of a single bread item; usage reports count individual breads.
PLANNED_ITEM = "Sub Roll"
TRAY_SIZE = 12

# The planner worksheet with sales and tray plans, and the default year for its "M/D" dates.
PLANNER_SHEET = "Projection Sheet"
PLAN_YEAR = 2025

# Maps each metric's column name to its header in the weekly usage report.
METRIC_HEADERS = {
    "actual_usage": "Actual Usage",
    "theoretical_usage": "Theoretical Usage",
    "adjusted_sales": "Adjusted Sales",
    "usage_variance": "Usage Variance",
    "usage_variance_usd": "Usage Variance ($)",
    "actual_upk": "Actual UPK",
    "avg_upk": "Average UPK",
    "upk_variance": "UPK Variance",
    "actual_cogs_pct": "Actual COGS %",
    "theoretical_cogs_pct": "Theoretical COGS %",
    "cogs_pct_variance": "COGS % Variance",
}
METRICS = tuple(METRIC_HEADERS)

TRAY_COLUMNS = (
    "bread_am_projection",
    "bread_in_process_by_11",
    "bread_pm_projection",
    "bread_total_projection",
)
SHIFT_SALES_COLUMNS = ("am_projected_sales", "pm_projected_sales")

STORE_DAY_KEY = ("store_id", "business_date")
STORE_WEEK_KEY = ("store_id", "week_no")
PERIOD_KEY = ("report_year", "week_no")
STORE_PERIOD_KEY = ("store_id", *PERIOD_KEY)
STORE_ITEM_PERIOD_KEY = ("store_id", "item", *PERIOD_KEY)

DAYS_PER_WEEK = 7
MAX_WEEK_NO = 53


@dataclass(frozen=True)
class Horizon:
    """The date range of an analysis, in consecutive 7-day weeks. Week 1 begins on ``start``."""

    start: date = date(PLAN_YEAR, 1, 1)
    weeks: int = 40

    def __post_init__(self) -> None:
        if self.weeks < 1:
            raise ValueError("A horizon needs at least one week")

    @property
    def last_day(self) -> date:
        return self.start + timedelta(days=self.weeks * DAYS_PER_WEEK - 1)


@dataclass(frozen=True)
class TrayScenarios:
    """Tray planning scenarios to compare. The first tray value is the baseline.

    A tray value is the sales dollars covered by one tray. ``am_cover`` and ``pm_cover`` are the
    fractions of each shift's projected sales that the kitchen prepares for.
    """

    tray_values: tuple[int, ...] = (275, 300)
    am_cover: float = 1.0
    pm_cover: float = 0.5
    tray_size: int = TRAY_SIZE

    def __post_init__(self) -> None:
        values = self.tray_values
        if not values or min(values) <= 0 or len(set(values)) < len(values):
            raise ValueError("Tray values must be positive and distinct")

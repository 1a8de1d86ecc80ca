"""Materialized plan vs. usage comparison, refreshed incrementally per store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from traywise.domain import PLANNED_ITEM, TRAY_SIZE, Horizon
from traywise.operators.distribution import semi_join_skewed
from traywise.operators.efficiency import plan_efficiency
from traywise.runtime import checkpoint
from traywise.sources.keyed_table import PARTITION_BY_STORE, KeyedTable

# A broadcast hash table of this many IDs takes about 60 MB.
MAX_BROADCAST_STORES = 1_000_000

_KEY_COLUMNS = ("store_id", "record_id")
_TRACKED_COLUMNS = ("projected_breads", "projected_as_theoretical_usage")


def get_affected_stores(*batches: DataFrame) -> DataFrame:
    """Return the distinct store IDs across all batches."""
    return reduce(
        DataFrame.union, (batch_df.select("store_id") for batch_df in batches)
    ).distinct()


def filter_feeds_by_stores(
    stores_df: DataFrame, *feeds: DataFrame, max_broadcast: int = MAX_BROADCAST_STORES
) -> list[DataFrame]:
    """Semi-join each feed to ``stores_df``, broadcasting up to ``max_broadcast`` IDs to avoid a shuffle."""
    store_ids_df = checkpoint(stores_df.select("store_id"))
    if store_ids_df.count() > max_broadcast:
        return [semi_join_skewed(feed_df, store_ids_df) for feed_df in feeds]
    return [
        feed_df.join(broadcast(store_ids_df), "store_id", "left_semi")
        for feed_df in feeds
    ]


def refresh_efficiency(
    daily_sales_df: DataFrame,
    weekly_usage_df: DataFrame,
    folder: str,
    stores_df: DataFrame | None = None,
    item: str = PLANNED_ITEM,
    horizon: Horizon = Horizon(),
    tray_size: int = TRAY_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Recompute the given stores (default: all) from the full feeds; return before/after snapshots.

    Stores are recomputed in full because calibration spans all of a store's weeks, so one new
    report can change every row. Feeds are append-only, so the upsert leaves no stale rows behind.
    """
    if stores_df is not None:
        daily_sales_df, weekly_usage_df = filter_feeds_by_stores(
            stores_df, daily_sales_df, weekly_usage_df
        )
    updates_df = plan_efficiency(
        daily_sales_df, weekly_usage_df, item, horizon, tray_size
    )
    path = f"{folder}/current_efficiency"
    table = KeyedTable(
        updates_df.sparkSession,
        path,
        updates_df.schema.toDDL(),
        _KEY_COLUMNS,
        PARTITION_BY_STORE,
    )
    before_df = table.read()
    table.upsert(updates_df)
    return before_df, table.read()


def compare_snapshots(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each row's planned and calibrated bread counts before and after a refresh."""
    old_values_df = before_df.select(
        *_KEY_COLUMNS,
        lit(True).alias("existed"),
        *(col(c).alias(f"old_{c}") for c in _TRACKED_COLUMNS),
    )
    return after_df.join(old_values_df, list(_KEY_COLUMNS), "left").select(
        "record_id",
        "store_id",
        "week_no",
        col("existed").isNull().alias("is_new"),
        *(f"{prefix}{name}" for name in _TRACKED_COLUMNS for prefix in ("old_", "")),
    )

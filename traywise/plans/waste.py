"""Queries that compare waste and usage across stores, weeks and years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traywise.operators import waste
from traywise.operators.feeds import current_reports
from traywise.operators.store_effects import adjusted_usage_ratios
from traywise.sources.tables import read_table


def waste_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each item's yearly waste and waste cost by store, district, market and chain."""
    reports = _latest_usage_reports(
        spark, data_dir, "theoretical_usage", "usage_variance", "usage_variance_usd"
    )
    return waste.waste_by_level(reports, read_table(spark, data_dir, "store_directory"))


def top_waste_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stores with the highest waste cost per market and year."""
    reports = _latest_usage_reports(spark, data_dir, "usage_variance_usd")
    return waste.rank_stores_by_waste_cost(
        reports, read_table(spark, data_dir, "store_directory")
    )


def upk_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each store's weekly usage per $1,000 against the other stores in its district."""
    reports = _latest_usage_reports(spark, data_dir, "actual_upk")
    return waste.benchmark_against_peers(
        reports, read_table(spark, data_dir, "store_directory")
    )


def usage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely miscounts: weeks whose usage per $1,000 is an outlier for the store."""
    return waste.find_outlier_weeks(
        _latest_usage_reports(spark, data_dir, "actual_upk")
    )


def year_over_year_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare usage, waste cost and unit cost with the same week of the previous year."""
    reports = _latest_usage_reports(
        spark, data_dir, "actual_usage", "usage_variance", "usage_variance_usd"
    )
    return waste.year_over_year(reports)


def unit_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's weekly implied unit cost and the waste cost due to changes in it."""
    reports = _latest_usage_reports(
        spark, data_dir, "usage_variance", "usage_variance_usd"
    )
    return waste.unit_cost_changes(reports)


def adjusted_store_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage ratios adjusted to be comparable across stores that report different weeks."""
    return adjusted_usage_ratios(
        _latest_usage_reports(spark, data_dir, "actual_usage", "theoretical_usage")
    )


def approx_waste_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly waste cost quantiles across stores, per item and week and over all weeks."""
    return waste.cost_quantiles(
        _latest_usage_reports(spark, data_dir, "usage_variance_usd")
    )


def _latest_usage_reports(
    spark: SparkSession, data_dir: str, *metrics: str
) -> DataFrame:
    return current_reports(read_table(spark, data_dir, "weekly_usage"), *metrics)

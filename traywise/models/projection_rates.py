"""Demand model based only on projected sales: breads per projected dollar, by store and weekday.

A rate is a quantile of the historical daily ratios, so the median gives a forecast and the 90th
percentile a conservative plan, and both are robust to occasional data entry errors. Weekday rates
with few observations shrink toward the store rate, and store rates toward the chain-wide rate.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    percentile,
    try_divide,
    weekday,
    when,
)

from traywise.domain import (
    DAYS_PER_WEEK,
    SHIFT_SALES_COLUMNS,
    STORE_DAY_KEY,
    TrayScenarios,
)
from traywise.functions.numbers import deterministic_percentile
from traywise.functions.trays import baseline_trays, trays_for_breads
from traywise.operators.features import LABEL
from traywise.operators.feeds import latest_daily_records
from traywise.runtime import checkpoint, create_local_dataframe
from traywise.sources import paths
from traywise.sources.outputs import write_table

# Number of observed days at which a weekday or store estimate has the same weight as its prior.
PRIOR_WEIGHT_DAYS = 5

_STORE_SCHEMA = "store_id bigint, rates array<double>"
_CHAIN_SCHEMA = "chain_rate double, idle_usage double, trained_before date"


@dataclass(frozen=True)
class RateModel:
    """Seven weekday ``rates`` per store, plus chain-wide fallback values.

    ``idle_usage`` is the usage on days with zero or negative projected sales. Both chain-wide
    values are None if there was no training data.
    """

    stores: DataFrame
    chain_rate: float | None
    idle_usage: float | None
    trained_before: date | None

    @classmethod
    def fit(
        cls,
        projected_sales: DataFrame,
        daily_usage: DataFrame,
        cutoff_date: date | None,
        quantile: float,
    ) -> RateModel:
        """Fit the model on the latest records of both feeds dated before ``cutoff_date``."""
        before_cutoff = col("business_date") < lit(cutoff_date).cast("date")
        total = projected_total()
        usage = greatest(LABEL, lit(0.0))
        training_df = checkpoint(
            latest_daily_records(
                projected_sales.filter(before_cutoff), *SHIFT_SALES_COLUMNS
            )
            .join(
                latest_daily_records(daily_usage.filter(before_cutoff), LABEL),
                list(STORE_DAY_KEY),
            )
            .filter(total.isNotNull() & col(LABEL).isNotNull())
            .select(
                "store_id",
                weekday("business_date").alias("dow"),
                when(total > 0, try_divide(usage, total)).alias("rate"),
                when(total <= 0, usage).alias("idle_usage"),
            )
        )
        chain_aggs = [
            deterministic_percentile(col(name), quantile)
            for name in ("rate", "idle_usage")
        ]
        chain_rate, idle_usage = training_df.agg(*chain_aggs).first()

        rate = col("rate")
        store_rate = _shrunk_quantile(rate, quantile, lit(chain_rate).cast("double"))
        weekday_rates = [
            _shrunk_quantile(when(col("dow") == dow, rate), quantile, store_rate)
            for dow in range(DAYS_PER_WEEK)
        ]
        by_store = training_df.repartition("store_id").groupBy("store_id")
        store_rates_df = by_store.agg(array(*weekday_rates).alias("rates"))
        return cls(store_rates_df, chain_rate, idle_usage, cutoff_date)

    @property
    def is_trained(self) -> bool:
        return self.chain_rate is not None or self.idle_usage is not None

    def predict(self, projections: DataFrame) -> DataFrame:
        """Add ``projected_total_sales`` and a non-negative ``prediction`` column."""
        total = col("projected_total_sales")
        rate = coalesce(col("rates")[weekday("business_date")], lit(self.chain_rate))
        predicted_usage = coalesce(
            when(total > 0, total * rate), lit(self.idle_usage or 0.0)
        )
        return (
            projections.withColumn("projected_total_sales", projected_total())
            .join(self.stores, "store_id", "left")
            .withColumn(
                "prediction", when(total.isNotNull() & self.is_trained, predicted_usage)
            )
            .drop("rates")
        )

    def save(self, path: str) -> None:
        """Save the model. The chain table is written last and serves as the completion marker."""
        write_table(self.stores, f"{path}/stores")
        chain_rows = [(self.chain_rate, self.idle_usage, self.trained_before)]
        chain_df = create_local_dataframe(
            self.stores.sparkSession, chain_rows, _CHAIN_SCHEMA
        )
        write_table(chain_df, f"{path}/chain")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return paths.is_complete(spark, f"{path}/chain")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RateModel:
        chain_row = spark.read.schema(_CHAIN_SCHEMA).parquet(f"{path}/chain").first()
        return cls(
            spark.read.schema(_STORE_SCHEMA).parquet(f"{path}/stores"), *chain_row
        )


def projected_total() -> Column:
    """Return total projected sales for the day, or null if either shift's projection is null."""
    return col("am_projected_sales") + col("pm_projected_sales")


def service_level_plan(
    projected_sales: DataFrame,
    daily_usage: DataFrame,
    start_date: date | None,
    n_days: int,
    rule: TrayScenarios = TrayScenarios(),
) -> DataFrame:
    """Return tray counts for a 90% service level alongside the baseline rule's tray counts.

    The plan covers ``n_days`` starting at ``start_date``. The model is trained on earlier days only.
    """
    model = RateModel.fit(projected_sales, daily_usage, start_date, quantile=0.9)
    day_offset = datediff("business_date", lit(start_date).cast("date"))
    in_horizon = day_offset.between(0, n_days - 1)
    rule_trays = baseline_trays(
        col("am_projected_sales"), col("pm_projected_sales"), rule
    )
    return (
        model.predict(
            latest_daily_records(
                projected_sales.filter(in_horizon), *SHIFT_SALES_COLUMNS
            )
        )
        .filter(col("prediction").isNotNull())
        .join(
            latest_daily_records(daily_usage.filter(in_horizon), LABEL),
            list(STORE_DAY_KEY),
            "left",
        )
        .select(
            *STORE_DAY_KEY,
            col("prediction").alias("demand_p90"),
            trays_for_breads(col("prediction"), rule.tray_size).alias("model_trays"),
            rule_trays.alias("rule_trays"),
            LABEL,
        )
    )


def _shrunk_quantile(values: Column, quantile: float, prior: Column) -> Column:
    n_values = count(values)
    weighted_quantile = coalesce(percentile(values, quantile) * n_values, lit(0.0))
    return (weighted_quantile + prior * PRIOR_WEIGHT_DAYS) / (
        n_values + PRIOR_WEIGHT_DAYS
    )

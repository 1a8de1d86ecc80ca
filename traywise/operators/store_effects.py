"""Estimate each store's effect on waste while controlling for the weeks in which it reported.

Per item, the ratio of actual to theoretical usage is modelled as mean + store effect + week effect,
with a ridge penalty on all effects. Given the week effects, a store's effect is its regularized
mean residual. Substituting that into the normal equations leaves a linear system with one unknown
per calendar week, regardless of the number of stores. Each task computes partial sums of that
system, so the exact solution takes two passes over the stores and no iteration.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    inline,
    struct,
    try_divide,
)

from traywise.runtime import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

RIDGE_PENALTY = 1.0

_EQUATION_TERMS_SCHEMA = (
    "item string, week bigint, other_week bigint, coupling double, "
    "n_reports double, ratio_sum double, explained double"
)


def adjusted_usage_ratios(reports: DataFrame) -> DataFrame:
    """Compute the mean usage ratio per item and store, both raw and adjusted for week effects."""
    actual = col("actual_usage")
    theoretical = col("theoretical_usage")
    week_key = col("report_year").cast("bigint") * 100 + col("week_no")
    observation = struct(
        week_key.alias("week"), try_divide(actual, theoretical).alias("ratio")
    )
    store_ratios_df = checkpoint(
        reports.where((actual > 0) & (theoretical > 0))
        .groupBy("item", "store_id")
        .agg(collect_list(observation).alias("observed"))
    )
    week_effects_df = (
        store_ratios_df.select("item", "observed.week", "observed.ratio")
        .mapInPandas(_compute_equation_terms, _EQUATION_TERMS_SCHEMA)
        .groupBy("item", "week", "other_week")
        .agg(
            *(
                F.sum(c).alias(c)
                for c in ("coupling", "n_reports", "ratio_sum", "explained")
            )
        )
        .groupBy("item")
        .applyInPandas(
            _solve_week_effects, "item string, week bigint, mean double, effect double"
        )
    )
    residual = col("ratio") - col("mean") - col("effect")
    store_effect = F.sum(residual) / (count("*") + RIDGE_PENALTY)
    return (
        store_ratios_df.select("item", "store_id", inline("observed"))
        .join(week_effects_df, ["item", "week"])
        .groupBy("item", "store_id")
        .agg(
            count("*").alias("n_weeks"),
            avg("ratio").alias("raw_ratio"),
            (F.max("mean") + store_effect).alias("adjusted_ratio"),
        )
    )


def _compute_equation_terms(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's partial sums of the normal equations for the week effects.

    Per-week sums are stored in the diagonal entries (``week == other_week``) and are 0 elsewhere.
    """
    for batch in batches:
        for item, stores_pdf in batch.groupby("item"):
            store_idx = np.repeat(
                np.arange(len(stores_pdf)), stores_pdf["week"].map(len)
            )
            weeks, week_idx = np.unique(
                np.concatenate(stores_pdf["week"].tolist()), return_inverse=True
            )
            ratios = np.concatenate(stores_pdf["ratio"].tolist())
            incidence = np.zeros((len(stores_pdf), len(weeks)))
            incidence[store_idx, week_idx] = 1.0
            shrinkage_weights = incidence.T / (np.bincount(store_idx) + RIDGE_PENALTY)
            coupling = shrinkage_weights @ incidence
            weekly_sums = {
                "n_reports": incidence.sum(axis=0),
                "ratio_sum": np.bincount(week_idx, ratios),
                "explained": shrinkage_weights @ np.bincount(store_idx, ratios),
            }
            row_idx, col_idx = np.nonzero(coupling)
            yield pd.DataFrame(
                {
                    "item": item,
                    "week": weeks[row_idx],
                    "other_week": weeks[col_idx],
                    "coupling": coupling[row_idx, col_idx],
                    **{
                        name: sums[row_idx] * (row_idx == col_idx)
                        for name, sums in weekly_sums.items()
                    },
                }
            )


def _solve_week_effects(equations: pd.DataFrame) -> pd.DataFrame:
    coupling = equations.pivot(
        index="week", columns="other_week", values="coupling"
    ).fillna(0.0)
    weekly_sums = equations.groupby("week")[
        ["n_reports", "ratio_sum", "explained"]
    ].sum()
    mean = weekly_sums["ratio_sum"].sum() / weekly_sums["n_reports"].sum()
    matrix = np.diag(weekly_sums["n_reports"] + RIDGE_PENALTY) - coupling.to_numpy()
    rhs = (
        weekly_sums["ratio_sum"]
        - weekly_sums["explained"]
        - mean * RIDGE_PENALTY * np.diag(coupling)
    )
    return pd.DataFrame(
        {
            "item": equations["item"].iloc[0],
            "week": weekly_sums.index,
            "mean": mean,
            "effect": np.linalg.solve(matrix, rhs.to_numpy()),
        }
    )

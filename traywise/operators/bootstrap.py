"""Bootstrap confidence intervals for group means.

Each replicate samples a group with replacement, using the group size as the sample size. Groups are
split into blocks, draws are allocated to blocks multinomially, and each block is sampled separately.
This gives the exact bootstrap distribution at any scale, and no task holds more than one block. All
seeds derive from block IDs, so reruns and task retries produce the same bounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit, percentile, posexplode, struct

from traywise.operators.distribution import (
    has_oversized_group,
    with_running_sums_and_lags,
)
from traywise.runtime import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

REPLICATES = 2_000
BLOCK_MEMBERS = 10_000


def mean_intervals(
    rows: DataFrame,
    group: str,
    member: str,
    value: str,
    confidence: float = 0.95,
    replicates: int = REPLICATES,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return each group's ``size``, ``mean`` and percentile bounds ``ci_low`` and ``ci_high``."""

    def resample_block(block_table: pa.Table) -> pa.Table:
        values = block_table.sort_by("number")["value"].to_numpy()
        block_id = block_table["block"][0].as_py()
        group_size = block_table["size"][0].as_py()
        rng = np.random.default_rng(block_id)
        draw_counts = count_block_draws(block_id, group_size, block_members, replicates)
        totals = [rng.choice(values, count).sum() for count in draw_counts]
        return pa.table({"key": block_table["key"][:1], "totals": [totals]})

    # Wrap the key in a struct so that joins on it are null-safe.
    members_df = checkpoint(
        rows.select(struct(group), member, value).toDF("key", "member", "value")
    )
    stats_df = members_df.groupBy("key").agg(
        F.count("*").alias("size"), avg("value").alias("mean")
    )
    needs_split = has_oversized_group(members_df, ["key"])
    indexed_df = with_running_sums_and_lags(
        members_df, ["key"], ["member"], split=needs_split, sums={"number": lit(1)}
    )
    tail_prob = (1 - confidence) / 2
    bounds_df = (
        indexed_df.join(stats_df.drop("mean"), "key")
        .withColumn("block", floor(col("number") / block_members))
        .repartition("key", "block")
        .groupBy("key", "block")
        .applyInArrow(
            resample_block,
            f"{members_df.select('key').schema.toDDL()}, totals array<double>",
        )
        .select("key", posexplode("totals").alias("replicate", "total"))
        .groupBy("key", "replicate")
        .agg(F.sum("total").alias("total"))
        .groupBy("key")
        .agg(percentile("total", [tail_prob, 1 - tail_prob]).alias("totals"))
    )
    return stats_df.join(bounds_df, "key").selectExpr(
        "key.*",
        "size",
        "mean",
        "totals[0] / size AS ci_low",
        "totals[1] / size AS ci_high",
    )


def count_block_draws(
    block_id: int, group_size: int, block_members: int, replicates: int
) -> np.ndarray:
    """Return how many of each replicate's ``group_size`` draws are allocated to this block.

    The block range is bisected repeatedly, with a binomial split at each step. Both halves use the
    same seed for the split, so the counts sum to ``group_size`` without coordination between tasks.
    """
    low = 0
    high = -(-group_size // block_members)
    draws = np.full(replicates, group_size)
    while high - low > 1:
        mid = (low + high) // 2
        n_members = min(high * block_members, group_size) - low * block_members
        left_prob = (mid - low) * block_members / n_members
        left_draws = np.random.default_rng([low, high]).binomial(draws, left_prob)
        low, high, draws = (
            (low, mid, left_draws)
            if block_id < mid
            else (mid, high, draws - left_draws)
        )
    return draws

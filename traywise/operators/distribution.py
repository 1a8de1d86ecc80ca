"""Partitioning and skew-handling helpers that keep tasks balanced as the data grows."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    explode_outer,
    from_json,
    inline,
    lag,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from traywise.runtime import checkpoint

# Maximum number of rows in a group that is sorted by a single task.
MAX_GROUP_ROWS = 250_000

# Maximum number of option rows to inline in the query plan, which is sent to every task.
MAX_INLINE_OPTIONS = 1_000

# Number of hash buckets used to count keys, which bounds the aggregation state and collected rows.
_KEY_BUCKETS = 1_024

# Maximum factor by which a task may exceed its target row count to avoid a buffered shuffle.
_MAX_STRETCH = 8


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of expensive per-row work, unless the scan is large enough to use all cores.

    Spark divides a small input into about one split per core, but a Parquet row group is not
    splittable, so all rows may end up in a single partition.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *keys)
        if df.rdd.getNumPartitions() < 4 * n_cores
        else df
    )


def semi_join_skewed(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys_df``, allowing for heavy key skew on either side.

    Spark only splits a skewed key if both sides are shuffled for the join itself. Deduplicating the
    keys as structs prevents the join from reusing the deduplication's partitioning.
    """
    distinct_keys_df = (
        keys_df.select(struct("*").alias("key")).distinct().select("key.*")
    )
    return df.join(distinct_keys_df, keys_df.columns, "left_semi")


def rebalance_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Co-locate rows by key while still allowing Spark to split skewed partitions.

    Use this before exploding rows that are then aggregated by the same key: partial aggregation
    combines the exploded rows, so they are never shuffled.
    """
    return (
        df.withColumn("_home", xxhash64(*keys)).hint("rebalance", "_home").drop("_home")
    )


def repartition_by_store(feed_df: DataFrame) -> DataFrame:
    """Repartition by store so that deduplication and per-store windows share one shuffle and sort.

    If any store has too many rows for one task, the feed is returned unchanged so that it is
    reduced before the shuffle.
    """
    oversized_df = (
        feed_df.groupBy("store_id").count().filter(col("count") > MAX_GROUP_ROWS)
    )
    return feed_df.repartition("store_id") if oversized_df.isEmpty() else feed_df


def aggregate_in_bounded_tasks(
    df: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    task_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply ``aggregate_fn`` with bounded task sizes. It must only combine rows with equal ``keys``.

    Spark runs a partial aggregation before the shuffle, and when that barely reduces the data each
    task holds its entire file split. This function shuffles first, into partitions of about
    ``task_rows`` rows; only skewed keys are pre-aggregated. Triggers a Spark job to count the keys.
    """
    bucket = pmod(xxhash64(*keys), lit(_KEY_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(bucket_sizes.values())
    n_partitions = _shuffle_partition_count(df, math.ceil(n_rows / task_rows))
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > n_rows / _KEY_BUCKETS + task_rows
    ]
    if not skewed_buckets:
        return aggregate_fn(df.repartition(n_partitions, *keys))
    is_skewed = bucket.isin(skewed_buckets)
    non_skewed_df = df.filter(~is_skewed).repartition(n_partitions, *keys)
    return aggregate_fn(non_skewed_df).unionByName(aggregate_fn(df.filter(is_skewed)))


def _shuffle_partition_count(df: DataFrame, wanted: int) -> int:
    """Return the shuffle partition count for ``df``: normally ``wanted``, and at least one per core.

    Spark streams shuffle output to files only up to the bypass merge threshold; above it, each map
    task buffers its entire split. The count is therefore capped at the threshold as long as each
    reduce task holds far less than one split.
    """
    sc = df.sparkSession.sparkContext
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if (
        bypass_threshold < wanted <= _MAX_STRETCH * bypass_threshold
        and 2 * df.rdd.getNumPartitions() <= bypass_threshold
    ):
        wanted = bypass_threshold
    return max(wanted, sc.defaultParallelism)


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column like ``withColumn``, but block predicate pushdown through it.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. It does not do this for generator output, so the expression is evaluated only once.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def cross_join_options(
    df: DataFrame, options_df: DataFrame, max_inline: int = MAX_INLINE_OPTIONS
) -> DataFrame:
    """Cross join ``df`` with ``options_df``, a table of settings such as tray policies.

    A small table is inlined in the plan as a literal, which avoids a shuffle. A larger one uses a
    salted join: options are replicated to one salt value per core, and each row is hashed to a salt.
    """
    option_rows = options_df.limit(max_inline + 1).collect()
    if len(option_rows) <= max_inline:
        options_json = lit(json.dumps([option.asDict() for option in option_rows]))
        return df.select(
            "*", inline(from_json(options_json, ArrayType(options_df.schema)))
        )
    n_salts = df.sparkSession.sparkContext.defaultParallelism
    replicated_df = options_df.withColumn(
        "_lane", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    salted_df = df.withColumn("_lane", pmod(F.hash(*df.columns), lit(n_salts)))
    return salted_df.join(replicated_df, "_lane").drop("_lane")


def has_oversized_group(
    df: DataFrame, keys: Sequence[str], limit: int = MAX_GROUP_ROWS
) -> bool:
    """Return whether any key has more than ``limit`` rows. Reads only the key columns."""
    return not df.groupBy(*keys).count().filter(col("count") > limit).isEmpty()


def with_running_sums_and_lags(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    split: bool,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sum and lag columns within each group. ``order_by`` must have no ties.

    Each expression in ``sums`` is summed over all preceding rows (0 for the first row), and each
    expression in ``previous`` is lagged by one row (null for the first row).

    Without ``split`` this uses a plain window, so each group is sorted by a single task. With it,
    rows are range-partitioned evenly regardless of group boundaries, and each partition's results
    are combined with the values carried over from earlier partitions. Both give the same result;
    use :func:`has_oversized_group` to choose.
    """
    sums, previous = sums or {}, previous or {}
    if not split:
        return df.withColumns(
            _running_sum_and_lag_columns(
                Window.partitionBy(*keys).orderBy(*order_by), sums, previous
            )
        )

    # Range bounds are sampled, so checkpoint to keep partitions stable across the two reads below.
    range_partitioned_df = df.repartitionByRange(*keys, *order_by)
    checkpointed_df = checkpoint(
        range_partitioned_df.withColumn("_slice", spark_partition_id())
    )
    local_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    local_df = checkpointed_df.withColumn("_group", struct(*keys)).withColumns(
        {
            "_place": row_number().over(local_window),
            **_running_sum_and_lag_columns(local_window, sums, previous),
        }
    )
    partition_aggs_df = local_df.groupBy("_group", "_slice").agg(
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
        *(max_by(expr, "_place").alias(name) for name, expr in previous.items()),
    )
    carry_columns = _running_sum_and_lag_columns(
        Window.partitionBy("_group").orderBy("_slice"),
        {name: col(name) for name in sums},
        {name: col(name) for name in previous},
    )
    carry = struct(*(expr.alias(name) for name, expr in carry_columns.items())).alias(
        "_carry"
    )
    joined_df = local_df.join(
        partition_aggs_df.select("_group", "_slice", carry), ["_group", "_slice"]
    )
    is_first_in_partition = col("_place") == 1
    return joined_df.select(
        *df.columns,
        *((col(name) + col("_carry")[name]).alias(name) for name in sums),
        *(
            when(is_first_in_partition, col("_carry")[name])
            .otherwise(col(name))
            .alias(name)
            for name in previous
        ),
    )


def _running_sum_and_lag_columns(
    window: WindowSpec, sums: Mapping[str, Column], previous: Mapping[str, Column]
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{
            name: coalesce(F.sum(expr).over(preceding_window), lit(0))
            for name, expr in sums.items()
        },
        **{name: lag(expr).over(window) for name, expr in previous.items()},
    }

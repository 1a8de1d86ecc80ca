"""Helpers for grouping and aggregating rows with NumPy, using bounded memory per task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from traywise.llm.arrays import from_binary_array, columns_to_numpy, to_binary_array
from traywise.llm.scratch import ScratchDirectory
from traywise.runtime import register_pickle_by_value
from traywise.workers import freeze_gc_once

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

_GROUP_BATCH_BYTES = 8 << 20
_STRIPE_CELLS = 1 << 16
_TASKS_PER_PARTIAL_AGG = 512
_STRIPE_SCHEMA = "stripe long, bunch long, cells binary"


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer column ``key``.

    Unlike ``applyInArrow``, each call handles many groups, so there is no per-group overhead.
    The caller must ensure that every individual group is small.
    """

    def process_partition(batches: Batches) -> Batches:
        freeze_gc_once()
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if (
                last_group_start
                and sum(chunk.nbytes for chunk in [*buffered, batch])
                >= _GROUP_BATCH_BYTES
            ):
                yield from func(
                    pa.concat_batches([*buffered, batch[:last_group_start]])
                )
                buffered, batch = [], batch[last_group_start:]
            buffered.append(batch)
        if buffered:
            yield from func(pa.concat_batches(buffered))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def split_skewed_groups(
    df: DataFrame,
    key: str,
    row_hash: Column,
    max_group_size: int,
    scratch: ScratchDirectory,
    exhaustive: bool = True,
    weight: Column | None = None,
) -> DataFrame:
    """Salt skewed groups into cells that pair probe rows (``asks``) with build rows (``answers``).

    A group of up to ``max_group_size`` rows becomes one ``cell``. A larger group is salted by
    ``row_hash`` into slices of about that size, with one cell per pair of probe and build slices.
    If ``exhaustive`` is false, probe rows are paired only with their own slice, and rows of split
    groups are flagged ``partial``. This is a cheap first pass when one match is enough. ``weight``
    sets how much each row counts towards the group size and defaults to 1.
    """
    weight = lit(1) if weight is None else weight
    slice_counts = df.groupBy(key).agg(
        ceil(F.sum(weight) / max_group_size).alias("slices"),
        ceil(F.sum(when(col("asks"), weight)) / max_group_size).alias("asker_slices"),
    )
    joined = df.join(scratch.write(slice_counts.filter("slices > 1")), key, "left")
    num_slices, num_probe_slices = (
        greatest(name, lit(1)) for name in ("slices", "asker_slices")
    )
    row_salt = pmod(row_hash, num_slices)
    passthrough_cols = [name for name in df.columns if name != "asks"]
    if not exhaustive:
        return joined.select(
            *passthrough_cols,
            col(key).bitwiseXOR(shiftleft(row_salt, 32)).alias("cell"),
            "asks",
            lit(True).alias("answers"),
            (num_slices > 1).alias("partial"),
        )

    def assign_cell(probe_salt: Column, build_salt: Column, is_probe: bool) -> Column:
        cell = xxhash64(key, probe_salt, build_salt).alias("cell")
        return struct(
            cell, lit(is_probe).alias("asks"), lit(not is_probe).alias("answers")
        )

    def map_salts(num_salts: Column, func: Callable[[Column], Column]) -> Column:
        return transform(sequence(lit(0).cast("long"), num_salts - 1), func)

    build_cells = map_salts(
        num_probe_slices, lambda salt: assign_cell(salt, row_salt, False)
    )
    probe_cells = map_salts(
        num_slices,
        lambda salt: assign_cell(pmod(row_hash, num_probe_slices), salt, True),
    )
    assignments = when(col("asks"), concat(build_cells, probe_cells)).otherwise(
        build_cells
    )
    return joined.select(
        *passthrough_cols, inline(assignments), lit(False).alias("partial")
    )


def aggregate_counters(
    df: DataFrame,
    update_counters: Callable[[np.ndarray, Batches], None],
    num_counters: int,
) -> np.ndarray:
    """Fill ``num_counters`` counters per partition with ``update_counters`` and return their sum.

    The per-partition arrays are split into stripes and summed in a two-stage tree aggregation. Only
    the total is collected to the driver, and its size does not depend on the data.
    """
    stripe_width = min(num_counters, _STRIPE_CELLS)
    num_stripes = -(-num_counters // stripe_width)

    def count_partition(batches: Batches) -> Batches:
        counters = np.zeros((num_stripes, stripe_width))
        update_counters(counters.reshape(-1)[:num_counters], batches)
        for stripe in np.flatnonzero(counters.any(axis=1)):
            yield _make_stripe_batch(stripe, counters[stripe])

    partition_group = floor(spark_partition_id() / _TASKS_PER_PARTIAL_AGG)
    stripes = df.mapInArrow(count_partition, _STRIPE_SCHEMA).withColumn(
        "bunch", partition_group
    )
    for _ in range(2):
        shuffled = stripes.repartition("stripe", "bunch").sortWithinPartitions("stripe")
        stripes = shuffled.mapInArrow(_sum_stripes, _STRIPE_SCHEMA)
    total = np.zeros((num_stripes, stripe_width), np.float32)
    for row in stripes.collect():
        total[row.stripe] = np.frombuffer(row.cells, np.float32)
    return total.reshape(-1)[:num_counters]


def _sum_stripes(batches: Batches) -> Batches:
    def iter_stripes() -> Iterable[tuple[int, np.ndarray]]:
        for batch in batches:
            counters = from_binary_array(batch["cells"], np.float32)[0].reshape(
                len(batch), -1
            )
            yield from zip(*columns_to_numpy(batch, "stripe"), counters)

    for stripe, partial_sums in groupby(iter_stripes(), key=lambda pair: pair[0]):
        yield _make_stripe_batch(
            stripe, sum(counters.astype(np.float64) for _, counters in partial_sums)
        )


def _make_stripe_batch(stripe: int, counters: np.ndarray) -> pa.RecordBatch:
    blob = to_binary_array(counters.astype(np.float32)[None])
    return pa.record_batch({"stripe": [int(stripe)], "bunch": [0], "cells": blob})

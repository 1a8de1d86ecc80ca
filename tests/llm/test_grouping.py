"""Tests for scratch tables, skewed group splitting and connected components."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product
from pathlib import Path

from pyspark.sql.functions import col

from traywise.llm.components import connected_components
from traywise.llm.grouping import split_skewed_groups
from traywise.llm.scratch import ScratchDirectory
from traywise.runtime import create_local_dataframe, get_shared_dir


def test_retained_result_is_readable_after_scratch_cleanup(spark):
    shared_dir = Path(get_shared_dir(spark))
    with ScratchDirectory(spark, "trial") as scratch:
        first_df = scratch.write(spark.range(3))
        retained_df = scratch.keep(
            scratch.write(first_df.filter("id > 0"), replacing=first_df)
        )
        assert len(list(shared_dir.glob("trial-*/*"))) == 1
    assert not list(shared_dir.glob("trial-*"))
    assert sorted(row.id for row in retained_df.collect()) == [1, 2]


def test_skew_split_pairs_each_probe_with_each_member_once_in_bounded_cells(spark):
    rows = [(0, n, n % 3 == 0) for n in range(150)] + [(1, 200, True), (1, 201, False)]
    members_df = create_local_dataframe(
        spark, rows, "key long, member long, asks boolean"
    )
    with ScratchDirectory(spark, "cells") as scratch:
        assignments = split_skewed_groups(
            members_df, "key", col("member"), 22, scratch
        ).collect()
    cells = defaultdict(lambda: ([], []))
    for row in assignments:
        cells[row.cell][row.answers].append(row.member)
    assert max(len(side) for cell in cells.values() for side in cell) <= 50
    pairs = sorted(pair for cell in cells.values() for pair in product(*cell))
    assert pairs == [
        (a[1], b[1]) for a, b in product(rows, rows) if a[2] and a[0] == b[0]
    ]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, n) for n in range(100, 150)),
        (300, 300),
        (199, 100),
    ]
    with ScratchDirectory(spark, "components") as scratch:
        actual = connected_components(
            create_local_dataframe(spark, edges, "a long, b long"), scratch
        ).collect()
    assert sorted(actual) == [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in (*range(101, 150), 199)
    ]

"""Bin-packs document pieces into fixed-length training sequences, using as few as it can.

Pieces of equal length are interchangeable, so packing is planned on a histogram of lengths, which
has at most ``capacity`` entries regardless of corpus size. The plan is a list of patterns, each a
combination of lengths with the number of sequences that use it. Spark then indexes the pieces of
each length and joins them to the plan to look up their placement.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
)

from traywise.runtime import checkpoint, create_local_dataframe

# The piece lengths in one sequence, and the number of sequences that use this combination.
Pattern = tuple[Counter[int], int]

_PLACEMENT_SCHEMA = (
    "length long, first_number long, pieces long, first_sequence long, per_sequence long, "
    "first_offset long"
)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenizing.tokenize_into_pieces``.

    Sequence ids start at 0, and the pieces in a sequence are contiguous from offset 0. Every row
    gets its own position, including duplicate rows. Other columns pass through, unless they share
    a name with an output column. Raises ``ValueError`` if a length is null or outside the range 1
    to ``capacity``. Empty input produces no sequences.
    """
    spark = pieces.sparkSession
    # Lengths can be heavily skewed, so salt each length and index its pieces in parallel buckets.
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = checkpoint(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            col("length").cast("long").alias("length"),
            pmod(monotonically_increasing_id(), lit(num_buckets)).alias("lane"),
        )
    )
    bucket_sizes = salted.groupBy("length", "lane").count()
    length_counts = (
        bucket_sizes.groupBy("length").sum("count").limit(capacity + 1).collect()
    )
    placements = create_local_dataframe(
        spark,
        _places(plan_packing_patterns(dict(length_counts), capacity)),
        _PLACEMENT_SCHEMA,
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = bucket_sizes.select(
        "length", "lane", (running_count - col("count")).alias("before")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    indexed = salted.join(bucket_offsets, ["length", "lane"]).withColumn(
        "number", col("before") + row_number().over(bucket_window) - 1
    )
    candidates = indexed.join(broadcast(placements), "length").withColumn(
        "nth", col("number") - col("first_number")
    )
    return candidates.filter("nth >= 0 AND nth < pieces").selectExpr(
        "row.*",
        "first_sequence + nth DIV per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_packing_patterns(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns that use exactly ``counts[length]`` pieces of each length.

    Lengths are processed in descending order. The space left by a piece is filled with one, two or
    three pieces whose lengths sum to it, and the pattern is repeated while enough pieces remain.
    Pieces with no exact complement fall back to best-fit decreasing.
    """
    if any(length is None or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    inventory = _PieceInventory(counts, capacity)
    patterns, residual = [], {}
    for length in range(capacity, 0, -1):
        while inventory.counts[length]:
            lengths = inventory.exact_fill(length)
            if lengths:
                patterns.append((lengths, inventory.take_all(lengths)))
            else:
                residual[length] = inventory.take_all(Counter([length]))
    patterns += best_fit_decreasing(residual, capacity)
    # Greedy exact fills can leave a remainder that packs poorly, so plain best fit may do better.
    return min(
        patterns,
        best_fit_decreasing(counts, capacity),
        key=lambda plan: sum(n for _, n in plan),
    )


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Run best-fit decreasing bin packing, processing identical sequences as one group."""
    bins: list[tuple[int, Counter[int], int]] = []

    def insert_bins(free_space: int, lengths: Counter[int], num_sequences: int) -> None:
        if num_sequences:
            insort(
                bins, (free_space, lengths, num_sequences), key=lambda entry: entry[0]
            )

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_index = bisect_left(bins, length, key=lambda entry: entry[0])
            is_new = best_index == len(bins)
            free_space, lengths, group_size = (
                (capacity, Counter(), remaining) if is_new else bins.pop(best_index)
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(group_size, remaining // per_sequence)
            insert_bins(
                free_space - per_sequence * length,
                lengths + Counter({length: per_sequence}),
                num_filled,
            )
            insert_bins(free_space, lengths, 0 if is_new else group_size - num_filled)
            remaining -= per_sequence * num_filled
    return [(lengths, num_sequences) for _, lengths, num_sequences in bins]


class _PieceInventory:
    """Tracks unplaced pieces, indexed by the sums of one, two or three of their lengths."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        # Entry s of each table counts the ordered tuples of available lengths that sum to s.
        self.singles = (self.counts > 0).astype(np.int64)
        self.pairs = np.convolve(self.singles, self.singles)[: capacity + 1]
        self.triples = np.convolve(self.pairs, self.singles)[: capacity + 1]

    def exact_fill(self, length: int) -> Counter[int] | None:
        """Find available pieces, including one of ``length``, that fill a sequence exactly."""
        selected = Counter([length])
        gap = self.capacity - length
        while gap:
            for num_pieces in (1, 2, 3):
                if complement := self._complement(gap, num_pieces, selected):
                    return selected + complement
            # Three pieces cannot fill the gap: shrink it with the longest piece up to half its size.
            candidates = np.flatnonzero(self.singles[: gap // 2 + 1])[::-1].tolist()
            filler = next(
                (size for size in candidates if self.counts[size] > selected[size]),
                None,
            )
            if filler is None:
                return None
            copies = min(
                int(self.counts[filler]) - selected[filler], max(gap // filler - 3, 1)
            )
            selected[filler] += copies
            gap -= copies * filler
        return selected

    def take_all(self, lengths: Counter[int]) -> int:
        """Remove this combination as many times as it is available, and return that count."""
        repeats = min(
            int(self.counts[length]) // count for length, count in lengths.items()
        )
        for length, count in lengths.items():
            self.counts[length] -= repeats * count
            if not self.counts[length]:
                self._forget(length)
        return repeats

    def _complement(
        self, gap: int, num_pieces: int, selected: Counter[int]
    ) -> Counter[int] | None:
        """Find ``num_pieces`` pieces, in addition to ``selected``, whose lengths sum to ``gap``.

        Prefers longer pieces, so that short ones remain available for small gaps.
        """
        tables = (self.singles, self.pairs, self.triples)
        if not tables[num_pieces - 1][gap]:
            return None
        if num_pieces == 1:
            return Counter([gap]) if self.counts[gap] > selected[gap] else None
        candidates = np.arange(gap // num_pieces, 0, -1)
        for length in candidates[
            self.singles[candidates] * tables[num_pieces - 2][gap - candidates] > 0
        ]:
            if self.counts[length] > selected[length]:
                piece = Counter([int(length)])
                if rest := self._complement(
                    gap - int(length), num_pieces - 1, selected + piece
                ):
                    return piece + rest
        return None

    def _forget(self, length: int) -> None:
        """Remove the tuples that use ``length`` one, two or three times from the sum tables."""

        def shift(table: np.ndarray, multiple: int) -> np.ndarray:
            return np.concatenate([np.zeros(multiple * length, np.int64), table])[
                : len(table)
            ]

        unit_impulse = (np.arange(self.capacity + 1) == 0).astype(np.int64)
        self.singles[length] = 0
        self.pairs -= 2 * shift(self.singles, 1) + shift(unit_impulse, 2)
        self.triples -= 3 * (shift(self.pairs, 1) + shift(self.singles, 2))
        self.triples -= shift(unit_impulse, 3)


def _places(patterns: list[Pattern]) -> list[tuple[int, ...]]:
    """Build the rows that map ranges of piece indices to sequences and offsets, a few per length."""
    rows = []
    next_index = Counter()
    first_sequence = 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, count in sorted(lengths.items(), reverse=True):
            rows.append(
                (
                    length,
                    next_index[length],
                    count * num_sequences,
                    first_sequence,
                    count,
                    offset,
                )
            )
            next_index[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences
    return rows

"""Weighted word shingles, ProbMinHash sketches and exact probability Jaccard similarity.

The sketch follows Ertl, "ProbMinHash" (2020), and the similarity follows Moulton and Jiang (2018).
For texts with no repeated shingles, it equals the standard Jaccard similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from traywise.llm.arrays import (
    GOLDEN_RATIO_64,
    count_unique_pairs,
    factorize,
    mix64,
    sizes_to_offsets,
    segment_ids,
    segment_indices,
)
from traywise.llm.words import ngram_hashes, split_at_spaces
from traywise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_REGISTERS = 256

_ARRIVALS_PER_STEP = 1 << 18

# The shingle hashes and weights of one text.
WeightedSet = tuple[np.ndarray, np.ndarray]


class Shingles(NamedTuple):
    """The distinct shingles of a batch of texts as flat arrays, with the shingle count per text."""

    hashes: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each text's shingles and weights."""
        mixed_hashes = mix64(
            self.hashes
            + self.weights.astype(np.float32).view(np.uint32) * GOLDEN_RATIO_64
        )
        return np.add.reduceat(mixed_hashes, sizes_to_offsets(self.sizes)[:-1]).view(
            np.int64
        )

    def each(self) -> list[WeightedSet]:
        """Split the batch into one ``(hashes, weights)`` pair per text."""
        boundaries = np.cumsum(self.sizes)[:-1]
        return list(
            zip(np.split(self.hashes, boundaries), np.split(self.weights, boundaries))
        )


def build_weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build weighted shingles of ``width`` consecutive lowercase words.

    A shorter text, even an empty one, produces a single shingle. A shingle that occurs n times has
    weight 1 + ln n, so a heavily repeated phrase cannot dominate the rest.
    """
    words = split_at_spaces(pc.utf8_lower(texts))
    word_counts = words.counts()
    padded_hashes = np.zeros(len(words.starts) + width * len(word_counts), np.uint64)
    padded_hashes[np.arange(len(words.starts)) + width * segment_ids(word_counts)] = (
        words.hashes()
    )
    text_ids, positions = segment_indices(np.maximum(word_counts - width + 1, 1))
    starts = sizes_to_offsets(word_counts + width)[text_ids] + positions
    codes, unique_hashes = factorize(ngram_hashes(padded_hashes, width)[starts])
    text_ids, codes, frequencies = count_unique_pairs(text_ids, codes)
    return Shingles(
        unique_hashes[codes],
        1 + np.log(frequencies),
        np.bincount(text_ids, minlength=len(word_counts)),
    )


def compute_sketches(shingles: Shingles) -> np.ndarray:
    """Compute a ProbMinHash sketch for each text, with one byte per register.

    The probability that two texts match in a register approximates their similarity.

    Each shingle is a Poisson process with its weight as the rate and its hash as the seed. Each
    arrival is assigned to a random register, which keeps the earliest shingle. A process stops once
    its time exceeds that of every register of its text, usually after one arrival in a long text.
    """
    text_ids = segment_ids(shingles.sizes)
    hashes = shingles.hashes
    weights = shingles.weights
    min_times = np.full(len(shingles.sizes) * NUM_REGISTERS, np.inf)
    register_hashes = np.zeros(len(min_times), np.uint64)
    elapsed, num_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        batch_size = 1 + min(num_drawn // 2, _ARRIVALS_PER_STEP // len(hashes))
        random_bits = mix64(
            np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
            + hashes
        )
        wait_times = -np.log(((random_bits >> 16).view(np.int64) + 0.5) * 2.0**-48)
        for wait_time in wait_times:
            elapsed = np.add(elapsed, wait_time, out=wait_time)
        arrival_times = (wait_times / weights).ravel()
        registers = (
            text_ids * NUM_REGISTERS + (random_bits & NUM_REGISTERS - 1).view(np.int64)
        ).ravel()
        np.minimum.at(min_times, registers, arrival_times)
        min_indices = np.flatnonzero(arrival_times == min_times[registers])
        register_hashes[registers[min_indices]] = hashes[min_indices % len(hashes)]

        stop_times = min_times.reshape(-1, NUM_REGISTERS).max(axis=1)
        active = np.flatnonzero(elapsed / weights < stop_times[text_ids])
        text_ids = text_ids[active]
        hashes = hashes[active]
        weights = weights[active]
        elapsed = elapsed[active]
        num_drawn += batch_size
    salted = register_hashes.reshape(-1, NUM_REGISTERS) ^ np.arange(
        NUM_REGISTERS, dtype=np.uint64
    )
    return (mix64(~salted) >> 56).astype(np.uint8)


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Compute the exact probability Jaccard similarity of two weighted sets.

    This is the sum over shared shingles i of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]).
    Sorting by x / y determines which of the two ratios is larger for all j at once.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    order = np.argsort(left[1][left_indices] / right[1][right_indices])
    x = left[1][left_indices[order]]
    y = right[1][right_indices[order]]
    x_suffix_sum = left[1].sum() - np.cumsum(x)
    y_prefix_sum = right[1].sum() - y.sum() + np.cumsum(y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def similarity_upper_bounds(
    query: WeightedSet, candidates: list[WeightedSet]
) -> np.ndarray:
    """Compute a vectorized upper bound on the probability Jaccard of ``query`` with each candidate.

    The bound is the similarity with all shared shingles merged into one, which can only raise it.
    """
    hashes, weights = map(np.concatenate, zip(*candidates))
    starts = sizes_to_offsets(
        [len(candidate_hashes) for candidate_hashes, _ in candidates]
    )[:-1]
    query_indices = (
        pc.index_in(pa.array(hashes), pa.array(query[0])).fill_null(-1).to_numpy()
    )
    query_overlap = (
        np.add.reduceat(np.append(query[1], 0)[query_indices], starts) / query[1].sum()
    )
    candidate_overlap = np.add.reduceat(
        weights * (query_indices >= 0), starts
    ) / np.add.reduceat(weights, starts)
    overlap_product = query_overlap * candidate_overlap
    return overlap_product / np.maximum(
        query_overlap + candidate_overlap - overlap_product, 1e-12
    )

"""Histogram-based gradient-boosted regression trees, with histograms aggregated by Spark.

Rows are cached in blocks, as one bin index per feature plus a residual. Each tree level runs one
job over those blocks, and only its histogram is collected to the driver. The trees match those of
MLlib's ``GBTRegressor``, which caches several objects per row and rebuilds them for every tree.

Histograms are additive, so a job can skip most rows. The larger child of a split is derived by
histogram subtraction (parent minus smaller child), and each root from the previous tree's leaves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice
from operator import add, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from traywise.runtime import register_pickle_by_value
from traywise.workers import freeze_gc_once

register_pickle_by_value(__name__)

_BATCHES_PER_BLOCK = 8

# Smaller leaves are cheap to aggregate, and subtraction would carry the parent's rounding errors.
_MIN_ROWS_TO_DERIVE = 40_000

# Reapplying a few recent trees on every pass is cheaper than caching residuals after every tree.
_CACHE_INTERVAL_TREES = 10

# A long RDD lineage is slow to ship, so recompute residuals from the labels at this interval.
_MAX_LINEAGE_TREES = 12 * _CACHE_INTERVAL_TREES

# Bin indices of shape (n_features, n_rows) and residuals of shape (n_rows,).
Block = tuple[np.ndarray, np.ndarray]


class Tree(NamedTuple):
    """A regression tree. Rows start in leaf 0; split i moves those above its threshold to i + 1."""

    splits: list[tuple[int, int, float]]
    values: list[float]

    def leaves(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        leaf_ids = np.zeros(len(columns[0]), np.min_scalar_type(len(self.splits)))
        for new_leaf, (leaf, feature, threshold) in enumerate(self.splits, start=1):
            goes_right = (leaf_ids == leaf) & (columns[feature] > threshold)
            leaf_ids += goes_right.view(np.uint8) * leaf_ids.dtype.type(new_leaf - leaf)
        return leaf_ids

    def predict(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        return np.take(self.values, self.leaves(columns))


def bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoint thresholds for at most ``max_bins`` bins of roughly equal frequency."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    cumulative_counts = np.cumsum(counts).tolist()
    edge_indices = []
    target_count = bin_size = len(values) / max_bins
    for idx, (current_count, next_count) in enumerate(
        zip(cumulative_counts, cumulative_counts[1:])
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edge_indices.append(idx)
            target_count += bin_size
    return midpoints[edge_indices]


def boost(
    df: DataFrame, edges: Sequence[np.ndarray], n_trees: int, depth: int, rate: float
) -> list[Tree]:
    """Fit trees whose sum predicts the last column of ``df`` from the others, binned by ``edges``.

    The first tree has weight 1. Each later tree fits the residuals and is scaled by ``rate``.
    """
    n_bins = max(map(len, edges)) + 1
    bin_dtype = np.min_scalar_type(n_bins - 1)
    packed_df = df.mapInArrow(
        partial(_pack_binned_blocks, edges=edges, kind=bin_dtype),
        "bins binary, labels binary",
    )
    storage_level = StorageLevel.MEMORY_AND_DISK_DESER
    label_blocks = blocks = packed_df.rdd.map(partial(_unpack, kind=bin_dtype)).persist(
        storage_level
    )
    trees = []
    n_applied = 0
    cached_rdds = []
    histograms = None
    try:
        for tree_idx in range(n_trees):
            if tree_idx - n_applied == _CACHE_INTERVAL_TREES:
                source, start = (
                    (blocks, n_applied)
                    if tree_idx % _MAX_LINEAGE_TREES
                    else (label_blocks, 0)
                )
                blocks = source.map(
                    partial(_update_residuals, trees=trees[start:])
                ).persist(storage_level)
                cached_rdds.append(blocks)
                n_applied = tree_idx
            recent = trees[n_applied:]
            root = _root_histogram(blocks, recent, histograms, n_bins)
            tree, histograms = _grow_tree(
                blocks, recent, root, depth, rate if tree_idx else 1.0
            )
            trees.append(tree)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in (label_blocks, *cached_rdds):
            rdd.unpersist()
    return [
        Tree(
            [
                (leaf, feature, float(edges[feature][split_bin]))
                for leaf, feature, split_bin in splits
            ],
            values,
        )
        for splits, values in trees
    ]


def _pack_binned_blocks(
    batches: Iterator[pa.RecordBatch], edges: Sequence[np.ndarray], kind: np.dtype
) -> Iterator[pa.RecordBatch]:
    while block := list(islice(batches, _BATCHES_PER_BLOCK)):
        columns = [column.to_numpy() for column in pa.Table.from_batches(block).columns]
        if not all(np.isfinite(column).all() for column in columns):
            raise ValueError(
                "The features and labels to train on must be finite numbers"
            )
        bins = np.array([np.searchsorted(*pair) for pair in zip(edges, columns)], kind)
        yield pa.record_batch(
            {"bins": [bins.tobytes()], "labels": [columns[-1].tobytes()]}
        )


def _unpack(row: Row, kind: np.dtype) -> Block:
    labels = np.frombuffer(row.labels)
    return np.frombuffer(row.bins, kind).reshape(-1, len(labels)), labels


def _update_residuals(block: Block, trees: Sequence[Tree]) -> Block:
    bins, residuals = block
    for tree in trees:
        residuals = residuals - tree.predict(bins)
    return bins, residuals


def _compute_histogram(
    blocks: Iterable[Block],
    recent: Sequence[Tree],
    tree: Tree,
    wanted: Sequence[int],
    n_bins: int,
) -> Iterator[np.ndarray]:
    """Yield a partition's row counts and residual sums by feature, ``wanted`` leaf and bin."""
    freeze_gc_once()
    total, n_cells = 0, len(wanted) * n_bins
    leaf_offsets = np.zeros(len(tree.values), np.intp)
    leaf_offsets[wanted] = np.arange(0, n_cells, n_bins)
    for bins, residuals in blocks:
        leaf_ids = tree.leaves(bins)
        if len(wanted) < len(tree.values):
            row_idx = np.flatnonzero(reduce(or_, (leaf_ids == leaf for leaf in wanted)))
            bins, residuals, leaf_ids = (
                array.take(row_idx, -1) for array in (bins, residuals, leaf_ids)
            )
        bins, residuals = _update_residuals((bins, residuals), recent)
        row_offsets = leaf_offsets.take(leaf_ids)
        block_histogram = np.empty((2, len(bins), n_cells))
        for feature, column in enumerate(bins):
            cell_idx = row_offsets + column
            block_histogram[0, feature] = np.bincount(cell_idx, None, n_cells)
            block_histogram[1, feature] = np.bincount(cell_idx, residuals, n_cells)
        total += block_histogram.reshape(2, len(bins), -1, n_bins)
    yield total


def _count(
    blocks: RDD, recent: Sequence[Tree], tree: Tree, wanted: Sequence[int], n_bins: int
) -> np.ndarray:
    histogram_fn = partial(
        _compute_histogram, recent=recent, tree=tree, wanted=wanted, n_bins=n_bins
    )
    return blocks.mapPartitions(histogram_fn).reduce(add)


def _leaf_histograms(
    blocks: RDD, recent: Sequence[Tree], tree: Tree, parents: np.ndarray
) -> np.ndarray:
    """Return the histograms of all leaves, given the previous level's histograms in ``parents``."""
    n_parents, n_bins = parents.shape[2:]
    to_aggregate, to_derive = [], []
    for new_leaf, (leaf, feature, split_bin) in enumerate(
        tree.splits[n_parents - 1 :], start=n_parents
    ):
        counts = parents[0, feature, leaf]
        child_sizes = {
            leaf: counts[: split_bin + 1].sum(),
            new_leaf: counts[split_bin + 1 :].sum(),
        }
        smaller, larger = sorted(child_sizes, key=child_sizes.get)
        to_aggregate.append(smaller)
        if child_sizes[larger] < _MIN_ROWS_TO_DERIVE:
            to_aggregate.append(larger)
        else:
            to_derive.append((larger, leaf, smaller))
    histograms = np.zeros((*parents.shape[:2], len(tree.values), n_bins))
    histograms[:, :, :n_parents] = parents
    if to_aggregate:
        histograms[:, :, to_aggregate] = _count(
            blocks, recent, tree, to_aggregate, n_bins
        )
    for larger, parent, smaller in to_derive:
        difference = parents[:, :, parent] - histograms[:, :, smaller]
        # Zero out empty bins so that rounding errors cannot break ties between equal splits.
        histograms[:, :, larger] = np.where(difference[0] > 0, difference, 0)
    return histograms


def _root_histogram(
    blocks: RDD, recent: Sequence[Tree], last_histograms: np.ndarray | None, n_bins: int
) -> np.ndarray:
    """Return the histogram of all rows after applying the ``recent`` trees.

    ``last_histograms`` are those used for the previous tree's final splits. The root is recomputed
    from the data whenever residuals have just been cached, so rounding errors cannot accumulate.
    """
    if not recent or last_histograms[0, 0].sum() < _MIN_ROWS_TO_DERIVE:
        return _count(blocks, recent, Tree([], [0.0]), [0], n_bins)
    *earlier_trees, last_tree = recent
    counts, sums = _leaf_histograms(blocks, earlier_trees, last_tree, last_histograms)
    residual_sums = sums - counts * np.array(last_tree.values)[:, None]
    return np.stack([counts, residual_sums]).sum(axis=2, keepdims=True)


def _grow_tree(
    blocks: RDD, recent: Sequence[Tree], root: np.ndarray, depth: int, weight: float
) -> tuple[Tree, np.ndarray]:
    """Fit a tree to the residuals after the ``recent`` trees; return it and its last histograms.

    The tree's thresholds are bin indices, not feature values.
    """
    tree = Tree([], [0.0])
    histograms = root
    n_bins = root.shape[-1]
    for _ in range(max(depth, 1)):
        histograms = _leaf_histograms(blocks, recent, tree, histograms)
        left = histograms.cumsum(axis=3)
        right = left[..., -1:] - left
        left_mean, right_mean = (
            sums / np.maximum(counts, 1) for counts, sums in (left, right)
        )
        gains = (left_mean - right_mean) ** 2 * (left[0] * right[0])
        n_leaves = len(tree.values)
        for leaf in range(n_leaves):
            feature, split_bin = divmod(int(gains[:, leaf].argmax()), n_bins)
            if depth and gains[feature, leaf, split_bin] > 0:
                tree.splits.append((leaf, feature, split_bin))
                tree.values[leaf] = weight * float(left_mean[feature, leaf, split_bin])
                tree.values.append(weight * float(right_mean[feature, leaf, split_bin]))
            else:
                tree.values[leaf] = weight * float(left_mean[0, leaf, -1])
        if len(tree.values) == n_leaves:
            break
    return tree, histograms

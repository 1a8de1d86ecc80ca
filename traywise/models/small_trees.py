"""Gradient-boosted regression trees (Friedman, 2001) for a series that fits in a single task.

MLlib runs hundreds of Spark stages per model, which is too slow for one model per store. A store
has a few hundred rows, so NumPy call overhead dominates the runtime. To amortize it, all of a
store's models (one per fold plus the final model) are trained as a batch in the same arrays.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Ensemble(NamedTuple):
    """Complete binary trees, one per array row, with the children of node i at 2i+1 and 2i+2."""

    baseline: float
    split_features: np.ndarray
    split_thresholds: np.ndarray
    leaf_values: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        n_trees, n_splits = self.split_features.shape
        tree_idx = np.arange(n_trees)[:, None]
        row_idx = np.arange(len(x))
        node_ids = np.zeros((n_trees, len(x)), dtype=int)
        for _ in range(n_splits.bit_length()):
            values = x[row_idx, self.split_features[tree_idx, node_ids]]
            node_ids = (
                2 * node_ids + 1 + (values > self.split_thresholds[tree_idx, node_ids])
            )
        return self.baseline + self.leaf_values[tree_idx, node_ids - n_splits].sum(
            axis=0
        )


def fit_expanding_windows(
    x: np.ndarray,
    y: np.ndarray,
    train_sizes: Sequence[int],
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> list[Ensemble]:
    """Fit one ensemble on the first n rows for each n in ``train_sizes``, using exact splits."""
    n_models = len(train_sizes)
    row_idx = np.concatenate([np.arange(size) for size in train_sizes])
    model_ids = np.repeat(np.arange(n_models), train_sizes)
    columns = np.ascontiguousarray(x[row_idx].T)
    sample_idx = np.arange(len(row_idx))
    splitter = _SplitSearch(columns, n_models << depth)
    root_index = splitter.arrange(model_ids, n_models)

    baselines = np.bincount(model_ids, y[row_idx]) / train_sizes
    residuals = y[row_idx] - baselines[model_ids]
    features = np.zeros((n_models, n_trees, 2**depth - 1), dtype=np.int32)
    thresholds = np.zeros(features.shape)
    leaf_values = np.zeros((n_models, n_trees, 2**depth))
    for tree_idx in range(n_trees):
        node_ids = model_ids
        for level in range(depth):
            sorted_index = (
                splitter.arrange(node_ids, n_models << level) if level else root_index
            )
            feature, threshold = splitter.best_splits(sorted_index, residuals, node_ids)
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            features[:, tree_idx, level_slice] = feature.reshape(n_models, -1)
            thresholds[:, tree_idx, level_slice] = threshold.reshape(n_models, -1)
            values = columns.take((feature * len(row_idx))[node_ids] + sample_idx)
            node_ids = 2 * node_ids + (values > threshold[node_ids])
        leaf_updates = learning_rate * _node_means(
            residuals, node_ids, n_models << depth
        )
        leaf_values[:, tree_idx] = leaf_updates.reshape(n_models, -1)
        residuals -= leaf_updates[node_ids]
    return [
        Ensemble(*params)
        for params in zip(baselines, features, thresholds, leaf_values)
    ]


def _node_means(values: np.ndarray, node_ids: np.ndarray, n_nodes: int) -> np.ndarray:
    return np.bincount(node_ids, values, n_nodes) / np.maximum(
        np.bincount(node_ids, None, n_nodes), 1
    )


class _SortedRowIndex(NamedTuple):
    """Rows sorted by node and then value for each feature, with a candidate split after each row."""

    order: np.ndarray
    values: np.ndarray
    cut_weights: np.ndarray
    divisors: np.ndarray
    filled: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


class _SplitSearch:
    """Exact split finder over fixed feature columns, presorted once and reused for all trees."""

    def __init__(self, columns: np.ndarray, max_nodes: int) -> None:
        self._by_value = np.argsort(columns, axis=1, kind="stable")
        self._values = np.take_along_axis(columns, self._by_value, axis=1)
        self._place_bits = columns.size.bit_length()
        self._key = np.int32 if max_nodes << self._place_bits < 2**31 else np.int64
        self._places = np.arange(columns.size, dtype=self._key).reshape(columns.shape)
        self._ranks = np.arange(1.0, columns.shape[1] + 1)

    def arrange(self, node_ids: np.ndarray, n_nodes: int) -> _SortedRowIndex:
        """Build the sorted row index for these node assignments. It is independent of the residuals."""
        # Pack positions into the keys to use NumPy's vectorized sort, which is faster than argsort.
        keys = (node_ids.astype(self._key) << self._place_bits).take(
            self._by_value, mode="wrap"
        )
        keys |= self._places
        keys.sort(axis=1)
        keys &= (1 << self._place_bits) - 1
        flat_idx = keys.astype(np.intp)
        values = self._values.take(flat_idx, mode="wrap")
        counts = np.bincount(node_ids, None, n_nodes)
        nonempty_nodes = counts.nonzero()[0]
        sizes = counts[nonempty_nodes]
        starts = sizes.cumsum() - sizes
        n_rows = sizes.astype(float).repeat(sizes)
        n_left = self._ranks - starts.astype(float).repeat(sizes)
        n_pairs = n_left * (n_rows - n_left)
        n_pairs[starts - 1] = np.inf
        weights = np.empty(values.shape)
        weights[:] = n_rows / n_pairs
        flat_values = values.ravel()
        np.putmask(weights.ravel()[:-1], ~(flat_values[:-1] < flat_values[1:]), 0.0)
        order = self._by_value.take(flat_idx, mode="wrap")
        return _SortedRowIndex(
            order, values, weights, np.maximum(counts, 1), nonempty_nodes, starts, sizes
        )

    def best_splits(
        self, sorted_index: _SortedRowIndex, residuals: np.ndarray, node_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's least-squares split feature and threshold (infinity if there is no gain)."""
        n_nodes = len(sorted_index.divisors)
        # Centering residuals per node makes the cumulative sum reset at every node boundary.
        centered = (
            residuals
            - (np.bincount(node_ids, residuals, n_nodes) / sorted_index.divisors)[
                node_ids
            ]
        )
        gain = centered.take(sorted_index.order, mode="wrap").cumsum(axis=1)
        gain *= gain
        gain *= sorted_index.cut_weights

        position_gain = np.fmax.reduce(gain, axis=0, initial=0.0)
        node_gain = np.maximum.reduceat(position_gain, sorted_index.starts)
        split_idx = (position_gain == node_gain.repeat(sorted_index.sizes)).nonzero()[0]
        splittable = node_gain.nonzero()[0]
        split_nodes = sorted_index.filled[splittable]
        split_idx = split_idx[split_idx.searchsorted(sorted_index.starts[splittable])]
        feature = np.zeros(n_nodes, dtype=np.intp)
        threshold = np.full(n_nodes, np.inf)
        feature[split_nodes] = best_features = gain.take(split_idx, axis=1).argmax(
            axis=0
        )
        flat_idx = best_features * len(node_ids) + split_idx
        lower = sorted_index.values.take(flat_idx)
        upper = sorted_index.values.take(flat_idx + 1)
        threshold[split_nodes] = np.minimum(
            (lower + upper) / 2, np.nextafter(upper, lower)
        )
        return feature, threshold

"""Scores text quality using random-indexing word vectors and a small calibrated neural network.

Each token has a fixed sparse random signature, and its vector is the sum of its neighbours'
signatures across the corpus. Tokens that occur in similar contexts get similar vectors without any
training, so prose, tables, symbol noise and repeated words are well separated once a text's vectors
are pooled. A two-layer network classifies the pooled vectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from traywise.llm.arrays import (
    count_unique_pairs,
    from_binary_array,
    sizes_to_offsets,
    segment_ids,
    to_binary_array,
)
from traywise.llm.documents import null_to_empty
from traywise.llm.grouping import Batches, aggregate_counters
from traywise.llm.training import (
    optimize_with_adam,
    sample_labelled_texts,
    prior_logit,
    text_score_column,
    sigmoid,
)
from traywise.llm.words import rechunk_batches, split_at_symbols
from traywise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_CALIBRATION_FOLDS = 3
_STEPS = 1500
_BATCH = 128
_RATE = 0.01
_DECAY = 2e-3


class Network(NamedTuple):
    """A multilayer perceptron with standardized inputs, one ReLU hidden layer and a logit output."""

    center: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardized inputs, hidden activations and logits."""
        inputs = (features - self.center) / self.scale
        activations = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        return inputs, activations, activations @ self.output + self.output_bias


class QualityModel(NamedTuple):
    """Word vectors indexed by token hash, the classifier, and its calibration temperature."""

    vectors: np.ndarray
    network: Network
    temperature: float


def train_word_vectors(
    docs: DataFrame, num_buckets: int = 1 << 16, dimensions: int = 32
) -> np.ndarray:
    """Build unit vectors for ``num_buckets`` token hash buckets from all tokens in ``docs``.

    A token is a case-sensitive run of letters and digits, or a run of punctuation. A signature has
    one +1 and one -1, at different positions for left and right neighbours.
    """

    def accumulate_signatures(table: np.ndarray, batches: Batches) -> None:
        for batch in rechunk_batches(batches):
            text_ids, hashes, buckets = _tokenize(batch["text"], num_buckets)
            left = np.flatnonzero(text_ids[1:] == text_ids[:-1])
            signature_dims = hashes.view(np.uint16).reshape(-1, 4) % np.uint16(
                dimensions
            )
            for side, (token, neighbour) in enumerate(
                [(left + 1, left), (left, left + 1)]
            ):
                row_offsets = buckets[token] * dimensions
                np.add.at(table, row_offsets + signature_dims[neighbour, 2 * side], 1.0)
                np.add.at(
                    table, row_offsets + signature_dims[neighbour, 2 * side + 1], -1.0
                )

    texts = docs.select(null_to_empty("text").alias("text"))
    sums = aggregate_counters(
        texts, accumulate_signatures, num_buckets * dimensions
    ).reshape(num_buckets, dimensions)
    # Frequent words co-occur with everything, so project out their uninformative common direction.
    common_direction = _l2_normalize(sums.sum(axis=0))
    return _l2_normalize(sums - np.outer(sums @ common_direction, common_direction))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = 50_000,
    hidden_units: int = 32,
    vectors: np.ndarray | None = None,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` documents with a 0 or 1 ``label`` in ``labels``.

    If ``vectors`` is not given, word vectors are built from all of ``docs``, which needs no labels.
    Only the examples' pooled vectors are collected to the driver, and duplicate texts count once.
    The temperature is fitted on out-of-fold predictions. If there are no labelled documents, every
    text scores 0.5.
    """
    vectors = train_word_vectors(docs) if vectors is None else vectors

    def extract_features(batches: Batches) -> Batches:
        for batch in rechunk_batches(batches):
            features = to_binary_array(_pool_token_vectors(batch["text"], vectors))
            yield pa.record_batch({"label": batch["label"], "features": features})

    texts = sample_labelled_texts(docs, labels, label, max_examples)
    pooled = texts.mapInArrow(extract_features, "label int, features binary").distinct()
    hashed = pooled.withColumn("order", xxhash64("label", "features"))
    sample = hashed.limit(max_examples).toArrow().sort_by("order")
    flat_features, _ = from_binary_array(
        sample["features"].combine_chunks(), np.float32
    )
    features = flat_features.reshape(-1, _pooled_feature_count(vectors))
    targets = sample["label"].to_numpy()

    out_of_fold_logits = np.zeros(len(targets))
    for fold in range(_CALIBRATION_FOLDS):
        holdout_mask = np.arange(len(targets)) % _CALIBRATION_FOLDS == fold
        network = _fit_network(
            features[~holdout_mask], targets[~holdout_mask], hidden_units
        )
        out_of_fold_logits[holdout_mask] = network.layers(features[holdout_mask])[2]
    network = _fit_network(features, targets, hidden_units)
    return QualityModel(vectors, network, fit_temperature(out_of_fold_logits, targets))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality``, the calibrated probability that the whole text is of good quality.

    The score depends only on the text, so identical texts get the same score. A null, empty or
    blank text is scored as the zero vector. Other columns pass through, and an existing
    ``quality`` column is overwritten.
    """

    def predict_proba(texts: pa.Array) -> np.ndarray:
        logits = model.network.layers(_pool_token_vectors(texts, model.vectors))[2]
        return sigmoid(logits / model.temperature)

    return docs.withColumn("quality", text_score_column(predict_proba))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature, from 1/8 to 8, that minimizes log loss.

    Labels are smoothed as in Platt scaling, so that a small, perfectly classified sample does not
    make the model overconfident.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    candidates = np.geomspace(1 / 8, 8, 121)
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum() for t in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _tokenize(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and hash bucket of every token."""
    tokens = split_at_symbols(texts, keep_symbols=True)
    hashes = tokens.hashes()
    return (
        segment_ids(tokens.counts()),
        hashes,
        ((hashes >> 32) * num_buckets >> 32).view(np.int64),
    )


def _pooled_feature_count(vectors: np.ndarray) -> int:
    return 2 * vectors.shape[1] + 4


def _pool_token_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's token vectors into one feature row.

    The features are the per-dimension mean and standard deviation, the L2 norm of the mean, the
    frequency of the most common vector, the ratio of distinct vectors, and the log token count.
    """
    text_ids, _, buckets = _tokenize(texts, len(vectors))
    text_ids, buckets, counts = count_unique_pairs(text_ids, buckets)
    offsets = sizes_to_offsets(np.bincount(text_ids, minlength=len(texts)))
    pooled = np.zeros((len(texts), _pooled_feature_count(vectors)), np.float32)
    for row in np.flatnonzero(np.diff(offsets)):
        segment = slice(offsets[row], offsets[row + 1])
        num_tokens = counts[segment].sum()
        weights = (counts[segment] / num_tokens).astype(np.float32)
        token_vectors = vectors.take(buckets[segment], axis=0)
        mean = weights @ token_vectors
        std = np.sqrt(np.maximum(weights @ token_vectors**2 - mean**2, 0))
        summary = [
            np.sqrt(mean @ mean),
            weights.max(),
            len(weights) / num_tokens,
            np.log1p(num_tokens),
        ]
        pooled[row] = np.concatenate([mean, std, summary])
    return pooled


def _fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int
) -> Network:
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    scaling_sample = features if len(labels) else np.zeros((1, num_features))
    network = Network(
        center=scaling_sample.mean(axis=0, dtype=np.float64),
        scale=scaling_sample.std(axis=0, dtype=np.float64) + 1e-3,
        hidden=rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        hidden_bias=np.zeros(hidden_units),
        output=np.zeros(hidden_units),
        output_bias=np.array([prior_logit(labels)]),
    )

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(labels), size=_BATCH)
        inputs, activations, logits = network.layers(features[batch_indices])
        logit_grads = (sigmoid(logits) - labels[batch_indices]) / _BATCH
        hidden_grads = np.outer(logit_grads, network.output) * (activations > 0)
        return [
            inputs.T @ hidden_grads + _DECAY * network.hidden,
            hidden_grads.sum(axis=0),
            logit_grads @ activations + _DECAY * network.output,
            logit_grads.sum(keepdims=True),
        ]

    weights = [network.hidden, network.hidden_bias, network.output, network.output_bias]
    optimize_with_adam(weights, compute_gradients, _STEPS if len(labels) else 0, _RATE)
    return network


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)

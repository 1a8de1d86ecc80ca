"""Shared utilities for the two classifiers: training data sampling, the optimizer and scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    xxhash64,
)

from traywise.llm.documents import null_to_empty
from traywise.llm.words import iter_chunk_slices
from traywise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_COLUMNS_PER_UPDATE = 1 << 14


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% evaluation holdout. Null ids are never held out."""
    return coalesce(crc32(doc_id.cast("string")) % 5 == 0, lit(False))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return the ``text`` and binary ``label`` for a hash-based sample of at most ``limit`` ids.

    Null ids and labels are ignored, and conflicting labels resolve to 1. The limit also bounds the
    size of the broadcast, which avoids shuffling the corpus. Ids are not necessarily unique, so
    apply the limit again before collecting.
    """
    binary_labels = labels.select(
        "doc_id", (col(label_col).cast("int") != 0).cast("int").alias("label")
    )
    deduped_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    matched_labels = deduped_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(limit)
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    return texts.join(broadcast(sampled_labels), "doc_id").drop("doc_id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def prior_logit(labels: np.ndarray) -> float:
    """Return the Laplace-smoothed log odds of the positive class, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def optimize_with_adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Optimize ``parameters`` in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        _adam_step(
            zip(parameters, first_moments, second_moments, compute_gradients()),
            step_size,
        )


def _adam_step(states: Iterable[tuple[np.ndarray, ...]], step_size: float) -> None:
    """Apply one Adam update in column chunks, to avoid temporary copies of a large model."""
    for state in states:
        for start in range(0, state[0].shape[-1], _COLUMNS_PER_UPDATE):
            chunk = slice(start, start + _COLUMNS_PER_UPDATE)
            parameter, first_moment, second_moment, gradient = (
                array[..., chunk] for array in state
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def text_score_column(score_fn: Callable[[pa.Array], np.ndarray]) -> Column:
    """Return a column that applies ``score_fn`` to each full ``text``, in size-bounded chunks."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        chunk_scores = [score_fn(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *chunk_scores]))

    return score_texts(null_to_empty("text"))

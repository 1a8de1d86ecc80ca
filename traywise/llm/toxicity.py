"""Scores texts for toxicity with a factorization machine over hashed terms.

Every term has a linear weight and a low-dimensional factor vector, and each pair of terms in a text
adds the dot product of their vectors to the logit. This lets the model learn that an insult and the
name of a group are toxic together but harmless separately, which a linear model cannot express.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable
from itertools import islice
from math import ceil
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, lit, log, when, xxhash64

from traywise.llm.arrays import (
    count_unique_pairs,
    factorize,
    from_list_array,
    columns_to_numpy,
    segment_ids,
    to_binary_array,
    to_list_array,
)
from traywise.llm.grouping import Batches
from traywise.llm.scratch import ScratchDirectory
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

# Word prefixes of these byte lengths are also terms, so an unseen word form shares its stem's weight.
_STEM_BYTES = (4, 5, 6, 7)

# Examples that share this many of their smallest term hashes are treated as duplicates.
_FAMILY_TERMS = 12

# The G statistic at which a term's association with the label is considered significant.
_STRONG_EVIDENCE_THRESHOLD = 30.0

# Prior standard deviations for a term with no evidence and for a term with strong evidence.
_WEIGHT_SPREAD = (0.05, 5.0)
_FACTOR_SPREAD = (0.05, 0.35)

# Terms below this document frequency are so numerous that, absent evidence, they get a tighter prior.
_COMMON_TERM_FREQUENCY = 0.1

_STEPS, _BATCH, _RATE = 600, 256, 0.05

# The driver fetches the examples in partitions of about this many terms.
_TERMS_PER_FETCH = 1 << 20

_TERM_STATS_DTYPE = np.dtype(
    [("term", np.int32), ("evidence", np.float64), ("texts", np.uint32)]
)


class ToxicityModel(NamedTuple):
    """A fitted factorization machine. ``weights[i]`` and ``factors[:, i]`` correspond to ``terms[i]``."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_examples: int = 50_000,
    max_terms: int | None = None,
    rank: int = 4,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents that have a 0 or 1 ``label`` in ``labels``.

    Spark counts each term by label, and every term in the examples gets a weight and a factor
    vector. Each example's distinct terms are streamed to a temporary file at four bytes per term,
    so training holds only the model and one batch in memory. Set ``max_terms`` for a smaller model:
    half the terms are selected by association with the label and half by frequency, since terms
    that matter only through interactions must be frequent. Duplicate texts are counted once.
    ``rank`` is the dimension of the factor vectors, and 0 gives a linear model.
    If there are no labelled documents, every text scores 0.5.
    """
    with ScratchDirectory(docs.sparkSession, "toxicity") as scratch:
        texts_df = sample_labelled_texts(docs, labels, label, max_examples)
        hashed_df = texts_df.mapInArrow(_with_terms, "label int, terms array<int>")
        dedup_key = xxhash64(F.slice("terms", 1, _FAMILY_TERMS)).alias("family")
        examples_df = scratch.write(
            hashed_df.groupBy(dedup_key, "label").agg(F.min("terms").alias("terms"))
        )
        terms, g_stats, doc_freqs = _select_terms(examples_df, max_terms)

        def encode_term_slots(batches: Batches) -> Batches:
            for batch in batches:
                hashes, sizes = from_list_array(batch["terms"])
                row_idx, slots = _lookup_term_slots(segment_ids(sizes), hashes, terms)
                packed_slots = to_binary_array(
                    slots.astype(np.uint32), np.bincount(row_idx, minlength=len(batch))
                )
                yield batch.drop_columns("terms").append_column("slots", packed_slots)

        encoded_df = examples_df.mapInArrow(
            encode_term_slots, "family long, label int, slots binary"
        )
        n_terms = examples_df.agg(F.sum(F.size("terms"))).first()[0] or 1
        repartitioned_df = encoded_df.repartition(ceil(n_terms / _TERMS_PER_FETCH))
        with tempfile.TemporaryFile() as file:
            examples = _TrainingExamples(
                islice(repartitioned_df.toLocalIterator(), max_examples), file
            )
            return _fit_factorization_machine(terms, g_stats, doc_freqs, examples, rank)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the probability that the text as a whole is toxic.

    The score depends only on the text, so identical texts get identical scores. A null or empty
    text is scored as having no known terms. An existing ``toxicity`` column is overwritten, and
    all other columns pass through.
    """
    return docs.withColumn("toxicity", _toxicity_score(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity is below ``threshold``, with the schema unchanged."""
    return docs.filter(_toxicity_score(model) < threshold)


class _TrainingExamples:
    """Training examples sorted by ``family`` and ``label``, with their term slots stored in a file."""

    def __init__(self, rows: Iterable[Row], file: BinaryIO) -> None:
        index = sorted(
            (row.family, row.label, file.tell(), file.write(row.slots)) for row in rows
        )
        _, self.labels, self._starts, self._bytes = (
            np.array(index, np.int64).reshape(-1, 4).T
        )
        self._file = file

    def batch(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read the terms of the given examples as (position in ``indices``, slot) pairs."""
        slot_arrays = []
        for start, size in zip(self._starts[indices], self._bytes[indices]):
            self._file.seek(start)
            slot_arrays.append(np.frombuffer(self._file.read(size), np.uint32))
        return segment_ids(np.array([*map(len, slot_arrays)])), np.concatenate(
            slot_arrays, dtype=np.intp
        )


def _toxicity_score(model: ToxicityModel) -> Column:
    def score_texts(texts: pa.Array) -> np.ndarray:
        row_idx, slots = _lookup_term_slots(*_hash_terms(texts), model.terms)
        return sigmoid(_compute_logits(model, row_idx, slots, len(texts))[0])

    return text_score_column(score_texts)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 31-bit hash of every lowercased word and each of its stems."""
    words = split_at_symbols(pc.utf8_lower(texts), keep_symbols=False)
    text_idx = segment_ids(words.counts())
    rows, hashes = [text_idx], [words.hashes()]
    for stem_size in _STEM_BYTES:
        long_word_idx = np.flatnonzero(words.lengths > stem_size)
        stems = words._replace(
            starts=words.starts[long_word_idx], lengths=words.lengths[long_word_idx]
        )
        rows.append(text_idx[long_word_idx])
        hashes.append(~stems.hashes(stem_size))
    return np.concatenate(rows), (np.concatenate(hashes) >> 33).astype(np.int32)


def _with_terms(batches: Batches) -> Batches:
    for batch in rechunk_batches(batches):
        row_idx, hashes, _ = count_unique_pairs(*_hash_terms(batch["text"]))
        terms = to_list_array(
            hashes.astype(np.int32), np.bincount(row_idx, minlength=len(batch))
        )
        yield pa.record_batch({"label": batch["label"], "terms": terms})


def _lookup_term_slots(
    row_idx: np.ndarray, hashes: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the known terms of each row as sorted (row index, index into ``terms``) pairs."""
    codes, distinct_hashes = factorize(hashes)
    slots = np.searchsorted(terms, distinct_hashes)
    is_known = slots < len(terms)
    is_known[is_known] = terms[slots[is_known]] == distinct_hashes[is_known]
    known_idx = np.flatnonzero(is_known[codes])
    return count_unique_pairs(row_idx[known_idx], slots[codes[known_idx]])[:2]


def _select_terms(
    examples_df: DataFrame, max_terms: int | None
) -> tuple[np.ndarray, ...]:
    """Return the term hashes (at most ``max_terms``, if set), G statistics and document frequencies."""
    if max_terms is not None and max_terms < 2:
        raise ValueError("max_terms must be at least 2")
    n_examples, n_toxic = examples_df.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    counts_df = (
        examples_df.select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
    )

    def log_likelihood(positives: Column, total: Column) -> Column:
        class_counts = (positives, total - positives)
        return sum(
            when(count > 0, count * log(count / total)).otherwise(0.0)
            for count in class_counts
        )

    split_log_likelihood = log_likelihood(col("toxic"), col("texts")) + log_likelihood(
        n_toxic - col("toxic"), n_examples - col("texts")
    )
    stats_df = counts_df.withColumn(
        "evidence",
        2 * (split_log_likelihood - log_likelihood(lit(n_toxic), lit(n_examples))),
    )
    if max_terms is not None:
        informative_df, frequent_df = (
            stats_df.filter("texts > 1")
            .orderBy(desc(sort_col), "term")
            .limit(max_terms // 2)
            for sort_col in ("evidence", "texts")
        )
        stats_df = informative_df.union(frequent_df).distinct()

    def pack_records(batches: Batches) -> Batches:
        for batch in batches:
            records = np.rec.fromarrays(
                columns_to_numpy(batch, *_TERM_STATS_DTYPE.names), _TERM_STATS_DTYPE
            )
            yield pa.record_batch({"records": [records.tobytes()]})

    packed_rows = stats_df.mapInArrow(pack_records, "records binary").toLocalIterator()
    term_stats = np.frombuffer(
        b"".join(row.records for row in packed_rows), _TERM_STATS_DTYPE
    )
    order = np.argsort(term_stats["term"])
    return (
        term_stats["term"][order],
        term_stats["evidence"][order],
        term_stats["texts"][order] / max(n_examples, 1),
    )


def _compute_logits(
    model: ToxicityModel, row_idx: np.ndarray, slots: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logit and the sum of its terms' factor vectors.

    The sum of pairwise interactions is half the difference between the square of the sum and the
    sum of the squares, so it can be computed in linear time.
    """
    factor_sums = np.array(
        [np.bincount(row_idx, factor[slots], n_rows) for factor in model.factors]
    )
    adjusted_weights = model.weights - 0.5 * sum(factor**2 for factor in model.factors)
    return (
        model.bias
        + np.bincount(row_idx, adjusted_weights[slots], n_rows)
        + 0.5 * (factor_sums**2).sum(axis=0),
        factor_sums,
    )


def _fit_factorization_machine(
    terms: np.ndarray,
    g_stats: np.ndarray,
    doc_freqs: np.ndarray,
    examples: _TrainingExamples,
    rank: int,
) -> ToxicityModel:
    """Minimize the log loss under Gaussian priors that are tighter for terms with weak evidence.

    A tight prior also reduces a term's step size. Otherwise, noise from the many rare terms would
    overwhelm the few informative ones.
    """
    rng = np.random.default_rng(0)
    labels = examples.labels
    factors = rng.normal(0, 0.01, (rank, len(terms))).astype(np.float32)
    bias = np.array([prior_logit(labels)])
    weights = np.zeros(len(terms), np.float32)
    if not len(labels):
        return ToxicityModel(terms, bias, weights, factors)

    def compute_penalty_and_scale(weak_std: float, strong_std: float) -> np.ndarray:
        confidence = np.clip(g_stats / _STRONG_EVIDENCE_THRESHOLD, 0, 1) ** 2
        support = np.sqrt(np.minimum(doc_freqs / _COMMON_TERM_FREQUENCY, 1))
        prior_std = (1 - confidence) * weak_std * support + confidence * strong_std
        return np.array(
            [1 / (len(labels) * prior_std**2), np.minimum(prior_std / weak_std, 1)],
            np.float32,
        )

    weight_penalty, weight_scale = compute_penalty_and_scale(*_WEIGHT_SPREAD)
    factor_penalty, factor_scale = compute_penalty_and_scale(*_FACTOR_SPREAD)

    def build_model() -> ToxicityModel:
        return ToxicityModel(
            terms, bias, weights * weight_scale, factors * factor_scale
        )

    def compute_gradients() -> list[np.ndarray]:
        model = build_model()
        batch_idx = rng.integers(len(labels), size=_BATCH)
        row_idx, slots = examples.batch(batch_idx)
        logits, factor_sums = _compute_logits(model, row_idx, slots, _BATCH)
        errors = (sigmoid(logits) - labels[batch_idx]) / _BATCH
        term_errors = np.bincount(slots, errors[row_idx], len(terms)).astype(np.float32)
        factor_grads = np.multiply(
            factor_penalty - term_errors, model.factors, out=model.factors
        )
        for factor_grad, factor_sum in zip(factor_grads, factor_sums):
            np.add.at(
                factor_grad, slots, (errors * factor_sum).astype(np.float32)[row_idx]
            )
        factor_grads *= factor_scale
        weight_grads = (term_errors + weight_penalty * model.weights) * weight_scale
        return [errors.sum(keepdims=True), weight_grads, factor_grads]

    optimize_with_adam([bias, weights, factors], compute_gradients, _STEPS, _RATE)
    return build_model()

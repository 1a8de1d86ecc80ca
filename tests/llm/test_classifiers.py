"""Held-out accuracy tests for the toxicity and quality classifiers. All texts are synthetic."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    count_result_rows,
    words,
)
from traywise.llm.quality import fit_quality, fit_temperature, score_quality
from traywise.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from traywise.llm.training import optimize_with_adam, sample_labelled_texts, sigmoid
from traywise.runtime import create_local_dataframe

TRAIN_SIZE = 1200


def make_labels_df(spark, labels, label_col):
    edge_cases = [(0, labels[0]), (None, 1), (9002, None), (77_777, 1)]
    return create_local_dataframe(
        spark,
        [*enumerate(labels[:TRAIN_SIZE]), *edge_cases],
        f"doc_id long, {label_col} int",
    )


def held_out_accuracy(scored_df, score_col, labels):
    scores = dict(count_result_rows(scored_df, "doc_id", score_col).keys())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[9001] == scores[9002] == scores[9003]
    return np.mean(
        [(scores[n] >= 0.5) == labels[n] for n in range(TRAIN_SIZE, len(labels))]
    )


def test_toxicity_model_learns_term_interactions_that_linear_model_misses(spark):
    # The label depends on the word pair: "sick" is toxic for a group and "precious" for a show,
    # while the opposite pairings are praise.
    rng, rows, labels = random.Random(1), [], []
    for n in range(1500):
        subject = rng.randrange(2)
        adjective = rng.randrange(2)
        sentence = f"{('Martians', 'Concerts')[subject]} are {('SICK', 'precious')[adjective]}!"
        rows.append(
            (n, f"{generate_text(40_000 if n == 1499 else 12, n, 10**9)} {sentence}")
        )
        labels.append(int(subject == adjective))
    docs_df = make_documents_df(spark, rows + make_edge_case_rows())
    labels_df = make_labels_df(spark, labels, "toxic")

    model = fit_toxicity(docs_df, labels_df, max_terms=64)
    scored_df = score_toxicity(docs_df, model)
    assert held_out_accuracy(scored_df, "toxicity", labels) > 0.98
    assert count_result_rows(drop_toxic(docs_df, model), "doc_id") == count_result_rows(
        scored_df.filter("toxicity < 0.5"), "doc_id"
    )
    linear_scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, labels_df, max_terms=64, rank=0)
    )
    assert held_out_accuracy(linear_scored_df, "toxicity", labels) < 0.8


def test_toxicity_model_learns_large_vocabulary(spark):
    # 150 templates have ten unique toxic terms each; another 150 have ten non-toxic terms each.
    rows = [
        (n, f"{generate_text(10, n % 300, 10**9)} {generate_text(8, 1000 + n, 10**9)}")
        for n in range(6300)
    ]
    labels_df = create_local_dataframe(
        spark, [(n, n % 2) for n in range(6000)], "doc_id long, toxic int"
    )
    model = fit_toxicity(make_documents_df(spark, rows), labels_df)
    held_out = score_toxicity(make_documents_df(spark, rows[6000:]), model).collect()
    assert sum(abs(row.toxicity - row.doc_id % 2) < 0.1 for row in held_out) == 300


def test_fit_toxicity_collects_training_data_in_batches(spark, monkeypatch):
    docs_df = make_documents_df(
        spark, [(n, f"{generate_text(20, n, 10**9)} {'ab'[n % 2]}") for n in range(200)]
    )
    labels_df = make_labels_df(spark, [0, 1] * 100, "toxic")
    with monkeypatch.context() as patch:
        patch.setattr(
            type(docs_df),
            "toArrow",
            lambda _: pytest.fail("A whole table was collected"),
        )
        default_model = fit_toxicity(docs_df, labels_df)
        patch.setattr("traywise.llm.toxicity._TERMS_PER_FETCH", 3000)
        small_batch_model = fit_toxicity(docs_df, labels_df)
    assert all(map(np.array_equal, default_model, small_batch_model))
    assert all(
        round(r.toxicity) == r.doc_id % 2
        for r in score_toxicity(docs_df, default_model).collect()
    )


def test_adam_allocates_little_memory_beyond_moment_estimates():
    weights = np.ones((4, 500_000), np.float32)
    tracemalloc.start()
    optimize_with_adam([weights], lambda: [weights], steps=2, rate=0.1)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2.5 * weights.nbytes
    assert weights.min() == weights.max() < 1


def test_quality_model_separates_low_quality_text_from_prose(spark):
    rng = random.Random(2)
    corruption_fns = [
        " | ".join,
        "### ".join,
        lambda tokens: " ".join(tokens[:1] * len(tokens)),
    ]
    rows, labels = [], []
    for n in range(1500):
        tokens = [
            rng.choice(["the", "of", word, word])
            for word in words(rng.randint(30, 90), n, 500)
        ]
        labels.append(int(n % 4 > 0))
        rows.append(
            (n, " ".join(tokens) if labels[-1] else rng.choice(corruption_fns)(tokens))
        )
    rows += [(1500, generate_text(200_000, 1, 500)), *make_edge_case_rows()]
    docs_df = make_documents_df(spark, rows)
    scored_df = score_quality(
        docs_df, fit_quality(docs_df, make_labels_df(spark, labels, "quality"))
    )
    assert count_result_rows(scored_df, "doc_id", "text") == Counter(rows)
    assert held_out_accuracy(scored_df, "quality", labels) > 0.98


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_training_sample_size_is_capped(spark):
    docs_df = make_documents_df(spark, [(n, str(n)) for n in range(50)])
    assert (
        sample_labelled_texts(
            docs_df, make_labels_df(spark, [1] * 40, "toxic"), "toxic", 25
        ).count()
        == 25
    )


@pytest.mark.parametrize(
    "fit, score, label",
    [(fit_toxicity, score_toxicity, "toxic"), (fit_quality, score_quality, "quality")],
)
def test_scores_default_to_one_half_without_labels(spark, fit, score, label):
    model = fit(
        make_documents_df(spark, []),
        create_local_dataframe(spark, [], f"doc_id long, {label} int"),
    )
    assert {
        row[-1]
        for row in score(
            make_documents_df(spark, make_edge_case_rows()), model
        ).collect()
    } == {0.5}
    assert score(make_documents_df(spark, []), model).collect() == []

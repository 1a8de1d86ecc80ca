"""Tests that near-duplicate clusters match the connected components of the similarity graph."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    sorted_distinct_documents,
    make_edge_case_rows,
    generate_text,
    split,
    count_result_rows,
)
from traywise.llm.near_dedup import (
    registers_per_band,
    drop_near_duplicates,
    near_duplicate_classes,
)
from traywise.llm.probminhash import (
    probability_jaccard,
    similarity_upper_bounds,
    compute_sketches,
    build_weighted_shingles,
)


def weights(text):
    tokens = split((text or "").lower())
    counts = Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_probability_jaccard(x, y):
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y
    )
    return sum(
        count
        / sum(
            n * max(a / x_weight, b / y_weight)
            for (a, b), n in weight_pair_counts.items()
        )
        for (x_weight, y_weight), count in weight_pair_counts.items()
        if x_weight and y_weight
    )


def brute_force_clusters(rows):
    docs = sorted_distinct_documents(rows)
    shingles, roots = [weights(text) for _, text in docs], list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        if (
            roots[a] != roots[b]
            and reference_probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = [min_root if root == max_root else root for root in roots]
    return {
        doc: (docs[roots[n]][0], roots.count(roots[n]), roots[n] == n)
        for n, doc in enumerate(docs)
    }


def test_probability_jaccard_and_sketch_estimate_respect_weights():
    errors = []
    for seed in range(40):
        prefixes = [" ".join([generate_text(7, seed)] * repeats) for repeats in (2, 40)]
        texts = [
            f"{prefix} {generate_text(8, 100 + seed)} {generate_text(4, n - seed)}"
            for n, prefix in enumerate(prefixes)
        ]
        shingles = build_weighted_shingles(pa.array(texts), 5)
        exact = probability_jaccard(*shingles.each())
        assert exact == pytest.approx(
            reference_probability_jaccard(*map(weights, texts))
        )
        self_bound, upper_bound = similarity_upper_bounds(
            shingles.each()[0], shingles.each()
        )
        assert exact <= upper_bound < self_bound == pytest.approx(1)
        left_sketch, right_sketch = compute_sketches(shingles)
        errors.append((left_sketch == right_sketch).mean() - exact)
    assert max(map(abs, errors)) < 0.12 and abs(sum(errors) / len(errors)) < 0.02


def test_sketch_is_independent_of_batch():
    texts = ["", "one", generate_text(3000, 1), generate_text(9, 2)]
    batch_sketches = compute_sketches(build_weighted_shingles(pa.array(texts), 5))
    for text, sketch in zip(texts, batch_sketches):
        assert (
            compute_sketches(build_weighted_shingles(pa.array([text]), 5))[0] == sketch
        ).all()
    assert (batch_sketches[0] == batch_sketches[1]).mean() < 0.05


def test_lower_thresholds_use_fewer_registers_per_band():
    assert [registers_per_band(threshold) for threshold in (0.3, 0.8, 1.0)] == [
        2,
        6,
        32,
    ]


def test_clusters_match_brute_force(spark):
    rng = random.Random(1)
    base_text = generate_text(100, 1)
    long_text = generate_text(30_000, 4)
    borderline = [
        replace_words(base_text, *rng.sample(range(100), 1 + n % 3), mark=f"v{n}_")
        for n in range(70)
    ]
    chain = [
        replace_words(generate_text(100, 2), *range(10, 10 + 20 * n, 20))
        for n in range(5)
    ]
    at_threshold = [
        generate_text(84, 3),
        generate_text(104, 3),
        generate_text(83, 5),
        generate_text(104, 5),
    ]
    duplicates = [generate_text(40, 6)] * 30 + [
        generate_text(40, 6).upper(),
        "two words",
        "Two\nwords",
        "two",
    ]
    texts = [
        *borderline,
        *chain,
        *at_threshold,
        *duplicates,
        long_text,
        replace_words(long_text, 29_000),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]

    clusters_df = near_duplicate_classes(make_documents_df(spark, rows), cell_texts=12)
    actual = count_result_rows(
        clusters_df, "doc_id", "text", "class_id", "class_size", "is_representative"
    )
    expected = brute_force_clusters(rows)
    assert Counter(row[:2] for row in actual.elements()) == Counter(rows)
    for doc_id, text, class_id, *rest in actual:
        assert (None if doc_id is None else class_id, *rest) == expected[doc_id, text]


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = [
        (2, generate_text(90, 1)),
        (1, replace_words(generate_text(90, 1), 5)),
        (3, "alone"),
        (3, "alone"),
        (4, None),
        (5, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert count_result_rows(deduped_df, "doc_id") == Counter([(1,), (3,), (4,)])


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_classes(make_documents_df(spark, []))
        .select("class_id")
        .collect()
        == []
    )

"""Test graph-based nearest neighbour search against brute-force results."""

from __future__ import annotations

import numpy as np
import pytest

from traywise.llm import neighbours
from traywise.llm.neighbour_graph import (
    normalize_vectors,
    build_graph,
    make_candidate_batch,
    build_candidate_lists,
)
from traywise.llm.neighbours import nearest_neighbours
from traywise.runtime import create_local_dataframe


def table(spark, rows):
    input_rows = [(*row, "extra") for row in rows]
    return create_local_dataframe(
        spark, input_rows, "vec_id long, embedding array<float>, node string"
    )


def test_candidate_lists_keep_top_distinct_nodes_and_their_flags():
    candidates = [
        (7, 1, 0.1, 0),
        (8, 1, 0.2, 0),
        (7, 2, 0.9, 1),
        (7, 3, 0.5, 0),
        (7, 2, 0.9, 0),
    ]
    owners, nodes, scores, flags = map(np.array, zip(*candidates))
    assert build_candidate_lists(
        make_candidate_batch(owners, nodes, scores, flags > 0), 2
    ).to_pylist() == [
        {"owner": 7, "nodes": [2, 3], "scores": [0.9, 0.5], "marks": [True, False]},
        {"owner": 8, "nodes": [1], "scores": [0.2], "marks": [False]},
    ]


def test_recall_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    scales = rng.lognormal(0, 0.2, (3000, 1))
    matrix = (rng.normal(size=(3000, 12)) * scales).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = table(spark, enumerate(matrix.tolist()))
    graph_df = build_graph(vectors_df, degree=12)
    assert graph_df.count() == 2001

    result_df = nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 10, graph=graph_df, beam=40
    )
    exact_scores = matrix.astype(float) @ matrix.astype(float).T
    np.fill_diagonal(exact_scores, -np.inf)
    ground_truth = np.argsort(-exact_scores.round(9), axis=1, kind="stable")[:, :10]
    rows = sorted(result_df.collect())
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in range(0, 3000, 20) for rank in range(1, 11)
    ]
    assert [row.score for row in rows] == pytest.approx(
        [exact_scores[row.query_id, row.vec_id] for row in rows], rel=1e-12
    )
    assert np.mean([row.vec_id in ground_truth[row.query_id] for row in rows]) >= 0.9


def test_single_build_round_links_most_true_neighbours(spark):
    matrix = np.random.default_rng(3).normal(size=(6000, 24))
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
    graph_rows = build_graph(
        table(spark, enumerate(matrix.tolist())), degree=12, max_rounds=1
    ).collect()
    embeddings = np.array([row.embedding for row in graph_rows])
    ground_truth = np.argsort(-embeddings[:300] @ embeddings.T, axis=1)[:, 1:11]
    is_linked = [
        graph_rows[i].node in row.links
        for row, indices in zip(graph_rows, ground_truth)
        for i in indices
    ]
    assert len(graph_rows) == 6000
    assert np.mean(is_linked) >= 0.9


def test_disconnected_graph_still_returns_exact_neighbours(spark, monkeypatch):
    # Lower the limits so a small table reaches the maximum beam width and fills several shards.
    monkeypatch.setattr(neighbours, "_MAX_BEAM", 10)
    monkeypatch.setattr(neighbours, "_SHARD_VALUES", 2000)
    matrix = np.random.default_rng(2).normal(size=(600, 8)).astype(np.float32)
    vectors_df = table(spark, enumerate(matrix.tolist()))
    graph_df = normalize_vectors(vectors_df, 8).selectExpr("*", "array(node) AS links")
    rows = sorted(
        nearest_neighbours(vectors_df, vectors_df, 5, graph=graph_df, beam=10).collect()
    )
    exact_scores = matrix.astype(float) @ matrix.astype(float).T
    np.fill_diagonal(exact_scores, -np.inf)
    ground_truth = np.argsort(-exact_scores, axis=1)[:, :5]
    assert np.mean([row.vec_id in ground_truth[row.query_id] for row in rows]) == 1
    assert [row.vec_id for row in rows] == ground_truth.ravel().tolist()


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 7.0]),
        (3, [2.0, -7.0]),
        (3, [2.0, -7.0]),
        (4, [1.0, 0.0]),
        (6, [-3.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0],
    ]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9.0, 9.0])]
    )
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), vectors_df
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 4, 1.0),
        (0, 4, 6, -3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    result_df = nearest_neighbours(table(spark, rows), table(spark, rows))
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )

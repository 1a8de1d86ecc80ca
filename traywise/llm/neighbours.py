"""Answers nearest-neighbour queries by greedy beam search over the ``neighbour_graph`` graph.

All queries advance together, one hop per Spark job. Each query keeps a beam of the best nodes seen
so far, expands the unexpanded ones, and sends their neighbours to the shards that hold those
vectors for scoring. The work per query therefore does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_repeat,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    pmod,
    row_number,
    struct,
    transform,
    when,
    zip_with,
)

from traywise.llm.arrays import (
    chunk_by_weight,
    count_unique_pairs,
    factorize,
    from_binary_array,
    from_list_array,
    columns_to_numpy,
    segment_ids,
    find_runs,
    to_binary_array,
    to_list_array,
)
from traywise.llm.grouping import Batches, map_groups
from traywise.llm.neighbour_graph import (
    CANDIDATE_LIST_SCHEMA,
    normalize_vectors,
    build_graph,
    make_candidate_batch,
    admission_threshold,
    merge_candidate_lists,
    build_candidate_lists,
    unmarked_fraction,
    filter_valid_vectors,
)
from traywise.llm.scratch import ScratchDirectory
from traywise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Every hop sends each query vector to nearly every shard, so use a few large shards.
_SHARD_VALUES = 1 << 20

_NUM_ENTRY_POINTS = 128
_VALUES_PER_STEP = 1 << 20
_MAX_BEAM = 8192
_QUERIES_PER_BLOCK = 256
_FLOAT32_TOLERANCE = 1e-5

# The search stops when at most this fraction of all beam entries is still unexpanded.
_CONVERGENCE_THRESHOLD = 0.02

# Shard data rows have a null owner. Request rows carry the query as owner, its unit vector as
# direction, and its admission threshold in values.
_MESSAGE_SCHEMA = (
    "shard long, owner long, nodes array<long>, direction binary, values array<double>"
)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    *,
    graph: DataFrame | None = None,
    beam: int = 192,
    target_recall: float = 0.93,
    recall_queries: int = 128,
) -> DataFrame:
    """Return each query's approximate top ``k`` rows by inner product, excluding its own id.

    Both tables must have ``vec_id`` and ``embedding``. Pass ``graph`` to reuse the result of
    ``build_graph(vectors)``. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``,
    which is computed from the original vectors in double precision. Ties go to the smaller id.

    Recall is measured against brute force on a sample of ``recall_queries`` queries. While it is
    below ``target_recall``, the beam is widened, up to 8,192, and the search resumes for all
    queries. If the widest beam still misses the target, it falls back to blockwise brute force.

    Vectors that the graph excludes are ignored as both queries and results, so empty tables yield
    no rows. Duplicate rows count once, and an id with several vectors takes its highest score.
    Other columns are ignored.
    """
    graph = build_graph(vectors) if graph is None else graph
    beam = initial_beam = max(beam, 2 * k)
    with ScratchDirectory(vectors.sparkSession, "neighbour-search") as scratch:
        graph = scratch.write(graph)
        num_nodes = graph.count()
        entry_points = (
            graph.orderBy("node")
            .select("node", "norm", "direction")
            .take(_NUM_ENTRY_POINTS)
        )
        dimensions = len(entry_points[0].direction) // 4 if entry_points else 0
        query_points = scratch.write(normalize_vectors(queries, dimensions))
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        search = _BeamSearch(
            graph,
            query_points,
            max(ceil(num_nodes * dimensions / _SHARD_VALUES), parallelism),
            scratch,
        )
        beams = search.start(entry_points, beam)
        ground_truth = _brute_force_scores(
            graph, query_points.orderBy("node").take(recall_queries), k + 1
        )
        while True:
            while unmarked_fraction(beams) > _CONVERGENCE_THRESHOLD:
                beams = search.hop(beams, beam)
            recall = _compute_recall(beams, ground_truth)
            if recall >= target_recall:
                break
            if beam >= min(num_nodes, _MAX_BEAM):
                beams = scratch.write(search.visit_all(initial_beam), replacing=beams)
                break
            beam = _widen_beam(beam, recall, target_recall)
            unmarked_beams = beams.withColumn(
                "marks", array_repeat(lit(False), F.size("nodes"))
            )
            beams = scratch.write(unmarked_beams, replacing=beams)
        return scratch.keep(
            _rerank_exact(beams, graph, query_points, queries, vectors, k)
        )


class _BeamSearch:
    """Runs distributed beam search. A beam is a candidate list whose marks flag expanded nodes."""

    def __init__(
        self,
        graph: DataFrame,
        query_points: DataFrame,
        shards: int,
        scratch: ScratchDirectory,
    ) -> None:
        self._graph = graph
        self._scratch = scratch
        self._shard_count = shards
        self._asking = query_points.select(col("node").alias("owner"), "direction")
        sharded_points = graph.select(
            pmod("node", lit(shards)).alias("shard"), "node", "norm", "direction"
        )
        self._shards = scratch.write(
            map_groups(sharded_points, "shard", _pack_shards, _MESSAGE_SCHEMA)
        )

    def start(self, entry_points: Sequence[Row], beam: int) -> DataFrame:
        """Initialise each beam with the entry points, plus the query's own node if it is in the graph."""
        nodes, norms, directions = _points_to_arrays(entry_points)

        def score_entry_points(batches: Batches) -> Batches:
            for batch in batches:
                scores = (_decode_unit_vectors(batch) @ directions.T) * norms
                owner = np.repeat(batch["owner"].to_numpy(), len(nodes))
                yield build_candidate_lists(
                    make_candidate_batch(
                        owner, np.tile(nodes, len(batch)), scores.ravel()
                    ),
                    beam,
                )

        self_matches = self._asking.select("owner").join(
            self._graph, col("owner") == col("node")
        )
        self_matches = self_matches.selectExpr(
            "owner", "array(node)", "array(norm)", "array(false)"
        )
        initial_candidates = self._asking.mapInArrow(
            score_entry_points, CANDIDATE_LIST_SCHEMA
        ).union(self_matches)
        return self._scratch.write(merge_candidate_lists(initial_candidates, beam))

    def hop(self, beams: DataFrame, beam: int) -> DataFrame:
        """Expand the best unexpanded nodes of each beam, up to half the beam width."""
        unexpanded_positions = transform("marks", lambda mark, i: when(~mark, i))
        beams_with_positions = beams.withColumn(
            "places", F.slice(array_compact(unexpanded_positions), 1, beam // 2)
        )
        nodes_to_expand = transform("places", lambda i: col("nodes")[i])
        frontier = beams_with_positions.select(
            "owner", explode(nodes_to_expand).alias("node")
        )
        frontier_links = frontier.join(
            self._graph.select("node", "links"), "node"
        ).drop("node")
        request_parts = frontier_links.unionByName(self._asking, True).unionByName(
            beams.select("owner", admission_threshold(beam).alias("floor")), True
        )
        requests = map_groups(
            request_parts,
            "owner",
            partial(_build_shard_requests, shards=self._shard_count),
            _MESSAGE_SCHEMA,
        )
        messages = requests.union(self._shards).repartition("shard")
        candidates = messages.sortWithinPartitions("shard", "owner").mapInArrow(
            partial(_score_requests, beam=beam), CANDIDATE_LIST_SCHEMA
        )
        expanded_prefix = array_repeat(
            lit(True), coalesce(array_max("places") + 1, lit(0))
        )
        marks = zip_with(
            expanded_prefix,
            "marks",
            lambda new_mark, old_mark: coalesce(new_mark, old_mark),
        )
        marked_beams = beams_with_positions.select("owner", "nodes", "scores", marks)
        return self._scratch.write(
            merge_candidate_lists(candidates.union(marked_beams), beam), replacing=beams
        )

    def visit_all(self, beam: int) -> DataFrame:
        """Compute exact beams by cross joining query blocks with shards, without using graph edges."""
        num_blocks = ceil(self._asking.count() / _QUERIES_PER_BLOCK) or 1
        grouped_queries = self._asking.groupBy(
            pmod("owner", lit(num_blocks)).alias("block")
        )
        query_blocks = grouped_queries.agg(
            collect_list(struct("owner", "direction")).alias("queries")
        )
        pairs = self._shards.crossJoin(self._scratch.write(query_blocks))
        candidates = pairs.mapInArrow(
            partial(_score_query_blocks, beam=beam), CANDIDATE_LIST_SCHEMA
        )
        return merge_candidate_lists(candidates, beam)


def _widen_beam(beam: int, recall: float, target: float) -> int:
    """Double the beam width, or quadruple it if two independent searches would still miss the target."""
    factor = 2 if (1 - recall) ** 2 <= 1 - target else 4
    return min(factor * beam, _MAX_BEAM)


def _decode_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return from_binary_array(batch["direction"], np.float32)[0].reshape(len(batch), -1)


def _points_to_arrays(
    points: Sequence[Row],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        np.array([point.node for point in points], np.int64),
        np.array([point.norm for point in points]),
        np.array([np.frombuffer(point.direction, np.float32) for point in points]),
    )


def _pack_shards(points: pa.RecordBatch) -> Batches:
    points = points.sort_by([("shard", "ascending"), ("node", "ascending")])
    shard, node, norm = columns_to_numpy(points, "shard", "node", "norm")
    starts, sizes = find_runs(shard)
    directions = _decode_unit_vectors(points)
    yield pa.record_batch(
        {
            "shard": shard[starts],
            "owner": pa.nulls(len(starts), pa.int64()),
            "nodes": to_list_array(node, sizes),
            "direction": to_binary_array(directions, sizes * directions.shape[1]),
            "values": to_list_array(norm, sizes),
        }
    )


def _build_shard_requests(parts: pa.RecordBatch, shards: int) -> Batches:
    """Combine each query's ``links``, ``direction`` and ``floor`` rows into one request per shard."""
    query_rows, threshold_rows = (
        parts.filter(parts[name].is_valid()) for name in ("direction", "floor")
    )
    links, sizes = from_list_array(parts["links"])
    codes, nodes = factorize(links)
    shard_order = np.argsort(
        (nodes % shards).astype(np.min_scalar_type(shards)), kind="stable"
    )
    ranks = np.empty(len(nodes), np.int32)
    ranks[shard_order] = np.arange(len(nodes))
    query_idx = np.repeat(segment_ids(find_runs(parts["owner"].to_numpy())[1]), sizes)
    query_idx, rank, _ = count_unique_pairs(query_idx, ranks[codes])
    nodes = nodes[shard_order]
    shard = (nodes % shards)[rank]
    starts, sizes = find_runs(query_idx, shard)
    yield pa.record_batch(
        {
            "shard": shard[starts],
            "owner": query_rows["owner"].take(query_idx[starts]),
            "nodes": to_list_array(nodes[rank], sizes),
            "direction": query_rows["direction"].take(query_idx[starts]),
            "values": to_list_array(
                threshold_rows["floor"].to_numpy()[query_idx[starts]],
                np.ones_like(sizes),
            ),
        }
    )


def _score_requests(batches: Batches, beam: int) -> Batches:
    """Score a stream of requests. Each shard's data row must precede its requests."""
    for batch in batches:
        is_request = batch["owner"].is_valid().to_numpy(zero_copy_only=False)
        for start, size in zip(*find_runs(batch["shard"].to_numpy(), is_request)):
            rows = batch.slice(start, size)
            if not is_request[start]:
                shard_index = pd.Index(from_list_array(rows["nodes"])[0])
                norms = from_list_array(rows["values"])[0]
                directions = _decode_unit_vectors(rows).reshape(len(shard_index), -1)
                continue
            for chunk in chunk_by_weight(
                from_list_array(rows["nodes"])[1] * directions.shape[1],
                _VALUES_PER_STEP,
            ):
                requests = rows[chunk]
                nodes, sizes = from_list_array(requests["nodes"])
                request_idx = segment_ids(sizes)
                node_idx = shard_index.get_indexer(nodes)
                query_directions = np.repeat(
                    _decode_unit_vectors(requests), sizes, axis=0
                )
                scores = (
                    np.einsum(
                        "ij,ij->i", query_directions, directions.take(node_idx, axis=0)
                    )
                    * norms[node_idx]
                )
                accepted_idx = np.flatnonzero(
                    scores > from_list_array(requests["values"])[0][request_idx]
                )
                owner = requests["owner"].to_numpy()[request_idx[accepted_idx]]
                yield build_candidate_lists(
                    make_candidate_batch(
                        owner, nodes[accepted_idx], scores[accepted_idx]
                    ),
                    beam,
                )


def _score_query_blocks(batches: Batches, beam: int) -> Batches:
    """Score each row's ``queries`` against every node in that row's shard."""
    for pair in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        queries = pa.RecordBatch.from_struct_array(pair["queries"].flatten())
        shard_nodes = from_list_array(pair["nodes"])[0]
        norms = from_list_array(pair["values"])[0]
        directions = _decode_unit_vectors(pair).reshape(len(shard_nodes), -1)
        for chunk in chunk_by_weight(
            np.full(len(queries), len(shard_nodes)), _VALUES_PER_STEP
        ):
            query_chunk = queries[chunk]
            scores = (_decode_unit_vectors(query_chunk) @ directions.T) * norms
            owner = np.repeat(query_chunk["owner"].to_numpy(), len(shard_nodes))
            yield build_candidate_lists(
                make_candidate_batch(
                    owner, np.tile(shard_nodes, len(query_chunk)), scores.ravel()
                ),
                beam,
            )


def _brute_force_scores(
    graph: DataFrame, sample_queries: Sequence[Row], count: int
) -> dict[int, list[float]]:
    """Return each sampled query's top ``count`` scores by brute force, minus any self-match."""
    if not sample_queries:
        return {}
    query_nodes, _, directions = _points_to_arrays(sample_queries)

    def score_partition(batches: Batches) -> Batches:
        best_nodes = np.zeros((len(query_nodes), 0), np.int64)
        best_scores = np.zeros((len(query_nodes), 0))
        for batch in batches:
            nodes = np.hstack(
                [best_nodes, np.tile(batch["node"].to_numpy(), (len(query_nodes), 1))]
            )
            scores = (directions @ _decode_unit_vectors(batch).T) * batch[
                "norm"
            ].to_numpy()
            scores = np.hstack([best_scores, scores])
            top_idx = np.argsort(-scores, axis=1)[:, :count]
            best_nodes, best_scores = (
                np.take_along_axis(values, top_idx, 1) for values in (nodes, scores)
            )
        owner = np.repeat(query_nodes, best_nodes.shape[1])
        yield build_candidate_lists(
            make_candidate_batch(owner, best_nodes.ravel(), best_scores.ravel()), count
        )

    candidates = graph.select("node", "norm", "direction").mapInArrow(
        score_partition, CANDIDATE_LIST_SCHEMA
    )
    return {
        row.owner: _scores_excluding_self(row)
        for row in merge_candidate_lists(candidates, count).collect()
    }


def _scores_excluding_self(listed: Row) -> list[float]:
    return [
        score
        for node, score in zip(listed.nodes, listed.scores)
        if node != listed.owner
    ]


def _compute_recall(beams: DataFrame, ground_truth: dict[int, list[float]]) -> float:
    """Return the fraction of true neighbours found in the beams, counting ties as hits."""
    hits = 0
    total = sum(map(len, ground_truth.values()))
    for row in beams.where(col("owner").isin(list(ground_truth))).collect():
        if true_scores := ground_truth[row.owner]:
            cutoff = true_scores[-1] - _FLOAT32_TOLERANCE * abs(true_scores[0])
            hits += sum(
                score >= cutoff
                for score in _scores_excluding_self(row)[: len(true_scores)]
            )
    return hits / total if total else 1.0


def _rerank_exact(
    beams: DataFrame,
    graph: DataFrame,
    query_points: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
) -> DataFrame:
    """Rescore each beam's top candidates on the original vectors and map nodes back to ids."""

    def top_k_per_key(df: DataFrame, key: str, count: int) -> DataFrame:
        max_scores = df.groupBy(key, "vec_id").agg(F.max("score").alias("score"))
        window = Window.partitionBy(key).orderBy(desc("score"), "vec_id")
        return max_scores.withColumn("rank", row_number().over(window)).where(
            col("rank") <= count
        )

    # Float32 rounding can misorder candidates near the cutoff, so rescore close runners-up too.
    cutoff = admission_threshold(k + 1) - _FLOAT32_TOLERANCE * F.abs(get("scores", 0))
    top_nodes = F.filter(
        "nodes", lambda _, i: (i < 2 * k) | (col("scores")[i] >= cutoff)
    )
    pairs = (
        beams.select("owner", explode(top_nodes).alias("node"))
        .join(graph.select("node", "embedding"), "node")
        .join(query_points.selectExpr("node AS owner", "embedding AS asked"), "owner")
    )
    products = zip_with("asked", "embedding", lambda x, y: x * y)
    score = aggregate(products, lit(0.0), lambda acc, x: acc + x)

    # Identical vectors tie, so only the k + 1 smallest ids of a node can appear in any result.
    node_ids = filter_valid_vectors(vectors).select(
        "node", "vec_id", lit(0.0).alias("score")
    )
    smallest_ids = top_k_per_key(node_ids, "node", k + 1).select("node", "vec_id")
    scored_pairs = pairs.select("owner", "node", score.alias("score"))
    top_matches = top_k_per_key(scored_pairs.join(smallest_ids, "node"), "owner", k + 1)
    query_ids = filter_valid_vectors(queries).selectExpr(
        "node AS owner", "vec_id AS query_id"
    )
    non_self_matches = query_ids.join(top_matches, "owner").where("query_id <> vec_id")
    return top_k_per_key(non_self_matches, "query_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )

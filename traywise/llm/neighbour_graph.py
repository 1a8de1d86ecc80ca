"""Builds a nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour too. Each round groups every node with its
forward and reverse neighbours, compares them pairwise (the local join), and keeps the best
candidates seen so far for each node. Similarity is the inner product.

With random initialisation alone, larger tables need more rounds and end with lower recall. So
before the first round, each node is also compared with the nodes assigned to its nearest pivots.
"""

from __future__ import annotations

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from traywise.llm.arrays import (
    chunk_by_weight,
    count_unique_pairs,
    factorize,
    from_binary_array,
    from_list_array,
    mix64,
    columns_to_numpy,
    segment_indices,
    find_runs,
    to_binary_array,
    to_list_array,
)
from traywise.llm.bundles import BUNDLE_SCHEMA, Bundler
from traywise.llm.grouping import Batches, map_groups
from traywise.llm.scratch import ScratchDirectory
from traywise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Each owner's candidates, best first. A score is the inner product of the candidate with the
# owner's unit vector. After deduplication, a node is marked if any of its duplicates was marked.
CANDIDATE_LIST_SCHEMA = (
    "owner long, nodes array<long>, scores array<double>, marks array<boolean>"
)

_CANDIDATE_SCHEMA = "owner long, node long, score double, mark boolean"
_MEMBER_SCHEMA = (
    "hub long, node long, norm double, floor double, listed boolean, coarse binary"
)
_MEMBER_OVERHEAD_BYTES = 40
_PROBE_SCHEMA = "region long, node long, norm double, resident boolean, coarse binary"

_INIT_ROUNDS = 2
_LONG_RANGE_LINKS = 4
_PAIRS_PER_STEP = 1 << 20
_PACKING_BATCH_BYTES = 6 << 20

_MAX_PIVOTS = 1 << 14
_REGION_NODES = 2048
_NUM_PROBES = 24


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` cast to doubles, and a hash of the embedding as ``node``.

    Drops rows with a null id, and vectors that are null, empty or all zeros or that contain a
    null, NaN or infinity.
    """
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists(embedding, lambda value: value != 0)
    return vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        col("vec_id").cast("long").alias("vec_id"),
        embedding.alias("embedding"),
        xxhash64(embedding).alias("node"),
    )


def normalize_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Return each distinct valid vector of the given dimension, with its ``norm`` and ``direction``.

    ``direction`` is the float32 unit vector, and ``coarse`` is its int8 quantisation.
    """

    def normalize_batches(batches: Batches) -> Batches:
        for batch in batches:
            matrix = from_list_array(batch["embedding"])[0].reshape(-1, dimensions)
            norms = np.hypot.reduce(matrix, axis=1, initial=0.0)
            directions = (matrix / norms[:, None]).astype(np.float32)
            batch = batch.append_column("norm", pa.array(norms))
            batch = batch.append_column("direction", to_binary_array(directions))
            quantized = np.rint(
                directions * (127 / np.abs(directions).max(axis=1, keepdims=True))
            )
            yield batch.append_column(
                "coarse", to_binary_array(quantized.astype(np.int8))
            )

    valid_vectors = filter_valid_vectors(vectors).filter(
        F.size("embedding") == dimensions
    )
    schema = "node long, embedding array<double>, norm double, direction binary, coarse binary"
    return (
        valid_vectors.select("node", "embedding")
        .distinct()
        .mapInArrow(normalize_batches, schema)
    )


def build_graph(
    vectors: DataFrame,
    degree: int = 32,
    *,
    max_rounds: int = 12,
    min_gain: float = 0.15,
) -> DataFrame:
    """Return ``node``, ``embedding``, ``norm``, ``direction`` and ``links`` per distinct vector.

    ``vectors`` must have ``vec_id`` and ``embedding``. Vectors are excluded if they are rejected by
    :func:`filter_valid_vectors` or do not have the most common dimension. Each node links to its
    ``degree`` nearest neighbours, up to as many reverse neighbours, and a few neighbours from the
    random initialisation that connect distant clusters. Iteration stops when a round replaces less
    than the fraction ``min_gain`` of all list entries. The pivots used for initialisation are a
    hash-based sample of at most 16,384 nodes.
    """
    dimension_counts = (
        filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = dimension_counts.orderBy(desc("count"), "length").first()
    dimensions = most_common["length"] if most_common else 1
    with ScratchDirectory(vectors.sparkSession, "neighbour-graph") as scratch:
        points = scratch.write(normalize_vectors(vectors, dimensions))
        descent = _NNDescent(points, dimensions, degree)
        initial_lists = scratch.write(descent.start())
        knn_lists = scratch.write(descent.look_around(initial_lists, scratch))
        for round_number in range(1, max_rounds + 1):
            knn_lists = scratch.write(
                descent.improve(knn_lists, round_number), replacing=knn_lists
            )
            if unmarked_fraction(knn_lists) < min_gain:
                break
        long_range_edges = initial_lists.select(
            "owner", F.slice("nodes", 1, _LONG_RANGE_LINKS)
        )
        edges = (
            knn_lists.select("owner", "nodes")
            .union(long_range_edges)
            .union(descent.listers(knn_lists))
        )
        adjacency = edges.groupBy("owner").agg(
            array_distinct(flatten(collect_list("nodes")))
        )
        graph = points.drop("coarse").join(
            adjacency.toDF("node", "links"), "node", "left"
        )
        return scratch.keep(graph.withColumn("links", coalesce("links", array())))


def merge_candidate_lists(shortlists: DataFrame, size: int) -> DataFrame:
    """Merge each owner's candidate lists into one row with the top ``size`` distinct nodes."""

    def merge_batch(batch: pa.RecordBatch) -> Batches:
        yield build_candidate_lists(_explode_candidate_lists(batch), size)

    return map_groups(shortlists, "owner", merge_batch, CANDIDATE_LIST_SCHEMA)


def make_candidate_batch(
    owner: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    marks: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Build a record batch with one candidate per row, unmarked by default."""
    marks = np.zeros(len(owner), bool) if marks is None else marks
    return pa.record_batch(
        {"owner": owner, "node": nodes, "score": scores, "mark": marks}
    )


def build_candidate_lists(candidates: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Return each owner's top ``size`` distinct nodes as :data:`CANDIDATE_LIST_SCHEMA` rows."""
    top_candidates = _top_k_candidates(candidates, size)
    starts, sizes = find_runs(top_candidates["owner"].to_numpy())
    list_columns = [
        to_list_array(top_candidates[name], sizes) for name in ("node", "score", "mark")
    ]
    return pa.record_batch(
        [top_candidates["owner"].take(starts), *list_columns],
        ["owner", "nodes", "scores", "marks"],
    )


def admission_threshold(size: int) -> Column:
    """Return the score a node must exceed to enter a candidate list of the given size."""
    return coalesce(get("scores", size - 1), lit(float("-inf")))


def unmarked_fraction(shortlists: DataFrame) -> float:
    """Return the fraction of candidate list entries that are unmarked."""
    marks = shortlists.select(explode("marks").alias("mark"))
    return marks.agg(avg((~col("mark")).cast("int"))).first()[0] or 0.0


class _NNDescent:
    """Runs NN-descent rounds. A neighbourhood is a ``hub`` plus its forward and reverse neighbours."""

    def __init__(self, points: DataFrame, dimensions: int, degree: int) -> None:
        self._points = points.select("node", "norm", "coarse")
        self._degree = degree
        self._count = points.count()
        member_bytes = self._count * 2 * degree * (dimensions + _MEMBER_OVERHEAD_BYTES)
        self._by_hub = Bundler(points.sparkSession, _MEMBER_SCHEMA, member_bytes)
        self._by_owner = Bundler(
            points.sparkSession, _CANDIDATE_SCHEMA, self._count * degree * 256
        )

    def start(self) -> DataFrame:
        """Build the initial neighbour lists from a few random, roughly neighbourhood-sized groups."""
        num_groups = max(ceil(self._count / (2 * self._degree)), 1)
        hubs = (
            pmod(xxhash64("node", lit(init_round)), lit(num_groups))
            + init_round * num_groups
            for init_round in range(_INIT_ROUNDS)
        )
        members = self._points.withColumn("hub", explode(array(*hubs)))
        members = members.withColumns(
            {"floor": lit(float("-inf")), "listed": lit(True)}
        )
        return self._merge(self._introduce(members, offers=self._degree, seed=0))

    def look_around(self, knn_lists: DataFrame, scratch: ScratchDirectory) -> DataFrame:
        """Refine the neighbour lists by probing the regions nearest to each node.

        Each node is assigned to the region of its nearest pivot. Skewed regions are hash-partitioned
        into cells, so neither the cell size nor the work per node grows with the table.
        """
        num_pivots = ceil(max(self._count**0.5 / 2, self._count / _REGION_NODES))
        if not num_pivots:
            return knn_lists
        sample = (
            self._points.orderBy("node").limit(min(num_pivots, _MAX_PIVOTS)).toArrow()
        )
        pivots = _decode_quantized_directions(pa.concat_batches(sample.to_batches()))
        probes = self._points.mapInArrow(
            partial(_assign_to_pivots, pivots=pivots), _PROBE_SCHEMA
        )
        region_load = greatest(count_if("resident"), count("*") / _NUM_PROBES)
        cell_counts = probes.groupBy("region").agg(
            F.ceil(region_load / (2 * _REGION_NODES)).alias("cells")
        )
        cell_id = xxhash64("region", pmod(xxhash64("node", "region"), col("cells")))
        cell_probes = probes.join(
            broadcast(scratch.write(cell_counts)), "region"
        ).withColumn("cell", cell_id)
        pack, degree = self._by_owner.pack, self._degree

        def score_cells(cells: pa.RecordBatch) -> Batches:
            for start, size in zip(*find_runs(cells["cell"].to_numpy())):
                yield pack(
                    _find_cell_candidates(cells.slice(start, size), ceil(degree / 4))
                )

        candidates = map_groups(
            cell_probes.drop("region", "cells"), "cell", score_cells, BUNDLE_SCHEMA
        )
        return self._merge(candidates.union(self._carry_over(knn_lists)))

    def improve(self, knn_lists: DataFrame, round_number: int) -> DataFrame:
        """Run one round and return the updated lists, with only pre-existing entries marked."""
        node_state = self._points.join(
            knn_lists.withColumnRenamed("owner", "node"), "node"
        ).select(
            "node",
            "norm",
            "coarse",
            "nodes",
            admission_threshold(self._degree).alias("floor"),
        )
        edges = knn_lists.selectExpr(
            "owner AS hub", "explode(array_append(nodes, owner)) AS node"
        )
        forward = edges.join(node_state.drop("nodes"), "node").withColumn(
            "listed", lit(True)
        )
        reverse = node_state.selectExpr(
            "*", "explode(nodes) AS hub", "false AS listed"
        ).drop("nodes")
        # In early rounds almost any candidate improves a list, so a few per node are enough.
        candidates = self._introduce(
            forward.unionByName(reverse),
            min(2**round_number, self._degree),
            round_number,
        )
        return self._merge(candidates.union(self._carry_over(knn_lists)))

    def listers(self, knn_lists: DataFrame) -> DataFrame:
        """Return each ``owner``'s top ``degree`` reverse neighbours as ``nodes``."""
        pack, degree = self._by_owner.pack, self._degree

        def reverse_edges(batches: Batches) -> Batches:
            for edges in map(_explode_candidate_lists, batches):
                yield pack(
                    _top_k_candidates(
                        make_candidate_batch(
                            *columns_to_numpy(edges, "node", "owner", "score")
                        ),
                        degree,
                    )
                )

        return self._merge(knn_lists.mapInArrow(reverse_edges, BUNDLE_SCHEMA)).select(
            "owner", "nodes"
        )

    def _carry_over(self, knn_lists: DataFrame) -> DataFrame:
        pack = self._by_owner.pack

        def mark_existing(batches: Batches) -> Batches:
            for existing in map(_explode_candidate_lists, batches):
                marks = np.ones(len(existing), bool)
                yield pack(
                    make_candidate_batch(
                        *columns_to_numpy(existing, "owner", "node", "score"), marks
                    )
                )

        return knn_lists.mapInArrow(mark_existing, BUNDLE_SCHEMA)

    def _introduce(self, members: DataFrame, offers: int, seed: int) -> DataFrame:
        by_hub = self._by_hub
        by_owner = self._by_owner
        degree = self._degree
        sample = partial(_sample_neighbours, degree=degree, seed=seed)

        def join_neighbourhoods(neighbourhoods: pa.RecordBatch) -> Batches:
            yield by_owner.pack(
                _top_k_candidates(_local_join(sample(neighbourhoods), offers), degree)
            )

        def sample_and_pack(batches: Batches) -> Batches:
            return map(by_hub.pack, map(sample, _coalesce_batches(batches)))

        return by_hub.map_buckets(
            members.mapInArrow(sample_and_pack, BUNDLE_SCHEMA),
            join_neighbourhoods,
            BUNDLE_SCHEMA,
        )

    def _merge(self, bundles: DataFrame) -> DataFrame:
        degree = self._degree
        return self._by_owner.map_buckets(
            bundles,
            lambda batch: [build_candidate_lists(batch, degree)],
            CANDIDATE_LIST_SCHEMA,
        )


def _coalesce_batches(batches: Batches) -> Batches:
    """Concatenate small batches so each has several rows per bucket, even with many buckets."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _PACKING_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _decode_quantized_directions(batch: pa.RecordBatch) -> np.ndarray:
    directions = (
        from_binary_array(batch["coarse"], np.int8)[0]
        .reshape(len(batch), -1)
        .astype(np.float32)
    )
    directions /= np.sqrt(np.einsum("ij,ij->i", directions, directions))[:, None]
    return directions


def _assign_to_pivots(batches: Batches, pivots: np.ndarray) -> Batches:
    """Yield one probe row per point for each of its nearest pivots."""
    num_probes = min(_NUM_PROBES, len(pivots))
    for batch in batches:
        for chunk in chunk_by_weight(np.full(len(batch), len(pivots)), _PAIRS_PER_STEP):
            points = batch[chunk]
            nearest_pivots = np.argsort(
                -_decode_quantized_directions(points) @ pivots.T, axis=1
            )[:, :num_probes]
            point_idx, probe_rank = segment_indices(np.full(len(points), num_probes))
            yield pa.record_batch(
                {
                    "region": nearest_pivots.ravel(),
                    "node": points["node"].take(point_idx),
                    "norm": points["norm"].take(point_idx),
                    "resident": probe_rank == 0,
                    "coarse": points["coarse"].take(point_idx),
                }
            )


def _find_cell_candidates(cell: pa.RecordBatch, offers: int) -> pa.RecordBatch:
    """Return the top ``offers`` ``resident`` nodes for each node probing a cell, minus self-matches."""
    cell = cell.sort_by("node")
    node, norm, is_resident = columns_to_numpy(cell, "node", "norm", "resident")
    resident_idx = np.flatnonzero(is_resident)
    if not len(resident_idx):
        return make_candidate_batch(node[:0], node[:0], norm[:0])
    directions = _decode_quantized_directions(cell)
    max_norm = norm[resident_idx].max()
    scaled = (
        directions[resident_idx]
        * (norm[resident_idx] / max_norm).astype(np.float32)[:, None]
    )
    results = []
    kth = max(len(resident_idx) - offers, 0)
    for chunk in chunk_by_weight(
        np.full(len(cell), len(resident_idx)), _PAIRS_PER_STEP
    ):
        scores = directions[chunk] @ scaled.T
        top_idx = np.flatnonzero(
            scores >= np.partition(scores, kth, axis=1)[:, kth, None]
        )
        if len(top_idx) > offers * len(scores):
            top_idx = top_idx[
                _top_k_indices(
                    top_idx // len(resident_idx), scores.ravel()[top_idx], offers
                )
            ]
        src = node[chunk][top_idx // len(resident_idx)]
        dst = node[resident_idx[top_idx % len(resident_idx)]]
        results.append(
            make_candidate_batch(src, dst, scores.ravel()[top_idx] * max_norm).filter(
                src != dst
            )
        )
    return pa.concat_batches(results)


def _explode_candidate_lists(shortlists: pa.RecordBatch) -> pa.RecordBatch:
    (nodes, sizes), (scores, _) = from_list_array(shortlists["nodes"]), from_list_array(
        shortlists["scores"]
    )
    marks, _ = from_list_array(shortlists["marks"])
    return make_candidate_batch(
        np.repeat(shortlists["owner"].to_numpy(), sizes), nodes, scores, marks
    )


def _top_k_indices(group_ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each group's top ``k`` scores, ordered by group, then descending score."""
    order = np.argsort(-scores)
    group_ids, positions, _ = count_unique_pairs(
        factorize(group_ids)[0][order], np.arange(len(order))
    )
    return order[positions[segment_indices(find_runs(group_ids)[1])[1] < k]]


def _top_k_candidates(candidates: pa.RecordBatch, k: int) -> pa.RecordBatch:
    owner, node, score, mark = columns_to_numpy(
        candidates, "owner", "node", "score", "mark"
    )
    pair_codes, unique_pairs = factorize(
        factorize(owner)[0].astype(np.int64) << 32 | factorize(node)[0]
    )
    unique_idx = np.zeros(len(unique_pairs), np.int64)
    unique_idx[pair_codes] = np.arange(len(pair_codes))
    top_idx = unique_idx[_top_k_indices(owner[unique_idx], score[unique_idx], k)]
    return make_candidate_batch(
        owner[top_idx],
        node[top_idx],
        score[top_idx],
        np.bincount(pair_codes, mark)[pair_codes[top_idx]] > 0,
    )


def _sample_neighbours(
    members: pa.RecordBatch, degree: int, seed: int
) -> pa.RecordBatch:
    """Keep each hub's forward neighbours and a seeded sample of ``degree`` reverse neighbours.

    This is the standard NN-descent sampling step. It is hash-based, so also applying it per batch
    before the shuffle gives the same result and prevents skew from hubs with a high in-degree.
    """
    hub, node, is_forward = columns_to_numpy(members, "hub", "node", "listed")
    reverse_idx = np.flatnonzero(~is_forward)
    keep_mask = is_forward.copy()
    priorities = mix64(
        (3 * hub[reverse_idx] + node[reverse_idx] + seed).view(np.uint64)
    ).view(np.int64)
    keep_mask[reverse_idx[_top_k_indices(hub[reverse_idx], priorities, degree)]] = True
    return members.filter(keep_mask)


def _local_join(members: pa.RecordBatch, offers: int) -> pa.RecordBatch:
    """Return each member's top ``offers`` matches in its neighbourhood that exceed its ``floor``."""
    members = members.sort_by([("hub", "ascending"), ("node", "ascending")])
    hub, node, norm, min_score = columns_to_numpy(
        members, "hub", "node", "norm", "floor"
    )
    directions = _decode_quantized_directions(members)
    starts, sizes = find_runs(hub)
    slots = np.arange(sizes.max())
    results = []
    for chunk in chunk_by_weight(np.full(len(sizes), len(slots) ** 2), _PAIRS_PER_STEP):
        is_valid = slots < sizes[chunk, None]
        row_idx = np.where(is_valid, starts[chunk, None] + slots, 0)
        # A node that is both a forward and a reverse neighbour fills two adjacent slots; mask one.
        is_valid[:, 1:] &= node[row_idx[:, 1:]] != node[row_idx[:, :-1]]
        padded_directions = directions.take(row_idx, axis=0)
        max_norm = norm[row_idx].max(axis=1, keepdims=True)
        scaled = (
            padded_directions
            * (norm[row_idx] / max_norm).astype(np.float32)[:, :, None]
        )
        scores = padded_directions @ scaled.transpose(0, 2, 1)
        scores += np.where(is_valid, np.float32(0), -np.inf)[:, None, :]
        scores[:, slots, slots] = -np.inf
        cutoff = np.where(is_valid, min_score[row_idx] / max_norm, np.inf).astype(
            np.float32
        )
        if offers < len(slots):
            cutoff = np.maximum(cutoff, np.sort(scores, axis=2)[:, :, -offers - 1])
        top_idx = np.flatnonzero(scores > cutoff[:, :, None])
        hub_idx, src_slot, dst_slot = np.unravel_index(top_idx, scores.shape)
        top_scores = scores.ravel()[top_idx] * max_norm[hub_idx, 0]
        results.append(
            make_candidate_batch(
                node[row_idx[hub_idx, src_slot]],
                node[row_idx[hub_idx, dst_slot]],
                top_scores,
            )
        )
    return pa.concat_batches(results)

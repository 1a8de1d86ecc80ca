"""Clusters near-duplicate documents using ProbMinHash sketches, LSH banding and exact verification.

A cluster is a connected component of verified edges, so a bucket of similar texts only needs a
spanning forest. Each task skips pairs that are already connected and emits at most one edge per
text. A skewed bucket is first split into slices that are linked independently. Any members still
outside its largest cluster are then compared against every slice. As a result, buckets are neither
truncated nor expanded into all pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    struct,
)

from traywise.llm.arrays import (
    from_binary_array,
    columns_to_numpy,
    find_runs,
    to_binary_array,
)
from traywise.llm.components import connected_components
from traywise.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    unpack_results,
    join_results,
)
from traywise.llm.grouping import Batches, split_skewed_groups, map_groups
from traywise.llm.probminhash import (
    NUM_REGISTERS,
    probability_jaccard,
    similarity_upper_bounds,
    compute_sketches,
    build_weighted_shingles,
)
from traywise.llm.scratch import ScratchDirectory
from traywise.llm.words import rechunk_batches
from traywise.operators.distribution import semi_join_skewed
from traywise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Use the widest bands that miss a pair exactly at the threshold with at most this probability.
_FALSE_NEGATIVE_RATE = 1e-5

# Prune pairs whose sketch agreement is more than this many standard deviations below the threshold.
_SKETCH_MARGIN = 4.75

# Texts longer than this are weighted proportionally when estimating a task's load.
_TYPICAL_TEXT_BYTES = 2_048

_FLOAT_TOLERANCE = 1e-9
_SIGNATURE_SCHEMA = "doc long, variant int, node long, sketch binary"


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    cell_texts: int = 2_000,
) -> DataFrame:
    """Add each document's ``class_id``, ``class_size`` and ``is_representative``.

    Two documents are linked if the probability Jaccard similarity of their weighted shingles (see
    ``probminhash``) is at least ``threshold``. Each cluster takes the id of its first document,
    which is its representative. Texts without words are duplicates of each other. See ``documents``
    for how irregular rows are handled. ``cell_texts`` limits how many members of a bucket are
    compared in one task, without affecting recall.
    """
    clusters = _compute_clusters(docs, threshold, shingle_words, cell_texts)
    output_columns = ("class_id", "class_size", "is_representative")
    return unpack_results(
        join_results(docs, clusters), **{name: col(name) for name in output_columns}
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    cell_texts: int = 2_000,
) -> DataFrame:
    """Return exactly one unmodified row per cluster of :func:`near_duplicate_classes`."""
    clusters = _compute_clusters(docs, threshold, shingle_words, cell_texts)
    representatives = join_results(docs, clusters).filter("is_representative")
    return unpack_results(representatives.dropDuplicates(DOC_KEY))


def registers_per_band(threshold: float) -> int:
    """Return the LSH band width for a threshold, e.g. 6 registers (42 bands) at 0.8."""
    valid_widths = (
        r
        for r in range(1, 33)
        if (1 - threshold**r) ** (NUM_REGISTERS // r) <= _FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def _compute_clusters(
    docs: DataFrame, threshold: float, shingle_words: int, cell_texts: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")

    def compute_signatures(batches: Batches) -> Batches:
        for batch in rechunk_batches(batches):
            shingles = build_weighted_shingles(batch["text"], shingle_words)
            fingerprinted = batch.select(DOC_KEY).append_column(
                "node", pa.array(shingles.fingerprints())
            )
            yield fingerprinted.append_column(
                "sketch", to_binary_array(compute_sketches(shingles))
            )

    texts = select_keyed_texts(docs)
    with ScratchDirectory(docs.sparkSession, "near-dedup") as scratch:
        signatures = scratch.write(
            texts.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA)
        )
        # Collapse each set of exact duplicates into a single node.
        first_doc = F.min(struct(*DOC_KEY, "sketch")).alias("first")
        nodes = scratch.write(
            signatures.groupBy("node").agg(first_doc).select("node", "first.*")
        )
        roots = _find_components(
            texts, nodes, threshold, shingle_words, cell_texts, scratch
        )

        members = _with_roots(signatures.select(*DOC_KEY, "node").distinct(), roots)
        representatives = members.groupBy("root").agg(
            F.min(struct(*DOC_KEY)).alias("head"), count("*").alias("class_size")
        )
        return scratch.keep(
            members.join(scratch.write(representatives), "root").select(
                *DOC_KEY,
                col("head.doc").alias("class_id"),
                "class_size",
                (struct(*DOC_KEY) == col("head")).alias("is_representative"),
            )
        )


def _find_components(
    texts: DataFrame,
    nodes: DataFrame,
    threshold: float,
    shingle_words: int,
    cell_texts: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the connected components of the verified edges between nodes that share a bucket."""
    members = _find_candidate_buckets(nodes, registers_per_band(threshold), scratch)
    candidate_nodes = nodes.join(members, "node", "left_semi")
    node_texts = scratch.write(
        texts.join(candidate_nodes, DOC_KEY).select("node", "sketch", "text").distinct()
    )
    link_texts = partial(
        _link_similar_texts, threshold=threshold, shingle_words=shingle_words
    )

    def find_edges(
        bucket_members: DataFrame, complete: bool
    ) -> tuple[DataFrame, DataFrame]:
        # Similar texts share many buckets. Merge buckets by pivot to shuffle each text once per pivot.
        member_texts = (
            bucket_members.select("pivot", "node", "root", "asks")
            .distinct()
            .join(node_texts, "node")
        )
        weight = greatest(octet_length("text") / _TYPICAL_TEXT_BYTES, lit(1))
        cells = split_skewed_groups(
            scratch.write(member_texts),
            "pivot",
            col("node"),
            cell_texts,
            scratch,
            complete,
            weight,
        )
        edges = map_groups(cells, "cell", link_texts, "node long, root long")
        return edges, cells.filter("partial").select("pivot")

    edges, skewed_pivots = find_edges(
        members.selectExpr("*", "node AS root", "true AS asks"), complete=False
    )
    roots = connected_components(edges, scratch)
    if skewed_pivots.isEmpty():
        return roots
    skewed_members = _with_roots(
        semi_join_skewed(members, skewed_pivots).drop("pivot"), roots
    )
    edges, _ = find_edges(
        _find_unresolved_members(scratch.write(skewed_members), scratch), complete=True
    )
    return connected_components(roots.union(edges), scratch)


def _find_candidate_buckets(
    nodes: DataFrame, band_width: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the members of each non-singleton LSH bucket, with its smallest node as ``pivot``."""
    bands = nodes.selectExpr(
        "*", f"explode(sequence(0, {NUM_REGISTERS // band_width - 1})) AS band"
    )
    members = bands.selectExpr(
        "node",
        f"xxhash64(band, substring(sketch, band * {band_width} + 1, {band_width})) AS bucket",
    )
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("pivot")
    )
    shared_buckets = scratch.write(buckets.filter("size > 1").drop("size"))
    return scratch.write(members.join(shared_buckets, "bucket"))


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _find_unresolved_members(
    members: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return members of multi-cluster buckets, setting ``asks`` on those outside the largest cluster."""
    cluster_sizes = members.groupBy("bucket", "root").count()
    buckets = cluster_sizes.groupBy("bucket").agg(
        count("*").alias("classes"),
        F.max(struct("count", "root"))["root"].alias("pivot"),
    )
    unresolved = members.join(scratch.write(buckets.filter("classes > 1")), "bucket")
    return unresolved.selectExpr("pivot", "node", "root", "root <> pivot AS asks")


def _link_similar_texts(
    cells: pa.RecordBatch, threshold: float, shingle_words: int
) -> Batches:
    """Yield just enough verified edges to connect each ``asks`` row to all similar texts in its cell."""
    cell, node, root, is_query, is_candidate = columns_to_numpy(
        cells, "cell", "node", "root", "asks", "answers"
    )
    sketches = from_binary_array(cells["sketch"], np.uint8)[0].reshape(
        -1, NUM_REGISTERS
    )
    shingle_batches = (
        build_weighted_shingles(chunk["text"], shingle_words)
        for chunk in rechunk_batches([cells])
    )
    shingles = [
        doc_shingles for batch in shingle_batches for doc_shingles in batch.each()
    ]
    stddev = (NUM_REGISTERS * threshold * (1 - threshold)) ** 0.5
    min_agreement = NUM_REGISTERS * threshold - _SKETCH_MARGIN * stddev
    min_similarity = threshold - _FLOAT_TOLERANCE

    root = root.copy()
    is_pending = is_candidate.copy()
    is_linked = np.zeros(len(cell), bool)
    for start, size in zip(*find_runs(cell)):
        cell_rows = np.arange(start, start + size)
        for query in cell_rows[is_query[cell_rows]]:
            is_pending[query] = False
            candidates = cell_rows[
                is_pending[cell_rows] & (root[cell_rows] != root[query])
            ]
            register_matches = (sketches[candidates] == sketches[query]).view(np.uint64)
            candidates = candidates[
                np.bitwise_count(register_matches).sum(axis=1) >= min_agreement
            ]
            if len(candidates) > 2:
                upper_bounds = similarity_upper_bounds(
                    shingles[query], [shingles[n] for n in candidates]
                )
                candidates = candidates[upper_bounds >= min_similarity]
            for candidate in candidates:
                if root[candidate] == root[query]:
                    continue
                if (
                    probability_jaccard(shingles[query], shingles[candidate])
                    >= min_similarity
                ):
                    is_linked[[query, candidate]] = True
                    min_root, max_root = sorted(root[[query, candidate]])
                    root[cell_rows[root[cell_rows] == max_root]] = min_root
    # Emit edges to the cluster root, not the matched node, so connected components converges faster.
    yield pa.record_batch({"node": node[is_linked], "root": root[is_linked]})

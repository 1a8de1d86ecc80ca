"""Connected components by hooking, shortcutting and edge alteration (Liu and Tarjan, 2019).

Each iteration is one aggregation and two joins, so high-degree nodes need no dedicated task.
The number of edges never grows, and the number of iterations is polylogarithmic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from traywise.llm.scratch import ScratchDirectory


def connected_components(
    input_edges: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    The roots themselves are omitted from the result.
    """
    edges = scratch.write(_orient_edges(input_edges, *input_edges.columns))
    parents = None
    while not (
        parents := scratch.write(_find_unconverged_nodes(edges), replacing=parents)
    ).isEmpty():
        joined = edges.join(parents.toDF("node", "above_node"), "node", "left")
        joined = joined.join(parents.toDF("root", "above_root"), "root", "left")
        # Shortcut each node's parent edge to its grandparent, and move its other edges to the parent.
        new_source = when(col("above_node") != col("root"), col("above_node"))
        updated_edges = _orient_edges(
            joined, coalesce(new_source, "node"), coalesce("above_root", "root")
        )
        edges = scratch.write(updated_edges, replacing=edges)
    return edges


def _orient_edges(edge_list: DataFrame, *endpoints: Column | str) -> DataFrame:
    """Direct edges from the larger endpoint to the smaller, dropping self-loops and duplicates."""
    edges = edge_list.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    return edges.filter("node <> root").distinct()


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have a parent and more than one edge, with their smallest neighbour."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, root), struct(root AS node, NULL AS root)))"
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("root").alias("parent"), count("*").alias("edges")
    )
    return nodes.filter("parent IS NOT NULL AND edges > 1").drop("edges")

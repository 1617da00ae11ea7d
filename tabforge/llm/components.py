"""Connected components of graphs with integer node ids."""

from contextlib import ExitStack

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.operators.joins import Measured, join_lookup
from tabforge.runtime import temporary_table


def find_connected_components(input_edges: DataFrame) -> Measured:
    """Return ``node, root`` for each non-root node of the graph with edges ``a, b``.

    The root is the smallest node id in the component. Each iteration makes every node's smallest
    neighbour its parent and shortcuts all edges by one level, until every component is a star
    (based on Liu and Tarjan 2019). The edge count never grows and adjacency lists are never
    collected, so components can be arbitrarily large.
    """
    with ExitStack() as temp_tables:
        edges = _orient_edges(input_edges, F.col("a"), F.col("b"), moved=F.lit(True))
        while True:
            edges = temp_tables.enter_context(temporary_table(edges))
            if edges.filter("moved").isEmpty():
                return Measured.of(edges.select("node", F.col("target").alias("root")))
            edges = _shortcut_edges(edges)


def with_roots(nodes: DataFrame, roots: Measured) -> DataFrame:
    """Add a ``root`` column, defaulting to ``node`` for nodes with no match in ``roots``."""
    joined = nodes.join(roots.join_side, "node", "left")
    return joined.withColumn("root", F.coalesce("root", "node"))


def with_component_minimum(
    nodes: DataFrame, roots: Measured, col_name: str
) -> DataFrame:
    """Replace the given column with its minimum over each node's connected component."""
    nodes_with_roots = Measured.of(with_roots(nodes, roots)).rows
    min_by_root = nodes_with_roots.groupBy("root").agg(F.min(col_name).alias(col_name))
    return join_lookup(nodes_with_roots.drop(col_name), min_by_root, ["root"]).drop(
        "root"
    )


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's component, for a graph that fits in one task."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    """Direct each edge from the larger ``node`` to the smaller ``target``, dropping self-loops."""
    endpoints = [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")]
    return df.filter(src != dst).select(*endpoints, moved.alias("moved"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    parents = Measured.of(
        edges.groupBy("node").agg(F.min("target").alias("parent"))
    ).join_side
    target_parents = parents.select(
        F.col("node").alias("target"), F.col("parent").alias("above")
    )
    joined = edges.join(parents, "node").join(target_parents, "target", "left")
    is_parent_edge = F.col("target") == F.col("parent")
    new_edges = _orient_edges(
        joined,
        F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
        F.coalesce("above", "target"),
        moved=~is_parent_edge | F.col("above").isNotNull(),
    )
    return new_edges.groupBy("node", "target").agg(F.bool_or("moved").alias("moved"))

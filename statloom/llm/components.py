"""Connected components. Each task reduces its edges to a spanning forest, and Spark merges the forests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.runtime import materialize


class UnionFind:
    """Vectorised union-find over `range(size)`. The root of each component is its smallest member."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for each non-root node in the edges `(node, other)`. A root is its component's minimum.

    Each iteration hooks every node to its smallest neighbour, moves its other edges to that neighbour, and halves all
    paths (Liu and Tarjan 2019). No step collects a node's adjacency list.
    """
    edges = _canonicalize_edges(input_edges, F.col("node"), F.col("other"), F.lit(True))
    while edges.filter("moved").count():
        parents = _min_per_key(edges, "node", "other", "parent")
        joined = edges.join(parents, "node").join(
            parents.toDF("other", "beyond"), "other", "left"
        )
        is_parent = F.col("other") == F.col("parent")
        src = F.when(is_parent, F.col("node")).otherwise(F.col("parent"))
        edges = _canonicalize_edges(
            joined,
            src,
            F.coalesce("beyond", "other"),
            ~is_parent | F.col("beyond").isNotNull(),
        )
    return edges.select("node", F.col("other").alias("root"))


def _min_per_key(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the minimum per key, to be joined back. The result is checkpointed because AQE only splits a skewed
    join key when both sides read directly from a shuffle, which is not the case after an aggregate.
    """
    return materialize(
        df.groupBy(key_col).agg(F.min(value_col).alias(output_col))
    ).hint("merge")


def _canonicalize_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    edges = df.select(*endpoints, moved.alias("moved")).filter("node != other")
    return materialize(
        edges.groupBy("node", "other").agg(F.max("moved").alias("moved"))
    )


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` to `(node, first_id)`: the smallest `first_id` in the node's component, including its own."""
    with_roots = nodes.join(connected_components(edges).hint("merge"), "node", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    return with_roots.join(
        _min_per_key(with_roots, "root", "first_id", "component_id"), "root"
    ).drop("root")

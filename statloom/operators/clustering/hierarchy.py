"""Agglomerative clustering: exact within groups of bounded size, and approximate across a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statloom.functions.arrays import as_matrix
from statloom.functions.special import safe_divide
from statloom.operators.clustering.kmeans import find_nearest_centres
from statloom.operators.clustering.microclusters import MicroClusters
from statloom.operators.learning.blocks import Block
from statloom.operators.learning.matrix import SampleMatrix
from statloom.operators.ordering import TIE_DECIMALS
from statloom.operators.partials import map_batches, group_batches_by_key
from statloom.runtime import task_count

# Maximum number of leaves per group. At this limit, a task's distance matrix takes 128 MB.
MAX_LEAVES = 4096
SAMPLES_PER_TASK = 200_000


class Dendrogram(NamedTuple):
    """Merge tree with one entry per merge. A cluster's id is its lowest leaf index, so `left` is less than `right`."""

    left: np.ndarray
    right: np.ndarray
    height: np.ndarray
    size: np.ndarray

    def cut(self, k: int) -> np.ndarray:
        """Cut the tree into k clusters and return each leaf's label, numbered from 0 by lowest leaf index."""
        labels = np.arange(len(self.left) + 1)
        for step in reversed(range(len(labels) - k)):
            labels[self.right[step]] = labels[self.left[step]]
        return np.unique(labels, return_inverse=True)[1]

    def leaf_places(self, weights: np.ndarray) -> np.ndarray:
        """Return each leaf's 1-based position, ordering the lower-weight branch of every merge first."""
        branches = [[leaf] for leaf in range(len(weights))]
        weights = weights.copy()
        for left, right in zip(self.left, self.right):
            first, second = (
                (right, left)
                if weights[right] < weights[left] - 10.0**-TIE_DECIMALS
                else (left, right)
            )
            branches[left] = branches[first] + branches[second]
            weights[left] = weights[left] + weights[right]
        return np.argsort(branches[0]) + 1


def distance_matrix(x: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(np.square(column[:, None] - column) for column in x.T))


def agglomerate(
    distances: np.ndarray, linkage: str = "ward", sizes: np.ndarray | None = None
) -> Dendrogram:
    """Repeatedly merge the two closest clusters, breaking ties by lowest cluster id.

    `linkage` is `ward` (Ward's update on unsquared distances), `ward_squared` (on squared distances, which minimises
    variance) or `complete`.
    """
    if linkage == "ward_squared":
        tree = agglomerate(np.square(distances), "ward", sizes)
        return tree._replace(height=np.sqrt(tree.height))
    if linkage not in ("ward", "complete"):
        raise ValueError(f"unknown linkage {linkage!r}")
    size = np.ones(len(distances)) if sizes is None else sizes.astype(float)
    d = distances.astype(float)
    np.fill_diagonal(d, np.inf)
    nearest = np.zeros(len(d), int)
    min_distances = np.zeros(len(d))
    stale = np.arange(len(d))
    merges = np.zeros((len(d) - 1, 4))
    for merge in merges:
        rounded = d[stale].round(TIE_DECIMALS)
        nearest[stale] = rounded.argmin(axis=1)
        min_distances[stale] = rounded.min(axis=1)
        i = min_distances.argmin()
        j = nearest[i]
        merge[:] = i, j, d[i, j], size[i] + size[j]
        if linkage == "ward":
            merged = (
                (size[i] + size) * d[i] + (size[j] + size) * d[j] - size * d[i, j]
            ) / (size[i] + size[j] + size)
        else:
            merged = np.maximum(d[i], d[j])
        size[i] += size[j]
        d[i] = d[:, i] = merged
        d[:, j] = min_distances[j] = np.inf
        affected = (
            (nearest == i)
            | (nearest == j)
            | (merged.round(TIE_DECIMALS) <= min_distances)
        )
        stale = np.flatnonzero(affected & (min_distances < np.inf))
    left, right, height, total = merges.T
    return Dendrogram(
        left.astype(int),
        right.astype(int),
        np.maximum.accumulate(height),
        total.astype(np.int64),
    )


def _map_groups(
    samples: DataFrame,
    group_col: str,
    compute: Callable[[np.ndarray, np.ndarray, pa.Table], tuple],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each group's ids, features and rows, sorted by sample id, and prepend the group key."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, table in group_batches_by_key(batches, group_col, MAX_LEAVES):
            yield key, *compute(
                table["sample_id"].to_numpy(), as_matrix(table["features"]), table
            )

    num_partitions = task_count(samples.sparkSession, samples.count(), SAMPLES_PER_TASK)
    grouped = samples.repartition(num_partitions, group_col).sortWithinPartitions(
        group_col, "sample_id"
    )
    return map_batches(
        grouped, process_partition, f"{group_col} bigint, {schema}", columnar=True
    )


def group_distances(samples: DataFrame, group_col: str) -> DataFrame:
    """Return each group's pairwise distances as `(group_col, sample_a, sample_b, distance)`, `sample_a < sample_b`.

    All `group_` operators expect `samples` to have `sample_id`, `features` and an integer `group_col` column.
    A group of more than `MAX_LEAVES` samples fails the job.
    """

    def compute_distances(ids: np.ndarray, x: np.ndarray, _: pa.Table) -> tuple:
        a, b = np.triu_indices(len(ids), 1)
        return ids[a], ids[b], distance_matrix(x)[a, b]

    schema = "sample_a bigint, sample_b bigint, distance double"
    return _map_groups(
        samples.select(group_col, "sample_id", "features"),
        group_col,
        compute_distances,
        schema,
    )


def group_linkage(
    samples: DataFrame, group_col: str, linkage: str = "ward"
) -> DataFrame:
    """Return each group's dendrogram as `(group_col, step, left_id, right_id, height, size)`."""

    def compute_linkage(ids: np.ndarray, x: np.ndarray, _: pa.Table) -> tuple:
        tree = agglomerate(distance_matrix(x), linkage)
        return (
            np.arange(1, len(ids)),
            ids[tree.left],
            ids[tree.right],
            tree.height,
            tree.size,
        )

    schema = "step int, left_id bigint, right_id bigint, height double, size int"
    return _map_groups(
        samples.select(group_col, "sample_id", "features"),
        group_col,
        compute_linkage,
        schema,
    )


def group_clusters(
    samples: DataFrame, group_col: str, k: int, linkage: str = "ward"
) -> DataFrame:
    """Cut each group's dendrogram into k clusters, adding `cluster` (1-based, by lowest id) and `cluster_size`."""
    schema = samples.drop(group_col).schema

    def assign(_: np.ndarray, x: np.ndarray, table: pa.Table) -> tuple:
        labels = agglomerate(distance_matrix(x), linkage).cut(k)
        return (
            *(table[name].combine_chunks() for name in schema.names),
            labels + 1,
            np.bincount(labels)[labels],
        )

    return _map_groups(
        samples,
        group_col,
        assign,
        f"{schema.toNullable().toDDL()}, cluster int, cluster_size int",
    )


def group_heatmaps(samples: DataFrame, group_col: str) -> DataFrame:
    """Return each group's clustered heatmap as `(group_col, sample_id, feature, row_order, column_order, value)`.

    Values are per-sample z-scores. Rows and columns are ordered by complete linkage on the unscaled values.
    """

    def compute_heatmap(ids: np.ndarray, x: np.ndarray, _: pa.Table) -> tuple:
        row_pos, col_pos = (
            agglomerate(distance_matrix(m), "complete").leaf_places(m.sum(axis=1))
            for m in (x, x.T)
        )
        sd = np.where(np.ptp(x, axis=1) > 0, x.std(axis=1, ddof=1), 0)
        row, column = np.indices(x.shape).reshape(2, -1)
        return (
            ids[row],
            column,
            row_pos[row],
            col_pos[column],
            safe_divide(x.T - x.mean(axis=1), sd).T.ravel(),
        )

    schema = (
        "sample_id bigint, feature int, row_order int, column_order int, value double"
    )
    return _map_groups(
        samples.select(group_col, "sample_id", "features"),
        group_col,
        compute_heatmap,
        schema,
    )


@dataclass(frozen=True)
class WardModel:
    """Ward dendrogram over micro-clusters. Each sample is assigned to the micro-cluster of its nearest seed."""

    seeds: np.ndarray
    tree: Dendrogram
    cluster_of_seed: np.ndarray

    def assign(self, x: np.ndarray) -> np.ndarray:
        return self.cluster_of_seed[find_nearest_centres(x, self.seeds)]


def fit_approximate_ward(matrix: SampleMatrix, k: int, cells: int = 2048) -> WardModel:
    """Approximate Ward clustering in one pass by aggregating all samples into micro-clusters and merging those.

    On unsquared distances, Ward's update gives the energy distance between clusters (Székely and Rizzo 2005), which
    follows from mean between- and within-cluster distances. Micro-clusters therefore start at the linkage distances
    they would have had if built by merging individual samples.
    """
    if not matrix.rows:
        return WardModel(
            np.zeros((1, matrix.width)), agglomerate(np.zeros((1, 1))), np.zeros(1, int)
        )

    def aggregate_block(seeds: np.ndarray, block: Block) -> tuple:
        return MicroClusters.measure(
            block.x, find_nearest_centres(block.x, seeds), len(seeds)
        )

    seeds = np.unique(matrix.draw(cells).x, axis=0)
    microclusters = MicroClusters.from_total(
        matrix.summarize([seeds], aggregate_block)[0]
    )
    size = microclusters.size
    between = microclusters.mean_distances(
        microclusters.mean, microclusters.spread[:, None]
    )
    between = (between + between.T) / 2
    # Correct for self-pairs, which make up 1 / size of the pairs within a micro-cluster.
    within = np.diag(between) * np.sqrt(1 - 1 / size)
    energy = (
        np.outer(size, size)
        / np.add.outer(size, size)
        * (2 * between - np.add.outer(within, within))
    )
    tree = agglomerate(energy, "ward", size)
    return WardModel(seeds[microclusters.cell], tree, tree.cut(k))

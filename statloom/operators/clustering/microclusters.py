"""Micro-cluster summaries that approximate pairwise distances without the quadratic cost."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from statloom.functions.special import safe_divide
from statloom.operators.clustering.kmeans import (
    KMeans,
    cell_sums,
    sample_seeds,
    find_nearest_centres,
)
from statloom.operators.learning.blocks import Block
from statloom.operators.learning.matrix import SampleMatrix

ROWS_PER_CHUNK = 64


@dataclass(frozen=True)
class MicroClusters:
    """Statistics for each non-empty cell: index, size, mean and `spread` (mean squared distance to the mean)."""

    cell: np.ndarray
    size: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    @staticmethod
    def measure(
        x: np.ndarray, cell_ids: np.ndarray, num_cells: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return cell_sums(
            np.column_stack([x, np.einsum("ij,ij->i", x, x)]), cell_ids, num_cells
        )

    @classmethod
    def from_total(cls, stats: tuple[np.ndarray, np.ndarray]) -> MicroClusters:
        cell_ids = np.flatnonzero(stats[0])
        size = stats[0][cell_ids].astype(float)
        means = stats[1][cell_ids] / size[:, None]
        return cls(
            cell_ids,
            size,
            means[:, :-1],
            np.maximum(means[:, -1] - np.square(means[:, :-1]).sum(axis=1), 0),
        )

    def mean_distances(
        self, points: np.ndarray, spread: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Estimate the mean distance from distributions centred on `points` (rows) to each cell's members (columns).

        The mean squared distance is exact. Its square root gets a second-order correction that assumes isotropy.
        """
        sq_dist = (
            np.square(points).sum(axis=1)[:, None]
            + np.square(self.mean).sum(axis=1)
            - 2 * points @ self.mean.T
        )
        variance = self.spread + spread
        mean_sq_dist = np.maximum(np.abs(sq_dist) + variance, 1e-300)
        variance_ratio = variance / mean_sq_dist
        return np.sqrt(mean_sq_dist) * (
            1 - variance_ratio * (2 - variance_ratio) / (4 * points.shape[1])
        )


def compute_silhouette_scores(
    matrix: SampleMatrix, clusterings: Mapping[int, KMeans], max_seeds: int = 2048
) -> dict[int, float]:
    """Compute each clustering's mean silhouette score (Rousseeuw 1987) on unsquared distances in two linear passes.

    The first pass splits every cluster into micro-clusters around up to `max_seeds` seeds. The second computes each
    sample's distances to them. The error shrinks with micro-cluster size and is zero when none has distinct samples.
    """
    seeds = sample_seeds(matrix, max_seeds)
    if not len(seeds):
        return dict.fromkeys(clusterings, np.nan)

    def aggregate_block(model: KMeans, block: Block) -> tuple:
        labels = model.assign(block.x) * len(seeds) + block.reuse(
            "seeds", lambda: find_nearest_centres(block.x, seeds)
        )
        return MicroClusters.measure(block.x, labels, len(model.centres) * len(seeds))

    def score_block(summary: tuple[KMeans, MicroClusters], block: Block) -> float:
        model, cells = summary
        member_counts = (
            cells.cell[:, None] // len(seeds) == np.arange(len(model.centres))
        ) * cells.size[:, None]
        sizes = member_counts.sum(axis=0)
        labels = model.assign(block.x)
        rows = np.arange(len(block.x))
        chunks = np.array_split(block.x, len(rows) // ROWS_PER_CHUNK + 1)
        sums = np.vstack(
            [cells.mean_distances(chunk) @ member_counts for chunk in chunks]
        )
        within = safe_divide(sums[rows, labels], sizes[labels] - 1)
        means = safe_divide(sums, sizes)
        means[rows, labels] = np.nan
        between = np.fmin.reduce(means, axis=1)
        return float(
            np.nansum(safe_divide(between - within, np.maximum(within, between)))
        )

    models = list(clusterings.values())
    summaries = list(
        zip(
            models,
            map(MicroClusters.from_total, matrix.summarize(models, aggregate_block)),
        )
    )
    return {
        k: total / matrix.rows
        for k, total in zip(clusterings, matrix.summarize(summaries, score_block))
    }

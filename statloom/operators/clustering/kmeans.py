"""k-means for multiple values of k and multiple initialisations, all sharing each pass over the samples.

Initialisation uses k-means|| (Bahmani et al. 2012): a few passes sample seeds from the full dataset, favouring distant
points, and the Voronoi cells of those seeds, weighted by size, are clustered first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

from statloom.functions.arrays import as_matrix
from statloom.functions.hashing import random_bits
from statloom.operators.learning.blocks import Block, IterativeModel
from statloom.operators.learning.matrix import SampleMatrix
from statloom.runtime import ConvergenceError

# Number of sample-to-centre distances held in memory at a time.
CHUNK_SIZE = 1 << 15
SEED_ROUNDS = 3
MAX_STEPS = 1000


def find_nearest_centres(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    norms = np.einsum("ij,ij->i", centres, centres)[:, None] / 2
    # Taking the max of descending ranks finds the first minimum much faster than argmin does along a short axis.
    ranks = np.arange(len(centres), 0, -1, dtype=np.min_scalar_type(len(centres)))[
        :, None
    ]
    nearest = np.empty(len(x), np.intp)
    step = max(64, CHUNK_SIZE // len(centres))
    for start in range(0, len(x), step):
        scores = norms - centres @ x[start : start + step].T
        nearest[start : start + step] = len(centres) - (
            (scores == scores.min(axis=0)) * ranks
        ).max(axis=0)
    return nearest


def cell_sums(
    x: np.ndarray, cell_ids: np.ndarray, cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and feature sums for each cell."""
    sums = np.zeros((x.shape[1], cells))
    step = max(cells, 4 * CHUNK_SIZE // x.shape[1])
    for start in range(0, len(x), step):
        sums += [
            np.bincount(cell_ids[start : start + step], column, cells)
            for column in x[start : start + step].T
        ]
    return np.bincount(cell_ids, minlength=cells), sums.T


def sample_seeds(matrix: SampleMatrix, max_seeds: int) -> np.ndarray:
    """Sample up to `max_seeds` distinct seeds. The first round samples uniformly. Later rounds weight by squared
    distance to the nearest existing seed, so that small, distant clusters are also represented.
    """

    def sample_candidates(
        round_params: tuple[int, int, np.ndarray], block: Block
    ) -> tuple:
        # Weighted sampling without replacement: keep the rows with the smallest exponentially distributed keys.
        round_index, sample_size, seeds = round_params
        sq_distances = np.square(
            block.x - seeds[find_nearest_centres(block.x, seeds)]
        ).sum(axis=1)
        rows = np.flatnonzero(sq_distances > 0)
        sort_keys = (
            -np.log((random_bits(round_index, block.ids[rows])[0] + 0.5) / 2.0**64)
            / sq_distances[rows]
        )
        selected = sort_keys.argsort()[:sample_size]
        return sort_keys[selected], block.x[rows[selected]]

    def compute_seeds() -> np.ndarray:
        seeds = np.unique(matrix.draw(-(-max_seeds // SEED_ROUNDS)).x, axis=0)
        for i in range(1, SEED_ROUNDS if matrix.rows else 0):
            sample_size = (max_seeds - len(seeds)) // (SEED_ROUNDS - i)
            candidates = matrix.map(
                [(i, sample_size, seeds)],
                sample_candidates,
                "wait double, features array<double>",
            )
            new_seeds = as_matrix(
                candidates.orderBy("wait").limit(sample_size).toArrow()["features"]
            )
            seeds = np.unique(
                np.vstack([seeds, new_seeds.reshape(-1, matrix.width)]), axis=0
            )
        return seeds

    return matrix.remember(("seeds", max_seeds), compute_seeds)


class KMeans(IterativeModel):
    """Lloyd's algorithm, run until the relative improvement in the within-cluster sum of squares (`wss`) is at most
    `tolerance`. Once `done` is set, `wss` and the cluster `sizes` are exact for `centres`.
    """

    def __init__(self, centres: np.ndarray, tolerance: float = 1e-5):
        self.centres = centres
        self.tolerance = tolerance
        self.sizes = np.zeros(len(centres), int)
        self.wss = np.inf
        self.steps = 0
        self.cost = len(centres)

    def assign(self, x: np.ndarray) -> np.ndarray:
        return find_nearest_centres(x, self.centres)

    def measure(self, block: Block) -> tuple:
        return self.measure_points(block.x, np.ones(len(block.x), int))

    def measure_points(self, x: np.ndarray, weights: np.ndarray) -> tuple:
        labels, k = self.assign(x), len(self.centres)
        residuals = x - self.centres.take(labels, axis=0)
        counts = np.bincount(labels, weights, k).astype(int)
        return (
            counts,
            cell_sums(x * weights[:, None], labels, k)[1],
            float(weights @ np.vecdot(residuals, residuals)),
        )

    def update(self, stats: tuple) -> None:
        counts, sums, wss = stats
        self.done = self.wss - wss <= self.tolerance * wss
        self.sizes, self.wss, self.steps = counts, wss, self.steps + 1
        if self.done:
            return
        if self.steps >= MAX_STEPS:
            raise ConvergenceError(
                f"k-means with {len(counts)} clusters did not converge in {MAX_STEPS} steps"
            )
        self.centres = np.where(
            counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], self.centres
        )


def cluster_points(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> KMeans:
    """Cluster weighted points using k-means++ (Arthur and Vassilvitskii 2007) and Lloyd's algorithm."""
    model = KMeans(np.zeros((k, points.shape[1])))
    sq_distances = np.full(len(points), np.inf)
    for centre in model.centres if len(points) else ():
        sampling_weights = (
            sq_distances * weights if 0 < sq_distances.sum() < np.inf else weights
        )
        centre[:] = rng.choice(points, p=sampling_weights / sampling_weights.sum())
        sq_distances = np.minimum(sq_distances, np.square(points - centre).sum(axis=1))
    while not model.done:
        model.update(model.measure_points(points, weights))
    return model


def aggregate_cells(
    matrix: SampleMatrix,
    cells: int,
    expand: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> tuple:
    """Return the sample count and expanded feature sums for each non-empty Voronoi cell of `sample_seeds`."""

    def aggregate_block(seeds: np.ndarray, block: Block) -> tuple:
        return cell_sums(
            expand(block.x), find_nearest_centres(block.x, seeds), len(seeds)
        )

    seeds = sample_seeds(matrix, cells) if matrix.rows else np.zeros((1, matrix.width))
    ((sizes, sums),) = matrix.summarize([seeds], aggregate_block)
    return sizes[sizes > 0], sums[sizes > 0]


def _cluster_cells(
    matrix: SampleMatrix, ks: list[int], starts: int, seed: int, cells: int
) -> list[KMeans]:
    sizes, sums = aggregate_cells(matrix, cells)
    generators = (
        (k, np.random.default_rng([seed, k, i])) for i in range(starts) for k in ks
    )
    return [
        cluster_points(sums / sizes[:, None], sizes, k, rng) for k, rng in generators
    ]


def _select_best_runs(runs: list[KMeans], ks: list[int]) -> dict[int, KMeans]:
    # Compare in float32 so that rounding error does not break ties between runs with the same clustering.
    return {
        k: min(runs[i :: len(ks)], key=lambda run: np.float32(run.wss))
        for i, k in enumerate(ks)
    }


def fit_approximate_kmeans(
    matrix: SampleMatrix,
    ks: Iterable[int],
    starts: int = 10,
    seed: int = 0,
    cells: int = 2048,
) -> dict[int, KMeans]:
    """Approximate `fit_best_kmeans` on cell centroids, with no scan per iteration. Use to initialise other models."""
    ks = list(ks)
    return _select_best_runs(_cluster_cells(matrix, ks, starts, seed, cells), ks)


def fit_best_kmeans(
    matrix: SampleMatrix,
    ks: Iterable[int],
    starts: int = 10,
    seed: int = 0,
    cells: int = 2048,
) -> dict[int, KMeans]:
    """Return the run with the lowest within-cluster sum of squares for each k, independently of the other k values.

    Each of the `starts` runs is initialised from `cells` cells that cover all samples, then refined on the full data.
    """
    ks = list(ks)
    initial_runs = _cluster_cells(matrix, ks, starts, seed, cells)
    return _select_best_runs(
        matrix.fit([KMeans(run.centres) for run in initial_runs]), ks
    )

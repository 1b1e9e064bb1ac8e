"""Tests for the pruned k-NN search: correctness against brute force, and pruning efficiency."""

import tracemalloc

import numpy as np
import pytest

from statloom.operators.learning import neighbours
from statloom.operators.learning.blocks import Block
from statloom.operators.learning.matrix import SampleMatrix
from statloom.operators.learning.moments import Moments
from statloom.operators.learning.neighbours import (
    CellIndex,
    TopKNeighbours,
    KnnSearch,
    knn_join,
    find_nearest_rows,
)
from statloom.operators.learning.resampling import Split
from statloom.operators.ordering import TIE_DECIMALS
from statloom.runtime import local_frame

ROWS, WIDTH, CLUSTERS = 1200, 24, 10
POSITIVE = np.arange(ROWS) % 7 < 3
FOLDS = 1 + np.arange(ROWS) % 3


def clustered() -> np.ndarray:
    rng = np.random.default_rng(0)
    return 10 * rng.normal(size=(CLUSTERS, WIDTH))[
        rng.integers(CLUSTERS, size=ROWS)
    ] + rng.normal(size=(ROWS, WIDTH))


def lattice() -> np.ndarray:
    """Generate grid points with ties across cell boundaries, a third of the rows at the origin, and two outliers."""
    x = np.zeros((ROWS, WIDTH))
    x[ROWS // 3 :, :2] = np.random.default_rng(1).integers(
        40, size=(ROWS - ROWS // 3, 2)
    )
    x[-2:, :2] = [[300, -80], [-150, 200]]
    return x


def make_sample_matrix(spark, x: np.ndarray) -> SampleMatrix:
    rows = zip(range(ROWS), POSITIVE.tolist(), x.tolist(), FOLDS[:, None].tolist())
    samples = local_frame(
        spark,
        rows,
        "sample_id long, positive boolean, features array<double>, folds array<int>",
    )
    return SampleMatrix.build(samples, block_rows=300)


def brute_force_neighbours(x: np.ndarray, search: KnnSearch) -> list[tuple]:
    z = search.scaler.apply(x)
    is_held_out = np.isin(FOLDS, search.split.held_out)
    rows = []
    is_candidate = ~is_held_out & (
        True if search.label is None else POSITIVE == search.label
    )
    for query in np.flatnonzero(
        ~is_held_out if search.among_themselves else is_held_out
    ):
        candidates = np.flatnonzero(is_candidate & (np.arange(ROWS) != query))
        order = (
            np.linalg.norm(z[candidates] - z[query], axis=1)
            .round(TIE_DECIMALS)
            .argsort(kind="stable")
        )
        rows += [
            (query, rank, neighbour)
            for rank, neighbour in enumerate(candidates[order[: search.k]], 1)
        ]
    return rows


@pytest.mark.parametrize("make", [clustered, lattice])
def test_pruned_search_matches_brute_force(spark, make):
    x = make()
    moments = Moments.of(x)
    searches = {
        0: KnnSearch(Split(held_out=(1,)), moments.scaler(), 8),
        1: KnnSearch(Split(held_out=(2,)), moments.scaler([1, 5]), 3),
        2: KnnSearch(
            Split(held_out=(1, 2)),
            moments.scaler(),
            5,
            among_themselves=True,
            label=True,
        ),
    }
    actual = knn_join(make_sample_matrix(spark, x), searches, cells=CLUSTERS).select(
        "search", "sample_id", "rank", "neighbour_id"
    )
    expected = [
        (search_id, *row)
        for search_id, search in searches.items()
        for row in brute_force_neighbours(x, search)
    ]
    assert sorted(map(tuple, actual.collect())) == expected


def test_distance_overflow_does_not_affect_other_queries(spark):
    x = clustered()
    search = KnnSearch(Split(held_out=(1,)), Moments.of(x).scaler(), 3)
    expected = [row for row in brute_force_neighbours(x, search) if row[0] >= 30]
    x[:30:3, 0] = 1e200
    actual = knn_join(make_sample_matrix(spark, x), {0: search}, cells=CLUSTERS).select(
        "sample_id", "rank", "neighbour_id"
    )
    rows = sorted(map(tuple, actual.collect()))
    assert len(rows) == ROWS and rows[30:] == expected


def test_cell_index_prunes_most_cross_cluster_comparisons(spark):
    x = clustered()
    matrix = make_sample_matrix(spark, x)
    cell_index = CellIndex(
        matrix,
        [KnnSearch(Split(), Moments.of(x).scaler(), 7, among_themselves=True)],
        12,
    )
    (cell_counts,) = matrix.summarize(
        [cell_index], lambda index, block: index.route(block).sum(axis=0)
    )
    assert cell_counts[:, 0].sum() == ROWS
    assert cell_counts.prod(axis=1).sum() <= 2 * ROWS**2 / CLUSTERS


def test_each_query_is_routed_only_in_its_own_batch(spark, monkeypatch):
    x, routed_counts = clustered(), []
    block = Block(
        np.arange(ROWS), POSITIVE, x, FOLDS[:, None], np.zeros((ROWS, 1), int)
    )
    search = KnnSearch(Split(held_out=(1,)), Moments.of(x).scaler(), 8)
    map_visits = SampleMatrix.map_visits
    within_reach = CellIndex._within_reach

    def map_visits_with_driver_routing(matrix, route, *args):
        route(block)
        return map_visits(matrix, route, *args)

    def spy_within_reach(cell_index, search, queries, radii):
        routed_counts.append(len(queries))
        return within_reach(cell_index, search, queries, radii)

    monkeypatch.setattr(SampleMatrix, "map_visits", map_visits_with_driver_routing)
    monkeypatch.setattr(CellIndex, "_within_reach", spy_within_reach)
    monkeypatch.setattr(neighbours, "COPIES_PER_WAVE", 1 / 8)
    actual = knn_join(make_sample_matrix(spark, x), {0: search}, cells=CLUSTERS).select(
        "sample_id", "rank", "neighbour_id"
    )
    assert sorted(map(tuple, actual.collect())) == brute_force_neighbours(x, search)
    assert len(routed_counts) == 3 and sum(routed_counts) == len(search.queries(block))


@pytest.mark.parametrize("offset", [0, 1e6])
@pytest.mark.parametrize("make", [clustered, lattice])
def test_neighbours_are_independent_of_panel_size(monkeypatch, make, offset):
    for name, size in {
        "PANEL_QUERIES": 130,
        "PANEL_CANDIDATES": 101,
        "MAX_WAITING": 900,
    }.items():
        monkeypatch.setattr(neighbours, name, size)
    x = make() + offset
    distances = np.linalg.norm(x[::4, None] - x, axis=2).round(TIE_DECIMALS)
    np.testing.assert_array_equal(
        find_nearest_rows(x[::4], x, 8)[0], distances.argsort(kind="stable")[:, :8]
    )


def test_search_does_not_allocate_scaled_copy_of_block():
    x = np.random.default_rng(0).normal(size=(6000, 200))
    block = Block(np.arange(len(x)), x[:, 0] > 0, x, *np.zeros((2, len(x), 1), int))
    search = KnnSearch(Split(), Moments.of(x).scaler(), 1, among_themselves=True)
    top_k = TopKNeighbours(5, 1)
    tracemalloc.start()
    neighbours._search_block(search, [(block, np.arange(5), top_k)], block)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    z = search.scaler.apply(x)
    assert top_k.ids.ravel().tolist() == [
        np.linalg.norm(z - query, axis=1).argsort()[1] for query in z[:5]
    ]
    assert peak_bytes < x.nbytes

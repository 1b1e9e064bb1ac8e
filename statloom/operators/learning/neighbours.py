"""Exact k-nearest-neighbour joins for high-dimensional data.

Samples are partitioned into cells, and a query probes only the cells that can contain one of its neighbours (Lu et al.
2012). This prunes most pairs for clustered or low-dimensional data, and none for uniform high-dimensional data.
Pairwise distances stay local: each task emits only its top k per query, and a window selects the global top k.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.hashing import random_bits
from statloom.functions.special import safe_divide
from statloom.operators.clustering.kmeans import cluster_points, find_nearest_centres
from statloom.operators.learning.blocks import Block
from statloom.operators.learning.matrix import BLOCKS_PER_TASK, Columns, SampleMatrix
from statloom.operators.learning.resampling import Split
from statloom.operators.ordering import TIE_DECIMALS, top_k_per_group
from statloom.operators.scaling import Scaler
from statloom.runtime import (
    parallelism,
    split_by_size,
    materialize_and_release,
    union_all,
)

# Maximum queries and candidates per matrix multiplication. Both must be large for good throughput.
PANEL_QUERIES = 2048
PANEL_CANDIDATES = 3072
# Candidates are pruned in groups of up to this size, based on each group's minimum score.
GROUP_SIZE = 64
# Shortlisted pairs are flushed for exact distance computation once this many are buffered.
MAX_WAITING = 1 << 18
# Rows are scaled and subtracted in chunks of this many values, which fit in the CPU cache.
CHUNK_SIZE = 1 << 15
# The cells and their landmarks are sent to every task. Their counts affect how much is pruned, never the result.
MAX_CELLS = 256
LANDMARKS_PER_CELL = 64
# A task buffers its queries but streams its candidates, so tiles get fewer queries and more candidates by at least
# this factor.
MIN_STRETCH = 2
# Approximate limit on how many times one wave of queries replicates the table as candidates across its tiles.
COPIES_PER_WAVE = 12
WAVE_SEED = 1
# Approximate budget for the neighbours that one batch of searches emits per sample, and a lower bound on the total.
BATCH_NEIGHBOURS_PER_SAMPLE = 40
MIN_BATCH_NEIGHBOURS = 1 << 21
# Bounds are widened by this much, which exceeds both their rounding error and the gap between tied distances.
DISTANCE_TOLERANCE = 1e-6
# Scaled values are clipped to this magnitude when assigning samples to cells, so that their squares stay finite.
MAX_MAGNITUDE = 1e100


@dataclass(frozen=True)
class KnnSearch:
    """A search for the `k` nearest training samples of each test sample in a split, after applying `scaler`.

    With `among_themselves` the training samples are also the queries, and self-matches are excluded. `label` limits
    the neighbours to one class.
    """

    split: Split
    scaler: Scaler
    k: int
    among_themselves: bool = False
    label: bool | None = None

    def queries(self, block: Block) -> np.ndarray:
        return (block.train if self.among_themselves else block.test)(self.split)

    def candidates(self, block: Block) -> np.ndarray:
        rows = block.train(self.split)
        return rows if self.label is None else rows[block.y[rows] == self.label]

    def on_columns(self, features: np.ndarray) -> KnnSearch:
        """Return this search remapped to blocks that contain only `features`, which must be in ascending order."""
        return replace(
            self,
            scaler=replace(
                self.scaler, features=features.searchsorted(self.scaler.features)
            ),
        )


def _limit_duplicates(rows: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first k occurrences of each row. Later duplicates can never be among the k nearest."""
    order = (
        np.argsort(rows.view(f"V{rows.strides[0]}").ravel(), kind="stable")
        if rows.size
        else np.arange(len(rows))
    )
    prefix_matches = np.flatnonzero(
        (rows[order[k:], :2] == rows[order[:-k], :2]).all(axis=1)
    )
    excess = (
        prefix_matches[
            (rows[order[prefix_matches + k]] == rows[order[prefix_matches]]).all(axis=1)
        ]
        + k
    )
    return np.delete(np.arange(len(rows)), order[excess])


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. `groups` must be sorted."""
    return np.arange(len(groups)) - groups.searchsorted(groups)


def _split_evenly(count: int, most: int) -> list[slice]:
    """Split `count` items into slices of roughly equal length, none longer than `most`."""
    num_chunks = math.ceil(count / max(most, 1))
    return [
        slice(count * i // num_chunks, count * (i + 1) // num_chunks)
        for i in range(num_chunks)
    ]


class CandidateIndex:
    """A reusable index for `k`-nearest-neighbour queries over a non-empty set of `rows` of a matrix.

    A single-precision matrix product prunes nearly all candidates, with a margin wider than its rounding error.
    Exact distances are computed for the rest. `transform` selects rows of the matrix and maps them to the search space.
    """

    @np.errstate(over="ignore", invalid="ignore")
    def __init__(
        self,
        x: np.ndarray,
        k: int,
        rows: np.ndarray | None = None,
        transform: Callable = operator.getitem,
    ):
        rows = np.arange(len(x)) if rows is None else rows
        self.x = x
        self.place = transform
        self.k = min(k, len(rows))
        width = transform(x, rows[:1]).shape[1]
        self.error = (width + 8) * float(np.finfo(np.float32).eps)
        self.slab_rows = CHUNK_SIZE // max(width, 1)
        coarse = np.empty((len(rows), width + 1), np.float32)
        norms = np.empty(len(rows))
        for chunk in _split_evenly(len(rows), self.slab_rows):
            points = transform(x, rows[chunk])
            coarse[chunk, :-1], norms[chunk] = points, np.einsum(
                "ij,ij->i", points, points
            )
        coarse[:, -1] = (1 - self.error) * norms
        # Duplicates have equal norms, so only rows whose norm occurs more than k times need to be compared.
        _, inverse, counts = np.unique(norms, return_inverse=True, return_counts=True)
        keep_mask = counts[inverse] <= self.k
        possible_duplicates = np.flatnonzero(~keep_mask)
        keep_mask[
            possible_duplicates[
                _limit_duplicates(transform(x, rows[possible_duplicates]), self.k)
            ]
        ] = True
        self.rows, self.coarse = (
            (rows, coarse) if keep_mask.all() else (rows[keep_mask], coarse[keep_mask])
        )

    @np.errstate(over="ignore", invalid="ignore")
    def nearest(self, queries: np.ndarray, max_distance: np.ndarray) -> tuple:
        """Return (query, row, distance) arrays for each query's k nearest rows, ordered by distance and then row.

        Rows farther than the query's `max_distance` may be omitted.
        """
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for batch in _split_evenly(len(queries), PANEL_QUERIES):
            top_k = results[0]
            for query, row in self._shortlists(queries[batch], max_distance[batch]):
                query, row, distance = (
                    query + batch.start,
                    self.rows[row],
                    np.empty(len(row)),
                )
                for chunk in _split_evenly(len(row), self.slab_rows):
                    diffs = queries[query[chunk]] - self.place(self.x, row[chunk])
                    distance[chunk] = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
                query, row, distance = map(
                    np.concatenate, zip(top_k, (query, row, distance))
                )
                order = np.lexsort((row, distance.round(TIE_DECIMALS), query))
                order = order[_rank_within_groups(query[order]) < self.k]
                top_k = query[order], row[order], distance[order]
            results.append(top_k)
        return tuple(map(np.concatenate, zip(*results)))

    def _shortlists(
        self, queries: np.ndarray, max_distance: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, candidate) pairs that may be among the k nearest and within `max_distance`."""
        factors = np.float32(np.column_stack([-2 * queries, np.ones(len(queries))]))
        norms = np.einsum("ij,ij->i", queries, queries)
        group_size = max(
            1,
            min(
                GROUP_SIZE,
                len(self.rows) // (16 * self.k),
                PANEL_CANDIDATES // (4 * self.k),
            ),
        )
        panel = np.empty(
            (min(len(self.rows), PANEL_CANDIDATES) + group_size, len(queries)),
            np.float32,
        )
        best_scores, pending = np.full((len(queries), self.k), np.inf, np.float32), []
        for batch in _split_evenly(len(self.rows), PANEL_CANDIDATES):
            count = batch.stop - batch.start
            np.matmul(self.coarse[batch], factors.T, out=panel[:count])
            panel[count : count + group_size] = np.inf
            scores = panel[: math.ceil(count / group_size) * group_size].reshape(
                -1, group_size, len(queries)
            )
            minima = scores.min(axis=1)
            # The k-th smallest group minimum so far is a cheap upper bound on the k-th smallest score overall.
            best_scores = np.sort(np.hstack([best_scores, minima.T]))[:, : self.k]
            bound = np.minimum(
                best_scores[:, -1], np.square(max_distance + DISTANCE_TOLERANCE) - norms
            )
            bound = np.float32(
                bound + self.error * (8 * norms + 6 * np.abs(bound + norms)) + 1e-8
            )
            # Negate the comparisons so that scores that overflowed to NaN are not pruned.
            group, query = np.divmod(np.flatnonzero(~(minima > bound)), len(queries))
            scores = scores[group, :, query]
            hit, member = np.divmod(
                np.flatnonzero(~(scores > bound[query, None])), group_size
            )
            row = batch.start + group[hit] * group_size + member
            pending.append(
                [
                    column[row < batch.stop]
                    for column in (query[hit], row, scores[hit, member])
                ]
            )
            if (
                batch.stop == len(self.rows)
                or sum(len(rows) for _, rows, _ in pending) >= MAX_WAITING
            ):
                query, row, score = map(np.concatenate, zip(*pending))
                within_bound, pending = ~(score > bound[query]), []
                yield query[within_bound], row[within_bound]


def find_nearest_rows(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's k nearest candidates, ordered by distance and then index."""
    shape = len(queries), min(k, len(candidates))
    if not all(shape):
        return np.empty(shape, int), np.empty(shape)
    _, indices, distances = CandidateIndex(candidates, k).nearest(
        queries, np.full(len(queries), np.inf)
    )
    return indices.reshape(shape), distances.reshape(shape)


class TopKNeighbours:
    """Tracks the k nearest neighbours found so far for each query, breaking ties by lower id."""

    def __init__(self, num_queries: int, k: int):
        self.filled, self.positive = np.zeros((2, num_queries, k), bool)
        self.ids = np.zeros((num_queries, k), np.int64)
        self.distance = np.full((num_queries, k), np.inf)

    @property
    def limit(self) -> np.ndarray:
        """The maximum distance at which a candidate can still enter each query's top k."""
        return self.distance[:, -1]

    @np.errstate(over="ignore", invalid="ignore")
    def meet(
        self,
        query: np.ndarray,
        ids: np.ndarray,
        positive: np.ndarray,
        distance: np.ndarray,
    ) -> None:
        existing = self.found(np.unique(query))
        query, ids, positive, distance = map(
            np.concatenate, zip(existing, (query, ids, positive, distance))
        )
        order = np.lexsort((ids, distance.round(TIE_DECIMALS), query))
        ranks = _rank_within_groups(query[order])
        in_top_k = ranks < self.ids.shape[1]
        top_k = order[in_top_k]
        index = query[top_k], ranks[in_top_k]
        self.filled[index], self.ids[index] = True, ids[top_k]
        self.positive[index], self.distance[index] = positive[top_k], distance[top_k]

    def found(self, queries: np.ndarray | None = None) -> tuple:
        """Return (query, id, class, distance) arrays for the neighbours of the given queries (all by default)."""
        queries = np.arange(len(self.ids)) if queries is None else queries
        row, rank = np.nonzero(self.filled[queries])
        index = queries[row], rank
        return queries[row], self.ids[index], self.positive[index], self.distance[index]


@dataclass(frozen=True)
class _CellRadii:
    """Maximum distance from a cell's centre to its candidates, by (search, cell); -inf if it has no candidates."""

    values: np.ndarray

    def __add__(self, other: _CellRadii) -> _CellRadii:
        return _CellRadii(np.maximum(self.values, other.values))


class CellIndex:
    """An index of k-means cells shared by several searches, each of which bounds a cell by a ball in its own space.

    A random sample of *landmarks* (`witnesses`) is used to fit the centres. The distance to a query's k-th nearest
    landmark is an upper bound on the distance to its k-th nearest neighbour, so cells beyond that bound are pruned.
    """

    def __init__(self, matrix: SampleMatrix, searches: Sequence[KnnSearch], count: int):
        self.searches = searches
        self.witnesses = matrix.draw(LANDMARKS_PER_CELL * count)
        self.weights = np.zeros((len(searches), matrix.width))
        for weights, search in zip(self.weights, searches):
            weights[search.scaler.features] = (
                safe_divide(1.0, search.scaler.scale, default=0) ** 2
            )
        x = self.witnesses.x
        scale = safe_divide(1.0, np.sqrt(self.weights.mean(axis=0)), default=0)
        self.space = Scaler(
            np.arange(matrix.width), x.sum(axis=0) / max(len(x), 1), scale
        )
        clusters = cluster_points(
            self._placed(x), np.ones(len(x), int), count, np.random.default_rng(0)
        )
        self.centres = self.space.centre + clusters.centres * scale
        ((self.radii, self.queries),) = matrix.summarize([self], CellIndex._measure)

    def route(self, block: Block, query_mask: np.ndarray | None = None) -> np.ndarray:
        """Return the (sample, cell, role) membership mask that `SampleMatrix.map_visits` expects.

        If `query_mask` is given, only the selected samples are routed as queries and compared with the landmarks.
        """
        cell_ids = self._homes(block)
        membership = np.zeros((len(block.ids), len(self.centres), 2), bool)
        is_candidate = membership[..., 0]
        is_query = membership[..., 1]
        for search, radii in zip(self.searches, self.radii.values):
            candidates = search.candidates(block)
            queries = search.queries(block)
            queries = queries if query_mask is None else queries[query_mask[queries]]
            is_candidate[candidates, cell_ids[candidates]] = is_query[
                queries, cell_ids[queries]
            ] = True
            queries = queries[~is_query[queries].all(axis=1)]
            is_query[queries] |= self._within_reach(
                search, search.scaler.apply(block.x, queries), radii
            )
        return membership

    @np.errstate(over="ignore")
    def _placed(self, x: np.ndarray) -> np.ndarray:
        return self.space.apply(x).clip(-MAX_MAGNITUDE, MAX_MAGNITUDE)

    def _homes(self, block: Block) -> np.ndarray:
        return find_nearest_centres(self._placed(block.x), self._placed(self.centres))

    @np.errstate(over="ignore", invalid="ignore")
    def _measure(self, block: Block) -> tuple[_CellRadii, int]:
        """Return the block's cell radii and the number of its samples that are a query in at least one search."""
        cell_ids = self._homes(block)
        radii = np.full((len(self.searches), len(self.centres)), -np.inf)
        distances = np.sqrt(
            self.weights @ np.square(block.x - self.centres[cell_ids]).T
        )
        for search, search_radii, distance in zip(self.searches, radii, distances):
            rows = search.candidates(block)
            np.maximum.at(search_radii, cell_ids[rows], distance[rows])
        return _CellRadii(radii), len(
            np.unique(
                np.concatenate([search.queries(block) for search in self.searches])
            )
        )

    @np.errstate(over="ignore", invalid="ignore")
    def _within_reach(
        self, search: KnnSearch, queries: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        k = search.k + search.among_themselves
        centres = search.scaler.apply(self.centres)
        landmarks = search.scaler.apply(
            self.witnesses.x, search.candidates(self.witnesses)
        )
        bound = (
            find_nearest_rows(queries, landmarks, k)[1][:, -1:]
            if len(landmarks) >= k
            else np.inf
        )
        norms = np.vecdot(queries, queries)[:, None] + np.vecdot(centres, centres)
        distances = np.sqrt(
            np.maximum((1 - DISTANCE_TOLERANCE) * norms - 2 * queries @ centres.T, 0)
        )
        # Negate the comparison so that a bound that overflowed to NaN prunes nothing.
        return ~(
            distances > (1 + DISTANCE_TOLERANCE) * (bound + radii) + DISTANCE_TOLERANCE
        )


def _search_tile(
    items: list[tuple], visitors: Iterator[Columns], residents: Iterator[Columns]
) -> Iterator[tuple]:
    """Yield each query's k nearest neighbours within a tile.

    Query blocks (`visitors`) and their running top k stay in memory while candidate blocks (`residents`) are streamed.
    """
    query_blocks = [Block(*columns) for columns in visitors]
    searches = []
    for search_id, search, shard, num_shards in items:
        queries = (
            (block, search.queries(block)[shard::num_shards]) for block in query_blocks
        )
        searches.append(
            (
                search_id,
                search,
                [
                    (block, rows, TopKNeighbours(len(rows), search.k))
                    for block, rows in queries
                ],
            )
        )
    for candidate_block in (Block(*columns) for columns in residents):
        for _, search, states in searches:
            _search_block(search, states, candidate_block)
    for search_id, search, states in searches:
        for block, rows, top_k in states:
            query, *neighbours = top_k.found()
            yield search_id, search.k, block.ids[rows[query]], block.y[
                rows[query]
            ], *neighbours


def _search_block(
    search: KnnSearch,
    states: list[tuple[Block, np.ndarray, TopKNeighbours]],
    candidate_block: Block,
) -> None:
    candidate_rows = search.candidates(candidate_block)
    if not len(candidate_rows):
        return
    index = CandidateIndex(
        candidate_block.x,
        search.k + search.among_themselves,
        candidate_rows,
        search.scaler.apply,
    )
    for query_block, rows, top_k in states:
        query, matches, distance = index.nearest(
            search.scaler.apply(query_block.x, rows), top_k.limit
        )
        not_self = query_block.ids[rows[query]] != candidate_block.ids[matches]
        neighbours = matches[not_self]
        top_k.meet(
            query[not_self],
            candidate_block.ids[neighbours],
            candidate_block.y[neighbours],
            distance[not_self],
        )


def batch_searches(
    matrix: SampleMatrix, searches: Mapping[int, KnnSearch], query_counts: Sequence[int]
) -> list[dict[int, KnnSearch]]:
    """Split searches into batches whose output, estimated from `query_counts`, is about the size of the table."""
    tiles_per_query = math.ceil(matrix.blocks / (BLOCKS_PER_TASK * MIN_STRETCH))
    entries = list(searches.items())
    sizes = [
        tiles_per_query * search.k * count
        for search, count in zip(searches.values(), query_counts, strict=True)
    ]
    return [
        dict(entries[batch])
        for batch in split_by_size(
            sizes, max(MIN_BATCH_NEIGHBOURS, BATCH_NEIGHBOURS_PER_SAMPLE * matrix.rows)
        )
    ]


def knn_join(
    matrix: SampleMatrix,
    searches: Mapping[int, KnnSearch],
    cells: int | None = None,
    finalize: Callable[[DataFrame], DataFrame] = lambda neighbours: neighbours,
) -> DataFrame:
    """Return `(search, sample_id, positive, neighbour_id, neighbour_positive, distance, rank)` for each search id.

    Ties are broken by lower `neighbour_id`. The result does not depend on the number of `cells`. More cells prune more
    pairs, but increase the shuffle cost when nothing can be pruned, so by default a cell is about the size of a tile.
    Only features used by at least one search are shuffled.

    The total size of the tiles is quadratic in the table size, so large query sets run in sequential batches called
    *waves*. Each wave retains only its neighbours, or the result of applying `finalize` to each query's neighbours,
    which keeps peak disk usage linear in the table size.
    """
    features = np.unique(
        np.concatenate([search.scaler.features for search in searches.values()])
    )
    aspect = min(
        BLOCKS_PER_TASK, max(MIN_STRETCH, matrix.width // max(len(features), 1))
    )
    cells = cells or math.ceil(matrix.blocks / (BLOCKS_PER_TASK * aspect))
    index = CellIndex(matrix, list(searches.values()), min(cells, MAX_CELLS))
    searches = {
        search_id: search.on_columns(features) for search_id, search in searches.items()
    }
    work_units = len(searches) * matrix.blocks
    cores = parallelism(matrix.spark)
    num_shards = cores // math.gcd(cores, work_units) if work_units < 2 * cores else 1
    items = [
        (search_id, search, shard, num_shards)
        for search_id, search in searches.items()
        for shard in range(num_shards)
    ]
    schema = (
        "search int, k int, sample_id bigint, positive boolean, "
        "neighbour_id bigint, neighbour_positive boolean, distance double"
    )
    order = [F.round("distance", TIE_DECIMALS), "neighbour_id"]
    max_k = max(search.k for search in searches.values())
    query_buckets = (
        index.queries
        * matrix.blocks
        / max(matrix.rows, 1)
        / (BLOCKS_PER_TASK // aspect)
    )
    num_waves = max(
        1, math.ceil(query_buckets * len(features) / matrix.width / COPIES_PER_WAVE)
    )

    def join_wave(wave: int) -> DataFrame:
        def route(block: Block) -> tuple:
            membership = index.route(
                block,
                random_bits(WAVE_SEED, block.ids)[0] % np.uint64(num_waves) == wave,
            )
            return membership, (
                block.ids,
                block.y,
                block.x.take(features, axis=1),
                block.folds,
                block.entry,
            )

        nearest = matrix.map_visits(route, items, _search_tile, schema, aspect)
        return finalize(
            top_k_per_group(nearest, ["search", "sample_id"], order, max_k)
            .filter("rank <= k")
            .drop("k")
        )

    return (
        join_wave(0)
        if num_waves == 1
        else union_all(
            materialize_and_release(join_wave(wave)) for wave in range(num_waves)
        )
    )

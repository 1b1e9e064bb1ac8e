"""Structure search over family scores precomputed in Spark.

The algorithms take one score per node and parent set and never read the data. A graph is a tuple of parent masks.
"""

from __future__ import annotations

import random
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from statloom.operators.networks.scores import TIE_TOLERANCE

Graph = tuple[int, ...]


@dataclass(frozen=True)
class SearchResult:
    """The best graph found. `trace[m]` is the best score within the first m moves."""

    parents: Graph
    score: float
    trace: tuple[float, ...]

    def score_after(self, num_moves: int) -> float:
        return self.trace[min(num_moves, len(self.trace) - 1)]


def _is_better_score(score: float, baseline: float) -> bool:
    return score > baseline + TIE_TOLERANCE * abs(baseline)


def _neighbour_graphs(graph: Graph) -> Iterator[Graph]:
    """Yield acyclic neighbours: arc additions, then removals, then reversals, each sorted by source and destination."""
    ancestors = list(graph)
    for via in range(len(graph)):
        ancestors = [
            mask | ancestors[via] if mask >> via & 1 else mask for mask in ancestors
        ]

    def toggle_arc(parents: Graph, src: int, dst: int) -> Graph:
        return (*parents[:dst], parents[dst] ^ 1 << src, *parents[dst + 1 :])

    nodes = range(len(graph))
    arcs = [(src, dst) for src in nodes for dst in nodes if graph[dst] >> src & 1]
    for src in nodes:
        for dst in nodes:
            if (
                src != dst
                and not graph[dst] >> src & 1
                and not ancestors[src] >> dst & 1
            ):
                yield toggle_arc(graph, src, dst)
    for src, dst in arcs:
        yield toggle_arc(graph, src, dst)
    for src, dst in arcs:
        if not any(
            graph[dst] >> other & 1 and ancestors[other] >> src & 1 for other in nodes
        ):
            yield toggle_arc(toggle_arc(graph, src, dst), dst, src)


def tabu_search(
    table: np.ndarray, memory: int = 20, patience: int = 20, start: Graph | None = None
) -> SearchResult:
    """Repeatedly move to the best neighbour not among the last `memory` graphs visited, even if the score decreases.

    Stops after `patience` consecutive moves without a new best score. Ties are broken by `_neighbour_graphs` order.
    """
    nodes = np.arange(len(table))
    best = current = start or (0,) * len(nodes)
    trace = [float(table[nodes, best].sum())]
    tabu = deque([current], memory)
    stall_count = 0
    while stall_count < patience and (
        candidates := [g for g in _neighbour_graphs(current) if g not in tabu]
    ):
        scores = table[nodes, np.array(candidates)].sum(axis=1)
        best_index = int(
            np.argmax(scores >= scores.max() - TIE_TOLERANCE * abs(scores.max()))
        )
        current = candidates[best_index]
        tabu.append(current)
        if _is_better_score(scores[best_index], trace[-1]):
            best, stall_count = current, 0
            trace.append(float(scores[best_index]))
        else:
            stall_count += 1
            trace.append(trace[-1])
    return SearchResult(best, trace[-1], tuple(trace))


def hill_climb(
    table: np.ndarray, restarts: int = 20, perturbation: int = 5, seed: int = 0
) -> SearchResult:
    """Hill-climb to a local optimum, then restart `restarts` times from random perturbations of the best graph so far.

    The returned trace covers only the initial run.
    """
    rng = random.Random(seed)
    initial = best = tabu_search(table, patience=1)
    for _ in range(restarts):
        start = best.parents
        for _ in range(perturbation):
            start = rng.choice(list(_neighbour_graphs(start)) or [start])
        result = tabu_search(table, patience=1, start=start)
        best = result if _is_better_score(result.score, best.score) else best
    return SearchResult(best.parents, best.score, initial.trace)


def find_optimal_graph(table: np.ndarray) -> Graph:
    """Find a globally optimal graph by dynamic programming over subsets (Silander and Myllymäki 2006)."""
    num_nodes = len(table)
    subsets = np.arange(table.shape[1])
    # Find the best parent set for every node and set of candidate parents.
    best_local, best_parents = table.copy(), np.tile(subsets, (num_nodes, 1))
    for bit in range(num_nodes):
        without_bit = subsets & ~(1 << bit)
        use_smaller = best_local[:, without_bit] >= best_local
        best_local = np.where(use_smaller, best_local[:, without_bit], best_local)
        best_parents = np.where(use_smaller, best_parents[:, without_bit], best_parents)
    # The optimal graph on a subset is a sink with its best parents, plus the optimal graph on the remaining nodes.
    scores = [0.0] * len(subsets)
    sinks = [0] * len(subsets)
    for subset in range(1, len(subsets)):
        candidates = [
            (node, subset ^ 1 << node)
            for node in range(num_nodes)
            if subset >> node & 1
        ]
        scores[subset], sinks[subset] = max(
            (scores[rest] + best_local[node, rest], node) for node, rest in candidates
        )
    parents = [0] * num_nodes
    remaining = len(subsets) - 1
    while remaining:
        node = sinks[remaining]
        remaining ^= 1 << node
        parents[node] = int(best_parents[node, remaining])
    return tuple(parents)

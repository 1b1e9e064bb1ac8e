from __future__ import annotations

import graphlib
import itertools
import math
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd

from statloom.plans.definitions import load_definition
from tests.support import read_rows, run_sql

Arcs = frozenset[tuple[str, str]]

LEVELS = {
    "age": ["old", "young"],
    "chol": ["high", "normal", "very.high"],
    "cp": ["chest.pain", "no.chest.pain"],
    "exang": ["angina", "no.angina"],
    "fbs": ["high", "normal"],
    "oldpeak": ["0.1..0.75.mV", "less.than.0.1.mV", "more.than.0.75.mV"],
    "sex": ["female", "male"],
    "slope": ["downsloping", "flat", "upsloping"],
    "target": ["disease", "not.disease"],
    "thalach": ["less.than.120.bpm", "more.than.120.bpm"],
    "trestbps": ["less.than.130", "more.than.130"],
}
NODES = list(LEVELS)
CELLS = pd.DataFrame(
    itertools.product(*(range(len(levels)) for levels in LEVELS.values())),
    columns=NODES,
)
DISEASE_MASK = (CELLS["target"] == 0).to_numpy()


def parse_arcs(arc_strings) -> Arcs:
    return frozenset(tuple(text.split(">")) for text in arc_strings)


def texts(arcs: Arcs) -> list[str]:
    return sorted(map(">".join, arcs))


EXPERT = parse_arcs(
    "sex>fbs sex>chol age>target target>cp age>trestbps fbs>trestbps sex>trestbps target>oldpeak trestbps>oldpeak "
    "target>slope trestbps>slope age>exang oldpeak>exang target>exang age>thalach exang>thalach target>thalach".split()
)


@cache
def exams(folder: str) -> pd.DataFrame:
    """Return the exams as category codes, sorted by exam ID, with -1 for missing values."""
    pdf = (
        run_sql(folder, load_definition("heart", "exam_discretize"))
        .to_pandas()
        .set_index("exam_id")
        .sort_index()
    )
    return pd.DataFrame(
        {node: pd.Categorical(pdf[node], LEVELS[node]).codes for node in NODES},
        pdf.index,
    )


def parents(arcs: Arcs, node: str) -> tuple[str, ...]:
    return tuple(sorted(src for src, dst in arcs if dst == node))


def is_valid(arcs: Arcs) -> bool:
    sorter = graphlib.TopologicalSorter()
    for src, dst in arcs:
        sorter.add(dst, src)
    try:
        return set(sorter.static_order()) <= set(NODES)
    except graphlib.CycleError:
        return False


def valid_nets(folder: str) -> dict[str, Arcs]:
    rows = read_rows(folder, "net_arcs")
    nets = {
        net: frozenset((r["src"], r["dst"]) for r in rows if r["net"] == net)
        for net in {r["net"] for r in rows}
    }
    return {net: arcs for net, arcs in nets.items() if is_valid(arcs)}


class CompleteCases:
    """Scores and fits Bayesian networks on the rows of category codes that have no missing values."""

    def __init__(self, codes: pd.DataFrame):
        self.rows = codes[(codes >= 0).all(axis=1)]
        self.n = len(self.rows)
        self.node_scores = cache(self._node_scores)

    def counts(self, family: tuple[str, ...]) -> np.ndarray:
        counts = np.zeros([len(LEVELS[node]) for node in family])
        np.add.at(counts, tuple(self.rows[node].to_numpy() for node in family), 1)
        return counts

    def _node_scores(
        self, node: str, parent_nodes: tuple[str, ...]
    ) -> dict[str, float]:
        r = len(LEVELS[node])
        counts = self.counts((*parent_nodes, node)).reshape(-1, r)
        observed = counts[counts.any(axis=1)].tolist()
        loglik = math.fsum(
            n * math.log(n / sum(row)) for row in observed for n in row if n
        )
        k2 = math.fsum(
            math.lgamma(r)
            - math.lgamma(sum(row) + r)
            + sum(math.lgamma(n + 1) for n in row)
            for row in observed
        )
        n_params = len(counts) * (r - 1)
        return dict(
            loglik=loglik,
            aic=loglik - n_params,
            bic=loglik - n_params * math.log(self.n) / 2,
            k2=k2,
        )

    def score(self, arcs: Arcs, criterion: str) -> float:
        return sum(
            self.node_scores(node, parents(arcs, node))[criterion] for node in NODES
        )

    def joint(self, arcs: Arcs) -> np.ndarray:
        """Return the joint probability of each row of CELLS under the fitted network."""
        p = np.ones(len(CELLS))
        for node in NODES:
            family = (*parents(arcs, node), node)
            counts = self.counts(family)
            smoothed = counts + 1 / counts.size
            p *= (smoothed / smoothed.sum(-1, keepdims=True))[
                tuple(CELLS[member] for member in family)
            ]
        return p

    def search(self, criterion: str, patience: int) -> tuple[Arcs, list[float]]:
        """Run a tabu search and return the best graph and the best score after each of 100 iterations."""
        visited = [frozenset()]
        best = frozenset()
        trace = []
        stalled = 0
        while stalled < patience:
            candidates = [
                (self.score(graph, criterion), graph)
                for graph in neighbours(visited[-1])
                if graph not in visited[-20:]
            ]
            step_max, best_score = max(score for score, _ in candidates), self.score(
                best, criterion
            )
            score, graph = next(
                entry
                for entry in candidates
                if entry[0] >= step_max - 1e-11 * abs(step_max)
            )
            visited.append(graph)
            best, stalled = (
                (graph, 0)
                if score > best_score + 1e-11 * abs(best_score)
                else (best, stalled + 1)
            )
            trace.append(self.score(best, criterion))
        return best, (trace + trace[-1:] * 100)[:100]


@cache
def load(folder: str) -> CompleteCases:
    return CompleteCases(exams(folder))


def neighbours(arcs: Arcs) -> list[Arcs]:
    additions = [
        arcs | {arc} for arc in itertools.permutations(NODES, 2) if arc not in arcs
    ]
    deletions = [arcs - {arc} for arc in sorted(arcs)]
    reversals = [arcs - {arc} | {arc[::-1]} for arc in sorted(arcs)]
    return list(filter(is_valid, additions + deletions + reversals))


def edit(
    arcs: Arcs, op: str | None, src: str | None, dst: str | None
) -> tuple[str, Arcs]:
    if op not in ("drop", "reverse") or (src, dst) not in arcs:
        return "bad_edit", arcs
    edited = arcs - {(src, dst)} | ({(dst, src)} if op == "reverse" else set())
    return ("ok", edited) if is_valid(edited) else ("cycle", arcs)


def level_mask(node: str, level: str) -> np.ndarray:
    return CELLS[node].to_numpy() == LEVELS[node].index(level)


def matching_cells(conditions: list | None) -> np.ndarray | None:
    """Return a mask of the rows of CELLS that satisfy every condition, or None if any condition is invalid."""
    mask = np.ones(len(CELLS), bool)
    for cond in conditions or ():
        if (
            not cond
            or cond["op"] not in ("==", "!=")
            or cond["level"] not in LEVELS.get(cond["node"], ())
        ):
            return None
        mask &= level_mask(cond["node"], cond["level"]) == (cond["op"] == "==")
    return mask


def risk(
    joint: np.ndarray, evidence_mask: np.ndarray | None
) -> tuple[str, float | None]:
    if evidence_mask is None or not evidence_mask.any():
        return "invalid" if evidence_mask is None else "impossible", None
    return "ok", joint[evidence_mask & DISEASE_MASK].sum() / joint[evidence_mask].sum()


def impute(codes: pd.DataFrame) -> pd.DataFrame:
    imputed = codes.to_numpy().copy()
    donors = imputed[(imputed >= 0).all(axis=1)]
    for row in (row for row in imputed if (row < 0).any()):
        nearest_donors = donors[
            ((donors != row) & (row >= 0)).sum(axis=1).argsort(kind="stable")[:10]
        ]
        for node in np.flatnonzero(row < 0):
            row[node] = Counter(sorted(nearest_donors[:, node])).most_common(1)[0][0]
    return pd.DataFrame(imputed, codes.index, NODES)


def chi_square_tails(statistic: float, dof: int) -> tuple[float, float]:
    """Return the lower and upper tail probabilities by numerically integrating the density of sqrt(statistic)."""
    nodes, weights = _legendre()

    def integrate(start: float, stop: float) -> float:
        t = start + (nodes + 1) * (stop - start) / 2
        density = t ** (dof - 1) * np.exp(
            -t * t / 2 - (dof / 2 - 1) * math.log(2) - math.lgamma(dof / 2)
        )
        return float(weights @ density * (stop - start) / 2)

    root = math.sqrt(statistic)
    return integrate(0, min(root, 40)), integrate(root, root + 20)


@cache
def _legendre() -> tuple[np.ndarray, np.ndarray]:
    return np.polynomial.legendre.leggauss(200)

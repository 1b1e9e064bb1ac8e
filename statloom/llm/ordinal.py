"""Cumulative-link ordinal regression (McCullagh 1980) on sparse features.

A single weight vector scores each row, and ordered thresholds map the score to a grade:
P(grade > k) = logistic(score - thresholds[k]).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

from statloom.runtime import ConvergenceError

MAX_STEPS = 5000
LBFGS_HISTORY_SIZE = 20
# The fit has converged when the next step's predicted log-likelihood gain per row falls below this value.
TOLERANCE = 1e-8


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        ).astype(float)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector[self.rows], self.shape[1]
        ).astype(float)


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with an L2 term of `penalty * ||weights||^2 / 2`.

    `grades` are zero-based, and every grade must occur. To keep the thresholds ordered, they are parameterized as the
    first threshold followed by the logarithms of the gaps.
    """
    dim = features.shape[1]
    counts = np.bincount(grades)
    if len(counts) < 2:
        return np.zeros(dim), np.empty(0)
    squared = replace(features, values=features.values**2)

    def compute_thresholds(point: np.ndarray) -> np.ndarray:
        return np.cumsum([point[dim], *np.exp(point[dim + 1 :])])

    def evaluate(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        # P(grade) = logistic(upper - score) * logistic(score - lower) * (1 - exp(lower - upper)).
        weights = point[:dim]
        gaps = np.exp(point[dim + 1 :])
        edges = np.r_[-np.inf, compute_thresholds(point), np.inf]
        scores = features.times(weights)
        upper_loss = np.logaddexp(0, scores - edges[grades + 1])
        lower_loss = np.logaddexp(0, edges[grades] - scores)
        loss = (
            upper_loss.sum()
            + lower_loss.sum()
            - counts[1:-1] @ np.log(-np.expm1(-gaps))
        )
        p_above = -np.expm1(-upper_loss)
        p_below = -np.expm1(-lower_loss)
        threshold_grad = (
            np.bincount(grades, p_below)[1:] - np.bincount(grades, p_above)[:-1]
        )
        cumulative_grad = threshold_grad[::-1].cumsum()[::-1]
        gap_grad = gaps * (cumulative_grad[1:] - counts[1:-1] / np.expm1(gaps))
        weight_grad = features.transposed_times(p_above - p_below) + penalty * weights
        hess = p_above * (1 - p_above) + p_below * (1 - p_below)
        edge_hess = (
            np.bincount(grades, p_below * (1 - p_below))[1:]
            + np.bincount(grades, p_above * (1 - p_above))[:-1]
        )
        curvature = (
            np.r_[
                squared.transposed_times(hess),
                edge_hess[::-1].cumsum()[::-1] * np.r_[1, gaps] ** 2,
            ]
            + penalty
        )
        return (
            loss + penalty * weights @ weights / 2,
            np.r_[weight_grad, cumulative_grad[0], gap_grad],
            curvature,
        )

    cumulative_counts = counts.cumsum()[:-1]
    initial_thresholds = np.log(cumulative_counts / (len(grades) - cumulative_counts))
    initial_point = np.r_[
        np.zeros(dim), initial_thresholds[0], np.log(np.diff(initial_thresholds))
    ]
    solution = _minimise(evaluate, initial_point, TOLERANCE * len(grades))
    return solution[:dim], compute_thresholds(solution)


@np.errstate(over="ignore", divide="ignore", invalid="ignore")
def _minimise(
    evaluate: Callable[[np.ndarray], tuple], point: np.ndarray, tolerance: float
) -> np.ndarray:
    """Minimise the loss using L-BFGS with a backtracking line search, which also shrinks steps that overflow.

    `evaluate` returns the loss, gradient and approximate Hessian diagonal. The diagonal is used as a preconditioner,
    because a rare term's weight must change thousands of times more than a threshold to have the same effect.
    """
    (loss, gradient, curvature), history = evaluate(point), deque(
        maxlen=LBFGS_HISTORY_SIZE
    )
    for _ in range(MAX_STEPS):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        direction = direction / curvature
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ (grad_delta / curvature))
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )
        if -(gradient @ direction) <= tolerance:
            return point
        while (
            not (trial := evaluate(point + direction))[0]
            <= loss + 1e-4 * gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        point, (loss, gradient, curvature) = point + direction, trial
    raise ConvergenceError(f"ordinal regression did not converge in {MAX_STEPS} steps")

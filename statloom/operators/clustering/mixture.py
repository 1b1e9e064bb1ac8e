"""Gaussian mixtures with constrained covariances (Celeux and Govaert 1995), selected by BIC.

A covariance is volume x orientation x shape x orientation'. A family's three letters say whether the volume, the
shape and the orientation are Equal across components, Varying, or the Identity. All families and component counts
share each E-step pass over the data.

Standard expectation-maximisation (EM) converges slowly when components overlap, so two optimisations save passes. Each
model is warm-started from a fit to small cells of samples with shared responsibilities (Verbeek, Nunnink and Vlassis
2006), and updates use momentum, which is reset whenever it overshoots (O'Donoghue and Candès 2015).
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

import numpy as np

from statloom.operators.clustering.kmeans import (
    KMeans,
    aggregate_cells,
    find_nearest_centres,
)
from statloom.operators.learning.blocks import Block, IterativeModel
from statloom.operators.learning.matrix import SampleMatrix
from statloom.operators.partials import map_models
from statloom.runtime import ConvergenceError

FAMILIES = (
    "EII",
    "VII",
    "EEI",
    "VEI",
    "EVI",
    "VVI",
    "EEE",
    "VEE",
    "EVE",
    "VVE",
    "EEV",
    "VEV",
    "EVV",
    "VVV",
)

# A fit has converged when `HORIZON` times its largest recent log-likelihood gain is at most `TOLERANCE` per sample.
TOLERANCE = 1e-3
# Iterations on cell summaries need no pass over the data, so they use a tighter tolerance.
CELL_TOLERANCE = 1e-4
HORIZON = 100
RECENT_STEPS = 3
MAX_STEPS = 5000
# Initial component separations to try, from 1 (the k-means clusters) down to 0 (identical components).
SEPARATIONS = (1, 0.5, 0.1, 0)
# A variance below this, on standardised data, makes a fit singular.
SINGULARITY_THRESHOLD = 1e-8


def _monomials(x: np.ndarray) -> np.ndarray:
    """Return the Gaussian sufficient statistics (1, features and pairwise products), with one column per sample."""
    padded = np.vstack([np.ones(len(x)), x.T])
    rows, cols = np.triu_indices(len(padded))
    return padded[rows] * padded[cols]


def _volume(variances: np.ndarray) -> np.ndarray:
    return np.exp(np.log(variances).mean(axis=-1, keepdims=True))


class GaussianMixture(IterativeModel):
    """Gaussian mixture fitted by EM, initialised from per-component monomial `sums`. `loglik` is NaN if singular."""

    def __init__(self, family: str, width: int, sums: np.ndarray):
        self.family = family
        self.components = len(sums)
        self.width = width
        self.weights = self.means = self.axes = self.variances = None
        self.n, self.cost = round(sums[:, 0].sum()), self.components**2
        self.restart(sums)

    def restart(self, sums: np.ndarray) -> None:
        """Reset the convergence state and run an M-step from `sums` without momentum."""
        self.sums, self.loglik, self.gains, self.steps, self.done = (
            sums,
            -math.inf,
            [],
            0,
            False,
        )
        self._plain_step((self.axes, self.variances))

    @property
    def params(self) -> int:
        dof = 1, self.width - 1, math.comb(self.width, 2)
        counts = {"E": 1, "V": self.components, "I": 0}
        return (
            self.components * (self.width + 1)
            - 1
            + sum(n * counts[letter] for n, letter in zip(dof, self.family))
        )

    @property
    def singular(self) -> bool:
        return math.isnan(self.loglik)

    @property
    def bic(self) -> float:
        return 2 * self.loglik - self.params * math.log(max(self.n, 1))

    @property
    def covariances(self) -> np.ndarray:
        return self.axes * self.variances[:, None] @ self.axes.swapaxes(-1, -2)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Return membership probabilities by (sample, component). Duplicate samples get identical results."""
        distinct, inverse = np.unique(x, axis=0, return_inverse=True)
        return self._expect(_monomials(distinct))[0].T[inverse]

    def assign(self, x: np.ndarray) -> np.ndarray:
        return self.probabilities(x).argmax(axis=1)

    def _expect(self, monomials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the E-step, returning responsibilities by (component, sample) and each sample's log density."""
        whitening = self.axes / np.sqrt(self.variances)[:, None]
        affine = np.concatenate([-self.means[:, None] @ whitening, whitening], axis=1)
        rows, cols = np.triu_indices(self.width + 1)
        coefficients = (affine @ affine.swapaxes(1, 2))[:, rows, cols] * np.where(
            rows == cols, -0.5, -1
        )
        coefficients[:, 0] += (
            np.log(self.weights) - np.log(2 * math.pi * self.variances).sum(axis=1) / 2
        )
        density = coefficients @ monomials
        max_log_density = density.max(axis=0)
        density -= max_log_density
        total = np.exp(density, out=density).sum(axis=0)
        return density / total, max_log_density + np.log(total)

    def measure(self, block: Block) -> tuple[np.ndarray, float]:
        monomials = block.reuse("monomials", lambda: _monomials(block.x))
        responsibilities, log_densities = self._expect(monomials)
        return responsibilities @ monomials.T, float(log_densities.sum())

    def settle_on_cells(self, cell_sums: np.ndarray) -> None:
        """Run EM to convergence with per-cell responsibilities. `loglik` is then a lower bound on the exact value."""
        means = (cell_sums / cell_sums[:, :1]).T.copy()
        while not self.done:
            responsibilities, log_densities = self._expect(means)
            self.update(
                (responsibilities @ cell_sums, float(log_densities @ cell_sums[:, 0])),
                CELL_TOLERANCE,
            )

    def update(
        self, stats: tuple[np.ndarray, float], tolerance: float = TOLERANCE
    ) -> None:
        sums, loglik = stats
        self.steps += 1
        if self.steps > MAX_STEPS:
            raise ConvergenceError(
                f"{self.family} with {self.components} components did not converge"
            )
        if loglik < self.loglik and self._run:
            return self._plain_step(self._accepted)
        extrapolated_sums = sums + (sums - self.sums) * self._run / (self._run + 3)
        self.gains = [*self.gains, loglik - self.loglik][-RECENT_STEPS:]
        self.sums, self.loglik, self._accepted = (
            sums,
            loglik,
            (self.axes, self.variances),
        )
        self.done, self._run = (
            HORIZON * max(self.gains) <= tolerance * self.n,
            self._run + 1,
        )
        if not self.done and not self._maximize(extrapolated_sums):
            self._plain_step(self._accepted)

    def _plain_step(self, covariance: tuple) -> None:
        """Run an M-step without momentum from the last accepted sums and covariances. Never lowers the likelihood."""
        self._accepted, (self.axes, self.variances), self._run = (
            covariance,
            covariance,
            0,
        )
        if not self._maximize(self.sums):
            self.loglik, self.done = math.nan, True

    def sort_components(self) -> None:
        order = np.argsort(-self.weights, kind="stable")
        self.axes = self.axes[order] if self.family[2] == "V" else self.axes
        self.weights = self.weights[order]
        self.means = self.means[order]
        self.variances = self.variances[order]

    def _maximize(self, sums: np.ndarray) -> bool:
        """Run the M-step by coordinate ascent over orientation, shape and volume. Return False if singular."""
        if sums[:, 0].min() < SINGULARITY_THRESHOLD:
            return False
        rows, cols = np.triu_indices(self.width + 1)
        moments = np.zeros((self.components, self.width + 1, self.width + 1))
        moments[:, rows, cols] = moments[:, cols, rows] = sums
        sizes = sums[:, :1]
        self.weights = sums[:, 0] / sizes.sum()
        self.means = moments[:, 0, 1:] / sizes
        scatter = moments[:, 1:, 1:] - moments[:, 1:, :1] * self.means[:, None]

        equal_volume = self.family[0] == "E"
        shape_kind = self.family[1]
        orientation = self.family[2]
        volume = (
            np.ones_like(sizes) if self.variances is None else _volume(self.variances)
        )
        if orientation == "I":
            self.axes = np.eye(self.width)
        elif orientation == "V":
            self.axes = np.linalg.eigh(scatter)[1]
        elif shape_kind == "E" or self.axes is None:
            self.axes = np.linalg.eigh((scatter / volume[..., None]).sum(axis=0))[1]
        else:
            self._rotate_common_axes(scatter)
        axis_scatter = np.maximum(
            (scatter @ self.axes * self.axes).sum(axis=-2), SINGULARITY_THRESHOLD**4
        )
        shape = {
            "I": np.ones(self.width),
            "E": (axis_scatter / volume).sum(axis=0),
            "V": axis_scatter,
        }[shape_kind]
        shape = shape / _volume(shape)
        sum_sq = (axis_scatter / shape).mean(axis=1, keepdims=True)
        self.variances = shape * (
            np.full_like(sum_sq, sum_sq.sum() / sizes.sum())
            if equal_volume
            else sum_sq / sizes
        )
        return bool(
            self.variances.min() > SINGULARITY_THRESHOLD * max(1, self.variances.max())
        )

    def _rotate_common_axes(self, scatter: np.ndarray) -> None:
        """Run one sweep of optimal plane rotations on shared axes with varying shapes (Flury and Gautschi 1986)."""
        for i, j in itertools.combinations(range(self.width), 2):
            plane = self.axes[:, [i, j]]
            precision_diff = 1 / self.variances[:, j] - 1 / self.variances[:, i]
            (a, b), (_, c) = (
                plane.T @ (precision_diff @ scatter.swapaxes(0, 1)) @ plane
            ).tolist()
            angle = math.atan2(2 * b, a - c) / 2
            self.axes[:, [i, j]] = plane @ [
                [math.cos(angle), -math.sin(angle)],
                [math.sin(angle), math.cos(angle)],
            ]


def _init_mixture(
    family: str, centres: np.ndarray, cell_sums: np.ndarray
) -> GaussianMixture:
    """Fit a mixture to the cell summaries, initialised from k-means centres. A likelihood below that of a single
    Gaussian indicates a poor local maximum, so the fit is retried with its components closer together.
    """
    width = centres.shape[1]
    total = cell_sums.sum(axis=0, keepdims=True)
    baseline = GaussianMixture(family, width, total)
    baseline.settle_on_cells(cell_sums)
    labels = find_nearest_centres(
        cell_sums[:, 1 : width + 1] / cell_sums[:, :1], centres
    )
    sums = (labels == np.arange(len(centres))[:, None]) @ cell_sums
    for separation in SEPARATIONS:
        fit = GaussianMixture(
            family,
            width,
            separation * sums
            + (1 - separation) * sums[:, :1] * total / max(baseline.n, 1),
        )
        fit.settle_on_cells(cell_sums)
        if not fit.loglik < baseline.loglik:
            break
    if not fit.singular:
        fit.restart(fit.sums)
    return fit


def fit_mixtures(
    matrix: SampleMatrix,
    kmeans_models: Mapping[int, KMeans],
    families: Sequence[str] = FAMILIES,
    cells: int = 2048,
) -> list[GaussianMixture]:
    """Fit every family from every k-means model on standardised samples: first on `cells` cells, then on all samples.

    Results are sorted by descending BIC, with ties broken by component count and family, and singular fits last.
    Components are sorted by descending weight.
    """
    _, cell_sums = aggregate_cells(matrix, cells, lambda x: _monomials(x).T)
    configs = [
        (family, kmeans.centres)
        for family in families
        for kmeans in kmeans_models.values()
    ]
    fits = matrix.fit(
        map_models(
            matrix.spark, lambda config: _init_mixture(*config, cell_sums), configs
        )
    )
    ranked, ranking_bic = [], math.inf
    for fit in sorted(
        (fit for fit in fits if not fit.singular), key=lambda fit: -fit.bic
    ):
        fit.sort_components()
        ranking_bic = (
            ranking_bic if math.isclose(fit.bic, ranking_bic, rel_tol=1e-9) else fit.bic
        )
        ranked.append((-ranking_bic, fit.components, fit.family, fit))
    return [entry[-1] for entry in sorted(ranked)] + [
        fit for fit in fits if fit.singular
    ]

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

from statloom.plans.definitions import load_definition
from tests.brute_force.heart import chi_square_tails
from tests.support import run_sql


def safe_divide(numerator, denominator) -> np.ndarray:
    return numerator / np.where(denominator == 0, np.nan, denominator)


@dataclass
class PointPattern:
    """A point pattern in a rectangular observation window from the origin to `size`."""

    xy: np.ndarray
    size: np.ndarray

    def __post_init__(self) -> None:
        self.n, self.area = len(self.xy), self.size.prod()
        self.rmax = min(
            self.size.min() / 4, math.sqrt(1000 * self.area / (math.pi * self.n))
        )
        self.r = self.rmax * np.arange(513) / 512
        self.grid = (
            (np.indices((128, 128))[::-1].reshape(2, -1).T + 0.5) * self.size / 128
        )

    def edge(self, locations: np.ndarray) -> np.ndarray:
        return np.minimum(locations, self.size - locations).min(axis=1)

    def distances(self, locations: np.ndarray) -> np.ndarray:
        """Return the location-to-point distance matrix, with an infinite diagonal if `locations` is `self.xy`."""
        d = np.sqrt(
            np.square(locations[:, :1] - self.xy[:, 0])
            + np.square(locations[:, 1:] - self.xy[:, 1])
        )
        if locations is self.xy:
            np.fill_diagonal(d, np.inf)
        return d

    def pairs(self, max_distance: float) -> tuple[np.ndarray, ...]:
        """Return (i, j, distance, translation weight, isotropic weight) for ordered pairs within `max_distance`."""
        d = self.distances(self.xy)
        i, j = np.nonzero(d <= max_distance)
        translation = self.area / (self.size - np.abs(self.xy[i] - self.xy[j])).prod(
            axis=1
        )
        return (
            i,
            j,
            d[i, j],
            translation,
            np.where(d[i, j] > 0, 1 / self._inside(self.xy[i], d[i, j]), 1),
        )

    def _inside(self, centre: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return the fraction of each circle's circumference that lies inside the window.

        Split each circle where it intersects the boundary lines, then sum the arcs whose midpoints are inside.
        """
        radius = np.maximum(radius, 1e-9)[:, None]
        x_angles = np.arccos(
            np.clip(([0, self.size[0]] - centre[:, :1]) / radius, -1, 1)
        )
        y_angles = np.arcsin(
            np.clip(([0, self.size[1]] - centre[:, 1:]) / radius, -1, 1)
        )
        angles = np.sort(
            np.hstack([x_angles, -x_angles, y_angles, math.pi - y_angles])
            % (2 * math.pi),
            axis=1,
        )
        arcs = np.diff(angles, axis=1, append=angles[:, :1] + 2 * math.pi)
        x = centre[:, :1] + radius * np.cos(angles + arcs / 2)
        y = centre[:, 1:] + radius * np.sin(angles + arcs / 2)
        return (
            arcs * ((x >= 0) & (x <= self.size[0]) & (y >= 0) & (y <= self.size[1]))
        ).sum(axis=1) / (2 * math.pi)

    def k_and_l(self) -> list[np.ndarray]:
        (i, _, d, *weights), b = self.pairs(self.rmax), self.edge(self.xy)
        border = (
            np.array(
                [
                    safe_divide(((d <= r) & (b[i] >= r)).sum(), (b >= r).sum())
                    for r in self.r
                ]
            )
            * self.area
            / self.n
        )
        k = [
            border,
            *(
                np.array([w @ (d <= r) for r in self.r])
                * self.area
                / (self.n * (self.n - 1))
                for w in weights
            ),
        ]
        return [math.pi * self.r**2, *k, *np.sqrt(np.array(k) / math.pi)]

    def pair_correlation(self) -> np.ndarray:
        bw = 0.15 * math.sqrt(self.area / self.n)
        _, _, d, *weights = self.pairs(self.rmax + bw)
        sums = np.array(
            [
                np.dot(weights, 0.75 * np.maximum(1 - ((r - d) / bw) ** 2, 0) / bw)
                for r in self.r
            ]
        )
        return safe_divide(
            sums.T * self.area, 2 * math.pi * self.r * self.n * (self.n - 1)
        )

    def spacing(self, locations: np.ndarray) -> list[np.ndarray]:
        """Return the theoretical, reduced-sample, Kaplan-Meier and weighted CDFs of the nearest-point distance."""
        d = self.distances(locations).min(axis=1)
        b = self.edge(locations)
        reduced = np.array(
            [safe_divide(((d <= r) & (b >= r)).sum(), (b >= r).sum()) for r in self.r]
        )
        times, events = np.unique(d[(d <= b) & (d <= self.rmax)], return_counts=True)
        factors = 1 - events / (len(d) - np.sort(np.minimum(d, b)).searchsorted(times))
        weights = events / (self.size - 2 * times[:, None]).prod(axis=1)
        weighted = np.array([weights[times <= r].sum() for r in self.r])
        kaplan_meier = np.array([1 - factors[times <= r].prod() for r in self.r])
        return [
            1 - np.exp(-math.pi * self.r**2 * self.n / self.area),
            reduced,
            kaplan_meier,
            safe_divide(weighted, weighted[-1]),
        ]

    @cached_property
    def f(self) -> list[np.ndarray]:
        return self.spacing(self.grid)

    @cached_property
    def g(self) -> list[np.ndarray]:
        return self.spacing(self.xy)

    def j(self) -> list[np.ndarray]:
        return [
            safe_divide(1 - self.g[estimator], 1 - self.f[estimator])
            for estimator in (2, 1)
        ]

    def intensity(self, locations: np.ndarray) -> np.ndarray:
        sigma = self.size.min() / 8
        erf = np.vectorize(lambda distance: math.erf(distance / sigma / math.sqrt(2)))
        mass = ((erf(locations) + erf(self.size - locations)) / 2).prod(axis=1)
        return (
            np.exp(-self.distances(locations) ** 2 / (2 * sigma**2)).sum(axis=1)
            / (2 * math.pi * sigma**2)
            / mass
        )

    def inhomogeneous_l(self) -> np.ndarray:
        (i, j, d, _, isotropic), intensity = self.pairs(self.rmax), self.intensity(
            self.xy
        )
        terms = isotropic / (intensity[i] * intensity[j])
        return np.sqrt(
            np.array([terms @ (d <= r) for r in self.r]) / self.area / math.pi
        )

    def inhomogeneous_spacing(self, locations: np.ndarray) -> np.ndarray:
        intensity = self.intensity(self.xy)
        void_probs = np.zeros((len(locations), len(self.r)))
        factors = 1 - intensity.min() / intensity
        for void_prob, d in zip(void_probs, self.distances(locations)):
            void_prob[:] = np.append(1, factors[d.argsort()].cumprod())[
                np.sort(d).searchsorted(self.r, "right")
            ]
        interior_mask = self.edge(locations)[:, None] >= self.r
        return 1 - safe_divide(
            (void_probs * interior_mask).sum(axis=0), interior_mask.sum(axis=0)
        )

    def quadrat_test(self, grid_size: int) -> tuple[float, float]:
        counts = np.zeros((grid_size, grid_size))
        np.add.at(
            counts,
            tuple(
                np.minimum(grid_size - 1, grid_size * self.xy / self.size).astype(int).T
            ),
            1,
        )
        statistic = float(((counts - counts.mean()) ** 2 / counts.mean()).sum())
        return statistic, 2 * min(chi_square_tails(statistic, grid_size**2 - 1))


@cache
def load(folder: str) -> dict[tuple[int, str], PointPattern]:
    """Load the non-empty point patterns, keyed by slide ID and mark."""
    points = run_sql(folder, load_definition("microscopy", "marked_points")).to_pandas()
    return {
        key: PointPattern(
            rows[["x", "y"]].to_numpy() - rows[["xmin", "ymin"]].to_numpy(),
            rows[["w", "h"]].to_numpy()[0],
        )
        for key, rows in points.groupby(["slide_id", "mark"])
    }

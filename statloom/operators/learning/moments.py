"""Counts, means, variances and ranges of every feature, per training set and class."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from statloom.operators.learning.blocks import Block
from statloom.operators.learning.matrix import SampleMatrix
from statloom.operators.learning.resampling import Split
from statloom.operators.partials import add
from statloom.operators.scaling import Scaler


@dataclass(frozen=True)
class Moments:
    """Column statistics with a numerically stable merge (Chan, Golub and LeVeque 1979)."""

    n: int
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> Moments:
        mean = x.sum(axis=0) / max(len(x), 1)
        centred = x - mean
        sum_squares = np.einsum("ij,ij->j", centred, centred)
        return cls(
            len(x),
            mean,
            sum_squares,
            x.min(axis=0, initial=np.inf),
            x.max(axis=0, initial=-np.inf),
        )

    def __add__(self, other: Moments) -> Moments:
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        sum_squares = self.squares + other.squares + delta**2 * (self.n * other.n / n)
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(n, self.mean + delta * (other.n / n), sum_squares, low, high)

    @property
    def sd(self) -> np.ndarray:
        """The sample standard deviation: exactly 0 for a constant feature or fewer than two samples."""
        return np.where(
            self.low < self.high, np.sqrt(self.squares / max(self.n - 1, 1)), 0.0
        )

    def scaler(self, features: Sequence[int] | None = None) -> Scaler:
        """Return a scaler that standardises the given features (all by default), excluding constant ones."""
        sd = self.sd
        selected = np.arange(len(sd)) if features is None else np.array(features, int)
        selected = selected[sd[selected] > 0]
        return Scaler(selected, self.mean[selected], sd[selected])


def _block_class_moments(block: Block, rows: np.ndarray) -> tuple[Moments, Moments]:
    return Moments.of(block.x[rows[~block.y[rows]]]), Moments.of(
        block.x[rows[block.y[rows]]]
    )


def _measure(split: Split, block: Block) -> tuple[Moments, Moments]:
    """Compute the per-class moments of a block's training rows.

    Per-fold moments are computed once, then merged for training sets that consist of whole folds.
    """
    if split.percent < 100 or not len(block.ids):
        return _block_class_moments(block, block.train(split))
    folds = block.folds[:, split.rep - 1]
    by_fold = block.reuse(
        ("fold moments", split.rep),
        lambda: {
            fold: _block_class_moments(block, np.flatnonzero(folds == fold))
            for fold in np.unique(folds).tolist()
        },
    )
    train_moments = (
        moments
        for fold, moments in by_fold.items()
        if fold not in split.held_out + split.hidden
    )
    return reduce(add, train_moments, _block_class_moments(block, np.arange(0)))


def compute_class_moments(
    matrix: SampleMatrix, splits: Iterable[Split]
) -> dict[Split, tuple[Moments, Moments]]:
    """Return the moments of each split's negative and positive training samples."""
    return matrix.per_split(
        "moments", splits, lambda missing: matrix.summarize(missing, _measure)
    )


def compute_training_moments(
    matrix: SampleMatrix, splits: Iterable[Split]
) -> dict[Split, Moments]:
    return {
        split: negative + positive
        for split, (negative, positive) in compute_class_moments(matrix, splits).items()
    }

"""Base classes and shared interfaces for classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

from statloom.operators.learning.blocks import Block
from statloom.operators.learning.matrix import SampleMatrix
from statloom.operators.learning.resampling import Split

PREDICTION_SCHEMA = "fit int, sample_id bigint, positive boolean, prob double"


@dataclass(frozen=True)
class Fit:
    """Specification of a model to train and test: a learner, a split and the zero-based feature indices it may use."""

    learner_id: str
    learner: Learner
    split: Split
    features: Sequence[int]

    def __post_init__(self) -> None:
        object.__setattr__(self, "features", tuple(sorted(map(int, self.features))))


class Classifier(Protocol):
    def predict(self, block: Block, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for the given rows of a block."""


class SubsetScorer(Protocol):
    def classify(self, block: Block, split: Split, masks: np.ndarray) -> np.ndarray:
        """Return a boolean array of shape (test rows, feature masks) that marks the positive predictions."""


class Learner(ABC):
    """An algorithm and its hyperparameters. All fits of one algorithm are batched into shared passes over the data."""

    @classmethod
    @abstractmethod
    def held_out(cls, matrix: SampleMatrix, fits: Mapping[int, Fit]) -> DataFrame:
        """Return test-set predictions with `PREDICTION_SCHEMA` for `fits`, which is keyed by fit id."""

    def subset_scorers(
        self, matrix: SampleMatrix, splits: Sequence[Split]
    ) -> list[SubsetScorer]:
        """Return one scorer per split, used by wrapper searches to evaluate feature subsets without refitting."""
        raise NotImplementedError(
            f"{type(self).__name__} does not support wrapper searches"
        )


class ModelLearner(Learner):
    """A learner whose fitted model is small enough to send to the executors for scoring."""

    @classmethod
    @abstractmethod
    def train(cls, matrix: SampleMatrix, fits: Sequence[Fit]) -> list[Classifier]:
        """Train and return one model per fit."""

    @classmethod
    def held_out(cls, matrix: SampleMatrix, fits: Mapping[int, Fit]) -> DataFrame:
        models = cls.train(matrix, list(fits.values()))
        items = [
            (fit_id, fit.split, model)
            for (fit_id, fit), model in zip(fits.items(), models)
        ]
        return matrix.map(items, _predict, PREDICTION_SCHEMA)


def _predict(item: tuple[int, Split, Classifier], block: Block) -> tuple:
    fit_id, split, model = item
    rows = block.test(split)
    return fit_id, block.ids[rows], block.y[rows], model.predict(block, rows)


def log_prior_odds(negatives: int, positives: int) -> float:
    """Return the log prior odds of the positive class: infinite if one class is absent, and 0 if both are."""
    with np.errstate(divide="ignore"):
        return (
            float(np.log(positives) - np.log(negatives))
            if negatives + positives
            else 0.0
        )

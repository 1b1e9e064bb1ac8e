"""Batched cross-validation and model selection."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from statloom.operators.joins import broadcast_if_small
from statloom.operators.learning.learner import Fit
from statloom.operators.learning.matrix import SampleMatrix
from statloom.operators.learning.metrics import (
    COUNTS,
    compute_confusion_metrics,
    mean_over_folds,
    compute_threshold_curve,
)
from statloom.operators.ordering import TIE_DECIMALS
from statloom.runtime import collect_bounded, local_frame, materialize, union_all

FIT_SCHEMA = (
    "fit int, learner_id string, rep int, fold int, percent int, selected array<int>"
)


@dataclass(frozen=True)
class Evaluation:
    """Held-out probabilities `(fit, sample_id, positive, prob)` and a metadata table keyed by fit id."""

    scored: DataFrame
    fits: DataFrame
    size: int

    def materialized(self) -> Evaluation:
        """Return a copy with the predictions materialized, to avoid recomputing them for each report."""
        return replace(self, scored=materialize(self.scored))

    def predictions(self) -> DataFrame:
        """Return held-out predictions as `(learner_id, rep, fold, sample_id, positive, prob)`."""
        fit_metadata = broadcast_if_small(
            self.fits.select("fit", "learner_id", "rep", "fold"), self.size
        )
        return fit_metadata.join(self.scored, "fit").drop("fit")

    def fold_metrics(self) -> DataFrame:
        """Return metadata, `n`, `n_positive`, confusion counts and rates for each fit, even with an empty test set."""
        metrics = self.fits.join(
            compute_confusion_metrics(self.scored, ["fit"]), "fit", "left"
        ).fillna(0, list(COUNTS))
        return metrics.withColumns(
            {"n": F.expr("tp + fp + tn + fn"), "n_positive": F.expr("tp + fn")}
        ).drop("fit")

    def mean_rates(self) -> dict[str, Row]:
        """Return each learner's acc, fpr and fnr, averaged over its folds."""
        return mean_rates(self.fold_metrics(), self.size)

    def threshold_curves(self) -> DataFrame:
        return compute_threshold_curve(
            self.predictions(), ["learner_id"], ["rep", "fold"]
        )

    def learning_curves(self) -> DataFrame:
        """Return mean confusion counts by learner and training set percentage."""
        return mean_over_folds(self.fold_metrics(), ["learner_id", "percent"], COUNTS)

    def selection_counts(self) -> DataFrame:
        return count_feature_selections(self.fits, "learner_id")


def cross_validate(matrix: SampleMatrix, fits: Sequence[Fit]) -> Evaluation:
    """Train every fit on its split's training set and score its test set. Fits sharing a split should be adjacent."""
    by_algorithm = defaultdict(dict)
    for fit_id, fit in enumerate(fits):
        by_algorithm[type(fit.learner)][fit_id] = fit
    rows = [
        (
            fit_id,
            fit.learner_id,
            fit.split.rep,
            fit.split.fold,
            fit.split.percent,
            [f + 1 for f in fit.features],
        )
        for fit_id, fit in enumerate(fits)
    ]
    scored = union_all(
        algorithm.held_out(matrix, group) for algorithm, group in by_algorithm.items()
    )
    return Evaluation(scored, local_frame(matrix.spark, rows, FIT_SCHEMA), len(rows))


def mean_rates(fold_metrics: DataFrame, limit: int) -> dict[str, Row]:
    rows = collect_bounded(
        mean_over_folds(fold_metrics, ["learner_id"]), limit, "learners"
    )
    return {row.learner_id: row for row in rows}


def select_best_learner(
    rates: dict[str, Row], candidates: Sequence[str], objective: str = "fnr"
) -> str:
    """Return the candidate with the highest `acc` or the lowest error rate, breaking ties by input order."""

    def loss(learner_id: str) -> float:
        value = rates[learner_id][objective]
        return (
            float("inf")
            if value is None
            else round(-value if objective == "acc" else value, TIE_DECIMALS)
        )

    return min(candidates, key=loss)


def count_feature_selections(selections: DataFrame, group_col: str) -> DataFrame:
    """Count the `selected` arrays containing each feature, returning `(group_col, feature, times)`."""
    selected_features = selections.select(
        group_col, F.explode("selected").alias("feature")
    )
    return selected_features.groupBy(group_col, "feature").agg(
        F.count("*").cast("int").alias("times")
    )

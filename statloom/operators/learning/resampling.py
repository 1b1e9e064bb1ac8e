"""Stratified fold assignment and train/test splits for cross-validation."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.hashing import shuffle_digest
from statloom.operators.ordering import add_shuffled_positions

# Seed for the sample order in learning curves. Cross-validation repetitions use seeds 1, 2, ...
LEARNING_CURVE_SEED = 0


@dataclass(frozen=True)
class Split:
    """A train/test split defined by the folds of one repetition.

    The `held_out` folds form the test set. The training set is the first `percent` percent of the samples in the folds
    that are neither held out nor `hidden`. `Split()` trains on all samples.
    """

    rep: int = 1
    held_out: tuple[int, ...] = ()
    hidden: tuple[int, ...] = ()
    percent: int = 100

    @property
    def fold(self) -> int | None:
        return self.held_out[0] if self.held_out else None

    def inner(self, folds: int, parts: int) -> list[Split]:
        """Return the inner splits for nested cross-validation, using only this split's training folds."""
        hidden = self.hidden + self.held_out
        train_folds = [fold for fold in range(1, folds + 1) if fold not in hidden]
        return [
            Split(self.rep, tuple(train_folds[part::parts]), hidden)
            for part in range(parts)
        ]


def cv_splits(
    folds: int, reps: int = 1, percents: Iterable[int] = (100,)
) -> list[Split]:
    return [
        Split(rep, (fold,), percent=percent)
        for rep in range(1, reps + 1)
        for fold in range(1, folds + 1)
        for percent in percents
    ]


def shuffle_samples(samples: DataFrame, reps: int) -> DataFrame:
    """Shuffle the samples within each class, once per repetition. Returns `(sample_id, positive, rep, position)`."""
    repeated = samples.select(
        "sample_id",
        "positive",
        F.explode(F.sequence(F.lit(1), F.lit(reps))).alias("rep"),
    )
    digest = shuffle_digest(F.col("rep"), F.col("sample_id"))
    return add_shuffled_positions(
        repeated, ["rep", "positive"], digest, "sample_id"
    ).drop("group_size")


def fold_number(position: Column, folds: int) -> Column:
    return (position % folds + 1).cast("int")


def _collect_sorted(order_col: str, value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value.alias("value"))))[
        "value"
    ]


def assign_folds(samples: DataFrame, folds: int, reps: int = 1) -> DataFrame:
    """Assign folds stratified by class. Returns `(sample_id, positive, folds)`, with one fold per repetition."""
    shuffled = shuffle_samples(samples, reps)
    fold = fold_number(F.col("position"), folds)
    if reps == 1:
        return shuffled.select("sample_id", "positive", F.array(fold).alias("folds"))
    return shuffled.groupBy("sample_id", "positive").agg(
        _collect_sorted("rep", fold).alias("folds")
    )


def add_learning_curve_order(assignments: DataFrame, folds: int) -> DataFrame:
    """Add `entry`, each sample's per-fold inclusion threshold for learning curves on the first repetition.

    With fold f held out, a sample is included in training sets larger than `entry[f - 1]` percent. A class with m
    training samples therefore contributes its first ceil(m * percent / 100).
    """
    per_fold = assignments.withColumn(
        "held_out", F.explode(F.sequence(F.lit(1), F.lit(folds)))
    )
    per_fold = per_fold.withColumn("trains", F.col("folds")[0] != F.col("held_out"))
    digest = shuffle_digest(F.lit(LEARNING_CURVE_SEED), F.col("sample_id"))
    ranked = add_shuffled_positions(
        per_fold, ["held_out", "trains", "positive"], digest, "sample_id"
    )
    threshold = F.expr("int(100 * position div group_size)")
    return ranked.groupBy(*assignments.columns).agg(
        _collect_sorted("held_out", threshold).alias("entry")
    )

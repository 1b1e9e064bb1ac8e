"""Classification metrics for a prediction table with the columns `positive` (the true label) and `prob`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

COUNTS = ("tp", "fp", "tn", "fn")
RATES = {
    "acc": "try_divide(tp + tn, tp + fp + tn + fn)",
    "mmce": "try_divide(fp + fn, tp + fp + tn + fn)",
    "fpr": "try_divide(fp, fp + tn)",
    "fnr": "try_divide(fn, fn + tp)",
    "tpr": "try_divide(tp, fn + tp)",
}
# The positive class is predicted above this probability.
THRESHOLD = 0.5


def compute_confusion_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix `COUNTS` and the `RATES` per group. A rate with a zero denominator is null."""
    predicted = F.col("prob") > THRESHOLD
    actual = F.col("positive")
    conditions = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & ~actual,
        ~predicted & actual,
    )
    counts = predictions.groupBy(*keys).agg(
        *(F.count_if(cond).alias(name) for name, cond in zip(COUNTS, conditions))
    )
    return counts.withColumns({name: F.expr(rate) for name, rate in RATES.items()})


def mean_over_folds(
    fold_metrics: DataFrame,
    keys: Sequence[str],
    metric_cols: Sequence[str] = ("acc", "fpr", "fnr"),
) -> DataFrame:
    """Compute the unweighted mean of each metric across folds, ignoring nulls."""
    return fold_metrics.groupBy(*keys).agg(
        *(F.avg(name).alias(name) for name in metric_cols)
    )


def compute_threshold_curve(
    predictions: DataFrame,
    keys: Sequence[str],
    fold_cols: Sequence[str],
    steps: int = 100,
) -> DataFrame:
    """Return `(keys, step, threshold, fpr, tpr, mmce)` at evenly spaced thresholds from 0 to 1, averaged over folds.

    To avoid duplicating rows per threshold, each prediction is counted once, at the first step that classifies it as
    negative. The curves are then computed from cumulative sums over the steps.
    """
    last_step = steps - 1
    prob = F.col("prob")
    positive = F.col("positive")
    nearest_step = F.rint(prob * last_step)
    first_negative_step = (
        nearest_step + (prob > nearest_step / last_step).cast("int")
    ).cast("int")
    fold_window = Window.partitionBy(*keys, *fold_cols)
    pos, neg = F.col("pos"), F.col("neg")
    total_pos = F.sum(pos).over(fold_window)
    total_neg = F.sum(neg).over(fold_window)
    shares = {
        "of_negatives": F.try_divide(neg, total_neg),
        "of_positives": F.try_divide(pos, total_pos),
        "alarms": neg / (total_pos + total_neg),
        "misses": pos / (total_pos + total_neg),
    }
    curves = (
        predictions.groupBy(*keys, *fold_cols, first_negative_step.alias("step"))
        .agg(F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg"))
        .withColumns(shares)
        .groupBy(*keys, "step")
        .agg(F.struct(*(F.sum(name).alias(name) for name in shares)).alias("shares"))
        .groupBy(*keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("step", "shares"))).alias(
                "by_step"
            )
        )
        .select(
            *keys,
            F.expr(
                f"posexplode(transform(sequence(0, {last_step}), s -> by_step[s])) as (step, shares)"
            ),
        )
    )
    curve_window = Window.partitionBy(*keys)
    later_steps = curve_window.orderBy(F.desc("step")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_steps = curve_window.orderBy(F.desc("step")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_over(name: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(f"shares.{name}").over(window), F.lit(0.0))

    error_sum = sum_over("alarms", later_steps) + sum_over(
        "misses", curve_window.orderBy("step")
    )
    return curves.select(
        *keys,
        "step",
        (F.col("step") / last_step).alias("threshold"),
        F.try_divide(
            sum_over("of_negatives", later_steps), sum_over("of_negatives", all_steps)
        ).alias("fpr"),
        F.try_divide(
            sum_over("of_positives", later_steps), sum_over("of_positives", all_steps)
        ).alias("tpr"),
        (
            error_sum
            / F.rint(sum_over("alarms", all_steps) + sum_over("misses", all_steps))
        ).alias("mmce"),
    )

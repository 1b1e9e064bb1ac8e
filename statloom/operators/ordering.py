"""Ranking, running totals and top-k selection without putting an entire group in one window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores equal to this many decimal places are tied, so floating-point error does not affect rankings.
TIE_DECIMALS = 9
# Length of the hex digest prefix used as the bucket key: 4,096 buckets per group.
DIGEST_BUCKET_DIGITS = 3


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    bucket: Column,
) -> DataFrame:
    """Add `before`, the cumulative weight of the group's preceding rows, and `group_total`, the group's total weight.

    `bucket` must be non-decreasing when rows are sorted by `order_by`. Rows are sorted only within each bucket; the
    offset from preceding buckets comes from an aggregate with one row per bucket.
    """
    bucketed = df.withColumns({"_bucket": bucket, "_weight": weight})
    group_window = Window.partitionBy(*keys)
    offsets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.sum("_weight").alias("_size"))
        .select(
            *keys,
            "_bucket",
            (
                F.sum("_size").over(group_window.orderBy("_bucket")) - F.col("_size")
            ).alias("_offset"),
            F.sum("_size").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumn(
            "before", F.sum("_weight").over(running_window) - F.col("_weight")
        )
        .join(offsets, [*keys, "_bucket"])
        .select(
            *df.columns,
            (F.col("before") + F.col("_offset")).alias("before"),
            "group_total",
        )
    )


def add_shuffled_positions(
    df: DataFrame, keys: Sequence[str], digest: Column, id_col: str
) -> DataFrame:
    """Add each row's 0-based `position` within its group, ordered by a hex digest, and the `group_size`."""
    prefix = F.substring("_digest", 1, DIGEST_BUCKET_DIGITS)
    ranked = running_total(
        df.withColumn("_digest", digest), keys, ["_digest", id_col], F.lit(1), prefix
    )
    return ranked.drop("_digest").withColumnsRenamed(
        {"before": "position", "group_total": "group_size"}
    )


def magnitude_bucket(value: Column, buckets_per_doubling: Column | int = 256) -> Column:
    """Return a log-scale bucket that is non-decreasing in `value`, with the same relative width at every scale."""
    min_exponent = -1075
    scaled_log = (F.log2(F.abs(value)) - min_exponent) * buckets_per_doubling
    return F.when(value == 0, 0.0).otherwise(F.signum(value) * F.rint(scaled_log))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int = 1
) -> DataFrame:
    """Return the top `k` rows per group with their `rank`. Spark limits each group to `k` rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the overall top `k` rows with their `rank`, without a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )

"""Descriptive statistics per group: profiles, box plots and histograms.

Exact quartiles are computed from cumulative counts of distinct values, so no task holds an entire group in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import join_lookup
from statloom.operators.ordering import magnitude_bucket, running_total
from statloom.runtime import local_frame, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Values within this tolerance of a Tukey fence or a bin edge are treated as equal to it.
EDGE_TOLERANCE = 1e-9


def _count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return value counts per group as `(keys, value, n)`, treating NaN as null."""
    numeric_value = F.nanvl(F.col(value_col).cast("double"), F.lit(None).cast("double"))
    return materialize(
        df.groupBy(*keys, numeric_value.alias("value")).agg(F.count("*").alias("n"))
    )


def _quantile(q: float) -> Column:
    """Compute quantile `q` by linear interpolation of the sorted values at zero-based position (count - 1) * q."""
    position = (F.col("group_total") - 1) * q
    lower = F.max(F.when(F.col("before") <= F.floor(position), F.col("value")))
    upper = F.max(F.when(F.col("before") <= F.ceil(position), F.col("value")))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position - F.floor(position))
    )


def _describe(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    non_null_df = counts_df.filter(F.col("value").isNotNull())
    return (
        running_total(
            non_null_df, keys, ["value"], F.col("n"), magnitude_bucket(F.col("value"))
        )
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
            *(_quantile(q).alias(name) for name, q in QUARTILES.items()),
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column (`measure`) with row and missing counts, min, max, exact quartiles and mean."""
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    counts_df = _count_values(
        numeric_df.unpivot([], list(columns), "measure", "value"), ["measure"], "value"
    )
    totals_df = counts_df.groupBy("measure").agg(F.sum("n").alias("n_rows"))
    return (
        local_frame(df.sparkSession, zip(columns), "measure string")
        .join(totals_df, "measure", "left")
        .join(_describe(counts_df, ["measure"]), "measure", "left")
        .fillna(0, ["n_rows", "n"])
        .selectExpr(
            "measure",
            "n_rows",
            "n_rows - n as n_missing",
            "minimum",
            "q1",
            "median",
            "mean",
            "q3",
            "maximum",
        )
    )


def approximate_profile(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_error: float = 0.005
) -> DataFrame:
    """Compute count, min, max, mean and approximate quartiles per group, with one shuffle of mergeable sketches."""
    approx_quartiles = F.percentile_approx(
        value_col, list(QUARTILES.values()), round(1 / rank_error)
    )
    q1, median, q3 = (
        F.col("quartiles")[i].alias(name) for i, name in enumerate(QUARTILES)
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.count(value_col).alias("n"),
            F.min(value_col).alias("minimum"),
            F.avg(value_col).alias("mean"),
            F.max(value_col).alias("maximum"),
            approx_quartiles.alias("quartiles"),
        )
        .select(*keys, "n", "minimum", q1, median, "mean", q3, "maximum")
    )


def grouped_means(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Average each metric column per group, ignoring nulls, and return `(keys, metric, n, mean)` in long format."""
    long_df = df.unpivot(list(keys), list(metrics), "metric", "value")
    return long_df.groupBy(*keys, "metric").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean")
    )


def box_plots(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> tuple[DataFrame, DataFrame]:
    """Compute Tukey box plot statistics per group, with fences 1.5 interquartile ranges beyond the quartiles.

    Returns the statistics `(keys, n, q1, median, q3, whisker_low, whisker_high, n_outliers)` and the outliers
    `(keys, value, n)`.
    """
    counts_df = _count_values(df, keys, value_col).filter(F.col("value").isNotNull())
    quartiles_df = materialize(_describe(counts_df, keys).select(*keys, *QUARTILES))
    fence_offset = 1.5 * (F.col("q3") - F.col("q1")) + EDGE_TOLERANCE
    is_inlier = F.col("value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    joined_df = join_lookup(counts_df, quartiles_df, keys, ["value"])
    box_stats_df = joined_df.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(F.min(name).alias(name) for name in QUARTILES),
        F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
        F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
    )
    return box_stats_df, joined_df.filter(~is_inlier).select(*keys, "value", "n")


def histograms(
    df: DataFrame, keys: Sequence[str], value_col: str, bins: int | None = None
) -> DataFrame:
    """Return `(keys, bin, lo, hi, n, mean)` for equal-width, right-closed bins over each group's range.

    `bins` defaults to Sturges' rule, ceil(log2(m) + 1) for a group of m values. Empty bins are included, and the first
    bin also includes its lower edge.
    """
    values_df = df.select(*keys, F.col(value_col).cast("double").alias("value")).dropna(
        subset="value"
    )
    size = F.col("size")
    low = F.col("low")
    span = F.col("high") - F.col("low")
    sturges_bins = F.length(F.bin(size - 1)) + 1
    ranges_df = materialize(
        values_df.groupBy(*keys)
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.avg("value").alias("mean"),
        )
        .withColumn(
            "bins", F.when(span > 0, F.lit(bins) if bins else sturges_bins).otherwise(1)
        )
    )
    bin_index = F.ceil(
        F.try_divide((F.col("value") - EDGE_TOLERANCE - low) * F.col("bins"), span)
    )
    bin_counts_df = (
        join_lookup(values_df, ranges_df, keys, ["value"])
        .groupBy(
            *keys,
            F.least(F.greatest(bin_index, F.lit(1)), F.col("bins"))
            .cast("int")
            .alias("bin"),
        )
        .agg(F.count("*").alias("n"))
    )
    return (
        ranges_df.withColumn("bin", F.explode(F.sequence(F.lit(1), "bins")))
        .join(bin_counts_df, [*keys, "bin"], "left")
        .select(
            *keys,
            "bin",
            (low + span * (F.col("bin") - 1) / F.col("bins")).alias("lo"),
            (low + span * F.col("bin") / F.col("bins")).alias("hi"),
            F.coalesce("n", F.lit(0)).alias("n"),
            "mean",
        )
    )

"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.runtime import materialize, shuffle_partition_count

# Maximum row count for broadcasting a lookup table, assuming narrow rows.
BROADCAST_ROWS = 500_000
# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 1_000_000
# Cap on salts per task, which is enough to distribute a key evenly across all tasks.
SALTS_PER_TASK = 8


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the broadcast threshold; otherwise return `df` unchanged."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def join_one_to_one(
    wide_df: DataFrame, narrow_df: DataFrame, key: str, row_count: int, partitions: int
) -> DataFrame:
    """Join two tables of `row_count` rows on a unique key. Broadcast if small; otherwise shuffle into `partitions`."""
    if row_count <= BROADCAST_ROWS:
        return wide_df.join(F.broadcast(narrow_df), key)
    return wide_df.repartition(partitions, key).join(
        narrow_df.repartition(partitions, key).hint("shuffle_hash"), key
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting the hot keys of `facts` to reduce skew.

    Each hot key's rows are distributed over as many salts as needed by hashing `salt_cols`. Only the `lookup` rows
    for hot keys are replicated, once per salt.
    """
    keys, threshold = list(keys), rows_per_salt or ROWS_PER_SALT
    partitions = shuffle_partition_count(facts.sparkSession)
    salts = (
        F.least(F.ceil(F.count("*") / threshold), F.lit(SALTS_PER_TASK * partitions))
        .cast("int")
        .alias("salts")
    )
    hot_keys = materialize(facts.groupBy(*keys).agg(salts).filter("salts > 1"))
    if num_hot_keys := hot_keys.count():
        hot_keys = broadcast_if_small(hot_keys, num_hot_keys)
        salts = F.coalesce("salts", F.lit(1))
        facts = (
            facts.join(hot_keys, keys, "left")
            .withColumn("_salt", F.pmod(F.hash(*salt_cols), salts))
            .drop("salts")
        )
        lookup = lookup.join(hot_keys, keys, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salts - 1))
        )
        lookup, keys = lookup.drop("salts"), [*keys, "_salt"]
        # An explicit partition count stops adaptive query execution from coalescing the salted partitions.
        facts, lookup = (
            side.repartition(partitions, *keys) for side in (facts, lookup)
        )
    # Force a sort-merge join: Spark cannot estimate a Python step's output size and might wrongly broadcast it.
    return facts.join(lookup.hint("merge"), keys, how).drop("_salt")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table on `keys`, using a broadcast join if its row count is small and a salted join otherwise."""
    if lookup.count() <= BROADCAST_ROWS:
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, salt_cols, how)

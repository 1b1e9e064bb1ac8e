"""Split sorted buckets into bounded-size tiles and generate candidate tile pairs for similarity comparison."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.texts import concat_ranges, run_bounds
from statloom.runtime import materialize, shuffle_partition_count


def sort_into_buckets(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort by `bucket` and `sort_cols`. Range partitioning spreads a large bucket across as many tasks as needed."""
    return df.repartitionByRange("bucket", *sort_cols).sortWithinPartitions(
        "bucket", *sort_cols
    )


def split_into_tiles(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield `(batch, tile_bounds)`, where each tile holds up to `max_rows` rows of one bucket.

    The input must be sorted by the `bucket` struct column.
    """
    pending = []
    for input_batch in batches:
        batch = pa.concat_batches([*pending, input_batch])
        bucket_bounds = run_bounds(
            *(
                field.to_numpy(zero_copy_only=False)
                for field in batch["bucket"].flatten()
            )
        )
        counts = -(-np.diff(bucket_bounds) // max_rows)
        starts = np.repeat(bucket_bounds[:-1], counts) + max_rows * concat_ranges(
            np.zeros_like(counts), counts
        )
        pending = [batch[starts[-1] :]]
        if starts[-1]:
            yield batch[: starts[-1]], starts
    yield from ((batch, np.array([0, len(batch)])) for batch in pending)


def pair_tiles(
    tiles: DataFrame, may_match: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return the `(left, right)` content pairs to compare, given tiles `(bucket, summary, content)`.

    Every tile appears once with a null `right` for self-comparison. Two tiles in the same bucket are paired once
    if their summaries satisfy `may_match`. Contents are joined in only after this filter.
    """
    tiles = materialize(tiles.withColumn("tile", F.monotonically_increasing_id()))
    summaries = tiles.select("bucket", "tile", "summary")
    pairs = (
        summaries.toDF("bucket", "left_tile", "left_summary")
        .join(
            summaries.toDF("bucket", "right_tile", "right_summary").hint("merge"),
            "bucket",
        )
        .filter(
            (F.col("left_tile") < F.col("right_tile"))
            & may_match(F.col("left_summary"), F.col("right_summary"))
        )
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            tiles.select("tile", "content").toDF(f"{side}_tile", side).hint("merge"),
            f"{side}_tile",
        )
    self_pairs = tiles.select(F.col("content").alias("left"))
    all_pairs = pairs.select("left", "right").unionByName(
        self_pairs, allowMissingColumns=True
    )
    # Splitting both sides of a skewed join leaves many nearly empty partitions, so coalesce to reduce task overhead.
    return all_pairs.coalesce(2 * shuffle_partition_count(tiles.sparkSession))

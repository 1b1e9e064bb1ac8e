"""Read WARC archives in parallel byte-range splits, validating record boundaries by following the record chain.

A task that starts mid-file cannot distinguish a record from a payload that looks like one, such as a nested archive.
Each task therefore lists candidate records with their successor offsets, and only candidates reachable from the start
of the file are valid. Reachability is computed by pointer jumping: locally within each split, then across splits with
joins that double the hop distance each round. Each split is then read from its first valid record.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

import numpy as np
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.warc_records import Split, parse_record
from statloom.operators.partials import map_rows
from statloom.runtime import materialize, task_count

SPLITS_PER_TASK = 32
_POINTER_SCHEMA = "path string, offset bigint, target bigint"
RECORD_SCHEMA = (
    "path string, offset bigint, record_type string, record_id string, url string, headers map<string, string>, "
    "payload binary"
)


class CorruptArchiveError(ValueError):
    """Raised when the record chain ends before the end of the file."""


def locate(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a URI or local path to an Arrow filesystem and a path within it."""
    return (
        pyarrow.fs.FileSystem.from_uri(path)
        if urlparse(path).scheme
        else (pyarrow.fs.LocalFileSystem(), path)
    )


@contextmanager
def _open_split(path: str, start: int, stop: int) -> Iterator[Split]:
    filesystem, fs_path = locate(path)
    with filesystem.open_input_file(fs_path) as file:
        yield Split.load(file, start, stop)


def find_chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset on each candidate's chain that is not in `offsets`, which must be sorted."""
    next_indices = np.minimum(offsets.searchsorted(successors), len(offsets) - 1)
    tail_indices = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    while not np.array_equal(jumped := tail_indices[tail_indices], tail_indices):
        tail_indices = jumped
    return successors[tail_indices]


def find_reachable_offsets(
    starts: DataFrame, pointers: DataFrame, max_hops: int
) -> DataFrame:
    """Find every `(path, offset)` within `max_hops` of `starts`, following `(path, offset, target)` pointers.

    After round k, the first 2^k offsets of each chain are known and each pointer skips 2^k hops.
    """
    join_keys, reachable = ["path", "offset"], starts
    for rounds_left in reversed(range(max_hops.bit_length())):
        next_offsets = reachable.join(pointers.hint("merge"), join_keys).select(
            "path", "target"
        )
        reachable = materialize(reachable.union(next_offsets))
        if rounds_left:
            doubled = pointers.toDF("path", "origin", "offset").join(
                pointers.hint("merge"), join_keys
            )
            pointers = materialize(
                doubled.select("path", F.col("origin").alias("offset"), "target")
            )
    return reachable


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files at `path` into a DataFrame with schema `RECORD_SCHEMA`.

    Compressed files must have one gzip member per record. An empty file or directory yields no records. A corrupt or
    truncated file fails the read if `strict` is set; otherwise, the records before the corruption are returned.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = materialize(
        reader.load(path)
        .selectExpr("_metadata.file_path as path", "length")
        .filter("length > 0")
    )
    total_bytes, max_file_bytes = (
        size or 1 for size in files.agg(F.sum("length"), F.max("length")).first()
    )
    num_tasks = task_count(spark, total_bytes, SPLITS_PER_TASK * split_bytes)

    def list_candidates(splits: Iterator[dict]) -> Iterator[tuple]:
        for row in splits:
            with _open_split(
                row["path"], row["start"], row["start"] + split_bytes
            ) as split:
                offsets, successors = (
                    np.array(list(split.candidates()), np.int64).reshape(-1, 2).T
                )
            yield row["path"], offsets, find_chain_exits(offsets, successors)

    def read_records(first_offsets: Iterator[dict]) -> Iterator[tuple]:
        for row in first_offsets:
            offset = row["offset"]
            stop = (row["split"] + 1) * split_bytes
            with _open_split(row["path"], offset, stop) as split:
                stop = min(stop, split.file.size())
                while offset < stop and (result := split.record(offset)):
                    headers, payload = parse_record(result[0])
                    header_values = (
                        headers.get(name)
                        for name in ("warc-type", "warc-record-id", "warc-target-uri")
                    )
                    yield row["path"], offset, *header_values, headers, payload
                    offset = result[1]
            if strict and offset < stop:
                raise CorruptArchiveError(
                    f"{row['path']} has no record at byte {offset}"
                )

    # The last split of a file has no successor, so its candidates are not needed.
    splits = files.withColumn(
        "start", F.explode(F.expr(f"sequence(0, length - 1, {split_bytes}L)"))
    )
    splits = splits.filter(F.col("start") + split_bytes < F.col("length")).repartition(
        num_tasks
    )
    pointers = materialize(
        map_rows(splits, list_candidates, _POINTER_SCHEMA, columnar=True)
    )
    starts = files.select("path", F.lit(0).cast("bigint").alias("offset"))
    entry_points = starts.union(pointers.select("path", "target")).distinct()
    pointers = materialize(
        pointers.join(entry_points.hint("merge"), ["path", "offset"], "left_semi")
    )
    reachable = find_reachable_offsets(
        starts, pointers, (max_file_bytes - 1) // split_bytes
    )
    by_split = reachable.groupBy(
        "path", F.expr(f"offset div {split_bytes}").alias("split")
    )
    first_offsets = by_split.agg(F.min("offset").alias("offset"))
    return map_rows(first_offsets.repartition(num_tasks), read_records, RECORD_SCHEMA)

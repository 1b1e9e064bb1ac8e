"""Spark runtime utilities: shared storage, reliable checkpoints, task sizing and size-checked data transfers."""

from __future__ import annotations

import io
import math
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from functools import lru_cache, reduce
from importlib import resources
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 4
# Maximum payload to capture in a closure, well below the 1 MB threshold at which Spark writes a closure to a file.
CLOSURE_BYTES = 1 << 18

Result = TypeVar("Result")

_contexts_with_package = weakref.WeakSet()
_ship_package_lock = threading.Lock()


class SizeLimitError(ValueError):
    """Raised when data that must fit in a single process exceeds its size limit."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit reaches its iteration limit without converging."""


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's shared directory, on storage that survives executor loss.

    The directory is under `spark.checkpoint.dir`. If that is unset, it falls back to the warehouse directory, which
    must not be a local path when running on a cluster.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
            if (
                checkpoint_dir.startswith(("file:", "/"))
                and sc.master.split("[")[0] != "local"
            ):
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory and truncate its lineage, so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def release_shuffles(df: DataFrame) -> None:
    """Delete a computed DataFrame's shuffle files, which would otherwise remain until garbage collection."""
    df.rdd.cleanShuffleDependencies(blocking=True)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and delete its shuffle files. Intended for results much smaller than their shuffle data."""
    checkpointed = materialize(df)
    release_shuffles(df)
    return checkpointed


@contextmanager
def broadcasting(
    spark: SparkSession, parts: list[bytes]
) -> Iterator[Callable[[], list[bytes]]]:
    """Yield a function that tasks call to get `parts`. Large payloads use a broadcast that is destroyed on exit.

    Spark broadcasts large closures automatically, but keeps their files on disk until the application ends.
    """
    if sum(map(len, parts)) <= CLOSURE_BYTES:
        yield lambda: parts
        return
    broadcast = spark.sparkContext.broadcast(parts)
    try:
        yield lambda: broadcast.value
    finally:
        broadcast.destroy()


def parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return an explicit partition count for small, compute-heavy data that AQE would otherwise coalesce."""
    return max(parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def task_count(spark: SparkSession, total_work: float, work_per_task: float) -> int:
    """Return the number of tasks needed to use every core without exceeding `work_per_task`."""
    return max(parallelism(spark), math.ceil(total_work / work_per_task))


def split_by_size(sizes: Sequence[float], max_size: float) -> list[slice]:
    """Split items into contiguous slices of roughly equal total size, with `max_size` as a soft limit."""
    sizes = np.array(sizes, float)
    chunk_ids = (
        (sizes.cumsum() - sizes / 2)
        * math.ceil(sizes.sum() / max_size)
        // (sizes.sum() + 1)
    )
    starts = np.unique(chunk_ids, return_index=True)[1].tolist()
    return [slice(*bounds) for bounds in zip(starts, [*starts[1:], len(sizes)])]


def spread(df: DataFrame) -> DataFrame:
    """Repartition a compute-heavy scan to use every core, unless it is streaming or has enough partitions."""
    n_cores = parallelism(df.sparkSession)
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= n_cores
        else df.repartition(n_cores)
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps as concurrent Spark jobs, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising `SizeLimitError` if it has more than `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(f"more than {limit} {description}")
    return rows


@lru_cache(maxsize=256)
def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def arrow_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples to an Arrow record batch. NaN becomes null, including inside arrays."""
    columns = [
        pa.array([row[i] for row in rows], field.type, from_pandas=True)
        for i, field in enumerate(schema)
    ]
    return pa.record_batch(columns, schema=schema)


def local_frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Convert a small list of tuples to a DataFrame that Spark can scan without starting a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_batches([arrow_batch(list(rows), arrow_schema(schema))]), schema
    )


def retain_freed_memory() -> None:
    """Raise glibc's trim threshold so that freed memory is reused. glibc returns freed memory to the OS once it exceeds
    twice the largest block freed so far. Freeing one large block up front avoids repeated page faults on NumPy
    temporaries, which can halve task time. Arrow is set to the same allocator, so a worker keeps one pool, not two.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    np.empty(30 << 20, np.uint8)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application."""
    with _ship_package_lock:
        if spark.sparkContext not in _contexts_with_package:
            path = new_shared_path(spark, __package__) + ".zip"
            filesystem, jvm_path = hadoop_path(spark, path)
            with closing(filesystem.create(jvm_path, False)) as stream:
                stream.write(_build_package_archive())
            spark.sparkContext.addPyFile(path)
            _contexts_with_package.add(spark.sparkContext)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    pending_dirs = [(__package__, resources.files(__package__))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while pending_dirs:
            prefix, directory = pending_dirs.pop()
            for entry in directory.iterdir():
                if entry.is_dir():
                    pending_dirs.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    return buffer.getvalue()

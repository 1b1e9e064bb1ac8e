"""Streaming file sources and idempotent micro-batch sinks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from statloom.runtime import local_frame, parallelism
from statloom.sources.store import ResultStore
from statloom.sources.tables import SCHEMAS, read_table

# Limits for splitting a backlog of files into micro-batches.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def stream_table(store: ResultStore, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema.

    A directory is streamed in place: each run processes the files added since the previous run. A single-file table
    cannot grow, so it is replayed from a copy repartitioned into several files. Resuming after the source file has
    been replaced raises `InputChangedError`.
    """
    df = read_table(store.spark, data_dir, name)
    path = f"{data_dir}/{name}.parquet"
    files = df.inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        num_partitions = MIN_BATCHES * parallelism(store.spark)
        store.tied_to(data_dir, name)
        files = store.ensure(
            f"replayed_{name}", lambda: df.repartition(num_partitions)
        ).inputFiles()
        path = store.locate(f"replayed_{name}")
    batch_size = min(MAX_FILES_PER_BATCH, math.ceil(len(files) / MIN_BATCHES))
    return (
        store.spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max(batch_size, 1))
        .parquet(path)
    )


def process_available_batches(
    stream: DataFrame,
    store: ResultStore,
    name: str,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Process all available micro-batches, resuming from the store's checkpoint, then stop."""
    writer = stream.writeStream.option(
        "checkpointLocation", f"{store.root}/checkpoints/{name}"
    )
    writer.foreachBatch(handler).trigger(availableNow=True).start().awaitTermination()


class BatchTable:
    """An idempotent sink with one partition per micro-batch. A batch replayed after a restart replaces its partition.

    Partitions are either increments, which are read together, or snapshots, of which only the latest is read.
    """

    def __init__(self, store: ResultStore, name: str, schema: str):
        self.store = store
        self.name = name
        self.schema = schema

    def put(self, batch_id: int, df: DataFrame) -> DataFrame:
        return self.store.write(f"{self.name}/{batch_id:08d}", df)

    def increments(self) -> DataFrame:
        return self._read(list(self._folders(math.inf)))

    def snapshot(self, before: float = math.inf) -> DataFrame:
        """Return the latest snapshot with a batch ID less than `before`."""
        latest_path = next(self._folders(before), None)
        return self._read([latest_path] if latest_path else [])

    def _folders(self, before: float) -> Iterator[str]:
        batch_dirs = sorted(
            (entry for entry in self.store.children(self.name) if entry.isdigit()),
            reverse=True,
        )
        return filter(
            None,
            (
                self.store.locate(f"{self.name}/{entry}")
                for entry in batch_dirs
                if int(entry) < before
            ),
        )

    def _read(self, paths: list[str]) -> DataFrame:
        spark = self.store.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else local_frame(spark, [], self.schema)
        )

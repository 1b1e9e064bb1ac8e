"""Versioned storage for job outputs."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.runtime import run_concurrently, hadoop_path, new_shared_path
from statloom.sources.csv import read_csv, write_csv

logger = logging.getLogger(__name__)

_VERSION_PATTERN = re.compile(r"v(\d+)")
_PUBLISHED = "_PUBLISHED"
_INPUTS = "_inputs"


class InputChangedError(ValueError):
    """Raised when the input files have changed since the output directory was written."""


class ResultStore:
    """Versioned result tables under one root directory, on any Hadoop-compatible file system.

    Each write goes to a new `<root>/<name>/v<number>` and is marked as published on completion. Readers use the latest
    published version, so a rerun replaces a result atomically and a crash leaves the previous version current. Nothing
    is ever deleted. `root` defaults to a new directory under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_shared_path(spark, "results")

    def tied_to(self, data_dir: str, *tables: str) -> ResultStore:
        """Verify that the input tables are unchanged, so stored results are safe to reuse, and return this store.

        The first call records a fingerprint of each table's file names, sizes and modification times. Later calls
        raise `InputChangedError` if it differs.
        """
        for table in tables:
            files_df = self.spark.read.load(
                f"{data_dir}/{table}.parquet", "binaryFile", recursiveFileLookup=True
            )
            name = F.substring_index("path", f"/{table}.parquet", -1)
            digest = (
                files_df.agg(
                    F.hex(F.bit_xor(F.xxhash64(name, "length", "modificationTime")))
                ).first()[0]
                or "empty"
            )
            if set(self.children(f"{_INPUTS}/{table}")) - {digest}:
                raise InputChangedError(
                    f"{table} has changed since {self.root} was written; use a new output folder"
                )
            filesystem, marker = hadoop_path(
                self.spark, f"{self.root}/{_INPUTS}/{table}/{digest}"
            )
            filesystem.mkdirs(marker)
        return self

    def locate(self, name: str) -> str | None:
        """Return the path of a result's latest published version, or None if there is none."""
        for version in sorted(self._versions(name), reverse=True):
            filesystem, marker = hadoop_path(
                self.spark, f"{self._folder(name, version)}/{_PUBLISHED}"
            )
            if filesystem.exists(marker):
                return self._folder(name, version)
        return None

    def require(self, name: str) -> str:
        """Return the path from `locate`, raising `FileNotFoundError` if the result is missing."""
        path = self.locate(name)
        if path is None:
            raise FileNotFoundError(f"no result named {name} under {self.root}")
        return path

    def has(self, name: str) -> bool:
        return self.locate(name) is not None

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.require(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a Parquet table and read it back, so downstream steps do not recompute it."""
        return self.spark.read.schema(df.schema).parquet(
            self._publish(name, df.write.parquet)
        )

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Compute and `write` several independent tables concurrently."""
        tasks = [
            lambda name=name: self.write(name, builders[name]()) for name in builders
        ]
        return dict(zip(builders, run_concurrently(self.spark, tasks)))

    def ensure(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, computing and publishing it first if it is missing. See `tied_to`."""
        return self.read(name) if self.has(name) else self.write(name, compute())

    def read_csv(self, name: str, schema: str) -> DataFrame:
        return read_csv(self.spark, self.require(name), schema)

    def write_csv(self, name: str, df: DataFrame, row_id: str) -> None:
        self._publish(name, lambda path: write_csv(df, path, row_id))

    def children(self, name: str) -> list[str]:
        """List the names of the entries directly under `<root>/<name>`."""
        filesystem, path = hadoop_path(self.spark, f"{self.root}/{name}")
        if not filesystem.exists(path):
            return []
        return [status.getPath().getName() for status in filesystem.listStatus(path)]

    def _versions(self, name: str) -> list[int]:
        return [
            int(match[1])
            for match in map(_VERSION_PATTERN.fullmatch, self.children(name))
            if match
        ]

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:04d}"

    def _publish(self, name: str, write: Callable[[str], None]) -> str:
        path = self._folder(name, max(self._versions(name), default=0) + 1)
        write(path)
        filesystem, marker = hadoop_path(self.spark, f"{path}/{_PUBLISHED}")
        filesystem.create(marker, False).close()
        logger.info("published %s", path)
        return path

"""Array views of text columns for vectorized document processing in bounded memory."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from statloom.runtime import arrow_schema, retain_freed_memory, ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Approximate amount of text a task processes at a time. Longer documents are never split.
SLICE_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the whitespace bytes that delimit words in `WORD_PATTERN`."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to bounds: each item's start offset, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Expand group bounds into one group index per item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return (
        column.flatten().to_numpy(zero_copy_only=False),
        column.value_lengths().to_numpy(),
    )


@dataclass(frozen=True)
class TextArray:
    """Byte strings in a contiguous buffer, where string `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextArray:
        """Build a `TextArray` from a string or binary column, treating nulls as empty strings."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        if not len(array):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.bounds, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.array(
            [
                np.count_nonzero(mask[a:b])
                for a, b in itertools.pairwise(self.bounds.tolist())
            ],
            np.int64,
        )

    def keep(self, mask: np.ndarray) -> TextArray:
        """Filter each text to the bytes selected by `mask`."""
        return TextArray(self.data[mask], lengths_to_bounds(self.count(mask)))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of maximal runs of True in `mask`, split at text boundaries."""
        is_boundary = np.zeros(len(mask) + 1, bool)
        is_boundary[self.bounds] = True
        is_boundary[1:-1] |= mask[1:] != mask[:-1]
        return (
            np.flatnonzero(is_boundary[:-1] & mask),
            np.flatnonzero(is_boundary[1:] & mask) + 1,
        )

    def split(self, is_separator: np.ndarray) -> tuple[TextArray, np.ndarray]:
        """Split on separator bytes, returning the non-empty parts and the bounds that group them by text."""
        starts, stops = self.runs(~is_separator)
        return TextArray(
            self.data[~is_separator], lengths_to_bounds(stops - starts)
        ), starts.searchsorted(self.bounds)

    def words(self) -> tuple[TextArray, np.ndarray]:
        return self.split(is_space(self.data))


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into row slices of about `size` bytes each."""
    bounds = run_bounds(TextArray.of(texts).bounds[:-1] // size)
    return itertools.starmap(slice, itertools.pairwise(bounds.tolist()))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from columns given as Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and set a small Arrow batch size, unless the session already sets one.
    The executor and its worker each buffer a few batches at a time, outside Spark's memory accounting.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_columns(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each partition's batches. It must yield one sequence of columns per output batch."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        retain_freed_memory()
        yield from (
            to_record_batch(columns, output_schema)
            for columns in transform(filter(len, batches))
        )

    return df.mapInArrow(map_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Compute output columns by applying `func` to row slices holding about `size` bytes of `column`."""

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (
            func(batch[rows])
            for batch in batches
            for rows in iter_slices(batch[column], size)
        )

    return map_columns(df, transform, schema)

"""Arrow adapters for NumPy code in tasks, and aggregation of array-valued partial results.

Spark has no aggregate that sums matrices with map-side combining. `aggregate_partials` builds one from a map, a
shuffle by key and a merge, with partial results serialised in a binary column.
"""

from __future__ import annotations

import io
import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from statloom.functions.arrays import matrix_to_arrow
from statloom.runtime import (
    SizeLimitError,
    arrow_batch,
    arrow_schema,
    parallelism,
    retain_freed_memory,
    ship_package,
)

BATCH_BYTES = 8 << 20
# A task flushes its partial results once they use this much memory.
COMBINE_BYTES = 64 << 20
# Approximate maximum number of partial results that a task merges per key.
FAN_IN = 64
# Minimum sizes at which compressing an array and dictionary-encoding a matrix are worth the overhead.
MIN_COMPRESS_BYTES = 1 << 10
DICTIONARY_BYTES = 1 << 16


def pack(value: Any) -> bytes:
    return pickle.dumps(value, protocol=5)


def pack_tightly(value: Any) -> bytes:
    """Serialise a value like `pack`, with lossless compression of the arrays it contains."""
    buffer = io.BytesIO()
    _CompressingPickler(buffer, protocol=5).dump(value)
    return buffer.getvalue()


class _CompressingPickler(pickle.Pickler):
    def reducer_override(self, value: Any) -> Any:
        if (
            type(value) is not np.ndarray
            or value.dtype.hasobject
            or value.nbytes < MIN_COMPRESS_BYTES
        ):
            return NotImplemented
        if (
            value.ndim == 2
            and value.dtype == float
            and value.nbytes >= DICTIONARY_BYTES
        ):
            encoded = pa.array(value.T.ravel().view(np.uint64)).dictionary_encode()
            if 4 * len(encoded.dictionary) < value.size:
                codes = downcast_counts(encoded.indices.to_numpy()).reshape(
                    value.T.shape
                )
                return _decode_dictionary, (
                    encoded.dictionary.to_numpy().view(float),
                    codes,
                )
        # Byte shuffle: bytes of equal significance tend to be similar, so grouping them improves compression.
        byte_planes = value.ravel().view(np.uint8).reshape(-1, value.itemsize).T.ravel()
        return _inflate, (
            pa.compress(byte_planes, "zstd", asbytes=True),
            value.dtype,
            value.shape,
        )


def _decode_dictionary(values: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return values.take(np.ascontiguousarray(codes.T))


def _inflate(data: bytes, dtype: np.dtype, shape: tuple) -> np.ndarray:
    array = np.empty(shape, dtype)
    byte_planes = np.frombuffer(
        pa.decompress(data, array.nbytes, "zstd"), np.uint8
    ).reshape(dtype.itemsize, -1)
    for offset, plane in enumerate(byte_planes):
        array.ravel().view(np.uint8)[offset :: dtype.itemsize] = plane
    return array


def unpack(data: bytes) -> Any:
    """Deserialise a value packed earlier in the same job. This uses pickle, so never call it on input data."""
    return pickle.loads(data)


def add(left: Any, right: Any) -> Any:
    """Add two numbers or arrays, or two equally shaped tuples or lists of them, element-wise."""
    if isinstance(left, (tuple, list)):
        return tuple(add(a, b) for a, b in zip(left, right, strict=True))
    if isinstance(left, np.ndarray) and left.dtype.kind == "u":
        return downcast_counts(np.add(left, right, dtype=np.uint64))
    return left + right


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast integer counts to the smallest dtype that fits, to reduce shuffle size. `add` upcasts them as needed."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _size(value: Any) -> int:
    if isinstance(value, (tuple, list)):
        return sum(map(_size, value))
    return (
        len(value) if isinstance(value, (bytes, str)) else getattr(value, "nbytes", 32)
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
    columnar: bool,
) -> DataFrame:
    """Apply `transform` to each partition's Arrow batches and return the tuples it yields as a DataFrame.

    Each tuple is one row. With `columnar`, each tuple holds multiple rows: its arrays become columns (a matrix becomes
    an array column) and its other values are repeated for every row. NaN becomes null.
    """
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        retain_freed_memory()
        to_batch = _columns_to_batch if columnar else arrow_batch
        buffer, buffered_bytes = [], 0
        for item in transform(batches):
            buffer.append(item)
            buffered_bytes += _size(item)
            if buffered_bytes >= BATCH_BYTES:
                yield to_batch(buffer, output_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield to_batch(buffer, output_schema)

    return df.mapInArrow(process_partition, schema)


def _columns_to_batch(items: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    lengths = [
        next(len(value) for value in item if isinstance(value, np.ndarray))
        for item in items
    ]
    columns = []
    for values, field in zip(zip(*items), schema, strict=True):
        if isinstance(values[0], pa.Array):
            column = pa.concat_arrays(values)
        elif not isinstance(values[0], np.ndarray):
            column = pa.array(values, field.type, from_pandas=True).take(
                np.repeat(np.arange(len(items)), lengths)
            )
        elif values[0].ndim == 2:
            column = pa.concat_arrays([matrix_to_arrow(value) for value in values])
        else:
            column = pa.array(np.concatenate(values), from_pandas=True)
        columns.append(column.cast(field.type))
    return pa.record_batch(columns, schema=schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        # Python objects use several times the memory of Arrow values, so convert each batch in chunks.
        chunk_size = min(64, max(1, len(batch) * BATCH_BYTES // max(batch.nbytes, 1)))
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str,
    columnar: bool = False,
) -> DataFrame:
    """Like `map_batches`, but pass rows as dicts. Intended for large rows, such as images or packed point arrays."""
    return map_batches(
        df, lambda batches: transform(iter_rows(batches)), schema, columnar
    )


def map_models(
    spark: SparkSession, func: Callable[[Any], Any], items: Sequence
) -> list:
    """Apply `func` to a few model-sized items in parallel on the executors, returning results in input order."""

    def process_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        return ((row["id"], pack(func(items[row["id"]]))) for row in rows)

    indices_df = spark.range(len(items)).repartition(parallelism(spark))
    results = (
        map_rows(indices_df, process_partition, "item int, result binary")
        .toArrow()
        .sort_by("item")
    )
    return list(map(unpack, results["result"].to_pylist()))


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: float = math.inf
) -> Iterator[tuple[int, pa.Table]]:
    """Yield one table per key from batches sorted by the integer column `key`. Raise if one exceeds `max_rows`."""

    def iter_key_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            boundaries = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for start, stop in itertools.pairwise(boundaries):
                yield int(keys[start]), batch.slice(start, stop - start)

    def concat_group(
        value: int, group: Iterator[tuple[int, pa.RecordBatch]]
    ) -> pa.Table:
        group_batches, num_rows = [], 0
        for _, batch in group:
            group_batches.append(batch)
            if (num_rows := num_rows + len(batch)) > max_rows:
                raise SizeLimitError(f"{key} {value} has more than {max_rows} rows")
        return pa.Table.from_batches(group_batches)

    for value, group in itertools.groupby(
        iter_key_slices(), lambda key_slice: key_slice[0]
    ):
        yield value, concat_group(value, group)


def aggregate_partials(
    df: DataFrame,
    emit: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[tuple, Any]]],
    key_schema: str,
    merge: Callable[[Any, Any], Any] = add,
    sources: int = FAN_IN,
    finalize: Callable[[Iterator[tuple[list, Any]]], Iterator[tuple[list, Any]]] = iter,
) -> DataFrame:
    """Merge the `(key, partial result)` pairs that `emit` yields into one serialised `total` per key.

    `key_schema` is the DDL schema of the key columns. Partial results are combined within each task, then merged by
    tree aggregation with fan-in `FAN_IN` and `sources` leaves. Set `sources` to roughly the number of tasks that emit
    results, and to 1 only if no key is emitted twice. The last stage applies `finalize` to its `(key, total)` pairs.
    """
    group_cols = [*arrow_schema(key_schema).names, "salt"]
    salted_schema = f"{key_schema}, salt int, total binary"

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, Any]]:
        salt, totals, buffered_bytes = TaskContext.get().partitionId(), {}, 0
        for key, partial in emit(batches):
            buffered_bytes -= _size(totals.get(key, ()))
            totals[key] = merge(totals[key], partial) if key in totals else partial
            buffered_bytes += _size(totals[key])
            if buffered_bytes >= COMBINE_BYTES:
                yield from (([*key, salt], total) for key, total in totals.items())
                totals, buffered_bytes = {}, 0
        yield from (([*key, salt], total) for key, total in totals.items())

    def merge_sorted_partials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, Any]]:
        for key, group in itertools.groupby(
            iter_rows(batches), lambda row: [row[name] for name in group_cols]
        ):
            yield key, reduce(merge, (unpack(row["total"]) for row in group))

    def build_stage(
        input_df: DataFrame, aggregate: Callable, num_salts: int
    ) -> DataFrame:
        postprocess, serialize = (
            (finalize, pack) if num_salts == 1 else (iter, pack_tightly)
        )

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            return (
                (*key, serialize(total))
                for key, total in postprocess(aggregate(batches))
            )

        return map_batches(input_df, process_partition, salted_schema, columnar=False)

    totals_df, num_salts = build_stage(df, combine, sources), sources
    while num_salts > 1:
        num_tasks = max(parallelism(df.sparkSession), math.ceil(num_salts / 4))
        num_salts = math.ceil(num_salts / FAN_IN)
        shuffled_df = totals_df.withColumn(
            "salt", totals_df["salt"] % num_salts
        ).repartition(num_tasks, *group_cols)
        totals_df = build_stage(
            shuffled_df.sortWithinPartitions(*group_cols),
            merge_sorted_partials,
            num_salts,
        )
    return totals_df.drop("salt")

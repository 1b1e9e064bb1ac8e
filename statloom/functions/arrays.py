"""Expressions on `array<double>` columns, and Arrow/NumPy conversions for use inside tasks."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from one constant-folded JSON string, far cheaper to plan than a node per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def double_array(values: Iterable[float]) -> Column:
    return literal_array(map(float, values), "double")


def all_finite(values: Column) -> Column:
    """Check that a non-empty array has no null, NaN or infinite elements.

    Unlike `forall`, this supports codegen. It relies on NaN sorting above infinity and on a null element making
    `array_contains` return null.
    """
    return F.coalesce(
        (F.array_max(values) < math.inf) & ~F.array_contains(values, -math.inf),
        F.lit(False),
    )


def select_elements(col_name: str, indices: Sequence[int]) -> Column:
    """Select the elements of the array column `col_name` at the given zero-based indices."""
    return F.expr(
        f"cast(array({', '.join(f'`{col_name}`[{int(index)}]' for index in indices)}) as array<double>)"
    )


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    return total(F.zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: Column, right: Column) -> Column:
    return total(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def z_scores(values: Column, mean: Sequence[float], sd: Sequence[float]) -> Column:
    """Compute (x - mean) / sd element-wise, returning 0 where sd is 0."""
    centred = F.zip_with(values, double_array(mean), lambda x, centre: x - centre)
    return F.zip_with(
        centred,
        double_array(sd),
        lambda x, scale: F.when(scale > 0, x / scale).otherwise(0.0),
    )


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))

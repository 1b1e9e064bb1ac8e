"""Turning raw rows and columns into categories, codes and samples."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.arrays import all_finite
from statloom.functions.text import quoted, sql_case, sql_literal
from statloom.runtime import collect_bounded

MAX_LEVELS = 10_000


def lookup(
    column: str, table: Mapping, default: str | int | Sequence | None = None
) -> Column:
    """`table[column]` for a small mapping, and `default` for a null or unlisted value."""
    return F.expr(
        sql_case(
            quoted(column), table, "null" if default is None else sql_literal(default)
        )
    )


@dataclass(frozen=True)
class Codes:
    """Recode a column: every listed code has a level, several may share one, and the others have none."""

    names: Mapping[int, str]

    @property
    def levels(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(self.names.values()))

    def apply(self, column: str) -> Column:
        return lookup(column, self.names)


@dataclass(frozen=True)
class Bins:
    """Cut a number at rising `edges` into one level more than there are edges. `closed` is a bin's closed side."""

    edges: tuple[float, ...]
    levels: tuple[str, ...]
    closed: str = "right"

    def __post_init__(self) -> None:
        if len(self.levels) != len(self.edges) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError("bins need rising edges and one more level than edges")
        if self.closed not in ("left", "right"):
            raise ValueError("closed must be 'left' or 'right'")

    def apply(self, column: str) -> Column:
        raw = quoted(column)
        within = "<=" if self.closed == "right" else "<"
        *names, last = map(sql_literal, self.levels)
        tests = (f"{raw} {within} {float(edge)!r}D" for edge in self.edges)
        branches = " ".join(
            f"when {test} then {name}" for test, name in zip(tests, names)
        )
        return F.expr(
            f"case when {raw} is null or isnan({raw}) then null {branches} else {last} end"
        )


def categorize(frame: DataFrame, rules: Mapping[str, Codes | Bins]) -> DataFrame:
    """Replace each named column by its level. All rules see the raw values, so one never feeds another."""
    return frame.withColumns({name: rule.apply(name) for name, rule in rules.items()})


def level_codes(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`(node, level, code, cardinality, n)` for the levels that occur, numbered from 1 in code point order."""
    counts = (
        frame.unpivot([], list(columns), "node", "level")
        .dropna()
        .groupBy("node", "level")
        .count()
    )
    node = Window.partitionBy("node")
    return counts.select(
        "node",
        "level",
        F.row_number().over(node.orderBy("level")).alias("code"),
        F.count("*").over(node).cast("int").alias("cardinality"),
        F.col("count").alias("n"),
    )


def encode_levels(
    frame: DataFrame, columns: Sequence[str], codes: DataFrame
) -> DataFrame:
    """Replace the levels in `columns` by their codes from `level_codes`. Nulls stay."""
    tables = {name: {} for name in columns}
    for row in collect_bounded(
        codes.filter(F.col("node").isin(*columns)), MAX_LEVELS, "levels to encode"
    ):
        tables[row.node][row.level] = row.code
    return frame.withColumns(
        {name: lookup(name, table).cast("int") for name, table in tables.items()}
    )


def deduplicate_by_key(frame: DataFrame, key: str) -> DataFrame:
    """One row per integer `key`, of a batch or a stream.

    Unlike a batch, a stream is not deduplicated before its shuffle. Thinning each Arrow batch first keeps a key that
    is repeated many times from flooding one partition of the state store.
    """

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(np.unique(batch[key], return_index=True)[1]) for batch in batches
        )

    return (
        frame.mapInArrow(thin, frame.schema) if frame.isStreaming else frame
    ).dropDuplicates([key])


def assemble_samples(
    table: DataFrame, row_id: str, target: str, positive: str
) -> tuple[DataFrame, list[str]]:
    """A table with one numeric column per feature as `(sample_id, positive, features)`, and the features' names.

    Rows with a null target or with a feature that is not a finite number are left out.
    """
    names = [name for name in table.columns if name not in (row_id, target)]
    samples = table.select(
        F.col(quoted(row_id)).cast("long").alias("sample_id"),
        (F.col(quoted(target)) == positive).alias("positive"),
        F.expr(
            f"array({', '.join(f'try_cast({quoted(name)} as double)' for name in names)}) as features"
        ),
    )
    return (
        samples.filter(F.col("positive").isNotNull() & all_finite(F.col("features"))),
        names,
    )

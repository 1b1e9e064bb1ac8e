"""Network variables and their integer encodings for efficient grouping and joins in Spark.

* A *subset* of nodes is a bitmask with bit i set for node i. Nodes are in alphabetical order.
* A *key* assigns levels to some nodes. It has one bit field per node, holding the 1-based level code, or 0 if the node
  is missing or marginalized out. Projecting a key onto a subset is a single bitwise AND.
* A *cell* is a key that assigns a level to every node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.text import quoted, sql_case, sql_literal
from statloom.runtime import SizeLimitError

# Structure search, imputation and inference enumerate cells or keys, so they reject domains with more keys than this.
MAX_ENUMERATED_KEYS = 1 << 24


class Domain:
    """Categorical variables and their declared levels, both sorted by code point."""

    def __init__(self, levels: Mapping[str, Sequence[str]]):
        self.nodes = tuple(sorted(levels))
        self.levels = {node: tuple(sorted(levels[node])) for node in self.nodes}
        self.sizes = tuple(len(self.levels[node]) for node in self.nodes)
        self.field_bits = max(self.sizes).bit_length()
        self.everything = (1 << len(self.nodes)) - 1
        self.cells = math.prod(self.sizes)
        self.keys = math.prod(size + 1 for size in self.sizes)
        if self.field_bits * len(self.nodes) > 63:
            raise SizeLimitError("too many nodes and levels for a 64-bit key")

    def require_enumerable(self) -> None:
        if self.keys > MAX_ENUMERATED_KEYS:
            raise SizeLimitError(
                f"{self.keys} combinations of levels are too many to enumerate"
            )

    def subset(self, nodes: Iterable[str]) -> int:
        return sum(1 << self.nodes.index(node) for node in set(nodes))

    def members(self, subset: int) -> list[str]:
        return [node for i, node in enumerate(self.nodes) if subset >> i & 1]

    def field_mask(self, subset: int) -> int:
        """Return the bitmask that projects a key onto `subset`."""
        node_mask = (1 << self.field_bits) - 1
        return sum(
            node_mask << self.field_bits * i
            for i in range(len(self.nodes))
            if subset >> i & 1
        )

    def decode(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys into a matrix of level codes with one column per node."""
        return (keys[..., None] >> self.field_bits * np.arange(len(self.nodes))) & (
            (1 << self.field_bits) - 1
        )

    def encode(self, codes: np.ndarray) -> np.ndarray:
        return (
            codes.astype(np.int64) << self.field_bits * np.arange(len(self.nodes))
        ).sum(axis=-1)

    def row_key(self) -> Column:
        """Encode a row with one level column per node as a key. Nulls and undeclared levels count as missing."""
        fields = (
            sql_case(
                quoted(node),
                {
                    level: code << self.field_bits * i
                    for code, level in enumerate(levels, 1)
                },
                "0L",
            )
            for i, (node, levels) in enumerate(self.levels.items())
        )
        return F.expr(" + ".join(fields))

    def names(self) -> Column:
        return F.expr(sql_literal(self.nodes))

    def index_of(self, node: Column) -> Column:
        """Return the index of a node name, or null if the name is unknown."""
        return F.nullif(F.array_position(self.names(), node) - 1, F.lit(-1)).cast("int")

    def name_of(self, index: Column | str) -> Column:
        return F.get(self.names(), index)

    def level_of(self, key_col: str, node: str) -> Column:
        """Return the level of `node` encoded in `key_col`, or null if it is unassigned."""
        return F.expr(
            sql_case(
                self._field(key_col, self.nodes.index(node)),
                dict(enumerate(self.levels[node], 1)),
            )
        )

    def subset_of(self, key_col: str) -> Column:
        """Return the subset of nodes that have a level assigned in `key_col`."""
        return F.expr(
            " + ".join(
                f"if({self._field(key_col, i)} > 0, {1 << i}L, 0L)"
                for i in range(len(self.nodes))
            )
        )

    def field_mask_of(self, subset: str) -> Column:
        """Compute `field_mask` for a subset column."""
        terms = (
            f"getbit({subset}, {i}) * {self.field_mask(1 << i)}L"
            for i in range(len(self.nodes))
        )
        return F.expr(" + ".join(terms))

    def combinations_of(self, subset: str) -> Column:
        """Return the number of level combinations for the nodes in a subset column."""
        return F.expr(
            " * ".join(
                f"if(getbit({subset}, {i}) = 1, {size}L, 1L)"
                for i, size in enumerate(self.sizes)
            )
        )

    def keys_of(self, subset: str) -> Column:
        """Return an array of all keys that assign levels to exactly the nodes in a subset column."""
        keys = "array(0L)"
        for i, size in enumerate(self.sizes):
            extended = ", ".join(
                f"k + {code << self.field_bits * i}L" for code in range(1, size + 1)
            )
            keys = f"flatten(transform({keys}, k -> if(getbit({subset}, {i}) = 1, array({extended}), array(k))))"
        return F.expr(keys)

    def _field(self, key_col: str, index: int) -> str:
        return f"(shiftright({key_col}, {self.field_bits * index}) & {(1 << self.field_bits) - 1})"

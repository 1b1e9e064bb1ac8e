"""Exact inference over evidence tables of any size.

Evidence is a bitmask with one bit per declared level, set if that level is excluded. The networks' joint tables are
small and are sent to every task, so scoring needs no shuffle and frequent evidence values do not cause data skew.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.arrays import literal_array
from statloom.functions.special import safe_divide
from statloom.functions.text import quoted, sql_case
from statloom.operators.networks.domain import Domain
from statloom.operators.networks.parameters import joint_cells
from statloom.runtime import SizeLimitError, ship_package, union_all

# Target number of joint table cells per pass over the evidence. Above this, networks are split across multiple passes.
CELLS_PER_PASS = 2_000_000
# The joint tables of all networks are held in driver memory; this caps them at 256 MB.
MAX_CELLS = 32_000_000


def _level_bits(domain: Domain) -> dict[str, dict[str, int]]:
    if sum(domain.sizes) > 63:
        raise SizeLimitError("too many levels for 64-bit evidence")
    bit_positions = itertools.count()
    return {
        node: {level: 1 << next(bit_positions) for level in domain.levels[node]}
        for node in domain.nodes
    }


def evidence_from_tests(conditions: Column, domain: Domain) -> Column:
    """Encode an array of `(node, op, level)` conditions as evidence, or null if any is invalid. `op` is == or !=."""
    masks = {}
    for node, bits in _level_bits(domain).items():
        for level, bit in bits.items():
            masks[f"{node}\0==\0{level}"] = sum(bits.values()) - bit
            masks[f"{node}\0!=\0{level}"] = bit
    mask_map = F.map_from_arrays(
        literal_array(masks, "string"), literal_array(masks.values(), "bigint")
    )
    sep = F.lit("\0")

    def add_condition(acc: Column, cond: Column) -> Column:
        return acc.bitwiseOR(
            F.try_element_at(
                mask_map, F.concat(cond["node"], sep, cond["op"], sep, cond["level"])
            )
        )

    empty_mask = F.lit(0).cast("long")
    return F.when(conditions.isNull(), empty_mask).otherwise(
        F.aggregate(conditions, empty_mask, add_condition)
    )


def evidence_from_levels(nodes: Iterable[str], domain: Domain) -> Column:
    """Encode a row's level columns as evidence. A null leaves its node unobserved."""
    masks = {
        node: {level: sum(bits.values()) - bit for level, bit in bits.items()}
        for node, bits in _level_bits(domain).items()
    }
    return F.expr(
        " + ".join(sql_case(quoted(node), masks[node], "0L") for node in nodes)
    )


@dataclass(frozen=True)
class _JointMatrices:
    """Joint tables as matrices, indexed by level combinations of the first half of the nodes (rows) and the second
    half (columns). `row_levels` and `column_levels` hold the level bitmask of each combination.
    """

    tables: dict[str, np.ndarray]
    row_levels: np.ndarray
    column_levels: np.ndarray

    def mass(self, net: str, evidence: np.ndarray) -> np.ndarray:
        """Sum the cell probabilities consistent with each evidence mask. Equal masks give exactly equal sums."""
        row_masks, inverse = np.unique(
            evidence & np.bitwise_or.reduce(self.row_levels), return_inverse=True
        )
        col_sums = np.einsum(
            "er,rc->ec",
            (row_masks[:, None] & self.row_levels == 0).astype(float),
            self.tables[net],
        )
        return (col_sums[inverse] * (evidence[:, None] & self.column_levels == 0)).sum(
            axis=1
        )


def _collect_joint_matrices(joint: DataFrame, domain: Domain) -> _JointMatrices:
    bits = [list(levels.values()) for levels in _level_bits(domain).values()]
    halves = bits[: len(bits) // 2], bits[len(bits) // 2 :]
    row_levels, column_levels = (
        np.array([sum(levels) for levels in itertools.product(*half)])
        for half in halves
    )
    tables = {}
    for net, cells in joint.toArrow().to_pandas().groupby("net"):
        table = np.zeros(domain.sizes)
        table[tuple(domain.decode(cells["key"].to_numpy()).T - 1)] = cells["p"]
        tables[net] = table.reshape(len(row_levels), len(column_levels))
    return _JointMatrices(tables, row_levels, column_levels)


class Inference:
    """Exact inference on fitted networks, for batch or streaming queries."""

    def __init__(self, tables: DataFrame, graphs: DataFrame, domain: Domain):
        joint = joint_cells(tables, graphs, domain)
        if (num_cells := graphs.count() * domain.cells) > MAX_CELLS:
            raise SizeLimitError(
                f"the networks have more than {MAX_CELLS} joint cells; query fewer at a time"
            )
        num_passes = max(1, math.ceil(num_cells / CELLS_PER_PASS))
        pass_index = F.pmod(F.hash("net"), F.lit(num_passes))
        self._passes = [
            _collect_joint_matrices(joint.where(pass_index == i), domain)
            for i in range(num_passes)
        ]
        self._bits = _level_bits(domain)

    def answer(self, queries: DataFrame, event: tuple[str, str]) -> DataFrame:
        """Return one row per query and network, replacing `evidence` with `net`, `p_evidence` and `p_event`.

        `p_event` is the probability of `event`, a `(node, level)` pair, given the evidence. It is null for
        zero-probability evidence, and both probabilities are null for null evidence.
        """
        ship_package(queries.sparkSession)
        level_bits = self._bits[event[0]]
        complement_mask = level_bits[event[1]]
        event_mask = sum(level_bits.values()) - level_bits[event[1]]
        return union_all(
            _score_queries(queries, matrices, event_mask, complement_mask)
            for matrices in self._passes
        )


def _score_queries(
    queries: DataFrame, matrices: _JointMatrices, event_mask: int, complement_mask: int
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_null = batch["evidence"].is_null().to_numpy(zero_copy_only=False)
            # Prepend the empty evidence: normalizing by its mass cancels the rounding error in the table's total.
            unique_masks, inverse = np.unique(
                np.append(0, batch["evidence"].fill_null(0)), return_inverse=True
            )
            for net in matrices.tables:
                event_mass = matrices.mass(net, unique_masks | event_mask)
                mass = event_mass + matrices.mass(net, unique_masks | complement_mask)
                out = batch.drop_columns("evidence").append_column(
                    "net", pa.repeat(net, len(batch))
                )
                for name, p in (
                    ("p_evidence", mass / mass[0]),
                    ("p_event", safe_divide(event_mass, mass)),
                ):
                    out = out.append_column(
                        name,
                        pa.array(
                            p[inverse[1:]], mask=is_null | np.isnan(p)[inverse[1:]]
                        ),
                    )
                yield out

    passthrough_ddl = queries.drop("evidence").schema.toDDL()
    return queries.mapInArrow(
        score_batches,
        f"{passthrough_ddl}, net string, p_evidence double, p_event double",
    )

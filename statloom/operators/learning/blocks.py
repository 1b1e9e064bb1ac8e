"""Per-task blocks of a sample matrix, and the interface for models that are fitted block by block."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa

from statloom.functions.arrays import as_matrix
from statloom.operators.learning.resampling import Split

BLOCK_COLUMNS = ("sample_id", "positive", "features", "folds", "entry")


@dataclass
class Block:
    """A batch of samples as arrays, in `BLOCK_COLUMNS` order. `train` and `test` return a split's row indices."""

    ids: np.ndarray
    y: np.ndarray
    x: np.ndarray
    folds: np.ndarray
    entry: np.ndarray
    _cached: tuple = field(default=(None, None), repr=False)

    @classmethod
    def from_arrow(cls, table: pa.Table) -> Block:
        ids, y, *matrices = (table[name] for name in BLOCK_COLUMNS)
        return cls(ids.to_numpy(), y.to_numpy(), *map(as_matrix, matrices))

    @classmethod
    def empty(cls, num_features: int) -> Block:
        return cls(
            np.empty(0, np.int64),
            np.empty(0, bool),
            np.empty((0, num_features)),
            np.empty((0, 0)),
            np.empty((0, 0)),
        )

    def test(self, split: Split) -> np.ndarray:
        return np.flatnonzero(
            np.isin(self.folds[:, split.rep - 1 : split.rep], split.held_out)
        )

    def train(self, split: Split) -> np.ndarray:
        train_mask = ~np.isin(
            self.folds[:, split.rep - 1 : split.rep], split.held_out + split.hidden
        )
        if split.percent < 100:
            train_mask &= self.entry[:, split.fold - 1 : split.fold] < split.percent
        return np.flatnonzero(train_mask)

    def reuse(self, key: Any, compute: Callable[[], Any]) -> Any:
        """Cache the most recent derived array by key, so consecutive models can share it."""
        if self._cached[0] != key:
            self._cached = key, compute()
        return self._cached[1]


class IterativeModel(ABC):
    """Base class for models fitted iteratively from statistics that are summed across blocks."""

    done = False
    # Compute cost relative to other models of the same type, used for load balancing across tasks.
    cost = 1

    def traffic(self, num_blocks: int) -> float:
        """Estimate the bytes shuffled by `num_blocks` blocks for the next update, or return 0 if negligible."""
        return 0

    @abstractmethod
    def measure(self, block: Block) -> Any:
        """Compute the block's partial statistics for the next update."""

    @abstractmethod
    def update(self, stats: Any) -> None:
        """Run one iteration using statistics aggregated over all blocks, and set `done` after the final one."""

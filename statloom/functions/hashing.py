"""Pseudorandom values hashed from a seed and a row id, so they are stable across task retries and repartitioning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood 2014).
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def shuffle_digest(seed: Column, row_id: Column) -> Column:
    """Return the MD5 hex digest of '<seed>:<row id>', a random sort key that other systems can reproduce."""
    return F.md5(F.concat_ws(":", seed.cast("string"), row_id.cast("string")))


def _mix(state: np.ndarray) -> np.ndarray:
    state = (state ^ (state >> np.uint64(30))) * _MIX_1
    state = (state ^ (state >> np.uint64(27))) * _MIX_2
    return state ^ (state >> np.uint64(31))


def random_bits(seeds, ids: np.ndarray) -> np.ndarray:
    """Return a matrix of pseudorandom 64-bit values with one row per seed and one column per id."""
    streams = _mix(
        (np.atleast_1d(seeds).astype(np.uint64) + np.uint64(1)) * _GOLDEN_GAMMA
    )
    return _mix(streams[:, None] + ids.astype(np.uint64) * _GOLDEN_GAMMA)

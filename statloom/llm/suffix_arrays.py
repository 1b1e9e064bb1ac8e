"""Tiered suffix arrays for one shard of the deduplication index, using the logarithmic method (Bentley and Saxe 1980).

Suffixes are sorted by their first `depth` bytes only, which is enough to detect matches of at least that length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from statloom.llm.texts import TextArray, concat_ranges, run_bounds


def _prefixes(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    return np.ndarray(max(len(text) - depth + 1, 0), f"S{depth}", text, strides=(1,))[
        suffixes
    ]


@dataclass(frozen=True)
class Level:
    """A suffix array covering `batches` batches, with one suffix per distinct `depth`-byte prefix."""

    text: np.ndarray
    suffixes: np.ndarray
    depth: int
    batches: int = 1

    def prefixes(self) -> np.ndarray:
        return _prefixes(self.text, self.suffixes, self.depth)

    def scan(self, prefixes: np.ndarray) -> np.ndarray:
        """Return a mask of the `prefixes` present in this level. They must be sorted and distinct, so that a stable
        merge places each one directly after its match."""
        combined = np.concatenate([self.prefixes(), prefixes])
        order = _merge_order(combined)
        candidates = np.flatnonzero(
            (order[1:] >= len(self.suffixes)) & (order[:-1] < len(self.suffixes))
        )
        is_match = np.zeros(len(combined), bool)
        is_match[order[candidates + 1]] = combined.take(
            order[candidates]
        ) == combined.take(order[candidates + 1])
        return is_match[len(self.suffixes) :]

    def merge(self, newer: Level) -> Level:
        suffixes = np.concatenate([self.suffixes, newer.suffixes + len(self.text)])
        text = np.concatenate([self.text, newer.text])
        order = _merge_order(_prefixes(text, suffixes, self.depth))
        return Level(text, suffixes[order], self.depth, self.batches + newer.batches)


def _merge_order(sorted_runs: np.ndarray) -> np.ndarray:
    """Return the indices that merge two concatenated sorted runs. NumPy's stable string sort is Timsort, which detects
    the runs and merges them in linear time."""
    return np.argsort(sorted_runs, kind="stable")


def _sort_order(strings: np.ndarray) -> np.ndarray:
    """Argsort `strings`, presorting by the first eight bytes as integers to speed up the slower full string sort."""
    presort_order = strings.astype("S8").view(">u8").astype(np.uint64).argsort()
    return presort_order[strings.take(presort_order).argsort(kind="stable")]


class TieredSuffixIndex:
    """A suffix index with levels of 1, 2, 4, ... batches. There is at most one level of each size, so each batch is
    scanned against few levels and is rarely rewritten by a merge."""

    def __init__(self, depth: int):
        self.depth = depth
        self.levels: list[Level] = []

    def add(self, texts: TextArray, doc_ids: np.ndarray) -> np.ndarray:
        """Index a batch. Its `doc_ids` must all be greater than those of earlier batches.

        Returns a per-byte mask of the offsets whose `depth`-byte substring also occurs in a text with a smaller
        document ID. Matches never cross text boundaries.
        """
        counts = np.maximum(np.diff(texts.bounds) - self.depth + 1, 0)
        suffixes = concat_ranges(texts.bounds[:-1], counts)
        prefixes = _prefixes(texts.data, suffixes, self.depth)
        order = _sort_order(prefixes)
        suffixes = suffixes[order]
        prefixes = prefixes.take(order)
        doc_ids = np.repeat(doc_ids, counts)[order]

        bounds = run_bounds(prefixes)
        starts, sizes = bounds[:-1], np.diff(bounds)
        prefixes = prefixes[starts]
        seen = np.zeros(len(starts), bool)
        for level in self.levels:
            seen[~seen] = level.scan(prefixes[~seen])
        is_duplicate = np.zeros(len(texts.data), bool)
        is_duplicate[suffixes] = np.repeat(seen, sizes) | (
            doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)
        )

        new_level = Level(texts.data, suffixes[starts[~seen]], self.depth)
        while self.levels and self.levels[-1].batches == new_level.batches:
            new_level = self.levels.pop().merge(new_level)
        self.levels.append(new_level)
        return is_duplicate

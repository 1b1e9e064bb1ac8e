"""Split texts into overlapping fragments so that identical windows always fall in fragments with the same anchor.

A *window* is any `width` consecutive bytes of a text. Its *anchor* is the minimum hash over its substrings of about
half that length (a minimizer, Roberts et al. 2004), and depends only on the window's content. Adjacent windows usually
share an anchor, and a *fragment* is the span of text covered by a run of such windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from statloom.llm.texts import TextArray, lengths_to_bounds, concat_ranges

MIN_WIDTH = 8
MAX_WINDOWS = 32
# Anchors are computed for this many windows at a time, so the working set fits in the CPU cache.
CHUNK_SIZE = 1 << 15

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the anchor (minimizer hash) of every window in `data`."""
    ngram_size = max(8, width // 16 * 8)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    count = len(data) - ngram_size + 1
    hashes = np.full(count, _MULTIPLIER)
    for offset in range(0, ngram_size, 8):
        hashes ^= words[offset : offset + count]
        hashes *= _MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    covered = 1
    ngrams_per_window = width - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


@dataclass(frozen=True)
class Fragments:
    """Fragments of `texts`, each stored as a start offset into the data buffer, a window count and an anchor."""

    texts: TextArray
    width: int
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: TextArray, width: int) -> Fragments:
        """Split `texts` into fragments of at most `MAX_WINDOWS` windows, covering every window exactly once."""
        ends = np.maximum(texts.bounds[1:] - width + 1, texts.bounds[:-1])
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.bounds] = is_boundary[ends] = is_boundary[::CHUNK_SIZE] = True
        n_windows = len(texts.data) - width + 1
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for start in range(0, n_windows, CHUNK_SIZE):
            chunk_anchors = _compute_anchors(
                texts.data[start : start + CHUNK_SIZE + width - 1], width
            )
            is_run_start = is_boundary[start : start + len(chunk_anchors)]
            is_run_start[1:] |= chunk_anchors[1:] != chunk_anchors[:-1]
            run_offsets = np.flatnonzero(is_run_start)
            starts.append(start + run_offsets)
            anchors.append(chunk_anchors[run_offsets])
        starts = np.concatenate(starts)
        runs = cls(
            texts,
            width,
            starts,
            np.diff(starts, append=n_windows),
            np.concatenate(anchors),
        )
        return runs[starts < ends[runs.rows]].split(MAX_WINDOWS)

    def __getitem__(self, index: np.ndarray) -> Fragments:
        return Fragments(
            self.texts,
            self.width,
            self.starts[index],
            self.windows[index],
            self.anchors[index],
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.windows + self.width - 1

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each fragment."""
        return self.texts.bounds.searchsorted(self.starts, "right") - 1

    def split(self, max_windows: int) -> Fragments:
        """Split the fragments so that each has at most `max_windows` windows."""
        n_parts = -(-self.windows // max_windows)
        offsets = max_windows * concat_ranges(np.zeros_like(n_parts), n_parts)
        starts, windows, anchors = (
            np.repeat(values, n_parts)
            for values in (self.starts, self.windows, self.anchors)
        )
        return Fragments(
            self.texts,
            self.width,
            starts + offsets,
            np.minimum(windows - offsets, max_windows),
            anchors,
        )

    def scattered(self) -> Fragments:
        """Return one fragment per window, using a hash of the full window as its anchor."""
        singletons = self.split(1)
        hashes = np.zeros(len(singletons.starts), np.uint64)
        for offset in range(self.width):
            hashes = (
                hashes ^ self.texts.data[singletons.starts + offset]
            ) * _MULTIPLIER
        return Fragments(
            self.texts, self.width, singletons.starts, singletons.windows, hashes
        )

    def content(self) -> pa.LargeBinaryArray:
        max_len = self.width + int(self.windows.max(initial=1)) - 1
        padded = sliding_window_view(np.pad(self.texts.data, (0, max_len)), max_len)[
            self.starts
        ]
        return TextArray(
            padded[np.arange(max_len) < self.lengths[:, None]],
            lengths_to_bounds(self.lengths),
        ).to_arrow()


def flag_later_duplicates(content: pa.Array, owner_ids: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the strings that also occur with a smaller owner id."""
    codes = content.dictionary_encode().indices.to_numpy()
    min_owner_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_owner_ids, codes, owner_ids)
    return owner_ids > min_owner_ids[codes]

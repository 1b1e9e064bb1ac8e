"""Exact per-document counts for words, symbols, repetition and Unicode script."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from statloom.functions.hashing import random_bits
from statloom.llm.texts import TextArray, is_space, bounds_to_group_ids, run_bounds

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
NO_SCRIPT = "None"
# First code point of each script's Unicode blocks. Punctuation, symbol and emoji ranges map to NO_SCRIPT.
SCRIPT_STARTS = {
    0x0080: NO_SCRIPT,
    0x00C0: "Latin",
    0x02B0: NO_SCRIPT,
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Other",
    0x0E00: "Thai",
    0x0E80: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: NO_SCRIPT,
    0x3040: "Kana",
    0x3100: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xD800: NO_SCRIPT,
}

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def count_code_points(texts: TextArray) -> np.ndarray:
    return texts.count(texts.data & 0xC0 != 0x80)


def count_symbols(texts: TextArray) -> np.ndarray:
    return texts.count(_IS_SYMBOL[texts.data])


def count_duplicate_lines(texts: TextArray) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line of the same text."""
    lines, bounds = texts.split(texts.data == ord("\n"))
    has_word = np.logical_or.reduceat(~is_space(lines.data), lines.bounds[:-1])
    keys = np.sort(
        (
            bounds_to_group_ids(bounds) << 32
            | lines.to_arrow().dictionary_encode().indices.to_numpy()
        )[has_word]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def count_repeated_words(words: TextArray, bounds: np.ndarray) -> np.ndarray:
    """Count the words in each text covered by an n-gram (n = `REPEAT_WINDOW`) that repeats within that text."""
    text_ids = bounds_to_group_ids(bounds)
    is_repeated = np.zeros(len(words), bool)
    if len(words) >= REPEAT_WINDOW:
        # Word codes include the text id, so an n-gram that spans two texts never matches another.
        codes = text_ids << 32 | words.to_arrow().dictionary_encode().indices.to_numpy()
        ngrams = sliding_window_view(codes.view(np.uint64), REPEAT_WINDOW)
        hashes = ngrams @ (random_bits(0, np.arange(REPEAT_WINDOW))[0] | np.uint64(1))
        order = np.argsort(hashes)
        candidates = order[_duplicate_mask(hashes[order])]
        candidates = candidates[np.lexsort(ngrams[candidates].T)]
        is_repeated[
            candidates[_duplicate_mask(*ngrams[candidates].T), None]
            + np.arange(REPEAT_WINDOW)
        ] = True
    return np.bincount(text_ids[is_repeated], minlength=len(bounds) - 1)


def _duplicate_mask(*sorted_keys: np.ndarray) -> np.ndarray:
    run_lengths = np.diff(run_bounds(*sorted_keys))
    return np.repeat(run_lengths > 1, run_lengths)


def detect_dominant_scripts(texts: TextArray) -> list[str]:
    """Return the most frequent script among each text's letters, or `NO_SCRIPT` if it has no letters."""
    names = list(dict.fromkeys(SCRIPT_STARTS.values()))
    lead_offsets = np.flatnonzero(texts.data[:-1] >= 0xC2)
    first = texts.data[lead_offsets].astype(int)
    second = texts.data[lead_offsets + 1].astype(int) & 0x3F
    # The first two UTF-8 bytes of a character are enough to identify its block.
    two_byte_points = (first & 0x1F) << 6 | second
    three_byte_points = (first & 0x0F) << 12 | second << 6
    code_points = np.select(
        [first < 0xE0, first < 0xF0], [two_byte_points, three_byte_points], 0x10000
    )
    range_indices = np.searchsorted(list(SCRIPT_STARTS), code_points, "right") - 1
    counts = np.zeros((len(texts), len(names)), np.int64)
    script_ids = np.array([names.index(name) for name in SCRIPT_STARTS.values()])[
        range_indices
    ]
    np.add.at(
        counts, (texts.bounds.searchsorted(lead_offsets, "right") - 1, script_ids), 1
    )
    lowercased = texts.data | 0x20
    counts[:, names.index("Latin")] += texts.count(
        (lowercased >= ord("a")) & (lowercased <= ord("z"))
    )
    counts[:, names.index(NO_SCRIPT)] = 0
    return [names[script_id] for script_id in counts.argmax(axis=1)]

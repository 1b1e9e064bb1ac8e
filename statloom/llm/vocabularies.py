"""Batch tokenization with public tokenizer vocabularies.

Most words in a corpus are repeats, so each worker caches the token ids of its most frequent words and runs the
tokenizer only on cache misses. The vocabulary files must be available at the same path on every executor.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from statloom.llm.texts import TextArray, lengths_to_bounds, flatten, is_space

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CACHED_WORDS = 1 << 18
# Amount of text a task tokenizes at a time, large enough to amortize the cache overhead.
TOKENISE_BYTES = 2 << 20
WORDS_PER_CALL = 1 << 13

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, falling back to the `TOKENIZER_DIR` environment variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


class WordCache:
    """LFU cache around a word tokenizer that retains the token ids of the `CACHED_WORDS` most frequent words."""

    def __init__(self, tokenizer: Callable[[list[str]], list[list[int]]]):
        self._tokenise = tokenizer
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    def encode(
        self, words: TextArray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words, and `bounds` converted from word to token offsets."""
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words.to_arrow()]).dictionary_encode()
        chunks = [self._ids]
        for start in range(num_cached, len(encoded.dictionary), WORDS_PER_CALL):
            misses = encoded.dictionary[start : start + WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            chunks.append(
                pa.array(
                    self._tokenise([word.decode(errors="replace") for word in misses]),
                    self._ids.type,
                )
            )
        ids = pa.concat_arrays(chunks)
        codes = encoded.indices[num_cached:]

        counts = np.bincount(codes.to_numpy(), minlength=len(ids))
        counts[:num_cached] += self._uses
        top_codes = np.argsort(-counts, kind="stable")[:CACHED_WORDS]
        self._words, self._ids, self._uses = (
            encoded.dictionary.take(top_codes),
            ids.take(top_codes),
            counts[top_codes],
        )

        values, lengths = flatten(ids.take(codes))
        return values, lengths_to_bounds(lengths)[bounds]


@dataclass(frozen=True)
class WordVocabulary:
    """A tokenizer that encodes each word as if preceded by a space, with a mask of its byte-fallback token ids."""

    cache: WordCache
    is_fallback: np.ndarray


@lru_cache(maxsize=4)
def word_vocabulary(path: str) -> WordVocabulary:
    """Load a SentencePiece model or a `.tiktoken` file. For the latter, fallback tokens are partial UTF-8 sequences."""
    if path.endswith(".tiktoken"):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encode = _build_rank_encoder(ranks)
        is_fallback = np.zeros(max(ranks.values()) + 1, bool)
        is_fallback[
            [
                rank
                for token, rank in ranks.items()
                if token.decode(errors="ignore").encode() != token
            ]
        ] = True
        return WordVocabulary(
            WordCache(lambda words: [encode(" " + word) for word in words]), is_fallback
        )
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    is_fallback = np.array(
        [model.is_byte(token) or model.is_unknown(token) for token in range(len(model))]
    )
    return WordVocabulary(
        WordCache(lambda words: model.encode(words, num_threads=1)), is_fallback
    )


def _build_rank_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


class TextEncoder:
    """Encode whole texts using a `tokenizers` JSON file. Special-token strings are treated as ordinary text.

    Plain byte-level BPE never merges across the last space before a word, so it is applied word by word through
    the cache. Other tokenizers are applied to whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        ranks = _extract_merge_ranks(json.loads(self._tokenizer.to_str()))
        self._merge = _build_rank_encoder(ranks) if ranks else None
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds that group them by text."""
        if self._merge is None:
            ids = [
                self._encode(text.decode(errors="replace"))
                for text in texts.to_arrow().to_pylist()
            ]
            values, lengths = flatten(pa.array(ids, pa.list_(pa.uint32())))
            return values, lengths_to_bounds(lengths)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[:-2] = is_space(texts.data[:-1]) & (texts.data[1:] > 0x20)
        for lead_byte in _MULTIBYTE_SPACE_LEAD_BYTES:
            is_boundary[:-2] &= texts.data[1:] != lead_byte
        is_boundary[texts.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        return self._cache.encode(
            TextArray(texts.data, word_bounds), word_bounds.searchsorted(texts.bounds)
        )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        # tiktoken applies the same merges several times faster. The two libraries may use different Unicode
        # versions, so restrict tiktoken to words below U+0800, where the letter categories are stable.
        return [
            (
                self._merge(word)
                if word.isascii() or ord(max(word)) < 0x800
                else self._encode(word)
            )
            for word in words
        ]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """Return the worker process's shared encoder, so its cache is reused across tasks."""
    return TextEncoder(path)


def _extract_merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids if the tokenizer is plain byte-level BPE with ids in merge order, else return None."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or any(map(model.get, unsupported_options))
        or not all(token["special"] for token in spec["added_tokens"])
    ):
        return None
    # Byte-level BPE maps printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = {
        0x100 + i: byte
        for i, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    alphabet = list(map(chr, [*printable, *byte_decoder]))
    merged_tokens = list(map("".join, model["merges"]))
    vocab = model["vocab"]
    if not vocab.keys() >= set(alphabet) or np.any(
        np.diff([vocab[token] for token in merged_tokens]) <= 0
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in alphabet + merged_tokens
    }

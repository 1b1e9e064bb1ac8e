import json
import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statloom.llm import jobs, packing, vocabularies
from statloom.llm.texts import TextArray
from tests.llm.corpus import as_documents, frame, random_text, collect_row_counts

SPACES = " \t\n\r\x0b\x1c\x85\xa0" + "".join(map(chr, (0x1680, 0x2003, 0x2028, 0x3000)))
EDGE_CASE_TEXT = st.text(
    st.sampled_from("ab'sté1.<|>東😀" + SPACES) | st.characters(codec="utf-8")
)


@cache
def tokenizer(name: str = jobs.TRAINING_TOKENIZER) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(vocabularies.resolve_vocabulary_path(name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def reference_chunks(text: str | None, capacity: int) -> list[tuple[int, bytes]]:
    ids = np.array(
        [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )
    stops = reversed(range(len(ids), 0, -capacity))
    return [
        (max(stop - capacity, 0), ids[max(stop - capacity, 0) : stop].tobytes())
        for stop in stops
    ]


def test_packs_intact_chunks_contiguously_and_near_optimally(spark, corpus):
    packed = jobs.pack_documents(frame(spark, corpus)).collect()
    assert Counter(row[:5] for row in packed) == Counter(
        (row[0], chunk_index, start, len(ids) // 4, zlib.crc32(ids))
        for row in corpus
        for chunk_index, (start, ids) in enumerate(reference_chunks(row[1], 1024))
    )
    seq_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= 1024
    assert len(seq_lengths) == len(
        reference_best_fit(sorted((row.length for row in packed), reverse=True), 1024)[
            0
        ]
    )
    assert len(seq_lengths) <= 1.03 * math.ceil(sum(seq_lengths.values()) / 1024)


def test_packing_is_deterministic_and_preserves_token_ids(spark):
    rows = as_documents(random_text(seed, seed) for seed in range(60))
    path = vocabularies.resolve_vocabulary_path(jobs.TRAINING_TOKENIZER)
    runs = (
        packing.tokenize_into_pieces(frame(spark, docs), path, end_id=2, capacity=32)
        for docs in (rows, rows[::-1])
    )
    packed_df, rerun_df = (
        packing.pack_pieces(chunks_df, shards=4, capacity=32) for chunks_df in runs
    )
    assert collect_row_counts(packed_df) == collect_row_counts(rerun_df)
    actual = Counter()
    for row in packing.assemble_sequences(packed_df).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual.update(zip(row.doc_ids, (chunk.tobytes() for chunk in chunks)))
    assert actual == Counter(
        (row[0], ids) for row in rows for _, ids in reference_chunks(row[1], 32)
    )


def reference_best_fit(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    loads, offsets = [], []
    for length in lengths:
        offsets.append(
            max((load for load in loads if load + length <= capacity), default=0)
        )
        if offsets[-1]:
            loads.remove(offsets[-1])
        loads.append(offsets[-1] + length)
    return loads, offsets


@given(st.data(), st.integers(1, 70))
def test_bin_placement_matches_best_fit_reference(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    bins = packing.OpenBins(capacity)
    assert [bins.place(length)[1] for length in lengths] == reference_best_fit(
        lengths, capacity
    )[1]


def test_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="does not fit"):
        packing.OpenBins(8).place(9)


@pytest.mark.parametrize("name", [jobs.TRAINING_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder = vocabularies.text_encoder(vocabularies.resolve_vocabulary_path(name))
    ids, offsets = encoder.encode(TextArray.of(pa.array(texts, pa.string())))
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]
    ] == expected


def test_encoder_matches_tokenizer_on_all_tokens_and_low_code_points():
    vocab_size = len(json.loads(tokenizer().to_str())["model"]["vocab"])
    texts = [tokenizer().decode([token]) for token in range(vocab_size)] + [
        f"a{chr(n)}'s {chr(n)}1" for n in range(0x800)
    ]
    encoder = vocabularies.TextEncoder(
        vocabularies.resolve_vocabulary_path(jobs.TRAINING_TOKENIZER)
    )
    ids, _ = encoder.encode(TextArray.of(pa.array(texts)))
    assert ids.tolist() == [
        n
        for text in texts
        for n in tokenizer().encode(text, add_special_tokens=False).ids
    ]


def test_full_cache_retains_most_frequent_words(monkeypatch):
    monkeypatch.setattr(vocabularies, "CACHED_WORDS", 2)
    misses = []
    word_cache = vocabularies.WordCache(
        lambda words: misses.extend(words) or [[len(word)] * 2 for word in words]
    )
    for _ in range(2):
        ids, offsets = word_cache.encode(
            *TextArray.of(pa.array(["a bb ccc", "ccc bb"])).words()
        )
        assert (ids.tolist(), offsets.tolist()) == (
            [1, 1, 2, 2, 3, 3, 3, 3, 2, 2],
            [0, 6, 10],
        )
    assert misses == ["a", "bb", "ccc", "a"]

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import repeats
from statloom.llm.fragments import Fragments
from statloom.llm.suffix_arrays import TieredSuffixIndex
from statloom.llm.texts import TextArray
from tests.llm.corpus import as_documents, edge_case_documents, frame, random_text

SMALL_ALPHABET_TEXTS = st.lists(
    st.text("ab\0", max_size=70).map(str.encode), min_size=1, max_size=12
)


def reference_removal(rows: list[tuple], min_bytes: int) -> Counter:
    texts = [
        (math.inf if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    ]
    first_doc_ids, results = {}, Counter()
    for doc_id, data in sorted(texts):
        for start in range(len(data) - min_bytes + 1):
            first_doc_ids.setdefault(data[start : start + min_bytes], doc_id)
    for row, (doc_id, data) in zip(rows, texts):
        keep_mask = bytearray([1]) * len(data)
        for start in range(len(data) - min_bytes + 1):
            if first_doc_ids[data[start : start + min_bytes]] < doc_id:
                keep_mask[start : start + min_bytes] = bytes(min_bytes)
        spans = tuple(
            (run.start(), len(run[0])) for run in re.finditer(b"\0+", keep_mask)
        )
        byte_ranges = itertools.pairwise(
            itertools.accumulate(
                (len(char.encode()) for char in row[1] or ""), initial=0
            )
        )
        text = row[1] and "".join(
            char for char, (a, b) in zip(row[1], byte_ranges) if all(keep_mask[a:b])
        )
        results[
            row[0],
            row[3],
            len(data),
            spans,
            bytes(itertools.compress(data, keep_mask)),
            text,
        ] += 1
    return results


def run_removal(spark, rows: list[tuple], **options) -> Counter:
    result = repeats.remove_repeats(
        frame(spark, rows), carry=["source"], **options
    ).collect()
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), bytes(row.remaining), row.text)
        for row in result
    )


@pytest.fixture
def tiny_shards(monkeypatch, spark):
    """Lower the size limits to force many blocks and shards, hot anchor keys, and many Arrow batches per shard."""
    for name, value in (
        ("BLOCK_BYTES", 4000),
        ("SHARD_BYTES", 9000),
        ("HOT_FRAGMENTS", 6),
        ("SHARD_ITEMS", 300),
    ):
        monkeypatch.setattr(repeats, name, value)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_removal_matches_brute_force_reference(spark, corpus):
    assert run_removal(spark, corpus) == reference_removal(corpus, 50)


@pytest.mark.parametrize("batches", [1, 13])
def test_result_is_independent_of_sharding_and_batching(spark, tiny_shards, batches):
    rows = edge_case_documents()
    assert run_removal(spark, rows, batches=batches) == reference_removal(rows, 50)


def test_handles_matches_that_split_multibyte_characters(spark, tiny_shards):
    rng = random.Random(0)
    rows = as_documents(
        "".join(rng.choices("aéè€😀😁", k=rng.randint(0, 60))) for _ in range(150)
    )
    assert run_removal(spark, rows, min_bytes=17) == reference_removal(rows, 17)


def test_matches_require_50_bytes_and_respect_document_boundaries(spark):
    text = random_text(0, 80)
    rows = as_documents(
        [text[:150], text[150:], f"[{text[:49]}]", f"<{text[60:110]}>", text[120:180]]
    )
    assert {row[0]: row[3] for row in run_removal(spark, rows)} == {
        0: (),
        1: (),
        2: (),
        3: ((1, 50),),
        4: (),
    }


def test_documents_are_shuffled_once(spark, sample):
    result_df = repeats.remove_repeats(
        spark.read.parquet(f"{sample}/documents.parquet")
    )
    result_df.collect()
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


@settings(deadline=None)
@given(SMALL_ALPHABET_TEXTS)
def test_suffix_index_finds_earlier_substrings_with_logarithmic_level_count(texts):
    index = TieredSuffixIndex(4)
    for doc_id, text in enumerate(texts):
        repeat_mask = index.add(TextArray.of(pa.array([text])), np.array([doc_id]))
        expected = [
            n
            for n in range(len(text) - 3)
            if any(text[n : n + 4] in other for other in texts[:doc_id])
        ]
        assert np.flatnonzero(repeat_mask).tolist() == expected
    assert [level.batches for level in index.levels] == [
        size for size in (8, 4, 2, 1) if len(texts) & size
    ]


@settings(deadline=None)
@given(SMALL_ALPHABET_TEXTS, st.integers(8, 40))
def test_fragments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, width
):
    fragments = Fragments.of(TextArray.of(pa.array(texts)), width)
    anchor_by_window = {}
    windows = []
    for content, anchor in zip(fragments.content().to_pylist(), fragments.anchors):
        for start in range(len(content) - width + 1):
            windows.append(content[start : start + width])
            assert anchor_by_window.setdefault(windows[-1], anchor) == anchor
    assert windows == [
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    ]

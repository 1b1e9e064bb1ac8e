import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from statloom.llm import simhash
from statloom.llm.components import connected_components
from statloom.runtime import local_frame
from tests.llm.corpus import (
    edge_case_documents,
    frame,
    reference_components,
    collect_row_counts,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_by_hamming_distance(
    fingerprints: list[int], radius: int = 4
) -> dict[int, set]:
    pairs = itertools.combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius),
    )


def clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by random bit flips, so many pairs fall just inside or outside the Hamming radius."""
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(10)]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.unique(np.array(values, np.uint64).view(np.int64)).tolist()


def test_groups_match_all_pairs_reference(spark, corpus):
    fingerprints = [reference_fingerprint(row[1]) for row in corpus]
    groups = group_by_hamming_distance(fingerprints)
    docs = [
        (row[0], value)
        for row, value in zip(corpus, fingerprints)
        if row[0] is not None
    ]
    expected = [
        (
            row[0],
            value - (value >> 63 << 64),
            min((n for n, other in docs if other in groups[value]), default=None),
        )
        for row, value in zip(corpus, fingerprints)
    ]
    assert collect_row_counts(
        simhash.group_by_simhash(frame(spark, corpus))
    ) == Counter(expected)


@pytest.mark.parametrize(("tile_rows", "bucket_rows"), [(1024, 256), (3, 256), (16, 0)])
def test_components_are_independent_of_tile_and_bucket_size(
    spark, monkeypatch, tile_rows, bucket_rows
):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    fingerprints = clustered_fingerprints(500)
    edges = simhash.build_fingerprint_edges(
        local_frame(spark, zip(fingerprints), "node bigint"), 4
    ).collect()
    assert reference_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints
    )


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_index_finds_exactly_the_pairs_within_radius(monkeypatch, radius):
    monkeypatch.setattr(simhash, "FRONTIER", 100)
    fingerprints = np.array(clustered_fingerprints(300))
    leaves = np.arange(len(fingerprints))
    actual = simhash.GrayIndex(fingerprints, np.array([len(fingerprints)])).search(
        leaves, 0 * leaves, radius
    )
    within_radius = np.tril(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius,
        -1,
    )
    assert sorted(pair for columns in actual for pair in zip(*columns)) == list(
        zip(*np.nonzero(within_radius))
    )


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    values_df = spark.range(256).select(F.shiftleft("id", 56).alias("value"))
    ordered = [
        row.value
        for row in values_df.orderBy(simhash.gray_rank(F.col("value"))).collect()
    ]
    assert ordered[0] == 0 and {
        ((a ^ b) % 2**64).bit_count() for a, b in itertools.pairwise(ordered)
    } == {1}


def test_connected_components_on_long_chain_and_large_star_graphs(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((1500, leaf) for leaf in range(1000, 1400)),
        (7000, 7000),
    ]
    roots = dict(
        connected_components(
            local_frame(spark, edges, "node bigint, other bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 1400), 1500], 1000
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = edge_case_documents()
    documents_df = frame(spark, rows)
    groups = group_by_hamming_distance([reference_fingerprint(row[1]) for row in rows])
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    min_id_by_group = {}
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        min_id_by_group.setdefault(min(groups[reference_fingerprint(row[1])]), row[0])
    assert deduplicated_df.columns == documents_df.columns
    actual = [
        (min(groups[reference_fingerprint(row.text)]), row.doc_id)
        for row in deduplicated_df.collect()
    ]
    assert sorted(actual) == sorted(min_id_by_group.items())

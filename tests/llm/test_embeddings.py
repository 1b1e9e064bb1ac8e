import itertools
import math
from collections import Counter

import numpy as np
import pytest

from statloom.llm import embeddings
from tests.llm.corpus import frame, reference_components, collect_row_counts


def edge_case_vectors() -> list[tuple]:
    """Build clusters with cosine similarities on both sides of the threshold, plus duplicates and invalid rows."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16)) * np.linspace(3, 0.3, 16)
    points = centres[rng.integers(12, size=240)] + 0.5 * rng.normal(size=(240, 16))
    vectors = np.float32(points * rng.uniform(0.1, 9, (240, 1)))
    rows = [(n, vector.tolist(), n % 5 // 3) for n, vector in enumerate(vectors)]
    valid = rows[0][1]
    malformed = [
        None,
        [],
        [0.0] * 16,
        [None, *valid[1:]],
        [math.inf, *valid[1:]],
        [-math.inf] * 16,
        valid[:3],
        valid[:3],
    ]
    rows += [
        (300 + n, vector, 0)
        for n, vector in enumerate(
            [*malformed, *[valid] * 40, [2.0**120] * 16, [2.0**-120] * 16]
        )
    ]
    return [*rows, (400, valid, None), (401, valid, None), (None, valid, 0), rows[7]]


def all_pairs(rows: list[tuple], threshold: float) -> Counter:
    def cosine_similarity(a, b):
        return np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)

    valid_indices = [
        n
        for n, (vec_id, vector, label) in enumerate(rows)
        if None not in (vec_id, vector, label)
        and None not in vector
        and any(vector)
        and np.isfinite(vector).all()
    ]
    pairs = [
        (a, b)
        for a, b in itertools.combinations(valid_indices, 2)
        if rows[a][2] == rows[b][2]
    ]
    pairs = [(a, b) for a, b in pairs if len(rows[a][1]) == len(rows[b][1])]
    edges = [
        (a, b)
        for a, b in pairs
        if cosine_similarity(rows[a][1], rows[b][1]) >= threshold
    ]
    degrees = Counter(itertools.chain(*edges))
    components = reference_components(range(len(rows)), edges)
    component_ids = [
        min(rows[member][0] for member in components[n]) for n in range(len(rows))
    ]
    return Counter(
        (row[0], degrees[n], component_ids[n], row[0] == component_ids[n])
        for n, row in enumerate(rows)
    )


@pytest.mark.parametrize("tile_values", [embeddings.TILE_VALUES, 100])
def test_groups_match_all_pairs_reference(spark, monkeypatch, tile_values):
    monkeypatch.setattr(embeddings, "TILE_VALUES", tile_values)
    rows = edge_case_vectors()
    result_df = embeddings.group_similar_embeddings(
        frame(spark, rows, "embeddings"), sample_rows=50
    )
    assert collect_row_counts(result_df) == all_pairs(rows, 0.93)


def test_vector_with_nan_has_no_matches(spark):
    df = spark.range(2).selectExpr(
        "id as vec_id", "array(float('nan'), 1F) as embedding", "0 as label"
    )
    assert collect_row_counts(embeddings.group_similar_embeddings(df)) == Counter(
        [(0, 0, 0, True), (1, 0, 1, True)]
    )


@pytest.mark.parametrize("threshold", [-0.5, 0.3, 0.8, 0.93])
@pytest.mark.parametrize("width", [1, 3, 8, 64])
def test_pruning_preserves_all_similar_pairs(threshold, width):
    rng = np.random.default_rng(width)
    left = rng.normal(size=(150, width))
    right = left + 0.35 * rng.normal(size=left.shape)
    axes = np.linalg.qr(rng.normal(size=(width, width))).Q
    actual = embeddings.find_similar_pairs(
        embeddings.Panel.of(left, axes), embeddings.Panel.of(right, axes), threshold
    )
    similarities = (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
    np.testing.assert_array_equal(actual, np.nonzero(similarities >= threshold))


def test_similarity_threshold_is_inclusive():
    axes = np.linalg.qr(np.random.default_rng(0).normal(size=(2, 2))).Q
    left, right = (
        embeddings.Panel.of(np.array([vector]), axes)
        for vector in ([1.0, 0.0], [3.0, 4.0])
    )
    assert len(embeddings.find_similar_pairs(left, right, 0.6)[0]) == 1
    assert len(embeddings.find_similar_pairs(left, right, np.nextafter(0.6, 1))[0]) == 0

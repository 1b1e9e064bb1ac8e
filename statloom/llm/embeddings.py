"""Near-duplicate vector detection using exact, tiled cosine similarity in principal component order.

Vectors with the same label are sorted along the first principal axis and split into tiles. Tile pairs that are too far
apart on that axis are skipped. For the rest, dot products are accumulated over the leading dimensions first. The
remaining dimensions contribute at most the product of the two suffix norms, so a pair is pruned as soon as this upper
bound falls below the threshold. The axes only affect how early pairs are pruned, never the result.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.components import UnionFind, assign_component_ids
from statloom.llm.texts import (
    lengths_to_bounds,
    flatten,
    to_list_array,
    map_columns,
    prepare_workers,
)
from statloom.llm.tiles import split_into_tiles, pair_tiles, sort_into_buckets
from statloom.runtime import materialize

# Approximate number of vector components per tile, and rows per side of the square panels used to compare tiles.
TILE_VALUES = 1 << 20
PANEL_ROWS = 512
STAGES = 4
# Switch to per-pair dot products once at most this fraction of a panel's pairs remains.
SPARSE_SHARE = 1 / 64
# Rounding tolerance for the bounds. Cosines this close to the threshold are recomputed from the original vectors.
ROUNDING_TOLERANCE = 1e-9


def compute_principal_axes(vectors: DataFrame, sample_rows: int) -> np.ndarray:
    """Fit orthonormal axes (columns, by descending eigenvalue) to sampled unit vectors of the most common dimension."""
    sample = (
        vectors.select("embedding")
        .orderBy(F.xxhash64("embedding"))
        .limit(sample_rows)
        .toArrow()["embedding"]
    )
    if not len(sample):
        return np.eye(1)
    values, dims = flatten(sample)
    dim = np.bincount(dims).argmax()
    unit_vectors = _normalize_vectors(
        values[np.repeat(dims == dim, dims)].reshape(-1, dim)
    )
    return np.linalg.eigh(unit_vectors.T @ unit_vectors).eigenvectors[:, ::-1]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale them exactly by powers of two, so squaring avoids overflow and underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _project_onto_axes(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalise the vectors and project them onto `axes`, skipping the projection if the dimensions differ."""
    return (
        _normalize_vectors(vectors) @ axes
        if vectors.shape[1] == len(axes)
        else _normalize_vectors(vectors)
    )


@dataclass(frozen=True)
class Panel:
    """A block of vectors with their normalised principal-axis projections and the suffix norm at each dimension."""

    original: np.ndarray
    rotated: np.ndarray
    suffix_norms: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, axes: np.ndarray) -> Panel:
        rotated = _project_onto_axes(vectors, axes)
        squares = np.pad(rotated**2, ((0, 0), (0, 1)))
        return cls(vectors, rotated, np.sqrt(squares[:, ::-1].cumsum(axis=1)[:, ::-1]))


def find_similar_pairs(
    left: Panel, right: Panel, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of all pairs with a cosine similarity of at least `threshold`."""
    dim = left.rotated.shape[1]
    cutoff = threshold - ROUNDING_TOLERANCE
    stages = itertools.pairwise(
        sorted({dim * stage // STAGES for stage in range(STAGES + 1)})
    )
    products = np.zeros((len(left.rotated), len(right.rotated)))
    for start, stop in stages:
        products += left.rotated[:, start:stop] @ right.rotated[:, start:stop].T
        is_candidate = (
            products + np.outer(left.suffix_norms[:, stop], right.suffix_norms[:, stop])
            >= cutoff
        )
        if np.count_nonzero(is_candidate) <= SPARSE_SHARE * is_candidate.size:
            break
    (rows, columns), products = np.nonzero(is_candidate), products[is_candidate]
    for start, stop in stages:
        products += np.vecdot(
            left.rotated[rows, start:stop], right.rotated[columns, start:stop]
        )
        is_candidate = (
            products + left.suffix_norms[rows, stop] * right.suffix_norms[columns, stop]
            >= cutoff
        )
        rows = rows[is_candidate]
        columns = columns[is_candidate]
        products = products[is_candidate]
    borderline = products < threshold + ROUNDING_TOLERANCE
    u = _rescale_vectors(left.original[rows[borderline]])
    v = _rescale_vectors(right.original[columns[borderline]])
    products[borderline] = np.vecdot(u, v) / np.sqrt(np.vecdot(u, u) * np.vecdot(v, v))
    return rows[products >= threshold], columns[products >= threshold]


def _compare_tiles(
    tiles: list[pa.StructScalar], axes: np.ndarray, threshold: float
) -> tuple:
    """Compare two tiles, or one with itself. Return the matched nodes, their local roots and copy-weighted degrees."""
    nodes, copies = (
        np.concatenate([tile[name].values.to_numpy() for tile in tiles])
        for name in ("nodes", "copies")
    )
    panels, offset = [], 0
    for tile in tiles:
        vectors = tile["values"].values.to_numpy().reshape(len(tile["nodes"]), -1)
        starts = range(0, len(vectors), PANEL_ROWS)
        panels.append(
            [
                (offset + start, Panel.of(vectors[start : start + PANEL_ROWS], axes))
                for start in starts
            ]
        )
        offset += len(vectors)
    forest = UnionFind(len(nodes))
    degrees = np.zeros(len(nodes), np.int64)
    for (left_start, left), (right_start, right) in itertools.product(
        panels[0], panels[-1]
    ):
        if left_start <= right_start:
            rows, columns = find_similar_pairs(left, right, threshold)
            rows = rows + left_start
            columns = columns + right_start
            rows, columns = rows[rows < columns], columns[rows < columns]
            np.add.at(degrees, rows, copies[columns])
            np.add.at(degrees, columns, copies[rows])
            forest.link(rows, columns)
    return nodes[degrees > 0], nodes[forest.roots[degrees > 0]], degrees[degrees > 0]


def _project_onto_first_axis(vectors: pa.Array, axes: np.ndarray) -> pa.Array:
    """Return each unit vector's first rotated coordinate. The gap between two is a lower bound on their distance."""
    (values, dims), positions = flatten(vectors), np.empty(len(vectors))
    for dim in np.unique(dims):
        same_dim_vectors = values[np.repeat(dims == dim, dims)].reshape(-1, dim)
        positions[dims == dim] = _project_onto_axes(same_dim_vectors, axes[:, :1])[:, 0]
    return pa.array(positions)


def build_similarity_edges(
    vectors: DataFrame, threshold: float, sample_rows: int
) -> DataFrame:
    """Build similarity edges `(node, other, links)` from `(node, label, embedding, copies)`.

    The edges `(node, other)` have the same connected components as the full similarity graph. Summing `links` for a
    node gives the total `copies` of all other nodes that are similar to it.
    """
    axes = compute_principal_axes(vectors, sample_rows)
    tile_rows = max(1, TILE_VALUES // len(axes))
    bucket = F.struct("label", F.size("embedding").alias("width")).alias("bucket")
    prepare_workers(vectors.sparkSession)
    position = F.arrow_udf(
        lambda column: _project_onto_first_axis(column, axes), "double"
    )("embedding").alias("position")
    entries = vectors.select(bucket, "node", "copies", "embedding", position)

    def make_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch, bounds in split_into_tiles(batches, tile_rows):
            (values, dims), positions = (
                flatten(batch["embedding"]),
                batch["position"].to_numpy(),
            )
            summary = pa.StructArray.from_arrays(
                [positions[bounds[:-1]], positions[bounds[1:] - 1]], ["low", "high"]
            )
            fields = [to_list_array(batch[name], bounds) for name in ("node", "copies")]
            fields.append(to_list_array(values, lengths_to_bounds(dims)[bounds]))
            content = pa.StructArray.from_arrays(fields, ["nodes", "copies", "values"])
            yield batch["bucket"].take(bounds[:-1]), summary, content

    def may_match(left: Column, right: Column) -> Column:
        gap = F.greatest(right["low"] - left["high"], left["low"] - right["high"])
        return gap <= math.sqrt(2 - 2 * threshold + ROUNDING_TOLERANCE)

    def compare_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for pair in zip(batch["left"], batch["right"]):
                yield _compare_tiles(
                    [tile for tile in pair if tile.is_valid], axes, threshold
                )

    dtypes = dict(entries.dtypes)
    schema = (
        f"bucket {dtypes['bucket']}, summary struct<low double, high double>, "
        f"content struct<nodes array<bigint>, copies array<bigint>, values {dtypes['embedding']}>"
    )
    tiles = map_columns(
        sort_into_buckets(entries, "position", "node"), make_tiles, schema
    )
    return map_columns(
        pair_tiles(tiles, may_match),
        compare_tile_pairs,
        "node bigint, other bigint, links bigint",
    )


def group_similar_embeddings(
    embeddings: DataFrame, threshold: float = 0.93, sample_rows: int = 4096
) -> DataFrame:
    """Cluster `(vec_id, embedding, label)` rows by similarity and return `(vec_id, n_links, component_id, kept)`.

    Two rows match if they have the same label and dimension, and a double-precision cosine similarity of at least
    `threshold`. `n_links` counts a row's direct matches, `component_id` is the smallest id in its connected component,
    and `kept` marks the row with that id. Identical vectors are deduplicated before comparison. The principal axes are
    fitted on `sample_rows` vectors.

    A row has no matches and is kept if its id or label is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Every input row is returned; duplicate rows match each other and get the same result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, from -1 to 1")
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = embeddings.select(
        "vec_id",
        "label",
        "embedding",
        F.coalesce(is_valid, F.lit(False)).alias("usable"),
    )

    keys = ["label", "embedding"]
    deduped = (
        rows.filter("usable")
        .groupBy(keys)
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    vectors = materialize(deduped.withColumn("node", F.monotonically_increasing_id()))
    edges = materialize(build_similarity_edges(vectors, threshold, sample_rows))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = vectors.select("node", "first_id", "copies").join(
        degrees.hint("merge"), "node", "left"
    )

    valid_rows = rows.filter("usable").join(
        vectors.select(*keys, "node").hint("merge"), keys
    )
    clustered = valid_rows.join(
        assign_component_ids(nodes, edges).hint("merge"), "node"
    ).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )
    invalid_rows = rows.filter(~F.col("usable")).select("vec_id", F.lit(0), "vec_id")
    return clustered.union(invalid_rows).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )

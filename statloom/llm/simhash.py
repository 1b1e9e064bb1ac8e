"""Near-duplicate document detection using SimHash and a Gray-order hierarchical index (Tang et al. 2015).

Distinct fingerprints are bucketed so that any pair within the Hamming distance threshold shares a bucket. Each bucket
is sorted by Gray rank, which clusters fingerprints that have many bits in common. Adjacent fingerprints are grouped
into a tree, and the bits shared by all members of a node are stored once, in the highest node that shares them. A
search accumulates the Hamming distance to these masked patterns as it descends, and prunes a subtree as soon as the
distance exceeds the threshold. Spark prunes the top level, whose nodes are tiles, and tasks traverse the lower levels.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.components import UnionFind, assign_component_ids
from statloom.llm.texts import (
    TextArray,
    lengths_to_bounds,
    flatten,
    to_list_array,
    map_columns,
    bounds_to_group_ids,
    prepare_workers,
    concat_ranges,
    iter_slices,
)
from statloom.llm.tiles import split_into_tiles, pair_tiles, sort_into_buckets
from statloom.runtime import materialize

HASH_SEED = 42
FAN_OUT = 4
TILE_ROWS = 1024
# Target number of unrelated fingerprints per bucket, which determines the bucket key length.
BUCKET_ROWS = 256
# Maximum number of (query, node) pairs processed per search step.
FRONTIER = 1 << 16

_TILE_SCHEMA = "bucket struct<mask bigint, bits bigint>, summary struct<pattern bigint, mask bigint>, content array<bigint>"
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer. Text that is null or has no words hashes to zero.

    ASCII letters are lowercased. Each shingle of `shingle_words` words (or the whole text, if shorter) is joined with
    spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than half of the hashes.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        parts = [
            _compute_fingerprints(texts[row_slice], shingle_words)
            for row_slice in iter_slices(texts)
        ]
        return pa.array(np.concatenate([np.empty(0, np.int64), *parts]))

    return F.arrow_udf(fingerprint_batch, "bigint")(text)


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes = [
        _hash_shingles(text, shingle_words)
        for text in TextArray.of(texts).to_arrow().to_pylist()
    ]
    counts = np.array([len(text_hashes) for text_hashes in hashes])
    bin_offsets = 256 * bounds_to_group_ids(lengths_to_bounds(counts))
    bit_counts = [
        np.bincount(bin_offsets + byte_column, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte_column in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def gray_rank(value: Column) -> Column:
    """Return a sort key that orders `value` by its position in the reflected Gray code."""
    shifts = F.array(*(F.lit(1 << step) for step in range(6)))
    rank = F.aggregate(
        shifts,
        value,
        lambda acc, n: acc.bitwiseXOR(F.call_function("shiftrightunsigned", acc, n)),
    )
    return rank.bitwiseXOR(F.lit(-(1 << 63)))


def build_bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `max_distance` are equal under at least one mask.

    The 64 bits are split into blocks, of which at most `max_distance` can differ. Larger inputs use more blocks, and
    therefore longer masks. This does not change which pairs are found.
    """
    n_blocks = max_distance + 1
    while n_blocks < 2 * max_distance and n_fingerprints > BUCKET_ROWS << (
        64 * (n_blocks - max_distance) // n_blocks
    ):
        n_blocks += 1
    block_masks = [
        (1 << (64 * (i + 1) // n_blocks)) - (1 << (64 * i // n_blocks))
        for i in range(n_blocks)
    ]
    masks = [
        sum(subset)
        for subset in itertools.combinations(block_masks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


@dataclass(frozen=True)
class _Level:
    """The nodes at one tree level. `masks` selects the bits shared by a node's members but not by its parent's."""

    patterns: np.ndarray
    masks: np.ndarray
    first_leaves: np.ndarray
    children: np.ndarray | None


class GrayIndex:
    """A Hamming distance index with one tree per tile. Each tile's fingerprints are expected in Gray order."""

    def __init__(self, fingerprints: np.ndarray, tile_sizes: np.ndarray):
        self.levels: list[_Level] = []
        and_bits = or_bits = fingerprints.view(np.uint64)
        sizes = tile_sizes
        leaves = np.arange(len(and_bits))
        children = None
        while sizes.max() > 1:
            n_parents = -(-sizes // FAN_OUT)
            starts = np.repeat(
                lengths_to_bounds(sizes)[:-1], n_parents
            ) + FAN_OUT * concat_ranges(np.zeros_like(n_parents), n_parents)
            bounds = np.append(starts, len(and_bits))
            parent_and = np.bitwise_and.reduceat(and_bits, starts)
            parent_or = np.bitwise_or.reduceat(or_bits, starts)
            parent_diff_mask = np.repeat(parent_and ^ parent_or, np.diff(bounds))
            self.levels.append(
                _Level(
                    and_bits, ~(and_bits ^ or_bits) & parent_diff_mask, leaves, children
                )
            )
            and_bits = parent_and
            or_bits = parent_or
            sizes = n_parents
            leaves = leaves[starts]
            children = bounds
        self.levels.append(_Level(and_bits, ~(and_bits ^ or_bits), leaves, children))

    def search(
        self, leaves: np.ndarray, tiles: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each query leaf with the earlier leaves in its target tile that are within Hamming distance `radius`."""
        values = self.levels[0].patterns
        stack = [(len(self.levels) - 1, leaves, tiles, np.zeros(len(leaves), np.uint8))]
        while stack:
            height, *frontier = stack.pop()
            if len(frontier[0]) > FRONTIER:
                stack.append((height, *(column[FRONTIER:] for column in frontier)))
            level, (queries, nodes, distances) = self.levels[height], (
                column[:FRONTIER] for column in frontier
            )
            distances = distances + np.bitwise_count(
                (values[queries] ^ level.patterns[nodes]) & level.masks[nodes]
            )
            is_candidate = (distances <= radius) & (level.first_leaves[nodes] < queries)
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
            distances = distances[is_candidate]
            if height == 0:
                yield queries, nodes
            elif len(nodes):
                counts = level.children[nodes + 1] - level.children[nodes]
                child_nodes = concat_ranges(level.children[nodes], counts)
                stack.append(
                    (
                        height - 1,
                        np.repeat(queries, counts),
                        child_nodes,
                        np.repeat(distances, counts),
                    )
                )


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build `(node, other)` edges between distinct `node` values. The edges have the same connected components as the
    graph of all pairs within `max_distance`."""
    masks = F.array(
        *(
            F.lit(mask).cast("bigint")
            for mask in build_bucket_masks(fingerprints.count(), max_distance)
        )
    )
    entries = (
        fingerprints.select("node", gray_rank(F.col("node")).alias("rank"))
        .withColumn("mask", F.explode(masks))
        .select(
            F.struct(
                "mask", F.col("node").bitwiseAND(F.col("mask")).alias("bits")
            ).alias("bucket"),
            "rank",
            "node",
        )
    )
    tile_rows = TILE_ROWS

    def build_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch, bounds in split_into_tiles(batches, tile_rows):
            values = batch["node"].to_numpy()
            starts = bounds[:-1]
            and_bits = np.bitwise_and.reduceat(values, starts)
            or_bits = np.bitwise_or.reduceat(values, starts)
            summary = pa.StructArray.from_arrays(
                [and_bits, ~(and_bits ^ or_bits)], ["pattern", "mask"]
            )
            yield batch["bucket"].take(starts), summary, to_list_array(values, bounds)

    def may_match(left: Column, right: Column) -> Column:
        diff_bits = (
            left["pattern"]
            .bitwiseXOR(right["pattern"])
            .bitwiseAND(left["mask"])
            .bitwiseAND(right["mask"])
        )
        return F.bit_count(diff_bits) <= max_distance

    pairs = pair_tiles(
        map_columns(sort_into_buckets(entries, "rank"), build_tiles, _TILE_SCHEMA),
        may_match,
    )
    return map_columns(
        pairs,
        lambda batches: (_link_tiles(batch, max_distance) for batch in batches),
        "node bigint, other bigint",
    )


def _link_tiles(
    pairs: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Query each left tile with its right tile's fingerprints, or with its own if the right tile is null, and return
    the edges of a spanning forest of the matches."""
    values, sizes = flatten(
        pa.concat_arrays([pairs["left"], pairs["right"].drop_null()])
    )
    has_right = pairs["right"].is_valid().to_numpy(zero_copy_only=False)
    left_ids = np.arange(len(pairs))
    probe_ids = np.where(has_right, len(pairs) + has_right.cumsum() - 1, left_ids)
    queries = concat_ranges(lengths_to_bounds(sizes)[probe_ids], sizes[probe_ids])
    tiles = np.repeat(left_ids, sizes[probe_ids])
    nodes, codes = np.unique(values, return_inverse=True)
    forest = UnionFind(len(nodes))
    for query_leaves, matched_leaves in GrayIndex(values, sizes).search(
        queries, tiles, max_distance
    ):
        forest.link(codes[query_leaves], codes[matched_leaves])
    has_parent = forest.roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[forest.roots[has_parent]]


def group_by_simhash(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near-duplicates, returning `(doc_id, fingerprint, component_id)` for each `(doc_id, text)` row.

    Fingerprints match if their Hamming distance is at most `max_distance`, and no matches are missed. `component_id`
    is the smallest `doc_id` in the connected component. Text that is null or has no words has fingerprint zero and is
    matched normally. Rows with a null ID are also matched but never supply the `component_id`, so it is null for a
    component made up entirely of such rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 31"
        )
    prepare_workers(documents.sparkSession)
    hashed = materialize(
        documents.select(
            "doc_id", fingerprint(F.col("text"), shingle_words).alias("node")
        )
    )
    nodes = materialize(hashed.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    groups = assign_component_ids(nodes, build_fingerprint_edges(nodes, max_distance))
    return hashed.join(groups.hint("merge"), "node").select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per `group_by_simhash` group: the one with the smallest `doc_id`, with all its columns.

    Null IDs sort last, and ties on ID are broken by a hash of the text.
    """
    prepare_workers(documents.sparkSession)
    row_key = F.struct(
        F.isnull("doc_id").alias("last"), "doc_id", F.xxhash64("text").alias("hash")
    ).alias("identity")
    hashed = documents.select(
        row_key, fingerprint(F.col("text"), shingle_words).alias("node")
    )
    nodes = materialize(hashed.groupBy("node").agg(F.min("identity").alias("first_id")))
    groups = assign_component_ids(nodes, build_fingerprint_edges(nodes, max_distance))
    min_keys = groups.filter("first_id = component_id").select(
        F.col("first_id").alias("identity")
    )
    canonical = documents.select(row_key, F.struct("*").alias("row")).join(
        min_keys.hint("merge"), "identity", "left_semi"
    )
    return canonical.dropDuplicates(["identity"]).select("row.*")

"""Best-fit packing of documents into training sequences (Ding et al. 2024).

Only documents longer than a sequence are split. Pieces are hash-partitioned into shards and sorted by descending
length. One task streams through each shard and assigns each piece to the open sequence with the tightest fit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.texts import (
    TextArray,
    lengths_to_bounds,
    map_columns,
    map_texts,
    bounds_to_group_ids,
    concat_ranges,
)
from statloom.llm.vocabularies import TOKENISE_BYTES, text_encoder

ID_TYPE = np.dtype("<u4")


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize `(doc_id, text)` into `(doc_id, piece, start, length, ids)` rows of at most `capacity` tokens.

    `end_id` is appended to every text, so null or empty text yields only that id. Only a document's first piece can be
    partial. `ids` holds little-endian uint32 values. Duplicate rows and rows with a null id are also tokenized.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> tuple:
        ids, bounds = text_encoder(tokenizer_path).encode(TextArray.of(batch["text"]))
        ids = np.insert(ids, bounds[1:], end_id).astype(ID_TYPE, copy=False)
        sizes = np.diff(bounds) + 1
        counts = -(-sizes // capacity)
        rows = bounds_to_group_ids(lengths_to_bounds(counts))
        pieces = concat_ranges(np.zeros_like(counts), counts)
        stops = sizes[rows] - (counts[rows] - 1 - pieces) * capacity
        lengths = np.minimum(stops, capacity)
        id_bytes = TextArray(
            ids.view(np.uint8), ID_TYPE.itemsize * lengths_to_bounds(lengths)
        )
        return (
            batch["doc_id"].take(rows),
            pieces,
            stops - lengths,
            lengths,
            id_bytes.to_arrow(),
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(
        documents.select("doc_id", "text"), tokenize_batch, schema, size=TOKENISE_BYTES
    )


class OpenBins:
    """Open bins indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the best-fit bin, opening a new one if needed. Return the bin id and the item's offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {self.capacity}"
            )
        if self._tree[1] < length:
            bin_id, free_space = self.opened, self.capacity
            self.opened += 1
        else:
            free_space = self._least_room(length)
            bin_id = self._by_room[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self._by_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self.capacity - free_space

    def _least_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        tree = self._tree
        node = self._leaves + free_space
        max_free = free_space if self._by_room[free_space] else 0
        while node and tree[node] != max_free:
            tree[node] = max_free
            node, max_free = node // 2, max(max_free, tree[node ^ 1])


def pack_pieces(pieces: DataFrame, shards: int, capacity: int = 1024) -> DataFrame:
    """Pack pieces by `length` using best-fit decreasing within each shard, adding `sequence_id` and `offset`.

    Pieces in a sequence are contiguous from offset 0. A hash of all columns assigns the shard and breaks length ties,
    so the result is deterministic. Existing `sequence_id` and `offset` columns are replaced.
    """
    pieces_df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece")
    )
    sorted_df = (
        pieces_df.withColumn(
            "shard", F.pmod(F.xxhash64("piece"), F.lit(shards)).cast("int")
        )
        .repartitionById(shards, "shard")
        .sortWithinPartitions("shard", F.desc("piece.length"), F.xxhash64("piece"))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        bins = OpenBins(capacity)
        for batch in batches:
            bin_ids, offsets = np.array(
                [
                    bins.place(length)
                    for length in batch["piece"].field("length").to_pylist()
                ]
            ).T
            yield batch["piece"], bin_ids * shards + batch["shard"].to_numpy(), offsets

    ddl = f"piece struct<{pieces_df.schema['piece'].dataType.toNullable().toDDL()}>, sequence_id bigint, offset bigint"
    return map_columns(sorted_df, pack_partition, ddl).select(
        "piece.*", "sequence_id", "offset"
    )


def compute_shard_count(documents: DataFrame, docs_per_shard: int = 1 << 15) -> int:
    """Return the shard count for packing. Each ends with a partial sequence, so larger shards waste slightly less."""
    return max(1, math.ceil(documents.count() / docs_per_shard))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )

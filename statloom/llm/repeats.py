"""Exact substring deduplication: remove passages found in earlier documents, using a sharded suffix array index.

The corpus is range-partitioned by ID into batches, and each batch is hash-partitioned into blocks. Equal strings have
equal anchors (see `fragments`), so the index is sharded by anchor and shards are independent. There are five steps:

1. Each block counts its anchors.
2. Each shard reports to the blocks which anchors occur more than once. Text with a unique anchor cannot have a match.
3. Each block sends the fragments with repeated anchors to their shards. Fragments shared by several documents in the
   block are sent once, and the windows of a hot anchor are distributed across all shards to avoid skew.
4. Each shard processes its batches in order: it builds a suffix array for the batch, merge-scans it against the
   existing levels, and adds it as a new level. Levels of equal size are merged (see `suffix_arrays`).
5. Each block removes the matched spans.

Hashes are only used for routing; matches always compare the actual bytes. Data shuffled between a block and a shard is
packed into one row of arrays.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.llm.fragments import MIN_WIDTH, Fragments, flag_later_duplicates
from statloom.llm.suffix_arrays import TieredSuffixIndex
from statloom.llm.texts import (
    TextArray,
    lengths_to_bounds,
    flatten,
    to_list_array,
    prepare_workers,
    run_bounds,
)
from statloom.runtime import retain_freed_memory

# Approximate bytes of input text per block and per shard.
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 1 << 20
# An anchor with more fragments than this is treated as a hot key.
HOT_FRAGMENTS = 1024
# A shard flushes known duplicates from its buffer each time it receives this many new items.
SHARD_ITEMS = 1 << 18

_MAX_ID = np.iinfo(np.int64).max
_ANCHOR_COUNTS_SCHEMA = "shard bigint, block bigint, key array<int>, count array<int>"
_REPEATED_ANCHORS_SCHEMA = (
    "block bigint, shard bigint, key array<int>, hot array<boolean>"
)
_FRAGMENTS_SCHEMA = "shard bigint, block bigint, start array<int>, length array<int>, owner array<bigint>, content binary"
_MATCHES_SCHEMA = "block bigint, start array<int>, length array<int>"
_DEDUPLICATED_SCHEMA = "n_bytes bigint, spans array<struct<start bigint, length bigint>>, remaining binary, text string"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    batches: int = 8,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove substrings of at least `min_bytes` bytes from `(doc_id, text)` if they also occur in a smaller `doc_id`.

    Matching uses the UTF-8 bytes of the original input and never crosses document boundaries. Each output row has
    `doc_id`, the `carry` columns, `n_bytes`, the removed `spans` as `(start, length)`, the `remaining` bytes, and
    `text`, which is `remaining` without any partial characters left at span boundaries. The number of `batches` does
    not affect the result.

    Null text is treated as empty and stays null in `text`. Duplicates within a document, or between rows with the same
    ID, are kept. Null IDs sort last.
    """
    if min_bytes < MIN_WIDTH or batches < 1:
        raise ValueError(
            f"min_bytes must be at least {MIN_WIDTH}, and batches positive"
        )
    prepare_workers(documents.sparkSession)
    owner = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("owner")
    rows = documents.select(owner, "text", F.struct("doc_id", *carry).alias("carried"))
    block_id, total_bytes = _plan_blocks(rows, batches)
    steps = _DedupSteps(
        min_bytes,
        max(1, math.ceil(total_bytes / SHARD_BYTES)),
        HOT_FRAGMENTS,
        SHARD_ITEMS,
    )

    def group_by_block() -> GroupedData:
        """Group documents by block. All three calls produce the same plan, so Spark reuses a single shuffle."""
        return (
            rows.select("*", block_id)
            .toDF("owner", "text", "carried", "block")
            .groupBy("block")
        )

    def apply_per_block(
        df: DataFrame, step: Callable, schema: str | StructType
    ) -> DataFrame:
        return (
            group_by_block()
            .cogroup(df.groupBy("block"))
            .applyInArrow(lambda left, right: step(left, right), schema)
        )

    def apply_per_shard(df: DataFrame, step: Callable, schema: str) -> DataFrame:
        def process_shard(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return step(record_batches)

        return df.groupBy("shard").applyInArrow(process_shard, schema)

    anchor_counts = group_by_block().applyInArrow(
        lambda table: steps.count_anchors(table), _ANCHOR_COUNTS_SCHEMA
    )
    repeated_anchors = apply_per_shard(
        anchor_counts, steps.find_repeated_anchors, _REPEATED_ANCHORS_SCHEMA
    )
    fragments = apply_per_block(
        repeated_anchors, steps.send_fragments, _FRAGMENTS_SCHEMA
    )
    matches = apply_per_shard(fragments, steps.match_fragments, _MATCHES_SCHEMA)
    deduped = apply_per_block(
        matches,
        _remove_spans,
        StructType.fromDDL(_DEDUPLICATED_SCHEMA).add(rows.schema["carried"]),
    )
    return deduped.select("carried.*", "n_bytes", "spans", "remaining", "text")


def _plan_blocks(rows: DataFrame, batches: int) -> tuple[Column, int]:
    """Return a block ID expression, with the batch ID in its upper 32 bits, and the estimated total size in bytes."""
    quantiles = (
        rows.agg(
            F.percentile_approx("owner", [i / batches for i in range(1, batches + 1)])
        ).first()[0]
        or []
    )
    batch = sum(
        ((F.col("owner") > quantile).cast("bigint") for quantile in quantiles[:-1]),
        F.lit(0).cast("bigint"),
    )
    sizes = dict(
        rows.groupBy(batch)
        .agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + MIN_WIDTH))
        .collect()
    )
    n_blocks = F.array(
        *(F.lit(math.ceil(sizes.get(i, 1) / BLOCK_BYTES)) for i in range(batches))
    )
    return F.shiftleft(batch, 32) + F.pmod(
        F.xxhash64("owner", "text"), n_blocks[batch.cast("int")]
    ), sum(sizes.values())


@dataclass(frozen=True)
class _DedupSteps:
    """Per-block and per-shard deduplication steps. Offsets refer to a block's texts, concatenated in sorted order."""

    width: int
    shards: int
    hot_fragments: int
    shard_items: int

    def count_anchors(self, documents: pa.Table) -> pa.Table:
        retain_freed_memory()
        fragments = Fragments.of(TextArray.of(documents["text"]), self.width)
        addresses, counts = np.unique(self._addresses(fragments), return_counts=True)
        routing_columns = {
            "shard": addresses >> 32,
            "block": _repeat_block_id(documents, len(addresses)),
        }
        return _pack_items(
            routing_columns,
            key=addresses.astype(np.int32),
            count=counts.astype(np.int32),
        )

    def find_repeated_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pending, hot_keys = [], np.empty(0, np.int32)
        for incoming, is_last in _buffer_tables(
            (_unpack_items(batch) for batch in batches), self.shard_items
        ):
            items = pa.concat_tables([*pending, *incoming])
            keys, codes = np.unique(items["key"].to_numpy(), return_inverse=True)
            totals = np.bincount(codes, items["count"].to_numpy())
            hot_keys = np.union1d(hot_keys, keys[totals > self.hot_fragments])
            is_hot = np.isin(keys, hot_keys)[codes]
            should_emit = is_hot | (is_last & (totals[codes] > 1))
            pending = [items.filter(~should_emit)]
            routing_columns = {
                name: items[name].to_numpy()[should_emit] for name in ("block", "shard")
            }
            yield from _pack_items(
                routing_columns, key=keys[codes[should_emit]], hot=is_hot[should_emit]
            ).to_batches()

    def send_fragments(
        self, documents: pa.Table, repeated_anchors: pa.Table
    ) -> pa.Table:
        """Route fragments with repeated anchors to their shards. Duplicate spans already found within the block are
        sent to an arbitrary shard as a single row with null `content`."""
        documents, repeated_anchors = _sort_documents(documents), _unpack_items(
            repeated_anchors
        )
        texts = TextArray.of(documents["text"])
        doc_ids = documents["owner"].to_numpy()
        addresses = repeated_anchors["shard"].to_numpy() << 32 | repeated_anchors[
            "key"
        ].to_numpy().view(np.uint32)
        fragments = Fragments.of(texts, self.width)
        anchor_indices = pc.index_in(self._addresses(fragments), pa.array(addresses))
        fragments = fragments[anchor_indices.is_valid().to_numpy(zero_copy_only=False)]
        is_hot = repeated_anchors["hot"].take(anchor_indices.drop_null()).to_numpy()
        duplicate_spans = []

        def deduplicate(part: Fragments) -> Fragments:
            is_duplicate = flag_later_duplicates(part.content(), doc_ids[part.rows])
            duplicate_spans.append(
                (part.starts[is_duplicate], part.lengths[is_duplicate])
            )
            return part[~is_duplicate]

        def pack_message(
            shards: np.ndarray, starts: np.ndarray, lengths: np.ndarray, **items
        ) -> pa.Table:
            routing_columns = {
                "shard": shards,
                "block": _repeat_block_id(documents, len(shards)),
            }
            return _pack_items(
                routing_columns,
                start=starts.astype(np.int32),
                length=lengths.astype(np.int32),
                **items,
            )

        hot_fragments = deduplicate(fragments[is_hot])
        chunks = np.array_split(
            np.arange(len(hot_fragments.starts)),
            1 + hot_fragments.windows.sum() // self.shard_items,
        )
        parts = map(
            deduplicate,
            itertools.chain(
                [fragments[~is_hot]], (hot_fragments[idx].scattered() for idx in chunks)
            ),
        )
        messages = []
        for part in parts:
            items = {"owner": doc_ids[part.rows], "content": part.content()}
            messages.append(
                pack_message(
                    self._addresses(part) >> 32, part.starts, part.lengths, **items
                )
            )
        starts, stops = texts.runs(_span_mask(texts, *np.hstack(duplicate_spans)))
        local_matches = pack_message(
            _repeat_block_id(documents, len(starts)) % self.shards,
            starts,
            stops - starts,
            owner=0 * starts,
        )
        return pa.concat_tables([*messages, local_matches], promote_options="default")

    def match_fragments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        retain_freed_memory()
        pending = []
        for incoming, is_last in _buffer_tables(
            map(_unpack_fragments, batches), self.shard_items
        ):
            items = pa.concat_tables([*pending, *incoming])
            is_duplicate = items["content"].is_null().to_numpy()
            if not is_last:
                content = items["content"].fill_null(b"").combine_chunks()
                is_duplicate = is_duplicate | flag_later_duplicates(
                    content, items["owner"].to_numpy()
                )
            yield from _pack_spans(
                *(
                    items[name].to_numpy()[is_duplicate]
                    for name in ("block", "start", "length")
                )
            )
            pending = [items.filter(~is_duplicate)]

        suffix_index, items = TieredSuffixIndex(self.width), pending[0].sort_by("block")
        block_ids, starts, doc_ids = (
            items[name].to_numpy() for name in ("block", "start", "owner")
        )
        for batch_start, batch_end in itertools.pairwise(run_bounds(block_ids >> 32)):
            texts = TextArray.of(items["content"][batch_start:batch_end])
            run_starts, run_stops = texts.runs(
                suffix_index.add(texts, doc_ids[batch_start:batch_end])
            )
            rows = texts.bounds.searchsorted(run_starts, "right") - 1
            offsets = starts[batch_start + rows] + run_starts - texts.bounds[rows]
            yield from _pack_spans(
                block_ids[batch_start + rows],
                offsets,
                run_stops - run_starts + self.width - 1,
            )

    def _addresses(self, fragments: Fragments) -> np.ndarray:
        """Encode each anchor with its shard ID in the upper 32 bits and its shard-local key in the lower 32 bits."""
        shards = fragments.anchors % np.uint64(self.shards)
        keys = fragments.anchors // np.uint64(self.shards)
        return shards.astype(np.int64) << 32 | keys.astype(np.uint32)


def _span_mask(texts: TextArray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes covered by at least one span."""
    span_ends = np.zeros(len(texts.data), np.int32)
    np.maximum.at(span_ends, starts, np.int32(starts + lengths))
    return np.maximum.accumulate(span_ends) > np.arange(len(span_ends), dtype=np.int32)


def _remove_spans(documents: pa.Table, matches: pa.Table) -> pa.Table:
    documents = _sort_documents(documents)
    matches = _unpack_items(matches)
    texts = TextArray.of(documents["text"])
    is_removed = _span_mask(
        texts, matches["start"].to_numpy(), matches["length"].to_numpy()
    )
    starts, stops = texts.runs(is_removed)
    bounds = starts.searchsorted(texts.bounds)
    spans = [starts - np.repeat(texts.bounds[:-1], np.diff(bounds)), stops - starts]
    remaining = texts.keep(~is_removed).to_arrow()
    is_continuation_byte = np.append(texts.data & 0xC0 == 0x80, False)
    is_continuation_byte[texts.bounds] = False
    for _ in range(3):
        starts = starts - is_continuation_byte[starts]
        stops = stops + is_continuation_byte[stops]
        is_removed[starts] = is_removed[stops - 1] = True
    text = texts.keep(~is_removed).to_arrow().cast(pa.binary()).view(pa.string())
    return pa.table(
        {
            "n_bytes": np.diff(texts.bounds),
            "spans": to_list_array(
                pa.StructArray.from_arrays(spans, ["start", "length"]), bounds
            ),
            "remaining": remaining.cast(pa.binary()),
            "text": pc.if_else(documents["text"].is_valid(), text, None),
            "carried": documents["carried"],
        }
    )


def _sort_documents(documents: pa.Table) -> pa.Table:
    return documents.sort_by([("owner", "ascending"), ("text", "ascending")])


def _repeat_block_id(documents: pa.Table, count: int) -> np.ndarray:
    return np.full(count, documents["block"][0].as_py())


def _pack_spans(
    block_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[pa.RecordBatch]:
    return _pack_items(
        {"block": block_ids},
        start=starts.astype(np.int32),
        length=lengths.astype(np.int32),
    ).to_batches()


def _pack_items(
    routing_columns: dict[str, np.ndarray], **items: np.ndarray | pa.Array
) -> pa.Table:
    """Pack items into one row per value of the first routing column. Numeric values become lists. Binary values are
    concatenated and compressed, because Spark's fast shuffle codec compresses short text fragments poorly.
    """
    destinations = next(iter(routing_columns.values()))
    order = np.argsort(destinations, kind="stable")
    bounds = run_bounds(destinations[order])
    columns = {
        name: values[order[bounds[:-1]]] for name, values in routing_columns.items()
    }
    for name, values in items.items():
        if isinstance(values, np.ndarray):
            columns[name] = to_list_array(values[order], bounds)
        else:
            texts = TextArray.of(values.take(order))
            payloads = (
                TextArray(texts.data, texts.bounds[bounds]).to_arrow().to_pylist()
            )
            columns[name] = pa.array(
                map(zstandard.ZstdCompressor(level=1).compress, payloads), pa.binary()
            )
    return pa.table(columns)


def _unpack_items(rows: pa.Table | pa.RecordBatch) -> pa.Table:
    """Explode the output of `_pack_items` into one row per item."""
    lists = {
        field.name: flatten(rows[field.name])
        for field in rows.schema
        if pa.types.is_list(field.type)
    }
    row_idx = np.repeat(np.arange(len(rows)), next(iter(lists.values()))[1])
    return pa.table(
        {
            name: lists[name][0] if name in lists else rows[name].take(row_idx)
            for name in rows.schema.names
        }
    )


def _unpack_fragments(rows: pa.RecordBatch) -> pa.Table:
    items = _unpack_items(
        rows.drop_columns("content").append_column("sent", rows["content"].is_valid())
    )
    data = b"".join(
        map(
            zstandard.ZstdDecompressor().decompress,
            rows["content"].drop_null().to_pylist(),
        )
    )
    content = TextArray(
        np.frombuffer(data, np.uint8),
        lengths_to_bounds(items["length"].to_numpy() * items["sent"].to_numpy()),
    )
    return items.append_column(
        "content", pc.if_else(items["sent"], content.to_arrow(), None)
    )


def _buffer_tables(
    tables: Iterator[pa.Table], rows: int
) -> Iterator[tuple[list[pa.Table], bool]]:
    """Buffer tables and yield `(tables, is_last)` chunks of at least `rows` rows. The last chunk may be smaller."""
    buffer = []
    for table in tables:
        if sum(map(len, buffer)) >= rows:
            yield buffer, False
            buffer = []
        buffer.append(table)
    yield buffer, True

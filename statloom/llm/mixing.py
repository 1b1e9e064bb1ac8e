"""Mix data sources to target weights using fixed-length token blocks. Tokens in this module are words.

Each source's documents are concatenated and split into blocks. The mixture is a sequence of slots, partitioned into
shards. Each shard samples a slot count per source. A source's n-th slot is mapped to a block by a pseudorandom
permutation, so blocks are sampled without replacement within an epoch. Slots are then joined to blocks by index.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.hashing import random_bits
from statloom.llm.texts import WORD_PATTERN, map_columns, concat_ranges
from statloom.operators.ordering import running_total
from statloom.runtime import collect_bounded, local_frame, materialize, task_count

MAX_SOURCES = 100_000
SLOTS_PER_TASK = 1 << 22
# Approximate number of documents per bucket when sorting a source.
BUCKET_DOCUMENTS = 1 << 16
FEISTEL_ROUNDS = 6

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


def compute_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_epochs: float
) -> np.ndarray:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    caps = max_epochs * sizes.astype(float)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        rate = (
            (total - caps[is_capped].sum()) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        targets = np.where(is_capped, caps, rate * weights)
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` determined by its key.

    Uses a Feistel network over the next power of four with cycle walking: it is reapplied until the value is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                random_bits(round_index, keys[pending] + right)[0] & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _sample_slot_counts(
    available: np.ndarray, num_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample per-source slot counts that sum to `num_slots` without exceeding `available`.

    Every item is sampled with equal probability, then multinomial draws correct any shortfall or excess.
    """
    sampled = rng.binomial(available, num_slots / available.sum())
    while shortfall := num_slots - sampled.sum():
        pool = available - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * np.minimum(
            rng.multinomial(abs(shortfall), pool / pool.sum()), pool
        )
    return sampled


@dataclass(frozen=True)
class Schedule:
    """Assignment of blocks to slots, given each source's size and target token count (`wanted`)."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_tokens: int
    shard_slots: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_tokens)

    @property
    def quotas(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self.blocks - (-remainder // self.block_tokens)

    @property
    def shards(self) -> int:
        return math.ceil(self.quotas.sum() / self.shard_slots)

    def counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source slot counts for all preceding shards combined and for this shard.

        Counts are multinomial in the source proportions, conditioned on the totals across shards meeting the quotas.
        They are sampled by bisecting the shard range, so any task can compute any shard independently.
        """
        low = 0
        high = self.shards
        preceding = np.zeros_like(self.sizes)
        counts = self.quotas
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = _sample_slot_counts(
                counts, (middle - low) * self.shard_slots, rng
            )
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                preceding = preceding + left_counts
                counts = counts - left_counts
        return preceding, counts

    def slots(self, shard: int) -> tuple[np.ndarray, ...]:
        """Return `(shard, slot, source number, epoch, block, tokens)` arrays. A partial block is last in its epoch."""
        preceding, counts = self.counts(shard)
        sources = np.repeat(np.arange(len(counts)), counts)
        epochs, indexes = np.divmod(
            concat_ranges(preceding, counts), self.blocks[sources]
        )
        sizes = self.sizes[sources]
        blocks = indexes.copy()
        is_full = indexes < sizes // self.block_tokens
        keys = random_bits(self.seed, sources << 32 | epochs)[0]
        blocks[is_full] = permute(
            indexes[is_full], sizes[is_full] // self.block_tokens, keys[is_full]
        )
        remaining = (
            np.minimum(sizes, self.wanted[sources] - epochs * sizes)
            - indexes * self.block_tokens
        )
        slot_ids = np.random.default_rng([self.seed, shard, shard]).permutation(
            len(sources)
        )
        return (
            np.full(len(sources), shard),
            slot_ids,
            sources,
            epochs,
            blocks,
            np.minimum(remaining, self.block_tokens),
        )


@dataclass(frozen=True)
class Mixture:
    """The result of mixing sources.

    `layout` has one row per input row. Each row of `spans` assigns `length` tokens of a document, beginning at token
    `start`, to an `offset` within a `shard` and `slot`. `epoch` identifies the pass over the document's source.
    """

    layout: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return `(doc_id, size, source_size, target, taken)` per input row. `taken` includes repeated tokens."""
        sampled_tokens = self.spans.groupBy("number", "position").agg(
            F.sum("length").alias("taken")
        )
        usage_df = self.layout.join(
            sampled_tokens.hint("merge"), ["number", "position"], "left"
        )
        sampled_tokens = F.coalesce(
            F.when(F.col("size") > 0, F.col("taken")), F.lit(0)
        ).alias("taken")
        return usage_df.select(
            "doc_id", "size", "source_size", "target", sampled_tokens
        )

    def excerpts(self, documents: DataFrame) -> DataFrame:
        """Return the mixture as rows of `documents`, one per contiguous span of a document's words in an epoch.

        `text` is sliced to the span with whitespace preserved, so a fully sampled document is unchanged.
        """
        window_spec = Window.partitionBy("number", "position", "epoch").orderBy("start")
        merged_spans = (
            self.spans.withColumn(
                "skipped",
                F.col("start") + F.col("length") - F.sum("length").over(window_spec),
            )
            .groupBy("number", "position", "epoch", "skipped", "identity", "size")
            .agg(
                F.min("start").cast("int").alias("start"),
                F.sum("length").cast("int").alias("length"),
            )
        )
        unique_docs = documents.select(
            _document_key(), F.struct("*").alias("row")
        ).dropDuplicates(["identity"])
        words_with_whitespace = F.regexp_extract_all(
            "row.text", F.lit(rf"\s*+{WORD_PATTERN}\s*+"), 0
        )
        excerpt = F.array_join(
            F.slice(words_with_whitespace, F.col("start") + 1, F.col("length")), ""
        )
        text = F.when(F.col("length") == F.col("size"), F.col("row.text")).otherwise(
            excerpt
        )
        sampled_docs = unique_docs.join(merged_spans.hint("merge"), "identity")
        return sampled_docs.withColumn(
            "row", F.col("row").withField("text", text)
        ).select("row.*")


def _document_key() -> Column:
    return F.struct(
        F.xxhash64("doc_id", "source", "text").alias("hash"), "doc_id"
    ).alias("identity")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    token_ratio: float = 1.0,
    max_epochs: float = 3,
    block_tokens: int = 2048,
    shard_slots: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Build a weighted mixture of `(doc_id, text, source)` rows with `token_ratio` times the input token count.

    `weights` maps sources to weights, or is a function that takes the list of all sources, sorted by code point with
    null last. Each source contributes its `compute_capped_targets` value, rounded to a whole token. The result depends
    only on the rows and the seed. Null is treated as its own source, and sources without a weight contribute nothing.
    Null text has size 0. Duplicate rows and rows with a null id are treated as regular documents. Raises an error if
    there are more than `MAX_SOURCES` sources.
    """
    size = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = materialize(documents.select("doc_id", "source", _document_key(), size))
    source_stats = collect_bounded(
        doc_sizes.groupBy("source").agg(F.sum("size"), F.count("*")),
        MAX_SOURCES,
        "sources",
    )
    source_stats.sort(key=lambda row: (row[0] is None, row[0]))
    names = [row[0] for row in source_stats]
    sizes = np.array([row[1] for row in source_stats], np.int64)
    source_weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    if len(source_weights) != len(names) or not np.all(
        np.isfinite(source_weights) & (source_weights >= 0)
    ):
        raise ValueError("every source needs a finite weight that is not negative")
    targets = compute_capped_targets(
        sizes, source_weights, token_ratio * sizes.sum(), max_epochs
    )
    token_budgets = np.minimum(np.rint(targets), np.floor(max_epochs * sizes)).astype(
        np.int64
    )

    sources = zip(names, range(len(names)), sizes.tolist(), targets.tolist())
    sources = local_frame(
        documents.sparkSession,
        sources,
        "name string, number int, source_size bigint, target double",
    )
    joined_df = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")
    bucket_bits = max(
        10,
        (
            max((row[2] for row in source_stats), default=0) // BUCKET_DOCUMENTS
        ).bit_length(),
    )
    bucket = F.shiftright("identity.hash", 64 - bucket_bits)
    layout = running_total(joined_df, ["number"], ["identity"], F.col("size"), bucket)
    layout = materialize(
        layout.withColumnRenamed("before", "position").drop("group_total")
    )
    return Mixture(
        layout,
        _fill_slots(
            layout, Schedule(sizes, token_budgets, block_tokens, shard_slots, seed)
        ),
    )


def _fill_slots(layout: DataFrame, schedule: Schedule) -> DataFrame:
    spark = layout.sparkSession
    block_tokens = schedule.block_tokens
    slots = map_columns(
        spark.range(
            0,
            schedule.shards,
            numPartitions=task_count(spark, schedule.quotas.sum(), SLOTS_PER_TASK),
        ),
        lambda batches: (
            schedule.slots(shard)
            for batch in batches
            for shard in batch["id"].to_pylist()
        ),
        "shard bigint, slot int, number int, epoch int, block bigint, tokens int",
    )
    blocks = layout.filter("size > 0").withColumn(
        "block",
        F.explode(
            F.expr(
                f"sequence(position div {block_tokens}, (position + size - 1) div {block_tokens})"
            )
        ),
    )
    block_start = F.col("block") * block_tokens
    start = F.greatest("position", block_start)
    stop = F.least(F.col("position") + F.col("size"), block_start + F.col("tokens"))
    return (
        blocks.join(slots.hint("merge"), ["number", "block"])
        .withColumns(
            {
                "offset": start - block_start,
                "start": start - F.col("position"),
                "length": stop - start,
            }
        )
        .filter("length > 0")
        .drop("source_size", "target", "tokens")
    )

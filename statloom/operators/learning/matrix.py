"""A block-partitioned sample table for training many models in shared passes.

Resampling and tuning need hundreds of fits on the same rows. Running them sequentially would scan the table for each
iteration of each fit. Instead, all fits share each pass: the table is hash-partitioned into blocks of bounded size,
every task computes additive statistics of its block for a list of models, and Spark sums them per model.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.hashing import random_bits, shuffle_digest
from statloom.operators.joins import join_one_to_one
from statloom.operators.learning.blocks import BLOCK_COLUMNS, Block, IterativeModel
from statloom.operators.learning.resampling import (
    Split,
    add_learning_curve_order,
    assign_folds,
)
from statloom.operators.ordering import add_shuffled_positions
from statloom.operators.partials import (
    add,
    aggregate_partials,
    map_batches,
    pack,
    pack_tightly,
    group_batches_by_key,
    unpack,
)
from statloom.runtime import (
    broadcasting,
    materialize,
    parallelism,
    split_by_size,
    release_shuffles,
    task_count,
    union_all,
)

logger = logging.getLogger(__name__)

# Target number of feature values per block, and the approximate maximum number of rows.
BLOCK_VALUES = 1 << 22
BLOCK_ROWS = 1 << 15
# Maximum blocks per task. Processing several blocks in one task reduces the shuffle size.
BLOCKS_PER_TASK = 8
# The models of a pass are sent to every task. Above this serialized size they are split over several passes.
PASS_BYTES = 128 << 20
# Approximate shuffle budget per pass, in bytes per table value, and its lower bound. Models that exceed the budget run
# in sequential batches, so disk usage does not grow with the number of models.
SHUFFLE_BYTES_PER_VALUE = 6
MIN_SHUFFLE_BYTES = 160 << 20
MAX_LANES = 32
MAX_TILE_TASKS = 1 << 20
RING_SEED = -1
TILE_SEED = 0

# Arrays with one row per sample.
Columns = Sequence[np.ndarray]
Item = TypeVar("Item")
Model = TypeVar("Model", bound=IterativeModel)


class SampleMatrix:
    """A checkpointed table of `(sample_id, positive, features, folds, entry, block)`, one block per partition.

    With fewer blocks than cores, each block is read by several parallel *lanes*, each handling a subset of the models.
    """

    def __init__(self, df: DataFrame, num_rows: int, width: int, num_blocks: int):
        self.frame = df
        self.rows = num_rows
        self.width = width
        self.blocks = num_blocks
        self.spark = df.sparkSession
        self.statistics: dict[tuple, Any] = {}
        self._lane_frames: dict[int, DataFrame] = {}

    @classmethod
    def build(
        cls,
        samples: DataFrame,
        folds: int | None = None,
        reps: int = 1,
        learning_curve: bool = False,
        width: int | None = None,
        block_rows: int | None = None,
    ) -> SampleMatrix:
        """Build a matrix from a `(sample_id, positive, features)` DataFrame.

        Ids must be unique, and feature arrays must be finite and of equal length. `width` is the expected length.

        If `folds` is set, samples are assigned to stratified folds for `reps` repetitions, and `learning_curve` adds
        the ordering for learning curves. Otherwise the table's existing `folds` column, if any, is used.
        """
        keys = samples.select(
            "sample_id", "positive", F.size("features").alias("width")
        )
        keys = materialize(keys) if folds else keys
        num_rows, min_width, max_width = keys.agg(
            F.count("*"), F.min("width"), F.max("width")
        ).first()
        width = width or max_width or 1
        if num_rows and not min_width == max_width == width:
            raise ValueError(
                f"expected {width} features per sample, but found from {min_width} to {max_width}"
            )
        num_blocks = max(
            1,
            math.ceil(
                num_rows / (block_rows or min(BLOCK_ROWS, BLOCK_VALUES // width))
            ),
        )
        if folds:
            assignment = assign_folds(keys, folds, reps)
            assignment = (
                add_learning_curve_order(materialize(assignment), folds)
                if learning_curve
                else assignment
            )
            samples = join_one_to_one(
                samples, assignment.drop("positive"), "sample_id", num_rows, num_blocks
            )
        defaults = {
            name: F.array(F.lit(0))
            for name in ("folds", "entry")
            if name not in samples.columns
        }
        return cls(
            _repartition_by_block(samples.withColumns(defaults), num_blocks),
            num_rows,
            width,
            num_blocks,
        )

    def block_of(self, sample_id: Column) -> Column:
        return _block_of(sample_id, self.blocks)

    def draw(self, num_rows: int) -> Block:
        """Return a reproducible random sample of up to `num_rows` rows, in random order."""

        def collect_sample() -> Block:
            sampled = self.frame.orderBy(F.xxhash64("sample_id"), "sample_id").limit(
                num_rows
            )
            return (
                Block.from_arrow(sampled.select(*BLOCK_COLUMNS).toArrow())
                if self.rows
                else Block.empty(self.width)
            )

        return self.remember(("draw", num_rows), collect_sample)

    def in_ring(self, overlap: int) -> SampleMatrix:
        """Arrange the samples in a random circular order, split into overlapping blocks.

        Each block holds a contiguous segment followed by copies of the next `overlap` samples, so at least that many
        must exist. The result is not materialized and is recomputed on every pass.
        """
        num_blocks = max(1, min(self.blocks, self.rows // max(overlap, 1)))
        digest = shuffle_digest(F.lit(RING_SEED), F.col("sample_id"))
        positions = add_shuffled_positions(
            self.frame.select("sample_id"), [], digest, "sample_id"
        ).drop("group_size")
        segment_rows = max(1, self.rows // num_blocks)
        segments = join_one_to_one(
            self.frame, positions, "sample_id", self.rows, self.blocks
        )
        segments = segments.withColumn(
            "block",
            F.expr(f"int(least(position div {segment_rows}, {num_blocks - 1}))"),
        )
        copies = segments.filter(
            f"position - block * {segment_rows}L < {overlap}"
        ).withColumns(
            {
                "block": F.pmod(F.col("block") - 1, F.lit(num_blocks)),
                "position": F.col("position") + self.rows,
            }
        )
        ring = (
            segments.union(copies)
            .repartitionById(num_blocks, "block")
            .sortWithinPartitions("position")
        )
        return SampleMatrix(ring, self.rows, self.width, num_blocks)

    def recoded(
        self, encode: Callable[[np.ndarray], np.ndarray], element_type: str
    ) -> SampleMatrix:
        """Return a matrix with `encode` applied to each block's features, preserving the block assignment."""

        def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for block_id, table in group_batches_by_key(batches, "block"):
                block = Block.from_arrow(table)
                yield block_id, block.ids, block.y, encode(
                    block.x
                ), block.folds, block.entry

        source = self.frame.select("block", *BLOCK_COLUMNS)
        types = dict(source.dtypes) | {"features": f"array<{element_type}>"}
        encoded = map_batches(
            source,
            encode_partition,
            ", ".join(map(" ".join, types.items())),
            columnar=True,
        )
        return SampleMatrix(materialize(encoded), self.rows, self.width, self.blocks)

    def map(
        self,
        items: Sequence[Item],
        compute: Callable[[Item, Block], tuple],
        schema: str,
    ) -> DataFrame:
        """Apply `compute` to every (item, block) pair and return the resulting columns as a DataFrame."""

        def build_pass(lanes: list[bytes]) -> DataFrame:
            def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
                return (
                    columns
                    for _, columns in _compute_per_block(batches, lanes, compute)
                )

            return map_batches(
                self._in_lanes(len(lanes)), process_partition, schema, columnar=True
            )

        return union_all(
            build_pass(lanes) for lanes in self._passes(items, self.blocks)
        )

    def map_visits(
        self,
        route: Callable[[Block], tuple[np.ndarray, Columns]],
        items: Sequence[Item],
        compute: Callable[
            [list[Item], Iterator[Columns], Iterator[Columns]], Iterable[tuple]
        ],
        schema: str,
        aspect: int = 1,
    ) -> DataFrame:
        """Run a tiled join of each cell's queries and candidates, returning the columns `compute` yields for `items`.

        `route` returns a (sample, cell, role) mask of the cells in which a sample is a candidate (role 0) or a query
        (role 1), and the arrays to shuffle with the samples, ids first. Each cell's grid of block pairs is split into
        tiles of bounded size, so a skewed cell is spread over many tasks. A sample is sent once, compressed, to each
        tile in its row or column. `compute` receives a tile's queries and candidates in blocks, each sorted by id.

        Tiles are square by default. `aspect` gives them up to that many times more candidates and fewer queries, which
        suits samples with few features. Tiles are made smaller to use idle cores, unless there are enough items to
        parallelize across lanes, which all read the same copy of a tile.
        """
        (cell_counts,) = self.summarize(
            [None], lambda _, block: route(block)[0].sum(axis=0)
        )
        block_rows = max(1, math.ceil(self.rows / self.blocks))
        block_counts = np.maximum(-(-cell_counts // block_rows), 1)
        tile_side = BLOCKS_PER_TASK
        cores = parallelism(self.spark)
        if len(items) < 2 * cores:
            tile_side = min(
                tile_side, max(1, math.isqrt(block_counts.prod(axis=1).sum() // cores))
            )
        aspect = min(aspect, tile_side)
        grid_shapes = -(-block_counts // [tile_side * aspect, tile_side // aspect])
        routed = self._in_tiles(route, grid_shapes)
        num_tiles = int(grid_shapes.prod(axis=1).sum())

        def build_pass(lanes: list[bytes]) -> DataFrame:
            def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
                for slot, queries, candidates in _iter_tile_sides(batches, block_rows):
                    yield from compute(
                        [item for _, item in unpack(lanes[slot % len(lanes)])],
                        queries,
                        candidates,
                    )

            num_tasks = min(num_tiles, MAX_TILE_TASKS)
            tiles = routed.repartitionById(
                num_tasks, F.expr(f"int(tile % {num_tasks})")
            )
            # The coalesce merges no partitions, but without it Spark runs a union of single partitions as one task.
            ordered = tiles.sortWithinPartitions(
                "tile", F.desc("visiting"), "origin"
            ).coalesce(num_tasks * len(lanes))
            slots = (
                ordered.selectExpr("*", f"tile * {len(lanes)} + {lane} as slot")
                for lane in range(len(lanes))
            )
            return map_batches(
                union_all(slots), process_partition, schema, columnar=True
            )

        return union_all(
            map(
                build_pass,
                self._passes(
                    items,
                    math.gcd(num_tiles, cores) if num_tiles < cores else num_tiles,
                ),
            )
        )

    def summarize(
        self,
        items: Sequence[Item],
        compute_partial: Callable[[Item, Block], Any],
        finalize: Callable[[Item, Any], Any] = lambda item, total: total,
    ) -> list:
        """Sum `compute_partial` over all blocks per item, then apply `finalize`. Only final results are collected."""
        if not self.rows:
            return [
                finalize(item, compute_partial(item, Block.empty(self.width)))
                for item in items
            ]
        results = {}
        shuffle_bytes = [
            item.traffic(self.blocks) if isinstance(item, IterativeModel) else 0
            for item in items
        ]
        budget = (
            max(MIN_SHUFFLE_BYTES, SHUFFLE_BYTES_PER_VALUE * self.rows * self.width)
            if self.blocks > 1
            else math.inf
        )
        passes = (
            self._passes(items[batch], self.blocks, batch.start)
            for batch in split_by_size(shuffle_bytes, budget)
        )
        for lanes in itertools.chain.from_iterable(passes):
            with broadcasting(self.spark, lanes) as get_lanes:
                totals = self._totals(
                    self._in_lanes(len(lanes)), get_lanes, compute_partial, finalize
                )
                results |= {
                    row["item"]: unpack(row["total"])
                    for row in totals.toArrow().to_pylist()
                }
                if self.blocks > 1:
                    release_shuffles(totals)
        return [results[index] for index in range(len(items))]

    def fit(self, models: Sequence[Model]) -> list[Model]:
        """Train all models to completion, with one shared pass over all samples per iteration."""
        models = list(models)
        while pending := [
            index for index, model in enumerate(models) if not model.done
        ]:
            logger.info(
                "another pass over %d samples for %d of %d models",
                self.rows,
                len(pending),
                len(models),
            )
            updated = self.summarize(
                [models[index] for index in pending], _measure_block, _update_model
            )
            for index, model in zip(pending, updated):
                models[index] = model
        return models

    def remember(self, name: tuple, compute: Callable[[], Item]) -> Item:
        """Return the statistic cached under `name`, computing it on first access. Its size must be bounded."""
        if name not in self.statistics:
            self.statistics[name] = compute()
        return self.statistics[name]

    def per_split(
        self,
        name: Any,
        splits: Iterable[Split],
        compute: Callable[[list[Split]], Sequence],
    ) -> dict:
        """Return a cached training-set statistic per split. `compute` receives all uncached splits in one call."""
        splits = list(dict.fromkeys(splits))
        if missing := [
            split for split in splits if (name, split) not in self.statistics
        ]:
            self.statistics |= {
                (name, split): value
                for split, value in zip(missing, compute(missing), strict=True)
            }
        return {split: self.statistics[name, split] for split in splits}

    def _in_tiles(self, route: Callable, grid_shapes: np.ndarray) -> DataFrame:
        """Return compressed samples with their destination `tile`. `grid_shapes` holds tile counts by (cell, role)."""
        tile_counts = grid_shapes.prod(axis=1)
        offsets = tile_counts.cumsum() - tile_counts

        def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for block_id, table in group_batches_by_key(batches, "slot"):
                membership, columns = route(Block.from_arrow(table))
                salt = (random_bits(TILE_SEED, columns[0])[0] >> np.uint64(1)).astype(
                    np.int64
                )
                for cell, role in np.argwhere(membership.any(axis=0)).tolist():
                    grid = offsets[cell] + np.arange(tile_counts[cell]).reshape(
                        grid_shapes[cell]
                    )
                    buckets = np.where(
                        membership[:, cell, role], salt % grid_shapes[cell, role], -1
                    )
                    for bucket in np.unique(buckets[buckets >= 0]):
                        payload = pack_tightly(
                            [column[buckets == bucket] for column in columns]
                        )
                        yield grid.take(bucket, axis=role), role == 1, block_id, payload

        schema = "tiles array<bigint>, visiting boolean, origin bigint, parcel binary"
        payloads = map_batches(
            self._in_lanes(1), pack_partition, schema, columnar=False
        )
        return payloads.selectExpr(
            "explode(tiles) as tile", "visiting", "origin", "parcel"
        )

    def _totals(
        self,
        slots: DataFrame,
        get_lanes: Callable,
        compute_partial: Callable,
        finalize: Callable,
    ) -> DataFrame:
        def emit_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            return (
                ((index,), partial)
                for index, partial in _compute_per_block(
                    batches, get_lanes(), compute_partial
                )
            )

        def finalize_totals(totals: Iterator[tuple]) -> Iterator[tuple]:
            items = dict(pair for lane in get_lanes() for pair in unpack(lane))
            return ((key, finalize(items[key[0]], total)) for key, total in totals)

        return aggregate_partials(
            slots, emit_partials, "item int", add, self.blocks, finalize_totals
        )

    def _passes(
        self, items: Sequence, num_tasks: int, offset: int = 0
    ) -> list[list[bytes]]:
        """Serialize indexed items into contiguous, cost-balanced lanes, in as many passes as `PASS_BYTES` requires."""
        if not items:
            return []
        num_lanes = min(
            len(items), MAX_LANES, math.ceil(parallelism(self.spark) / num_tasks)
        )
        cost = np.array([getattr(item, "cost", 1) for item in items], float)
        lane_ids = ((cost.cumsum() - cost / 2) * num_lanes / cost.sum()).astype(int)
        groups = (
            np.flatnonzero(lane_ids == lane).tolist() for lane in np.unique(lane_ids)
        )
        lanes = [
            pack([(offset + index, items[index]) for index in group])
            for group in groups
        ]
        if sum(map(len, lanes)) <= PASS_BYTES or len(items) == 1:
            return [lanes]
        half = len(items) // 2
        return self._passes(items[:half], num_tasks, offset) + self._passes(
            items[half:], num_tasks, offset + half
        )

    def _in_lanes(self, count: int) -> DataFrame:
        if count not in self._lane_frames:
            coalesced = self.frame.coalesce(
                task_count(self.spark, self.blocks, BLOCKS_PER_TASK)
            )
            self._lane_frames[count] = union_all(
                coalesced.selectExpr(
                    f"block * {count}L + {lane} as slot", *BLOCK_COLUMNS
                )
                for lane in range(count)
            )
        return self._lane_frames[count]


def _block_of(sample_id: Column, num_blocks: int) -> Column:
    return F.pmod(F.hash(sample_id), F.lit(num_blocks))


def _repartition_by_block(samples: DataFrame, num_blocks: int) -> DataFrame:
    """Repartition the samples into one block per partition and materialize the result.

    Hash partitioning uses the same hash as `_block_of`. Spark skips the shuffle if a join has already done it.
    """
    partitioned = samples.withColumn("block", _block_of(F.col("sample_id"), num_blocks))
    partitioned = partitioned.repartition(num_blocks, "sample_id").sortWithinPartitions(
        "block", "sample_id"
    )
    materialized = materialize(partitioned)
    release_shuffles(partitioned)
    return materialized


def _compute_per_block(
    batches: Iterator[pa.RecordBatch], lanes: list[bytes], compute: Callable
) -> Iterator[tuple[int, Any]]:
    """Yield (item index, result) for each item and block. Each block is released before the next one is read."""
    for slot, table in group_batches_by_key(batches, "slot"):
        block = Block.from_arrow(table)
        del table
        for index, item in unpack(lanes[slot % len(lanes)]):
            yield index, compute(item, block)
        del block


def _iter_tile_sides(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[tuple[int, Iterator, Iterator]]:
    """Yield (slot, queries, candidates) per tile. Queries arrive first and are buffered; candidates are streamed."""
    rows = (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )
    for slot, tile in itertools.groupby(rows, lambda row: row["slot"]):
        queries = None
        for is_query, side in itertools.groupby(tile, lambda row: row["visiting"]):
            payloads = (row["parcel"] for row in side)
            if is_query:
                queries = _unpack_blocks(list(payloads), block_rows)
            elif queries:
                yield slot, queries, _unpack_blocks(payloads, block_rows)


def _unpack_blocks(payloads: Iterable[bytes], block_rows: int) -> Iterator[Columns]:
    pending = []

    def flush() -> Columns:
        columns = [np.concatenate(chunks) for chunks in zip(*pending)]
        pending.clear()
        order = columns[0].argsort()
        return [column[order] for column in columns]

    for payload in payloads:
        pending.append(unpack(payload))
        if (
            sum(len(ids) for ids, *_ in pending) + len(pending[-1][0]) // 2
            >= block_rows
        ):
            yield flush()
    if pending:
        yield flush()


def _measure_block(model: IterativeModel, block: Block) -> Any:
    return model.measure(block)


def _update_model(model: Model, total: Any) -> Model:
    model.update(total)
    return model

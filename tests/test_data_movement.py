"""Tests for the operators' shuffle volume and per-task memory usage."""

import time
import weakref
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from statloom.operators.learning.blocks import Block
from statloom.operators.learning.matrix import SampleMatrix, _compute_per_block
from statloom.operators.learning.moments import Moments
from statloom.operators.learning.neighbours import KnnSearch, knn_join
from statloom.operators.learning.resampling import Split, cv_splits
from statloom.operators.partials import pack, pack_tightly, unpack
from statloom.runtime import local_frame


def make_sample_matrix(spark, x: np.ndarray, **build_kwargs) -> SampleMatrix:
    rows = zip(range(len(x)), (np.arange(len(x)) % 3 == 0).tolist(), x.tolist())
    samples = local_frame(
        spark, rows, "sample_id long, positive boolean, features array<double>"
    )
    return SampleMatrix.build(samples, **build_kwargs)


def gaussian_noise(*shape: int) -> np.ndarray:
    return np.random.default_rng(0).normal(size=shape)


@pytest.fixture
def steps(spark, monkeypatch):
    """Capture `mapInArrow` input and output DataFrames and return a lookup by column name (last match by default)."""
    df_class, captured_dfs = type(spark.range(0)), []
    map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, transform, schema):
        captured_dfs.extend([df, map_in_arrow(df, transform, schema)])
        return captured_dfs[-1]

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return lambda column, index=-1: [df for df in captured_dfs if column in df.columns][
        index
    ]


def total_column_bytes(df, column: str) -> int:
    return df.agg(F.sum(F.length(column))).first()[0]


def test_pack_tightly_compresses_losslessly():
    low_cardinality = np.random.default_rng(0).choice(
        [0.0, -0.0, np.nan, np.inf, 0.1], (300, 40)
    )
    for array in (
        low_cardinality,
        gaussian_noise(300, 40).T,
        gaussian_noise(5000) > 0,
        np.arange(900)[::2],
        np.empty((7, 0)),
    ):
        restored = unpack(pack_tightly(array))
        assert (restored.dtype, restored.shape, restored.tobytes()) == (
            array.dtype,
            array.shape,
            array.tobytes(),
        )
    assert len(pack_tightly(low_cardinality)) < low_cardinality.nbytes / 16


@pytest.fixture
def large_tiles(monkeypatch):
    """Set parallelism to 1 so that, as on a large table, tiles are not split further to use idle cores."""
    monkeypatch.setattr("statloom.operators.learning.matrix.parallelism", lambda _: 1)


def test_knn_join_shuffles_only_selected_features(spark, steps, large_tiles):
    x = gaussian_noise(600, 60)
    search = KnnSearch(Split(), Moments.of(x).scaler([7, 30]), 1, among_themselves=True)
    actual = (
        knn_join(make_sample_matrix(spark, x), {0: search})
        .orderBy("sample_id")
        .collect()
    )
    z = search.scaler.apply(x)
    assert [row.neighbour_id for row in actual] == np.linalg.norm(
        z[:, None] - z, axis=2
    ).argsort()[:, 1].tolist()
    assert total_column_bytes(steps("parcel"), "parcel") < x.nbytes / 5


def make_block(x: np.ndarray) -> Block:
    return Block(
        np.arange(len(x)), np.arange(len(x)) % 3 == 0, x, *np.zeros((2, len(x), 1), int)
    )


def test_summarize_cleans_up_shuffle_files(spark):
    matrix = make_sample_matrix(spark, gaussian_noise(200, 2), block_rows=50)
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    assert matrix.summarize([None], lambda _, block: len(block.ids)) == [200]
    deadline = time.monotonic() + 3
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files


def test_partial_counts_are_compressed_before_shuffle(spark, steps):
    matrix = make_sample_matrix(spark, gaussian_noise(200, 2), block_rows=50)
    (counts,) = matrix.summarize(
        [None], lambda _, block: np.bincount(block.ids, minlength=50_000)
    )
    assert (
        counts.sum() == 200
        and total_column_bytes(steps("total", 0), "total") < counts.nbytes / 20
    )


def test_tile_merges_neighbour_lists_across_its_blocks(spark, steps, large_tiles):
    x = gaussian_noise(600, 4)
    search = KnnSearch(Split(), Moments.of(x).scaler(), 3, among_themselves=True)
    assert (
        knn_join(
            make_sample_matrix(spark, x, block_rows=50), {0: search}, cells=1
        ).count()
        == 1800
    )
    assert steps("neighbour_id").count() == 1800


def test_task_releases_each_block_before_building_next(monkeypatch):
    block_refs, live_counts = [], []

    def fake_from_arrow(_):
        live_counts.append(sum(ref() is not None for ref in block_refs))
        return make_block(gaussian_noise(2, 2))

    monkeypatch.setattr(Block, "from_arrow", fake_from_arrow)
    batches = iter([pa.record_batch({"slot": [0, 1, 2]})])
    list(
        _compute_per_block(
            batches,
            [pack([(0, None)])],
            lambda _, block: block_refs.append(weakref.ref(block)),
        )
    )
    assert live_counts == [0, 0, 0]


def test_tile_buffers_fewer_queries_than_streamed_candidates(spark, steps, large_tiles):
    x = gaussian_noise(800, 40)
    search = KnnSearch(Split(), Moments.of(x).scaler(), 1, among_themselves=True)
    knn_join(make_sample_matrix(spark, x, block_rows=100), {0: search})
    buffered_bytes = (
        steps("parcel")
        .filter("visiting")
        .groupBy("tile")
        .agg(F.sum(F.length("parcel")))
        .collect()
    )
    assert max(size for _, size in buffered_bytes) < 0.7 * x.nbytes


@pytest.fixture
def new_files(spark):
    """Return a function that lists files created in Spark's scratch directories during the test and not cleaned up."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    local_dirs = [
        Path(local_dir) for local_dir in (*local_dirs, spark.sparkContext._temp_dir)
    ]

    def list_files(pattern: str) -> set:
        return {file for local_dir in local_dirs for file in local_dir.rglob(pattern)}

    def list_leftover_files(pattern: str) -> set:
        deadline = time.monotonic() + 3
        while list_files(pattern) - initial_files and time.monotonic() < deadline:
            time.sleep(0.1)
        return list_files(pattern) - initial_files

    initial_files = list_files("*")
    return list_leftover_files


@pytest.mark.parametrize("block_rows", [50, 200])
def test_summarize_cleans_up_model_temp_files(spark, new_files, block_rows):
    matrix = make_sample_matrix(spark, gaussian_noise(200, 2), block_rows=block_rows)
    model = gaussian_noise(300_000)
    assert matrix.summarize(
        [model], lambda model, block: len(model) * len(block.ids)
    ) == [200 * len(model)]
    assert not new_files("tmp*")


def test_parallel_searches_share_one_shuffled_copy_of_each_tile(
    spark, steps, new_files, monkeypatch
):
    x = gaussian_noise(600, 200)
    matrix = make_sample_matrix(spark, x, folds=10, block_rows=150)
    moments = Moments.of(x)
    monkeypatch.setattr("statloom.operators.learning.matrix.parallelism", lambda _: 4)
    knn_join(
        matrix,
        {split.fold: KnnSearch(split, moments.scaler(), 1) for split in cv_splits(10)},
    )
    partition_ids = steps("neighbour_id").select(F.spark_partition_id())
    initial_files = new_files("shuffle_*.data")
    assert len(set(partition_ids.collect())) == 4
    assert (
        sum(file.stat().st_size for file in new_files("shuffle_*.data") - initial_files)
        < 2.2 * x.nbytes
    )

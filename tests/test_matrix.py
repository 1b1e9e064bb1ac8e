"""Tests for the `SampleMatrix` layout that every learner relies on."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.operators.learning import matrix as layout
from statloom.operators.learning.matrix import SampleMatrix
from statloom.operators.learning.resampling import Split


@pytest.fixture
def samples(spark):
    return spark.range(168).selectExpr(
        "id as sample_id", "id < 57 as positive", "array(double(id), 1D) as features"
    )


def test_models_over_byte_limit_are_split_across_passes(samples, monkeypatch):
    monkeypatch.setattr(layout, "PASS_BYTES", 2500)
    matrix = SampleMatrix.build(samples, block_rows=100)
    items = [bytes(1000 + extra) for extra in range(5)]
    assert matrix.summarize(items, lambda item, block: len(item) * len(block.ids)) == [
        168 * len(i) for i in items
    ]
    assert (
        matrix.map(
            items, lambda item, block: (len(item), block.ids), "size int, id long"
        )
        .distinct()
        .count()
        == 840
    )


def test_rejects_feature_arrays_of_unequal_length(samples):
    with pytest.raises(ValueError, match="from 1 to 2"):
        SampleMatrix.build(
            samples.withColumn(
                "features", F.expr("if(sample_id = 3, array(1D), features)")
            )
        )


def test_inner_splits_exclude_outer_test_fold():
    inner_splits = Split(held_out=(4,)).inner(folds=10, parts=3)
    assert sorted(fold for split in inner_splits for fold in split.held_out) == [
        1,
        2,
        3,
        5,
        6,
        7,
        8,
        9,
        10,
    ]
    assert {split.hidden for split in inner_splits} == {(4,)}

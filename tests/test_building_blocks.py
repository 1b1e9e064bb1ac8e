"""Tests for shared operators and helpers, and for the query plan shapes that scalability depends on."""

import math
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from statloom.functions.special import chi_square_tails, log_factorial
from statloom.operators.learning.neighbours import find_nearest_rows
from statloom.operators.partials import (
    add,
    aggregate_partials,
    downcast_counts,
    iter_rows,
    unpack,
)
from statloom.operators.preparation import Bins, Codes, categorize
from statloom.operators.summaries import histograms, profile_columns
from statloom.plans.heart import exams, risk
from statloom.runtime import (
    SizeLimitError,
    collect_bounded,
    local_frame,
    get_shared_dir,
)
from tests.brute_force import heart
from tests.support import assert_same


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(
            SimpleNamespace(
                sparkContext=context,
                conf={"spark.sql.warehouse.dir": "file:/warehouse"},
            )
        )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(SizeLimitError, match="more than 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")


def test_partial_aggregates_merge_across_multiple_levels(spark):
    def emit_partials(batches):
        return (
            ((row["id"] % 2,), (1, np.full(3, row["id"]))) for row in iter_rows(batches)
        )

    totals = aggregate_partials(
        spark.range(1000, numPartitions=70), emit_partials, "parity int", sources=70
    ).collect()
    actual = {
        parity: (unpack(total)[0], unpack(total)[1].tolist())
        for parity, total in totals
    }
    assert len(totals) == 2 and actual == {
        0: (500, [249_500] * 3),
        1: (500, [250_000] * 3),
    }


def test_adding_downcast_counts_does_not_overflow():
    counts = downcast_counts(np.array([0, 255]))
    assert counts.dtype == np.uint8 and add(counts, counts).tolist() == [0, 510]


def test_categorize_does_not_chain_recodes_and_respects_closed_bin_edge(spark):
    df = local_frame(
        spark, [(1, 60.0), (2, 59.0), (3, None)], "`the.code` int, age double"
    )
    rules = {
        "the.code": Codes({1: "2", 2: "it's \\1"}),
        "age": Bins((60,), ("young", "old"), closed="left"),
    }
    assert categorize(df, rules).collect() == [
        ("2", "old"),
        ("it's \\1", "young"),
        (None, None),
    ]


def test_quartiles_are_exact_across_magnitudes(spark):
    rng = np.random.default_rng(0)
    values = np.append(
        rng.normal(size=300) * 10.0 ** rng.integers(-200, 5, 300), [0.0, -0.0, 5e-324]
    )
    df = local_frame(
        spark, [(value, None) for value in values], "spread double, absent int"
    )
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    spread_row = (
        "spread",
        303,
        0,
        values.min(),
        q1,
        median,
        values.mean(),
        q3,
        values.max(),
    )
    assert_same(
        profile_columns(df, df.columns),
        [spread_row, ("absent", 303, 303, *[None] * 6)],
        ["measure"],
        atol=0,
    )


def test_histogram_edges_and_constant_groups(spark):
    df = local_frame(
        spark,
        [("a", v) for v in (0, 0.1, 0.1 + 0.2, 0.4)] + [("b", 7)] * 3,
        "key string, v double",
    )
    expected = [("a", 1, 2), ("a", 2, 0), ("a", 3, 1), ("a", 4, 1), ("b", 1, 3)]
    assert_same(
        histograms(df, ["key"], "v", bins=4).select("key", "bin", "n"),
        expected,
        ["key", "bin"],
    )


def test_log_factorial(spark):
    numbers = [0, 1, 2, 63, 64, 65, 1000, 10**13]
    actual = (
        local_frame(spark, zip(numbers), "n bigint")
        .select(log_factorial(F.col("n")))
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx(
        [math.lgamma(n + 1) for n in numbers], rel=1e-14
    )


@pytest.mark.parametrize("df", [1, 2, 4, 15, 24, 35])
def test_chi_square_tails(df):
    statistics = np.array([0, 0.01, 1, df, 3 * df, 900])
    expected = [
        heart.chi_square_tails(statistic, df) for statistic in statistics.tolist()
    ]
    np.testing.assert_allclose(
        np.transpose(chi_square_tails(statistics, df)), expected, rtol=1e-9
    )


@settings(database=None, deadline=None)
@given(
    arrays(
        float,
        st.tuples(st.integers(1, 60), st.integers(0, 4)),
        elements=st.sampled_from([0, 1, 2, 1e-4, 1e4, 1e30]),
    ),
    st.integers(1, 8),
)
def test_nearest_rows_are_exact_with_ties_and_outliers(x, k):
    distances = np.linalg.norm(x[:, None] - x, axis=2)
    indices, actual_distances = find_nearest_rows(x, x, k)
    np.testing.assert_allclose(
        actual_distances, np.sort(distances)[:, :k], rtol=1e-12, atol=1e-9
    )
    is_near = np.sort(distances)[:, :k] < 100
    np.testing.assert_array_equal(
        indices[is_near], distances.round(9).argsort(kind="stable")[:, :k][is_near]
    )

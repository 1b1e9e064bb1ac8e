"""Check point pattern statistics against brute-force pairwise implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from statloom.operators.partials import pack
from statloom.operators.spatial.patterns import PointPatterns, distance_band_join
from statloom.plans.microscopy import slides
from statloom.runtime import local_frame
from statloom.sources.store import ResultStore
from tests.brute_force import spatial as brute
from tests.support import assert_same, collect_as_pandas, write_rows

CURVE_KEY = ["slide_id", "mark", "step"]


def curve_rows(data_dir, compute_curves, min_points=2, first_step=0, pooled=False):
    for (slide, mark), points in brute.load(data_dir).items():
        if points.n >= min_points and (mark == "all" or not pooled):
            key = (slide,) if pooled else (slide, mark)
            yield from [
                (*key, *row)
                for row in zip(range(513), points.r, *compute_curves(points))
            ][first_step:]


def make_single_pattern(spark, coords, side_length):
    rows = [(1, point_id, float(x), float(y)) for point_id, (x, y) in enumerate(coords)]
    windows = local_frame(
        spark,
        [(1, 0, side_length, 0, side_length)],
        "source long, xmin double, xmax double, ymin double, ymax double",
    )
    return PointPatterns.bind(
        local_frame(spark, rows, "source long, point_id long, x double, y double"),
        windows,
    )


def test_bind_points_keeps_or_rejects_every_point(spark, awkward, tmp_path):
    statuses = collect_as_pandas(slides.bind_points(spark, awkward, str(tmp_path)))
    store = ResultStore(spark, tmp_path)
    valid = collect_as_pandas(store.read("kept_points"))
    rejected = collect_as_pandas(store.read("rejected_points").drop("x", "y"))
    assert sorted([*valid.point_id, *rejected.point_id]) == sorted(statuses.point_id)
    assert rejected.status.value_counts().to_dict() == {
        "no_position": 2,
        "outside": 2,
        "no_slide": 1,
    }
    assert valid.x.between(valid.xmin, valid.xmax).all()


def test_distance_band_join_returns_all_pairs_in_dense_grid_cell(spark):
    coords = np.random.default_rng(3).uniform(0, 1.1, (1500, 2))
    within_radius = np.linalg.norm(coords[:, None] - coords, axis=2) <= 1
    pairs = distance_band_join(make_single_pattern(spark, coords, 10), 1.0)
    assert (
        pairs.count()
        == pairs.select("point_a", "point_b").distinct().count()
        == np.triu(within_radius, 1).sum()
    )


BANDS = {
    slides.dependence_bands: lambda p: {"K": p.k_and_l()[3], "L": p.k_and_l()[6]},
    slides.spacing_bands: lambda p: {"F": p.f[2], "G": p.g[2], "J": p.j()[0]},
    slides.inhom_bands: lambda p: {
        "L": p.inhomogeneous_l(),
        "G": p.inhomogeneous_spacing(p.xy),
    },
}


@pytest.mark.parametrize("job", BANDS, ids=lambda job: job.__name__)
def test_envelopes_are_deterministic_and_observed_curves_match_brute_force(
    spark, awkward, job
):
    actual = collect_as_pandas(job(spark, awkward))
    assert_same(
        job(spark, awkward),
        actual,
        [name for name in (*CURVE_KEY, "statistic") if name in actual],
    )
    actual = actual if "mark" in actual else actual.assign(mark="all")
    for key, rows in actual.sort_values("step").groupby(["slide_id", "mark"]):
        for statistic, curve in BANDS[job](brute.load(awkward)[key]).items():
            np.testing.assert_allclose(
                rows[rows.statistic == statistic].observed, curve, rtol=1e-6, atol=1e-6
            )
    non_null = actual.dropna(subset=["observed", "lo", "hi"])
    assert (
        non_null.outside
        == ((non_null.observed < non_null.lo) | (non_null.observed > non_null.hi))
    ).all()
    assert actual.outside.count() == len(non_null)
    assert (non_null.lo <= non_null.hi).all() and (actual.alpha == 0.02).all()


@pytest.mark.parametrize("job", BANDS, ids=lambda job: job.__name__)
def test_envelope_false_positive_rate_is_near_alpha_for_uniform_patterns(
    spark, tmp_path, job
):
    rng = np.random.default_rng(4)
    write_rows(
        tmp_path, "slides", [(slide, 5, 105, -40, 40, None) for slide in range(40)]
    )
    write_rows(
        tmp_path,
        "cell_points",
        [
            (i, rng.integers(40), *rng.uniform((5, -40), (105, 40)), None)
            for i in range(2000)
        ],
    )
    actual = collect_as_pandas(job(spark, str(tmp_path))).query(
        "statistic != 'J' and lo < hi"
    )
    assert 0.003 < actual.outside.dropna().mean() < 0.05

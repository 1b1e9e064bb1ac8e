"""Tests for hierarchical clustering, k-means, mixture models and cluster summaries."""

import math

import numpy as np
import pytest
from statloom.operators.clustering.hierarchy import (
    agglomerate,
    fit_approximate_ward,
    group_linkage,
)
from statloom.operators.clustering.kmeans import KMeans, fit_best_kmeans
from statloom.operators.clustering.microclusters import compute_silhouette_scores
from statloom.operators.clustering.mixture import fit_mixtures
from statloom.operators.learning.matrix import SampleMatrix
from statloom.plans.genes import plates
from statloom.runtime import ConvergenceError, local_frame
from tests.brute_force import genes as brute


def group_by_plate(data_dir):
    cohort = brute.load(data_dir)
    return cohort, [
        (plate, np.flatnonzero(cohort.plates == plate)) for plate in set(cohort.plates)
    ]


def make_sample_matrix(spark, x, **build_kwargs):
    rows = [(i, False, values) for i, values in enumerate(x.tolist())]
    return SampleMatrix.build(
        local_frame(
            spark, rows, "sample_id long, positive boolean, features array<double>"
        ),
        **build_kwargs
    )


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(0)
    return rng.normal(size=(3000, 5)) + 4 * np.eye(5)[rng.integers(4, size=3000)]


def test_squared_ward_heights_account_for_total_sum_of_squares(blobs):
    x = blobs[:50]
    tree = agglomerate(brute.distances(x), "ward_squared")
    assert np.square(tree.height).sum() / 2 == pytest.approx(
        np.square(x - x.mean(0)).sum()
    )


def test_group_linkage_rejects_oversized_group(spark):
    samples = spark.range(5000).selectExpr(
        "7L as plate_id", "id as sample_id", "array(double(id)) as features"
    )
    with pytest.raises(Exception, match="plate_id 7 has more than 4096 rows"):
        group_linkage(samples, "plate_id").count()


def test_microclusters_approximate_exact_silhouette_and_ward(spark, blobs):
    matrix = make_sample_matrix(spark, blobs)
    fits = fit_best_kmeans(matrix, [2, 4, 10])
    distances = brute.distances(blobs)
    exact_scores = {
        k: brute.silhouette(distances, fit.assign(blobs)) for k, fit in fits.items()
    }
    assert compute_silhouette_scores(matrix, fits) == pytest.approx(
        exact_scores, abs=0.005
    )
    approx_labels = fit_approximate_ward(matrix, 4, cells=500).assign(blobs)
    assert brute.adjusted_rand(approx_labels, brute.ward_clusters(blobs, 4)) > 0.9


def test_clustering_is_independent_of_partitioning(spark, blobs):
    def compute_metrics(matrix):
        kmeans = fit_best_kmeans(matrix, [4], starts=2)
        logliks = [fit.loglik for fit in fit_mixtures(matrix, kmeans, ["VEE", "VVE"])]
        return [
            kmeans[4].wss,
            compute_silhouette_scores(matrix, kmeans)[4],
            *logliks,
            *fit_approximate_ward(matrix, 4, 50).tree.height,
        ]

    assert compute_metrics(
        make_sample_matrix(spark, blobs, block_rows=100)
    ) == pytest.approx(compute_metrics(make_sample_matrix(spark, blobs)))


def test_gene_panel_fits_are_independent_of_block_count(spark, cohort):
    def compute_metrics(num_blocks):
        matrix = make_sample_matrix(spark, x, block_rows=math.ceil(len(x) / num_blocks))
        kmeans = fit_best_kmeans(matrix, [2, 3], starts=2, cells=500)
        mixtures = fit_mixtures(matrix, kmeans, ["EII", "VVE"], cells=500)
        assert matrix.blocks == num_blocks
        return [*(fit.wss for fit in kmeans.values()), *(fit.bic for fit in mixtures)]

    x = brute.load(cohort).panel
    expected = pytest.approx(compute_metrics(1), rel=1e-9)
    assert compute_metrics(5) == expected and compute_metrics(40) == expected


def test_kmeans_initialization_covers_small_outlier_cluster(spark, blobs):
    fit = fit_best_kmeans(
        make_sample_matrix(spark, np.vstack([blobs, 200 + blobs[:2]])),
        [5],
        starts=3,
        cells=60,
    )[5]
    assert sorted(fit.sizes)[0] == 2


def test_kmeans_raises_if_not_converged_within_max_steps(blobs, monkeypatch):
    monkeypatch.setattr("statloom.operators.clustering.kmeans.MAX_STEPS", 2)
    model = KMeans(blobs[:4])
    with pytest.raises(ConvergenceError):
        while not model.done:
            model.update(model.measure_points(blobs, np.ones(len(blobs))))


def assert_covariance_constraints(family, covariances):
    eigvals = np.linalg.eigvalsh(covariances)
    volumes = eigvals.prod(axis=1, keepdims=True) ** (1 / 5)
    assert family[0] == "V" or np.allclose(volumes, volumes[0])
    assert family[1] == "V" or np.allclose(
        eigvals / volumes, eigvals[0] / volumes[0] if family[1] == "E" else 1
    )
    assert family[2] != "I" or np.allclose(covariances, covariances * np.eye(5))
    assert family[2] != "E" or np.allclose(
        covariances @ covariances[0], covariances[0] @ covariances
    )

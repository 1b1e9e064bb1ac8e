"""Principal component analysis (PCA) for low-dimensional feature arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.arrays import dot, double_array
from statloom.functions.special import safe_divide


@dataclass(frozen=True)
class Projection:
    """The leading unit eigenvectors of the covariance matrix (one per row) and their explained variance ratios."""

    components: np.ndarray
    shares: np.ndarray

    def apply(self, samples: DataFrame) -> DataFrame:
        """Add `pc1`, `pc2`, ...: the dot products of `features` with the components."""
        scores = {
            f"pc{i}": dot(F.col("features"), double_array(axis))
            for i, axis in enumerate(self.components, 1)
        }
        return samples.withColumns(scores)


def fit_pca(
    samples: DataFrame, num_features: int, num_components: int = 2
) -> Projection:
    """Fit PCA in one aggregation over `features`. Each component's largest-magnitude loading is made positive."""
    rows, cols = np.triu_indices(num_features)
    covariance_exprs = (
        f"coalesce(covar_samp(features[{i}], features[{j}]), 0D)"
        for i, j in zip(rows, cols)
    )
    covariance = np.zeros((num_features, num_features))
    covariance[rows, cols] = covariance[cols, rows] = samples.selectExpr(
        *covariance_exprs
    ).first()
    eigvals, eigvecs = np.linalg.eigh(covariance)
    components = eigvecs.T[::-1][:num_components]
    top_loadings = np.take_along_axis(
        components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
    )
    return Projection(
        components * np.sign(top_loadings),
        safe_divide(eigvals[::-1][:num_components], eigvals.sum()),
    )

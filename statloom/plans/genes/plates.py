"""Exact hierarchical clustering of the gene panel within each assay plate, which holds at most 384 samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.clustering.descriptions import convex_hulls
from statloom.operators.clustering.hierarchy import (
    group_clusters,
    group_distances,
    group_heatmaps,
    group_linkage,
)
from statloom.operators.clustering.projection import fit_pca
from statloom.operators.contingency import crosstab
from statloom.plans.catalog import job
from statloom.plans.genes.samples import (
    OUTCOME_COUNTS,
    PANEL,
    load_panel,
    panel_position,
)

WARD_CLUSTERS = 4


@job
def plate_pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between the samples on each plate."""
    return group_distances(load_panel(spark, data_dir), "plate_id")


@job
def plate_ward_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Ward linkage of each plate, with one row per merge."""
    return group_linkage(load_panel(spark, data_dir), "plate_id")


@job
def plate_ward_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sample to a cluster by cutting its plate's Ward dendrogram into four clusters."""
    clusters_df = group_clusters(load_panel(spark, data_dir), "plate_id", WARD_CLUSTERS)
    return clusters_df.select(
        "sample_id", "plate_id", "label", "cluster", "cluster_size"
    )


@job
def plate_cluster_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count good and poor outcomes in each plate's Ward clusters, to show how well clusters align with outcomes."""
    return crosstab(
        plate_ward_clusters(spark, data_dir),
        ["plate_id", "cluster"],
        "label",
        OUTCOME_COUNTS,
    )


@job
def plate_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plate's clustered heatmap data: row-scaled values, with samples and genes in dendrogram order."""
    cells_df = group_heatmaps(load_panel(spark, data_dir), "plate_id").withColumn(
        "feature", panel_position("feature")
    )
    return cells_df.select(
        "sample_id", "feature", "plate_id", "row_order", "column_order", "value"
    )


@job
def cluster_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the convex hulls of each plate's Ward clusters, projected onto the first two principal components."""
    panel_df = load_panel(spark, data_dir)
    projected_df = fit_pca(panel_df, len(PANEL)).apply(
        group_clusters(panel_df, "plate_id", WARD_CLUSTERS)
    )
    return convex_hulls(projected_df, ["plate_id", "cluster"])

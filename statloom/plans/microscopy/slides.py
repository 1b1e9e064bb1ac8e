"""Spatial statistics of the cell positions that the slide scanner reports, pooled and per strain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.spatial.bands import randomness_bands
from statloom.operators.spatial.curves import curve_table
from statloom.operators.spatial.dependence import PairCorrelation, RipleyK, fry_counts
from statloom.operators.spatial.inhomogeneous import Inhomogeneous
from statloom.operators.spatial.intensity import (
    kernel_surfaces,
    mean_intensity,
    quadrat_tests,
    quadrats,
)
from statloom.operators.spatial.nearest import nearest_points
from statloom.operators.spatial.patterns import (
    BOUNDS,
    PointPatterns,
    classify_points,
    distance_band_join,
)
from statloom.operators.spatial.spacing import Spacing
from statloom.operators.spatial.tiles import PackedPatterns, pack_patterns
from statloom.plans.catalog import job
from statloom.runtime import materialize
from statloom.sources.store import ResultStore
from statloom.sources.tables import read_table

STRAINS = {1: "red", 2: "green"}
COUNT_GRID = 6
TEST_GRIDS = (4, 5, 6)
CONTACT_DISTANCE = 2.0

# The estimates that are tested against complete spatial randomness (CSR).
TESTED_DEPENDENCE = RipleyK(("k_iso", "l_iso"))
TESTED_SPACING = Spacing(("f_km", "g_km", "j_km"))


def _load_slide_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = (read_table(spark, data_dir, name) for name in ("cell_points", "slides"))
    return [table.withColumnRenamed("slide_id", "source") for table in tables]


def _load_patterns(spark: SparkSession, data_dir: str) -> PointPatterns:
    return PointPatterns.bind(*_load_slide_tables(spark, data_dir), STRAINS)


def _load_marked_patterns(spark: SparkSession, data_dir: str) -> PackedPatterns:
    return pack_patterns(_load_patterns(spark, data_dir))


def _load_pooled_patterns(spark: SparkSession, data_dir: str) -> PackedPatterns:
    return pack_patterns(_load_patterns(spark, data_dir).pooled())


def _rename_source_to_slide_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("source", "slide_id")


@job
def bind_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate cells against their slide's observation window. Writes valid cells, and rejected cells with a status."""
    store = ResultStore(spark, out_dir)
    points = materialize(
        _rename_source_to_slide_id(
            classify_points(*_load_slide_tables(spark, data_dir))
        )
    )
    store.write("kept_points", points.filter("status = 'kept'").drop("status"))
    store.write(
        "rejected_points", points.filter("status != 'kept'").drop("coincident", *BOUNDS)
    )
    return points.select("point_id", "slide_id", "status", "coincident")


@job
def pattern_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate intensity (cells per unit area), with the standard error under a Poisson model."""
    return _rename_source_to_slide_id(mean_intensity(_load_patterns(spark, data_dir)))


@job
def quadrat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cell counts and intensities on a 6 by 6 quadrat grid."""
    return _rename_source_to_slide_id(
        quadrats(_load_patterns(spark, data_dir), COUNT_GRID, COUNT_GRID)
    )


@job
def quadrat_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests of uniform intensity on grids with 4, 5 and 6 quadrats per side."""
    return _rename_source_to_slide_id(
        quadrat_tests(_load_patterns(spark, data_dir), TEST_GRIDS)
    )


@job
def kernel_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate kernel-smoothed intensity surfaces on a 128 by 128 grid."""
    return _rename_source_to_slide_id(
        kernel_surfaces(_load_marked_patterns(spark, data_dir))
    )


@job
def close_point_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of cells on the same slide that are at most two micrometres apart."""
    return _rename_source_to_slide_id(
        distance_band_join(_load_patterns(spark, data_dir), CONTACT_DISTANCE)
    )


@job
def nearest_point_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cell's nearest neighbour and its distance to the edge of the observation window."""
    nearest = _rename_source_to_slide_id(
        nearest_points(_load_pooled_patterns(spark, data_dir))
    )
    return nearest.select(
        "point_id", "slide_id", "neighbour_id", "distance", "edge_distance"
    )


@job
def fry_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the offsets between nearby cells for Fry plots, which show preferred directions and spacings."""
    return _rename_source_to_slide_id(
        fry_counts(_load_marked_patterns(spark, data_dir))
    )


@job
def ripley_k_l(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Ripley's K and Besag's L with three edge corrections. Values above the CSR curve indicate clustering."""
    return _rename_source_to_slide_id(
        curve_table(_load_marked_patterns(spark, data_dir), RipleyK())
    )


@job
def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pair correlation function, which exceeds 1 at distances where cells cluster."""
    return _rename_source_to_slide_id(
        curve_table(_load_marked_patterns(spark, data_dir), PairCorrelation())
    ).filter("step > 0")


@job
def empty_space_f(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the empty-space function F, the CDF of the distance from an arbitrary location to the nearest cell."""
    return _rename_source_to_slide_id(
        curve_table(
            _load_marked_patterns(spark, data_dir),
            Spacing(("f_theo", "f_rs", "f_km", "f_cs")),
        )
    )


@job
def nearest_neighbour_g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the G function, the CDF of the distance from a cell to its nearest neighbour."""
    return _rename_source_to_slide_id(
        curve_table(
            _load_marked_patterns(spark, data_dir),
            Spacing(("g_theo", "g_rs", "g_km", "g_han")),
        )
    )


@job
def j_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate J = (1 - G) / (1 - F), which is below 1 for clustered cells and above 1 for regularly spaced ones."""
    return _rename_source_to_slide_id(
        curve_table(_load_marked_patterns(spark, data_dir), Spacing(("j_km", "j_rs")))
    )


@job
def inhom_l(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pooled pattern's inhomogeneous L function, which adjusts for spatially varying intensity."""
    return _rename_source_to_slide_id(
        curve_table(_load_pooled_patterns(spark, data_dir), Inhomogeneous(("l_inhom",)))
    ).drop("mark")


@job
def inhom_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pooled pattern's inhomogeneous F, G and J, which adjust for spatially varying intensity."""
    statistic = Inhomogeneous(("f_inhom", "g_inhom", "j_inhom"))
    return _rename_source_to_slide_id(
        curve_table(_load_pooled_patterns(spark, data_dir), statistic)
    ).drop("mark")


@job
def dependence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each pattern's K and L fall outside the envelope of 99 CSR simulations."""
    return _rename_source_to_slide_id(
        randomness_bands(_load_marked_patterns(spark, data_dir), TESTED_DEPENDENCE)
    )


@job
def spacing_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each pattern's F, G and J fall outside the envelope of 99 CSR simulations."""
    return _rename_source_to_slide_id(
        randomness_bands(_load_marked_patterns(spark, data_dir), TESTED_SPACING)
    )


@job
def inhom_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each pooled pattern's inhomogeneous L, F, G and J fall outside the envelope of 99 CSR simulations."""
    return _rename_source_to_slide_id(
        randomness_bands(_load_pooled_patterns(spark, data_dir), Inhomogeneous())
    ).drop("mark")

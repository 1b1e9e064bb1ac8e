"""Point patterns as DataFrames: points joined to the rectangular window of their source (a slide or an image)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import join_lookup, salted_join
from statloom.operators.preparation import lookup
from statloom.runtime import materialize

BOUNDS = ("xmin", "xmax", "ymin", "ymax")
POOLED = "all"


@dataclass(frozen=True)
class PointPatterns:
    """Point patterns and their observation windows.

    `windows` has columns `(source, xmin, xmax, ymin, ymax)`, and `points` has those plus `(point_id, x, y, strain)`.
    Every source has a pooled pattern, whose `mark` is `all`, and one for each strain named in `strains`. Reported
    lengths are coordinates divided by `unit`.
    """

    windows: DataFrame
    points: DataFrame
    strains: Mapping[int, str] = field(default_factory=dict)
    unit: float = 1.0

    @classmethod
    def bind(
        cls,
        points: DataFrame,
        windows: DataFrame,
        strains: Mapping[int, str] | None = None,
    ) -> PointPatterns:
        """Build patterns from the `(source, point_id, x, y, strain)` rows within their source's window (inclusive)."""
        return cls(
            windows,
            join_lookup(points, windows, ["source"], ["point_id"]).filter(_inside()),
            strains or {},
        )

    def pooled(self) -> PointPatterns:
        return replace(self, strains={})

    def rescaled(self, factor: float) -> PointPatterns:
        """Return a copy with `unit` multiplied by `factor`. Coordinates are unchanged, which preserves exact ties."""
        return replace(self, unit=self.unit * factor)

    def marked_windows(self) -> DataFrame:
        """Return one row per pattern, including empty patterns."""
        return self.windows.withColumn(
            "mark", F.explode(F.lit([POOLED, *self.strains.values()]))
        )

    def marked_points(self) -> DataFrame:
        """Explode each point into one row per pattern that it belongs to."""
        marks = lookup(
            "strain",
            {strain: [POOLED, name] for strain, name in self.strains.items()},
            default=[POOLED],
        )
        return self.points.withColumn("mark", F.explode(marks))

    def area(self) -> Column:
        return F.expr("(xmax - xmin) * (ymax - ymin)") / self.unit**2


def _inside() -> Column:
    return F.expr("x between xmin and xmax and y between ymin and ymax")


def classify_points(points: DataFrame, windows: DataFrame) -> DataFrame:
    """Add each point's window, its `status` (no_slide, no_position, outside or kept), and whether it is `coincident`
    with another `kept` point from the same source."""
    status = (
        F.when(F.col("xmin").isNull(), "no_slide")
        .when(F.expr("x is null or y is null or isnan(x) or isnan(y)"), "no_position")
        .when(_inside(), "kept")
        .otherwise("outside")
    )
    location_keys = ["source", "x", "y"]
    duplicates_df = materialize(
        points.dropna(subset=["x", "y"])
        .groupBy(*location_keys)
        .count()
        .filter("count > 1")
    )
    with_counts_df = join_lookup(
        points, duplicates_df, location_keys, ["point_id"], "left"
    )
    classified_df = join_lookup(
        with_counts_df, windows, ["source"], ["point_id"], "left"
    ).withColumn("status", status)
    return classified_df.withColumn(
        "coincident", F.expr("status = 'kept' and count is not null")
    ).drop("count")


def distance_band_join(patterns: PointPatterns, radius: float) -> DataFrame:
    """Return `(source, point_a, point_b, dx, dy, distance)` for same-source point pairs at most `radius` apart.

    Uses an equi-join on grid cells as wide as the radius. Each cell is joined to itself and four of its neighbours, so
    every pair is generated once. Dense cells are salted to mitigate skew.
    """
    # The margin prevents rounding error from placing points exactly `radius` apart in non-adjacent cells.
    width = radius * patterns.unit * (1 + 1e-9)
    cells_df = patterns.points.selectExpr(
        "source",
        f"floor((x - xmin) / {width!r}D) as i",
        f"floor((y - ymin) / {width!r}D) as j",
        "point_id",
        "x",
        "y",
    )
    offsets_sql = "inline(array(struct(0, 0), struct(0, 1), struct(1, -1), struct(1, 0), struct(1, 1))) as (di, dj)"
    probe_df = cells_df.selectExpr("*", offsets_sql).selectExpr(
        "source",
        "i + di as i",
        "j + dj as j",
        "di = 0 and dj = 0 as home",
        "point_id as other",
        "x as u",
        "y as v",
    )
    is_ordered = F.col("point_id") < F.col("other")
    dx, dy = (
        F.when(is_ordered, F.col(b) - F.col(a)).otherwise(F.col(a) - F.col(b))
        for a, b in ("xu", "yv")
    )
    distance = F.sqrt(dx * dx + dy * dy)
    return (
        salted_join(
            cells_df, probe_df, ["source", "i", "j"], ["point_id"], rows_per_salt=1024
        )
        .filter((is_ordered | ~F.col("home")) & (distance <= radius * patterns.unit))
        .select(
            "source",
            F.least("point_id", "other").alias("point_a"),
            F.greatest("point_id", "other").alias("point_b"),
            (dx / patterns.unit).alias("dx"),
            (dy / patterns.unit).alias("dy"),
            (distance / patterns.unit).alias("distance"),
        )
    )

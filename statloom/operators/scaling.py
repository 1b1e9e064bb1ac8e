"""Z-score standardisation of array columns."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.arrays import z_scores
from statloom.functions.special import safe_divide
from statloom.runtime import collect_bounded

MAX_FEATURES = 100_000


@dataclass(frozen=True)
class Scaler:
    """Compute (x - centre) / scale at the zero-based indices in `features`. Constant features (scale 0) become 0."""

    features: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def apply(self, x: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Select and scale `features` from a full-width matrix, for the given `rows` (all by default)."""
        if rows is not None and len(self.features) * 8 < x.shape[1]:
            scaled = x[np.ix_(rows, self.features)]
        else:
            scaled = (x if rows is None else x[rows]).take(self.features, axis=1)
        scaled -= self.centre
        scaled *= safe_divide(1.0, self.scale, default=0)
        return scaled

    def column(self, values: Column) -> Column:
        """Scale an array column that contains only the selected features."""
        return z_scores(values, self.centre, self.scale)


def standardize(df: DataFrame, column: str = "features") -> DataFrame:
    """Replace an array column with z-scores, using each feature's mean and sample standard deviation over all rows."""
    sd = F.when(F.min("value") < F.max("value"), F.stddev_samp("value")).otherwise(0.0)
    stats_df = (
        df.select(F.posexplode(column).alias("feature", "value"))
        .groupBy("feature")
        .agg(F.avg("value"), sd)
    )
    features, mean, sd = np.reshape(
        sorted(collect_bounded(stats_df, MAX_FEATURES, "features")), (-1, 3)
    ).T
    return df.withColumn(
        column, Scaler(features.astype(int), mean, sd).column(F.col(column))
    )

"""Sufficient statistics for categorical data.

Only `cell_counts` scans the input rows. It returns at most one row per cell and group regardless of input size, and
all other statistics are roll-ups of that result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.arrays import literal_array
from statloom.operators.networks.domain import Domain
from statloom.runtime import parallelism

# Number of nodes marginalized per stage of the full roll-up.
NODES_PER_STAGE = 4


def cell_counts(df: DataFrame, domain: Domain, by: Sequence[str] = ()) -> DataFrame:
    """Count the complete rows for each group and combination of levels. Returns `(by, key, n)`."""
    counts = df.groupBy(*by, domain.row_key().alias("key")).agg(F.count("*").alias("n"))
    # Reference the aggregate to prevent predicate pushdown: after the shuffle, the key is a column rather than a long
    # expression.
    return counts.filter(
        F.when(domain.subset_of("key") == domain.everything, F.col("n")) > 0
    )


def _marginalize(
    counts: DataFrame, masks: Iterable[int], by: Sequence[str], value_col: str
) -> DataFrame:
    exploded = counts.select(
        *by, "key", value_col, F.explode(literal_array(masks, "bigint")).alias("mask")
    )
    return exploded.groupBy(*by, F.expr("key & mask as key")).agg(
        F.sum(value_col).alias(value_col)
    )


def marginals(
    cells: DataFrame,
    domain: Domain,
    subsets: Iterable[int],
    by: Sequence[str] = (),
    value_col: str = "n",
) -> DataFrame:
    """Sum `value_col` for each subset of nodes. Implements grouping sets with a single explode and aggregation."""
    return _marginalize(
        cells,
        [domain.field_mask(subset) for subset in sorted(set(subsets))],
        by,
        value_col,
    )


def all_marginals(cells: DataFrame, domain: Domain) -> DataFrame:
    """Compute `marginals` for every subset, a few nodes per stage, to process far fewer rows than a full cube."""
    domain.require_enumerable()
    for start in range(0, len(domain.nodes), NODES_PER_STAGE):
        stage_size = min(NODES_PER_STAGE, len(domain.nodes) - start)
        masks = [
            domain.field_mask(domain.everything & ~(dropped << start))
            for dropped in range(1 << stage_size)
        ]
        partition_key = F.col("key").bitwiseAND(masks[-1])
        cells = _marginalize(
            cells.repartition(parallelism(cells.sparkSession), partition_key),
            masks,
            (),
            "n",
        )
    return cells

"""Nearest-neighbour imputation of missing categorical values.

Rows with the same levels are interchangeable apart from their ids, so donors are limited to the k lowest ids per cell
and each distinct incomplete key (pattern) is imputed once. Both are bounded by the domain size, not the row count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import broadcast_if_small
from statloom.operators.networks.domain import Domain
from statloom.operators.ordering import top_k_per_group
from statloom.operators.partials import map_batches
from statloom.runtime import SizeLimitError, materialize, task_count

# Limits the size of the donor index, which is sent to every task.
MAX_DONORS = 1 << 22
# Number of pattern-to-cell distances a task holds in memory at a time.
DISTANCES_PER_CHUNK = 1 << 19
PATTERNS_PER_TASK = 1 << 16


def impute_levels(df: DataFrame, domain: Domain, id_col: str, k: int = 10) -> DataFrame:
    """Impute each null level with the mode of the row's `k` nearest complete rows.

    Uses Hamming distance over the row's observed nodes. Distance ties are broken by lowest id, and mode ties by code
    point order. Adds `imputed`, the names of the nodes that were null. Values stay null if there are no donors.
    """
    domain.require_enumerable()
    if domain.cells * k > MAX_DONORS:
        raise SizeLimitError(
            f"{k} donors for each of {domain.cells} combinations of levels are too many to share"
        )
    keyed = materialize(df.withColumn("key", domain.row_key()).drop(*domain.nodes))
    is_complete = domain.subset_of("key") == domain.everything
    donors = (
        top_k_per_group(keyed.filter(is_complete), ["key"], [id_col], k)
        .select("key", id_col, "rank")
        .toArrow()
    )
    cells, donor_ranks = _build_donor_index(donors, k)

    def impute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches if len(cells) else ():
            patterns = batch["key"].to_numpy()
            for chunk in np.array_split(
                patterns, len(patterns) * len(cells) // DISTANCES_PER_CHUNK + 1
            ):
                yield chunk, _impute_keys(chunk, cells, donor_ranks, domain)

    num_tasks = task_count(df.sparkSession, domain.keys, PATTERNS_PER_TASK)
    patterns = (
        keyed.filter(~is_complete).select("key").distinct().repartition(num_tasks)
    )
    imputed_keys = map_batches(
        patterns, impute_batches, "key bigint, filled bigint", columnar=True
    )
    null_markers = (
        F.when(domain.level_of("key", node).isNull(), node).otherwise("")
        for node in domain.nodes
    )
    missing_nodes = F.array_remove(F.array(*null_markers), "")
    return (
        keyed.join(broadcast_if_small(imputed_keys, domain.keys), "key", "left")
        .withColumn("filled", F.coalesce("filled", "key"))
        .withColumns({node: domain.level_of("filled", node) for node in domain.nodes})
        .select(*df.columns, missing_nodes.alias("imputed"))
    )


def _build_donor_index(donors: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct donor cells and the global id ranks of each cell's first k donors, padded with -1."""
    keys, ids, ranks = (column.to_numpy() for column in donors.columns)
    cells, cell_indices = np.unique(keys, return_inverse=True)
    donor_ranks = np.full((len(cells), k), -1)
    donor_ranks[cell_indices, ranks - 1] = ids.argsort().argsort()
    return cells, donor_ranks


def _impute_keys(
    patterns: np.ndarray, cells: np.ndarray, ranks: np.ndarray, domain: Domain
) -> np.ndarray:
    observed = domain.decode(patterns).astype(np.int8)
    donor_levels = domain.decode(cells).astype(np.int8)
    k = ranks.shape[1]
    distance = np.zeros((len(patterns), len(cells)), np.int8)
    for node in range(len(domain.nodes)):
        # A missing value adds 1 to the distance to every donor, so it does not affect the ranking.
        distance += observed[:, node, None] != donor_levels[:, node].copy()
    offsets = distance.astype(np.int64) * ranks.size
    # The k nearest donors all belong to the top k cells, ranked by each cell's first donor.
    top = np.argpartition(offsets + ranks[:, 0], min(k, len(cells)) - 1, axis=1)[:, :k]
    sentinel = np.iinfo(np.int64).max
    sort_keys = np.where(
        ranks[top] < 0,
        sentinel,
        np.take_along_axis(offsets, top, 1)[..., None] + ranks[top],
    )
    cutoff = np.sort(sort_keys.reshape(len(patterns), top.shape[1] * k), axis=1)[
        :, k - 1, None, None
    ]
    neighbour_counts = ((sort_keys <= cutoff) & (sort_keys < sentinel)).sum(axis=2)
    one_hot_levels = donor_levels[top][..., None] == np.arange(1, max(domain.sizes) + 1)
    modes = (
        np.einsum("pc,pcnl->pnl", neighbour_counts, one_hot_levels).argmax(axis=2) + 1
    )
    return domain.encode(np.where(observed > 0, observed, modes))

"""Network scores: log-likelihood, AIC, BIC and K2. Higher is better.

Each node's score decomposes into a family term minus a parent term, and each term depends only on a subset of nodes.
Terms are therefore aggregated once per subset and reused across graphs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.arrays import double_array, total
from statloom.functions.special import log_factorial
from statloom.operators.joins import broadcast_if_small
from statloom.operators.networks.counts import all_marginals, marginals
from statloom.operators.networks.domain import Domain
from statloom.operators.networks.graphs import families
from statloom.runtime import collect_bounded, local_frame, shuffle_partition_count

SCORE_TYPES = ("bic", "aic", "loglik", "k2")
# Relative tolerance for ties, since the scores of equivalent graphs differ only by rounding error.
TIE_TOLERANCE = 1e-11
MAX_SUBSETS = 1 << 16


def _subset_terms(
    counts: DataFrame, domain: Domain, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each subset's marginal counts N into `n` = sum(N), `entropy` = sum(N ln N) and, for r = 1, 2, ...
    levels, `evidence[r - 1]` = sum(ln((N + r - 1)! / (r - 1)!))."""
    n = F.col("n")
    log_rising_factorials = [log_factorial(n)]
    for i in range(1, max(domain.sizes)):
        log_rising_factorials.append(log_rising_factorials[-1] + F.log((n + i) / i))
    return counts.groupBy(*by, domain.subset_of("key").alias("subset")).agg(
        F.sum(n).alias("n"),
        F.expr("sum(n * ln(greatest(n, 1))) as entropy"),
        F.array(*map(F.sum, log_rising_factorials)).alias("evidence"),
    )


def score_graphs(
    cells: DataFrame, graphs: DataFrame, domain: Domain, by: Sequence[str] = ()
) -> DataFrame:
    """Score every graph against each group's cell counts. Returns `(by, net, n, params, loglik, aic, bic, k2)`."""
    graph_subsets = families(graphs, domain).selectExpr(
        "net",
        "stack(2, family, 1, 1, q * (r - 1), parents, -1, r, 0L) as (subset, sign, r, params)",
    )
    subset_counts = collect_bounded(
        graph_subsets.groupBy("subset").count(), MAX_SUBSETS, "distinct families"
    )
    if by:
        # A group has at most one row per cell, so all its roll-ups fit in one task and need no further shuffle.
        cells = cells.repartition(shuffle_partition_count(cells.sparkSession), *by)
    else:
        # Add a zero-count cell so every graph gets an output row even for empty input. It does not affect the scores.
        placeholder_key = int(domain.encode(np.ones(len(domain.nodes))))
        cells = cells.unionByName(
            local_frame(
                cells.sparkSession, [(placeholder_key, 0)], "key bigint, n bigint"
            )
        )
    terms = _subset_terms(
        marginals(cells, domain, [row.subset for row in subset_counts], by), domain, by
    )
    sign = F.col("sign")
    params = F.col("params")
    loglik = F.col("loglik")
    return (
        terms.join(
            broadcast_if_small(
                graph_subsets, sum(row["count"] for row in subset_counts)
            ),
            "subset",
        )
        .groupBy(*by, "net")
        .agg(
            F.max("n").alias("n"),
            F.sum("params").alias("params"),
            F.sum(sign * F.col("entropy")).alias("loglik"),
            F.sum(sign * F.element_at("evidence", F.col("r"))).alias("k2"),
        )
        .withColumns({"aic": loglik - params, "bic": loglik - params * F.log("n") / 2})
        .select(*by, "net", "n", "params", "loglik", "aic", "bic", "k2")
    )


@dataclass(frozen=True)
class FamilyScores:
    """Scores for every node and parent set, computed from `n` rows. Indexed as `tables[score_type][node, parents]`."""

    n: int
    tables: dict[str, np.ndarray]

    def score(self, parents: Sequence[int], score_type: str) -> float:
        return math.fsum(
            self.tables[score_type][node, subset] for node, subset in enumerate(parents)
        )

    def score_column(self, parents: Column, score_type: str) -> Column:
        """Compute `score` for a `parents` column using lookups in a literal array."""
        table = self.tables[score_type]
        flat = double_array(table.ravel())
        return total(
            F.transform(
                parents,
                lambda subset, node: F.get(
                    flat, node * table.shape[1] + subset.cast("int")
                ),
            )
        )


def score_all_families(cells: DataFrame, domain: Domain) -> FamilyScores:
    """Score every node and parent set in one roll-up job, so structure search needs no more passes over the data."""
    subsets = np.arange(domain.everything + 1)
    n = 0
    entropy = np.zeros(len(subsets))
    evidence = np.zeros((len(subsets), max(domain.sizes)))
    for row in collect_bounded(
        _subset_terms(all_marginals(cells, domain), domain),
        MAX_SUBSETS,
        "subsets of nodes",
    ):
        n = row.n
        entropy[row.subset] = row.entropy
        evidence[row.subset] = row.evidence
    sizes = np.array(domain.sizes)[:, None]
    node_bits = 1 << np.arange(len(domain.nodes))[:, None]
    family_masks = subsets | node_bits
    params = np.where(subsets & node_bits, sizes, 1).prod(axis=0) * (sizes - 1)
    loglik = entropy[family_masks] - entropy
    tables = {
        "bic": loglik - params * math.log(max(n, 1)) / 2,
        "aic": loglik - params,
        "loglik": loglik,
        "k2": evidence[family_masks, 0] - evidence[subsets, sizes - 1],
    }
    return FamilyScores(n, tables)

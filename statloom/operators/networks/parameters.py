"""Conditional probability tables (CPTs) and the joint distributions derived from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.operators.networks.counts import marginals
from statloom.operators.networks.domain import Domain
from statloom.operators.networks.graphs import families
from statloom.operators.networks.scores import MAX_SUBSETS
from statloom.operators.preparation import lookup
from statloom.runtime import collect_bounded


def fit_tables(
    cells: DataFrame, graphs: DataFrame, domain: Domain, prior_weight: float = 1.0
) -> DataFrame:
    """Fit each graph's CPTs by Bayesian estimation. Returns `(net, index, key, n, p)`; `key` covers the node's family.

    The prior is uniform over each table, with equivalent sample size `prior_weight`, so unseen parent configurations
    get a uniform distribution.
    """
    nodes = families(graphs, domain)
    family_rows = collect_bounded(
        nodes.select("family").distinct(), MAX_SUBSETS, "distinct families"
    )
    grid = nodes.withColumn("key", F.explode(domain.keys_of("family")))
    counts = grid.join(
        marginals(cells, domain, [row.family for row in family_rows]), "key", "left"
    ).fillna(0, ["n"])
    parent_window = Window.partitionBy(
        "net", "index", F.col("key").bitwiseAND(domain.field_mask_of("parents"))
    )
    prior = prior_weight / F.col("q")
    p = (F.col("n") + prior / F.col("r")) / (F.sum("n").over(parent_window) + prior)
    return counts.select("net", "index", "key", "n", p.alias("p"))


def describe_tables(tables: DataFrame, domain: Domain) -> DataFrame:
    """Decode fitted CPTs into `(net, node, parent_levels, level, n, p)`, with parents like 'age=old,sex=male'."""
    decoded = tables.withColumn(
        "levels", F.array(*(domain.level_of("key", node) for node in domain.nodes))
    )
    parent_levels = F.transform(
        "levels",
        lambda level, i: F.when(
            i != F.col("index"), F.concat(domain.name_of(i), F.lit("="), level)
        ),
    )
    return decoded.select(
        "net",
        domain.name_of("index").alias("node"),
        F.concat_ws(",", parent_levels).alias("parent_levels"),
        F.get("levels", "index").alias("level"),
        "n",
        "p",
    )


def joint_cells(tables: DataFrame, graphs: DataFrame, domain: Domain) -> DataFrame:
    """Compute each graph's joint distribution `(net, key, p)` by multiplying one CPT entry per node for each cell."""
    domain.require_enumerable()
    factors = (
        families(graphs, domain)
        .select("net", "index", domain.field_mask_of("family").alias("mask"))
        .withColumn("cell", F.explode(domain.keys_of(f"{domain.everything}L")))
        .withColumn("key", F.col("cell").bitwiseAND(F.col("mask")))
        .join(tables, ["net", "index", "key"])
    )
    return factors.groupBy("net", F.col("cell").alias("key")).agg(
        F.product("p").alias("p")
    )


def marginal_tables(
    joint: DataFrame, domain: Domain, groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute the exact marginal distribution of each group of nodes. Returns `(net, nodes, levels, p)`."""
    subsets = {domain.subset(group): group for group in groups}
    if len(subsets) < len(groups):
        raise ValueError("two groups name the same nodes")
    marginalized = marginals(joint, domain, subsets, ["net"], "p").withColumn(
        "subset", domain.subset_of("key")
    )
    levels = F.array(*(domain.level_of("key", node) for node in domain.nodes))
    named = marginalized.withColumn("nodes", lookup("subset", subsets))
    return named.select(
        "net",
        "nodes",
        F.transform("nodes", lambda n: levels[domain.index_of(n)]).alias("levels"),
        "p",
    )


def compare_risks(
    joint: DataFrame,
    domain: Domain,
    outcome: tuple[str, str],
    baselines: Mapping[str, str],
) -> DataFrame:
    """Compare the probability of `outcome`, a `(node, level)` pair, at each level of a factor with its baseline level.

    Returns `(net, factor, level, p_joint, p_conditional, joint_ratio, relative_risk)`.
    """
    node, level = outcome
    pairs = marginal_tables(joint, domain, [(factor, node) for factor in baselines])
    p_joint = F.sum(F.when(F.col("levels")[1] == level, F.col("p")))
    risks = pairs.groupBy(
        "net", F.col("nodes")[0].alias("factor"), F.col("levels")[0].alias("level")
    ).agg(p_joint.alias("p_joint"), (p_joint / F.sum("p")).alias("p_conditional"))
    is_baseline = F.col("level") == lookup("factor", baselines)
    window = Window.partitionBy("net", "factor")
    ratios = {"joint_ratio": F.col("p_joint"), "relative_risk": F.col("p_conditional")}
    return risks.withColumns(
        {
            name: p / F.max(F.when(is_baseline, p)).over(window)
            for name, p in ratios.items()
        }
    )

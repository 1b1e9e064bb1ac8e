"""Bayesian network fitting and disease risk inference on the heart exams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.joins import broadcast_if_small
from statloom.operators.networks.graphs import valid_graphs
from statloom.operators.networks.inference import (
    Inference,
    evidence_from_levels,
    evidence_from_tests,
)
from statloom.operators.networks.parameters import (
    compare_risks,
    describe_tables,
    fit_tables,
    joint_cells,
    marginal_tables,
)
from statloom.operators.networks.scores import score_all_families
from statloom.operators.preparation import deduplicate_by_key
from statloom.plans.catalog import job
from statloom.plans.heart.exams import FINDINGS, HEART, load_exam_levels
from statloom.plans.heart.expertise import (
    FINAL_NETWORK,
    clinical_scenarios,
    expert_graphs,
)
from statloom.plans.heart.structure import (
    build_edited_networks,
    load_cell_counts,
    load_graphs,
    run_searches,
)
from statloom.runtime import materialize
from statloom.sources.store import ResultStore
from statloom.sources.tables import read_table

DISEASE = ("target", "disease")

# The pairs of findings that are reported jointly with the diagnosis, and the risk factors with their baseline levels.
FINDING_PAIRS = [("exang", "cp"), ("oldpeak", "slope"), ("chol", "oldpeak")]
RISK_BASELINES = {"chol": "normal", "sex": "female"}


def fit_expert_network(
    spark: SparkSession, data_dir: str, store: ResultStore | None = None
) -> Inference:
    """Fit the expert network to the complete exams, and write its probability tables if a store is given."""
    graph = expert_graphs(spark, [FINAL_NETWORK])
    cpts = fit_tables(load_cell_counts(spark, data_dir), graph, HEART)
    if store:
        cpts = materialize(cpts)
        store.write("expert_probability_tables", describe_tables(cpts, HEART))
    return Inference(cpts, graph, HEART)


def deduplicate_scenarios(queries: DataFrame) -> DataFrame:
    """Deduplicate by `query_id`, encoding `tests` as the more compact `evidence` before the shuffle."""
    encoded = queries.withColumn(
        "evidence", evidence_from_tests(F.col("tests"), HEART)
    ).drop("tests")
    return deduplicate_by_key(encoded, "query_id")


def predict_disease_risk(queries: DataFrame, inference: Inference) -> DataFrame:
    """Return one row per query and network, with `status` (ok, impossible or invalid) and `p_disease`."""
    p_evidence = F.col("p_evidence")
    status = (
        F.when(p_evidence.isNull(), "invalid")
        .when(p_evidence == 0, "impossible")
        .otherwise("ok")
    )
    predictions = inference.answer(deduplicate_scenarios(queries), DISEASE)
    return predictions.withColumns(
        {"status": status, "p_disease": F.col("p_event")}
    ).drop("p_evidence", "p_event")


def finding_pair_tables(joint: DataFrame) -> DataFrame:
    marginals = marginal_tables(
        joint, HEART, [(*pair, "target") for pair in FINDING_PAIRS]
    )
    nodes, levels = F.col("nodes"), F.col("levels")
    flattened = marginals.select(
        "net", nodes[0], nodes[1], levels[0], levels[1], levels[2], "p"
    )
    return flattened.toDF(
        "net", "node_a", "node_b", "level_a", "level_b", "target", "p"
    )


def _fit_candidates(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    graphs = valid_graphs(load_graphs(spark, data_dir))
    return fit_tables(load_cell_counts(spark, data_dir), graphs, HEART), graphs


def quarantine_invalid_graphs(graphs: DataFrame, store: ResultStore) -> DataFrame:
    """Quarantine networks with cycles or unknown nodes, recording the reason, and return the valid ones."""
    store.write(
        "rejected_networks",
        graphs.filter(F.col("reason").isNotNull()).select("net", "reason"),
    )
    return valid_graphs(graphs)


@job
def fit_probability_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and write the conditional probability tables (CPTs) of every valid candidate network."""
    store = ResultStore(spark, out_dir)
    graphs = quarantine_invalid_graphs(load_graphs(spark, data_dir), store)
    cpts = fit_tables(load_cell_counts(spark, data_dir), graphs, HEART)
    return store.write("probability_tables", describe_tables(cpts, HEART))


@job
def scenario_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact probability of heart disease for each patient scenario and valid candidate network."""
    queries = read_table(spark, data_dir, "evidence_queries").select(
        "query_id", "tests"
    )
    return predict_disease_risk(
        queries, Inference(*_fit_candidates(spark, data_dir), HEART)
    )


@job
def clinical_scenario_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of heart disease for the 19 standard scenarios under each expert and learned network."""
    counts = materialize(load_cell_counts(spark, data_dir))
    learned_graphs = build_edited_networks(
        spark, run_searches(score_all_families(counts, HEART))
    )
    graphs = materialize(
        expert_graphs(spark).select(learned_graphs.columns).union(learned_graphs)
    )
    inference = Inference(fit_tables(counts, graphs, HEART), graphs, HEART)
    return predict_disease_risk(clinical_scenarios(spark), inference).drop("status")


@job
def expert_network_inference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each scenario's evidence probability under the expert network, and write the CPTs and results."""
    store = ResultStore(spark, out_dir)
    scenarios = deduplicate_scenarios(
        read_table(spark, data_dir, "evidence_queries").select("query_id", "tests")
    )
    results = fit_expert_network(spark, data_dir, store).answer(scenarios, DISEASE)
    is_valid = F.col("p_evidence").isNotNull()
    return store.write(
        "evidence_probabilities",
        results.select("query_id", is_valid.alias("valid"), "p_evidence"),
    )


@job
def exam_risk_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every exam with the expert network's probability of disease, conditioned on its non-null findings."""
    exams = load_exam_levels(spark, data_dir).select(
        "exam_id",
        F.expr(" + ".join(f"int({node} is not null)" for node in FINDINGS)).alias(
            "n_known"
        ),
        "target",
        evidence_from_levels(FINDINGS, HEART).alias("evidence"),
    )
    # Each finding is null or one of a few levels, so the number of distinct patterns is bounded for any input size.
    patterns = (
        exams.select("evidence").distinct().withColumn("pattern", F.col("evidence"))
    )
    risks = (
        fit_expert_network(spark, data_dir)
        .answer(patterns, DISEASE)
        .selectExpr("pattern as evidence", "p_event")
    )
    max_patterns = math.prod(len(HEART.levels[node]) + 1 for node in FINDINGS)
    joined = exams.join(broadcast_if_small(risks, max_patterns), "evidence")
    scored = joined.select(
        "exam_id", "n_known", "target", F.col("p_event").alias("p_disease")
    )
    return ResultStore(spark, out_dir).write("exam_risk", scored)


@job
def joint_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate network's exact joint distribution of the diagnosis with three pairs of findings."""
    return finding_pair_tables(joint_cells(*_fit_candidates(spark, data_dir), HEART))


@job
def risk_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disease risk by cholesterol level and by sex, relative to a baseline, for each candidate network."""
    return compare_risks(
        joint_cells(*_fit_candidates(spark, data_dir), HEART),
        HEART,
        DISEASE,
        RISK_BASELINES,
    )

"""End-to-end pipeline for the heart study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.networks.counts import cell_counts
from statloom.operators.networks.graphs import format_arcs, compare_graphs
from statloom.operators.networks.inference import Inference
from statloom.operators.networks.parameters import (
    compare_risks,
    describe_tables,
    fit_tables,
    joint_cells,
)
from statloom.operators.networks.scores import score_all_families
from statloom.plans.catalog import job
from statloom.plans.heart.exams import HEART, load_exam_levels
from statloom.plans.heart.risk import (
    DISEASE,
    RISK_BASELINES,
    predict_disease_risk,
    finding_pair_tables,
    quarantine_invalid_graphs,
)
from statloom.plans.heart.structure import (
    describe_searches,
    describe_traces,
    build_edited_networks,
    load_graphs,
    run_searches,
)
from statloom.runtime import run_concurrently, materialize, union_all
from statloom.sources.store import ResultStore
from statloom.sources.tables import read_table


def _angina_risk(pair_tables: DataFrame) -> DataFrame:
    """Compute each network's probability of disease given exercise-induced angina and chest pain."""
    symptomatic = pair_tables.filter(
        "node_a = 'exang' and level_a = 'angina' and level_b = 'chest.pain'"
    )
    p_joint = F.sum(F.when(F.col("target") == "disease", F.col("p")))
    return symptomatic.groupBy("net").agg((p_joint / F.sum("p")).alias("p_disease"))


@job
def heart_network_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn and edit networks, compare them with the manually defined ones, fit them all and score every scenario.

    Returns one summary row per final network. The output tables identify networks as `<origin>/<net>` to avoid name
    collisions between manually defined and learned networks.
    """
    store = ResultStore(spark, out_dir)
    exams = load_exam_levels(spark, data_dir)
    counts, manual_graphs, _ = run_concurrently(
        spark,
        [
            lambda: materialize(cell_counts(exams, HEART)),
            lambda: quarantine_invalid_graphs(load_graphs(spark, data_dir), store),
            lambda: store.write("incomplete_exams", exams.filter(~F.col("complete"))),
        ],
    )
    scores = score_all_families(counts, HEART)
    searches = run_searches(scores)
    graphs_by_origin = {
        "drawn": manual_graphs,
        "learned": build_edited_networks(spark, searches),
    }
    graphs = materialize(
        union_all(
            df.withColumn("net", F.concat(F.lit(f"{origin}/"), "net"))
            for origin, df in graphs_by_origin.items()
        )
    )
    cpts = materialize(fit_tables(counts, graphs, HEART))
    joint = joint_cells(cpts, graphs, HEART)
    queries = read_table(spark, data_dir, "evidence_queries").select(
        "query_id", "tests"
    )
    outputs = store.write_all(
        {
            "scenario_risk": lambda: predict_disease_risk(
                queries, Inference(cpts, graphs, HEART)
            ),
            "risk_ratios": lambda: compare_risks(joint, HEART, DISEASE, RISK_BASELINES),
            "joint_distributions": lambda: finding_pair_tables(joint),
            "network_differences": lambda: compare_graphs(graphs, HEART),
            "probability_tables": lambda: describe_tables(cpts, HEART),
            "searched_networks": lambda: describe_searches(spark, searches, scores),
            "search_traces": lambda: describe_traces(spark, searches),
        }
    )
    name_parts = F.split("net", "/", 2)
    summary = graphs.join(_angina_risk(outputs["joint_distributions"]), "net").select(
        name_parts[0].alias("origin"),
        name_parts[1].alias("net"),
        F.lit(scores.n).cast("long").alias("n"),
        format_arcs(F.col("parents"), HEART).alias("arcs"),
        scores.score_column(F.col("parents"), "bic").alias("bic"),
        "p_disease",
    )
    return store.write("network_summary", summary)

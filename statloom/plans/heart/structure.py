"""Scoring, comparing, editing and learning network structures on the heart exams."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.joins import join_lookup
from statloom.operators.networks.counts import cell_counts
from statloom.operators.networks.graphs import (
    apply_edits,
    arc_count,
    arc_table,
    parents_to_arcs,
    compare_graphs,
    read_graphs,
    valid_graphs,
)
from statloom.operators.networks.scores import (
    SCORE_TYPES,
    TIE_TOLERANCE,
    FamilyScores,
    score_all_families,
    score_graphs,
)
from statloom.operators.networks.search import (
    SearchResult,
    hill_climb,
    find_optimal_graph,
    tabu_search,
)
from statloom.plans.catalog import job
from statloom.plans.heart.exams import HEART, impute_exams, load_exam_levels
from statloom.plans.heart.expertise import expert_graphs
from statloom.runtime import local_frame, materialize
from statloom.sources.store import ResultStore
from statloom.sources.tables import read_table

SEARCHES = {"tabu": tabu_search, "hc": hill_climb}
TRACE_MOVES = 100

# The learned networks to fit: each one's (algorithm, score type), and the edits that make its arcs medically plausible.
LEARNED_NETWORKS = {
    "TBIC": (
        ("tabu", "bic"),
        [
            ("reverse", "cp", "target"),
            ("reverse", "age", "oldpeak"),
            ("drop", "age", "sex"),
            ("reverse", "target", "sex"),
        ],
    ),
    "TAIC": (
        ("tabu", "aic"),
        [
            ("drop", "age", "sex"),
            ("reverse", "age", "oldpeak"),
            ("reverse", "fbs", "trestbps"),
        ],
    ),
    "HAIC": (
        ("hc", "aic"),
        [
            ("drop", "age", "sex"),
            ("reverse", "fbs", "trestbps"),
            ("reverse", "age", "oldpeak"),
            ("reverse", "cp", "oldpeak"),
            ("reverse", "sex", "slope"),
            ("reverse", "sex", "target"),
        ],
    ),
}

Searches = Mapping[tuple[str, str], SearchResult]


def load_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complete exams for each combination of levels."""
    return cell_counts(load_exam_levels(spark, data_dir), HEART)


def load_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually defined candidate networks, including invalid ones."""
    return read_graphs(read_table(spark, data_dir, "net_arcs"), HEART)


@job
def network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate network by log-likelihood, AIC, BIC and K2. Invalid networks get null scores."""
    graphs = load_graphs(spark, data_dir)
    counts = materialize(load_cell_counts(spark, data_dir))
    scores = score_graphs(counts, valid_graphs(graphs), HEART)
    return graphs.join(scores, "net", "left").select(
        "net",
        F.col("reason").isNull().alias("valid"),
        counts.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar().alias("n"),
        *("n_arcs", "params", "loglik", "aic", "bic", "k2"),
    )


@job
def expert_network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the study's three expert networks as a baseline for the candidate and learned networks."""
    return score_graphs(load_cell_counts(spark, data_dir), expert_graphs(spark), HEART)


@job
def clinic_network_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate networks by BIC within each clinic. Equivalent networks share a rank."""
    counts = cell_counts(load_exam_levels(spark, data_dir), HEART, by=["clinic_id"])
    scores = score_graphs(
        counts, valid_graphs(load_graphs(spark, data_dir)), HEART, by=["clinic_id"]
    )
    # BIC is never positive. Ordering by ln(-bic) makes the relative tolerance a fixed offset for the range frame.
    window_sql = f"order by ln(greatest(-bic, 1e-300)) range between unbounded preceding and {TIE_TOLERANCE}D preceding"
    rank_sql = f"int(count(*) over (partition by clinic_id {window_sql})) + 1 as rank"
    return scores.selectExpr("clinic_id", "net", "n", "bic", rank_sql)


@job
def network_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare valid candidate networks pairwise by shared, reversed and differing arcs, and by Hamming distance."""
    return compare_graphs(valid_graphs(load_graphs(spark, data_dir)), HEART)


@job
def rescore_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each what-if plan of arc drops and reversals to its network, and report the BIC before and after."""
    scores = score_all_families(load_cell_counts(spark, data_dir), HEART)
    graphs = valid_graphs(load_graphs(spark, data_dir))
    plans = join_lookup(
        read_table(spark, data_dir, "arc_edits"), graphs, ["net"], ["plan_id"], "left"
    )
    original_parents = F.col("parents")
    edited_parents = F.col("edited.parents")
    is_ok = F.col("status") == "ok"
    return (
        plans.withColumn("edited", apply_edits(original_parents, F.col("edits"), HEART))
        .withColumn(
            "status", F.nvl2(original_parents, F.col("edited.status"), F.lit("bad_net"))
        )
        .select(
            "plan_id",
            "status",
            F.when(is_ok, arc_count(edited_parents)).alias("n_arcs"),
            F.when(is_ok, scores.score_column(original_parents, "bic")).alias(
                "bic_before"
            ),
            F.when(is_ok, scores.score_column(edited_parents, "bic")).alias(
                "bic_after"
            ),
        )
    )


def run_searches(
    scores: FamilyScores, algorithms: tuple[str, ...] = tuple(SEARCHES)
) -> Searches:
    """Run each structure search algorithm with each of the four score types."""
    return {
        (name, metric): SEARCHES[name](scores.tables[metric])
        for name in algorithms
        for metric in SCORE_TYPES
    }


def build_edited_networks(spark: SparkSession, searches: Searches) -> DataFrame:
    """Build the `LEARNED_NETWORKS` graphs, skipping edits that do not apply to the learned structure."""
    rows = [
        (net, list(searches[key].parents), edits)
        for net, (key, edits) in LEARNED_NETWORKS.items()
    ]
    schema = "net string, parents array<bigint>, edits array<struct<op string, src string, dst string>>"
    edited = apply_edits(F.col("parents"), F.col("edits"), HEART, skip_problems=True)
    return local_frame(spark, rows, schema).select(
        "net", edited["parents"].alias("parents")
    )


def describe_searches(
    spark: SparkSession, searches: Searches, scores: FamilyScores
) -> DataFrame:
    rows = [
        (
            algorithm,
            metric,
            scores.n,
            sorted(map(">".join, parents_to_arcs(result.parents, HEART))),
            result.score,
            scores.score(result.parents, "bic"),
        )
        for (algorithm, metric), result in searches.items()
    ]
    schema = "algorithm string, score_type string, n bigint, arcs array<string>, score double, bic double"
    return local_frame(spark, rows, schema)


def describe_traces(spark: SparkSession, searches: Searches) -> DataFrame:
    steps = range(1, TRACE_MOVES + 1)
    rows = [
        (*key, step, result.score_after(step))
        for key, result in searches.items()
        for step in steps
    ]
    return local_frame(
        spark, rows, "algorithm string, score_type string, step int, score double"
    )


def _learn_networks(
    spark: SparkSession, data_dir: str, out_dir: str | None, algorithm: str
) -> DataFrame:
    scores = score_all_families(load_cell_counts(spark, data_dir), HEART)
    searches = run_searches(scores, (algorithm,))
    arcs = {
        "_".join(key): parents_to_arcs(result.parents, HEART)
        for key, result in searches.items()
    }
    ResultStore(spark, out_dir).write(f"{algorithm}_arcs", arc_table(spark, arcs))
    return describe_searches(spark, searches, scores).drop("algorithm")


@job
def tabu_networks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn a network by tabu search under each of the four scores, and write the graphs as an arc table."""
    return _learn_networks(spark, data_dir, out_dir, "tabu")


@job
def hill_climb_networks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn a network by hill climbing with 20 restarts under each score, and write the graphs as an arc table."""
    return _learn_networks(spark, data_dir, out_dir, "hc")


@job
def search_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best score after each of the first 100 moves to compare the convergence of both algorithms."""
    return describe_traces(
        spark,
        run_searches(score_all_families(load_cell_counts(spark, data_dir), HEART)),
    )


@job
def imputed_optimal_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing values, find a globally BIC-optimal network, and return each node's parents and score."""
    store = ResultStore(spark, out_dir)
    exams = impute_exams(spark, data_dir, store)
    scores = score_all_families(cell_counts(exams, HEART), HEART)
    if scores.n and (n_invalid := exams.count() - scores.n):
        raise ValueError(
            f"{n_invalid} imputed exams have a level outside the declared ones"
        )
    graph = find_optimal_graph(scores.tables["bic"]) if scores.n else ()
    store.write(
        "optimal_arcs", arc_table(spark, {"optimal_bic": parents_to_arcs(graph, HEART)})
    )
    rows = [
        (
            HEART.nodes[i],
            HEART.members(parents),
            scores.tables["bic"][i, parents],
            scores.score(graph, "bic"),
            scores.n,
        )
        for i, parents in enumerate(graph)
    ]
    return local_frame(
        spark,
        rows,
        "node string, parents array<string>, node_bic double, total_bic double, n bigint",
    )

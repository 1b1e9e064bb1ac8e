"""Check independence tests, imputation, structure learning and inference against reference implementations."""

import itertools

import numpy as np
import pandas as pd
import pytest

from statloom.operators.contingency import chi_square_tests, independence_tests
from statloom.operators.networks.counts import cell_counts
from statloom.operators.networks.domain import Domain
from statloom.operators.networks.graphs import arc_table, compare_graphs, read_graphs
from statloom.operators.networks.imputation import impute_levels
from statloom.operators.networks.parameters import describe_tables, fit_tables
from statloom.operators.networks.search import find_optimal_graph
from statloom.plans.heart import exams, risk, structure
from statloom.plans.heart.expertise import EXPERT_NETWORKS, expert_graphs
from statloom.plans.heart.study import heart_network_study
from statloom.runtime import local_frame
from statloom.sources.store import ResultStore
from tests.brute_force import heart as brute
from tests.brute_force.heart import NODES
from tests.support import assert_same, collect_as_pandas, read_rows

SCORES = ("bic", "aic", "loglik", "k2")


def test_independence_with_empty_cells_and_degenerate_columns(spark):
    rows = [
        (*levels, "same", None) for levels in ["xpp"] * 10 + ["yqq"] * 5 + ["yqr"] * 5
    ]
    df = local_frame(spark, rows, "a string, b string, c string, d string, e string")
    results = collect_as_pandas(independence_tests(df, df.columns)).set_index(
        ["node_a", "node_b"]
    )
    assert results.statistic["a", "b"] == pytest.approx(16.2)
    assert results.statistic["a", "c"] == pytest.approx(20)
    assert results.n["a", "d"] == 20 and results.n["a", "e"] == 0
    assert results.loc[[("a", "d"), ("a", "e")]].drop(columns="n").isna().all(axis=None)


def test_yates_correction_known_answer(spark):
    cells = [
        (1, "female", "ill", 24),
        (1, "female", "well", 72),
        (1, "male", "ill", 114),
        (1, "male", "well", 93),
    ]
    result = chi_square_tests(
        local_frame(spark, cells, "id int, a string, b string, n bigint"), ["id"]
    ).first()
    assert (result.n, result.statistic, result.df) == (
        303,
        pytest.approx(22.7172, abs=1e-4),
        1,
    )


def test_graph_comparison_known_answer(spark):
    difference = compare_graphs(
        expert_graphs(spark, ["expert_1", "expert_2"]), exams.HEART
    ).first()
    assert (len(difference.shared), difference.reversed, difference.hamming) == (
        7,
        [],
        19,
    )


@pytest.mark.parametrize(
    ("donors", "level"),
    [([], None), ([(2, "y", "y")], "y"), ([(2, "y", "y"), (3, "x", "x")], "x")],
)
def test_imputation_with_few_donors(spark, donors, level):
    df = local_frame(spark, [(1, "y", None), *donors], "id long, a string, b string")
    assert impute_levels(df, Domain({"a": "xy", "b": "xy"}), "id").where(
        "id = 1"
    ).first() == (1, "y", level, ["b"])


def test_coded_exams_preserve_missing_values(spark, awkward, tmp_path):
    exams.exam_level_codes(spark, awkward, str(tmp_path))
    expected = (brute.exams(awkward) + 1).replace(0, np.nan).reset_index()
    assert_same(
        ResultStore(spark, tmp_path).read("coded_exams").select("exam_id", *NODES),
        expected,
        ["exam_id"],
    )


def test_bayesian_estimate_known_answer(spark):
    counts = {
        ("old", "ill"): 52,
        ("old", "well"): 38,
        ("young", "ill"): 86,
        ("young", "well"): 127,
    }
    df = local_frame(
        spark,
        [cell for cell, n in counts.items() for _ in range(n)],
        "age string, state string",
    )
    domain = Domain({"age": ["old", "young"], "state": ["ill", "well"]})
    graphs = read_graphs(arc_table(spark, {"net": [("age", "state")]}), domain)
    cpts = collect_as_pandas(
        describe_tables(fit_tables(cell_counts(df, domain), graphs, domain), domain)
    )
    p_ill = cpts[cpts.level == "ill"].set_index("parent_levels").p.to_dict()
    assert p_ill == pytest.approx(
        {"age=old": 0.577348, "age=young": 0.403981}, abs=1e-6
    )


@pytest.mark.parametrize("seed", range(5))
def test_optimal_graph_matches_exhaustive_search_over_node_orders(seed):
    local_scores = np.random.default_rng(seed).normal(size=(5, 32))

    def predecessor_mask(order, position):
        return sum(1 << node for node in order[:position])

    orders = list(itertools.permutations(range(5)))
    best_score = max(
        sum(
            local_scores[node, np.arange(32) & predecessor_mask(order, i)].max()
            for i, node in enumerate(order)
        )
        for order in orders
    )
    graph = find_optimal_graph(local_scores)
    assert local_scores[range(5), graph].sum() == pytest.approx(best_score)
    assert any(
        all(
            graph[node] & ~predecessor_mask(order, i) == 0
            for i, node in enumerate(order)
        )
        for order in orders
    )


def load_scenario_masks(data_dir):
    return {
        row["query_id"]: brute.matching_cells(row["tests"])
        for row in read_rows(data_dir, "evidence_queries")
    }


def reference_joints(data_dir):
    return {
        net: brute.load(data_dir).joint(arcs)
        for net, arcs in brute.valid_nets(data_dir).items()
    }


def test_expert_network_scores_and_scenario_risks_match_brute_force(spark, awkward):
    data = brute.load(awkward)
    nets = {
        net: frozenset((src, dst) for dst in parents for src in parents[dst])
        for net, parents in EXPERT_NETWORKS.items()
    }
    assert nets["expert_1"] == brute.EXPERT and [
        len(arcs) for arcs in nets.values()
    ] == [17, 16, 13]
    scores = collect_as_pandas(
        structure.expert_network_scores(spark, awkward)
    ).set_index("net")
    assert scores.params["expert_1"] == 56
    for metric in SCORES:
        assert scores[metric].to_dict() == pytest.approx(
            {net: data.score(arcs, metric) for net, arcs in nets.items()}
        )
    risk_rows = risk.clinical_scenario_risk(spark, awkward).collect()
    learned_nets = (
        heart_network_study(spark, awkward).where("origin = 'learned'").collect()
    )
    nets |= {row.net: brute.parse_arcs(row.arcs) for row in learned_nets}
    assert len(risk_rows) == 19 * len(nets) == 19 * 6
    for row in risk_rows:
        evidence = [
            dict(zip(("node", "op", "level"), condition.split()))
            for condition in row.scenario.split(", ")
        ]
        assert row.p_disease == pytest.approx(
            brute.risk(data.joint(nets[row.net]), brute.matching_cells(evidence))[1]
        )

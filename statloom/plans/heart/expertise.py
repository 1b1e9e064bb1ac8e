"""Domain knowledge for the heart study: expert-defined networks and standard clinical scenarios."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.networks.graphs import graph_table
from statloom.plans.heart.exams import HEART
from statloom.runtime import local_frame

# Each network maps its non-root nodes to their parents. `expert_1` is the best-BIC structure after medical review, and
# the study's final network. The other two were derived from the independence tests.
FINAL_NETWORK = "expert_1"
EXPERT_NETWORKS = {
    "expert_1": {
        "fbs": ["sex"],
        "chol": ["sex"],
        "target": ["age"],
        "cp": ["target"],
        "trestbps": ["age", "fbs", "sex"],
        "oldpeak": ["target", "trestbps"],
        "slope": ["target", "trestbps"],
        "exang": ["age", "oldpeak", "target"],
        "thalach": ["age", "exang", "target"],
    },
    "expert_2": {
        "chol": ["age"],
        "trestbps": ["fbs"],
        "target": ["chol", "fbs", "sex"],
        "cp": ["age", "fbs", "target"],
        "slope": ["age", "target", "trestbps"],
        "oldpeak": ["slope", "target"],
        "exang": ["cp", "oldpeak", "target"],
    },
    "expert_3": {
        "chol": ["age"],
        "fbs": ["age"],
        "trestbps": ["fbs"],
        "target": ["age", "sex", "thalach"],
        "oldpeak": ["target"],
        "exang": ["oldpeak", "target"],
        "cp": ["exang", "target"],
        "slope": ["oldpeak", "target"],
    },
}

# Each standard scenario is a conjunction of predicates on symptoms or ECG findings, optionally with patient history.
_SYMPTOMS = "exang == angina, cp == chest.pain"
_ISCHAEMIC_ECG = "oldpeak == more.than.0.75.mV, slope == flat"
CLINICAL_SCENARIOS = (
    _SYMPTOMS,
    f"{_SYMPTOMS}, trestbps == more.than.130, chol == very.high",
    f"{_SYMPTOMS}, trestbps == more.than.130, chol == high",
    f"{_SYMPTOMS}, trestbps == more.than.130, chol == normal",
    "oldpeak == less.than.0.1.mV, slope == upsloping",
    "oldpeak == 0.1..0.75.mV, slope == upsloping",
    "oldpeak == more.than.0.75.mV, slope == upsloping",
    "oldpeak == less.than.0.1.mV, slope == flat",
    "oldpeak == less.than.0.1.mV, slope == downsloping",
    _ISCHAEMIC_ECG,
    f"{_SYMPTOMS}, {_ISCHAEMIC_ECG}",
    f"{_ISCHAEMIC_ECG}, chol != normal, sex == male",
    f"{_ISCHAEMIC_ECG}, chol != normal, sex == female",
    f"{_ISCHAEMIC_ECG}, chol != normal, sex == male, age == young",
    f"{_ISCHAEMIC_ECG}, chol != normal, sex == male, age == old",
    f"{_ISCHAEMIC_ECG}, chol != normal, sex == female, age == young",
    f"{_ISCHAEMIC_ECG}, chol != normal, sex == female, age == old",
    f"{_SYMPTOMS}, {_ISCHAEMIC_ECG}, thalach == less.than.120.bpm",
    f"{_SYMPTOMS}, {_ISCHAEMIC_ECG}, thalach == more.than.120.bpm",
)


def expert_graphs(
    spark: SparkSession, names: Iterable[str] = EXPERT_NETWORKS
) -> DataFrame:
    networks = {
        name: [
            HEART.subset(EXPERT_NETWORKS[name].get(node, ())) for node in HEART.nodes
        ]
        for name in names
    }
    return graph_table(spark, networks)


def clinical_scenarios(spark: SparkSession) -> DataFrame:
    """Return the standard scenarios as inference queries with columns `(query_id, scenario, tests)`."""
    rows = [
        (
            query_id,
            scenario,
            [tuple(predicate.split()) for predicate in scenario.split(", ")],
        )
        for query_id, scenario in enumerate(CLINICAL_SCENARIOS, 1)
    ]
    tests_ddl = "tests array<struct<node string, op string, level string>>"
    return local_frame(spark, rows, f"query_id bigint, scenario string, {tests_ddl}")

"""Tests for sample validation, profiling and matching."""

import numpy as np

from statloom.operators.preparation import assemble_samples
from statloom.plans.genes import samples
from statloom.sources.csv import read_csv
from statloom.sources.store import ResultStore
from tests.brute_force import genes as brute
from tests.support import assert_same, collect_as_pandas, read_rows


def test_every_rejected_sample_has_a_reason(spark, awkward, tmp_path):
    valid_df = samples.gene_task_prepare(spark, awkward, str(tmp_path))
    store = ResultStore(spark, tmp_path)
    reason_counts = (
        collect_as_pandas(store.read("rejected_samples"))
        .reason.value_counts()
        .to_dict()
    )
    assert reason_counts == {
        "no_label": 7,
        "unknown_label": 3,
        "wrong_feature_count": 3,
        "non_finite_feature": 4,
    }
    assert valid_df.count() + sum(reason_counts.values()) == len(
        read_rows(awkward, "gene_samples")
    )
    assert [len(row.scaled) for row in store.read("gene_task_preview").collect()] == [
        4
    ] * 4


def test_gene_panel_export_round_trips_as_wide_table(spark, awkward, tmp_path):
    cohort = brute.load(awkward)
    samples.gene_panel_export(spark, awkward, str(tmp_path))
    wide_df = read_csv(
        spark, ResultStore(spark, tmp_path).locate("gene_panel_csv"), row_id="id"
    )
    assembled_df, feature_names = assemble_samples(
        wide_df, "id", "labels", positive="poor"
    )
    assert feature_names == ["x_1 `β`", "g57", "g140", "g203", "g288"]
    assert_same(assembled_df, zip(cohort.ids, cohort.y, cohort.panel), ["sample_id"])

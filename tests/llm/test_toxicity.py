import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.llm import toxicity
from statloom.llm.ordinal import SparseRows, fit_ordinal
from statloom.llm.tables import read_corpus_table
from statloom.runtime import local_frame
from tests.llm.corpus import as_documents, edge_case_documents, frame, random_text

# Made-up placeholders for offensive words, indexed by the severity grade of the texts that contain them.
INSULTS = [[], ["zib", "zabe"], ["grox", "gruxling"], ["quaxol", "Quyxÿ"]]


def graded_text(number: int) -> str:
    rng = random.Random(number)
    words = random_text(number, rng.randint(20, 200)).split()
    for _ in range(2 + len(words) // 50 if number % 4 else 0):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(INSULTS[number % 4]) + rng.choice(["", "!", "…"]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> toxicity.SeverityModel:
    grades = [(n, n % 4) for n in range(600)] + [
        (1, 0),
        (2, None),
        (None, 3),
        (9999, 3),
    ]
    documents = frame(
        spark,
        as_documents(map(graded_text, range(600))) + [(4, None, None, None, None)],
    )
    return toxicity.build_training_set(
        documents, local_frame(spark, grades, "doc_id bigint, grade int")
    ).fit()


def test_held_out_grades_and_expected_severity(spark, model):
    held_out_df = frame(spark, as_documents(map(graded_text, range(600, 1000)), 600))
    scored = toxicity.score_toxicity(held_out_df, model).toPandas()
    true_grades = scored.doc_id % 4
    assert model.grades == [0, 1, 2, 3] and model.thresholds == sorted(model.thresholds)
    assert (scored.grade == true_grades).mean() > 0.9 and (
        scored.toxic == (true_grades > 0)
    ).all()
    np.testing.assert_allclose(
        scored.groupby(true_grades).expected_severity.mean(), [0, 1, 2, 3], atol=0.15
    )


def test_held_out_accuracy_on_labelled_corpus(spark, sample):
    data_dir = sample.replace("sf0.001", "sf0.1")
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    grades = labels.toDF("doc_id", "grade")
    is_held_out = F.hash("doc_id") % 4 == 0
    fitted = (
        toxicity.build_training_set(documents, grades.where(~is_held_out))
        .graded_by_density()
        .fit()
    )
    truth_df = labels.toDF("doc_id", "truth")
    scored = (
        toxicity.score_toxicity(documents.where(is_held_out), fitted)
        .join(truth_df, "doc_id")
        .toPandas()
    )
    assert fitted.grades == [0, 1, 2]
    assert (
        scored.toxic[scored.truth == 1].mean() > 0.85
        and scored.toxic[scored.truth == 0].mean() < 0.01
    )


def test_drop_toxic_keeps_edge_cases_and_drops_long_text_with_toxic_suffix(
    spark, model
):
    rows = edge_case_documents()
    documents = frame(
        spark,
        [*rows, (5000, random_text(0, 20_000) + " quaxol grox" * 300, "en", "a", 0)],
    )
    clean = toxicity.drop_toxic(documents, model)
    assert (
        clean.columns == documents.columns
        and clean.count() == len(rows)
        and clean.where("doc_id = 5000").isEmpty()
    )


def test_training_set_removes_near_duplicates_and_respects_max_rows(spark):
    documents = frame(
        spark,
        as_documents(f"{random_text(n // 100 * n, 300)} {n % 50}" for n in range(200)),
    )
    grades = documents.select(
        "doc_id", (F.col("doc_id") < 100).cast("int").alias("grade")
    )
    assert toxicity.build_training_set(documents, grades).grades.sum() == 1
    assert len(toxicity.build_training_set(documents, grades, max_rows=20).grades) <= 20


@pytest.mark.parametrize("grade", [0, 2])
def test_single_class_model_predicts_constant_grade(spark, grade):
    documents = frame(spark, as_documents(["some words", None]))
    fitted = toxicity.build_training_set(
        documents, documents.select("doc_id", F.lit(grade).alias("grade"))
    ).fit()
    scored = toxicity.score_toxicity(documents, fitted).collect()
    assert {row[1:] for row in scored} == {(grade, grade, grade > 0, grade > 0)}


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(30_000, 5)) * (rng.random((30_000, 5)) < 0.5)
    weights = np.array([2, -1, 0.5, 0, 1])
    thresholds = np.array([-1, 0.5, 2])
    grades = thresholds.searchsorted(x @ weights + rng.logistic(size=len(x)))
    fitted = fit_ordinal(
        SparseRows(*np.nonzero(x), x[x != 0], x.shape), grades, penalty=1e-6
    )
    np.testing.assert_allclose(
        np.concatenate(fitted), [*weights, *thresholds], atol=0.06
    )

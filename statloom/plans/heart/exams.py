"""Ingestion, preprocessing and descriptive statistics for heart exams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.text import to_double, to_integer
from statloom.operators.contingency import crosstabs, independence_tests
from statloom.operators.networks.domain import Domain
from statloom.operators.networks.imputation import impute_levels
from statloom.operators.preparation import (
    Bins,
    Codes,
    categorize,
    encode_levels,
    level_codes,
)
from statloom.operators.summaries import profile_columns
from statloom.plans.catalog import job
from statloom.runtime import materialize
from statloom.sources.csv import MISSING, split_csv_text
from statloom.sources.store import ResultStore
from statloom.sources.tables import EXAM_MEASUREMENTS, read_table

MEASUREMENT_TYPES = dict(field.split() for field in EXAM_MEASUREMENTS.split(", "))

# The clinical categories of the 11 modelled measurements. Note that target 0 means disease.
EXAM_RULES = {
    "age": Bins((60,), ("young", "old"), closed="left"),
    "sex": Codes({0: "female", 1: "male"}),
    "cp": Codes(
        {0: "no.chest.pain", 1: "chest.pain", 2: "chest.pain", 3: "no.chest.pain"}
    ),
    "trestbps": Bins((130,), ("less.than.130", "more.than.130")),
    "chol": Bins((220, 300), ("normal", "high", "very.high")),
    "fbs": Codes({0: "normal", 1: "high"}),
    "thalach": Bins((120,), ("less.than.120.bpm", "more.than.120.bpm")),
    "exang": Codes({0: "no.angina", 1: "angina"}),
    "oldpeak": Bins(
        (0.1, 0.75), ("less.than.0.1.mV", "0.1..0.75.mV", "more.than.0.75.mV")
    ),
    "slope": Codes({0: "upsloping", 1: "flat", 2: "downsloping"}),
    "target": Codes({0: "disease", 1: "not.disease"}),
}
NODES = list(EXAM_RULES)
FINDINGS = [node for node in NODES if node != "target"]
HEART = Domain({node: rule.levels for node, rule in EXAM_RULES.items()})


def discretize_exams(exams: DataFrame) -> DataFrame:
    """Discretize raw exams into `(exam_id, clinic_id, <11 categorical columns>, complete)`."""
    is_complete = F.expr(" and ".join(f"{node} is not null" for node in NODES))
    return categorize(exams, EXAM_RULES).select(
        "exam_id", "clinic_id", *NODES, is_complete.alias("complete")
    )


def load_exam_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return discretize_exams(read_table(spark, data_dir, "heart_exams"))


def parse_exam_files(files: DataFrame) -> DataFrame:
    """Parse each distinct CSV export into one row per line: 14 typed values, raw text and any rejection `reason`."""
    lines = split_csv_text(
        files.select("file_id", "clinic_id", "content"),
        list(MEASUREMENT_TYPES),
        trim=True,
    )
    cells = F.col("cells")
    parsed = lines.withColumns(
        {
            name: (
                to_integer(F.get(cells, i))
                if dtype == "int"
                else to_double(F.get(cells, i), exponent=False)
            )
            for i, (name, dtype) in enumerate(MEASUREMENT_TYPES.items())
        }
    )
    n_present = F.size(F.array_remove(F.array_remove(cells, ""), MISSING))
    n_parsed = F.size(F.array_compact(F.array(*MEASUREMENT_TYPES)))
    reason = F.coalesce("reason", F.when(n_parsed < n_present, "bad_value"))
    return parsed.select(
        "file_id",
        "line_no",
        "clinic_id",
        *MEASUREMENT_TYPES,
        "line",
        reason.alias("reason"),
    )


@job
def exam_files_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the clinics' CSV exports into one typed table, and quarantine invalid files and lines with a reason."""
    store = ResultStore(spark, out_dir)
    lines = materialize(parse_exam_files(read_table(spark, data_dir, "exam_files")))
    is_rejected = F.col("reason").isNotNull()
    store.write(
        "rejected_exam_lines", lines.filter(is_rejected).drop(*MEASUREMENT_TYPES)
    )
    return store.write(
        "ingested_exams", lines.filter(~is_rejected).drop("line", "reason")
    )


@job
def exam_discretize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every exam with its 11 discretized measurements and a completeness flag."""
    return ResultStore(spark, out_dir).write(
        "exam_levels", load_exam_levels(spark, data_dir).drop("clinic_id")
    )


@job
def exam_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts, min, max, exact quartiles and mean of each raw measurement."""
    return profile_columns(
        read_table(spark, data_dir, "heart_exams"), list(MEASUREMENT_TYPES)
    )


@job
def exam_level_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label-encode the observed levels, and write the code mapping and the encoded exams."""
    store = ResultStore(spark, out_dir)
    exams = load_exam_levels(spark, data_dir).select("exam_id", *NODES)
    codes = store.write("level_codes", level_codes(exams, NODES))
    store.write("coded_exams", encode_levels(exams, NODES, codes))
    return codes


def impute_exams(spark: SparkSession, data_dir: str, store: ResultStore) -> DataFrame:
    """Impute missing values from the ten nearest complete exams, and write the result."""
    exams = load_exam_levels(spark, data_dir).select("exam_id", *NODES)
    return store.write("imputed_exams", impute_levels(exams, HEART, "exam_id", k=10))


@job
def exam_knn_impute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the kNN-imputed exams, and return the imputed level for each missing value."""
    imputed = impute_exams(spark, data_dir, ResultStore(spark, out_dir))
    exploded = imputed.select(
        "exam_id",
        F.array(*HEART.nodes).alias("levels"),
        F.explode("imputed").alias("node"),
    )
    return exploded.select(
        "exam_id", "node", F.get("levels", HEART.index_of(F.col("node"))).alias("level")
    )


@job
def exam_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each finding against the diagnosis per clinic, including zero-count cells."""
    levels = {node: HEART.levels[node] for node in FINDINGS}
    count_columns = {"n_disease": "disease", "n_not_disease": "not.disease"}
    return crosstabs(
        load_exam_levels(spark, data_dir),
        ["clinic_id"],
        levels,
        "target",
        count_columns,
    )


@job
def independence_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test all 55 pairs of variables for independence to identify candidate network arcs."""
    tests = independence_tests(load_exam_levels(spark, data_dir), NODES)
    return ResultStore(spark, out_dir).write("independence_tests", tests)

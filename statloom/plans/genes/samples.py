"""Loading, validation, profiling and nearest-neighbour search for the tumour samples."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.arrays import all_finite, literal_array, select_elements
from statloom.operators.learning.approximate_neighbours import approximate_knn
from statloom.operators.learning.matrix import SampleMatrix
from statloom.operators.learning.moments import compute_training_moments
from statloom.operators.learning.neighbours import KnnSearch, knn_join
from statloom.operators.learning.resampling import Split, shuffle_samples, fold_number
from statloom.operators.scaling import standardize
from statloom.operators.summaries import approximate_profile
from statloom.plans.catalog import job
from statloom.runtime import collect_bounded, materialize, spread
from statloom.sources.store import ResultStore
from statloom.sources.tables import read_table

N_GENES = 320
POSITIVE, NEGATIVE = "poor", "good"
OUTCOME_COUNTS = {"n_good": NEGATIVE, "n_poor": POSITIVE}
# One-based positions of the five genes used in the unsupervised analyses.
PANEL = (12, 57, 140, 203, 288)
REPS = 10
NEIGHBOURS = 7
PREVIEW_SIZE = 4


def outcome_label(is_positive: Column | str = "positive") -> Column:
    is_positive = F.col(is_positive) if isinstance(is_positive, str) else is_positive
    return F.when(is_positive, POSITIVE).when(~is_positive, NEGATIVE).alias("label")


def panel_position(index_col: str) -> Column:
    """Map a zero-based index into `PANEL` to the gene's one-based position."""
    return F.get(literal_array(PANEL, "int"), index_col)


def has_complete_features() -> Column:
    return all_finite(F.col("features")) & (F.size("features") == N_GENES)


def rejection_reason() -> Column:
    """Return the reason a sample is invalid for training, or null if it is valid."""
    return (
        F.when(F.col("label").isNull(), "no_label")
        .when(~F.col("label").isin(POSITIVE, NEGATIVE), "unknown_label")
        .when(
            F.col("features").isNull() | (F.size("features") != N_GENES),
            "wrong_feature_count",
        )
        .when(~all_finite(F.col("features")), "non_finite_feature")
    )


def filter_valid_samples(samples_df: DataFrame) -> DataFrame:
    """Return the samples with a valid label and complete features, with `positive` true for a poor outcome."""
    valid_df = samples_df.filter(
        F.col("label").isin(POSITIVE, NEGATIVE) & has_complete_features()
    )
    return valid_df.withColumn("positive", F.col("label") == POSITIVE)


def write_rejected_samples(samples_df: DataFrame, store: ResultStore) -> None:
    store.write(
        "rejected_samples",
        samples_df.withColumn("reason", rejection_reason()).filter(
            "reason is not null"
        ),
    )


def load_valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_samples(read_table(spark, data_dir, "gene_samples"))


def load_matrix(
    spark: SparkSession, data_dir: str, folds: int | None = None, **layout_options
) -> SampleMatrix:
    samples_df = load_valid_samples(spark, data_dir).select(
        "sample_id", "positive", "features"
    )
    return SampleMatrix.build(samples_df, folds, width=N_GENES, **layout_options)


def load_panel(
    spark: SparkSession, data_dir: str, genes: Sequence[int] = PANEL
) -> DataFrame:
    """Load the valid samples with `features` restricted to `genes` and standardised. The wide table is read once."""
    panel_df = load_valid_samples(spark, data_dir).withColumn(
        "features", select_elements("features", [gene - 1 for gene in genes])
    )
    return standardize(materialize(panel_df.drop("lab_id")))


def load_probe_names(spark: SparkSession, data_dir: str) -> dict[int, str]:
    """Load the mapping from gene position to gene name."""
    probes_df = read_table(spark, data_dir, "gene_probes").select("feature", "name")
    return dict(collect_bounded(probes_df, N_GENES, "gene probes"))


@job
def gene_task_prepare(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the standardised valid samples, a preview of them, and the rejected samples with their reasons."""
    store = ResultStore(spark, out_dir)
    samples_df = read_table(spark, data_dir, "gene_samples")
    write_rejected_samples(samples_df, store)
    scaled_df = standardize(spread(filter_valid_samples(samples_df)))
    task_df = store.write(
        "gene_task",
        scaled_df.selectExpr("sample_id", "label", "positive", "features as scaled"),
    )
    preview_df = task_df.withColumn("scaled", F.slice("scaled", 1, PREVIEW_SIZE))
    store.write(
        "gene_task_preview", preview_df.orderBy("sample_id").limit(PREVIEW_SIZE)
    )
    return task_df


@job
def gene_panel_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise the five-gene panel and export it to CSV, with gene names as column headers."""
    z_score_cols = [f"z{number}" for number in range(1, len(PANEL) + 1)]
    panel_df = load_panel(spark, data_dir).select(
        "sample_id",
        F.concat_ws(".", "label", "sample_id").alias("row_name"),
        *(
            F.col("features")[index].alias(name)
            for index, name in enumerate(z_score_cols)
        ),
        "label",
    )
    gene_names = load_probe_names(spark, data_dir)
    export_df = panel_df.drop("row_name").toDF(
        "sample_id", *(gene_names[gene] for gene in PANEL), "labels"
    )
    ResultStore(spark, out_dir).write_csv("gene_panel_csv", export_df, "sample_id")
    return panel_df


@job
def lab_gene_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the finite values of each gene per lab, to reveal measurement differences between labs."""
    samples_df = spread(
        read_table(spark, data_dir, "gene_samples").select("lab_id", "features")
    )
    values_df = samples_df.filter(F.size("features") == N_GENES).select(
        "lab_id", F.posexplode("features")
    )
    finite_df = values_df.filter(F.abs("col") < math.inf).selectExpr(
        "lab_id", "pos + 1 as feature", "col as value"
    )
    return approximate_profile(finite_df, ["lab_id", "feature"], "value")


@job
def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the valid samples to stratified 5-fold and 10-fold splits, over ten reproducible shuffles."""
    shuffled_df = shuffle_samples(
        materialize(
            load_valid_samples(spark, data_dir).select("sample_id", "positive")
        ),
        REPS,
    )
    fold_cols = (
        fold_number(F.col("position"), num_folds).alias(f"fold{num_folds}")
        for num_folds in (5, 10)
    )
    return shuffled_df.select("sample_id", "rep", outcome_label(), *fold_cols)


@job
def sample_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the seven nearest labelled neighbours of each unlabelled sample."""
    label = F.col("label")
    query_split = Split(held_out=(1,))
    samples_df = read_table(spark, data_dir, "gene_samples").filter(
        label.isNull() | label.isin(POSITIVE, NEGATIVE)
    )
    train_and_query_df = samples_df.filter(has_complete_features()).select(
        "sample_id",
        label.eqNullSafe(POSITIVE).alias("positive"),
        "features",
        F.array(label.isNull().cast("int")).alias("folds"),
    )
    matrix = SampleMatrix.build(train_and_query_df, width=N_GENES)
    scaler = compute_training_moments(matrix, [query_split])[query_split].scaler()
    return knn_join(matrix, {0: KnnSearch(query_split, scaler, NEIGHBOURS)}).select(
        "sample_id",
        "rank",
        "neighbour_id",
        outcome_label("neighbour_positive").alias("neighbour_label"),
        "distance",
    )


@job
def sample_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seven approximate nearest neighbours of each valid sample, without comparing all pairs."""
    samples_df = standardize(
        spread(
            load_valid_samples(spark, data_dir).select(
                "sample_id", "positive", "features"
            )
        )
    )
    return approximate_knn(SampleMatrix.build(samples_df, width=N_GENES), NEIGHBOURS)

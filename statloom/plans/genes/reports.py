"""Reports on the saved benchmark files and logged predictions of earlier studies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.text import to_double, to_integer
from statloom.operators.learning.metrics import (
    compute_confusion_metrics,
    compute_threshold_curve,
)
from statloom.operators.ordering import TIE_DECIMALS, top_k_per_group
from statloom.operators.preparation import lookup
from statloom.operators.summaries import box_plots, grouped_means
from statloom.plans.catalog import job
from statloom.plans.genes.samples import NEGATIVE, POSITIVE
from statloom.runtime import materialize
from statloom.sources.csv import split_csv_text
from statloom.sources.store import ResultStore
from statloom.sources.tables import read_table

# The header of a benchmark file. The unnamed column is a row id.
RESULT_HEADER = ("", "task.id", "learner.id", "iter", "acc", "fpr", "fnr")
# Maps the feature selection methods in full learner ids to their abbreviations.
SHORT_NAMES = {
    "Original": "OF",
    "Univariate": "Uni",
    "Multivariate": "Mul",
    "Wrapper": "Wrap",
}


def _algorithm(learner_col: str) -> Column:
    return F.substring_index(learner_col, ".", 1).alias("algorithm")


def parse_result_files(files_df: DataFrame) -> DataFrame:
    """Parse each distinct file into one row per line, with typed fields, the raw text and a `reason` if rejected."""
    lines_df = split_csv_text(files_df.select("file_id", "content"), RESULT_HEADER)
    _, task, learner, fold, *rates = (
        F.get("cells", index) for index in range(len(RESULT_HEADER))
    )
    parsed_df = lines_df.select(
        "file_id",
        "line_no",
        task.alias("task_id"),
        learner.alias("learner_id"),
        F.split_part(learner, F.lit("."), F.lit(2)).alias("learner"),
        to_integer(fold).alias("iter"),
        *(to_double(rate).alias(name) for name, rate in zip(RESULT_HEADER[4:], rates)),
        "line",
        "reason",
    )
    short_name = F.concat(
        _algorithm("learner_id"), F.lit("."), lookup("learner", SHORT_NAMES)
    )
    valid_rates = {
        name: F.when(F.col(name).between(0, 1), F.col(name))
        for name in RESULT_HEADER[4:]
    }
    return parsed_df.withColumns(
        {"learner": F.coalesce(short_name, "learner_id")} | valid_rates
    )


def filter_valid_results(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.col("reason").isNull()).drop("line", "reason")


def _load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_results(
        parse_result_files(read_table(spark, data_dir, "result_files"))
    )


def save_error_report(results_df: DataFrame, store: ResultStore) -> DataFrame:
    return store.write(
        "error_report",
        grouped_means(results_df, ["task_id", "learner"], ["fpr", "fnr"]),
    )


def save_accuracy_boxes(results_df: DataFrame, store: ResultStore) -> DataFrame:
    box_stats_df, outliers_df = box_plots(results_df, ["task_id", "learner"], "acc")
    store.write("accuracy_outliers", outliers_df)
    return box_stats_df.select(
        "task_id", "learner", _algorithm("learner"), *box_stats_df.columns[2:]
    )


@job
def benchmark_files_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine all saved benchmark files into one typed table, and quarantine invalid files and lines with a reason."""
    store = ResultStore(spark, out_dir)
    lines_df = materialize(
        parse_result_files(read_table(spark, data_dir, "result_files"))
    )
    rejected_df = lines_df.filter(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "line", "reason"
    )
    store.write("rejected_result_lines", rejected_df)
    return store.write("benchmark_results", filter_valid_results(lines_df))


@job
def benchmark_error_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the mean false-positive and false-negative rates per task and learner, in long format."""
    return save_error_report(
        _load_results(spark, data_dir), ResultStore(spark, out_dir)
    )


@job
def benchmark_accuracy_boxplot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics of fold accuracy per task and learner, and write outliers to a separate table."""
    return save_accuracy_boxes(
        _load_results(spark, data_dir), ResultStore(spark, out_dir)
    )


@job
def best_learner_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the configuration with the lowest mean false-negative rate for each task and algorithm."""
    mean_fnr_df = (
        _load_results(spark, data_dir)
        .groupBy("task_id", _algorithm("learner_id"), "learner_id")
        .agg(F.count("fnr").alias("n"), F.avg("fnr").alias("mean_fnr"))
        .filter("n > 0")
    )
    order_by = [F.round("mean_fnr", TIE_DECIMALS), "learner_id"]
    return top_k_per_group(mean_fnr_df, ["task_id", "algorithm"], order_by).drop("rank")


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df = read_table(spark, data_dir, "fold_predictions")
    valid_df = predictions_df.filter(
        F.col("truth").isin(POSITIVE, NEGATIVE) & F.col("prob").between(0, 1)
    )
    return (
        valid_df.withColumn("positive", F.col("truth") == POSITIVE)
        .drop("truth")
        .distinct()
    )


@job
def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and error rates per learner and fold from deduplicated logged predictions."""
    return compute_confusion_metrics(
        _load_predictions(spark, data_dir), ["task_id", "learner_id", "rep", "fold"]
    )


@job
def threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and error curve data for each logged learner: rates at 100 thresholds, averaged over folds."""
    return compute_threshold_curve(
        _load_predictions(spark, data_dir), ["task_id", "learner_id"], ["rep", "fold"]
    )

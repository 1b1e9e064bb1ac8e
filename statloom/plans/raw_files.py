"""Ingestion of raw lab, clinic and microscope files into the studies' input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.operators.preparation import assemble_samples
from statloom.plans.catalog import job
from statloom.plans.genes.samples import NEGATIVE, POSITIVE, outcome_label
from statloom.plans.heart.exams import MEASUREMENT_TYPES, parse_exam_files
from statloom.runtime import hadoop_path, local_frame, materialize
from statloom.sources.csv import read_csv, read_text_files
from statloom.sources.images import read_image_folder
from statloom.sources.store import ResultStore
from statloom.sources.tables import SCHEMAS, read_table

LABEL_COLUMN = "label"


def _read_gene_tables(store: ResultStore, path: str) -> dict[str, DataFrame]:
    matrix = read_csv(store.spark, path, row_id="sample_id").filter(
        F.col(LABEL_COLUMN).isin(POSITIVE, NEGATIVE)
    )
    samples, probe_names = assemble_samples(matrix, "sample_id", LABEL_COLUMN, POSITIVE)
    probes = local_frame(
        store.spark,
        zip(probe_names, range(1, len(probe_names) + 1)),
        SCHEMAS["gene_probes"],
    )
    return {
        "gene_samples": samples.select("sample_id", "features", outcome_label()),
        "gene_probes": probes,
    }


def _read_heart_tables(store: ResultStore, path: str) -> dict[str, DataFrame]:
    files = read_text_files(store.spark, [path]).withColumn(
        "clinic_id", F.col("file_id")
    )
    lines = materialize(parse_exam_files(files))
    store.write(
        "rejected_exam_lines",
        lines.filter("reason is not null").drop(*MEASUREMENT_TYPES),
    )
    return {
        "heart_exams": lines.filter("reason is null").withColumn(
            "exam_id", F.monotonically_increasing_id()
        )
    }


def _read_image_tables(store: ResultStore, path: str) -> dict[str, DataFrame]:
    return {"micrographs": read_image_folder(store.spark, path)}


_READERS = {
    "genes": _read_gene_tables,
    "exams": _read_heart_tables,
    "images": _read_image_tables,
}


@job
def import_raw_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest raw CSV files and images into Parquet tables that the other jobs can use as input.

    Returns the name and row count of each table written. `data_dir` may contain these subdirectories:

    - `genes`: CSV files with an integer id first, a `label`, and one column per gene. Invalid samples are dropped.
    - `exams`: one CSV export per clinic. Invalid files and lines are quarantined with a reason.
    - `images`: PNG files.
    """
    store = ResultStore(spark, out_dir)
    row_counts = []
    for subdir, reader in _READERS.items():
        filesystem, jvm_path = hadoop_path(spark, f"{data_dir}/{subdir}")
        for name, table in (
            reader(store, f"{data_dir}/{subdir}").items()
            if filesystem.exists(jvm_path)
            else ()
        ):
            table.to(StructType.fromDDL(SCHEMAS[name])).write.parquet(
                f"{store.root}/{name}.parquet"
            )
            row_counts.append((name, read_table(spark, store.root, name).count()))
    if not row_counts:
        raise FileNotFoundError(
            f"{data_dir} has none of the folders {', '.join(_READERS)}"
        )
    return local_frame(spark, row_counts, "table string, rows bigint")

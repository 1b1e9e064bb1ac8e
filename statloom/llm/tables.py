"""The corpus tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.sources.tables import require_columns

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) and select the columns declared in its schema."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), SCHEMAS[name], name
    )

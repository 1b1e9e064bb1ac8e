"""Input table schemas and a reader that validates against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

EXAM_MEASUREMENTS = (
    "age int, sex int, cp int, trestbps int, chol int, fbs int, restecg int, thalach int, exang int, "
    "oldpeak double, slope int, ca int, thal int, target int"
)

SCHEMAS = {
    "gene_samples": "sample_id bigint, lab_id bigint, plate_id bigint, features array<double>, label string",
    "gene_probes": "name string, feature int",
    "result_files": "file_id bigint, saved_at timestamp, content string",
    "fold_predictions": (
        "task_id string, learner_id string, rep int, fold int, case_id bigint, truth string, prob double"
    ),
    "heart_exams": f"exam_id bigint, clinic_id bigint, examined_at timestamp, {EXAM_MEASUREMENTS}",
    "exam_files": "file_id bigint, clinic_id bigint, exported_at timestamp, content string",
    "net_arcs": "net string, src string, dst string",
    "arc_edits": "plan_id bigint, net string, edits array<struct<op string, src string, dst string>>",
    "evidence_queries": (
        "query_id bigint, asked_at timestamp, tests array<struct<node string, op string, level string>>"
    ),
    "micrographs": "image_id bigint, path string, captured_at timestamp, content binary",
    "slides": "slide_id bigint, xmin double, xmax double, ymin double, ymax double",
    "cell_points": "point_id bigint, slide_id bigint, x double, y double, strain int",
}


class SchemaError(ValueError):
    """Raised when an input table has a missing column or a type mismatch."""


def require_columns(df: DataFrame, schema: str, name: str) -> DataFrame:
    """Validate that every column in `schema` is present with the expected type, and select only those columns."""
    actual_types = dict(df.dtypes)
    expected_schema = StructType.fromDDL(schema)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df.select(*expected_schema.names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) and validate it against its declared schema."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), SCHEMAS[name], name
    )

"""Read and write CSV files, and parse CSV content stored in a string column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from statloom.functions.text import quoted

# RFC 4180 quoting, preserving leading and trailing whitespace.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
MISSING = "NA"

# Matches a quoted or unquoted cell and its trailing comma. Possessive quantifiers keep matching linear in line length.
_CELL_PATTERN = r'( *+"[^"]*+(?:""[^"]*+)*+" *+|[^,]*+),'


def write_csv(df: DataFrame, path: str, row_id: str | None = None) -> None:
    """Write CSV files with headers to a new directory. The `row_id` column goes first, with an empty header name."""
    if row_id is not None:
        other_cols = [name for name in df.columns if name != row_id]
        df = df.select(*map(quoted, [row_id, *other_cols])).toDF("", *other_cols)
    df.write.options(header=True, **DIALECT).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, row_id: str | None = None
) -> DataFrame:
    """Read CSV files with headers, accepting BOMs and CRLF line endings. NA in a numeric column is read as null.

    An explicit `schema` is applied by position, and a malformed row fails the job. Without one, types are inferred,
    dots in column names are replaced with underscores and the first column is renamed to `row_id`, if provided.
    """
    reader = spark.read.options(header=True, mode="FAILFAST", **DIALECT)
    if schema is None:
        df = reader.csv(path, inferSchema=True, nullValue=MISSING)
        names = [name.replace(".", "_") for name in df.columns]
        return df.toDF(row_id or names[0], *names[1:])

    def cast_field(field: StructField) -> Column:
        cell = F.col(quoted(field.name))
        return (
            cell
            if field.dataType == StringType()
            else F.nullif(cell, F.lit(MISSING)).cast(field.dataType)
        )

    target_schema = StructType.fromDDL(schema)
    raw_df = reader.schema(
        StructType([StructField(name, StringType()) for name in target_schema.names])
    ).csv(path)
    return raw_df.select(*map(cast_field, target_schema)).toDF(*target_schema.names)


def read_text_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each file under `paths` as one `(file_id, content)` row, where `file_id` is a hash of the file path."""
    files_df = spark.read.text(list(paths), wholetext=True)
    return files_df.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("value").alias("content"),
    )


def _split_cells(line: Column, trim: bool) -> Column:
    """Split a line into unquoted cells. Unlike `from_csv`, this does not pad short lines or truncate long ones."""

    def unquote(cell: Column) -> Column:
        trimmed = F.trim(cell)
        is_quoted = (
            trimmed.startswith('"') & trimmed.endswith('"') & (F.length(trimmed) > 1)
        )
        unescaped = F.replace(
            F.substring(trimmed, F.lit(2), F.length(trimmed) - 2),
            F.lit('""'),
            F.lit('"'),
        )
        value = F.when(is_quoted, unescaped).otherwise(cell)
        return F.trim(value) if trim else value

    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN)), unquote
    )


def split_csv_text(
    files_df: DataFrame, header: Sequence[str], trim: bool = False
) -> DataFrame:
    """Deduplicate by `file_id`, split `content` into lines and cells, and validate them against the expected header.

    Passes the other columns through and adds `line_no` (1-based), `line`, `cells` and `reason`. `reason` is null for a
    data line with one cell per header column. An empty file or a header mismatch produces a single row, for the file's
    first line. Empty lines are skipped.
    """
    other_cols = [name for name in files_df.columns if name != "content"]
    text = F.regexp_replace(F.coalesce("content", F.lit("")), "\\A\ufeff", "")
    lines, line_no = F.col("lines"), F.col("line_no")
    file_error = F.when(lines == F.array(F.lit("")), "empty_file").when(
        _split_cells(lines[0], trim) != F.array(*map(F.lit, header)), "bad_header"
    )
    lines_df = (
        files_df.dropDuplicates(["file_id"])
        .select(*other_cols, F.split(text, "\r?\n").alias("lines"))
        .withColumn("reason", file_error)
        .select(
            *other_cols,
            "reason",
            F.posexplode(F.nvl2("reason", F.slice(lines, 1, 1), lines)).alias(
                "index", "line"
            ),
        )
        .withColumn("line_no", F.col("index") + 1)
        .filter(F.col("reason").isNotNull() | ((line_no > 1) & (F.col("line") != "")))
        .withColumn("cells", _split_cells(F.col("line"), trim))
    )
    reason = F.coalesce(
        "reason", F.when(F.size("cells") != len(header), "wrong_cell_count")
    )
    return lines_df.select(
        *other_cols, "line_no", "line", "cells", reason.alias("reason")
    )

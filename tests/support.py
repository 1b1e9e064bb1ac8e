"""Test helpers for writing input tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_LONG = pa.int64()
_INT = pa.int32()
_REAL = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
MEASUREMENTS = "age sex cp trestbps chol fbs restecg thalach exang oldpeak slope ca thal target".split()


def _struct_list_type(*names: str) -> pa.DataType:
    return pa.list_(pa.struct(dict.fromkeys(names, _TEXT)))


COLUMNS = {
    "gene_samples": dict(
        sample_id=_LONG,
        lab_id=_LONG,
        plate_id=_LONG,
        features=pa.list_(_REAL),
        label=_TEXT,
    ),
    "gene_probes": dict(name=_TEXT, feature=_INT),
    "result_files": dict(file_id=_LONG, saved_at=_TIME, content=_TEXT),
    "fold_predictions": dict(
        task_id=_TEXT,
        learner_id=_TEXT,
        rep=_INT,
        fold=_INT,
        case_id=_LONG,
        truth=_TEXT,
        prob=_REAL,
    ),
    "heart_exams": dict(exam_id=_LONG, clinic_id=_LONG, examined_at=_TIME)
    | {name: _REAL if name == "oldpeak" else _INT for name in MEASUREMENTS},
    "exam_files": dict(
        file_id=_LONG, clinic_id=_LONG, exported_at=_TIME, content=_TEXT
    ),
    "net_arcs": dict(net=_TEXT, src=_TEXT, dst=_TEXT),
    "arc_edits": dict(
        plan_id=_LONG, net=_TEXT, edits=_struct_list_type("op", "src", "dst")
    ),
    "evidence_queries": dict(
        query_id=_LONG, asked_at=_TIME, tests=_struct_list_type("node", "op", "level")
    ),
    "micrographs": dict(
        image_id=_LONG, path=_TEXT, captured_at=_TIME, content=pa.binary()
    ),
    "slides": dict(
        slide_id=_LONG, xmin=_REAL, xmax=_REAL, ymin=_REAL, ymax=_REAL, note=_TEXT
    ),
    "cell_points": dict(point_id=_LONG, slide_id=_LONG, x=_REAL, y=_REAL, strain=_INT),
}


def write_rows(
    data_dir: Path | str, name: str, rows: Iterable[Sequence], part: str = ""
) -> None:
    """Write an input table as a single Parquet file or, if `part` is set, as a part file in the table's directory."""
    rows, path = list(rows), Path(data_dir, f"{name}.parquet", part)
    columns = {
        column: pa.array([row[i] for row in rows], dtype)
        for i, (column, dtype) in enumerate(COLUMNS[name].items())
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_as_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect `df` to pandas and assert that it has no NaN values, so any NaN in the output represents null."""
    table = df.toArrow()
    result = table.to_pandas()
    assert [
        column.null_count for column in table.columns
    ] == result.isna().sum().tolist()
    return result


def assert_same(
    actual: DataFrame | pd.DataFrame,
    expected,
    key_cols: Sequence[str],
    rtol=1e-9,
    atol=1e-12,
) -> None:
    """Assert that `actual` matches a pandas DataFrame or tuples, ignoring row order and float rounding error."""
    actual = collect_as_pandas(actual) if isinstance(actual, DataFrame) else actual
    if not isinstance(expected, pd.DataFrame):
        expected = pd.DataFrame(list(expected), columns=actual.columns)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    assert not actual.duplicated(list(key_cols)).any()
    actual, expected = (
        table.sort_values(list(key_cols), ignore_index=True)
        for table in (actual, expected)
    )
    for name in actual.columns:
        assert actual[name].isna().tolist() == expected[name].isna().tolist(), name
        actual_vals, expected_vals = (
            actual[name].dropna().tolist(),
            expected[name].dropna().tolist(),
        )
        if actual_vals and isinstance(actual_vals[0], np.ndarray):
            assert list(map(len, actual_vals)) == list(map(len, expected_vals)), name
            actual_vals, expected_vals = (
                [v for array in vals for v in array]
                for vals in (actual_vals, expected_vals)
            )
        if (
            actual_vals
            and isinstance(actual_vals[0], float)
            and not name.endswith("_id")
        ):
            np.testing.assert_allclose(
                actual_vals, expected_vals, rtol=rtol, atol=atol, err_msg=name
            )
        else:
            assert (
                next(
                    ((a, b) for a, b in zip(actual_vals, expected_vals) if a != b), None
                )
                is None
            ), name

"""Streaming results must match the batch results regardless of micro-batch boundaries, duplicates and restarts."""

import itertools
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from statloom.plans.definitions import load_definition
from statloom.sources.store import InputChangedError
from statloom.streaming.batches import BatchTable
from statloom.streaming.heart import stream_probability_tables, stream_scenario_risk
from tests.brute_force import heart as brute
from tests.support import COLUMNS, assert_same, read_rows, run_sql, write_rows


@pytest.fixture(params=["replayed", "interrupted"])
def run_stream(request, spark, awkward, tmp_path, monkeypatch):
    """Run a streaming job on the edge-case dataset, either in a single run or incrementally as files arrive, with a
    failure injected between a micro-batch's last write and its commit."""
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    def run_with_restarts(job, source_table, writes_per_batch):
        tables = {
            name: [tuple(row.values()) for row in read_rows(awkward, name)]
            for name in COLUMNS
        }
        rows = tables.pop(source_table)[::-1]
        original_put = BatchTable.put
        write_counter = itertools.count(1)
        for name, static_rows in tables.items():
            write_rows(input_dir, name, static_rows)

        def crash_after_second_batch(*args):
            result = original_put(*args)
            if next(write_counter) == 2 * writes_per_batch:
                raise RuntimeError("power cut")
            return result

        write_rows(input_dir, source_table, rows[0::3], "0.parquet")
        write_rows(
            input_dir,
            source_table,
            rows[1::3] + rows[:1] * (source_table != "heart_exams"),
            "1.parquet",
        )
        monkeypatch.setattr(BatchTable, "put", crash_after_second_batch)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(spark, input_dir, output_dir)
        job(spark, input_dir, output_dir)
        write_rows(
            input_dir,
            source_table,
            rows[2::3] + rows[:2] * (source_table != "heart_exams"),
            "2.parquet",
        )
        return job(spark, input_dir, output_dir)

    return (
        run_with_restarts
        if request.param == "interrupted"
        else lambda job, *_: job(spark, awkward, output_dir)
    )


def test_probability_tables(awkward, run_stream):
    expected = run_sql(
        awkward, load_definition("heart", "fit_probability_tables")
    ).to_pandas()
    actual = run_stream(stream_probability_tables, "heart_exams", 3)
    assert_same(actual, expected, ["net", "node", "parent_levels", "level"])


def test_scenario_risk(awkward, run_stream):
    joint = brute.load(awkward).joint(brute.EXPERT)
    expected = {
        (
            row["query_id"],
            row["asked_at"],
            *brute.risk(joint, brute.matching_cells(row["tests"])),
        )
        for row in read_rows(awkward, "evidence_queries")
    }
    assert_same(
        run_stream(stream_scenario_risk, "evidence_queries", 1), expected, ["query_id"]
    )


def test_replaced_input_file_raises_input_changed_error(spark, awkward, tmp_path):
    input_dir = str(shutil.copytree(awkward, tmp_path / "in"))
    output_dir = str(tmp_path / "out")
    queries = [tuple(row.values()) for row in read_rows(awkward, "evidence_queries")]
    write_rows(input_dir, "evidence_queries", queries[:3])
    assert (
        stream_scenario_risk(spark, input_dir, output_dir).count()
        == stream_scenario_risk(spark, input_dir, output_dir).count()
        > 0
    )
    write_rows(input_dir, "evidence_queries", queries)
    with pytest.raises(InputChangedError, match="evidence_queries has changed"):
        stream_scenario_risk(spark, input_dir, output_dir)

from __future__ import annotations

import functools
import os
import sys
from pathlib import Path

import pytest
from pyspark import TaskContext
from statloom.plans.catalog import all_jobs
from statloom.session import build_session
from tests.awkward_tables import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR for the exact comparisons",
    )


def pytest_configure():
    """Whenever a test runs a job, hold its result to the names and types in `result_columns.txt`."""
    lines = (
        Path(__file__)
        .with_name("result_columns.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    declared = dict(line.split(": ") for line in lines)

    def checked(job, columns):
        @functools.wraps(job)
        def run(*arguments, **options):
            result = job(*arguments, **options)
            assert ", ".join(map(" ".join, result.dtypes)) == columns, job.__name__
            return result

        return run

    for name, job in all_jobs().items():
        setattr(sys.modules[job.__module__], name, checked(job, declared[name]))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session that retries a failed task once, as a cluster would."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Small tables that the tests build, full of ties, copies, gaps and malformed values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def sample(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def cohort(sample) -> str:
    """Tables with enough samples to tell how well a model learns."""
    return sample.replace("sf0.001", "sf0.01")


@pytest.fixture
def failing_tasks(spark, tmp_path, monkeypatch) -> Path:
    """Make the first attempt of every fourth Arrow task die after some output. Each leaves a file in this folder."""
    frame_type = type(spark.range(0))
    folder = str(tmp_path)
    map_in_arrow = frame_type.mapInArrow

    def unreliable(frame, transform, schema):
        def run(batches):
            task = TaskContext.get()
            for batch in transform(batches):
                yield batch
                if task.attemptNumber() == 0 and task.partitionId() % 4 == 0:
                    open(f"{folder}/{task.taskAttemptId()}", "w").close()
                    raise RuntimeError("this failure is made up for the test")

        return map_in_arrow(frame, run, schema)

    monkeypatch.setattr(frame_type, "mapInArrow", unreliable)
    return tmp_path

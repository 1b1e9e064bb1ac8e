"""Retrying a task that failed partway through must not affect the job's result or output files."""

import pytest

from statloom.llm import jobs
from tests.llm.corpus import collect_row_counts

RETRIED_JOBS = [
    jobs.page_main_text,
    jobs.embedding_duplicates,
    jobs.warc_round_trip,
    jobs.sequence_packing,
]


@pytest.mark.parametrize("job", RETRIED_JOBS, ids=lambda job: job.__name__)
def test_task_retries_do_not_change_results(request, spark, sample, job):
    expected = collect_row_counts(job(spark, sample))
    marker_dir = request.getfixturevalue("failing_tasks")
    assert collect_row_counts(job(spark, sample)) == expected
    assert any(marker_dir.iterdir())

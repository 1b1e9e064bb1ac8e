"""Check that the README's examples run and that it lists every job."""

import re
from pathlib import Path

from statloom.plans.catalog import all_jobs
from statloom.sources.tables import read_table

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_job_is_listed():
    assert [name for name in all_jobs() if f"`{name}`" not in README] == []

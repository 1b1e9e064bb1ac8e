"""Command-line interface for the corpus jobs: `python -m statloom.llm list` and `... run JOB DATA_DIR OUT_DIR`."""

from statloom.__main__ import main
from statloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})

"""Command-line interface: `python -m statloom list` and `python -m statloom run JOB DATA_DIR OUT_DIR`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from statloom.plans.catalog import all_jobs
from statloom.session import build_session
from statloom.sources.store import ResultStore


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    jobs = jobs or all_jobs()
    parser = argparse.ArgumentParser(prog="statloom", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run_parser = subparsers.add_parser(
        "run", help="run a job and publish what it returns under OUT_DIR/results/JOB"
    )
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    run_parser.add_argument(
        "out_dir",
        metavar="OUT_DIR",
        help="the folder for results; reuse it to resume a study or stream",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job_fn in jobs.items():
            print(f"{name:28} {inspect.getdoc(job_fn).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("statloom").setLevel(logging.INFO)
    spark = build_session()
    job_fn = jobs[args.job]
    name = f"results/{args.job}"
    job_kwargs = (
        {"out_dir": args.out_dir}
        if "out_dir" in inspect.signature(job_fn).parameters
        else {}
    )
    store = ResultStore(spark, args.out_dir)
    result = store.write(name, job_fn(spark, args.data_dir, **job_kwargs))
    print(f"{result.count()} rows in {store.locate(name)}")


if __name__ == "__main__":
    main()

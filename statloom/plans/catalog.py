"""Registry of jobs that can be run by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function taking `(spark, data_dir)` as a job. Jobs that write their own tables also take `out_dir`."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    for package in map(
        importlib.import_module, ("statloom.plans", "statloom.streaming")
    ):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))

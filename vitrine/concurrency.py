"""Submitting independent Spark jobs together.

Loading or writing many tables is a set of independent jobs.  Submitted one
after another, each small table leaves most of the cluster idle while it
runs; submitted from a few driver threads, Spark's scheduler runs their
tasks side by side.  The work itself stays in Spark; the threads only wait.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(tasks: Sequence[Callable[[], R]],
                     max_jobs: int = MAX_CONCURRENT_JOBS) -> list[R]:
    """Run each task (a function that runs Spark jobs) and return results in order.

    The first failure is raised after every task has finished, so no job is
    left running behind the caller's back.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]

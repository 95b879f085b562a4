"""Submitting independent Spark jobs at the same time.

Writing several tables, or counting several views, are independent jobs.
Submitting them from a small thread pool lets the cluster's scheduler run
their stages side by side instead of one job's tail idling the executors
before the next job starts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

# Jobs submitted at once; each one still uses the whole cluster.
MAX_CONCURRENT_JOBS = 8


def run_all(tasks: Mapping[str, Callable[[], T]], max_workers: int = MAX_CONCURRENT_JOBS) -> dict[str, T]:
    """Run each task (name -> zero-argument callable) and return name -> result.

    The first task error is raised after all tasks have finished.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}

"""Running independent Spark jobs side by side.

Jobs submitted from separate driver threads share the cluster's executors, so small independent
writes (one fleet's landing, the two fleets' refined loads, the three star tables) overlap instead
of queuing behind each other; large ones simply share the slots.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_all(tasks: Sequence[Callable[[], object]], max_workers: int | None = None) -> list:
    """Run ``tasks`` concurrently and return their results in order.

    Each thread inherits the caller's Spark local properties (job group, scheduler pool), so its jobs
    are cancelled and accounted with the caller's. Every task runs to completion; the first
    failure, in task order, is raised afterwards.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    session = SparkSession.getActiveSession()
    inherit = inheritable_thread_target(session) if session is not None else inheritable_thread_target
    with ThreadPoolExecutor(max_workers=max_workers or len(tasks)) as pool:
        futures = [pool.submit(inherit(t)) for t in tasks]
    errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]

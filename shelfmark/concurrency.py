"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, steps: Sequence[Callable[[], Any]]) -> list:
    """Run ``steps`` concurrently and return their results in order.

    This lets one job use executors that another leaves idle. Jobs inherit the caller's job group and tags.
    Exceptions are raised only after all steps have finished, so no write is left running.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]

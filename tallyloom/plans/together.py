"""Run a job's independent steps concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps in a thread pool and return their results in submission order.

    Small steps such as dimension writes use only a few tasks, so running them sequentially would
    underutilize the cluster. If a step fails, its exception is raised after the others finish.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]

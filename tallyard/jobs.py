"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, job: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run `job` for each name concurrently, so small jobs use the cores that large ones leave idle.

    Jobs inherit the caller's job group and scheduler pool. A failure is raised only after all jobs
    have finished.
    """
    futures = {}
    with ThreadPoolExecutor() as pool:
        for name in names:
            # Each call copies the caller's local properties. Threads must not share a copy.
            inherit_properties = inheritable_thread_target(spark)
            futures[name] = pool.submit(inherit_properties(job), name)
    return {name: future.result() for name, future in futures.items()}

"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Future[Result]]:
    """Run all steps concurrently and return their completed futures. A failed step does not cancel the others."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }


def gather_results(
    spark: SparkSession, steps: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run all steps to completion and return their results, or raise the first error in step order."""
    return {
        name: future.result() for name, future in run_concurrently(spark, steps).items()
    }

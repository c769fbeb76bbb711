"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from basketrank.plans.limits import CONCURRENT_BYTES, stored_bytes
from basketrank.plans.scratch import get_shared_folder

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 5


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = _MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run ``job(item)`` for each item in a thread pool and return the results in input order.

    One job's short stages leave executors idle that another job can use. The jobs inherit the
    caller's job group, tags and scratch scope.
    """
    get_shared_folder(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def union_concurrently(
    spark: SparkSession,
    job: Callable[[Item], DataFrame],
    items: Iterable[Item],
    max_workers: int = _MAX_CONCURRENT_JOBS,
) -> DataFrame:
    """Union the DataFrames returned by :func:`run_concurrently` by column name."""
    return reduce(
        DataFrame.unionByName, run_concurrently(spark, job, items, max_workers)
    )


def choose_concurrency(*inputs: DataFrame) -> int:
    """Return how many jobs to run concurrently when each reads one of the stored ``inputs``.

    A large job saturates the cluster, so running others alongside it only raises peak disk usage.
    """
    job_limits = (CONCURRENT_BYTES.of(df) // max(stored_bytes(df), 1) for df in inputs)
    return max(min([_MAX_CONCURRENT_JOBS, *job_limits]), 1)

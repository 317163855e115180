"""Helpers for running independent Spark jobs concurrently in one session."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs in a thread pool so that long jobs don't block short ones.

    Jobs inherit the caller's job group, scheduler pool and scope for temporary results. The first
    exception in submission order is re-raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        wrapped_jobs = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in input order."""
    return run_concurrently(spark, [partial(func, item) for item in items])

"""Concurrency helpers that keep small, independent Spark jobs from blocking each other."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item in a thread pool whose threads inherit the caller's job group."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable) -> list:
    """Run the callables with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)


class locked_cached_property(cached_property):
    """A thread-safe cached property. Concurrent callers wait on a lock instead of each computing the value."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with instance.__dict__.setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)

"""Run independent steps concurrently so that their Spark jobs share the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


@contextmanager
def side_by_side(
    spark: SparkSession, at_once: int | None = None
) -> Iterator[Callable[[Callable[[], T]], Future[T]]]:
    """Yield a function that submits steps to a thread pool in order; wait for them all on exit."""
    with ThreadPoolExecutor(at_once) as pool:
        yield lambda step: pool.submit(inheritable_thread_target(spark)(step))


def run_together(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run steps concurrently; once all finish, return results in order or raise the first error."""
    with side_by_side(spark) as submit:
        futures = [submit(step) for step in steps]
    return [future.result() for future in futures]

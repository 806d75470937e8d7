"""Concurrency and caching helpers for jobs with multiple writes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so that small jobs use the task slots that large ones leave idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def _use_active_session(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the calling thread's active session. A new thread has none and uses the default config."""
    session_class = getattr(spark._jvm, "org.apache.spark.sql.SparkSession")
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Cache a DataFrame for reuse and yield it with its row count. Lineage is kept, so lost blocks are recomputed."""
    # Spark looks up cached data by plan, including session config. Persisting under another config causes cache misses.
    with _use_active_session(rows.sparkSession):
        rows.persist()
    try:
        yield rows, rows.count()
    finally:
        rows.unpersist()

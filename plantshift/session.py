"""Spark session helpers."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 12

T = TypeVar("T")


def session_builder(app_name: str = "plantshift") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. None of the settings is required for correctness."""
    return SparkSession.builder.appName(app_name).config(
        map={
            # Recording the Python call site of every column expression takes longer than building it.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A single job compiles more than the default 100 stages, and streaming queries and loops reuse them.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        }
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently so small stages share the cluster. Return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

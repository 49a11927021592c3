"""Spark session defaults and helpers. The jobs can also run in any existing session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs a dozen JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh or stream reuses more plans than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("quotemill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, setting: str, value: object) -> Iterator[None]:
    """Temporarily set a Spark config value unless it is already set.

    The value is visible to other threads in the session, so the setting must not affect results.
    """
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, str(value))
    try:
        yield
    finally:
        spark.conf.unset(setting)


def run_concurrently(spark: SparkSession, *steps: Callable) -> Iterator:
    """Run independent steps concurrently to make use of idle cores.

    Waits for all steps, then returns an iterator over their results in submission order. A step's
    exception is raised when iteration reaches its result.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return (future.result() for future in futures)

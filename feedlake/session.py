"""Spark session setup and concurrent job execution."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

# Tuning for performance and state capacity. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    # The JVM does not JIT-compile larger methods, which codegen would produce for wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Splitting a skewed join key is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The order state for a full trading day does not fit in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

Result = TypeVar("Result")


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, using the recommended values for unset keys.

    The library also works with sessions created elsewhere.
    """
    builder = SparkSession.builder.appName("feedlake").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already configured on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle.

    Results are returned in input order. All tasks finish before the first error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]

"""Spark session configuration and session-level helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Required for correct results: dates and hours are computed in UTC, and JSON objects may have duplicate keys.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Tuning defaults, applied only if the session has not already set them.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE size the partitions of cached results by data volume.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the default INT96, this type has statistics that enable data skipping for timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One compressed megabyte can mean heavy parsing or many output files, so prefer small tasks to idle cores.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Send long strings to Python workers in small Arrow batches, as both the JVM and Python retain the buffers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings and tuning defaults to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in (PREFERRED_SETTINGS | _get_local_settings(spark)).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return shuffle and file listing parallelism for local mode, where Spark's defaults are too high."""
    parallelism_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    )
    return (
        dict.fromkeys(parallelism_keys, str(max(get_core_count(spark), 8)))
        if is_local(spark)
        else {}
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting within a ``with`` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(key, previous_value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the session can run concurrently, based on its default parallelism."""
    return spark.sparkContext.defaultParallelism


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = (
        SparkSession.builder.appName("millrace")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Recording the Python call site of every column expression triples the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A single micro-batch generates more classes than the default codegen cache holds.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config(map=dict(settings or {}))
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def run_together(
    spark: SparkSession, *actions: Callable[[], Any], at_most: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    ``at_most`` limits concurrency if set. All actions finish before the first failure, if any, is raised.
    """

    def run_action(action: Callable[[], Any]) -> Any:
        # A thread without an active session uses the default settings, which causes cache misses.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return action()

    with ThreadPoolExecutor(max_workers=at_most or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
    return [future.result() for future in futures]

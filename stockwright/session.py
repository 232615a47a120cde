"""Spark session configuration and a helper for running actions concurrently.

The configuration is tuned for these jobs, but their results do not depend on it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_FILE_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid a sort on partitioned writes: a task reads about a dozen files of a few days each.
    MAX_FILE_WRITERS_CONFIG_KEY: "64",
    # Listing a few months of date partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_CONCURRENT_ACTIONS = 16

_config_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_config_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("stockwright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_CONFIG, **(settings or {})}).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str) -> Iterator[None]:
    """Temporarily apply ``SPARK_CONFIG[key]``, unless the session already sets ``key``.

    The setting is reference-counted across threads and unset when the last context exits.
    """
    ref_key = (spark, key)
    with _config_lock:
        if (
            applied := ref_key in _config_ref_counts
            or spark.conf.get(key, None) is None
        ):
            spark.conf.set(key, SPARK_CONFIG[key])
            _config_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if applied:
            with _config_lock:
                _config_ref_counts[ref_key] -= 1
                if not _config_ref_counts[ref_key]:
                    del _config_ref_counts[ref_key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave cores idle.

    Returns results in input order. If an action fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

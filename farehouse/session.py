"""Spark session configuration."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when all build-side partitions are below this size, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column costs more than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Omit the stage ID from class names so identical stages, such as union branches, share one class.
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile methods above this bytecode size, so avoid generating them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # With isolated class loaders, each session would recompile the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # No table uses a file sink, and checking for its metadata log emits a warning for every glob pattern.
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true",
    "spark.ui.enabled": "false",
}
_WRITE_SETTINGS = (
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
    "spark.sql.parquet.outputTimestampType",
    "spark.sql.codegen.hugeMethodLimit",
)

_MAX_CONCURRENT_JOBS = 8

# Number of active writes using each temporary setting, keyed by (session, setting).
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. If `master` is omitted, defer to spark-submit."""
    builder = SparkSession.builder.appName("farehouse").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC, in which naive timestamps, trip dates and hours are defined."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def write_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the settings that speed up large writes, including in externally created sessions.

    Explicitly configured values are preserved. The rest are unset when the last active write finishes.
    """
    with _setting_ref_counts_lock:
        managed_keys = [
            key
            for key in _WRITE_SETTINGS
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, _SETTINGS[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle.

    Wait for all jobs to finish, then return their results in submission order or raise the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]

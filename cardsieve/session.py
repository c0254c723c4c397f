"""Spark session creation, configuration and job execution helpers."""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Minimum rows to justify a task's overhead, and maximum a task should sort or group in memory.
MIN_TASK_ROWS = 25_000
MAX_TASK_ROWS = 500_000

# Unlike the default INT96, this type is fast to write and supports predicate pushdown.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}
# Results do not depend on any of these; they only make jobs faster and output easier to read.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Large enough to cache all of a micro-batch's generated code, so the next avoids recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **PARQUET_TIMESTAMP_SETTINGS,
}
# Compressing ids and payloads that are read only two or three times costs more than it saves.
_UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_default_ref_counts_lock = Lock()


def build_session(
    name: str = "cardsieve",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for non-adaptive shuffles: as configured, or one per core."""
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )


def estimate_shuffle_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count for a shuffle that expands downstream to at most `rows` rows.

    Spark would size partitions by shuffle bytes, giving each task several times what it can hold.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_TASK_ROWS)
    )
    return max(1, parallelism, math.ceil(rows / MAX_TASK_ROWS))


@contextmanager
def defaults_applied(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set.

    Contexts may nest or overlap across threads. Each default is reference-counted and stays set
    until the last context using it exits.
    """
    acquired_keys = []
    try:
        with _default_ref_counts_lock:
            for key, value in defaults.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                elif not _default_ref_counts[spark, key]:
                    continue
                _default_ref_counts[spark, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _default_ref_counts_lock:
            for key in acquired_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def shuffling_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Set the number of shuffle partitions, restoring the previous setting on exit."""
    previous_value = spark.conf.get(SHUFFLE_PARTITIONS, None)
    spark.conf.set(SHUFFLE_PARTITIONS, str(partitions))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(SHUFFLE_PARTITIONS)
        else:
            spark.conf.set(SHUFFLE_PARTITIONS, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` and unpersist on exit. Lost cache blocks are recomputed from lineage."""
    try:
        with defaults_applied(rows.sparkSession, _UNCOMPRESSED_CACHE_SETTINGS):
            rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run a Spark action in a background thread. On exit, wait for it and propagate any error."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
        future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that one's commit overlaps another's tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

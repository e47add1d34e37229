"""Partition counts and session settings based on data size."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

MIN_ROWS_PER_PARTITION = 16_000
MAX_ROWS_PER_PARTITION = 2_000_000
MAX_PARTITIONS = 200_000

# Approximate size of a narrow row of ids and years in a broadcast hash table.
BYTES_PER_BROADCAST_ROW = 48
MAX_BROADCAST_BYTES = 400 << 20
MAX_BROADCAST_SHARE_OF_HEAP = 1 / 16

_session_locks: WeakKeyDictionary = WeakKeyDictionary()


def partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that maximizes useful parallelism and fits each task in memory."""
    cores = spark.sparkContext.defaultParallelism
    useful_parallelism = min(cores, math.ceil(n_rows / MIN_ROWS_PER_PARTITION))
    required_partitions = min(
        MAX_PARTITIONS, math.ceil(n_rows / MAX_ROWS_PER_PARTITION)
    )
    return max(2, useful_parallelism, required_partitions)


def can_broadcast(spark: SparkSession, n_rows: int) -> bool:
    """Return whether broadcast joins are enabled and ``n_rows`` rows fit the memory budget."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    budget_bytes = min(
        MAX_BROADCAST_BYTES, MAX_BROADCAST_SHARE_OF_HEAP * _min_heap_bytes(spark)
    )
    return n_rows * BYTES_PER_BROADCAST_ROW <= budget_bytes


def _min_heap_bytes(spark: SparkSession) -> int:
    driver_heap = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    context = spark._jsc.sc()
    return (
        driver_heap
        if context.isLocal()
        else min(driver_heap, context.executorMemory() << 20)
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit.

    A per-session lock is held throughout, so that no thread restores another thread's settings.
    """
    with _session_locks.setdefault(spark, RLock()):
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

"""Spark session configuration, task sizing and concurrent job execution."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only: results do not depend on any session setting.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_TASK = 400_000

# Spark sizes tasks by compressed bytes, but order lines expand about 20x in a sort or hash table.
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}
_BLOOM_FILTER = "spark.sql.optimizer.runtime.bloomFilter"
_MAX_FILTERED_IDS = 16_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("starmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to use every core with at most about `ROWS_PER_TASK` rows each."""
    return max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


@contextmanager
def bounded_tasks(spark: SparkSession, row_count: int = 0) -> Iterator[None]:
    """Temporarily cap partition sizes to avoid spills, so larger inputs produce more tasks instead of larger ones.

    `row_count` is the size of the largest table, if known. It determines the number of shuffle partitions and
    the size of the Bloom filters that drop unchanged rows before a shuffle when there are too many changed ids
    to broadcast. Settings already set on the session take precedence; the rest are unset on exit.
    """
    settings = dict(_SMALL_TASK_SETTINGS)
    if row_count > ROWS_PER_TASK:
        num_partitions = max(
            task_count(spark, row_count),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        expected_id_count = min(math.ceil(row_count / 10), _MAX_FILTERED_IDS)
        settings |= {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                num_partitions
            ),
            f"{_BLOOM_FILTER}.applicationSideScanSizeThreshold": "16m",
            f"{_BLOOM_FILTER}.creationSideThreshold": "256m",
            f"{_BLOOM_FILTER}.expectedNumItems": str(expected_id_count),
            f"{_BLOOM_FILTER}.maxNumItems": str(expected_id_count),
            f"{_BLOOM_FILTER}.numBits": str(8 * expected_id_count),
        }
    added_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in added_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], at_once: int | None = None
) -> list[T]:
    """Run independent Spark jobs concurrently, at most `at_once` at a time if set, and return results in order.

    Every job runs to completion even if another fails; the first failure is raised afterwards.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=at_once or max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]

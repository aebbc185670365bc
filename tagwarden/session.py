"""SparkSession setup and the session configuration used by the library."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import SparkSession

BROADCAST_LIMIT_KEY = "spark.tagwarden.broadcastLimitBytes"
HOT_KEY_ROWS_KEY = "spark.tagwarden.hotKeyRows"
ROWS_PER_TASK_KEY = "spark.tagwarden.rowsPerTask"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs with many small steps spend much of their time on query planning and code generation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Validation results and logs compress to a few bytes per row, so Spark's default minimum partition sizes
    # would put millions of rows on a single core. Large inputs are well above both minimums.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("tagwarden").config(
        map={**_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(64 * 1024 * 1024)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a hot key is worth splitting across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_KEY, "10000"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count to sort or group `row_count` rows in bounded memory, or None if one per core is enough."""
    num_tasks = math.ceil(row_count / int(spark.conf.get(ROWS_PER_TASK_KEY, "500000")))
    return (
        num_tasks
        if num_tasks
        > min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
        else None
    )


def limit_rows_per_task(spark: SparkSession, row_count: int) -> AbstractContextManager:
    """Return a context manager that sets scan and shuffle parallelism using `estimate_task_count`.

    Spark sizes tasks by compressed bytes. Validation results take a few bytes per row compressed, but hundreds
    when sorted or grouped. DataFrames evaluated after the block exits are not covered, so materialize them inside it.
    """
    if not (num_tasks := estimate_task_count(spark, row_count)):
        return nullcontext()
    num_tasks = max(num_tasks, spark.sparkContext.defaultParallelism)
    overrides = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.files.openCostInBytes": _DEFAULTS["spark.sql.files.openCostInBytes"],
        "spark.sql.shuffle.partitions": max(num_tasks, get_shuffle_partitions(spark)),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": num_tasks,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    return settings(spark, overrides)


def limit_bytes_per_task(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits scan and shuffle partition sizes for streams, whose row counts are unknown.

    Spark partitions each micro-batch's files using the reading session's configuration at the start of that batch.
    The context must therefore stay open until the stream stops; starting the stream inside it is not enough.
    """
    overrides = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.files.openCostInBytes": _DEFAULTS["spark.sql.files.openCostInBytes"],
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return settings(spark, overrides)

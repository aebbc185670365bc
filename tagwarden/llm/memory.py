"""Helpers to limit Python worker memory. Workers are reused across tasks and share executor memory with the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import wraps
from inspect import isgeneratorfunction, signature

import pyarrow as pa
from pyspark.sql import SparkSession

from tagwarden.session import settings

_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2_000_000


def small_batches(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches sent to Python to a few megabytes for jobs run inside the `with` block."""
    return settings(spark, {_BATCH_KEY: _BATCH_BYTES})


def default_to_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batch size session-wide to cover lazily evaluated results, unless a size is already configured."""
    if spark.conf.get(_BATCH_KEY, None) is None:
        spark.conf.set(_BATCH_KEY, str(_BATCH_BYTES))


def releasing_memory(task: Callable) -> Callable:
    """Wrap `task` to release unused memory on exit. Allocators would otherwise withhold it from the next operator."""

    @wraps(task)
    def function_wrapper(*args: object) -> object:
        try:
            return task(*args)
        finally:
            _release_unused_memory()

    @wraps(task)
    def generator_wrapper(*args: object) -> Iterator:
        try:
            yield from task(*args)
        finally:
            _release_unused_memory()

    wrapper = generator_wrapper if isgeneratorfunction(task) else function_wrapper
    # Preserve the signature: Spark uses the parameter count to decide how to call the function.
    wrapper.__signature__ = signature(task)
    return wrapper


def _release_unused_memory() -> None:
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

"""Predefined jobs for a customer database (see `crm`).

Each job takes a SparkSession and the input data directory and returns a DataFrame. Jobs that write
output use a new warehouse under `spark.checkpoint.dir`; the input is never modified.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "validation",
    "cleaning",
    "rules",
    "checks",
    "tables",
    "duplicates",
    "reports",
    "logs",
    "retention",
    "streams",
    "discovery",
)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined jobs (the public functions of the topic modules), keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

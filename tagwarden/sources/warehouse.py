"""The warehouse directory that holds the jobs' output tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagwarden.sources.catalog import Subject
from tagwarden.sources.schemas import AUDIT_LOG_SCHEMA, RESULTS_SCHEMA
from tagwarden.sources.scratch import get_checkpoint_dir
from tagwarden.sources.table import DatePartitionedTable, StoredTable, UpsertTable


class Warehouse:
    """Opens stored tables by case-insensitive name.

    The path defaults to a new directory under `spark.checkpoint.dir`, which suits one-off runs. Pass a
    path to retain history and to restart jobs from another application.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path).rstrip("/")
            if path
            else f"{get_checkpoint_dir(spark)}/warehouse-{uuid4().hex}"
        )

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        *,
        origin: DataFrame | None = None,
        defaults: Mapping[str, Column] | None = None,
    ) -> StoredTable:
        """Open the named table; see `StoredTable` for the options."""
        return StoredTable(
            self.spark, self._path_of(name), schema, origin=origin, defaults=defaults
        )

    def dated_table(
        self,
        name: str,
        schema: StructType,
        time_column: str,
        origin: DataFrame | None = None,
    ) -> DatePartitionedTable:
        """Open the named table, partitioned by the date of `time_column`."""
        return DatePartitionedTable(
            self.spark, self._path_of(name), schema, time_column, origin
        )

    def upsert_table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> UpsertTable:
        """Open the named table for upserts on `key`."""
        return UpsertTable(self.spark, self._path_of(name), schema, key, merge_fn)

    def working_copy(self, subject: Subject) -> StoredTable:
        """Open the copy-on-write table that cleaning and edits modify. It reads from the input table until then.

        If the input changes after that, reading the copy raises `StaleCopyError` until it is reset.
        """
        return self.table(subject.qualified_name, origin=subject.rows)

    def current(self, subject: Subject) -> Subject:
        """Return the input table with all changes made to its working copy so far."""
        return subject.holding(self.working_copy(subject).read())

    def side_table(
        self, subject: Subject, suffix: str, schema: StructType | None = None
    ) -> StoredTable:
        """Open an auxiliary table for an input table, such as its report or its rejected rows."""
        return self.table(f"{subject.qualified_name}.{suffix}", schema)

    def results(self, origin: DataFrame | None = None) -> DatePartitionedTable:
        """Open the results table for all validation runs, optionally on top of an existing history."""
        return self.dated_table(
            "dq_results", RESULTS_SCHEMA, "validation_timestamp", origin
        )

    def audit_log(self) -> DatePartitionedTable:
        """Open the audit log of all validation and cleaning calls."""
        return self.dated_table("audit_log", AUDIT_LOG_SCHEMA, "logged_at")

    def _path_of(self, name: str) -> str:
        return f"{self.path}/{name.lower()}"

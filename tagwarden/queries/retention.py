"""Retention jobs that purge expired validation results and log events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwarden.plans import retention
from tagwarden.queries.crm import AS_OF, read_table
from tagwarden.sources.schemas import CONTROL_TABLE_SCHEMAS
from tagwarden.sources.table import DatePartitionedTable
from tagwarden.sources.warehouse import Warehouse


def purge_expired_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete results older than 30 days from a copy of the history and return the remaining rows."""
    results_table = _create_dated_copy(
        spark, data_dir, "dq_results", "validation_timestamp"
    )
    retention.purge_results(results_table, AS_OF, days=30)
    return results_table.read()


def purge_expired_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete validation events older than seven days from a copy of the log and return the remaining rows."""
    log_table = _create_dated_copy(spark, data_dir, "debug_log", "logged_at")
    retention.purge_log(log_table, AS_OF, days=7)
    return log_table.read()


def purge_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the generic purge for date-partitioned tables on a copy of the cleaning log, retaining 30 days."""
    log_table = _create_dated_copy(spark, data_dir, "process_logging", "creation_time")
    retention.purge_expired(log_table, AS_OF, days=30)
    return log_table.read()


def _create_dated_copy(
    spark: SparkSession, data_dir: str, name: str, time_column: str
) -> DatePartitionedTable:
    return Warehouse(spark).dated_table(
        name,
        CONTROL_TABLE_SCHEMAS[name],
        time_column,
        origin=read_table(spark, data_dir, name),
    )

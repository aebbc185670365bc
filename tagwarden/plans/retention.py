"""Data retention jobs. Purges are atomic, so an interrupted purge is safe to rerun."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagwarden.operators.logs import VALIDATION_PROCEDURE
from tagwarden.sources.table import DatePartitionedTable

RESULT_DAYS, LOG_DAYS = 30, 7


def purge_expired(
    table: DatePartitionedTable,
    as_of: datetime,
    days: int,
    condition: Column | None = None,
) -> None:
    """Delete rows dated strictly more than `days` days before `as_of`. Rows with a null timestamp are retained."""
    table.expire(as_of - timedelta(days=days), condition)


def purge_results(
    results_table: DatePartitionedTable, as_of: datetime, days: int = RESULT_DAYS
) -> None:
    """Delete expired validation results and error rows."""
    purge_expired(results_table, as_of, days)


def purge_log(
    log_table: DatePartitionedTable,
    as_of: datetime,
    days: int = LOG_DAYS,
    procedure: str = VALIDATION_PROCEDURE,
) -> None:
    """Delete expired log events for the given procedure only."""
    purge_expired(log_table, as_of, days, F.col("procedure_name") == procedure)

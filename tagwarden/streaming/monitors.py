"""Streaming monitors for validation results and log events. They use no watermark, since late rows must still count."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwarden.operators.history import RECORD_CHECK, newest_verdicts
from tagwarden.operators.logs import BURSTS, sessionize_log, merge_bursts
from tagwarden.operators.ordering import last_write_wins, reduce_groups
from tagwarden.operators.run_reports import is_failure, is_verdict
from tagwarden.session import limit_rows_per_task, limit_bytes_per_task
from tagwarden.sources.warehouse import Warehouse
from tagwarden.streaming.sink import StreamJob, start_job


def quality_windows(
    warehouse: Warehouse,
    results_df: DataFrame,
    alert_percent: int = 20,
    every: str | None = None,
) -> StreamJob:
    """Maintain hourly check, failure and error counts per table, alerting on errors or a high failure rate.

    The state is three counters per table and hour; each micro-batch upserts only the windows it updated.
    """
    window_start = F.window("validation_timestamp", "1 hour")["start"].alias(
        "window_start"
    )
    hourly_df = results_df.groupBy("table_name", window_start).agg(
        F.count_if(is_verdict()).alias("checks"),
        F.count_if(is_failure()).alias("failed_checks"),
        F.count("error_message").alias("error_records"),
    )
    exceeds_threshold = 100 * F.col("failed_checks") > alert_percent * F.col("checks")
    metrics_df = hourly_df.withColumn(
        "alert", (F.col("error_records") > 0) | exceeds_threshold
    )
    key = ("table_name", "window_start")
    table = warehouse.upsert_table(
        "quality_windows", metrics_df.schema, key, last_write_wins(*key)
    )
    return start_job(metrics_df, table, table.upsert, every)


def current_verdicts(
    warehouse: Warehouse, results_df: DataFrame, every: str | None = None
) -> StreamJob:
    """Maintain the latest validation result per record and rule. The table is the only state, so none is duplicated.

    A task that feeds a wide shuffle buffers all its input, so `limit_bytes_per_task` must stay active while the
    stream runs. Without `every`, this call therefore blocks until the job ends. With it, the caller must keep
    that context open for the lifetime of the job.
    """
    verdicts_df = results_df.filter(is_verdict()).select(
        *RECORD_CHECK, "validation_id", "is_valid", "validation_timestamp"
    )
    table = warehouse.upsert_table(
        "current_verdicts", verdicts_df.schema, RECORD_CHECK, newest_verdicts
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with limit_rows_per_task(batch_df.sparkSession, batch_df.count()):
            table.upsert(reduce_groups(batch_df, RECORD_CHECK, newest_verdicts), label)

    with limit_bytes_per_task(results_df.sparkSession):
        job = start_job(verdicts_df, table, write_batch, every)
        if not every:
            job.query.awaitTermination()
    return job


def log_sessions(
    warehouse: Warehouse,
    log_df: DataFrame,
    gap_seconds: int = 300,
    every: str | None = None,
) -> StreamJob:
    """Maintain session windows per session ID, marking a window `stalled` if it ends with an unfinished call.

    Each micro-batch's windows are merged with the stored ones, so a late event can extend one window or merge two.
    """
    merge_fn = partial(merge_bursts, gap_seconds=gap_seconds)
    table = warehouse.upsert_table("log_sessions", BURSTS, ["session_id"], merge_fn)
    return start_job(
        log_df,
        table,
        lambda batch_df, label: table.upsert(
            sessionize_log(batch_df, gap_seconds), label
        ),
        every,
    )

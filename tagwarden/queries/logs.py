"""Queries over the validation and cleaning logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwarden.functions.times import time_literal
from tagwarden.operators import logs
from tagwarden.operators.logs import VALIDATION_PROCEDURE
from tagwarden.queries.crm import AS_OF, read_table
from tagwarden.sources.schemas import INTEGER, TEXT, TIME, build_schema
from tagwarden.sources.warehouse import Warehouse

RUN_LOG_SCHEMA = build_schema(
    source=TEXT,
    seq=INTEGER,
    procedure_name=TEXT,
    step_name=TEXT,
    message=TEXT,
    log_level=TEXT,
    session_id=TEXT,
    logged_at=TIME,
)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both logs to one run log by column name, using defaults for missing columns."""
    defaults = {"log_level": F.lit(logs.INFO), "logged_at": time_literal(AS_OF)}
    run_log = Warehouse(spark).table("run_log", RUN_LOG_SCHEMA, defaults=defaults)
    for log_df in _read_aligned_logs(spark, data_dir):
        run_log.append(log_df.withColumnRenamed("log_seq", "seq"))
    return run_log.read()


def log_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 validation log events and the latest 20 cleaning log events."""
    validation_df, cleaning_df = _read_aligned_logs(spark, data_dir)
    latest_df = logs.log_tail(validation_df, 100).unionByName(
        logs.log_tail(cleaning_df, 20), allowMissingColumns=True
    )
    seq = F.col("log_seq").alias("seq")
    return latest_df.select(
        "source", "position", seq, "procedure_name", "step_name", "message", "logged_at"
    )


def log_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """List validation events from the last hour, oldest first."""
    return logs.log_window(
        read_table(spark, data_dir, "debug_log"), VALIDATION_PROCEDURE, AS_OF
    )


def step_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count and mean time since the previous event for rule steps in the last hour."""
    steps = [logs.RULE_FOUND, logs.RULE_COMPLETE]
    return logs.step_latency(
        read_table(spark, data_dir, "debug_log"), VALIDATION_PROCEDURE, steps, AS_OF
    )


def approx_step_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency of every validation step over the whole log."""
    return logs.approx_step_percentiles(
        read_table(spark, data_dir, "debug_log"), VALIDATION_PROCEDURE
    )


def call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each validation call from its log events, including calls that never completed."""
    return logs.call_outcomes(
        read_table(spark, data_dir, "debug_log"), VALIDATION_PROCEDURE
    )


def rule_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report execution times by rule and column to identify slow rules."""
    return logs.rule_durations(
        read_table(spark, data_dir, "debug_log"), VALIDATION_PROCEDURE
    )


def error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group warnings and errors by message pattern to identify recurring problems."""
    return logs.error_digest(read_table(spark, data_dir, "debug_log"))


def reconcile_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged counts with stored validation results to detect missing or duplicate writes."""
    return logs.reconcile_runs(
        read_table(spark, data_dir, "debug_log"),
        read_table(spark, data_dir, "dq_results"),
    )


def _read_aligned_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the validation and cleaning logs with aligned column names and an added `source` column."""
    validation_df = read_table(spark, data_dir, "debug_log")
    cleaning_df = logs.as_step_log(read_table(spark, data_dir, "process_logging"))
    return validation_df.withColumn(
        "source", F.lit("debug_log")
    ), cleaning_df.withColumn("source", F.lit("process_logging"))

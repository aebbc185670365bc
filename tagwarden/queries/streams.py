"""Streaming jobs that run until all available data in the input directory has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwarden.operators.edits import CellEditor
from tagwarden.queries.crm import (
    AS_OF,
    CRM_CUSTOMER,
    EDITABLE_COLUMNS,
    SIGNUPS,
    open_crm,
)
from tagwarden.streaming import feeds, monitors


def stream_validate_signups(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the signup stream against its tagged rules."""
    crm = open_crm(spark, data_dir, warehouse_dir)
    signups = crm.catalog[SIGNUPS].holding(crm.folder.stream("signups"))
    checks = crm.rulebook.table_checks(signups, AS_OF).working
    return feeds.validate_feed(
        crm.warehouse, signups, checks, keep=["request_id", "submitted_at"]
    ).result()


def stream_deduplicate_signups(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the signup stream, dropping redelivered records but keeping corrections."""
    crm = open_crm(spark, data_dir, warehouse_dir)
    return feeds.deduplicate_feed(
        crm.warehouse, crm.catalog[SIGNUPS].holding(crm.folder.stream("signups"))
    ).result()


def stream_clean_edits(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean the stream of cell edits and maintain a table of each edited cell's current value."""
    crm = open_crm(spark, data_dir, warehouse_dir)
    customers = crm.catalog[CRM_CUSTOMER]
    editor = CellEditor(customers, EDITABLE_COLUMNS)
    bindings = crm.rulebook.cleaning_bindings(customers)
    cells_df = feeds.clean_edits(
        crm.warehouse, crm.folder.stream("crm_edits"), editor, bindings
    ).result()
    return cells_df.select(
        "c_customer_sk", "column_name", "edit_id", "new_value", "clean_value"
    )


def stream_quality_windows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count streaming validation results per table and hour, alerting on errors or a failure rate above 20%."""
    crm = open_crm(spark, data_dir, warehouse_dir)
    return monitors.quality_windows(
        crm.warehouse, crm.folder.stream("dq_results")
    ).result()


def stream_current_verdicts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the latest validation result per record and rule from the results stream."""
    crm = open_crm(spark, data_dir, warehouse_dir)
    return monitors.current_verdicts(
        crm.warehouse, crm.folder.stream("dq_results")
    ).result()


def stream_log_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Monitor the step log for sessions that became inactive with an unfinished call."""
    crm = open_crm(spark, data_dir, warehouse_dir)
    return (
        monitors.log_sessions(crm.warehouse, crm.folder.stream("debug_log"))
        .result()
        .drop("last_seq")
    )

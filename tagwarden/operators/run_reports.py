"""Validation run reports, computed from the results table.

A row with an `error_message` represents a rule that failed to run; every other row is a verdict.
Duplicate rows are included in the counts unless a report says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwarden.functions.numbers import percentage
from tagwarden.functions.text import cell, col_as_string
from tagwarden.operators.joins import salted_join
from tagwarden.sources.catalog import Subject

# The columns that identify a check: one rule applied to one table column.
CHECK_KEY_COLUMNS = ("table_name", "column_name", "rule_code")


def is_verdict() -> Column:
    """Return whether a result row is a verdict rather than an error row."""
    return F.col("error_message").isNull()


def is_decided() -> Column:
    """Return whether a result row is a pass or fail verdict."""
    return is_verdict() & F.col("is_valid").isNotNull()


def is_failure() -> Column:
    """Return whether a result row is a validation failure, excluding error rows. Never null."""
    return is_verdict() & F.col("is_valid").eqNullSafe(False)


def get_latest_run_id(results_df: DataFrame) -> str | None:
    """Return the run id of the latest result (highest id on ties), or None if there are no results.

    Collecting this value lets later scans skip the files of all other runs. For a stored history,
    passing its `newest_rows` is sufficient.
    """
    return results_df.agg(
        F.max(F.struct("validation_timestamp", "validation_id"))["validation_id"]
    ).first()[0]


def filter_by_run(results_df: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return all rows of a run, defaulting to the latest run."""
    return results_df.filter(
        F.col("validation_id")
        == F.lit(get_latest_run_id(results_df) if run_id is None else run_id)
    )


def latest_run(results_df: DataFrame) -> DataFrame:
    """Return the latest run's id, row count and last validation timestamp."""
    return (
        filter_by_run(results_df)
        .groupBy("validation_id")
        .agg(
            F.count("*").alias("total_checks"),
            F.max("validation_timestamp").alias("last_validated_at"),
        )
    )


def validation_summary(
    results_df: DataFrame, run_id: str | None = None, count_distinct: bool = False
) -> DataFrame:
    """Count a run's valid, invalid and error rows per table, column and rule. Errors do not count as invalid.

    `count_distinct` adds `distinct_records`, which equals the total unless duplicate rows were written.
    """
    distinct_aggs = (
        [F.count_distinct("record_id").alias("distinct_records")]
        if count_distinct
        else []
    )
    return (
        filter_by_run(results_df, run_id)
        .groupBy(*CHECK_KEY_COLUMNS)
        .agg(
            F.count("*").alias("total_records"),
            *distinct_aggs,
            F.count_if(is_verdict() & F.col("is_valid")).alias("valid_records"),
            F.count_if(is_failure()).alias("invalid_records"),
            F.count("error_message").alias("error_records"),
        )
        .orderBy(*CHECK_KEY_COLUMNS)
    )


def rule_scorecard(
    results_df: DataFrame, rules_df: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Return a run's counts and success percentage per rule and description. Errors also count as invalid here."""
    counts_df = (
        filter_by_run(results_df, run_id)
        .groupBy(*CHECK_KEY_COLUMNS)
        .agg(
            F.count("*").alias("total_records"),
            F.count_if("is_valid").alias("valid_count"),
            F.count_if(~F.col("is_valid")).alias("invalid_count"),
            F.count("error_message").alias("error_count"),
        )
        .withColumn(
            "success_percentage",
            percentage(F.col("valid_count"), F.col("total_records")),
        )
    )
    scorecard_df = counts_df.join(
        rules_df.select("rule_code", "description").distinct(), "rule_code"
    )
    return scorecard_df.select(
        *CHECK_KEY_COLUMNS, "description", *counts_df.columns[len(CHECK_KEY_COLUMNS) :]
    ).orderBy(*CHECK_KEY_COLUMNS, "description")


def invalid_records(
    results_df: DataFrame,
    subject: Subject,
    columns: Sequence[str],
    run_id: str | None = None,
) -> DataFrame:
    """Return a run's validation failures for a table, joined with the current values of those rows."""
    failures_df = filter_by_run(results_df, run_id).filter(
        is_failure() & (F.col("table_name") == subject.name)
    )
    current_df = subject.rows.select(
        col_as_string(subject.required_key).alias("record_id"), *map(cell, columns)
    )
    joined_df = salted_join(
        failures_df.select(*CHECK_KEY_COLUMNS, "record_id"),
        current_df,
        ["record_id"],
        "inner",
    )
    return joined_df.select(*CHECK_KEY_COLUMNS, "record_id", *map(cell, columns))


def run_totals(results_df: DataFrame) -> DataFrame:
    """Return each run's time range and its counts of verdicts, failures, rules with errors and tables."""
    check_totals_df = results_df.groupBy("validation_id", *CHECK_KEY_COLUMNS).agg(
        F.count_if(is_verdict()).alias("verdicts"),
        F.count_if(is_failure()).alias("failures"),
        F.bool_or(~is_verdict()).alias("broken"),
        F.min("validation_timestamp").alias("first_at"),
        F.max("validation_timestamp").alias("last_at"),
    )
    return check_totals_df.groupBy("validation_id").agg(
        F.sum("verdicts").alias("records_processed"),
        F.sum("failures").alias("failed_checks"),
        F.count_if("broken").alias("rules_with_errors"),
        F.count_distinct("table_name").alias("tables_checked"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def compare_with_history(results_df: DataFrame, run_id: str) -> DataFrame:
    """Compare each rule's success rate in one run with its rate across all other runs, in a single aggregation."""
    in_run = F.col("validation_id") == run_id
    is_valid = F.col("is_valid")
    counts_df = results_df.groupBy(*CHECK_KEY_COLUMNS).agg(
        F.count_if(in_run).alias("total_records"),
        F.count_if(in_run & is_valid).alias("valid_count"),
        F.count_if(in_run & ~is_verdict()).alias("error_count"),
        percentage(F.count_if(in_run & is_valid), F.count_if(in_run)).alias(
            "success_percentage"
        ),
        F.count_if(~in_run).alias("earlier_records"),
        percentage(F.count_if(~in_run & is_valid), F.count_if(~in_run)).alias(
            "earlier_percentage"
        ),
    )
    return counts_df.filter(F.col("total_records") > 0)


def verdict_counts(results_df: DataFrame) -> DataFrame:
    """Count true, false and null verdicts per run, table, column and rule."""
    return (
        results_df.filter(is_verdict())
        .groupBy("validation_id", *CHECK_KEY_COLUMNS)
        .agg(
            F.count("*").alias("total_records"),
            F.count_if("is_valid").alias("valid_records"),
            F.count_if(~F.col("is_valid")).alias("invalid_records"),
            F.count_if(F.col("is_valid").isNull()).alias("unknown_records"),
        )
    )


def binding_counts(results_df: DataFrame, run_id: str) -> DataFrame:
    """Count a run's true, false and null verdicts per check, and flag checks with errors as `broken`."""
    return (
        filter_by_run(results_df, run_id)
        .groupBy(*CHECK_KEY_COLUMNS)
        .agg(
            F.bool_or(~is_verdict()).alias("broken"),
            F.count_if("is_valid").alias("valid_records"),
            F.count_if(is_failure()).alias("invalid_records"),
            F.count_if(F.col("is_valid").isNull()).alias("unknown_records"),
        )
    )

"""Reports on stored validation results, for the latest run and the full run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwarden.operators import history, run_reports
from tagwarden.queries.crm import APP_CUSTOMERS, AS_OF, open_crm, read_table
from tagwarden.queries.rules import resolve_bindings


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent run and the number of checks it stored."""
    return run_reports.latest_run(read_table(spark, data_dir, "dq_results"))


def validation_summary(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Count a run's valid, invalid and error rows per table, column and rule. Defaults to the latest run."""
    return run_reports.validation_summary(
        read_table(spark, data_dir, "dq_results"), run_id
    )


def rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the description and success percentage of each rule in the latest run."""
    results_df = read_table(spark, data_dir, "dq_results")
    rules_df = read_table(spark, data_dir, "dq_rules")
    return run_reports.rule_scorecard(results_df, rules_df)


def invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest run's failed checks to the current customer values."""
    crm = open_crm(spark, data_dir)
    display_columns = ["email", "phone", "full_name", "registration_date"]
    return run_reports.invalid_records(
        crm.folder.read("dq_results"), crm.catalog[APP_CUSTOMERS], display_columns
    )


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-run totals of executed checks and rules that could not run."""
    return run_reports.run_totals(read_table(spark, data_dir, "dq_results"))


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule's daily pass rate with its previous day and trailing week."""
    return history.quality_trend(read_table(spark, data_dir, "dq_results"))


def quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up check counts and distinct record counts by rule, column, table and overall."""
    return history.quality_rollup(read_table(spark, data_dir, "dq_results"))


def verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records that regressed or were fixed, added or removed between each rule's two latest runs."""
    return history.verdict_changes(read_table(spark, data_dir, "dq_results"))


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duration of consecutive failures per record and rule, and when they were resolved."""
    return history.failure_episodes(read_table(spark, data_dir, "dq_results"))


def failure_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a rule's failure rate was far above its historical baseline."""
    return history.failure_rate_anomalies(read_table(spark, data_dir, "dq_results"))


def rule_cofailures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checks that fail on the same records, indicating a shared root cause or redundant rules."""
    return history.rule_cofailures(read_table(spark, data_dir, "dq_results"))


def stale_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule bindings with no pass/fail results in the last seven days, including those that never had any."""
    return history.stale_bindings(
        resolve_bindings(spark, data_dir),
        read_table(spark, data_dir, "dq_results"),
        AS_OF,
    )


def approx_failing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of checked and failing records per rule across all runs."""
    return history.approx_failing_records(read_table(spark, data_dir, "dq_results"))


def sample_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample 20 failing records per rule for data stewards to review."""
    return history.sample_invalid_records(
        read_table(spark, data_dir, "dq_results"), per_rule=20, seed=42
    )

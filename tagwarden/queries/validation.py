"""Validation runs driven by tags and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwarden.functions.checks import TEXT_CHECKS
from tagwarden.operators.logs import run_timings
from tagwarden.operators.run_reports import (
    CHECK_KEY_COLUMNS,
    compare_with_history,
    is_verdict,
    filter_by_run,
    validation_summary,
)
from tagwarden.operators.validation import (
    bind_checks,
    mark_unreadable_checks_broken,
    sampled_pass_rates,
)
from tagwarden.plans.editing import CellVerdicts
from tagwarden.plans.retention import purge_results
from tagwarden.plans.rulebook import Tag
from tagwarden.queries.crm import (
    APP_CUSTOMERS,
    AS_OF,
    CRM_CUSTOMER,
    EDITABLE_COLUMNS,
    RUN_ID,
    SIGNUPS,
    open_crm,
)
from tagwarden.sources.config_rows import create_config_df
from tagwarden.sources.schemas import INTEGER, TEXT, build_schema


def validate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every customer against the table's tagged rules and return the stored results."""
    validator = open_crm(spark, data_dir).validator()
    validator.validate("CRM", "APP_CUSTOMERS", run_id=RUN_ID, as_of=AS_OF)
    return filter_by_run(validator.results.read(), RUN_ID)


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every tagged table in the schema in a single run and return the stored results."""
    validator = open_crm(spark, data_dir).validator()
    validator.validate("CRM", run_id=RUN_ID, as_of=AS_OF)
    return filter_by_run(validator.results.read(), RUN_ID)


def rule_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schema and list the rules that could not run, with the cause of each error."""
    return (
        validate_schema(spark, data_dir)
        .filter(~is_verdict())
        .drop("validation_id", "validation_timestamp")
    )


def run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schema and return the run's audit trail."""
    validator = open_crm(spark, data_dir).validator()
    validator.validate("CRM", run_id=RUN_ID, as_of=AS_OF)
    events_df = (
        validator.log.read()
        .filter(F.col("session_id") == RUN_ID)
        .withColumnRenamed("log_seq", "seq")
    )
    return events_df.select(
        "seq",
        "procedure_name",
        "session_id",
        "step_name",
        "log_level",
        *CHECK_KEY_COLUMNS,
        "record_count",
        "message",
    )


def time_validation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schema and report each rule's start time and duration from the run's log."""
    validator = open_crm(spark, data_dir).validator()
    validator.validate("CRM", run_id=RUN_ID, as_of=AS_OF)
    return run_timings(validator.log.read(), RUN_ID)


def validation_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate two tables, the whole schema and an unknown table, and report each call's totals."""
    validator = open_crm(spark, data_dir).validator()
    targets = {
        "DQ_1": "CRM.APP_CUSTOMERS",
        "DQ_2": "crm.crm_customer",
        "DQ_3": "CRM",
        "DQ_4": "CRM.NO_SUCH_TABLE",
    }
    outcomes = [
        validator.validate(*target.split("."), run_id=run_id, as_of=AS_OF)
        for run_id, target in targets.items()
    ]
    schema = build_schema(
        validation_id=TEXT,
        target=TEXT,
        records_processed=INTEGER,
        rules_with_errors=INTEGER,
        status_text=TEXT,
    )
    return create_config_df(
        spark,
        ([getattr(outcome, name) for name in schema.names] for outcome in outcomes),
        schema,
    )


def validation_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after its first table, resume it, resubmit it, and count the stored results."""
    crm = open_crm(spark, data_dir)
    crm.validator().validate("CRM", run_id=RUN_ID, as_of=AS_OF, max_tables=1)
    # The warehouse directory is the only state the later calls share with the first.
    for _ in range(2):
        open_crm(spark, data_dir, crm.warehouse.path).validator().validate(
            "CRM", run_id=RUN_ID, as_of=AS_OF
        )
    return validation_summary(
        crm.warehouse.results().read(), RUN_ID, count_distinct=True
    )


def validate_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recurring cycle: validate, append to history, purge expired results, and compare with retained runs."""
    crm = open_crm(spark, data_dir)
    validator = crm.validator(history=crm.folder.read("dq_results"))
    validator.validate("CRM", run_id=RUN_ID, as_of=AS_OF)
    purge_results(validator.results, AS_OF)
    return compare_with_history(validator.results.read(), RUN_ID)


def validate_keyless_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the signups, which have no primary key, and trace each result to its source row by row number."""
    validator = open_crm(spark, data_dir).validator()
    validator.validate("LANDING", "SIGNUPS", run_id=RUN_ID, as_of=AS_OF)
    traced_df = validator.trace(SIGNUPS, RUN_ID)
    return traced_df.select(
        "column_name",
        "rule_code",
        "record_id",
        "source_row.request_id",
        "checked_value",
        "is_valid",
    )


def add_rule_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a custom maximum-length check with its rule and tags, then validate and summarise the results."""
    crm = open_crm(spark, data_dir)
    crm.rulebook.register_check("CHECK_MAX_LENGTH", lambda text: F.length(text) <= 40)
    crm.rulebook.put_validation_rule(
        "U001", "CHECK_MAX_LENGTH", "At most 40 characters"
    )
    tags = [
        Tag("EMAIL", "DATA_QUALITY_RULE", "U001"),
        Tag("FULL_NAME", "DATA_QUALITY_RULE_9", "U001"),
    ]
    crm.rulebook.set_tags(crm.catalog[APP_CUSTOMERS], tags)
    validator = crm.validator()
    validator.validate("CRM", "APP_CUSTOMERS", run_id=RUN_ID, as_of=AS_OF)
    return validation_summary(validator.results.read(), RUN_ID).drop("table_name")


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass valid customer rows through and quarantine invalid rows with their failure reasons."""
    return open_crm(spark, data_dir).validator().quarantine(APP_CUSTOMERS, AS_OF)


def revalidate_edited_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update stored results after a batch of edits by revalidating only the edited cells."""
    crm = open_crm(spark, data_dir)
    customers = crm.catalog[CRM_CUSTOMER]
    checks = bind_checks(
        customers.rows,
        crm.rulebook.bindings(customers.schema, customers.name),
        TEXT_CHECKS,
    )
    cell_results = CellVerdicts(crm.warehouse, customers, checks.working)
    cell_results.judge_all()
    return cell_results.judge_edits(crm.folder.read("crm_edits"), EDITABLE_COLUMNS)


def sampled_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rule's pass rate from a 10% random sample of customers before a full run."""
    crm = open_crm(spark, data_dir)
    customers = crm.catalog[APP_CUSTOMERS]
    checks = mark_unreadable_checks_broken(
        customers.rows, crm.rulebook.table_checks(customers, AS_OF)
    )
    return sampled_pass_rates(
        customers.rows, customers.key, checks.working, share=0.1, seed=42
    )

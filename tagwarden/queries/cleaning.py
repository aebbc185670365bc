"""Jobs that clean the customer table using its tagged list (allowed-value), transformation and pattern rules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwarden.operators import matching
from tagwarden.operators.bindings import (
    NUMBER_VALUES,
    STRING_VALUES,
    filter_bindings_by_kind,
)
from tagwarden.operators.rules import LIST
from tagwarden.operators.run_reports import verdict_counts
from tagwarden.operators.stages import TRANSFORM_STAGE, flatten_metrics
from tagwarden.operators.violations import count_per_binding, is_unlisted
from tagwarden.plans.cleaner import CHANGE_LOG, LIST_REPORT, STAGE_REPORT
from tagwarden.plans.editing import merge_edits
from tagwarden.queries.crm import (
    AS_OF,
    BUSINESS_KEY,
    CRM_CUSTOMER,
    EDITABLE_COLUMNS,
    RUN_ID,
    survivorship_order,
    open_crm,
)


def match_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each observed string to the most similar allowed value that meets its rule's threshold."""
    return _match_observed(spark, data_dir, STRING_VALUES, matching.match_strings)


def match_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each observed number to the nearest allowed value."""
    return _match_observed(spark, data_dir, NUMBER_VALUES, matching.match_numbers)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repairable violations and ambiguous matches at similarity thresholds from 50 to 100."""
    crm = open_crm(spark, data_dir)
    customers = crm.catalog[CRM_CUSTOMER]
    list_bindings = filter_bindings_by_kind(
        crm.rulebook.cleaning_bindings(customers), LIST, STRING_VALUES
    )
    return matching.threshold_sweep(customers.rows, list_bindings, range(50, 101, 5))


def top_violating_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each list's 20 most frequent invalid values and their repairs, so data stewards can extend the lists."""
    return open_crm(spark, data_dir).cleaner().plan_repairs(CRM_CUSTOMER).top_values(20)


def stage_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every violating cell with its proposed replacement, as a dry run of list repair."""
    return open_crm(spark, data_dir).cleaner().stage_repairs(CRM_CUSTOMER)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many cells violate each list rule and how many of those are changed by repair."""
    return open_crm(spark, data_dir).cleaner().report_lists(CRM_CUSTOMER)


def clean_lov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace values that are not in their column's list of allowed values with the closest match."""
    return open_crm(spark, data_dir).cleaner().clean_lists(CRM_CUSTOMER)


def clean_lov_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run list repair with legacy matching: the least similar string that meets the threshold, or the largest number."""
    return open_crm(spark, data_dir).cleaner(pick="legacy").clean_lists(CRM_CUSTOMER)


def apply_staged_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage list repairs, then apply them by key. A data steward can review them between the two steps."""
    cleaner = open_crm(spark, data_dir).cleaner()
    cleaner.stage_repairs(CRM_CUSTOMER)
    return cleaner.apply_staged_repairs(CRM_CUSTOMER)


def apply_approved_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage list repairs, merge incoming edits, then apply the approved repairs to cells unchanged since staging."""
    crm = open_crm(spark, data_dir)
    crm.cleaner().stage_repairs(CRM_CUSTOMER)
    merge_edits(
        crm.warehouse,
        crm.catalog[CRM_CUSTOMER],
        crm.folder.read("crm_edits"),
        EDITABLE_COLUMNS,
    )
    return crm.cleaner().apply_approved_repairs(
        CRM_CUSTOMER, crm.folder.read("repair_reviews")
    )


def undo_rule_repairs(
    spark: SparkSession, data_dir: str, rule_code: str = "C006"
) -> DataFrame:
    """Apply list repairs, merge incoming edits, then roll back one rule's repairs while keeping all other changes."""
    crm = open_crm(spark, data_dir)
    crm.cleaner().clean_lists(CRM_CUSTOMER, undoable=True)
    merge_edits(
        crm.warehouse,
        crm.catalog[CRM_CUSTOMER],
        crm.folder.read("crm_edits"),
        EDITABLE_COLUMNS,
    )
    return crm.cleaner().undo_repairs(CRM_CUSTOMER, rule_code)


def transform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply transformation rules to their tagged columns, and store the table."""
    return open_crm(spark, data_dir).cleaner().transform(CRM_CUSTOMER)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning pipeline (list repair, transforms, pattern checks, deduplication), adding metrics to each row."""
    cleaner = open_crm(spark, data_dir).cleaner()
    return flatten_metrics(
        cleaner.clean_table(CRM_CUSTOMER, BUSINESS_KEY, survivorship_order())
    )


def clean_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning pipeline and report each stage's findings and changes per column."""
    crm = open_crm(spark, data_dir)
    crm.cleaner().clean_table(CRM_CUSTOMER, BUSINESS_KEY, survivorship_order())
    return crm.warehouse.side_table(crm.catalog[CRM_CUSTOMER], STAGE_REPORT).read()


def clean_table_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the cleaning pipeline after its transformation stage, resume it, then resubmit the completed job."""
    crm = open_crm(spark, data_dir)
    # The three calls share only the warehouse directory and the job id.
    for stop_after in (TRANSFORM_STAGE, None, None):
        cleaner = open_crm(spark, data_dir, crm.warehouse.path).cleaner()
        cleaned = cleaner.clean_table(
            CRM_CUSTOMER,
            BUSINESS_KEY,
            survivorship_order(),
            job_id="CLEAN_1",
            stop_after=stop_after,
        )
    return flatten_metrics(cleaned)


def cleaning_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning pipeline and return every changed cell and removed row for data steward review."""
    crm = open_crm(spark, data_dir)
    crm.cleaner().clean_table(
        CRM_CUSTOMER, BUSINESS_KEY, survivorship_order(), log_changes=True
    )
    changes_df = crm.warehouse.side_table(crm.catalog[CRM_CUSTOMER], CHANGE_LOG).read()
    return changes_df.withColumnRenamed("survivor_key", "survivor_sk")


def clean_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat list repair and transformation until convergence, since a transformation can make a value repairable."""
    return open_crm(spark, data_dir).cleaner().clean_until_stable(CRM_CUSTOMER).rows


def clean_then_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of the cleaning pipeline by validating the customer table before and after it runs."""
    crm = open_crm(spark, data_dir)
    validator = crm.validator()
    validator.validate("CRM", "CRM_CUSTOMER", run_id=f"{RUN_ID}_before", as_of=AS_OF)
    crm.cleaner().clean_table(CRM_CUSTOMER, BUSINESS_KEY, survivorship_order())
    validator.validate("CRM", "CRM_CUSTOMER", run_id=f"{RUN_ID}_after", as_of=AS_OF)
    phase = F.substring_index("validation_id", "_", -1).alias("phase")
    return (
        verdict_counts(validator.results.read())
        .select(phase, "*")
        .drop("validation_id", "table_name")
    )


def apply_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged edits into the customer table, keeping the latest edit for each cell."""
    crm = open_crm(spark, data_dir)
    customers = crm.catalog[CRM_CUSTOMER]
    merge_edits(
        crm.warehouse, customers, crm.folder.read("crm_edits"), EDITABLE_COLUMNS
    )
    return crm.warehouse.current(customers).rows


def edit_and_reclean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch of edits, rerun list repair, and report each list rule's violation count at each step."""
    crm = open_crm(spark, data_dir)
    customers = crm.catalog[CRM_CUSTOMER]
    list_bindings = filter_bindings_by_kind(
        crm.rulebook.cleaning_bindings(customers), LIST
    )
    applied_edits_df = merge_edits(
        crm.warehouse, customers, crm.folder.read("crm_edits"), EDITABLE_COLUMNS
    )
    repaired_df = crm.cleaner().clean_lists(CRM_CUSTOMER)

    join_keys = ["column_name", "rule_code"]
    return (
        crm.warehouse.side_table(customers, LIST_REPORT)
        .read()
        .join(
            count_per_binding(
                customers.rows, list_bindings, violations_before=is_unlisted
            ),
            join_keys,
        )
        .join(
            count_per_binding(repaired_df, list_bindings, violations_left=is_unlisted),
            join_keys,
        )
        .join(applied_edits_df.groupBy("column_name").count(), "column_name", "left")
        .withColumns(
            {
                "edited_cells": F.zeroifnull("count"),
                "violations_after_edits": F.col("nb_rows_cleaned"),
            }
        )
        .select(
            *join_keys,
            "edited_cells",
            "violations_before",
            "violations_after_edits",
            "violations_left",
        )
    )


def _match_observed(
    spark: SparkSession,
    data_dir: str,
    value_type: str,
    match_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Match every distinct value, including allowed ones. Unmatched values fall back to the raw value."""
    crm = open_crm(spark, data_dir)
    customers = crm.catalog[CRM_CUSTOMER]
    list_bindings = filter_bindings_by_kind(
        crm.rulebook.cleaning_bindings(customers), LIST, value_type
    )
    matches_df = match_fn(
        matching.count_observed_values(customers.rows, list_bindings), list_bindings
    ).drop("row_count")
    return matches_df.withColumns(
        {name: F.coalesce(name, "raw_value") for name in ("best_value", "legacy_value")}
    )

"""Data discovery jobs: profiling, rule suggestion, threshold tuning, prediction and outlier detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwarden.functions.checks import TEXT_CHECKS
from tagwarden.functions.times import time_literal
from tagwarden.operators import learning, outliers, profiling
from tagwarden.operators.bindings import filter_bindings_by_kind
from tagwarden.operators.history import RECORD_CHECK
from tagwarden.operators.rules import LIST
from tagwarden.operators.run_reports import is_decided, get_latest_run_id
from tagwarden.operators.validation import mark_unreadable_checks_broken
from tagwarden.operators.violations import violates_any_rule
from tagwarden.queries.crm import (
    APP_CUSTOMERS,
    AS_OF,
    CRM_CUSTOMER,
    SIGNUPS,
    open_crm,
    read_table,
)
from tagwarden.queries.rules import resolve_bindings
from tagwarden.session import limit_rows_per_task
from tagwarden.sources.catalog import Subject
from tagwarden.sources.scratch import materialize
from tagwarden.sources.warehouse import Warehouse


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both customer tables: nulls, blanks, distinct values, lengths and the top value."""
    return profiling.column_profile(
        _load_subjects(spark, data_dir, APP_CUSTOMERS, CRM_CUSTOMER)
    )


def suggest_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect categorical columns and suggest a list of allowed values for each."""
    return profiling.suggest_allowed_values(
        _load_subjects(spark, data_dir, APP_CUSTOMERS, CRM_CUSTOMER)
    )


def suggest_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each string column's five most frequent character patterns, as candidates for pattern rules."""
    return profiling.suggest_patterns(
        _load_subjects(spark, data_dir, APP_CUSTOMERS, CRM_CUSTOMER)
    )


def suggest_column_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the format checks on every string column to find columns that match a format but are not tagged with it."""
    format_checks = {
        name: TEXT_CHECKS[name]
        for name in ("CHECK_EMAIL_FORMAT", "CHECK_EMAIL_STRICT", "CHECK_PHONE")
    }
    subjects = _load_subjects(spark, data_dir, APP_CUSTOMERS, CRM_CUSTOMER, SIGNUPS)
    return profiling.suggest_column_tags(
        subjects, resolve_bindings(spark, data_dir), format_checks
    )


def learn_match_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each list rule's similarity threshold from data stewards' reviews of suggested repairs."""
    return learning.learn_match_thresholds(
        read_table(spark, data_dir, "repair_reviews")
    )


def predict_repair_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a repair acceptance model on review decisions older than two weeks, and score all other suggestions."""
    reviews_df = read_table(spark, data_dir, "repair_reviews")
    is_training_row = F.col("accepted").isNotNull() & (
        F.col("reviewed_at") < time_literal(AS_OF - timedelta(days=14))
    )
    fitted_df = learning.fit_repair_acceptance(reviews_df.filter(is_training_row))
    model_df = Warehouse(spark).table("repair_acceptance_model").replace(fitted_df)
    suggestions_df = reviews_df.filter(~is_training_row.eqNullSafe(True)).drop(
        "accepted", "reviewed_at"
    )
    return learning.predict_repair_acceptance(suggestions_df, model_df).select(
        "review_id", "probability"
    )


def predict_record_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a failure recurrence model on earlier runs, and predict whether each record in the latest run fails."""
    results_df = read_table(spark, data_dir, "dq_results")
    is_holdout = F.col("validation_id") == F.lit(get_latest_run_id(results_df))
    with limit_rows_per_task(spark, results_df.count()):
        observations_df = materialize(
            learning.observations(results_df.filter(~is_holdout))
        )
        model_df = (
            Warehouse(spark)
            .table("record_failure_model")
            .replace(learning.fit_record_failures(observations_df))
        )
        holdout_df = (
            results_df.filter(is_holdout & is_decided())
            .select(*RECORD_CHECK)
            .distinct()
        )
        return materialize(
            learning.predict_record_failures(holdout_df, observations_df, model_df)
        )


def detect_unusual_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank outliers among the customers that violate no existing rule, to help identify new rules."""
    crm = open_crm(spark, data_dir)
    customers = crm.catalog[CRM_CUSTOMER]
    checks = mark_unreadable_checks_broken(
        customers.rows, crm.rulebook.table_checks(customers, AS_OF)
    )
    bindings = crm.rulebook.cleaning_bindings(customers)
    valid_df = customers.rows.filter(~violates_any_rule(checks.working, bindings))

    # Skip columns with a list rule: an allowed value is valid no matter how rare it is.
    list_rule_columns = [
        binding.field.name for binding in filter_bindings_by_kind(bindings, LIST)
    ]
    facets = outliers.pair_facet("c_salutation", "c_gender")
    for field in valid_df.drop(customers.key, *list_rule_columns).schema:
        facets |= outliers.column_facets(field)
    facets_df = outliers.extract_facets(valid_df, customers.key, facets)
    fitted_df = outliers.fit_rare_values(facets_df, max_share=0.01)
    model_df = crm.warehouse.side_table(customers, "rare_values").replace(fitted_df)
    return outliers.rank_outliers(facets_df, customers.key, model_df)


def _load_subjects(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[Subject]:
    catalog = open_crm(spark, data_dir).catalog
    return [catalog[name] for name in table_names]

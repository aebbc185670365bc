"""Queries over the rule catalog, column tags and rule bindings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwarden.operators import bindings
from tagwarden.queries.crm import CRM_CUSTOMER, open_crm, read_table
from tagwarden.sources.config_rows import create_config_df
from tagwarden.sources.schemas import TEXT, build_schema


def current_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current tags on every column, using the latest assignment of each tag."""
    return bindings.get_current_tags(
        read_table(spark, data_dir, "column_tags")
    ).orderBy(*bindings.TAG_KEY_COLUMNS)


def resolve_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all validation tags to their rules, flagging missing, inactive and ambiguous ones."""
    tags_df = read_table(spark, data_dir, "column_tags")
    rules_df = read_table(spark, data_dir, "dq_rules")
    return bindings.resolve_bindings(tags_df, rules_df)


def resolve_cleaning_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the customer table's cleaning tags, reporting whether each is usable and, if not, why."""
    crm = open_crm(spark, data_dir)
    schema = build_schema(
        column_name=TEXT, tag_name=TEXT, rule_code=TEXT, status=TEXT, kind=TEXT
    )
    resolved = crm.rulebook.cleaning_bindings(crm.catalog[CRM_CUSTOMER])
    return create_config_df(
        spark,
        ([getattr(binding, name) for name in schema.names] for binding in resolved),
        schema,
    )


def merge_rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both rule tables into one stored catalog, quarantining conflicting rows."""
    return open_crm(spark, data_dir).rulebook.merge_catalog()

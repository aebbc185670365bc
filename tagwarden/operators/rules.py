"""Resolve duplicate, inactive and conflicting rule definitions into one row per rule code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwarden.functions.text import matches_whole
from tagwarden.sources.schemas import INTEGER, TEXT, TEXT_ARRAY, build_schema

ACTIVE = "active"
INACTIVE = "inactive"
CONFLICT = "conflict"
MISSING = "missing"
FUNCTION = "FUNCTION"
LIST = "LOV"
PATTERN = "PAT"
TRANSFORM = "TRANSFORM"

RULE_CATALOG_SCHEMA = build_schema(
    source=TEXT,
    rule_code=TEXT,
    source_rows=INTEGER,
    status=TEXT,
    kind=TEXT,
    definition=TEXT,
    threshold=INTEGER,
    allowed=TEXT_ARRAY,
)

_CLEANING_DEFINITION_COLUMNS = (
    "value_type",
    "attribute_type",
    "rule_operator",
    "rule_expression",
    "threshold",
)
_QUOTED_STRING_PATTERN = r"'((?:[^']++|'')*+)'"


def parse_list_items(expression: Column) -> Column:
    """Parse a list literal such as ('a', 'b''s') into an array, preserving order. Null if empty or malformed."""
    is_list = matches_whole(
        expression,
        rf"\s*\(\s*{_QUOTED_STRING_PATTERN}(?:\s*,\s*{_QUOTED_STRING_PATTERN})*+\s*\)\s*",
    )
    items = F.regexp_extract_all(expression, F.lit(_QUOTED_STRING_PATTERN))
    return F.when(
        is_list,
        F.transform(items, lambda item: F.replace(item, F.lit("''"), F.lit("'"))),
    )


def resolve_validation_definitions(rules_df: DataFrame) -> DataFrame:
    """Return one row per rule code, with its `status` and, if active, its uppercased `function_name`."""
    return _deduplicate_rules(
        rules_df.withColumn("function_name", F.upper("function_name")),
        ["function_name"],
    )


def resolve_cleaning_definitions(rules_df: DataFrame) -> DataFrame:
    """Return one row per rule code, with its `status` and, if active, its definition and `allowed` values."""
    allowed_values = F.when(
        F.col("attribute_type") == LIST, parse_list_items(F.col("rule_expression"))
    )
    return _deduplicate_rules(rules_df, _CLEANING_DEFINITION_COLUMNS).withColumn(
        "allowed", allowed_values
    )


def rule_catalog(
    validation_rules_df: DataFrame, cleaning_rules_df: DataFrame
) -> DataFrame:
    """Combine validation and cleaning rules using `RULE_CATALOG_SCHEMA`, one row per source table and rule code."""
    validation_df = resolve_validation_definitions(validation_rules_df).withColumns(
        {
            "source": F.lit("dq_rules"),
            "kind": F.when(F.col("status") == ACTIVE, FUNCTION),
        }
    )
    cleaning_df = resolve_cleaning_definitions(cleaning_rules_df).withColumn(
        "source", F.lit("clean_rules")
    )
    cleaning_df = cleaning_df.withColumnsRenamed(
        {"attribute_type": "kind", "rule_expression": "definition"}
    )
    catalog_df = cleaning_df.unionByName(
        validation_df.withColumnRenamed("function_name", "definition"),
        allowMissingColumns=True,
    )
    return catalog_df.select(*RULE_CATALOG_SCHEMA.names)


def find_rejected_rules(
    rules_df: DataFrame, source: str, catalog_df: DataFrame
) -> DataFrame:
    """Return rules with a missing code or conflicting definitions, as JSON with a rejection reason."""
    statuses_df = catalog_df.filter(F.col("source") == source).select(
        "rule_code", "status"
    )
    is_conflicting = F.col("active") & (F.col("status") == CONFLICT)
    reason = F.when(F.col("rule_code").isNull(), "no rule code").when(
        is_conflicting, "conflicting definition"
    )
    classified_df = rules_df.join(statuses_df, "rule_code", "left").select(
        F.lit(source).alias("source"),
        "rule_code",
        reason.alias("reason"),
        F.to_json(F.struct(*rules_df.columns)).alias("rule"),
    )
    return classified_df.filter(F.col("reason").isNotNull())


def _deduplicate_rules(
    rules_df: DataFrame, definition_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate rules by code, ignoring versions and timestamps.

    A code is active if all of its active rows have the same definition.
    """
    active_definition = F.expr(
        f"CASE WHEN active THEN struct({', '.join(definition_columns)}) END"
    )
    grouped_rules = rules_df.filter("rule_code IS NOT NULL").groupBy("rule_code")
    return grouped_rules.agg(
        F.count("*").alias("source_rows"),
        F.min(active_definition).alias("lowest"),
        F.max(active_definition).alias("highest"),
    ).selectExpr(
        "rule_code",
        "source_rows",
        f"CASE lowest = highest WHEN true THEN '{ACTIVE}' WHEN false THEN '{CONFLICT}' ELSE '{INACTIVE}' END AS status",
        *(
            f"CASE WHEN lowest = highest THEN lowest.{name} END AS {name}"
            for name in definition_columns
        ),
    )

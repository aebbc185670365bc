"""Resolve bindings. A tag maps a column to a rule code; a binding is that tag resolved against the rule tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from tagwarden.functions.numbers import NUMBER_PATTERN
from tagwarden.functions.text import cell, col_as_string, whole
from tagwarden.operators.ordering import keep_first
from tagwarden.operators.rules import (
    ACTIVE,
    LIST,
    MISSING,
    PATTERN,
    TRANSFORM,
    resolve_cleaning_definitions,
    resolve_validation_definitions,
)
from tagwarden.sources.catalog import Subject
from tagwarden.sources.config_rows import collect_config
from tagwarden.sources.schemas import find_field

# Validation tags are identified by a name prefix, and cleaning tags by two fixed names in one tag schema.
VALIDATION_TAG_PREFIX = "DATA_QUALITY_RULE"
QUALITY_TAG_SCHEMA = "DATA_QUALITY"
RULE_TAG, TRANSFORM_TAG = "RULE", "TRANSFORM"

USABLE, INVALID = "usable", "invalid"
STRING_VALUES, NUMBER_VALUES = "STRING", "NUMBER"

TAG_KEY_COLUMNS = (
    "object_schema",
    "object_name",
    "column_name",
    "tag_schema",
    "tag_name",
)


def get_current_tags(
    tags_df: DataFrame,
    schema: str | None = None,
    table: str | None = None,
    tag_prefix: str = "",
) -> DataFrame:
    """Return the latest assignment of each tag, with names converted to uppercase."""
    key_cols = (F.upper(name).alias(name) for name in TAG_KEY_COLUMNS)
    assignments_df = tags_df.select(*key_cols, "tag_value", "tag_level", "tag_seq")
    if tag_prefix:
        assignments_df = assignments_df.filter(
            F.col("tag_name").startswith(tag_prefix.upper())
        )
    for name, filter_value in (("object_schema", schema), ("object_name", table)):
        if filter_value is not None:
            assignments_df = assignments_df.filter(F.col(name) == filter_value.upper())
    return keep_first(assignments_df, TAG_KEY_COLUMNS, [F.desc("tag_seq")])


class Binding(NamedTuple):
    """A validation rule bound to a column. `function_name` is set only when the status is active."""

    object_schema: str
    table_name: str
    column_name: str
    rule_code: str
    status: str
    function_name: str | None

    @property
    def check(self) -> tuple[str, str, str]:
        """The (table, column, rule code) key under which the binding's results are stored."""
        return self.table_name, self.column_name, self.rule_code


def resolve_bindings(
    tags_df: DataFrame,
    rules_df: DataFrame,
    schema: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Return one row per tagged column and validation rule, with status active, inactive, conflict or missing."""
    current_tags_df = get_current_tags(tags_df, schema, table, VALIDATION_TAG_PREFIX)
    renamed_df = current_tags_df.withColumnsRenamed(
        {"object_name": "table_name", "tag_value": "rule_code"}
    )
    return (
        _join_rules(renamed_df, resolve_validation_definitions(rules_df))
        .select(*Binding._fields)
        .distinct()
    )


def load_bindings(
    tags_df: DataFrame, rules_df: DataFrame, schema: str, table: str | None = None
) -> list[Binding]:
    """Collect the validation bindings for a schema or a single table, sorted by table, column and rule."""
    return sorted(
        Binding(*row)
        for row in collect_config(resolve_bindings(tags_df, rules_df, schema, table))
    )


@dataclass(frozen=True)
class CleaningBinding:
    """A cleaning rule bound to a column. `kind` and later fields are set only when the status is usable."""

    column_name: str
    tag_name: str
    rule_code: str
    status: str
    kind: str | None = None
    field: StructField | None = None
    value_type: str | None = None
    expression: str | None = None
    threshold: int | None = None
    allowed: Sequence[str] = ()

    @property
    def cell(self) -> Column:
        return cell(self.field.name)

    @property
    def text(self) -> Column:
        return col_as_string(self.field.name)


def tagged_cleaning_rules(
    tags_df: DataFrame, rules_df: DataFrame, subject: Subject
) -> list[Row]:
    """Collect a table's cleaning tags with each rule's `status` and, for active rules, the rule definition."""
    cleaning_tags_df = get_current_tags(tags_df, subject.schema, subject.name).filter(
        (F.col("tag_schema") == QUALITY_TAG_SCHEMA)
        & (F.col("tag_level") == "COLUMN")
        & F.col("tag_name").isin(RULE_TAG, TRANSFORM_TAG)
    )
    resolved_df = _join_rules(
        cleaning_tags_df.withColumnRenamed("tag_value", "rule_code"),
        resolve_cleaning_definitions(rules_df),
    )
    return collect_config(resolved_df)


def load_cleaning_bindings(
    tags_df: DataFrame, rules_df: DataFrame, subject: Subject
) -> list[CleaningBinding]:
    """Load a table's cleaning bindings, sorted by column and tag. Each status is usable or the failure reason."""
    bindings = (
        _resolve_cleaning_binding(rule, subject.rows)
        for rule in tagged_cleaning_rules(tags_df, rules_df, subject)
    )
    return sorted(bindings, key=lambda binding: (binding.column_name, binding.tag_name))


def filter_bindings_by_kind(
    bindings: Sequence[CleaningBinding], kind: str, value_type: str | None = None
) -> list[CleaningBinding]:
    """Return the usable bindings of the given kind, optionally filtered by value type."""
    return [
        binding
        for binding in bindings
        if binding.kind == kind and value_type in (None, binding.value_type)
    ]


def _join_rules(tags_df: DataFrame, definitions_df: DataFrame) -> DataFrame:
    return tags_df.join(definitions_df, "rule_code", "left").fillna({"status": MISSING})


def _resolve_cleaning_binding(rule: Row, df: DataFrame) -> CleaningBinding:
    binding_key = rule.column_name, rule.tag_name, rule.rule_code
    field = find_field(df.schema, rule.column_name)
    if rule.status != ACTIVE:
        return CleaningBinding(*binding_key, rule.status)
    if field is None or not _is_rule_compatible(rule, field, df.sparkSession):
        return CleaningBinding(*binding_key, INVALID)
    allowed_values = tuple(dict.fromkeys(rule.allowed or ()))
    return CleaningBinding(
        *binding_key,
        USABLE,
        rule.attribute_type,
        field,
        rule.value_type,
        rule.rule_expression,
        rule.threshold,
        allowed_values,
    )


def _is_rule_compatible(rule: Row, field: StructField, spark: SparkSession) -> bool:
    if rule.rule_expression is None:
        return False
    if rule.tag_name == TRANSFORM_TAG:
        return rule.attribute_type == TRANSFORM and _is_cell_expression(
            spark, rule.rule_expression, field.dataType
        )
    if rule.attribute_type == PATTERN:
        return is_regular_expression(spark, rule.rule_expression)
    if rule.attribute_type != LIST or rule.rule_operator != "IN" or not rule.allowed:
        return False
    if rule.value_type == NUMBER_VALUES:
        return all(re.fullmatch(NUMBER_PATTERN, item) for item in rule.allowed)
    return rule.value_type == STRING_VALUES and rule.threshold is not None


def _is_cell_expression(
    spark: SparkSession, expression: str, data_type: DataType
) -> bool:
    """Check that the SQL resolves against `value` alone. The filter also rejects aggregates, windows and generators."""
    empty_df = spark.range(0).select(F.lit(None).cast(data_type).alias("value"))
    try:
        empty_df.filter(F.expr(expression).try_cast(data_type).isNull())
    except AnalysisException:
        return False
    return True


def is_regular_expression(spark: SparkSession, pattern: str) -> bool:
    """Check that the pattern compiles both as is and anchored. Spark constant-folds the query, so no job runs."""
    try:
        spark.sql(
            "SELECT '' RLIKE ?, '' RLIKE ? FROM VALUES (0)", [pattern, whole(pattern)]
        ).first()
    except SparkRuntimeException:
        return False
    return True

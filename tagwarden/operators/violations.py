"""Detect cells and rows that violate a condition, without repairing them."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwarden.functions.checks import email_strict
from tagwarden.functions.text import cell, col_as_string, is_in_list, matches_whole
from tagwarden.operators.bindings import CleaningBinding, filter_bindings_by_kind
from tagwarden.operators.rows import explode_records
from tagwarden.operators.rules import LIST, PATTERN
from tagwarden.operators.validation import BoundCheck
from tagwarden.sources.schemas import FLAG, INTEGER, TEXT, build_schema

# Special pattern value that selects strict email validation instead of a regular expression.
EMAIL_PATTERN = "email"

_OPERATORS: dict[str, Callable[[Column, Any], Column]] = {
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "IN": lambda value, items: value.isin(list(items)),
    "NOT IN": lambda value, items: ~value.isin(list(items)),
    "BETWEEN": lambda value, bounds: value.between(*bounds),
    "NOT BETWEEN": lambda value, bounds: ~value.between(*bounds),
    "CONTAINS": lambda value, substring: value.contains(substring),
    "LIKE": lambda value, pattern: value.like(pattern),
    "NOT LIKE": lambda value, pattern: ~value.like(pattern),
    "ILIKE": lambda value, pattern: value.ilike(pattern),
    "REGEXP": matches_whole,
}


@dataclass(frozen=True)
class Condition:
    """A rule of the form `column operator operand`. The operand is a literal and is never parsed as SQL.

    If `on_text` is set, the column is cast to string before the comparison.
    """

    name: str
    column: str
    operator: str
    operand: Any
    on_text: bool = False

    def __post_init__(self) -> None:
        if self.operator.upper() not in _OPERATORS:
            raise ValueError(
                f"Unknown operator {self.operator!r}; choose from {', '.join(_OPERATORS)}"
            )

    def holds(self) -> Column:
        """Return whether a row satisfies the rule, or null for a null cell."""
        value = col_as_string(self.column) if self.on_text else cell(self.column)
        return _OPERATORS[self.operator.upper()](value, self.operand)


def find_violations(
    df: DataFrame, key: str, conditions: Sequence[Condition]
) -> DataFrame:
    """Return one row per key and rule whose condition is false, with the `bad_value` as a string."""
    records = [
        (rule.name, F.when(~rule.holds(), col_as_string(rule.column)))
        for rule in conditions
    ]
    exploded_df = explode_records(
        df, build_schema(rule_name=TEXT, bad_value=TEXT), records, keep=[cell(key)]
    )
    return exploded_df.filter(F.col("bad_value").isNotNull())


def find_contradictions(
    df: DataFrame, key: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key and `problem` whose condition is true. Conditions may span several columns."""
    exploded_df = explode_records(
        df,
        build_schema(problem=TEXT, present=FLAG),
        list(conditions.items()),
        keep=[cell(key)],
    )
    return exploded_df.filter("present").drop("present")


def find_orphan_keys(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each foreign key value absent from the parent table as `missing_key`, with its `row_count`.

    Keys are compared as strings. Rows are aggregated before the anti join, so each key is joined once.
    """
    grouped = df.filter(cell(foreign_key).isNotNull()).groupBy(
        col_as_string(foreign_key).alias("missing_key")
    )
    parent_keys_df = parent_df.select(col_as_string(parent_key).alias("missing_key"))
    return grouped.agg(F.count("*").alias("row_count")).join(
        parent_keys_df, "missing_key", "left_anti"
    )


def is_unlisted(binding: CleaningBinding) -> Column:
    """Return whether the cell's string value has no exact match in the allowed list, or null for a null cell."""
    return ~is_in_list(binding.field.name, binding.allowed)


def fails_pattern(binding: CleaningBinding) -> Column:
    """Return whether the cell's string value fails to fully match a pattern rule, or null for a null cell."""
    is_email_rule = binding.expression == EMAIL_PATTERN
    return ~(
        email_strict(binding.text)
        if is_email_rule
        else matches_whole(binding.text, binding.expression)
    )


def violates_any_rule(
    checks: Sequence[BoundCheck], bindings: Sequence[CleaningBinding]
) -> Column:
    """Return whether a row violates any validation, list or pattern rule. Never null."""
    violations = [
        *(~check.verdict for check in checks),
        *map(is_unlisted, filter_bindings_by_kind(bindings, LIST)),
        *map(fails_pattern, filter_bindings_by_kind(bindings, PATTERN)),
    ]
    return reduce(operator.or_, violations, F.lit(False)).eqNullSafe(True)


def count_per_binding(
    df: DataFrame,
    bindings: Sequence[CleaningBinding],
    **conditions: Callable[[CleaningBinding], Column],
) -> DataFrame:
    """Count the rows matching each named condition per binding in a single scan, including zero counts."""
    count_exprs = [
        F.count_if(condition(binding)).alias(f"{name}{index}")
        for index, binding in enumerate(bindings)
        for name, condition in conditions.items()
    ]
    records = [
        (
            binding.column_name,
            binding.rule_code,
            *(F.col(f"{name}{index}") for name in conditions),
        )
        for index, binding in enumerate(bindings)
    ]
    schema = build_schema(
        column_name=TEXT, rule_code=TEXT, **dict.fromkeys(conditions, INTEGER)
    )
    return explode_records(df.select(*count_exprs), schema, records)


def check_patterns(
    df: DataFrame, pattern_bindings: Sequence[CleaningBinding]
) -> DataFrame:
    """Count the non-null cells (`nb_rows_checked`) and failing cells (`nb_rows_failed`) per pattern rule."""
    return count_per_binding(
        df,
        pattern_bindings,
        nb_rows_checked=lambda binding: binding.cell.isNotNull(),
        nb_rows_failed=fails_pattern,
    )

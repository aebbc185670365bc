"""Evaluate stored rules as column conditions, for any operator including ranges, comparisons and exclusions."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from tagwarden.functions.numbers import NUMBER_PATTERN
from tagwarden.functions.text import col_as_string
from tagwarden.functions.times import time_literal
from tagwarden.operators.bindings import RULE_TAG, is_regular_expression
from tagwarden.operators.rows import explode_records
from tagwarden.operators.rules import ACTIVE, LIST
from tagwarden.operators.validation import ERROR_RECORD_ID
from tagwarden.operators.violations import Condition
from tagwarden.sources.catalog import Subject
from tagwarden.sources.config_rows import create_config_df
from tagwarden.sources.schemas import DATE, TEXT, TIME, find_field, build_schema

_VIOLATION_SCHEMA = build_schema(
    column_name=TEXT, rule_code=TEXT, record_id=TEXT, bad_value=TEXT
)

# Operands consist of quoted string literals and plain numeric literals.
_LITERAL = r"(?:'(?:[^']|'')*'|[+-]?[0-9]+(?:\.[0-9]+)?)"
_ITEMS = rf"\(\s*{_LITERAL}(?:\s*,\s*{_LITERAL})*\s*\)"
_BOUNDS = rf"{_LITERAL}\s+(?i:AND)\s+{_LITERAL}"


def check_tagged_conditions(subject: Subject, tagged_rules: Sequence[Row]) -> DataFrame:
    """Return each non-null cell that violates its rule's `column operator expression`, in a single scan.

    `tagged_rules` comes from `bindings.tagged_cleaning_rules`. An invalid rule produces a single row with
    the record ID 'ERROR', and the remaining rules are still evaluated.
    """
    records, error_rows = [], []
    for rule in tagged_rules:
        if (rule.tag_name, rule.status, rule.attribute_type) == (
            RULE_TAG,
            ACTIVE,
            LIST,
        ):
            try:
                condition = parse_rule_condition(subject.rows, rule)
            except ValueError:
                error_rows.append(
                    (rule.column_name, rule.rule_code, ERROR_RECORD_ID, None)
                )
            else:
                bad_value = F.when(~condition.holds(), col_as_string(condition.column))
                records.append(
                    (
                        rule.column_name,
                        rule.rule_code,
                        col_as_string(subject.required_key),
                        bad_value,
                    )
                )
    violations_df = explode_records(subject.rows, _VIOLATION_SCHEMA, records).filter(
        F.col("bad_value").isNotNull()
    )
    return violations_df.unionByName(
        create_config_df(subject.rows.sparkSession, error_rows, _VIOLATION_SCHEMA)
    )


def parse_rule_condition(df: DataFrame, rule: Row) -> Condition:
    """Parse a rule into a condition, raising ValueError if it is invalid.

    List and pattern operators compare the column as a string; other operators use its native type.
    """
    if (field := find_field(df.schema, rule.column_name)) is None:
        raise ValueError(f"Column {rule.column_name} does not exist")
    operator = " ".join((rule.rule_operator or "").upper().split())
    expression = rule.rule_expression or ""

    def build_condition(operand: object, on_text: bool = False) -> Condition:
        return Condition(rule.rule_code, field.name, operator, operand, on_text)

    if operator.endswith("IN"):
        return build_condition(
            [_unquote_literal(item) for item in _parse_literals(expression, _ITEMS)],
            on_text=True,
        )
    if operator.endswith("BETWEEN"):
        return build_condition(
            [
                _value(bound, field.dataType)
                for bound in _parse_literals(expression, _BOUNDS)
            ]
        )
    (literal,) = _parse_literals(expression, _LITERAL)
    if operator.endswith("LIKE"):
        # Unlike standard SQL, Spark treats a backslash as an escape character.
        return build_condition(
            _unquote_literal(literal).replace("\\", "\\\\"), on_text=True
        )
    if operator == "REGEXP" and not is_regular_expression(
        df.sparkSession, _unquote_literal(literal)
    ):
        raise ValueError(f"{literal} is no regular expression")
    on_text = operator in ("CONTAINS", "REGEXP")
    return build_condition(
        _unquote_literal(literal) if on_text else _value(literal, field.dataType),
        on_text,
    )


def _parse_literals(expression: str, pattern: str) -> list[str]:
    if not re.fullmatch(pattern, expression.strip()):
        raise ValueError(f"The operand {expression!r} does not suit its operator")
    return re.findall(_LITERAL, expression)


def _unquote_literal(literal: str) -> str:
    return literal[1:-1].replace("''", "'") if literal.startswith("'") else literal


def _value(literal: str, data_type: DataType) -> object:
    if isinstance(data_type, NumericType) and re.fullmatch(
        NUMBER_PATTERN, _unquote_literal(literal)
    ):
        return Decimal(_unquote_literal(literal))
    parsers: dict[DataType, Callable[[str], object]] = {
        TEXT: str,
        DATE: date.fromisoformat,
        TIME: lambda text: time_literal(datetime.fromisoformat(text)),
    }
    if data_type not in parsers or not literal.startswith("'"):
        raise ValueError(f"{literal} is no {data_type.simpleString()}")
    return parsers[data_type](_unquote_literal(literal))

"""Checks that validation rules reference by name. Each returns true, false, or null (unknown)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from hashlib import sha256
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tagwarden.functions.text import is_filled, matches_whole

# Patterns for a basic email address and a ten-digit mobile number.
EMAIL_FORMAT = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
MOBILE_NUMBER = r"06[0-9]{8}"

# Length limits (RFC 5321) and the characters allowed in an unquoted local part (RFC 5322).
MAX_ADDRESS_LENGTH = 254
MAX_MAILBOX_LENGTH = 64
MAILBOX_CHARACTERS = r"A-Za-z0-9!#$%&'*+\-/=?^_`{|}~"

_LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
HOST_NAME = rf"{_LABEL}(?:\.{_LABEL})++(?<=[A-Za-z])"

InputType = Literal["text", "date", "stored"]
_SQL_TYPES = {"text": "STRING", "date": "DATE"}


def email_format(text: Column) -> Column:
    """Return whether the text matches a basic email pattern. Consecutive dots and misplaced hyphens are accepted."""
    return matches_whole(text, EMAIL_FORMAT)


def email_strict(text: Column) -> Column:
    """Return whether the text is a well-formed ASCII email address within the length limits."""
    length_limits = (
        rf"(?=.{{1,{MAX_ADDRESS_LENGTH}}}\z)(?=[^@]{{1,{MAX_MAILBOX_LENGTH}}}@)"
    )
    atom = f"[{MAILBOX_CHARACTERS}]++"
    return matches_whole(text, rf"{length_limits}{atom}(?:\.{atom})*+@{HOST_NAME}")


def mobile_number(text: Column) -> Column:
    """Return whether the text is 06 followed by exactly eight ASCII digits."""
    return matches_whole(text, MOBILE_NUMBER)


def is_within_max_age(date_col: Column, as_of: date, years: int = 1) -> Column:
    """Return whether the date is at most `years` calendar years before `as_of`. Future dates pass."""
    return date_col >= F.add_months(F.lit(as_of), -12 * years)


@dataclass(frozen=True)
class Check:
    """A predicate and its expected input type: text, date or the column's stored type."""

    predicate: Callable[[Column], Column]
    reads: InputType = "text"


def build_sql_check(
    spark: SparkSession, expression: str, input_type: InputType = "text"
) -> Check:
    """Build a check from a SQL condition on `value`, the column value as a string or date."""
    if input_type not in _SQL_TYPES:
        raise ValueError(
            f"A check in SQL reads one of {list(_SQL_TYPES)}, not {input_type!r}"
        )
    definition = f"(value {_SQL_TYPES[input_type]}) RETURN {expression}"
    function_name = f"tagwarden_check_{sha256(definition.encode()).hexdigest()[:16]}"

    def predicate(value: Column) -> Column:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function_name}{definition}")
        return F.call_function(function_name, value)

    return Check(predicate, input_type)


def get_catalog_check(spark: SparkSession, name: str) -> Check | None:
    """Return a check that calls a Spark catalog function on the uncast value, or None if no such function exists."""
    try:
        exists = spark.catalog.functionExists(name)
    except AnalysisException:
        return None
    return (
        Check(lambda value: F.call_function(name, value), "stored") if exists else None
    )


TEXT_CHECKS = {
    "CHECK_NOT_BLANK": Check(is_filled),
    "CHECK_EMAIL_FORMAT": Check(email_format),
    "CHECK_EMAIL_STRICT": Check(email_strict),
    "CHECK_PHONE": Check(mobile_number),
}


def get_builtin_checks(as_of: date) -> dict[str, Check]:
    """Return the built-in checks keyed by function name, with ages computed relative to `as_of`."""
    return {
        **TEXT_CHECKS,
        "CHECK_MAX_AGE": Check(
            lambda date_col: is_within_max_age(date_col, as_of), reads="date"
        ),
    }

"""Helpers for reading column values as strings, the representation that rules are evaluated on."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier. Safe for names containing dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def cell(name: str) -> Column:
    """Return the column with this literal name, without treating dots as nested field access."""
    return F.expr(quote_identifier(name))


def col_as_string(name: str) -> Column:
    """Cast a column to string: integers in plain decimal, dates as yyyy-MM-dd."""
    return F.expr(f"CAST({quote_identifier(name)} AS STRING)")


def is_in_list(name: str, values: Iterable[str]) -> Column:
    """Return whether the column, cast to string, equals one of the values.

    `isin` would make several JVM calls per value. This sends the whole list in one call, with the
    values hex-encoded so that they need no escaping.
    """
    literals = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS STRING)" for value in values
    )
    return F.expr(f"CAST({quote_identifier(name)} AS STRING) IN ({literals})")


def is_filled(text: Column) -> Column:
    """Return false for null, empty or space-only strings, and true otherwise. Only U+0020 counts as a space."""
    return text.isNotNull() & (F.trim(text) != "")


def whole(pattern: str) -> str:
    """Anchor a regular expression at both ends. Unlike `$`, this rejects a trailing newline."""
    return rf"\A(?:{pattern})\z"


def matches_whole(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches the entire string."""
    return text.rlike(whole(pattern))


def character_shape(text: Column) -> Column:
    """Replace each ASCII digit with 9 and each run of ASCII letters with A or a: 'Abc-12' becomes 'Aa-99'."""
    shape = F.regexp_replace(F.regexp_replace(text, "[a-z]+", "a"), "[A-Z]+", "A")
    return F.regexp_replace(shape, "[0-8]", "9")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    names = [F.when(conditions[name], F.lit(name)) for name in sorted(conditions)]
    return F.array_except(
        F.array(*names).cast("array<string>"), F.array(F.lit(None).cast("string"))
    )

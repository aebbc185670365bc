"""Exact arithmetic on counts and numeric strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagwarden.functions.text import matches_whole

# A numeric string: optional sign, digits and an optional fractional part. Surrounding spaces are allowed.
NUMBER_PATTERN = r" *[+-]?[0-9]+(?:\.[0-9]+)? *"


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, rounded down. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def percentage(part: Column, total: Column) -> Column:
    """Return 100 * part / total, rounded half up to two decimals without floating-point error; null if total is 0."""
    return F.when(total > 0, floor_divide(part * 20_000 + total, total * 2) / 100)


def numeral_sort_key(text: Column) -> Column:
    """Return a string key that sorts numeric strings of any length by value, or null for non-numeric input.

    The key consists of a sign, the length of the integer part, and the significant digits. Negative
    numbers have their digits complemented, so that a larger magnitude sorts lower.
    """
    integer = F.regexp_extract(text, r"\A[ +-]*0*([0-9]*)", 1)
    fraction = F.regexp_extract(text, r"\.([0-9]*[1-9])", 1)
    magnitude = F.concat(
        F.lpad(F.length(integer).cast("string"), 10, "0"), integer, fraction
    )
    negative_key = F.concat(
        F.lit("<"), F.translate(magnitude, "0123456789", "9876543210"), F.lit("~")
    )
    key = F.when(text.rlike(r"\A *-[0.]*[1-9]"), negative_key).otherwise(
        F.concat(F.lit(">"), magnitude)
    )
    return F.when(matches_whole(text, NUMBER_PATTERN), key)

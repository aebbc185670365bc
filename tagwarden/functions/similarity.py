"""String similarity scores from 0 to 100, and cheap filters that prune most candidate pairs.

The score is 200 * (longest common subsequence length) / (sum of the lengths), rounded half to even.
Equivalently, it decreases with the number of insertions and deletions needed to turn one string
into the other. "Edit distance" in this module refers to this indel distance.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tagwarden.functions import kernels
from tagwarden.functions.numbers import floor_divide


def similarity(left: Column, right: Column) -> Column:
    """Return the case-insensitive similarity score. Two empty strings score 100; null input returns null."""
    return exact_case_similarity(F.lower(left), F.lower(right))


def exact_case_similarity(left: Column, right: Column, threshold: int = 0) -> Column:
    """Return the similarity of two strings already lowercased by the caller. Scores below `threshold` may be null."""

    def compute_lcs_lengths(first: pa.Array, second: pa.Array) -> pa.Array:
        return kernels.common_subsequence_lengths(
            first, second, least_share=(threshold - 1) / 100
        )

    # Mark the UDF non-deterministic so the optimizer does not duplicate the call in a filter on the score.
    lcs_udf = F.arrow_udf(compute_lcs_lengths, LongType()).asNondeterministic()
    ratio = F.try_divide(
        lcs_udf(left, right) * 200, F.length(left).cast("long") + F.length(right)
    )
    return (
        F.when((left == "") & (right == ""), 100).otherwise(F.rint(ratio)).cast("long")
    )


def max_edit_distance(total_length: Column, threshold: Column | int) -> Column:
    """Return the maximum edit distance at which two strings of this combined length can reach the threshold."""
    return floor_divide(total_length.cast("long") * (201 - 2 * threshold), 200)


def candidate_length_bounds(
    length: Column, threshold: Column | int
) -> tuple[Column, Column]:
    """Return the min and max candidate lengths that can reach a positive threshold against a string of `length`."""
    length = length.cast("long")
    low = 2 * threshold - 1
    high = 401 - 2 * threshold
    return floor_divide(length * low + high - 1, high), floor_divide(length * high, low)


def parity_fingerprint(text: Column) -> Column:
    """Return a 64-bit fingerprint of the text in which each insertion or deletion flips exactly one bit."""
    one = F.lit(1).cast("long")

    def flip_bit(acc: Column, char: Column) -> Column:
        return acc.bitwiseXOR(F.call_function("shiftleft", one, F.ascii(char)))

    return F.aggregate(F.array_remove(F.split(text, ""), ""), one, flip_bit)


def edit_distance_lower_bound(
    length_a: Column, parity_a: Column, length_b: Column, parity_b: Column
) -> Column:
    """Return a lower bound on the edit distance of two strings from their lengths and `parity_fingerprint` values."""
    return F.greatest(
        F.abs(length_a - length_b), F.bit_count(parity_a.bitwiseXOR(parity_b))
    )

"""Match observed values against lists of allowed values.

The input is a table's distinct values, so the cost scales with cardinality rather than row count.
The lists come from rule definitions, so Spark knows their exact size and broadcasts them only if
they fit within its broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Context, Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwarden.functions.numbers import numeral_sort_key
from tagwarden.functions.similarity import (
    max_edit_distance,
    exact_case_similarity,
    edit_distance_lower_bound,
    parity_fingerprint,
    candidate_length_bounds,
)
from tagwarden.operators.bindings import CleaningBinding
from tagwarden.operators.rows import explode_records
from tagwarden.operators.violations import is_unlisted
from tagwarden.sources.config_rows import create_config_df
from tagwarden.sources.schemas import INTEGER, TEXT, build_schema

_VALUE_COLUMNS = ("column_name", "raw_value", "row_count")
_MAX_TEXT_LENGTH = 2**31


def count_observed_values(
    df: DataFrame, lists: Sequence[CleaningBinding], unlisted_only: bool = False
) -> DataFrame:
    """Return the `row_count` of each distinct non-null `raw_value` per bound column, in a single scan."""
    records = [
        (
            binding.column_name,
            (
                F.when(is_unlisted(binding), binding.text)
                if unlisted_only
                else binding.text
            ),
        )
        for binding in lists
    ]
    unpivoted = explode_records(
        df, build_schema(column_name=TEXT, raw_value=TEXT), records
    ).filter(F.col("raw_value").isNotNull())
    return unpivoted.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )


def match_strings(values: DataFrame, lists: Sequence[CleaningBinding]) -> DataFrame:
    """Add the most and least similar allowed values that meet the rule's threshold.

    These are `best_value` (with `best_score`) and `legacy_value` respectively, or null if nothing
    matches. Ties go to the earlier list item.
    """
    meets_threshold = F.col("score") >= F.col("threshold")
    return (
        _score_items(values, lists)
        .groupBy(*_VALUE_COLUMNS)
        .agg(
            F.min_by(
                "item", F.when(meets_threshold, F.struct(-F.col("score"), "position"))
            ).alias("best_value"),
            F.max(F.when(meets_threshold, F.col("score"))).alias("best_score"),
            F.min_by(
                "item", F.when(meets_threshold, F.struct("score", "position"))
            ).alias("legacy_value"),
        )
    )


def match_numbers(values: DataFrame, lists: Sequence[CleaningBinding]) -> DataFrame:
    """Add the nearest (`best_value`) and largest (`legacy_value`) allowed values, or null for non-numeric input.

    Each allowed value covers the range between the midpoints to its neighbours, and ties at a midpoint
    go to the earlier list item. Comparing digits instead of floats keeps this exact at any precision.
    """
    schema = build_schema(
        listed_for=TEXT, position=INTEGER, item=TEXT, largest=TEXT, low=TEXT, high=TEXT
    )
    ranges = create_config_df(
        values.sparkSession,
        (row for binding in lists for row in _nearest_value_ranges(binding)),
        schema,
    )
    ranges = ranges.withColumns(
        {bound: numeral_sort_key(F.col(bound)) for bound in ("low", "high")}
    )
    in_range = F.col("number").between(
        F.coalesce("low", "number"), F.coalesce("high", "number")
    )
    return (
        values.withColumn("number", numeral_sort_key(F.col("raw_value")))
        .join(ranges, (F.col("column_name") == F.col("listed_for")) & in_range, "left")
        .groupBy(*_VALUE_COLUMNS)
        .agg(
            F.min_by("item", "position").alias("best_value"),
            F.max("largest").alias("legacy_value"),
        )
    )


def threshold_sweep(
    df: DataFrame, lists: Sequence[CleaningBinding], thresholds: Sequence[int]
) -> DataFrame:
    """Count violating, repairable (1+ matches) and ambiguous (2+ matches) rows per list rule and threshold."""
    scored = _score_items(
        count_observed_values(df, lists, unlisted_only=True), lists, min(thresholds)
    )
    # The collected array is bounded: a value has at most one score per list item.
    scores_by_value = scored.groupBy(*_VALUE_COLUMNS).agg(
        F.sort_array(F.collect_list("score"), asc=False).alias("scores")
    )
    top_scores = scores_by_value.select(
        "column_name",
        "row_count",
        F.get("scores", 0).alias("best"),
        F.get("scores", 1).alias("second"),
    )
    zero_counts = create_config_df(
        df.sparkSession,
        [(binding.column_name, 0, None, None) for binding in lists],
        top_scores.schema,
    )

    def count_matching_rows(score_col: str) -> Column:
        return F.sum(
            F.when(
                F.col(score_col) >= F.col("threshold"), F.col("row_count")
            ).otherwise(0)
        )

    return (
        top_scores.unionByName(zero_counts)
        .withColumn("threshold", F.explode(F.lit(list(thresholds)).cast("array<long>")))
        .groupBy("column_name", "threshold")
        .agg(
            F.sum("row_count").alias("violations"),
            count_matching_rows("best").alias("repaired_rows"),
            count_matching_rows("second").alias("ambiguous_rows"),
        )
    )


def _score_items(
    values: DataFrame, lists: Sequence[CleaningBinding], threshold: int | None = None
) -> DataFrame:
    """Score each value against its allowed values, pruning candidates by length and fingerprint.

    A value with no candidates keeps one row with a null score. `threshold` overrides the per-rule thresholds.
    """
    spark = values.sparkSession
    allowed_rows = [
        (
            binding.column_name,
            position,
            item,
            min(max(binding.threshold if threshold is None else threshold, 0), 101),
        )
        for binding in lists
        for position, item in enumerate(binding.allowed)
    ]
    items = create_config_df(
        spark,
        allowed_rows,
        build_schema(listed_for=TEXT, position=INTEGER, item=TEXT, threshold=INTEGER),
    )

    def with_match_features(df: DataFrame, name: str, suffix: str) -> DataFrame:
        text = F.lower(name)
        return df.withColumns(
            {
                f"text_{suffix}": text,
                f"length_{suffix}": F.length(text),
                f"parity_{suffix}": parity_fingerprint(text),
            }
        )

    max_distance = max_edit_distance(
        F.col("length_a") + F.col("length_b"), F.col("threshold")
    )
    is_candidate = (
        edit_distance_lower_bound(
            *map(F.col, ("length_a", "parity_a", "length_b", "parity_b"))
        )
        <= max_distance
    )
    # Bucket by length so items only join to values of similar length. A threshold of 0 allows any length.
    min_length, max_length = candidate_length_bounds(
        F.col("length_b"), F.nullif("threshold", F.lit(0))
    )
    buckets = F.sequence(
        _length_bucket(F.zeroifnull(min_length)),
        _length_bucket(F.coalesce(max_length, F.lit(_MAX_TEXT_LENGTH))),
    )
    bucketed_items = with_match_features(items, "item", "b").withColumn(
        "band", F.explode(buckets)
    )
    keys_match = (F.col("column_name") == F.col("listed_for")) & (
        _length_bucket(F.col("length_a")) == F.col("band")
    )
    candidates = with_match_features(values, "raw_value", "a").join(
        bucketed_items, keys_match & is_candidate, "left"
    )
    # Spark sizes tasks by shuffle bytes, so repartition the candidates to size tasks by the scoring workload.
    repartitioned = candidates.repartition("raw_value")
    return repartitioned.withColumn(
        "score", exact_case_similarity(F.col("text_a"), F.col("text_b"))
    )


def _length_bucket(length: Column) -> Column:
    return F.floor(4 * F.log2(length + 1))


def _nearest_value_ranges(binding: CleaningBinding) -> Iterator[tuple]:
    """Yield (column name, first position, original text, largest item, low, high) per distinct allowed number."""
    items = binding.allowed
    positions = {
        Decimal(item): position for position, item in reversed(list(enumerate(items)))
    }
    numbers = sorted(positions)
    exact_context = Context(prec=2 * max(map(len, items)) + 2)
    midpoints = [
        format(exact_context.divide(exact_context.add(low, high), 2), "f")
        for low, high in pairwise(numbers)
    ]
    for number, (low, high) in zip(numbers, pairwise([None, *midpoints, None])):
        yield binding.column_name, positions[number], items[positions[number]], items[
            positions[numbers[-1]]
        ], low, high

"""String similarity self-join that finds every matching pair without a cross join.

By the pigeonhole principle, splitting a string into more parts than the allowed number of edits leaves
some parts unchanged. Those parts are the join keys. For small edit distances, the parts are character
classes: with k + s classes, two strings that are k edits apart are identical when restricted to some s of
them. Each such signature covers the entire string, so a long shared substring, such as an email domain,
does not skew the buckets. Larger edit distances need more classes than the alphabet supports, so the parts
are consecutive segments instead, of which all but k occur in the other string at about the same position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tagwarden.functions import kernels
from tagwarden.functions.numbers import floor_divide
from tagwarden.functions.similarity import (
    max_edit_distance,
    exact_case_similarity,
    edit_distance_lower_bound,
    parity_fingerprint,
    candidate_length_bounds,
)
from tagwarden.operators.joins import bucket_pairs, salted_join
from tagwarden.sources.schemas import INTEGER
from tagwarden.sources.scratch import materialize

# Each level is (max edits k, classes per signature s). A pair uses the first level that covers its allowed edits.
_EDIT_LEVELS = ((1, 3), (2, 3), (3, 3), (4, 3), (5, 2), (7, 2), (10, 2))
_MAX_LEVEL_EDITS = _EDIT_LEVELS[-1][0]


def similar_pairs(
    texts_df: DataFrame, threshold: int, block_by: Sequence[str] = ()
) -> DataFrame:
    """Find pairs of distinct `text` values that match on `block_by` and score at least `threshold`.

    Returns the blocking columns, `text_a` < `text_b`, and `score`. Strings are compared in full and
    without normalization, so lowercase them first.
    """
    score = exact_case_similarity(F.col("text_a"), F.col("text_b"), threshold)
    return (
        candidate_pairs(texts_df, threshold, block_by)
        .withColumn("score", score)
        .filter(F.col("score") >= threshold)
    )


def candidate_pairs(
    texts_df: DataFrame, threshold: int, block_by: Sequence[str] = ()
) -> DataFrame:
    """Generate the distinct candidate pairs for `similar_pairs` to score."""
    if not 0 < threshold <= 100:
        raise ValueError("The threshold must be from 1 to 100")
    text, observation = F.col("text"), Observation()
    features = {
        "length": F.length(text).cast("long"),
        "parity": parity_fingerprint(text),
        "id": F.monotonically_increasing_id(),
    }
    distinct_df = (
        texts_df.filter(text.isNotNull())
        .select(*block_by, text)
        .distinct()
        .withColumns(features)
    )
    max_edits = max_edit_distance(
        F.col("length") + candidate_length_bounds(F.col("length"), threshold)[1],
        threshold,
    )
    is_long = max_edits > _MAX_LEVEL_EDITS
    features_df = materialize(
        distinct_df.observe(observation, F.count_if(is_long).alias("long"))
    )

    pairs_df = _candidates_by_signature(features_df, threshold, block_by)
    if observation.get["long"]:
        pairs_df = pairs_df.unionByName(
            _candidates_by_segment(features_df.filter(is_long), threshold, block_by)
        )
    return pairs_df.distinct()


def _candidates_by_signature(
    texts_df: DataFrame, threshold: int, block_by: Sequence[str]
) -> DataFrame:
    """Generate candidate pairs whose allowed edit distance is covered by `_EDIT_LEVELS`."""
    length, level = F.col("length"), F.col("level")
    min_level, max_level = (
        _level_for_budget(max_edit_distance(length + bound, threshold))
        for bound in candidate_length_bounds(length, threshold)
    )
    num_classes, classes_per_signature = (
        F.lit(list(counts))[level]
        for counts in zip(*((k + s, s) for k, s in _EDIT_LEVELS))
    )
    levels_df = texts_df.withColumn(
        "level",
        F.explode(
            F.sequence(min_level, F.coalesce(max_level, F.lit(len(_EDIT_LEVELS) - 1)))
        ),
    )
    signatures_df = materialize(
        levels_df.withColumn(
            "keys",
            F.arrow_udf(kernels.readings, ArrayType(INTEGER))(
                "text", num_classes, classes_per_signature
            ),
        )
    )
    members_df = signatures_df.select(
        "*", F.posexplode("keys").alias("choice", "key")
    ).select(
        F.xxhash64(*block_by, "level", "choice", "key").alias("bucket"),
        F.col("id").alias("member"),
        *("level", "length", "parity"),
    )
    max_edits = max_edit_distance(F.col("length_a") + F.col("length_b"), threshold)
    # Each string has dozens of keys, so join the text back after pairing to avoid shuffling it once per key.
    pairs_df = bucket_pairs(
        members_df,
        _is_plausible_pair(max_edits)
        & (F.col("level_a") == _level_for_budget(max_edits)),
    )
    return _join_pair_texts(
        pairs_df.select("member_a", "member_b").toDF("id_a", "id_b").distinct(),
        texts_df,
        max_edits,
        block_by,
    )


def _candidates_by_segment(
    texts_df: DataFrame, threshold: int, block_by: Sequence[str]
) -> DataFrame:
    """Generate the remaining candidates by joining segments of the longer string `a` to all n-grams of `b`."""
    # The largest segment size that still gives every such string more segments than allowed edits.
    segment_size = max(
        1,
        100
        * (_MAX_LEVEL_EDITS + 1)
        // ((201 - 2 * threshold) * (_MAX_LEVEL_EDITS + 2)),
    )
    # Matching strings fall in the same or adjacent length bands.
    length_band = F.floor(
        F.log("length") / math.log((402 - 2 * threshold) / (2 * threshold - 1))
    )
    chars = F.col("letters")
    ngram_hashes = F.transform(
        chars,
        lambda _, pos: F.xxhash64(
            *(F.get(chars, pos + offset) for offset in range(segment_size))
        ),
    )
    chars_df = texts_df.select(
        "id",
        "length",
        F.xxhash64(*block_by, F.lit(0)).alias("scope"),
        F.split("text", "").alias("letters"),
    )
    ngrams_df = chars_df.select(
        "id", "length", "scope", F.posexplode(ngram_hashes).alias("place", "part")
    )

    def build_join_side(suffix: str, condition: Column, bands: Column) -> DataFrame:
        position_aggs = (
            F.count("*").alias("count"),
            F.min("place").alias("first"),
            F.max("place").alias("last"),
        )
        ngram_stats_df = (
            ngrams_df.filter(condition)
            .groupBy("id", "length", "scope", "part")
            .agg(*position_aggs)
        )
        suffixed_columns = (
            F.col(name).alias(f"{name}_{suffix}")
            for name in ("id", "length", "count", "first", "last")
        )
        return ngram_stats_df.withColumn("band", bands).select(
            F.xxhash64("scope", "band", "part").alias("key"), *suffixed_columns
        )

    is_full_ngram = F.col("place") + segment_size <= F.col("length")
    segments_df = build_join_side(
        "a",
        is_full_ngram & (F.col("place") % segment_size == 0),
        F.explode(F.array(length_band, length_band - 1)),
    )
    max_edits = max_edit_distance(F.col("length_a") + F.col("length_b"), threshold)
    length_diff = F.col("length_a") - F.col("length_b")
    positions_in_range = (F.col("first_a") - max_edits <= F.col("last_b")) & (
        F.col("first_b") - max_edits <= F.col("last_a")
    )
    in_scope = (max_edits > _MAX_LEVEL_EDITS) & (
        length_diff.between(1, max_edits)
        | (length_diff == 0) & (F.col("id_a") < F.col("id_b"))
    )
    shared_segments_df = salted_join(
        materialize(build_join_side("b", is_full_ngram, length_band)),
        segments_df,
        ["key"],
        "inner",
    ).filter(in_scope & positions_in_range)

    min_shared_segments = (
        floor_divide(F.col("length_a"), segment_size) - max_edits
    ).alias("needed")
    counts_df = shared_segments_df.groupBy("id_a", "id_b", min_shared_segments).agg(
        F.sum(F.least("count_a", "count_b")).alias("intact")
    )
    return _join_pair_texts(
        counts_df.filter(F.col("intact") >= F.col("needed")),
        texts_df,
        max_edits,
        block_by,
    )


def _join_pair_texts(
    pairs_df: DataFrame, texts_df: DataFrame, max_edits: Column, block_by: Sequence[str]
) -> DataFrame:
    """Return the blocking columns and both strings for each plausible (`id_a`, `id_b`) pair."""
    for suffix in "ab":
        pairs_df = pairs_df.join(
            texts_df.toDF(*(f"{name}_{suffix}" for name in texts_df.columns)),
            f"id_{suffix}",
        )
    return _normalize_pair_order(
        pairs_df.filter(_is_plausible_pair(max_edits, block_by)), block_by
    )


def _is_plausible_pair(max_edits: Column, block_by: Sequence[str] = ()) -> Column:
    is_plausible = (
        edit_distance_lower_bound(
            *map(F.col, ("length_a", "parity_a", "length_b", "parity_b"))
        )
        <= max_edits
    )
    for name in block_by:
        is_plausible &= F.col(f"{name}_a").eqNullSafe(F.col(f"{name}_b"))
    return is_plausible


def _normalize_pair_order(pairs_df: DataFrame, block_by: Sequence[str]) -> DataFrame:
    blocking_columns = (F.col(f"{name}_a").alias(name) for name in block_by)
    return pairs_df.select(
        *blocking_columns,
        F.least("text_a", "text_b").alias("text_a"),
        F.greatest("text_a", "text_b").alias("text_b"),
    )


def _level_for_budget(max_edits: Column) -> Column:
    """Return the index of the first level that covers `max_edits`, or null if none does."""
    level_by_distance = [
        sum(level_edits < distance for level_edits, _ in _EDIT_LEVELS)
        for distance in range(_MAX_LEVEL_EDITS + 1)
    ]
    return F.get(
        F.lit(level_by_distance),
        F.least(max_edits, F.lit(len(level_by_distance))).cast("int"),
    )

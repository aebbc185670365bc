"""Exact top-k inner product search over buckets of vectors with similar norms (Teflioudi et al. 2015).

An inner product equals the product of the two norms and the cosine. A query's current k-th best score
therefore gives the minimum cosine required in a bucket: its local threshold. If it exceeds 1, the bucket and
all buckets with smaller norms are pruned. A high threshold bounds each coordinate of a match to an interval,
and a low one still prunes the bucket's smaller-norm vectors. The remaining pairs are scored exactly.

Candidates are range-partitioned by norm into slabs, and queries are hash-partitioned into blocks. All queries
search the slab with the largest norms first, and then only the slabs that can still improve their result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwarden.llm.arrays import to_padded_matrix
from tagwarden.llm.frames import running_totals
from tagwarden.llm.vectors import is_finite, norm, deduplicate_vectors
from tagwarden.operators.ordering import top_n_per_group
from tagwarden.sources.scratch import materialize, self_contained

# The inner product of two vectors with norms below this limit fits in a long.
_MAX_NORM = 2.0**31
_NO_SCORE, _NO_ID = -(2**63), 2**63 - 1
# Bounds are computed in floating point and relaxed by this tolerance so that rounding never prunes a match.
_PRUNING_TOLERANCE = 1e-6
_MIN_BUCKET_NORM_RATIO = 0.9
_STRIP_ROWS = 256
_QUERIES_PER_SCAN = 16


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters that trade off speed and memory without affecting the result.

    Coordinate pruning applies when the local threshold is at least `coordinate_cosine`, and checks the
    query's `focus` largest coordinates by magnitude.
    """

    slab_rows: int = 16_384
    block_rows: int = 8_192
    bucket_rows: int = 2_048
    coordinate_cosine: float = 0.9
    focus: int = 4


@self_contained
def top_k_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own_key: bool = True,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, `rank` (1-based), `match_id` and `score`.

    Keys and components are integers (see `vectors.quantise`), so scores are exact. Ties go to the smaller
    key, and a query gets fewer than `k` rows if there are too few candidates. Vectors with fewer dimensions are
    zero-padded. Rows are dropped if the key, the vector or any component is null, or if the norm is at least
    2 ** 31. Rows are deduplicated by key, keeping the greatest vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df, items_df = (
        materialize(_filter_valid_vectors(df, key, vector))
        for df in (queries, candidates)
    )
    shapes = [
        df.agg(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first()
        for df in (queries_df, items_df)
    ]
    (query_count, item_count), dims = zip(*shapes)
    num_blocks = max(1, math.ceil(query_count / settings.block_rows))
    num_slabs = math.ceil(item_count / settings.slab_rows)

    ranked_df = running_totals(items_df, {"place": F.lit(1)}, [F.desc("norm"), "id"])
    items_df = materialize(
        ranked_df.withColumn("slab", F.floor(F.col("place") / settings.slab_rows))
    )
    queries_df = queries_df.withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
    )
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search_tiles(blocks_df: DataFrame, slabs_df: DataFrame) -> DataFrame:
        left_df = blocks_df.select(
            F.col("slab").alias("to"),
            F.col("block").alias("party"),
            "id",
            "vector",
            "floor",
        )
        right_df = slabs_df.select(
            "slab",
            "block",
            F.col("id").alias("match_id"),
            F.col("vector").alias("match"),
            "place",
        )
        return (
            left_df.groupBy("to", "party")
            .cogroup(right_df.groupBy("slab", "block"))
            .applyInArrow(
                lambda block, slab: _search_tile(
                    block, slab, k, max(*dims, 1), skip_own_key, settings
                ),
                "query_id long, match_id long, score long",
            )
        )

    initial_columns = {"slab": F.lit(0).cast("long"), "floor": F.lit(_NO_SCORE)}
    matches_df = materialize(
        search_tiles(
            queries_df.withColumns(initial_columns),
            items_df.filter(F.col("slab") == 0).withColumn("block", all_block_ids),
        )
    )
    if num_slabs > 1:
        min_scores_df = matches_df.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        min_score = F.coalesce("floor", F.lit(_NO_SCORE))
        min_norm = F.zeroifnull(
            F.try_divide(min_score, F.col("norm") * (1 + _PRUNING_TOLERANCE))
        )
        queries_df = materialize(
            queries_df.join(min_scores_df, "id", "left").withColumns(
                {"floor": min_score, "needed": min_norm}
            )
        )
        can_improve = F.col("longest") >= F.col("needed")
        slab_bounds_df = (
            items_df.filter(F.col("slab") > 0)
            .groupBy("slab")
            .agg(F.max("norm").alias("longest"))
        )
        block_bounds_df = queries_df.groupBy("block").agg(
            F.min("needed").alias("needed")
        )
        tiles_df = materialize(
            slab_bounds_df.withColumn("block", all_block_ids)
            .join(block_bounds_df, "block")
            .filter(can_improve)
            .drop("needed")
        )
        matches_df = matches_df.unionByName(
            search_tiles(
                queries_df.join(tiles_df, "block").filter(can_improve),
                items_df.join(tiles_df, "slab"),
            )
        )
    top_k_df = top_n_per_group(
        matches_df, ["query_id"], [F.desc("score"), "match_id"], k
    )
    return top_k_df.select(
        "query_id", F.col("position").cast("int").alias("rank"), "match_id", "score"
    )


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    deduplicated_df = deduplicate_vectors(df, key, vector)
    typed_df = deduplicated_df.select(
        F.col("id").cast("long"),
        F.col("vector").cast("array<long>"),
        norm(F.col("vector")).alias("norm"),
    )
    return typed_df.filter(is_finite(F.col("vector")) & (F.col("norm") < _MAX_NORM))


def _search_tile(
    block: pa.Table,
    slab: pa.Table,
    k: int,
    dim: int,
    skip_own_key: bool,
    settings: SearchSettings,
) -> pa.Table:
    slab = slab.sort_by("place")
    queries = to_padded_matrix(block["vector"], dim)
    items = to_padded_matrix(slab["match"], dim)
    query_ids = block["id"].to_numpy()
    item_ids = slab["match_id"].to_numpy()
    # Start with sentinels that are replaced by any score at or above the query's minimum.
    scores = np.repeat(
        np.maximum(block["floor"].to_numpy(), _NO_SCORE + 1)[:, None] - 1, k, axis=1
    )
    sentinels = scores.copy()
    match_ids = np.full(scores.shape, _NO_ID)

    for rows, columns in iter_candidate_blocks(queries, items, scores[:, -1], settings):
        products = _inner_products(queries[rows], items[columns])
        ids = item_ids[columns]
        if skip_own_key:
            products[query_ids[rows, None] == ids] = _NO_SCORE
        kth_score = scores[rows, -1:]
        kth_id = match_ids[rows, -1:]
        improved = (
            (products > kth_score) | (products == kth_score) & (ids < kth_id)
        ).any(axis=1)
        rows = rows[improved]
        all_scores = np.hstack([scores[rows], products[improved]])
        all_ids = np.hstack(
            [match_ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))]
        )
        order = np.lexsort((all_ids, ~all_scores))[:, :k]
        scores[rows], match_ids[rows] = np.take_along_axis(
            all_scores, order, 1
        ), np.take_along_axis(all_ids, order, 1)

    is_match = scores > sentinels
    return pa.table(
        {
            "query_id": query_ids[is_match.nonzero()[0]],
            "match_id": match_ids[is_match],
            "score": scores[is_match],
        }
    )


def _inner_products(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, using much faster float arithmetic when it is exact (sums below 2 ** 53)."""
    if int(np.abs(queries).max()) * int(np.abs(items).max()) * queries.shape[1] < 2**53:
        return (queries.astype(np.float64) @ items.astype(np.float64).T).astype(
            np.int64
        )
    return queries @ items.T


def iter_candidate_blocks(
    queries: np.ndarray,
    items: np.ndarray,
    min_scores: np.ndarray,
    settings: SearchSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query indices, item indices) blocks covering every pair that can reach the query's minimum score.

    `items` must be sorted by descending norm. The caller may increase `min_scores` in place between blocks.
    """
    query_norms = np.linalg.norm(queries, axis=1)
    item_norms = np.linalg.norm(items, axis=1)
    norm_bounds = query_norms * (1 + _PRUNING_TOLERANCE)
    start = 0
    while (
        start < len(items)
        and (is_active := norm_bounds * item_norms[start] >= min_scores).any()
    ):
        bucket_size = np.count_nonzero(
            item_norms[start : start + settings.bucket_rows]
            >= _MIN_BUCKET_NORM_RATIO * item_norms[start]
        )
        bucket = np.arange(start, start + bucket_size)
        start += bucket_size

        use_coord_pruning = (
            is_active
            & (min_scores > 0)
            & (
                min_scores
                >= settings.coordinate_cosine * norm_bounds * item_norms[bucket[0]]
            )
        )
        for strip in np.split(bucket, range(_STRIP_ROWS, len(bucket), _STRIP_ROWS)):
            rows = np.flatnonzero(
                ~use_coord_pruning & (norm_bounds * item_norms[strip[0]] >= min_scores)
            )
            if len(rows):
                yield rows, strip

        if use_coord_pruning.any():
            query_indices = np.flatnonzero(use_coord_pruning)
            coordinates = (items[bucket] / item_norms[bucket, None]).T.copy()
            for rows in np.split(
                query_indices,
                range(_QUERIES_PER_SCAN, len(query_indices), _QUERIES_PER_SCAN),
            ):
                min_cosines = min_scores[rows] / (
                    norm_bounds[rows] * item_norms[bucket[0]]
                )
                in_bounds = _within_intervals(
                    queries[rows] / query_norms[rows, None],
                    min_cosines,
                    coordinates,
                    settings.focus,
                )
                if in_bounds.any():
                    yield rows[in_bounds.any(axis=1)], bucket[in_bounds.any(axis=0)]


def _within_intervals(
    directions: np.ndarray,
    min_cosines: np.ndarray,
    coordinates: np.ndarray,
    num_axes: int,
) -> np.ndarray:
    """Check coordinate bounds: a match's angle to any axis differs from the query's by at most the angle between them."""
    axes = np.argsort(-np.abs(directions), axis=1)[:, :num_axes]
    angles = np.arccos(np.take_along_axis(directions, axes, 1).clip(-1, 1))[:, :, None]
    max_angle = np.arccos(min_cosines.clip(-1, 1))[:, None, None] + _PRUNING_TOLERANCE
    low = np.cos(np.minimum(angles + max_angle, np.pi)) - _PRUNING_TOLERANCE
    high = np.cos(np.maximum(angles - max_angle, 0)) + _PRUNING_TOLERANCE
    values = coordinates[axes]
    return ((low <= values) & (values <= high)).all(axis=1)

"""Near-duplicate embedding detection using one HNSW index per shard.

Exact duplicates are collapsed first, and the distinct vectors are hash-partitioned into shards, so a large
near-duplicate cluster is spread across all of them. Every vector then queries every shard's index. Each task
loads two shards and searches in both directions; it returns per-vector link counts and a spanning
forest instead of the matching pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagwarden.llm.arrays import (
    to_list_array,
    to_padded_matrix,
    sizes_to_offsets,
    flatten_lists,
    union_sets,
)
from tagwarden.llm.classes import exact_copies, assign_duplicate_clusters
from tagwarden.llm.frames import group_round_robin
from tagwarden.llm.hnsw import BATCH, Graph
from tagwarden.llm.vectors import is_finite, deduplicate_vectors
from tagwarden.operators.joins import salted_join
from tagwarden.sources.scratch import materialize, self_contained

# The indexes use float32, so the search threshold is relaxed by this much to allow for rounding error.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class GraphSettings:
    """HNSW settings. `shard_rows` bounds task memory, and `min_shards` preserves parallelism on small tables.

    Before an index is searched, its recall is measured against brute force on sample queries. The beam
    width starts at `beam` and doubles until the `recall` target is met. If `max_beam` is not enough,
    the shard falls back to an exact scan.
    """

    threshold: float = 0.95
    recall: float = 0.97
    links: int = 16
    build_beam: int = 64
    beam: int = 16
    max_beam: int = 512
    shard_rows: int = 32_768
    min_shards: int = 4


@self_contained
def embedding_components(
    rows: DataFrame,
    settings: GraphSettings = GraphSettings(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each vector's key, `n_links`, `component_id` (the smallest key in its connected component) and `kept`.

    A link is a candidate pair whose float64 cosine similarity meets the threshold; exact duplicates are
    always linked. Null vectors, zero vectors and vectors with a null or non-finite element are never
    linked. Shorter vectors are zero-padded. Duplicate keys are reduced to their greatest vector, and
    rows with a null key are dropped. Other columns are ignored.
    """
    deduped_df = materialize(deduplicate_vectors(rows, key, vector))
    is_valid = is_finite(F.col("vector")) & F.exists("vector", lambda value: value != 0)
    copies_df = exact_copies(
        deduped_df.withColumn(
            "fingerprint", F.when(is_valid, F.unhex(F.sha2(F.to_json("vector"), 256)))
        )
    )
    canonical_df = copies_df.filter(F.col("id") == F.col("original")).select(
        "id", "copies"
    )
    matches_df = materialize(
        _search_all_shards(
            materialize(deduped_df.filter(is_valid).join(canonical_df, "id")), settings
        )
    )

    links_df = matches_df.filter(F.col("id") != F.col("leader")).select(
        F.col("id").alias("a"), F.col("leader").alias("b")
    )
    link_counts_df = matches_df.groupBy(F.col("id").alias("original")).agg(
        F.sum("partners").alias("partners")
    )
    return assign_duplicate_clusters(
        materialize(salted_join(copies_df, link_counts_df, ["original"])), links_df
    ).select(
        F.col("id").alias(key),
        (F.zeroifnull("partners") + F.col("copies") - 1).alias("n_links"),
        F.col("class_id").alias("component_id"),
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def _search_all_shards(vectors_df: DataFrame, settings: GraphSettings) -> DataFrame:
    num_vectors, dim = vectors_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_shards = max(settings.min_shards, math.ceil(num_vectors / settings.shard_rows))
    id_hash = F.xxhash64("id")
    sharded_df = vectors_df.withColumns(
        {"draw": id_hash, "shard": F.pmod(id_hash, F.lit(num_shards)).cast("int")}
    )
    index_schema = StructType(
        [*sharded_df.schema.toNullable(), *StructType.fromDDL("neighbours array<int>")]
    )
    by_shard = group_round_robin(sharded_df, "shard", num_shards)
    indexed_df = by_shard.applyInArrow(
        lambda shard: _build_shard_index(shard, dim, settings), index_schema
    )

    low = F.least("shard", "other")
    high = F.greatest("shard", "other")
    paired_df = materialize(indexed_df).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    tiles_df = paired_df.withColumn(
        "tile", F.shiftright(high * (high + 1), 1) + low
    ).drop("other")
    output_schema = vectors_df.select(
        "id", F.col("id").alias("leader"), F.col("copies").alias("partners")
    ).schema
    by_tile = group_round_robin(tiles_df, "tile", num_shards * (num_shards + 1) // 2)
    return by_tile.applyInArrow(
        lambda tile: _link_shards(tile, dim, settings), output_schema
    )


def _to_unit_vectors(rows: pa.Table, dim: int) -> np.ndarray:
    matrix = to_padded_matrix(rows["vector"], dim).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix


def _build_shard_index(shard: pa.Table, dim: int, settings: GraphSettings) -> pa.Table:
    """Build the shard's HNSW index and append each row's adjacency lists as `neighbours`, base layer first."""
    shard = shard.sort_by([("draw", "ascending"), ("id", "ascending")])
    layers = Graph.build(
        _to_unit_vectors(shard, dim).astype(np.float32),
        settings.links,
        settings.build_beam,
    ).layers
    nodes = np.concatenate([np.arange(len(layer)) for layer in layers])
    adjacency = np.vstack(layers)[np.argsort(nodes, kind="stable")]
    return shard.append_column(
        "neighbours",
        to_list_array(
            adjacency.ravel(), sizes_to_offsets(np.bincount(nodes) * adjacency.shape[1])
        ),
    )


def _load_graph(
    shard: pa.Table, unit_vectors: np.ndarray, settings: GraphSettings
) -> Graph:
    neighbours, sizes = flatten_lists(shard["neighbours"])
    adjacency = neighbours.reshape(-1, 2 * settings.links)
    levels = sizes // (2 * settings.links)
    base_offsets = sizes_to_offsets(levels)[:-1]
    return Graph(
        unit_vectors.astype(np.float32),
        [
            adjacency[base_offsets[levels > level] + level]
            for level in range(levels.max())
        ],
    )


def tune_beam_width(
    graph: Graph, queries: np.ndarray, settings: GraphSettings
) -> int | None:
    """Return the smallest tested beam width that meets the recall target, or None if none does.

    Recall is measured on a sample of the real queries. Since those may have very few matches, it is also
    measured on synthetic queries: indexed vectors rotated by the largest angle the threshold allows.
    """
    rng = np.random.default_rng(0)
    sampled_queries = queries[rng.permutation(len(queries))[:BATCH]]
    sampled_vectors = graph.vectors[rng.permutation(len(graph.vectors))[:BATCH]]
    orthogonal = rng.standard_normal(sampled_vectors.shape, np.float32)
    orthogonal -= sampled_vectors * (sampled_vectors * orthogonal).sum(
        axis=1, keepdims=True
    )
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True) + np.float32(1e-30)
    synthetic_queries = (
        settings.threshold * sampled_vectors
        + math.sqrt(1 - settings.threshold**2) * orthogonal
    )

    min_cosine = settings.threshold - _ROUNDING_TOLERANCE
    eval_sets = [
        (sample, (sample @ graph.vectors.T >= min_cosine).sum(axis=1))
        for sample in (synthetic_queries, sampled_queries)
    ]

    def meets_recall_target(
        beam: int, sample: np.ndarray, true_counts: np.ndarray
    ) -> bool:
        found_counts = np.bincount(
            graph.within(sample, min_cosine, beam)[0], minlength=len(sample)
        )
        return (
            found_counts / np.maximum(true_counts, 1)
        ).sum() >= settings.recall * np.count_nonzero(true_counts)

    beam = settings.beam
    while beam <= settings.max_beam:
        if all(meets_recall_target(beam, *eval_set) for eval_set in eval_sets):
            return beam
        beam *= 2
    return None


def _link_shards(tile: pa.Table, dim: int, settings: GraphSettings) -> pa.Table:
    """Find links by querying two shards against each other, or one shard against itself."""
    tile = tile.sort_by(
        [("shard", "ascending"), ("draw", "ascending"), ("id", "ascending")]
    )
    unit_vectors = _to_unit_vectors(tile, dim)
    copy_counts = tile["copies"].to_numpy()
    left_shard = tile["shard"][0].as_py()
    split = pc.sum(pc.equal(tile["shard"], left_shard)).as_py()
    left = range(split)
    right = range(split, len(tile))
    if tile["tile"][0].as_py() == left_shard * (left_shard + 3) // 2:
        searches, right = [(left, left)], left
    else:
        searches = [(left, right), (right, left)] if right else []

    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    # One bit per pair, to deduplicate links found in both directions. Untouched pages use no memory.
    seen_pairs = np.zeros((len(left), len(right) // 8 + 1), np.uint8)
    min_cosine = settings.threshold - _ROUNDING_TOLERANCE
    for query_range, index_range in searches:
        graph = _load_graph(
            tile[index_range.start : index_range.stop],
            unit_vectors[index_range.start : index_range.stop],
            settings,
        )
        queries = unit_vectors[query_range.start : query_range.stop].astype(np.float32)
        beam = tune_beam_width(graph, queries, settings)
        for start in range(0, len(queries), BATCH):
            batch = queries[start : start + BATCH]
            rows, nodes = (
                graph.within(batch, min_cosine, beam)
                if beam
                else (batch @ graph.vectors.T >= min_cosine).nonzero()
            )
            a, b = _verify_pairs(
                unit_vectors,
                query_range.start + start + rows,
                index_range.start + nodes,
                settings.threshold,
            )
            byte_index = (b - right.start) // 8
            bit_mask = (1 << (b - right.start) % 8).astype(np.uint8)
            is_new = seen_pairs[a, byte_index] & bit_mask == 0
            np.bitwise_or.at(seen_pairs, (a, byte_index), bit_mask)
            np.add.at(link_counts, a[is_new], copy_counts[b[is_new]])
            np.add.at(link_counts, b[is_new], copy_counts[a[is_new]])
            roots = union_sets(roots, a[is_new], b[is_new])
    linked_rows = np.flatnonzero(link_counts)
    return pa.table(
        {
            "id": tile["id"].take(linked_rows),
            "leader": tile["id"].take(roots[linked_rows]),
            "partners": link_counts[linked_rows],
        }
    )


def _verify_pairs(
    unit_vectors: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs whose float64 cosine similarity meets the threshold, lower row index first."""
    (unique_a, inverse_a), (unique_b, inverse_b) = np.unique(
        a, return_inverse=True
    ), np.unique(b, return_inverse=True)
    is_match = (
        (unit_vectors[unique_a] @ unit_vectors[unique_b].T)[inverse_a, inverse_b]
        >= threshold
    ) & (a != b)
    packed_pairs = np.unique(
        np.minimum(a, b)[is_match].astype(np.int64) << 32 | np.maximum(a, b)[is_match]
    )
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF

"""Near-duplicate document detection using weighted MinHash and locality-sensitive hashing (LSH).

Shingles are TF-IDF weighted to downweight shared boilerplate. Improved consistent weighted sampling
(Ioffe 2010) produces samples whose collision probability equals the weighted Jaccard similarity of
two texts. Texts that match on an entire LSH band are candidates, and a candidate pair is linked only
if its exact similarity meets the threshold.

IDF also treats the body of a heavily duplicated text as boilerplate: the more near-duplicates there are,
the more their few edits outweigh their shared content. Each text is therefore also sampled and verified with
uniform weights, which do not depend on the duplicate count. Texts are linked if either similarity meets the threshold.

Candidate pairs are never materialized. Each bucket's anchor is its text with the lowest mean shingle weight.
Buckets that share an anchor form a neighbourhood, which is verified in tiles of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagwarden.functions.text import cell
from tagwarden.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    sizes_to_offsets,
    flatten_lists,
    from_binary_array,
    segment_positions,
    matrix_to_list_array,
    mix64,
)
from tagwarden.llm.classes import exact_copies, assign_duplicate_clusters
from tagwarden.llm.frames import wrap_row
from tagwarden.llm.tfidf import WeightedShingles, map_weighted_shingles
from tagwarden.operators.joins import LookupTable, salted_join
from tagwarden.operators.ordering import keep_first
from tagwarden.sources.scratch import materialize, self_contained

_DRAW_LEVELS = 1 << 16
_SHINGLES_PER_BLOCK = 256
_TEXTS_PER_TILE = 512
# Weights are stored as float32; a similarity exactly at the threshold must still pass.
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. 24 bands of 5 samples per weighting miss 7 in 100,000 pairs at a similarity of 0.8.

    `shard_bytes` and `tile_bytes` bound task memory. They do not affect which candidates are verified.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_size: int = 5
    shard_bytes: int = 2 << 20
    tile_bytes: int = 8 << 20


@self_contained
def near_duplicate_classes(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's key, `class_id` (the smallest key in its cluster) and `kept` (whether it has that key).

    Identical texts always share a cluster and count once in the document frequencies. Texts with no
    words match only exact duplicates, and null texts never match. Long texts are not truncated.
    Duplicate keys are reduced to their greatest text, and rows with a null key are dropped.
    Other columns are ignored, and empty input produces an empty result.
    """
    texts_df = _deduplicate_by_key(
        docs.select(cell(key).alias("id"), cell(text).alias("text")), [F.desc("text")]
    )
    return _cluster_texts(texts_df, settings).select(
        F.col("id").alias(key),
        "class_id",
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per `near_duplicate_classes` cluster. Rows with a null key are dropped."""
    clusters_df = near_duplicate_classes(
        docs.select(cell(key).alias("id"), cell(text).alias("text")), settings, "id"
    )
    duplicate_ids = LookupTable.of(clusters_df.filter(~F.col("kept")).select("id"))
    wrapped_df = docs.select(cell(key).alias("id"), wrap_row(docs))
    deduped_df = _deduplicate_by_key(
        wrapped_df, [F.col("row")[text].desc(), F.to_json("row")]
    )
    return duplicate_ids.attach(deduped_df, ["id"], "left_anti").select("row.*")


def _deduplicate_by_key(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """Keep the first row per non-null ID. Only rows with duplicate IDs are shuffled, and usually there are none."""
    df = df.filter(F.col("id").isNotNull())
    duplicate_ids = LookupTable.of(
        df.groupBy("id").count().filter(F.col("count") > 1).select("id")
    )
    if duplicate_ids.is_empty:
        return df
    first_rows_df = keep_first(
        duplicate_ids.attach(df, ["id"], "left_semi"), ["id"], order_by
    )
    return duplicate_ids.attach(df, ["id"], "left_anti").unionByName(first_rows_df)


def _cluster_texts(texts_df: DataFrame, settings: MinHashSettings) -> DataFrame:
    copies_df = exact_copies(
        texts_df.withColumn("fingerprint", F.unhex(F.sha2("text", 256)))
    )
    duplicate_ids = LookupTable.of(
        copies_df.filter(F.col("id") != F.col("original")).select("id")
    )
    canonical_df = duplicate_ids.attach(
        texts_df.filter(F.col("text").isNotNull()), ["id"], "left_anti"
    )
    sketch_fields = StructType.fromDDL(
        "total double, shingles long, rarity double, hashes binary, weights binary, bands array<long>"
    )
    sketches_df = map_weighted_shingles(
        canonical_df,
        lambda shingles: _build_sketches(shingles, settings),
        StructType([*texts_df.select("id").schema.toNullable(), *sketch_fields]),
        settings.shingle_words,
        settings.shard_bytes,
    )
    return assign_duplicate_clusters(
        copies_df, _find_verified_links(sketches_df, settings)
    )


class WeightedSampler:
    """Improved consistent weighted sampling (ICWS). Random values come from hashing the shingle and sample index."""

    def __init__(self, num_samples: int):
        self._seeds = mix64(
            np.arange(1, num_samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )[:, None]
        grid = np.linspace(0, 20, 20_001)
        self._uniform = (np.arange(_DRAW_LEVELS, dtype=np.float32) + 0.5) / _DRAW_LEVELS
        # Inverse CDF lookup table that maps uniform bits to Gamma(2, 1) samples.
        self._gamma = np.interp(
            self._uniform, 1 - (1 + grid) * np.exp(-grid), grid
        ).astype(np.float32)
        self._log_gamma = np.log(self._gamma)

    def sample(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: for each sample, a hash of the selected shingle and its quantized weight."""
        rows = np.arange(len(self._seeds))
        min_cost = np.full(len(rows), np.inf)
        signature = np.zeros(len(rows), np.uint64)
        for start in range(0, len(hashes), _SHINGLES_PER_BLOCK):
            block = slice(start, start + _SHINGLES_PER_BLOCK)
            random_bits = mix64(hashes[block] ^ self._seeds).view(np.uint16)
            rate = self._gamma.take(random_bits[:, 0::4])
            shift = self._uniform.take(random_bits[:, 1::4])
            quantized = np.floor(np.log(weights[block]) / rate + shift)
            cost = self._log_gamma.take(random_bits[:, 2::4]) - rate * (
                quantized - shift + 1
            )
            best = cost.argmin(axis=1)
            block_signature = (
                hashes[block][best]
                + quantized[rows, best].astype(np.int64).view(np.uint64)
                * GOLDEN_RATIO_64
            )
            signature = np.where(
                cost[rows, best] < min_cost, block_signature, signature
            )
            min_cost = np.minimum(min_cost, cost[rows, best])
        return mix64(signature ^ self._seeds[:, 0])


def _build_sketches(shingles: WeightedShingles, settings: MinHashSettings) -> pa.Table:
    """Return the LSH band keys and shared shingles of texts that could have a near-duplicate.

    Under either weighting, a text's similarity is bounded by the fraction of its weight shared with other texts.
    """
    ids, doc_indices, hashes, weights, is_shared = shingles
    sizes = np.bincount(doc_indices, minlength=len(ids))
    total_weights = np.bincount(doc_indices, weights, len(ids)).astype(np.float64)
    can_match = (
        np.bincount(doc_indices, weights * is_shared, len(ids))
        > (settings.threshold - _ROUNDING_TOLERANCE) * total_weights
    )
    can_match |= (
        np.bincount(doc_indices, is_shared, len(ids))
        > (settings.threshold - _ROUNDING_TOLERANCE) * sizes
    )

    sampler = WeightedSampler(settings.bands * settings.band_size)
    offsets = sizes_to_offsets(sizes)
    spans = map(slice, offsets[:-1][can_match], offsets[1:][can_match])
    weightings = weights, np.ones_like(weights)
    signatures = np.array(
        [
            sampler.sample(hashes[span], weighting[span])
            for span in spans
            for weighting in weightings
        ],
        np.uint64,
    )
    bands = (
        signatures.reshape(-1, len(weightings) * settings.bands, settings.band_size)
        .sum(axis=2)
        .view(np.int64)
    )

    keep_mask = is_shared & can_match[doc_indices]
    output_offsets = sizes_to_offsets(
        np.bincount(doc_indices[keep_mask], minlength=len(ids))[can_match]
    )
    return pa.table(
        {
            "id": ids.filter(can_match),
            "total": total_weights[can_match],
            "shingles": sizes[can_match],
            "rarity": total_weights[can_match] / sizes[can_match],
            "hashes": to_binary_array(hashes[keep_mask], output_offsets),
            "weights": to_binary_array(weights[keep_mask], output_offsets),
            "bands": matrix_to_list_array(bands),
        }
    )


def _find_verified_links(
    sketches_df: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return links that form the same connected components as all candidate pairs meeting the threshold.

    An oversized neighbourhood is split into slices, with the anchor replicated to each. Texts linked to the
    anchor within their slice are already connected, so only the rest are compared across slices.
    """
    cost = F.greatest(
        F.octet_length("hashes") * 1.5 / settings.tile_bytes, F.lit(1 / _TEXTS_PER_TILE)
    )
    entries_df = sketches_df.select(
        "id",
        "rarity",
        F.least(cost, F.lit(1)).alias("cost"),
        F.explode("bands").alias("bucket"),
    )
    buckets_df = entries_df.groupBy("bucket").agg(
        F.min(F.struct("rarity", "id"))["id"].alias("anchor"), F.count("*").alias("n")
    )
    anchored_df = salted_join(
        entries_df, buckets_df.filter(F.col("n") > 1), ["bucket"], "inner"
    )
    members_df = materialize(
        _assign_slices(
            materialize(anchored_df.select("anchor", "id", "cost").distinct())
        )
    )

    def get_slice_ids() -> Column:
        return F.sequence(F.lit(0), F.col("slices") - 1)

    def verify_tiles(tiles_df: DataFrame) -> DataFrame:
        joined_df = tiles_df.select("anchor", "tile", "id", "asks", "answers").join(
            sketches_df.drop("rarity"), "id"
        )
        schema = members_df.select("anchor", "id", F.col("id").alias("leader")).schema
        return joined_df.groupBy("anchor", "tile").applyInArrow(
            lambda tile: _link_tile(tile, settings.threshold), schema
        )

    assigned_slices = F.when(F.col("id") == F.col("anchor"), get_slice_ids()).otherwise(
        F.array("slice")
    )
    intra_slice_df = members_df.withColumn(
        "tile", F.explode(assigned_slices)
    ).withColumns(_role_flags(asks=True, answers=True))
    links_df = materialize(verify_tiles(intra_slice_df))

    oversized_df = members_df.filter(F.col("slices") > 1)
    if not oversized_df.isEmpty():
        anchor_links_df = links_df.filter(F.col("leader") == F.col("anchor"))
        unmatched_df = oversized_df.filter(F.col("id") != F.col("anchor")).join(
            anchor_links_df, ["anchor", "id"], "left_anti"
        )
        unmatched_df = materialize(
            _assign_slices(
                materialize(
                    unmatched_df.withColumnRenamed("slices", "targets").drop("slice")
                )
            )
        )
        queries_df = unmatched_df.withColumn(
            "target", F.explode(F.sequence(F.lit(0), F.col("targets") - 1))
        )
        targets_df = oversized_df.select("anchor", "id", F.col("slice").alias("target"))
        candidates_df = salted_join(
            targets_df,
            unmatched_df.select("anchor", "slices").distinct(),
            ["anchor"],
            "inner",
        )
        cross_slice_df = queries_df.withColumns(
            _role_flags(asks=True, answers=False)
        ).unionByName(
            candidates_df.withColumn("slice", F.explode(get_slice_ids())).withColumns(
                _role_flags(asks=False, answers=True)
            ),
            allowMissingColumns=True,
        )
        links_df = links_df.unionByName(
            verify_tiles(
                cross_slice_df.withColumn("tile", F.concat_ws("-", "slice", "target"))
            )
        )
    return links_df.select(F.col("id").alias("a"), F.col("leader").alias("b"))


def _role_flags(asks: bool, answers: bool) -> dict[str, Column]:
    return {"asks": F.lit(asks), "answers": F.lit(answers)}


def _assign_slices(members_df: DataFrame) -> DataFrame:
    """Hash-partition each anchor's members into `slices`, each with a total `cost` of about 1."""
    slice_counts_df = members_df.groupBy("anchor").agg(
        F.ceil(F.sum(F.col("cost").cast("decimal(10, 9)"))).cast("long").alias("slices")
    )
    return salted_join(members_df, slice_counts_df, ["anchor"], "inner").withColumn(
        "slice", F.pmod(F.xxhash64("id"), F.col("slices"))
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify queries (`asks`) against candidates (`answers`), skipping pairs that are already connected.

    Returns each linked text with its component's root as `leader`. The root is the anchor if the component contains it.
    """
    ids = tile["id"].to_numpy()
    tile = tile.take(
        np.lexsort((ids, ids != tile["anchor"].to_numpy(), ~tile["asks"].to_numpy()))
    )
    hashes, sizes = from_binary_array(tile["hashes"], np.uint64)
    weights = from_binary_array(tile["weights"], np.float32)[0].astype(np.float64)
    vocabulary, term_ids = np.unique(hashes, return_inverse=True)
    bands = flatten_lists(tile["bands"])[0].reshape(len(tile), -1)
    total_weights = tile["total"].to_numpy()
    shingle_counts = tile["shingles"].to_numpy()
    offsets = sizes_to_offsets(sizes)

    def meets_threshold(
        intersection: np.ndarray, combined_size: np.ndarray
    ) -> np.ndarray:
        return intersection >= (threshold - _ROUNDING_TOLERANCE) * (
            combined_size - intersection
        )

    roots = np.arange(len(tile))
    is_pending = tile["answers"].to_numpy().copy()
    query_weights = np.zeros(len(vocabulary))
    for query in np.flatnonzero(tile["asks"].to_numpy()):
        is_pending[query] = False
        candidates = np.flatnonzero(is_pending & (roots != roots[query]))
        candidates = candidates[(bands[candidates] == bands[query]).any(axis=1)]
        if len(candidates):
            span = slice(offsets[query], offsets[query + 1])
            shingle_indices = np.repeat(
                offsets[candidates], sizes[candidates]
            ) + segment_positions(sizes[candidates])
            query_weights[term_ids[span]] = weights[span]
            overlap = np.minimum(
                query_weights[term_ids[shingle_indices]], weights[shingle_indices]
            )
            starts = sizes_to_offsets(sizes[candidates])[:-1]
            query_weights[term_ids[span]] = 0
            weighted_match = meets_threshold(
                np.add.reduceat(overlap, starts),
                total_weights[query] + total_weights[candidates],
            )
            unweighted_match = meets_threshold(
                np.add.reduceat(np.sign(overlap), starts),
                shingle_counts[query] + shingle_counts[candidates],
            )
            merged_roots = roots[
                np.append(candidates[weighted_match | unweighted_match], query)
            ]
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    linked_rows = np.flatnonzero(roots != np.arange(len(tile)))
    return (
        tile.select(["anchor", "id"])
        .take(linked_rows)
        .append_column("leader", tile["id"].take(roots[linked_rows]))
    )

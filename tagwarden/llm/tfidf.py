"""Compute exact corpus-wide TF-IDF weights for word shingles without exploding to one row per shingle.

Texts are hash-partitioned into shards of bounded size. Each shard computes local document frequencies and
shuffles them in packed blocks, grouped by hash range. The receiving tasks sum the counts and return the
corpus-wide frequencies for each block. A shingle is shuffled once per shard, however many documents contain it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagwarden.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    from_binary_array,
    segment_ids,
)
from tagwarden.llm.frames import group_round_robin
from tagwarden.llm.memory import releasing_memory
from tagwarden.llm.words import Words, iter_chunks
from tagwarden.session import settings
from tagwarden.sources.scratch import materialize

# Summing counts takes less memory than reading texts, so each hash range holds several shards' worth of shingles.
_SHARDS_PER_RANGE = 2


class WeightedShingles(NamedTuple):
    """The distinct shingles of each text in a shard, concatenated in text order. `owners` indexes into `ids`."""

    ids: pa.ChunkedArray
    owners: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    in_other_texts: np.ndarray


def map_weighted_shingles(
    texts: DataFrame,
    map_shard: Callable[[WeightedShingles], pa.Table],
    schema: StructType,
    shingle_words: int,
    shard_bytes: int,
) -> DataFrame:
    """Compute shingle weights for all (`id`, `text`) rows, apply `map_shard` to each shard and materialize the result.

    A shingle that occurs tf times in a text, and appears in df of the n texts, has the weight
    (1 + ln tf) * (1 + ln((1 + n) / (1 + df))) in that text.
    """
    corpus_stats = texts.agg(
        F.count("*").alias("texts"),
        F.zeroifnull(F.sum(F.octet_length("text"))).alias("bytes"),
    ).first()
    num_shards = max(1, math.ceil(corpus_stats.bytes / shard_bytes))
    num_ranges = math.ceil(num_shards / _SHARDS_PER_RANGE)

    @releasing_memory
    def count_doc_freqs(shard: pa.Table) -> pa.Table:
        vocabulary, _, term_indices, _ = _term_frequencies(shard["text"], shingle_words)
        range_ids, sizes = np.unique(
            (vocabulary >> 32) * np.uint64(num_ranges) >> 32, return_counts=True
        )
        doc_freqs = np.bincount(term_indices, minlength=len(vocabulary)).astype(
            np.uint32
        )
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(range_ids)),
                "range": range_ids.astype(np.int32),
                "hashes": to_binary_array(vocabulary, sizes_to_offsets(sizes)),
                "holders": to_binary_array(doc_freqs, sizes_to_offsets(sizes)),
            }
        )

    @releasing_memory
    def apply_tfidf(shard: pa.Table, global_counts: pa.Table) -> pa.Table:
        vocabulary, doc_indices, term_indices, term_freqs = _term_frequencies(
            shard["text"], shingle_words
        )
        doc_freqs = from_binary_array(
            global_counts.sort_by("range")["holders"], np.float32
        )[0][term_indices].astype(np.float64)
        weights = (1 + np.log(term_freqs)) * (
            1 + np.log((1 + corpus_stats.texts) / (1 + doc_freqs))
        )
        return map_shard(
            WeightedShingles(
                shard["id"],
                doc_indices,
                vocabulary[term_indices],
                weights.astype(np.float32),
                doc_freqs > 1,
            )
        )

    sharded_df = texts.select(
        F.pmod(F.xxhash64("id"), F.lit(num_shards)).cast("int").alias("shard"),
        "id",
        "text",
    )
    by_shard = group_round_robin(sharded_df, "shard", num_shards)
    local_counts_df = by_shard.applyInArrow(
        count_doc_freqs, "shard int, range int, hashes binary, holders binary"
    )
    global_counts_df = group_round_robin(
        local_counts_df, "range", num_ranges
    ).applyInArrow(_sum_document_frequencies, "shard int, range int, holders binary")
    result_df = by_shard.cogroup(
        group_round_robin(global_counts_df, "shard", num_shards)
    ).applyInArrow(apply_tfidf, schema)
    # The shuffle files are as large as the corpus and are not needed once the result is materialized.
    with settings(
        texts.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(result_df)


def _term_frequencies(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted shingle hashes, plus the text index, shingle index and count of each (text, shingle) pair."""
    parts = [
        Words(chunk).shingles(shingle_words)
        for chunk in iter_chunks(texts.combine_chunks())
    ]
    hashes, counts = map(np.concatenate, zip(*parts))
    vocabulary, term_indices = np.unique(hashes, return_inverse=True)
    doc_term_keys, term_freqs = np.unique(
        segment_ids(counts) << 32 | term_indices, return_counts=True
    )
    return vocabulary, doc_term_keys >> 32, doc_term_keys & 0xFFFFFFFF, term_freqs


@releasing_memory
def _sum_document_frequencies(blocks: pa.Table) -> pa.Table:
    hashes, sizes = from_binary_array(blocks["hashes"], np.uint64)
    term_indices = np.unique(hashes, return_inverse=True)[1]
    doc_freqs = np.bincount(
        term_indices, from_binary_array(blocks["holders"], np.uint32)[0]
    ).astype(np.float32)
    return blocks.select(["shard", "range"]).append_column(
        "holders", to_binary_array(doc_freqs[term_indices], sizes_to_offsets(sizes))
    )

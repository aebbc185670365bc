from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tagwarden.llm import queries
from tagwarden.llm.minhash import (
    MinHashSettings,
    WeightedSampler,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import assert_same_rows, connect_duckdb, brute_force_components


def brute_force_clusters(rows):
    """Cluster documents by exact weighted and unweighted Jaccard similarity over all pairs that share a shingle."""
    doc_ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        doc_ids_by_text[text].append(doc_id)
    doc_ids_by_text.pop(None, None)
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for text in doc_ids_by_text:
        words = re.findall(r"[^\W_]+", text.lower())
        shingle_counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
        for shingle in shingle_counts[text]:
            inverted_index[shingle].append(text)
    idf = {
        shingle: 1 + math.log((1 + len(doc_ids_by_text)) / (1 + len(texts)))
        for shingle, texts in inverted_index.items()
    }
    weights = {
        text: Counter(
            {
                shingle: (1 + math.log(count)) * idf[shingle]
                for shingle, count in counts.items()
            }
        )
        for text, counts in shingle_counts.items()
    }
    edges = [
        (doc_ids[0], other_id)
        for doc_ids in doc_ids_by_text.values()
        for other_id in doc_ids
    ]
    for a, b in {
        pair for texts in inverted_index.values() for pair in combinations(texts, 2)
    }:
        overlap = sum(
            min(weights[a][shingle], weights[b][shingle])
            for shingle in weights[a].keys() & weights[b].keys()
        )
        unweighted_match = 5 * len(weights[a].keys() & weights[b].keys()) >= 4 * len(
            weights[a].keys() | weights[b].keys()
        )
        if unweighted_match or overlap >= 0.8 * (
            weights[a].total() + weights[b].total() - overlap
        ):
            edges.append((doc_ids_by_text[a][0], doc_ids_by_text[b][0]))
    clusters = brute_force_components((doc_id for doc_id, _ in rows), edges)
    return [
        (doc_id, min(cluster), doc_id == min(cluster))
        for cluster in clusters
        for doc_id in cluster
    ]


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def test_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=700, dtype=np.uint64)
    first, second = rng.uniform(0.5, 20, (2, 700)).astype(np.float32)
    sampler = WeightedSampler(4000)
    for other in (second, first * 2, first):
        collision_rate = np.mean(
            sampler.sample(hashes, first) == sampler.sample(hashes[::-1], other[::-1])
        )
        assert collision_rate == pytest.approx(
            np.minimum(first, other).sum() / np.maximum(first, other).sum(), abs=0.03
        )


def test_near_duplicate_documents_matches_brute_force(spark, medium_tables):
    rows = (
        connect_duckdb(medium_tables)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = brute_force_clusters(rows)
    assert (
        sum(is_canonical for *_, is_canonical in expected)
        < len({text for _, text in rows})
        < len(rows)
    )
    assert_same_rows(
        queries.near_duplicate_documents(spark, str(medium_tables)), expected
    )


def test_splitting_dense_neighbourhood_preserves_all_matches(spark, as_if_huge):
    base = generate_text(0, 400)
    near_duplicates = [mutate_text(base, 1, seed) for seed in range(30)]
    # Each outlier has one near-duplicate. Those with 8 edits barely match the main cluster; those with 12 do not.
    outliers = [mutate_text(base, 8, seed) for seed in range(100, 115)] + [
        mutate_text(base, 12, seed) for seed in range(115, 130)
    ]
    texts = [
        base,
        *near_duplicates,
        *outliers,
        *(mutate_text(text, 1, seed) for seed, text in enumerate(outliers, 200)),
    ]
    rows = list(
        enumerate(
            texts + [generate_text(seed, 30) for seed in range(1, 300)] + [base] * 150
        )
    )
    expected = brute_force_clusters(rows)
    assert (
        Counter(Counter(cluster_id for _, cluster_id, _ in expected).values())[2] >= 10
    )
    small_settings = MinHashSettings(shard_bytes=60_000, tile_bytes=20_000)
    assert_same_rows(
        near_duplicate_classes(documents(spark, rows), small_settings), expected
    )


def test_large_near_duplicate_cluster_is_not_split(spark):
    base = generate_text(0, 200)
    near_duplicates = [base, *(mutate_text(base, 4, seed) for seed in range(600))]
    rows = list(
        enumerate(near_duplicates + [generate_text(seed, 200) for seed in range(1, 50)])
    )
    expected = [
        (
            (doc_id, 0, doc_id == 0)
            if doc_id < len(near_duplicates)
            else (doc_id, doc_id, True)
        )
        for doc_id, _ in rows
    ]
    assert_same_rows(near_duplicate_classes(documents(spark, rows)), expected)


def test_boilerplate_does_not_affect_clustering(spark):
    footer = generate_text(0, 60)
    rows = [
        (seed, f"{generate_text(seed, 150)} {footer}") for seed in range(1, 100)
    ] + [(100, generate_text(1, 150))]
    expected = [(doc_id, doc_id, True) for doc_id in range(1, 100)] + [(100, 1, False)]
    assert_same_rows(near_duplicate_classes(documents(spark, rows)), expected)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 120_000)
    prefix = generate_text(2, 3_000)
    texts = [
        None,
        None,
        "",
        "",
        "?!",
        "...",
        "Two words",
        "two, WORDS",
        long_text,
        mutate_text(long_text, 50, 0),
    ]
    texts += [
        f"{prefix} {generate_text(3, 3_000)}",
        f"{prefix} {generate_text(4, 3_000)}",
    ]
    rows = [
        *enumerate(texts),
        (6, "Two words"),
        (6, "A lesser text"),
        (None, "two words"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "class_id")
    cluster_ids = [0, 1, 2, 2, 4, 5, 6, 6, 8, 8, 10, 11]
    assert_same_rows(
        near_duplicate_classes(docs_df),
        [
            (doc_id, cluster_id, doc_id == cluster_id)
            for doc_id, cluster_id in enumerate(cluster_ids)
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "id"),
        [(doc_id, texts[doc_id], "mine") for doc_id in set(cluster_ids)],
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []

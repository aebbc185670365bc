from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagwarden.llm import queries
from tagwarden.llm.top_k import SearchSettings, top_k_products, iter_candidate_blocks
from tagwarden.llm.vectors import quantise
from tests.llm.support import EMBEDDINGS_SCHEMA, with_clashing_columns
from tests.support import assert_same_rows, connect_duckdb, create_df

INTEGER_VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(query_ids, vectors, k):
    for query_id in query_ids:
        scores = [
            (-sum(map(int.__mul__, vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_top_inner_products_matches_brute_force(spark, small_tables):
    rows = (
        connect_duckdb(small_tables)
        .sql("SELECT vec_id, embedding FROM embeddings")
        .fetchall()
    )
    vectors = {
        vec_id: [math.floor(1024 * value) for value in vector]
        for vec_id, vector in rows
    }
    expected = brute_force_top_k(
        [vec_id for vec_id in vectors if vec_id % 100 == 0], vectors, 10
    )
    assert_same_rows(queries.top_inner_products(spark, str(small_tables)), expected)


@pytest.mark.parametrize("coordinate_cosine", [0.01, 2.0])
def test_pruning_is_exact_across_partitions_with_ties_and_edge_case_vectors(
    spark, as_if_huge, coordinate_cosine
):
    rng = np.random.default_rng(0)
    matrix = (np.abs(rng.normal(size=(500, 5))) * rng.lognormal(2, 1, (500, 1))).astype(
        int
    )
    matrix[100:270] = matrix[0]
    edge_cases = [
        [0] * 5,
        [],
        [-9, -9, -9, -9, -9],
        [3, 1],
        [2**30, 1, 0, 0, 0],
        [2**30, 2, 0, 0, 0],
        [2**30, 3, 0, 0, 0],
    ]
    vectors = dict(enumerate(matrix.tolist() + edge_cases, -50))
    invalid_rows = [(900, None), (901, [1, None]), (None, [99] * 5), (902, [2**40] * 5)]
    vectors_df = with_clashing_columns(
        create_df(
            spark,
            [*vectors.items(), *invalid_rows, (7, vectors[7])],
            INTEGER_VECTORS_SCHEMA,
        ),
        "norm",
    )
    small_settings = SearchSettings(
        slab_rows=70,
        block_rows=40,
        bucket_rows=16,
        coordinate_cosine=coordinate_cosine,
        focus=2,
    )
    result_df = top_k_products(
        vectors_df.filter("vec_id % 7 = 0 OR vec_id >= 450"),
        vectors_df,
        6,
        settings=small_settings,
    )
    assert_same_rows(
        result_df,
        brute_force_top_k(
            [vec_id for vec_id in vectors if vec_id % 7 == 0 or vec_id >= 450],
            vectors,
            6,
        ),
    )


def test_norm_and_coordinate_pruning_skip_most_inner_products():
    rng = np.random.default_rng(1)
    directions = rng.normal(size=(8000, 8))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    for norms, coordinate_cosine in (
        (np.geomspace(1e5, 10, 8000), 2.0),
        (np.linspace(1.01e6, 1e6, 8000), 0.5),
    ):
        items = (directions * norms[:, None]).astype(np.int64)
        thresholds = np.array([0.97 * items[40] @ items[40]], np.int64)
        blocks = iter_candidate_blocks(
            items[40:41],
            items,
            thresholds,
            SearchSettings(coordinate_cosine=coordinate_cosine),
        )
        candidates = np.concatenate([item_indices for _, item_indices in blocks])
        assert (
            set(np.flatnonzero(items @ items[40] >= thresholds)) <= set(candidates)
            and len(candidates) < 800
        )


def test_quantise_returns_null_for_invalid_vectors(spark):
    vectors = [[-0.001, 0.5], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    quantised_df = create_df(spark, enumerate(vectors), EMBEDDINGS_SCHEMA).select(
        quantise(F.col("embedding"), 1024)
    )
    assert [vector for (vector,) in quantised_df.collect()] == [
        [-2, 512],
        [],
        None,
        None,
        None,
        None,
        None,
    ]


def test_returns_fewer_than_k_rows_with_few_or_no_candidates(spark):
    vectors_df = create_df(spark, [(1, [2]), (2, [-3])], INTEGER_VECTORS_SCHEMA)
    empty_df = create_df(spark, [], INTEGER_VECTORS_SCHEMA)
    assert_same_rows(
        top_k_products(vectors_df.limit(1), vectors_df, 5, skip_own_key=False),
        [(1, 1, 1, 4), (1, 2, 2, -6)],
    )
    assert (
        top_k_products(vectors_df, empty_df, 5).collect()
        == top_k_products(empty_df, vectors_df, 5).collect()
        == []
    )

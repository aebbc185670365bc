from __future__ import annotations

import math

import numpy as np
import pytest

from tagwarden.llm import queries
from tagwarden.llm.embedding_dedup import (
    GraphSettings,
    tune_beam_width,
    embedding_components,
)
from tagwarden.llm.hnsw import NO_NODE, Graph
from tests.llm.support import EMBEDDINGS_SCHEMA, with_clashing_columns
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    brute_force_components,
)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_dedup(matrix: np.ndarray):
    unit_vectors = l2_normalize(matrix.astype(np.float64))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = brute_force_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (
            vec_id,
            int(adjacency[vec_id].sum()) - 1,
            min(component),
            vec_id == min(component),
        )
        for component in components
        for vec_id in component
    ]


def test_job_matches_brute_force(spark, small_tables):
    rows = (
        connect_duckdb(small_tables)
        .sql("SELECT embedding FROM embeddings ORDER BY vec_id")
        .fetchall()
    )
    expected = brute_force_dedup(np.array([vector for (vector,) in rows]))
    assert_same_rows(
        queries.near_duplicate_embeddings(spark, str(small_tables)), expected
    )


@pytest.mark.parametrize(
    "settings", [GraphSettings(shard_rows=900, min_shards=1), GraphSettings(max_beam=0)]
)
def test_pairs_chains_dense_clusters_and_duplicates_match_brute_force(
    spark, as_if_huge, settings
):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(1500, 32))
    noisy_copies = base_vectors[:200] + rng.normal(size=(200, 32)) * rng.uniform(
        0.1, 0.45, (200, 1)
    )
    cluster = base_vectors[200] + rng.normal(size=(600, 32)) * 0.2
    chain = [
        math.cos(step / 4) * base_vectors[201] + math.sin(step / 4) * base_vectors[202]
        for step in range(1, 12)
    ]
    matrix = np.vstack(
        [
            base_vectors,
            noisy_copies,
            cluster,
            chain,
            [cluster[0]] * 300,
            [base_vectors[300] * 4],
        ]
    ).astype(np.float32)
    result_df = embedding_components(
        create_df(spark, enumerate(matrix.tolist()), EMBEDDINGS_SCHEMA), settings
    )
    assert_same_rows(result_df, brute_force_dedup(matrix))


def test_tuned_beam_width_reaches_target_recall_on_unseen_queries():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(4000, 48))).astype(np.float32)
    query_vectors = l2_normalize(
        vectors[:1000] + rng.normal(size=(1000, 48)) * 0.03
    ).astype(np.float32)
    graph = Graph.build(vectors, links=8, beam=32)
    assert [len(layer) for layer in graph.layers] == [4000, 500, 62, 7]
    assert all(
        len(set(neighbors) - {NO_NODE}) == np.count_nonzero(neighbors != NO_NODE)
        for neighbors in graph.layers[0]
    )

    def compute_recall(beam_width: int) -> float:
        query_ids, node_ids = graph.within(query_vectors, 0.95, beam_width)
        return np.count_nonzero(query_ids == node_ids) / len(query_vectors)

    assert (
        compute_recall(1) < 0.9
        and compute_recall(
            tune_beam_width(graph, -query_vectors, GraphSettings(beam=1))
        )
        >= 0.95
    )
    disconnected_graph = Graph(
        vectors, [np.full_like(layer, NO_NODE) for layer in graph.layers]
    )
    assert tune_beam_width(disconnected_graph, query_vectors, GraphSettings()) is None


def test_invalid_vectors_form_singleton_components(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e-40, 0.0]),
        (21, [3e38]),
        (21, [3e38]),
        (22, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    result_df = embedding_components(
        with_clashing_columns(
            create_df(spark, rows, EMBEDDINGS_SCHEMA), "vector", "kept"
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 22)
    ]
    assert_same_rows(result_df, [*singletons, (20, 1, 20, True), (21, 1, 20, False)])
    assert embedding_components(create_df(spark, [], EMBEDDINGS_SCHEMA)).collect() == []

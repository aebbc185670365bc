from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagwarden.llm import queries
from tagwarden.llm.mixing import (
    Mixture,
    assign_round_robin_weights,
    mix_documents,
    plan_mix,
)
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import assert_same_rows, connect_duckdb, create_df, physical_plan

WEIGHTS_SCHEMA = "source string, weight double"


def test_source_mixture_meets_sql_word_count_targets(spark, medium_tables):
    plan_df = queries.source_mixture(spark, str(medium_tables))
    source_totals = (
        plan_df.groupBy("source", "source_size", "target").agg(F.sum("taken")).collect()
    )
    assert_same_rows(
        [row[:3] for row in source_totals],
        connect_duckdb(medium_tables).sql(queries.SOURCE_TARGETS_SQL).fetchall(),
    )
    assert all(
        abs(sampled_words - target) <= 0.5
        for *_, target, sampled_words in source_totals
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        1.5 * sum(row.source_size for row in source_totals)
    )
    assert plan_df.filter("taken < 0 OR taken > 2 * size").isEmpty()
    assert (
        plan_df.filter("taken % size > 0")
        .groupBy("source")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, [(1, "", source) for source in (None, "a", "Z", "", "😀", "\uffee", "a")]
    )
    expected = zip(("", "Z", "a", "\uffee", "😀", None), (3, 1, 2, 3, 1, 2))
    assert_same_rows(assign_round_robin_weights(docs_df, (3, 1, 2)), expected)


def test_mixed_word_counts_match_plan(spark, as_if_huge):
    rows = [(doc_id, generate_text(doc_id, 10), "hot") for doc_id in range(200)] + [
        (200, generate_text(0, 50_000).replace(" ", "\n "), None)
    ]
    rows += [
        (201, "a b c", "tiny"),
        (201, "a b c", "tiny"),
        (None, "d e\xa0f", "tiny"),
        (202, None, "tiny"),
    ]
    rows += [(203, " \t", "blank"), (204, "left out", "unweighted")]
    docs_df = with_clashing_columns(documents(spark, rows), "taken", "epoch")
    weights_df = create_df(
        spark,
        [("hot", 1.0), (None, 8.0), ("tiny", 5.0), ("blank", 5.0), ("absent", 5.0)],
        WEIGHTS_SCHEMA,
    )
    mixture = Mixture(weights_df, scale=0.5, max_epochs=3)

    words_per_weight = (0.5 * 52_010 - 24) / 9
    expected = Counter(
        {"hot": round(words_per_weight), None: round(8 * words_per_weight), "tiny": 24}
    )
    plan_df = plan_mix(docs_df, mixture)
    assert plan_df.count() == len(rows)
    assert Counter(dict(plan_df.groupBy("source").sum("taken").collect())) == expected
    assert_same_rows(plan_mix(docs_df.repartition(5), mixture), plan_df)

    word_counts = Counter()
    original_texts = {doc_id: text for doc_id, text, _ in rows}
    for row in mix_documents(docs_df, mixture).collect():
        word_counts[row.source] += len(row.text.encode().split())
        assert (
            original_texts[row.doc_id].startswith(row.text)
            and row.taken == "mine"
            and 0 <= row.epoch < 3
        )
    assert word_counts == expected


def test_mixing_does_not_shuffle_documents(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 10)) for doc_id in range(9)]
    )
    mixed_df = mix_documents(
        docs_df, Mixture(create_df(spark, [("web", 1.0)], WEIGHTS_SCHEMA), scale=2.5)
    )
    assert "hashpartitioning" not in physical_plan(
        mixed_df
    ) and "rangepartitioning" not in physical_plan(mixed_df)
    size_counts = Counter(
        (row.epoch, len(row.text.split())) for row in mixed_df.collect()
    )
    assert size_counts == {(0, 10): 9, (1, 10): 9, (2, 10): 4, (2, 5): 1}


def test_mix_documents_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        mix_documents(docs_df, queries.build_default_mixture(docs_df)).collect() == []
    )

from __future__ import annotations

import shutil
import zlib

import pytest

from tagwarden.llm import queries
from tagwarden.llm.quality import preferences_from_grades, score_quality, train_ranker
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import assert_same_rows, connect_duckdb, create_df

PAIRS_SCHEMA = "winner long, loser long"


def generate_noisy_text(seed: int, num_noisy_words: int) -> str:
    """Generate a 100-word test text with junk symbols appended to the first `num_noisy_words` words."""
    return generate_text(seed, 100).replace(" ", "$$$ ", num_noisy_words)


def test_quality_scores_predicts_held_out_labels_without_leakage(
    spark, medium_tables, tmp_path
):
    rows = queries.quality_scores(spark, str(medium_tables)).collect()
    labels = dict(
        connect_duckdb(medium_tables)
        .sql("SELECT doc_id, quality FROM labels")
        .fetchall()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0

    flipped_labels = [
        (row.doc_id, labels[row.doc_id] ^ row.held_out)
        for row in rows
        if row.doc_id in labels
    ]
    create_df(spark, flipped_labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    shutil.copy(medium_tables / "documents.parquet", tmp_path)
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), rows)


def test_preference_pairs_rank_higher_grade_first_and_respect_limit(spark):
    grades_df = create_df(
        spark,
        [*((doc_id, doc_id % 3) for doc_id in range(400)), (None, 9), (401, None)],
        "doc_id long, quality int",
    )
    pairs = preferences_from_grades(grades_df, most=100).collect()
    assert 50 < len(pairs) <= 100 and all(
        winner % 3 > loser % 3 and winner < 400 for winner, loser in pairs
    )


def test_ranker_learns_from_pairs_and_drop_quantile_sets_rejection_rate(spark):
    train_df = documents(
        spark, [(doc_id, generate_noisy_text(doc_id, doc_id)) for doc_id in range(100)]
    )
    ranker = train_ranker(
        train_df,
        create_df(
            spark,
            [*((doc_id, doc_id + 20) for doc_id in range(80)), (None, 1), (1, 777)],
            PAIRS_SCHEMA,
        ),
    )
    test_df = documents(
        spark,
        [(doc_id, generate_noisy_text(doc_id + 500, doc_id)) for doc_id in range(100)],
    )
    rejected_ids = [
        row.doc_id
        for row in score_quality(test_df, ranker, drop=0.3).collect()
        if not row.passed
    ]
    assert len(rejected_ids) == pytest.approx(30, abs=1) and min(rejected_ids) > 55

    long_text = generate_text(1, 40_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "…"),
        (3, long_text),
        (3, long_text),
        (4, long_text + "$$$ " * 40_000),
    ]
    rows = score_quality(
        with_clashing_columns(documents(spark, edge_cases), "score"), ranker, drop=0.0
    ).collect()
    strength_by_id = {row.doc_id: row.strength for row in rows}
    assert len(rows) == len(edge_cases) and all(
        row.passed and 0.5 <= row.score <= 1 for row in rows
    )
    assert (
        strength_by_id[1] == strength_by_id[2] == 0
        and strength_by_id[4] < strength_by_id[3]
    )


def test_empty_training_data_or_input_rejects_no_documents(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b $$$")])
    empty_df = documents(spark, [])
    ranker = train_ranker(empty_df, create_df(spark, [], PAIRS_SCHEMA))
    assert [
        row.passed for row in score_quality(docs_df, ranker, drop=0.5).collect()
    ] == [True, True]
    assert (
        score_quality(
            empty_df, ranker, create_df(spark, [], "doc_id long, good boolean")
        ).collect()
        == []
    )

"""Tests for toxicity classification. The toxic words in this file are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagwarden import DataFolder
from tagwarden.llm import queries, toxicity
from tagwarden.llm.toxicity import (
    drop_toxic,
    flag_toxic,
    sample_labelled_documents,
    train_chain,
)
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import create_df, physical_plan

CATEGORIES = ["rude", "menacing", "severe"]
EXAMPLES_SCHEMA = "text string, rude int, menacing int, severe int"


def examples(seeds: range):
    """Yield labelled texts, marked severe if both rude and menacing. The menacing word has a unique suffix per text."""
    for seed in seeds:
        is_rude = seed % 5 == 0
        is_menacing = seed % 7 == 0
        text = (
            generate_text(seed, 20 + seed % 90)
            + " grobnak" * 2 * is_rude
            + f" fexxor{seed}" * 2 * is_menacing
        )
        yield text, int(is_rude), int(is_menacing), int(is_rude and is_menacing)


@pytest.fixture(scope="module")
def chain(spark):
    return train_chain(
        create_df(
            spark, [*examples(range(700)), (None, 0, None, None)], EXAMPLES_SCHEMA
        ),
        CATEGORIES,
    )


def test_chain_predicts_all_categories_on_unseen_texts_using_earlier_predictions(
    spark, chain
):
    flagged_df = flag_toxic(
        create_df(spark, examples(range(1000, 1210)), EXAMPLES_SCHEMA), chain
    )
    for row in flagged_df.collect():
        assert [round(row.probabilities[category]) for category in CATEGORIES] == [
            row[category] for category in CATEGORIES
        ]
        assert row.toxic == bool(row.rude or row.menacing)
    assert (chain.models["severe"][-2:] > 0).all()
    assert "Exchange" not in physical_plan(flagged_df)


def test_downstream_models_train_on_out_of_fold_predictions(spark, monkeypatch):
    fit_calls, original_fit = [], toxicity._fit

    def record_fit(features, inputs, labels, train_mask, *args):
        fit_calls.append(
            (
                features,
                inputs,
                train_mask,
                original_fit(features, inputs, labels, train_mask, *args),
            )
        )
        return fit_calls[-1][-1]

    monkeypatch.setattr(toxicity, "_fit", record_fit)
    train_chain(
        create_df(spark, examples(range(200)), EXAMPLES_SCHEMA), CATEGORIES[:2], folds=3
    )
    _, *fold_calls, (_, downstream_inputs, _, _) = fit_calls
    assert (sum(~train_mask for _, _, train_mask, _ in fold_calls) == 1).all()
    for features, inputs, train_mask, weights in fold_calls:
        predictions = toxicity._CHAIN_INPUT * toxicity.sigmoid(
            toxicity._margins(features, inputs, weights)
        )
        assert np.allclose(downstream_inputs[~train_mask, -1], predictions[~train_mask])


def test_held_out_labels_do_not_leak_through_lexicon(spark, monkeypatch):
    recorded_inputs, original_fit = [], toxicity._fit
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda *args: recorded_inputs.append(args[1][:, -1]) or original_fit(*args),
    )
    examples_df = create_df(spark, examples(range(300)), EXAMPLES_SCHEMA).withColumn(
        "menacing", F.lit(0)
    )
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    held_out_mask = [
        flag
        for (flag,) in examples_df.orderBy(F.xxhash64("text"))
        .select(is_held_out)
        .collect()
    ]

    def predict_held_out(label_col):
        train_chain(examples_df.withColumn("rude", label_col), CATEGORIES[:2], folds=3)
        return recorded_inputs[-1][held_out_mask]

    baseline = predict_held_out(F.col("rude"))
    perturbed = predict_held_out(F.when(is_held_out, 0).otherwise(F.col("rude")))
    assert np.ptp(baseline) > 1 and np.allclose(baseline, perturbed)


def test_default_chain_detects_held_out_toxic_documents(spark, test_data):
    folder = DataFolder(spark, str(test_data / "sf0.1"))
    docs_df = folder.read("documents")
    labels_df = folder.read("labels")
    flagged_df = flag_toxic(
        docs_df,
        queries.train_default_chain(docs_df, labels_df.filter("doc_id % 4 > 0")),
    )
    held_out_df = flagged_df.join(
        labels_df.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic AS label"),
        "doc_id",
    )
    positive_rates = dict(
        held_out_df.selectExpr("label", "int(toxic) AS flag")
        .groupBy("label")
        .avg("flag")
        .collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_toxicity_scores_covers_every_document(spark, small_tables):
    rows = queries.toxicity_scores(spark, str(small_tables)).collect()
    assert (
        len({row.doc_id for row in rows})
        == len(rows)
        == DataFolder(spark, str(small_tables)).read("documents").count()
    )
    assert {row.toxic for row in rows} == {True, False}


def test_edge_case_rows_are_classified_on_full_text(spark, chain):
    long_text = generate_text(1, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "kalo"),
        (None, "kalo"),
        (3, long_text),
        (4, long_text + " grobnak" * 40),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "toxic", "score")
    non_toxic_df = drop_toxic(docs_df, chain)
    assert non_toxic_df.columns == docs_df.columns and [
        row.doc_id for row in non_toxic_df.collect()
    ] == [1, 2, None, None, 3]
    assert drop_toxic(documents(spark, []), chain).collect() == []


def test_sample_respects_max_examples_and_empty_labels_drop_no_documents(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 5)) for doc_id in range(50)]
    )
    labels_df = create_df(
        spark,
        [*((doc_id, doc_id % 2) for doc_id in range(500)), (None, 1), (3, None)],
        "doc_id long, toxic int",
    )
    assert (
        sample_labelled_documents(
            docs_df, labels_df, ["toxic"], max_examples=20
        ).count()
        == 20
    )
    assert (
        drop_toxic(
            docs_df, queries.train_default_chain(docs_df, labels_df.limit(0))
        ).count()
        == 50
    )

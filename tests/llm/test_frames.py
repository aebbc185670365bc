from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tagwarden.llm.frames import hash_sample, group_round_robin, running_totals
from tagwarden.llm.logistic import fit_weights, logistic_loss
from tagwarden.llm.words import Words, iter_chunks
from tests.support import assert_same_rows, create_df


def test_running_totals_carry_across_partitions_of_a_skewed_group(spark, as_if_huge):
    rows = [
        ("hot" if number % 3 else [None, "a", "b"][number // 3 % 3], number, number % 7)
        for number in range(600)
    ]
    totals, expected = Counter(), []
    for group, number, amount in rows:
        expected.append((group, number, amount, totals[group]))
        totals[group] += amount
    df = create_df(spark, rows, "name string, number long, amount long")
    assert_same_rows(
        running_totals(df, {"before": F.col("amount")}, ["number"], ["name"]), expected
    )


def test_group_round_robin_balances_partitions_without_splitting_or_merging_groups(
    spark,
):
    df = spark.range(800).select((F.col("id") % 80).cast("int").alias("number"))
    sizes_df = group_round_robin(df, "number", 80).applyInArrow(
        lambda group: pa.table({"n": [len(group)]}), "n long"
    )
    assert_same_rows(
        sizes_df.select(F.spark_partition_id(), "n"),
        [(partition_id, 10) for partition_id in range(8)] * 10,
    )


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = hash_sample(spark.range(5000), "id", 40).collect()
    assert len(sample) == 40
    assert_same_rows(hash_sample(spark.range(5000).repartition(7), "id", 40), sample)
    assert hash_sample(spark.range(9), "id", 40).count() == 9


@given(
    strategies.lists(
        strategies.none() | strategies.text("aAbbbbé漢9 .\n\0", max_size=60), max_size=8
    )
)
@settings(database=None, deadline=None)
def test_shingle_hashes_match_iff_shingles_match(texts):
    tokenized_docs = [re.findall(r"\w+", (text or "").lower()) for text in texts]
    shingles_by_doc = [
        [tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))]
        for tokens in tokenized_docs
    ]
    chunk_results = [
        Words(chunk).shingles(3)
        for chunk in iter_chunks(pa.array(texts, pa.string()), 64)
    ]
    hashes, counts = map(np.concatenate, zip(*chunk_results))
    shingles = [shingle for doc_shingles in shingles_by_doc for shingle in doc_shingles]
    assert counts.tolist() == [len(doc_shingles) for doc_shingles in shingles_by_doc]
    assert len(set(shingles)) == len(set(hashes)) == len(set(zip(shingles, hashes)))


def test_fit_weights_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 6))
    labels = features @ np.arange(6) + rng.normal(size=300) > 0

    def objective(weights):
        loss, logit_gradients = logistic_loss(features @ weights, labels)
        return loss, logit_gradients @ features

    weights = fit_weights(objective, 6, ridge=0.5, tolerance=1e-12)
    assert np.abs(objective(weights)[1] + 0.5 * weights).max() < 1e-3

"""Compare join, ordering, connected component and similarity operators with naive versions on skewed input."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations
from string import ascii_lowercase

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagwarden.operators.components import connected_components
from tagwarden.operators.duplicates import fuzzy_duplicate_groups, fuzzy_duplicate_pairs
from tagwarden.operators.joins import (
    LookupTable,
    bucket_pairs,
    hot_key_condition,
    salted_join,
)
from tagwarden.operators.ordering import (
    top_n_per_group,
    keep_first,
    number_rows,
    with_previous_value,
    reduce_groups,
)
from tagwarden.operators.similar_pairs import candidate_pairs, similar_pairs
from tagwarden.session import BROADCAST_LIMIT_KEY, settings
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    brute_force_components,
    brute_force_similar_pairs,
    reference_similarity,
)


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows where a third have key 0 and a fifth of the rest have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 5 > 0, F.col("id") % 101)
    return spark.range(0, 3000, numPartitions=16).select(
        "id", key.alias("key"), (F.hash("id") % 50).alias("rank")
    )


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def generate_misspellings(
    rng: random.Random,
    alphabet: str,
    lengths: list[int],
    num_variants: int,
    edit_rate: float,
) -> set[str]:
    """Generate variants of random words by randomly inserting, deleting and substituting characters."""
    texts = set()
    for length in lengths:
        word = rng.choices(alphabet, k=length)
        for _ in range(num_variants):
            variant = list(word)
            for _ in range(rng.randint(0, 1 + int(length * edit_rate))):
                pos = rng.randint(0, len(variant))
                variant[pos : pos + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.randint(0, 1)
                )
            texts.add("".join(variant))
    return texts


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_condition_matches_only_hot_keys_including_null(skewed):
    assert_same_rows(
        skewed.filter(hot_key_condition(skewed, ["key"])).select("key").distinct(),
        [(0,), (None,)],
    )
    assert hot_key_condition(skewed, ["id"]) is None
    assert hot_key_condition(skewed.limit(0), ["key"]) is None


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(60).select(
        F.col("id").cast("int").alias("key"), (F.col("id") * 2).alias("double")
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_salted_join_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=16).select(
        (F.col("id") * 0).alias("key")
    )
    assert (
        max_partition_fraction(
            salted_join(duplicates_df, spark.range(3).toDF("key"), ["key"])
        )
        <= 0.5
    )


@pytest.mark.usefixtures("as_if_huge")
def test_salted_join_distributes_hot_key_from_single_partition(spark):
    df = spark.range(0, 4000, numPartitions=1).select(
        "id", (F.col("id") * 0).alias("key")
    )
    assert (
        max_partition_fraction(salted_join(df, spark.range(3).toDF("key"), ["key"]))
        <= 0.3
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed):
    lookup = LookupTable.of(
        spark.range(100).select(
            F.col("id").alias("key"), F.repeat(F.lit("x"), 1000).alias("text")
        )
    )
    assert 100_000 < lookup.size_bound < 120_000
    with settings(
        spark, {BROADCAST_LIMIT_KEY: 50_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert "Broadcast" not in physical_plan(lookup.attach(skewed, ["key"]))
        filtered_lookup = lookup.narrow(lambda df: df.filter("key < 10"))
        assert "Broadcast" in physical_plan(filtered_lookup.attach(skewed, ["key"]))


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_bucket_pairs_are_emitted_once_and_distributed(spark):
    members = [(0 if member < 90 else member % 7, member) for member in range(120)] + [
        (99, 0)
    ]
    pairs_df = bucket_pairs(
        create_df(spark, members, "bucket long, member long"), F.lit(True), tile_side=10
    )
    expected = [
        (a, b)
        for (bucket_a, a), (bucket_b, b) in combinations(members, 2)
        if bucket_a == bucket_b
    ]
    assert_same_rows((sorted(pair) for pair in pairs_df.collect()), expected)
    assert max_partition_fraction(pairs_df) < 0.3


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_range_partitioned_operators_match_window_functions(skewed, partition_by):
    order_by = [F.desc("rank"), "id"]
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    assert_same_rows(
        number_rows(skewed, "number", order_by, partition_by),
        skewed.withColumn("number", F.row_number().over(window)),
    )

    # The second expression is so sparse that it must be forward-filled across entire range partitions.
    for value in (F.col("id"), F.when(F.col("id") % 999 == 0, F.col("id"))):
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        previous = F.last(value, ignorenulls=True).over(preceding)
        total = F.zeroifnull(F.sum(value).over(preceding))
        assert_same_rows(
            with_previous_value(
                skewed, "before", value, order_by, partition_by, sums={"total": value}
            ),
            skewed.withColumns({"before": previous, "total": total}),
        )


def test_unordered_row_numbers_are_consecutive_and_stable(spark):
    numbered_df = number_rows(
        spark.range(0, 1000, numPartitions=10).filter("id < 150 OR id > 800"), "number"
    )
    rows = numbered_df.collect()
    assert sorted(row.number for row in rows) == list(range(1, 350))
    assert_same_rows(numbered_df.repartition(3), rows)


def test_top_n_per_group_limits_rows_before_shuffle(skewed):
    pre_shuffle_plan = physical_plan(
        top_n_per_group(skewed, ["key", "rank"], ["id"], 3)
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.usefixtures("as_if_huge")
def test_reduce_groups_matches_direct_reduction_on_skewed_keys(skewed):
    def deduplicate(df):
        return keep_first(df, ["key"], ["rank", "id"])

    assert_same_rows(reduce_groups(skewed, ["key"], deduplicate), deduplicate(skewed))


@pytest.mark.usefixtures("as_if_huge")
def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, node) for node in range(1001, 1400)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    actual = defaultdict(list)
    for node, component in connected_components(
        create_df(spark, edges, "a long, b long")
    ).collect():
        actual[component].append(node)
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(create_df(spark, [], "a string, b string")).collect() == []
    )


@pytest.mark.parametrize("threshold", [60, 90, 95, 100])
def test_similar_pairs_match_brute_force_across_lengths_and_unicode_scripts(
    spark, threshold
):
    rng = random.Random(threshold)
    edit_rate = (101 - threshold) / 100
    texts = generate_misspellings(
        rng,
        "abcdefghijklmnop .1",
        [*range(30), 38, 47, 52, 60, 75, 98, 104, 130, 260],
        5,
        edit_rate,
    )
    texts |= generate_misspellings(
        rng, "абвгд中文字😀😁š", [5, 12, 20, 33, 70], 5, edit_rate
    )
    pairs_df = similar_pairs(
        create_df(spark, [(text,) for text in texts], "text string"), threshold
    )
    assert_same_rows(pairs_df, brute_force_similar_pairs(texts, threshold))


def test_similar_pairs_match_brute_force_on_long_and_repetitive_texts(spark):
    rng = random.Random(0)
    texts = generate_misspellings(
        rng, ascii_lowercase, list(range(110, 170, 4)), 6, 0.09
    )
    for _ in range(60):
        x, y, z = rng.sample(ascii_lowercase, 3)
        for _ in range(2):
            address = list(f"{x * 64}@{y * 60}.{z * 40}.com")
            for pos in rng.sample(range(len(address)), 4):
                address[pos] = rng.choice(ascii_lowercase)
            texts.add("".join(address))
    expected = brute_force_similar_pairs(texts, 95)
    assert len(expected) > 110
    assert_same_rows(
        similar_pairs(create_df(spark, [(text,) for text in texts], "text string"), 95),
        expected,
    )


def test_unrelated_long_texts_yield_few_candidate_pairs(spark):
    rng = random.Random(0)
    texts_df = create_df(
        spark,
        [("".join(rng.choices(ascii_lowercase, k=70)),) for _ in range(20_000)],
        "text string",
    )
    assert candidate_pairs(texts_df, 90).count() < 20
    assert similar_pairs(texts_df.limit(0), 90).collect() == []


@pytest.mark.usefixtures("as_if_huge")
def test_singleton_buckets_are_filtered_before_join(spark):
    members_df = spark.range(1000).select(
        F.greatest("id", F.lit(2)).alias("bucket"), F.col("id").alias("member")
    )
    pairs_df = bucket_pairs(members_df, F.lit(True))
    assert_same_rows(pairs_df, [(0, 1), (0, 2), (1, 2)])
    assert "Range" not in physical_plan(pairs_df)
    assert spark.read.parquet(*pairs_df.inputFiles()).count() == 3


def test_text_columns_are_excluded_from_bucket_join(spark, monkeypatch):
    def checked_bucket_pairs(members_df, condition):
        assert "string" not in dict(members_df.dtypes).values()
        return bucket_pairs(members_df, condition)

    monkeypatch.setattr(
        "tagwarden.operators.similar_pairs.bucket_pairs", checked_bucket_pairs
    )
    rows = [
        ("x", ascii_lowercase),
        ("y", ascii_lowercase[1:]),
        (None, ascii_lowercase),
        (None, ascii_lowercase[1:]),
    ]
    pairs_df = similar_pairs(
        create_df(spark, rows, "block string, text string"), 95, ["block"]
    )
    assert_same_rows(pairs_df, [(None, ascii_lowercase, ascii_lowercase[1:], 98)])


@pytest.mark.usefixtures("as_if_huge")
def test_fuzzy_pairs_and_groups_include_exact_and_similar_names_within_block(
    spark, monkeypatch
):
    monkeypatch.setattr("tagwarden.operators.duplicates.TILE_SIDE", 2)
    rng = random.Random(0)
    names = sorted(generate_misspellings(rng, "abcdefgH ", [9, 14, 22], 6, 0.1))
    people = [
        (key, rng.choice([1, 1, 2, None]), rng.choice([*names, names[0], None]))
        for key in range(150)
    ]
    expected = [
        (a, b, score)
        for (a, block_a, name_a), (b, block_b, name_b) in combinations(people, 2)
        if None not in (block_a, name_a, name_b) and block_a == block_b
        if (score := reference_similarity(name_a, name_b)) >= 90
    ]
    df = create_df(spark, people, "id long, born long, name string")
    assert_same_rows(
        fuzzy_duplicate_pairs(df, "id", F.col("name"), ["born"], 90), expected
    )
    groups = brute_force_components(range(len(people)), expected)
    assert_same_rows(
        fuzzy_duplicate_groups(df, "id", F.col("name"), ["born"], 90),
        [(key, min(group), len(group)) for group in groups for key in group],
    )

"""Tests for URL filtering. The URLs in this file are synthetic."""

from __future__ import annotations

import re

import pytest

from tagwarden.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import assert_same_rows, create_df, physical_plan

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]


def generate_sites(seeds: range):
    for seed in seeds:
        name, topic = generate_text(seed, 2).split()
        host, path = [
            (f"{name}-casino", topic),
            (name, f"cheap-pills/{topic}"),
            (name, topic),
            (f"{name}-news", topic),
        ][seed % 4]
        yield f"https://{host}.example.org/{path}/{seed}", seed % 4 < 2


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        create_df(
            spark,
            [
                *generate_sites(range(200)),
                (None, False),
                ("http://casino.example", None),
            ],
            LABELLED_URLS_SCHEMA,
        )
    )


def test_classifies_unseen_urls_by_host_and_path_without_udfs_or_shuffle(spark, model):
    classified_df = classify_urls(
        create_df(
            spark, generate_sites(range(1000, 1200)), LABELLED_URLS_SCHEMA
        ).coalesce(2),
        model,
    )
    assert (
        sum((row.verdict == BLOCK) == row.blocked for row in classified_df.collect())
        >= 196
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(classified_df))


def test_longest_matching_rule_overrides_model(spark, model):
    cases = [
        ("http://casino.com/x", "casino.com", "/x", "com/", ALLOW),
        (
            "HTTP://Blog.EXAMPLE.com/en/A?q=/#f",
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/\n#://x", "example.com", "/EN/\n", "com/", ALLOW),
        ("http://É-casino.example.com?/en/", "É-casino.example.com", "", None, BLOCK),
    ]
    urls_df = create_df(spark, [case[:1] for case in cases], "url string")
    assert_same_rows(
        classify_urls(urls_df, model, RULES).drop("block_probability"), cases
    )


def test_classifies_edge_case_urls(spark, model):
    long_path = "/" + "ab/" * 30_000
    urls_df = create_df(
        spark,
        [
            (None,),
            ("",),
            ("no scheme.com/",),
            ("no scheme.com/",),
            (f"x://{long_path}",),
        ],
        "url string",
    )
    classified_df = classify_urls(
        with_clashing_columns(urls_df, "host", "verdict"), model, RULES
    )
    assert_same_rows(
        classified_df.select("host", "path", "rule", "row"),
        [("", path, None, "mine") for path in (*[""] * 4, long_path)],
    )
    assert all(
        row.verdict in (ALLOW, BLOCK) and 0 <= row.block_probability <= 1
        for row in classified_df.collect()
    )
    assert classify_urls(urls_df.limit(0), model).collect() == []


def test_model_trained_on_empty_input_allows_all_urls(spark):
    empty_model = train_url_model(create_df(spark, [], LABELLED_URLS_SCHEMA))
    assert {
        row.verdict
        for row in classify_urls(
            create_df(spark, generate_sites(range(4)), LABELLED_URLS_SCHEMA),
            empty_model,
        ).collect()
    } == {ALLOW}

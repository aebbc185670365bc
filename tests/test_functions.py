"""Tests for column expressions. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tagwarden.functions import checks, kernels
from tagwarden.functions.numbers import numeral_sort_key, percentage, floor_divide
from tagwarden.functions.similarity import (
    max_edit_distance,
    edit_distance_lower_bound,
    parity_fingerprint,
    similarity,
)
from tagwarden.functions.text import (
    character_shape,
    is_in_list,
    is_filled,
    matches_whole,
    matching_condition_names,
)
from tagwarden.functions.times import epoch_micros, parse_date, time_literal
from tagwarden.operators.addresses import check_international_addresses
from tests.support import create_df, reference_similarity


def assert_maps(spark, column_fn, expected: dict, data_type: str = "string") -> None:
    df = create_df(spark, [(value,) for value in expected], f"value {data_type}")
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected


def test_only_spaces_are_blank(spark):
    assert_maps(
        spark,
        is_filled,
        {None: False, "": False, "   ": False, "\t": True, " ": True, " a ": True},
    )


def test_basic_email_format(spark):
    valid = ["jan@example.com", "a..b@example.com", "a@-example.com", "A_%+-@B.CD"]
    invalid = [
        "",
        "invalid-email",
        "a@examplecom",
        "a@b.c",
        "a@b.com\n",
        " a@b.com",
        "é@b.com",
        "a@b@c.com",
    ]
    assert_maps(
        spark,
        checks.email_format,
        {None: None, **dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_strict_email_syntax(spark):
    longest = "a" * 64 + "@" + ".".join(["b" * 63, "c" * 63, "d" * 61])
    valid = ["a@b.c", "o'x{y}+z@1.a-b.x9y", longest]
    invalid = [
        longest + "d",
        "a" * 65 + "@b.test",
        "a@" + "b" * 64 + ".test",
        "a." * 20_000 + "a@b.test",
    ]
    invalid += [
        "a..b@c.test",
        ".a@c.test",
        "a.@c.test",
        "a@-c.test",
        "a@c-.test",
        "a@test",
        "a@c.t9",
        "a@c.test.",
        "a@c.test\n",
        "ac.test",
    ]
    assert_maps(
        spark,
        checks.email_strict,
        {None: None, **dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_international_email_syntax(spark):
    reasons = {
        "plain@shop.example": None,
        "zoë@bücher.example": None,
        "用户@例子.测试": None,
        "a@XN--BCHER-KVA.example": None,
        "a@ｓｈｏｐ。example": None,
        "a@b@c.example": "not exactly one @ sign",
        "a​@shop.example": "white space or an invisible character",
        "é" * 33 + "@shop.example": "mailbox name too long",
        "a@" + "ü." * 40 + "example": "address too long",
        '"a"@shop.example': "malformed mailbox name",
        "́a@shop.example": "malformed mailbox name",
        "a@😀.example": "malformed domain",
        "a@ü-.example": "malformed domain",
        "a@ab--c.example": "malformed domain",
        "a@[192.0.2.1]": "malformed domain",
        "a@192.0.2.1": "malformed domain",
        "a@xn--a.example": "domain has no ASCII form",
        "a@aא.example": "domain has no ASCII form",
    }
    df = create_df(spark, enumerate([*reasons, None]), "id long, email string")
    results = {
        row.checked_value: row
        for row in check_international_addresses(df, "id", "email").collect()
    }
    assert results.pop(None).is_valid is None
    assert {
        address: (row.is_valid, row.reason) for address, row in results.items()
    } == {address: (reason is None, reason) for address, reason in reasons.items()}
    assert results["zoë@bücher.example"][4:] == ("xn--bcher-kva.example", True, True)
    deliverable_df = check_international_addresses(
        df, "id", "email", refuse_special_use=True
    ).filter("is_valid")
    assert [row.checked_value for row in deliverable_df.collect()] == ["用户@例子.测试"]


def test_idna_encoding_preserves_deviation_characters():
    expected = {
        "faß.de": "xn--fa-hia.de",
        "FASS.de": "fass.de",
        "βόλος.com": "xn--nxasmm1c.com",
        "ΒΌΛΟΣ.com": "xn--nxasmq6b.com",
        "xn--fa-hia.de": "xn--fa-hia.de",
        "xn--fass-.de": None,
    }
    assert (
        dict(zip(expected, kernels.ascii_domains(pa.array(expected)).to_pylist()))
        == expected
    )


def test_mobile_number(spark):
    invalid = [
        "",
        "06-123-456",
        "061234567",
        "06123456789",
        "0612345678\n",
        "06１２３４５６７８",
        "+31612345678",
    ]
    assert_maps(
        spark,
        checks.mobile_number,
        {None: None, "0612345678": True, **dict.fromkeys(invalid, False)},
    )


@pytest.mark.parametrize(
    ("as_of", "oldest"),
    [(date(2025, 6, 1), date(2024, 6, 1)), (date(2024, 2, 29), date(2023, 2, 28))],
)
def test_max_age_is_one_calendar_year(spark, as_of, oldest):
    expected = {
        None: None,
        oldest: True,
        oldest - timedelta(days=1): False,
        date(2030, 1, 1): True,
    }
    assert_maps(
        spark, lambda col: checks.is_within_max_age(col, as_of), expected, "date"
    )


def test_parse_date_requires_valid_date_in_exact_format(spark):
    invalid = [
        "",
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        " 2024-02-09",
        "2024-02-09T00:00",
        "0000-01-01",
        None,
    ]
    assert_maps(
        spark, parse_date, {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    )


def test_full_match_accepts_any_regex_alternative(spark):
    assert_maps(
        spark,
        lambda col: matches_whole(col, "a|ab"),
        {"a": True, "ab": True, "abc": False, "ab\n": False},
    )


def test_list_items_are_not_interpreted_as_sql(spark):
    items = ["it's", "back\\slash", "') OR ('1' = '1", "", "é😀", "${env:HOME}"]
    assert_maps(
        spark,
        lambda _: is_in_list("value", items),
        {None: None, "its": False, " ": False, **dict.fromkeys(items, True)},
    )


def test_character_shape(spark):
    assert_maps(
        spark,
        character_shape,
        {"Abc-12": "Aa-99", "": "", "éAB c\n": "éA a\n", None: None},
    )


def test_matching_condition_names_sorts_and_skips_null_conditions(spark):
    conditions = {
        "b": F.lit(True),
        "c": F.lit(None).cast("boolean"),
        "a": F.lit(True),
        "d": F.lit(False),
    }
    assert spark.range(1).select(
        matching_condition_names(conditions), matching_condition_names({})
    ).first() == (["a", "b"], [])


def test_percentages_round_half_up_exactly(spark):
    df = create_df(
        spark,
        [(201, 20_000), (2, 3), (1, 32), (0, 0), (10**13, 3 * 10**13)],
        "part long, total long",
    )
    rounded = df.select(percentage(F.col("part"), F.col("total"))).collect()
    assert [row[0] for row in rounded] == [1.01, 66.67, 3.13, None, 33.33]


def test_floor_divide_rounds_down(spark):
    assert_maps(
        spark,
        lambda col: floor_divide(col, 1000),
        {-1: -1, 999: 0, 2**62 + 1000: 2**62 // 1000 + 1},
        "long",
    )


def test_timestamps_are_normalized_to_utc(spark):
    non_utc_timestamp = datetime(1970, 1, 1, 2, 0, 0, 7, timezone(timedelta(hours=2)))
    assert (
        spark.range(1).select(epoch_micros(time_literal(non_utc_timestamp))).first()[0]
        == 7
    )


def test_numeral_sort_key_preserves_numeric_order(spark):
    rng = random.Random(0)

    def random_digits() -> str:
        return "".join(rng.choices("0019", k=rng.choice([1, 2, 3, 45])))

    numerals = {
        rng.choice(["", "-", " +"])
        + random_digits()
        + rng.choice(["", " ", f".{random_digits()}"])
        for _ in range(600)
    }
    df = create_df(spark, [(text,) for text in numerals], "value string")
    sort_keys = dict(df.select("value", numeral_sort_key(F.col("value"))).collect())
    assert [Decimal(text) for text in sorted(numerals, key=sort_keys.get)] == sorted(
        map(Decimal, numerals)
    )
    assert len(set(sort_keys.values())) == len(set(map(Decimal, numerals)))
    assert_maps(
        spark,
        numeral_sort_key,
        dict.fromkeys(["", "NaN", "14,5", "1.", ".5", "1e3", "\t1", "３", None]),
    )


def test_known_similarities(spark):
    scores = {
        ("Mis", "Miss"): 86,
        ("apples", "apple"): 91,
        ("ff", "F"): 67,
        ("", ""): 100,
        ("", "a"): 0,
        (None, "a"): None,
    }
    scores |= {
        ("É😀", "é😀"): 100,
        ("abcdefgh", "aijklmno"): 12,
        ("abcdefgh", "abcklmno"): 38,
    }
    scored_df = create_df(spark, scores, "a string, b string").withColumn(
        "score", similarity(F.col("a"), F.col("b"))
    )
    assert {(a, b): score for a, b, score in scored_df.collect()} == scores


@settings(database=None, deadline=None)
@given(
    strategies.lists(
        strategies.tuples(*[strategies.text("abé😀 ", min_size=1, max_size=150)] * 2),
        min_size=1,
        max_size=4,
    )
)
def test_bit_parallel_lcs_matches_reference_implementation(pairs):
    lcs_lengths = kernels.common_subsequence_lengths(
        *map(pa.array, zip(*pairs))
    ).to_pylist()
    for (left, right), lcs_length in zip(pairs, lcs_lengths, strict=True):
        assert round(
            Fraction(200 * lcs_length, len(left + right))
        ) == reference_similarity(left, right)


def test_lcs_handles_mixed_lengths_and_alphabets_in_one_batch(monkeypatch):
    monkeypatch.setattr(kernels, "_MASKS_AT_ONCE", 5_000)
    rng = random.Random(0)
    alphabets = ["a", "ab", "".join(map(chr, range(0x4E00, 0x4F00)))]
    lengths = [0, 1, 62, 63, 64, 126, 127, 500]
    pairs = [
        ["".join(rng.choices(chars, k=k)) for k in (a, b)]
        for chars in alphabets
        for a in lengths
        for b in lengths[1:]
    ]
    lcs_lengths = kernels.common_subsequence_lengths(
        *map(pa.array, zip(*pairs))
    ).to_pylist()
    scores = [
        round(Fraction(200 * lcs_length, len(a + b)))
        for (a, b), lcs_length in zip(pairs, lcs_lengths)
    ]
    assert scores == [reference_similarity(*pair) for pair in pairs]


def test_lcs_exits_early_only_for_pairs_below_threshold():
    pairs = [
        ("x" * x_len + "a" * (200 - x_len), "y" * y_len + "a" * (200 - x_len))
        for x_len in range(40)
        for y_len in range(40)
    ]
    exact = kernels.common_subsequence_lengths(*map(pa.array, zip(*pairs))).to_pylist()
    bounded = kernels.common_subsequence_lengths(
        *map(pa.array, zip(*pairs)), least_share=0.9
    ).to_pylist()
    assert None in bounded
    for (left, right), exact_length, bounded_length in zip(
        pairs, exact, bounded, strict=True
    ):
        assert bounded_length == exact_length or (
            bounded_length is None and 2 * exact_length < 0.9 * len(left + right)
        )


def test_edit_distance_prefilter_has_no_false_negatives(spark):
    rng = random.Random(0)
    pairs = [
        ["".join(rng.choices("ab!é😀", k=rng.randrange(12))) for _ in "ab"]
        for _ in range(1000)
    ]
    scored_df = create_df(
        spark,
        [(*pair, reference_similarity(*pair)) for pair in pairs],
        "a string, b string, score long",
    )
    lower_bound = edit_distance_lower_bound(
        F.length("a"),
        parity_fingerprint(F.col("a")),
        F.length("b"),
        parity_fingerprint(F.col("b")),
    )
    assert scored_df.filter(
        lower_bound > max_edit_distance(F.length("a") + F.length("b"), F.col("score"))
    ).isEmpty()

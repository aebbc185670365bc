from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tagwarden.llm import queries
from tagwarden.llm.packing import assemble_sequences, pack, plan_patterns
from tagwarden.llm.tokens import ByteLevelEncoder, Encoder, tokenise_into_pieces
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import assert_same_rows, connect_duckdb, create_df

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u3000",
    "\x85",
    "\x1f",
    "à",
    "the",
    "'s",
    "'",
    "42",
    "!",
    "😀",
    "漢",
    "\0",
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = tokenizer_file().read_text(encoding="utf-8")
    assert ByteLevelEncoder.suits(tokenizer_json)
    return Encoder(tokenizer_json), ByteLevelEncoder(tokenizer_json)


def packed_lengths(chunks) -> list[int]:
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map(
            "".join
        ),
        max_size=5,
    )
)
@settings(database=None, deadline=None, max_examples=400)
def test_byte_level_encoder_matches_reference_token_ids(encoders, texts):
    expected, actual = (
        encoder.encode(pa.array(texts, pa.string())) for encoder in encoders
    )
    assert [array.tolist() for array in actual] == [
        array.tolist() for array in expected
    ]


@given(strategies.lists(strategies.integers(1, 24), max_size=120))
@settings(database=None, deadline=None)
def test_plan_patterns_matches_worst_fit_decreasing(lengths):
    bins = []
    for length in sorted(lengths, reverse=True):
        bins.sort()
        if bins and bins[0] + length <= 24:
            bins[0] += length
        else:
            bins.append(length)
    patterns = plan_patterns(Counter(lengths), 24)
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.count)
    ) == sorted(bins)
    planned_lengths = [
        length
        for pattern in patterns
        for length, repeats in pattern.runs
        for _ in range(repeats * pattern.count)
    ]
    assert sorted(planned_lengths) == sorted(lengths) and len(patterns) <= 2 * len(
        set(lengths)
    )


def test_packed_documents_contains_every_token_once_with_little_padding(
    spark, medium_tables
):
    chunks = queries.packed_documents(spark, str(medium_tables)).collect()
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    expected = []
    for doc_id, text in (
        connect_duckdb(medium_tables)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    ):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        chunks_by_start = {
            start: token_ids[start : start + 1024]
            for start in range(0, len(token_ids), 1024)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            for start, chunk in chunks_by_start.items()
        ]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    lengths = packed_lengths(chunks)
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_through_packing(spark, as_if_huge, name):
    rows = [
        (1, None),
        (2, ""),
        (None, "no key"),
        (3, generate_text(3, 8_000)),
        (4, " " * 3_000 + "x" * 3_000),
        *[(5, "again")] * 90,
    ]
    chunks_df = tokenise_into_pieces(
        with_clashing_columns(documents(spark, rows), "ids"),
        tokenizer_file(name),
        64,
        end_id=7,
    )
    packed_df = pack(with_clashing_columns(chunks_df, "offset"), 64)
    assert max(packed_lengths(packed_df.collect())) == 64

    chunks_by_doc = defaultdict(list)
    for sequence in assemble_sequences(packed_df, 64, pad_id=9).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert token_ids[sequence.tokens :] == [9] * (64 - sequence.tokens)
        for chunk in sequence.pieces:
            chunks_by_doc[chunk.doc_id].append(
                (chunk.start, token_ids[chunk.offset : chunk.offset + chunk.length])
            )
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            7,
        ]
    assert {
        doc_id: [token_id for _, token_ids in sorted(chunks) for token_id in token_ids]
        for doc_id, chunks in chunks_by_doc.items()
    } == expected


def test_unpackable_chunks_are_kept_with_null_sequence_id(spark):
    chunks_df = create_df(
        spark,
        [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)],
        "doc_id long, start long, length long",
    )
    assert_same_rows(
        pack(chunks_df, 8).select("doc_id", "sequence_id"),
        [(1, None), (2, None), (3, None), (4, 0)],
    )
    assert pack(queries.build_default_pieces(documents(spark, [])), 8).collect() == []

"""Synthetic documents and vectors for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "id",
    "row",
    "rank",
    "size",
    "length",
    "draw",
    "content",
    "group",
    "count",
    "_place",
    "_salt",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random words. Texts with different seeds are unlikely to share a word 5-gram."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "wi", "zu"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def documents(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source), coalesced to three partitions."""
    rows = [
        (doc_id, text, "en", *(rest or ["web"]), None if text is None else len(text))
        for doc_id, text, *rest in records
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*CLASHING_NAMES, *extra_names)
            if name not in df.columns
        ),
    )

"""Predefined corpus jobs. Each takes a SparkSession and a directory with `documents`, `labels` and `embeddings`."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwarden.llm import (
    embedding_dedup,
    minhash,
    mixing,
    packing,
    pii,
    quality,
    sharding,
    tokens,
    top_k,
    toxicity,
)
from tagwarden.llm.vectors import quantise
from tagwarden.sources.folder import DataFolder

SECRET_KEY = "spark.tagwarden.surrogateSecret"
SHARDS = 16
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0

# DuckDB SQL that computes each source's word count and its target in the default mixture.
SOURCE_TARGETS_SQL = r"""
WITH RECURSIVE sources AS (
    SELECT source,
           sum(coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0))::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM documents GROUP BY source
), levels(step, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, (
        SELECT (1.5 * sum(source_size) - coalesce(sum(2 * source_size) FILTER (weight * level > 2 * source_size), 0))
               / sum(weight) FILTER (weight * level <= 2 * source_size)
        FROM sources
    )
    FROM levels WHERE step < (SELECT count(*) FROM sources)
)
SELECT source, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target FROM sources
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster: TF-IDF or plain Jaccard >= 0.8 on five-word shingles."""
    return minhash.near_duplicate_classes(DataFolder(spark, data_dir).read("documents"))


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, clustered by language, source and size."""
    content = F.col("text").cast("binary")
    size = F.zeroifnull(F.octet_length(content)).cast("long") + 1
    checksum = F.crc32(F.coalesce(content, F.lit(b"")))
    docs = DataFolder(spark, data_dir).read("documents")
    doc_metadata = docs.select(
        "doc_id", "lang", "source", size.alias("size"), checksum.alias("text_crc32")
    )
    layout = sharding.assign_shards(
        doc_metadata, ["lang", "source", "size"], SHARDS, ["text_crc32", "doc_id"]
    )
    balance_by = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return layout.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_by,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mixture samples from each document."""
    docs = DataFolder(spark, data_dir).read("documents")
    plan = mixing.plan_mix(docs, build_default_mixture(docs))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner products for every hundredth embedding, in fixed point with 10 fractional bits."""
    embeddings = DataFolder(spark, data_dir).read("embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 1024).alias("embedding")
    )
    top_matches = top_k.top_k_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, 10
    )
    return top_matches.withColumnRenamed("match_id", "vec_id")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and count the replacements."""
    replaced = pii.replace_personal_data(
        DataFolder(spark, data_dir).read("documents"), get_surrogate_secret(spark)
    )
    return replaced.select(
        "doc_id", "text", F.size("surrogates").cast("long").alias("n_replaced")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on 75% of the labels and holding out the rest."""
    folder = DataFolder(spark, data_dir)
    docs = folder.read("documents")
    grades = folder.read("labels").filter(~_is_held_out())
    ranker = quality.train_ranker(docs, quality.preferences_from_grades(grades))
    scored = quality.score_quality(
        docs, ranker, grades.withColumn("good", F.col("quality") > 0), pass_score=0.7
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        F.col("passed").cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag toxic documents and return the probability of each category."""
    folder = DataFolder(spark, data_dir)
    docs = folder.read("documents")
    flagged = toxicity.flag_toxic(
        docs, train_default_chain(docs, folder.read("labels"))
    )
    return flagged.select(
        "doc_id",
        "toxic",
        "score",
        *(F.col("probabilities")[name].alias(name) for name in toxicity.SEED_WORDS),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components, linking pairs with cosine similarity >= 0.95."""
    return embedding_dedup.embedding_components(
        DataFolder(spark, data_dir).read("embeddings")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece with a checksum of its token IDs."""
    pieces = build_default_pieces(DataFolder(spark, data_dir).read("documents"))
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def train_default_chain(docs: DataFrame, labels: DataFrame) -> toxicity.ClassifierChain:
    """Train a classifier chain for insults, then contempt, then overall toxicity, using only the `toxic` label."""
    examples = toxicity.with_seed_categories(
        toxicity.sample_labelled_documents(docs, labels, ["toxic"]), "toxic"
    )
    return toxicity.train_chain(examples, [*toxicity.SEED_WORDS, "toxic"])


def build_default_mixture(docs: DataFrame) -> mixing.Mixture:
    """Build a mixture 1.5 times the corpus size, with round-robin source weights (3, 1, 2) and at most two epochs."""
    return mixing.Mixture(
        mixing.assign_round_robin_weights(docs, (3, 1, 2)), scale=1.5, max_epochs=2
    )


def build_default_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces of byte-level BPE IDs with checksums. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_file = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    pieces = tokens.tokenise_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def get_surrogate_secret(spark: SparkSession) -> str:
    """Read the surrogate secret from the session config. The default is public and only suitable for testing."""
    return spark.conf.get(SECRET_KEY, "public trial key")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2

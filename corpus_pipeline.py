"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the document columns. For the handling of nulls, empty and long texts,
duplicate rows and empty tables, see the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwarden.llm import minhash, mixing, packing, pii, queries, toxicity
from tagwarden.llm.frames import unwrap_row, wrap_row
from tagwarden.llm.memory import default_to_small_batches, small_batches
from tagwarden.sources.folder import DataFolder
from tagwarden.sources.scratch import self_contained


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier chain on the labelled documents and drop every document it rejects.

    Scoring is lazy and runs when the result is written. When called outside `run`, this stage therefore leaves a small
    Arrow batch size on the session unless one is already set: executors retain the memory used by large batches.
    """
    default_to_small_batches(spark)
    return toxicity.drop_toxic(
        docs,
        queries.train_default_chain(docs, DataFolder(spark, sf_dir).read("labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return minhash.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in each text with surrogate values. No rows are dropped."""
    wrapped_df = docs.select(wrap_row(docs), "text")
    return _apply_text_updates(
        pii.replace_personal_data(wrapped_df, queries.get_surrogate_secret(spark))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document keeps its id and appears once per epoch that samples it."""
    wrapped_df = docs.select(wrap_row(docs), "doc_id", "text", "source")
    return _apply_text_updates(
        mixing.mix_documents(wrapped_df, queries.build_default_mixture(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and return its chunks with their token `ids` and positions in the training sequences."""
    return packing.pack(queries.build_default_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output is materialized as Parquet and deleted once consumed."""

    @self_contained
    def run_stages(num_stages: int) -> DataFrame:
        docs = (
            run_stages(num_stages - 1)
            if num_stages > 1
            else DataFolder(spark, sf_dir).read("documents")
        )
        return STAGES[num_stages - 1][1](spark, docs, sf_dir)

    with small_batches(spark):
        return run_stages(len(STAGES))


def _apply_text_updates(wrapped_df: DataFrame) -> DataFrame:
    """Unwrap the documents with their updated `text`, recomputing `n_chars` (if present) where the text changed."""
    updates = {"text": F.col("text")}
    if "n_chars" in wrapped_df.schema["row"].dataType.names:
        is_unchanged = F.col("text").eqNullSafe(F.col("row.text"))
        updates["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length("text")
        )
    return unwrap_row(wrapped_df, updates)

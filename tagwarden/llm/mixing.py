"""Mix sources to target weights with word-level precision, using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwarden.functions.text import cell
from tagwarden.llm.frames import running_totals, unwrap_row, wrap_row
from tagwarden.operators.joins import LookupTable
from tagwarden.sources.scratch import materialize, self_contained

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mixture:
    """Data mixture settings. `weights` holds a `weight` per `source`; unlisted sources are excluded.

    The target size is `scale` times the corpus word count, with each source used at most `max_epochs` times.
    """

    weights: DataFrame
    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def count_words(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(_WORD))).cast("long")


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    sources_df = docs.select(cell(source).alias("source")).distinct()
    ranked_df = running_totals(
        sources_df, {"rank": F.lit(1)}, [F.asc_nulls_last("source")]
    )
    return ranked_df.select(
        "source", F.lit(list(weights))[F.col("rank") % len(weights)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return each row's key, `source`, `size` in words, `source_size`, source `target` and number of words `taken`.

    The word budget is allocated by weight. Any shortfall from a source capped at `max_epochs` is reallocated
    to the others by weight. Each source's documents are then sampled in a seeded random order, epoch by epoch,
    until its target (rounded to whole words) is met; the document at the boundary is truncated.

    Null is treated as a regular source, and null or blank texts have size 0. Every row counts, including
    those with null or duplicate keys. Other columns are ignored, and empty input produces an empty result.
    """
    plan_df = _build_plan(docs, mixture, key, text, source)
    return plan_df.select(
        F.col("id").alias(key), "group.source", "size", "source_size", "target", "taken"
    )


def mix_documents(
    docs: DataFrame,
    mixture: Mixture,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return the documents selected by `plan_mix`, once per zero-based `epoch`, truncating boundary documents.

    Each text is compared only with its source's boundary, so the texts need no sort or shuffle.
    Documents with no words are dropped. Rows with the same key, source and text split their word
    allocation evenly, rounded down. An existing `epoch` column is replaced.
    """
    boundaries = LookupTable.of(
        _compute_epoch_boundaries(docs, mixture, key, text, source)
    )
    wrapped_df = docs.select(
        _group(cell(source)), *_identity(mixture, key, text, source), wrap_row(docs)
    )
    full_text = F.col("row")[text]
    boundary = F.col("boundary")
    joined_df = boundaries.attach(
        wrapped_df.filter(full_text.rlike(_WORD)), ["group"], "inner"
    )

    sort_key = F.struct("draw", "content")
    boundary_key = F.struct("boundary.draw", "boundary.content")
    in_partial_epoch = (
        (sort_key < boundary_key) | (sort_key == boundary_key) & (boundary["words"] > 0)
    ).eqNullSafe(True)
    num_copies = (F.col("epochs") + in_partial_epoch.cast("long")).cast("int")
    exploded_df = joined_df.filter(num_copies > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), num_copies - 1))
    )

    is_truncated = (
        (sort_key == boundary_key)
        & (F.col("epoch") == F.col("epochs"))
        & (boundary["words"] < boundary["size"])
    )
    words = F.slice(
        F.regexp_extract_all(full_text, F.lit(rf"\G{_SPACE}*+{_WORD}"), 0),
        1,
        boundary["words"].cast("int"),
    )
    output_text = F.when(is_truncated, F.array_join(words, "")).otherwise(full_text)
    return unwrap_row(exploded_df, {text: output_text, "epoch": F.col("epoch")})


@self_contained
def _compute_epoch_boundaries(
    docs: DataFrame, mixture: Mixture, key: str, text: str, source: str
) -> DataFrame:
    """Return each source's full `epochs` and the `boundary` document ending its partial epoch, with `words` to keep."""
    allocations_df = (
        _build_plan(docs, mixture, key, text, source)
        .groupBy("group", "epochs", "draw", "content", "size")
        .agg(F.sum("in_last_epoch").alias("total"), F.count("*").alias("rows"))
    )
    words_per_row = F.call_function("div", F.col("total"), F.col("rows")).alias("words")
    boundary_candidate = F.when(
        F.col("total") > 0, F.struct("draw", "content", words_per_row, "size")
    )
    return allocations_df.groupBy("group", "epochs").agg(
        F.max(boundary_candidate).alias("boundary")
    )


def _identity(mixture: Mixture, key: str, text: str, source: str) -> list[Column]:
    """Return two hashes that identify a row and define a deterministic random order within its source."""
    return [
        F.xxhash64(F.lit(mixture.seed), cell(key), cell(source)).alias("draw"),
        F.xxhash64(cell(text)).alias("content"),
    ]


def _group(source: Column) -> Column:
    """Wrap the source in a struct to build a null-safe join key."""
    return F.struct(source.alias("source")).alias("group")


@self_contained
def _build_plan(
    docs: DataFrame, mixture: Mixture, key: str, text: str, source: str
) -> DataFrame:
    hash_cols = _identity(mixture, key, text, source)
    doc_sizes_df = materialize(
        docs.select(
            cell(key).alias("id"),
            _group(cell(source)),
            count_words(cell(text)).alias("size"),
            *hash_cols,
        )
    )
    targets = LookupTable.of(
        _compute_source_targets(
            doc_sizes_df.groupBy("group").agg(F.sum("size").alias("source_size")),
            mixture,
        )
    )
    cumulative_df = running_totals(
        doc_sizes_df, {"before": F.col("size")}, ["draw", "content"], ["group"]
    )

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    last_epoch_words = F.least(
        F.greatest(budget % epoch_size - F.col("before"), F.lit(0)), F.col("size")
    )
    full_epochs = F.call_function("div", budget, epoch_size)
    allocation_cols = {
        "epochs": full_epochs,
        "in_last_epoch": last_epoch_words,
        "taken": full_epochs * F.col("size") + last_epoch_words,
    }
    return targets.attach(cumulative_df, ["group"], "inner").withColumns(
        allocation_cols
    )


def _compute_source_targets(source_sizes_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute word targets by water-filling: each source gets its weight times a common level, capped at its limit.

    Sources are sorted by the level at which they reach their limit. Each yields a candidate level, assuming
    only the preceding sources are capped. The highest candidate is the level that fills the word budget.
    """
    weights_df = mixture.weights.groupBy(_group(F.col("source"))).agg(
        F.max("weight").cast("double").alias("weight")
    )
    columns = {
        "weight": F.greatest("weight", F.lit(0.0)),
        "limit": F.col("source_size") * float(mixture.max_epochs),
    }
    sources_df = materialize(
        source_sizes_df.join(weights_df, "group", "left").withColumns(columns)
    )
    total_words, total_weight = sources_df.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).first()

    amounts = {"spent_words": F.col("limit"), "spent_weight": F.col("weight")}
    cumulative_df = running_totals(
        sources_df.filter(F.col("weight") > 0),
        amounts,
        [F.col("limit") / F.col("weight"), "group"],
    )
    remaining_weight = F.greatest(total_weight - F.col("spent_weight"), F.col("weight"))
    (level,) = cumulative_df.agg(
        F.zeroifnull(
            F.max(
                (mixture.scale * total_words - F.col("spent_words")) / remaining_weight
            )
        )
    ).first()
    return sources_df.select(
        "group",
        "source_size",
        F.least("limit", F.col("weight") * level).alias("target"),
    )

"""Toxicity classification with a chain of linear classifiers (Read et al. 2011).

Each category has a logistic regression over the words and word stems of the full text, plus the predicted
probabilities of the preceding categories. Training uses out-of-fold predictions for these, so later models
weight earlier ones by their performance on unseen text. Term weights are recomputed within each fold,
because feature selection would otherwise also leak the held-out labels.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tagwarden.functions.text import cell
from tagwarden.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    to_padded_matrix,
    sizes_to_offsets,
    flatten_lists,
    mix64,
)
from tagwarden.llm.frames import hash_sample, unwrap_row, wrap_row
from tagwarden.llm.logistic import fit_weights, logistic_loss, sigmoid
from tagwarden.llm.memory import releasing_memory, small_batches
from tagwarden.llm.words import Words, iter_chunks
from tagwarden.sources.scratch import materialize, scratch_scope

Counts = TypeVar("Counts", Column, np.ndarray)

# Seed words that distinguish toxicity categories, for corpora with only a binary toxicity label.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

_STEM_BYTES = (4, 5, 6, 7)
_TERM_BITS = 40
_PREFILTER_BITS = 20
_COUNT_CHUNK_BYTES = 1 << 20
# Minimum lift (toxic-to-clean frequency ratio) and z-score for a term to be selected.
_LEAST_LIFT, _LEAST_EVIDENCE = 4.0, 4.0
# Avoids division by zero: a term that appears in every text has zero variance.
_MIN_VARIANCE = 1e-30
# Scale these inputs up so the ridge penalty has little effect on the intercept and the weights of earlier categories.
_INTERCEPT_INPUT, _CHAIN_INPUT = 10.0, 2.0


class _SparseMatrix(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """The sorted hashes of terms that indicate toxicity, and the weight of each term."""

    terms: np.ndarray
    emphasis: np.ndarray

    def encode(self, texts: pa.Array) -> _SparseMatrix:
        """Return weighted term counts, only mildly length-normalised so toxic passages in long texts stay detectable."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.terms >> _TERM_BITS - _PREFILTER_BITS] = True
        parts, row_offset = [], 0
        for chunk in iter_chunks(texts):
            words = Words(chunk)
            doc_indices, terms = _extract_terms(words)
            is_candidate = prefilter[terms >> _TERM_BITS - _PREFILTER_BITS]
            doc_indices = doc_indices[is_candidate]
            terms = terms[is_candidate]
            columns = np.searchsorted(self.terms, terms).clip(max=len(self.terms) - 1)
            doc_term_keys, counts = np.unique(
                (doc_indices << 32 | columns)[self.terms[columns] == terms],
                return_counts=True,
            )
            rows = doc_term_keys >> 32
            columns = doc_term_keys & 0xFFFFFFFF
            values = (
                np.log1p(counts)
                * self.emphasis[columns]
                / (words.counts[rows] + 50) ** 0.25
            )
            parts.append((rows + row_offset, columns, values))
            row_offset += len(chunk)
        return _SparseMatrix(*map(np.concatenate, zip(*parts)))


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. Each category's model has one weight per term, an intercept, and one weight per earlier category."""

    lexicon: Lexicon
    models: Mapping[str, np.ndarray]

    def probabilities(self, text: Column) -> Column:
        """Return a struct column with the probability of each category. Nulls are treated as empty strings."""

        @releasing_memory
        def predict(texts: pa.Array) -> pa.Array:
            features = self.lexicon.encode(texts)
            inputs = np.full((len(texts), 1), _INTERCEPT_INPUT)
            for weights in self.models.values():
                inputs = np.column_stack(
                    [
                        inputs,
                        _CHAIN_INPUT * sigmoid(_margins(features, inputs, weights)),
                    ]
                )
            return pa.StructArray.from_arrays(
                list(inputs.T[1:] / _CHAIN_INPUT), list(self.models)
            )

        schema = StructType([StructField(name, DoubleType()) for name in self.models])
        # Mark the UDF non-deterministic so the optimizer does not duplicate the call in a downstream filter.
        return F.arrow_udf(predict, schema).asNondeterministic()(text)


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 40_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the `text` and labels for a hash sample of at most `max_examples` labelled documents.

    Conflicting labels for the same key are resolved by taking the maximum.
    """
    labels_df = labels.groupBy(cell(key).alias("id")).agg(
        F.struct(*(F.max(cell(name)).alias(name) for name in categories)).alias(
            "labels"
        )
    )
    texts_df = docs.select(cell(key).alias("id"), cell(text).alias("text"))
    valid_labels_df = labels_df.filter(
        F.coalesce(*(F.col("labels")[name] for name in categories)).isNotNull()
    )
    sampled_df = hash_sample(
        materialize(valid_labels_df.join(texts_df.select("id"), "id", "left_semi")),
        "id",
        max_examples,
    )
    return texts_df.join(F.broadcast(sampled_df), "id").select("text", "labels.*")


def with_seed_categories(
    examples: DataFrame, label: str, seeds: Mapping[str, Sequence[str]] = SEED_WORDS
) -> DataFrame:
    """Add a label column per category, positive where `label` is positive and the text contains one of its seed words."""

    def contains_any(words: Sequence[str]) -> Column:
        pattern = "|".join(rf"\Q{word}\E" for word in words)
        return (
            F.col("text")
            .rlike(rf"(?iu)(?<!\p{{L}})(?:{pattern})(?!\p{{L}})")
            .cast("int")
        )

    flag = cell(label).cast("int")
    return examples.withColumns(
        {
            name: F.when(flag > 0, contains_any(words)).otherwise(flag)
            for name, words in seeds.items()
        }
    )


def train_chain(
    examples: DataFrame,
    categories: Sequence[str],
    max_terms: int = 4_096,
    folds: int = 4,
    ridge: float = 0.3,
) -> ClassifierChain:
    """Fit the chain in `categories` order on the output of `sample_labelled_documents`. Labels above 0 are positive.

    Spark selects the `max_terms` terms most indicative of any category, and only their counts are collected
    to the driver. Examples are deduplicated by text. A null label excludes the example from that category
    only, and a category with no examples always predicts a probability of 0.5.
    """
    flags = F.array(
        *(F.max((cell(name).cast("double") > 0).cast("int")) for name in categories)
    )
    deduplicated_df = examples.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(
        flags.alias("flags")
    )
    with scratch_scope(), small_batches(examples.sparkSession):
        staged_df = materialize(deduplicated_df)
        lexicon = _select_terms(staged_df, max_terms)
        table = _encode_examples(staged_df, lexicon).toArrow().sort_by("draw")
    columns, sizes = flatten_lists(table["columns"])
    features = _SparseMatrix(
        np.repeat(np.arange(len(table)), sizes),
        columns,
        flatten_lists(table["values"])[0],
    )
    fold_ids = table["draw"].to_numpy() % folds
    all_labels = to_padded_matrix(table["labels"], len(categories))

    models = {}
    inputs = np.full((len(table), 1), _INTERCEPT_INPUT)
    for name, labels in zip(categories, all_labels.T):
        models[name] = _fit(
            features, inputs, labels, labels >= 0, len(lexicon.terms), ridge
        )
        if len(models) < len(categories):
            oof_predictions = np.zeros(len(table))
            for fold in range(folds):
                fold_features = _reweight_features(
                    features, lexicon, (all_labels > 0).any(axis=1), fold_ids != fold
                )
                weights = _fit(
                    fold_features,
                    inputs,
                    labels,
                    (labels >= 0) & (fold_ids != fold),
                    len(lexicon.terms),
                    ridge,
                )
                oof_predictions = np.where(
                    fold_ids == fold,
                    sigmoid(_margins(fold_features, inputs, weights)),
                    oof_predictions,
                )
            inputs = np.column_stack([inputs, _CHAIN_INPUT * oof_predictions])
    return ClassifierChain(lexicon, models)


def flag_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add per-category `probabilities`, their maximum as `score`, and `toxic` (whether `score` exceeds `threshold`).

    Requires no shuffle and never truncates text. A null or empty text scores the same as a text with no
    lexicon terms. No key is required, duplicate rows are preserved, and existing columns with the output
    names are overwritten.
    """
    scored_df = docs.select(
        wrap_row(docs), chain.probabilities(cell(text)).alias("probabilities")
    )
    score = F.array_max(
        F.array(*(F.col("probabilities")[name] for name in chain.models))
    )
    return unwrap_row(
        scored_df,
        {
            "probabilities": F.col("probabilities"),
            "score": score,
            "toxic": score > threshold,
        },
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Drop the rows flagged by `flag_toxic`, leaving the input columns unchanged."""
    wrapped_df = docs.select(wrap_row(docs), cell(text).alias("text"))
    return (
        flag_toxic(wrapped_df, chain, threshold).filter(~F.col("toxic")).select("row.*")
    )


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every word and stem (a fixed-length byte prefix of a word)."""
    doc_indices = [words.owners]
    hashes = [words.hashes()]
    for size in _STEM_BYTES:
        long_enough = words.lengths >= size
        doc_indices.append(words.owners[long_enough])
        hashes.append(mix64(words.prefixes(size)[long_enough] + GOLDEN_RATIO_64))
    return np.concatenate(doc_indices), (
        np.concatenate(hashes) >> 64 - _TERM_BITS
    ).view(np.int64)


@releasing_memory
def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for chunk in iter_chunks(batch["text"], _COUNT_CHUNK_BYTES):
            doc_indices, terms = _extract_terms(Words(chunk))
            term_doc_keys = np.unique(
                terms << 63 - _TERM_BITS | doc_indices, return_counts=True
            )[0]
            terms, starts, doc_freqs = np.unique(
                term_doc_keys >> 63 - _TERM_BITS, return_index=True, return_counts=True
            )
            toxic_cumsum = sizes_to_offsets(
                is_toxic[term_doc_keys & (1 << 63 - _TERM_BITS) - 1]
            )
            yield pa.record_batch(
                {
                    "term": terms,
                    "holders": doc_freqs,
                    "toxic": toxic_cumsum[starts + doc_freqs] - toxic_cumsum[starts],
                }
            )
            is_toxic = is_toxic[len(chunk) :]


def _select_terms(examples: DataFrame, max_terms: int) -> Lexicon:
    labelled_df = examples.select(
        "text", F.array_contains("flags", 1).eqNullSafe(True).alias("toxic")
    )
    total_toxic, total_clean = map(
        float, labelled_df.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    )
    if not (total_toxic and total_clean):
        return Lexicon(np.zeros(0, np.int64), np.zeros(0))
    partial_counts_df = labelled_df.mapInArrow(
        _count_terms, "term long, holders long, toxic long"
    )
    counts_df = partial_counts_df.groupBy("term").agg(
        F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    )

    z_score = _term_z_score(
        F.col("toxic"), F.col("holders") - F.col("toxic"), total_toxic, total_clean
    )
    discriminative_df = counts_df.filter(
        _is_discriminative(
            F.col("toxic"), F.col("holders") - F.col("toxic"), total_toxic, total_clean
        )
    )
    table = (
        discriminative_df.orderBy(z_score.desc(), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    terms, doc_freqs, toxic = (column.to_numpy() for column in table.columns)
    return Lexicon(
        terms, _term_weights(toxic, doc_freqs - toxic, total_toxic, total_clean)
    )


def _term_z_score(
    toxic: Counts, clean: Counts, total_toxic: float, total_clean: float
) -> Counts:
    """Compute the two-proportion z-score of a term's document frequency in toxic versus clean texts."""
    pooled = (toxic + clean) / (total_toxic + total_clean)
    variance = pooled * (1 - pooled) * (1 / total_toxic + 1 / total_clean)
    return (toxic / total_toxic - clean / total_clean) / (
        variance + _MIN_VARIANCE
    ) ** 0.5


def _is_discriminative(
    toxic: Counts, clean: Counts, total_toxic: float, total_clean: float
) -> Counts:
    is_significant = (
        _term_z_score(toxic, clean, total_toxic, total_clean) >= _LEAST_EVIDENCE
    )
    return is_significant & (toxic / total_toxic >= _LEAST_LIFT * clean / total_clean)


def _term_weights(
    toxic: np.ndarray, clean: np.ndarray, total_toxic: float, total_clean: float
) -> np.ndarray:
    """Compute each term's toxicity weight. Terms that are not discriminative get a weight of 0."""
    if not (total_toxic and total_clean):
        return np.zeros(len(toxic))
    z_scores = _term_z_score(
        toxic, clean, total_toxic, total_clean
    ) * _is_discriminative(toxic, clean, total_toxic, total_clean)
    lift = (toxic + 1) / (clean + 1) * (total_clean / total_toxic)
    return 2 * np.log1p(lift) * z_scores / z_scores.max(initial=_LEAST_EVIDENCE)


def _reweight_features(
    features: _SparseMatrix, lexicon: Lexicon, is_toxic: np.ndarray, used: np.ndarray
) -> _SparseMatrix:
    """Rescale the features with term weights computed only from the examples selected by the `used` mask."""
    class_masks = used & is_toxic, used & ~is_toxic
    doc_freqs = (
        np.bincount(features.columns, mask[features.rows], len(lexicon.terms))
        for mask in class_masks
    )
    scale = (
        _term_weights(*doc_freqs, *map(np.count_nonzero, class_masks))
        / lexicon.emphasis
    )
    return features._replace(values=features.values * scale[features.columns])


def _encode_examples(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns, values = lexicon.encode(batch["text"])
            offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch)))
            encoded = batch.drop_columns("text").append_column(
                "columns", to_list_array(columns.astype(np.int32), offsets)
            )
            yield encoded.append_column("values", to_list_array(values, offsets))

    labels = F.transform("flags", lambda flag: F.coalesce(flag, F.lit(-1)))
    prepared_df = examples.select(
        "text", F.xxhash64("text").alias("draw"), labels.alias("labels")
    )
    return prepared_df.mapInArrow(
        encode_batches,
        "draw long, labels array<int>, columns array<int>, values array<double>",
    )


def _margins(
    features: _SparseMatrix, inputs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    term_margins = np.bincount(
        features.rows, weights[features.columns] * features.values, len(inputs)
    )
    return term_margins + (inputs * weights[-inputs.shape[1] :]).sum(axis=1)


def _fit(
    features: _SparseMatrix,
    inputs: np.ndarray,
    labels: np.ndarray,
    used: np.ndarray,
    terms: int,
    ridge: float,
) -> np.ndarray:
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margin_gradients = np.zeros(len(inputs))
        loss, margin_gradients[used] = logistic_loss(
            _margins(features, inputs, weights)[used], labels[used]
        )
        term_gradients = np.bincount(
            features.columns, margin_gradients[features.rows] * features.values, terms
        )
        return loss, np.append(
            term_gradients, (inputs * margin_gradients[:, None]).sum(axis=0)
        )

    return fit_weights(objective, terms + inputs.shape[1], ridge)

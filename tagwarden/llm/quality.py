"""Score document quality from pairwise preferences using the Bradley-Terry model.

A document's strength is a weighted sum of features computed over its full text. The log-odds that one
document is preferred to another equal the difference in their strengths, so the weights are fitted with
a logistic loss on feature differences. Strengths have no natural zero, so the pass threshold is set at
a quantile of the corpus.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tagwarden.functions.text import cell
from tagwarden.llm.arrays import to_padded_matrix, segment_ids, matrix_to_list_array
from tagwarden.llm.frames import hash_sample
from tagwarden.llm.logistic import fit_weights, logistic_loss
from tagwarden.llm.words import Words, iter_chunks, utf8_bytes
from tagwarden.sources.scratch import materialize

# Bytes are counted per class, with one additional class for all other bytes.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\t\n\r",
    *string.punctuation,
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (index for index, chars in enumerate(_BYTE_CLASSES) if chr(code) in chars),
            len(_BYTE_CLASSES),
        )
        for code in range(256)
    ]
)
_REPETITION_NGRAM_SIZES = (1, 2, 5)
_NUM_FEATURES = len(_BYTE_CLASSES) + 1 + len(_REPETITION_NGRAM_SIZES) + 3

# Quantiles are accurate to one strength bin. Clipping bounds the histogram size regardless of the weights.
_BINS_PER_UNIT, _LARGEST_STRENGTH = 64, 512
_QUANTILE_STEPS = 10_000


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return features per text: byte class frequencies, word and n-gram repetition, word length and text length."""
    text_bytes, offsets = utf8_bytes(texts)
    sizes = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES) + 1
    counts = np.bincount(
        segment_ids(sizes) * num_classes + _CLASS_OF_BYTE[text_bytes],
        minlength=len(texts) * num_classes,
    )
    words = Words(texts)
    word_counts = np.maximum(words.counts, 1)

    def mean_per_word(
        text_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / word_counts

    def repetition_rate(ngram_size: int) -> np.ndarray:
        hashes, ngram_counts = words.shingles(ngram_size)
        sorted_keys = np.sort(
            segment_ids(ngram_counts) << 40 | (hashes >> 24).view(np.int64)
        )
        return mean_per_word(sorted_keys[1:][np.diff(sorted_keys) == 0] >> 40)

    adjacent_repeats = mean_per_word(
        words.owners[1:][(np.diff(words.hashes()) == 0) & (np.diff(words.owners) == 0)]
    )
    log_lengths = (
        np.log1p(mean_per_word(words.owners, words.lengths)) / 4,
        np.log1p(words.counts) / 10,
    )
    byte_features = np.sqrt(
        counts.reshape(-1, num_classes) / np.maximum(sizes, 1)[:, None]
    )
    return np.column_stack(
        [
            byte_features,
            *map(repetition_rate, _REPETITION_NGRAM_SIZES),
            adjacent_repeats,
            *log_lengths,
        ]
    )


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model over the `text_statistics` features."""

    weights: np.ndarray

    def strength(self, text: Column) -> Column:
        """Return the text's strength in log-odds. Null and empty texts have strength 0."""

        def compute_strengths(texts: pa.Array) -> pa.Array:
            return pa.array((_statistics_in_chunks(texts) * self.weights).sum(axis=1))

        return F.arrow_udf(compute_strengths, DoubleType())(text)


def preferences_from_grades(
    grades: DataFrame,
    key_col: str = "doc_id",
    grade_col: str = "quality",
    most: int = 50_000,
    num_rounds: int = 8,
) -> DataFrame:
    """Sample up to `most` (`winner`, `loser`) document pairs with different grades, skipping null grades and keys.

    Each of `num_rounds` rounds hashes documents into small buckets and pairs each bucket's highest and lowest grade.
    """
    graded = grades.select(
        cell(key_col).alias("id"), cell(grade_col).alias("grade")
    ).dropna()
    num_buckets = max(1, min(most // num_rounds, graded.count() // 4))
    replicated = graded.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(min(num_rounds, most))))
    )
    row_hash = F.xxhash64("id", "draw")
    sort_key = F.struct("grade", row_hash.alias("luck"), "id")
    extremes = replicated.groupBy("draw", F.pmod(row_hash, F.lit(num_buckets))).agg(
        F.max(sort_key).alias("best"), F.min(sort_key).alias("worst")
    )
    valid_pairs = extremes.filter(F.col("best.grade") > F.col("worst.grade"))
    return valid_pairs.select(
        F.col("best.id").alias("winner"), F.col("worst.id").alias("loser")
    )


def train_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 50_000,
    l2_penalty: float = 1e-5,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> Ranker:
    """Fit a ranker on a hash sample of at most `max_pairs` distinct (`winner`, `loser`) key pairs.

    Pairs with a null or unmatched key are skipped. Documents are deduplicated by key. If no pairs remain,
    all weights are 0 and every document has the same strength.
    """
    distinct_pairs = (
        preferences.select("winner", "loser")
        .dropna()
        .distinct()
        .select(F.struct("winner", "loser").alias("pair"))
    )
    pairs = materialize(
        hash_sample(materialize(distinct_pairs), "pair", max_pairs).select("pair.*")
    )
    doc_ids = pairs.select(F.explode(F.array("winner", "loser")).alias("id"))
    texts = docs.select(cell(key_col).alias("id"), cell(text_col).alias("text")).join(
        F.broadcast(doc_ids), "id", "left_semi"
    )

    def extract_features(batch: pa.Array) -> pa.Array:
        return matrix_to_list_array(_statistics_in_chunks(batch))

    features_df = texts.select(
        "id",
        F.arrow_udf(extract_features, ArrayType(DoubleType()))("text").alias(
            "statistics"
        ),
    )
    feature_table = (
        features_df.groupBy("id").agg(F.max("statistics").alias("statistics")).toArrow()
    )
    features = to_padded_matrix(feature_table["statistics"], _NUM_FEATURES)
    row_by_id = {
        doc_id: row for row, doc_id in enumerate(feature_table["id"].to_pylist())
    }
    rows = [
        [row_by_id[doc_id] for doc_id in pair]
        for pair in sorted(pairs.collect())
        if row_by_id.keys() >= set(pair)
    ]
    winners, losers = np.array(rows, np.int64).reshape(-1, 2).T
    differences = features[winners] - features[losers]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_gradients = logistic_loss(
            np.einsum("pf,f->p", differences, weights), 1.0
        )
        return loss, np.einsum("pf,p->f", differences, logit_gradients)

    return Ranker(fit_weights(objective, _NUM_FEATURES, l2_penalty * len(differences)))


def score_quality(
    docs: DataFrame,
    ranker: Ranker,
    drop: float | DataFrame,
    pass_score: float = 0.5,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's key, `strength`, `score` (0 to 1) and `passed` (whether the score is at least `pass_score`).

    The threshold is a quantile of all strengths. `drop` is either the fraction of rows that should fail, or
    a DataFrame of keys with a boolean `good` label, in which case the quantile with the best accuracy is used.
    The score is the win probability against a fixed baseline, calibrated to equal `pass_score` at the threshold.

    Rows tied at the threshold all pass. Null text is scored as empty. Every row is scored, including those
    with null or duplicate keys. Other columns are ignored, and empty input returns an empty result.
    """
    strengths = materialize(
        docs.select(
            cell(key_col).alias("id"), ranker.strength(cell(text_col)).alias("strength")
        )
    )
    clipped = F.least(
        F.greatest("strength", F.lit(-_LARGEST_STRENGTH)), F.lit(_LARGEST_STRENGTH)
    )
    binned = strengths.select("id", F.floor(clipped * _BINS_PER_UNIT).alias("bin"))
    quantile_fn = _quantile_function(binned)
    if isinstance(drop, DataFrame):
        labels = drop.select(cell(key_col).alias("id"), "good").dropna().distinct()
        threshold = _select_best_threshold(
            quantile_fn(np.linspace(0, 1, _QUANTILE_STEPS + 1)),
            binned.join(labels, "id"),
        )
    else:
        threshold = quantile_fn(np.array([drop]))[0]

    baseline = float(threshold) / _BINS_PER_UNIT - math.log(
        pass_score / (1 - pass_score)
    )
    scored = strengths.withColumn(
        "score", 1 / (1 + F.exp(baseline - F.col("strength")))
    )
    return scored.select(
        F.col("id").alias(key_col),
        "strength",
        "score",
        (F.col("score") >= pass_score).alias("passed"),
    )


def _statistics_in_chunks(texts: pa.Array) -> np.ndarray:
    return np.vstack([text_statistics(chunk) for chunk in iter_chunks(texts)])


def _histogram(binned: DataFrame, *counts: Column) -> np.ndarray:
    return (
        np.array(sorted(binned.groupBy("bin").agg(*counts).collect()), np.int64)
        .reshape(-1, 1 + len(counts))
        .T
    )


def _quantile_function(binned: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping maximum drop fractions to the highest thresholds, midway between non-empty bins."""
    bins, counts = _histogram(binned, F.count("*"))
    thresholds = (
        np.concatenate([bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 2])
        if len(bins)
        else np.zeros(1)
    )
    return lambda fractions: thresholds[
        np.searchsorted(np.cumsum(counts), fractions * counts.sum(), side="right")
    ]


def _select_best_threshold(thresholds: np.ndarray, labelled: DataFrame) -> float:
    bins, good_counts, bad_counts = _histogram(
        labelled, F.count_if("good"), F.count_if(~F.col("good"))
    )
    if not bad_counts.any():
        return thresholds[0]
    error_deltas = np.append(0, np.cumsum(good_counts - bad_counts))[
        np.searchsorted(bins, thresholds)
    ]
    best_thresholds = thresholds[error_deltas == error_deltas.min()]
    return best_thresholds[
        np.abs(
            best_thresholds - (best_thresholds[0] + best_thresholds[-1]) / 2
        ).argmin()
    ]

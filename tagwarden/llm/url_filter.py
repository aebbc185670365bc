"""Classify URLs with explicit rules and fall back to a trained model, using only DataFrame functions.

The model is a logistic regression on hashed character n-grams of the host and the path.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwarden.functions.text import cell
from tagwarden.llm.frames import let, unwrap_row, wrap_row
from tagwarden.llm.logistic import fit_weights
from tagwarden.sources.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, limited to paths starting with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?` or `#`, lowercasing ASCII only. Empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?` or `#`. Empty if the URL has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: tuple[float, ...]
    gram_sizes: tuple[int, ...]

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        features = _extract_ngram_features(
            host, path, self.gram_sizes, len(self.weights) - 1
        )
        return _sigmoid(_margin(features, self.weights))


def train_url_model(
    training_df: DataFrame,
    gram_sizes: Sequence[int] = (3, 4, 5),
    num_buckets: int = 1 << 14,
    l2_penalty: float = 0.05,
    max_iter: int = 20,
) -> UrlModel:
    """Train the model on all rows of a DataFrame with `url` and boolean `blocked` columns, skipping null labels.

    Spark computes the loss and gradient, so each iteration collects only per-bucket sums to the driver.
    With no training data, the model predicts 0.5 for every URL and blocks nothing at the default threshold.
    """
    url = F.col("url")
    label = F.col("blocked").cast("int").alias("label")
    features = _extract_ngram_features(
        extract_host(url), extract_path(url), gram_sizes, num_buckets
    ).alias("features")
    margin = F.col("margin")
    loss = (
        F.greatest(margin, F.lit(0.0))
        + F.log1p(F.exp(-F.abs(margin)))
        - F.col("label") * margin
    )
    gradient_term = (_sigmoid(margin) - F.col("label")) * F.col("value")

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scored_df = features_df.withColumn(
            "margin", _margin(F.col("features"), weights.tolist())
        )
        exploded_df = scored_df.select("label", "margin", F.inline("features"))
        losses = np.zeros(len(weights))
        gradient = np.zeros(len(weights))
        for bucket, *sums in (
            exploded_df.groupBy("bucket")
            .agg(F.sum(loss), F.sum(gradient_term))
            .collect()
        ):
            losses[bucket], gradient[bucket] = sums
        # The intercept feature occurs exactly once per example, so its bucket holds the total loss.
        return losses[num_buckets], gradient

    with scratch_scope():
        features_df = materialize(
            training_df.filter(F.col("blocked").isNotNull()).select(label, features)
        )
        return UrlModel(
            tuple(
                fit_weights(
                    objective, num_buckets + 1, l2_penalty, max_iter, 1e-3
                ).tolist()
            ),
            tuple(gram_sizes),
        )


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_probability` to every row, without a shuffle.

    The longest matching rule sets the verdict, with ties going to the first one listed. If no rule matches,
    `rule` is null and the URL is blocked when its probability exceeds the threshold. A URL that is null or
    has no `://` is classified with an empty host and path. URLs are never truncated, duplicate rows are
    preserved, and input columns with the same names as the added columns are overwritten.
    """
    parsed_df = df.select(
        wrap_row(df),
        extract_host(cell(url_col)).alias("host"),
        extract_path(cell(url_col)).alias("path"),
    )
    host, path = F.col("host"), F.col("path")

    def match_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), host).endswith(
            f".{rule.host}"
        ) & path.startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    matched_rule = F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<name string, verdict string>"),
    )
    scored_df = parsed_df.withColumns(
        {"rule": matched_rule, "probability": model.block_probability(host, path)}
    )
    model_verdict = F.when(F.col("probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict_cols = {
        "rule": F.col("rule.name"),
        "verdict": F.coalesce("rule.verdict", model_verdict),
    }
    return unwrap_row(
        scored_df,
        {
            "host": host,
            "path": path,
            **verdict_cols,
            "block_probability": F.col("probability"),
        },
    )


def _extract_ngram_features(
    host: Column, path: Column, gram_sizes: Sequence[int], num_buckets: int
) -> Column:
    """Return the `bucket` and `value` of every n-gram. Host and path each have unit norm, so neither dominates."""

    def build_feature(bucket: Column, value: Column) -> Column:
        return F.struct(bucket.cast("int").alias("bucket"), value.alias("value"))

    def encode_field(field: str, text: Column) -> Column:
        def hash_ngrams(chars: Column, size: int) -> Column:
            def hash_ngram_at(_: Column, index: Column) -> Column:
                # `slice` would copy the whole array for every n-gram.
                ngram = (F.get(chars, index + offset) for offset in range(size))
                bucket = F.pmod(F.xxhash64(F.lit(field), *ngram), F.lit(num_buckets))
                return build_feature(
                    bucket, F.pow(F.size(chars) * len(gram_sizes), -0.5)
                )

            return F.transform(chars, hash_ngram_at)

        # Normalize numbers to "0" because the specific digits carry no signal about the page.
        padded_text = F.concat(
            F.lit("^"), F.regexp_replace(F.lower(text), "[0-9]+", "0"), F.lit("$")
        )
        return let(
            F.split(padded_text, ""),
            lambda chars: F.concat(*(hash_ngrams(chars, size) for size in gram_sizes)),
        )

    return F.concat(
        encode_field("host", host),
        encode_field("path", path),
        F.array(build_feature(F.lit(num_buckets), F.lit(1.0))),
    )


def _margin(features: Column, weights: Sequence[float]) -> Column:
    # Pass the weights as one string so they reach the JVM in a single call and are constant-folded into an array.
    weights_array = F.split(
        F.lit(" ".join(f"{weight:.7g}" for weight in weights)), " "
    ).cast("array<double>")

    def weighted_sum(coefficients: Column) -> Column:
        return F.aggregate(
            features,
            F.lit(0.0),
            lambda acc, x: acc + coefficients[x["bucket"]] * x["value"],
        )

    return let(weights_array, weighted_sum)


def _sigmoid(margin: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(margin / 2)

"""Models trained on past review decisions and verdicts. Each is a table of counts, fitted in one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwarden.functions.similarity import similarity
from tagwarden.operators.history import RECORD_CHECK
from tagwarden.operators.joins import LookupTable
from tagwarden.operators.ordering import keep_first, with_previous_value
from tagwarden.operators.run_reports import CHECK_KEY_COLUMNS, is_decided

# Number of examples at which a group's observed rate has the same weight as its parent group's estimate.
_PRIOR_WEIGHT = 20
_DEFAULT_THRESHOLD = 80
_TIMESTAMP_COLUMN = "validation_timestamp"


def fit_rates(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight_col: str | None = None,
) -> DataFrame:
    """Fit a rate model by counting examples and positive labels for every prefix (`path`) of the features.

    Order the features from the most predictive to the most specific. `weight_col` optionally names a column
    with the number of examples each row represents. See `predict_rates`.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    leaf_counts = examples.groupBy(_path(features).alias("leaf")).agg(
        F.sum(weight).alias("examples"),
        F.sum(F.when(label, weight).otherwise(0)).alias("positives"),
    )
    prefixes = F.array(
        *(F.slice("leaf", 1, depth) for depth in range(len(features) + 1))
    )
    grouped_by_path = leaf_counts.withColumn("path", F.explode(prefixes)).groupBy(
        "path"
    )
    return grouped_by_path.agg(
        F.sum("examples").alias("examples"), F.sum("positives").alias("positives")
    )


def predict_rates(
    df: DataFrame, features: Sequence[Column], model: DataFrame
) -> DataFrame:
    """Add the `probability` of a positive label, using a model from `fit_rates`.

    Applies hierarchical smoothing: starting from a prior of 0.5, each feature narrows the group and
    moves the estimate toward that group's observed rate, weighted by its example count. Rare and
    unseen feature combinations therefore back off to their parent groups.
    """
    group_counts = model.select(F.xxhash64("path"), "examples", "positives").toDF(
        "_group", "_examples", "_positives"
    )
    count_lookup = LookupTable.of(group_counts)
    scored = df.withColumns({"_leaf": _path(features), "probability": F.lit(0.5)})
    prior_positives = _PRIOR_WEIGHT * F.col("probability")
    posterior = (F.zeroifnull("_positives") + prior_positives) / (
        F.zeroifnull("_examples") + _PRIOR_WEIGHT
    )
    for depth in range(len(features) + 1):
        scored = count_lookup.attach(
            scored.withColumn("_group", F.xxhash64(F.slice("_leaf", 1, depth))),
            ["_group"],
        )
        scored = scored.withColumn("probability", posterior).drop(*group_counts.columns)
    return scored.drop("_leaf")


def learn_match_thresholds(reviews: DataFrame) -> DataFrame:
    """Find each rule's highest similarity threshold (0 to 101) that misclassifies the fewest review decisions."""
    decisions = _scored_decisions(
        reviews.dropna(subset=["rule_code", "bad_value", "proposed_value"])
    )
    histogram = decisions.groupBy("rule_code", "score", "accepted").agg(
        F.sum("count").alias("count")
    )
    meets_threshold = F.col("score") >= F.col("threshold")
    accepted = F.col("accepted")
    threshold_errors = (
        histogram.withColumn(
            "threshold", F.explode(F.sequence(F.lit(0), F.lit(101)).cast("array<long>"))
        )
        .groupBy("rule_code", "threshold")
        .agg(
            F.sum("count").alias("reviews"),
            F.sum(
                F.when(meets_threshold & ~accepted, F.col("count")).otherwise(0)
            ).alias("wrong_repairs"),
            F.sum(
                F.when(~meets_threshold & accepted, F.col("count")).otherwise(0)
            ).alias("missed_repairs"),
        )
    )
    return keep_first(
        threshold_errors,
        ["rule_code"],
        [F.col("wrong_repairs") + F.col("missed_repairs"), F.desc("threshold")],
    )


def fit_repair_acceptance(reviews: DataFrame) -> DataFrame:
    """Fit a model of data stewards' decisions from the rule and the similarity of the bad and proposed values."""
    return fit_rates(
        _scored_decisions(reviews), _suggestion_features(), F.col("accepted"), "count"
    )


def predict_repair_acceptance(suggestions: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `probability` that a steward accepts `proposed_value` for `bad_value` under `rule_code`."""
    return predict_rates(_with_score(suggestions), _suggestion_features(), model).drop(
        "score"
    )


def observations(results: DataFrame) -> DataFrame:
    """Return one row per record, rule and timestamp across all runs, with a `failed` label and history features.

    The features are `failed_last` and the counts of earlier observations (`seen`) and `failures`. Duplicate and retried
    verdicts with one timestamp form a single observation, which fails if any of them does. Null timestamps sort first.
    """

    def aggregate_by_timestamp(verdicts: DataFrame) -> DataFrame:
        return verdicts.groupBy(*RECORD_CHECK, _TIMESTAMP_COLUMN).agg(
            F.bool_or(~F.col("is_valid")).alias("failed")
        )

    verdicts = results.filter(is_decided()).select(
        *RECORD_CHECK, _TIMESTAMP_COLUMN, "is_valid"
    )
    running_counts = {"seen": F.lit(1), "failures": F.col("failed").cast("int")}
    return with_previous_value(
        verdicts,
        "failed_last",
        F.col("failed"),
        [_TIMESTAMP_COLUMN],
        RECORD_CHECK,
        aggregate_by_timestamp,
        running_counts,
    )


def fit_record_failures(history: DataFrame) -> DataFrame:
    """Fit a model that predicts failure for each row of `observations` from the observations before it."""
    return fit_rates(history, _record_features(), F.col("failed"))


def predict_record_failures(
    records: DataFrame, history: DataFrame, model: DataFrame
) -> DataFrame:
    """Predict the `probability` that each record fails its next check. `records` must be unique per record and rule."""
    history_stats = history.groupBy(*RECORD_CHECK).agg(
        F.max_by("failed", "seen").alias("failed_last"),
        F.count("*").alias("seen"),
        F.count_if("failed").alias("failures"),
    )
    with_history = records.join(history_stats, list(RECORD_CHECK), "left").fillna(
        {"seen": 0, "failures": 0}
    )
    return predict_rates(with_history, _record_features(), model).select(
        *RECORD_CHECK, "probability"
    )


def _path(features: Sequence[Column]) -> Column:
    return F.array(
        *(F.coalesce(feature.cast("string"), F.lit("(null)")) for feature in features)
    )


def _with_score(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn(
        "score", similarity(F.col("bad_value"), F.col("proposed_value"))
    )


def _scored_decisions(reviews: DataFrame) -> DataFrame:
    """Return each distinct decision with its `count` and `score`. Grouping first avoids rescoring duplicate reviews."""
    decided = reviews.dropna(subset="accepted")
    return _with_score(
        decided.groupBy("rule_code", "bad_value", "proposed_value", "accepted").count()
    )


def _suggestion_features() -> list[Column]:
    score = F.col("score")
    same_initial = F.lower(F.left("bad_value", F.lit(1))) == F.lower(
        F.left("proposed_value", F.lit(1))
    )
    score_bin_and_initial = F.struct(F.floor(score / 5), same_initial)
    return [
        score >= _DEFAULT_THRESHOLD,
        F.floor(score / 10),
        F.col("rule_code"),
        score_bin_and_initial,
    ]


def _record_features() -> list[Column]:
    failure_rate_bin = F.ceil(F.try_divide(4 * F.col("failures"), "seen"))
    observation_count_bin = F.floor(F.log2(F.col("seen") + 1))
    return [
        F.col("failed_last"),
        failure_rate_bin,
        observation_count_bin,
        F.concat_ws(".", *CHECK_KEY_COLUMNS),
    ]

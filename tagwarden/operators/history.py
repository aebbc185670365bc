"""Analyses across all stored validation runs. Each one pre-aggregates hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwarden.functions.times import time_literal
from tagwarden.operators.joins import LookupTable
from tagwarden.operators.ordering import (
    BLOCK,
    top_n_per_group,
    keep_first,
    with_previous_value,
    reduce_groups,
)
from tagwarden.operators.rules import ACTIVE
from tagwarden.operators.run_reports import (
    CHECK_KEY_COLUMNS,
    is_decided,
    is_failure,
    is_verdict,
)
from tagwarden.session import (
    limit_rows_per_task,
    get_hot_key_threshold,
    get_shuffle_partitions,
)
from tagwarden.sources.config_rows import create_config_df
from tagwarden.sources.scratch import materialize

RECORD_CHECK = (*CHECK_KEY_COLUMNS, "record_id")

_RECORD_KEY = (BLOCK, "record_id", "table_name")

# Blocks are hash-partitioned, so several are needed per task to balance the load.
_BLOCKS_PER_TASK = 10

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def newest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest verdict per record and rule. Ties go to the highest `validation_id`, then false, then true."""
    order_by = [
        F.desc_nulls_last("validation_timestamp"),
        F.desc("validation_id"),
        F.asc_nulls_last("is_valid"),
    ]
    return keep_first(verdicts, RECORD_CHECK, order_by)


def quality_trend(results: DataFrame) -> DataFrame:
    """Compute each rule's success percentage per day, for its previous day with verdicts, and over a rolling week."""
    daily_counts = _per_day(
        results,
        F.count("*").alias("total_records"),
        F.count_if("is_valid").alias("valid_count"),
    )
    daily_window = Window.partitionBy(*CHECK_KEY_COLUMNS).orderBy(
        F.unix_date("run_date")
    )
    weekly_window = daily_window.rangeBetween(-6, 0)
    success_percentage = 100 * F.col("valid_count") / F.col("total_records")
    return daily_counts.withColumns(
        {
            "success_percentage": success_percentage,
            "previous_percentage": F.lag(success_percentage).over(daily_window),
            "week_percentage": 100
            * F.sum("valid_count").over(weekly_window)
            / F.sum("total_records").over(weekly_window),
        }
    )


def failure_rate_anomalies(
    results: DataFrame, min_z_score: float = 3.0, min_ratio: float = 1.5
) -> DataFrame:
    """Compare each rule's daily failure rate with its smoothed rate over all earlier days.

    A day is an anomaly if the increase is both statistically significant (`min_z_score`) and large (`min_ratio`).
    """
    decided = results.filter(is_decided())
    daily_counts = _per_day(
        decided,
        F.count("*").alias("checks"),
        F.count_if(~F.col("is_valid")).alias("failures"),
    )
    baseline_window = (
        Window.partitionBy(*CHECK_KEY_COLUMNS)
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    failure_rate = F.col("failure_rate")
    expected_rate = F.col("expected_rate")
    return (
        daily_counts.withColumn("failure_rate", F.col("failures") / F.col("checks"))
        .withColumn(
            "expected_rate",
            (F.sum("failures").over(baseline_window) + 1)
            / (F.sum("checks").over(baseline_window) + 2),
        )
        .withColumn(
            "z_score",
            (failure_rate - expected_rate)
            / F.sqrt(expected_rate * (1 - expected_rate) / F.col("checks")),
        )
        .withColumn(
            "anomaly",
            (
                (F.col("z_score") > min_z_score)
                & (failure_rate > min_ratio * expected_rate)
            ).eqNullSafe(True),
        )
        .drop("failures")
    )


def quality_rollup(results: DataFrame) -> DataFrame:
    """Compute exact total and failing counts of checks and distinct records per rule, column, table and overall.

    A single shuffle co-locates each record's verdicts. The record is then counted for its column and its table
    under only one of its rules, so that every higher rollup level is a simple sum over the rules.
    """
    scope = F.col("scope")

    def select_scope_metric(name: str) -> Column:
        # A record belongs to one table, so the overall totals are the sums of the table totals.
        rule_or_column_metric = F.when(scope == "rule", F.col(f"rule_{name}")).when(
            scope == "column", F.col(f"column_{name}")
        )
        return rule_or_column_metric.otherwise(F.col(f"table_{name}")).alias(name)

    verdicts = results.filter(is_verdict()).select(
        "record_id", *CHECK_KEY_COLUMNS, is_failure().alias("failed")
    )
    row_count, shuffle_key = _count_and_shuffle_key(results, ["table_name"])
    with limit_rows_per_task(results.sparkSession, row_count):
        counts = reduce_groups(verdicts, _RECORD_KEY, _record_counts, shuffle_key).drop(
            BLOCK, "record_id"
        )
        rule_totals = counts.groupBy(*CHECK_KEY_COLUMNS).agg(
            *(
                F.sum(name).alias(name)
                for name in counts.drop(*CHECK_KEY_COLUMNS).columns
            )
        )
        scoped_counts = rule_totals.withColumn(
            "scope", F.explode(F.lit(["rule", "column", "table", "all"]))
        ).select(
            "scope",
            F.when(scope != "all", F.col("table_name")).alias("table_name"),
            F.when(scope.isin("rule", "column"), F.col("column_name")).alias(
                "column_name"
            ),
            F.when(scope == "rule", F.col("rule_code")).alias("rule_code"),
            "checks",
            "failed_checks",
            select_scope_metric("records"),
            select_scope_metric("failing_records"),
        )
        zero_totals = create_config_df(
            results.sparkSession,
            [("all", None, None, None, 0, 0, 0, 0)],
            scoped_counts.schema,
        )
        sums = (
            F.sum(name).alias(name)
            for name in ("checks", "failed_checks", "records", "failing_records")
        )
        return materialize(
            scoped_counts.unionByName(zero_totals)
            .groupBy("scope", *CHECK_KEY_COLUMNS)
            .agg(*sums)
        )


def verdict_changes(results: DataFrame) -> DataFrame:
    """Return records whose state (invalid, valid, unknown or absent) differs between a rule's two latest runs."""
    verdicts = results.filter(is_verdict())
    runs = verdicts.groupBy(*CHECK_KEY_COLUMNS, "validation_id").agg(
        F.max("validation_timestamp").alias("last_at")
    )
    latest_runs = top_n_per_group(
        runs,
        CHECK_KEY_COLUMNS,
        [F.desc_nulls_last("last_at"), F.desc("validation_id")],
        count=2,
    )
    run_pairs = latest_runs.groupBy(*CHECK_KEY_COLUMNS).agg(
        F.max_by("validation_id", "position").alias("previous_run"),
        F.min_by("validation_id", "position").alias("current_run"),
    )
    run_pairs = run_pairs.filter(F.col("previous_run") != F.col("current_run"))
    run_lookup = LookupTable.of(
        run_pairs.withColumn(
            "validation_id", F.explode(F.array("previous_run", "current_run"))
        )
    )

    def aggregate_state(run_col: str) -> Column:
        in_run = F.col("validation_id") == F.col(run_col)
        is_valid = F.col("is_valid")
        decided_state = F.when(F.bool_or(in_run & ~is_valid), "invalid").when(
            F.bool_or(in_run & is_valid), "valid"
        )
        return decided_state.when(F.bool_or(in_run), "unknown").otherwise("absent")

    return (
        run_lookup.attach(verdicts, [*CHECK_KEY_COLUMNS, "validation_id"], "inner")
        .groupBy(*RECORD_CHECK, "previous_run", "current_run")
        .agg(
            aggregate_state("previous_run").alias("previous_state"),
            aggregate_state("current_run").alias("current_state"),
        )
        .filter(F.col("previous_state") != F.col("current_state"))
    )


def failure_episodes(results: DataFrame) -> DataFrame:
    """Return each streak of consecutive failures per record and rule, with the timestamp of the pass that ended it."""
    failed = F.col("failed")
    timestamp = F.col("validation_timestamp")
    key_cols = (BLOCK, *RECORD_CHECK)

    def aggregate_by_timestamp(verdicts: DataFrame) -> DataFrame:
        return verdicts.groupBy(*key_cols, timestamp).agg(
            F.bool_or(~F.col("is_valid")).alias("failed")
        )

    dated_verdicts = results.filter(is_decided() & timestamp.isNotNull()).select(
        "record_id", *CHECK_KEY_COLUMNS, timestamp, "is_valid"
    )
    episode_aggs = (
        F.min(timestamp).alias("first_failed_at"),
        F.max(timestamp).alias("last_failed_at"),
        F.count("*").alias("observations"),
    )
    row_count, shuffle_key = _count_and_shuffle_key(results, CHECK_KEY_COLUMNS)
    with limit_rows_per_task(results.sparkSession, row_count):
        # Failures belong to the same episode if they share the timestamp of the next pass.
        with_fixed_at = with_previous_value(
            dated_verdicts,
            "fixed_at",
            F.when(~failed, timestamp),
            [timestamp.desc()],
            key_cols,
            aggregate_by_timestamp,
            block=shuffle_key,
        )
        episodes = materialize(
            with_fixed_at.filter(failed)
            .groupBy(*key_cols, "fixed_at")
            .agg(*episode_aggs)
        )
    return episodes.select(
        *RECORD_CHECK, "first_failed_at", "last_failed_at", "observations", "fixed_at"
    )


def rule_cofailures(results: DataFrame) -> DataFrame:
    """Return pairs of a table's checks that fail on the same record in the same run, with their Jaccard overlap.

    The set of failed checks per record and run is bounded by the number of checks on the table. Identical
    sets are aggregated first, so pairs are generated per distinct set rather than per record.
    """
    failed_checks = F.sort_array(
        F.collect_set(F.concat_ws(":", "column_name", "rule_code"))
    ).alias("checks")
    failure_sets = (
        results.filter(is_failure())
        .groupBy("table_name", "validation_id", "record_id")
        .agg(failed_checks)
    )
    cofailure_counts = materialize(
        failure_sets.groupBy("table_name", "checks")
        .count()
        .withColumn("check_a", F.explode("checks"))
        .withColumn(
            "check_b",
            F.explode(F.filter("checks", lambda check: check >= F.col("check_a"))),
        )
        .groupBy("table_name", "check_a", "check_b")
        .agg(F.sum("count").alias("both_failed"))
    )

    # A check paired with itself gives its total failure count.
    check_totals = cofailure_counts.filter(F.col("check_a") == F.col("check_b")).drop(
        "check_b"
    )
    pairs = cofailure_counts.filter(F.col("check_a") < F.col("check_b"))
    for side in "ab":
        pairs = pairs.join(
            check_totals.toDF("table_name", f"check_{side}", f"{side}_failed"),
            ["table_name", f"check_{side}"],
        )
    jaccard = F.col("both_failed") / (
        F.col("a_failed") + F.col("b_failed") - F.col("both_failed")
    )
    return pairs.select(
        *cofailure_counts.columns, "a_failed", "b_failed", jaccard.alias("overlap")
    )


def stale_bindings(
    bindings: DataFrame, results: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Classify each active binding as fresh, stale (no verdict in the last `days` days) or never (no dated verdict)."""
    normalized_names = F.upper("table_name").alias("table_name"), F.upper(
        "column_name"
    ).alias("column_name")
    timestamp = F.col("validation_timestamp")
    run_timestamps = results.groupBy(*CHECK_KEY_COLUMNS, "validation_id").agg(
        F.max(F.when(is_verdict(), timestamp)).alias("verdict_at"),
        F.max(F.when(~is_verdict(), timestamp)).alias("error_at"),
    )
    history = run_timestamps.groupBy(*normalized_names, "rule_code").agg(
        F.count_distinct("validation_id").alias("runs"),
        F.max("verdict_at").alias("last_verdict_at"),
        F.max("error_at").alias("last_error_at"),
    )
    is_fresh = F.col("last_verdict_at") >= time_literal(as_of - timedelta(days=days))
    state = (
        F.when(is_fresh, "fresh")
        .when(~is_fresh, "stale")
        .otherwise("never")
        .alias("state")
    )
    active_bindings = bindings.filter(F.col("status") == ACTIVE).join(
        history, list(CHECK_KEY_COLUMNS), "left"
    )
    run_count = F.zeroifnull("runs").alias("runs")
    return active_bindings.select(
        "object_schema",
        *CHECK_KEY_COLUMNS,
        run_count,
        "last_verdict_at",
        "last_error_at",
        state,
    )


def approx_failing_records(results: DataFrame) -> DataFrame:
    """Estimate the distinct records ever checked and ever failed per table and rule, using HyperLogLog."""

    def estimate_distinct(record_id: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(record_id, _SKETCH_BITS))

    return (
        results.filter(is_verdict())
        .groupBy("table_name", "rule_code")
        .agg(
            F.count("*").alias("checks"),
            estimate_distinct(F.col("record_id")).alias("approx_records"),
            estimate_distinct(F.when(is_failure(), F.col("record_id"))).alias(
                "approx_failing_records"
            ),
        )
    )


def sample_invalid_records(results: DataFrame, per_rule: int, seed: int) -> DataFrame:
    """Sample each rule's distinct failing records uniformly. Sampling by hash is deterministic for a given seed."""
    failing_records = results.filter(is_failure()).select(*RECORD_CHECK).distinct()
    failing_counts = failing_records.groupBy(*CHECK_KEY_COLUMNS).agg(
        F.count("*").alias("failing_records")
    )
    sampled = top_n_per_group(
        failing_records,
        CHECK_KEY_COLUMNS,
        [F.xxhash64(F.lit(seed), *RECORD_CHECK), "record_id"],
        per_rule,
    )
    return sampled.join(failing_counts, list(CHECK_KEY_COLUMNS)).select(
        *CHECK_KEY_COLUMNS, "failing_records", "record_id"
    )


def _record_counts(verdicts: DataFrame) -> DataFrame:
    """Count checks per record and rule, and add 0/1 flags that sum to distinct records per rule, column and table.

    Within a column or table, a record is counted under its first rule, and as failing under the first rule it failed.
    """
    counts = verdicts.groupBy(BLOCK, *RECORD_CHECK)
    counts = counts.agg(
        F.count("*").alias("checks"), F.count_if("failed").alias("failed_checks")
    )
    has_failures = F.col("failed_checks") > 0
    table_window = Window.partitionBy(*_RECORD_KEY).orderBy("column_name", "rule_code")
    column_window = Window.partitionBy(*_RECORD_KEY, "column_name").orderBy("rule_code")
    flags = {"rule_records": F.lit(True), "rule_failing_records": has_failures}
    for scope, window in (("table", table_window), ("column", column_window)):
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        flags[f"{scope}_records"] = F.row_number().over(cumulative_window) == 1
        flags[f"{scope}_failing_records"] = has_failures & (
            F.count_if(has_failures).over(cumulative_window) == 1
        )
    return counts.withColumns({name: flag.cast("int") for name, flag in flags.items()})


def _count_and_shuffle_key(
    results: DataFrame, group_cols: Sequence[str]
) -> tuple[int, Column]:
    """Return the row count and a shuffle key that hashes `group_cols` and a prefix of the record id.

    A run stores its verdicts in the order of the validated table, so adjacent rows tend to be similar. They
    compress better when co-located than when partitioned by the full id. Each character trimmed makes a block
    about ten times as large, so fewer are trimmed if blocks would be hot, or too few to balance the tasks.
    """
    spark = results.sparkSession
    distinct_records = F.approx_count_distinct(F.xxhash64(*group_cols, "record_id"))
    row_count, record_count = results.agg(F.count("*"), distinct_records).first()
    min_blocks = max(
        row_count / get_hot_key_threshold(spark),
        _BLOCKS_PER_TASK * get_shuffle_partitions(spark),
    )
    suffix_length = next(
        (length for length in (2, 1) if record_count / 10**length >= min_blocks), 0
    )
    return row_count, F.xxhash64(
        *group_cols, F.left("record_id", F.length("record_id") - suffix_length)
    )


def _per_day(results: DataFrame, *count_aggs: Column) -> DataFrame:
    """Count dated verdicts per rule and day, so that downstream windows sort only one row per day."""
    dated_verdicts = results.filter(
        is_verdict() & F.col("validation_timestamp").isNotNull()
    )
    return dated_verdicts.groupBy(
        *CHECK_KEY_COLUMNS, F.col("validation_timestamp").cast("date").alias("run_date")
    ).agg(*count_aggs)

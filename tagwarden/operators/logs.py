"""Step log analysis: recent events, durations, outcomes and recurring errors.

The log can be heavily skewed towards one session, such as a scheduler's, so ordering within a session
always uses `with_previous_value` and `number_rows`, which split large groups across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwarden.functions.numbers import floor_divide
from tagwarden.functions.text import matches_whole
from tagwarden.functions.times import MICROS_PER_SECOND, epoch_micros, time_literal
from tagwarden.operators.ordering import number_rows, with_previous_value
from tagwarden.operators.run_reports import is_verdict
from tagwarden.sources.schemas import FLAG, INTEGER, TEXT, TIME, build_schema
from tagwarden.sources.scratch import materialize

# Procedure and step names logged by a validation call.
VALIDATION_PROCEDURE = "VALIDATE_DATA_QUALITY"
START = "START"
COMPLETE = "COMPLETE"
NO_RULES_FOUND = "NO_RULES_FOUND"
FATAL_ERROR = "FATAL_ERROR"
RULE_FOUND = "RULE_FOUND"
RULE_NOT_FOUND = "RULE_NOT_FOUND"
RULE_COMPLETE = "RULE_COMPLETE"
RULE_ERROR = "RULE_ERROR"
FINAL_STEPS = (COMPLETE, NO_RULES_FOUND, FATAL_ERROR)
INFO, WARNING, ERROR = "INFO", "WARNING", "ERROR"

BURSTS = build_schema(
    session_id=TEXT,
    started_at=TIME,
    ended_at=TIME,
    events=INTEGER,
    errors=INTEGER,
    last_seq=INTEGER,
    last_step=TEXT,
    stalled=FLAG,
)

_EVENT_ORDER = ("logged_at", "log_seq")
_NAME = "([A-Za-z0-9_.]+)"
_RULE_FOUND_MESSAGE = f"{_NAME} uses {_NAME} on {_NAME}"
_COMPLETE_MESSAGE = "Run ([A-Za-z0-9_]+) done: ([0-9]{1,12}) checks, [0-9]{1,12} errors"


def as_step_log(process_log: DataFrame) -> DataFrame:
    """Rename cleaning log columns to match the step log. The result has no level or session column."""
    return process_log.withColumnsRenamed(
        {
            "id": "log_seq",
            "process_name": "procedure_name",
            "log_value": "message",
            "creation_time": "logged_at",
        }
    )


def log_tail(log: DataFrame, count: int, procedure: str | None = None) -> DataFrame:
    """Return the latest `count` events with a 1-based `position`. Each task applies the limit locally first."""
    events = (
        log if procedure is None else log.filter(F.col("procedure_name") == procedure)
    )
    newest_first = F.desc_nulls_last("logged_at"), F.desc("log_seq")
    position = F.row_number().over(Window.orderBy(*newest_first)).cast("long")
    return events.orderBy(*newest_first).limit(count).withColumn("position", position)


def log_window(
    log: DataFrame, procedure: str, as_of: datetime, hours: float = 1
) -> DataFrame:
    """Return a procedure's events logged at or after `as_of` minus `hours`, oldest first."""
    return (
        _filter_recent_events(log, procedure, as_of, hours)
        .drop("procedure_name")
        .orderBy(*_EVENT_ORDER)
    )


def step_latency(
    log: DataFrame,
    procedure: str,
    steps: Sequence[str],
    as_of: datetime,
    hours: float = 1,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return each step's recent event count and mean milliseconds since the previous event in `steps`.

    Events from all sessions are treated as one sequence unless `partition_by` is set.
    """
    events = _filter_recent_events(log, procedure, as_of, hours).filter(
        F.col("step_name").isin(*steps)
    )
    events = with_previous_value(
        events, "previous_at", F.col("logged_at"), _EVENT_ORDER, partition_by
    )
    current_ms, previous_ms = (
        floor_divide(epoch_micros(F.col(name)), 1000)
        for name in ("logged_at", "previous_at")
    )
    return events.groupBy("step_name").agg(
        F.count("*").alias("frequency"),
        F.avg(current_ms - previous_ms).alias("avg_duration_ms"),
    )


def approx_step_percentiles(
    log: DataFrame, procedure: str, accuracy: int = 2000
) -> DataFrame:
    """Return p50, p95, p99 and maximum microseconds since the session's previous event, per step.

    The relative rank error is at most 1 / `accuracy`. Gaps before a START are idle time and are excluded.
    """
    events = with_previous_value(
        _filter_timestamped_events(log, procedure),
        "previous_at",
        F.col("logged_at"),
        _EVENT_ORDER,
        ["session_id"],
    )
    gaps = events.filter(
        F.col("previous_at").isNotNull() & (F.col("step_name") != START)
    )
    gaps = gaps.select(
        "step_name",
        _micros_between(F.col("previous_at"), F.col("logged_at")).alias("gap"),
    )
    quantiles = F.percentile_approx("gap", [0.5, 0.95, 0.99], accuracy)
    return gaps.groupBy("step_name").agg(
        F.count("*").alias("gaps"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50_us", "p95_us", "p99_us"))
        ),
        F.max("gap").alias("max_us"),
    )


def call_outcomes(log: DataFrame, procedure: str) -> DataFrame:
    """Return each call's duration, rule counts and outcome. A call runs from a START to the session's next START."""
    step = F.col("step_name")
    start_seq = F.when(step == START, F.col("log_seq"))
    events = with_previous_value(
        _filter_timestamped_events(log, procedure),
        "earlier_start",
        start_seq,
        _EVENT_ORDER,
        ["session_id"],
    )
    call_events = events.withColumn(
        "start_seq", F.coalesce(start_seq, "earlier_start")
    ).dropna(subset="start_seq")
    terminal_step = F.min_by(
        step, F.when(step.isin(*FINAL_STEPS), F.struct(*_EVENT_ORDER))
    )
    return call_events.groupBy("start_seq", "session_id").agg(
        F.min("logged_at").alias("started_at"),
        _micros_between(F.min("logged_at"), F.max("logged_at")).alias("duration_us"),
        F.count_if(step == RULE_COMPLETE).alias("rules_completed"),
        F.count_if(step == RULE_NOT_FOUND).alias("rules_skipped"),
        F.count_if(step == RULE_ERROR).alias("rules_failed"),
        F.coalesce(terminal_step, F.lit("UNFINISHED")).alias("outcome"),
    )


def rule_durations(log: DataFrame, procedure: str) -> DataFrame:
    """Return execution and completion counts and the total, maximum and exact median duration per rule and target.

    An execution starts at a RULE_FOUND and is completed if the session's next START or rule event is a
    RULE_COMPLETE. The median is computed by rank to avoid collecting a rule's durations in one task. In the
    audit log, where a table's rules run together, events are paired by the check they identify.
    """
    step = F.col("step_name")
    message = F.col("message")
    rule_key = ["rule_code", "target"]
    rule_fields = (
        F.regexp_extract(message, _RULE_FOUND_MESSAGE, group).alias(name)
        for group, name in zip((1, 3), rule_key)
    )
    events = _filter_timestamped_events(log, procedure).filter(
        step.isin(START, RULE_FOUND, RULE_COMPLETE, RULE_ERROR)
    )
    started_rule = F.when(
        (step == RULE_FOUND) & matches_whole(message, _RULE_FOUND_MESSAGE),
        F.struct(*rule_fields),
    )
    events = events.withColumn("opens", started_rule)
    partition_by = [
        name
        for name in ("session_id", "table_name", "column_name", "rule_code")
        if name in log.columns
    ]
    events = with_previous_value(
        events, "before", F.struct("opens", "logged_at"), _EVENT_ORDER, partition_by
    )

    # Each execution emits a row with a null duration when it starts, and one with a duration when it completes.
    is_complete = step == RULE_COMPLETE
    duration = F.when(
        is_complete, _micros_between(F.col("before.logged_at"), F.col("logged_at"))
    ).alias("duration")
    rule_events = events.withColumn(
        "rule", F.when(is_complete, F.col("before.opens")).otherwise(F.col("opens"))
    )
    rule_events = materialize(
        rule_events.filter(F.col("rule").isNotNull()).select(
            "rule.*", duration, "log_seq"
        )
    )

    totals = rule_events.groupBy(*rule_key).agg(
        F.count_if(F.col("duration").isNull()).alias("executions"),
        F.count("duration").alias("completed"),
        F.sum("duration").alias("total_us"),
        F.max("duration").alias("max_us"),
    )
    median_ranks = F.array(
        floor_divide(F.col("completed") + 1, 2), floor_divide(F.col("completed") + 2, 2)
    )
    ranked = number_rows(
        rule_events.dropna(subset="duration"), "rank", ["duration", "log_seq"], rule_key
    )
    median_rows = totals.withColumn("rank", F.explode(median_ranks)).join(
        ranked, [*rule_key, "rank"], "left"
    )
    return median_rows.groupBy(*totals.columns).agg(
        F.avg("duration").alias("median_us")
    )


def run_timings(audit_log: DataFrame, run_id: str) -> DataFrame:
    """Return each check's `outcome`, `record_count` and timings for one run, with the run's start and end times."""
    step = F.col("step_name")
    logged_at = F.col("logged_at")
    check_key = ("table_name", "column_name", "rule_code")
    end_seq = F.when(step.isin(RULE_COMPLETE, RULE_ERROR), F.col("log_seq"))
    # One row per check, plus one for events not associated with a check.
    checks = (
        audit_log.filter(F.col("session_id") == run_id)
        .groupBy("session_id", *check_key)
        .agg(
            F.max_by(step, end_seq).alias("outcome"),
            F.max_by("record_count", end_seq).alias("record_count"),
            F.max(F.when(step == RULE_FOUND, logged_at)).alias("started_at"),
            F.max_by(logged_at, end_seq).alias("ended_at"),
            F.min(logged_at).alias("first"),
            F.max(logged_at).alias("last"),
        )
    )
    run_window = Window.partitionBy("session_id")
    timings = checks.select(
        *(*check_key, "outcome", "record_count", "started_at", "ended_at"),
        _micros_between(F.col("started_at"), F.col("ended_at")).alias("duration_us"),
        F.min("first").over(run_window).alias("run_started_at"),
        F.max("last").over(run_window).alias("run_ended_at"),
    )
    return timings.filter(F.col("outcome").isNotNull())


def error_digest(log: DataFrame) -> DataFrame:
    """Group warnings and errors by the first line of their message, with numbers replaced by #."""
    template = F.regexp_replace(
        F.substring_index("message", "\n", 1), "[0-9]+", "#"
    ).alias("template")
    return (
        log.filter(F.col("log_level").isin(WARNING, ERROR))
        .groupBy("procedure_name", "step_name", "log_level", template)
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("session_id").alias("sessions"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            F.min("log_seq").alias("example_seq"),
        )
    )


def reconcile_runs(log: DataFrame, results: DataFrame) -> DataFrame:
    """Compare the check count logged in each run's COMPLETE events with the number of stored verdicts."""
    completions = log.filter(
        (F.col("procedure_name") == VALIDATION_PROCEDURE)
        & (F.col("step_name") == COMPLETE)
    )
    messages = completions.filter(
        matches_whole(F.col("message"), _COMPLETE_MESSAGE)
    ).select("session_id", "message")
    logged_counts = messages.distinct().select(
        F.regexp_extract("message", _COMPLETE_MESSAGE, 1).alias("validation_id"),
        F.regexp_extract("message", _COMPLETE_MESSAGE, 2).cast("long").alias("claimed"),
    )
    runs = (
        logged_counts.unionByName(
            results.select("validation_id", is_verdict().alias("stored")),
            allowMissingColumns=True,
        )
        .groupBy("validation_id")
        .agg(
            F.sum("claimed").alias("logged_checks"),
            F.count_if("stored").alias("stored_checks"),
        )
    )
    count_diff = F.col("stored_checks") - F.col("logged_checks")
    state = (
        F.when(count_diff == 0, "matched")
        .when(count_diff < 0, "missing_rows")
        .when(count_diff > 0, "extra_rows")
    )
    return runs.withColumn("state", state.otherwise("unlogged"))


def sessionize_log(log: DataFrame, gap_seconds: int) -> DataFrame:
    """Split each session into bursts at inactivity gaps longer than `gap_seconds`, using the `BURSTS` schema.

    Events in the same `gap_seconds` time bucket always belong to the same burst. They are pre-aggregated,
    so even the largest session has only one row per bucket to sort.
    """
    time_bucket = floor_divide(
        epoch_micros(F.col("logged_at")), gap_seconds * MICROS_PER_SECOND
    )
    events = log.filter(F.col("logged_at").isNotNull()).select(
        "session_id",
        time_bucket.alias("burst"),
        F.col("logged_at").alias("started_at"),
        F.col("logged_at").alias("ended_at"),
        F.lit(1).alias("events"),
        F.col("log_level").eqNullSafe(ERROR).cast("int").alias("errors"),
        F.col("log_seq").alias("last_seq"),
        F.col("step_name").alias("last_step"),
    )
    return merge_bursts(_combine_bursts(events), gap_seconds)


def merge_bursts(bursts: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge bursts within a session that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy("session_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = (
        _micros_between(max_previous_end, F.col("started_at"))
        > gap_seconds * MICROS_PER_SECOND
    )
    return _combine_bursts(
        bursts.withColumn("opens", is_new_burst).withColumn(
            "burst", F.count_if("opens").over(window)
        )
    )


def _combine_bursts(partial_bursts: DataFrame) -> DataFrame:
    last_event = F.max(F.struct("ended_at", "last_seq", "last_step"))
    bursts = partial_bursts.groupBy("session_id", "burst").agg(
        F.min("started_at").alias("started_at"),
        F.sum("events").alias("events"),
        F.sum("errors").alias("errors"),
        *(
            last_event[name].alias(name)
            for name in ("ended_at", "last_seq", "last_step")
        ),
    )
    return bursts.withColumn(
        "stalled", ~F.col("last_step").isin(*FINAL_STEPS).eqNullSafe(True)
    ).select(*BURSTS.names)


def _filter_timestamped_events(log: DataFrame, procedure: str) -> DataFrame:
    return log.filter(
        (F.col("procedure_name") == procedure) & F.col("logged_at").isNotNull()
    )


def _filter_recent_events(
    log: DataFrame, procedure: str, as_of: datetime, hours: float
) -> DataFrame:
    return _filter_timestamped_events(log, procedure).filter(
        F.col("logged_at") >= time_literal(as_of - timedelta(hours=hours))
    )


def _micros_between(start: Column, end: Column) -> Column:
    return epoch_micros(end) - epoch_micros(start)

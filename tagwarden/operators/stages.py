"""Row-level stages of the master cleaning job.

Each stage records its violations and changes in tracking columns on the rows themselves.
As a result, the stages combine into one query plan, a restart needs no state other than the rows,
and a single aggregation produces the whole report.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tagwarden.functions.text import cell, matching_condition_names, quote_identifier
from tagwarden.operators.bindings import CleaningBinding, filter_bindings_by_kind
from tagwarden.operators.repair import ListRepair, MatchStrategy, transform_columns
from tagwarden.operators.rules import LIST, PATTERN, TRANSFORM
from tagwarden.operators.violations import fails_pattern, is_unlisted

LIST_STAGE = "lov"
TRANSFORM_STAGE = "transform"
PATTERN_STAGE = "pattern"
DEDUPLICATE_STAGE = "deduplicate"
ROW_STAGES = (LIST_STAGE, TRANSFORM_STAGE, PATTERN_STAGE)

# The struct column that holds a cleaned row's `changed_columns` and `failed_columns`.
METRICS_COLUMN = "clean_metrics"

# Tracking columns are named "_tracking:<stage>:<attribute>:<COLUMN>". The attributes are the cell's
# input value for the stage, whether the stage flagged it, and whether the stage changed it.
_TRACKING_PREFIX = "_tracking"
_INPUT = "input"
_FOUND = "found"
_CHANGED = "changed"


class StageCount(NamedTuple):
    """The number of rows flagged and changed for one stage and column."""

    stage: str
    column_name: str
    nb_rows_cleaned: int
    nb_rows_changed: int


def list_stage(
    rows: DataFrame, bindings: Sequence[CleaningBinding], pick: MatchStrategy = "best"
) -> DataFrame:
    """Replace unlisted values with their match from the allowed list."""
    list_bindings = filter_bindings_by_kind(bindings, LIST)
    rows = _add_tracking_columns(
        rows,
        LIST_STAGE,
        list_bindings,
        {_INPUT: attrgetter("cell"), _FOUND: is_unlisted},
    )
    rows = ListRepair(rows, list_bindings, pick).repaired()
    return _add_tracking_columns(
        rows,
        LIST_STAGE,
        list_bindings,
        {_CHANGED: lambda binding: _changed_since(LIST_STAGE, binding.column_name)},
    )


def transform_stage(rows: DataFrame, bindings: Sequence[CleaningBinding]) -> DataFrame:
    """Apply the transformation rules."""

    def is_changed(binding: CleaningBinding) -> Column:
        return _changed_since(TRANSFORM_STAGE, binding.column_name)

    transforms = filter_bindings_by_kind(bindings, TRANSFORM)
    rows = _add_tracking_columns(
        rows, TRANSFORM_STAGE, transforms, {_INPUT: attrgetter("cell")}
    )
    rows = transform_columns(rows, transforms)
    return _add_tracking_columns(
        rows, TRANSFORM_STAGE, transforms, {_FOUND: is_changed, _CHANGED: is_changed}
    )


def pattern_stage(rows: DataFrame, bindings: Sequence[CleaningBinding]) -> DataFrame:
    """Flag cells that do not match their pattern, without modifying them."""
    return _add_tracking_columns(
        rows,
        PATTERN_STAGE,
        filter_bindings_by_kind(bindings, PATTERN),
        {_FOUND: fails_pattern},
    )


def with_metrics(tracked_df: DataFrame) -> DataFrame:
    """Add or replace `METRICS_COLUMN` with a summary of the tracking columns, then drop them."""
    # A column processed by both stages is compared with its input to the earlier stage.
    changed_flags = {
        name: _changed_since(stage, name)
        for stage in (TRANSFORM_STAGE, LIST_STAGE)
        for name in _get_tracking_columns(tracked_df, stage, _INPUT)
    }
    failed_flags = {
        name: cell(flag)
        for name, flag in _get_tracking_columns(
            tracked_df, PATTERN_STAGE, _FOUND
        ).items()
    }
    metrics = F.struct(
        matching_condition_names(changed_flags).alias("changed_columns"),
        matching_condition_names(failed_flags).alias("failed_columns"),
    )
    return tracked_df.withColumn(METRICS_COLUMN, metrics).drop(
        *(name for name in tracked_df.columns if name.startswith(_TRACKING_PREFIX))
    )


def flatten_metrics(cleaned_df: DataFrame) -> DataFrame:
    """Flatten the metrics struct into two columns of comma-separated column names."""
    flattened_columns = {
        name: F.array_join(F.col(METRICS_COLUMN)[name], ",")
        for name in ("changed_columns", "failed_columns")
    }
    return cleaned_df.withColumns(flattened_columns).drop(METRICS_COLUMN)


class StageCounter:
    """Count each stage's flagged and changed rows with an `Observation` on `rows`, avoiding an extra scan."""

    def __init__(self, tracked_df: DataFrame):
        flags = [
            flag
            for stage in ROW_STAGES
            for attribute in (_FOUND, _CHANGED)
            for flag in _get_tracking_columns(tracked_df, stage, attribute).values()
        ]
        self._unobserved = tracked_df
        self._totals = [
            F.count("*").alias("rows"),
            *(F.count_if(cell(flag)).alias(flag) for flag in flags),
        ]
        self._observed = Observation()
        self.rows = tracked_df.observe(self._observed, *self._totals)

    def counts(self, input_rows: int) -> list[StageCount]:
        """Return the counts per stage and column. Call only after an action has run on `rows`.

        Tasks rerun after an executor loss are observed twice. If the observed row count differs
        from `input_rows`, fall back to computing the counts with a separate scan.
        """
        totals = self._observed.get if input_rows else {"rows": 0}
        if totals["rows"] != input_rows:
            totals = self._unobserved.agg(*self._totals).first().asDict()
        return [
            StageCount(
                stage,
                name,
                totals.get(found_column, 0),
                totals.get(_tracking(stage, _CHANGED, name), 0),
            )
            for stage in ROW_STAGES
            for name, found_column in _get_tracking_columns(
                self.rows, stage, _FOUND
            ).items()
        ]


def _tracking(stage: str, attribute: str, column_name: str) -> str:
    return f"{_TRACKING_PREFIX}:{stage}:{attribute}:{column_name}"


def _get_tracking_columns(
    rows: DataFrame, stage: str, attribute: str
) -> dict[str, str]:
    """Map each tracked column name to its tracking column for the given stage and attribute."""
    prefix = _tracking(stage, attribute, "")
    return {
        name.removeprefix(prefix): name
        for name in rows.columns
        if name.startswith(prefix)
    }


def _add_tracking_columns(
    rows: DataFrame,
    stage: str,
    bindings: Sequence[CleaningBinding],
    expr_builders: Mapping[str, Callable[[CleaningBinding], Column]],
) -> DataFrame:
    return rows.withColumns(
        {
            _tracking(stage, attribute, binding.column_name): build_expr(binding)
            for binding in bindings
            for attribute, build_expr in expr_builders.items()
        }
    )


def _changed_since(stage: str, column_name: str) -> Column:
    return F.expr(
        f"{quote_identifier(column_name)} IS DISTINCT FROM {quote_identifier(_tracking(stage, _INPUT, column_name))}"
    )

"""Validate a table's cells against the rules bound to its columns, evaluating all rules in a single scan."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import TypeVar

from pyspark import errors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructType

from tagwarden.functions.checks import Check, get_catalog_check
from tagwarden.functions.text import cell, col_as_string, matching_condition_names
from tagwarden.functions.times import parse_date, time_literal
from tagwarden.operators.bindings import Binding
from tagwarden.operators.rows import explode_records
from tagwarden.operators.rules import ACTIVE, CONFLICT
from tagwarden.sources.config_rows import create_config_df
from tagwarden.sources.schemas import (
    FLAG,
    RESULTS_SCHEMA,
    TEXT,
    find_field,
    build_schema,
)

# Sentinel record id for the single error row written when a rule cannot run.
ERROR_RECORD_ID = "ERROR"

# Exceptions caused by bad data values, as opposed to cluster or storage failures.
_VALUE_ERRORS = (
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.PythonException,
    errors.SparkRuntimeException,
)

Result = TypeVar("Result")


@dataclass(frozen=True)
class BoundCheck:
    """A binding compiled to column expressions for one table. `unreadable` is None if no parsing is needed."""

    binding: Binding
    text: Column
    verdict: Column
    unreadable: Column | None = None


@dataclass(frozen=True)
class TableChecks:
    """A table's bindings, split into runnable checks and broken bindings with their error cause."""

    working: Sequence[BoundCheck]
    broken: Mapping[Binding, str]

    def without(self, find_cause: Callable[[BoundCheck], str | None]) -> TableChecks:
        """Return a copy in which every check that `find_cause` reports an error for is moved to `broken`."""
        causes = {
            check.binding: cause
            for check in self.working
            if (cause := find_cause(check))
        }
        return TableChecks(
            [check for check in self.working if check.binding not in causes],
            {**self.broken, **causes},
        )


def bind_checks(
    df: DataFrame | None, bindings: Iterable[Binding], checks: Mapping[str, Check]
) -> TableChecks:
    """Build each binding's expressions using only the schema. `df` is None if the table does not exist.

    Missing and inactive rules are skipped and appear in neither `working` nor `broken`.
    """
    bound = {
        binding: _bind_check(df, binding, checks)
        for binding in bindings
        if binding.status in (ACTIVE, CONFLICT)
    }
    return TableChecks(
        working=[check for check in bound.values() if isinstance(check, BoundCheck)],
        broken={
            binding: cause for binding, cause in bound.items() if isinstance(cause, str)
        },
    )


def mark_unreadable_checks_broken(df: DataFrame, checks: TableChecks) -> TableChecks:
    """Mark checks with unparseable input as broken. Each probe scans one column and stops at the first bad value."""

    def find_parse_error(check: BoundCheck) -> str | None:
        if check.unreadable is None or df.filter(check.unreadable).isEmpty():
            return None
        return f"column {check.binding.column_name} holds a value that is not a date"

    return checks.without(find_parse_error)


def find_value_error(df: DataFrame) -> str | None:
    """Force evaluation of the DataFrame and return the error message if a data value causes a failure."""
    try:
        df.write.format("noop").mode("append").save()
    except _VALUE_ERRORS as error:
        return _summarize_error(error)
    return None


def run_with_fault_isolation(
    df: DataFrame, checks: TableChecks, action: Callable[[TableChecks], Result]
) -> tuple[TableChecks, Result]:
    """Run an action over all checks at once, so that an error in one rule does not fail the whole run.

    If the combined pass fails, each check is evaluated separately and the action is retried without
    those that raise on the data. A failure not attributable to a rule is re-raised. The action must
    leave no partial output when it fails.
    """
    checks = mark_unreadable_checks_broken(df, checks)
    try:
        return checks, action(checks)
    except Exception:
        remaining_checks = checks.without(
            lambda check: find_value_error(df.select(check.verdict))
        )
        if len(remaining_checks.working) == len(checks.working):
            raise
    return remaining_checks, action(remaining_checks)


def check_column(
    df: DataFrame, key: str, column: str, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Apply one check to a column and return `record_id`, `checked_value` and `is_valid` for every row."""
    return df.select(
        col_as_string(key).alias("record_id"),
        cell(column).alias("checked_value"),
        predicate(cell(column)).alias("is_valid"),
    )


def explode_checks(
    df: DataFrame,
    checks: Sequence[BoundCheck],
    schema: StructType,
    get_values: Callable[[BoundCheck], Sequence[Column]],
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Return one row per input row and check: the `keep` columns, `column_name`, `rule_code` and the check's values."""
    records = [
        (check.binding.column_name, check.binding.rule_code, *get_values(check))
        for check in checks
    ]
    return explode_records(
        df,
        StructType([*build_schema(column_name=TEXT, rule_code=TEXT), *schema]),
        records,
        keep,
    )


def verdicts(
    df: DataFrame, checks: Sequence[BoundCheck], keep: Sequence[Column | str]
) -> DataFrame:
    """Return one validation result per row and check, including passing results."""
    return explode_checks(
        df, checks, build_schema(is_valid=FLAG), lambda check: [check.verdict], keep
    )


def lenient_verdicts(
    df: DataFrame, checks: Sequence[BoundCheck], keep: Sequence[str]
) -> DataFrame:
    """Return validation results for a feed, where an unparseable value fails its row instead of breaking the rule."""

    def get_result_columns(check: BoundCheck) -> list[Column]:
        is_unparseable = F.lit(False) if check.unreadable is None else check.unreadable
        return [~is_unparseable & check.verdict, is_unparseable]

    return explode_checks(
        df,
        checks,
        build_schema(is_valid=FLAG, unreadable=FLAG),
        get_result_columns,
        keep,
    )


def error_message(binding: Binding, cause: str) -> str:
    """Format the error message that is stored and logged for a broken binding."""
    return f"Error processing rule {binding.rule_code}: {cause}"


def build_error_rows(
    spark: SparkSession, binding_errors: Mapping[Binding, str]
) -> DataFrame:
    """Build one error row per broken binding."""
    rows = [
        (
            binding.table_name,
            binding.column_name,
            binding.rule_code,
            ERROR_RECORD_ID,
            False,
            error_message(binding, cause),
        )
        for binding, cause in binding_errors.items()
    ]
    return create_config_df(
        spark, rows, StructType(RESULTS_SCHEMA.fields[1:-1]), one_file=True
    )


def add_run_metadata(df: DataFrame, run_id: str, as_of: datetime) -> DataFrame:
    """Add the run id and timestamp to validation results or error rows."""
    return df.withColumns(
        {"validation_id": F.lit(run_id), "validation_timestamp": time_literal(as_of)}
    )


def route_rows(df: DataFrame, checks: Sequence[BoundCheck]) -> DataFrame:
    """Add each row's `failed_checks`, `unknown_checks`, `reasons` and `destination`, without a shuffle."""
    results_by_name = {
        f"{check.binding.column_name}:{check.binding.rule_code}": check.verdict
        for check in checks
    }
    unknown_count = sum(
        (result.isNull().cast("long") for result in results_by_name.values()),
        F.lit(0).cast("long"),
    )
    failed_names = matching_condition_names(
        {name: ~result for name, result in results_by_name.items()}
    )
    return df.withColumns({"_failed": failed_names, "_unknown": unknown_count}).select(
        *map(cell, df.columns),
        F.size("_failed").cast("long").alias("failed_checks"),
        F.col("_unknown").alias("unknown_checks"),
        F.array_join("_failed", ",").alias("reasons"),
        F.when(F.size("_failed") > 0, "quarantine")
        .otherwise("passed")
        .alias("destination"),
    )


def sampled_pass_rates(
    df: DataFrame, key: str, checks: Sequence[BoundCheck], share: float, seed: int
) -> DataFrame:
    """Compute each check's pass rate on a single random sample of the rows.

    Rows are sampled by a hash of their key, so the sample does not depend on the table's
    partitioning. Checks are evaluated only for sampled rows.
    """
    is_sampled = (
        F.pmod(F.xxhash64(F.lit(seed), cell(key)), F.lit(2**32)) < share * 2**32
    )
    aliases = {check.binding: f"valid{index}" for index, check in enumerate(checks)}
    totals_df = df.agg(
        F.count("*").alias("table_rows"),
        F.count_if(is_sampled).alias("sample_rows"),
        *(
            F.count_if(F.when(is_sampled, check.verdict)).alias(aliases[check.binding])
            for check in checks
        ),
    )

    def get_pass_rate(check: BoundCheck) -> list[Column]:
        return [F.try_divide(aliases[check.binding], "sample_rows")]

    rates_df = explode_checks(
        totals_df,
        checks,
        build_schema(valid_share=DoubleType()),
        get_pass_rate,
        ["table_rows", "sample_rows"],
    )
    return rates_df.select(
        "column_name", "rule_code", "table_rows", "sample_rows", "valid_share"
    )


def _bind_check(
    df: DataFrame | None, binding: Binding, checks: Mapping[str, Check]
) -> BoundCheck | str:
    """Build the binding's expressions, or return an error message if they cannot be built."""
    if binding.status == CONFLICT:
        return "its active definitions name different functions"
    if df is None:
        return f"table {binding.table_name} does not exist"
    if (field := find_field(df.schema, binding.column_name)) is None:
        return f"column {binding.column_name} does not exist"
    check = checks.get(binding.function_name) or get_catalog_check(
        df.sparkSession, binding.function_name
    )
    if check is None:
        return f"function {binding.function_name} is unknown"

    text = col_as_string(field.name)
    is_unparseable = None
    if check.reads != "date":
        value = text if check.reads == "text" else cell(field.name)
    elif isinstance(field.dataType, DateType):
        value = cell(field.name)
    else:
        value = parse_date(text)
        is_unparseable = text.isNotNull() & value.isNull()

    try:
        result = check.predicate(value)
        result_type = df.select(result).schema[0].dataType
    except errors.AnalysisException as error:
        return _summarize_error(error)
    if result_type != FLAG:
        return f"function {binding.function_name} gives {result_type.simpleString()}, not a boolean"
    return BoundCheck(binding, text, result, is_unparseable)


def _summarize_error(error: Exception) -> str:
    return str(error).strip().partition("\n")[0] or type(error).__name__

"""Restartable validation runs that evaluate tagged rules, store the results and write an audit log."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagwarden.functions.text import cell, col_as_string
from tagwarden.functions.times import to_naive_utc, utc_now
from tagwarden.operators import logs
from tagwarden.operators.bindings import Binding
from tagwarden.operators.ordering import number_rows
from tagwarden.operators.run_reports import CHECK_KEY_COLUMNS, is_verdict, filter_by_run
from tagwarden.operators.validation import (
    TableChecks,
    bind_checks,
    error_message,
    build_error_rows,
    route_rows,
    run_with_fault_isolation,
    add_run_metadata,
    verdicts,
)
from tagwarden.plans.call_log import CallLog
from tagwarden.plans.rulebook import Rulebook
from tagwarden.sources.catalog import Catalog, Subject
from tagwarden.sources.config_rows import collect_config
from tagwarden.sources.schemas import INTEGER, TEXT, build_schema
from tagwarden.sources.scratch import scratch_scope
from tagwarden.sources.table import (
    ConcurrentWriteError,
    DatePartitionedTable,
    StoredTable,
)
from tagwarden.sources.warehouse import Warehouse

# Columns that link the snapshot rows of a keyless table to a run and its record ids.
NUMBERED_RUN = "numbered_for_run"
RECORD_NUMBER = "record_number"

# Small tables underutilize the cluster, so several are validated concurrently.
_MAX_CONCURRENT_TABLES = 4


@dataclass(frozen=True)
class RunOutcome:
    """Summary counts for a validation call. `finished` is false if `max_tables` stopped it early."""

    validation_id: str
    target: str
    records_processed: int
    rules_with_errors: int
    finished: bool = True

    @property
    def found_rules(self) -> bool:
        """Whether the call stored any results. An empty table is treated as having no rules."""
        return self.records_processed > 0 or self.rules_with_errors > 0

    @property
    def status_text(self) -> str:
        """A one-line status message. The wording is stable so that callers can match on it."""
        if self.finished and not self.found_rules:
            return f"No data quality rules found for: {self.target}"
        return (
            f"Validation {'completed' if self.finished else 'stopped'}. ID: {self.validation_id}, "
            f"Records processed: {self.records_processed}, Rules with errors: {self.rules_with_errors}"
        )


class _TableRun(NamedTuple):
    """The unit of work for one table in a validation run."""

    run_id: str
    as_of: datetime
    bindings: Sequence[Binding]

    @property
    def label(self) -> str:
        return _table_commit_label(
            self.run_id, self.bindings[0].object_schema, self.bindings[0].table_name
        )


class _BindingResult(NamedTuple):
    """Summary of one binding's stored results: its verdict count or its error message.

    The timestamps span the validation of the whole table. They are None for results from an earlier call.
    """

    verdicts: int
    error: str | None
    started_at: datetime | None = None
    ended_at: datetime | None = None


_ResultsByCheck = dict[tuple[str, str, str], _BindingResult]


class Validator:
    """Validates tables against the rules tagged on their columns, without modifying those tables."""

    def __init__(
        self,
        catalog: Catalog,
        rulebook: Rulebook,
        warehouse: Warehouse,
        results: DatePartitionedTable | None = None,
    ):
        self.results = results or warehouse.results()
        self.log = warehouse.audit_log()
        self._catalog = catalog
        self._rulebook = rulebook
        self._warehouse = warehouse

    def validate(
        self,
        schema: str,
        table: str | None = None,
        *,
        run_id: str | None = None,
        as_of: datetime | None = None,
        max_tables: int | None = None,
    ) -> RunOutcome:
        """Validate one table, or every tagged table in the schema, and append the results.

        A rule that cannot run produces one error row without affecting other rules; any other error fails
        the call. Each table's results are committed atomically and labelled with the run id, so a run that
        crashed or stopped after `max_tables` resumes when called again with the same id. Rerunning a
        finished run only returns its totals.
        """
        target = schema if table is None else f"{schema}.{table}"
        as_of = to_naive_utc(as_of or self._time_of(run_id) or utc_now())
        run_id = (
            run_id
            or f"DQ_{as_of.replace(tzinfo=timezone.utc).timestamp():.0f}_{uuid4().hex[:8]}"
        )
        call_label = f"{run_id} {target.upper()}"
        if self.log.has(call_label):
            return _build_run_outcome(
                run_id, target, self._read_back(run_id, schema, table)
            )

        with CallLog(
            self.log, logs.VALIDATION_PROCEDURE, run_id, f"Checking {target}"
        ) as log:
            bindings = self._rulebook.bindings(schema, table)
            table_runs = [
                _TableRun(run_id, as_of, list(group))
                for _, group in groupby(bindings, attrgetter("table_name"))
            ]
            pending = [
                table_run
                for table_run in table_runs
                if not self.results.has(table_run.label)
            ]
            results_by_check = (
                self._read_back(run_id, schema, table)
                if len(pending) < len(table_runs)
                else {}
            )
            results_by_check |= self._store_side_by_side(pending[:max_tables])
            if max_tables is not None and max_tables < len(pending):
                return _build_run_outcome(
                    run_id, target, results_by_check, finished=False
                )

            outcome = _build_run_outcome(run_id, target, results_by_check)
            for binding in bindings:
                _log_binding(log, binding, results_by_check.get(binding.check))
            _log_outcome(log, outcome)
            log.flush(call_label)
        return outcome

    def trace(self, table_name: str, run_id: str) -> DataFrame:
        """Return a run's results for a keyless table, each with its `checked_value` and full `source_row`."""
        subject = self._catalog[table_name]
        numbered_df = self._numbered_rows(subject, run_id)
        source_columns = [
            column for column in numbered_df.columns if column != RECORD_NUMBER
        ]
        source_row = F.struct(*map(cell, source_columns)).alias("source_row")
        source_df = numbered_df.select(
            col_as_string(RECORD_NUMBER).alias("record_id"), source_row
        )
        value_exprs = [
            F.when(
                F.col("column_name") == column.upper(),
                F.col("source_row")[column].cast("string"),
            )
            for column in source_columns
        ]
        results_df = filter_by_run(self.results.read(), run_id).filter(
            F.col("table_name") == subject.name
        )
        return results_df.join(source_df, "record_id", "left").withColumn(
            "checked_value", F.coalesce(*value_exprs)
        )

    def quarantine(self, table_name: str, as_of: datetime | None = None) -> DataFrame:
        """Split a table into the `passed` and `quarantine` side tables, and return all rows with their routing status.

        A row is quarantined, with its failure reasons, if it fails any runnable rule.
        """
        subject = self._warehouse.current(self._catalog[table_name])
        passed_table, quarantine_table = (
            self._warehouse.side_table(subject, purpose)
            for purpose in ("passed", "quarantine")
        )

        def route_and_write(checks: TableChecks) -> DataFrame:
            routed_df = route_rows(subject.rows, checks.working)
            has_failures = F.col("failed_checks") > 0
            with passed_table.replacing(
                routed_df.filter(~has_failures).select(*map(cell, subject.rows.columns))
            ) as valid_df:
                return route_rows(valid_df, checks.working).unionByName(
                    quarantine_table.replace(routed_df.filter(has_failures))
                )

        return run_with_fault_isolation(
            subject.rows,
            self._rulebook.table_checks(subject, as_of or utc_now()),
            route_and_write,
        )[1]

    def _store_side_by_side(self, table_runs: Sequence[_TableRun]) -> _ResultsByCheck:
        with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
            # Wrap the target once per table so each thread gets its own copy of the caller's job properties.
            spark = self.results.spark
            futures = [
                pool.submit(inheritable_thread_target(spark)(self._store_verdicts), run)
                for run in table_runs
            ]
        return {
            check_key: result
            for future in futures
            for check_key, result in future.result().items()
        }

    def _store_verdicts(self, table_run: _TableRun) -> _ResultsByCheck:
        """Validate a table in a single scan, and append its verdicts and error rows in one commit."""
        run_id, as_of, bindings = table_run
        started_at = utc_now()
        subject = self._catalog.find(bindings[0].object_schema, bindings[0].table_name)
        source_df = None
        if subject is not None:
            source_df = (
                self._warehouse.current(subject).rows
                if subject.key
                else self._number_rows(subject, run_id)
            )

        def append_results(checks: TableChecks) -> int:
            results_df = build_error_rows(self.results.spark, checks.broken)
            if checks.working:
                record_id = col_as_string(subject.key or RECORD_NUMBER).alias(
                    "record_id"
                )
                verdicts_df = verdicts(
                    source_df, checks.working, keep=[record_id]
                ).withColumn("table_name", F.lit(subject.name))
                results_df = verdicts_df.unionByName(
                    results_df, allowMissingColumns=True
                )
            observation = Observation()
            results_df = add_run_metadata(results_df, run_id, as_of).observe(
                observation, F.count_if(is_verdict()).alias("verdicts")
            )
            if not self.results.append(
                results_df, table_run.label, DatePartitionedTable.day_of(as_of)
            ):
                raise ConcurrentWriteError(f"Another call is working on run {run_id}")
            return observation.get["verdicts"]

        checks, verdict_count = run_with_fault_isolation(
            source_df,
            bind_checks(source_df, bindings, self._rulebook.checks(as_of)),
            append_results,
        )
        outcomes = {
            check.binding.check: (verdict_count // len(checks.working), None)
            for check in checks.working
        }
        outcomes |= {
            binding.check: (0, error_message(binding, cause))
            for binding, cause in checks.broken.items()
        }
        ended_at = utc_now()
        return {
            check_key: _BindingResult(*outcome, started_at, ended_at)
            for check_key, outcome in outcomes.items()
        }

    @scratch_scope()
    def _number_rows(self, subject: Subject, run_id: str) -> DataFrame:
        """Store a row-numbered snapshot of a keyless table so that the run's record ids stay stable."""
        numbered_table = self._numbered_table(subject)
        if not numbered_table.has(run_id):
            numbered_df = number_rows(
                self._warehouse.current(subject).rows, RECORD_NUMBER
            )
            numbered_table.append(
                numbered_df.withColumn(NUMBERED_RUN, F.lit(run_id)), run_id
            )
        return self._numbered_rows(subject, run_id)

    def _numbered_rows(self, subject: Subject, run_id: str) -> DataFrame:
        return (
            self._numbered_table(subject)
            .read()
            .filter(F.col(NUMBERED_RUN) == run_id)
            .drop(NUMBERED_RUN)
        )

    def _numbered_table(self, subject: Subject) -> StoredTable:
        numbering_schema = build_schema(**{RECORD_NUMBER: INTEGER, NUMBERED_RUN: TEXT})
        schema = StructType(
            [*self._warehouse.current(subject).rows.schema, *numbering_schema]
        )
        return self._warehouse.side_table(subject, "numbered", schema)

    def _time_of(self, run_id: str | None) -> datetime | None:
        """Return the as-of timestamp of a run's stored results, or None if there are none."""
        if run_id is None:
            return None
        row = (
            filter_by_run(self.results.read(), run_id)
            .select("validation_timestamp")
            .first()
        )
        return row.validation_timestamp if row else None

    def _read_back(
        self, run_id: str, schema: str, table: str | None
    ) -> _ResultsByCheck:
        """Summarize the run's stored results for the target.

        Results have no schema column, so commit labels are used to filter by schema.
        """
        results_df = filter_by_run(self.results.read(), run_id)
        results_df = (
            results_df
            if table is None
            else results_df.filter(F.col("table_name") == table.upper())
        )
        totals_df = results_df.groupBy(*CHECK_KEY_COLUMNS).agg(
            F.count_if(is_verdict()), F.max("error_message")
        )
        results_by_check = {
            tuple(key): _BindingResult(count, error)
            for *key, count, error in collect_config(totals_df)
        }
        committed_tables = {
            name
            for name in {key[0] for key in results_by_check}
            if self.results.has(_table_commit_label(run_id, schema, name))
        }
        return {
            key: result
            for key, result in results_by_check.items()
            if key[0] in committed_tables
        }


def _table_commit_label(run_id: str, schema: str, table: str) -> str:
    return f"{run_id} {schema.upper()}.{table}"


def _build_run_outcome(
    run_id: str, target: str, results_by_check: _ResultsByCheck, finished: bool = True
) -> RunOutcome:
    record_count = sum(result.verdicts for result in results_by_check.values())
    return RunOutcome(
        run_id,
        target,
        record_count,
        sum(result.error is not None for result in results_by_check.values()),
        finished,
    )


def _log_binding(log: CallLog, binding: Binding, result: _BindingResult | None) -> None:
    code = binding.rule_code
    if result is None:
        log.add(
            logs.RULE_NOT_FOUND,
            f"{code} was skipped, its status is {binding.status}",
            logs.WARNING,
            binding.check,
        )
        return
    function_name = binding.function_name or "AMBIGUOUS"
    qualified_column = f"{binding.table_name}.{binding.column_name}"
    log.add(
        logs.RULE_FOUND,
        f"{code} uses {function_name} on {qualified_column}",
        about=binding.check,
        at=result.started_at,
    )
    if result.error:
        log.add(
            logs.RULE_ERROR, result.error, logs.ERROR, binding.check, at=result.ended_at
        )
    else:
        message = f"{code} checked {result.verdicts} rows"
        log.add(
            logs.RULE_COMPLETE,
            message,
            about=binding.check,
            record_count=result.verdicts,
            at=result.ended_at,
        )


def _log_outcome(log: CallLog, outcome: RunOutcome) -> None:
    if outcome.found_rules:
        totals = (
            f"{outcome.records_processed} checks, {outcome.rules_with_errors} errors"
        )
        log.add(
            logs.COMPLETE,
            f"Run {outcome.validation_id} done: {totals}",
            record_count=outcome.records_processed,
        )
    else:
        log.add(logs.NO_RULES_FOUND, outcome.status_text, logs.WARNING)

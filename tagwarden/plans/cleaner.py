"""Cleaning jobs that update a table's working copy atomically and never modify the source table."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import partial, reduce
from hashlib import sha256
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tagwarden.operators import logs, stages
from tagwarden.operators.bindings import (
    RULE_TAG,
    USABLE,
    CleaningBinding,
    filter_bindings_by_kind,
)
from tagwarden.operators.changes import change_log
from tagwarden.operators.conditions import check_tagged_conditions
from tagwarden.operators.duplicates import deduplicate
from tagwarden.operators.edits import CellEditor
from tagwarden.operators.ordering import Columns
from tagwarden.operators.repair import ListRepair, MatchStrategy, transform_columns
from tagwarden.operators.reviews import (
    APPLIED,
    TABLE_VERSION,
    classify_staged_repairs,
    find_undoable_repairs,
)
from tagwarden.operators.rules import LIST, PATTERN, TRANSFORM
from tagwarden.operators.validation import find_value_error
from tagwarden.operators.violations import check_patterns
from tagwarden.plans.call_log import CallLog
from tagwarden.plans.editing import APPLIED_EDITS
from tagwarden.plans.rulebook import Rulebook
from tagwarden.sources.catalog import Catalog, Subject
from tagwarden.sources.config_rows import collect_config, create_config_df
from tagwarden.sources.schemas import INTEGER, TEXT, build_schema
from tagwarden.sources.scratch import materialize, scratch_scope
from tagwarden.sources.table import StoredTable
from tagwarden.sources.warehouse import Warehouse

# Side tables written by the cleaning jobs.
LIST_REPORT = "list_report"
STAGE_REPORT = "stage_report"
CHANGE_LOG = "change_log"
STAGED_REPAIRS = "staged_repairs"
REPAIR_LOG = "repair_log"
REPAIR_OUTCOMES = "repair_outcomes"

_COUNT_FIELDS = {"nb_rows_cleaned": INTEGER, "nb_rows_changed": INTEGER}
_LIST_REPORT_SCHEMA = build_schema(
    table_name=TEXT, column_name=TEXT, rule_code=TEXT, **_COUNT_FIELDS
)
_STAGE_REPORT_SCHEMA = build_schema(
    stage=TEXT, table_name=TEXT, column_name=TEXT, **_COUNT_FIELDS
)


class TransformationError(RuntimeError):
    """Raised when a transformation rule fails on a cell. The message includes the rule code and column."""


class ConvergenceResult(NamedTuple):
    """Result of iterative cleaning: the rows with `rounds_changed`, the pass count, and whether it converged."""

    rows: DataFrame
    passes: int
    stable: bool


class Cleaner:
    """Repairs tables using the cleaning rules tagged on their columns. Table names are case-insensitive."""

    def __init__(
        self,
        catalog: Catalog,
        rulebook: Rulebook,
        warehouse: Warehouse,
        pick: MatchStrategy = "best",
    ):
        self._catalog = catalog
        self._rulebook = rulebook
        self._warehouse = warehouse
        self._pick = pick

    def plan_repairs(self, table_name: str) -> ListRepair:
        """Compute the repairs for the table's list rules without applying them."""
        subject, bindings = self._open(table_name)
        return ListRepair(subject.rows, bindings, self._pick)

    @scratch_scope()
    def stage_repairs(self, table_name: str) -> DataFrame:
        """Overwrite the table's `STAGED_REPAIRS` with every violating cell and its proposed value."""
        subject = self._catalog[table_name]
        staged_df = self.plan_repairs(table_name).staged(subject.required_key)
        return self._warehouse.side_table(subject, STAGED_REPAIRS).replace(staged_df)

    def apply_staged_repairs(
        self, table_name: str, approved: Column | None = None
    ) -> DataFrame:
        """Apply the staged repairs by row key, optionally filtered by `approved`, and return the table.

        A cell that has changed since its repair was staged keeps its newer value.
        """
        staged_df = (
            self._side_table(table_name, STAGED_REPAIRS)
            .read()
            .filter(F.col("bv") != F.col("old_value"))
        )
        staged_df = staged_df if approved is None else staged_df.filter(approved)
        repaired_df = self._editor(table_name, staged_df).apply(
            staged_df, value="bv", expected="old_value"
        )
        return self._working_copy(table_name).replace(repaired_df)

    def apply_approved_repairs(
        self, table_name: str, reviews_df: DataFrame
    ) -> DataFrame:
        """Apply the staged repairs approved by data stewards and write the `REPAIR_OUTCOMES`.

        Returns every staged repair with its `outcome` and the `final_value` of its cell.
        """
        with self._call("APPLY_APPROVED_REPAIRS", table_name) as log:
            staged_df = self._side_table(table_name, STAGED_REPAIRS).read()
            editor = self._editor(table_name, staged_df)
            outcomes_df = self._side_table(table_name, REPAIR_OUTCOMES).replace(
                classify_staged_repairs(editor, staged_df, reviews_df)
            )
            self._working_copy(table_name).replace(
                editor.apply(
                    outcomes_df.filter(F.col("outcome") == APPLIED), value="bv"
                )
            )
            log.add(
                logs.COMPLETE,
                f"Applied the approved repairs to {editor.subject.qualified_name}",
            )
        return self._editor(table_name, staged_df).with_cell_text(
            outcomes_df, "final_value"
        )

    def undo_repairs(self, table_name: str, rule_code: str) -> DataFrame:
        """Revert one rule's repairs using the old values in the `REPAIR_LOG`, and return the table.

        A cell that was edited or otherwise changed after its repair keeps its newer value.
        """
        with self._call("UNDO_REPAIRS", table_name) as log:
            repairs_df = self._side_table(table_name, REPAIR_LOG).read()
            edits_table = self._side_table(table_name, APPLIED_EDITS)
            editor = self._editor(
                table_name, repairs_df.filter(F.col("rule_code") == rule_code)
            )
            undoable_df = find_undoable_repairs(
                repairs_df,
                edits_table.read() if edits_table.version else None,
                editor.key,
                rule_code,
            )
            reverted_df = self._working_copy(table_name).replace(
                editor.apply(undoable_df, value="old_value", expected="new_value")
            )
            log.add(
                logs.COMPLETE,
                f"Took back the repairs of {rule_code} in {editor.subject.qualified_name}",
            )
        return reverted_df

    @scratch_scope()
    def report_lists(self, table_name: str) -> DataFrame:
        """Overwrite the table's `LIST_REPORT` with the violation and change counts from a dry run of list repair."""
        return self._store_list_report(
            self._catalog[table_name], self.plan_repairs(table_name)
        )

    def clean_lists(self, table_name: str, undoable: bool = False) -> DataFrame:
        """Replace unlisted values with their allowed match, write the `LIST_REPORT`, and return the repaired table.

        If `undoable` is set, every changed cell is appended to the `REPAIR_LOG`. This requires a table key.
        """
        working_copy = self._working_copy(table_name)
        with self._call("CLEAN_LISTS", table_name) as log:
            subject, bindings = self._open(table_name)
            skipped_bindings = [
                binding
                for binding in bindings
                if binding.tag_name == RULE_TAG and binding.kind != LIST
            ]
            _log_skipped_bindings(log, subject, skipped_bindings)
            repair = ListRepair(subject.rows, bindings, self._pick)
            with working_copy.replacing(repair.repaired()) as repaired_df:
                self._store_list_report(subject, repair)
                if undoable:
                    editor = CellEditor(
                        subject, [count.column_name for count in repair.counts]
                    )
                    log_columns = {
                        "new_value": editor.as_stored(F.col("bv")),
                        TABLE_VERSION: F.lit(working_copy.version),
                    }
                    changes_df = (
                        repair.staged(editor.key, changed_only=True)
                        .withColumns(log_columns)
                        .drop("bv")
                    )
                    self._side_table(table_name, REPAIR_LOG).append(changes_df)
            for column, rule_code, found_count, changed_count in repair.counts:
                message = f"{rule_code} found {found_count} unlisted cells and changed {changed_count}"
                log.add(
                    logs.RULE_COMPLETE,
                    message,
                    about=(subject.name, column, rule_code),
                    record_count=changed_count,
                )
            log.add(logs.COMPLETE, f"Repaired {subject.qualified_name}")
        return repaired_df

    def transform(self, table_name: str) -> DataFrame:
        """Apply the table's transformation rules, and return the stored table.

        If a rule fails on a cell, the error is logged and raised as a `TransformationError`, and the table is unchanged.
        """
        with self._call("TRANSFORM_TABLE", table_name) as log:
            subject, bindings = self._open(table_name)
            with _diagnose_transformation_errors(
                log, subject, bindings, lambda: subject.rows
            ):
                transformed_df = self._working_copy(table_name).replace(
                    transform_columns(
                        subject.rows, filter_bindings_by_kind(bindings, TRANSFORM)
                    )
                )
            log.add(logs.COMPLETE, f"Transformed {subject.qualified_name}")
        return transformed_df

    def check_patterns(self, table_name: str) -> DataFrame:
        """Count the checked and failing cells for each pattern rule without modifying the table."""
        subject, bindings = self._open(table_name)
        counts_df = check_patterns(
            subject.rows, filter_bindings_by_kind(bindings, PATTERN)
        )
        return counts_df.select(F.lit(subject.name).alias("table_name"), "*")

    def check_conditions(self, table_name: str) -> DataFrame:
        """Return the cells that violate tagged rules of any operator, without modifying the table."""
        subject = self._warehouse.current(self._catalog[table_name])
        return check_tagged_conditions(
            subject, self._rulebook.tagged_cleaning_rules(subject)
        )

    def deduplicate(
        self, table_name: str, dedup_keys: Sequence[str], order_by: Columns
    ) -> DataFrame:
        """Deduplicate on `dedup_keys`, keeping the first row by `order_by`, and return the stored table."""
        with self._call("DEDUPLICATE_TABLE", table_name) as log:
            subject = self._warehouse.current(self._catalog[table_name])
            deduped_df = self._working_copy(table_name).replace(
                deduplicate(subject.rows, dedup_keys, order_by, subject.key)
            )
            log.add(
                logs.COMPLETE, f"Removed the duplicates of {subject.qualified_name}"
            )
        return deduped_df

    def clean_table(
        self,
        table_name: str,
        dedup_keys: Sequence[str],
        order_by: Columns,
        *,
        job_id: str | None = None,
        save_after: Sequence[str] = (),
        stop_after: str | None = None,
        log_changes: bool = False,
    ) -> DataFrame:
        """Run the full pipeline: list repair, transformation, pattern check and deduplication, in that order.

        Deduplication on `dedup_keys` keeps the first row by `order_by`. Each row's changes and failures
        are recorded in `clean_metrics`. The `STAGE_REPORT` and, if requested, the `CHANGE_LOG` are
        written as side tables. Returns the committed working table.

        The stages run as one plan with one write. To make a long job resumable, pass a `job_id` and
        list the stages to checkpoint in `save_after`; each costs one extra write. Rerunning with the
        same id resumes from the last checkpoint, or is a no-op if the job has finished.
        `stop_after` checkpoints a stage and returns, leaving the working table unchanged.
        """
        checkpoint_stages = {*save_after, stop_after} - {None}
        if checkpoint_stages - set(stages.ROW_STAGES) or (
            checkpoint_stages and job_id is None
        ):
            raise ValueError(
                f"Saving or stopping needs a job id and stages from {stages.ROW_STAGES}"
            )
        job_id = job_id or _new_job_id()
        working_copy = self._working_copy(table_name)
        if working_copy.has(job_id):
            return working_copy.read()

        with self._call("CLEAN_TABLE", table_name, job_id) as log, ExitStack() as stack:
            subject, bindings = self._open(table_name)
            stack.enter_context(self._guarding_transforms(log, subject, bindings))
            _log_skipped_bindings(
                log,
                subject,
                [binding for binding in bindings if binding.status != USABLE],
            )
            # Checkpoints are valid for one version of the working table; if it changes, the job starts over.
            attempt_id = sha256(
                f"{job_id} {working_copy.version}".encode()
            ).hexdigest()[:16]
            checkpoint_table = self._warehouse.side_table(subject, f"job_{attempt_id}")
            tracked_df = self._run_row_stages(
                log,
                subject.rows,
                bindings,
                checkpoint_table,
                checkpoint_stages,
                stop_after,
            )
            if stop_after is not None:
                return subject.rows

            counter = stages.StageCounter(tracked_df)
            input_count = subject.rows.count()
            deduped_df = deduplicate(
                stages.with_metrics(counter.rows), dedup_keys, order_by, subject.key
            )
            with working_copy.replacing(deduped_df, job_id) as cleaned_df:
                removed_count = input_count - cleaned_df.count()
                key_names = ",".join(dedup_keys).upper()
                dedup_counts = stages.StageCount(
                    stages.DEDUPLICATE_STAGE, key_names, removed_count, removed_count
                )
                self._report_stages(
                    log, subject, [*counter.counts(input_count), dedup_counts]
                )
                if log_changes:
                    original_df = subject.rows.drop(stages.METRICS_COLUMN)
                    changes_df = change_log(
                        original_df,
                        cleaned_df,
                        subject.required_key,
                        dedup_keys,
                        groups=tracked_df,
                    )
                    self._warehouse.side_table(subject, CHANGE_LOG).replace(changes_df)
            log.add(logs.COMPLETE, f"Cleaned {subject.qualified_name}")
        return cleaned_df

    def clean_until_stable(
        self, table_name: str, max_passes: int = 10
    ) -> ConvergenceResult:
        """Repeat list repair and transformation until convergence or `max_passes`, and write the final table.

        Both operate on individual cells, so a row left unchanged by one pass has converged. Each pass
        therefore processes only the rows changed by the previous pass.
        """
        with self._log("CLEAN_UNTIL_STABLE", table_name) as log:
            subject, bindings = self._open(table_name)
            pending_df, stable_dfs, converged = (
                subject.rows.withColumn("rounds_changed", F.lit(0).cast("long")),
                [],
                False,
            )
            while not converged and len(stable_dfs) < max_passes:
                with self._guarding_transforms(
                    log, subject.holding(pending_df), bindings
                ):
                    unchanged_df, pending_df, changed_count = self._run_pass(
                        pending_df, bindings
                    )
                pending_df = pending_df.withColumn(
                    "rounds_changed", F.col("rounds_changed") + 1
                )
                stable_dfs.append(unchanged_df)
                converged = changed_count == 0
                log.add(
                    "PASS_COMPLETE",
                    f"Pass {len(stable_dfs)} changed {changed_count} rows",
                    record_count=changed_count,
                )

            result_df = reduce(DataFrame.unionByName, stable_dfs, pending_df)
            self._working_copy(table_name).replace(result_df.drop("rounds_changed"))
            status, level = (
                ("stable", logs.INFO) if converged else ("still changing", logs.WARNING)
            )
            log.add(
                logs.COMPLETE,
                f"{subject.qualified_name} is {status} after {len(stable_dfs)} passes",
                level,
            )
        return ConvergenceResult(result_df, len(stable_dfs), converged)

    def _run_row_stages(
        self,
        log: CallLog,
        df: DataFrame,
        bindings: Sequence[CleaningBinding],
        checkpoint_table: StoredTable,
        checkpoint_stages: Collection[str],
        stop_after: str | None,
    ) -> DataFrame:
        """Run the row-level stages after the last checkpoint, saving the output of those in `checkpoint_stages`."""
        stage_functions = {
            stages.LIST_STAGE: partial(stages.list_stage, pick=self._pick),
            stages.TRANSFORM_STAGE: stages.transform_stage,
            stages.PATTERN_STAGE: stages.pattern_stage,
        }
        start = max(
            (
                index + 1
                for index, stage in enumerate(stages.ROW_STAGES)
                if checkpoint_table.has(stage)
            ),
            default=0,
        )
        end = None if stop_after is None else stages.ROW_STAGES.index(stop_after) + 1
        df = checkpoint_table.read() if start else df
        for stage in stages.ROW_STAGES[start:end]:
            df = stage_functions[stage](df, bindings)
            if stage in checkpoint_stages:
                df = checkpoint_table.replace(df, stage)
                log.add("STAGE_SAVED", f"Stages up to {stage} are finished and stored")
        return df

    def _run_pass(
        self, df: DataFrame, bindings: Sequence[CleaningBinding]
    ) -> tuple[DataFrame, DataFrame, int]:
        """Run one repair and transform pass. Return the unchanged rows, changed rows and changed row count."""
        transforms = filter_bindings_by_kind(bindings, TRANSFORM)
        bound_cells = F.struct(
            *(
                binding.cell
                for binding in filter_bindings_by_kind(bindings, LIST) + transforms
            )
        )
        repaired_df = ListRepair(
            df.withColumn("_before", bound_cells), bindings, self._pick
        ).repaired()
        cleaned_df = transform_columns(repaired_df, transforms).withColumn(
            "_moved", bound_cells != F.col("_before")
        )
        observation = Observation()
        cleaned_df = materialize(
            cleaned_df.drop("_before").observe(
                observation, F.count_if("_moved").alias("moved")
            )
        )
        return (
            cleaned_df.filter("NOT _moved").drop("_moved"),
            cleaned_df.filter("_moved").drop("_moved"),
            observation.get["moved"],
        )

    def _working_copy(self, table_name: str) -> StoredTable:
        return self._warehouse.working_copy(self._catalog[table_name])

    def _open(self, table_name: str) -> tuple[Subject, list[CleaningBinding]]:
        subject = self._warehouse.current(self._catalog[table_name])
        return subject, self._rulebook.cleaning_bindings(subject)

    def _side_table(self, table_name: str, purpose: str) -> StoredTable:
        return self._warehouse.side_table(self._catalog[table_name], purpose)

    def _editor(self, table_name: str, cells_df: DataFrame) -> CellEditor:
        """Create an editor for the current table version, limited to the columns referenced in `cells_df`."""
        columns = [
            row.column_name
            for row in collect_config(cells_df.select("column_name").distinct())
        ]
        return CellEditor(self._warehouse.current(self._catalog[table_name]), columns)

    def _guarding_transforms(
        self, log: CallLog, subject: Subject, bindings: Sequence[CleaningBinding]
    ) -> AbstractContextManager:
        """Return a context manager that diagnoses errors in transformations that run after list repair."""
        return _diagnose_transformation_errors(
            log,
            subject,
            bindings,
            lambda: ListRepair(subject.rows, bindings, self._pick).repaired(),
        )

    @contextmanager
    def _call(
        self, procedure: str, table_name: str, job_id: str | None = None
    ) -> Iterator[CallLog]:
        """Log a call and drop its scratch tables on exit. The call must persist all of its results."""
        with scratch_scope(), self._log(procedure, table_name, job_id) as log:
            yield log

    def _log(
        self, procedure: str, table_name: str, job_id: str | None = None
    ) -> CallLog:
        return CallLog(
            self._warehouse.audit_log(),
            procedure,
            job_id or _new_job_id(),
            f"Cleaning {table_name}",
        )

    def _store_list_report(self, subject: Subject, repair: ListRepair) -> DataFrame:
        rows = [(subject.name, *count) for count in repair.counts]
        report_df = create_config_df(
            self._warehouse.spark, rows, _LIST_REPORT_SCHEMA, one_file=True
        )
        return self._warehouse.side_table(subject, LIST_REPORT).replace(report_df)

    def _report_stages(
        self, log: CallLog, subject: Subject, counts: Sequence[stages.StageCount]
    ) -> None:
        rows = [(stage, subject.name, *rest) for stage, *rest in counts]
        report_df = create_config_df(
            self._warehouse.spark, rows, _STAGE_REPORT_SCHEMA, one_file=True
        )
        self._warehouse.side_table(subject, STAGE_REPORT).replace(report_df)
        for stage, column, found_count, changed_count in counts:
            message = (
                f"Stage {stage} found {found_count} rows and changed {changed_count}"
            )
            log.add(
                "STAGE_COMPLETE",
                message,
                about=(subject.name, column, None),
                record_count=changed_count,
            )


@contextmanager
def _diagnose_transformation_errors(
    log: CallLog,
    subject: Subject,
    bindings: Sequence[CleaningBinding],
    input_rows: Callable[[], DataFrame],
) -> Iterator[None]:
    """If the block raises, rerun each transformation in isolation on its input and report those that fail."""
    try:
        yield
    except Exception as error:
        transforms = filter_bindings_by_kind(bindings, TRANSFORM)
        messages = []
        input_df = input_rows() if transforms else None
        for binding in transforms:
            if cause := find_value_error(
                transform_columns(input_df.select(binding.cell), [binding])
            ):
                messages.append(
                    f"Error processing rule {binding.rule_code} on {binding.column_name}: {cause}"
                )
                log.add(
                    logs.RULE_ERROR,
                    messages[-1],
                    logs.ERROR,
                    (subject.name, binding.column_name, binding.rule_code),
                )
        if messages:
            raise TransformationError("\n".join(messages)) from error
        raise


def _new_job_id() -> str:
    return f"CLEAN_{uuid4().hex}"


def _log_skipped_bindings(
    log: CallLog, subject: Subject, bindings: Sequence[CleaningBinding]
) -> None:
    for binding in bindings:
        reason, level = (
            ("not a list rule", logs.INFO)
            if binding.status == USABLE
            else (binding.status, logs.WARNING)
        )
        context = subject.name, binding.column_name, binding.rule_code
        log.add(
            "RULE_SKIPPED",
            f"{binding.rule_code} was passed over: {reason}",
            level,
            context,
        )

"""Jobs that merge and validate batches of cell edits."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagwarden.functions.text import cell
from tagwarden.operators.edits import CellEditor
from tagwarden.operators.ordering import last_write_wins
from tagwarden.operators.reviews import TABLE_VERSION
from tagwarden.operators.validation import BoundCheck, verdicts
from tagwarden.sources.catalog import Subject
from tagwarden.sources.schemas import FLAG, TEXT, build_schema
from tagwarden.sources.scratch import materialize, scratch_scope
from tagwarden.sources.warehouse import Warehouse

APPLIED_EDITS = "applied_edits"
REJECTED_EDITS = "rejected_edits"


@scratch_scope()
def merge_edits(
    warehouse: Warehouse, subject: Subject, edits: DataFrame, editable: Sequence[str]
) -> DataFrame:
    """Merge the latest edit for each cell into the table's working copy, and return the applied edits.

    Applied edits are appended to the `APPLIED_EDITS` side table, and `REJECTED_EDITS` is overwritten
    with this batch's rejected edits. Merging the same batch again leaves cell values unchanged.
    """
    editor = CellEditor(warehouse.current(subject), editable)
    latest_edits_df, rejected_df = editor.split(edits)
    working_copy = warehouse.working_copy(subject)
    applied_table = warehouse.side_table(subject, APPLIED_EDITS)
    batch_id = uuid4().hex
    applied_table.append(
        latest_edits_df.withColumns(
            {TABLE_VERSION: F.lit(working_copy.version), "batch": F.lit(batch_id)}
        )
    )
    latest_edits_df = (
        applied_table.read()
        .filter(F.col("batch") == batch_id)
        .drop(TABLE_VERSION, "batch")
    )
    with working_copy.replacing(editor.apply(latest_edits_df)):
        warehouse.side_table(subject, REJECTED_EDITS).replace(rejected_df)
    return latest_edits_df


class CellVerdicts:
    """Stored validation results per row, column and rule of one table, updated incrementally from edits."""

    def __init__(
        self, warehouse: Warehouse, subject: Subject, checks: Sequence[BoundCheck]
    ):
        self._subject = subject
        self._checks = checks
        self._key = [subject.required_key, "column_name", "rule_code"]
        result_schema = build_schema(column_name=TEXT, rule_code=TEXT, is_valid=FLAG)
        schema = StructType([subject.rows.schema[subject.key], *result_schema])
        table_name = f"{subject.qualified_name}.verdicts"
        self.table = warehouse.upsert_table(
            table_name, schema, self._key, last_write_wins(*self._key)
        )

    def judge_all(self) -> None:
        """Validate the whole table and overwrite the stored results."""
        self.table.replace(
            verdicts(self._subject.rows, self._checks, keep=[cell(self._subject.key)])
        )

    def judge_edits(self, edits: DataFrame, editable: Sequence[str]) -> DataFrame:
        """Upsert the edited cells' validation results, and return the old (`was_valid`) and new (`is_valid`) results."""
        editor = CellEditor(self._subject, editable)
        new_results_df = materialize(
            editor.verdicts(editor.split(edits)[0], self._checks)
        )
        previous_results_df = self.table.read().withColumnRenamed(
            "is_valid", "was_valid"
        )
        self.table.upsert(new_results_df)
        return new_results_df.join(previous_results_df, self._key, "left").select(
            *self._key, "was_valid", "is_valid"
        )

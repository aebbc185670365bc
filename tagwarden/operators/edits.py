"""Merge staged cell edits into a table by row key.

An edit is a row with `edit_id`, the table's key, `column_name`, `new_value` (a string, or null to clear
the cell) and `edited_at`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructField

from tagwarden.functions.text import cell, col_as_string, matches_whole
from tagwarden.functions.times import parse_date
from tagwarden.operators.bindings import CleaningBinding
from tagwarden.operators.joins import LookupTable
from tagwarden.operators.ordering import keep_first
from tagwarden.operators.repair import ListRepair
from tagwarden.operators.validation import BoundCheck, explode_checks
from tagwarden.sources.catalog import Subject
from tagwarden.sources.schemas import FLAG, find_field, build_schema

_INTEGER = "-?[0-9]{1,18}"


class CellEditor:
    """Validates and applies edits to the editable columns of a keyed table."""

    def __init__(self, subject: Subject, editable_columns: Sequence[str]):
        self.subject = subject
        self.key = subject.required_key
        self._fields = {
            name.upper(): find_field(subject.rows.schema, name)
            for name in editable_columns
        }
        if self.key.upper() in self._fields:
            raise ValueError(f"The key of {subject.name} cannot be edited")
        if missing_columns := [
            name for name, field in self._fields.items() if field is None
        ]:
            raise ValueError(f"{subject.name} has no columns {missing_columns}")

    def split(self, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the latest valid edit for each cell, and the rejected edits with a `reason`.

        Only distinct keys are checked against the table, so a row with many edits needs one lookup,
        and a small batch does not shuffle the table's keys.
        """
        edit_keys = LookupTable.of(edits.select(cell(self.key)).distinct())
        table_keys = self.subject.rows.select(cell(self.key))
        if edit_keys.fits_broadcast:
            table_keys = edit_keys.attach(table_keys, [self.key], "left_semi")
        unmatched_keys = edit_keys.entries.join(table_keys, self.key, "left_anti")
        flagged = LookupTable.of(
            unmatched_keys.withColumn("_unknown", F.lit(True))
        ).attach(edits, [self.key])

        column = F.upper("column_name")
        new_value = F.col("new_value")
        reason = F.when(
            cell(self.key).isNull() | F.col("_unknown"), "no row has this key"
        )
        reason = reason.when(
            column.isNull() | ~column.isin(list(self._fields)),
            "the column cannot be edited",
        )
        for name, field in self._fields.items():
            type_mismatch = (
                (column == name)
                & new_value.isNotNull()
                & _try_cast(new_value, field).isNull()
            )
            reason = reason.when(
                type_mismatch, f"the value is not a {field.dataType.simpleString()}"
            )

        validated = flagged.select(*map(cell, edits.columns), reason.alias("reason"))
        accepted = (
            validated.filter(F.col("reason").isNull())
            .drop("reason")
            .withColumn("column_name", column)
        )
        return self.latest_per_cell(accepted), validated.filter(
            F.col("reason").isNotNull()
        )

    def latest_per_cell(self, edits: DataFrame) -> DataFrame:
        """Return the latest edit per key and column. Null timestamps are oldest; the highest `edit_id` breaks ties."""
        return keep_first(
            edits,
            [cell(self.key), "column_name"],
            [F.desc_nulls_last("edited_at"), F.desc("edit_id")],
        )

    def apply(
        self, changes: DataFrame, value: str = "new_value", expected: str | None = None
    ) -> DataFrame:
        """Return the table with the changes applied, using a single join on the key.

        `changes` must have at most one row per key and upper-cased `column_name`. A cell is left unchanged
        if `value` cannot be cast to its type, or if its current string value differs from the `expected` column.
        """
        change = F.struct(
            F.col(value).alias("text"),
            *([F.col(expected).alias("expected")] if expected else []),
        )
        # A row has at most one change per editable column.
        changes_by_column = F.map_from_entries(
            F.collect_list(F.struct("column_name", change))
        ).alias("_changes")
        joined = self.subject.rows.join(
            changes.groupBy(cell(self.key)).agg(changes_by_column), self.key, "left"
        )

        def merge_column(name: str, field: StructField) -> Column:
            cell_change = F.try_element_at("_changes", F.lit(name))
            old_value = cell(field.name)
            new_value = F.when(
                cell_change["text"].isNotNull(),
                F.coalesce(cell_change["text"].try_cast(field.dataType), old_value),
            )
            return F.when(
                (
                    cell_change["expected"] == col_as_string(field.name)
                    if expected
                    else cell_change.isNotNull()
                ),
                new_value,
            ).otherwise(old_value)

        edited = joined.withColumns(
            {
                field.name: merge_column(name, field)
                for name, field in self._fields.items()
            }
        )
        return edited.select(*map(cell, self.subject.rows.columns))

    def with_cell_text(self, cells: DataFrame, output_col: str) -> DataFrame:
        """Add the current string value of each cell, looked up by key and editable `column_name`."""
        values_by_column = F.create_map(
            *(
                item
                for column, field in self._fields.items()
                for item in (F.lit(column), col_as_string(field.name))
            )
        )
        current_values = self.subject.rows.select(
            cell(self.key), values_by_column.cast("map<string, string>").alias("_texts")
        )
        return (
            cells.join(current_values, self.key, "left")
            .withColumn(output_col, F.try_element_at("_texts", "column_name"))
            .drop("_texts")
        )

    def as_stored(self, text: Column) -> Column:
        """Cast a string to the type of the column named in `column_name` and back; null if the cast fails."""
        casts = (
            F.when(
                F.col("column_name") == name,
                text.try_cast(field.dataType).cast("string"),
            )
            for name, field in self._fields.items()
        )
        return F.coalesce(*casts, F.lit(None).cast("string"))

    def with_clean_value(
        self, latest_edits: DataFrame, bindings: Sequence[CleaningBinding]
    ) -> DataFrame:
        """Add `clean_value`, the edited value after list repair, as a string."""
        editable_bindings = [
            binding for binding in bindings if binding.column_name in self._fields
        ]
        repaired = ListRepair(
            self._as_sparse_rows(latest_edits), editable_bindings
        ).repaired()
        clean_value = F.coalesce(
            *(cell(field.name).cast("string") for field in self._fields.values())
        )
        return repaired.select("_edit.*", clean_value.alias("clean_value"))

    def verdicts(
        self, latest_edits: DataFrame, checks: Sequence[BoundCheck]
    ) -> DataFrame:
        """Validate only the edited cells, returning the key, `column_name`, `rule_code` and `is_valid`."""
        editable_checks = [
            check for check in checks if check.binding.column_name in self._fields
        ]

        def build_check_columns(check: BoundCheck) -> list[Column]:
            applies = F.col("_edit.column_name") == check.binding.column_name
            return [applies, F.when(applies, check.verdict)]

        key = F.col("_edit")[self.key].alias(self.key)
        check_results = explode_checks(
            self._as_sparse_rows(latest_edits),
            editable_checks,
            build_schema(applies=FLAG, is_valid=FLAG),
            build_check_columns,
            [key],
        )
        return check_results.filter("applies").drop("applies")

    def _as_sparse_rows(self, latest_edits: DataFrame) -> DataFrame:
        """Convert each edit to a table row with only the edited column set, so that table rules apply to it."""
        columns = (
            F.when(
                F.col("column_name") == name, _try_cast(F.col("new_value"), field)
            ).alias(field.name)
            for name, field in self._fields.items()
        )
        return latest_edits.select(F.struct("*").alias("_edit"), *columns)


def _try_cast(text: Column, field: StructField) -> Column:
    """Cast a string to the field's type, parsing integers and dates strictly; null if it is invalid."""
    if isinstance(field.dataType, IntegralType):
        return F.when(matches_whole(text, _INTEGER), text.try_cast(field.dataType))
    return (
        parse_date(text)
        if isinstance(field.dataType, DateType)
        else text.try_cast(field.dataType)
    )

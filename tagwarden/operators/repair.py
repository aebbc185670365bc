"""Rule-based cell repair: replace values missing from an allowed list with their match, and apply transformations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from operator import or_
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwarden.functions.text import cell
from tagwarden.operators.bindings import (
    NUMBER_VALUES,
    STRING_VALUES,
    CleaningBinding,
    filter_bindings_by_kind,
)
from tagwarden.operators.joins import LookupTable
from tagwarden.operators.matching import (
    match_numbers,
    match_strings,
    count_observed_values,
)
from tagwarden.operators.ordering import top_n_per_group
from tagwarden.operators.rows import explode_records
from tagwarden.operators.rules import LIST
from tagwarden.operators.violations import is_unlisted
from tagwarden.sources.config_rows import collect_config, create_config_df
from tagwarden.sources.schemas import INTEGER, TEXT, find_field, build_schema

# "best" selects the closest allowed value. "legacy" keeps the previous behavior: the least similar
# string that still passes the threshold, or the largest number.
MatchStrategy = Literal["best", "legacy"]


class RepairCount(NamedTuple):
    """The number of cells that violate a rule, and how many of them the repair changes."""

    column_name: str
    rule_code: str
    nb_rows_cleaned: int
    nb_rows_changed: int


REPAIR_COUNTS_SCHEMA = build_schema(
    column_name=TEXT, rule_code=TEXT, nb_rows_cleaned=INTEGER, nb_rows_changed=INTEGER
)


class ListRepair:
    """Compute and apply the repairs for a table's list-of-values rules.

    The constructor matches each distinct unlisted value once and materializes the result as a repair
    map. The methods join that map by value, so the table needs no key. If a column's repair map is
    too large to broadcast, only the violating rows are shuffled.
    """

    def __init__(
        self,
        rows: DataFrame,
        bindings: Sequence[CleaningBinding],
        pick: MatchStrategy = "best",
    ):
        if pick not in ("best", "legacy"):
            raise ValueError(f"Unknown pick {pick!r}; choose 'best' or 'legacy'")
        self._rows = rows
        self._lists = filter_bindings_by_kind(bindings, LIST)
        unlisted_df = count_observed_values(rows, self._lists, unlisted_only=True)

        def find_matches(
            match_fn: Callable[..., DataFrame], value_type: str
        ) -> DataFrame:
            list_bindings = filter_bindings_by_kind(bindings, LIST, value_type)
            # Referencing the count prevents filter pushdown below the aggregation, so both value types share one scan.
            filter_col = F.when(F.col("row_count") > 0, F.col("column_name"))
            matches_df = match_fn(
                unlisted_df.filter(
                    filter_col.isin([binding.column_name for binding in list_bindings])
                ),
                list_bindings,
            )
            return matches_df.select(
                "column_name",
                "raw_value",
                "row_count",
                F.col(f"{pick}_value").alias("item"),
            )

        # A match changes a cell only if it can be cast to the column's type and still differs after the cast.
        stored_value = F.col("item")
        for binding in self._lists:
            if binding.field.dataType != TEXT:
                cast_value = (
                    F.col("item").try_cast(binding.field.dataType).cast("string")
                )
                stored_value = F.when(
                    F.col("column_name") == binding.column_name, cast_value
                ).otherwise(stored_value)
        matches_df = find_matches(match_strings, STRING_VALUES).unionByName(
            find_matches(match_numbers, NUMBER_VALUES)
        )
        self._map = LookupTable.of(
            matches_df.withColumn("changes", stored_value != F.col("raw_value"))
        )

    @cached_property
    def counts(self) -> list[RepairCount]:
        """Counts per list rule, including zeros. Computed from the repair map to avoid another table scan."""
        changed_row_count = F.when(F.col("changes"), F.col("row_count")).otherwise(0)
        totals_df = self._map.entries.groupBy("column_name").agg(
            F.sum("row_count"), F.sum(changed_row_count)
        )
        counts_by_column = {
            column: counts for column, *counts in collect_config(totals_df)
        }
        return [
            RepairCount(
                binding.column_name,
                binding.rule_code,
                *counts_by_column.get(binding.column_name, (0, 0)),
            )
            for binding in self._lists
        ]

    def repaired(self) -> DataFrame:
        """Return the table with all repairs applied. Null, allowed and unmatched values are unchanged."""
        bindings_to_repair = [
            binding
            for binding, count in zip(self._lists, self.counts)
            if count.nb_rows_changed
        ]
        repairs = [
            _ColumnRepairMap.of(self._map, binding) for binding in bindings_to_repair
        ]
        rows = self._rows
        if shuffle_repairs := [
            repair for repair in repairs if not repair.items.fits_broadcast
        ]:
            # Shuffle only the rows that may need one of these repairs.
            has_violation = reduce(
                or_, (is_unlisted(repair.binding) for repair in shuffle_repairs)
            ).eqNullSafe(True)
            rows = rows.filter(~has_violation).unionByName(
                _apply_column_repairs(shuffle_repairs, rows.filter(has_violation))
            )
        return _apply_column_repairs(
            [repair for repair in repairs if repair.items.fits_broadcast], rows
        )

    def staged(self, key: str, changed_only: bool = False) -> DataFrame:
        """Return one row per violating cell, with its `old_value` and the proposed value `bv`.

        With `changed_only`, include only the cells that the repair would change.
        """
        records = [
            (
                binding.column_name,
                binding.rule_code,
                F.when(is_unlisted(binding), binding.text),
            )
            for binding in self._lists
        ]
        cells_df = explode_records(
            self._rows,
            build_schema(column_name=TEXT, rule_code=TEXT, raw_value=TEXT),
            records,
            [cell(key)],
        )
        condition, join_type = (
            (F.col("changes"), "inner")
            if changed_only
            else (F.col("item").isNotNull(), "left")
        )
        lookup = self._map.narrow(
            lambda entries: entries.filter(condition).select(
                "column_name", "raw_value", "item"
            )
        )
        proposed_df = lookup.attach(
            cells_df.filter(F.col("raw_value").isNotNull()),
            ["column_name", "raw_value"],
            join_type,
        )
        old_value = F.col("raw_value").alias("old_value")
        proposed_value = F.coalesce("item", "raw_value").alias("bv")
        return proposed_df.select(
            cell(key), "column_name", "rule_code", old_value, proposed_value
        )

    def top_values(self, n: int) -> DataFrame:
        """Return each rule's `n` most frequent invalid values, with their share of violations and replacements."""
        totals_df = create_config_df(
            self._rows.sparkSession, self.counts, REPAIR_COUNTS_SCHEMA
        )
        top_df = top_n_per_group(
            self._map.entries, ["column_name"], [F.desc("row_count"), "raw_value"], n
        )
        return top_df.join(totals_df, "column_name").select(
            "column_name",
            "position",
            F.col("raw_value").alias("bad_value"),
            "row_count",
            (F.col("row_count") / F.col("nb_rows_cleaned")).alias("violation_share"),
            F.col("item").alias("repaired_to"),
        )


class _ColumnRepairMap(NamedTuple):
    """The repair map for one column, from invalid value (`_bad`) to replacement (`_item`)."""

    binding: CleaningBinding
    items: LookupTable

    @classmethod
    def of(cls, repair_map: LookupTable, binding: CleaningBinding) -> _ColumnRepairMap:
        condition = (F.col("column_name") == binding.column_name) & F.col("changes")
        select_exprs = "raw_value AS _bad", "item AS _item"
        return cls(
            binding,
            repair_map.narrow(
                lambda entries: entries.filter(condition).selectExpr(*select_exprs)
            ),
        )


def _apply_column_repairs(
    repairs: Sequence[_ColumnRepairMap], rows: DataFrame
) -> DataFrame:
    for binding, lookup in repairs:
        joined_df = lookup.attach(rows.withColumn("_bad", binding.text), ["_bad"])
        repaired_value = F.coalesce(
            F.col("_item").try_cast(binding.field.dataType), binding.cell
        )
        rows = joined_df.withColumn(binding.field.name, repaired_value).drop(
            "_bad", "_item"
        )
    return rows


def transform_columns(
    rows: DataFrame, transforms: Sequence[CleaningBinding]
) -> DataFrame:
    """Apply each rule's SQL expression to its bound column, with `value` referring to the current value.

    Column types are preserved; if a result cannot be cast to the column's type, the original value is kept.
    Rule expressions run with the job's privileges, so they must come from trusted authors.
    """
    # Temporarily rename any existing `value` column, because the expressions use that name.
    value_field = find_field(rows.schema, "value")
    rows = rows.withColumnRenamed("value", "_value")
    for binding in transforms:
        name = "_value" if binding.column_name == "VALUE" else binding.field.name
        result = F.expr(binding.expression)
        cast_result = F.when(
            result.isNotNull(),
            F.coalesce(result.try_cast(binding.field.dataType), "value"),
        )
        rows = (
            rows.withColumn("value", cell(name))
            .withColumn(name, cast_result)
            .drop("value")
        )
    return rows.withColumnRenamed("_value", value_field.name) if value_field else rows

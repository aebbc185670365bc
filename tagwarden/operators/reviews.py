"""Determine which staged repairs to apply and which earlier repairs can be undone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwarden.functions.text import cell
from tagwarden.operators.edits import CellEditor
from tagwarden.operators.joins import LookupTable
from tagwarden.operators.ordering import keep_first

APPLIED = "applied"

# The column used to order recorded repairs and edits: the table version that each was applied to.
TABLE_VERSION = "table_version"

_SUGGESTION_COLUMNS = ("rule_code", "old_value", "bv")


def classify_staged_repairs(
    editor: CellEditor, staged_df: DataFrame, reviews_df: DataFrame
) -> DataFrame:
    """Add each staged repair's `outcome`: no_match, stale, pending, rejected or applied, in order of precedence.

    A repair is stale if its cell has changed since staging. Otherwise the latest review decision for the same
    rule, old value and proposed value applies. Reviews without a timestamp rank as oldest, and the highest
    review id breaks ties.
    """
    decided_df = reviews_df.dropna(subset="accepted").withColumnsRenamed(
        {"bad_value": "old_value", "proposed_value": "bv"}
    )
    latest_df = keep_first(
        decided_df,
        _SUGGESTION_COLUMNS,
        [F.desc_nulls_last("reviewed_at"), F.desc("review_id")],
    )
    decision_lookup = LookupTable.of(latest_df.select(*_SUGGESTION_COLUMNS, "accepted"))
    joined_df = decision_lookup.attach(
        editor.with_cell_text(staged_df, "now"), _SUGGESTION_COLUMNS
    )

    old_value = F.col("old_value")
    accepted = F.col("accepted")
    outcome = (
        F.when(
            F.coalesce(editor.as_stored(F.col("bv")), old_value) == old_value,
            "no_match",
        )
        .when(~old_value.eqNullSafe(F.col("now")), "stale")
        .when(accepted.isNull(), "pending")
        .when(~accepted, "rejected")
        .otherwise(APPLIED)
    )
    return joined_df.select(*map(cell, staged_df.columns), outcome.alias("outcome"))


def find_undoable_repairs(
    repairs_df: DataFrame, edits_df: DataFrame | None, key: str, rule_code: str
) -> DataFrame:
    """Return a rule's recorded repairs that are still the latest change to their cell."""
    events_df = repairs_df
    if edits_df is not None:
        events_df = repairs_df.unionByName(
            edits_df.select(cell(key), "column_name", TABLE_VERSION),
            allowMissingColumns=True,
        )
    latest_df = keep_first(
        events_df, [cell(key), "column_name"], [F.desc(TABLE_VERSION), "rule_code"]
    )
    return latest_df.filter(F.col("rule_code") == rule_code)

"""Diff a table against its cleaned version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwarden.functions.text import cell, col_as_string
from tagwarden.operators.duplicates import assign_survivors
from tagwarden.operators.rows import explode_records
from tagwarden.sources.schemas import TEXT, build_schema


def change_log(
    before_df: DataFrame,
    after_df: DataFrame,
    key_col: str,
    dedup_cols: Sequence[str],
    groups: DataFrame,
) -> DataFrame:
    """Return one row per changed cell in a surviving row, and one per removed row with its `survivor_key`.

    `groups` holds every input row's key and its `dedup_cols` values at the time of deduplication,
    since cleaning may have changed them.
    """
    value_cols = [name for name in before_df.columns if name != key_col]
    cleaned_df = after_df.select(
        cell(key_col),
        F.struct(*(col_as_string(name).alias(name) for name in value_cols)).alias(
            "_after"
        ),
    )
    records = [
        (name.upper(), "changed", col_as_string(name), F.col("_after")[name])
        for name in value_cols
    ]
    schema = build_schema(column_name=TEXT, action=TEXT, old_value=TEXT, new_value=TEXT)
    cells_df = explode_records(
        before_df.join(cleaned_df, key_col), schema, records, [cell(key_col)]
    )
    changed_df = cells_df.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))

    dropped_df = groups.select(cell(key_col), *map(cell, dedup_cols)).join(
        after_df.select(cell(key_col)), key_col, "left_anti"
    )
    removals_df = assign_survivors(dropped_df, after_df, key_col, dedup_cols).select(
        cell(key_col),
        F.lit("*").alias("column_name"),
        F.lit("removed").alias("action"),
        "survivor_key",
    )
    return changed_df.unionByName(removals_df, allowMissingColumns=True)

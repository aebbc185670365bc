"""General DataFrame helpers for adding, populating and updating columns, and querying rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tagwarden.functions.text import cell, col_as_string
from tagwarden.sources.schemas import find_field


def add_column(df: DataFrame, name: str, data_type: DataType | str) -> DataFrame:
    """Add a null column unless one with that name already exists (case-insensitive)."""
    return (
        df
        if find_field(df.schema, name)
        else df.withColumn(name, F.lit(None).cast(data_type))
    )


def assign_uuid(df: DataFrame, name: str = "uuid", key: str | None = None) -> DataFrame:
    """Assign a unique UUID-formatted id to each row that has none, preserving existing ids.

    With a unique `key`, the id is deterministic: 128 bits of the key's SHA-256 hash. Otherwise it
    is random, so materialize the result before referencing the ids.
    """
    if key is None:
        generated_id = F.uuid()
    else:
        generated_id = F.regexp_replace(
            F.sha2(col_as_string(key), 256),
            "(.{8})(.{4})(.{4})(.{4})(.{12}).*",
            "$1-$2-$3-$4-$5",
        )
    return add_column(df, name, "string").withColumn(
        name, F.coalesce(cell(name), generated_id)
    )


def derive_mapped_column(
    df: DataFrame, source_column: str, target_column: str, mapping: Mapping[Any, Any]
) -> DataFrame:
    """Derive a column by looking up `source_column` in a small mapping. Null and unmapped values yield null."""
    lookup = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return df.withColumn(target_column, F.try_element_at(lookup, cell(source_column)))


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Any]
) -> DataFrame:
    """Set columns to constants or expressions where the condition is true. Expressions read pre-update values."""
    updates = {}
    for name, value in values.items():
        field = find_field(df.schema, name)
        if field is None:
            raise ValueError(f"No column {name!r} to update")
        updates[field.name] = F.when(
            condition, F.lit(value).cast(field.dataType)
        ).otherwise(cell(field.name))
    return df.withColumns(updates)


def inspect_rows(
    df: DataFrame,
    filters: Mapping[str, Any] | None = None,
    order_by: Sequence[Column | str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Filter, sort and limit rows. `filters` maps each column to a value, None, or a list of values such as keys."""
    for name, value in (filters or {}).items():
        is_collection = isinstance(value, (list, tuple, set))
        df = df.filter(
            cell(name).isin(list(value))
            if is_collection
            else cell(name).eqNullSafe(value)
        )
    ordered_df = df.orderBy(*order_by) if order_by else df
    return ordered_df if limit is None else ordered_df.limit(limit)


def distinct_values(df: DataFrame, name: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(cell(name)).distinct()


def explode_records(
    df: DataFrame,
    schema: StructType,
    records: Sequence[Sequence[Any]],
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Explode each row into one row per record, in a single scan and without a shuffle.

    A record is a tuple of constants or expressions matching `schema`. This allows any number of
    rules or columns to be evaluated in one pass over the table.
    """
    if not records:
        return explode_records(
            df.filter(F.lit(False)), schema, [[None] * len(schema)], keep
        )
    temp_columns, stack_args = {}, []
    for record in records:
        for value, field in zip(record, schema, strict=True):
            name = f"_item{len(temp_columns)}"
            temp_columns[name] = F.lit(value)
            stack_args.append(f"CAST({name} AS {field.dataType.simpleString()})")
    stack_expr = F.expr(f"stack({len(records)}, {', '.join(stack_args)})").alias(
        *schema.names
    )
    return df.withColumns(temp_columns).select(*keep, stack_expr)

"""Data profiling ahead of writing rules: column statistics and suggested allowed values, patterns and tags.

Every function scans each table once, regardless of the number of columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tagwarden.functions.checks import Check
from tagwarden.functions.text import cell, col_as_string, character_shape, is_filled
from tagwarden.operators.ordering import top_n_per_group
from tagwarden.operators.rows import explode_records
from tagwarden.operators.rules import ACTIVE
from tagwarden.sources.catalog import Subject
from tagwarden.sources.config_rows import create_config_df
from tagwarden.sources.schemas import INTEGER, TEXT, build_schema

_COLUMN_KEY = ["table_name", "column_name"]


def column_profile(subjects: Sequence[Subject]) -> DataFrame:
    """Return each column's row, null, blank and exact distinct counts, length range and most frequent value."""
    counts = _value_counts(
        subjects, lambda subject: subject.rows.columns, lambda text: text
    )
    zero_counts = [
        (subject.name, name.upper(), None, 0)
        for subject in subjects
        for name in subject.rows.columns
    ]
    counts = counts.unionByName(
        create_config_df(counts.sparkSession, zero_counts, counts.schema)
    )

    value = F.col("value")
    row_count = F.col("row_count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-row_count).alias("negated"), value))
    )
    return counts.groupBy(*_COLUMN_KEY).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(value.isNull(), row_count)).alias("null_count"),
        F.sum(F.when(F.trim(value) == "", row_count).otherwise(0)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.min(F.length(value)).cast("long").alias("min_length"),
        F.max(F.length(value)).cast("long").alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.zeroifnull(-most_frequent["negated"]).alias("top_count"),
    )


def suggest_allowed_values(
    subjects: Sequence[Subject],
    min_frequency_percent: int = 3,
    min_coverage_percent: int = 75,
) -> DataFrame:
    """Suggest a string column's frequent values as its allowed values if they cover enough of its non-blank rows."""
    counts = _value_counts(
        subjects, _text_columns, lambda text: F.when(is_filled(text), text)
    )
    top_values = _top_values(counts, 100 // min_frequency_percent)
    frequent_values = top_values.filter(
        100 * F.col("row_count") >= min_frequency_percent * F.col("cells")
    )
    coverage_df = frequent_values.withColumn(
        "covered", F.sum("row_count").over(Window.partitionBy(*_COLUMN_KEY))
    )
    return coverage_df.filter(
        100 * F.col("covered") >= min_coverage_percent * F.col("cells")
    ).select(
        *_COLUMN_KEY,
        "position",
        F.col("value").alias("allowed_value"),
        "row_count",
        (F.col("covered") / F.col("cells")).alias("coverage"),
    )


def suggest_patterns(subjects: Sequence[Subject], count: int = 5) -> DataFrame:
    """Return each string column's most frequent character shapes, with their share of its non-null values."""
    return _top_values(
        _value_counts(subjects, _text_columns, character_shape), count
    ).select(
        *_COLUMN_KEY,
        "position",
        F.col("value").alias("shape"),
        "row_count",
        (F.col("row_count") / F.col("cells")).alias("cell_share"),
    )


def suggest_column_tags(
    subjects: Sequence[Subject],
    bindings: DataFrame,
    checks: Mapping[str, Check],
    min_pass_percent: int = 70,
) -> DataFrame:
    """Run each check on each string column and suggest it if enough non-blank values pass and no tag applies it."""
    schema = build_schema(
        object_schema=TEXT,
        table_name=TEXT,
        column_name=TEXT,
        function_name=TEXT,
        filled_cells=INTEGER,
        passing_cells=INTEGER,
    )

    def evaluate_checks(subject: Subject) -> DataFrame:
        counts, records = [], []
        for name in _text_columns(subject):
            for function_name, check in checks.items():
                filled_col = f"filled{len(records)}"
                passing_col = f"passing{len(records)}"
                counts.append(F.count_if(is_filled(cell(name))).alias(filled_col))
                counts.append(
                    F.count_if(
                        is_filled(cell(name)) & check.predicate(cell(name))
                    ).alias(passing_col)
                )
                records.append(
                    (
                        subject.schema,
                        subject.name,
                        name.upper(),
                        function_name,
                        F.col(filled_col),
                        F.col(passing_col),
                    )
                )
        return explode_records(subject.rows.select(*counts), schema, records)

    join_keys = ["object_schema", *_COLUMN_KEY, "function_name"]
    tagged = (
        bindings.filter(F.col("status") == ACTIVE)
        .select(*join_keys)
        .distinct()
        .withColumn("tagged", F.lit(True))
    )
    results = (
        reduce(DataFrame.unionByName, map(evaluate_checks, subjects))
        .join(tagged, join_keys, "left")
        .fillna({"tagged": False})
    )
    meets_threshold = (F.col("filled_cells") > 0) & (
        100 * F.col("passing_cells") >= min_pass_percent * F.col("filled_cells")
    )
    return results.withColumn("suggested", meets_threshold & ~F.col("tagged")).drop(
        "object_schema"
    )


def _text_columns(subject: Subject) -> list[str]:
    return [
        field.name
        for field in subject.rows.schema
        if isinstance(field.dataType, StringType)
    ]


def _value_counts(
    subjects: Sequence[Subject],
    get_columns: Callable[[Subject], Sequence[str]],
    transform: Callable[[Column], Column],
) -> DataFrame:
    """Return the `row_count` per table, column and `value`, after casting to string and applying `transform`."""
    schema = build_schema(table_name=TEXT, column_name=TEXT, value=TEXT)
    unpivoted_dfs = (
        explode_records(
            subject.rows,
            schema,
            [
                (subject.name, name.upper(), transform(col_as_string(name)))
                for name in get_columns(subject)
            ],
        )
        for subject in subjects
    )
    return (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .groupBy(*schema.names)
        .agg(F.count("*").alias("row_count"))
    )


def _top_values(counts: DataFrame, count: int) -> DataFrame:
    """Return each column's most frequent non-null values, with the column's total non-null count as `cells`."""
    counts = counts.filter(F.col("value").isNotNull())
    totals = counts.groupBy(*_COLUMN_KEY).agg(F.sum("row_count").alias("cells"))
    return top_n_per_group(
        counts, _COLUMN_KEY, [F.desc("row_count"), "value"], count
    ).join(totals, _COLUMN_KEY)

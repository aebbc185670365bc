"""Shared test helpers: result comparison and reference implementations of the operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from fractions import Fraction
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagwarden import Project
from tagwarden.queries import plain_sql
from tagwarden.queries.crm import SCHEMAS
from tagwarden.sources.config_rows import create_config_df
from tagwarden.sources.schemas import CONTROL_TABLE_SCHEMAS
from tagwarden.sources.table import StoredTable

# Table schemas for the customer database. It stores no custom checks, so dq_functions is excluded.
TABLE_SCHEMAS = {
    name: schema
    for name, schema in {**CONTROL_TABLE_SCHEMAS, **SCHEMAS}.items()
    if name != "dq_functions"
}


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    return create_config_df(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def write_rows(path: Path, schema: StructType, rows: Iterable[dict]) -> None:
    """Write rows to a Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def create_small_project(
    spark: SparkSession, base_dir: Path, **tables: tuple[str, Iterable[Sequence]]
) -> Project:
    """Create a project with no rules and the given (DDL, rows) tables in schema SHOP, keyed on `id` where present."""
    primary_keys = {}
    for name, (ddl, rows) in tables.items():
        schema = StructType.fromDDL(ddl)
        write_rows(
            base_dir / "data" / f"{name}.parquet",
            schema,
            (dict(zip(schema.names, row)) for row in rows),
        )
        primary_keys[f"shop.{name}"] = "id" if "id" in schema.names else None
    return Project(
        spark, str(base_dir / "data"), primary_keys, str(base_dir / "warehouse")
    )


def fail_once(
    monkeypatch: pytest.MonkeyPatch,
    method_name: str,
    table: str,
    *,
    after: bool = False,
    skip: int = 0,
) -> None:
    """Simulate one crash just before or after a StoredTable method call on `table`, following `skip` normal calls."""
    original_method = getattr(StoredTable, method_name)
    call_counter = count()

    def inject_failure(self: StoredTable, *args: object) -> object:
        if not self.path.endswith(table) or next(call_counter) != skip:
            return original_method(self, *args)
        if after:
            original_method(self, *args)
        raise OSError("simulated crash")

    monkeypatch.setattr(StoredTable, method_name, inject_failure)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, rounding floats to 12 significant digits."""

    def normalise_value(value: object) -> Hashable:
        if isinstance(value, float):
            return float(f"{value:.12g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalise_value, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"
        )


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_matches_sql(
    actual: DataFrame, query_name: str, data_dir: Path | str
) -> None:
    connection = connect_duckdb(data_dir)
    expected = connection.sql(plain_sql.build_statement(query_name))
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def reference_similarity(left: str, right: str) -> int:
    """Compute the 0-100 similarity score using the textbook longest common subsequence algorithm."""
    left, right = left.lower(), right.lower()
    prev_row = [0] * (len(right) + 1)
    for left_char in left:
        row = [0]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_char == right_char
                else max(prev_row[j + 1], row[j])
            )
        prev_row = row
    return (
        round(Fraction(200 * prev_row[-1], len(left) + len(right)))
        if left or right
        else 100
    )


def brute_force_similar_pairs(
    texts: Iterable[str], threshold: int
) -> set[tuple[str, str, int]]:
    """Find all similar pairs by brute force, skipping only those that share too few characters to reach `threshold`."""
    char_counts = {text: Counter(text) for text in sorted(set(texts))}
    sorted_texts, pairs = list(char_counts), set()
    for index, left in enumerate(sorted_texts):
        for right in sorted_texts[index + 1 :]:
            min_overlap = (threshold - 1) * (len(left) + len(right)) / 200
            if (
                min(len(left), len(right)) >= min_overlap
                and (char_counts[left] & char_counts[right]).total() >= min_overlap
            ):
                if (score := reference_similarity(left, right)) >= threshold:
                    pairs.add((left, right, score))
    return pairs


def brute_force_components(
    nodes: Iterable[Hashable], edges: Iterable[Sequence]
) -> set[frozenset]:
    """Compute connected components by merging node sets."""
    components = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        larger, smaller = sorted(
            (components[src], components[dst]), key=len, reverse=True
        )
        if larger is not smaller:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(component)
        for component in {
            id(component): component for component in components.values()
        }.values()
    }

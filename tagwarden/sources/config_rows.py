"""Helpers for moving small configuration datasets, such as one table's rules, between Python and Spark."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONFIG_ROWS = 100_000


def collect_config(rows: DataFrame) -> list[Row]:
    """Collect configuration rows to the driver to build expressions. Raises ValueError above `MAX_CONFIG_ROWS`."""
    collected_rows = rows.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(collected_rows) > MAX_CONFIG_ROWS:
        raise ValueError(
            f"More than {MAX_CONFIG_ROWS} configuration rows for one call; narrow its target"
        )
    return collected_rows


def create_config_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: StructType,
    one_file: bool = False,
) -> DataFrame:
    """Create a DataFrame from tuples as a local relation of known size, without using Python workers.

    `one_file` coalesces to a single partition to avoid writing one small file per core.
    """
    nullable_schema = schema.toNullable()
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(nullable_schema)), nullable_schema
    )
    return df.coalesce(1) if one_file else df

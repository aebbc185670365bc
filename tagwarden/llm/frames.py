"""DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tagwarden.functions.text import cell
from tagwarden.session import get_shuffle_partitions
from tagwarden.sources.scratch import materialize

SLICE, PLACE = "_slice", "_place"

# `monotonically_increasing_id` stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def wrap_row(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's internal columns."""
    return F.struct(*map(cell, df.columns)).alias("row")


def unwrap_row(df: DataFrame, extra_columns: Mapping[str, Column]) -> DataFrame:
    """Unpack the struct built by `wrap_row` and append `extra_columns`, replacing columns of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in extra_columns.items()
    }
    return df.select(*columns.values())


def group_round_robin(df: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Group by an integer column in [0, `num_groups`), assigning the groups to partitions round-robin.

    Hash partitioning would cause skew. A task processes one group at a time, so group size bounds its
    memory, while the session's shuffle partition count bounds the tasks and shuffle blocks Spark tracks.
    """
    return df.repartitionById(
        min(num_groups, get_shuffle_partitions(df.sparkSession)), group_col
    ).groupBy(group_col)


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to `max_rows` rows: those with the smallest key hashes."""
    key_hash = F.shiftrightunsigned(F.xxhash64(cell(key)), 1)
    # Pre-filter so that each task does not send its own top `max_rows` rows.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(key_hash / 2.0**63 <= fraction).orderBy(key_hash).limit(max_rows)


def materialize_partitions(df: DataFrame) -> DataFrame:
    """Materialize `df` with each row's partition ID (`SLICE`) and position (`PLACE`), so both stay stable."""
    return materialize(
        df.withColumn(PLACE, F.monotonically_increasing_id())
    ).withColumn(SLICE, F.shiftright(PLACE, _ROW_INDEX_BITS))


def running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in `amounts` with its cumulative sum over the group's preceding rows.

    The rows are range-partitioned and sorted, so a large group is spread across tasks. Sums are computed
    within each partition, and only a partition's first group needs an offset from earlier partitions, so
    there is at most one offset row per partition. Ties keep the order in which they were materialized.
    """
    partitioned_df = materialize_partitions(
        df.orderBy(*group_by, *order_by).withColumns(dict(amounts))
    )
    join_key = F.struct(*group_by, SLICE)

    preceding_partitions = (
        Window.partitionBy(*group_by)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*group_by, SLICE)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            join_key.alias("_piece"),
            F.struct(
                *(
                    F.sum(name).over(preceding_partitions).alias(name)
                    for name in amounts
                )
            ).alias("_carry"),
            F.count("*").over(preceding_partitions).alias("_earlier"),
        )
        .filter(F.col("_earlier") > 0)
    )

    preceding_rows = (
        Window.partitionBy(SLICE, *group_by)
        .orderBy(PLACE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {
        name: F.zeroifnull(F.sum(name).over(preceding_rows))
        + F.zeroifnull(F.col("_carry")[name])
        for name in amounts
    }
    joined_df = partitioned_df.join(
        F.broadcast(offsets_df), join_key == F.col("_piece"), "left"
    )
    return joined_df.withColumns(totals).drop(
        PLACE, SLICE, "_piece", "_carry", "_earlier"
    )

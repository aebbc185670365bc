"""Skew-aware window operators that never process a whole table, or one large group, in a single task.

A plain window sorts each group in one task, which works well except for hot keys. Hot groups and
ungrouped tables are range-partitioned into sorted slices instead. Each slice is processed independently,
then combined with the running state of earlier slices, from a summary with one row per slice and hot group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tagwarden.operators.joins import repartition_by_key, sample_keys
from tagwarden.session import limit_rows_per_task
from tagwarden.sources.scratch import materialize
from tagwarden.sources.table import COMMIT_COLUMN

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_INDEX_BITS = 33

BLOCK = "_block"

Columns = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, partition_by: Columns, order_by: Columns, count: int = 1
) -> DataFrame:
    """Return the first `count` rows of each group with a 1-based `position`.

    Spark applies the limit within each input partition before the shuffle (up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so hot groups are reduced map-side.
    """
    position = F.row_number().over(_build_window(partition_by, order_by))
    ranked = df.withColumn("_position", position).filter(F.col("_position") <= count)
    return ranked.withColumn("position", F.col("_position").cast("long")).drop(
        "_position"
    )


def keep_first(df: DataFrame, partition_by: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate to the first row of each group, unchanged. Groups are reduced map-side as in `top_n_per_group`."""
    position = F.row_number().over(_build_window(partition_by, order_by))
    return (
        df.withColumn("_position", position)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def reduce_groups(
    df: DataFrame,
    partition_by: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    block: Column | None = None,
) -> DataFrame:
    """Apply a reduction such as `keep_first` to a large number of small groups, sorting each row only once.

    A map-side reduction would sort the entire input to remove few rows, and lose the row order that
    compresses well. Only hot groups are therefore reduced first; the rest are shuffled as is.
    See `with_previous_value` for `block`.
    """
    return _dispatch_by_group_size(df, partition_by, reduce_fn, reduce_fn, block)


def last_write_wins(*key_cols: str) -> Callable[[DataFrame], DataFrame]:
    """Return an `UpsertTable` merge function that keeps the most recently committed row per key."""
    return lambda df: keep_first(df, key_cols, [F.desc(COMMIT_COLUMN)])


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Columns = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 1-based row numbers, per group or over the whole table.

    Without an ordering, no shuffle is needed. Rows that tie on every sort key end up in the same
    slice, so add a final tie-breaker if many rows can tie.
    """

    def apply_window(groups: DataFrame) -> DataFrame:
        window = _build_window(partition_by, order_by or partition_by)
        return groups.withColumn(output_col, F.row_number().over(window).cast("long"))

    def apply_sliced(groups: DataFrame) -> DataFrame:
        sliced = _materialize_sorted_slices(groups, [*partition_by, *order_by])
        slice_sizes = sliced.groupBy(*partition_by, "_slice").agg(
            F.count("*").alias("_rows"), F.min("_place").alias("_first")
        )
        offset = (
            F.zeroifnull(F.sum("_rows").over(_earlier(partition_by, "_slice")))
            - F.col("_first")
            + 1
        )
        return _with_carry(
            sliced,
            slice_sizes,
            partition_by,
            offset,
            {output_col: F.col("_place") + F.col("_carry")},
        )

    return _dispatch_by_group_size(df, partition_by, apply_window, apply_sliced)


def with_previous_value(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Columns,
    partition_by: Sequence[str] = (),
    pre_aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
    sums: Mapping[str, Column] | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Add a column with the last non-null `value` from the group's preceding rows.

    `pre_aggregate` is a within-group aggregation applied first. For regular groups it shares a shuffle
    with the window; hot groups are aggregated before the shuffle. `sums` maps additional column
    names to expressions to sum over the same preceding rows.

    `block` is an expression over the group key. Groups with the same block value are shuffled, or classified as
    hot, together. It is added as the `BLOCK` column, which `partition_by` must include to avoid a second shuffle.
    """
    sums = sums or {}

    def apply_window(groups: DataFrame) -> DataFrame:
        preceding = _earlier(partition_by, *order_by)
        totals = {
            name: F.zeroifnull(F.sum(amount).over(preceding))
            for name, amount in sums.items()
        }
        return pre_aggregate(groups).withColumns(
            {output_col: F.last(value, ignorenulls=True).over(preceding), **totals}
        )

    def apply_sliced(groups: DataFrame) -> DataFrame:
        sliced = _materialize_sorted_slices(
            pre_aggregate(groups).withColumns({output_col: value, **sums}),
            [*partition_by, *order_by],
        )
        last_value = F.max_by(
            output_col, F.when(F.col(output_col).isNotNull(), F.col("_place"))
        ).alias(output_col)
        summary = sliced.groupBy(*partition_by, "_slice").agg(
            last_value, *(F.sum(name).alias(name) for name in sums)
        )
        running_aggs = {
            output_col: F.last(output_col, ignorenulls=True),
            **{name: F.sum(name) for name in sums},
        }
        carry = F.struct(
            *(
                running_aggs[name].over(_earlier(partition_by, "_slice")).alias(name)
                for name in running_aggs
            )
        )
        slice_aggs = {
            name: running_aggs[name].over(_earlier([*partition_by, "_slice"], "_place"))
            for name in running_aggs
        }
        totals = {
            name: F.zeroifnull(slice_aggs[name]) + F.zeroifnull(F.col("_carry")[name])
            for name in sums
        }
        previous = F.coalesce(slice_aggs[output_col], F.col("_carry")[output_col])
        return _with_carry(
            sliced, summary, partition_by, carry, {output_col: previous, **totals}
        )

    return _dispatch_by_group_size(df, partition_by, apply_window, apply_sliced, block)


def _dispatch_by_group_size(
    df: DataFrame,
    partition_by: Sequence[str],
    regular_fn: Callable[[DataFrame], DataFrame],
    skewed_fn: Callable[[DataFrame], DataFrame],
    block: Column | None = None,
) -> DataFrame:
    """Pass regular groups to `regular_fn`, partitioned by key into bounded tasks, and the rest to `skewed_fn`."""
    if not partition_by:
        return skewed_fn(df)
    if block is not None:
        df = df.withColumn(BLOCK, block)
    row_count, is_hot = sample_keys(df, partition_by if block is None else [BLOCK])
    regular_df = df if is_hot is None else df.filter(~is_hot)
    if block is None:
        regular_result = regular_fn(
            repartition_by_key(regular_df, partition_by, row_count)
        )
    else:
        # Blocks are distributed less evenly than individual groups, so use twice as many partitions.
        # Recompute the block column afterwards to keep it out of the shuffle.
        regular_result = regular_fn(
            repartition_by_key(regular_df, [block], 2 * row_count).withColumn(
                BLOCK, block
            )
        )
    return (
        regular_result
        if is_hot is None
        else regular_result.unionByName(skewed_fn(df.filter(is_hot)))
    )


def _materialize_sorted_slices(df: DataFrame, order_by: Columns) -> DataFrame:
    """Add a partition ID (`_slice`) and an increasing row ID (`_place`), materialized to stay stable across scans."""
    indexed = (df.orderBy(*order_by) if order_by else df).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    with limit_rows_per_task(df.sparkSession, df.count() if order_by else 0):
        return materialize(indexed).withColumn(
            "_slice", F.shiftright("_place", _ROW_INDEX_BITS)
        )


def _build_window(partition_by: Columns, order_by: Columns) -> WindowSpec:
    """Build a window, prefixing composite keys with a hash: Spark sorts fastest on the first key's first 8 bytes."""
    hash_prefix = [F.xxhash64(*partition_by)] if len(partition_by) > 1 else []
    return Window.partitionBy(*hash_prefix, *partition_by).orderBy(*order_by)


def _earlier(partition_by: Sequence[str], *order_by: Column | str) -> WindowSpec:
    return _build_window(partition_by, order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )


def _with_carry(
    sliced: DataFrame,
    summary: DataFrame,
    partition_by: Sequence[str],
    carry: Column,
    output_cols: Mapping[str, Column],
) -> DataFrame:
    """Join each row to the running state from earlier slices (`_carry`) and compute the output columns from it.

    The summary is safe to broadcast: it has at most one row per task plus one per hot group, at any input size.
    """
    slice_key = F.struct(*partition_by, "_slice")
    carry_df = F.broadcast(
        summary.select(slice_key.alias("_piece"), carry.alias("_carry"))
    )
    joined = sliced.join(carry_df, slice_key == F.col("_piece"))
    return joined.withColumns(dict(output_cols)).drop(
        "_place", "_slice", "_piece", "_carry"
    )

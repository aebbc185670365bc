"""Shard data along a Hilbert curve to enable file skipping for filters on any of several columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NumericType

from tagwarden.functions.text import cell
from tagwarden.llm.frames import running_totals, unwrap_row, wrap_row
from tagwarden.operators.joins import LookupTable
from tagwarden.sources.scratch import materialize, self_contained


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of grid coordinates, given as one array per axis (Skilling 2004)."""
    axes = [np.array(axis, np.int64) for axis in coordinates]
    for bit in reversed(range(1, bits)):
        low_mask = (1 << bit) - 1
        for axis in axes:
            reflect = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are the Gray code of the index.
    index = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


@self_contained
def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    tie_breakers: Sequence[str] = ("doc_id",),
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, `shard` (a contiguous range of the curve) and `slot` (the 0-based position in the shard).

    Each dimension is quantised into 2 ** `bits` equal-frequency buckets, as far as ties allow. Shard sizes
    differ by at most one row. With an integer `weight` column, each shard's total weight differs from the
    mean by at most the largest row weight. Rows with the same curve index are ordered by `tie_breakers` and
    may be split across shards. All columns are carried through, so pass only metadata here and pass the
    full documents to `write_shards`.

    Nulls sort first in a dimension, and a null weight counts as zero. Duplicate rows each get their own slot.
    Existing columns with the output names are overwritten. Empty input returns an empty result.
    """
    if shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "Expected at least one shard, and from 1 to 63 bits over all dimensions"
        )
    row_weight = F.lit(1) if weight is None else F.greatest(cell(weight), F.lit(0))
    sort_keys = F.array(*(_to_sort_key(rows, name) for name in dimensions))
    staged_df = materialize(
        rows.select(
            wrap_row(rows),
            sort_keys.alias("values"),
            row_weight.cast("long").alias("weight"),
        )
    )
    row_count, total_weight = staged_df.agg(F.count("*"), F.sum("weight")).first()

    def compute_curve_index(*axes: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([axis.to_numpy() for axis in axes], bits))

    index = F.arrow_udf(compute_curve_index, LongType())(
        *_bucketize_dimensions(staged_df, len(dimensions), row_count, bits)
    )
    order_by = ["index", *(F.col("row")[name] for name in tie_breakers)]
    increments = {"rank": F.lit(1), "before": F.col("weight")}
    ranked_df = running_totals(
        staged_df.select("row", "weight", index.alias("index")), increments, order_by
    )

    doubled_midpoint = (F.col("before") * 2 + F.col("weight")).cast("decimal(20, 0)")
    shard_id = F.least(
        F.call_function(
            "div", doubled_midpoint * shards, F.lit(2 * (total_weight or 1))
        ),
        F.lit(shards - 1),
    )
    sharded_df = materialize(ranked_df.withColumn("shard", shard_id.cast("int")))
    shard_starts = LookupTable.of(
        sharded_df.groupBy("shard").agg(F.min("rank").alias("start"))
    )
    new_columns = {
        "curve_index": F.col("index"),
        "shard": F.col("shard"),
        "slot": F.col("rank") - F.col("start"),
    }
    return unwrap_row(shard_starts.attach(sharded_df, ["shard"], "inner"), new_columns)


def shard_bounds(layout: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for data skipping: the row count (`rows`) and each dimension's `min` and `max`."""
    bounds = (
        F.struct(F.min(cell(name)).alias("min"), F.max(cell(name)).alias("max")).alias(
            name
        )
        for name in dimensions
    )
    return layout.groupBy("shard").agg(F.count("*").alias("rows"), *bounds)


def write_shards(
    docs: DataFrame,
    layout: DataFrame,
    path: str,
    key: str = "doc_id",
    rows_per_file: int = 100_000,
) -> None:
    """Write the documents to a new directory in curve order, partitioned by shard.

    Each file covers a contiguous range of the curve, so Parquet statistics let a filter skip most files.
    Rows that share a key, including null, all get the earliest shard and slot assigned to that key.
    """
    positions_df = layout.groupBy(F.struct(cell(key)).alias("key")).agg(
        F.min(F.struct("shard", "slot")).alias("place")
    )
    wrapped_df = docs.select(F.struct(cell(key)).alias("key"), wrap_row(docs))
    joined_df = LookupTable.of(positions_df.select("key", "place.*")).attach(
        wrapped_df, ["key"], "inner"
    )
    output_df = unwrap_row(joined_df, {"shard": F.col("shard"), "slot": F.col("slot")})
    output_df.orderBy("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    ).partitionBy("shard").parquet(path)


def _to_sort_key(rows: DataFrame, name: str) -> Column:
    """Convert a column to a sort key struct common to all dimensions. Dates and times sort correctly as strings."""
    is_numeric = isinstance(rows.select(cell(name)).schema[0].dataType, NumericType)
    number, text = (
        (cell(name), F.lit(None)) if is_numeric else (F.lit(None), cell(name))
    )
    return F.struct(
        number.cast("double").alias("number"), text.cast("string").alias("text")
    )


def _bucketize_dimensions(
    df: DataFrame, dimensions: int, row_count: int, bits: int
) -> list[Column]:
    """Return a bucket column per dimension, based on exact value counts. Only bucket lower bounds are collected."""
    counts_df = (
        df.select(F.posexplode("values").alias("axis", "value"))
        .groupBy("axis", "value")
        .count()
    )
    ranked_df = running_totals(
        counts_df, {"before": F.col("count")}, ["value"], ["axis"]
    )
    bucket_id = F.floor(
        (F.col("before") + F.col("count") / 2) / max(row_count, 1) * 2**bits
    )
    bounds_df = ranked_df.groupBy("axis", bucket_id.alias("cell")).agg(
        F.min("value").alias("value")
    )
    bounds_json_df = bounds_df.groupBy("axis").agg(
        F.to_json(F.array_sort(F.collect_list(F.struct("cell", "value"))))
    )
    bounds_by_axis = dict(bounds_json_df.collect())

    def find_bucket(axis: int) -> Column:
        bounds = F.from_json(
            F.lit(bounds_by_axis.get(axis, "[]")),
            "array<struct<cell long, value struct<number double, text string>>>",
        )
        position = F.aggregate(
            F.lit([1 << bit for bit in reversed(range(bits))]),
            F.lit(0),
            lambda acc, step: F.when(
                F.get(bounds, acc + step)["value"] <= F.col("values")[axis], acc + step
            ).otherwise(acc),
        )
        return F.get(bounds, position)["cell"]

    return [find_bucket(axis) for axis in range(dimensions)]

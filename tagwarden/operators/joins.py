"""Skew-aware joins that keep partitions balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, IntegralType, StringType

from tagwarden.functions.text import cell
from tagwarden.session import (
    limit_rows_per_task,
    get_broadcast_limit,
    get_hot_key_threshold,
    get_shuffle_partitions,
    estimate_task_count,
)
from tagwarden.sources.scratch import materialize

TILE_SIDE = 1_000

_SAMPLED_ROWS_PER_HOT_KEY = 20
# Salted keys are hash-partitioned, so several salts are needed per task to balance the load.
_SALTS_PER_TASK = 8


def _size_in_bytes(df: DataFrame) -> Column:
    """Build an aggregate expression that estimates the DataFrame's size as an in-memory hash table."""
    row_size = F.lit(32 + 16 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += F.zeroifnull(F.octet_length(cell(field.name)))
        elif not isinstance(field.dataType, AtomicType):
            row_size += F.zeroifnull(F.octet_length(F.to_json(cell(field.name)))) * 4
    return F.zeroifnull(F.sum(row_size)).alias("size")


@dataclass(frozen=True)
class LookupTable:
    """A materialized DataFrame with unique keys, and a size estimate that determines whether joins broadcast it."""

    entries: DataFrame
    size_bound: int

    @classmethod
    def of(cls, entries: DataFrame) -> LookupTable:
        """Materialize the entries and estimate their size in the same pass."""
        observation = Observation()
        materialized = materialize(
            entries.observe(observation, _size_in_bytes(entries))
        )
        return cls(materialized, observation.get["size"])

    @property
    def is_empty(self) -> bool:
        return self.size_bound == 0

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bound <= get_broadcast_limit(self.entries.sparkSession)

    def narrow(self, select_subset: Callable[[DataFrame], DataFrame]) -> LookupTable:
        """Select a subset of rows and columns, re-estimating size only if the full table is too large to broadcast."""
        entries = select_subset(self.entries)
        size = (
            self.size_bound
            if self.fits_broadcast
            else entries.agg(_size_in_bytes(entries)).first()["size"]
        )
        return LookupTable(entries, size)

    def attach(self, df: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
        """Join `df` to the entries, using a broadcast join within the size limit and `salted_join` otherwise."""
        if self.fits_broadcast:
            return df.join(F.broadcast(self.entries), list(on), how)
        return salted_join(df, self.entries, on, how)


class KeySample(NamedTuple):
    """A table's approximate row count and `hot_key_condition`, estimated from a sample."""

    row_count: int
    is_hot: Column | None


def hot_key_condition(df: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return a predicate for the keys, including null, with more than one task's share of rows; None if there are none.

    Hot keys are detected from a sample and cannot outnumber the shuffle partitions. A misclassified
    key affects performance but never the result.
    """
    return sample_keys(df, key_cols).is_hot


def sample_keys(df: DataFrame, key_cols: Sequence[str]) -> KeySample:
    """Estimate the number of rows and find the hot keys in one pass."""
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / get_hot_key_threshold(spark))
    key_hash = F.xxhash64(
        *(cell(name).try_cast(df.schema[name].dataType) for name in key_cols)
    )
    sampled = df.select(*map(cell, key_cols)).sample(fraction, seed=0)
    counts = sampled.rollup(key_hash.alias("hash")).agg(F.count("*").alias("rows"))
    # The rollup's grand total comes first.
    top_counts = (
        counts.orderBy(F.desc("rows"), "hash").limit(num_partitions + 1).collect()
    )
    hot_hashes = [
        row.hash
        for row in top_counts[1:]
        if row.rows
        >= max(
            top_counts[0].rows / num_partitions, get_hot_key_threshold(spark) * fraction
        )
    ]
    return KeySample(
        round(top_counts[0].rows / fraction) if top_counts else 0,
        key_hash.isin(hot_hashes) if hot_hashes else None,
    )


def repartition_by_key(
    df: DataFrame, key_cols: Sequence[Column | str], row_count: int
) -> DataFrame:
    """Repartition by key into enough partitions for about `row_count` rows."""
    spark = df.sparkSession
    num_tasks = estimate_task_count(spark, row_count)
    return (
        df.repartition(max(num_tasks, get_shuffle_partitions(spark)), *key_cols)
        if num_tasks
        else df.repartition(*key_cols)
    )


def salted_join(
    df: DataFrame, entries: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to distribute their rows across all tasks.

    The salt is derived from the row's values and, to separate exact duplicates, its source partition id;
    both are stable across retries. Only the entries of hot keys are replicated for every salt.
    """
    is_hot = hot_key_condition(df, on)
    if is_hot is None:
        return df.join(entries, list(on), how)
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    hash_cols = [
        cell(field.name)
        for field in df.schema
        if isinstance(field.dataType, (IntegralType, StringType))
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *hash_cols), F.lit(num_salts))
    salted = df.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated = entries.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def bucket_pairs(
    members: DataFrame, condition: Column, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Self-join on `bucket` and return the row pairs that meet the condition, each once per shared bucket.

    `member` identifies a row within its bucket. Every column except `bucket` appears twice in the result,
    with the suffixes `_a` and `_b`; the order within a pair is arbitrary. A large bucket is split into
    slices of about `tile_side` rows and each pair of slices gets its own join key, which bounds the
    work per task. All members are shuffled once, so keep the rows narrow; singleton buckets are
    dropped before the join.
    """
    sliced = _drop_singleton_buckets(members, tile_side)
    slice_id = F.col("_own")
    row_count = sliced.agg(F.sum("_slices")).first()[0] or 0
    tile_key = ["bucket", "_low", "_high"]

    def build_join_side(
        suffix: str, low_slice: Column, high_slice: Column
    ) -> DataFrame:
        payload = (
            cell(name).alias(name + suffix)
            for name in members.columns
            if name != "bucket"
        )
        return repartition_by_key(
            sliced.select(
                "bucket", low_slice.alias("_low"), high_slice.alias("_high"), *payload
            ),
            tile_key,
            row_count,
        )

    left = build_join_side(
        "_a", slice_id, F.explode(F.sequence(slice_id, F.col("_slices") - 1))
    )
    right = build_join_side("_b", F.explode(F.sequence(F.lit(0), slice_id)), slice_id)
    is_canonical_pair = (F.col("_low") < F.col("_high")) | (
        F.col("member_a") < F.col("member_b")
    )
    # Force a sort-merge join, since a broadcast join would undo the partitioning by tile.
    pairs = left.join(right.hint("merge"), tile_key).filter(
        condition & is_canonical_pair
    )
    return pairs.drop(*tile_key)


def _drop_singleton_buckets(members: DataFrame, tile_side: int) -> DataFrame:
    """Drop single-member buckets and materialize the rest with a slice count (`_slices`) and slice id (`_own`).

    Large buckets are detected from a sample. Estimation errors affect slice sizes but never the resulting pairs.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / tile_side)
    with limit_rows_per_task(members.sparkSession, members.count()):
        sampled = members.select("bucket").sample(fraction, seed=0).groupBy("bucket")
        slice_counts = sampled.agg(
            F.ceil(F.count("*") / (fraction * tile_side)).alias("_slices")
        )
        with_slice_count = (
            LookupTable.of(slice_counts.filter(F.col("_slices") > 1))
            .attach(members, ["bucket"])
            .fillna({"_slices": 1})
        )
        with_slice_id = with_slice_count.withColumn(
            "_own", F.pmod(F.xxhash64("member"), F.col("_slices"))
        )
        with_slice_size = with_slice_id.withColumn(
            "_rows", F.count("*").over(Window.partitionBy("bucket", "_own"))
        )
        return materialize(
            with_slice_size.filter((F.col("_slices") > 1) | (F.col("_rows") > 1)).drop(
                "_rows"
            )
        )

"""Preprocessing helpers for vector search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwarden.functions.text import cell


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and has no null, infinite or NaN components."""
    return F.forall(
        vector, lambda x: F.abs(x.cast("double")) < float("inf")
    ).eqNullSafe(True)


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm in double precision."""
    return F.sqrt(
        F.aggregate(
            vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
        )
    )


def quantise(vector: Column, scale: int) -> Column:
    """Return floor(`scale` * x) for each component, or null unless all results are finite and fit in a long."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    in_range = F.forall(scaled, lambda x: F.abs(x) < 2.0**63)
    return F.when(in_range, F.transform(scaled, lambda x: F.floor(x)))


def deduplicate_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Return one (`id`, `vector`) row per key, keeping the maximum vector and dropping null keys."""
    keyed_df = df.select(
        cell(key_col).alias("id"), cell(vector_col).alias("vector")
    ).filter(F.col("id").isNotNull())
    return keyed_df.groupBy("id").agg(F.max("vector").alias("vector"))

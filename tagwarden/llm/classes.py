"""Cluster assignment from exact duplicates and verified pairs, shared by both near-duplicate searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwarden.operators.components import connected_components
from tagwarden.operators.joins import LookupTable, salted_join
from tagwarden.sources.scratch import materialize, self_contained


@self_contained
def exact_copies(fingerprints: DataFrame) -> DataFrame:
    """Map each `id` to the smallest id with the same `fingerprint` (`original`) and that group's size (`copies`).

    Each row with a null fingerprint forms its own group.
    """
    materialized_df = materialize(fingerprints.select("id", "fingerprint"))
    non_null_df = materialized_df.filter(F.col("fingerprint").isNotNull())
    groups_df = non_null_df.groupBy("fingerprint").agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    joined_df = LookupTable.of(groups_df.filter(F.col("copies") > 1)).attach(
        non_null_df, ["fingerprint"]
    )
    all_df = joined_df.unionByName(
        materialized_df.filter(F.col("fingerprint").isNull()), allowMissingColumns=True
    )
    return all_df.select(
        "id",
        F.coalesce("original", "id").alias("original"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def assign_duplicate_clusters(copies_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `class_id`, the smallest id in each row's connected component, to the output of `exact_copies`.

    Components are formed by the edges (`a`, `b`) between `original` ids.
    """
    components_df = materialize(connected_components(edges_df))
    min_ids_df = components_df.groupBy("component").agg(F.min("node").alias("class_id"))
    clusters_df = salted_join(components_df, min_ids_df, ["component"], "inner").select(
        F.col("node").alias("original"), "class_id"
    )
    return salted_join(copies_df, clusters_df, ["original"]).withColumn(
        "class_id", F.coalesce("class_id", "original")
    )

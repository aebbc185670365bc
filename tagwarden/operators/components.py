"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwarden.functions import kernels
from tagwarden.operators.joins import LookupTable
from tagwarden.sources.schemas import INTEGER, build_schema
from tagwarden.sources.scratch import materialize

_BYTES_PER_TASK = 16 << 20


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to its `component`, identified by a representative node.

    Uses randomized contraction (Bögeholz, Brand and Todor 2020). Each iteration ranks the nodes by
    a new hash and merges every node into the lowest-ranked node it is connected to within any partition.
    An iteration removes at least a quarter of the nodes on average, so long chains converge in a
    logarithmic number of iterations. A node's edges can span partitions, so high-degree nodes cause no
    skew. Every iteration is materialized, so losing an executor only recomputes the current one.
    """
    schema = build_schema(
        node=edges_df.schema["a"].dataType,
        leader=edges_df.schema["a"].dataType,
        rank=INTEGER,
    )
    mappings: list[LookupTable] = []
    remaining_edges = LookupTable.of(edges_df.select("a", "b"))
    while not (mappings and remaining_edges.is_empty):
        ranks = (
            F.xxhash64(endpoint, F.lit(len(mappings))).alias(f"{endpoint}_rank")
            for endpoint in ("a", "b")
        )
        # Coalesce as the graph shrinks, because a task with more edges can merge more nodes.
        ranked_df = (
            remaining_edges.entries.distinct()
            .coalesce(remaining_edges.size_bound // _BYTES_PER_TASK + 1)
            .select("a", "b", *ranks)
        )
        leaders_df = materialize(ranked_df.mapInArrow(kernels.local_leaders, schema))
        mapping = LookupTable.of(
            leaders_df.groupBy("node").agg(
                F.min_by("leader", "rank").alias("component")
            )
        )
        mappings.append(mapping)

        leader_edges_df = leaders_df.select(
            F.col("node").alias("a"), F.col("leader").alias("b")
        )
        remaining_edges = LookupTable.of(
            _relabel_nodes(
                _relabel_nodes(leader_edges_df, "a", mapping), "b", mapping
            ).filter(F.col("a") != F.col("b"))
        )

    components_df = mappings.pop().entries
    while mappings:
        components_df = _relabel_nodes(
            mappings.pop().entries, "component", LookupTable.of(components_df)
        )
    return components_df.select("node", "component")


def _relabel_nodes(df: DataFrame, node_col: str, mapping: LookupTable) -> DataFrame:
    """Replace each node in `node_col` with its mapped component, leaving unmapped nodes unchanged."""
    label_lookup = mapping.narrow(
        lambda entries: entries.select("node", "component").toDF(node_col, "_new")
    )
    return (
        label_lookup.attach(df, [node_col])
        .withColumn(node_col, F.coalesce("_new", node_col))
        .drop("_new")
    )

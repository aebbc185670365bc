"""Find, remove and merge duplicates by exact key, fuzzy text match or transitively shared values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwarden.functions.text import cell, col_as_string, is_filled
from tagwarden.operators.components import connected_components
from tagwarden.operators.joins import TILE_SIDE, LookupTable, salted_join
from tagwarden.operators.ordering import Columns, keep_first
from tagwarden.operators.similar_pairs import similar_pairs
from tagwarden.sources.scratch import materialize, self_contained


def deduplicate(
    rows: DataFrame,
    dedup_cols: Sequence[str],
    order_by: Columns,
    key: str | None = None,
) -> DataFrame:
    """Deduplicate on `dedup_cols`, keeping the first row by `order_by`. Rows with a null in `dedup_cols` are all kept.

    If the table's unique `key` is given, those rows form singleton groups and the input is scanned once.
    Otherwise they bypass the shuffle through a second scan.
    """
    columns = [cell(name) for name in dedup_cols]
    has_null_key = F.array_contains(
        F.array(*(column.isNull() for column in columns)), True
    )
    if key is not None:
        return keep_first(rows, [*columns, F.when(has_null_key, cell(key))], order_by)
    return keep_first(rows.filter(~has_null_key), columns, order_by).unionByName(
        rows.filter(has_null_key)
    )


def assign_survivors(
    rows: DataFrame, survivors_df: DataFrame, key: str, dedup_cols: Sequence[str]
) -> DataFrame:
    """Add `survivor_key`, the key of the retained row, to each row that was dropped as a duplicate."""
    join_cols = [cell(name) for name in dedup_cols]
    survivor_keys_df = survivors_df.select(*join_cols, cell(key).alias("survivor_key"))
    matched_df = survivor_keys_df.join(
        rows.select(*join_cols).distinct(), list(dedup_cols), "left_semi"
    )
    return LookupTable.of(matched_df).attach(rows, dedup_cols)


def merge_duplicates(
    rows: DataFrame,
    key: str,
    dedup_col: str,
    recency_col: str,
    fill_cols: Sequence[str],
) -> DataFrame:
    """Merge rows into one record per `dedup_col` value, with a `merged_rows` count. Null values are never merged.

    Rows are ranked by `recency_col` descending (nulls last), then by integer `key` ascending. The merged
    record takes the top row's key and recency, and the first non-blank value of each column in `fill_cols`.
    This is a plain aggregation, so large groups benefit from map-side partial aggregation.
    """
    rank = F.struct(cell(recency_col), F.bitwise_not(cell(key)))
    fill_aggs = (
        F.max_by(cell(name), F.when(is_filled(col_as_string(name)), rank)).alias(name)
        for name in fill_cols
    )
    singleton_key = F.when(cell(dedup_col).isNull(), cell(key)).alias("_alone")
    merged_df = rows.groupBy(cell(dedup_col), singleton_key).agg(
        F.max_by(cell(key), rank).alias(key),
        F.count("*").alias("merged_rows"),
        *fill_aggs,
        F.max(cell(recency_col)).alias(recency_col),
    )
    return merged_df.select(
        *map(cell, (key, dedup_col, "merged_rows", *fill_cols, recency_col))
    )


def merge_lineage(
    rows: DataFrame, merged_df: DataFrame, key: str, dedup_col: str
) -> DataFrame:
    """Map each input row of `merge_duplicates` to `merged_into`, the key of its merged record."""
    groups_df = merged_df.filter(F.col("merged_rows") > 1).select(
        cell(dedup_col), cell(key).alias("merged_into")
    )
    assigned_df = LookupTable.of(groups_df).attach(
        rows.select(cell(key), cell(dedup_col)), [dedup_col]
    )
    return assigned_df.select(
        cell(key), F.coalesce("merged_into", cell(key)).alias("merged_into")
    )


def fuzzy_duplicate_pairs(
    rows: DataFrame, key: str, text: Column, block_by: Sequence[str], threshold: int
) -> DataFrame:
    """Return all row pairs (`left_key` < `right_key`, `score`) with equal `block_by` values and similar text.

    Rows with null text or a null blocking column are excluded. Only distinct texts in blocks with
    multiple rows are compared, and the matches are then expanded to row pairs.
    """
    members_df = _block_members(rows, key, text, block_by)
    duplicate_counts = LookupTable.of(
        members_df.groupBy("block", "text").count().filter(F.col("count") > 1)
    )
    exact_pairs_df = duplicate_counts.entries.selectExpr(
        "block", "text AS text_a", "text AS text_b", "100 AS score"
    )
    pairs_df = similar_pairs(members_df, threshold, ["block"]).unionByName(
        exact_pairs_df
    )
    for side in "ab":
        pairs_df = _expand_pairs_to_members(
            pairs_df, members_df, duplicate_counts, side
        )

    a, b = F.col("member_a"), F.col("member_b")
    unique_pairs_df = pairs_df.filter((F.col("text_a") != F.col("text_b")) | (a < b))
    return unique_pairs_df.select(
        F.least(a, b).alias("left_key"), F.greatest(a, b).alias("right_key"), "score"
    )


@self_contained
def fuzzy_duplicate_groups(
    rows: DataFrame, key: str, text: Column, block_by: Sequence[str], threshold: int
) -> DataFrame:
    """Cluster rows that are transitively connected by `fuzzy_duplicate_pairs`, without enumerating those pairs.

    Returns the key, `cluster_id` (the cluster's smallest key) and `cluster_size`. Rows with the same block
    and text are linked to the one with the smallest key, so n exact duplicates need O(n) edges, not O(n^2).
    """
    members_df = _block_members(rows, key, text, block_by)
    representatives_df = materialize(
        members_df.groupBy("block", "text").agg(F.min("member").alias("first"))
    )
    fuzzy_edges_df = similar_pairs(representatives_df, threshold, ["block"])
    for side in "ab":
        fuzzy_edges_df = fuzzy_edges_df.join(
            representatives_df.toDF("block", f"text_{side}", side),
            ["block", f"text_{side}"],
        )
    exact_edges_df = salted_join(
        members_df, representatives_df, ["block", "text"], "inner"
    ).selectExpr("member AS a", "first AS b")
    return _assign_clusters(
        rows,
        key,
        exact_edges_df.filter(F.col("a") != F.col("b")).unionByName(
            fuzzy_edges_df.select("a", "b")
        ),
    )


def _block_members(
    rows: DataFrame, key: str, text: Column, block_by: Sequence[str]
) -> DataFrame:
    """Return `member`, `block` and lowercase `text`, excluding null texts, null blocking keys and singleton blocks."""
    block = F.struct(*map(cell, block_by)).alias("block")
    non_null_df = rows.dropna(subset=list(block_by)).filter(text.isNotNull())
    members_df = non_null_df.select(
        cell(key).alias("member"), block, F.lower(text).alias("text")
    )
    members_df = members_df.withColumn("block_hash", F.xxhash64("block"))
    shared_blocks = LookupTable.of(
        members_df.groupBy("block_hash")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    return materialize(
        shared_blocks.attach(members_df, ["block_hash"], "left_semi").drop("block_hash")
    )


def _expand_pairs_to_members(
    pairs_df: DataFrame, members_df: DataFrame, duplicate_counts: LookupTable, side: str
) -> DataFrame:
    """Join one side of each pair to every member with that text. Frequent texts are salted to avoid skew."""
    num_salts = F.ceil(F.coalesce("count", F.lit(1)) / TILE_SIDE)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            duplicate_counts.attach(df, ["block", "text"])
            .withColumn("slice", salt)
            .drop("count")
        )

    replicated_pairs_df = add_salt(
        pairs_df.withColumn("text", F.col(f"text_{side}")),
        F.explode(F.sequence(F.lit(0), num_salts - 1)),
    )
    salted_members_df = add_salt(
        members_df, F.pmod(F.xxhash64("member"), num_salts)
    ).withColumnRenamed("member", f"member_{side}")
    return replicated_pairs_df.join(
        salted_members_df.hint("merge"), ["block", "text", "slice"]
    ).drop("text", "slice")


@self_contained
def link_clusters(rows: DataFrame, key: str, links: Sequence[Column]) -> DataFrame:
    """Cluster rows that are transitively connected by a shared value of any link expression.

    Returns the key, `cluster_id` (the cluster's smallest key) and `cluster_size`. Null values never match.
    Rows that share a value are linked to a single representative, so n rows produce n - 1 edges.
    """
    values_df = rows.select(
        cell(key).alias("a"), F.posexplode(F.array(*links)).alias("kind", "value")
    ).dropna()
    representatives_df = values_df.groupBy("kind", "value").agg(
        F.min("a").alias("b"), F.count("*").alias("rows")
    )
    shared_values = LookupTable.of(
        representatives_df.filter(F.col("rows") > 1).drop("rows")
    )
    edges_df = shared_values.attach(values_df, ["kind", "value"], "inner").filter(
        F.col("a") != F.col("b")
    )
    return _assign_clusters(rows, key, edges_df)


def _assign_clusters(rows: DataFrame, key: str, edges_df: DataFrame) -> DataFrame:
    components_df = connected_components(edges_df)
    clusters_df = components_df.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    node_clusters_df = LookupTable.of(clusters_df).attach(components_df, ["component"])
    return (
        rows.select(cell(key).alias("node"))
        .join(node_clusters_df, "node", "left")
        .select(
            F.col("node").alias(key),
            F.coalesce("cluster_id", "node").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


@self_contained
def spelling_clusters(rows: DataFrame, name: str, threshold: int) -> DataFrame:
    """Cluster a column's spellings by transitive similarity. The most frequent in each cluster is its standard form."""
    spelling = F.lower(F.trim(cell(name))).alias("spelling")
    counts_df = materialize(
        rows.filter(is_filled(cell(name)))
        .groupBy(spelling)
        .agg(F.count("*").alias("row_count"))
    )
    pairs_df = similar_pairs(counts_df.withColumnRenamed("spelling", "text"), threshold)
    components_df = connected_components(
        pairs_df.withColumnsRenamed({"text_a": "a", "text_b": "b"})
    )

    labeled_df = counts_df.join(
        components_df.withColumnRenamed("node", "spelling"), "spelling", "left"
    )
    labeled_df = labeled_df.withColumn("component", F.coalesce("component", "spelling"))
    clusters_df = labeled_df.groupBy("component").agg(
        F.min_by("spelling", F.struct(-F.col("row_count"), "spelling")).alias(
            "standard_form"
        ),
        F.count("*").alias("cluster_spellings"),
        F.sum("row_count").alias("cluster_rows"),
    )
    return (
        LookupTable.of(clusters_df).attach(labeled_df, ["component"]).drop("component")
    )

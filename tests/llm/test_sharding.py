from __future__ import annotations

import zlib
from collections import defaultdict
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagwarden.llm import queries
from tagwarden.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, connect_duckdb, create_df


def assert_balanced_contiguous_shards(rows, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    curve_indices = hilbert_index(cells.T, bits)
    assert sorted(curve_indices) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(curve_indices)], axis=0)).sum(axis=1) == 1
    ).all()


def test_hilbert_shards_assigns_every_document(spark, small_tables):
    rows = queries.hilbert_shards(spark, str(small_tables)).collect()
    texts = (
        connect_duckdb(small_tables)
        .sql("SELECT doc_id, encode(text) FROM documents")
        .fetchall()
    )
    assert_same_rows(
        [row[:4] for row in rows],
        [(doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts],
    )
    assert_balanced_contiguous_shards(rows, 16)


def test_shards_allow_pruning_on_either_dimension_and_write_preserves_rows(
    spark, tmp_path
):
    # One dimension is heavily skewed and the other is a string column.
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id", "pow(2, id % 32) AS x", "format_string('%02d', id DIV 32) AS y"
    )
    layout_df = assign_shards(grid_df, ["x", "y"], 16)
    bounds = shard_bounds(layout_df, ["x", "y"]).collect()
    assert sum(shard.x.min <= 2.0**9 <= shard.x.max for shard in bounds) == 4
    assert sum(shard.y.min <= "20" <= shard.y.max for shard in bounds) == 4

    write_shards(grid_df, layout_df, str(tmp_path / "shards"), rows_per_file=32)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df.select(*grid_df.columns, "shard", "slot"),
        layout_df.drop("curve_index"),
    )
    contiguity_df = written_df.groupBy("_metadata.file_path").agg(
        F.max("slot") - F.min("slot") + 1 == F.count("*")
    )
    assert all(is_contiguous for _, is_contiguous in contiguity_df.collect())


def test_shards_stay_balanced_with_nulls_duplicates_and_skew(spark, as_if_huge):
    rows = [(1, 5.0, None)] * 150 + [
        (None, None, None),
        (2, float("nan"), None),
        (3, float("-inf"), None),
    ]
    rows += [
        (doc_id, doc_id / 7, date(2020, 1 + doc_id % 12, 1)) for doc_id in range(4, 100)
    ]
    df = with_clashing_columns(
        create_df(spark, rows, "doc_id long, x double, day date"), "SHARD"
    )
    assignments = assign_shards(df, ["x", "day"], 7).collect()
    assert len(assignments) == len(rows) and {row["a.b"] for row in assignments} == {
        "mine"
    }
    assert_balanced_contiguous_shards(assignments, 7)


def test_shards_balance_by_weight_and_small_inputs_leave_empty_shards(spark):
    df = spark.range(300).selectExpr("id AS doc_id", "nullif(id, 7) AS bytes")
    totals = (
        assign_shards(df, ["bytes"], 5, weight="bytes")
        .groupBy("shard")
        .sum("bytes")
        .collect()
    )
    assert len(totals) == 5 and all(
        abs(total - sum(range(300)) / 5) <= 299 for _, total in totals
    )
    for num_rows in (0, 3):
        assert_balanced_contiguous_shards(
            assign_shards(
                df.filter(F.col("doc_id") < num_rows), ["bytes"], 5
            ).collect(),
            5,
        )

"""Tests that full-history reports shuffle little data and handle edge-case rows regardless of partitioning."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tagwarden.operators import history
from tagwarden.operators.ordering import BLOCK
from tagwarden.queries import reports
from tagwarden.session import HOT_KEY_ROWS_KEY, ROWS_PER_TASK_KEY, settings
from tagwarden.sources.scratch import materialize
from tests.support import TABLE_SCHEMAS, assert_matches_sql, physical_plan, write_rows

REPORTS = ["failure_episodes", "quality_rollup"]


def failing_verdicts(spark, num_records: int, num_runs: int):
    results_df = spark.range(num_records * num_runs).selectExpr(
        "'T' AS table_name",
        "'C' AS column_name",
        "'R' AS rule_code",
        f"string(1000 + id % {num_records}) AS record_id",
        "false AS is_valid",
        "string(NULL) AS error_message",
        f"timestamp_seconds(id DIV {num_records}) AS validation_timestamp",
    )
    return materialize(results_df)


@pytest.fixture
def odd_history(tmp_path):
    """Write synthetic results with null and empty names, near-identical IDs, conflicts, duplicates and two hot keys."""
    rng = random.Random(0)
    choices = {
        "table_name": ["T", "t", None],
        "column_name": ["C", "", None],
        "rule_code": ["R", "S", None],
        "record_id": [
            None,
            "",
            "01",
            "1 ",
            "é",
            *map(str, range(60)),
            *map(str, range(400)),
        ],
        "is_valid": [True, True, True, False, None],
        "error_message": [None] * 9 + [""],
        "validation_timestamp": [
            None,
            *(datetime(2025, 5, day) for day in range(1, 9)),
        ],
    }
    results = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(8_000)
    ]
    results += [
        {
            "table_name": "T",
            "column_name": "C",
            "rule_code": "R",
            "record_id": record_id,
        }
        | {
            "is_valid": rng.random() < 0.7,
            "validation_timestamp": datetime(2025, 5, 1 + i % 29, i % 24),
        }
        for record_id in ("1", None)
        for i in range(2_000)
    ]
    write_rows(
        tmp_path / "dq_results.parquet",
        TABLE_SCHEMAS["dq_results"],
        results + results[::7],
    )
    return str(tmp_path)


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize(
    "sizes",
    [{}, {ROWS_PER_TASK_KEY: 1_000, HOT_KEY_ROWS_KEY: 200}],
    ids=["plain", "divided"],
)
def test_reports_match_reference_sql_on_edge_cases(spark, odd_history, name, sizes):
    with settings(spark, sizes):
        assert_matches_sql(
            getattr(reports, name)(spark, odd_history), name, odd_history
        )


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize(
    "rows",
    [[], [{"record_id": "ERROR", "error_message": "failed"}]],
    ids=["empty", "errors"],
)
def test_reports_handle_empty_or_error_only_history(spark, tmp_path, name, rows):
    write_rows(tmp_path / "dq_results.parquet", TABLE_SCHEMAS["dq_results"], rows)
    assert_matches_sql(getattr(reports, name)(spark, str(tmp_path)), name, tmp_path)


@pytest.mark.parametrize(
    ("records", "runs", "together"),
    [(2_500, 2, 100), (2_500, 200, 10), (300, 2_000, 1), (300, 2, 10), (100, 2, 1)],
)
def test_adjacent_records_are_colocated_unless_blocks_are_too_large_or_too_few(
    spark, records, runs, together
):
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 2,
        },
    ):
        episodes_df = history.failure_episodes(failing_verdicts(spark, records, runs))
    record_files = episodes_df.select(
        F.col("record_id").cast("int"), F.input_file_name()
    ).collect()

    def is_colocated(block_size: int) -> bool:
        return (
            len({(record_id // block_size, path) for record_id, path in record_files})
            == records // block_size
        )

    assert max(filter(is_colocated, (1, 10, 100))) == together


@pytest.mark.parametrize("name", REPORTS)
def test_records_are_shuffled_once_without_block_column(spark, monkeypatch, name):
    monkeypatch.setattr(history, "materialize", lambda df: df)
    plan = physical_plan(getattr(history, name)(failing_verdicts(spark, 200, 2)))
    [record_exchange] = [
        line for line in plan.splitlines() if "Exchange" in line and "record_id" in line
    ]
    assert BLOCK not in plan.partition(record_exchange)[2]
    assert plan.count("Sort [") == 1


def test_rollup_preaggregates_hot_keys_before_shuffle(spark, odd_history, monkeypatch):
    monkeypatch.setattr(history, "materialize", lambda df: df)
    with settings(spark, {HOT_KEY_ROWS_KEY: 20}):
        plan = physical_plan(reports.quality_rollup(spark, odd_history))
    regular_plan, hot_key_plan = (
        branch.rpartition("Exchange")[2] for branch in plan.split("FileScan")[:-1]
    )
    assert "partial_count" in hot_key_plan and "partial_count" not in regular_plan

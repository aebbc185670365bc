"""Check that task count scales with row count, regardless of compressed data size."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tagwarden.operators.ordering import number_rows, with_previous_value, reduce_groups
from tagwarden.queries import discovery, reports, streams, tables
from tagwarden.queries.crm import open_crm
from tagwarden.session import ROWS_PER_TASK_KEY, settings, get_shuffle_partitions
from tagwarden.sources.table import UpsertTable
from tagwarden.streaming import monitors
from tests.support import (
    TABLE_SCHEMAS,
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    write_rows,
)

RECORDS, RUNS, ROWS_PER_TASK = 2_000, 4, 200


@pytest.fixture
def history(tmp_path):
    """Return a directory of validation results in which every record fails exactly one run."""
    check = {"table_name": "T", "column_name": "C", "rule_code": "R"}
    verdicts = [
        check
        | {"record_id": str(record), "is_valid": record % RUNS != run}
        | {
            "validation_id": f"run {run}",
            "validation_timestamp": datetime(2025, 5, 1 + run),
        }
        for run in range(RUNS)
        for record in range(RECORDS)
    ]
    write_rows(tmp_path / "dq_results.parquet", TABLE_SCHEMAS["dq_results"], verdicts)
    return str(tmp_path)


def small_tasks(spark):
    return settings(spark, {ROWS_PER_TASK_KEY: ROWS_PER_TASK})


def max_rows_per_group(df, group_col) -> int:
    return max(
        size
        for _, size in df.select(group_col.alias("place"))
        .groupBy("place")
        .count()
        .collect()
    )


def test_group_sorting_bounds_task_size(spark):
    df = spark.range(100_000).withColumn("key", F.col("id") % 20_000)
    with settings(spark, {ROWS_PER_TASK_KEY: 3_000}):
        results = with_previous_value(
            df, "before", F.col("id"), ["id"], ["key"]
        ), number_rows(df, "n", ["id"], ["key"])
    for result_df in results:
        assert max_rows_per_group(result_df, F.spark_partition_id()) < 6_000


def test_failure_prediction_bounds_task_size_without_changing_results(spark, history):
    partitions_before = get_shuffle_partitions(spark)
    with small_tasks(spark):
        predictions_df = discovery.predict_record_failures(spark, history)
    assert get_shuffle_partitions(spark) == partitions_before
    assert max_rows_per_group(predictions_df, F.input_file_name()) <= ROWS_PER_TASK
    assert_same_rows(predictions_df, discovery.predict_record_failures(spark, history))


def test_failure_episodes_bounds_task_size(spark, history):
    with small_tasks(spark):
        episodes_df = reports.failure_episodes(spark, history)
    assert max_rows_per_group(episodes_df, F.input_file_name()) <= ROWS_PER_TASK
    assert_matches_sql(episodes_df, "failure_episodes", history)


def test_rollup_scales_beyond_session_shuffle_partitions(spark, rough_tables):
    with small_tasks(spark):
        rollup_df = reports.quality_rollup(spark, str(rough_tables))
    assert len(rollup_df.inputFiles()) > get_shuffle_partitions(spark)
    assert_matches_sql(rollup_df, "quality_rollup", rough_tables)


def test_streamed_verdicts_are_sorted_once_with_bounded_task_size(
    spark, history, monkeypatch
):
    original_upsert, batches = UpsertTable.upsert, []

    def spy_upsert(table, df, label):
        batches.append(
            (physical_plan(df), max_rows_per_group(df, F.spark_partition_id()))
        )
        original_upsert(table, df, label)

    monkeypatch.setattr(UpsertTable, "upsert", spy_upsert)
    with small_tasks(spark):
        assert_matches_sql(
            streams.stream_current_verdicts(spark, history),
            "stream_current_verdicts",
            history,
        )
    [(plan, max_task_size)] = batches
    assert "Sort" not in plan.split("Exchange")[-1]
    assert max_task_size <= ROWS_PER_TASK


def test_each_verdict_micro_batch_is_scanned_in_small_tasks(
    spark, tmp_path, monkeypatch
):
    for part in range(24):
        verdicts = [
            {
                "table_name": "T",
                "column_name": "C",
                "rule_code": rule,
                "record_id": record,
                "is_valid": valid,
            }
            | {
                "validation_id": f"run {part % 5}",
                "validation_timestamp": datetime(2025, 5, part) if part else None,
            }
            for rule, record, valid in [
                ("R", "1", part % 2 == 0),
                ("R", None, None),
                (None, "", False),
            ]
            * 2
        ]
        write_rows(
            tmp_path / "dq_results.parquet" / f"{part}.parquet",
            TABLE_SCHEMAS["dq_results"],
            verdicts,
        )
    max_task_sizes = []

    def spy_reduce_groups(batch_df, *args):
        max_task_sizes.append(max_rows_per_group(batch_df, F.spark_partition_id()))
        return reduce_groups(batch_df, *args)

    monkeypatch.setattr(monitors, "reduce_groups", spy_reduce_groups)
    crm = open_crm(spark, str(tmp_path))
    with settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        conf_before = spark.conf.getAll
        current_df = monitors.current_verdicts(
            crm.warehouse, crm.folder.stream("dq_results", files_per_batch=12)
        ).result()
        assert spark.conf.getAll == conf_before
    assert len(max_task_sizes) == 2 and max(max_task_sizes) <= 4 * len(verdicts)
    assert_matches_sql(current_df, "stream_current_verdicts", tmp_path)


def test_large_verdict_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    verdicts_df = spark.range(200_000, numPartitions=8).select(
        F.sha2(F.col("id").cast("string"), 256).alias("record_id")
    )
    verdicts_df.write.parquet(str(tmp_path / "dq_results.parquet"))
    with settings(
        spark, {"spark.sql.shuffle.partitions": 1, ROWS_PER_TASK_KEY: 25_000}
    ):
        current_df = streams.stream_current_verdicts(spark, str(tmp_path))
    assert len(current_df.inputFiles()) > 1
    assert current_df.count() == 200_000


def test_global_row_numbering_bounds_partition_size(spark, history):
    with small_tasks(spark):
        numbered_df = tables.assign_row_number(spark, history)
    partitioned_df = spark.read.parquet(*numbered_df.inputFiles())
    assert max_rows_per_group(partitioned_df, F.input_file_name()) <= 2 * ROWS_PER_TASK
    assert_matches_sql(numbered_df, "assign_row_number", history)

"""Check that each built-in job with an equivalent SQL query matches that query's result."""

from __future__ import annotations

import pytest

from tagwarden.queries import jobs, plain_sql
from tagwarden.session import settings
from tests.support import TABLE_SCHEMAS, assert_matches_sql, write_rows

JOBS = {name: job for name, job in jobs().items() if name in plain_sql.names()}

JOBS_WITH_LARGE_DATA_PATH = [
    "apply_repairs",
    "assign_row_number",
    "call_outcomes",
    "cleaning_change_log",
    "failure_episodes",
    "fuzzy_duplicate_pairs",
    "invalid_records",
    "load_signups",
    "rule_durations",
    "stage_repairs",
    "step_latency",
    "verdict_changes",
]
TIMESTAMP_JOBS = [
    "call_outcomes",
    "purge_expired_log",
    "quality_trend",
    "stream_log_sessions",
    "stream_quality_windows",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_dirty_tables(spark, rough_tables, name):
    assert_matches_sql(JOBS[name](spark, str(rough_tables)), name, rough_tables)


@pytest.mark.parametrize(
    "name", ["validate_and_report", "clean_table", "stream_current_verdicts"]
)
def test_job_matches_sql_on_unmodified_tables(spark, medium_tables, name):
    assert_matches_sql(JOBS[name](spark, str(medium_tables)), name, medium_tables)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", JOBS_WITH_LARGE_DATA_PATH)
def test_job_matches_sql_with_skew_handling_and_no_broadcasts(
    spark, rough_tables, name
):
    assert_matches_sql(JOBS[name](spark, str(rough_tables)), name, rough_tables)


@pytest.mark.parametrize("name", TIMESTAMP_JOBS)
def test_job_ignores_session_time_zone(spark, rough_tables, name):
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_matches_sql(JOBS[name](spark, str(rough_tables)), name, rough_tables)


@pytest.mark.parametrize(
    ("emptied", "name"),
    [
        ("column_tags", "stream_validate_signups"),
        ("column_tags", "clean_table_report"),
        ("column_tags", "run_events"),
        ("crm_customer", "clean_table_report"),
        ("crm_customer", "threshold_sweep"),
        ("app_customers", "load_signups"),
        ("dq_results", "latest_run"),
        ("dq_results", "quality_rollup"),
    ],
)
def test_job_matches_sql_with_empty_table(spark, small_tables, tmp_path, emptied, name):
    write_rows(tmp_path / f"{emptied}.parquet", TABLE_SCHEMAS[emptied], [])
    for table in set(TABLE_SCHEMAS) - {emptied}:
        (tmp_path / f"{table}.parquet").symlink_to(small_tables / f"{table}.parquet")
    assert_matches_sql(JOBS[name](spark, str(tmp_path)), name, tmp_path)

"""Check that streaming jobs match batch results regardless of arrival order, restarts and crashes."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tagwarden.queries import streams
from tagwarden.queries.crm import CRM_CUSTOMER, open_crm
from tagwarden.streaming import feeds, monitors
from tests.support import (
    TABLE_SCHEMAS,
    assert_matches_sql,
    assert_same_rows,
    fail_once,
    write_rows,
)

# Job name -> (source table, target table).
STREAMS = {
    "stream_validate_signups": ("signups", "stream_verdicts"),
    "stream_deduplicate_signups": ("signups", "first_deliveries"),
    "stream_clean_edits": ("crm_edits", "edited_cells"),
    "stream_quality_windows": ("dq_results", "quality_windows"),
    "stream_current_verdicts": ("dq_results", "current_verdicts"),
    "stream_log_sessions": ("debug_log", "log_sessions"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_crashes_before_and_after_batch_commit(
    spark, rough_tables, tmp_path, monkeypatch, name
):
    source, target = STREAMS[name]
    source_dir = tmp_path / "data" / f"{source}.parquet"
    source_dir.mkdir(parents=True)
    for table in set(TABLE_SCHEMAS) - {source}:
        (source_dir.parent / f"{table}.parquet").symlink_to(
            rough_tables / f"{table}.parquet"
        )

    def add_file_and_run(part: int):
        (source_dir / f"{part}.parquet").write_bytes(
            (rough_tables / source_dir.name / f"part-{part}.parquet").read_bytes()
        )
        return getattr(streams, name)(
            spark, str(source_dir.parent), str(tmp_path / "warehouse")
        )

    for part, crash_options in enumerate(
        [{"after": False}, {"after": True, "skip": 1}]
    ):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="simulated crash"
        ):
            fail_once(patch, "_publish", target, **crash_options)
            add_file_and_run(part)
    assert_matches_sql(add_file_and_run(2), name, rough_tables)


def test_late_event_merges_two_session_windows_in_running_stream(spark, tmp_path):
    start = datetime(2025, 5, 1)

    def write_events(*events: tuple[int, str]) -> None:
        rows = [
            {
                "log_seq": seconds,
                "session_id": "s",
                "step_name": step,
                "logged_at": start + timedelta(seconds=seconds),
            }
            for seconds, step in events
        ]
        staging_path = tmp_path / "debug_log.parquet" / ".arriving"
        write_rows(staging_path, TABLE_SCHEMAS["debug_log"], rows)
        staging_path.rename(staging_path.with_name(f"{events[0][0]}.parquet"))

    write_events((0, "START"), (600, "COMPLETE"))
    crm = open_crm(spark, str(tmp_path))
    query, table = monitors.log_sessions(
        crm.warehouse, crm.folder.stream("debug_log"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_same_rows(
            table.read().select("events", "last_step", "stalled"),
            [(1, "START", True), (1, "COMPLETE", False)],
        )
        write_events((300, "RULE_FOUND"))
        query.processAllAvailable()
        assert_same_rows(
            table.read().select("events", "last_step", "stalled"),
            [(3, "COMPLETE", False)],
        )
    finally:
        query.stop()


def test_rejected_edits_are_written_exactly_once(
    spark, small_tables, tmp_path, monkeypatch
):
    fail_once(monkeypatch, "_publish", "edited_cells")
    with pytest.raises(StreamingQueryException):
        streams.stream_clean_edits(spark, str(small_tables), str(tmp_path))
    crm = open_crm(spark, str(small_tables), str(tmp_path))
    rejects_table = crm.warehouse.side_table(
        crm.catalog[CRM_CUSTOMER], feeds.REJECTED_STREAM_EDITS
    )
    rows_before = rejects_table.read().collect()
    streams.stream_clean_edits(spark, str(small_tables), str(tmp_path))
    assert rows_before and all(row.reason for row in rows_before)
    assert_same_rows(rejects_table.read(), rows_before)

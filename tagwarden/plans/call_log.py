"""Audit logging for a single validation or cleaning call."""

from __future__ import annotations

from datetime import datetime
from types import TracebackType

from pyspark.sql import functions as F

from tagwarden.functions.times import utc_now
from tagwarden.operators.logs import ERROR, FATAL_ERROR, INFO, START
from tagwarden.sources.config_rows import create_config_df
from tagwarden.sources.schemas import AUDIT_LOG_SCHEMA
from tagwarden.sources.table import StoredTable


class CallLog:
    """Context manager that assigns sequence numbers to a call's events and appends them to the log table.

    START is written on entry, so that even a killed call is recorded. Other events are buffered with
    their own timestamps and flushed on exit, followed by FATAL_ERROR if the call raised.
    A resumed session continues from its last sequence number.
    """

    def __init__(
        self, table: StoredTable, procedure: str, session_id: str, start_message: str
    ):
        self._table = table
        self._procedure = procedure
        self._session_id = session_id
        self._start_message = start_message
        self._pending: list[tuple] = []
        self._logged = 0

    def __enter__(self) -> CallLog:
        start_label = f"opening of {self._session_id}"
        if is_resumed := self._table.has(start_label):
            session_events_df = self._table.read().filter(
                F.col("session_id") == self._session_id
            )
            self._logged = session_events_df.agg(
                F.zeroifnull(F.max("log_seq"))
            ).first()[0]
        self.add(START, self._start_message)
        self.flush(None if is_resumed else start_label)
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if isinstance(error, Exception):
            self.add(FATAL_ERROR, f"{type(error).__name__}: {error}", ERROR)
        self.flush()

    def add(
        self,
        step: str,
        message: str,
        level: str = INFO,
        about: tuple[str | None, str | None, str | None] = (None, None, None),
        record_count: int | None = None,
        at: datetime | None = None,
    ) -> None:
        """Buffer an event with timestamp `at` (default: now) and optional (table, column, rule) context in `about`."""
        self._logged += 1
        event = (
            self._logged,
            self._procedure,
            step,
            message,
            level,
            self._session_id,
            at or utc_now(),
        )
        self._pending.append((*event, *about, record_count))

    def flush(self, commit_label: str | None = None) -> None:
        """Write the buffered events. The optional commit label lets a restarted call detect that they were written."""
        if self._pending:
            self._table.append(
                create_config_df(
                    self._table.spark, self._pending, AUDIT_LOG_SCHEMA, one_file=True
                ),
                commit_label,
            )
            self._pending = []

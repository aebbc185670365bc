"""An exactly-once streaming sink for stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagwarden.sources.scratch import scratch_scope
from tagwarden.sources.table import StoredTable

_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(NamedTuple):
    """A streaming query and its target table."""

    query: StreamingQuery
    table: StoredTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the target table."""
        self.query.awaitTermination()
        return self.table.read()


def start_job(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamJob:
    """Start a query that passes each micro-batch of new or updated rows to `write_batch` with a commit label.

    On restart, Spark replays the unfinished batch with the same rows, and the label makes the write
    idempotent. The checkpoint is stored inside the table directory, so the two stay together.
    With a trigger interval such as `every="1 minute"`, the job runs until stopped; without one, it
    processes the available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        if table.has(label):
            # A replayed batch must still be computed, or the stream's state would not advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                write_batch(batch_df, label)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return StreamJob(writer.foreachBatch(process_batch).start(), table)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is already configured. State never expires here, so it is kept off-heap."""
    if spark.conf.get(_STATE_STORE_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_KEY)

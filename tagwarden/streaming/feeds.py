"""Streaming validation, deduplication and cleaning. Late rows are never dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagwarden.functions.text import cell
from tagwarden.operators.bindings import CleaningBinding
from tagwarden.operators.edits import CellEditor
from tagwarden.operators.validation import BoundCheck, lenient_verdicts
from tagwarden.sources.catalog import Subject
from tagwarden.sources.schemas import TEXT, build_schema
from tagwarden.sources.warehouse import Warehouse
from tagwarden.streaming.sink import StreamJob, start_job

REJECTED_STREAM_EDITS = "rejected_stream_edits"


def validate_feed(
    warehouse: Warehouse,
    feed: Subject,
    checks: Sequence[BoundCheck],
    keep: Sequence[str],
    every: str | None = None,
) -> StreamJob:
    """Append one validation result per row and check, including the `keep` columns. Stateless, with no shuffle."""
    results_df = lenient_verdicts(feed.rows, checks, keep)
    table = warehouse.table(f"{feed.qualified_name}.stream_verdicts", results_df.schema)
    return start_job(results_df, table, table.append, every)


def deduplicate_feed(
    warehouse: Warehouse, feed: Subject, every: str | None = None
) -> StreamJob:
    """Append only the first occurrence of each distinct row, however late its duplicates arrive.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not cause skew. A row is new if its earliest and latest batch timestamps match.
    """
    grouped = feed.rows.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *map(cell, feed.rows.columns)
    )
    flagged_df = grouped.agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    table = warehouse.table(f"{feed.qualified_name}.first_deliveries", feed.rows.schema)
    return start_job(
        flagged_df.filter("_is_new").drop("_is_new"), table, table.append, every
    )


def clean_edits(
    warehouse: Warehouse,
    edits_df: DataFrame,
    editor: CellEditor,
    bindings: Sequence[CleaningBinding],
    every: str | None = None,
) -> StreamJob:
    """Upsert the latest accepted edit for each cell with its `clean_value`. Rejected edits go to a side table."""
    schema = StructType([*edits_df.schema, *build_schema(clean_value=TEXT)])
    table_name = f"{editor.subject.qualified_name}.edited_cells"
    cells_table = warehouse.upsert_table(
        table_name, schema, [editor.key], editor.latest_per_cell
    )
    rejects_table = warehouse.side_table(editor.subject, REJECTED_STREAM_EDITS)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        accepted_df, rejected_df = editor.split(batch_df)
        rejects_table.append(rejected_df, label)
        cells_table.upsert(editor.with_clean_value(accepted_df, bindings), label)

    return start_job(edits_df, cells_table, write_batch, every)

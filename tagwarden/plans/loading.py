"""Idempotently load a feed of requests into a table with an identity column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagwarden.functions.text import cell, matching_condition_names
from tagwarden.functions.times import parse_date
from tagwarden.operators.ordering import (
    Columns,
    keep_first,
    last_write_wins,
    number_rows,
)
from tagwarden.sources.catalog import Subject
from tagwarden.sources.schemas import DATE, INTEGER, TEXT, build_schema
from tagwarden.sources.scratch import scratch_scope
from tagwarden.sources.warehouse import Warehouse


class FeedLoader:
    """Appends requests to the working copy of `target`, whose key is the identity column.

    The feed contains the target's other columns, with dates as strings. New rows are written with their
    request keys to the `intake` staging table, then appended to the target. This ensures that a request
    is never loaded twice, and that a load interrupted between the two writes is completed by the next.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        target: Subject,
        feed_schema: StructType,
        request_key: str,
    ):
        self._identity = target.key
        self._columns = target.rows.columns
        self._request_key = request_key
        self._dates = [
            field.name for field in target.rows.schema if field.dataType == DATE
        ]
        intake_schema = StructType(
            [
                feed_schema[request_key],
                *target.rows.schema,
                *build_schema(load_number=INTEGER),
            ]
        )
        quarantine_schema = StructType([*feed_schema, *build_schema(reason=TEXT)])

        self.table = warehouse.working_copy(target)
        self.intake = warehouse.table(f"{target.qualified_name}.intake", intake_schema)
        self.quarantine = warehouse.upsert_table(
            f"{target.qualified_name}.quarantined_requests",
            quarantine_schema,
            [request_key],
            last_write_wins(request_key),
        )

    @scratch_scope()
    def load(self, feed_df: DataFrame, order_by: Columns) -> DataFrame:
        """Load the first row by `order_by` for each new request, and return the full table.

        Identity values continue from the current maximum, in request key order. A request with an
        unparseable date is quarantined with a reason; a corrected version can still be loaded later.
        """
        last_load_number = self.intake.version
        if last_load_number:
            self._publish(last_load_number)

        requests_df = keep_first(feed_df, [self._request_key], order_by)
        requests_df = requests_df.join(
            self.intake.read(), self._request_key, "left_anti"
        )
        # Valid requests have a null reason, so they sort first and are numbered without gaps.
        validated_df = requests_df.withColumn("reason", self._unreadable_reason())
        numbered_df = number_rows(
            validated_df, "_number", ["reason", self._request_key]
        )
        self.quarantine.upsert(
            numbered_df.filter(F.col("reason").isNotNull()).drop("_number")
        )

        derived_columns = {
            self._identity: F.col("_number") + self._greatest_identity(),
            "load_number": F.lit(last_load_number + 1),
            **{name: parse_date(cell(name)) for name in self._dates},
        }
        new_rows_df = numbered_df.filter(F.col("reason").isNull()).withColumns(
            derived_columns
        )
        self.intake.append(
            new_rows_df.select(
                *map(cell, (self._request_key, *self._columns, "load_number"))
            )
        )
        self._publish(last_load_number + 1)
        return self.table.read()

    def _unreadable_reason(self) -> Column:
        invalid_columns = matching_condition_names(
            {
                name: cell(name).isNotNull() & parse_date(cell(name)).isNull()
                for name in self._dates
            }
        )
        return F.when(
            F.size(invalid_columns) > 0,
            F.concat(
                F.lit("not a yyyy-MM-dd date: "), F.array_join(invalid_columns, ", ")
            ),
        )

    def _greatest_identity(self) -> int:
        """Return the maximum identity value, including the intake table so that ids of deleted rows are not reused."""
        identity_col = cell(self._identity)
        issued_ids_df = (
            self.table.read()
            .select(identity_col)
            .union(self.intake.read().select(identity_col))
        )
        return issued_ids_df.agg(F.zeroifnull(F.max(identity_col))).first()[0]

    def _publish(self, load_number: int) -> None:
        batch_df = self.intake.read().filter(F.col("load_number") == load_number)
        self.table.append(
            batch_df.select(*map(cell, self._columns)), f"load {load_number}"
        )

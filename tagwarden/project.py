"""Entry point that wires together the input tables, rules and warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagwarden.operators.repair import MatchStrategy
from tagwarden.operators.run_reports import filter_by_run, verdict_counts
from tagwarden.plans.cleaner import LIST_REPORT, Cleaner
from tagwarden.plans.rulebook import Rulebook
from tagwarden.plans.validator import Validator
from tagwarden.sources.catalog import Catalog
from tagwarden.sources.folder import DataFolder
from tagwarden.sources.warehouse import Warehouse

_CYCLE_COUNT_COLUMNS = (
    *("validation_id", "stage", "column_name", "rule_code"),
    *("total_records", "failed_records", "changed_records"),
)


class Project:
    """A data quality project over a folder of input tables.

    Tables are discovered in `data_dir` as described in `Catalog.of_folder`. `tables` maps 'schema.table' to
    the table's key column, if it has one. `schemas` optionally provides an explicit schema for any table.
    All job output is written to `warehouse_dir`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: Mapping[str, str | None] | None = None,
        warehouse_dir: str | None = None,
        schemas: Mapping[str, StructType] | None = None,
        shared: bool = False,
    ):
        self.folder = DataFolder(spark, data_dir, schemas)
        self.catalog = Catalog.of_folder(self.folder, tables or {}, shared)
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.rulebook = Rulebook(self.folder, self.warehouse)

    def validator(self, history: DataFrame | None = None) -> Validator:
        """Create a validator that appends to the warehouse's results table, optionally seeded with `history`."""
        return Validator(
            self.catalog, self.rulebook, self.warehouse, self.warehouse.results(history)
        )

    def cleaner(self, pick: MatchStrategy = "best") -> Cleaner:
        """Create a cleaner for the tables' working copies."""
        return Cleaner(self.catalog, self.rulebook, self.warehouse, pick)

    def clean_and_validate(
        self, table_name: str, run_id: str, as_of: datetime | None = None
    ) -> DataFrame:
        """Apply list repairs to a table's current rows, validate them, and return per-rule counts for both stages."""
        subject = self.catalog[table_name]
        row_count = self.cleaner().clean_lists(table_name).count()
        self.validator().validate(
            subject.schema, subject.name, run_id=run_id, as_of=as_of
        )

        def select_stage_counts(
            stage: str, df: DataFrame, *metrics: Column
        ) -> DataFrame:
            columns = (
                F.lit(run_id),
                F.lit(stage),
                "column_name",
                "rule_code",
                *(metric.cast("long") for metric in metrics),
            )
            return df.select(*columns).toDF(*_CYCLE_COUNT_COLUMNS)

        repair_report_df = self.warehouse.side_table(subject, LIST_REPORT).read()
        results_df = filter_by_run(self.warehouse.results().read(), run_id).filter(
            F.col("table_name") == subject.name
        )
        return select_stage_counts(
            "clean",
            repair_report_df,
            F.lit(row_count),
            F.col("nb_rows_cleaned"),
            F.col("nb_rows_changed"),
        ).unionByName(
            select_stage_counts(
                "validate",
                verdict_counts(results_df),
                F.col("total_records"),
                F.col("invalid_records"),
                F.lit(0),
            )
        )

"""Input tables, stored in a directory with one `<name>.parquet` file or subdirectory per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagwarden.sources.files import Folder
from tagwarden.sources.schemas import CONTROL_TABLE_SCHEMAS


class DataFolder:
    """Read-only batch and streaming access to input tables."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Mapping[str, StructType] | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schemas = {**CONTROL_TABLE_SCHEMAS, **(schemas or {})}

    def holds(self, name: str) -> bool:
        """Return whether the directory contains a table with this name."""
        return Folder(self.spark, f"{self.path}/{name}.parquet").exists()

    def subfolder(self, name: str) -> DataFolder | None:
        """Return the subdirectory with this name (case-insensitive), or None if it does not exist."""
        entry = self._entry(name)
        return (
            DataFolder(self.spark, f"{self.path}/{entry}", self.schemas)
            if entry
            else None
        )

    def find(self, name: str) -> DataFrame | None:
        """Return the table with this name (case-insensitive), or None if it does not exist."""
        entry = self._entry(f"{name}.parquet")
        return self.read(entry.removesuffix(".parquet")) if entry else None

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema from its files if none is declared."""
        reader = (
            self.spark.read.schema(self.schemas[name])
            if name in self.schemas
            else self.spark.read
        )
        return reader.parquet(f"{self.path}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read a table as a file stream. The table must have a declared schema."""
        reader = self.spark.readStream.schema(self.schemas[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The streaming file source accepts a single file only when the path is a glob pattern.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")

    def _entry(self, name: str) -> str | None:
        return next(
            (
                entry
                for entry in sorted(Folder(self.spark, self.path).names())
                if entry.upper() == name.upper()
            ),
            None,
        )


def file_position() -> Column:
    """Hash the file path and row index to distinguish duplicate rows in a Parquet scan. Stable across task retries."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")

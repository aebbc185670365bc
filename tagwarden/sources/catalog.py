"""Catalog of the tables to validate or clean, keyed by the names used in tags."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tagwarden.functions.text import quote_identifier
from tagwarden.sources.folder import DataFolder


@dataclass(frozen=True)
class Subject:
    """A table to validate or clean, with uppercase names. `key` is its unique, non-null key column, if any."""

    schema: str
    name: str
    rows: DataFrame
    key: str | None = None

    @property
    def qualified_name(self) -> str:
        return f"{self.schema}.{self.name}"

    @property
    def required_key(self) -> str:
        """The primary key column. Raises ValueError if the table has none."""
        if self.key is None:
            raise ValueError(
                f"{self.qualified_name} has no key; `assign_uuid` or `number_rows` can give it one"
            )
        return self.key

    def holding(self, df: DataFrame) -> Subject:
        """Return a copy with its rows replaced by `df`."""
        return replace(self, rows=df)


class Catalog:
    """Looks up tables by case-insensitive name and reads them on demand.

    `reader` takes a schema and table name and returns a DataFrame or None. `keys` maps 'schema.table'
    to a key column or None. Tables missing from `keys` can still be found, but have no key.
    """

    def __init__(
        self,
        keys: Mapping[str, str | None],
        reader: Callable[[str, str], DataFrame | None],
    ):
        self._keys = {_place(name): key for name, key in keys.items()}
        self._read = reader

    @classmethod
    def of_folder(
        cls, folder: DataFolder, keys: Mapping[str, str | None], shared: bool = False
    ) -> Catalog:
        """Create a catalog over a directory of `<schema>/<table>.parquet` or top-level `<table>.parquet` tables.

        A top-level table belongs to the schema it is listed under in `keys`. An unlisted table matches
        any requested schema, unless the directory is `shared` with unrelated tables.
        """
        declared_tables = set(map(_place, keys))

        def read_table(schema: str, table: str) -> DataFrame | None:
            if schema_folder := folder.subfolder(schema):
                return schema_folder.find(table)
            schemas = {
                schema_name
                for schema_name, table_name in declared_tables
                if table_name == table
            }
            if (
                len(schemas) > 1
                and sum(
                    folder.subfolder(schema_name) is None for schema_name in schemas
                )
                > 1
            ):
                raise ValueError(
                    f"{sorted(schemas)} all hold a table {table}; give each schema its own subfolder"
                )
            return (
                folder.find(table)
                if schema in schemas or not (schemas or shared)
                else None
            )

        return cls(keys, read_table)

    @classmethod
    def of_metastore(
        cls, spark: SparkSession, keys: Mapping[str, str | None]
    ) -> Catalog:
        """Create a catalog backed by the Spark catalog, treating each database as a schema."""

        def read_table(schema: str, table: str) -> DataFrame | None:
            qualified_name = f"{quote_identifier(schema)}.{quote_identifier(table)}"
            return (
                spark.table(qualified_name)
                if spark.catalog.tableExists(qualified_name)
                else None
            )

        return cls(keys, read_table)

    def find(self, schema: str, table: str) -> Subject | None:
        """Return the table, or None if it does not exist in the schema."""
        table_id = schema.upper(), table.upper()
        df = self._read(*table_id)
        return None if df is None else Subject(*table_id, df, self._keys.get(table_id))

    def __getitem__(self, name: str) -> Subject:
        """Look up a table by 'schema.table', or by 'table' if `keys` lists it under exactly one schema."""
        matches = (
            [_place(name)]
            if "." in name
            else [table_id for table_id in self._keys if table_id[1] == name.upper()]
        )
        if len(matches) != 1 or (subject := self.find(*matches[0])) is None:
            raise KeyError(
                f"{name!r} names no table, or several; listed are {sorted(map('.'.join, self._keys))}"
            )
        return subject


def _place(name: str) -> tuple[str, str]:
    schema, separator, table = name.upper().partition(".")
    if not separator:
        raise ValueError(f"Expected a name like 'schema.table', got {name!r}")
    return schema, table

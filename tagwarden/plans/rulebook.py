"""Reads and updates the rules, tags and checks that configure validation and cleaning."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagwarden.functions.checks import (
    Check,
    InputType,
    get_builtin_checks,
    build_sql_check,
)
from tagwarden.functions.times import utc_now
from tagwarden.operators.bindings import (
    QUALITY_TAG_SCHEMA,
    STRING_VALUES,
    Binding,
    CleaningBinding,
    load_bindings,
    load_cleaning_bindings,
    tagged_cleaning_rules,
)
from tagwarden.operators.ordering import last_write_wins
from tagwarden.operators.rules import (
    RULE_CATALOG_SCHEMA,
    TRANSFORM,
    find_rejected_rules,
    rule_catalog,
)
from tagwarden.operators.validation import TableChecks, bind_checks
from tagwarden.sources.catalog import Subject
from tagwarden.sources.config_rows import collect_config, create_config_df
from tagwarden.sources.folder import DataFolder
from tagwarden.sources.schemas import CONTROL_TABLE_SCHEMAS, TAGS_SCHEMA
from tagwarden.sources.table import StoredTable
from tagwarden.sources.warehouse import Warehouse


class Tag(NamedTuple):
    """A tag to set on a column. Its value is a rule code."""

    column: str
    name: str
    value: str
    schema: str = QUALITY_TAG_SCHEMA


class Rulebook:
    """The input folder's current rules and tags, merged with the overrides stored in the warehouse."""

    def __init__(self, folder: DataFolder, warehouse: Warehouse):
        self._folder = folder
        self._warehouse = warehouse
        self._own_checks: dict[str, Check] = {}

    @property
    def tags(self) -> DataFrame:
        return self._tag_table().read()

    @property
    def validation_rules(self) -> DataFrame:
        return self._definitions("dq_rules")

    @property
    def cleaning_rules(self) -> DataFrame:
        return self._definitions("clean_rules")

    def checks(self, as_of: datetime) -> dict[str, Check]:
        """Return the built-in, stored and registered checks, keyed by uppercase function name."""
        definitions = collect_config(self._definitions("dq_functions"))
        sql_checks = {
            name.upper(): build_sql_check(self._folder.spark, sql, input_type)
            for name, sql, input_type in definitions
        }
        return {**get_builtin_checks(as_of.date()), **sql_checks, **self._own_checks}

    def bindings(self, schema: str, table: str | None = None) -> list[Binding]:
        """Return the validation bindings for a schema or one of its tables."""
        return load_bindings(self.tags, self.validation_rules, schema, table)

    def table_checks(self, subject: Subject, as_of: datetime) -> TableChecks:
        """Compile a table's validation bindings into column expressions."""
        return bind_checks(
            subject.rows,
            self.bindings(subject.schema, subject.name),
            self.checks(as_of),
        )

    def cleaning_bindings(self, subject: Subject) -> list[CleaningBinding]:
        """Return a table's cleaning bindings, including unusable ones."""
        return load_cleaning_bindings(self.tags, self.cleaning_rules, subject)

    def tagged_cleaning_rules(self, subject: Subject) -> list[Row]:
        """Return a table's cleaning tags with their raw rule definitions."""
        return tagged_cleaning_rules(self.tags, self.cleaning_rules, subject)

    def register_check(
        self,
        name: str,
        predicate: Callable[[Column], Column],
        reads: InputType = "text",
    ) -> None:
        """Register a Python check for rules to reference by name, on this instance only. See also `put_check`."""
        self._own_checks[name.upper()] = Check(predicate, reads)

    def put_check(self, name: str, expression: str, reads: InputType = "text") -> None:
        """Persist a check defined as a SQL predicate on `value` for all later runs. Malformed SQL is rejected."""
        build_sql_check(self._folder.spark, expression, reads).predicate(F.lit(None))
        self._put(
            "dq_functions",
            function_name=name.upper(),
            expression=expression,
            reads=reads,
        )

    def put_validation_rule(
        self,
        rule_code: str,
        function_name: str,
        description: str | None = None,
        active: bool = True,
    ) -> None:
        """Upsert a validation rule, replacing all existing definitions with the same code."""
        self._put(
            "dq_rules",
            rule_code=rule_code,
            function_name=function_name,
            description=description,
            active=active,
            created_date=utc_now(),
        )

    def put_cleaning_rule(
        self,
        rule_code: str,
        kind: str,
        expression: str | Sequence[str],
        *,
        operator: str = "IN",
        value_type: str = STRING_VALUES,
        threshold: int | None = None,
        description: str | None = None,
        active: bool = True,
    ) -> None:
        """Upsert a cleaning rule by code. A list rule takes its allowed values as a sequence.

        With an `operator` other than IN, such as BETWEEN, the rule makes no repairs and is used by
        `Cleaner.check_conditions`.
        """
        if not isinstance(expression, str):
            expression = (
                "("
                + ", ".join("'" + item.replace("'", "''") + "'" for item in expression)
                + ")"
            )
        now = utc_now()
        self._put(
            "clean_rules",
            rule_code=rule_code,
            description=description,
            value_type=value_type,
            attribute_type=kind,
            rule_operator=None if kind == TRANSFORM else operator,
            rule_expression=expression,
            threshold=threshold,
            creation_date=now,
            update_date=now,
            active=active,
        )

    def set_tags(self, subject: Subject, tags: Iterable[Tag]) -> None:
        """Append tag assignments. Each overrides the previous value of the same tag; other tags are unchanged."""
        max_seq = self.tags.agg(F.zeroifnull(F.max("tag_seq"))).first()[0]
        rows = [
            (
                seq,
                subject.schema,
                subject.name,
                tag.column,
                tag.schema,
                tag.name,
                tag.value,
                "COLUMN",
            )
            for seq, tag in enumerate(tags, max_seq + 1)
        ]
        self._tag_table().append(
            create_config_df(self._folder.spark, rows, TAGS_SCHEMA, one_file=True)
        )

    def merge_catalog(self) -> DataFrame:
        """Upsert both rule tables into the stored `rule_catalog` and return it. The merge is idempotent.

        Rows with a missing code or conflicting definitions are written to `rejected_rules`.
        """
        sources = {
            "dq_rules": self.validation_rules,
            "clean_rules": self.cleaning_rules,
        }
        merge_key = ("source", "rule_code")
        catalog = self._warehouse.upsert_table(
            "rule_catalog", RULE_CATALOG_SCHEMA, merge_key, last_write_wins(*merge_key)
        )
        catalog.upsert(rule_catalog(*sources.values()))
        merged_df = catalog.read()
        rejected_dfs = [
            find_rejected_rules(rules_df, source, merged_df)
            for source, rules_df in sources.items()
        ]
        self._warehouse.table("rejected_rules").replace(
            rejected_dfs[0].unionByName(rejected_dfs[1])
        )
        return merged_df

    def _input(self, table_name: str) -> DataFrame | None:
        return self._folder.read(table_name) if self._folder.holds(table_name) else None

    def _tag_table(self) -> StoredTable:
        return self._warehouse.table(
            "column_tags", TAGS_SCHEMA, origin=self._input("column_tags")
        )

    def _definitions(self, table_name: str) -> DataFrame:
        """Merge input and stored definitions. Stored rows override input rows with the same code or name."""
        schema = CONTROL_TABLE_SCHEMAS[table_name]
        input_df = self._input(table_name)
        stored_table = self._warehouse.table(table_name, schema)
        if input_df is None or not stored_table.version:
            return stored_table.read() if input_df is None else input_df
        stored_df = stored_table.read()
        return input_df.join(stored_df, schema.names[0], "left_anti").unionByName(
            stored_df
        )

    def _put(self, table_name: str, **fields: object) -> None:
        """Upsert one row, keyed on its first field, replacing all rows with that key."""
        table = self._warehouse.table(table_name, CONTROL_TABLE_SCHEMAS[table_name])
        schema = StructType(
            [CONTROL_TABLE_SCHEMAS[table_name][name] for name in fields]
        )
        new_row_df = create_config_df(table.spark, [tuple(fields.values())], schema)
        key_column = schema.names[0]
        unchanged_df = table.read().filter(
            ~F.col(key_column).eqNullSafe(fields[key_column])
        )
        table.replace(unchanged_df.unionByName(new_row_df, allowMissingColumns=True))

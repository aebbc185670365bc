"""Schemas of the control tables: rules, tags, validation results and logs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
TEXT_ARRAY = ArrayType(TEXT)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def find_field(schema: StructType, name: str) -> StructField | None:
    """Return the field with this name (case-insensitive), or None if there is no match."""
    return next((field for field in schema if field.name.upper() == name.upper()), None)


VALIDATION_RULES_SCHEMA = build_schema(
    rule_code=TEXT, function_name=TEXT, description=TEXT, active=FLAG, created_date=TIME
)

SQL_CHECKS_SCHEMA = build_schema(function_name=TEXT, expression=TEXT, reads=TEXT)

CLEANING_RULES_SCHEMA = build_schema(
    rule_code=TEXT,
    rule_name=TEXT,
    description=TEXT,
    value_type=TEXT,
    attribute_type=TEXT,
    rule_operator=TEXT,
    rule_expression=TEXT,
    threshold=INTEGER,
    creation_date=TIME,
    update_date=TIME,
    rule_version=INTEGER,
    active=FLAG,
)

TAGS_SCHEMA = build_schema(
    tag_seq=INTEGER,
    object_schema=TEXT,
    object_name=TEXT,
    column_name=TEXT,
    tag_schema=TEXT,
    tag_name=TEXT,
    tag_value=TEXT,
    tag_level=TEXT,
)

RESULTS_SCHEMA = build_schema(
    validation_id=TEXT,
    table_name=TEXT,
    column_name=TEXT,
    rule_code=TEXT,
    record_id=TEXT,
    is_valid=FLAG,
    error_message=TEXT,
    validation_timestamp=TIME,
)

STEP_LOG_SCHEMA = build_schema(
    log_seq=INTEGER,
    procedure_name=TEXT,
    step_name=TEXT,
    message=TEXT,
    log_level=TEXT,
    session_id=TEXT,
    logged_at=TIME,
)

# The log written by this package's jobs: the step log plus each event's table, column, rule and record count.
AUDIT_LOG_SCHEMA = StructType(
    [
        *STEP_LOG_SCHEMA,
        *build_schema(
            table_name=TEXT, column_name=TEXT, rule_code=TEXT, record_count=INTEGER
        ),
    ]
)

PROCESS_LOG_SCHEMA = build_schema(
    id=INTEGER, process_name=TEXT, step_name=TEXT, log_value=TEXT, creation_time=TIME
)

REPAIR_REVIEWS_SCHEMA = build_schema(
    review_id=INTEGER,
    rule_code=TEXT,
    bad_value=TEXT,
    proposed_value=TEXT,
    accepted=FLAG,
    reviewed_at=TIME,
)

CONTROL_TABLE_SCHEMAS = {
    "dq_rules": VALIDATION_RULES_SCHEMA,
    "dq_functions": SQL_CHECKS_SCHEMA,
    "clean_rules": CLEANING_RULES_SCHEMA,
    "column_tags": TAGS_SCHEMA,
    "dq_results": RESULTS_SCHEMA,
    "debug_log": STEP_LOG_SCHEMA,
    "process_logging": PROCESS_LOG_SCHEMA,
    "repair_reviews": REPAIR_REVIEWS_SCHEMA,
}

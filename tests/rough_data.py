"""Copy the tables, injecting nulls, edge-case values, duplicates and hot keys while respecting key constraints."""

from __future__ import annotations

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tagwarden.sources.schemas import DATE, FLAG, INTEGER, TEXT, TIME
from tests.support import TABLE_SCHEMAS, write_rows

# Synthetic test data: deliberately malformed strings and boundary values for the rules.
EDGE_CASE_VALUES = {
    TEXT: [
        *(
            "",
            " ",
            "\t",
            "x\n",
            "ÉCOLE ",
            "😀😀",
            "０６",
            "a'b",
            "a\\b",
            "a,b",
            "%s",
            "ERROR",
            "07",
            "-0",
            "+22",
            "22.0",
        ),
        *(
            "mrs.",
            " Mis",
            "2024-02-29",
            "2023-02-29",
            "2024-06-01 ",
            "a..b@c.test",
            "a@-c.test",
            "long " * 60,
        ),
    ],
    INTEGER: [0, -1, 2, 12, 13, 29, 31, 1900, 2000, 10**15],
    DATE: [date(1, 1, 1), date(2024, 5, 31), date(2024, 6, 1), date(9999, 12, 31)],
    TIME: [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 5, 2),
        datetime(2025, 5, 25),
        datetime(2025, 5, 31, 23),
    ],
    FLAG: [True, False],
}

# Table name -> (unique key, non-nullable columns, columns skewed towards a single hot value).
_TABLE_SPECS = {
    "app_customers": ("id", [], ["email"]),
    "crm_customer": (
        "c_customer_sk",
        [],
        [
            "c_customer_id",
            "c_birth_day",
            "c_birth_month",
            "c_birth_year",
            "c_birth_country",
        ],
    ),
    "signups": (None, ["request_id"], ["request_id"]),
    "crm_edits": (None, ["edit_id"], ["c_customer_sk"]),
    "dq_results": (
        None,
        TABLE_SCHEMAS["dq_results"].names[:5],
        ["table_name", "column_name", "rule_code", "record_id"],
    ),
    "debug_log": ("log_seq", ["session_id"], ["session_id"]),
    "process_logging": ("id", [], ["creation_time"]),
    "repair_reviews": ("review_id", [], ["rule_code", "bad_value"]),
}


def write_dirty_copy(source_dir: Path, target_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    for table_name, schema in TABLE_SCHEMAS.items():
        rows = pq.read_table(source_dir / f"{table_name}.parquet").to_pylist()
        if table_name in _TABLE_SPECS:
            unique_key, non_null_columns, skewed_columns = _TABLE_SPECS[table_name]
            hot_values = {column: rows[0][column] for column in skewed_columns}
            for row in rows:
                for field in schema:
                    if (
                        field.name not in (unique_key, "edit_id")
                        and rng.random() < 0.06
                    ):
                        nulls = [] if field.name in non_null_columns else [None] * 4
                        row[field.name] = rng.choice(
                            EDGE_CASE_VALUES[field.dataType] + nulls
                        )
                if rng.random() < 1 / 3:
                    row.update(hot_values)
            if unique_key is None:
                rows += rng.choices(rows, k=len(rows) // 10) + [rows[1]] * (
                    len(rows) // 4
                )
        rng.shuffle(rows)
        for part in range(3):
            write_rows(
                target_dir / f"{table_name}.parquet" / f"part-{part}.parquet",
                schema,
                rows[part::3],
            )

"""Test the built-in jobs against hand-calculated results on small synthetic datasets."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tagwarden.operators import learning
from tagwarden.operators.logs import VALIDATION_PROCEDURE
from tagwarden.queries import jobs
from tests.support import TABLE_SCHEMAS, assert_same_rows, create_df, write_rows


def may_datetime(day: int) -> datetime:
    return datetime(2025, 5, day)


def time_in_last_hour(offset_ms: float) -> datetime:
    """Return a timestamp offset from one hour before the jobs' as-of time."""
    return datetime(2025, 5, 31, 23) + timedelta(milliseconds=offset_ms)


A = ("T", "A", "R1")
B = ("T", "B", "R2")
C = ("U", "C", "R1")
RULE_FOUND_MESSAGE = "R1 uses F on T.A"

# Table name -> (populated columns, rows).
INPUT_ROWS = {
    "dq_results": (
        TABLE_SCHEMAS["dq_results"].names,
        [
            ("r1", *A, "1", True, None, may_datetime(1)),
            ("r1", *A, "2", False, None, may_datetime(1)),
            ("r2", *A, "1", False, None, may_datetime(2)),
            ("r2", *A, "1", True, None, may_datetime(2)),
            ("r2", *A, "2", False, None, may_datetime(2)),
            ("r2", *A, "3", None, None, may_datetime(2)),
            ("r2", *B, "2", False, None, may_datetime(2)),
            ("r3", *A, "2", True, None, may_datetime(8)),
            *[("r3", *B, "ERROR", False, "broken", may_datetime(8))] * 2,
            *[("r4", *C, "1", True, None, may_datetime(24))] * 8,
            *[("r5", *C, "1", False, None, may_datetime(25))] * 4,
            ("r0", *C, "9", True, None, None),
        ],
    ),
    "debug_log": (
        TABLE_SCHEMAS["debug_log"].names,
        [
            (
                1,
                VALIDATION_PROCEDURE,
                "START",
                "slow: 12 s\nmore",
                "WARNING",
                "s",
                time_in_last_hour(-1),
            ),
            (
                2,
                VALIDATION_PROCEDURE,
                "RULE_FOUND",
                RULE_FOUND_MESSAGE,
                "INFO",
                "s",
                time_in_last_hour(0.9),
            ),
            (
                3,
                VALIDATION_PROCEDURE,
                "RULE_FOUND",
                RULE_FOUND_MESSAGE,
                "INFO",
                "t",
                time_in_last_hour(1.1),
            ),
            (
                4,
                VALIDATION_PROCEDURE,
                "RULE_COMPLETE",
                None,
                "INFO",
                "s",
                time_in_last_hour(3),
            ),
            (
                5,
                VALIDATION_PROCEDURE,
                "RULE_COMPLETE",
                None,
                "INFO",
                "t",
                time_in_last_hour(8),
            ),
            (
                6,
                VALIDATION_PROCEDURE,
                "RULE_FOUND",
                RULE_FOUND_MESSAGE,
                None,
                "t",
                time_in_last_hour(8),
            ),
            (7, VALIDATION_PROCEDURE, "START", "slow: 7 s", "WARNING", "t", None),
            (8, None, "RULE_COMPLETE", None, "ERROR", "t", time_in_last_hour(9)),
        ],
    ),
    "app_customers": (
        ["id", "phone", "status"],
        [
            (1, "0611111111", "open"),
            (2, "0622222222", "open"),
            (3, "0633333333", "Closed"),
            (4, "n/a", " "),
            (5, " ", None),
        ],
    ),
    "crm_customer": (
        [
            "c_customer_sk",
            "c_customer_id",
            "c_salutation",
            "c_gender",
            "c_birth_day",
            "c_birth_month",
            "c_birth_year",
        ]
        + ["c_last_review_date"],
        [
            (1, " k1", "Mrs", "M", 29, 2, 1900, None),
            (2, "K1", " ", "M", 29, 2, 2000, date(2000, 2, 28)),
            (3, " ", "Mrs", "F", 31, 13, 2000, None),
            (4, None, "Mr.", "f", 1, 1, 2000, date(2000, 1, 1)),
        ],
    ),
    "signups": ([], []),
    "dq_rules": (
        ["rule_code", "function_name", "active"],
        [("R1", "CHECK_EMAIL_FORMAT", True), ("R2", "CHECK_PHONE", True)],
    ),
    "clean_rules": (
        [
            "rule_code",
            "value_type",
            "attribute_type",
            "rule_operator",
            "rule_expression",
            "threshold",
            "active",
        ],
        [("C1", "STRING", "LOV", "IN", "('Mr.', 'Mrs.')", 80, True)],
    ),
    "column_tags": (
        TABLE_SCHEMAS["column_tags"].names,
        [
            (1, "x", "t", "a", "Q", "DATA_QUALITY_RULE", "R1", "COLUMN"),
            (2, "x", "t", "b", "Q", "DATA_QUALITY_RULE", "R2", "COLUMN"),
            (3, "x", "u", "c", "Q", "DATA_QUALITY_RULE", "R1", "COLUMN"),
            (
                4,
                "CRM",
                "APP_CUSTOMERS",
                "PHONE",
                "Q",
                "DATA_QUALITY_RULE",
                "R1",
                "COLUMN",
            ),
            (
                5,
                "CRM",
                "CRM_CUSTOMER",
                "C_SALUTATION",
                "DATA_QUALITY",
                "RULE",
                "C1",
                "COLUMN",
            ),
        ],
    ),
    # The four distinct value pairs have similarity scores of 100, 86, 67 and 0.
    "repair_reviews": (
        ["review_id", "rule_code", "bad_value", "proposed_value", "accepted"],
        [
            (1, "C1", "mr.", "Mr.", False),
            *[(review_id, "C1", "Mrs", "Mrs.", True) for review_id in (2, 3)],
            *[(review_id, "C1", "Mrs", "Mr.", False) for review_id in (4, 5)],
            (6, "C1", "x", "Mr.", True),
            (7, "C1", "x", "Mr.", None),
        ],
    ),
}

# Job name -> (filter applied to the job's output, expected rows).
EXPECTED = {
    "quality_trend": (
        "column_name = 'A'",
        [
            (*A, date(2025, 5, 1), 2, 1, 50.0, None, 50.0),
            (*A, date(2025, 5, 2), 4, 1, 25.0, 50.0, 100 * 2 / 6),
            (*A, date(2025, 5, 8), 1, 1, 100.0, 25.0, 100 * 2 / 5),
        ],
    ),
    "quality_rollup": (
        "column_name IS NULL OR column_name = 'A'",
        [
            ("rule", *A, 7, 3, 3, 2),
            ("column", "T", "A", None, 7, 3, 3, 2),
            ("table", "T", None, None, 8, 4, 3, 2),
            ("table", "U", None, None, 13, 4, 2, 1),
            ("all", None, None, None, 21, 8, 5, 3),
        ],
    ),
    "verdict_changes": (
        "true",
        [
            (*A, "1", "r2", "r3", "invalid", "absent"),
            (*A, "2", "r2", "r3", "invalid", "valid"),
            (*A, "3", "r2", "r3", "unknown", "absent"),
            (*C, "1", "r4", "r5", "valid", "invalid"),
        ],
    ),
    "failure_episodes": (
        "true",
        [
            (*A, "1", may_datetime(2), may_datetime(2), 1, None),
            (*A, "2", may_datetime(1), may_datetime(2), 2, may_datetime(8)),
            (*B, "2", may_datetime(2), may_datetime(2), 1, None),
            (*C, "1", may_datetime(25), may_datetime(25), 1, None),
        ],
    ),
    "failure_rate_anomalies": (
        "table_name = 'U'",
        [
            (*C, date(2025, 5, 24), 8, 0.0, None, None, False),
            (*C, date(2025, 5, 25), 4, 1.0, 0.1, 0.9 / 0.15, True),
        ],
    ),
    "rule_cofailures": ("true", [("T", "A:R1", "B:R2", 1, 3, 1, 1 / 3)]),
    "stale_bindings": (
        "true",
        [
            ("X", *A, 3, may_datetime(8), None, "stale"),
            ("X", *B, 2, may_datetime(2), may_datetime(8), "stale"),
            ("X", *C, 3, may_datetime(25), None, "fresh"),
            ("CRM", "APP_CUSTOMERS", "PHONE", "R1", 0, None, None, "never"),
        ],
    ),
    "run_totals": (
        "validation_id IN ('r0', 'r2', 'r3')",
        [
            ("r0", 1, 0, 0, 1, None, None),
            ("r2", 5, 3, 0, 1, may_datetime(2), may_datetime(2)),
            ("r3", 1, 0, 1, 1, may_datetime(8), may_datetime(8)),
        ],
    ),
    "step_latency": (
        "true",
        [("RULE_FOUND", 3, (1 + 0) / 2), ("RULE_COMPLETE", 2, (2 + 5) / 2)],
    ),
    "rule_durations": ("true", [("R1", "T.A", 3, 2, 2_100 + 6_900, 6_900, 4_500.0)]),
    "error_digest": (
        "true",
        [
            (
                VALIDATION_PROCEDURE,
                "START",
                "WARNING",
                "slow: # s",
                2,
                2,
                time_in_last_hour(-1),
                time_in_last_hour(-1),
                1,
            ),
            (
                None,
                "RULE_COMPLETE",
                "ERROR",
                None,
                1,
                1,
                time_in_last_hour(9),
                time_in_last_hour(9),
                8,
            ),
        ],
    ),
    "log_window": (
        "log_seq NOT IN (3, 4, 5)",
        [
            (2, "RULE_FOUND", RULE_FOUND_MESSAGE, "INFO", "s", time_in_last_hour(0.9)),
            (6, "RULE_FOUND", RULE_FOUND_MESSAGE, None, "t", time_in_last_hour(8)),
        ],
    ),
    "column_profile": (
        "column_name IN ('STATUS', 'EMAIL')",
        [
            ("APP_CUSTOMERS", "STATUS", 5, 1, 1, 3, 1, 6, "open", 2),
            ("APP_CUSTOMERS", "EMAIL", 5, 5, 0, 0, None, None, None, 0),
        ],
    ),
    "suggest_allowed_values": (
        "column_name = 'STATUS'",
        [
            ("APP_CUSTOMERS", "STATUS", 1, "open", 2, 1.0),
            ("APP_CUSTOMERS", "STATUS", 2, "Closed", 1, 1.0),
        ],
    ),
    "suggest_patterns": (
        "column_name = 'STATUS'",
        [
            ("APP_CUSTOMERS", "STATUS", *row)
            for row in [(1, "a", 2, 0.5), (2, " ", 1, 0.25), (3, "Aa", 1, 0.25)]
        ],
    ),
    "suggest_column_tags": (
        "table_name = 'APP_CUSTOMERS' AND column_name = 'PHONE'",
        [
            ("APP_CUSTOMERS", "PHONE", "CHECK_EMAIL_FORMAT", 4, 0, True, False),
            ("APP_CUSTOMERS", "PHONE", "CHECK_EMAIL_STRICT", 4, 0, False, False),
            ("APP_CUSTOMERS", "PHONE", "CHECK_PHONE", 4, 3, False, True),
        ],
    ),
    "merge_duplicates": (
        "true",
        [
            (2, "K1", 2, "Mrs", *[None] * 5, date(2000, 2, 28)),
            (3, None, 1, "Mrs", *[None] * 5, None),
            (4, None, 1, "Mr.", *[None] * 5, date(2000, 1, 1)),
        ],
    ),
    "threshold_sweep": (
        "threshold IN (65, 70, 85, 90)",
        [
            ("C_SALUTATION", *row)
            for row in [(65, 3, 2, 2), (70, 3, 2, 0), (85, 3, 2, 0), (90, 3, 0, 0)]
        ],
    ),
    "top_violating_values": (
        "true",
        [
            ("C_SALUTATION", 1, "Mrs", 2, 2 / 3, "Mrs."),
            ("C_SALUTATION", 2, " ", 1, 1 / 3, None),
        ],
    ),
    "learn_match_thresholds": ("true", [("C1", 86, 6, 1, 1)]),
    "check_coherence": (
        "true",
        [(1, "gender"), (1, "birth_date"), (2, "reviewed_before_birth")],
    ),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, (columns, rows) in INPUT_ROWS.items():
        write_rows(
            data_dir / f"{name}.parquet",
            TABLE_SCHEMAS[name],
            (dict(zip(columns, row, strict=True)) for row in rows),
        )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, tables, name):
    condition, expected = EXPECTED[name]
    assert_same_rows(jobs()[name](spark, tables).filter(condition), expected)


def test_failure_model_counts_each_observation_once_regardless_of_age(spark):
    result_rows = [
        ("run", *A, "1", day > 1, None, may_datetime(day)) for day in range(1, 10)
    ]
    retry_rows = [("run", *A, "1", True, None, may_datetime(1)), *[result_rows[-1]] * 5]
    observations_df = learning.observations(
        create_df(spark, result_rows + retry_rows, TABLE_SCHEMAS["dq_results"])
    )
    assert_same_rows(
        observations_df.select("failed", "failed_last", "seen", "failures"),
        [
            (True, None, 0, 0),
            (False, True, 1, 1),
            *((False, False, prior_count, 1) for prior_count in range(2, 9)),
        ],
    )
    assert learning.fit_record_failures(observations_df).filter(
        "size(path) = 0"
    ).first()[1:] == (9, 1)

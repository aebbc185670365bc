"""Tests for row operators, feed loading, the rule catalog and incremental validation."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tagwarden.functions.checks import TEXT_CHECKS
from tagwarden.operators import rows as table
from tagwarden.operators.validation import bind_checks
from tagwarden.operators.violations import Condition, find_orphan_keys, find_violations
from tagwarden.plans.editing import CellVerdicts, merge_edits
from tagwarden.plans.loading import FeedLoader
from tagwarden.queries import plain_sql, tables
from tagwarden.queries.crm import CRM_CUSTOMER, EDITABLE_COLUMNS, open_crm, read_table
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    fail_once,
    create_df,
    physical_plan,
    reference_similarity,
    create_small_project,
)

FEED_SCHEMA = "request long, version long, joined string"


def test_columns_and_uuids_are_added_only_when_missing(spark):
    df = create_df(spark, [(1, "kept"), (2, None)], "id long, UUID string")
    assert table.add_column(df, "uuid", "long").schema == df.schema
    first, second = sorted(table.assign_uuid(df, key="id").collect())
    assert (first.uuid, len(second.uuid)) == ("kept", 36)


def test_mapping_requires_exact_match(spark):
    df = create_df(spark, [("Mrs",), ("Mrs.",), ("mrs",), (None,)], "title string")
    mapped_df = table.derive_mapped_column(df, "title", "gender", {"Mrs": "F"})
    assert_same_rows(
        mapped_df, [("Mrs", "F"), ("Mrs.", None), ("mrs", None), (None, None)]
    )


def test_update_evaluates_assignments_against_original_values(spark):
    df = create_df(spark, [(1, 2), (4, 3), (None, 5)], "a long, b long")
    swapped_df = table.update_where(
        df, F.col("a") > F.col("b"), {"A": F.col("b"), "b": F.col("a")}
    )
    assert_same_rows(swapped_df, [(1, 2), (3, 4), (None, 5)])
    with pytest.raises(ValueError, match="No column"):
        table.update_where(df, F.lit(True), {"c": 1})


def test_lookup_filters_are_pushed_down(spark, small_tables):
    customers_df = read_table(spark, str(small_tables), "app_customers")
    keys = [
        row.id
        for row in table.inspect_rows(customers_df, order_by=["id"], limit=3).collect()
    ]
    matched_df = table.inspect_rows(customers_df, {"id": keys}, [F.desc("id")], limit=2)
    assert [row.id for row in matched_df.collect()] == [keys[2], keys[1]]
    assert "PushedFilters: [In(id" in physical_plan(matched_df)


def test_conditions_skip_nulls_and_reject_unknown_operators(spark):
    df = create_df(spark, [(1, "ab"), (2, "b"), (3, None)], "id long, text string")
    conditions = [
        Condition("like", "text", "like", "a%"),
        Condition("whole", "text", "REGEXP", "b"),
        Condition("low", "id", "<", 3),
    ]
    assert_same_rows(
        find_violations(df, "id", conditions),
        [(2, "like", "b"), (1, "whole", "ab"), (3, "low", "3")],
    )
    with pytest.raises(ValueError, match="Unknown operator"):
        Condition("rule", "text", "IS NOT NULL OR", "")


def test_orphan_keys_are_compared_as_strings(spark):
    df = create_df(spark, [("7",), ("07",), ("07",), (None,)], "record string")
    assert find_orphan_keys(df, "record", spark.range(10), "id").collect() == [
        ("07", 2)
    ]


@pytest.mark.parametrize("crash_at", [None, "intake", "shop.members"])
def test_each_request_is_loaded_exactly_once(spark, tmp_path, monkeypatch, crash_at):
    project = create_small_project(
        spark, tmp_path, members=("id long, joined date", [(40, None)])
    )
    feed_df = create_df(
        spark,
        [
            (9, 1, None),
            (7, 1, "x"),
            (7, 2, "2025-01-07"),
            (8, 1, "2025-01-08"),
            (8, 2, "8 Jan"),
        ],
        FEED_SCHEMA,
    )
    loader = FeedLoader(
        project.warehouse, project.catalog["members"], feed_df.schema, "request"
    )
    if crash_at:
        fail_once(monkeypatch, "_publish", crash_at)
        with pytest.raises(OSError):
            loader.load(feed_df, [F.desc("version")])
    else:
        loader.load(feed_df, [F.desc("version")])

    members = [(40, None), (41, date(2025, 1, 7)), (42, None)]
    assert_same_rows(loader.load(feed_df, [F.desc("version")]), members)
    assert loader.quarantine.read().collect() == [
        (8, 2, "8 Jan", "not a yyyy-MM-dd date: joined")
    ]
    corrected_df = create_df(spark, [(8, 3, "2025-01-08")], FEED_SCHEMA)
    assert_same_rows(
        loader.load(corrected_df, [F.desc("version")]),
        [*members, (43, date(2025, 1, 8))],
    )


def test_rule_catalog_reflects_updates_and_quarantines_invalid_rows(spark, tmp_path):
    project = create_small_project(
        spark,
        tmp_path,
        dq_rules=(
            "rule_code string, function_name string, active boolean",
            [("R", "a", True), ("R", "b", True), ("R", "c", False)],
        ),
        clean_rules=("rule_code string, active boolean", [(None, True)]),
    )
    for _ in range(2):
        assert project.rulebook.merge_catalog().collect() == [
            ("dq_rules", "R", 3, "conflict", None, None, None, None)
        ]
    rejected_df = (
        project.warehouse.table("rejected_rules").read().select("rule_code", "reason")
    )
    assert_same_rows(
        rejected_df, [("R", "conflicting definition")] * 2 + [(None, "no rule code")]
    )

    project.rulebook.put_validation_rule("R", "b")
    project.rulebook.put_cleaning_rule("R", "LOV", ["it's", "a, b"], threshold=90)
    assert_same_rows(
        project.rulebook.merge_catalog().select("source", "status", "kind", "allowed"),
        [
            ("dq_rules", "active", "FUNCTION", None),
            ("clean_rules", "active", "LOV", ["it's", "a, b"]),
        ],
    )


def test_incremental_validation_matches_full_revalidation(spark, rough_tables):
    crm = open_crm(spark, str(rough_tables))
    customers = crm.catalog[CRM_CUSTOMER]
    edits_df = crm.folder.read("crm_edits")
    checks = bind_checks(
        customers.rows,
        crm.rulebook.bindings(customers.schema, customers.name),
        TEXT_CHECKS,
    ).working
    verdicts = CellVerdicts(crm.warehouse, customers, checks)
    verdicts.judge_all()
    verdicts.judge_edits(edits_df, EDITABLE_COLUMNS)
    incremental_rows = verdicts.table.read().collect()

    merge_edits(crm.warehouse, customers, edits_df, EDITABLE_COLUMNS)
    CellVerdicts(crm.warehouse, crm.warehouse.current(customers), checks).judge_all()
    assert_same_rows(verdicts.table.read(), incremental_rows)


def test_second_ingestion_run_checks_all_rows_but_repairs_only_new_rows(
    spark, small_tables
):
    connection = connect_duckdb(small_tables)
    statuses = ("open", "dormant", "invited", "closed")
    existing_rows = connection.sql("SELECT status, phone FROM app_customers").fetchall()
    all_rows = connection.sql(
        f"SELECT status, phone FROM ({plain_sql.build_statement('load_signups')})"
    ).fetchall()
    ((threshold,),) = connection.sql(
        "SELECT threshold FROM clean_rules WHERE rule_code = 'C018'"
    ).fetchall()

    def count_violations(rows) -> tuple[int, int, int]:
        invalid = [status for status, _ in rows if status not in (None, *statuses)]
        repairable = [
            value
            for value in invalid
            if max(reference_similarity(value, status) for status in statuses)
            >= threshold
        ]
        malformed_phones = [
            phone
            for _, phone in rows
            if phone is not None and not re.fullmatch("06[0-9]{8}", phone)
        ]
        return len(invalid), len(repairable), len(malformed_phones)

    (bad_statuses, repaired, bad_phones), (
        all_bad_statuses,
        all_repaired,
        all_bad_phones,
    ) = count_violations(existing_rows), count_violations(all_rows)
    assert {
        ("DQ_1", "clean", "STATUS", len(existing_rows), bad_statuses, repaired),
        ("DQ_1", "validate", "PHONE", len(existing_rows), bad_phones, 0),
        (
            "DQ_2",
            "clean",
            "STATUS",
            len(all_rows),
            all_bad_statuses - repaired,
            all_repaired - repaired,
        ),
        ("DQ_2", "validate", "PHONE", len(all_rows), all_bad_phones, 0),
    } <= set(
        map(
            tuple,
            tables.load_clean_validate(spark, str(small_tables))
            .drop("rule_code")
            .collect(),
        )
    )

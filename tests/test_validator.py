from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tagwarden import Project, StaleCopyError, Tag
from tagwarden.operators import logs
from tagwarden.operators.run_reports import (
    invalid_records,
    rule_scorecard,
    validation_summary,
)
from tagwarden.operators.validation import lenient_verdicts, verdicts
from tests.support import (
    assert_same_rows,
    fail_once,
    create_df,
    physical_plan,
    create_small_project,
)

AS_OF = datetime(2025, 6, 1)

# Synthetic test data.
CUSTOMERS = [
    (1, "ana@shop.example", "0611111111", date(2024, 6, 15), "Ana Alder"),
    (2, "no-address", "06-222-222", date(2020, 1, 1), "Bo Birch"),
    (3, "cy@mail.test", "", date(2024, 12, 1), ""),
    (4, "", "0644444444", date(2025, 1, 1), "Di Dogwood"),
    (5, "ed@shop.example", None, date(2024, 8, 20), "Ed Elm"),
]
RULES = {
    "R1": "check_email_format",
    "R2": "CHECK_MAX_AGE",
    "R3": "CHECK_NOT_BLANK",
    "R4": "CHECK_PHONE",
}


@pytest.fixture
def shop(spark, tmp_path):
    return create_small_project(
        spark,
        tmp_path,
        dq_rules=(
            "rule_code string, function_name string, active boolean",
            [(*rule, True) for rule in RULES.items()],
        ),
        customers=(
            "id long, email string, phone string, registered date, `full.name` string",
            CUSTOMERS,
        ),
        orders=(
            "id long, placed string, amount string",
            [(1, "2025-01-01", "12"), (2, "soon", "a lot")],
        ),
        unused=("id long, name string", []),
    )


def tag_columns(project, table: str, *rules: tuple[str, str]) -> None:
    tags = [Tag(column, f"DATA_QUALITY_RULE_{code}", code) for column, code in rules]
    project.rulebook.set_tags(project.catalog[table], tags)


def get_logged_steps(validator) -> list[str]:
    return [
        row.step_name
        for row in validator.log.read().orderBy("logged_at", "log_seq").collect()
    ]


def test_validation_end_to_end(shop):
    tag_columns(
        shop,
        "customers",
        ("email", "R1"),
        ("email", "R3"),
        ("phone", "R4"),
        ("registered", "R2"),
        ("full.name", "R3"),
    )
    validator = shop.validator()
    outcome = validator.validate("shop", "customers", as_of=AS_OF)

    assert outcome.validation_id.startswith("DQ_1748736000_")
    assert outcome.status_text.endswith("Records processed: 25, Rules with errors: 0")
    results_df = validator.results.read()
    scorecard_df = rule_scorecard(results_df, shop.rulebook.validation_rules)
    assert [(*row[1:3], *row[4:]) for row in scorecard_df.collect()] == [
        ("EMAIL", "R1", 5, 3, 2, 0, 60.0),
        ("EMAIL", "R3", 5, 4, 1, 0, 80.0),
        ("FULL.NAME", "R3", 5, 4, 1, 0, 80.0),
        ("PHONE", "R4", 5, 2, 2, 0, 40.0),
        ("REGISTERED", "R2", 5, 4, 1, 0, 80.0),
    ]
    invalid_df = invalid_records(
        results_df, shop.catalog["customers"], ["phone"]
    ).filter("column_name = 'PHONE'")
    assert_same_rows(
        invalid_df.select("record_id", "phone"), [("2", "06-222-222"), ("3", "")]
    )

    log_df = validator.log.read()
    assert logs.reconcile_runs(log_df, results_df).collect() == [
        (outcome.validation_id, 25, 25, "matched")
    ]
    assert logs.call_outcomes(log_df, logs.VALIDATION_PROCEDURE).first()[4:] == (
        5,
        0,
        0,
        "COMPLETE",
    )


def test_rules_share_single_scan_with_column_pruning(shop):
    tag_columns(shop, "customers", ("email", "R1"), ("email", "R3"), ("phone", "R4"))
    customers = shop.catalog["customers"]
    plan = physical_plan(
        verdicts(
            customers.rows, shop.rulebook.table_checks(customers, AS_OF).working, ["id"]
        )
    )
    assert plan.count("FileScan") == 1
    assert "struct<id:bigint,email:string,phone:string>" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_set_tags_overwrites_rule_of_existing_tag(shop):
    customers = shop.catalog["customers"]
    shop.rulebook.set_tags(
        customers,
        [
            Tag("email", "DATA_QUALITY_RULE", "R1"),
            Tag("email", "DATA_QUALITY_RULE_2", "R3"),
        ],
    )
    shop.rulebook.set_tags(
        customers,
        [
            Tag("EMAIL", "data_quality_rule", "R3"),
            Tag("email", "DATA-QUALITY-RULE", "R4"),
        ],
    )
    assert [binding.check for binding in shop.rulebook.bindings("shop")] == [
        ("CUSTOMERS", "EMAIL", "R3")
    ]


def test_each_broken_rule_writes_only_one_error_row(spark, shop):
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION is_short(text STRING) RETURNS BOOLEAN RETURN length(text) < 3"
    )
    custom_checks = {
        "FAILS_ON_A_VALUE": lambda column: column.cast("int") > 0,
        "NOT_A_PREDICATE": F.length,
        "CALLS_NOTHING": lambda column: F.call_function("no_such_function", column),
        "IN_SQL": lambda column: F.call_function("is_short", column),
    }
    for name, predicate in custom_checks.items():
        shop.rulebook.register_check(name, predicate)
        shop.rulebook.put_validation_rule(name, name)
    tag_columns(
        shop,
        "orders",
        *(("amount", name) for name in custom_checks),
        ("placed", "R2"),
        ("gone", "R3"),
        ("placed", "R9"),
    )

    validator = shop.validator()
    outcome = validator.validate("shop", run_id="run", as_of=AS_OF)
    assert (outcome.records_processed, outcome.rules_with_errors) == (2, 5)
    error_rows = [
        (code, "ERROR", False)
        for code in ("FAILS_ON_A_VALUE", "NOT_A_PREDICATE", "CALLS_NOTHING", "R2", "R3")
    ]
    results_df = validator.results.read().select("rule_code", "record_id", "is_valid")
    assert_same_rows(
        results_df, [("IN_SQL", "1", True), ("IN_SQL", "2", False), *error_rows]
    )
    assert get_logged_steps(validator).count("RULE_NOT_FOUND") == 1


def test_sql_check_persists_across_project_instances(spark, shop):
    shop.rulebook.put_check("in_december", "month(value) = 1", reads="date")
    shop.rulebook.put_check("In_December", "month(value) = 12", reads="date")
    with pytest.raises(AnalysisException):
        shop.rulebook.put_check("in_december", "month(other) = 12")
    shop.rulebook.put_validation_rule("R5", "IN_DECEMBER")
    tag_columns(shop, "customers", ("registered", "R5"))

    validator = Project(
        spark, shop.folder.path, {"shop.customers": "id"}, shop.warehouse.path
    ).validator()
    validator.validate("shop")
    assert_same_rows(
        validator.results.read().filter("is_valid").select("record_id"), [("3",)]
    )
    assert (
        validator.quarantine("customers").filter("destination = 'passed'").count() == 1
    )


def test_error_rows_count_as_invalid_in_scorecard_but_not_in_summary(shop):
    tag_columns(shop, "orders", ("placed", "R2"))
    validator = shop.validator()
    validator.validate("shop")
    results_df = validator.results.read()
    assert validation_summary(results_df).first()[3:] == (1, 0, 0, 1)
    assert rule_scorecard(results_df, shop.rulebook.validation_rules).first()[4:] == (
        1,
        0,
        1,
        1,
        0.0,
    )


def test_unreadable_table_causes_fatal_error_not_rule_error(shop, tmp_path):
    tag_columns(shop, "customers", ("email", "R1"))
    shop.folder.schemas["customers"] = shop.catalog["customers"].rows.schema
    (tmp_path / "data" / "customers.parquet").write_text("deliberately not Parquet")
    validator = shop.validator()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        validator.validate("shop", as_of=AS_OF)
    assert validator.results.read().isEmpty()
    assert get_logged_steps(validator) == ["START", "FATAL_ERROR"]


def test_empty_or_untagged_table_reports_no_rules(shop):
    tag_columns(shop, "unused", ("name", "R3"))
    for table in ("unused", "orders"):
        assert (
            shop.validator().validate("shop", table).status_text
            == f"No data quality rules found for: shop.{table}"
        )


@pytest.mark.parametrize(
    ("table", "skip", "after"),
    [("dq_results", 0, True), ("dq_results", 1, False), ("audit_log", 1, False)],
)
def test_crashed_run_resumes_and_writes_results_exactly_once(
    shop, monkeypatch, table, skip, after
):
    tag_columns(shop, "customers", ("registered", "R2"))
    tag_columns(shop, "orders", ("placed", "R2"), ("amount", "R3"))
    fail_once(monkeypatch, "_publish", table, skip=skip, after=after)
    with pytest.raises(OSError):
        shop.validator().validate("shop", run_id="run", as_of=AS_OF)

    validator = shop.validator()
    outcome = validator.validate("shop", run_id="run")
    versions = validator.results.version, validator.log.version
    assert validator.validate("shop", run_id="run") == outcome
    assert (validator.results.version, validator.log.version) == versions
    assert (outcome.records_processed, outcome.rules_with_errors) == (7, 1)
    result_rows = validator.results.read().collect()
    assert len(set(result_rows)) == len(result_rows) == 8
    assert {row.validation_timestamp for row in result_rows} == {AS_OF}
    sequence_numbers = sorted(row.log_seq for row in validator.log.read().collect())
    assert sequence_numbers == list(range(1, len(sequence_numbers) + 1))


def test_run_stops_at_max_tables_and_preserves_earlier_runs(shop):
    tag_columns(shop, "customers", ("email", "R3"))
    tag_columns(shop, "orders", ("amount", "R3"))
    validator = shop.validator()
    assert validator.validate("shop", run_id="whole").finished
    assert not validator.validate("shop", run_id="part", max_tables=1).finished
    assert_same_rows(
        validator.results.read().groupBy("validation_id").count(),
        [("whole", 7), ("part", 5)],
    )


def test_every_row_is_either_passed_or_quarantined(shop):
    tag_columns(shop, "customers", ("email", "R1"), ("phone", "R4"), ("gone", "R3"))
    shop.validator().quarantine("customers", AS_OF)
    passed_df, quarantine_df = (
        shop.warehouse.side_table(shop.catalog["customers"], name).read()
        for name in ("passed", "quarantine")
    )
    assert_same_rows(passed_df, [CUSTOMERS[0], CUSTOMERS[4]])
    assert_same_rows(
        quarantine_df.select("id", "reasons"),
        [(2, "EMAIL:R1,PHONE:R4"), (3, "PHONE:R4"), (4, "EMAIL:R1")],
    )


def test_date_check_rejects_timestamp_column(spark, tmp_path):
    project = create_small_project(
        spark, tmp_path, visits=("id long, at timestamp_ntz", [(1, AS_OF), (2, None)])
    )
    project.rulebook.put_validation_rule("R2", "CHECK_MAX_AGE")
    tag_columns(project, "visits", ("at", "R2"))
    validator = project.validator()
    visits = project.catalog["visits"]
    validator.validate("shop", as_of=AS_OF)
    assert_same_rows(
        validator.results.read().select("record_id", "is_valid"), [("ERROR", False)]
    )
    lenient_df = lenient_verdicts(
        visits.rows, project.rulebook.table_checks(visits, AS_OF).working, ["id"]
    )
    assert_same_rows(
        lenient_df.select("id", "is_valid", "unreadable"),
        [(1, False, True), (2, None, False)],
    )


def test_rule_can_reference_catalog_function(spark, shop):
    spark.sql(
        "CREATE OR REPLACE FUNCTION default.is_odd(number BIGINT) RETURN number % 2 = 1"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION is_positive(number INT) RETURN number > 0"
    )
    for code, function_name in {
        "R5": "Default.Is_Odd",
        "R6": "is_positive",
        "R7": "no such; function",
    }.items():
        shop.rulebook.put_validation_rule(code, function_name)
    tag_columns(shop, "orders", ("id", "R5"), ("amount", "R6"), ("id", "R7"))
    validator = shop.validator()
    validator.validate("shop")
    assert_same_rows(
        validator.results.read().select("rule_code", "record_id", "is_valid"),
        [
            ("R5", "1", True),
            ("R5", "2", False),
            ("R6", "ERROR", False),
            ("R7", "ERROR", False),
        ],
    )


def test_tables_are_auto_discovered_and_isolated_by_schema(spark, shop):
    for schema, names in {"North": ["a", ""], "south": ["b", "c", "c"]}.items():
        create_df(spark, zip(names), "name string").write.parquet(
            f"{shop.folder.path}/{schema}/Staff.parquet"
        )
    project = Project(
        spark, shop.folder.path, {"shop.customers": "id"}, shop.warehouse.path
    )
    for table, column in (
        ("north.staff", "name"),
        ("south.staff", "name"),
        ("shop.orders", "amount"),
    ):
        tag_columns(project, table, (column, "R3"))
    outcomes = [
        project.validator().validate(schema) for schema in ("north", "south", "shop")
    ]
    assert [
        (outcome.records_processed, outcome.rules_with_errors) for outcome in outcomes
    ] == [(2, 0), (3, 0), (2, 0)]
    assert (
        project.catalog.find("other", "customers")
        is project.catalog.find("north", "orders")
        is None
    )
    with pytest.raises(ValueError, match="its own subfolder"):
        Project(
            spark, shop.folder.path, {"a.customers": "id", "b.customers": "id"}
        ).catalog["a.customers"]


def test_totals_are_scoped_to_target_schema_when_run_id_is_shared(spark, shop):
    project = Project(
        spark,
        shop.folder.path,
        {"front.customers": "id", "back.orders": "id"},
        shop.warehouse.path,
    )
    tag_columns(project, "customers", ("email", "R3"))
    tag_columns(project, "orders", ("amount", "R3"))
    totals = [
        project.validator().validate(schema, run_id="run").records_processed
        for schema in ("front", "back", "front")
    ]
    assert totals == [5, 2, 5]


def test_source_changes_load_new_rules_and_invalidate_working_copy(
    spark, shop, tmp_path
):
    shop.rulebook.put_validation_rule("R1", "CHECK_EMAIL_STRICT")
    tag_columns(shop, "orders", ("amount", "R1"), ("amount", "R8"))
    shop.cleaner().transform("orders")
    create_small_project(
        spark,
        tmp_path,
        dq_rules=(
            "rule_code string, function_name string, active boolean",
            [(code, "CHECK_PHONE", True) for code in ("R1", "R8")],
        ),
        orders=(
            "id long, placed string, amount string",
            [(order_id, None, "1") for order_id in range(4)],
        ),
    )
    assert [binding.function_name for binding in shop.rulebook.bindings("shop")] == [
        "CHECK_EMAIL_STRICT",
        "CHECK_PHONE",
    ]
    with pytest.raises(StaleCopyError):
        shop.validator().validate("shop")
    shop.warehouse.working_copy(shop.catalog["orders"]).reset()
    assert shop.validator().validate("shop").records_processed == 8


def test_log_records_actual_rule_durations(shop):
    # This check sleeps for a second on one row.
    sleep_expr = (
        "reflect('java.lang.Thread', 'sleep', if(id = 1, 1000L, 0L)) IS NOT NULL"
    )
    shop.rulebook.register_check("CHECK_PHONE", lambda _: F.expr(sleep_expr))
    tag_columns(shop, "customers", ("email", "R1"), ("phone", "R4"), ("gone", "R3"))
    validator = shop.validator()
    validator.validate("shop", run_id="run")
    durations = logs.rule_durations(
        validator.log.read(), logs.VALIDATION_PROCEDURE
    ).collect()
    assert sorted((row.rule_code, row.completed) for row in durations) == [
        ("R1", 1),
        ("R3", 0),
        ("R4", 1),
    ]
    assert all(row.total_us > 1_000_000 for row in durations if row.completed)
    timings = logs.run_timings(validator.log.read(), "run").collect()
    assert sorted(row[2:5] for row in timings) == [
        ("R1", "RULE_COMPLETE", 5),
        ("R3", "RULE_ERROR", None),
        ("R4", "RULE_COMPLETE", 5),
    ]
    assert all(
        row.run_started_at <= row.started_at < row.ended_at <= row.run_ended_at
        for row in timings
    )

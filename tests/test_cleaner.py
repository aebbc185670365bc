"""Tests for list-of-values (LOV) repair, the cleaning pipeline and edits. The misspelt values are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tagwarden import Tag
from tagwarden.operators import stages
from tagwarden.plans.cleaner import LIST_REPORT, STAGE_REPORT, TransformationError
from tagwarden.plans.editing import REJECTED_EDITS, merge_edits
from tagwarden.sources.schemas import (
    CLEANING_RULES_SCHEMA,
    REPAIR_REVIEWS_SCHEMA,
    TAGS_SCHEMA,
)
from tagwarden.sources.scratch import get_checkpoint_dir
from tests.support import (
    assert_same_rows,
    fail_once,
    create_df,
    physical_plan,
    create_small_project,
    write_rows,
)

SALUTATIONS = "('Mr.','Dr.','Miss','Ms.','Sir','Mrs.')"


@pytest.fixture
def people(spark, tmp_path):
    """Return a factory for projects with a `people` table and (column, rule_type, expression, threshold) rules."""

    def create_project(ddl, rows, *rules):
        definitions, tags = [], []
        for seq, (column, rule_type, expression, threshold) in enumerate(rules):
            definitions.append(
                {
                    "rule_code": f"C{seq}",
                    "value_type": "NUMBER" if rule_type == "NUMBERS" else "STRING",
                    "attribute_type": "LOV" if rule_type == "NUMBERS" else rule_type,
                    "rule_operator": "IN",
                    "rule_expression": expression,
                    "threshold": threshold,
                    "active": True,
                }
            )
            tag_name = "transform" if rule_type == "TRANSFORM" else "rule"
            tags.append(
                (
                    seq,
                    "shop",
                    "people",
                    column,
                    "data_quality",
                    tag_name,
                    f"C{seq}",
                    "COLUMN",
                )
            )
        write_rows(
            tmp_path / "data" / "clean_rules.parquet",
            CLEANING_RULES_SCHEMA,
            definitions,
        )
        return create_small_project(
            spark, tmp_path, people=(ddl, rows), column_tags=(TAGS_SCHEMA.toDDL(), tags)
        )

    return create_project


def repaired_values(people, data_type, values, rule, pick="best") -> list:
    project = people(
        f"id long, cell {data_type}", list(enumerate(values)), ("cell", *rule)
    )
    return [
        row.cell
        for row in sorted(project.cleaner(pick).clean_lists("PEOPLE").collect())
    ]


@pytest.mark.parametrize(
    ("pick", "expected"),
    [
        ("best", ["Miss", "Mrs.", "Mrs.", "Mr.", "Prof", "Mr.", None]),
        ("legacy", ["Miss", "Mrs.", "Mr.", "Mrs.", "Prof", "Mr.", None]),
    ],
)
def test_repairs_strings_to_lov_item_meeting_similarity_threshold(
    people, pick, expected
):
    values = ["Mis", "Mrs", "mrs.", "MR.", "Prof", "Mr.", None]
    assert (
        repaired_values(people, "string", values, ("LOV", SALUTATIONS, 80), pick)
        == expected
    )


@pytest.mark.parametrize(
    ("pick", "expected"),
    [("best", ["4", "0", "1", "4", "1", "-1.5", "4"]), ("legacy", ["4"] * 7)],
)
def test_numeric_repair_is_exact_and_breaks_ties_by_list_order(people, pick, expected):
    values = [
        "3.5",
        " 0.2",
        "2.5",
        "2.5" + "0" * 50 + "1",
        "+0.50",
        "-0.76",
        "9" * 60,
        "NaN",
    ]
    rule = ("NUMBERS", "('1','0','4','4.0','-1.5')", None)
    assert repaired_values(people, "string", values, rule, pick) == [*expected, "NaN"]


def test_repair_must_be_compatible_with_column_type(people):
    assert repaired_values(
        people, "long", [20, 2, 5], ("NUMBERS", "('1.5','12','5')", None)
    ) == [12, 2, 5]


def test_lov_items_may_contain_commas_parentheses_and_quotes(people):
    rule = (
        "LOV",
        "( 'Isle (North), The' , 'd''Or', '', "
        + ", ".join(f"'item {n}'" for n in range(3000))
        + ")",
        80,
    )
    values = ["isle (north) the", "D'or", ""]
    assert repaired_values(people, "string", values, rule) == [
        "Isle (North), The",
        "d'Or",
        "",
    ]


def test_unrepairable_violations_are_counted_logged_and_left_unchanged(people):
    months = "(" + ",".join(f"'{month}'" for month in range(1, 13)) + ")"
    rules = [
        ("title", "LOV", SALUTATIONS, 80),
        ("gender", "LOV", "('F','M')", 80),
        ("month", "LOV", months, 100),
        ("id", "LOV", "()", 80),
    ]
    project = people(
        "id long, title string, gender string, month long",
        [(1, "Mis", "ff", 1), (2, "Sir", "M", 20)],
        *rules,
    )
    report = project.warehouse.side_table(project.catalog["people"], LIST_REPORT)
    for title_counts in ((1, 1), (0, 0)):
        assert_same_rows(
            project.cleaner().clean_lists("shop.people"),
            [(1, "Miss", "ff", 1), (2, "Sir", "M", 20)],
        )
        assert_same_rows(
            report.read().drop("table_name", "rule_code"),
            [("TITLE", *title_counts), ("GENDER", 1, 0), ("MONTH", 1, 0)],
        )
    step_counts_df = project.warehouse.audit_log().read().groupBy("step_name").count()
    assert_same_rows(
        step_counts_df,
        [("START", 2), ("RULE_SKIPPED", 2), ("RULE_COMPLETE", 6), ("COMPLETE", 2)],
    )
    assert project.catalog["people"].rows.first().title == "Mis"


def test_applies_only_approved_staged_repairs_and_preserves_newer_values(spark, people):
    rules = ("title", "LOV", SALUTATIONS, 80), ("days", "NUMBERS", "('30','0.5')", None)
    schema = "id long, title string, days long"
    project = people(
        schema, [(1, "Mis", 29), (2, "?", 1), (3, "sir", 31), (4, "dr", None)], *rules
    )
    project.cleaner().stage_repairs("people")
    edited_df = create_df(
        spark, [(1, "Mis", 29), (2, "?", 1), (3, "Lord", 31), (4, "dr", None)], schema
    )
    project.warehouse.working_copy(project.catalog["people"]).replace(edited_df)
    repaired_df = project.cleaner().apply_staged_repairs(
        "people", approved=F.col("bv") != "Dr."
    )
    assert_same_rows(
        repaired_df, [(1, "Miss", 30), (2, "?", 1), (3, "Lord", 30), (4, "dr", None)]
    )


def test_repair_uses_broadcast_join_without_shuffle_or_python_udf(people):
    project = people(
        "id long, title string", [(1, "Mis")], ("title", "LOV", SALUTATIONS, 80)
    )
    plan = physical_plan(project.cleaner().plan_repairs("people").repaired())
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_malformed_rules_are_invalid(people):
    patterns = ["[a", "a)(b", "\\Qa", None]
    transforms = [
        "upper(",
        "upper(other)",
        "max(value)",
        "explode(array(value))",
        "lag(value) over (order by value)",
        "array(value)",
    ]
    value_lists = ["('a' 'b')", "('a',)", "'a'", "(a)"]
    rules = [("PAT", expr, None) for expr in patterns] + [
        ("TRANSFORM", expr, None) for expr in transforms
    ]
    rules += [("LOV", expr, 80) for expr in value_lists] + [
        ("LOV", "('a')", None),
        ("NUMBERS", "('1','x')", None),
    ]
    ddl = ", ".join(
        ["other string", *(f"c{index} long" for index in range(len(rules)))]
    )
    project = people(
        ddl, [], *((f"c{index}", *rule) for index, rule in enumerate(rules))
    )
    statuses = [
        binding.status
        for binding in project.rulebook.cleaning_bindings(project.catalog["people"])
    ]
    assert statuses == ["invalid"] * len(rules)


def test_transform_placeholder_is_not_shadowed_by_column_named_value(people):
    rules = [
        ("Value", "TRANSFORM", "value * 2", None),
        ("a b", "TRANSFORM", "coalesce(value, 'value')", None),
        ("n", "TRANSFORM", "'x'", None),
    ]
    project = people(
        "id long, Value long, `a b` string, n long", [(1, 21, None, 5)], *rules
    )
    cleaned_df = stages.flatten_metrics(
        project.cleaner().clean_table("people", ["id"], ["id"])
    )
    assert cleaned_df.first().asDict() == {
        "id": 1,
        "Value": 42,
        "a b": "value",
        "n": 5,
        "changed_columns": "A B,VALUE",
        "failed_columns": "",
    }


@pytest.fixture
def untidy(people):
    rules = [
        ("title", "LOV", SALUTATIONS, 80),
        ("title", "TRANSFORM", "trim(value)", None),
        ("code", "TRANSFORM", "upper(value)", None),
        ("code", "PAT", "[A-Z]+", None),
    ]
    rows = [
        (1, "Mis", "ab"),
        (2, "Sir", "AB"),
        (3, "   Mis   ", "c3"),
        (4, "Dr.", None),
        (5, "Dr.", None),
    ]
    return people("id long, title string, code string", rows, *rules)


EXPECTED_CLEANED_ROWS = [
    (1, "Miss", "AB", "CODE,TITLE", ""),
    (3, "Mis", "C3", "CODE,TITLE", "CODE"),
    (4, "Dr.", None, "", ""),
    (5, "Dr.", None, "", ""),
]
EXPECTED_STAGE_REPORT = [
    ("lov", "TITLE", 2, 1),
    ("transform", "TITLE", 1, 1),
    ("transform", "CODE", 2, 2),
    ("pattern", "CODE", 1, 0),
    ("deduplicate", "CODE", 1, 1),
]


def assert_completes_exactly_once(project) -> None:
    table = project.catalog["people"]
    assert_same_rows(project.warehouse.current(table).rows, table.rows)
    for _ in range(2):
        assert_same_rows(
            stages.flatten_metrics(
                project.cleaner().clean_table("people", ["code"], ["id"], job_id="job")
            ),
            EXPECTED_CLEANED_ROWS,
        )
        assert project.warehouse.working_copy(table).version == 1
    assert_same_rows(
        project.warehouse.side_table(table, STAGE_REPORT).read().drop("table_name"),
        EXPECTED_STAGE_REPORT,
    )


@pytest.mark.parametrize("stage", ["lov", "transform", "pattern"])
def test_stopped_job_resumes_without_rerunning_stages(untidy, monkeypatch, stage):
    untidy.cleaner().clean_table(
        "people", ["code"], ["id"], job_id="job", stop_after=stage
    )
    monkeypatch.setattr(
        stages, "ListRepair", lambda *_: pytest.fail("the list stage ran again")
    )
    assert_completes_exactly_once(untidy)


def test_failed_publish_exposes_no_partial_results(untidy, monkeypatch):
    fail_once(monkeypatch, "_publish", "shop.people")
    with pytest.raises(OSError):
        untidy.cleaner().clean_table(
            "people", ["code"], ["id"], job_id="job", save_after=["lov", "transform"]
        )
    assert_completes_exactly_once(untidy)


def test_stage_checkpoints_are_invalidated_when_table_changes(spark, untidy):
    untidy.cleaner().clean_table(
        "people", ["code"], ["id"], job_id="job", stop_after="lov"
    )
    untidy.warehouse.working_copy(untidy.catalog["people"]).append(spark.range(9, 10))
    cleaned_df = untidy.cleaner().clean_table("people", ["code"], ["id"], job_id="job")
    assert_same_rows(
        stages.flatten_metrics(cleaned_df),
        [*EXPECTED_CLEANED_ROWS, (9, None, None, "", "")],
    )


def test_second_job_reuses_metrics_column(untidy):
    untidy.cleaner().clean_table("people", ["code"], ["id"])
    second_run_df = untidy.cleaner().clean_table(
        "people", ["code"], ["id"], log_changes=True
    )
    assert second_run_df.columns == ["id", "title", "code", "clean_metrics"]
    assert second_run_df.filter("id = 3").first()[1:] == (
        "Miss",
        "C3",
        (["TITLE"], ["CODE"]),
    )


def test_stage_counts_stay_exact_when_tasks_were_observed_twice(untidy):
    table = untidy.catalog["people"]
    counter = stages.StageCounter(
        stages.pattern_stage(table.rows, untidy.rulebook.cleaning_bindings(table))
    )
    counter._observed = SimpleNamespace(get={"rows": 8})
    assert counter.counts(input_rows=5) == [("pattern", "CODE", 2, 0)]


def test_non_converging_rules_stop_at_max_passes(people):
    project = people(
        "id long, n long", [(1, 5), (2, 0)], ("n", "TRANSFORM", "-value", None)
    )
    cleaned_df, passes, converged = project.cleaner().clean_until_stable(
        "people", max_passes=3
    )
    assert (passes, converged) == (3, False)
    assert_same_rows(cleaned_df, [(1, -5, 3), (2, 0, 0)])
    assert_same_rows(
        project.warehouse.current(project.catalog["people"]).rows, [(1, -5), (2, 0)]
    )


def test_table_without_rules_or_key_is_only_deduplicated(people):
    project = people("code string, n long", [("a", 2), ("a", 1), (None, 3), (None, 3)])
    assert project.cleaner().clean_until_stable("people")[1:] == (1, True)
    cleaned_df = project.cleaner().clean_table("people", ["code"], [F.desc("n")])
    assert_same_rows(
        stages.flatten_metrics(cleaned_df),
        [("a", 2, "", ""), (None, 3, "", ""), (None, 3, "", "")],
    )


def test_rejected_edits_record_reason_and_do_not_override_earlier_edits(spark, people):
    project = people("id long, name string, month long", [(1, "a", 1), (2, "b", 2)])
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)
    edits = [
        (1, 1, "Month", "07", early),
        (2, 1, "month", "+8", late),
        (3, 1, "MONTH", "9", None),
        (4, 2, "name", None, None),
    ]
    edits += [
        (5, 3, "name", "x", late),
        (6, None, "name", "x", late),
        (7, 1, "id", "5", late),
        (8, 1, None, "x", late),
    ]
    edits = create_df(
        spark,
        edits,
        "edit_id long, id long, column_name string, new_value string, edited_at timestamp_ntz",
    )
    table = project.catalog["people"]
    for _ in range(2):
        merge_edits(project.warehouse, table, edits, ["name", "month"])
        assert_same_rows(
            project.warehouse.current(table).rows, [(1, "a", 7), (2, None, 2)]
        )
    assert dict(
        project.warehouse.side_table(table, REJECTED_EDITS)
        .read()
        .select("edit_id", "reason")
        .collect()
    ) == {
        2: "the value is not a bigint",
        **dict.fromkeys([5, 6], "no row has this key"),
        **dict.fromkeys([7, 8], "the column cannot be edited"),
    }


def edit_titles(spark, project, titles: dict[int, str | None]) -> None:
    schema = "edit_id long, id long, column_name string, new_value string, edited_at timestamp_ntz"
    edits_df = create_df(
        spark,
        [(key, key, "title", title, None) for key, title in titles.items()],
        schema,
    )
    merge_edits(project.warehouse, project.catalog["people"], edits_df, ["title"])


def test_applies_approved_repairs_and_skips_stale_ones(spark, people):
    titles = ["Mis", "Mis", "Mis", "mr.", "dr.", "???", "Sir"]
    project = people(
        "id long, title string",
        list(enumerate(titles)),
        ("title", "LOV", SALUTATIONS, 80),
    )
    project.cleaner().stage_repairs("people")
    edit_titles(spark, project, {1: None, 2: "Mis", 6: "Mis"})
    review_ts = datetime(2025, 5, 1)
    decisions = [
        ("Mis", "Miss", True, review_ts),
        ("Mis", "Miss", False, None),
        ("mr.", "Mr.", True, review_ts),
    ]
    decisions += [
        ("mr.", "Mr.", False, review_ts),
        ("dr.", "Dr.", None, review_ts),
        ("DR.", "Dr.", True, review_ts),
    ]
    reviews_df = create_df(
        spark,
        [(i, "C0", *decision) for i, decision in enumerate(decisions)],
        REPAIR_REVIEWS_SCHEMA,
    )
    assert_same_rows(
        project.cleaner()
        .apply_approved_repairs("people", reviews_df)
        .select("id", "outcome", "final_value"),
        zip(
            range(6),
            ["applied", "stale", "applied", "rejected", "pending", "no_match"],
            ["Miss", None, "Miss", *titles[3:]],
        ),
    )
    first_run_df = project.warehouse.current(project.catalog["people"]).rows
    project.cleaner().apply_approved_repairs("people", reviews_df)
    assert_same_rows(
        project.warehouse.current(project.catalog["people"]).rows, first_run_df
    )


def test_undoing_rule_preserves_other_repairs_and_later_edits(spark, people):
    rows = [
        (1, "Mis", "f"),
        (2, "miss ", "F"),
        (3, "Mis", None),
        (4, "Mis", "F"),
        (5, "Sir", "m"),
    ]
    rules = ("title", "LOV", SALUTATIONS, 80), ("gender", "LOV", "('F','M')", 80)
    project = people("id long, title string, gender string", rows, *rules)
    edit_titles(spark, project, {5: "sir"})
    project.cleaner().clean_lists("people", undoable=True)
    edit_titles(spark, project, {3: "Miss", 4: None})
    expected = [
        (1, "Mis", "F"),
        (2, "miss ", "F"),
        (3, "Miss", None),
        (4, None, "F"),
        (5, "sir", "M"),
    ]
    for rule_code in ("C0", "C0", "c1"):
        assert_same_rows(project.cleaner().undo_repairs("people", rule_code), expected)


@pytest.mark.parametrize(
    ("job", "arguments"),
    [("transform", ()), ("clean_table", (["id"], ["id"])), ("clean_until_stable", ())],
)
def test_failing_transformation_is_reported_and_leaves_table_unchanged(
    people, job, arguments
):
    rules = ("name", "TRANSFORM", "upper(value)", None), (
        "age",
        "TRANSFORM",
        "cast(value as int) + 1",
        None,
    )
    project = people(
        "id long, name string, age string", [(1, "a", "1"), (2, "b", "x")], *rules
    )
    with pytest.raises(TransformationError, match="rule C1 on AGE"):
        getattr(project.cleaner(), job)("people", *arguments)
    errors_df = project.warehouse.audit_log().read().filter("step_name = 'RULE_ERROR'")
    assert_same_rows(errors_df.select("rule_code", "column_name"), [("C1", "AGE")])
    assert project.warehouse.working_copy(project.catalog["people"]).version == 0


def test_cleaning_job_leaves_no_scratch_tables(spark, people):
    project = people(
        "id long, title string", [(1, "Mis")], ("title", "LOV", SALUTATIONS, 80)
    )
    paths_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    assert (
        project.cleaner().clean_table("people", ["id"], ["id"]).first().title == "Miss"
    )
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == paths_before


def test_stored_rules_support_any_operator_and_invalid_rules_report_errors(people):
    # Per column: data type, valid value, invalid value, rule operator and operand.
    cases = {
        "a": ("long", 2, 10, "between", "1 and 2.5"),
        "b": ("date", date(2025, 6, 1), date(2025, 6, 2), "<=", "'2025-06-01'"),
        "c": ("string", "It's", "it's", "NOT  IN", "('it''s', ' AND ')"),
        "d": ("string", "a\n\\b", "ab", "LIKE", "'a_\\%'"),
        "e": ("long", 8, 7, "IN", "('07', 8)"),
    }
    bad_rules = {
        "f": ("<", "'soon'"),
        "g": ("IN", "()"),
        "h": ("=", "1 OR true"),
        "i": ("~", "1"),
        "gone": ("=", "1"),
    }
    columns = {name: case[:3] for name, case in cases.items()} | dict.fromkeys(
        "fghi", ("long", 1, 1)
    )
    types, valid_values, invalid_values = zip(*columns.values())
    ddl = ", ".join(["id long", *map(" ".join, zip(columns, types))])
    project = people(
        ddl, [(1, *valid_values), (2, *invalid_values), (3, *[None] * len(columns))]
    )
    for name, (*_, operator, operand) in (cases | bad_rules).items():
        project.rulebook.put_cleaning_rule(name, "LOV", operand, operator=operator)
    project.rulebook.set_tags(
        project.catalog["people"],
        [Tag(name, "RULE", name) for name in cases | bad_rules],
    )
    assert_same_rows(
        project.cleaner().check_conditions("people").drop("column_name"),
        [
            *((name, "2", str(case[2])) for name, case in cases.items()),
            *((name, "ERROR", None) for name in bad_rules),
        ],
    )

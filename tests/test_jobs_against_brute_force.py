"""Tests for jobs with no plain SQL equivalent, checked against brute force, error bounds or held-out labels."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import cache
from statistics import fmean

import pytest

from tagwarden.functions.checks import EMAIL_FORMAT, MOBILE_NUMBER
from tagwarden.queries import (
    cleaning,
    discovery,
    duplicates,
    logs,
    plain_sql,
    reports,
    tables,
    validation,
)
from tests.support import (
    TABLE_SCHEMAS,
    assert_same_rows,
    connect_duckdb,
    brute_force_components,
    brute_force_similar_pairs,
    reference_similarity,
    write_rows,
)


def fetch_sql_rows(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def test_duplicate_clusters_include_transitive_matches(spark, rough_tables):
    customers = fetch_sql_rows(
        rough_tables, "SELECT id, email, phone FROM app_customers"
    )
    ids_by_contact = defaultdict(list)
    for customer_id, email, phone in customers:
        for value, pattern in ((email, EMAIL_FORMAT), (phone, MOBILE_NUMBER)):
            if value and re.fullmatch(pattern, value):
                ids_by_contact[value.lower()].append(customer_id)
    edges = [(ids[0], other_id) for ids in ids_by_contact.values() for other_id in ids]
    clusters = brute_force_components((row[0] for row in customers), edges)

    expected = [
        (customer_id, min(cluster), len(cluster))
        for cluster in clusters
        for customer_id in cluster
    ]
    assert_same_rows(duplicates.duplicate_clusters(spark, str(rough_tables)), expected)


def test_spelling_clusters_match_brute_force(spark, medium_tables):
    countries = fetch_sql_rows(
        medium_tables,
        "SELECT c_birth_country FROM crm_customer WHERE trim(c_birth_country, ' ') <> ''",
    )
    counts = Counter(country.strip(" ").lower() for (country,) in countries)
    expected = []
    for group in brute_force_components(counts, brute_force_similar_pairs(counts, 90)):
        canonical = min(group, key=lambda value: (-counts[value], value))
        expected += [
            (value, counts[value], canonical, len(group), sum(map(counts.get, group)))
            for value in group
        ]
    assert_same_rows(duplicates.spelling_clusters(spark, str(medium_tables)), expected)


def test_similar_emails_match_brute_force(spark, small_tables):
    emails = fetch_sql_rows(
        small_tables, "SELECT email FROM app_customers WHERE email IS NOT NULL"
    )
    expected = brute_force_similar_pairs(
        (email.lower() for (email,) in emails if re.fullmatch(EMAIL_FORMAT, email)), 95
    )
    assert expected
    assert_same_rows(
        duplicates.approx_similar_emails(spark, str(small_tables)), expected
    )


def test_clean_until_stable_matches_repeated_full_table_passes(spark, rough_tables):
    conn = connect_duckdb(rough_tables)
    rows = conn.sql("SELECT * FROM crm_customer").fetchall()
    changes = Counter()
    for iteration in range(10):
        for step in ("clean_lov", "transform_columns"):
            conn.execute(
                f"CREATE TABLE {step}_{iteration} AS {plain_sql.build_statement(step)}"
            )
            conn.execute(
                f"CREATE OR REPLACE VIEW crm_customer AS SELECT * FROM {step}_{iteration}"
            )
        previous_rows, rows = (
            set(rows),
            conn.sql("SELECT * FROM crm_customer").fetchall(),
        )
        changes.update(row[0] for row in set(rows) - previous_rows)
        if set(rows) == previous_rows:
            break

    assert max(changes.values()) > 1
    assert_same_rows(
        cleaning.clean_until_stable(spark, str(rough_tables)),
        [(*row, changes[row[0]]) for row in rows],
    )


@pytest.mark.usefixtures("as_if_huge")
def test_keyless_rows_get_consistent_record_ids_across_rules(spark, rough_tables):
    rows = validation.validate_keyless_table(spark, str(rough_tables)).collect()
    results = [row for row in rows if row.record_id != "ERROR"]
    errors = [row for row in rows if row.record_id == "ERROR"]
    assert errors == [("REGISTRATION_DATE", "R002", "ERROR", None, None, False)]

    records = defaultdict(dict)
    for row in results:
        values = records[int(row.record_id), row.request_id]
        assert (
            values.setdefault(row.column_name, row.checked_value) == row.checked_value
        )
    signups = fetch_sql_rows(
        rough_tables, "SELECT request_id, email, phone, full_name FROM signups"
    )
    assert sorted(record_id for record_id, _ in records) == list(
        range(1, len(signups) + 1)
    )
    assert_same_rows(
        (
            (key[1], values["EMAIL"], values["PHONE"], values["FULL_NAME"])
            for key, values in records.items()
        ),
        signups,
    )

    results_sql = plain_sql.build_statement("stream_validate_signups")
    expected = fetch_sql_rows(
        rough_tables,
        f"SELECT request_id, column_name, rule_code, is_valid FROM ({results_sql}) WHERE rule_code <> 'R002'",
    )
    assert_same_rows(
        (
            (row.request_id, row.column_name, row.rule_code, row.is_valid)
            for row in results
        ),
        expected,
    )


def test_uuids_are_unique_and_stable_across_actions(spark, rough_tables):
    uuid_df = tables.assign_uuid(spark, str(rough_tables))
    rows = uuid_df.collect()
    assert len({row.uuid for row in rows}) == len(rows)
    assert all(
        re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", row.uuid)
        for row in rows
    )
    assert_same_rows(uuid_df.repartition(3), rows)
    assert_same_rows(
        uuid_df.drop("uuid"), fetch_sql_rows(rough_tables, "SELECT * FROM signups")
    )


def test_estimated_record_counts_are_within_five_percent(spark, medium_tables):
    exact_counts = fetch_sql_rows(
        medium_tables,
        """SELECT table_name, rule_code, count(*), count(DISTINCT record_id),
               count(DISTINCT record_id) FILTER (NOT is_valid)
           FROM dq_results WHERE error_message IS NULL GROUP BY ALL""",
    )
    estimates = reports.approx_failing_records(spark, str(medium_tables)).collect()
    for estimate, expected in zip(sorted(estimates), sorted(exact_counts), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=3)


@pytest.mark.usefixtures("as_if_huge")
def test_estimated_percentiles_are_within_half_a_percent_in_rank(spark, medium_tables):
    gaps_by_step = dict(
        fetch_sql_rows(
            medium_tables,
            f"""SELECT step_name, list(gap ORDER BY gap) FROM (
                    SELECT *, epoch_us(logged_at) - epoch_us(lag(logged_at) OVER in_session) AS gap
                    FROM ({plain_sql.build_statement("validation_events")})
                    WINDOW in_session AS (PARTITION BY session_id ORDER BY logged_at, log_seq)
                ) WHERE gap IS NOT NULL AND step_name <> 'START' GROUP BY ALL""",
        )
    )
    rows = logs.approx_step_percentiles(spark, str(medium_tables)).collect()
    assert sorted(row.step_name for row in rows) == sorted(gaps_by_step)
    for row in rows:
        sorted_gaps = gaps_by_step[row.step_name]
        assert (row.gaps, row.max_us) == (len(sorted_gaps), sorted_gaps[-1])
        for quantile, estimate in (
            (0.5, row.p50_us),
            (0.95, row.p95_us),
            (0.99, row.p99_us),
        ):
            low = math.floor((quantile - 0.005) * row.gaps)
            high = math.ceil((quantile + 0.005) * row.gaps) + 1
            assert (
                sorted_gaps[max(low, 1) - 1]
                <= estimate
                <= sorted_gaps[min(high, row.gaps) - 1]
            )


def test_sampled_pass_rates_approximate_exact_rates(spark, medium_tables):
    results_sql = plain_sql.build_statement("validate_table")
    expected = fetch_sql_rows(
        medium_tables,
        f"""SELECT column_name, rule_code, count(*), count(*) FILTER (is_valid) / count(*)
            FROM ({results_sql}) WHERE error_message IS NULL GROUP BY ALL""",
    )
    rows = validation.sampled_validation(spark, str(medium_tables)).collect()
    assert len({row.sample_rows for row in rows}) == 1
    for row, (*exact_fields, pass_rate) in zip(
        sorted(rows), sorted(expected), strict=True
    ):
        assert list(row[:3]) == exact_fields
        assert row.sample_rows == pytest.approx(
            row.table_rows / 10, abs=1.5 * math.sqrt(row.table_rows)
        )
        assert row.valid_share == pytest.approx(
            pass_rate, abs=2 / math.sqrt(row.sample_rows)
        )


def test_failure_sample_covers_all_strata_without_bias(spark, medium_tables):
    strata = fetch_sql_rows(
        medium_tables,
        """SELECT table_name, column_name, rule_code, list_sort(list(DISTINCT record_id))
           FROM dq_results WHERE NOT is_valid AND error_message IS NULL GROUP BY ALL""",
    )
    samples = defaultdict(list)
    for *stratum, record_id in reports.sample_invalid_records(
        spark, str(medium_tables)
    ).collect():
        samples[tuple(stratum)].append(record_id)

    assert len(samples) == len(strata)
    in_lower_half = []
    for *check_key, failing_ids in strata:
        sample = samples[(*check_key, len(failing_ids))]
        assert (
            len(sample)
            == len(set(sample) & set(failing_ids))
            == min(20, len(failing_ids))
        )
        if len(failing_ids) >= 100:
            in_lower_half += [
                failing_ids.index(record_id) < len(failing_ids) / 2
                for record_id in sample
            ]
    assert fmean(in_lower_half) == pytest.approx(
        0.5, abs=2 / math.sqrt(len(in_lower_half))
    )


def test_acceptance_model_beats_fixed_threshold_on_held_out_decisions(
    spark, medium_tables
):
    reviews = fetch_sql_rows(
        medium_tables,
        """SELECT review_id, bad_value, proposed_value, accepted,
               coalesce(accepted IS NOT NULL AND reviewed_at < '2025-05-18', false) FROM repair_reviews""",
    )
    predictions = dict(
        discovery.predict_repair_acceptance(spark, str(medium_tables)).collect()
    )
    assert sorted(predictions) == sorted(
        review_id for review_id, *_, is_training in reviews if not is_training
    )
    assert all(0 <= probability <= 1 for probability in predictions.values())

    labelled = [
        (review_id, reference_similarity(bad_value, proposed_value) >= 80, accepted)
        for review_id, bad_value, proposed_value, accepted, _ in reviews
        if None not in (bad_value, proposed_value, accepted)
    ]
    baseline_rate = cache(
        lambda bucket: fmean(
            label
            for review_id, is_similar, label in labelled
            if is_similar == bucket and review_id not in predictions
        )
    )
    held_out = [example for example in labelled if example[0] in predictions]
    brier_score = fmean(
        (predictions[review_id] - label) ** 2 for review_id, _, label in held_out
    )
    assert brier_score < fmean(
        (baseline_rate(is_similar) - label) ** 2 for _, is_similar, label in held_out
    )


def test_failure_model_beats_naive_baselines_on_held_out_run(spark, medium_tables):
    latest_run_sql = (
        f"(SELECT validation_id FROM ({plain_sql.build_statement('latest_run')}))"
    )
    records = fetch_sql_rows(
        medium_tables,
        f"""WITH decided AS (
                SELECT *, validation_id = {latest_run_sql} AS held_out, (NOT is_valid)::INT AS failed
                FROM dq_results WHERE is_valid IS NOT NULL AND error_message IS NULL
            )
            SELECT table_name, column_name, rule_code, record_id, max(failed) FILTER (held_out) AS outcome,
                (SELECT avg(failed) FROM decided WHERE NOT held_out),
                first(failed ORDER BY validation_timestamp DESC, failed DESC) FILTER (NOT held_out)
            FROM decided GROUP BY 1, 2, 3, 4 HAVING outcome IS NOT NULL""",
    )
    predictions = {
        row[:4]: row.probability
        for row in discovery.predict_record_failures(
            spark, str(medium_tables)
        ).collect()
    }
    assert sorted(predictions) == sorted(record[:4] for record in records)

    brier_score = fmean(
        (predictions[record[:4]] - record[4]) ** 2 for record in records
    )
    assert brier_score < fmean(
        (base_rate - label) ** 2 for *_, label, base_rate, _ in records
    )
    assert brier_score < fmean(
        ((base_rate if prev is None else (base_rate + prev) / 2) - label) ** 2
        for *_, label, base_rate, prev in records
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, rough_tables, tmp_path):
    latest_run_sql = (
        f"(SELECT validation_id FROM ({plain_sql.build_statement('latest_run')}))"
    )
    label_flips = {
        "dq_results": f"is_valid <> (validation_id = {latest_run_sql}) AS is_valid",
        "repair_reviews": "accepted = coalesce(reviewed_at < '2025-05-18', false) AS accepted",
    }
    for name, flip_expr in label_flips.items():
        rows = fetch_sql_rows(
            rough_tables, f"SELECT * REPLACE ({flip_expr}) FROM {name}"
        )
        write_rows(
            tmp_path / f"{name}.parquet",
            TABLE_SCHEMAS[name],
            (dict(zip(TABLE_SCHEMAS[name].names, row)) for row in rows),
        )

    for job in (discovery.predict_record_failures, discovery.predict_repair_acceptance):
        assert_same_rows(job(spark, str(tmp_path)), job(spark, str(rough_tables)))


def test_injected_anomalies_rank_first_and_invalid_rows_are_excluded(
    spark, medium_tables, tmp_path
):
    for name in ("column_tags", "dq_rules", "clean_rules"):
        (tmp_path / f"{name}.parquet").symlink_to(medium_tables / f"{name}.parquet")
    schema = TABLE_SCHEMAS["crm_customer"]
    customers = [
        dict(zip(schema.names, row))
        for row in fetch_sql_rows(medium_tables, "SELECT * FROM crm_customer")
    ]
    invalid_keys = fetch_sql_rows(
        medium_tables,
        f"""SELECT record_id::BIGINT FROM ({plain_sql.build_statement("validate_schema")})
            WHERE table_name = 'CRM_CUSTOMER' AND NOT is_valid AND error_message IS NULL
            UNION SELECT c_customer_sk FROM crm_customer
            WHERE c_gender NOT IN ('F', 'M') OR NOT c_ssn ~ '...-..-....'""",
    )
    # Inject synthetic anomalies: rows that pass every rule but are clearly wrong.
    customers += [
        {
            "c_customer_sk": -1,
            "c_birth_month": 1,
            "c_first_name": "4#!7",
            "c_last_name": "see ticket 4711; " * 30,
        },
        {
            "c_customer_sk": -2,
            "c_birth_month": 1,
            "c_last_name": "$$$",
            "c_birth_year": 19_850_000,
        },
    ]
    write_rows(tmp_path / "crm_customer.parquet", schema, customers)

    ranked = sorted(discovery.detect_unusual_rows(spark, str(tmp_path)).collect())
    assert [row.position for row in ranked] == list(range(1, len(ranked) + 1))
    assert {row.c_customer_sk for row in ranked[:2]} == {-1, -2}
    assert not {row.c_customer_sk for row in ranked} & {key for (key,) in invalid_keys}
    assert len(ranked) < len(customers) / 10

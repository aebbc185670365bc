from __future__ import annotations

import pytest

from tagwarden.cli import main


@pytest.fixture
def run(spark, small_tables, tmp_path, capsys):
    args_file = tmp_path / "project.txt"
    options = [
        f"--data={small_tables}",
        f"--warehouse={tmp_path}/warehouse",
        "--table=crm.crm_customer=c_customer_sk",
    ]
    args_file.write_text("\n".join(options))

    def run_command(*args: str) -> str:
        main([*args, f"@{args_file}"])
        return capsys.readouterr().out

    return run_command


def test_validate_report_and_purge(run):
    assert run(
        "validate", "crm.crm_customer", "--run-id=nightly", "--as-of=2025-06-01"
    ).startswith("Validation completed. ID: nightly")
    assert "C_EMAIL_ADDRESS" in run("summary")
    assert "success_percentage" in run("scorecard", "--run-id=nightly")
    assert "RULE_COMPLETE" in run("log")
    assert "dq_results" in run("purge", "--as-of=2025-08-01")
    assert "C_EMAIL_ADDRESS" not in run("summary")


def test_repair_and_clean(run):
    assert "old_value" in run("repair", "crm_customer", "--dry-run")
    assert "C_SALUTATION" in run("repair", "crm_customer", "--pick=legacy")
    assert "deduplicate" in run(
        "clean",
        "crm_customer",
        "--duplicate-key=c_customer_id",
        "--keep-latest=c_last_review_date",
    )
    assert "reads as its input" in run("reset", "crm_customer")


def test_builtin_job_writes_output(spark, run, tmp_path):
    run("job", "latest_run", f"--output={tmp_path}/latest")
    assert spark.read.parquet(f"{tmp_path}/latest").count() == 1

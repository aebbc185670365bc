"""Command-line interface to validate, repair and clean tables, inspect results and logs, and apply retention."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwarden.functions.text import cell
from tagwarden.functions.times import utc_now
from tagwarden.operators.logs import log_tail
from tagwarden.operators.run_reports import (
    get_latest_run_id,
    rule_scorecard,
    validation_summary,
)
from tagwarden.plans import retention
from tagwarden.plans.cleaner import LIST_REPORT, STAGE_REPORT
from tagwarden.project import Project
from tagwarden.queries import jobs
from tagwarden.session import build_session

Command = Callable[[Project, argparse.Namespace], DataFrame | str]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A DataFrame result is printed, or written as Parquet if `--output` is given."""
    options = _parser().parse_args(argv)
    table_keys = {
        name: key or None
        for name, _, key in (table.partition("=") for table in options.table)
    }
    result = options.command(
        Project(build_session(), options.data, table_keys, options.warehouse), options
    )
    if isinstance(result, str):
        print(result)
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=80)


def _validate(project: Project, options: argparse.Namespace) -> str:
    """Validate a table or an entire schema against its tagged rules."""
    target = options.target.split(".", 1)
    return (
        project.validator()
        .validate(*target, run_id=options.run_id, as_of=options.as_of)
        .status_text
    )


def _repair(project: Project, options: argparse.Namespace) -> DataFrame:
    """Replace invalid values with the closest match in the column's list of allowed values."""
    cleaner = project.cleaner(options.pick)
    if options.dry_run:
        return cleaner.stage_repairs(options.name)
    cleaner.clean_lists(options.name)
    return project.warehouse.side_table(
        project.catalog[options.name], LIST_REPORT
    ).read()


def _clean(project: Project, options: argparse.Namespace) -> DataFrame:
    """Run list-of-values repair, transformations, pattern checks and deduplication."""
    subject = project.catalog[options.name]
    tie_breakers = [subject.key] if subject.key else subject.rows.columns
    order_by = [
        *(F.desc_nulls_last(cell(name)) for name in options.keep_latest),
        *map(cell, tie_breakers),
    ]
    project.cleaner(options.pick).clean_table(
        options.name,
        options.duplicate_key,
        order_by,
        job_id=options.job_id,
        save_after=options.save_after,
    )
    return project.warehouse.side_table(subject, STAGE_REPORT).read()


def _reset(project: Project, options: argparse.Namespace) -> str:
    """Discard a table's working copy so that jobs read the original input again."""
    subject = project.catalog[options.name]
    project.warehouse.working_copy(subject).reset()
    return f"{subject.qualified_name} reads as its input again"


def _summary(project: Project, options: argparse.Namespace) -> DataFrame:
    """Count a run's valid, invalid and error rows. Defaults to the latest run."""
    results = project.warehouse.results()
    return validation_summary(
        results.read(), options.run_id or get_latest_run_id(results.newest_rows())
    )


def _scorecard(project: Project, options: argparse.Namespace) -> DataFrame:
    """Show each rule's description and success percentage. Defaults to the latest run."""
    results = project.warehouse.results()
    run_id = options.run_id or get_latest_run_id(results.newest_rows())
    return rule_scorecard(results.read(), project.rulebook.validation_rules, run_id)


def _log(project: Project, options: argparse.Namespace) -> DataFrame:
    """Show the latest audit log events."""
    return log_tail(project.warehouse.audit_log().read(), options.rows)


def _purge(project: Project, options: argparse.Namespace) -> str:
    """Drop expired results and validation events, and list the folders that are no longer in use."""
    results = project.warehouse.results()
    log = project.warehouse.audit_log()
    as_of = options.as_of or utc_now()
    retention.purge_results(results, as_of, options.result_days)
    retention.purge_log(log, as_of, options.log_days)
    return "\n".join(results.superseded_folders() + log.superseded_folders())


def _job(project: Project, options: argparse.Namespace) -> DataFrame:
    """Run one of the built-in jobs for the customer database."""
    return jobs()[options.name](project.folder.spark, options.data)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tagwarden", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables, rules and tags"
        )
        subparser.add_argument(
            "--warehouse",
            required=handler is not _job,
            help="folder for everything that is written",
        )
        subparser.add_argument(
            "--table",
            action="append",
            default=[],
            metavar="SCHEMA.TABLE[=KEY]",
            help="repeatable",
        )
        subparser.add_argument(
            "--output", help="a new folder for the result, instead of printing it"
        )
        subparser.add_argument(
            "--rows", type=int, default=100, help="how many rows to print"
        )
        return subparser

    validate = add_command("validate", _validate)
    purge = add_command("purge", _purge)
    repair = add_command("repair", _repair)
    clean = add_command("clean", _clean)
    summary = add_command("summary", _summary)
    scorecard = add_command("scorecard", _scorecard)
    add_command("log", _log)
    add_command("reset", _reset).add_argument("name", metavar="TABLE")
    add_command("job", _job).add_argument(
        "name", choices=sorted(jobs()), metavar="JOB", help="%(choices)s"
    )

    validate.add_argument("target", metavar="SCHEMA[.TABLE]")
    for subparser in (validate, summary, scorecard):
        subparser.add_argument("--run-id")
    for subparser in (validate, purge):
        subparser.add_argument(
            "--as-of", type=datetime.fromisoformat, help="an ISO time; by default now"
        )
    for subparser in (repair, clean):
        subparser.add_argument("name", metavar="TABLE")
        subparser.add_argument("--pick", choices=("best", "legacy"), default="best")
    repair.add_argument("--dry-run", action="store_true", help="only stage the repairs")
    clean.add_argument("--duplicate-key", nargs="+", required=True, metavar="COLUMN")
    clean.add_argument(
        "--keep-latest",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="which duplicate survives",
    )
    clean.add_argument("--job-id", help="submit the same id again to resume")
    clean.add_argument(
        "--save-after",
        nargs="+",
        default=[],
        metavar="STAGE",
        help="lov, transform or pattern",
    )
    purge.add_argument("--result-days", type=int, default=retention.RESULT_DAYS)
    purge.add_argument("--log-days", type=int, default=retention.LOG_DAYS)
    return parser

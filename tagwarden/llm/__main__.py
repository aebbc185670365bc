"""Run a built-in corpus job and write its result: `python -m tagwarden.llm JOB --data=FOLDER --output=FOLDER`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tagwarden.llm import queries
from tagwarden.session import build_session
from tagwarden.sources.scratch import scratch_scope

JOBS = (
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.pseudonymised_documents,
    queries.source_mixture,
    queries.hilbert_shards,
    queries.packed_documents,
    queries.top_inner_products,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job and write its result as Parquet. Fail without overwriting if the output folder already exists."""
    parser = argparse.ArgumentParser(
        prog="python -m tagwarden.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder with documents, labels and embeddings",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    with scratch_scope():
        options.job(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()

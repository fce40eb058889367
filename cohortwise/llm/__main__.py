"""Command-line interface: ``python -m cohortwise.llm JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from cohortwise.llm import jobs
from cohortwise.session import build_session
from cohortwise.sources.outputs import Outputs

JOBS = [
    jobs.benchmark_contamination,
    jobs.near_duplicate_documents,
    jobs.repeated_passages,
    jobs.token_round_trip,
    jobs.document_languages,
    jobs.near_duplicate_embeddings,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.pseudonymised_documents,
    jobs.url_verdicts,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, save its result as ``<job>.parquet`` and show the first rows."""
    parser = argparse.ArgumentParser(
        prog="cohortwise.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--input", required=True, help="folder that holds the tables"
        )
        subparser.add_argument("--output", required=True, help="folder to write to")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = build_session()
    Outputs(spark, args.output).write_table(
        f"{args.job.__name__}.parquet", args.job(spark, args.input)
    ).show()


if __name__ == "__main__":
    main()

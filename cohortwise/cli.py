"""Command-line interface: ``python -m cohortwise JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from cohortwise.models.tuning import CLASSIFIER_METRICS
from cohortwise.plans import (
    cleaning,
    deliveries,
    engagement,
    master,
    outcomes,
    profiles,
    progress,
    risk,
    scores,
    statistics,
    workflow,
)
from cohortwise.session import build_session
from cohortwise.sources.catalog import InputError
from cohortwise.sources.outputs import Outputs
from cohortwise.streaming import archives, clicks, daily

DATA_MODULES = [
    workflow,
    master,
    deliveries,
    engagement,
    cleaning,
    statistics,
    progress,
]
MODEL_MODULES = [outcomes, risk, scores, profiles]
STREAMING_MODULES = [clicks, daily, archives]

# argparse settings for optional job parameters.
OPTIONS = {
    "model": {"help": "folder that holds forest_leaves.parquet (default: the input)"},
    "table": {"help": "name of the raw table"},
    "grid": {
        "type": json.loads,
        "help": 'settings to try, as JSON: {"max_depth": [3, 5], "n_trees": [100]}',
    },
    "settings": {
        "type": json.loads,
        "help": 'forest settings to change, as JSON: {"max_depth": 7, "n_trees": 600}',
    },
    "tune_on_all_rows": {
        "action": argparse.BooleanOptionalAction,
        "help": "let the search see the test rows",
    },
    "metric": {"choices": CLASSIFIER_METRICS, "help": "what the forest is tuned for"},
    "max_fit_rows": {
        "type": int,
        "help": "fit each forest on a sample of this many rows (default: all)",
    },
    "cutoff_days": {
        "type": int,
        "nargs": "+",
        "help": "the days of the course up to which clicks count",
    },
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``source``, by name."""
    return {
        name: function
        for module in [*DATA_MODULES, *MODEL_MODULES, *STREAMING_MODULES]
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="cohortwise", description="Learning analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--input", required=True, help="folder or ZIP file that holds the tables"
        )
        subparser.add_argument("--output", required=True, help="folder to write to")
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in inspect.signature(job).parameters:
            if parameter in OPTIONS:
                flag = "--" + parameter.replace("_", "-")
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **OPTIONS[parameter]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, save its result as ``<job>.parquet`` alongside its other outputs, and show the first rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cohortwise").setLevel(logging.INFO)

    job = discover_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    options = {name: value for name, value in vars(args).items() if name in parameters}
    if "settings" in options:
        options["settings"] = replace(
            parameters["settings"].default, **options["settings"]
        )
    spark = build_session(
        {
            key: value
            for key, _, value in (setting.partition("=") for setting in args.conf)
        }
    )
    try:
        result_df = job(spark, args.input, **options)
        Outputs(spark, args.output).write_table(f"{args.job}.parquet", result_df).show(
            truncate=40
        )
    except (InputError, FileExistsError) as error:
        print(f"cohortwise: {error}", file=sys.stderr)
        return 1
    return 0

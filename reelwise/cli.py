"""Command-line interface: ``python -m reelwise JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.models.user_knn import WEIGHTINGS
from reelwise.plans import (
    estimating,
    loading,
    monitoring,
    neighbors,
    preparing,
    profiling,
    serving,
    study,
    training,
    updating,
)
from reelwise.session import build_session
from reelwise.sources.sinks import export_csv
from reelwise.streaming import answering, ingesting, retraining, tracking

_BATCH_JOB_MODULES = (
    loading,
    preparing,
    profiling,
    training,
    study,
    neighbors,
    serving,
    monitoring,
    updating,
)
_STREAMING_JOB_MODULES = (ingesting, tracking, answering, retraining)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (*_BATCH_JOB_MODULES, estimating, *_STREAMING_JOB_MODULES)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

# An option is added to each job that has a parameter with the same name.
_OPTIONS = {
    "out_dir": {
        "help": "where the job keeps its tables; give the same folder to resume"
    },
    "user_id": {"type": int, "help": "answer for this user only"},
    "movie_ids": {"type": int, "nargs": "+", "help": "answer for these movies only"},
    "ratings_path": {"help": "a CSV file of ratings, or a folder of them"},
    "movies_path": {"help": "a CSV file of movies, or a folder of them"},
    "n": {"type": int, "help": "how many entries each list holds"},
    "weighting": {"choices": list(WEIGHTINGS), "help": "what a neighbour weighs"},
    "folds": {"type": int, "help": "the number of cross-validation folds"},
    "iterations": {"type": int, "help": "the number of ALS iterations"},
    "sizes": {
        "type": int,
        "nargs": "+",
        "help": "the numbers of neighbours to compare",
    },
    "depth": {"type": int, "help": "how many raters of each movie can be met"},
    "sample_size": {"type": int, "help": "about how many users to draw"},
    "accuracy": {"type": int, "help": "the inverse of the rank error allowed"},
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="reelwise", description="Film recommendations on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _OPTIONS:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=parameter.default, **_OPTIONS[parameter.name]
                )
        subparser.add_argument(
            "--save", help="a new folder for the result; CSV if it ends in .csv"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if not saving"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job, and save its result or print its first rows."""
    args = vars(build_parser(jobs).parse_args(argv))
    job_name, output_path, n_rows = (args.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelwise").setLevel(logging.INFO)

    result = jobs[job_name](build_session(), **args)
    if not output_path:
        rounded_cols = {
            name: F.round(name, 4) for name, dtype in result.dtypes if dtype == "double"
        }
        result.orderBy(*result.columns).withColumns(rounded_cols).show(
            n_rows, truncate=50
        )
    elif output_path.rstrip("/").endswith(".csv"):
        export_csv(result, output_path, mode="errorifexists")
    else:
        result.write.parquet(output_path, mode="errorifexists")

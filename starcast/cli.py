"""Command-line interface for running workflows on custom paths and built-in jobs by name."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starcast import workflows
from starcast.defaults import HOLDOUT_FRACTION, SEED, RATING_BOUNDS
from starcast.models.fitting import Settings
from starcast.plans import (
    alternatives,
    analysis,
    coverage,
    effects,
    evaluation,
    exploration,
    ingestion,
    leakage,
    scoring,
    splits,
    streams,
    tuning,
    updates,
)
from starcast.session import local_session
from starcast.sources.snapshot import ingest
from starcast.sources.versions import publish

_JOB_MODULES = (
    ingestion,
    exploration,
    splits,
    coverage,
    leakage,
    effects,
    tuning,
    evaluation,
    scoring,
    analysis,
    updates,
    streams,
    alternatives,
)

# Maps each command to its function and positional argument names.
_WORKFLOWS = {
    "ingest": (ingest, ("rating_files", "movie_files", "output")),
    "analyse": (
        workflows.run_analysis,
        ("rating_files", "movie_files", "output", "fraction", "seed", "settings"),
    ),
    "report": (
        workflows.run_report,
        ("snapshot", "output", "fraction", "seed", "settings"),
    ),
    "train": (
        workflows.run_training,
        ("ratings", "test_ratings", "movies", "output", "settings"),
    ),
    "tune": (
        workflows.run_tuning,
        (
            "ratings",
            "test_ratings",
            "validation_ratings",
            "movies",
            "output",
            "settings",
        ),
    ),
    "predict": (workflows.run_prediction, ("model", "requests", "movies", "output")),
}
_OPTIONAL = {
    "fraction": {
        "type": float,
        "default": HOLDOUT_FRACTION,
        "help": "share held out per draw",
    },
    "seed": {"type": int, "default": SEED, "help": "seed of the split"},
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in get_jobs().items():
            print(f"{name:30}{_get_doc_summary(job)}")
        return
    if "grid" in args:
        args.settings = Settings(dict(args.grid), tuple(args.bounds))
    spark = (
        local_session(args.local) if args.local else SparkSession.builder.getOrCreate()
    )
    if args.command == "run":
        result = _run_job(spark, get_jobs()[args.job], args.data, args.output)
    else:
        workflow, arg_names = _WORKFLOWS[args.command]
        result = workflow(spark, *(getattr(args, name) for name in arg_names))
    result.show(args.show, truncate=80)


def _run_job(
    spark: SparkSession, job: Callable, data_dir: str, output: str | None
) -> DataFrame:
    accepts_output = "output" in inspect.signature(job).parameters
    result = job(spark, data_dir, output) if accepts_output else job(spark, data_dir)
    return publish(result, f"{output}/result") if output else result


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_model_arguments(subparser: argparse.ArgumentParser) -> None:
    def grid(text: str) -> tuple[str, list[float]]:
        key, _, penalties = text.partition("=")
        return key, [float(penalty) for penalty in penalties.split(",")]

    subparser.add_argument(
        "--grid",
        type=grid,
        action="append",
        default=[],
        metavar="KEY=P,P,...",
        help="the penalties to try for one key, such as week=0,10,40; may be repeated",
    )
    subparser.add_argument(
        "--bounds",
        type=float,
        nargs=2,
        default=RATING_BOUNDS,
        metavar=("LOW", "HIGH"),
        help="the range that predictions are cut to",
    )


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    common.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )

    parser = argparse.ArgumentParser(prog="starcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (workflow, arg_names) in _WORKFLOWS.items():
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=_get_doc_summary(workflow),
            description=inspect.getdoc(workflow),
        )
        for arg_name in arg_names:
            if arg_name == "settings":
                _add_model_arguments(subparser)
            else:
                options = _OPTIONAL.get(arg_name, {"required": True, "metavar": "PATH"})
                subparser.add_argument(f"--{arg_name.replace('_', '-')}", **options)

    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    run = subparsers.add_parser("run", parents=[common], help="Run a ready-made job.")
    run.add_argument("job", choices=get_jobs(), metavar="JOB")
    run.add_argument(
        "--data", required=True, metavar="PATH", help="folder of Parquet tables"
    )
    run.add_argument(
        "--output", metavar="PATH", help="folder for the result and what else is kept"
    )
    return parser

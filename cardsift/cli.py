"""Command-line interface: ``python -m cardsift <job> <input folder> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from types import ModuleType, NoneType
from typing import get_args

from pyspark.sql import DataFrame

from cardsift.errors import ConfigurationError, SchemaError, UnusableSplitError
from cardsift.plans import (
    checkpoint,
    deliveries,
    diagnostics,
    evaluation,
    features,
    ingest,
    loads,
    preparation,
    reports,
    study,
    training,
)
from cardsift.session import build_session
from cardsift.settings import Settings
from cardsift.streaming import history, monitors
from cardsift.streaming import ingest as stream_ingest

TABLE_MODULES = (deliveries, ingest, features, reports, checkpoint, loads)
MODEL_MODULES = (study, preparation, training, diagnostics, evaluation)
STREAMING_MODULES = (stream_ingest, monitors, history)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "input_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Find the public functions in ``modules`` that take ``(spark, input_dir, ...)`` and return a DataFrame."""
    members = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {
        name: function
        for name, function in members
        if not name.startswith("_") and _is_job(function)
    }


def get_all_jobs() -> dict[str, Callable]:
    """Return all payment jobs and the CSV import job, keyed by name."""
    discovered_jobs = discover_jobs(*TABLE_MODULES, *MODEL_MODULES, *STREAMING_MODULES)
    return {"import_csv_files": deliveries.import_csv_files} | discovered_jobs


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a job's string and numeric parameters as positional arguments, or as options if they have a default."""
    for name, parameter in inspect.signature(job).parameters.items():
        type_args = get_args(parameter.annotation)
        arg_type = type_args[0] if NoneType in type_args else parameter.annotation
        if arg_type is Settings:
            names = ", ".join(field.name for field in fields(Settings))
            parser.add_argument(
                "--settings",
                type=Settings.from_json,
                default=parameter.default,
                help=f"JSON: {names}",
            )
        if arg_type not in (str, int, float):
            continue
        if parameter.default is parameter.empty:
            parser.add_argument(name, type=arg_type)
        else:
            option = "--" + name.replace("_", "-")
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser(available: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardsift", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in available.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_arguments(job_parser, job)
        job_parser.add_argument(
            "--master", help="Spark master URL; by default that of spark-submit"
        )
        job_parser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        job_parser.add_argument(
            "--show", type=int, default=50, help="rows to show; default: %(default)s"
        )
        job_parser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Callable] | None = None
) -> None:
    args = vars(build_parser(available or get_all_jobs()).parse_args(argv))
    job, master, output_path, num_rows = (
        args.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardsift").setLevel(logging.INFO)
    try:
        result_df = job(build_session(master), **args)
    except (
        ConfigurationError,
        FileExistsError,
        SchemaError,
        UnusableSplitError,
    ) as error:
        raise SystemExit(f"cardsift: {error}") from error
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=40)

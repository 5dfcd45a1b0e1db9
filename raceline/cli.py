"""Command-line interface: `python -m raceline JOB DATA_DIR [options]`."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from raceline.catalog import jobs
from raceline.functions.clock import utc_today
from raceline.plans.from_export import predict_from_export
from raceline.plans.ingest.single_series import import_series
from raceline.session import build_session
from raceline.sources.storage import cleanup_run_dir

# Help text for the directory arguments.
DIRECTORY_ARG_HELP = {
    "data_dir": "the folder of the tables",
    "export_dir": "the folder of the six CSV files",
    "output_dir": "the folder to store the outputs under",
}


def get_commands() -> dict[str, Callable]:
    """Return all jobs, plus the two commands that read a user-supplied export."""
    return jobs() | {
        function.__name__: function for function in (import_series, predict_from_export)
    }


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function.

    Parameters after the Spark session become positional arguments, and keyword-only parameters become options.
    """
    parser = argparse.ArgumentParser(prog="raceline", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, function in (offered or get_commands()).items():
        subparser = _add_command(subparsers, name, function)
        subparser.set_defaults(function=function)
        signature = inspect.signature(function)
        for parameter in list(signature.parameters.values())[1:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
            else:
                subparser.add_argument(
                    parameter.name, help=DIRECTORY_ARG_HELP[parameter.name]
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save",
                metavar="PATH",
                help="store the result as Parquet at a new path",
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=20,
                metavar="ROWS",
                help="rows to print (default: 20)",
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, optionally saving and printing its result."""
    options = vars(args).copy()
    function = options.pop("function")
    save_path = options.pop("save", None)
    show_rows = options.pop("show", 0)
    result = function(spark, **options)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    if show_rows:
        result.show(show_rows, truncate=40)


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Parse the arguments, run the command in its own Spark session and clean up its intermediate tables."""
    args = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("raceline").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            run(spark, args)
        finally:
            cleanup_run_dir(spark)


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    return subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if parameter.name == "output_dir":
        subparser.add_argument(
            flag, required=True, help=DIRECTORY_ARG_HELP[parameter.name]
        )
    elif param_type is bool:
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        default = utc_today() if parameter.name == "run_date" else parameter.default
        converter = (
            param_type.fromisoformat if param_type in (date, datetime) else param_type
        )
        subparser.add_argument(
            flag, type=converter, default=default, help=f"default: {default}"
        )

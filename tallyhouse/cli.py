"""Command-line interface. Each command becomes a subcommand with arguments derived from its signature."""

import argparse
import inspect
import sys
import typing
from collections.abc import Sequence
from datetime import date
from types import NoneType

from pyspark.sql import SparkSession

from tallyhouse.commands import COMMANDS, Command
from tallyhouse.session import create_session
from tallyhouse.sources.tables import run_sql
from tallyhouse.storage.outputs import read_output

_MAX_DISPLAY_ROWS = 20

_OPTION_HELP = {
    "output_dir": "where the job keeps its tables; without it, it makes a trial run",
    "every": 'keep running, and look for new rows at this interval, such as "1 minute"',
}

_IN_MEMORY_CATALOG_WARNING = (
    "The catalog is in memory, so the view ends with this process. "
    "For BI tools to see it, connect to your metastore with --conf spark.sql.catalogImplementation=hive."
)

# Escape quotes by doubling them, as spreadsheets expect. Preserve whitespace, since it distinguishes values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _get_command_parameters(command: Command) -> list[inspect.Parameter]:
    """Return the command's parameters after ``spark`` and ``data_dir``."""
    return list(inspect.signature(command).parameters.values())[2:]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    candidate_types = typing.get_args(parameter.annotation) or [parameter.annotation]
    arg_type = next(
        candidate for candidate in candidate_types if candidate is not NoneType
    )
    is_required = parameter.default is parameter.empty
    parser.add_argument(
        parameter.name if is_required else "--" + parameter.name.replace("_", "-"),
        type=date.fromisoformat if arg_type is date else arg_type,
        nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
        default=None if is_required else parameter.default,
        help=(
            _OPTION_HELP.get(parameter.name)
            if is_required or parameter.default is None
            else "default: %(default)s"
        ),
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("data_dir", help="the folder to read from")
    result_group = common_parser.add_argument_group("result")
    result_group.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to this new folder"
    )
    result_group.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="how to write it",
    )
    result_group.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=_MAX_DISPLAY_ROWS,
        help="otherwise, print so many rows",
    )
    spark_group = common_parser.add_argument_group("Spark")
    spark_group.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    spark_group.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        type=_parse_setting,
        action="append",
        default=[],
        help="a setting",
    )

    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Business reporting on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in {**COMMANDS, "sql": run_sql, "output": read_output}.items():
        description = inspect.getdoc(command).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )
        subparser.set_defaults(command=command)
        for parameter in _get_command_parameters(command):
            _add_parameter(subparser, parameter)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected command and save or print its result."""
    kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_command_parameters(args.command)
    }
    if "output_dir" in kwargs and not kwargs["output_dir"]:
        print(
            "This is a trial run. Give --output-dir to keep the tables that it writes.",
            file=sys.stderr,
        )
    if (
        "view" in kwargs
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        print(_IN_MEMORY_CATALOG_WARNING, file=sys.stderr)
    result = args.command(spark, args.data_dir, **kwargs)
    if args.save:
        result.write.save(
            args.save, args.format, **(_CSV_OPTIONS if args.format == "csv" else {})
        )
    else:
        result.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    with create_session(args.master, dict(args.conf)) as spark:
        run(spark, args)

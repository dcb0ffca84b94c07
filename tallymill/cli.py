"""Command-line interface: ``python -m tallymill <command> --input ... --output ...``."""

import argparse
import inspect
import logging
import re
from collections.abc import Sequence
from datetime import date
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallymill.commands import COMMANDS, Command
from tallymill.jobs.conversion import convert_to_parquet
from tallymill.jobs.job import InputError
from tallymill.jobs.layered import run_layers
from tallymill.jobs.refresh import JOB_NAMES, RefreshError, run_jobs
from tallymill.scratch import scratch_space
from tallymill.session import start_session
from tallymill.sources.lake import IncompleteDatasetError, Lake
from tallymill.sources.state import ControlTotalsError
from tallymill.sources.tables import Tables, open_tables
from tallymill.sources.views import open_input, run_sql
from tallymill.streaming.arrivals import TriggerConfig

log = logging.getLogger(__name__)

# A command's keyword parameters of these types are exposed as CLI options of the same name.
_OPTION_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    spark = start_session(arguments.job_name or arguments.command)
    try:
        with scratch_space(spark):
            arguments.action(spark, arguments)
    except (
        InputError,
        IncompleteDatasetError,
        RefreshError,
        ControlTotalsError,
    ) as error:
        log.error("%s", error)
        return 1
    except AnalysisException as error:
        log.error("%s", error.getMessage())
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each run mode and registered command."""
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Sales data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_subcommand(name: str, description: str, handler) -> argparse.ArgumentParser:
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("--job-name", help="the Spark application's name")
        subparser.set_defaults(action=handler)
        return subparser

    run_parser = add_subcommand(
        "run", "Run all publishing jobs, or those named with --job.", _handle_run
    )
    _add_input_options(run_parser)
    run_parser.add_argument(
        "--output", required=True, help="the root of the published layers"
    )
    run_parser.add_argument(
        "--job", action="append", choices=JOB_NAMES, help="may be repeated"
    )
    _add_escape_option(run_parser, "--output-escape", "written")

    convert_parser = add_subcommand(
        "convert",
        "Copy CSV exports to Parquet without changing a value.",
        _handle_convert,
    )
    convert_parser.add_argument(
        "--table",
        action="append",
        required=True,
        type=_parse_named_location,
        metavar="NAME=PATH",
    )
    convert_parser.add_argument(
        "--output", required=True, help="the folder of the Parquet tables"
    )
    _add_escape_option(convert_parser, "--escape", "read")

    layers_parser = add_subcommand(
        "layers",
        "Publish silver and gold from a folder of raw CSV files.",
        _handle_layers,
    )
    layers_parser.add_argument(
        "--raw", required=True, help="the folder with <table>.csv files"
    )
    layers_parser.add_argument(
        "--output", required=True, help="the root of the published layers"
    )

    sql_parser = add_subcommand(
        "sql", "Run a SQL statement over named inputs.", _handle_sql
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_named_location,
        metavar="NAME=LOCATION",
    )
    sql_parser.add_argument(
        "--multiline", action="store_true", help="CSV values may span lines"
    )
    sql_parser.add_argument(
        "--name", default="sql", help="the result's folder below reports/"
    )
    _add_output_options(sql_parser)

    for name, command in COMMANDS.items():
        _add_command_options(
            add_subcommand(name, inspect.getdoc(command), _handle_named_command),
            command,
        )
    return parser


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        required=True,
        action="append",
        help="a Parquet FOLDER, csv:FOLDER, tsv:FOLDER, landed:FOLDER or catalog:DATABASE, or "
        "one table as NAME=LOCATION; if repeated, each table comes from the first that has it",
    )
    parser.add_argument(
        "--infer-types", action="store_true", help="infer the types of CSV input"
    )
    parser.add_argument(
        "--multiline", action="store_true", help="any CSV value may span lines"
    )
    parser.add_argument(
        "--keep-empty-text", action="store_true", help='read "" as text, not null'
    )
    _add_escape_option(parser, "--escape", "read")


def _add_escape_option(
    parser: argparse.ArgumentParser, option: str, io_verb: str
) -> None:
    help_text = (
        f"what precedes a quote inside a value, in the CSV files that are {io_verb}"
    )
    parser.add_argument(option, choices=('"', "\\"), default='"', help=help_text)


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="store the result below OUTPUT/reports/, or else show it"
    )
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    _add_escape_option(parser, "--output-escape", "written")


def _add_command_options(parser: argparse.ArgumentParser, command: Command) -> None:
    _add_input_options(parser)
    parameters = inspect.signature(command).parameters
    if "output" in parameters:
        parser.add_argument(
            "--output", required=True, help="the root of the published layers"
        )
    else:
        _add_output_options(parser)
    if "pace" in parameters:
        parser.add_argument(
            "--interval", help='keep running, looking for files every "5 minutes"'
        )
        parser.add_argument("--files-per-batch", type=int)
    for name, (converter, default) in _get_command_options(command).items():
        option = "--" + name.replace("_", "-")
        parser.add_argument(
            option, type=converter, default=default, help=f"default: {default}"
        )


def _get_command_options(command: Command) -> dict[str, tuple]:
    """Return the type converter and default for each keyword parameter exposed as a CLI option."""
    options = {}
    for name, parameter in inspect.signature(command).parameters.items():
        base_type, *other_types = get_args(parameter.annotation) or [
            parameter.annotation
        ]
        is_simple_type = base_type is parameter.annotation or other_types == [
            type(None)
        ]
        if name != "output" and is_simple_type and base_type in _OPTION_PARSERS:
            options[name] = (_OPTION_PARSERS[base_type], parameter.default)
    return options


def _parse_named_location(text: str) -> tuple[str, str]:
    name, separator, location = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=LOCATION, got {text!r}")
    return name, location


def _tables(spark: SparkSession, arguments: argparse.Namespace) -> Tables:
    sources = [
        dict([_parse_named_location(x)]) if re.match(r"\w+=", x) else x
        for x in arguments.input
    ]
    read_options = arguments.infer_types, arguments.multiline, arguments.escape
    return open_tables(spark, sources, *read_options, arguments.keep_empty_text)


def _handle_run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lake = Lake(spark, arguments.output, arguments.output_escape)
    run_jobs(_tables(spark, arguments), lake, arguments.job or JOB_NAMES)


def _handle_convert(spark: SparkSession, arguments: argparse.Namespace) -> None:
    convert_to_parquet(
        Lake(spark, arguments.output), dict(arguments.table), arguments.escape
    )


def _handle_layers(spark: SparkSession, arguments: argparse.Namespace) -> None:
    run_layers(spark, arguments.raw, arguments.output)


def _handle_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    inputs = {
        name: open_input(spark, location, arguments.multiline)
        for name, location in arguments.table
    }
    _output_result(
        run_sql(spark, arguments.statement, inputs), arguments.name, arguments
    )


def _handle_named_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    command = COMMANDS[arguments.command]
    parameters = inspect.signature(command).parameters
    kwargs = {name: getattr(arguments, name) for name in _get_command_options(command)}
    if "pace" in parameters:
        kwargs["pace"] = TriggerConfig(arguments.interval, arguments.files_per_batch)
    tables = _tables(spark, arguments)
    if "output" in parameters:
        command(spark, tables, output=arguments.output, **kwargs)
    else:
        _output_result(command(spark, tables, **kwargs), arguments.command, arguments)


def _output_result(
    result_df: DataFrame, name: str, arguments: argparse.Namespace
) -> None:
    if arguments.output is None:
        result_df.show(truncate=40)
        return
    lake = Lake(result_df.sparkSession, arguments.output, arguments.output_escape)
    write = lake.write_csv if arguments.format == "csv" else lake.write_parquet
    write(result_df, f"reports/{name}")
